"""Quality rules for web text: measures of each text, and boilerplate passages found across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.rows import BLANK, WORD, join_decision, text_key, text_or_empty
from paymart.session import materialize

#: Letters and digits that a passage must have to count as boilerplate: a long line, or some short ones that stand together ...
PASSAGE_LETTERS = 40
#: ... but no more lines than this.
PASSAGE_LINES = 5
#: A passage is boilerplate of a host when more than so many of its different documents hold it ...
PASSAGE_DOCS = 50
#: ... or, on a large host, this share of all ...
LARGE_HOST_SHARE = 0.001
#: ... or, on a small host, more than two documents and this share of all.
SMALL_HOST_SHARE = 0.2
#: A document is depleted when boilerplate lines hold more than this share of its words.
DEPLETED_SHARE = 0.7


def repeated_words(words: Column) -> Column:
    """Words that lie in 3-word windows found twice or more in the text, the first included.

    Windows are hashed and sorted with their places, so a text of n words takes
    n log n steps however often it repeats itself.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")
        ),
    )
    return F.when(F.size(words) >= 4, F.sort_array(windows))


def covered(places: Column) -> Column:
    """Length of the union of 3-word windows that start at the sorted ``places``."""
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        places, nothing,
        lambda done, at: F.struct((done["words"] + at + 3 - F.greatest(at, done["end"])).alias("words"), (at + 3).alias("end")),
        lambda done: done["words"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """Measures of each text on its own, with ``docs``' doc_id and text_key."""
    text = text_or_empty()
    split = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
        (F.char_length(text) - F.regexp_count(text, F.lit(BLANK))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    windows = split.select("*", repeated_words(F.col("words")).alias("windows"))
    at = F.col("windows")
    places = F.transform(
        F.filter(
            at,
            lambda w, k: (F.get(at, k - 1)["hash"] == w["hash"]) | (F.get(at, k + 1)["hash"] == w["hash"]),
        ),
        lambda w: w["at"],
    )
    return windows.select(
        "doc_id", "text_key",
        F.size("words").cast("long").alias("n_words"),
        "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered(F.sort_array(places)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def passages(text: Column) -> Column:
    """The passages that begin at each line of a text: its hash, and the places (from 0) and words of its lines.

    A passage is the line with as many of the next ones as it takes to have enough
    letters. Lone short lines, such as a closing brace in code, have none. Lines are
    compared without case, numbers and surrounding blanks; digits within words count.
    """
    normal = lambda line: F.regexp_replace(F.lower(F.btrim(line, F.lit(" \t\r\x0b\f"))), r"\b[0-9]+\b", "0")
    lines = F.transform(
        F.split(text, "\n", -1),
        lambda line, at: F.struct(
            F.xxhash64(normal(line)).alias("hash"), F.regexp_count(line, F.lit(r"[\p{L}\p{N}]")).alias("letters"),
            F.struct(at.alias("at"), F.regexp_count(line, F.lit(WORD)).alias("words")).alias("place"),
        ),
    )
    lines = F.filter(lines, lambda line: line["place"]["words"] > 0)

    def begin(lines: Column) -> Column:
        def passage(at: Column) -> Column:
            letters, sizes = F.lit(0), []
            for k in range(PASSAGE_LINES):
                letters = letters + F.get(lines, at + k)["letters"]  # null beyond the last line
                sizes.append(F.when(letters >= PASSAGE_LETTERS, k + 1))
            held = F.slice(lines, at + 1, F.coalesce(*sizes, F.lit(0)))
            return F.struct(F.xxhash64(held["hash"]).alias("passage"), held["place"].alias("places"))

        return F.filter(F.transform(F.sequence(F.lit(0), F.size(lines) - 1), passage), lambda p: F.size(p["places"]) > 0)

    # A one-element array names the lines, so that they are worked out once.
    return F.flatten(F.transform(F.filter(F.array(lines), lambda found: F.size(found) > 0), begin))


def boilerplate_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """Lines of each document in passages that are repeated across its host's documents.

    Of all documents with a passage, the one with the smallest text_key keeps it. So one
    document of a family of near copies stays whole. Copies of a text count as one
    document, so a text copied often does not condemn itself.
    Returns doc_id, text_key, boilerplate_words, boilerplate_at (the lines'
    places in the text, from 0), for documents that have any.
    """
    found = materialize(
        docs.select("doc_id", text_key().alias("text_key"), F.col(host).alias("host"), F.explode(passages(text_or_empty())).alias("of"))
        .select("doc_id", "text_key", "host", "of.*"),
        label="passages",
    )
    seen = found.groupBy("host", "passage").agg(F.count_distinct("text_key").alias("n_docs"), F.min("text_key").alias("first_key"))
    hosts = docs.groupBy(F.col(host).alias("of_host")).agg(F.count_distinct(text_key()).alias("host_docs"))
    most = F.least(2 + SMALL_HOST_SHARE * F.col("host_docs"), F.greatest(F.lit(PASSAGE_DOCS), LARGE_HOST_SHARE * F.col("host_docs")))
    frequent = materialize(
        seen.where("n_docs > 2")
        .join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
        .where(F.col("n_docs") > most)
        .select("host", "passage", "first_key"),
        label="frequent-passages",
    ).withColumnsRenamed({"host": "frequent_host", "passage": "frequent_passage"})
    same = F.col("host").eqNullSafe(F.col("frequent_host")) & (F.col("passage") == F.col("frequent_passage"))
    return (
        found.join(frequent, same & (F.col("text_key") != F.col("first_key")), "left_semi")
        .select("doc_id", "text_key", F.explode("places").alias("place"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("place").alias("found"))  # a set, as passages overlap and rows may be repeated
        .select(
            "doc_id", "text_key",
            F.aggregate("found", F.lit(0).cast("long"), lambda n, line: n + line["words"]).alias("boilerplate_words"),
            F.col("found.at").alias("boilerplate_at"),
        )
    )


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every document and decide whether it is kept.

    A text fails on its own with under 50 words, or when more than half of its
    words repeat. Other documents are rejected when little is left after passages
    that are frequent on their host are removed. A null text has no words and
    fails; a null host is a host of its own; repeated rows are judged alike; an
    empty table gives no rows.

    Returns doc_id, text_key, the measures, base_failed, boilerplate_words,
    boilerplate_at (null if there are none), kept.
    """
    lines = materialize(boilerplate_lines(docs, host), label="boilerplate").withColumnsRenamed(
        {"doc_id": "line_id", "text_key": "line_key"}
    )
    same = F.col("doc_id").eqNullSafe(F.col("line_id")) & F.col("text_key").eqNullSafe(F.col("line_key"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measure(docs)
        .join(lines, same, "left")
        .drop("line_id", "line_key")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("boilerplate_words") <= DEPLETED_SHARE * F.col("n_words")))
    )


def clean(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that ``judge`` keeps, without the passages that are frequent on their host.

    The columns stay; ``n_chars``, if there, follows the text.
    """
    changed = judge(docs, host).where("not kept or boilerplate_at is not null")
    changed = changed.select("doc_id", "text_key", F.col("kept").alias("__kept"), F.col("boilerplate_at").alias("__cut"))
    changed = materialize(changed.dropDuplicates(["doc_id", "text_key"]), label="changed")
    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__cut")
    text = F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")
    found = join_decision(docs, changed, "left").where("coalesce(__kept, true)")
    found = found.withColumn("text", F.when(F.col("__cut").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.col("__cut").isNull(), F.col("n_chars")).otherwise(n_chars))
    return found.select(docs.columns)

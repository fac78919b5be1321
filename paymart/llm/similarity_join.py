"""Link documents whose sets of word n-grams are alike, by a prefix-filtered similarity join.

Equal sets are one node. Each node's n-grams are ordered rare first, and two similar
sets must share one of the first few. Nodes that do, and that pass the filters on
length, position and parts, form families, whose whole sets are then compared. Blocks
of a large family share some members, which tie near copies together; only members
that stay loose are compared with all others. Large groups of near copies thus yield
rows in proportion to their members, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.components import connected_components
from paymart.llm.rows import join_decision, join_wide, text_key
from paymart.session import materialize

#: N-gram frequencies are summed over so many hash buckets. Any order finds all links; a rare-first one compares less.
BUCKETS = 1 << 18
#: Members of a list or family that are compared at once; larger ones are dealt out in blocks.
BLOCK = 1024
#: About so many members of a larger list or family stand in each of its blocks.
SHARED = 32
#: Parts of the hash range that the suffix filter counts n-grams in.
PARTS = 64


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of a text; a shorter text is one n-gram, an empty one has none."""
    split = (text or "").encode().lower().split()
    grams = zip(*(split[i:] for i in range(words))) if len(split) >= words else [split] if split else []
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, map(b" ".join, grams)), np.uint64))


def _bucket_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents' n-grams fall in each hash bucket: BUCKETS numbers, whatever the corpus size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, shingles(text, words) % BUCKETS, 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "count": total[used]})

    found = docs.select("text").mapInPandas(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    result = np.zeros(BUCKETS, np.int64)
    result[found["bucket"].to_numpy()] = found["count"].to_numpy()
    return result


def _describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: node (its number), n_shingles, set_key (a digest of the set), parts and prefix (its rarest n-grams)."""
    frequency = docs.sparkSession.sparkContext.broadcast(_bucket_counts(docs, words))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                grams = shingles(text, words)
                n = len(grams)
                # The most alike of all other sets has one n-gram more. Sets so small that even it is not similar need no prefix.
                first = n - -(-percent * n // 100) + 1 if 100 * n >= percent * (n + 1) else 0
                rare = grams[np.lexsort((grams, frequency.value[grams % BUCKETS]))[:first]]
                parts = np.minimum(np.bincount((grams >> np.uint64(58)).astype(int), minlength=PARTS), 255)
                rows.append((doc_id, key, n, xxhash.xxh3_128_digest(grams.tobytes()), parts.astype("u1").tobytes(), rare.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "n_shingles", "set_key", "parts", "prefix"])

    rows = docs.select(F.col("doc_id").cast("string"), text_key().alias("text_key"), "text")
    found = rows.mapInPandas(
        describe, "doc_id string, text_key long, n_shingles long, set_key binary, parts binary, prefix array<long>"
    )
    found = found.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("node", F.monotonically_increasing_id())
    return materialize(found, label="shingles")


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each group of neighbouring rows, also where it spans batches."""
    held: pd.DataFrame | None = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        group = batch["group"].to_numpy()
        cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
        columns = {c: batch[c].to_numpy() for c in batch}
        for a, b in zip([0, *cuts], cuts):
            if b - a > 1:
                yield {c: v[a:b] for c, v in columns.items()}
        held = batch.iloc[cuts[-1] if len(cuts) else 0 :]
    if held is not None and len(held) > 1:
        yield {c: held[c].to_numpy() for c in held}


def _stars(nodes: np.ndarray, near: Callable) -> Iterator[tuple[int, int]]:
    """Link each member of a group to the first of its component. ``near(k, rest)`` tells which of the rest are linked to k."""
    waiting = np.arange(len(nodes))
    while len(waiting):
        root, waiting, reached = waiting[0], waiting[1:], [waiting[0]]
        while reached and len(waiting):
            linked = near(reached.pop(), waiting)
            reached.extend(waiting[linked])
            for k in waiting[linked]:
                yield int(nodes[root]), int(nodes[k])
            waiting = waiting[~linked]


def _compare(rows: DataFrame, key: str, wide: DataFrame | None, compare: Callable) -> DataFrame:
    """Links (key, a, b) within each group of rows: stars, rooted at shared members where there are any."""
    rows = rows if wide is None else rows.join(wide, "node")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int, int]] = []
        for run in _runs(batches):
            found.extend((run[key][0], a, b) for a, b in _stars(run["node"], compare(run)))
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=[key, "a", "b"])
                found = []
        yield pd.DataFrame(found, columns=[key, "a", "b"], dtype="int64")

    groups = rows.repartition("group").sortWithinPartitions("group", F.desc("shared"), "node")
    return groups.mapInPandas(find, f"{key} long, a long, b long")


def _link_members(rows: DataFrame, key: str, compare: Callable, wide: DataFrame | None = None) -> DataFrame:
    """Links (a, b) that join all linked rows of each key, directly or through others.

    ``rows`` are stored and have key, node and size (how many rows the key has); columns
    of ``wide`` are added by node. ``compare`` takes the columns of a group of rows and
    returns a function of a row and others that tells which of them are linked to it.

    A key of over BLOCK rows is compared in blocks that share some members. Rows that
    these tie to the largest star need no comparison with each other. Rows left over
    are compared with all others, as pairs of blocks.
    """
    blocks = lambda n: F.greatest(F.ceil(n / BLOCK), F.lit(1).cast("long"))
    place = lambda n: F.pmod(F.xxhash64("node"), n)
    to = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    n_blocks = blocks(F.col("size"))
    shared = (n_blocks > 1) & (F.pmod(F.hash("node"), F.col("size")) < SHARED)
    dealt = rows.withColumn("shared", shared).withColumn("block", F.explode(F.when(shared, to(n_blocks)).otherwise(F.array(place(n_blocks)))))
    links = materialize(_compare(dealt.withColumn("group", F.xxhash64(key, "block")).drop("block", "size"), key, wide, compare), label="links")
    large = rows.where(F.col("size") > BLOCK)
    if large.isEmpty():
        return links.select("a", "b")

    stars = links.join(large.select(key).distinct(), key, "left_semi").groupBy(key, "a").agg(F.count(F.lit(1)).alias("n"))
    largest = materialize(stars.groupBy(key).agg(F.max_by("a", F.struct("n", "a")).alias("a")), label="stars")
    tied = links.join(largest, [key, "a"], "left_semi").select(key, F.col("b").alias("node")).union(largest)
    loose = materialize(large.select(key, "node").join(tied, [key, "node"], "left_anti").withColumn("loose", F.lit(True)), label="loose")
    if loose.isEmpty():
        return links.select("a", "b")

    open_keys = loose.groupBy(key).agg(F.count(F.lit(1)).alias("n_loose"))
    rest = large.join(open_keys, key).join(loose, [key, "node"], "left").withColumn("loose", F.col("loose").isNotNull())
    # Blocks of loose rows come first; each is paired with every block, so tied rows meet loose ones only.
    n_loose, n_tied = blocks(F.col("n_loose")), blocks(F.col("size") - F.col("n_loose"))
    own = F.when(F.col("loose"), place(n_loose)).otherwise(n_loose + place(n_tied))
    rest = rest.withColumn("own", own).withColumn("other", F.explode(to(F.when(F.col("loose"), n_loose + n_tied).otherwise(n_loose))))
    rest = rest.withColumn("group", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))).withColumn("shared", F.lit(False))
    more = _compare(rest.drop("own", "other", "loose", "n_loose", "size"), key, wide, compare)
    return links.union(more).select("a", "b")


def _possible_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that share a prefix n-gram and pass the filters, thinned to stars in each list."""
    postings = nodes.where(F.size("prefix") > 0).select("node", "n_shingles", F.posexplode("prefix").alias("at", "gram"))
    sizes = materialize(postings.groupBy("gram").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), label="shared-grams")
    sizes = sizes.withColumnRenamed("gram", "of")  # most n-grams are in one list only, which is dropped before the join
    shared = join_wide(postings, sizes, F.col("gram") == F.col("of"), F.col("gram"), F.col("of"), "inner").drop("of")
    shared = materialize(shared, label="postings")

    def compare(run: dict[str, np.ndarray]) -> Callable:
        n, at = run["n_shingles"], run["at"]
        parts = np.frombuffer(b"".join(run["parts"]), "u1").reshape(-1, PARTS).astype(np.int16)

        def near(k: int, rest: np.ndarray) -> np.ndarray:
            both = n[k] + n[rest]
            least = -(-percent * both // (100 + percent))  # common n-grams that similar sets of these sizes have
            in_place = np.minimum(n[k] - at[k], n[rest] - at[rest]) >= least
            apart = np.abs(parts[rest] - parts[k]).sum(1)
            return in_place & (apart <= both - 2 * least)

        return near

    return _link_members(shared, "gram", compare, nodes.select("node", "parts")).distinct()


def _true_links(docs: DataFrame, nodes: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the whole sets of each family's members; linked ones form stars."""
    families = families.withColumnRenamed("root", "family")
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    members = materialize(nodes.select("node", "doc_id", "text_key").join(families.join(sizes, "family"), "node"), label="families")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(grams=[shingles(t, words).tobytes() for t in batch["text"]])

    def compare(run: dict[str, np.ndarray]) -> Callable:
        linked = similar([np.frombuffer(g, np.uint64) for g in run["grams"]], percent)
        return lambda k, rest: linked[k, rest]

    texts = join_decision(docs.select("doc_id", "text"), members, "inner").select("node", "family", "size", "text")
    whole = materialize(texts.mapInPandas(sets, "node long, family long, size long, grams binary"), label="sets")
    return _link_members(whole, "family", compare)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have at least ``percent`` of their union in common, as a matrix."""
    n = np.array([len(s) for s in sets])
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), n), count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(sets), len(sets)), np.float64), 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        cells = np.zeros((len(sets), width), np.float32)
        cells[row[a:b], column[a:b] - first] = 1
        common += cells @ cells.T
    return 100 * common >= percent * (n[:, None] + n - common)


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets overlap by ``percent`` of their union, directly or through others.

    Case of A to Z is ignored. A text with fewer words is one n-gram; a null or
    blank text has none and is linked to nothing. Repeated rows and copies fall
    in one group. Rows without id take part; a group is named by its smallest
    id, and one without any id has none. An empty table gives no rows.

    Returns doc_id, text_key, n_shingles, component_id, component (a number that
    also tells groups without ids apart; null for a text without n-grams).
    """
    described = _describe(docs, words, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "node"))
    sets = described.where("n_shingles > 0").groupBy("set_key").agg(first.alias("first"), F.count(F.lit(1)).alias("n_rows"))
    nodes = materialize(sets.select("set_key", "first.*", "n_rows"), label="nodes")
    # Of documents with equal sets, all but the first are left out; the others stay where they are.
    firsts = nodes.where("n_rows > 1").select("set_key", F.col("node").alias("first"))
    copies = described.select("set_key", "node").join(firsts, "set_key").where("node <> first").select(F.col("node").alias("copy"))
    copies = materialize(copies, label="copies")
    one_each = join_wide(described, copies, F.col("node") == F.col("copy"), F.col("node"), F.col("copy"), "left_anti")
    families = connected_components(_possible_links(one_each, percent))
    roots = connected_components(_true_links(docs, nodes, families, words, percent))
    named = nodes.select("node", "set_key", "doc_id").join(roots, "node", "left")
    names = named.groupBy(F.coalesce("root", "node").alias("root")).agg(F.min("doc_id").alias("component_id"))
    groups = materialize(
        named.withColumn("root", F.coalesce("root", "node")).join(names, "root").select("set_key", "component_id", F.col("root").alias("component")),
        label="groups",
    )
    linked = described.where("n_shingles > 0").join(groups, "set_key")
    blank = described.where("n_shingles = 0").select("doc_id", "text_key", "n_shingles", "doc_id", F.lit(None).cast("long"))
    return linked.select("doc_id", "text_key", "n_shingles", "component_id", "component").union(blank)

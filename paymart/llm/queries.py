"""The corpus operators applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import (
    collocations, exact_dedup, licences, mixing, packing, personal_data, quality, sharding, similarity_join, simhash,
    token_counts, token_files, whitening,
)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def licence_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, places of the plain licence names, and all labels with the best score."""
    found = licences.scan_licences(_documents(spark, sf_dir))
    base = F.filter("matches", lambda m: m["base"])
    starts = F.transform(base, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the row that stays of all with its text, and how many there are."""
    found = exact_dedup.find_copies(_documents(spark, sf_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")


def token_counts_after_masking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: tokens before and after its personal data is masked, the latter from the kept tree."""
    counted = token_counts.count_tokens(_documents(spark, sf_dir))
    masked = token_counts.recount(counted, personal_data.mask_edits)
    return masked.select("doc_id", F.col("n_tokens_before"), "n_edits", "n_tokens", "n_chars_encoded")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: measures of its text, and whether the quality rules keep it."""
    return quality.judge(_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut into pieces and placed in training sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its source's target and the words that the mix takes of it."""
    return mixing.mix_sources(_documents(spark, sf_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its shard of eight and its slot there, in shuffled order; shards differ by one row at most."""
    return sharding.assign_shards(_documents(spark, sf_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the group of texts whose 3-word shingles overlap by 90 percent."""
    found = similarity_join.link_similar(_documents(spark, sf_dir), words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = personal_data.find_personal_data(_documents(spark, sf_dir))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id", *map(number, personal_data.BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files and index what is read back."""
    return token_files.tokenize_to_files(_documents(spark, sf_dir))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per embedding and component: its value on the component, scaled to unit variance."""
    found = whitening.whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its 64-bit fingerprint, and the group of those that differ in 4 bits at most."""
    found = simhash.link_near(_documents(spark, sf_dir), words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language: the 2000 phrases whose words stand together most, of those found a hundred times."""
    return collocations.find_collocations(_documents(spark, sf_dir))

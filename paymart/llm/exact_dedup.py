"""Exact deduplication as a stream over arriving texts, with keyed state that never expires."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.rows import lower_ascii, small_or_shuffled, text_key, text_or_empty
from paymart.session import materialize, new_run_dir

#: State on disk, saved as changes and without space reserved ahead: there may be hundreds of small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _register(seen: DataFrame, state_dir: str, updates_dir: str) -> DataFrame:
    """Run a streaming aggregation over what has newly arrived, and return the changed entries.

    Its keyed state lives on disk, is never dropped, and is saved in the shared
    folder, so a lost executor's part is reloaded elsewhere. An entry may be
    returned several times, once for each batch that changed it.
    """
    spark = seen.sparkSession

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch={batch_id}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        stream = (
            seen.writeStream.outputMode("update")
            .option("checkpointLocation", state_dir)
            .trigger(availableNow=True)
            .foreachBatch(save)
            .start()
        )
        stream.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(seen.schema).parquet(updates_dir)


def _group_arrivals(arrivals: DataFrame, run_dir: str) -> DataFrame:
    """One entry for each digest: the largest document id with the file that has its text, and the number of documents."""
    seen = (
        arrivals.sparkSession.readStream.schema(arrivals.schema)
        .parquet(f"{run_dir}/arrivals")
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "content_file")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
    )
    updates = _register(seen, f"{run_dir}/state", f"{run_dir}/register")
    # Both values only grow from batch to batch, so the last state is the largest.
    return updates.groupBy("digest").agg(F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A to Z.

    The row with the largest doc_id of each group is kept. A null text equals
    an empty one. Where a digest was met before, the full texts are compared;
    texts that only share a digest form groups of their own. Of rows that
    repeat the kept id, all stay. A group without any id keeps all its rows.
    An empty table gives no rows.

    Returns doc_id, text_key, keep_id, group_size, kept, digest, keep_file (the
    file that holds the kept text).
    """
    text = lower_ascii(text_or_empty())
    run_dir = new_run_dir(docs.sparkSession, "copies")
    arrivals = materialize(
        docs.select(
            "doc_id",
            text_key().alias("text_key"),
            digest(text).alias("digest"),
            F.input_file_name().alias("content_file"),
        ),
        f"{run_dir}/arrivals",
    )
    if arrivals.isEmpty():
        groups = arrivals.select(
            "digest", F.struct("doc_id", "content_file").alias("keeper"), F.lit(0).cast("long").alias("group_size")
        )
    else:
        groups = materialize(_group_arrivals(arrivals, run_dir), f"{run_dir}/groups")

    # Full bytes are compared by grouping on them; copies shrink to a row per task before the shuffle.
    hits = materialize(groups.where("group_size > 1").select("digest"), f"{run_dir}/hits")
    texts = (
        docs.select("doc_id", text.alias("text"), digest(text).alias("digest"))
        .join(small_or_shuffled(hits), "digest", "left_semi")
        .groupBy("digest", "text")
        .agg(F.max("doc_id").alias("own_id"), F.count(F.lit(1)).alias("own_size"))
        .select("digest", F.xxhash64("text").alias("own_key"), "own_id", "own_size")
    )
    texts = materialize(texts, f"{run_dir}/texts")
    clashes = texts.groupBy("digest").count().where("count > 1")

    result = arrivals.join(groups, "digest").select(
        "doc_id", "text_key",
        F.col("keeper.doc_id").alias("keep_id"), "group_size",
        "digest", F.col("keeper.content_file").alias("keep_file"),
    )
    if not clashes.isEmpty():
        own = texts.join(clashes.select("digest"), "digest", "left_semi")
        by_text = docs.select("doc_id", text_key().alias("text_key"), text.alias("text"))
        by_text = by_text.select("doc_id", "text_key", digest(F.col("text")).alias("digest"), F.xxhash64("text").alias("own_key"))
        split = by_text.join(own, ["digest", "own_key"]).select(
            "doc_id", "text_key", F.col("own_id").alias("keep_id"), F.col("own_size").alias("group_size"),
            "digest", F.lit(None).cast("string").alias("keep_file"),
        )
        result = result.join(clashes.select("digest"), "digest", "left_anti").select(split.columns).union(split)
    kept = F.col("keep_id").isNull() | F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return result.withColumn("kept", kept)


def find_known(
    docs: DataFrame, register_dir: str, delivery: int, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Find the documents of a new delivery whose texts an earlier delivery had.

    ``register_dir`` is a folder that lasts from call to call. It holds the texts
    of all deliveries, and a keyed state that retains for each digest the first
    delivery with it, a document there and the file with its text. Only files that
    the state names are read again, to compare full texts. Texts count as equal as
    for ``find_copies``, which finds the copies within a delivery. Of different texts
    that share a digest, only the first delivered is known; none is taken for another.

    Deliveries have rising numbers, and one call at a time uses a folder. A
    delivery that is given again, say after a stopped run, isn't compared with itself.

    Returns a row for each row of ``docs`` with a known text: doc_id, text_key,
    keep_id (the largest id with that text in its first delivery, or null) and
    keep_delivery. An empty table gives no rows.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "known")
    text = lower_ascii(text_or_empty())
    new = docs.select(
        "doc_id", text_key().alias("text_key"), digest(text).alias("digest"), text.alias("text"),
        F.lit(delivery).cast("long").alias("delivery"),
    )
    new = materialize(new, f"{run_dir}/new")
    result = new.select("doc_id", "text_key", F.col("doc_id").alias("keep_id"), F.col("delivery").alias("keep_delivery"))
    if new.isEmpty():
        return result
    texts_dir = f"{register_dir.rstrip('/')}/texts"
    new.write.mode("append").parquet(texts_dir)

    age = (-F.col("delivery")).alias("age")
    first = F.max(F.struct(age, "doc_id", "content_file")).alias("first")
    arrived = spark.readStream.schema(new.schema).parquet(texts_dir)
    arrived = arrived.select("digest", "delivery", "doc_id", F.col("_metadata.file_path").alias("content_file"))
    updates = _register(arrived.groupBy("digest").agg(first), f"{register_dir.rstrip('/')}/state", f"{run_dir}/updates")
    hits = updates.where(F.col("first.age") > -delivery).select("digest", F.col("first.content_file").alias("file"))
    hits = materialize(hits.distinct(), f"{run_dir}/hits")
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))  # "+" stands for itself in a path
    files = [row["file"] for row in hits.select(path.alias("file")).distinct().collect()]  # names of files, not of texts
    if not files:
        return result.where("false")

    digests = small_or_shuffled(materialize(hits.select("digest").distinct(), f"{run_dir}/digests"))
    known = (
        spark.read.schema(new.schema).parquet(*files)
        .where(F.col("delivery") < delivery)
        .join(digests, "digest", "left_semi")
        .groupBy("digest", "text")
        .agg(F.max(F.struct(age, "doc_id")).alias("keeper"))
    )
    # Copies shrink to one row of each text before texts are compared.
    texts = new.join(digests, "digest", "left_semi").select("digest", "text").distinct()
    same = texts.join(known, ["digest", "text"]).select(
        "digest", F.xxhash64("text").alias("own_key"), F.col("keeper.doc_id").alias("keep_id"),
        (-F.col("keeper.age")).alias("keep_delivery"),
    )
    same = small_or_shuffled(materialize(same, f"{run_dir}/same"))
    return new.withColumn("own_key", F.xxhash64("text")).join(same, ["digest", "own_key"]).select(result.columns)

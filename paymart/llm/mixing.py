"""Mix overlapping sources to target weights with as few repetitions as possible.

Documents are summed by the set of sources they belong to. A small min-cost flow
then routes the words of these patterns to the sources' quotas, where a second
copy of a text costs more than a first and a third more than a second. Only the
patterns' totals reach the driver; documents are chosen on the executors.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.rows import WORD, text_key, text_or_empty
from paymart.session import materialize

#: Each pattern's documents are dealt to so many groups by their seeded hash.
GROUPS = 4096
#: Passes over the documents to fill a source's quota; each leaves a gap below the next text's length.
PASSES = 4
#: More patterns than this are no mixing plan; the driver refuses to gather them.
MAX_PATTERNS = 100_000
#: For each pattern: copies of all its documents, words to take once more, and its first source's size and target.
PLAN = pa.schema({
    "sources": pa.list_(pa.string()), "every": pa.int64(), "extra": pa.int64(), "source_size": pa.int64(), "target": pa.float64(),
})


def share_targets(sizes: dict[str | None, int], weights: tuple[float, ...], max_repeats: int) -> dict[str | None, float]:
    """Split the total of ``sizes`` by weight; no source gets over ``max_repeats`` times its size.

    Sources take the weights in turn, in code point order with null last. What
    a full source cannot take is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, open_sources = float(sum(sizes.values())), {}, order
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > max_repeats * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in open_sources}
        for s in full:
            target[s] = float(max_repeats * sizes[s])
            left -= target[s]
        open_sources = [s for s in open_sources if s not in target]
    return target


def route(patterns: dict[tuple, int], quotas: dict[str | None, float], max_repeats: int) -> dict[tuple, int]:
    """Words to take from each pattern so that the sources' quotas are met at least cost.

    ``patterns`` maps a tuple of sources to its words. The k-th copy of a word
    costs k - 1. Sources that share no document are solved apart.
    """
    parent = {s: s for s in quotas}

    def root(s):
        while parent[s] != s:
            parent[s] = s = parent[parent[s]]
        return s

    for members in patterns:
        for s in members[1:]:
            parent[root(s)] = root(members[0])
    parts = defaultdict(list)
    for members in patterns:
        if members:
            parts[root(members[0])].append(members)
    taken = dict.fromkeys(patterns, 0)
    for part in parts.values():
        taken |= _cheapest_flow({m: patterns[m] for m in part}, quotas, max_repeats)
    return taken


def _cheapest_flow(patterns: dict[tuple, int], quotas: dict, max_repeats: int) -> dict[tuple, int]:
    """Successive cheapest paths from documents to quotas."""
    arcs, leaving = [], defaultdict(list)  # arc k and its reverse k ^ 1: [to, room, cost]

    def connect(a, b, room, cost=0):
        for start, end, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[start].append(len(arcs))
            arcs.append([end, r, c])

    for members, words in patterns.items():
        for copy in range(max_repeats):
            connect("corpus", ("pattern", members), words, copy)
        for s in members:
            connect(("pattern", members), ("source", s), max_repeats * words)
    for s in {s for members in patterns for s in members}:
        connect(("source", s), "mix", round(quotas[s]))
    while True:
        cost, came, queue = {"corpus": 0}, {}, deque(["corpus"])
        while queue:
            a = queue.popleft()
            for k in leaving[a]:
                b, room, c = arcs[k]
                if room and cost[a] + c < cost.get(b, float("inf")):
                    cost[b], came[b] = cost[a] + c, k
                    queue.append(b)
        if "mix" not in cost:
            break
        path, b = [], "mix"
        while b != "corpus":
            path.append(came[b])
            b = arcs[came[b] ^ 1][0]
        flow = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= flow
            arcs[k ^ 1][1] += flow
    return {m: sum(arcs[k ^ 1][1] for k in leaving["corpus"] if arcs[k][0] == ("pattern", m)) for m in patterns}


def mix_sources(
    docs: DataFrame,
    sources: Column | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 29,
) -> DataFrame:
    """Decide how often the mix takes each document.

    ``sources`` is an array of the sources a document belongs to; by default
    its ``source`` alone, where null is a source of its own. A document's size
    is its number of words, 0 for a null text. Within a pattern the documents
    taken once more than the others are the first by a seeded hash, so reruns
    agree; together they fall short of the wanted total by less than a short text. Repeated
    rows are decided alike. An empty table gives no rows.

    Returns doc_id, text_key, sources, size, source_size and target (those of
    the first source), copies, taken (size times copies).
    """
    rows = materialize(
        docs.select(
            "doc_id",
            text_key().alias("text_key"),
            F.array_sort(F.array_distinct(F.array("source") if sources is None else sources)).alias("sources"),
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
        ),
        label="mix-rows",
    )
    spark = docs.sparkSession
    found = rows.groupBy("sources").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"over {MAX_PATTERNS} different sets of sources; group the sources first")
    patterns = {tuple(r["sources"] or ()): r["size"] for r in found}
    sizes: dict[str | None, int] = defaultdict(int)
    for members, words in patterns.items():
        for s in members:
            sizes[s] += words
    targets = share_targets(sizes, weights, max_repeats)
    taken = route(patterns, targets, max_repeats)
    plan = [
        (list(m), taken[m] // w if w else 0, taken[m] % w if w else 0, sizes[m[0]] if m else 0, targets[m[0]] if m else 0.0)
        for m, w in patterns.items()
    ]
    # An Arrow table, unlike a list, reaches Spark without Python workers, which would stay in memory.
    plan = spark.createDataFrame(pa.Table.from_pylist([dict(zip(PLAN.names, row)) for row in plan], PLAN))
    luck = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    rows = (
        rows.join(F.broadcast(plan), "sources")
        .withColumn("luck", luck)
        .withColumn("group", F.shiftrightunsigned("luck", 52))
        .withColumn("chosen", F.lit(False))
    )
    for _ in range(PASSES):
        rows = materialize(_choose_more(rows), label="mix-choice")
    copies = F.col("every") + F.col("chosen").cast("long")
    return rows.withColumn("copies", copies).select(
        "doc_id", "text_key", "sources", "size", "source_size", "target", "copies",
        (F.col("size") * copies).alias("taken"),
    )


def _choose_more(rows: DataFrame) -> DataFrame:
    """Choose documents in the order of ``luck`` while they fit in the words still wanted.

    A pass ends at the first document that is too long; the next one goes on
    among those that fit. Sums of whole groups are added to sums within a
    group, so no task orders a source alone. Equal rows are peers of the
    window and are chosen together.
    """
    chosen_words = F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0))
    gaps = rows.groupBy("sources").agg((F.first("extra") - chosen_words).alias("gap"))
    rows = rows.join(F.broadcast(gaps), "sources")  # a row per pattern, like the plan
    fits = ~F.col("chosen") & (F.col("size") <= F.col("gap"))
    rows = rows.withColumn("open_words", F.when(fits, F.col("size")).otherwise(0))
    earlier = Window.partitionBy("sources").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("sources", "group").agg(F.sum("open_words").alias("words")).select(
        "sources", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    so_far = F.col("start") + F.sum("open_words").over(Window.partitionBy("sources", "group").orderBy("luck"))
    return (
        rows.join(starts, ["sources", "group"])
        .withColumn("so_far", so_far)
        .withColumn("chosen", F.col("chosen") | (fits & (F.col("so_far") <= F.col("gap"))))
        .drop("gap", "open_words", "start", "so_far")
    )

"""Group near copies by SimHash: 64-bit fingerprints that differ in few bits where texts are alike.

Two fingerprints within an even radius have a value in the middle, within half the
radius of both. Every fingerprint therefore stands for all values that near to it, its
variants, and fingerprints that share a variant are linked. Variants are dealt out by
their first bits: a fingerprint is sent to each block of values that its variants reach,
and they are listed there, so that few bytes move however many variants there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.components import connected_components
from paymart.llm.rows import small_or_shuffled, text_key
from paymart.session import materialize

BITS = 64
#: Variants that one task lists at a time; blocks with more are halved until they fit.
LISTED = 1 << 21


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word n-grams, repeats included; a text with fewer words is one n-gram, one without any gives 0."""
    split = (text or "").encode().lower().split()
    grams = zip(*(split[i:] for i in range(words))) if len(split) >= words else [split] if split else []
    hashes = np.fromiter((xxhash.xxh64_intdigest(gram, 42) for gram in map(b" ".join, grams)), ">u8")
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 14):
        part = hashes[first : first + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def flips(bits: int, most: int) -> np.ndarray:
    """All numbers of so many bits with at most ``most`` ones, fewer ones first."""
    return np.array([sum(1 << b for b in ones) for k in range(most + 1) for ones in combinations(range(bits), k)], np.uint64)


def shared_variants(prints: np.ndarray, block: int, fixed: int, half: int) -> Iterator[np.ndarray]:
    """Pairs (first of a variant, other) of the sorted ``prints`` that share a variant whose first ``fixed`` bits are ``block``.

    Fingerprints that share a variant are all linked to the first of them, which makes
    rows in proportion to them and not to their pairs.
    """
    free = BITS - fixed
    apart = np.bitwise_count((prints >> np.uint64(free)) ^ np.uint64(block)) if fixed else np.zeros(len(prints), int)
    reach = [np.flatnonzero(apart == k) for k in range(half + 1)]
    masks = [flips(free, half - k) for k in range(half + 1)]
    if sum(len(r) * len(m) for r, m in zip(reach, masks)) > LISTED and free > half:
        near = prints[apart <= half]
        for bit in (0, 1):
            yield from shared_variants(near, 2 * block + bit, fixed + 1, half)
        return
    low = prints & np.uint64((1 << free) - 1)
    variants = np.concatenate([(low[r][:, None] ^ m).ravel() for r, m in zip(reach, masks)])
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(shared):
        owners = np.concatenate([np.repeat(r, len(m)) for r, m in zip(reach, masks)])
        at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
        hit = shared[at] == variants
        at, owners = at[hit], owners[hit]
        first = np.full(len(shared), len(prints))
        np.minimum.at(first, at, owners)
        pairs = np.unique(np.stack([first[at], owners], 1)[first[at] != owners], axis=0)
        yield prints[pairs]


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all different fingerprints (column ``print``) within ``radius`` bits of each other."""
    half = radius // 2
    count = prints.count()
    variants = max(1, count) * sum(comb(BITS, k) for k in range(half + 1))
    fixed = min(max(0, round(log2(variants / LISTED)) + 1), 32)
    reach = F.lit(flips(fixed, half).astype(np.int64).tolist())
    block = F.shiftrightunsigned("print", BITS - fixed) if fixed else F.lit(0).cast("long")
    sent = prints.select(F.explode(F.transform(reach, lambda flip: block.bitwiseXOR(flip))).alias("block"), "print")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        current = None

        def done() -> Iterator[pd.DataFrame]:
            if sum(map(len, held)) > 1:
                for pairs in shared_variants(np.sort(np.concatenate(held)), current, fixed, half):
                    yield pd.DataFrame(pairs.view(np.int64), columns=["a", "b"])

        for batch in batches:
            blocks, values = batch["block"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            cuts = [0, *np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, len(blocks)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a and blocks[a] != current:
                    yield from done()
                    held, current = [], int(blocks[a])
                held.append(values[a:b])
        yield from done()

    links = sent.repartition("block").sortWithinPartitions("block").mapInPandas(link, "a long, b long").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def link_near(docs: DataFrame, words: int = 5, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits (an even number), directly or through others.

    Case of A to Z is ignored. Null, empty and blank texts have fingerprint 0 and are
    grouped like any other. Repeated rows and copies fall in one group. A group is named
    by its smallest id; rows without id take part, and a group of only them has none. An
    empty table gives no rows.

    Returns doc_id, text_key, fingerprint (a signed long) and component_id.
    """
    if radius % 2:
        raise ValueError("the radius must be even, so that a value lies in the middle")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, words) for text in batch["text"]], np.uint64).view(np.int64)
            yield batch.drop(columns="text").assign(fingerprint=prints)

    # Ids travel as text, which keeps large numbers exact next to missing ones.
    rows = docs.select(F.col("doc_id").cast("string"), text_key().alias("text_key"), "text")
    found = rows.mapInPandas(describe, "doc_id string, text_key long, fingerprint long")
    found = materialize(found.withColumn("doc_id", F.col("doc_id").cast("long")), label="fingerprints")
    prints = materialize(found.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("least")), label="different-fingerprints")
    roots = connected_components(linked_fingerprints(prints.select("print"), radius))
    linked = prints.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    names = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = materialize(linked.join(names, "root").select("print", "component_id"), label="groups")
    return found.join(small_or_shuffled(groups), F.col("fingerprint") == F.col("print")).drop("print")

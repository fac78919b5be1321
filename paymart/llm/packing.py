"""Pack documents into fixed windows next to lexically related ones.

A text longer than the window fills whole windows by itself. What remains of it
is packed. Remainders that share rare tokens are brought into one shard, wherever
they lie in the corpus. There, the longest one left opens a window, a BM25 index ranks
the unused ones by the tokens they share with it, and these fill the window in that order. The last one is cut to fit and its rest stays available, so
only the final window of a shard is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.tokens import encoder, tokenizer_path
from paymart.session import materialize

WINDOW = 1024
#: Documents per shard; bounds the index to some 50 MB and leaves under one padded window in each.
SHARD_DOCS = 512
#: Groups of related documents that the corpus is dealt to at most; larger ones are split into shards where they are packed.
MAX_GROUPS = 4096
#: Documents looked at for each group, to choose the groups.
SAMPLE = 16
#: Numbers that stand for the tokens of a document when related ones are sought.
SKETCH = 64
#: The usual BM25 constants.
K1, B = 1.2, 0.75
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode_remainders(docs: DataFrame, end_id: int, tokenizer: str | None, window: int) -> DataFrame:
    """Stored rows of doc_id, doc_tokens, full (checksums of whole windows) and rest (ids left over)."""
    path = tokenizer_path(tokenizer)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path)
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.iloc[at : at + 512]
                all_ids = [np.append(ids, encode.dtype.type(end_id)) for ids in encode.encode(some["text"])]
                cuts = [len(ids) // window * window for ids in all_ids]
                yield pd.DataFrame({
                    "doc_id": some["doc_id"].to_numpy(),
                    "doc_tokens": [len(ids) for ids in all_ids],
                    "full": [[_crc(ids[k : k + window]) for k in range(0, cut, window)] for ids, cut in zip(all_ids, cuts)],
                    "rest": [ids[cut:].astype("<u4" if encode.bits > 16 else "<u2").tobytes() for ids, cut in zip(all_ids, cuts)],
                })

    # As text, ids with nulls among them stay exact in pandas.
    rows = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        encode, "doc_id string, doc_tokens long, full array<long>, rest binary"
    )
    return materialize(rows, label="remainders")


def document_frequency(remainders: DataFrame, dtype: np.dtype) -> np.ndarray:
    """In how many remainders each token occurs, over the whole corpus; as long as the vocabulary at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder.cache_clear()  # this worker may have encoded texts; its memory of words, some 300 MB, is of no more use
        total = np.zeros(1 << 8 * dtype.itemsize if dtype.itemsize == 2 else 1 << 20, np.int64)
        for batch in batches:
            for rest in batch["rest"]:
                total[np.unique(np.frombuffer(rest, dtype))] += 1
        found = np.flatnonzero(total)
        yield pd.DataFrame({"token": found, "n": total[found]})

    found = remainders.select("rest").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, np.int64)
    frequency[found["token"]] = found["n"]
    return frequency


class Bm25:
    """Scores of all documents of a shard for the tokens of one of them."""

    def __init__(self, docs: list[np.ndarray], frequency: np.ndarray, n_docs: int):
        terms = [np.unique(ids, return_counts=True) for ids in docs]
        lengths = np.array([len(ids) for ids in docs], float)
        doc = np.repeat(np.arange(len(docs)), [len(t) for t, _ in terms])
        token, tf = np.concatenate([t for t, _ in terms]), np.concatenate([n for _, n in terms])
        shared = np.bincount(token) > 1  # a token of one document relates it to no other
        row = np.cumsum(shared) - 1
        kept = shared[token]
        doc, token, tf = doc[kept], token[kept], tf[kept]
        idf = np.log(1 + (n_docs - frequency[token] + 0.5) / (frequency[token] + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean()))
        self._weights = np.zeros((int(shared.sum()), len(docs)), np.float32)
        self._weights[row[token], doc] = idf * tf * (K1 + 1) / (tf + norm[doc])
        self._terms = np.split(row[token], np.searchsorted(doc, np.arange(1, len(docs))))

    def scores(self, doc: int) -> np.ndarray:
        return self._weights[self._terms[doc]].sum(0)


@lru_cache(maxsize=1)
def _directions(n_tokens: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((n_tokens, SKETCH), np.float32)


def sketch(docs: list[np.ndarray], frequency: np.ndarray, n_docs: int) -> np.ndarray:
    """A point for each document; those that share rare tokens lie in about the same direction."""
    idf = np.log(1 + (n_docs - frequency + 0.5) / (frequency + 0.5)) * (frequency > 1)
    idf, directions = idf.astype(np.float32), _directions(len(frequency))
    points = np.zeros((len(docs), SKETCH), np.float32)
    for k, ids in enumerate(docs):
        token, tf = np.unique(ids, return_counts=True)
        points[k] = (idf[token] * (tf / (tf + K1)).astype(np.float32)) @ directions[token]
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)


def related(points: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Parts of at most ``most`` near points, cut along the longest axis at the widest gap of its middle third."""
    waiting = [np.arange(len(points))]
    while waiting:
        part = waiting.pop()
        if len(part) <= most:
            yield part
            continue
        centred = points[part] - points[part].mean(0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, third = np.argsort(along, kind="stable"), len(part) // 3
        cut = third + 1 + int(np.diff(along[order][third : len(part) - third]).argmax())
        waiting += [part[order[cut:]], part[order[:cut]]]


def choose_shards(rows: DataFrame, frequency: np.ndarray, n_docs: int, dtype: np.dtype) -> DataFrame:
    """``rows`` with the shard of each: that of the nearest group of sampled documents.

    A group with far more documents than others, such as copies, has several shards.
    """
    n_groups = min(MAX_GROUPS, -(-n_docs // SHARD_DOCS))
    if n_groups <= 1:
        return rows.withColumn("shard", F.lit(0).cast("long"))
    tie = F.xxhash64("doc_id", "doc_tokens", "rest")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = sketch([np.frombuffer(r, dtype) for r in batch["rest"]], frequency, n_docs)
            yield pd.DataFrame({"tie": batch["tie"], "point": [p.tobytes() for p in points]})

    every = max(1, n_docs // (SAMPLE * n_groups))
    sample = rows.select("rest", tie.alias("tie")).where(F.pmod("tie", F.lit(every)) == 0)
    sample = sample.mapInPandas(place, "tie long, point binary").toPandas().sort_values("tie")
    points = np.frombuffer(b"".join(sample["point"]), np.float32).reshape(-1, SKETCH)
    points = points if len(points) else np.zeros((1, SKETCH), np.float32)
    centres = np.array([points[part].mean(0) for part in related(points, SAMPLE)])
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    members = np.bincount((points @ centres.T).argmax(1), minlength=len(centres)) * n_docs / len(points)
    n_shards = np.maximum(1, np.ceil(members / (2 * n_docs / n_groups))).astype(np.int64)
    first = np.cumsum(n_shards) - n_shards

    @F.pandas_udf("long")
    def shard(rest: pd.Series, tie: pd.Series) -> pd.Series:
        group = (sketch([np.frombuffer(r, dtype) for r in rest], frequency, n_docs) @ centres.T).argmax(1)
        return pd.Series(first[group] + tie.to_numpy() % n_shards[group])

    return rows.withColumn("shard", shard("rest", tie))


def fill_windows(rests: list[np.ndarray], index: Bm25, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows of (document, start, length) that use every id of ``rests`` once."""
    used = np.zeros(len(rests), int)
    left = np.array([len(r) for r in rests])
    while left.any():
        seed = int(left.argmax())
        ranked = index.scores(seed)
        ranked[seed] = np.inf
        room, pieces = window, []
        unused = np.flatnonzero(left)
        for k in unused[np.argsort(-ranked[unused], kind="stable")]:
            length = int(min(room, left[k]))
            pieces.append((int(k), int(used[k]), length))
            used[k] += length
            left[k] -= length
            room -= length
            if not room:
                break
        yield pieces


def pack_documents(docs: DataFrame, end_id: int = 0, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of at most ``window`` ids.

    Every text is followed by ``end_id``; a null text has only that. Each id
    lies in one piece. Repeated rows are packed each; rows without id keep a
    null id; an empty table gives no rows.

    Returns, per piece: doc_id, start (its document's ids before it), length,
    ids_crc32, doc_tokens, sequence_id, offset (its place in the sequence).
    """
    rows = encode_remainders(docs, end_id, tokenizer, window)
    n_docs = rows.count()
    dtype = encoder(tokenizer_path(tokenizer)).dtype
    frequency = document_frequency(rows, dtype)

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "doc_tokens", "rest"], kind="stable").reset_index(drop=True)
        sequence, out = int(shard["shard"][0]) << 32, []
        ids, totals = shard["doc_id"], shard["doc_tokens"]
        for k, sums in enumerate(shard["full"]):
            for i, crc in enumerate(sums):
                out.append((ids[k], i * window, window, int(crc), totals[k], sequence, 0))
                sequence += 1
        rests = [np.frombuffer(r, dtype) for r in shard["rest"]]
        points = sketch(rests, frequency, n_docs) if len(rests) > SHARD_DOCS else np.zeros((len(rests), SKETCH))
        for part in related(points, SHARD_DOCS):
            near = [rests[k] for k in part]
            for pieces in fill_windows(near, Bm25(near, frequency, n_docs), window):
                offset = 0
                for i, start, length in pieces:
                    k, crc = part[i], _crc(near[i][start : start + length])
                    out.append((ids[k], totals[k] - len(near[i]) + start, length, crc, totals[k], sequence, offset))
                    offset += length
                sequence += 1
        return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    dealt = choose_shards(rows, frequency, n_docs, dtype)
    packed = dealt.groupBy("shard").applyInPandas(pack, _PIECE.replace("doc_id long", "doc_id string"))
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))

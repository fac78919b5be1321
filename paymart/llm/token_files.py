"""Store token ids in files of fixed-width bit-packed blocks, and read any part of them."""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.rows import text_key
from paymart.llm.tokens import encoder, tokenizer_path
from paymart.session import materialize, new_run_dir

MAGIC = b"TOKIDS01"
#: Ids in a block; every block but the last of a file is full.
BLOCK = 1 << 16
#: Bits per id, number of ids, documents and blocks; the file ends with it and MAGIC.
_TAIL = struct.Struct("<IQQQ8s")
#: Texts encoded at a time.
_BATCH = 256


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids side by side, ``bits`` each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(each.astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype(np.uint32)
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return each.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class TokenFileWriter:
    """Blocks first, then the index: block offsets, document ids, which of them are set, and ends."""

    def __init__(self, out: io.RawIOBase, bits: int):
        self._out, self._bits = out, bits
        self._open: list[np.ndarray] = []
        self._held = self._ids = self._at = 0
        self._offsets, self._docs, self._ends = [], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs.append(doc_id)
        self._ids += len(ids)
        self._ends.append(self._ids)
        self._open.append(ids)
        self._held += len(ids)
        if self._held >= BLOCK:
            self._write_blocks(last=False)

    def _write_blocks(self, last: bool) -> None:
        ids = np.concatenate(self._open) if self._open else np.empty(0, np.uint32)
        full = len(ids) if last else len(ids) // BLOCK * BLOCK
        for start in range(0, full, BLOCK):
            data = pack(ids[start : min(start + BLOCK, full)], self._bits)
            self._offsets.append(self._at)
            self._at += self._out.write(data)
        self._open, self._held = [ids[full:].copy()], len(ids) - full

    def close(self) -> None:
        self._write_blocks(last=True)
        index = [
            np.array(self._offsets, "<u8"),
            np.array([d or 0 for d in self._docs], "<i8"),
            np.array([d is not None for d in self._docs], "u1"),
            np.array(self._ends, "<u8"),
        ]
        for part in index:
            self._out.write(part.tobytes())
        self._out.write(_TAIL.pack(self._bits, self._ids, len(self._docs), len(self._offsets), MAGIC))
        self._out.close()


class TokenFile:
    """Random access to the ids of a stored file; reads only the blocks asked for."""

    def __init__(self, source: io.RawIOBase, size: int):
        self._source = source
        source.seek(size - _TAIL.size)
        self.bits, self.n_ids, n_docs, n_blocks, magic = _TAIL.unpack(source.read(_TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        start = size - _TAIL.size - 8 * n_blocks - 17 * n_docs
        source.seek(start)
        self._offsets = np.append(np.frombuffer(source.read(8 * n_blocks), "<u8"), start).astype(int)
        docs = np.frombuffer(source.read(8 * n_docs), "<i8").tolist()
        known = np.frombuffer(source.read(n_docs), "u1")
        self.doc_ids = [d if k else None for d, k in zip(docs, known)]
        self.ends = np.frombuffer(source.read(8 * n_docs), "<u8").astype(int)

    def ids(self, start: int, stop: int) -> np.ndarray:
        if start >= stop:
            return np.empty(0, np.uint32)
        parts = []
        for k in range(start // BLOCK, (stop - 1) // BLOCK + 1):
            self._source.seek(self._offsets[k])
            data = self._source.read(self._offsets[k + 1] - self._offsets[k])
            block = unpack(data, min(BLOCK, self.n_ids - k * BLOCK), self.bits)
            parts.append(block[max(0, start - k * BLOCK) : stop - k * BLOCK])
        return np.concatenate(parts)

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document with its ids; each block is read once."""
        held, first = np.empty(0, np.uint32), 0
        for doc_id, start, end in zip(self.doc_ids, np.append(0, self.ends[:-1]), self.ends):
            if end > first + len(held):
                more = min(self.n_ids, -(-end // BLOCK) * BLOCK)
                held = np.concatenate([held[start - first :], self.ids(first + len(held), more)])
                first = start
            yield doc_id, held[start - first : end - first]


def _file_system(uri: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri)


def write_token_files(
    docs: DataFrame, folder: str, end_id: int = 2, tokenizer: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Write the ids of all documents, in ascending doc_id order, to files in ``folder``.

    Every text is followed by ``end_id``; a null text has only that. Documents
    without id come first; repeated rows are all written; an empty table
    writes no files. ``folder`` must be one that all executors share. A file
    takes its name only when complete, so a task that is run again or twice
    leaves one whole file.

    Returns the stored list of files: part (their order), file, n_docs, n_ids.
    """
    path = tokenizer_path(tokenizer)
    root, name = folder if "://" in folder else f"file://{folder}", uuid.uuid4().hex[:8]
    key = [F.col("doc_id").asc_nulls_first(), text_key().asc()]
    rows = docs.select("doc_id", "text")
    rows = rows.repartitionByRange(*([partitions] if partitions else []), *key).sortWithinPartitions(*key)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, writer, encode, n_docs = TaskContext.get().partitionId(), None, encoder(path), 0
        fs, base = _file_system(root)
        final = f"{base}/{name}-{part:06d}.tok"
        draft = f"{final}.{uuid.uuid4().hex}"
        for batch in batches:
            for start in range(0, len(batch), _BATCH):
                some = batch.iloc[start : start + _BATCH]
                if writer is None:
                    fs.create_dir(base, recursive=True)
                    writer = TokenFileWriter(fs.open_output_stream(draft), encode.bits)
                for doc_id, ids in zip(some["doc_id"], encode.encode(some["text"])):
                    writer.add(None if pd.isna(doc_id) else int(doc_id), np.append(ids, encode.dtype.type(end_id)))
                    n_docs += 1
        if writer:
            writer.close()
            fs.move(draft, final)
            yield pd.DataFrame({"part": [part], "file": [f"{root}/{name}-{part:06d}.tok"], "n_docs": [n_docs], "n_ids": [writer._ids]})

    # Ids beyond 2^53 would lose digits as floats, which pandas makes of integers with nulls.
    rows = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    return materialize(rows.mapInPandas(write, "part long, file string, n_docs long, n_ids long"), label="token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read stored files back: doc_id, start (ids of all documents before), n_tokens, ids_crc32."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = files.withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, first in zip(batch["file"], batch["first"]):
                fs, path = _file_system(uri)
                with fs.open_input_file(path) as source:
                    stored = TokenFile(source, source.size())
                    crc = [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in stored.documents()]
                starts = np.append(0, stored.ends[:-1])[: len(crc)]
                yield pd.DataFrame({
                    "doc_id": pd.array(stored.doc_ids, "Int64"), "start": starts + first,
                    "n_tokens": stored.ends - starts, "ids_crc32": crc,
                })

    each = placed.repartition(max(1, files.count()), "part")
    return each.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(docs: DataFrame, folder: str | None = None, **options) -> DataFrame:
    """Write the documents' ids to files and return what reading them gives."""
    folder = folder or new_run_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, **options))

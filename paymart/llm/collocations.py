"""Find phrases whose words stand together far more often than chance would have it.

Every n-gram is hashed from prefix sums of a polynomial (Rabin-Karp), for many texts at
a time. Lengths are counted one after another: a phrase can only be frequent if the two
phrases within it, one word shorter, are. Which ones are is passed on as a bitmap of
fixed size; two phrases that share a bit only cost some counting.

If the frequent phrases' hashes and counts are few enough to be sent to every task, tasks
score what they come across and return their best phrases only. These are then counted by
their words. Should two phrases have shared a hash, or the table be too large, all frequent
phrases are spelled out, counted and scored by their words instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.session import materialize

#: Bits that tell which phrases are frequent: 8 MB for any corpus.
FREQUENT_BITS = 1 << 26
#: Bits in one value of Spark's bitmap functions.
_BUCKET = 8 * 4096
#: Frequent phrases up to which their counts are sent to every task (16 bytes each).
TABLE_ROWS = 1 << 22
#: Bytes of text that are hashed at a time; a longer text is hashed alone.
CHUNK = 1 << 20
#: Different phrases that a task holds before it passes on their counts.
HELD = 1 << 20

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # any odd numbers
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_KIND = np.zeros(256, np.uint8)  # 0: within a word, 1: between words, 2: between pieces
_KIND[list(b" \t")] = 1
_KIND[list(_BREAKS)] = 2


class Powers:
    """Powers of an odd number and of its inverse, modulo 2^64, as many as were asked for."""

    def __init__(self, base: int):
        self.bases, self.tables = (base, pow(base, -1, 1 << 64)), [np.ones(1, np.uint64)] * 2

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            self.tables = [np.cumprod(np.r_[np.uint64(1), np.full(2 * n, b, np.uint64)]) for b in self.bases]
        return self.tables[0][:n], self.tables[1][:n]


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash of each window of ``values``, from prefix sums; it depends on what the window holds, not on where it lies."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    found = (sums[ends] - sums[starts]) * down[starts]
    found ^= found >> np.uint64(32)
    return found * np.uint64(_WORD_BASE)


class Words:
    """The words of many texts: where they lie, their hashes, and the piece that each is in."""

    def __init__(self, texts: list[bytes], powers: tuple[Powers, Powers]):
        self.powers = powers
        self.text = b"\n".join(texts).lower()  # bytes: A to Z only
        data = np.frombuffer(self.text, np.uint8)
        kind = _KIND[data]
        edges = np.diff(np.r_[False, kind == 0, False].astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.pieces = np.cumsum(kind == 2)[self.starts]
        self.hashes = window_hashes(data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, powers[0])

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each n-gram that lies within a piece."""
        at = np.arange(max(0, len(self.starts) - n + 1))
        at = at[self.pieces[at] == self.pieces[at + n - 1]]
        return at, window_hashes(self.hashes, at, at + n, self.powers[1])

    def _same_word(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words at ``a`` are those at ``b``, by their bytes."""
        size = self.ends - self.starts
        same, data = size[a] == size[b], np.frombuffer(self.text, np.uint8)
        a, b = a[same], b[same]
        first = np.cumsum(size[a]) - size[a]
        step = np.arange(size[a].sum()) - np.repeat(first, size[a])
        differ = data[np.repeat(self.starts[a], size[a]) + step] != data[np.repeat(self.starts[b], size[b]) + step]
        if len(a):
            same[same] = np.add.reduceat(differ, first, dtype=np.int64) == 0
        return same

    def phrase(self, at: int, n: int) -> bytes:
        return b" ".join(self.text[s:e] for s, e in zip(self.starts[at : at + n], self.ends[at : at + n]))

    def phrases(self, known: callable, longest: int) -> Iterator[tuple[str, int]]:
        """Each different phrase of up to ``longest`` words whose hash is ``known``, and how often it occurs."""
        ids = first_equal(self.hashes, self._same_word)
        for n in range(1, longest + 1):
            at, hashes = self.grams(n)
            keep = known(hashes)
            at = at[keep]
            first = first_equal(hashes[keep], lambda a, b: (ids[at[a][:, None] + range(n)] == ids[at[b][:, None] + range(n)]).all(1))
            for head, count in zip(*np.unique(at[first], return_counts=True)):
                yield self.phrase(head, n).decode(), int(count)


def first_equal(hashes: np.ndarray, same: callable) -> np.ndarray:
    """For each item the first one equal to it: that with its hash, if ``same`` confirms it."""
    found, left = np.empty(len(hashes), np.int64), np.arange(len(hashes))
    while len(left):
        _, first, which = np.unique(hashes[left], return_index=True, return_inverse=True)
        head = left[first][which]
        equal = same(left, head)
        found[left[equal]] = head[equal]
        left = left[~equal]
    return found


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each language in lists of some CHUNK bytes."""
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang, []).append(text.encode())
            size[lang] = size.get(lang, 0) + len(held[lang][-1])
            if size[lang] > CHUNK:
                yield lang, held.pop(lang)
                size[lang] = 0
    yield from held.items()


def _salt(lang: str) -> np.uint64:
    """Keeps the phrases of languages apart in hashes."""
    return np.uint64(xxhash.xxh64_intdigest(lang))


def _known(bits: np.ndarray, lang: str, hashes: np.ndarray) -> np.ndarray:
    at = (hashes + _salt(lang)) % np.uint64(FREQUENT_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _count_hashes(docs: DataFrame, n: int, known: np.ndarray, powers: tuple[Powers, Powers]) -> DataFrame:
    """How often each n-gram occurs, by hash, leaving out those with an infrequent part."""
    shorter = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        for lang, texts in _texts(batches):
            words = Words(texts, powers)
            at, hashes = words.grams(n)
            if n == 1:  # the language's words altogether, under the hash of no word
                hashes = np.r_[hashes, np.zeros(len(hashes), np.uint64)]
            else:
                begin, parts = words.grams(n - 1)
                frequent = np.zeros(len(words.starts), bool)
                frequent[begin] = _known(shorter.value, lang, parts)
                hashes = hashes[frequent[at] & frequent[at + 1]]
            keys, which = np.unique(np.r_[held[0], hashes + _salt(lang)], return_inverse=True)
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, which, np.r_[held[1], np.ones(len(hashes), np.int64)])
            held = [keys, counts]
            if len(keys) > HELD:
                yield pd.DataFrame({"hash": keys.view(np.int64), "count": counts})
                held = [keys[:0], counts[:0]]
        yield pd.DataFrame({"hash": held[0].view(np.int64), "count": held[1]})

    return docs.mapInPandas(count, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """The bits of all hashes in a table: FREQUENT_BITS, whatever its size."""
    at = F.col("hash").bitwiseAND(FREQUENT_BITS - 1) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros((FREQUENT_BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for row in parts.collect():
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _spell(docs: DataFrame, known: np.ndarray, longest: int, powers: tuple[Powers, Powers]) -> DataFrame:
    """How often each phrase with a known hash occurs, by its words: lang, phrase, count."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        table = lambda: pd.DataFrame([(*key, count) for key, count in held.items()], columns=["lang", "phrase", "count"])
        for lang, texts in _texts(batches):
            for phrase, count in Words(texts, powers).phrases(lambda hashes: _known(shared.value, lang, hashes), longest):
                held[lang, phrase] += count
            if len(held) > HELD:
                yield table()
                held.clear()
        yield table()

    found = docs.mapInPandas(spell, "lang string, phrase string, count long")
    return materialize(found.groupBy("lang", "phrase").agg(F.sum("count").alias("count")), label="phrases")


class _Table:
    """Counts of frequent phrases by hash; 0 for all others."""

    def __init__(self, frequent: DataFrame):
        rows = frequent.toArrow()
        keys = rows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], rows["count"].to_numpy()[order]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.counts[at], 0)


def _scored(words: Words, salt: np.uint64, table: _Table, longest: int, seen: set[int]) -> Iterator[tuple]:
    """Score, count, phrase, l, r, n and cut of each candidate in some texts that was not seen before."""
    n_words, total = len(words.starts), int(table(np.array([salt]))[0])
    counts, hashes = [np.zeros(n_words + 1, np.int64) for _ in range(longest + 2)], {}
    counts[0][:] = 1
    for n in range(1, longest + 1):
        at, found = words.grams(n)
        likely = (counts[n - 1][at] > 0) & (counts[n - 1][at + 1] > 0) if n > 1 else slice(None)
        at, found = at[likely], found[likely] + salt
        counts[n][at] = table(found)
        frequent = counts[n][at] > 0
        hashes[n] = at[frequent], found[frequent]
    for n in range(2, longest + 1):
        keys, first = np.unique(hashes[n][1], return_index=True)
        for key, at in zip(keys.tolist(), hashes[n][0][first].tolist()):
            a = int(counts[n][at])
            # Where a longer phrase is as frequent, it surrounds every occurrence, so one tells.
            if key in seen or a in (counts[n + 1][at], counts[n + 1][at - 1]):
                continue
            seen.add(key)
            parts = ((int(counts[k][at]), int(counts[n - k][at + k]), k) for k in range(1, n))
            score, k, l, r = min((1000 * a * total // (l * r), k, l, r) for l, r, k in parts)
            yield score, a, words.phrase(at, n), l, r, total, k


def _best_by_hash(docs: DataFrame, frequent: DataFrame, longest: int, top: int, powers: tuple[Powers, Powers]) -> DataFrame:
    """Each task's best phrases of each language, scored with counts by hash."""
    table = docs.sparkSession.sparkContext.broadcast(_Table(frequent))
    order = lambda row: (-row[0], -row[1], row[2])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[tuple]] = {}
        seen: set[int] = set()
        for lang, texts in _texts(batches):
            rows = held.get(lang, []) + list(_scored(Words(texts, powers), _salt(lang), table.value, longest, seen))
            held[lang] = sorted(rows, key=order)[:top]
        rows = [(lang, score, a, phrase.decode(), *rest) for lang, found in held.items() for score, a, phrase, *rest in found]
        yield pd.DataFrame(rows, columns=["lang", "score", "a", "phrase", "l", "r", "n", "cut"])

    return docs.mapInPandas(best, "lang string, score long, a long, phrase string, l long, r long, n long, cut int").distinct()


def _as_counted(docs: DataFrame, found: DataFrame, longest: int, powers: tuple[Powers, Powers]) -> bool:
    """Whether the counts of phrases and their parts are right when told apart by words."""
    size = F.size(F.split("phrase", " "))
    found = found.withColumn("size", size)
    parts = [("phrase", "a"), ("substring_index(phrase, ' ', cut)", "l"), ("substring_index(phrase, ' ', cut - size)", "r")]
    claims = F.explode(F.array(*(F.struct(F.expr(text).alias("phrase"), F.col(count).alias("claimed")) for text, count in parts)))
    claims = materialize(found.select("lang", claims.alias("of")).select("lang", "of.*").distinct(), label="claimed-counts")

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [Words([p.encode()], powers) for p in batch["phrase"]]
            keys = [w.grams(len(w.starts))[1][0] + _salt(lang) for w, lang in zip(rows, batch["lang"])]
            yield pd.DataFrame({"hash": np.array(keys, np.uint64).view(np.int64)})

    counted = _spell(docs, _bitmap(claims.mapInPandas(hashes, "hash long")), longest, powers)
    return claims.join(counted, ["lang", "phrase"], "left").where("not claimed <=> count").isEmpty()


def _best_by_words(docs: DataFrame, known: np.ndarray, longest: int, least: int, powers: tuple[Powers, Powers]) -> DataFrame:
    """All frequent phrases, counted and scored by their words."""
    words = F.size(F.split("phrase", " "))
    total = docs.select("lang", F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+")).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    counted = _spell(docs, known, longest, powers).where(F.col("count") >= least).join(total, "lang").withColumn("size", words)
    counted = materialize(counted, label="frequent-phrases")
    phrases = counted.where("size > 1")
    ends = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    within = phrases.where("size > 2").select("lang", ends.alias("phrase"), "count").distinct()
    whole = phrases.join(within, ["lang", "phrase", "count"], "left_anti")
    cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("first"), F.expr("substring_index(phrase, ' ', cut - size)").alias("rest")
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    wide = "cast({} as decimal(38, 0))".format
    score = F.expr(f"({wide(1000)} * {wide('count')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    best = cuts.groupBy("lang", "phrase", F.col("count").alias("a"), "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("of"))
    return best.select("lang", "phrase", "a", "n", "of.*")


def find_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's phrases of 2 to ``longest`` words that stand together most, of those found ``least`` times.

    Case of A to Z is ignored, and phrases do not reach across punctuation or lines. A
    phrase is cut in two where that explains it best; its score is 1000 times how much
    more often it occurs than its parts would meet by chance, rounded down. A phrase
    that only occurs within one longer phrase is left out. Null and empty texts have no
    words; rows without language belong to ``und``; repeated rows count again. An empty
    table gives no rows.

    Returns lang, rank (from 1), phrase, a (how often it occurs), l and r (how often
    its parts do), n (words of the language), score.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    powers = (Powers(_BYTE_BASE), Powers(_WORD_BASE))
    known, frequent = np.zeros(FREQUENT_BITS // 8, np.uint8), []
    for n in range(1, longest + 1):
        frequent.append(materialize(_count_hashes(docs, n, known, powers).where(F.col("count") >= least), label="frequent-hashes"))
        known = known | _bitmap(frequent[-1])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lambda best: best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    found = None
    if sum(table.count() for table in frequent) <= TABLE_ROWS:
        found = materialize(ranked(_best_by_hash(docs, reduce(DataFrame.union, frequent), longest, top, powers)), label="best-phrases")
    if found is None or not _as_counted(docs, found, longest, powers):
        found = ranked(_best_by_words(docs, known, longest, least, powers))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Collocations, fingerprints and whitened vectors against plain versions on odd rows.

All texts and vectors are made up for the test.
"""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from paymart.llm import collocations, queries, simhash, whitening


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---------------------------------------------------------------- collocations

TEXTS = [
    None, "", " \t ", "new york is new york", "New  York, new\tYORK city! york", "a a a a a a a", "b.c;b c b\nc b c", "É é É é. 日本 日本 日本",
    "in new york city hall " * 3, "the end of the line: the end of the day", ",.;", "x",
]


def plain_collocations(rows, longest, least, top):
    found, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i, j in combinations(range(len(p) + 1), 2) if a >= counts[p[i:j]] and j - i < len(p)}
        scored = []
        for p, a in phrases.items():
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return result


@pytest.mark.parametrize("least, top, rows_sent", [(2, 2000, 1 << 22), (3, 4, 1 << 22), (2, 2000, 0), (3, 4, 0)])
def test_collocations(spark, monkeypatch, least, top, rows_sent):
    monkeypatch.setattr(collocations, "TABLE_ROWS", rows_sent)
    rows = [("ab"[i % 2], t, 1, "h") for i, t in enumerate(TEXTS * 2)] + [(None, TEXTS[4], 2, "h")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string, count int, hash string").repartition(3)
    found = collocations.find_collocations(docs, 5, least, top)
    assert set(map(tuple, found.collect())) == plain_collocations([r[:2] for r in rows], 5, least, top)


def test_wrong_counts_are_noticed(spark):
    docs = spark.createDataFrame([("a", "x y x y z")], "lang string, text string")
    powers = (collocations.Powers(3), collocations.Powers(5))
    for a, right in ((2, True), (3, False)):
        found = spark.createDataFrame([("a", "x y", a, 2, 2, 1)], "lang string, phrase string, a long, l long, r long, cut int")
        assert collocations._as_counted(docs, found, 5, powers) == right


def test_phrases_with_clashing_hashes_are_told_apart():
    words = collocations.Words([t.encode() for t in TEXTS if t], (collocations.Powers(3), collocations.Powers(5)))
    known = lambda hashes: np.ones(len(hashes), bool)
    right = Counter(dict(words.phrases(known, 3)))
    words.hashes = words.hashes % np.uint64(2)
    assert len(right) > 20 and Counter(dict(words.phrases(known, 3))) == right


@given(st.lists(st.text(alphabet="aB .\t\néß,", max_size=12), max_size=5))
@settings(max_examples=50, deadline=None)
def test_words_of_many_texts(texts):
    words = collocations.Words([t.encode() for t in texts], (collocations.Powers(3), collocations.Powers(5)))
    wanted = [w for t in texts for p in re.split(r"[.,;:!?\x0A-\x0D]", lower(t)) for w in re.findall(r"[^\x20\x09]+", p)]
    assert [words.text[s:e].decode() for s, e in zip(words.starts, words.ends)] == wanted
    assert len(set(words.hashes.tolist())) == len(set(wanted))


# --------------------------------------------------------------------- simhash


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_copies(spark):
    base = [f"word{i % 83}x{i % 7}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "two words", " ".join(base * 60)]
    texts += [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 400, 40)]
    prints = [plain_fingerprint(t, 4) for t in texts]
    rows = [(i, t, "f", 1) for i, t in enumerate(texts)] + [(3, "one", "f", 1), (None, "one", "f", 1)]
    found = simhash.link_near(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, node int").repartition(3), 4, 4)
    group = plain_groups(prints, 4)
    assert len(set(group)) < len(texts) - 5
    wanted = Counter({(i, prints[i], group[i]): 1 for i in range(len(texts))}) + Counter([(3, prints[3], 3), (None, prints[3], 3)])
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found.collect()) == wanted


@pytest.mark.parametrize("listed", [simhash.LISTED, 3000])
@pytest.mark.parametrize("radius", [2, 4])
def test_shared_variants_connect_all_near_fingerprints(monkeypatch, listed, radius):
    monkeypatch.setattr(simhash, "LISTED", listed)
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**63, 6, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False))) for _ in range(60)]
    prints = np.unique([centres[i % 6] ^ f for i, f in enumerate(flips)])
    number = {int(p): i for i, p in enumerate(prints)}
    group = list(range(len(prints)))
    links = [tuple(number[int(p)] for p in pair) for pairs in simhash.shared_variants(prints, 0, 0, radius // 2) for pair in pairs]
    assert all((int(prints[a]) ^ int(prints[b])).bit_count() <= radius for a, b in links)
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups([int(p) for p in prints], radius)


# ------------------------------------------------------------------- whitening


def plain_whitened(vectors):
    x = np.array([[int(np.floor(256 * float(c))) for c in v] for v in vectors], object)
    fit = np.array(sorted(set(map(tuple, x))), object)
    n, sums = len(fit), fit.sum(0)
    centred = (fit * n - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    deviation = ((x * n - sums) ** 2).sum(1)
    return n, deviation, ((x * n - sums) / n).astype(float) @ axes[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_whitened_vectors(spark, scale):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(50, 6)) * [5, 3, 2, 1, 0.5, 0.2] * scale + 7 * scale).astype(np.float32).tolist()
    rows = [(i, v, i) for i, v in enumerate(vectors)] + [(3, vectors[3], 3), (None, vectors[4], 4)]
    odd = [(90, None, 0), (91, [None] * 6, 0), (92, [float("nan")] * 6, 0), (93, [float("-inf")] + [0.0] * 5, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").repartition(3)
    n, deviation, whitened, explained = plain_whitened([r[1] for r in rows])
    found = sorted(whitening.whiten(table).collect(), key=lambda r: (r["vec_id"] is None, r["vec_id"]))
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0]))
    assert [(r["vec_id"], r["n"], r["deviation"]) for r in found] == [(rows[i][0], n, d if d < 2**63 else None) for i, d in ((i, int(deviation[i])) for i in order)]
    for k in range(4):
        ours, plain = np.array([r["whitened"][k] for r in found]), whitened[order, k]
        assert min(abs(ours - plain).max(), abs(ours + plain).max()) < 1e-9
        assert found[0]["explained"][k] == pytest.approx(explained[k])
    assert found[0]["identity_error"] < 1e-9


def test_vectors_that_do_not_differ_have_no_scale(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0, 0.0])], "vec_id long, embedding array<double>")
    assert {tuple(r["whitened"]) for r in whitening.whiten(table).collect()} == {(None, None, None)}


# --------------------------------------------------------------------- queries

COLUMNS = {
    queries.phrase_collocations: "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint",
    queries.near_copies: "doc_id bigint, fingerprint string, component_id bigint",
    queries.whitened_embeddings: "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_queries_on_full_and_empty_tables(spark, data_root, scratch, query):
    found = query(spark, f"{data_root}/sf0.001")
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema) == COLUMNS[query]
    assert found.count() >= {queries.phrase_collocations: 0, queries.near_copies: 200, queries.whitened_embeddings: 2000}[query]
    for name in ("documents", "embeddings"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").where("false").write.parquet(f"{scratch}/{name}.parquet")
    assert query(spark, scratch).collect() == []

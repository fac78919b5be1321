"""Corpus operators against plain versions of themselves on small tables.

All texts are made up for the test, personal data included.
"""

import io
import itertools
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paymart.llm import (
    components, exact_dedup, licences, mixing, packing, personal_data, quality, sharding, similarity_join, token_counts, token_files,
)
from paymart.llm import rows as decisions
from paymart.llm.tokens import encoder, tokenizer_path

COLUMNS = "doc_id long, text string, source string, size long, kept boolean, words string, `group` long, digest string"
LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(30_000))
BASE = [f"word{i}" for i in range(60)]
NEAR = [" ".join([*BASE[:k], f"other{k}", *BASE[k + 1 :]]) for k in range(0, 60, 20)]
TEXTS = [
    None, "", " \n\t ", "one", "Two words", LONG, LONG + " end", *NEAR, " ".join(BASE), " ".join(BASE).upper(),
    "MIT License. The mit license", "under the GNU General Public License, version 3.", "Apache  License",
    "a b c a b c a b c\nx\nx\n\nx", "é É ß 日本 %% & <b>", "mail a.b@c.org or 4539 1488 0343 6467, +49 (30) 123456 at 10.0.0.255",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: missing and repeated ids, repeated rows, and columns named like the operators' own."""
    rows = [(i, t, "ab"[i % 2], 1, True, "w", 2, "d") for i, t in enumerate(TEXTS)]
    rows += [rows[4], rows[4], (None, "one", None, 1, True, "w", 2, "d"), (3, "quite another text", "a", 1, True, "w", 2, "d")]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


OPERATORS = [
    licences.scan_licences, exact_dedup.find_copies, token_counts.count_tokens, quality.judge, packing.pack_documents,
    mixing.mix_sources, sharding.assign_shards, similarity_join.link_similar, personal_data.find_personal_data, token_files.tokenize_to_files,
]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_empty_table_gives_no_rows(docs, operator):
    assert operator(docs.where("false")).collect() == []


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_licences(docs, rows):
    wanted = Counter()
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [
            (i, label) for label, phrase in (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
            for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        wanted[doc_id, len(words), tuple(sorted(places))] += 1
    found = licences.scan_licences(docs).collect()
    base = lambda r: tuple(sorted((m["start"], m["label"]) for m in r["matches"] if m["base"]))
    assert Counter((r["doc_id"], r["n_words"], base(r)) for r in found) == wanted
    assert "gpl-3.0" in {m["label"] for r in found for m in r["matches"]}


def test_licence_notices_with_changed_words(spark):
    """Any word outside the mandatory phrase may be changed, or another put in; one of the phrase may not."""
    loose = tuple(n for n in licences.NOTICES if n.phrase)
    texts, wanted = [], []
    for notice in loose:
        phrase = range(notice.required_at, notice.required_at + len(notice.required))
        for k in range(len(notice.words)):
            texts.append(" ".join(["So:", *notice.words[:k], "changed", *notice.words[k + 1 :]]))
            wanted.append((notice, k not in phrase))
        texts.append(" ".join([notice.words[0], "new", *notice.words[1:]]).upper())
        wanted.append((notice, 0 not in phrase))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: {m["label"] for m in r["matches"]} for r in licences.scan_licences(docs, loose).collect()}
    assert [n.label in found[i] for i, (n, _) in enumerate(wanted)] == [kept for _, kept in wanted]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.char_length(text).cast("string")], ids=["sha256", "clashing"])
def test_copies(docs, rows, digest):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower(text)].append(doc_id)
    wanted = Counter()
    for doc_id, text in rows:
        ids = groups[lower(text)]
        keep = max((i for i in ids if i is not None), default=None)
        wanted[doc_id, keep, len(ids), keep is None or doc_id == keep] += 1
    found = exact_dedup.find_copies(docs, digest).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found) == wanted


def test_copies_of_earlier_deliveries(spark, docs, tmp_path):
    def known(delivered, number, **options):
        found = exact_dedup.find_known(delivered, f"file:{tmp_path}/a + b{len(options)}", number, **options).collect()
        return Counter((r["doc_id"], r["keep_id"], r["keep_delivery"]) for r in found)

    def delivery(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    assert known(docs, 1) == {}
    assert known(docs.where("false"), 2) == {}
    second = delivery((50, "ONE"), (50, "ONE"), (51, None), (52, "new"), (None, "new"), (53, "É é ß 日本"), (54, LONG))
    wanted = {(50, 3, 1): 2, (51, 1, 1): 1, (54, 5, 1): 1}
    assert known(second, 3) == wanted
    assert known(second, 3) == wanted  # given again after a stop
    assert known(delivery((1, "New"), (2, "one"), (3, "newer")), 4) == {(1, 52, 3): 1, (2, 3, 1): 1}

    by_length = {"digest": lambda text: F.char_length(text).cast("string")}
    assert known(delivery((1, "one")), 1, **by_length) == {}
    assert known(delivery((2, "new"), (3, "One")), 2, **by_length) == {(3, 1, 1): 1}


def test_quality_measures(docs, rows):
    wanted = Counter()
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\f")]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        wanted[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)] += 1
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r[n] for n in names) for r in quality.judge(docs).collect()) == wanted


def letters(i, n):
    """Words that only document ``i`` has."""
    return " ".join(f"{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[k % 10] * (1 + k // 10)}" for k in range(n))


def kept_of(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    return {r["doc_id"]: r["text"] for r in quality.clean(docs).collect()}


def test_pages_of_a_menu_are_depleted(spark):
    menu = "menu\n" + "\n".join(letters(90 + k, 20) for k in range(4))
    rows = [(i, f"{menu}\nunique {i}", "site") for i in range(80)] + [(100 + i, f"{menu}\n{letters(i, 130)}", "site") for i in range(5)]
    rows += [(200 + i, letters(7, 60), "site") for i in range(90)]  # many copies of one text are no boilerplate
    kept = kept_of(spark, rows)
    whole = [i for i, text in kept.items() if "menu" in text]  # the one page that keeps the menu
    assert len(whole) == 1 and set(kept) == {*range(100, 105), *range(200, 290), *whole}


def test_short_menu_lines_that_stand_together_are_removed(spark):
    menu = "Home\n\nLatest news 12\nAbout us\nContact form\nTerms of use\n Privacy"
    rows = [(i, f"{menu.replace('12', str(i))}\n{letters(i, 60)}\nAbout us", "site") for i in range(9)]
    kept = kept_of(spark, rows)
    assert set(kept) == set(range(9))
    assert sorted(kept.values(), key=len)[:8] == sorted((f"\n{letters(i, 60)}\nAbout us" for i in kept if "Home" not in kept[i]), key=len)


@pytest.mark.parametrize("n", [5, 60, 400])
def test_code_keeps_its_short_lines(spark, n):
    code = lambda i: "\n".join(f"if ({' '.join(letters(i, 72).split()[6 * k :][:6])}) {{\n    return 0;\n}}\n}}" for k in range(12))
    rows = [(i, code(i), "code") for i in range(n)]
    assert kept_of(spark, rows) == {i: text for i, text, _ in rows}


def test_one_of_many_near_copies_stays(spark):
    article = [letters(k, 12) for k in range(20)]
    rows = [(i, "\n".join([*article[: i % 20], f"{article[i % 20]} {letters(i, 3)}", *article[i % 20 + 1 :]]), "news") for i in range(60)]
    rows += [(100 + i, letters(30 + i, 60), "news") for i in range(10)]
    kept = kept_of(spark, rows)
    assert set(range(100, 110)) < set(kept) and [kept[i] for i in kept if i < 100] == [t for i, t, _ in rows if i in kept and i < 100]
    assert len([i for i in kept if i < 100]) == 1


def test_cleaned_rows_keep_their_columns(spark):
    line = "This line stands on every page of the site, whatever else"
    rows = [(i, f"{line} {i}\n{letters(i, 60)}", "site", 0) for i in range(9)]
    rows += [(9, letters(9, 60), "site", 5), (9, letters(9, 60), "site", 5), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int").repartition(3)
    found = quality.clean(docs)
    cut = [r for r in found.collect() if r["n_chars"] not in (0, 5)]
    assert found.columns == docs.columns and found.count() == len(rows) and len(cut) >= 8
    assert all(r["text"] == letters(r["doc_id"], 60) and r["n_chars"] == len(r["text"]) for r in cut)


def test_frequent_passages_count_on_hosts_of_any_size(spark):
    own = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    text = F.when(F.col("id") < 66, F.concat(F.lit("this menu is on every single page of the whole site\n"), own)).otherwise(own)
    host = F.when(F.col("id") < 6, "small").otherwise("large")
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), host.alias("source"))
    found = {r["doc_id"]: r["boilerplate_words"] for r in quality.boilerplate_lines(docs).collect()}
    assert set(found.values()) == {11} and len(found) == 64 and len([i for i in found if i < 6]) == 5


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (5 + i % 40), None if i % 9 == 0 else f"s{i % 4}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.mix_sources(docs).collect()
    taken, target = Counter(), {}
    for r in first:
        assert r["taken"] <= 3 * r["size"]
        taken[r["sources"][0]] += r["taken"]
        target[r["sources"][0]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 40 for s in target), (taken, target)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {(r["doc_id"], r["copies"]) for r in first} == {(r["doc_id"], r["copies"]) for r in again}


def test_overlapping_sources_share_documents_before_repeating():
    patterns = {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert mixing.route(patterns, {"a": 15, "b": 15}, 3) == {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert sum(mixing.route(patterns, {"a": 30, "b": 0}, 3).values()) == 30
    assert mixing.share_targets({"a": 1, "b": 99}, (5, 2), 3) == {"a": 3.0, "b": 97.0}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1000])
def test_permutation_is_a_bijection(spark, n):
    places = spark.range(n).select(sharding.permuted(F.col("id"), F.lit(n).cast("long"), 5)).collect()
    assert sorted(r[0] for r in places) == list(range(n))


def test_shards(docs, rows):
    found = sharding.assign_shards(docs).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 8
    wanted = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == wanted
    assert Counter(found) == Counter(sharding.assign_shards(docs.repartition(5)).collect())


def grams(text, n):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize("block, shared", [(similarity_join.BLOCK, similarity_join.SHARED), (4, 2), (4, 0)])
def test_similar_documents(spark, monkeypatch, block, shared):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    monkeypatch.setattr(similarity_join, "SHARED", shared)
    texts = [None, "", "a b", "A  b", "a b c", *NEAR, " ".join(BASE), LONG, LONG + " end"]
    texts += [" ".join([*BASE[:k], *(["new"] * (k % 9)), *BASE[k:]]) for k in range(3, 57, 3)]
    sets = [grams(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.link_similar(docs, 3, 80).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent, size", [(90, 9), (80, 4), (50, 1)])
def test_small_sets_link_to_those_with_one_more(spark, percent, size):
    shorter = [" ".join(BASE[k : k + size + 2]) for k in (0, 30)]
    texts = [shorter[0], shorter[0] + " more", shorter[1], "more " + shorter[1], " ".join(BASE[15 : 15 + size + 1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in similarity_join.link_similar(docs, 3, percent).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


@pytest.mark.parametrize("strangers", [0, 3])
def test_work_for_a_large_family_grows_with_its_members(spark, monkeypatch, strangers):
    monkeypatch.setattr(similarity_join, "BLOCK", 20)
    monkeypatch.setattr(similarity_join, "SHARED", 4)
    size, compared = 1000, spark.sparkContext.accumulator(0)

    def compare(run):
        compared.add(len(run["node"]))
        kind = run["node"] < strangers  # the first ones are linked to each other only
        return lambda k, rest: kind[rest] == kind[k]

    rows = spark.range(size).select(F.lit(7).cast("long").alias("key"), F.col("id").alias("node"), F.lit(size).alias("size"))
    links = similarity_join._link_members(rows, "key", compare)
    found = Counter(r["root"] for r in components.connected_components(links).collect())
    assert sorted(found.values()) == [n for n in (strangers, size - strangers) if n]
    assert compared.value < 4 * size  # all pairs of blocks would hold 50 times as many rows


@pytest.mark.parametrize("small", [0, components.SMALL_ROWS])
def test_components_of_a_long_chain(spark, monkeypatch, small):
    monkeypatch.setattr(components, "SMALL_ROWS", small)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 102), (102, 101), (5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 101, 102)}


def test_personal_data(docs, rows):
    by_id = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    text = TEXTS[-1]
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in by_id[len(TEXTS) - 1]] == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"), ("phone", "+49 (30) 123456"),
    ]
    assert [s.kind for s in personal_data.find_spans("IBAN DE89 3704 0044 0532 0130 00")] == ["iban"]


def test_account_numbers_end_at_their_countrys_length():
    # Account numbers from public examples of the format; the texts around them are made up for the test.
    belgian, spanish, german = "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00"
    for text, wanted in {
        f"IBAN {belgian} BIC GKCCBEBB": [belgian],
        f"{spanish} 2024 {belgian} {belgian} EUR": [spanish, belgian, belgian],
        f"REF AB12 CDEF 1234 {belgian}, {german} BIC": [belgian, german],
        f"BE68539007547034 BIC, {belgian}": ["BE68539007547034", belgian],
        f"BE68539007547034BIC {belgian}1": [],
    }.items():
        assert [text[s.start : s.end] for s in personal_data.find_spans(text) if s.kind == "iban"] == wanted


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab1@.-_% ", max_size=30))
def test_emails_are_those_of_one_pattern(text):
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    assert list(personal_data._emails(text)) == [m.span() for m in re.finditer(pattern, text)]


def plain_ids(text):
    return encoder(tokenizer_path())._tokenizer.encode(text or "", add_special_tokens=False).ids


SCRAPS = st.lists(st.sampled_from(["a", " the", " ", "\n", ".", ",", "'", "'s", "é", "日", "1", "²", "\t", "Word", "<|endoftext|>", "\0", "!"]), max_size=20)


@settings(max_examples=300, deadline=None)
@given(SCRAPS.map("".join))
def test_encoder_gives_the_tokenizers_ids(text):
    assert encoder(tokenizer_path()).encode([text])[0].tolist() == plain_ids(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(SCRAPS, min_size=1, max_size=60).map(lambda x: " ".join("".join(s) for s in x)), st.data())
def test_counts_follow_edits(text, data):
    token_counts_leaf, token_counts.LEAF = token_counts.LEAF, 8
    try:
        encode = encoder(tokenizer_path())
        tree = token_counts.TokenTree.of(text, encode)
        for _ in range(4):
            start = data.draw(st.integers(0, len(text)))
            end = data.draw(st.integers(start, len(text)))
            new = "".join(data.draw(SCRAPS))
            wanted = text[:start] + new + text[end:]
            text, _ = tree.replace(text, (start, end, new), encode)
            assert text == wanted and tree.total == len(plain_ids(text)) and sum(tree.leaves()[0]) == len(text)
    finally:
        token_counts.LEAF = token_counts_leaf


def test_packing_uses_every_id_once(docs, rows):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r["doc_id"], r["doc_tokens"]].append((r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [0, *itertools.accumulate(p[1] for p in parts)][:-1]
        assert sum(p[1] for p in parts) <= 1024
    wanted = {(d, len(ids)): ids for d, t in rows for ids in [[*plain_ids(t), 0]]}
    copies = Counter((d, len(plain_ids(t)) + 1) for d, t in rows)
    assert set(pieces) == set(wanted)
    for key, parts in pieces.items():
        assert sum(p[1] for p in parts) == key[1] * copies[key]
        assert all(zlib.crc32(np.array(wanted[key][a : a + n], "<u4").tobytes()) == crc for a, n, crc in parts)


def test_python_workers_keep_no_words_after_encoding(spark):
    path = tokenizer_path()
    tasks = spark.range(0, 64, numPartitions=64)

    def encode(batches):
        for batch in batches:
            encoder(path).encode(["some words"])
            yield batch

    def held(batches):
        for batch in batches:
            yield batch.assign(id=encoder.cache_info().currsize)

    tasks.mapInPandas(encode, "id long").collect()
    assert {r["id"] for r in tasks.mapInPandas(held, "id long").collect()} == {1}
    packing.document_frequency(tasks.select(F.lit(b"\1\0").alias("rest")), np.dtype("<u2"))
    assert {r["id"] for r in tasks.mapInPandas(held, "id long").collect()} == {0}


def test_related_documents_meet_from_the_whole_corpus(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCS", 64)
    random = np.random.default_rng(1)
    words = [f"{a}{b}{c}" for a in ("stone", "river", "cloud", "tiger") for b in ("land", "fall", "wood", "light") for c in ("er", "ing", "ed", "s")]
    known = [w for w in (f" {chr(97 + a)}{chr(97 + b)}{chr(97 + c)}" for a in range(26) for b in range(26) for c in range(26))]
    topics = [random.choice(known, 40) for _ in range(300)]
    texts = ["".join([*random.choice(topics[i % 300], 60), *(" " + w for w in random.choice(words, 30))]) for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    together = defaultdict(set)
    for r in packing.pack_documents(docs).collect():
        together[r["sequence_id"]].add(r["doc_id"])
    met = {a for ids in together.values() for a in ids if any(a != b and a % 300 == b % 300 for b in ids)}
    assert len(met) > 800


def test_token_files_in_order(docs, rows):
    found = sorted((r["start"], r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in token_files.tokenize_to_files(docs, partitions=4).collect())
    ids = [(d, [*plain_ids(t), 2]) for d, t in rows]
    assert Counter(f[1:] for f in found) == Counter((d, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for d, x in ids)
    assert [f[0] for f in found] == [0, *itertools.accumulate(f[2] for f in found)][:-1]
    assert [f[1] for f in found] == sorted((d for d, _ in ids), key=lambda d: (d is not None, d or 0))


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_packed_blocks_round_trip(bits, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    made = np.random.default_rng(bits).integers(0, 2**bits, 500, dtype=np.uint64).astype(np.uint32)
    out = io.BytesIO()
    out.close, data = lambda: None, np.split(made, [3, 3, 200, 470])
    writer = token_files.TokenFileWriter(out, bits)
    for k, ids in enumerate(data):
        writer.add(None if k == 1 else k, ids)
    writer.close()
    stored = token_files.TokenFile(out, len(out.getvalue()))
    assert [(d, x.tolist()) for d, x in stored.documents()] == [(None if k == 1 else k, x.tolist()) for k, x in enumerate(data)]
    assert stored.ids(60, 131).tolist() == made[60:131].tolist()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_only_documents_with_a_decision_are_shuffled(spark, monkeypatch, how):
    rows_of = [(None if i % 50 == 0 else i, f"text {i}") for i in range(1000)]
    docs = spark.createDataFrame(rows_of, "doc_id long, text string")
    decided = docs.where("doc_id is null or doc_id < 20").select("doc_id", decisions.text_key().alias("text_key"), F.lit(1).alias("__mark"))
    expected = sorted(map(str, decisions.join_decision(docs, decided, how).collect()))
    monkeypatch.setattr(decisions, "SMALL_ROWS", 0)
    assert sorted(map(str, decisions.join_decision(docs, decided, how).collect())) == expected
    marked = decisions.mark_possible(docs, decisions.text_key(), decided, F.col("text_key"))
    assert 39 <= marked.where("__possible").count() < 60

"""Phrases, ranked search and vector search against SQL and brute-force versions, odd rows included."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casebook.llm import lexical_search, phrases, vector_search
from oracle import assert_same_rows

SYLLABLES = ["ba", "ko", "ti", "Re", "lu", "né", "st"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up documents: copies, null, blank, marks without words, one long one, and odd white space."""
    pick = random.Random(8)
    word = lambda: "".join(pick.choices(SYLLABLES, k=pick.randint(1, 2)))
    own = [" ".join(word() + pick.choice(["", "", "", ".", ",", "\n"]) for _ in range(pick.randint(1, 80))) for _ in range(60)]
    return [*own, own[3], own[3], None, None, "", " \t", "?!.", "one", "ba ba ba ba  ba\tba", " ".join(word() for _ in range(5000)), "▁ 😀\x00 ba"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (phrases.document_collocations, phrases.DOCUMENT_COLLOCATIONS_SQL),
        (lexical_search.benchmark_rankings, lexical_search.BENCHMARK_RANKINGS_SQL),
        (vector_search.nearest_embeddings, vector_search.NEAREST_EMBEDDINGS_SQL),
    ],
)
def test_matches_sql(spark, data_dir, dataset, query, sql):
    root = f"{data_dir}/{dataset}"
    assert_same_rows(query(spark, root), sql, root)


def expected_counts(rows, max_words):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for n in range(1, max_words + 1):
                for i in range(len(found) - n + 1):
                    counts[lang or "und", " ".join(found[i : i + n])] += 1
    return counts, words


@pytest.mark.parametrize("key_bits", [phrases.KEY_BITS, 7])
def test_phrase_counts_with_shared_fingerprints(spark, texts, key_bits, monkeypatch):
    monkeypatch.setattr(phrases, "RECOUNTED", 50)
    rows = [(i, "xy" if i % 3 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    counts, words = expected_counts([r[1:] for r in rows], 4)
    found = {(r.lang, r.phrase): r.a for r in phrases.phrase_counts(docs, max_words=4, min_count=4, key_bits=key_bits).collect()}
    want = {k: a for k, a in counts.items() if a >= 4} | {(lang, ""): n for lang, n in words.items()}
    assert found == want


def test_collocations(spark, texts):
    rows = [(None, "xy", t, "extra") for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, phrase string")
    counts, words = expected_counts([r[1:3] for r in rows], 3)
    candidates = {p: a for (_, p), a in counts.items() if " " in p and a >= 3}
    want = []
    for phrase, a in candidates.items():
        w = phrase.split(" ")
        cuts = [(counts["xy", " ".join(w[:k])], counts["xy", " ".join(w[k:])], k) for k in range(1, len(w))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for l, r, k in cuts)
        if not any(f" {phrase} " in f" {other} " and len(other) > len(phrase) and 100 * b >= 50 * a for other, b in candidates.items()):
            want.append((-score, -a, phrase.encode(), (phrase, a, l, r, words["xy"], score)))
    found = phrases.collocations(docs, min_count=3, top=20).orderBy("rank").collect()
    assert [tuple(r)[2:] for r in found] == [w[3] for w in sorted(want)[:20]]
    assert [r.rank for r in found] == list(range(1, 21))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert phrases.collocations(docs).collect() == []
    assert lexical_search.rank_documents(docs, items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
    assert vector_search.nearest_vectors(vectors, vectors).collect() == []


@pytest.mark.parametrize("item_bytes", [1 << 20, 200])
def test_rankings(spark, texts, item_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 100)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 2)
    monkeypatch.setattr(lexical_search, "SUMMARY_CELLS", 64)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    items = [(str(i), " ".join(split(t)[:30])) for i, t in enumerate(texts[:12])] + [("0", "one"), ("none", "?"), ("null", None), (None, "ba")]
    docs = [(i, Counter(split(t))) for i, t in enumerate(texts)]
    docs = [(i, c) for i, c in docs if c]
    n_docs, n_terms = len(docs), sum(c.total() for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    asked = defaultdict(set)
    for name, text in items:
        asked[name] |= set(split(text))
    want = set()
    for name, terms in asked.items():
        scored = []
        for i, counts in docs:
            length = 50 + 50 * counts.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 20 * length)) for t in terms if counts[t])
            scored += [(-score, i)] if score else []
        if name is not None:
            want |= {(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:7], 1)}
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    found = lexical_search.rank_documents(
        spark.createDataFrame(rows, "doc_id long, text string, score string"),
        spark.createDataFrame(items, "item_id string, text string"), k=7, item_bytes=item_bytes,
    )
    assert {tuple(r) for r in found.collect()} == want


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS_AT_ONCE", 7)
    monkeypatch.setattr(vector_search, "HELD_COMPONENTS", 60)
    pick = random.Random(3)
    rows = {i: [pick.choice([0.0, 0.5, -0.25, pick.uniform(-1, 1)]) for _ in range(5)] for i in range(40)}
    rows |= {40: rows[3], 41: rows[3], 42: [], 43: [0.5], 44: [0.0] * 5, 45: [1e12] * 5, 46: [-1e17, 0.0, 0.0, 0.0, 1.0], 47: [1.0] * 9}
    odd = {50: None, 51: [0.1, None], 52: [0.1, math.nan], 53: [math.inf], None: [1.0]}
    table = spark.createDataFrame(list((rows | odd).items()), "vec_id long, embedding array<double>").repartition(2)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows.items()}
    want = set()
    for q in whole:
        scores = {i: sum(a * b for a, b in zip(whole[q], v)) for i, v in whole.items() if i != q}
        held = {i: min(max(s, -(1 << 63)), (1 << 63) - 1) for i, s in scores.items()}
        want |= {(q, rank, i, held[i]) for rank, i in enumerate(sorted(held, key=lambda i: (-held[i], i))[:6], 1)}
    found = vector_search.nearest_vectors(table.withColumn("score", F.lit("extra")), table, k=6)
    assert {tuple(r) for r in found.collect()} == want

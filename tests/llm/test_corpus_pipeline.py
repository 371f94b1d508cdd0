"""The cleaning pipeline on small made-up tables: planted copies and passages go, clean documents stay."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casebook.llm import simhash

WORDS = "river stone garden window letter morning market bridge winter teacher story engine harbour village".split()
# Names that the operators use for working columns of their own.
CLASHING = ["row", "order", "hash", "score", "fingerprint", "component_id", "hit", "items", "ids", "place", "group_size", "a.b"]


def prose(pick: random.Random, words: int) -> str:
    return " ".join("".join([pick.choice(WORDS), pick.choice(["", "s", "ing"])]) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def planted():
    """Documents by id: good prose below 100, noise from 100, planted cases from 200."""
    pick = random.Random(3)
    texts = {i: prose(pick, pick.randint(150, 250)) for i in range(60)}
    texts |= {i: " ".join("".join(pick.choices("#$%&*=~0123456789XQZ", k=9)) for _ in range(80)) for i in range(100, 160)}
    texts[200] = texts[0]
    near = next(t for w in WORDS if simhash.fingerprint(t := texts[1] + " " + w) != simhash.fingerprint(texts[1])
                and (simhash.fingerprint(t) ^ simhash.fingerprint(texts[1])).bit_count() <= 2)
    texts[201] = near
    passage = prose(pick, 12)
    texts[202] = f"{prose(pick, 100)} {passage} {prose(pick, 100)}"
    return texts, passage


def store(spark, folder, texts, passage):
    rows = [(i, t, None) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.select("*", *[F.col("doc_id").cast("string").alias(c) for c in CLASHING])
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100)) for i, _ in texts if i is not None and i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", passage), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path, planted):
    texts, passage = planted
    store(spark, tmp_path, [*texts.items()], passage)
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of equal texts the largest id stays, of near copies the smallest.
    assert sorted(r.doc_id for r in kept) == [*range(1, 60), 200]
    assert all(r.n_pieces == len(r.ids) > 0 for r in kept)


def test_stages_keep_the_columns_and_take_odd_rows(spark, tmp_path, planted):
    texts, passage = planted
    odd = [*texts.items(), (None, None), (None, texts[2]), (300, None), (301, ""), (301, ""), (302, " "), (3, texts[3])]
    docs = store(spark, tmp_path, odd, passage)
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            found = stage(spark, rows, str(tmp_path))
            ids = {r.doc_id for r in found.select("doc_id").collect()}
            assert ids <= {i for i, _ in odd}
            assert name == "pieces" or found.columns == docs.columns
            if rows is docs:
                assert {*range(4, 60)} <= ids, name
            else:
                assert not ids

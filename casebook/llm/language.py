"""Identifies the language of texts: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.folds import in_fold, sample_share

UNKNOWN = "und"
# Bounds of the model: documents learned from per language, and words and n-grams kept per language.
SAMPLE_DOCUMENTS = 1500
MODEL_WORDS = 20_000
MODEL_GRAMS = 10_000
LONGEST_GRAM = 4
# Words whose scores a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
TEXTS_AT_ONCE = 500
# A text's certainty rests on its average word, counted as at most so many words.
EVIDENCE_WORDS = 10

_LETTERS = re.compile(r"[^\W\d_]+")


def _words(text: str) -> Iterator[str]:
    """Runs of letters; signs such as ½ or ² are none."""
    for run in _LETTERS.findall(text):
        if run.isalpha():
            yield run
        else:
            yield from "".join(c if c.isalpha() else " " for c in run).split()


class LanguageModel(NamedTuple):
    """Rows of ``scores``, log frequencies in a column per language, for words and for n-grams."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def word_rows(self, word: str) -> list[int]:
        """The row of ``word`` if it is known, else those of its longest known n-grams."""
        if word in self.words:
            return [self.words[word]]
        padded = f" {word} "
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            found = [self.grams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in self.grams]
            if found:
                return found
        return []

    def token_scores(self, tokens: list[str]) -> np.ndarray:
        """Each token's summed scores over its words, then its number of words."""
        rows, owner, share = [], [], []
        total = np.zeros((len(tokens), len(self.languages) + 1))
        for i, token in enumerate(tokens):
            for word in _words(token.lower()):
                found = self.word_rows(word)
                rows += found
                owner += [i] * len(found)
                share += [1 / len(found)] * len(found) if found else []
                total[i, -1] += 1
        if rows:
            weighted = self.scores[rows] * np.array(share)[:, None]
            for language in range(len(self.languages)):
                total[:, language] = np.bincount(owner, weighted[:, language], len(tokens))
        return total


def _term_counts(sample: DataFrame) -> DataFrame:
    """How often each language has each term; ``size`` is an n-gram's length, and 0 for whole words."""
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    padded = F.concat(F.lit(" "), "word", F.lit(" "))

    def grams(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(padded) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.struct(F.lit(size).alias("size"), F.substring(padded, i, F.lit(size)).alias("term")))

    whole = F.array(F.struct(F.lit(0).alias("size"), F.col("word").alias("term")))
    terms = F.flatten(F.array(whole, *[grams(size) for size in range(1, LONGEST_GRAM + 1)]))
    return words.select("lang", F.explode(terms).alias("t"), "n").groupBy("lang", "t.size", "t.term").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from ``docs`` with ``text`` and ``lang``.

    About ``sample_documents`` documents of each language are read, chosen by
    a hash of their ids and texts, so copies are as likely as other documents.
    Rows without text or language teach nothing, and languages whose texts hold
    no letters are left out. The terms are counted in Spark and the most
    frequent ones kept, so the model's size depends on the number of languages
    only.

    A term's score is the log of its share in the language plus a floor that
    all languages have in common, so little text gives no language an edge.
    """
    usable = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    rows = F.coalesce(*[F.when(F.col("lang") == x, F.lit(float(n))) for x, n in sizes.items()])
    counts = _term_counts(usable.filter(sample_share(rows, sample_documents, F.col("doc_id"), F.col("text")))).persist()
    # Terms of one length compete with each other only, so each length is normalised by itself.
    totals = {(r.lang, r.size): r.total for r in counts.groupBy("lang", "size").agg((F.sum("n") + F.count(F.lit(1))).alias("total")).collect()}
    languages = sorted({lang for lang, _ in totals})
    if not languages:
        counts.unpersist()
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    floors = {size: 0.5 / max(n for (_, own), n in totals.items() if own == size) for _, size in totals}
    rank = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "term"))
    most = F.when(F.col("size") == 0, MODEL_WORDS).otherwise(MODEL_GRAMS)
    frequent = counts.withColumn("rank", rank).filter(F.col("rank") <= most).select("size", "term").distinct()
    place = {x: i for i, x in enumerate(languages)}
    found: dict[tuple[int, str], np.ndarray] = {}
    for r in counts.join(frequent, ["size", "term"]).collect():
        found.setdefault((r.size, r.term), np.zeros(len(languages)))[place[r.lang]] += r.n
    counts.unpersist()
    scores = [np.log(n / [totals.get((x, size), 1.0) for x in languages] + floors[size]) for (size, _), n in found.items()]
    return LanguageModel(
        languages,
        {term: row for row, (size, term) in enumerate(found) if not size},
        {term: row for row, (size, term) in enumerate(found) if size},
        np.array(scores).reshape(-1, len(languages)),
    )


def _decide(doc_ids: pa.Array, totals: np.ndarray, languages: list[str]) -> pa.RecordBatch:
    """The likeliest language for each row of ``totals``, and its probability among all."""
    n_words = totals[:, -1]
    known = n_words > 0 if languages else np.zeros(len(totals), bool)
    names, scores = np.full(len(totals), UNKNOWN, object), np.zeros(len(totals))
    if known.any():
        mean = totals[known, :-1] * (np.minimum(n_words, EVIDENCE_WORDS) / np.maximum(n_words, 1))[known, None]
        share = np.exp(mean - mean.max(axis=1, keepdims=True))
        names[known] = np.array(languages, object)[share.argmax(axis=1)]
        scores[known] = 1 / share.sum(axis=1)
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for the whole text of each document.

    Texts that are null or hold no letter are ``und`` with score 0, as is
    every text when the model has learned no language. Ties go to the language
    that comes first by name. Repeated rows each get their own row.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        known: dict[str, int] = {}
        table = np.zeros((0, len(languages) + 1))
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(i, TEXTS_AT_ONCE)
                texts = [(text or "").split() for text in some.column(1).to_pylist()]
                if len(known) > REMEMBERED_WORDS:
                    known, table = {}, table[:0]
                fresh = list(set().union(*texts).difference(known))
                known.update(zip(fresh, range(len(table), len(table) + len(fresh))))
                table = np.concatenate([table, shared.value.token_scores(fresh)])
                totals = np.array([table[[known[t] for t in tokens]].sum(axis=0) if tokens else table[:0].sum(axis=0) for tokens in texts])
                yield _decide(some.column(0), totals, languages)

    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out() -> Column:
    """The quarter of the documents that the registered run doesn't learn from."""
    return in_fold(4, 2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    predicted = predict_languages(docs, fit_languages(docs.filter(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

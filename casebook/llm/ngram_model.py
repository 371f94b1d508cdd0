"""Scores texts with an interpolated modified Kneser-Ney model of three words.

Runs of three words are counted over all training documents. A word's
probability after two others is its discounted count there, plus the discounted
mass times its probability after the nearer word alone. That one rests on the
number of distinct words before each word pair, and is in turn interpolated
with the word's share of all distinct pairs, and this with one equal share for
each known word and one for all unknown words. The discounts depend on whether
a count is one, two or more.

The triples are counted in eight parts by their middle word, one part after the
other, and the shuffle files of a part are deleted before the next. All that
follows two words, and all that comes before two words, is then in one part.

A word is known by 64 hash bits where words are counted alone, and by 42 of
them within pairs and triples. Words that agree in those 42 bits share their
pairs: about one in 100,000 words among 50 million distinct ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.folds import in_fold
from casebook.llm.hash_tables import KEYED, MappedSums, group_keys, keyed_rows, pick_rows, shards_in_file, store_sums, sum_by_key
from casebook.llm.store import open_store, released_shuffles, use_small_batches
from casebook.llm.wordhash import byte_table, find_words, mix, text_slices
from casebook.session import shared_dir
from casebook.sources.store import new_folder

# Bytes of training text for each shard of the model's tables.
SHARD_BYTES = 2 << 20
# Bytes of text whose tokens are counted or looked up together, and of the slices whose words
# are found one after the other, which the processor's cache can hold.
BYTES_AT_ONCE = 8 << 20
CACHED_BYTES = 1 << 16

_WORDS = byte_table(b" \t\n\v\f\r")
_START, _END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
# A word within pairs and triples is known by the leading 42 bits of its hash.
_CUT, _PART = np.uint64(22), np.uint64(20)
_PART_BITS, _WORD_BITS = np.uint64((1 << 20) - 1), np.uint64((1 << 42) - 1)
# Leading bits of the middle word that tell the parts which are counted one after the other.
_PART_OF, _PARTS = np.uint64(61), 8
_BELOW_PART = np.uint64(3)
# Stands in for the second word in keys of contexts.
_NO_WORD = np.uint64((1 << 64) - 1)
# Keys whose parts are counted together.
KEYS_AT_ONCE = 1 << 19


class TripleModel(NamedTuple):
    """Folders of the stored counts and the totals that the probabilities need."""

    folder: str
    shards: int
    tokens: int  # training tokens, ends included
    words: int  # distinct ones
    pairs: int  # distinct word pairs
    triple_discounts: np.ndarray  # for counts of 0, 1, 2 and more
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_mass: float  # discounted mass of the words' shares


class Tokens(NamedTuple):
    """Tokens of some documents with the two before each; those of document i are bounds[i]:bounds[i + 1]."""

    own: np.ndarray
    before: np.ndarray
    earlier: np.ndarray
    bounds: np.ndarray


def read_tokens(column: pa.Array | pa.ChunkedArray) -> Iterator[Tokens]:
    """The words of each text, then one end token, for runs of documents."""
    own, bounds, size = [], [np.zeros(1, int)], 0
    for data, offsets in text_slices(column, CACHED_BYTES):
        words = find_words(data, offsets, _WORDS)
        own.append(np.insert(words.hashes, words.bounds[1:], _END))
        bounds.append(words.bounds[1:] + np.arange(1, len(offsets)) + bounds[-1][-1])
        size += len(data)
        if size >= BYTES_AT_ONCE:
            yield _tokens(own, bounds)
            own, bounds, size = [], [np.zeros(1, int)], 0
    if own:
        yield _tokens(own, bounds)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive batches put together until they hold enough text, as each look-up goes through all shards."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BYTES_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _tokens(own: list[np.ndarray], bounds: list[np.ndarray]) -> Tokens:
    tokens, ends = np.concatenate(own), np.concatenate(bounds)
    before = np.roll(tokens, 1)
    before[ends[:-1]] = _START
    earlier = np.roll(before, 1)
    earlier[ends[:-1]] = _START
    return Tokens(tokens, before, earlier, ends)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of word pairs, which begin with the first word's part, and what :func:`pair_words` needs besides."""
    return np.stack([(first << _CUT) ^ (mix(second) >> _BELOW_PART), second]).T


def pair_words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that :func:`pair_keys` was given."""
    return (keys[:, 0] ^ (mix(keys[:, 1]) >> _BELOW_PART)) >> _CUT, keys[:, 1]


def context_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of word pairs as the context of a third; they begin with the second word's part."""
    return np.stack([(second << _CUT) ^ (mix(~first) >> _BELOW_PART), np.full_like(first, _NO_WORD)]).T


def triple_keys(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Keys of three words in a row, made like those of pairs; they begin with the second word's part."""
    rest = (first & _PART_BITS) << np.uint64(42) | third
    return np.stack([(second << _CUT | first >> _PART) ^ (mix(rest) >> _BELOW_PART), rest]).T


def triple_words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that :func:`triple_keys` was given."""
    lead, rest = keys[:, 0] ^ (mix(keys[:, 1]) >> _BELOW_PART), keys[:, 1]
    return (lead << _PART | rest >> np.uint64(42)) & _WORD_BITS, lead >> _CUT, rest & _WORD_BITS


def _triples_of(part: int) -> Callable[[Tokens], np.ndarray]:
    """Finds the triples whose middle word belongs to a part."""

    def find(tokens: Tokens) -> np.ndarray:
        at = np.flatnonzero(tokens.before >> _PART_OF == part)
        return triple_keys(*(np.take(words, at) >> _CUT for words in (tokens.earlier, tokens.before, tokens.own)))

    return find


def _counter(keys: Callable[[Tokens], np.ndarray], shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(batches):
            for tokens in read_tokens(rows.column(0)):
                found = keys(tokens)
                yield keyed_rows(*sum_by_key(found, np.ones((len(found), 1), np.int64)), shards)

    return count


def _discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more from how many counts are 1, 2, 3 and 4.

    Where a small corpus lacks some of these counts, the discount is half a count.
    """
    one, two, three, four = (float(n) for n in counts_of_counts)
    share = one / (one + 2 * two) if one else 0.0
    ratios = [(1, two, one), (2, three, two), (3, four, three)]
    found = [k - (k + 1) * share * more / own if own else 0.5 for k, more, own in ratios]
    return np.array([0.0, *(d if 0 < d < k else 0.5 for k, d in enumerate(found, 1))])


def _columns(rows: int, width: int, **columns: np.ndarray) -> np.ndarray:
    """Zeros, but for the columns given by number as ``c0``, ``c1``, …"""
    values = np.zeros((rows, width), np.int64, order="F")
    for name, column in columns.items():
        values[:, int(name[1:])] = column
    return values


def fit_triples(docs: DataFrame) -> TripleModel:
    """Count the words, word pairs and triples of all ``docs`` and store them.

    Counts are combined within each task before they are shuffled, so a triple
    in every document costs few rows per task. Null texts count as empty and
    teach their end token.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select("text")
    in_part = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (_PARTS * SHARD_BYTES)
    # A file is written with one part, so it holds no shards of two.
    joined = shards_in_file(_PARTS * in_part)
    shards = _PARTS * joined * -(-in_part // joined)
    folder = new_folder(shared_dir(spark), "word-triples")

    # Contexts of two words and of one have the same first columns: the sum of what follows them, and
    # how many followers have a count of one, two and more. For words, the number of distinct words
    # before them is next. Columns for totals come last: counts of 3 and 4, and for words also the
    # triples' counts of 1 to 4. A pair that closes triples has their number in its first column.
    def of_pairs(triples: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(triples), KEYS_AT_ONCE):
            first, second, third = triple_words(triples[i : i + KEYS_AT_ONCE])
            n = counts[i : i + KEYS_AT_ONCE, 0]
            opens = _columns(len(n), 6, c0=n, c1=n == 1, c2=n == 2, c3=n > 2, c4=n == 3, c5=n == 4)
            yield keyed_rows(*sum_by_key(context_keys(first, second), opens), shards)
            yield keyed_rows(*sum_by_key(pair_keys(second, third), _columns(len(n), 6, c0=1)), shards)

    def of_words(pairs: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        closing = pairs[:, 1] != _NO_WORD
        counts = [column[~closing].sum() for column in values.T]
        pairs, closes = pick_rows(pairs, np.flatnonzero(closing)), values[closing, 0]
        yield keyed_rows(np.zeros((1, 1), np.uint64), _columns(1, 11, c7=counts[1], c8=counts[2], c9=counts[4], c10=counts[5]), shards)
        for i in range(0, len(pairs), KEYS_AT_ONCE):
            first, second = pair_words(pairs[i : i + KEYS_AT_ONCE])
            n = closes[i : i + KEYS_AT_ONCE]
            opens = _columns(len(n), 11, c0=n, c1=n == 1, c2=n == 2, c3=n > 2, c5=n == 3, c6=n == 4)
            keys = np.concatenate([first, second])[:, None] << _CUT
            yield keyed_rows(*sum_by_key(keys, np.concatenate([opens, _columns(len(n), 11, c4=1)])), shards)

    def totals(_: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        closed = values[:, 4]
        row = [*values.sum(axis=0), *((closed == n).sum() for n in (1, 2, 3, 4)), (closed > 2).sum()]
        yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in row], [f"t{i}" for i in range(16)])

    def sizes(_: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([int(counts.sum())]), pa.array([len(counts)])], ["t0", "t1"])

    with released_shuffles(spark):
        for part in range(_PARTS):
            triples = texts.mapInArrow(_counter(_triples_of(part), shards), KEYED)
            pairs = store_sums(triples, f"{folder}/triples", shards, 1, 1, of_pairs, KEYED)
            store_sums(pairs, f"{folder}/pairs", shards, 6, 4, of_words, KEYED).write.parquet(f"{folder}/found-words/part={part}")
        words = spark.read.schema(KEYED).parquet(f"{folder}/found-words").select("shard", "n", "keys", "sums")
        t = _add_up(store_sums(words, f"{folder}/contexts", shards, 11, 5, totals, ", ".join(f"t{i} long" for i in range(16))))
        store, root = open_store(folder)
        store.delete_dir(f"{root}/found-words")
        alone = texts.mapInArrow(_counter(lambda tokens: tokens.own[:, None], shards), KEYED)
        tokens, distinct = _add_up(store_sums(alone, f"{folder}/words", shards, 1, 1, sizes, "t0 long, t1 long"))
    by_triple, by_pair, by_word = (_discounts(np.array(n)) for n in (t[7:11], [t[1], t[2], t[5], t[6]], t[11:15]))
    mass = float(by_word[1:] @ np.array([t[11], t[12], t[15]]))
    return TripleModel(folder, shards, tokens, distinct, t[4], by_triple, by_pair, by_word, mass / max(t[4], 1))


def _add_up(rows: DataFrame) -> list[int]:
    return [x or 0 for x in rows.agg(*[F.sum(c) for c in rows.columns]).first()]


def _discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - discounts[np.minimum(counts, 3).astype(int)], 0)


class TripleScorer:
    """Log10 probabilities of tokens, looked up in the model's files."""

    def __init__(self, model: TripleModel):
        self.model = model
        self.triples = MappedSums(f"{model.folder}/triples", model.shards, 1)
        self.pairs = MappedSums(f"{model.folder}/pairs", model.shards, 4)
        self.contexts = MappedSums(f"{model.folder}/contexts", model.shards, 5)
        self.words = MappedSums(f"{model.folder}/words", model.shards, 1)

    def score(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its count in training, its smoothed frequency, and its probability by the model."""
        m = self.model
        own, _, at = group_keys(tokens.own)
        count = self.words.get(own)[:, 0]
        closes = self.contexts.get(own >> _CUT << _CUT)[:, 4]
        share = _discounted(closes, m.word_discounts) / max(m.pairs, 1) + (m.word_mass if m.pairs else 1.0) / (m.words + 1)
        base = (count + 0.5) / (m.tokens + 0.5 * (m.words + 1))

        earlier, before, last = tokens.earlier >> _CUT, tokens.before >> _CUT, tokens.own >> _CUT
        pair = _found(self.pairs, pair_keys(before, last)[:, 0], slice(1))[:, 0]
        chance = _after(_found(self.contexts, before << _CUT, slice(4)), pair, m.pair_discounts, share[at])
        triple = _found(self.triples, triple_keys(earlier, before, last)[:, 0], slice(1))[:, 0]
        chance = _after(_found(self.pairs, context_keys(earlier, before)[:, 0], slice(4)), triple, m.triple_discounts, chance)
        return count[at], np.log10(base)[at], np.log10(chance)


def _found(sums: MappedSums, keys: np.ndarray, columns: slice) -> np.ndarray:
    """Some columns of a stored table for keys in any order."""
    distinct, _, at = group_keys(keys)
    return pick_rows(sums.get(distinct)[:, columns], at)


def _after(context: np.ndarray, counts: np.ndarray, discounts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after a context from ``counts`` there and those after the ``shorter`` context."""
    total = np.maximum(context[:, 0], 1)
    taken = sum(column * discount for column, discount in zip(context.T[1:], discounts[1:]))
    mass = np.where(context[:, 0] > 0, taken / total, 1.0)
    return _discounted(counts, discounts) / total + mass * shorter


def score_texts(docs: DataFrame, model: TripleModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each whole text.

    ``score`` is the log10 probability of the text and its end by ``model``,
    ``base_score`` that by word frequencies alone, smoothed by half a count;
    ``n_known`` counts the tokens that occur in training. Null texts count as
    empty: one end token. With an empty training set all tokens are unknown.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TripleScorer(model)
        for table in gathered(batches):
            first, ids = 0, table.column(0).combine_chunks()
            for tokens in read_tokens(table.column(1)):
                count, base, score = scorer.score(tokens)
                starts = tokens.bounds[:-1]
                sums = [np.diff(tokens.bounds), *(np.add.reduceat(x, starts) for x in ((count > 0).astype(int), base, score))]
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(starts)), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])
                first += len(starts)

    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = in_fold(5, 1)
    model = fit_triples(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )

"""Phrases whose words occur together more often than by chance, per language.

Every run of up to a few words is a span of the text's bytes, and differences of
prefix polynomials give the fingerprints of all spans at once. Tasks add up
equal fingerprints before they are shuffled, each with a pointer to a document
that holds the span and a sum of second, independent fingerprints. Only spans
that turn out frequent are read back from the documents they point to. The sums
then tell whether all occurrences had that same text; the few fingerprints that
different texts share are counted again by text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.store import use_small_batches
from casebook.llm.wordhash import byte_table, hash_spans, mix, text_slices
from casebook.sources.store import write_table

# Text whose spans are added up together at the end; about 300,000 spans a megabyte.
SHARD_BYTES = 6 << 20
# Bits of a fingerprint; shared ones are found and counted again.
KEY_BITS = 56
# Spans that a task adds up before it sends them on.
HELD_SPANS = 1_500_000
# Shared fingerprints that are counted again in one pass.
RECOUNTED = 1_000_000

_MARKS = b".,;:!?\n\x0b\x0c\r"
_WORD_BYTES = byte_table(b" \t" + _MARKS)
_PIECE_ENDS = np.isin(np.arange(256), list(_MARKS))
_CODES, _OTHER_CODES = np.random.default_rng(11).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
SPANS = "shard int, n int, documents int, spans binary"


class Spans(NamedTuple):
    """All phrases of some documents, and per document one empty phrase that stands for its words."""

    text: np.ndarray  # words in lower case with one space between them
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    count: np.ndarray
    key: np.ndarray  # fingerprint of language and phrase
    check: np.ndarray  # independent fingerprint of 16 bits


def find_spans(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, max_words: int, key_bits: int) -> Spans:
    """Every run of up to ``max_words`` words within a piece of text; ``languages`` holds a hash per document."""
    mapped = _WORD_BYTES[data]
    word = mapped != 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = word & (first[:-1] | ~np.append(False, word[:-1]))
    pieces = np.cumsum(_PIECE_ENDS[data] | first[:-1])[begins]
    docs = np.searchsorted(np.flatnonzero(begins), offsets)
    # Drop white space and marks, then put one space before each word.
    letters = np.flatnonzero(word)
    place = np.arange(len(letters)) + np.cumsum(begins[letters])
    text = np.full(len(letters) + len(pieces), ord(" "), np.uint8)
    text[place] = mapped[letters]
    starts = place[begins[letters]]
    ends = np.append(starts[1:] - 1, len(text))[: len(starts)]
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(docs))
    runs = []
    for n in range(1, max_words + 1):
        at = np.arange(max(len(starts) - n + 1, 0))
        at = at[pieces[at] == pieces[at + n - 1]]
        runs.append((starts[at], ends[at + n - 1], doc[at], np.ones(len(at), np.int64)))
    none = np.zeros(len(offsets) - 1, np.int64)
    runs.append((none, none, np.arange(len(none)), np.diff(docs)))
    start, end, doc, count = (np.concatenate(x) for x in zip(*runs))
    key = mix(hash_spans(_CODES[text], start, end) + languages[doc]) >> np.uint64(64 - key_bits) << np.uint64(64 - key_bits)
    check = hash_spans(_OTHER_CODES[text], start, end) >> np.uint64(48)
    return Spans(text, start, end, doc, count, key, check)


def _language_hashes(column: pa.Array) -> np.ndarray:
    known = {name: xxhash.xxh64_intdigest(name) for name in column.unique().to_pylist()}
    return np.fromiter((known[name] for name in column.to_pylist()), np.uint64, len(column))


def _sliced(batch: pa.RecordBatch, max_words: int, key_bits: int) -> Iterator[tuple[int, Spans]]:
    """Spans of a batch with ``lang`` and ``text``, slice by slice, each with its first row."""
    row, languages = 0, _language_hashes(batch.column("lang"))
    for data, offsets in text_slices(batch.column("text")):
        yield row, find_spans(data, offsets, languages[row : row + len(offsets) - 1], max_words, key_bits)
        row += len(offsets) - 1


def _add_up(key: np.ndarray, count: np.ndarray, total: np.ndarray, pointer: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry per key: its count, the sum of its checks and its smallest pointer."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    if not len(first):
        return key, count, total, pointer
    return key[first], *(f.reduceat(x[order], first) for f, x in ((np.add, count), (np.add, total), (np.minimum, pointer)))


def _counter(shards: int, max_words: int, key_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(held: list[tuple]) -> pa.RecordBatch:
        columns = _add_up(*(np.concatenate(x) for x in zip(*held)))
        shard = ((columns[0] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
        starts = np.flatnonzero(np.diff(shard, prepend=-1))
        ends = np.append(starts[1:], len(shard))[: len(starts)]
        documents, bodies = [], []
        for a, b in zip(starts, ends):
            pointers, place = np.unique(columns[3][a:b], return_inverse=True)
            rows = np.stack([c.astype("<u8") for c in (*(c[a:b] for c in columns[:3]), place)])
            rows[0, 1:] -= rows[0, :-1].copy()
            # Bytes of equal rank lie together, so those that are mostly zero pack well.
            planes = rows.view(np.uint8).reshape(-1, 8).T.tobytes()
            documents.append(len(pointers))
            bodies.append(pa.compress(planes + pointers.astype("<u4").tobytes(), "zstd", asbytes=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in ((shard[starts], pa.int32()), (ends - starts, pa.int32()), (documents, pa.int32()), (bodies, pa.binary()))],
            ["shard", "n", "documents", "spans"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            pointers = batch.column("pointer").to_numpy()
            for row, spans in _sliced(batch, max_words, key_bits):
                total = spans.check * spans.count.astype(np.uint64)
                held.append((spans.key, spans.count, total, pointers[row + spans.doc]))
                size += len(spans.key)
                if size > HELD_SPANS:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    return run


def _frequent(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up the packed spans of each shard, which come one shard after the other."""

    def found(held: list[np.ndarray]) -> pa.RecordBatch:
        key, count, total, pointer = np.concatenate(held, axis=1)
        key, count, total, pointer = _add_up(key, count, total, pointer)
        often = count >= min_count
        columns = [x[often].astype(np.int64) for x in (key, count, total, pointer)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "a", "total", "pointer"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in batches:
            for shard, n, documents, body in zip(*(c.to_pylist() for c in batch.columns)):
                if shard != last and held:
                    yield found(held)
                    held = []
                last = shard
                plain = np.frombuffer(pa.decompress(body, 32 * n + 4 * documents, "zstd", asbytes=True), np.uint8)
                rows = np.ascontiguousarray(plain[: 32 * n].reshape(8, -1).T).view("<u8").reshape(4, n)
                rows[0] = np.cumsum(rows[0], dtype=np.uint64)
                rows[3] = plain[32 * n :].view("<u4")[rows[3].astype(int)]
                held.append(rows)
        if held:
            yield found(held)

    return run


def _reader(max_words: int, key_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads wanted phrases back from the documents that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            wanted = batch.column("wanted")
            for row, spans in _sliced(batch, max_words, key_bits):
                asked = wanted.slice(row, int(spans.doc.max()) + 1).flatten()
                key, a, total = (asked.field(i).to_numpy().view(np.uint64) for i in range(3))
                known, first = np.unique(spans.key, return_index=True)
                at = np.minimum(np.searchsorted(known, key), len(known) - 1)
                here = known[at] == key
                at = first[at[here]]
                text = spans.text.tobytes()
                columns = [
                    pa.array(key[here].view(np.int64)),
                    pa.array([languages[row + d] for d in spans.doc[at]], pa.string()),
                    pa.array([text[s:e].decode() for s, e in zip(spans.start[at], spans.end[at])], pa.string()),
                    pa.array(a[here].view(np.int64)),
                    pa.array(spans.check[at] * a[here] == total[here]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "phrase", "a", "sure"])

    return run


def _recounter(keys, max_words: int, key_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the texts of phrases whose fingerprints are among ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, counts = batch.column("lang").to_pylist(), Counter()
            for row, spans in _sliced(batch, max_words, key_bits):
                text = spans.text.tobytes()
                for i in np.flatnonzero(np.isin(spans.key, keys.value)):
                    counts[languages[row + spans.doc[i]], text[spans.start[i] : spans.end[i]].decode()] += int(spans.count[i])
            rows = [(lang, phrase, n) for (lang, phrase), n in counts.items()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "a"])

    return run


def phrase_counts(docs: DataFrame, max_words: int = 3, min_count: int = 10, key_bits: int = KEY_BITS) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, its occurrences, for every run of words with at least ``min_count``.

    A language's number of words comes as the count of its empty phrase.
    Fingerprints have ``key_bits`` bits; fewer cost time, but no phrase.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    # 32 bits name a document. The few documents that share them are all looked through.
    rows = docs.select(F.hash("doc_id", text).bitwiseAND(F.lit(0xFFFFFFFF)).alias("pointer"), F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = rows.mapInArrow(_counter(size // SHARD_BYTES + 1, max_words, key_bits), SPANS)
    frequent = (
        packed.repartition("shard").sortWithinPartitions("shard").mapInArrow(_frequent(min_count), "key long, a long, total long, pointer long")
    )
    wanted = frequent.groupBy("pointer").agg(F.collect_list(F.struct("key", "a", "total")).alias("wanted"))
    texts = rows.join(wanted, "pointer").select("lang", "text", "wanted")
    found = texts.mapInArrow(_reader(max_words, key_bits), "key long, lang string, phrase string, a long, sure boolean")
    found = write_table(found.dropDuplicates(["key"]), "phrases")
    counted = found.filter("sure").select("lang", "phrase", "a")
    shared = found.filter("NOT sure").select("key")
    blocks = -(-shared.count() // RECOUNTED)
    for i in range(blocks):
        some = [r.key for r in shared.filter(F.pmod(F.xxhash64("key"), F.lit(blocks)) == i).collect()]
        keys = spark.sparkContext.broadcast(np.array(some, np.int64).view(np.uint64))
        again = rows.select("lang", "text").mapInArrow(_recounter(keys, max_words, key_bits), "lang string, phrase string, a long")
        counted = counted.union(again.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).filter(F.col("a") >= min_count))
    return write_table(counted, "phrase-counts") if blocks else counted


def _run(words: str, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000, key_bits: int = KEY_BITS) -> DataFrame:
    """The ``top`` phrases of each language whose parts belong together most.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and
    ``r`` (those of the two parts), ``n`` (words of the language), ``score``.
    Texts, with A-Z in lower case, are cut into pieces at line ends and
    ``.,;:!?`` and into words at spaces and tabs. A phrase has 2 to
    ``max_words`` words and at least ``min_count`` occurrences. Its score is a
    million times a*a / (l*r), rounded down, at the cut where that is lowest.
    A phrase is left out when a longer one covers ``covered_percent`` or more
    of its occurrences. Equal scores rank by more occurrences, then by phrase.

    Null texts have no words, and a null language counts as ``und``. Repeated
    rows count each time; other columns are not looked at.
    """
    counts = phrase_counts(docs, max_words, min_count, key_bits).withColumn("words", F.split("phrase", " "))
    words = F.size("words")
    phrases = counts.filter(F.col("phrase").contains(" "))
    score = F.expr("CAST((1000000 * CAST(a AS DECIMAL(16,0)) * CAST(a AS DECIMAL(16,0))) DIV (CAST(l AS DECIMAL(16,0)) * CAST(r AS DECIMAL(16,0))) AS LONG)")
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    scored = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), words - 1)))
        .withColumns({"left": _run("words", F.lit(1), F.col("k")), "right": _run("words", F.col("k") + 1, words - F.col("k"))})
        .join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), words - 1), lambda size: F.transform(F.sequence(F.lit(1), words - size + 1), lambda i: _run("words", i, size)))
    )
    longer = phrases.filter(words > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("covered"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("covered").alias("covered"))
    free = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("covered").isNull() | (100 * F.col("covered") < covered_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = counts.filter("phrase = ''").select("lang", F.col("a").alias("n"))
    return best.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two or three words in each language of the documents table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT row_number() OVER () AS piece, lang, piece AS text FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), words AS (
    SELECT lang, regexp_extract_all(text, '[^\x20\x09]+') AS w FROM pieces
), grams AS (
    SELECT lang, size, unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS phrase
    FROM words, (VALUES (1), (2), (3)) sizes(size)
), counts AS (
    SELECT lang, size, phrase, count(*) AS a FROM grams GROUP BY ALL
), totals AS (
    SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS w FROM counts WHERE size > 1 AND a >= 10
), cuts AS (
    SELECT lang, phrase, size, a, k, array_to_string(w[1:k], ' ') AS first, array_to_string(w[k + 1:], ' ') AS rest
    FROM candidates, (VALUES (1), (2)) cut(k) WHERE k < size
), scored AS (
    SELECT c.lang, c.phrase, c.a, c.k, l.a AS l, r.a AS r,
        ((1000000::HUGEINT * c.a * c.a) // (l.a::HUGEINT * r.a))::BIGINT AS score
    FROM cuts c JOIN counts l ON l.lang = c.lang AND l.phrase = c.first JOIN counts r ON r.lang = c.lang AND r.phrase = c.rest
), lowest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), covered AS (
    SELECT lang, phrase, max(a) AS a FROM (
        SELECT lang, a, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase FROM candidates WHERE size = 3
    ) GROUP BY lang, phrase
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)::BIGINT AS rank, phrase, a, l, r, n, score
FROM lowest JOIN totals USING (lang)
WHERE NOT EXISTS (FROM covered c WHERE c.lang = lowest.lang AND c.phrase = lowest.phrase AND 100 * c.a >= 50 * lowest.a)
QUALIFY rank <= 2000
"""

"""Stores tokenized documents as compact binary files and reads them back.

Token ids are numbered by falling frequency, so common ids need one byte. The
ids of a block are kept as data bytes, one to four each, and apart from them
control bytes with the lengths of four ids each. A reader finds all positions
of a block by looking the control bytes up in small tables.

A file is a run of blocks. A block holds, as little-endian unsigned 32-bit
integers, the number of its ids and of its data bytes, then the control bytes
and the data bytes. An index table lists the blocks with the documents in them,
and only blocks it lists count, so files of failed tasks do no harm.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.store import open_store
from casebook.llm.wordhash import find_units, spread, text_slices
from casebook.session import shared_dir
from casebook.sources.store import new_folder

# Ids in one block; a longer document makes a block of its own.
BLOCK_IDS = 1 << 20
# Encoded words that a worker remembers before it starts afresh, about 30 bytes each.
REMEMBERED_WORDS = 2_000_000
# Bytes of text that are encoded at once.
ENCODED_BYTES = 4 << 20

# Kinds of bytes: 3 for ASCII letters, 2 for other ASCII characters, 1 for ASCII white space, 0 for parts of any others.
_KINDS = np.zeros(256, np.uint8)
_KINDS[:128] = 2
_KINDS[[9, 10, 11, 12, 13, 32]] = 1
_KINDS[65:91] = _KINDS[97:123] = 3

# Lengths of the four ids that a control byte describes, where each begins, and their sum.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_SUMS = _LENGTHS.sum(axis=1)


class TextEncoder:
    """Encodes whole texts, each distinct word of them once.

    A byte-level vocabulary splits texts by a fixed rule before it looks at
    words. Texts are cut where that rule always splits, and the ids of words
    seen before are reused, known by their hashes. Other vocabularies encode
    each text uncut.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(tokenizer_json)
        split = model.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not model.get("normalizer")
        )
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.ids = np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of runs of texts; those of text i are ids[bounds[i]:bounds[i + 1]]."""
        for data, offsets in text_slices(column, ENCODED_BYTES):
            begins = _sure_splits(data) if self.by_word else np.zeros(len(data), bool)
            units, start, end = find_units(data, offsets, begins)
            keys, where, at = np.unique(units.hashes, return_index=True, return_inverse=True)
            if len(self.keys) > REMEMBERED_WORDS:
                self._forget()
            fresh = where[~self._known(keys)]
            self._learn(units.hashes[fresh], [data[a:b].tobytes().decode() for a, b in zip(start[fresh], end[fresh])])
            known = np.searchsorted(self.keys, keys)
            counts = self.counts[known][at]
            yield self.ids[spread(self.first[known][at], counts)], np.append(0, np.cumsum(counts))[units.bounds]

    def _known(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return self.keys[np.minimum(at, len(self.keys) - 1)] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int32, len(found))
        at = np.searchsorted(self.keys, keys)  # the keys are sorted
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, counts.sum()))


def _sure_splits(data: np.ndarray) -> np.ndarray:
    """Bytes at which the byte-level rule splits whatever else the text holds.

    These are the ends of ASCII words, the ends of ASCII characters other than
    white space before white space, a letter after a single line break, and a
    space before a character that is surely no white space.
    """
    kind = _KINDS[data]
    before = np.append(0, kind[:-1]) if len(kind) else kind
    after = np.append(kind[1:], 0) if len(kind) else kind
    single = np.append([False, False], (kind[:-2] > 1) & (data[1:-1] == 10)) if len(kind) > 1 else np.zeros(len(kind), bool)
    return (
        ((before == 3) & (kind > 0) & (kind < 3))
        | ((before > 1) & (kind == 1))
        | (single & (kind == 3))
        | ((data == 32) & (after > 1))
    )


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    values = np.ascontiguousarray(values, "<u4")
    code = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]]
    code = np.append(code, np.zeros(-len(code) % 4, np.uint8)).reshape(-1, 4).astype(np.uint8)
    return (code << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(count: int, control: bytes, data: bytes) -> np.ndarray:
    """The ``count`` integers that :func:`pack` made the bytes of."""
    control = np.frombuffer(control, np.uint8)
    data = np.frombuffer(data, np.uint8)
    sums = _SUMS[control]
    at = (np.cumsum(sums) - sums)[:, None] + _STARTS[control]
    at, length = at.ravel()[:count], _LENGTHS[control].ravel()[:count]
    values = data[at].astype(np.uint32)
    for i in (1, 2, 3):
        longer = np.flatnonzero(length > i)
        values[longer] |= data[at[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return values


class TokenFiles(NamedTuple):
    """Written token files: the index of their blocks, and the id of each rank."""

    index: DataFrame
    ids_by_rank: np.ndarray


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of each document, closed by ``end_id``.

    ``ids`` are 16-bit integers where the vocabulary allows it, else 32-bit
    ones, little-endian. A null text counts as empty and has the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    width = _width(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            done = 0
            for ids, bounds in encoder.encode(batch.column(1)):
                n = len(bounds) - 1
                closed = np.insert(ids, bounds[1:], end_id).astype(width)
                ends = (bounds + np.arange(n + 1)) * closed.itemsize
                binary = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(closed)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, n), binary], ["doc_id", "ids"])
                done += n

    return rows.mapInArrow(encode, f"doc_id {kind}, ids binary")


@lru_cache(1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this worker, which keeps its words from task to task."""
    return TextEncoder(tokenizer_json)


def _width(tokenizer_json: str) -> str:
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> TokenFiles:
    """Encode ``docs`` and write their ids in ascending order of ``doc_id``.

    The documents are encoded once and stored; their ids are counted over all
    documents, dealt out by ranges of ``doc_id``, and written by one task per
    range. Null ids come first, and rows that repeat an id lie next to each
    other. Files go to a new folder below the cluster's shared folder.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        width = _width(file.read())
    encoded_at = new_folder(shared_dir(spark), "encoded")
    encode_documents(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(encoded_at)
    encoded = spark.read.parquet(encoded_at)
    ids_by_rank = _ids_by_frequency(encoded, width)
    folder = new_folder(shared_dir(spark), "token-files")
    kind = encoded.schema["doc_id"].dataType.simpleString()
    schema = f"part int, file string, start long, size long, doc_ids array<{kind}>, n_tokens array<long>"
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index_at = new_folder(shared_dir(spark), "token-index")
    ordered.mapInArrow(_writer(folder, width, ids_by_rank), schema).write.parquet(index_at)
    return TokenFiles(spark.read.schema(schema).parquet(index_at), ids_by_rank)


def _ids_by_frequency(encoded: DataFrame, width: str) -> np.ndarray:
    """All ids in use, the most frequent first; ties by id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                some = np.bincount(np.frombuffer(ids.as_buffer(), width))
                if len(some) > len(total):
                    some, total = total, some
                total[: len(some)] += some
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.collect()  # one row for each id of the vocabulary at most
    return np.array([r.id for r in sorted(rows, key=lambda r: (-r.n, r.id))], np.uint32)


def _writer(folder: str, width: str, ids_by_rank: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.uint32)
        ranks[ids_by_rank] = np.arange(len(ids_by_rank))
        part = TaskContext.get().partitionId()
        store, root = open_store(folder)
        store.create_dir(root)
        name, out, at = f"{part:06d}-{uuid.uuid4().hex}.tokens", None, 0
        try:
            for batch in batches:
                lengths = np.array([len(x.as_buffer()) for x in batch.column(1)]) // np.dtype(width).itemsize
                for first, last in _blocks(lengths):
                    ids = b"".join(batch.column(1).slice(first, last - first).to_pylist())
                    control, data = pack(ranks[np.frombuffer(ids, width)])
                    out = out or store.open_output_stream(f"{root}/{name}")
                    size = out.write(np.array([lengths[first:last].sum(), len(data)], "<u4").tobytes())
                    size += out.write(control) + out.write(data)
                    row = [part], [f"{folder}/{name}"], [at], [size], [batch.column(0).slice(first, last - first).to_pylist()], [lengths[first:last]]
                    at += size
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row[0], pa.int32()), *map(pa.array, row[1:4]), pa.array(row[4], pa.list_(batch.column(0).type)), pa.array(row[5], pa.list_(pa.int64()))],
                        ["part", "file", "start", "size", "doc_ids", "n_tokens"],
                    )
        finally:
            if out:
                out.close()

    return write


def _blocks(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut documents of these lengths into runs of about BLOCK_IDS ids."""
    upto, first = np.append(0, np.cumsum(lengths)), 0
    while first < len(lengths):
        last = max(int(np.searchsorted(upto, upto[first] + BLOCK_IDS, side="right")) - 1, first + 1)
        yield first, last
        first = last


def read_token_files(files: TokenFiles) -> DataFrame:
    """Read the blocks back: a row per document, in the order of the files.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (over its ids as little-endian 32-bit
    integers). Blocks are read where they are needed; only the sum of each
    file's ids meets in one task.
    """
    index, ids_by_rank = files
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    n_tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    sized = index.withColumn("n", n_tokens)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("part").agg(F.sum("n").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("ahead", F.coalesce(F.sum("n").over(within), F.lit(0))).join(parts, "part")
    blocks = placed.select("file", F.col("start"), "size", "doc_ids", "n_tokens", (F.col("base") + F.col("ahead")).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["file"])
                with store.open_input_file(path) as file:
                    block = file.read_at(row["size"], row["start"])
                count, size = np.frombuffer(block, "<u4", 2).tolist()
                ids = ids_by_rank[unpack(count, block[8:-size], block[-size:])].astype("<u4")
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(starts + row["base"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # The index is small, but each of its rows stands for a block to read.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(tasks, "file", "start").mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_file_contents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents table as token files and report what the files hold.

    ``tokenizer_file`` defaults to the byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path))

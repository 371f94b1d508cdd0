"""Encodes texts as SentencePiece ids, and decodes them, by a lattice of pieces.

A text is cut into units: a run of spaces with the word after it, as pieces
hold spaces at their beginning only. For each distinct unit of the corpus, all
substrings up to the longest piece are joined with the table of pieces. The
matches are the edges of the unit's lattice. They are grouped by unit, and a
fold over them finds the path that the model takes: starting from single
characters, it merges two neighbours into the best piece there is, the leftmost
of equals first.

In the shuffle each edge travels with its unit, which would grow with the
square of a unit's length. Units of more than SHORT_UNIT characters, such as
encoded files or scripts without spaces, therefore stay whole, and the task that
holds one builds and folds the same lattice in place.

The paths are stored under 64-bit hashes of their units, in sorted arrays that
the workers map into memory to put whole documents together.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.hash_tables import OpenShards, put_arrays, shard_of
from casebook.llm.store import open_store, use_small_batches
from casebook.llm.wordhash import Words, find_units, spread, text_slices
from casebook.session import shared_dir
from casebook.sources.store import new_folder

SPACE = "▁"  # stands for a space in pieces
# Bytes of text for each shard of the stored paths.
SHARD_BYTES = 4 << 20
# Units up to this long are folded in Spark, as their boundaries fit into a long.
SHORT_UNIT = 61
# The rank of runs of spaces. They come last, the longest first, and merge any number of neighbours.
RUN_RANK = (1 << 31) - 1


class Pieces(NamedTuple):
    """A model's pieces, best first, and the text bytes that each id stands for."""

    ids: dict[str, int]
    byte_ids: list[int]
    texts: list[bytes]


class StoredPaths(NamedTuple):
    """Where the ids of all units are stored."""

    folder: str
    shards: int


def load_pieces(model_file: str) -> Pieces:
    """Read a byte-pair model with byte fallback that puts a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    bytes_of = {i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) for i in ids if model.is_byte(i)}
    plain = [i for i in ids if not (i in bytes_of or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    plain.sort(key=lambda i: (-model.get_score(i), i))
    texts = [bytes_of.get(i, b"") for i in ids]
    for i in plain:
        texts[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
    return Pieces({texts[i].decode(): i for i in plain}, [i for i, _ in sorted(bytes_of.items(), key=lambda x: x[1])], texts)


def lattice(units: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """Group the edges of each distinct ``unit``: ``unit`` and ``edges``.

    ``pieces`` has ``piece`` and ``rank``. An edge has the rank of its piece,
    its first character and its length, and the best edge comes first. Each unit has an edge without length as well, so
    units that match no piece stay; units above SHORT_UNIT have no other.
    """
    size = F.when(F.char_length("unit") > SHORT_UNIT, 1).otherwise(F.char_length("unit"))
    starts = units.select("unit", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    shortest = F.when(F.col("start") == 0, 1).otherwise(F.least(F.lit(2), size - F.col("start")))
    lengths = F.sequence(shortest, F.least(F.lit(longest), size - F.col("start")))
    spans = starts.select("unit", "start", F.explode(lengths).alias("length"))
    parts = spans.withColumn("piece", F.when(F.col("length") > 1, F.expr("substring(unit, start + 1, length)")))
    edges = parts.join(F.broadcast(pieces), "piece", "left").filter(F.col("rank").isNotNull() | ((F.col("start") == 0) & (F.col("length") == 1)))
    edge = F.struct(F.coalesce("rank", F.lit(-1)).alias("rank"), "start", (-F.col("length")).alias("negative_length"))
    return edges.groupBy("unit").agg(F.sort_array(F.collect_list(edge)).alias("edges"))


def _mergeable(inner_cuts: Column, edge: Column) -> Column:
    """Two neighbours merge into a piece, and spaces into a run however many they are."""
    return (inner_cuts == 1) | ((inner_cuts > 1) & (edge["rank"] == RUN_RANK))


def _merge_short(edges: Column, size: Column) -> Column:
    """Fold the edges over the set of boundaries, one bit for each."""
    shift = lambda way, value, n: F.call_function(f"shift{way}", value, n)
    power = lambda n: shift("left", F.lit(1).cast("long"), n)

    def step(cuts: Column, edge: Column) -> Column:
        shifted, length = shift("right", cuts, edge["start"]), -edge["negative_length"]
        inner, ends = power(length) - 2, power(length) + 1
        fits = (shifted.bitwiseAND(ends) == ends) & _mergeable(F.bit_count(shifted.bitwiseAND(inner)), edge)
        return F.when(fits, cuts.bitwiseAND(F.bitwise_not(shift("left", inner, edge["start"])))).otherwise(cuts)

    cuts = F.aggregate(edges, power(size + 1) - 1, step)
    return F.reverse(F.lpad(F.bin(cuts), size + 1, "0")).cast("binary")


def merge_long(unit: str, ranks: dict[str, int], longest: int) -> bytes:
    """The boundaries of a unit of any length, in time and memory that grow with its length."""
    found = array("q")
    for start in range(len(unit) - 1):
        for end in range(start + 2, min(start + longest, len(unit)) + 1):
            rank = ranks.get(unit[start:end])
            if rank is not None:
                found.extend((rank, start, end))
    rank, start, end = np.frombuffer(found, np.int64).reshape(-1, 3).T if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((-end, start, rank))
    cuts = bytearray(b"1" * (len(unit) + 1))
    for i in order:
        a, b = int(start[i]), int(end[i])
        inner = cuts.count(b"1", a + 1, b)
        if cuts[a] == cuts[b] == 49 and (inner == 1 or inner > 1 and rank[i] == RUN_RANK):
            cuts[a + 1 : b] = b"0" * (b - a - 1)
    return bytes(cuts)


def piece_ranks(pieces: Pieces) -> dict[str, int]:
    """The order in which pieces of several characters merge."""
    return {p: i if p.strip(" ") else RUN_RANK for i, p in enumerate(pieces.ids) if len(p) > 1}


def unit_boundaries(units: DataFrame, pieces: Pieces) -> DataFrame:
    """``unit`` and ``cuts`` of each distinct unit: one character for each place, ``1`` where a piece begins or ends.

    ``cuts`` is null for units above SHORT_UNIT, which ``merge_long`` folds.
    """
    spark = units.sparkSession
    table = spark.createDataFrame(list(piece_ranks(pieces).items()), "piece string, rank int")  # as large as the vocabulary
    edges, size = F.col("edges"), F.char_length("unit")
    cuts = F.when(size <= SHORT_UNIT, _merge_short(edges, size))
    return lattice(units, table, max(map(len, pieces.ids))).select("unit", cuts.alias("cuts"))


def store_paths(docs: DataFrame, pieces: Pieces) -> StoredPaths:
    """Find and store the ids of every distinct unit of the texts of ``docs``."""
    spark = docs.sparkSession
    shards = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    folder = new_folder(shared_dir(spark), "piece-paths")
    shared = spark.sparkContext.broadcast(pieces)
    text = F.concat(F.lit(" "), F.coalesce("text", F.lit("")))
    units = docs.select(F.explode(F.regexp_extract_all(text, F.lit(" +[^ ]*"), F.lit(0))).alias("unit")).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, byte_ids, _ = shared.value
        ranks, longest = piece_ranks(shared.value), max(map(len, ids))
        for batch in batches:
            keys = [_find_units(data, offsets).hashes for data, offsets in text_slices(batch.column(0))]
            found = []
            for unit, cuts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cuts = cuts or merge_long(unit, ranks, longest)
                path, start = [], 0
                while start < len(unit):
                    end = cuts.index(b"1", start + 1)
                    piece = unit[start:end]
                    path += [ids[piece]] if piece in ids else [byte_ids[b] for b in piece.encode()]
                    start = end
                found.append(np.array(path, "<u4").tobytes())
            keys = np.concatenate(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard_of(keys, shards)), pa.array(keys.view(np.int64)), pa.array(found, pa.binary())], ["shard", "key", "ids"]
            )

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root)
        shard, rows = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != shard and rows:
                    _save_shard(store, f"{root}/{shard}", rows)
                    rows = []
                shard = row[0]
                rows.append(row[1:])
        if rows:
            _save_shard(store, f"{root}/{shard}", rows)
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32())], ["done"])

    coded = unit_boundaries(units, pieces).mapInArrow(cut, "shard int, key long, ids binary")
    coded.repartition("shard").sortWithinPartitions("shard").mapInArrow(save, "done int").count()
    return StoredPaths(folder, shards)


def _save_shard(store: fs.FileSystem, path: str, rows: list[tuple[int, bytes]]) -> None:
    keys = np.array([key for key, _ in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    ends = np.cumsum([len(rows[i][1]) // 4 for i in order]).astype(np.uint32)
    put_arrays(store, path, [keys[order], ends, np.frombuffer(b"".join(rows[i][1] for i in order), "<u4")])


class _Paths:
    """Looks up the ids of units in the stored arrays."""

    def __init__(self, stored: StoredPaths):
        self.stored, self.files = stored, OpenShards(stored.folder)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each of the sorted ``keys``, and all their ids in turn."""
        cuts = np.searchsorted(shard_of(keys, self.stored.shards), np.arange(self.stored.shards + 1))
        counts, ids = [np.zeros(0, int)], [np.zeros(0, np.uint32)]
        for shard in np.flatnonzero(np.diff(cuts)):
            own, ends, values = self.files.get(int(shard))
            at = np.searchsorted(own, keys[cuts[shard] : cuts[shard + 1]])
            last = ends[at].astype(int)
            first = np.where(at > 0, ends[at - 1], 0).astype(int)
            counts.append(last - first)
            ids.append(values[spread(first, last - first)])
        return np.concatenate(counts), np.concatenate(ids)


def _find_units(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The units of texts that begin with a space: each run of spaces with what follows."""
    space = data == 32
    return find_units(data, offsets, space & ~np.append(False, space[:-1]))[0]


class _Decoder:
    """Puts the bytes of pieces together."""

    def __init__(self, texts: list[bytes]):
        self.sizes = np.array([len(t) for t in texts])
        self.begins, self.data = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(texts), np.uint8)

    def text(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that was put before it."""
        return self.data[spread(self.begins[ids], self.sizes[ids])].tobytes()[1:].decode("utf-8", "replace")


def encode_pieces(docs: DataFrame, pieces: Pieces, with_text: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of each whole text.

    ``with_text`` adds the ``text`` that is decoded from the ids at once. Null and empty texts have no ids. Repeated rows each get their own row.
    """
    use_small_batches(docs.sparkSession)
    stored = store_paths(docs, pieces)
    shared = docs.sparkSession.sparkContext.broadcast(pieces.texts)
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text"))
    rows = docs.select("doc_id", text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, decoder = _Paths(stored), _Decoder(shared.value)
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column(1)):
                units = _find_units(data, offsets)
                keys, at = np.unique(units.hashes, return_inverse=True)
                counts, ids = paths.get(keys)
                first = np.cumsum(counts) - counts
                own = ids[spread(first[at], counts[at])]
                ends = np.append(0, np.cumsum(counts[at]))[units.bounds]
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(own.astype(np.int32)))
                columns = {"doc_id": batch.column(0).slice(done, len(lists)), "ids": lists}
                if with_text:
                    columns["text"] = pa.array([decoder.text(own[a:b]) for a, b in zip(ends, ends[1:])], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
                done += len(lists)

    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>" + ", text string" * with_text)


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces.texts)
    schema = encoded.withColumn("text", F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(shared.value)
        for batch in batches:
            texts = [decoder.text(np.asarray(ids.values)) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, their number, and the text decoded from them.

    ``model_file`` defaults to the byte-pair model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), pieces, with_text=True)
    return decoded.select("doc_id", F.array_size("ids").cast("long").alias("n_pieces"), "ids", "text")

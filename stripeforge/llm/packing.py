"""Pack tokenized documents into as few sequences of a fixed length as possible.

A document longer than a sequence is cut into full sequences; only its first piece may be shorter.
Short pieces are packed best-fit, the longest first, in rounds:

1. Every partition packs its own pieces. Sequences that are nearly full are done.
2. What is left over (sequences with room to spare) moves on as if each were one piece,
   to fewer partitions, and is packed again.
3. The rounds end when one partition has packed all that was left, or when a round no longer
   brings the number of sequences down.

A partition gets a bounded number of pieces in every round, so no task holds them all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge.llm.tokens import open_tokenizer, ship_tokenizer, tokenizer_path
from stripeforge.llm.words import slices
from stripeforge.session import materialize, ship_package
from stripeforge.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
NEARLY_FULL = 0.995
PIECES_IN_TASK = 50_000

PIECE = "struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long>"
BIN = f"filled long, pieces array<{PIECE}>"


def _cut(name: str, room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = open_tokenizer(name)
        for part in (p for b in batches for p in slices(b)):
            ids, counts = tokenizer.ids(part.column("text"))
            ids = np.insert(ids, np.cumsum(counts), END_OF_TEXT).astype("<u4")
            begin, rows = 0, []
            for doc, count in enumerate((counts + 1).tolist()):
                edges = [0, *range(count % room or room, count + 1, room)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[begin + a:begin + b]))
                         for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                begin += count
            doc, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array(crc)], ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def cut_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``room`` tokens of each row of ``docs``, an end-of-text id included.

    ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers. Null texts count as empty.
    """
    ship_package(docs.sparkSession)
    name = ship_tokenizer(docs.sparkSession, tokenizer)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(name, room), "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Put items into bins, the longest first, each where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    open_rooms = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = open_rooms >> lengths[item]
        if fitting:
            space = lengths[item] + (fitting & -fitting).bit_length() - 1
            chosen = by_room[space].pop()
            if not by_room[space]:
                open_rooms ^= 1 << space
        else:
            space, chosen = room, len(bins)
            bins.append([])
        bins[chosen].append(item)
        left = space - lengths[item]
        if left:
            by_room[left].append(chosen)
            open_rooms |= 1 << left
    return bins


def _pack(room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        bins = best_fit(table.column("filled").to_pylist(), room)
        order = table.take(pa.array([i for b in bins for i in b]))
        pieces = order.column("pieces").combine_chunks()
        ends = np.r_[0, np.cumsum(np.diff(np.asarray(pieces.offsets)))][np.r_[0, np.cumsum([len(b) for b in bins])]]
        lengths = np.asarray(order.column("filled"))
        filled = np.add.reduceat(lengths, np.r_[0, np.cumsum([len(b) for b in bins])[:-1]])
        merged = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pieces.flatten())
        yield from pa.Table.from_arrays([pa.array(filled), merged], ["filled", "pieces"]).to_batches(10_000)
    return run


def pack_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of ``room`` tokens."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    bins = materialize(pieces.select(F.col("length").alias("filled"), F.array(F.struct(*names)).alias("pieces")),
                       "packing")
    done = [bins.where(F.col("filled") >= NEARLY_FULL * room)]
    left = bins.where(F.col("filled") < NEARLY_FULL * room)
    count = left.count()
    while count:
        tasks = -(-count // PIECES_IN_TASK)
        spread = F.pmod(F.xxhash64(F.lit(count), "pieces"), F.lit(tasks))
        packed = materialize(left.repartition(tasks, spread).mapInArrow(_pack(room), BIN), "packing")
        left = packed.where(F.col("filled") < NEARLY_FULL * room)
        before, count = count, left.count()
        if tasks == 1 or count > 0.9 * before:
            done.append(packed)
            break
        done.append(packed.where(F.col("filled") >= NEARLY_FULL * room))
    every = done[0]
    for more in done[1:]:
        every = every.union(more)
    return every.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces").mapInArrow(
        _place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each piece of each sequence, with its offset there."""
    for batch in batches:
        pieces, counts = batch.column("pieces"), np.asarray(pc.list_value_length(batch.column("pieces")))
        fields = dict(zip([f.name for f in pieces.type.value_type], pieces.flatten().flatten()))
        ends = np.cumsum(np.asarray(fields["length"]))
        offset = ends - np.asarray(fields["length"])
        offset = offset - np.repeat(offset[np.cumsum(counts) - counts], counts)
        sequence = np.repeat(np.asarray(batch.column("sequence_id")), counts)
        yield pa.RecordBatch.from_arrays([*fields.values(), pa.array(sequence), pa.array(offset)],
                                         [*fields, "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each row of ``docs`` goes."""
    return pack_pieces(cut_documents(docs, tokenizer))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())

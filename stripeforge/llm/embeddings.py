"""Link embeddings that point in almost the same direction, within their label.

Candidates come from lattice hashing. A table projects unit vectors at random to eight
dimensions and decodes the point to the nearest point of the E8 lattice, whose cells are the
roundest that tile eight dimensions. Every vector is entered in its own cell and looks into the
neighbouring cells nearest to it as well. Several tables catch what one misses. Each candidate
is verified by its cosine in double precision.

A cell may hold a large share of all vectors, so cells are cut into blocks and pairs of blocks are
compared in tasks of bounded size. Links are not listed: a pair counts only in the first
table that finds it, so numbers of links add up over tasks. For components, each task passes on
one link for each vector that it connects to another.

Vectors that are null, zero or hold null or non-finite components link with nothing, nor do rows
without a label; rows without ``vec_id`` are left out of links and keep null results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge.llm.components import connected_components
from stripeforge.session import materialize, ship_package
from stripeforge.sources.tables import read_table

LEAST_COSINE = 0.98
#: Of vectors with a cosine of just 0.98, one table finds about 0.84, so all eight miss one pair in two million.
TABLES = 8
PROBES = 3
CELL_WIDTH = 0.8
BLOCK_VECTORS = 512
SMALL_GROUP = 12


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row, doubled so that it is whole.

    E8 is the union of D8 (whole coordinates with an even sum) and D8 moved by one half in each.
    """
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    near = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return (2 * np.where(near[:, None], whole, half)).astype(np.int64)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest whole coordinates with an even sum: round, and if the sum is odd, round the worst one the other way."""
    rounded = np.rint(points)
    off = points - rounded
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    rounded[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return rounded


def minimal_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin, doubled."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (-2, 2) for b in (-2, 2)]
    whole = np.zeros((len(pairs), 8), np.int64)
    for row, (i, j, a, b) in zip(whole, pairs):
        row[[i, j]] = a, b
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.vstack([whole, signs[(signs < 0).sum(axis=1) % 2 == 0]])


def _cell_keys(cells: np.ndarray, table: int, labels: np.ndarray) -> np.ndarray:
    mix = np.random.default_rng(table + 100).integers(1, 2**62, 8, dtype=np.int64) | 1
    keys = (cells * mix).sum(axis=-1) ^ (cells * mix[::-1]).sum(axis=-1) >> 23
    return keys * 31 + labels.reshape((-1,) + (1,) * (keys.ndim - 1)) * 1_000_003 + table


def lattice_cells(unit: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Keys by vector, table and rank: the vector's own cell first, then the neighbours nearest to it."""
    around = minimal_vectors()
    keys = np.empty((len(unit), TABLES, 1 + PROBES), np.int64)
    for table in range(TABLES):
        turn = np.random.default_rng(table).standard_normal((unit.shape[1], 8))
        points = unit @ turn / CELL_WIDTH
        own = nearest_lattice_points(points)
        reach = (points - own / 2) @ around.T  # nearest neighbours: all lie at one distance, so by angle
        near = np.argsort(-reach, axis=1)[:, :PROBES]
        keys[:, table] = _cell_keys(np.concatenate([own[:, None], own[:, None] + around[near]], axis=1), table, labels)
    return keys


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors scaled to length 1 as rows; shorter ones end in zeros, which changes no cosine among equals in length."""
    counts = np.asarray(pc.list_value_length(vectors))
    rows = np.zeros((len(counts), counts.max(initial=1)))
    rows[np.arange(rows.shape[1]) < counts[:, None]] = np.asarray(vectors.flatten())
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _enter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = TABLES * (1 + PROBES)
    for batch in batches:
        for part in (batch.slice(at, 2000) for at in range(0, batch.num_rows, 2000)):
            lengths = np.asarray(pc.list_value_length(part.column("embedding")))
            for length in np.unique(lengths).tolist():  # vectors of different lengths share no cell
                same = part.filter(pa.array(lengths == length))
                labels = np.asarray(same.column("label")).astype(np.int64) + (length << 32)
                cells = lattice_cells(_matrix(same.column("embedding")), labels)
                ends = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * width)
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, pa.ListArray.from_arrays(ends, pa.array(cells.ravel()))], [*same.schema.names, "cells"])


def _whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold groups of equal ``columns`` whole, from sorted batches, and where the groups start."""
    def edges(table):
        values = [np.asarray(table.column(c)) for c in columns]
        return np.r_[0, 1 + np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0))]

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = edges(table)
        if starts[-1]:
            yield table.slice(0, int(starts[-1])).combine_chunks(), starts[:-1]
        rest = table.slice(int(starts[-1]))
    if rest is not None:
        yield rest.combine_chunks(), np.zeros(1, np.int64)


def _close_pairs(unit: np.ndarray, starts: np.ndarray, block: np.ndarray, across: np.ndarray) -> np.ndarray:
    """Rows of pairs within groups whose cosine reaches the limit; groups across two blocks pair only rows of both."""
    ends = np.r_[starts[1:], len(unit)]
    group = np.repeat(np.arange(len(starts)), ends - starts)
    small = (ends - starts) <= SMALL_GROUP
    found = []
    for step in range(1, SMALL_GROUP):
        i = np.flatnonzero((group[step:] == group[:-step]) & small[group[step:]]) if step < len(group) else []
        if len(i):
            near = np.einsum("ij,ij->i", unit[i], unit[i + step]) >= LEAST_COSINE
            found.append(np.stack([i[near], i[near] + step]))
    for g in np.flatnonzero(~small):
        part = unit[starts[g]:ends[g]]
        i, j = np.nonzero(np.triu(part @ part.T >= LEAST_COSINE, 1))
        found.append(np.stack([i, j]) + starts[g])
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[:, ~across[pairs[0]] | (block[pairs[0]] != block[pairs[1]])]


def _join_up(pairs: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first row that pairs connect it to."""
    low = np.arange(n)
    while True:
        last = low.copy()
        np.minimum.at(low, pairs[0], low[pairs[1]])
        np.minimum.at(low, pairs[1], low[pairs[0]])
        low = low[low]
        if (low == last).all():
            return low


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in _whole_groups(batches, ["cell", "low_block", "high_block"]):
        unit, ids = _matrix(table.column("embedding").chunk(0)), np.asarray(table.column("vec_id"))
        cell, copies = np.asarray(table.column("cell")), np.asarray(table.column("copies"))
        across = np.asarray(table.column("low_block")) != np.asarray(table.column("high_block"))
        cells = np.asarray(table.column("cells").chunk(0).flatten()).reshape(-1, TABLES, 1 + PROBES)
        pairs = _close_pairs(unit, starts, np.asarray(table.column("block")), across)
        new = []
        for at in range(0, pairs.shape[1], 20_000):  # a pair counts in the least cell that its vectors share
            a, b = cells[pairs[0, at:at + 20_000]], cells[pairs[1, at:at + 20_000]]
            shared = (a[..., None] == b[:, :, None]).any(axis=3)
            least = np.where(shared, a, np.iinfo(np.int64).max).min(axis=(1, 2))
            new.append(least == cell[pairs[0, at:at + 20_000]])
        pairs = pairs[:, np.concatenate(new)] if new else pairs
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, pairs[0], copies[pairs[1]])
        np.add.at(links, pairs[1], copies[pairs[0]])
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[_join_up(pairs, len(ids))[some]]),
                                          pa.array(links[some])], ["a", "b", "links"])


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors of different lengths are never linked.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding", "label")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    same = ["label", "embedding"]
    equal = materialize(rows.where(usable).groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                        .mapInArrow(_enter_cells, "label int, embedding array<float>, vec_id long, copies long, "
                                                  "cells array<long>"), "embedding-cells")

    entries = equal.select("vec_id", F.explode("cells").alias("cell"))
    shared = entries.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS)
    entries = (entries.join(shared, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
               .select("vec_id", "cell", "block", F.least("block", "other").alias("low_block"),
                       F.greatest("block", "other").alias("high_block")))
    group = ["cell", "low_block", "high_block"]
    found = materialize(entries.join(equal, "vec_id").repartition(*group).sortWithinPartitions(*group)
                        .select(*group, "block", "vec_id", "embedding", "copies", "cells")
                        .mapInArrow(_compare, "a long, b long, links long"), "embedding-links")

    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("others"))
    components = connected_components(found.select("a", "b")).select(F.col("id").alias("vec_id"), "component")
    firsts = (equal.join(counts, "vec_id", "left").join(components, "vec_id", "left")
              .select(*same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    linked = rows.where(usable).join(firsts, same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.expr("if(vec_id IS NULL, NULL, 0L)").alias("n_links"),
                                       F.expr("vec_id + 0L").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))

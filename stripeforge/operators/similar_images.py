"""Find images that look alike, and keep them together in a split.

An image is reduced to the mean gray of 8 x 8 equal cells. Two images are similar when these differ by at most a limit
on average. Similar images are found by hashing: each table adds up the cells with random weights, in such a way that
images that differ little land in the same interval, and takes several such sums as its key. Images that share a key in any
table are compared. With the settings below two images just at the limit are missed once in eighty times, closer ones
far less often; no others are ever linked.

Images with equal cells are compared once. Within a key, an image that has been reached is never looked
up again, so a large group of copies costs one comparison each and gives one link each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stripeforge.functions import pixels as px
from stripeforge.operators.components import connected_components
from stripeforge.session import materialize, ship_package

GRID = 8
#: Average difference of gray values (0 to 255) up to which images are similar.
SIMILAR = 4.0
TABLES, SUMS_IN_KEY = 24, 11
#: Width of an interval, in multiples of the limit.
INTERVAL = 16


def _shares(n: int) -> np.ndarray:
    """Weight of each of ``n`` pixels in each of the equal cells across them."""
    edges, at = np.linspace(0, n, GRID + 1), np.arange(n)
    inside = np.minimum(edges[1:, None], at + 1) - np.maximum(edges[:-1, None], at)
    return np.maximum(inside, 0) * GRID / n


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = []
        for height, width, channels, data in zip(*(batch.column(c) for c in ("height", "width", "n_channels", "data"))):
            size = height.as_py(), width.as_py(), channels.as_py()
            if len(data.as_py() or b"") != size[0] * size[1] * size[2]:
                cells.append(None)
                continue
            gray = px.to_rgb(px.from_bytes(data.as_py(), *size)).mean(2)
            cells.append((_shares(size[0]) @ gray @ _shares(size[1]).T).ravel())
        yield pa.RecordBatch.from_arrays([batch.column("dsc_file"), pa.array(cells, pa.list_(pa.float64()))], ["dsc_file", "cells"])


def gray_cells(images: DataFrame) -> DataFrame:
    """``dsc_file, cells`` of decoded images (``dsc_file, height, width, n_channels, data``); null for incomplete data."""
    ship_package(images.sparkSession)
    return images.select("dsc_file", "height", "width", "n_channels", "data").mapInArrow(_cells, "dsc_file string, cells array<double>")


def _matrix(cells: pa.Array) -> np.ndarray:
    return np.asarray(cells.flatten()).reshape(len(cells), GRID * GRID)


def _keys(limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, width = np.random.default_rng(64), INTERVAL * limit * GRID * GRID
        weights = rng.standard_cauchy((GRID * GRID, TABLES * SUMS_IN_KEY))
        offsets = rng.random(TABLES * SUMS_IN_KEY)
        mix = rng.integers(1, 2**62, (TABLES, SUMS_IN_KEY)) * 2 + 1
        for batch in batches:
            intervals = np.floor(_matrix(batch.column("cells")) @ weights / width + offsets).astype(np.int64)
            keys = (intervals.reshape(-1, TABLES, SUMS_IN_KEY) * mix).sum(2) + np.arange(TABLES) * mix[0, 0]
            for k in range(TABLES):
                yield pa.RecordBatch.from_arrays([pa.array(keys[:, k]), batch.column("dsc_file"), batch.column("cells")],
                                                 ["key", "dsc_file", "cells"])
    return run


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables in which every key of the sorted rows is whole."""
    held = []
    for batch in (b for b in batches if b.num_rows):
        keys = np.asarray(batch.column("key"))
        last = int(np.searchsorted(keys, keys[-1]))
        if held and last == 0 and held[-1].column("key")[-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def _reach(cells: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Links that connect all rows which chains of similar rows connect."""
    left = np.arange(len(cells))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.abs(cells[left] - cells[one]).mean(1) <= limit
            yield from ((one, other) for other in left[near])
            reached += left[near].tolist()
            left = left[~near]


def _links(limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            table = table.combine_chunks()
            keys = np.asarray(table.column("key"))
            firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
            ends = np.r_[firsts[1:], len(keys)]
            found = []
            for a, b in zip(firsts[ends > firsts + 1].tolist(), ends[ends > firsts + 1].tolist()):
                cells = _matrix(table.column("cells").slice(a, b - a).combine_chunks())
                found += [(a + i, a + j) for i, j in _reach(cells, limit)]
            names = table.column("dsc_file").combine_chunks()
            one, two = (names.take(pa.array([f[k] for f in found], pa.int64())) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([one, two], ["a", "b"])
    return run


def similar_groups(cells: DataFrame, limit: float = SIMILAR) -> DataFrame:
    """``dsc_file, group_id`` for each row of ``cells`` that has cells.

    A group holds all images that chains of similar ones connect; its id is the least ``dsc_file`` in it.
    """
    ship_package(cells.sparkSession)
    usable = cells.where("cells IS NOT NULL").select("dsc_file", "cells", F.xxhash64("cells").alias("_same"))
    first = usable.groupBy("_same").agg(F.min("dsc_file").alias("first"))
    files = materialize(usable.select("dsc_file", "_same").join(first, "_same").drop("_same"), "equal-images")
    different = usable.join(files.where("dsc_file = first"), "dsc_file", "left_semi").select("dsc_file", "cells")
    keyed = different.mapInArrow(_keys(limit), "key long, dsc_file string, cells array<double>")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(limit), "a string, b string")
    groups = connected_components(links).select(F.col("id").alias("first"), "component")
    return files.join(groups, "first", "left").select("dsc_file", F.coalesce("component", "first").alias("group_id"))

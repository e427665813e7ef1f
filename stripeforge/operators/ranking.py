"""Exact row positions without a single-task window.

A window with no partition (or with few, skewed partitions such as the
train split) sorts everything in one task. Both rankers here cut the order
into many pieces whose boundaries follow the order itself, count each
piece, turn the counts into offsets and number rows within their piece.
The result equals ``row_number()`` over the whole group, independent of how
the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stripeforge.session import materialize


def seeded_hash(seed, salt: str, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<salt>:<key>'`` (or ``'<seed>:<salt><key>'``
    when ``salt`` already ends with ``:``), a partition-independent shuffle key."""
    prefix = f"{seed}:{salt}" if salt.endswith(":") else f"{seed}:{salt}:"
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(prefix), k.cast("string")))


def _join_offsets(df: DataFrame, offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(offsets[k])
        cond = c if cond is None else cond & c
    joined = df.join(offsets, cond, "inner")
    for k in keys:
        joined = joined.drop(offsets[k])
    return joined


def rank_by_hash(df: DataFrame, group_cols: Sequence[str], hash_col: str, tie_col: str,
                 bucket_hex_digits: int = 3, position: str = "position",
                 group_size: str | None = None) -> DataFrame:
    """1-based ``position`` within ``group_cols`` ordered by ``hash_col, tie_col``.

    ``hash_col`` must be a hex digest; its first ``bucket_hex_digits``
    characters form the bucket, so buckets are even in size and ordered
    like the digest. The bucket counts (at most groups x 16^digits rows)
    are the only data that a window sees whole; AQE broadcasts the offsets
    when they are small and shuffles them otherwise.
    """
    group_cols = list(group_cols)
    bucket = F.conv(F.substring(F.col(hash_col), 1, bucket_hex_digits), 16, 10).cast("int")
    staged = df.withColumn("_bucket", bucket)
    counts = staged.groupBy(*group_cols, "_bucket").agg(F.count("*").alias("_n"))
    in_group = Window.partitionBy(*group_cols)
    running = in_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_bucket",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(in_group).alias("_group_size"))
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(hash_col, tie_col)
    numbered = _join_offsets(staged, offsets, group_cols + ["_bucket"])
    numbered = numbered.withColumn(position, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
    if group_size:
        numbered = numbered.withColumn(group_size, F.col("_group_size").cast("bigint"))
    return numbered.drop("_bucket", "_offset", "_group_size")


def rank_by_order(df: DataFrame, order_cols: Sequence[str], position: str = "position") -> DataFrame:
    """0-based global ``position`` in ascending ``order_cols`` order.

    Rows are range-partitioned and sorted once and written with their number in the partition. A
    partition's rows start where those before it end, so one count for each partition is all that
    moves afterwards. Keys should be unique, or ties broken by a unique last column, for the numbering
    to be deterministic.
    """
    order_cols = list(order_cols)
    place = F.monotonically_increasing_id()  # partition number, then 33 bits for the row in it
    ordered = materialize(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).withColumn("_place", place),
                          "ranked")
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return ordered.join(F.broadcast(offsets), part == F.col("_part")).withColumn(position, F.col("_offset") + row).drop(
        "_place", "_part", "_offset")

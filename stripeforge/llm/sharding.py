"""Shuffle rows uniformly into shards of exactly equal size.

Every row falls into a block by a hash of all its columns. How many rows of each block go to each
shard is drawn first: the rows of a uniform shuffle would spread in just this way
(a multivariate hypergeometric draw, block by block). Then each block permutes its
rows and deals them out by those counts, the rows move to their shards, and each shard
permutes what it has got. No global sort is needed, and shard sizes are at most one apart.

Blocks and the parts of a shard hold about ``BLOCK_ROWS`` rows, so no task grows with the table;
the driver sees one count for each block. Rows that are equal in all columns are
interchangeable. The same rows and seed give the same shards and slots,
however the input is partitioned.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stripeforge.sources.tables import read_table

SHARDS = 8
BLOCK_ROWS = 20_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows drawn without replacement are among the ``good`` ones.

    The probabilities are built outwards from the likeliest count as far as they matter in double
    precision, so the size of the population does not matter.
    """
    total, low, high = good + bad, max(0, taken - bad), min(good, taken)
    if low == high:
        return low
    likeliest = min(high, max(low, (taken + 1) * (good + 1) // (total + 2)))
    share = good / total
    reach = 40 + int(12 * math.sqrt(taken * share * (1 - share)))
    k = np.arange(max(low, likeliest - reach), min(high, likeliest + reach), dtype=float)
    steps = np.log((good - k) * (taken - k)) - np.log((k + 1) * (bad - taken + k + 1))
    weights = np.r_[0.0, np.cumsum(steps)]
    weights = np.cumsum(np.exp(weights - weights.max()))
    return int(max(low, likeliest - reach) + np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; rows add up to the blocks, columns to the shards."""
    rng, free, out = np.random.default_rng(seed), list(shards), []
    for size in blocks:
        rest, room, row = size, sum(free), []
        for k, places in enumerate(free):
            room -= places
            row.append(draw_hypergeometric(rng, places, room, rest))
            rest -= row[-1]
            free[k] -= row[-1]
        out.append(row)
    return out


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """``df`` with columns ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).

    They replace columns of ``df`` with these names. Nulls are values like any other, in every column, and each
    repeated row has a place of its own. An empty table stays empty.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    draw = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), *[df[c] for c in df.columns])
    total = df.count()
    n_blocks, n_parts = -(-max(total, 1) // BLOCK_ROWS), -(-max(total, 1) // (BLOCK_ROWS * shards))
    part_of = lambda c: F.pmod(c, F.lit(n_parts)).cast("int")
    drawn = df.select(F.struct(F.lit(0), *[df[c] for c in kept]).alias("row"), draw(1).alias("first"), draw(2).alias("second"))
    drawn = drawn.withColumn("block", F.pmod("first", F.lit(n_blocks)).cast("int"))

    counts = {r["block"]: r["count"] for r in drawn.groupBy("block").count().collect()}
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([counts[b] for b in sorted(counts)], sizes, seed)
    bounds = [{"block": b, "bounds": np.cumsum(row).tolist()} for b, row in zip(sorted(counts), matrix)]
    ends = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(bounds)),
                                                      "array<struct<block: int, bounds: array<long>>>")))

    def dealt(rows: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("block").orderBy("first", "second"))
        return (rows.withColumn("place", place).join(ends, "block")
                .withColumn("shard", F.size(F.filter("bounds", _below("place"))))
                .withColumn("part", part_of(F.col("second"))))

    parts = dealt(drawn.drop("row")).groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("second", "first")
    return (dealt(drawn).join(starts, ["shard", "part"])
            .withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
            .select(*[F.col("row")[c].alias(c) for c in kept], F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")))


def _below(place: str):
    return lambda end: end < F.col(place)


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null), plus one for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; the number of rows in the shards is equal to within one."""
    docs = shuffle_into_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", text_size(F.col("text")).alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

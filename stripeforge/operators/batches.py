"""Mini-batches: stripe coverage of manifests, batch assembly and normalization.

Batch membership is decided on names alone (seeded order, position, batch
and slot); stripe bytes are then joined in once and grouped by batch, a
group of exactly ``batch_size`` rows. Pixels are turned into floats last,
after the shuffle, so the shuffle carries bytes rather than doubles.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.operators.manifests import assign_batches, epoch_order
from stripeforge.operators.ranking import rank_by_hash, seeded_hash
from stripeforge.session import ship_package


def stripe_coverage(manifest_names: DataFrame, stripe_names: DataFrame) -> DataFrame:
    """Counts of stripe names in both sets, only in the manifests, only among stripes.

    Both inputs hold ``stripe_file``. Always three rows.
    """
    m = manifest_names.select("stripe_file").distinct().withColumn("_m", F.lit(True))
    s = stripe_names.select("stripe_file").distinct().withColumn("_s", F.lit(True))
    joined = m.join(s, "stripe_file", "full_outer")
    status = (F.when(F.col("_m") & F.col("_s"), F.lit("both"))
              .when(F.col("_m"), F.lit("manifest_only")).otherwise(F.lit("stripes_only")))
    counts = joined.groupBy(status.alias("status")).agg(F.count("*").alias("stripes"))
    spark = manifest_names.sparkSession
    statuses = spark.createDataFrame([("both",), ("manifest_only",), ("stripes_only",)], "status string")
    return (statuses.join(counts, "status", "left")
            .select("status", F.coalesce(F.col("stripes"), F.lit(0)).cast("bigint").alias("stripes")))


def manifest_only(manifest_names: DataFrame, stripe_names: DataFrame) -> DataFrame:
    """Manifest rows whose stripe was not produced."""
    return manifest_names.join(stripe_names.select("stripe_file"), "stripe_file", "left_anti")


def manifest_order(rows: DataFrame, seed=presets.SEED) -> DataFrame:
    """Gapless ``position`` of the given manifest rows in their dataset's manifest order, and ``epoch_rows``."""
    hashed = rows.withColumn("_h", seeded_hash(seed, "manifest", "stripe_file"))
    ranked = rank_by_hash(hashed, ["dataset"], "_h", "stripe_file", group_size="epoch_rows")
    return ranked.withColumn("position", F.col("position") - F.lit(1)).drop("_h")


def batch_slots(train: DataFrame, epochs: int = 1, seed=presets.SEED, first_epoch: int = 0,
                batch_size: int = presets.BATCH_SIZE, shuffle: bool = True) -> DataFrame:
    """``epoch, batch_id, slot, stripe_file, binary_lesion_type`` of full batches.

    With ``shuffle`` off every epoch keeps the order of the written manifest.
    """
    if shuffle:
        ordered = epoch_order(train, epochs, seed, first_epoch, with_size=True)
    else:
        ranked = manifest_order(train.withColumn("dataset", F.lit("train")), seed)
        ordered = ranked.withColumn("epoch", F.explode(F.sequence(F.lit(first_epoch),
                                                                  F.lit(first_epoch + epochs - 1))))
    return assign_batches(ordered, batch_size).select(
        "epoch", "batch_id", "slot", "stripe_file", "binary_lesion_type")


def assemble(slots: DataFrame, stripes: DataFrame, of: str = "epoch") -> DataFrame:
    """One row per batch of each ``of`` (epoch or dataset): files, labels and stripe bytes in slot order.

    ``stripes`` holds ``stripe_file, data``. The slot table is small next to
    the bytes; the join is left to the optimizer, which broadcasts it when
    its measured size allows, so bytes move once, into their batch.
    """
    joined = slots.join(stripes.select("stripe_file", "data"), "stripe_file")
    item = F.struct("slot", "stripe_file", "binary_lesion_type", "data")
    grouped = joined.groupBy(of, "batch_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select(of, "batch_id",
                          F.col("_items.stripe_file").alias("files"),
                          F.col("_items.binary_lesion_type").alias("y"),
                          F.col("_items.data").alias("stripes"))


def _normalize_batches(batches, shape, keep):
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        # One output batch per mini-batch: its doubles are 8 times its bytes.
        for one in (batch.slice(i, 1) for i in range(batch.num_rows)):
            slots = [np.frombuffer(s.as_buffer(), dtype=np.uint8) for s in one.column("stripes")[0].values]
            ends = np.r_[0, np.cumsum([len(s) for s in slots])].astype(np.int32)
            pixels = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(slots) / 255.0))
            yield pa.RecordBatch.from_arrays(
                [*[one.column(k) for k in keep], pa.array([list(shape)], pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(pa.array([0, len(slots)], pa.int32()), pixels),
                 one.column("y")], names=[*keep, "shape", "x", "y"])


def normalize_batches(assembled: DataFrame, batch_size: int = presets.BATCH_SIZE,
                      stripe=presets.STORED_STRIPE_SIZE, keep: Sequence[str] = ("epoch", "batch_id")) -> DataFrame:
    """Batches with ``x`` (bytes divided by 255, one array per slot) and ``shape``."""
    ship_package(assembled.sparkSession)
    shape = (batch_size, stripe[1], stripe[0], 3)
    types = dict(assembled.dtypes)
    kernel = functools.partial(_normalize_batches, shape=shape, keep=list(keep))
    return assembled.select(*keep, "y", "stripes").mapInArrow(
        kernel, ", ".join(f"{k} {types[k]}" for k in keep) + ", shape array<int>, x array<array<double>>, y array<bigint>")

"""Batch jobs: manifest coverage by stripes, assembled and normalized mini-batches.

The stripes come from augmentation (:mod:`stripeforge.plans.images`); the
jobs accept a written stripes table through ``stripes_path`` and otherwise
run augmentation once and read its written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.operators import batches as bt
from stripeforge.operators.images import channel_moments
from stripeforge.operators.manifests import assign_batches
from stripeforge.plans.images import augment_images
from stripeforge.plans.split import manifests, train_manifest
from stripeforge.session import job_dir, materialize, new_path, write_new


def _stripes(spark: SparkSession, tables_dir: str, stripes_path: str | None) -> DataFrame:
    if stripes_path:
        return spark.read.parquet(stripes_path)
    return augment_images(spark, tables_dir, jpeg=False)


def manifest_stripe_coverage(spark: SparkSession, tables_dir: str, stripes_path: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Stripe names in both manifests and stripes, only in manifests, only among stripes.

    Writes the manifest rows without a stripe to ``<out>/manifest_only`` for
    repair.
    """
    out = out_dir or job_dir(spark, "stripe-coverage")
    names = manifests(spark, tables_dir).select("dataset", "stripe_file")
    made = _stripes(spark, tables_dir, stripes_path).select("stripe_file")
    write_new(bt.manifest_only(names, made), f"{out}/manifest_only")
    return bt.stripe_coverage(names, made)


def _train_slots(spark, tables_dir, stripes, epochs, seed, batch_size, shuffle, out):
    train = train_manifest(spark, tables_dir, seed)
    write_new(bt.manifest_only(train, stripes), f"{out}/missing_stripes")
    present = train.join(stripes.select("stripe_file"), "stripe_file", "left_semi")
    return bt.batch_slots(present, epochs, seed, 0, batch_size, shuffle)


def assemble_batches(spark: SparkSession, tables_dir: str, stripes_path: str | None = None,
                     seed=presets.SEED, batch_size: int = presets.BATCH_SIZE,
                     out_dir: str | None = None) -> DataFrame:
    """Epoch 0's full batches of the train manifest: names, labels and stripe bytes by slot."""
    out = out_dir or job_dir(spark, "assemble-batches")
    stripes = _stripes(spark, tables_dir, stripes_path)
    slots = _train_slots(spark, tables_dir, stripes, 1, seed, batch_size, True, out)
    return bt.assemble(slots, stripes).select("batch_id", "files", "y", "stripes")


def build_batches(spark: SparkSession, tables_dir: str, stripes_path: str | None = None,
                  epochs: int = 1, seed=presets.SEED, batch_size: int = presets.BATCH_SIZE,
                  shuffle: bool = True, out_dir: str | None = None) -> DataFrame:
    """Per epoch, full mini-batches of normalized stripe pixels and labels; written.

    Writes ``<out>/batches`` partitioned by epoch and ``<out>/missing_stripes``
    (train manifest rows whose stripe does not exist).
    """
    out = out_dir or job_dir(spark, "batches")
    stripes = _stripes(spark, tables_dir, stripes_path)
    slots = _train_slots(spark, tables_dir, stripes, epochs, seed, batch_size, shuffle, out)
    normalized = bt.normalize_batches(bt.assemble(slots, stripes), batch_size, _stripe_size(stripes))
    path = new_path(spark, f"{out}/batches")
    normalized.write.partitionBy("epoch").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(F.col("epoch").cast("int").alias("epoch"), "batch_id", "shape", "x", "y")


def _stripe_size(stripes: DataFrame) -> tuple[int, int]:
    """Width and height of the stripes; all of one augmentation have the same."""
    return tuple(stripes.select("width", "height").first() or presets.STORED_STRIPE_SIZE)


def evaluation_batches(spark: SparkSession, tables_dir: str, stripes_path: str | None = None,
                       batch_size: int = presets.BATCH_SIZE, out_dir: str | None = None) -> DataFrame:
    """Full mini-batches of the validation and test manifests, in manifest order.

    Manifest rows without a stripe are left out and written to ``<out>/missing_stripes``.
    """
    out = out_dir or job_dir(spark, "evaluation-batches")
    stripes = _stripes(spark, tables_dir, stripes_path)
    rows = materialize(manifests(spark, tables_dir).where("dataset IN ('val', 'test')"), "evaluation-manifest")
    write_new(bt.manifest_only(rows, stripes), f"{out}/missing_stripes")
    present = bt.manifest_order(rows.join(stripes.select("stripe_file"), "stripe_file", "left_semi"))
    assembled = bt.assemble(assign_batches(present, batch_size), stripes, of="dataset")
    return bt.normalize_batches(assembled, batch_size, _stripe_size(stripes), keep=["dataset", "batch_id", "files"]) \
        .select("dataset", "batch_id", "shape", "files", "x", "y")


def channel_statistics(spark: SparkSession, tables_dir: str, stripes_path: str | None = None) -> DataFrame:
    """Mean and population standard deviation of each colour channel over all training stripes."""
    stripes = _stripes(spark, tables_dir, stripes_path)
    train = train_manifest(spark, tables_dir).select("stripe_file")
    return channel_moments(stripes.join(train, "stripe_file", "left_semi"))

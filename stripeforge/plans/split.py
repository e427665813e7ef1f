"""Split and manifest jobs: quotas, positions, splits, variants, manifests, batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.functions.names import stripe_name as _stripe_name
from stripeforge.operators import manifests as man
from stripeforge.operators import split as sp
from stripeforge.plans.catalog import catalog
from stripeforge.session import job_dir, materialize, new_path


def split_catalog(spark: SparkSession, tables_dir: str, seed=presets.SEED) -> DataFrame:
    cat = catalog(spark, tables_dir).select("dsc_file", "lesion_type", "diagnosis", "resolution")
    return sp.stratified_split(materialize(cat, "split-input"), seed=seed)


def manifests(spark: SparkSession, tables_dir: str, seed=presets.SEED) -> DataFrame:
    """Manifest rows of all splits, from a written split (cheap to read twice)."""
    return man.build_manifests(materialize(split_catalog(spark, tables_dir, seed), "split"))


def train_manifest(spark: SparkSession, tables_dir: str, seed=presets.SEED) -> DataFrame:
    m = manifests(spark, tables_dir, seed)
    return m.where(F.col("dataset") == "train").select("stripe_file", "binary_lesion_type")


def stratum_quotas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each (diagnosis, resolution) stratum and its exact val, test, train counts."""
    return sp.stratum_quotas(catalog(spark, tables_dir))


def stratum_position(spark: SparkSession, tables_dir: str, seed=presets.SEED) -> DataFrame:
    """Seeded 1-based position of each image in its stratum."""
    cat = materialize(catalog(spark, tables_dir).select("dsc_file", "diagnosis", "resolution"), "split-input")
    return sp.stratum_position(cat, seed=seed).select("dsc_file", "diagnosis", "resolution",
                                                      "position", "stratum_size")


def stratified_split(spark: SparkSession, tables_dir: str, seed=presets.SEED) -> DataFrame:
    """Each catalog image assigned to train, val or test."""
    return split_catalog(spark, tables_dir, seed).select(
        "dsc_file", "lesion_type", "diagnosis", "resolution", "dataset")


def _variant_count(label):
    count = F.lit(len(presets.DEFAULT_VARIANTS[0]) * len(presets.DEFAULT_VARIANTS[1]))
    for name, (angles, flips) in presets.VARIANT_POLICY.items():
        count = F.when(label == F.lit(name), F.lit(len(angles) * len(flips))).otherwise(count)
    return count.cast("bigint")


def split_class_counts(spark: SparkSession, tables_dir: str, seed=presets.SEED) -> DataFrame:
    """Images and augmented stripes per split and trainable class."""
    split = split_catalog(spark, tables_dir, seed)
    kept = split.where(F.col("lesion_type").isin(*presets.TRAINABLE_LABELS))
    counts = kept.groupBy("dataset", "lesion_type").agg(F.count("*").alias("images"))
    return counts.select("dataset", "lesion_type", "images",
                         (F.col("images") * _variant_count(F.col("lesion_type"))).alias("stripes"))


def select_subset(spark: SparkSession, tables_dir: str, dataset: str = "train") -> DataFrame:
    """Images of one split with a trainable label."""
    return sp.select_subset(split_catalog(spark, tables_dir), dataset).select("dsc_file", "lesion_type")


def encode_label(spark: SparkSession, tables_dir: str, dataset: str = "train") -> DataFrame:
    """0/1 labels of one split's trainable images, keyed by ``stripe_file``."""
    subset = sp.select_subset(split_catalog(spark, tables_dir), dataset).select("dsc_file", "lesion_type")
    return sp.encode_label(subset)


def variant_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Angles and flips each lesion label present in the catalog receives."""
    return man.variant_policy(catalog(spark, tables_dir))


def expand_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per split image and variant of its label, with the stripe name."""
    return man.expand_variants(split_catalog(spark, tables_dir))


def stripe_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stripe name of every expanded variant."""
    expanded = man.expand_variants(split_catalog(spark, tables_dir))
    return expanded.select("dsc_file", "angle", "flip",
                           _stripe_name().alias("stripe_file"))


def build_manifests(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    seed=presets.SEED, file_format: str = "parquet") -> DataFrame:
    """Write one shuffled manifest per split under ``<out>/manifests/dataset=<split>``.

    Rows carry their shuffle ``position``; files are range-partitioned on
    it and sorted within, so reading a split's part files in name order
    gives the shuffled order without any global sort at read time.
    """
    return write_manifests(manifests(spark, tables_dir, seed), out_dir or job_dir(spark, "manifests"), seed, file_format)


def write_manifests(rows: DataFrame, out_dir: str, seed=presets.SEED, file_format: str = "parquet") -> DataFrame:
    """Shuffle manifest rows and write them under ``<out>/manifests/dataset=<split>``; returns them as written."""
    spark = rows.sparkSession
    ranked = man.shuffle_manifest(rows, seed)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    laid_out = (ranked.repartitionByRange(parts, "dataset", "position")
                .sortWithinPartitions("dataset", "position"))
    writer = laid_out.write.partitionBy("dataset")
    path = new_path(spark, f"{out_dir}/manifests")
    if file_format == "csv":
        writer.option("header", "true").csv(path)
        stored = (spark.read.option("header", "true")
                  .schema("stripe_file string, binary_lesion_type bigint, position bigint, dataset string")
                  .csv(path))
    else:
        writer.parquet(path)
        stored = spark.read.parquet(path)
    return stored.select("dataset", "stripe_file", "binary_lesion_type")


def shuffle_manifest(spark: SparkSession, tables_dir: str, seed=presets.SEED) -> DataFrame:
    """Seeded 0-based position of each manifest row within its split."""
    return man.shuffle_manifest(manifests(spark, tables_dir, seed), seed).select(
        "dataset", "stripe_file", "position")


def epoch_order(spark: SparkSession, tables_dir: str, epochs: int = 2, seed=presets.SEED) -> DataFrame:
    """Per-epoch seeded order of the training manifest."""
    return man.epoch_order(train_manifest(spark, tables_dir, seed), epochs, seed).select(
        "epoch", "stripe_file", "position")


def assign_batches(spark: SparkSession, tables_dir: str, epoch: int = 0,
                   batch_size: int = presets.BATCH_SIZE, seed=presets.SEED) -> DataFrame:
    """Batch and slot of each training row in one epoch; the partial batch is dropped."""
    ordered = man.epoch_order(train_manifest(spark, tables_dir, seed), 1, seed, first_epoch=epoch,
                              with_size=True)
    return man.assign_batches(ordered, batch_size).select(
        "stripe_file", "binary_lesion_type", "batch_id", "slot")


def batch_count(spark: SparkSession, tables_dir: str, batch_size: int = presets.BATCH_SIZE) -> DataFrame:
    """Full batches and left-over rows per manifest."""
    return man.batch_count(manifests(spark, tables_dir), batch_size)


def split_leakage_check(spark: SparkSession, tables_dir: str, fail: bool = True) -> DataFrame:
    """Images or stripes that land in two splits; empty for a correct run.

    With ``fail`` the run stops with an error when any violation exists.
    """
    split = materialize(split_catalog(spark, tables_dir), "split")
    images = (split.groupBy("dsc_file").agg(F.array_sort(F.collect_set("dataset")).alias("datasets")))
    image_rows = images.where(F.size("datasets") > 1).select(
        F.lit("image").alias("kind"), F.col("dsc_file").alias("name"), "datasets")
    stripes = (man.build_manifests(split).groupBy("stripe_file")
               .agg(F.collect_set("dataset").alias("_m"))
               .withColumn("_img", F.expr("substring(stripe_file, 1, char_length(stripe_file) - 11)")))
    joined = stripes.join(images.withColumnRenamed("dsc_file", "_img").withColumnRenamed("datasets", "_s"),
                          "_img", "left")
    involved = F.array_sort(F.array_union("_m", F.coalesce("_s", F.array().cast("array<string>"))))
    stripe_rows = (joined.withColumn("datasets", involved).where(F.size("datasets") > 1)
                   .select(F.lit("stripe").alias("kind"), F.col("stripe_file").alias("name"), "datasets"))
    found = image_rows.unionByName(stripe_rows)
    if fail and found.limit(1).count() > 0:
        raise RuntimeError("split leakage: an image or stripe is in more than one split")
    return found

"""Feeds over landed description versions: the change feed and the catalog upsert.

Both keep one state row per description file in the stream's checkpoint,
built by aggregates that only ever move forward (``max`` of the version
order), so replayed or repeated micro-batches and versions landing out of
order leave the same state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge import presets, schemas
from stripeforge.functions.sizes import with_size_measures
from stripeforge.operators import catalog as cat
from stripeforge.session import current_path, new_path
from stripeforge.sources.descriptions import parse_description_fields
from stripeforge.streaming.feeds import batch_partition_sink, compact, latest_per_key, run_available, table_stream

DESCRIPTION_FIELDS = ("parse_ok", "pixels_x", "pixels_y", "benign_malignant", "diagnosis",
                      "diagnosis_confirm_type")


def distinct_versions(descriptions: DataFrame) -> DataFrame:
    """The stream with exact repeats of ``(dsc_file, modified_at, body)`` removed.

    The dedup state holds a digest of the body, not the body.
    """
    return (descriptions.withColumn("_digest", F.sha2("body", 256))
            .dropDuplicates(["dsc_file", "modified_at", "_digest"]).drop("_digest"))


def version_history_updates(descriptions: DataFrame) -> DataFrame:
    """Per file: versions, first and last landing, and the labels of both ends (update mode)."""
    parsed = parse_description_fields(distinct_versions(descriptions))
    return parsed.groupBy("dsc_file").agg(
        F.count("*").alias("versions"),
        F.min(F.struct("modified_at", "body", "benign_malignant")).alias("first"),
        F.max(F.struct("modified_at", "body", "benign_malignant")).alias("last"))


def changed_files(current: DataFrame) -> DataFrame:
    """Files with more than one version, and whether the raw label changed."""
    first, last = F.col("first.benign_malignant"), F.col("last.benign_malignant")
    return current.where(F.col("versions") > 1).select(
        "dsc_file", "versions", F.col("first.modified_at").alias("first_at"),
        F.col("last.modified_at").alias("last_at"), first.alias("label_first"),
        last.alias("label_last"), (~first.eqNullSafe(last)).alias("label_changed"))


def run_description_change_feed(spark: SparkSession, descriptions_path: str, out_dir: str,
                                 max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Run the change feed over what has landed; return files with several versions."""
    stream = table_stream(spark, descriptions_path, schemas.DESCRIPTIONS, max_files_per_trigger)
    run_available(version_history_updates(stream), batch_partition_sink(f"{out_dir}/updates"),
                  f"{out_dir}/checkpoint")
    compact(spark, f"{out_dir}/updates", ["dsc_file"], compact_every)
    return changed_files(latest_per_key(spark, f"{out_dir}/updates", ["dsc_file"]))


def _extension_rank(name, extensions: Sequence[str]):
    rank = F.lit(None).cast("int")
    for i, e in reversed(list(enumerate(extensions))):
        rank = F.when(name.endswith(F.lit(e)), F.lit(i)).otherwise(rank)
    return rank


def catalog_inputs(descriptions: DataFrame, image_files: DataFrame,
                   extensions: Sequence[str] = presets.IMAGE_EXTENSIONS) -> DataFrame:
    """Both landing streams as one stream keyed by ``dsc_file``.

    Description rows carry their version and parsed fields; image-file rows
    carry the extension's preference rank. Files with other extensions are
    left out.
    """
    versions = parse_description_fields(descriptions.select("dsc_file", "modified_at", "body"))
    desc = versions.select(
        "dsc_file",
        F.struct("modified_at", "body", *DESCRIPTION_FIELDS).alias("version"),
        F.lit(None).cast("struct<rank:int,ext:string>").alias("file"))
    name = F.substring_index(F.col("path"), "/", -1)
    rank = _extension_rank(name, extensions)
    exts = F.array(*[F.lit(e) for e in extensions])
    files = (image_files.select(name.alias("_name"), rank.alias("_rank"))
             .where(F.col("_rank").isNotNull())
             .withColumn("_ext", F.element_at(exts, F.col("_rank") + 1))
             .select(F.expr("substring(_name, 1, char_length(_name) - char_length(_ext))").alias("dsc_file"),
                     F.lit(None).cast(desc.schema["version"].dataType).alias("version"),
                     F.struct(F.col("_rank").alias("rank"), F.col("_ext").alias("ext")).alias("file")))
    return desc.unionByName(files)


def catalog_state_updates(inputs: DataFrame) -> DataFrame:
    """Per ``dsc_file``: its current description version and its best image file.

    ``max`` keeps the latest version (ties to the greatest body) and ``min``
    the most preferred extension; both ignore rows from the other stream.
    """
    return inputs.groupBy("dsc_file").agg(F.max("version").alias("version"),
                                          F.min("file").alias("file"))


def catalog_from_state(state: DataFrame, rules=presets.LABEL_RULES) -> DataFrame:
    """Catalog rows of the keys whose state is usable and has an image."""
    usable = state.where(F.col("version.parse_ok") & F.col("version.pixels_x").isNotNull()
                         & F.col("version.pixels_y").isNotNull() & F.col("file").isNotNull())
    raw = usable.select(
        "dsc_file", F.col("file.ext").alias("img_ext"),
        F.col("version.pixels_x").alias("width"), F.col("version.pixels_y").alias("height"),
        F.col("version.benign_malignant").alias("lesion_type"), F.col("version.diagnosis").alias("diagnosis"),
        F.col("version.diagnosis_confirm_type").alias("diagnosis_confirm_type"))
    cleaned = with_size_measures(cat.clean_labels(cat.fill_unknown(raw), rules))
    return cleaned.select(*cat.CATALOG_COLUMNS)


def run_upsert_catalog(spark: SparkSession, descriptions_path: str, image_files_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Merge what has landed into the catalog state; write and return the catalog table.

    The stream's checkpoint records which input files were processed, so a
    restart resumes without loss or double work. ``<out>/updates`` holds the
    state rows changed per batch. Each run writes the catalog from the
    current state as a new version, ``<out>/catalog/version=<n>`` with ``n``
    the last batch merged; the greatest version is the current table.
    """
    desc = table_stream(spark, descriptions_path, schemas.DESCRIPTIONS, max_files_per_trigger)
    files = table_stream(spark, image_files_path, schemas.IMAGE_FILES, max_files_per_trigger)
    run_available(catalog_state_updates(catalog_inputs(desc, files)),
                  batch_partition_sink(f"{out_dir}/updates"), f"{out_dir}/checkpoint")
    updates = spark.read.parquet(f"{out_dir}/updates")
    version = updates.agg(F.max("batch_id")).collect()[0][0]
    target = f"{out_dir}/catalog/version={version}"
    if current_path(spark, target) is None:  # also when an earlier run was stopped while it wrote
        compact(spark, f"{out_dir}/updates", ["dsc_file"], compact_every)
        state = latest_per_key(spark, f"{out_dir}/updates", ["dsc_file"])
        catalog_from_state(state).write.parquet(new_path(spark, target))
    return spark.read.schema(schemas.CATALOG).parquet(current_path(spark, target))


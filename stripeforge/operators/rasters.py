"""Join catalog images to their decoded rasters.

The raster table is by far the largest input. Statuses are computed from
raster metadata only (no ``data`` column is read). Pixels are attached by one
inner join with the catalog's key table on ``origin``. Spark broadcasts the keys
while their written size is under its threshold. For larger catalogs, store the
rasters bucketed by ``origin`` (see :func:`bucket_rasters`); the join then moves
only the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.sources.image_files import file_name

def origin_of(path_col: str = "img_path"):
    return F.concat(F.lit("file:"), F.col(path_col))


def raster_status(catalog_keys: DataFrame, rasters: DataFrame) -> DataFrame:
    """Catalog keys with ``status, height, width, n_channels`` from raster metadata only.

    ``catalog_keys`` holds ``dsc_file``, ``origin`` and any columns to carry
    along. Status is ``'missing'`` without a raster, ``'undecodable'`` when
    its height is not positive, else ``'ok'``.
    """
    meta = rasters.select("origin", "height", "width", "n_channels")
    joined = catalog_keys.join(meta, "origin", "left")
    status = (F.when(F.col("height").isNull(), F.lit("missing"))
              .when(F.col("height") <= 0, F.lit("undecodable"))
              .otherwise(F.lit("ok")))
    return joined.withColumn("status", status)


def bucket_rasters(rasters: DataFrame, table: str, buckets: int) -> DataFrame:
    """Save ``rasters`` as a new catalog table bucketed and sorted by ``origin``, and return it.

    Written once, it spares every later join on ``origin`` the shuffle of the pixels.
    """
    rasters.write.bucketBy(buckets, "origin").sortBy("origin").saveAsTable(table)
    return rasters.sparkSession.table(table)


def attach_rasters(catalog: DataFrame, rasters: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per catalog row (with ``img_path``): status and, when ok, the raster.

    Columns: ``dsc_file, status, height, width, n_channels, data`` and the
    catalog columns named in ``carry``. ``catalog`` should be a written table, whose
    size Spark knows when it plans the join.
    """
    carry = list(carry)
    keys = catalog.select("dsc_file", origin_of().alias("origin"), *carry)
    pixels = rasters.where("height > 0").select("origin", "height", "width", "n_channels", "data").join(keys, "origin")
    ok_rows = pixels.select("dsc_file", F.lit("ok").alias("status"), "height", "width", "n_channels",
                            "data", *carry)
    other = raster_status(keys, rasters).where(F.col("status") != "ok").select(
        "dsc_file", "status", *[F.lit(None).cast(t).alias(c) for c, t in
                                (("height", "int"), ("width", "int"), ("n_channels", "int"),
                                 ("data", "binary"))], *carry)
    return ok_rows.unionByName(other)


def expected_bytes():
    """Bytes of a complete raster of the given size."""
    return F.col("height").cast("bigint") * F.col("width").cast("bigint") * F.col("n_channels").cast("bigint")


def unusable_rasters(keys: DataFrame, rasters: DataFrame) -> DataFrame:
    """``dsc_file, status`` of images that cannot be cut: ``missing``, ``undecodable`` or ``short_data``."""
    sizes = rasters.select("origin", (F.length("data") != expected_bytes()).alias("_short"))
    status = raster_status(keys.select("dsc_file", origin_of().alias("origin")), rasters).join(sizes, "origin", "left")
    found = F.when((F.col("status") == "ok") & F.col("_short"), F.lit("short_data")).otherwise(F.col("status"))
    return status.select("dsc_file", found.alias("status")).where("status <> 'ok'")


def validate_images(image_files: DataFrame, rasters: DataFrame,
                    extensions: Sequence[str] = presets.IMAGE_EXTENSIONS) -> DataFrame:
    """Each accepted, non-hidden image file checked against its raster.

    ``reason``: ``'empty'`` for a zero-length file, ``'missing_raster'``,
    ``'undecodable'`` or ``'short_data'``; null when valid. Only the raster's
    byte count crosses the join, never its bytes.
    """
    name = file_name(F.col("path"))
    accepted = None
    for e in extensions:
        c = name.endswith(F.lit(e))
        accepted = c if accepted is None else accepted | c
    hidden = name.startswith("_") | name.startswith(".")
    files = image_files.where(accepted & ~hidden).select("path", "length",
                                                         F.concat(F.lit("file:"), "path").alias("origin"))
    meta = rasters.select("origin", "height", "width", "n_channels",
                          F.length("data").cast("bigint").alias("_bytes"))
    joined = files.join(meta, "origin", "left")
    reason = (F.when(F.col("length") == 0, F.lit("empty"))
              .when(F.col("height").isNull(), F.lit("missing_raster"))
              .when((F.col("height") <= 0) | (F.col("width") <= 0), F.lit("undecodable"))
              .when(F.col("_bytes") != expected_bytes(), F.lit("short_data")))
    return joined.select("path", reason.isNull().alias("valid"), reason.alias("reason"))


def duplicate_rasters(attached: DataFrame, split: DataFrame) -> DataFrame:
    """Groups of two or more catalog images with byte-identical rasters.

    Pixels are reduced map-side to a SHA-256 digest, so only digests are
    shuffled. Images are copies when size, channels and digest agree.
    Columns: ``first_dsc_file, dsc_files, copies, datasets``.
    """
    keyed = attached.where(F.col("status") == "ok").select(
        "dsc_file", "width", "height", "n_channels", F.sha2("data", 256).alias("_digest"))
    same = ["width", "height", "n_channels", "_digest"]
    several = keyed.groupBy(*same).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    with_split = keyed.join(several, same).join(split.select("dsc_file", "dataset"), "dsc_file", "left")
    groups = with_split.groupBy(*same).agg(
        F.count("*").alias("copies"),
        F.array_sort(F.collect_list("dsc_file")).alias("dsc_files"),
        F.array_sort(F.collect_set("dataset")).alias("datasets"))
    return groups.select(
        F.element_at("dsc_files", 1).alias("first_dsc_file"), "dsc_files", "copies", "datasets")


def size_mismatch(catalog: DataFrame, rasters: DataFrame) -> DataFrame:
    """Catalog images whose raster orientation disagrees with the described size."""
    keys = catalog.select("dsc_file", "width", "height", origin_of().alias("origin"))
    status = raster_status(keys.select("dsc_file", "origin"), rasters).where(F.col("status") == "ok")
    joined = keys.join(status.select("dsc_file", F.col("width").alias("raster_width"),
                                     F.col("height").alias("raster_height")), "dsc_file")
    described = F.signum(F.col("width") - F.col("height"))
    decoded = F.signum(F.col("raster_width") - F.col("raster_height"))
    return joined.where(described != decoded).select("dsc_file", "width", "height",
                                                     "raster_width", "raster_height")

"""Image jobs: validation, raster attachment, pixel transforms, augmentation.

Pixel work runs in Arrow-batched Python tasks (see
:mod:`stripeforge.operators.images`); everything around it (which images,
which variants, names, statuses) is built-in expressions and joins.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.functions import pixels as px
from stripeforge.functions.codecs import register_jpeg_encoder
from stripeforge.functions.names import stripe_name
from stripeforge.operators import images as img
from stripeforge.operators import rasters as ras
from stripeforge.operators import similar_images as sim
from stripeforge.operators import split as sp
from stripeforge.plans.catalog import catalog, image_files
from stripeforge.plans.split import split_catalog
from stripeforge.session import job_dir, materialize, write_new
from stripeforge.sources.named_files import write_named_files
from stripeforge.sources.tables import read_table


def rasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_rasters")


def validate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted image file checked: non-empty, raster present, decodable, complete."""
    return ras.validate_images(image_files(spark, tables_dir), rasters(spark, tables_dir))


def attach_rasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog image with its raster's status and, when ok, its pixels."""
    return ras.attach_rasters(catalog_keys(spark, tables_dir), rasters(spark, tables_dir))


def size_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog images whose decoded orientation disagrees with the described size."""
    return ras.size_mismatch(catalog(spark, tables_dir, keep_path=True), rasters(spark, tables_dir))


def duplicate_rasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of catalog images with byte-identical rasters, and the splits they fall in."""
    attached = ras.attach_rasters(catalog_keys(spark, tables_dir), rasters(spark, tables_dir))
    split = split_catalog(spark, tables_dir).select("dsc_file", "dataset")
    return ras.duplicate_rasters(attached, split)


def split_similar_images(spark: SparkSession, tables_dir: str, limit: float = sim.SIMILAR, seed=presets.SEED) -> DataFrame:
    """The catalog split into train, val and test with all images that look alike on one side.

    Images without a complete raster are groups of their own.
    """
    keys = catalog_keys(spark, tables_dir, ("diagnosis", "resolution"))
    pixels = ras.attach_rasters(keys, rasters(spark, tables_dir)).where("status = 'ok'")
    groups = sim.similar_groups(materialize(sim.gray_cells(pixels), "gray-cells"), limit)
    grouped = keys.drop("img_path").join(groups, "dsc_file", "left").withColumn("group_id", F.coalesce("group_id", "dsc_file"))
    return sp.split_groups(materialize(grouped, "grouped-images"), seed=seed).select(
        "dsc_file", "lesion_type", "diagnosis", "resolution", "group_id", "dataset")


def to_rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid raster as 3-channel RGB."""
    return img.to_rgb(rasters(spark, tables_dir))


def _rgb_steps(*steps):
    return [px.to_rgb, *steps]


def _valid(spark, tables_dir):
    return img.valid_rasters(rasters(spark, tables_dir))


def to_landscape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RGB rasters turned to landscape; conversion and turn fused in one pass."""
    return img.transform_images(_valid(spark, tables_dir), _rgb_steps(px.to_landscape))


def pad_small(spark: SparkSession, tables_dir: str,
              stripe_h: int = presets.STORED_STRIPE_SIZE[1]) -> DataFrame:
    """Landscape RGB images shorter than the stripe centred on a black square canvas."""
    step = functools.partial(px.pad_small, stripe_h=stripe_h)
    return img.transform_images(_valid(spark, tables_dir), _rgb_steps(px.to_landscape, step))


def shrink_large(spark: SparkSession, tables_dir: str,
                 stripe_h: int = presets.STORED_STRIPE_SIZE[1]) -> DataFrame:
    """Landscape RGB images taller than the stripe shrunk to its height."""
    step = functools.partial(px.shrink_large, stripe_h=stripe_h)
    return img.transform_images(_valid(spark, tables_dir), _rgb_steps(px.to_landscape, step))


def _prepared_steps(stripe_h):
    return _rgb_steps(functools.partial(px.prepare, stripe_h=stripe_h))


def rotate_images(spark: SparkSession, tables_dir: str, angle: float = 22.5,
                  stripe=presets.STORED_STRIPE_SIZE) -> DataFrame:
    """Prepared images rotated counter-clockwise by ``angle`` on the same canvas."""
    steps = _prepared_steps(stripe[1]) + [functools.partial(px.rotate, angle=angle)]
    return img.transform_images(_valid(spark, tables_dir), steps)


def center_crop(spark: SparkSession, tables_dir: str, stripe=presets.STORED_STRIPE_SIZE) -> DataFrame:
    """The central stripe of each prepared image."""
    steps = _prepared_steps(stripe[1]) + [
        functools.partial(px.center_crop, stripe_w=stripe[0], stripe_h=stripe[1])]
    return img.transform_images(_valid(spark, tables_dir), steps)


def flip_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each RGB image with its three cumulative mirror variants."""
    return img.flip_variants(to_rgb(spark, tables_dir))


def normalize_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each RGB image's bytes scaled into [0, 1] with its shape."""
    return img.normalize_pixels(to_rgb(spark, tables_dir))


def catalog_keys(spark: SparkSession, tables_dir: str, more=()) -> DataFrame:
    """Written ``dsc_file, img_path, lesion_type`` of the catalog and the columns in ``more``, for raster joins."""
    return materialize(catalog(spark, tables_dir, keep_path=True).select("dsc_file", "img_path", "lesion_type", *more),
                       "catalog-keys")


def stripes(spark: SparkSession, tables_dir: str, stripe=presets.STORED_STRIPE_SIZE,
            keys: DataFrame | None = None, source: DataFrame | None = None) -> DataFrame:
    """Augmented stripes of every catalog image with a complete raster (lazily)."""
    keys = keys if keys is not None else catalog_keys(spark, tables_dir)
    source = source if source is not None else rasters(spark, tables_dir)
    attached = ras.attach_rasters(keys, source, carry=["lesion_type"])
    ok = attached.where((F.col("status") == "ok") & F.col("lesion_type").isNotNull()
                        & (F.col("lesion_type") != "") & (F.length("data") == ras.expected_bytes()))
    cut = img.augment(ok, stripe)
    return cut.select(stripe_name().alias("stripe_file"), "dsc_file", "width", "height", "data")


def augment_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   stripe=presets.STORED_STRIPE_SIZE, rasters_table: str | None = None,
                   jpeg: bool = True) -> DataFrame:
    """Cut every catalog image into its stripes and write them.

    Writes ``<out>/stripes`` (Parquet, one row per stripe, sorted by name so
    a lookup by stripe name skips row groups), ``<out>/missing_rasters``
    (catalog images without a complete raster, with the reason) and, with ``jpeg``,
    one JPEG file per stripe in ``<out>/stripe_files``. ``rasters_table`` names a table
    made by :func:`stripeforge.operators.rasters.bucket_rasters` to read the pixels from.
    Returns the written stripes.
    """
    out = out_dir or job_dir(spark, "augment")
    keys = catalog_keys(spark, tables_dir)
    source = spark.table(rasters_table) if rasters_table else rasters(spark, tables_dir)
    write_new(ras.unusable_rasters(keys, source), f"{out}/missing_rasters")
    stored = write_new(stripes(spark, tables_dir, stripe, keys, source).sortWithinPartitions("stripe_file"),
                       f"{out}/stripes")
    if jpeg:
        write_stripe_files(stored, f"{out}/stripe_files")
    return stored


def write_stripe_files(stripes: DataFrame, folder: str) -> DataFrame:
    """Encode each stripe as an RGB JPEG and write it to ``<folder>/<stripe_file>``."""
    fn = register_jpeg_encoder(stripes.sparkSession)
    encoded = stripes.select("stripe_file", "width", "height", F.expr(f"{fn}(data, width, height)").alias("jpeg"))
    return write_named_files(encoded, "stripe_file", "jpeg", folder, carry=["width", "height"])


def stripe_quality(spark: SparkSession, tables_dir: str, stripe=presets.STORED_STRIPE_SIZE) -> DataFrame:
    """Each stripe's share of canvas left by padding, rotation and cropping.

    The share depends on the size of the image only, so it is worked out once for each size.
    """
    attached = ras.attach_rasters(catalog_keys(spark, tables_dir), rasters(spark, tables_dir), carry=["lesion_type"])
    sized = materialize(attached.where((F.col("status") == "ok") & (F.col("lesion_type") != "")
                                       & (F.length("data") == ras.expected_bytes()))
                        .select("dsc_file", "lesion_type", "width", "height"), "image-sizes")
    shares = img.fill_shares(sized.select("lesion_type", "width", "height").distinct(), stripe)
    return (sized.join(shares, ["lesion_type", "width", "height"])
            .select(stripe_name().alias("stripe_file"), "dsc_file", "fill_share",
                    (F.col("fill_share") > 0.5).alias("mostly_canvas")))

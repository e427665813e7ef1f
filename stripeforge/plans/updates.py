"""Jobs for an archive that keeps growing: extend a split, and find the stripes that need work.

Both compare the catalog as it was at a given time with the catalog of all rows landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.operators import catalog as cat
from stripeforge.operators import manifests as man
from stripeforge.operators import rasters as ras
from stripeforge.operators import split as sp
from stripeforge.plans import images
from stripeforge.plans.split import write_manifests
from stripeforge.session import job_dir, materialize, write_new
from stripeforge.sources.descriptions import scan_descriptions
from stripeforge.sources.tables import read_table

SINCE = "2025-01-01 00:00:00"


def _catalogs(spark: SparkSession, tables_dir: str, since: str) -> tuple[DataFrame, DataFrame]:
    """The catalog from the rows landed before ``since`` (UTC), and that from all rows."""
    tables = [read_table(spark, tables_dir, name) for name in ("descriptions", "image_files")]
    earlier = F.unix_micros("modified_at") < F.unix_micros(F.to_timestamp(F.lit(since + "+00:00")))
    build = lambda rows: materialize(cat.build_catalog(scan_descriptions(rows[0]), rows[1]), "catalog-state")
    return build([t.where(earlier) for t in tables]), build(tables)


def extend_split(spark: SparkSession, tables_dir: str, since: str = SINCE, seed=presets.SEED,
                 out_dir: str | None = None) -> DataFrame:
    """Split the present catalog without moving an image of the split made at ``since``.

    New images of a stratum fill what its validation and test quotas lack, in the seeded
    order of the stratum; the rest train. Writes the result to ``<out>/split``, the base of the
    next extension.
    """
    old, new = _catalogs(spark, tables_dir, since)
    earlier = sp.stratified_split(old, seed=seed).select("dsc_file", F.col("dataset").alias("_was"))
    strata = list(presets.SPLIT_STRATA)
    present = materialize(new.join(earlier, "dsc_file", "left")
                          .select("dsc_file", "lesion_type", *strata, "_was"), "split-input")
    both = sp.fill_split(present, "_was", seed=seed).withColumn("kept", F.col("_was").isNotNull()).drop("_was")
    return write_new(both, f"{out_dir or job_dir(spark, 'extended-split')}/split")


def stripe_changes(spark: SparkSession, tables_dir: str, since: str = SINCE) -> DataFrame:
    """Stripes to ``cut``, ``recut`` or ``delete`` since the catalog of ``since``.

    A stripe is cut again when its image now comes from a file of another type.
    """
    def stripes(catalog: DataFrame, ext: str) -> DataFrame:
        named = man.expand_variants(catalog.withColumn("dataset", F.lit(None).cast("string")))
        return named.select("stripe_file", "dsc_file").join(
            catalog.select("dsc_file", F.col("img_ext").alias(ext)), "dsc_file")

    old, new = _catalogs(spark, tables_dir, since)
    both = stripes(new, "_new").join(stripes(old, "_old"), ["stripe_file", "dsc_file"], "full_outer")
    action = (F.when(F.col("_old").isNull(), "cut").when(F.col("_new").isNull(), "delete")
              .when(F.col("_old") != F.col("_new"), "recut"))
    return both.select("stripe_file", "dsc_file", action.alias("action")).where("action IS NOT NULL")


def refresh_dataset(spark: SparkSession, tables_dir: str, since: str = SINCE, seed=presets.SEED, out_dir: str | None = None,
                    stripe=presets.STORED_STRIPE_SIZE) -> DataFrame:
    """Bring a training dataset made at ``since`` up to date, cutting only new and changed stripes.

    Writes the extended split (``<out>/split``), one manifest per dataset (``<out>/manifests``), the fresh stripes (``<out>/stripes``, and
    as JPEG files in ``<out>/stripe_files``, where files of other stripes stay as they are) and ``<out>/obsolete_stripes``, the
    names of stripes that no longer belong to the dataset. Returns each manifest row with ``fresh`` and, for fresh
    stripes, their pixels: ``dataset, stripe_file, binary_lesion_type, fresh, data``.
    """
    out = out_dir or job_dir(spark, "refreshed-dataset")
    split = extend_split(spark, tables_dir, since, seed, out_dir=out)
    changes = write_new(stripe_changes(spark, tables_dir, since), f"{out}/stripe_changes")
    write_new(changes.where("action = 'delete'").select("stripe_file"), f"{out}/obsolete_stripes")
    keys, source = images.catalog_keys(spark, tables_dir), images.rasters(spark, tables_dir)
    whole = split.join(ras.unusable_rasters(keys, source), "dsc_file", "left_anti")
    manifests = write_manifests(man.build_manifests(materialize(whole, "usable-split")), out, seed)

    fresh = changes.where("action <> 'delete'").join(manifests, "stripe_file", "left_semi").select("stripe_file", "dsc_file")
    fresh = materialize(fresh, "fresh-stripes")
    changed = materialize(keys.join(fresh, "dsc_file", "left_semi"), "changed-images")
    cut = images.stripes(spark, tables_dir, stripe, changed, source).join(fresh.select("stripe_file"), "stripe_file", "left_semi")
    cut = write_new(cut, f"{out}/stripes")
    images.write_stripe_files(cut, f"{out}/stripe_files")
    return manifests.join(cut.select("stripe_file", "data"), "stripe_file", "left").select(
        "dataset", "stripe_file", "binary_lesion_type", F.col("data").isNotNull().alias("fresh"), "data")

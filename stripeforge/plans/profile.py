"""Profile jobs: label, diagnosis and confirmation counts, size histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stripeforge import presets
from stripeforge.operators import profile as prof
from stripeforge.functions.sizes import with_size_measures
from stripeforge.operators import catalog as cat_ops
from stripeforge.operators import growth
from stripeforge.plans.catalog import catalog, image_files, raw_catalog, scanned
from stripeforge.session import current_path, job_dir, materialize, write_new


def count_by(spark: SparkSession, tables_dir: str,
             keys: Sequence[str] = ("resolution", "img_ext")) -> DataFrame:
    """Catalog rows per combination of ``keys``."""
    return prof.count_by(catalog(spark, tables_dir), keys)


def label_counts_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalog rows per lesion label, before correction."""
    return prof.count_by(raw_catalog(spark, tables_dir), ["lesion_type"])


def label_counts_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows per cleaned lesion label."""
    return prof.count_by(catalog(spark, tables_dir), ["lesion_type"])


def diagnosis_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows per lesion label and diagnosis."""
    return prof.count_by(catalog(spark, tables_dir), ["lesion_type", "diagnosis"])


def confirm_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows per diagnosis confirmation type."""
    return prof.count_by(catalog(spark, tables_dir), ["diagnosis_confirm_type"])


def area_histogram(spark: SparkSession, tables_dir: str,
                   bin_size: int = presets.HISTOGRAM_BIN) -> DataFrame:
    """Right-closed bins of the catalog's square root of area."""
    return prof.histogram(catalog(spark, tables_dir), "sqrt_area", bin_size)


def height_histogram(spark: SparkSession, tables_dir: str,
                     bin_size: int = presets.HISTOGRAM_BIN) -> DataFrame:
    """Right-closed bins of the catalog's shorter side."""
    return prof.histogram(catalog(spark, tables_dir), "height_landscape", bin_size)


def column_range(spark: SparkSession, tables_dir: str,
                 bin_size: int = presets.HISTOGRAM_BIN) -> DataFrame:
    """Range and outer bin edges of the two binned size columns."""
    cat = catalog(spark, tables_dir).select("sqrt_area", "height_landscape")
    return (prof.column_range(cat, "sqrt_area", bin_size)
            .unionByName(prof.column_range(cat, "height_landscape", bin_size)))


def profile_catalog(spark: SparkSession, tables_dir: str,
                    bin_size: int = presets.HISTOGRAM_BIN) -> DataFrame:
    """The six profile reports in one table.

    The raw catalog is written once; the cleaned catalog and all six
    reports derive from that table, so descriptions are parsed once.
    """
    raw = materialize(raw_catalog(spark, tables_dir), "raw-catalog")
    cleaned = with_size_measures(cat_ops.clean_labels(raw))
    return prof.profile_catalog(raw, cleaned, bin_size)


def approx_size_quantiles(spark: SparkSession, tables_dir: str,
                          quantiles: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Approximate quantiles of ``sqrt_area``, to choose histogram bin widths."""
    return prof.approx_quantiles(catalog(spark, tables_dir).select("sqrt_area"), "sqrt_area", quantiles)



def catalog_growth(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Images, malignant ones and size quantiles of the catalog as of each day on which images landed (UTC).

    Keeps a summary of each day in ``<out>/days``. A later run with the same ``out_dir`` reuses those of days whose images
    are still the same.
    """
    out = out_dir or job_dir(spark, "catalog-growth")
    scan = materialize(scanned(spark, tables_dir), "scanned")
    built = cat_ops.build_catalog(scan, image_files(spark, tables_dir)).select("dsc_file", "lesion_type", "sqrt_area")
    landed = materialize(built.join(scan.select("dsc_file", growth.utc_date("modified_at").alias("landed_on")), "dsc_file"), "landed")
    earlier = current_path(spark, f"{out}/days")
    days = growth.refresh_summaries(landed, spark.read.parquet(earlier) if earlier else None)
    return growth.running_profile(write_new(days, f"{out}/days"))

"""Catalog jobs: from landed descriptions and the image folder to the catalog.

Each job takes the session and the folder holding the landed tables and
returns a DataFrame; jobs that write say where in their docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stripeforge import presets, schemas
from stripeforge.functions import sizes
from stripeforge.operators import catalog as cat
from stripeforge.session import job_dir, new_path, write_new
from stripeforge.sources.csv import read_csv, write_csv
from stripeforge.sources.descriptions import scan_descriptions as _scan
from stripeforge.sources.image_files import scan_image_files as _scan_files
from stripeforge.sources.tables import read_table


def scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan(read_table(spark, tables_dir, "descriptions"))


def image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_files")


def raw_catalog(spark: SparkSession, tables_dir: str, keep_path: bool = False) -> DataFrame:
    return cat.match_image_files(scanned(spark, tables_dir), image_files(spark, tables_dir),
                                 keep_path=keep_path)


def catalog(spark: SparkSession, tables_dir: str, keep_path: bool = False) -> DataFrame:
    """The cleaned catalog, lazily (nothing is written)."""
    return cat.build_catalog(scanned(spark, tables_dir), image_files(spark, tables_dir),
                             keep_path=keep_path)


def scan_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version per description file with its parsed fields."""
    return scanned(spark, tables_dir)


def _write_quarantine(spark: SparkSession, scan: DataFrame, files: DataFrame, out: str,
                      fail_on_image: bool) -> DataFrame:
    rejected = cat.quarantine_descriptions(scan, files, keep_body=True)
    stored = write_new(rejected, f"{out}/quarantine")
    if fail_on_image and stored.where("has_image").limit(1).count() > 0:
        raise RuntimeError(f"descriptions with images were rejected; see {out}/quarantine")
    return stored.select("dsc_file", "modified_at", "reason", "has_image")


def quarantine_descriptions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            fail_on_image: bool = False) -> DataFrame:
    """Rejected current versions; writes them with their bodies to ``<out>/quarantine``.

    With ``fail_on_image`` the run fails when a rejected description had an
    image waiting, i.e. when the catalog would lose that image.
    """
    out = out_dir or job_dir(spark, "quarantine")
    scan = _scan(read_table(spark, tables_dir, "descriptions"), keep_body=True)
    return _write_quarantine(spark, scan, image_files(spark, tables_dir), out, fail_on_image)


def scan_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The image folder listing with file name, stem, extension and hidden flag."""
    return _scan_files(image_files(spark, tables_dir))


def match_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw seven-column catalog."""
    return raw_catalog(spark, tables_dir)


def unmatched_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable descriptions skipped for lack of a supported image file."""
    return cat.unmatched_descriptions(scanned(spark, tables_dir), image_files(spark, tables_dir))


def extract_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat size and clinical columns of each usable description."""
    return cat.extract_metadata(scanned(spark, tables_dir))


def fill_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat metadata with missing clinical values set to ``unknown``."""
    return cat.fill_unknown(cat.extract_metadata(scanned(spark, tables_dir)))


def update_label(spark: SparkSession, tables_dir: str, wrong: str = "malignant",
                 diagnosis: str = "seborrheic keratosis", correct: str = "benign") -> DataFrame:
    """One correction rule applied to the raw catalog."""
    updated = cat.update_label(raw_catalog(spark, tables_dir), wrong, diagnosis, correct)
    return updated.select("dsc_file", "lesion_type", "diagnosis")


def apply_label_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All correction rules applied to the raw catalog, with the rule used."""
    out = cat.apply_label_rules(raw_catalog(spark, tables_dir))
    return out.select("dsc_file", "lesion_type", "diagnosis", "rule_no")


def drop_unknown_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected raw catalog without rows still labelled ``unknown``."""
    out = cat.drop_unknown_labels(cat.apply_label_rules(raw_catalog(spark, tables_dir)))
    return out.select("dsc_file", "lesion_type", "diagnosis")


def qualify_unknown_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected catalog with ``unknown`` diagnoses qualified by the label."""
    out = cat.drop_unknown_labels(cat.apply_label_rules(raw_catalog(spark, tables_dir)))
    return cat.qualify_unknown_diagnosis(out).select("dsc_file", "lesion_type", "diagnosis")


def clean_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw catalog's labels corrected, unknowns dropped and qualified."""
    out = cat.clean_labels(raw_catalog(spark, tables_dir))
    return out.select("dsc_file", "lesion_type", "diagnosis", "diagnosis_confirm_type")


def build_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  fail_on_image: bool = False) -> DataFrame:
    """Build and write the catalog.

    Descriptions are parsed once into ``<out>/scanned`` (current versions
    with their bodies); from it the job writes ``<out>/quarantine``
    (rejected descriptions with their bodies), ``<out>/catalog`` (Parquet,
    sorted by ``dsc_file`` so lookups by key skip row groups) and
    ``<out>/csv`` (the catalog as CSV with a header). A later run into the same
    folder writes beside them (``catalog-2``, ...). Returns the written catalog.
    """
    out = out_dir or job_dir(spark, "catalog")
    scan = _scan(read_table(spark, tables_dir, "descriptions"), keep_body=True)
    scan = write_new(scan, f"{out}/scanned")
    files = image_files(spark, tables_dir)
    _write_quarantine(spark, scan, files, out, fail_on_image)
    built = cat.build_catalog(scan.drop("body"), files)
    stored = write_new(built.sortWithinPartitions("dsc_file"), f"{out}/catalog")
    write_csv(stored, new_path(spark, f"{out}/csv"))
    return stored


def export_catalog_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog as CSV to ``<out>/csv`` and return it read back with its schema."""
    out = out_dir or job_dir(spark, "catalog-csv")
    path = new_path(spark, f"{out}/csv")
    write_csv(catalog(spark, tables_dir), path)
    return read_csv(spark, path, schemas.CATALOG)


def landscape_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shorter side as height, longer as width, per raw catalog row."""
    return raw_catalog(spark, tables_dir).select(
        "dsc_file", sizes.height_landscape().alias("height_landscape"),
        sizes.width_landscape().alias("width_landscape"))


def resolution_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hi`` or ``lo`` per raw catalog row."""
    return raw_catalog(spark, tables_dir).select("dsc_file", sizes.resolution_class().alias("resolution"))


def sqrt_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated square root of the area per raw catalog row."""
    return raw_catalog(spark, tables_dir).select("dsc_file", sizes.sqrt_area().alias("sqrt_area"))


def geometry_plan(spark: SparkSession, tables_dir: str, stripe=presets.STRIPE_SIZE) -> DataFrame:
    """Turn, pad or shrink, canvas, paste offset and crop box per catalog row."""
    plan = sizes.geometry_plan(stripe=stripe)
    return catalog(spark, tables_dir).select("dsc_file", *[c.alias(n) for n, c in plan.items()])


def label_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows changed by each correction rule, zero included."""
    return cat.label_rule_audit(raw_catalog(spark, tables_dir))


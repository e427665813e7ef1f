"""Archive jobs: listing pages, ingest selection and resumption, request-log and
segmentation reports.

Each job takes the session and the folder holding the landed tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.operators import fetch_log as fl
from stripeforge.operators import listing as ls
from stripeforge.operators import segmentations as seg
from stripeforge.operators.ranking import rank_by_order
from stripeforge.plans import ingest
from stripeforge.session import job_dir, new_path, write_new
from stripeforge.sources.descriptions import scan_descriptions as _scan
from stripeforge.sources.tables import read_table


def _listing(spark, tables_dir):
    return read_table(spark, tables_dir, "archive_listing")


def _ranked(spark, tables_dir):
    """Listing records with their name-order position."""
    return ls.ranked_records(_listing(spark, tables_dir))


def _scan_all(spark, tables_dir):
    return _scan(read_table(spark, tables_dir, "descriptions"))


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "fetch_log")


def _segs(spark, tables_dir):
    return read_table(spark, tables_dir, "segmentations")


def scan_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per archive record with its name and capture history."""
    return ls.scan_listing(_listing(spark, tables_dir))


def page_listing(spark: SparkSession, tables_dir: str, offset: int = 0, limit: int = 0) -> DataFrame:
    """Records of the name-ordered listing from ``offset``, ``limit`` of them (0 = all)."""
    return ls.page(_ranked(spark, tables_dir), offset, limit)


def resume_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records still lacking a landed description, in name order."""
    todo = ls.undescribed(_listing(spark, tables_dir), read_table(spark, tables_dir, "descriptions"))
    return rank_by_order(todo, list(ls.ORDER)).select("image_id", "name", "position")


def filter_by_label(spark: SparkSession, tables_dir: str, label: str = "malignant") -> DataFrame:
    """Current descriptions whose raw label equals ``label``."""
    return ls.filter_by_label(_scan_all(spark, tables_dir), label)


def first_k_matching(spark: SparkSession, tables_dir: str, offset: int = 0, label: str = "malignant",
                     limit: int = 10) -> DataFrame:
    """First ``limit`` records after ``offset`` whose description carries ``label``."""
    return ls.first_k_matching(_ranked(spark, tables_dir), _scan_all(spark, tables_dir), offset, label, limit)


def ranked_listing_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ranked listing range-partitioned and sorted by position; return it.

    Readers that select a position range then skip files and row groups by
    their position statistics.
    """
    out = out_dir or job_dir(spark, "ranked-listing")
    ranked = _ranked(spark, tables_dir)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    return write_new(ranked.repartitionByRange(parts, "position").sortWithinPartitions("position"), f"{out}/ranked")


def first_k_matching_rounds(spark: SparkSession, tables_dir: str, offset: int = 0,
                            label: str = "malignant", limit: int = 10, round_size: int = 1000,
                            out_dir: str | None = None) -> DataFrame:
    """First ``limit`` matches, examining the listing in name-ordered rounds.

    Each round takes the next ``round_size`` records, reads the descriptions in their
    range of names (a filter that reaches the scan, so a table sorted by ``dsc_file``
    is read in part) and stores its matches. The job stops after the round
    that brings the matches to ``limit``, or at the end of the listing.
    """
    if limit <= 0:
        raise ValueError("limit must be positive; use first_k_matching for all matches")
    out = out_dir or job_dir(spark, "first-k-rounds")
    ranked = ranked_listing_table(spark, tables_dir, out)
    total = ranked.count()
    descriptions = read_table(spark, tables_dir, "descriptions")
    found, start, rounds = 0, offset, 0
    path = new_path(spark, f"{out}/matches")
    while start < total and found < limit:
        names = ranked.where((F.col("position") >= start) & (F.col("position") < start + round_size))
        low, high = names.agg(F.min("name"), F.max("name")).first()
        landed = descriptions.where(F.col("dsc_file").between(low, high)).join(
            names.select(F.col("name").alias("dsc_file")), "dsc_file", "left_semi")
        hits = names.join(ls.labelled_names(_scan(landed), label), "name", "left_semi")
        hits.select("image_id", "name", "position").write.mode("append").parquet(path)
        found = spark.read.parquet(path).count()
        start += round_size
        rounds += 1
    if rounds == 0:
        return ranked.where(F.lit(False)).select("image_id", "name", "position")
    matches = spark.read.parquet(path)
    return matches.orderBy("position").limit(limit)


def selection_summary(spark: SparkSession, tables_dir: str, offset: int = 0, limit: int = 0,
                      label: str | None = None) -> DataFrame:
    """Records requested, selected, and found with a parsed description."""
    ranked = _ranked(spark, tables_dir)
    scan = _scan_all(spark, tables_dir)
    if label is None:
        selected = ls.page(ranked, offset, limit)
    else:
        selected = ls.first_k_matching(ranked, scan, offset, label, limit)
    return ls.selection_summary(selected, scan, limit)


def resource_urls(spark: SparkSession, tables_dir: str, base: str = presets.ARCHIVE_BASE) -> DataFrame:
    """Archive URLs of each listed record's description, image and segmentation list."""
    return ls.resource_urls(_listing(spark, tables_dir), base)


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final outcome of every fetched URL under the five-retry rule."""
    return fl.fetch_outcomes(_log(spark, tables_dir))


def fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 fetch durations per resource."""
    return fl.latency_quantiles(_log(spark, tables_dir))


def approx_fetched_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct records per day with a successful description fetch."""
    return fl.fetched_per_day(_log(spark, tables_dir))


def asset_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name of every successfully fetched image or mask."""
    records = ls.scan_listing(_listing(spark, tables_dir)).select("image_id", "name")
    return fl.asset_names(_log(spark, tables_dir), records, _segs(spark, tables_dir))


def pick_segmentation(spark: SparkSession, tables_dir: str,
                      preferred: str = presets.PREFERRED_SKILL) -> DataFrame:
    """The chosen mask of each image's latest segmentation list."""
    return seg.pick_segmentation(_segs(spark, tables_dir), preferred)


def mask_skill_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masks and images per annotator skill over the latest lists."""
    return seg.mask_skill_mix(_segs(spark, tables_dir))


def segmentation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images with lists, masks to fetch, and masks obtained."""
    obtained = fl.successful_images(_log(spark, tables_dir), "mask")
    return seg.segmentation_coverage(_segs(spark, tables_dir), obtained)


def stored_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored image and mask file is whole, and if not, why."""
    checked = ingest.stored_assets(read_table(spark, tables_dir, "stored_files"), read_table(spark, tables_dir, "archive_listing"))
    return checked.select("image_id", "kind", "path", "valid", "reason")

"""The archive listing: records, name-ordered pages, resumption and label selection.

The listing is captured page by page and may hold a record several times.
A record's place in the archive's name order is an explicit ``position``,
computed by :func:`stripeforge.operators.ranking.rank_by_order` without a
single-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stripeforge.functions import names
from stripeforge.operators.ranking import rank_by_order

ORDER = ("name", "image_id")


def records(listing: DataFrame) -> DataFrame:
    """Distinct ``(image_id, name)`` pairs of the listing."""
    return listing.select("image_id", "name").distinct()


def scan_listing(listing: DataFrame) -> DataFrame:
    """One row per record with its name and capture history."""
    return listing.groupBy("image_id").agg(
        F.min("name").alias("name"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.count("*").alias("captures"))


def ranked_records(listing: DataFrame) -> DataFrame:
    """Every record with its 0-based ``position`` in name order (ties by id)."""
    return rank_by_order(records(listing), list(ORDER))


def page(ranked: DataFrame, offset: int = 0, limit: int = 0) -> DataFrame:
    """Records at positions ``offset <= position < offset + limit``; limit 0 means all."""
    cond = F.col("position") >= F.lit(offset)
    if limit and limit > 0:
        cond = cond & (F.col("position") < F.lit(offset + limit))
    return ranked.where(cond).select("image_id", "name", "position")


def undescribed(listing: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Records without any landed description (whatever its body)."""
    done = descriptions.select(F.col("dsc_file").alias("name")).distinct()
    return records(listing).join(done, "name", "left_anti")


def labelled_names(scan: DataFrame, label: str) -> DataFrame:
    """``name`` of every scanned description whose raw label equals ``label`` exactly."""
    return scan.where(F.col("benign_malignant") == F.lit(label)).select(F.col("dsc_file").alias("name"))


def first_k_matching(ranked: DataFrame, scan: DataFrame, offset: int = 0, label: str = "malignant",
                     limit: int = 10) -> DataFrame:
    """First ``limit`` records from ``offset`` on whose description has ``label``.

    The offset applies before the label filter and the limit after it; a
    limit of 0 keeps every match. The limit is a top-k on ``position``.
    """
    after = page(ranked, offset, 0)
    hits = after.join(labelled_names(scan, label), "name", "left_semi")
    if limit and limit > 0:
        hits = hits.orderBy("position").limit(limit)
    return hits.select("image_id", "name", "position")


def filter_by_label(scan: DataFrame, label: str = "malignant") -> DataFrame:
    """Current descriptions whose raw, uncorrected label equals ``label``."""
    return scan.where(F.col("benign_malignant") == F.lit(label)).select("dsc_file", "image_id")


def resource_urls(listing: DataFrame, base: str) -> DataFrame:
    """Description, image and segmentation-list URLs of every listed record."""
    ids = listing.select("image_id").distinct()
    return ids.select("image_id",
                      names.description_url(base=base).alias("description_url"),
                      names.image_url(base=base).alias("image_url"),
                      names.segmentation_list_url(base=base).alias("segmentation_list_url"))


def selection_summary(selected: DataFrame, scan: DataFrame, limit: int = 0) -> DataFrame:
    """One row: records requested (null for no limit), selected, and found parsed."""
    parsed = scan.where(F.col("parse_ok")).select(F.col("dsc_file").alias("name"))
    flagged = selected.join(parsed.withColumn("_found", F.lit(1)), "name", "left")
    requested = F.lit(limit).cast("bigint") if limit and limit > 0 else F.lit(None).cast("bigint")
    return flagged.agg(requested.alias("requested"), F.count("*").alias("selected"),
                       F.count("_found").alias("found"))

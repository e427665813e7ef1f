"""Summaries of the ingest's HTTP request log.

The log is the largest table, arrives with copies and late rows, and one
withdrawn record may hold a large share of all rows. Every summary first
removes copies of a request (a shuffle on whole rows, so it is even
however skewed the records are), then aggregates with functions that
combine map-side, so a hot record costs one partial row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.functions.names import content_subtype, mask_seg_id


def unique_requests(fetch_log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``request_id``.

    Rows sharing a ``request_id`` are identical copies, so ``distinct`` over
    the needed columns removes them: a hash aggregate with no buffers,
    shuffled on the hash of whole rows, which spreads evenly.
    """
    cols = list(columns) if columns else fetch_log.columns
    if "request_id" not in cols:
        cols = ["request_id"] + cols
    return fetch_log.select(*cols).distinct()


def status_class(status: Column) -> Column:
    """``'2xx'`` .. ``'5xx'`` from an HTTP status; ``'none'`` for no response."""
    return F.when(status.isNull(), F.lit("none")).otherwise(
        F.concat(F.floor(status / F.lit(100)).cast("string"), F.lit("xx")))


def _latest(*fields: str) -> Column:
    """Struct of the latest attempt: ordered by ``requested_at``, then ``request_id``."""
    return F.max(F.struct("requested_at", "request_id", *fields))


def fetch_outcomes(fetch_log: DataFrame, max_retries: int = presets.MAX_RETRIES) -> DataFrame:
    """Final outcome of every fetched URL.

    ``ok_within_limit`` holds when a try numbered at most ``max_retries + 1``
    succeeded; ``last_status`` is the status of the latest attempt.
    """
    req = unique_requests(fetch_log, ["resource", "url", "image_id", "attempt", "requested_at", "status"])
    ok = F.col("status") == F.lit(200)
    out = req.groupBy("resource", "url").agg(
        F.max("image_id").alias("image_id"),
        F.count("*").alias("attempts"),
        F.count(F.when(ok, 1)).alias("successes"),
        F.max(ok & (F.col("attempt") <= F.lit(max_retries + 1))).alias("ok_within_limit"),
        F.min(F.when(ok, F.col("requested_at"))).alias("first_ok_at"),
        _latest("status").alias("_last"))
    return out.select("resource", "url", "image_id", "attempts", "successes",
                      (F.col("successes") > 0).alias("ok"),
                      F.coalesce(F.col("ok_within_limit"), F.lit(False)).alias("ok_within_limit"),
                      "first_ok_at", F.col("_last.status").alias("last_status"))


def latency_quantiles(fetch_log: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                      names: Sequence[str] = ("p50", "p90", "p99"),
                      accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles per resource of attempts that got a response.

    ``percentile_approx`` keeps a mergeable sketch per partition and
    resource (rank error about ``1/accuracy``); only sketches are shuffled.
    """
    req = unique_requests(fetch_log, ["resource", "status", "duration_ms"]).where(F.col("status").isNotNull())
    agg = req.groupBy("resource").agg(
        F.percentile_approx("duration_ms", [float(q) for q in quantiles], accuracy).alias("_q"))
    return agg.select("resource", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def fetched_per_day(fetch_log: DataFrame, resource: str = "description", rsd: float = 0.01,
                    exact_below: int = 100) -> DataFrame:
    """Estimated distinct records per UTC day with a successful fetch of ``resource``.

    A HyperLogLog sketch per day gives the estimate; days whose estimate is
    small (under ``1.25 * exact_below``) are counted exactly from their
    distinct ``(day, image_id)`` pairs, which are few by construction.
    Repeated requests do not change distinct counts, so no de-duplication
    is needed.
    """
    # The UTC day from epoch microseconds, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int"))
    hits = (fetch_log.where((F.col("resource") == F.lit(resource)) & (F.col("status") == F.lit(200)))
            .select(day.alias("day"), "image_id"))
    est = hits.groupBy("day").agg(F.approx_count_distinct("image_id", rsd).alias("_est"))
    small = est.where(F.col("_est") < F.lit(int(exact_below * 1.25))).select("day")
    exact = (hits.join(small, "day", "left_semi").where(F.col("image_id").isNotNull())
             .select("day", "image_id").distinct().groupBy("day").agg(F.count("*").alias("_exact")))
    out = est.join(exact, "day", "left")
    value = F.when(F.col("_est") < F.lit(int(exact_below * 1.25)),
                   F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_est"))
    return out.select("day", value.cast("bigint").alias("images"))


def mask_skills(segmentations: DataFrame) -> DataFrame:
    """``seg_id -> skill`` over all segmentation rows (first non-null skill wins)."""
    masks = segmentations.select(F.explode("masks").alias("m")).select("m.seg_id", "m.skill")
    return masks.groupBy("seg_id").agg(F.max("skill").alias("skill"))


def asset_names(fetch_log: DataFrame, records: DataFrame, segmentations: DataFrame) -> DataFrame:
    """File name of every successful image or mask fetch.

    ``records`` maps ``image_id`` to ``name``. Images are
    ``<name>.<subtype>``, masks ``<name>_<skill>.<subtype>``; null when
    the name or the mask's skill is unknown.
    """
    ok = unique_requests(
        fetch_log.where((F.col("status") == F.lit(200)) & F.col("resource").isin("image", "mask")),
        ["request_id", "resource", "image_id", "url", "content_type"])
    named = ok.join(records.select("image_id", "name"), "image_id", "left")
    sub = content_subtype(F.col("content_type"))
    # Only masks are joined on the mask id; images have none and would all meet in one partition.
    images = named.where(F.col("resource") == "image").select(
        "request_id", "resource", F.concat(F.col("name"), F.lit("."), sub).alias("asset_name"))
    masks = (named.where(F.col("resource") == "mask").withColumn("seg_id", mask_seg_id(F.col("url")))
             .join(mask_skills(segmentations), "seg_id", "left").select(
                 "request_id", "resource",
                 F.concat(F.col("name"), F.lit("_"), F.col("skill"), F.lit("."), sub).alias("asset_name")))
    return images.unionByName(masks)


def successful_images(fetch_log: DataFrame, resource: str) -> DataFrame:
    """Distinct ``image_id`` with at least one status-200 fetch of ``resource``."""
    return (fetch_log.where((F.col("resource") == F.lit(resource)) & (F.col("status") == F.lit(200))
                            & F.col("image_id").isNotNull())
            .select("image_id").distinct())

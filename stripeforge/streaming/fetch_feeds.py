"""Feeds over the request log: attempts per hour, and records stuck failing.

The log arrives in arrival order with copies and with rows up to 72 hours
late. Copies are removed across micro-batches by
``dropDuplicatesWithinWatermark`` on ``request_id`` with a watermark on
``requested_at`` wider than the lateness bound, so the dedup state only
holds the ids of the last few days, and every late row or copy is still
within it. Aggregates are stateful and combine map-side before their
shuffle, so the one record that is retried without end costs one partial
row per partition and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge import schemas
from stripeforge.operators.fetch_log import status_class
from stripeforge.streaming.feeds import batch_partition_sink, compact, latest_per_key, run_available, table_stream

# Rows may arrive up to 72 hours after they were requested; the watermark
# keeps state a little longer than that.
LATENESS = "74 hours"


def unique_request_stream(log: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """The log stream with copies of a request removed across micro-batches."""
    return (log.withWatermark("requested_at", lateness)
            .dropDuplicatesWithinWatermark(["request_id"]))


def hourly_status_updates(log: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per hour, resource, status class and record: attempts so far (update mode).

    The hour is an event-time window, so its state is dropped once the
    watermark passes the hour's end; the per-record level makes distinct
    record counts exact when the updates are summed up.
    """
    unique = unique_request_stream(log, lateness)
    return (unique.groupBy(F.window("requested_at", "1 hour").alias("w"), "resource",
                           status_class(F.col("status")).alias("status_class"), "image_id")
            .agg(F.count("*").alias("attempts"))
            .select(F.col("w.start").alias("hour"), "resource", "status_class", "image_id", "attempts"))


def status_by_hour(updates: DataFrame) -> DataFrame:
    """Attempts and distinct records per hour, resource and status class."""
    return updates.groupBy("hour", "resource", "status_class").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.count("image_id").alias("images"))


def run_status_by_hour(spark: SparkSession, log_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Run the hourly status feed over what has landed; return the current report.

    State lives in ``<out>/checkpoint``, updates in ``<out>/updates``; a rerun
    after more files landed continues where the last one stopped.
    """
    log = table_stream(spark, log_path, schemas.FETCH_LOG, max_files_per_trigger)
    run_available(hourly_status_updates(log), batch_partition_sink(f"{out_dir}/updates"),
                  f"{out_dir}/checkpoint", name=None)
    keys = ["hour", "resource", "status_class", "image_id"]
    compact(spark, f"{out_dir}/updates", keys, compact_every)
    return status_by_hour(latest_per_key(spark, f"{out_dir}/updates", keys))


def record_failure_updates(log: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per record and resource: attempts, successes and the latest attempt (update mode).

    The key has no time, so the state holds one small row per record and
    resource for as long as the feed runs.
    """
    unique = unique_request_stream(log, lateness).where(F.col("image_id").isNotNull())
    ok = F.col("status") == F.lit(200)
    return unique.groupBy("image_id", "resource").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(ok, 1)).alias("successes"),
        F.min("requested_at").alias("first_at"),
        F.max(F.struct("requested_at", "request_id", "status")).alias("last"))


def stuck(current: DataFrame, min_failures: int = 6) -> DataFrame:
    """Records with no success and at least ``min_failures`` failed attempts."""
    return current.where((F.col("successes") == 0) & (F.col("attempts") >= min_failures)).select(
        "image_id", "resource", F.col("attempts").alias("failures"), "first_at",
        F.col("last.requested_at").alias("last_at"), F.col("last.status").alias("last_status"))


def run_stuck_fetches(spark: SparkSession, log_path: str, out_dir: str, min_failures: int = 6,
                      max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Run the stuck-record feed over what has landed; return the stuck records."""
    log = table_stream(spark, log_path, schemas.FETCH_LOG, max_files_per_trigger)
    run_available(record_failure_updates(log), batch_partition_sink(f"{out_dir}/updates"),
                  f"{out_dir}/checkpoint")
    compact(spark, f"{out_dir}/updates", ["image_id", "resource"], compact_every)
    return stuck(latest_per_key(spark, f"{out_dir}/updates", ["image_id", "resource"]), min_failures)

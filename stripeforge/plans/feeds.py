"""Feed jobs: the landed tables read as streams, results kept in restartable tables.

Each job runs its feed over everything that has landed under the tables
folder and returns the current result; its checkpoint and output tables
live in a new folder of the shared job area unless ``out_dir`` names one,
in which case a rerun resumes from that folder's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stripeforge.session import job_dir
from stripeforge.streaming import description_feeds as dfeeds
from stripeforge.streaming import fetch_feeds


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def fetch_status_by_hour(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attempts and distinct records per hour, resource and status class."""
    out = out_dir or job_dir(spark, "status-by-hour")
    return fetch_feeds.run_status_by_hour(spark, _path(tables_dir, "fetch_log"), out)


def stuck_fetches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records whose fetches keep failing without ever succeeding."""
    out = out_dir or job_dir(spark, "stuck-fetches")
    return fetch_feeds.run_stuck_fetches(spark, _path(tables_dir, "fetch_log"), out)


def description_change_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-fetched description files: versions, landing times and label change."""
    out = out_dir or job_dir(spark, "description-changes")
    return dfeeds.run_description_change_feed(spark, _path(tables_dir, "descriptions"), out)


def upsert_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog table kept current by merging landed versions and files by dsc_file."""
    out = out_dir or job_dir(spark, "catalog-upsert")
    return dfeeds.run_upsert_catalog(spark, _path(tables_dir, "descriptions"),
                                     _path(tables_dir, "image_files"), out)

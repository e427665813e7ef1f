"""Read the landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stripeforge import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<tables_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    should select and filter right after reading.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

"""Restartable feeds over landed tables, built on Structured Streaming.

A feed reads a table as a file stream, keeps its per-key state in the
stream's checkpoint and writes every micro-batch's changed keys to an
output table partitioned by ``batch_id``. Each row holds its key's whole
aggregate, so a micro-batch replayed after a failure only repeats rows;
:func:`latest_per_key` reads the current value of every key back from the
latest batch that changed it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stripeforge.session import current_path, new_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


def table_stream(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table: a folder of part files, or one file.

    A file source streams folders; a table stored as one file is streamed
    from its folder with a file-name filter.
    """
    reader: DataStreamReader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def batch_partition_sink(table: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer: each batch appends to ``<table>/batch_id=<id>``.

    Update rows hold a key's whole aggregate, so a batch replayed after a
    failure appends identical rows, which :func:`latest_per_key` reads as
    one; nothing written earlier is ever removed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{table}/batch_id={batch_id}")
    return write


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "update", name: str | None = None) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``.

    Feeds run in update mode, where a micro-batch without data emits nothing
    and only evicts expired state; those batches are turned off for the
    query (eviction then happens with the next data), and the session's
    setting is restored once the query has started with its own copy.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    spark = stream.sparkSession
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        query = writer.start()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _snapshots(spark: SparkSession, table: str) -> list[int]:
    """Batch ids covered by the snapshots of ``table`` (``<table>_snapshots/upto=<id>``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table}_snapshots")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and re.fullmatch(r"upto=\d+", name) and current_path(spark, f"{table}_snapshots/{name}"):
            done.append(int(name[len("upto="):]))
    return sorted(done)


def latest_per_key(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for every key of an update table.

    In update mode each emitted row holds the key's whole aggregate, so the
    latest batch's row is the current value. When the table has been
    compacted, the newest snapshot stands for every batch up to it, and only
    later batches are read.
    """
    keys = list(keys)
    updates = spark.read.parquet(table)
    covered = _snapshots(spark, table)
    if covered:
        upto = covered[-1]
        snapshot = spark.read.parquet(current_path(spark, f"{table}_snapshots/upto={upto}")).withColumn("batch_id", F.lit(upto))
        updates = updates.where(F.col("batch_id") > upto).unionByName(snapshot.select(*updates.columns))
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table: str, keys: Sequence[str], every: int = 20) -> None:
    """Write a snapshot of the current values once ``every`` batches followed the last one.

    The snapshot goes to a new folder ``<table>_snapshots/upto=<batch id>``;
    batch partitions stay where they are.
    """
    updates = spark.read.parquet(table)
    newest = updates.agg(F.max("batch_id")).collect()[0][0]
    covered = _snapshots(spark, table)
    last = covered[-1] if covered else -1
    if newest is None or newest - last < every:
        return
    current = latest_per_key(spark, table, keys)
    current.write.parquet(new_path(spark, f"{table}_snapshots/upto={newest}"))

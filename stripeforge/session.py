"""Session settings and the shared folder that jobs write their outputs to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Image rows are large, so Arrow batches
# handed to Python workers are bounded by rows and by bytes (a full-size
# stripe is 6 MB of pixels); timestamps are handled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # Feed state (one row per record, kept for the life of a feed) lives in
    # RocksDB off the JVM heap rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "stripeforge",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder visible to every executor, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system folder. Only in
    local mode, when nothing is set, a fresh folder is created and registered
    as the checkpoint folder of this application.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="stripeforge-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        folder = sc.getCheckpointDir()
    return folder


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of job ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so a local folder can be used by Python code."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    The package is zipped on the driver and added with ``addPyFile``; Spark
    serves the archive to every executor, so all hosts import the same code.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="stripeforge-pyfiles-")
    archive = os.path.join(target, f"stripeforge-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".java")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("stripeforge", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df, name: str):
    """Write ``df`` once to a new folder of the shared job area and read it back.

    Used where one expensive intermediate (parsed descriptions, the catalog,
    stripes) feeds several branches of a plan: each branch then scans the
    written table instead of recomputing it, and the lineage is cut, so a
    lost executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def small_or_written(df, name: str):
    """``df`` as it is when Spark expects it to be small enough to broadcast, else written and read back.

    Spark takes the result of an aggregate to be as large as its input. Joined with a large table, a few rows
    would then make it shuffle that table. The size of a written table is known.
    """
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    expected = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df if int(str(expected)) <= limit else materialize(df, name)


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _attempts(spark: SparkSession, path: str):
    """``path``, ``path-2``, ``path-3``, ... as far as they exist, and the first one that does not."""
    attempt, number = path, 1
    while _exists(spark, attempt):
        yield attempt
        number += 1
        attempt = f"{path}-{number}"
    yield attempt


def new_path(spark: SparkSession, path: str) -> str:
    """``path``, or the next free ``path-2``, ``path-3``, ... when earlier runs have written there.

    Jobs that are run again into one folder write beside their earlier output
    and never remove it; :func:`current_path` finds the newest.
    """
    return list(_attempts(spark, path))[-1]


def current_path(spark: SparkSession, path: str) -> str | None:
    """The newest complete output written under ``path`` by :func:`new_path`, if any.

    An output without its ``_SUCCESS`` file was aborted and does not count.
    """
    complete = [p for p in list(_attempts(spark, path))[:-1] if _exists(spark, f"{p}/_SUCCESS")]
    return complete[-1] if complete else None


def write_new(df, path: str):
    """Write ``df`` to :func:`new_path` of ``path`` as Parquet and read it back."""
    spark = df.sparkSession
    path = new_path(spark, path)
    df.write.parquet(path)
    return spark.read.parquet(path)

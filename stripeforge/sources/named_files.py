"""Write one file per row, named by a column, all or none.

Tasks write with the file system client of ``pyarrow.fs`` (local, HDFS, S3 or GCS, from the folder's URI) into a
staging folder beside the target: whole files go from a folder of the task to one that all tasks share. When all tasks
are done, Spark's commit gives that folder the target's name. Only if the target exists are the files moved one
by one, replacing earlier ones. A failed job leaves the target folder as it was.

Names that would leave the folder (a ``/``) or be hidden from readers (a leading ``_`` or ``.``) are
not written; the row reports ``written = false``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from stripeforge.session import ship_package


def acceptable_name(name: Column) -> Column:
    """True for a non-empty name without ``/`` that does not start with ``_`` or ``.``."""
    return (name.isNotNull() & (F.length(name) > 0) & (F.instr(name, "/") == 0)
            & ~name.startswith("_") & ~name.startswith("."))


def filesystem_for(folder: str):
    """``(pyarrow file system, path)`` of a folder given as a path or URI."""
    from pyarrow import fs

    if "://" not in folder:
        folder = "file://" + folder if folder.startswith("/") else folder
    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return fs.FileSystem.from_uri(folder)


@dataclass
class _Staged(WriterCommitMessage):
    """Folder in which a task left its files and its report."""

    folder: str


class NamedFiles(DataSource):
    """Sink for rows of ``name, ok, content`` and further columns, which only go to the report.

    Options: ``path`` and ``run``, a name for the write. Each task's rows go to ``<path>_written/<run>`` without their content.
    """

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(self.options["path"], self.options["run"])


class _Writer(DataSourceArrowWriter):
    def __init__(self, folder: str, run: str):
        self.folder, self.run = folder.rstrip("/"), run

    def _places(self):
        filesystem, root = filesystem_for(self.folder)
        return filesystem, root, f"{root}_staging/{self.run}", f"{root}_written/{self.run}"

    def write(self, batches) -> WriterCommitMessage:
        import pyarrow as pa
        import pyarrow.parquet as pq

        filesystem, _, staging, _ = self._places()
        attempt = f"{staging}/{uuid.uuid4().hex}"
        for folder in (attempt, f"{staging}/files"):
            filesystem.create_dir(folder, recursive=True)
        report = None
        for batch in batches:
            written = []
            for name, ok, content in zip(*(batch.column(c) for c in ("name", "ok", "content"))):
                written.append(ok.as_py() and content.is_valid)
                if written[-1]:
                    with filesystem.open_output_stream(f"{attempt}/file") as out:
                        out.write(content.as_buffer())
                    filesystem.move(f"{attempt}/file", f"{staging}/files/{name.as_py()}")
            rest = [c for c in batch.schema.names if c not in ("name", "ok", "content")]
            rows = pa.table([batch.column("name"), pa.array(written, pa.bool_()), *map(batch.column, rest)],
                            names=["name", "written", *rest])
            # Written at once, since columns kept for later would keep the contents that arrived with them.
            report = report or pq.ParquetWriter(f"{attempt}/report.parquet", rows.schema, filesystem=filesystem)
            report.write_table(rows)
        if report:
            report.close()
        return _Staged(attempt)

    def commit(self, messages) -> None:
        from pyarrow import fs

        filesystem, root, staging, report = self._places()
        exists = lambda path: filesystem.get_file_info(path).type != fs.FileType.NotFound
        filesystem.create_dir(report, recursive=True)
        if exists(root):
            found = filesystem.get_file_info(fs.FileSelector(f"{staging}/files", allow_not_found=True))
            with ThreadPoolExecutor(32) as pool:
                list(pool.map(lambda f: filesystem.move(f.path, f"{root}/{f.base_name}"), found))
        elif exists(f"{staging}/files"):
            filesystem.move(f"{staging}/files", root)
        else:
            filesystem.create_dir(root, recursive=True)
        for message in messages:
            if exists(f"{message.folder}/report.parquet"):
                filesystem.move(f"{message.folder}/report.parquet", f"{report}/{message.folder.rpartition('/')[2]}.parquet")
        self.abort(messages)

    def abort(self, messages) -> None:
        """Remove what this run has staged. Tasks that are still stopping may leave files there, which no reader sees."""
        from pyarrow import fs

        filesystem, _, staging, _ = self._places()
        for wait in (0.1, 0.5, 0):
            if filesystem.get_file_info(staging).type == fs.FileType.NotFound:
                return
            try:
                filesystem.delete_dir(staging)
            except OSError:
                time.sleep(wait)


def write_named_files(df: DataFrame, name: str, content: str, folder: str,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Write ``content`` (binary or text) of each row to ``<folder>/<name>``.

    Returns ``name, written`` and the ``carry`` columns per row, as stored in ``<folder>_written`` with the files.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.dataSource.register(NamedFiles)
    staged = df.select(F.col(name).alias("name"), acceptable_name(F.col(name)).alias("ok"),
                       F.col(content).cast("binary").alias("content"), *carry)
    run = uuid.uuid4().hex
    staged.write.format("named_files").mode("append").option("run", run).save(folder)
    types = dict(staged.dtypes)
    return spark.read.schema(", ".join(["name string", "written boolean", *[f"{c} {types[c]}" for c in carry]])).parquet(
        f"{folder.rstrip('/')}_written/{run}")

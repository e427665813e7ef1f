"""List the image folder: file name, stem, extension, hidden flag.

The listing is metadata only; file contents are never loaded here. With a
real folder, ``spark.read.format('binaryFile')`` without its ``content``
column gives the same ``path``/``length`` rows (see :func:`list_folder`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def extension(name: Column) -> Column:
    """Text from the last ``.`` on, dot included; null when there is no dot."""
    return F.when(F.instr(name, ".") > 0,
                  F.concat(F.lit("."), F.substring_index(name, ".", -1)))


def scan_image_files(image_files: DataFrame) -> DataFrame:
    """One row per path: ``path, file_name, stem, ext, hidden, length``."""
    listed = (image_files.select("path", "length", file_name(F.col("path")).alias("file_name"))
              .withColumn("ext", extension(F.col("file_name"))))
    stem = F.when(F.col("ext").isNull(), F.col("file_name")).otherwise(
        F.expr("substring(file_name, 1, char_length(file_name) - char_length(ext))"))
    hidden = F.col("file_name").startswith("_") | F.col("file_name").startswith(".")
    return listed.select("path", "file_name", stem.alias("stem"), "ext",
                         hidden.alias("hidden"), "length")


def list_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List a real folder as ``path, modified_at, length`` without reading contents."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .load(folder)
            .select(F.regexp_replace("path", "^file:", "").alias("path"),
                    F.col("modificationTime").alias("modified_at"), "length"))

"""Store jobs: current descriptions and augmented stripes written as named files.

Both write through :func:`stripeforge.sources.named_files.write_named_files`
and record what was written in a Parquet table next to the files, so the
result can be read without listing the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.plans.images import augment_images, write_stripe_files
from stripeforge.session import job_dir
from stripeforge.sources.descriptions import current_versions
from stripeforge.sources.named_files import write_named_files
from stripeforge.sources.tables import read_table


def store_descriptions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each current description body to ``<out>/descriptions/<dsc_file>``.

    Returns ``dsc_file, bytes, written``; rejected names are not written.
    """
    out = out_dir or job_dir(spark, "stored-descriptions")
    current = current_versions(read_table(spark, tables_dir, "descriptions"))
    sized = current.select("dsc_file", "body", F.octet_length("body").cast("bigint").alias("bytes"))
    result = write_named_files(sized, "dsc_file", "body", f"{out}/descriptions", carry=["bytes"])
    return result.select(F.col("name").alias("dsc_file"), "bytes", "written")


def store_stripes(spark: SparkSession, tables_dir: str, stripes_path: str | None = None,
                  out_dir: str | None = None, stripe=presets.STORED_STRIPE_SIZE) -> DataFrame:
    """Encode each stripe as an RGB JPEG and write ``<out>/stripe_files/<stripe_file>``.

    Returns ``stripe_file, width, height`` of the written images.
    """
    out = out_dir or job_dir(spark, "stored-stripes")
    source = (spark.read.parquet(stripes_path) if stripes_path
              else augment_images(spark, tables_dir, stripe=stripe, jpeg=False))
    result = write_stripe_files(source, f"{out}/stripe_files")
    return result.where("written").select(F.col("name").alias("stripe_file"), "width", "height")

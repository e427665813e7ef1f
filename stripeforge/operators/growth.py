"""Profiles of a growing catalog, put together from stored summaries of each landing day.

A day's summary holds counts, a quantile sketch of the image sizes and a fingerprint of the rows it was made from. Summaries add
up, so a later run makes new ones only for days whose rows have changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Precision of the size sketches: quantiles are off by about 0.1% of the rows, by 0.25% once in a hundred times.
SKETCH_SIZE = 2000
QUANTILES = {"size_p10": 0.1, "size_p50": 0.5, "size_p90": 0.9}


def utc_date(time: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def summarise_days(landed: DataFrame) -> DataFrame:
    """One summary for each ``landed_on`` of ``landed`` (``dsc_file, landed_on, lesion_type, sqrt_area``)."""
    return landed.groupBy("landed_on").agg(
        F.count("*").alias("landed"), F.count(F.when(F.col("lesion_type") == "malignant", 1)).alias("malignant"),
        F.kll_sketch_agg_bigint(F.col("sqrt_area").cast("long"), F.lit(SKETCH_SIZE)).alias("sizes"), fingerprint())


def fingerprint() -> Column:
    """A number that changes with the rows of a day, in any order."""
    return F.bit_xor(F.xxhash64("dsc_file", "lesion_type", "sqrt_area")).alias("fingerprint")


def refresh_summaries(landed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Summaries of all days of ``landed``: those in ``stored`` whose rows are still the same, and new ones for the others."""
    if stored is None:
        return summarise_days(landed)
    days = landed.groupBy("landed_on").agg(F.count("*").alias("landed"), fingerprint())
    kept = stored.join(days, ["landed_on", "landed", "fingerprint"], "left_semi")
    return kept.unionByName(summarise_days(landed.join(kept, "landed_on", "left_anti")))


def running_profile(days: DataFrame) -> DataFrame:
    """``landed_on, landed, total, malignant`` and size quantiles over each day and all days before it.

    All summaries pass through one task, which grows with the number of days only.
    """
    upto = Window.orderBy("landed_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = days.select("landed_on", "landed", F.sum("landed").over(upto).alias("total"), F.sum("malignant").over(upto).alias("malignant"),
                         F.kll_merge_agg_bigint("sizes").over(upto).alias("sizes"))
    return merged.select("landed_on", "landed", "total", "malignant", *[
        F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES.items()])

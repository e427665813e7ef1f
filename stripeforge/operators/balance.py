"""Spread expensive per-row work over the cores."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Session setting: number of partitions for per-row work, 0 to leave tables as they are read.
SPREAD_SETTING = "spark.stripeforge.spreadPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt round-robin over as many partitions as the session asks for.

    A small table in one or two large row groups is read in as few splits, and JSON
    parsing or pixel work on it keeps few cores busy. Sessions for such tables set
    :data:`SPREAD_SETTING`. It is unset by default, so large tables are never shuffled here.
    """
    partitions = int(df.sparkSession.conf.get(SPREAD_SETTING, "0"))
    return df.repartition(partitions) if partitions > 0 else df

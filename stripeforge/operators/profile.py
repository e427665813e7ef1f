"""Profile the catalog: grouped counts, value ranges, fixed-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stripeforge import presets


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per distinct combination of ``keys`` as ``amount``; null keys left out.

    A plain hash aggregate, combined map-side, so a hot key costs one row
    per partition in the shuffle. The result is sorted by the keys.
    """
    keys = list(keys)
    return (df.select(*keys).dropna(subset=keys).groupBy(*keys)
            .agg(F.count("*").alias("amount")).orderBy(*keys))


def column_range(df: DataFrame, column: str, bin_size: int = presets.HISTOGRAM_BIN) -> DataFrame:
    """Minimum, maximum and the outer bin edges they imply, as one row."""
    b = float(bin_size)
    stats = df.agg(F.min(column).cast("bigint").alias("min_value"),
                   F.max(column).cast("bigint").alias("max_value"))
    return stats.select(
        F.lit(column).alias("column_name"), "min_value", "max_value",
        (F.floor(F.col("min_value") / F.lit(b)) * F.lit(bin_size)).cast("bigint").alias("first_edge"),
        ((F.floor(F.col("max_value") / F.lit(b)) + F.lit(1)) * F.lit(bin_size)).cast("bigint").alias("last_edge"),
    )


def histogram(df: DataFrame, column: str, bin_size: int = presets.HISTOGRAM_BIN) -> DataFrame:
    """Right-closed bins ``(lo, lo + b]`` from ``floor(min/b)`` to ``floor(max/b)``.

    Empty bins appear with 0. A value equal to the lowest edge falls in no
    bin, as in the profile report this reproduces. Counting is a hash
    aggregate on the bin index; only the bin list, whose length depends on
    the value range and not on the row count, is generated from one row.
    Columns: ``bin_lo, range, amount``.
    """
    b = float(bin_size)
    values = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    counts = (values.groupBy((F.ceil(F.col("_v") / F.lit(b)) - F.lit(1)).cast("bigint").alias("_bin"))
              .agg(F.count("*").alias("_n")))
    bins = (values.agg(F.floor(F.min("_v") / F.lit(b)).cast("bigint").alias("_lo"),
                       F.floor(F.max("_v") / F.lit(b)).cast("bigint").alias("_hi"))
            .select(F.explode(F.sequence("_lo", "_hi")).alias("_bin")))
    out = bins.join(counts, "_bin", "left")
    lo = (F.col("_bin") * F.lit(bin_size)).cast("bigint")
    hi = ((F.col("_bin") + F.lit(1)) * F.lit(bin_size)).cast("bigint")
    return out.select(
        lo.alias("bin_lo"),
        F.concat(F.lit("("), lo.cast("string"), F.lit(", "), hi.cast("string"), F.lit("]")).alias("range"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("amount"),
    ).orderBy("bin_lo")


def approx_quantiles(df: DataFrame, column: str,
                     quantiles: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about ``1/accuracy``) as ``q, value`` rows.

    ``percentile_approx`` keeps a mergeable sketch per partition, so only
    sketches are shuffled.
    """
    qs = [float(q) for q in quantiles]
    agg = df.agg(F.percentile_approx(F.col(column), qs, accuracy).alias("_vals"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_vals").alias("value"))
    return (agg.select(F.explode(zipped).alias("_z"))
            .select(F.col("_z.q").alias("q"), F.col("_z.value").cast("bigint").alias("value")))


def profile_catalog(raw_catalog: DataFrame, catalog: DataFrame,
                    bin_size: int = presets.HISTOGRAM_BIN) -> DataFrame:
    """The six profile reports as ``report, key1, key2, amount``."""
    def counts(report, df, k1, k2=None):
        keys = [k1] + ([k2] if k2 else [])
        c = df.select(*keys).dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("amount"))
        return c.select(F.lit(report).alias("report"), F.col(k1).alias("key1"),
                        (F.col(k2) if k2 else F.lit(None).cast("string")).alias("key2"), "amount")

    def bins(report, column):
        h = histogram(catalog, column, bin_size)
        return h.select(F.lit(report).alias("report"), F.col("range").alias("key1"),
                        F.lit(None).cast("string").alias("key2"), "amount")

    parts = [
        counts("labels_raw", raw_catalog, "lesion_type"),
        counts("labels_clean", catalog, "lesion_type"),
        counts("diagnoses", catalog, "lesion_type", "diagnosis"),
        counts("confirm_types", catalog, "diagnosis_confirm_type"),
        bins("area", "sqrt_area"),
        bins("height", "height_landscape"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

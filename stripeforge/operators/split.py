"""Exact, reproducible stratified train/val/test split of the catalog.

``randomSplit`` and ``sampleBy`` give approximate sizes that change with
partitioning; here each stratum is ordered by a seeded hash of the key and
the first quotas go to val and test, so sizes are exact and the result is
the same on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.operators.ranking import rank_by_hash, seeded_hash
from stripeforge.session import materialize


def quota(n: Column, ratio: float = presets.VAL_RATIO,
          min_size: int = presets.MIN_STRATUM_FOR_HOLDOUT) -> Column:
    """``ceil(n * ratio)`` in exact integer arithmetic, 0 below ``min_size``."""
    r = Fraction(str(ratio)).limit_denominator(10 ** 9)
    num, den = r.numerator, r.denominator
    q = F.floor((n.cast("bigint") * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")
    return F.when(n >= F.lit(min_size), q).otherwise(F.lit(0).cast("bigint"))


def stratum_quotas(catalog: DataFrame, strata: Sequence[str] = presets.SPLIT_STRATA,
                   val_ratio: float = presets.VAL_RATIO, test_ratio: float = presets.TEST_RATIO,
                   min_size: int = presets.MIN_STRATUM_FOR_HOLDOUT) -> DataFrame:
    """``n`` rows per stratum and its exact ``val``, ``test`` and ``train`` counts."""
    strata = list(strata)
    sizes = catalog.groupBy(*strata).agg(F.count("*").alias("n"))
    val = quota(F.col("n"), val_ratio, min_size)
    test = quota(F.col("n"), test_ratio, min_size)
    return sizes.select(*strata, "n", val.alias("val"), test.alias("test"),
                        (F.col("n") - val - test).alias("train"))


def split_hash(seed=presets.SEED, key: str = "dsc_file") -> Column:
    return seeded_hash(seed, "split", key)


def stratum_position(catalog: DataFrame, strata: Sequence[str] = presets.SPLIT_STRATA,
                     seed=presets.SEED, key: str = "dsc_file") -> DataFrame:
    """1-based ``position`` of each row in its stratum's seeded order, and ``stratum_size``."""
    hashed = catalog.withColumn("_h", split_hash(seed, key))
    ranked = rank_by_hash(hashed, strata, "_h", key, group_size="stratum_size")
    return ranked.drop("_h")


def stratified_split(catalog: DataFrame, strata: Sequence[str] = presets.SPLIT_STRATA,
                     seed=presets.SEED, val_ratio: float = presets.VAL_RATIO,
                     test_ratio: float = presets.TEST_RATIO,
                     min_size: int = presets.MIN_STRATUM_FOR_HOLDOUT,
                     key: str = "dsc_file") -> DataFrame:
    """Add ``dataset``: positions 1..q are val, q+1..2q test (q per ratio), the rest train.

    The label is not part of the stratum. All input columns are kept.
    """
    positioned = stratum_position(catalog, strata, seed, key)
    n = F.col("stratum_size")
    val_q = quota(n, val_ratio, min_size)
    test_q = quota(n, test_ratio, min_size)
    pos = F.col("position")
    dataset = (F.when(pos <= val_q, F.lit("val"))
               .when(pos <= val_q + test_q, F.lit("test"))
               .otherwise(F.lit("train")))
    return positioned.withColumn("dataset", dataset).drop("position", "stratum_size")


def fill_split(placed: DataFrame, given: str, strata: Sequence[str] = presets.SPLIT_STRATA, seed=presets.SEED,
               val_ratio: float = presets.VAL_RATIO, test_ratio: float = presets.TEST_RATIO,
               min_size: int = presets.MIN_STRATUM_FOR_HOLDOUT, key: str = "dsc_file") -> DataFrame:
    """Add ``dataset``: what column ``given`` says where it is not null, else what the stratum still lacks.

    Rows without a given dataset fill what the quotas of their stratum lack in val, then in test, in the seeded
    order of the stratum; the rest train. ``placed`` is read several times and should be a written table.
    """
    strata = list(strata)
    count = lambda name: F.count(F.when(F.col(given) == name, 1))
    taken = placed.groupBy(*strata).agg(count("val").alias("_val"), count("test").alias("_test"))
    same = lambda a, b, mark="": [a[c].eqNullSafe(b[mark + c]) for c in strata]
    quotas = stratum_quotas(placed, strata, val_ratio, test_ratio, min_size)
    room = quotas.join(taken, same(quotas, taken)).select(
        *[quotas[c].alias(f"_{c}") for c in strata],
        F.greatest(F.lit(0), F.col("val") - F.col("_val")).alias("_val_room"),
        F.greatest(F.lit(0), F.col("test") - F.col("_test")).alias("_test_room"))
    free = stratum_position(placed.where(F.col(given).isNull()), strata, seed, key)
    filled = free.join(room, same(free, room, "_")).withColumn(
        "dataset", F.when(F.col("position") <= F.col("_val_room"), "val")
        .when(F.col("position") <= F.col("_val_room") + F.col("_test_room"), "test").otherwise("train"))
    columns = [*placed.columns, "dataset"]
    fixed = placed.where(F.col(given).isNotNull()).withColumn("dataset", F.col(given))
    return fixed.select(*columns).unionByName(filled.select(*columns))


def split_groups(grouped: DataFrame, group: str = "group_id", seed=presets.SEED, val_ratio: float = presets.VAL_RATIO,
                 test_ratio: float = presets.TEST_RATIO, **how) -> DataFrame:
    """Add ``dataset`` so that rows with the same ``group`` get the same one.

    Groups of two and more are placed as a whole by their seeded hash, and single rows then fill each stratum's
    quotas. So a stratum misses its quotas by no more than its rows in such groups. ``grouped`` should be a written table.
    """
    several = grouped.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1").select(group)
    share = F.conv(F.substring(seeded_hash(seed, "group", group), 1, 8), 16, 10).cast("bigint") / F.lit(2.0 ** 32)
    dataset = F.when(share < val_ratio, "val").when(share < val_ratio + test_ratio, "test").otherwise("train")
    placed = materialize(grouped.join(several.withColumn("_given", dataset), group, "left"), "placed-groups")
    return fill_split(placed, "_given", seed=seed, val_ratio=val_ratio, test_ratio=test_ratio, **how).drop("_given")


def select_subset(split: DataFrame, dataset: str = "train",
                  labels: Sequence[str] = tuple(presets.TRAINABLE_LABELS)) -> DataFrame:
    """Rows of one split whose label is exactly one of ``labels``."""
    return split.where((F.col("dataset") == F.lit(dataset)) & F.col("lesion_type").isin(*labels))


def encode_label(df: DataFrame, codes: dict = presets.TRAINABLE_LABELS,
                 key: str = "dsc_file", out_key: str = "stripe_file") -> DataFrame:
    """``binary_lesion_type`` from the text label; the key is renamed ``out_key``."""
    code = F.lit(None).cast("bigint")
    for label, value in reversed(list(codes.items())):
        code = F.when(F.col("lesion_type") == F.lit(label), F.lit(value).cast("bigint")).otherwise(code)
    return (df.withColumn("binary_lesion_type", code).drop("lesion_type")
            .withColumnRenamed(key, out_key))

"""Augmentation variants, manifests, seeded shuffles and mini-batch cutting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.functions.names import stripe_name
from stripeforge.operators.ranking import rank_by_hash, seeded_hash
from stripeforge.operators.split import encode_label


def _policy_arrays(label: Column, policy=presets.VARIANT_POLICY,
                   default=presets.DEFAULT_VARIANTS) -> tuple[Column, Column]:
    def arr(values, cast):
        return F.array(*[F.lit(v).cast(cast) for v in values])

    angles = arr(default[0], "double")
    flips = arr(default[1], "string")
    for name, (a, f) in policy.items():
        angles = F.when(label == F.lit(name), arr(a, "double")).otherwise(angles)
        flips = F.when(label == F.lit(name), arr(f, "string")).otherwise(flips)
    return angles, flips


def with_variants(df: DataFrame, label: str = "lesion_type", policy=presets.VARIANT_POLICY,
                  default=presets.DEFAULT_VARIANTS) -> DataFrame:
    """One row per input row and variant (``angle``, ``flip``) of its label.

    The policy is a literal expression, so expansion is a generator in the
    same stage as its input: no join and no shuffle.
    """
    angles, flips = _policy_arrays(F.col(label), policy, default)
    pairs = F.flatten(F.transform(angles, lambda a: F.transform(
        flips, lambda f: F.struct(a.alias("angle"), f.alias("flip")))))
    return (df.withColumn("_v", F.explode(pairs))
            .withColumn("angle", F.col("_v.angle")).withColumn("flip", F.col("_v.flip"))
            .drop("_v"))


def variant_policy(catalog: DataFrame, label: str = "lesion_type") -> DataFrame:
    """Variants each non-empty label present in the catalog receives."""
    labels = catalog.select(label).where(F.col(label).isNotNull() & (F.col(label) != "")).distinct()
    return (with_variants(labels, label)
            .select(label, "angle", "flip", F.substring(F.col(label), 1, 1).alias("initial")))


def expand_variants(split: DataFrame) -> DataFrame:
    """Each split image with a non-empty label, once per variant, with its stripe name."""
    rows = split.where(F.col("lesion_type").isNotNull() & (F.col("lesion_type") != ""))
    expanded = with_variants(rows.select("dsc_file", "dataset", "lesion_type"))
    return expanded.select("dsc_file", "dataset", "lesion_type", "angle", "flip",
                           stripe_name().alias("stripe_file"))


def build_manifests(split: DataFrame, labels: Sequence[str] = tuple(presets.TRAINABLE_LABELS)) -> DataFrame:
    """Manifest rows ``dataset, stripe_file, binary_lesion_type`` for trainable labels.

    The split is taken before expansion, so no image's stripes reach two
    splits; other labels use split quota but reach no manifest.
    """
    kept = split.where(F.col("lesion_type").isin(*labels)).select("dsc_file", "dataset", "lesion_type")
    expanded = with_variants(kept).withColumn("stripe_file", stripe_name())
    encoded = encode_label(expanded.select("stripe_file", "dataset", "lesion_type"), key="stripe_file")
    return encoded.select("dataset", "stripe_file", "binary_lesion_type")


def shuffle_manifest(manifests: DataFrame, seed=presets.SEED) -> DataFrame:
    """0-based ``position`` of each row in its dataset's seeded shuffle."""
    hashed = manifests.withColumn("_h", seeded_hash(seed, "manifest", "stripe_file"))
    ranked = rank_by_hash(hashed, ["dataset"], "_h", "stripe_file")
    return ranked.withColumn("position", F.col("position") - F.lit(1)).drop("_h")


def epoch_order(train: DataFrame, epochs: int = 2, seed=presets.SEED, first_epoch: int = 0,
                key: str = "stripe_file", with_size: bool = False) -> DataFrame:
    """Per epoch, 0-based ``position`` in an epoch-salted seeded shuffle.

    Epochs are generated per row (no join); each epoch is ranked in
    hash buckets, so the order costs no single-task sort.
    """
    per_epoch = train.withColumn("epoch", F.explode(F.sequence(F.lit(first_epoch),
                                                               F.lit(first_epoch + epochs - 1))))
    salted = F.md5(F.concat(F.lit(f"{seed}:epoch"), F.col("epoch").cast("string"), F.lit(":"),
                            F.col(key)))
    ranked = rank_by_hash(per_epoch.withColumn("_h", salted), ["epoch"], "_h", key,
                          group_size="epoch_rows" if with_size else None)
    return ranked.withColumn("position", F.col("position") - F.lit(1)).drop("_h")


def assign_batches(ordered: DataFrame, batch_size: int = presets.BATCH_SIZE,
                   rows_col: str = "epoch_rows") -> DataFrame:
    """``batch_id = position div size`` and ``slot``; the incomplete last batch is dropped."""
    batch = F.floor(F.col("position") / F.lit(float(batch_size))).cast("bigint")
    full = F.floor(F.col(rows_col) / F.lit(float(batch_size))).cast("bigint")
    return (ordered.withColumn("batch_id", batch)
            .withColumn("slot", (F.col("position") % F.lit(batch_size)).cast("int"))
            .where(F.col("batch_id") < full))


def batch_count(manifests: DataFrame, batch_size: int = presets.BATCH_SIZE) -> DataFrame:
    """Per dataset: rows, full batches and rows left over."""
    sizes = manifests.groupBy("dataset").agg(F.count("*").alias("stripes"))
    return sizes.select("dataset", "stripes",
                        F.floor(F.col("stripes") / F.lit(float(batch_size))).cast("bigint").alias("batches"),
                        (F.col("stripes") % F.lit(batch_size)).cast("bigint").alias("dropped"))

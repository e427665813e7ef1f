"""A benign-versus-malignant baseline classifier over augmented stripes.

Each stripe is summarised by colour statistics that do not grow with the
stripe size (per-channel mean and spread, and a coarse per-channel
histogram), computed in one Arrow-batched pass; a distributed logistic
regression from Spark ML is then fitted on the training stripes and
scores the others.
"""

from __future__ import annotations

import functools

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stripeforge.session import ship_package

HISTOGRAM_BINS = 8


def _feature_kernel(batches, bins):
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        cols = batch.to_pydict()
        features = []
        for data in cols["data"]:
            pixels = np.frombuffer(data, dtype=np.uint8).reshape(-1, 3).astype(np.float64) / 255.0
            parts = [pixels.mean(axis=0), pixels.std(axis=0)]
            for c in range(3):
                counts, _ = np.histogram(pixels[:, c], bins=bins, range=(0.0, 1.0))
                parts.append(counts / max(1, len(pixels)))
            features.append(np.concatenate(parts).tolist())
        yield pa.RecordBatch.from_pydict(
            {"stripe_file": cols["stripe_file"], "features": features},
            schema=pa.schema([("stripe_file", pa.string()), ("features", pa.list_(pa.float64()))]))


def stripe_features(stripes: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """``stripe_file, features`` (a vector) from RGB stripe bytes."""
    ship_package(stripes.sparkSession)
    kernel = functools.partial(_feature_kernel, bins=bins)
    arrays = stripes.select("stripe_file", "data").mapInArrow(kernel, "stripe_file string, features array<double>")
    return arrays.select("stripe_file", array_to_vector("features").alias("features"))


def train_and_score(labelled: DataFrame, max_iter: int = 100, reg: float = 0.01) -> DataFrame:
    """Fit on ``dataset = 'train'`` rows, score the others.

    Input: ``dataset, stripe_file, binary_lesion_type, features``. Output:
    ``dataset, stripe_file, binary_lesion_type, p_malignant, prediction``.
    """
    data = labelled.withColumn("label", F.col("binary_lesion_type").cast("double"))
    model = LogisticRegression(maxIter=max_iter, regParam=reg, standardization=True).fit(
        data.where(F.col("dataset") == "train"))
    scored = model.transform(data.where(F.col("dataset") != "train"))
    return scored.select("dataset", "stripe_file", "binary_lesion_type",
                         vector_to_array("probability")[1].alias("p_malignant"),
                         F.col("prediction").cast("bigint").alias("prediction"))


def auc_by_dataset(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve per dataset: the share of (positive, negative) pairs in the right order.

    Scores are counted first, then put into a thousand buckets. Each positive score
    gets the negatives of lower buckets from the bucket totals and those of its own
    bucket from a window over the bucket, so no window covers a whole dataset. Ties count half.
    """
    from pyspark.sql import Window

    positive = F.col("binary_lesion_type") == 1
    counts = scored.groupBy("dataset", F.floor(F.col("p_malignant") * 1000).alias("_bucket"), "p_malignant").agg(
        F.count(F.when(positive, 1)).alias("_p"), F.count(F.when(~positive, 1)).alias("_n"))
    up_to = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    lower = counts.groupBy("dataset", "_bucket").agg(F.sum("_n").alias("_all")).select(
        "dataset", "_bucket", F.coalesce(F.sum("_all").over(up_to("dataset", "_bucket")), F.lit(0)).alias("_lower"))
    within = F.coalesce(F.sum("_n").over(up_to("dataset", "_bucket", "p_malignant")), F.lit(0))
    agg = (counts.withColumn("_within", within).join(lower, ["dataset", "_bucket"]).groupBy("dataset")
           .agg(F.sum(F.col("_p") * (F.col("_lower") + F.col("_within") + F.col("_n") / 2)).alias("_right"),
                F.sum("_p").alias("_p"), F.sum("_n").alias("_n")))
    return agg.select("dataset", F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                        F.col("_right") / (F.col("_p") * F.col("_n"))).alias("auc"))

"""Classifier job: fit on training stripes, score validation and test stripes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stripeforge.operators import classifier as clf
from stripeforge.plans.images import augment_images
from stripeforge.plans.split import manifests
from stripeforge.session import job_dir, write_new


def lesion_classifier(spark: SparkSession, tables_dir: str, stripes_path: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Scores of every validation and test stripe; writes scores and AUC per dataset.

    Features are computed once and written, so fitting (many passes over
    the training rows) reads a small table instead of recomputing stripes.
    """
    out = out_dir or job_dir(spark, "lesion-classifier")
    stripes = spark.read.parquet(stripes_path) if stripes_path else augment_images(spark, tables_dir, jpeg=False)
    labelled = manifests(spark, tables_dir).join(clf.stripe_features(stripes), "stripe_file")
    stored = write_new(clf.train_and_score(write_new(labelled, f"{out}/features")), f"{out}/scores")
    write_new(clf.auc_by_dataset(stored), f"{out}/auc")
    return stored

"""Jobs run again into one folder, damaged input, ingest into catalog, and jobs for a growing archive."""

import json
import os

import numpy as np
import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from stripeforge import presets
from stripeforge.plans import batches, catalog, images, split, stores, updates
from stripeforge.session import current_path, new_path
from stripeforge.sources.descriptions import parse_description_fields, scan_descriptions
from stripeforge.sources.tables import read_table
from stripeforge.streaming.description_feeds import run_upsert_catalog

DESCRIPTION = ('{"_id":"a","name":"n","meta":{"acquisition":{"pixelsX":10,"pixelsY":20},'
               '"clinical":{"benign_malignant":"benign"}}}')


@pytest.mark.parametrize("job", [catalog.build_catalog, catalog.export_catalog_csv, catalog.quarantine_descriptions,
                                 stores.store_descriptions, stores.store_stripes, split.build_manifests])
def test_second_run_into_the_same_folder(spark, small_dir, scratch_dir, job):
    first = spark_rows(job(spark, small_dir, out_dir=scratch_dir))
    assert spark_rows(job(spark, small_dir, out_dir=scratch_dir)) == first


def test_upsert_rebuilds_an_aborted_version(spark, small_dir, scratch_dir):
    paths = [f"{small_dir}/{t}.parquet" for t in ("descriptions", "image_files")]
    first = spark_rows(run_upsert_catalog(spark, *paths, f"{scratch_dir}/a"))
    version = os.listdir(f"{scratch_dir}/a/catalog")[0]
    os.makedirs(f"{scratch_dir}/b/catalog/{version}")  # what a stopped write leaves behind
    assert first and spark_rows(run_upsert_catalog(spark, *paths, f"{scratch_dir}/b")) == first
    assert spark_rows(run_upsert_catalog(spark, *paths, f"{scratch_dir}/b")) == first


def test_paths_of_later_runs(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    assert new_path(spark, path) == path and current_path(spark, path) is None
    spark.range(1).write.parquet(new_path(spark, path))
    os.makedirs(new_path(spark, path))
    assert current_path(spark, path) == path and new_path(spark, path) == f"{path}-3"


def test_only_one_strict_json_object_parses(spark):
    """Made-up bodies around one good description."""
    good = {"plain": DESCRIPTION, "blanks": f"\n {DESCRIPTION} \n", "wrong type": DESCRIPTION.replace("10", '"x"'),
            "repeated key": DESCRIPTION[:-1] + ',"name":"m"}', "list inside": DESCRIPTION[:-1] + ',"t":[{"a":1}]}'}
    bad = {"two": f"{DESCRIPTION} {DESCRIPTION}", "comma": f"{DESCRIPTION},{DESCRIPTION}", "brace": DESCRIPTION + "}",
           "junk": DESCRIPTION + " junk}", "quotes": DESCRIPTION.replace('"', "'"), "nan": DESCRIPTION.replace("10", "NaN"),
           "infinity": DESCRIPTION.replace("10", "-Infinity"), "bracket": f"{DESCRIPTION}] {DESCRIPTION}",
           "array": f"[{DESCRIPTION}]", "null": "null", "empty": "", "cut": DESCRIPTION[:40], "none": None}
    rows = spark.createDataFrame(list({**good, **bad}.items()), "dsc_file string, body string")
    got = {r.dsc_file: r for r in parse_description_fields(rows).collect()}
    assert {k for k, r in got.items() if r.parse_ok} == set(good)
    assert all(got[k].pixels_y is None and got[k].image_id is None for k in bad)
    assert (got["wrong type"].pixels_x, got["wrong type"].pixels_y, got["plain"].benign_malignant) == (None, 20, "benign")


def test_a_damaged_raster_costs_one_image(spark, small_dir, scratch_dir):
    source = images.rasters(spark, small_dir)
    keys = images.catalog_keys(spark, small_dir)
    whole = images.augment_images(spark, small_dir, out_dir=f"{scratch_dir}/a")
    victim = whole.first().dsc_file
    files = set(os.listdir(f"{scratch_dir}/a/stripe_files"))
    assert {f for f in files if not f.endswith(".crc")} == {r.stripe_file for r in whole.select("stripe_file").collect()}
    origin = keys.where(F.col("dsc_file") == victim).select(F.concat(F.lit("file:"), "img_path")).first()[0]
    tables = f"{scratch_dir}/tables"
    for name in ("descriptions", "image_files"):
        read_table(spark, small_dir, name).write.parquet(f"{tables}/{name}.parquet")
    source.withColumn("data", F.when(F.col("origin") == origin, F.substring("data", 1, 7)).otherwise(F.col("data"))) \
        .write.parquet(f"{tables}/image_rasters.parquet")
    left = images.augment_images(spark, tables, out_dir=f"{scratch_dir}/b", jpeg=False)
    assert spark_rows(left) == spark_rows(whole.where(F.col("dsc_file") != victim))
    missing = spark.read.parquet(f"{scratch_dir}/b/missing_rasters")
    assert missing.where("status = 'short_data'").first().dsc_file == victim


def test_batches_of_another_stripe_size(spark, small_dir, scratch_dir):
    images.augment_images(spark, small_dir, out_dir=scratch_dir, stripe=(20, 40), jpeg=False)
    args = dict(stripes_path=f"{scratch_dir}/stripes")
    row = batches.build_batches(spark, small_dir, out_dir=f"{scratch_dir}/b", shuffle=False, **args).where("batch_id = 0").first()
    assert row.shape == [8, 40, 20, 3] and {len(x) for x in row.x} == {2400}
    data = {r.stripe_file: np.frombuffer(r.data, np.uint8) for r in spark.read.parquet(f"{scratch_dir}/stripes").collect()}
    order = {r.stripe_file: (r.dataset, r.position) for r in split.shuffle_manifest(spark, small_dir).collect()}
    evaluated = batches.evaluation_batches(spark, small_dir, out_dir=scratch_dir, **args).collect()
    assert evaluated and all(np.array_equal(np.array(x) * 255, data[f]) for r in evaluated for f, x in zip(r.files, r.x))
    for dataset in ("val", "test"):
        files = [f for r in sorted(evaluated, key=lambda r: r.batch_id) if r.dataset == dataset for f in r.files]
        wanted = sorted((p, f) for f, (d, p) in order.items() if d == dataset and f in data)
        assert files == [f for _, f in wanted][:len(wanted) // 8 * 8]
    train = np.concatenate([data[f].reshape(-1, 3) for f, (d, _) in order.items() if d == "train" and f in data]) / 255
    got = {r.channel: r for r in batches.channel_statistics(spark, small_dir, **args).collect()}
    for k, channel in enumerate(("red", "green", "blue")):
        assert got[channel].pixels == len(train)
        assert np.allclose((got[channel].mean, got[channel].stddev), (train[:, k].mean(), train[:, k].std()))


def test_stripe_quality(spark, small_dir):
    got = images.stripe_quality(spark, small_dir)
    names = spark_rows(images.stripes(spark, small_dir).select("stripe_file", "dsc_file"))
    assert spark_rows(got.select("stripe_file", "dsc_file")) == names
    rows = got.collect()
    assert all(0 <= r.fill_share <= 1 and r.mostly_canvas == (r.fill_share > 0.5) for r in rows)
    from stripeforge.operators.images import fill_shares

    shapes = spark.createDataFrame([("benign", 6, 5), ("benign", 40, 30)], "lesion_type string, width int, height int")
    level = {(r.width, r.height): r.fill_share for r in fill_shares(shapes).where("angle = 0").collect()}
    assert level == {(6, 5): 0.85, (40, 30): 0.0}


def test_extended_split_moves_no_earlier_image(spark, small_dir, scratch_dir):
    fresh = spark_rows(split.stratified_split(spark, small_dir))
    columns = ["dsc_file", "lesion_type", "diagnosis", "resolution", "dataset"]
    assert spark_rows(updates.extend_split(spark, small_dir, since="2000-01-01 00:00:00"), columns) == fresh
    everything = updates.extend_split(spark, small_dir, since="2100-01-01 00:00:00")
    assert spark_rows(everything, columns) == fresh and everything.where("NOT kept").count() == 0
    old, _ = updates._catalogs(spark, small_dir, updates.SINCE)
    before = {r.dsc_file: r.dataset for r in split.sp.stratified_split(old).collect()}
    rows = updates.extend_split(spark, small_dir, out_dir=scratch_dir).collect()
    assert all(r.kept == (r.dsc_file in before) and (not r.kept or r.dataset == before[r.dsc_file]) for r in rows)


def test_stripe_changes_lead_from_old_to_new(spark, small_dir):
    old, new = updates._catalogs(spark, small_dir, updates.SINCE)
    names = lambda c: {r.stripe_file for r in split.man.expand_variants(c.withColumn("dataset", F.lit("x"))).collect()}
    changes = updates.stripe_changes(spark, small_dir).collect()
    action = lambda a: {r.stripe_file for r in changes if r.action == a}
    assert changes and (names(old) - action("delete")) | action("cut") == names(new)
    assert action("recut") <= names(old) & names(new) and not action("cut") & names(old)


def test_refreshed_dataset_cuts_only_what_changed(spark, small_dir, scratch_dir):
    rows = updates.refresh_dataset(spark, small_dir, out_dir=scratch_dir).collect()
    changes = {r.stripe_file: r.action for r in updates.stripe_changes(spark, small_dir).collect()}
    pixels = {r.stripe_file: r.data for r in images.augment_images(spark, small_dir, jpeg=False).collect()}
    split_of = {r.dsc_file: r for r in updates.extend_split(spark, small_dir).collect()}
    expected = {}
    for r in images.stripes(spark, small_dir).select("stripe_file", "dsc_file").collect():
        image, fresh = split_of[r.dsc_file], changes.get(r.stripe_file) in ("cut", "recut")
        if image.lesion_type in presets.TRAINABLE_LABELS:
            expected[r.stripe_file] = (image.dataset, presets.TRAINABLE_LABELS[image.lesion_type], fresh, pixels[r.stripe_file] if fresh else None)
    assert {r.stripe_file: (r.dataset, r.binary_lesion_type, r.fresh, r.data) for r in rows} == expected and len(rows) == len(expected)
    assert 0 < sum(r.fresh for r in rows) < len(rows)
    assert sorted(f for f in os.listdir(f"{scratch_dir}/stripe_files") if f[0] != ".") == sorted(r.stripe_file for r in rows if r.fresh)
    obsolete = {r.stripe_file for r in spark.read.parquet(f"{scratch_dir}/obsolete_stripes").collect()}
    assert obsolete == {f for f, action in changes.items() if action == "delete"}
    assert not any(r.fresh for r in updates.refresh_dataset(spark, small_dir, since="2100-01-01 00:00:00").collect())

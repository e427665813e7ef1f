"""Operators on small rows built here, including odd rows, checked by brute force."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stripeforge.functions import names, sizes
from stripeforge.operators import catalog as cat
from stripeforge.operators import fetch_log as fl
from stripeforge.operators import listing as ls
from stripeforge.operators import profile as prof
from stripeforge.operators import split as sp
from stripeforge.operators.ranking import rank_by_hash, rank_by_order, seeded_hash


def values(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "v bigint")


def hist(spark, xs):
    return [(r.range, r.amount) for r in prof.histogram(values(spark, xs), "v", 500).collect()]


def test_histogram_right_closed_with_empty_bins(spark):
    assert hist(spark, [450, 519, 1750]) == [
        ("(0, 500]", 1), ("(500, 1000]", 1), ("(1000, 1500]", 0), ("(1500, 2000]", 1)]
    assert hist(spark, [500, 501, 1000, 2000]) == [
        ("(500, 1000]", 2), ("(1000, 1500]", 0), ("(1500, 2000]", 1), ("(2000, 2500]", 0)]


def test_column_range_edges(spark):
    row = prof.column_range(values(spark, [450, 1750]), "v").collect()[0]
    assert (row.min_value, row.max_value, row.first_edge, row.last_edge) == (450, 1750, 0, 2000)


def test_quotas(spark):
    df = spark.createDataFrame([(n,) for n in (1, 3, 7, 20, 21, 2_000_000)], "n bigint")
    got = [(r.n, r.q) for r in df.select("n", sp.quota(F.col("n")).alias("q")).collect()]
    assert got == [(1, 0), (3, 1), (7, 2), (20, 3), (21, 4), (2_000_000, 300_000)]


def test_geometry_examples(spark):
    df = spark.createDataFrame([(600, 450), (2003, 1999), (2848, 4288), (2007, 2007), (3000, 2000)],
                               "width bigint, height bigint")
    plan = sizes.geometry_plan()
    got = {(r.width, r.height): r for r in df.select("width", "height",
                                                      *[c.alias(n) for n, c in plan.items()]).collect()}
    a = got[(600, 450)]
    assert (a.step, a.canvas_width, a.canvas_height, a.offset_x, a.offset_y) == ("pad", 2000, 2000, 700, 775)
    assert (a.crop_left, a.crop_top, a.crop_right, a.crop_bottom) == (500, 0, 1500, 2000)
    assert (got[(2003, 1999)].offset_x, got[(2003, 1999)].offset_y) == (-2, 0)
    c = got[(2848, 4288)]
    assert (c.turned, c.step, c.canvas_width, c.canvas_height) == (True, "shrink", 3011, 2000)
    assert (c.crop_left, c.crop_top, c.crop_right, c.crop_bottom) == (1005, 0, 2005, 2000)
    assert (got[(2007, 2007)].canvas_width, got[(2007, 2007)].canvas_height) == (1999, 2000)
    assert got[(3000, 2000)].step == "none" and got[(3000, 2000)].offset_x is None


def test_sqrt_area_without_overflow(spark):
    df = spark.createDataFrame([(6000, 4000)], "width int, height int")
    assert df.select(sizes.sqrt_area()).collect()[0][0] == 4898


def test_stripe_names(spark):
    df = spark.createDataFrame([("X", "benign", 0.0, "f0"), ("X", "malignant", 22.5, "f3"),
                                ("X", "indeterminate", 135.0, "f0")],
                               "dsc_file string, lesion_type string, angle double, flip string")
    assert [r[0] for r in df.select(names.stripe_name()).collect()] == [
        "Xb0000f0.jpg", "Xm0225f3.jpg", "Xi1350f0.jpg"]


def test_content_subtype_and_mask_id(spark):
    df = spark.createDataFrame([("image/jpeg; charset=binary", "https://h/api/segmentation/abc/mask?x=1"),
                                (" Image/PNG ", "u")], "content_type string, url string")
    got = df.select(names.content_subtype(), names.mask_seg_id()).collect()
    assert [tuple(r) for r in got] == [("jpeg", "abc"), ("png", "")]


def test_label_rules_fold_and_exact_match(spark):
    df = spark.createDataFrame(
        [("a", "unknown", "dermatofibroma"), ("b", "Unknown", "dermatofibroma"),
         ("c", "malignant ", "seborrheic keratosis"), ("d", "indeterminate/malignant",
                                                        "atypical melanocytic proliferation"),
         ("e", None, "nevus")], "dsc_file string, lesion_type string, diagnosis string")
    got = {r.dsc_file: (r.lesion_type, r.rule_no) for r in cat.apply_label_rules(df).collect()}
    assert got == {"a": ("benign", 5), "b": ("Unknown", None), "c": ("malignant ", None),
                   "d": ("benign", 12), "e": (None, None)}
    chained = cat.fold_rules([("x", "d", "y"), ("y", "d", "z")])
    assert ("x", "d", "z", 2) in chained


def test_clean_labels_is_idempotent(spark):
    df = spark.createDataFrame(
        [("a", "unknown", "unknown", "t"), ("b", "benign", "unknown", "t"), ("c", "unknown", "nevus", "t"),
         ("d", "", "unknown", "t")],
        "dsc_file string, lesion_type string, diagnosis string, diagnosis_confirm_type string")
    once = cat.clean_labels(df)
    twice = cat.clean_labels(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.dsc_file: r.diagnosis for r in once.collect()} == {"b": "unknown benign", "d": "unknown "}


def test_rank_by_order_equals_row_number(spark):
    df = spark.createDataFrame([(f"n{i % 37:03d}", f"id{i:04d}") for i in range(500)],
                               "name string, image_id string").repartition(7)
    got = {(r.name, r.image_id): r.position for r in rank_by_order(df, ["name", "image_id"]).collect()}
    want = {(r.name, r.image_id): r.p for r in
            df.select("name", "image_id",
                      (F.row_number().over(Window.orderBy("name", "image_id")) - 1).alias("p")).collect()}
    assert got == want


def test_rank_by_hash_equals_row_number(spark):
    df = spark.createDataFrame([(f"k{i}", i % 3) for i in range(300)], "key string, g int").repartition(5)
    hashed = df.withColumn("h", seeded_hash(42, "split", "key"))
    got = {r.key: r.position for r in rank_by_hash(hashed, ["g"], "h", "key", bucket_hex_digits=1).collect()}
    w = Window.partitionBy("g").orderBy("h", "key")
    want = {r.key: r.p for r in hashed.select("key", F.row_number().over(w).alias("p")).collect()}
    assert got == want


def test_stratified_split_is_exact_and_partition_independent(spark):
    rows = [(f"DERM_{i:08d}", "benign" if i % 5 else "malignant", ["nevus", "melanoma", "x"][i % 3],
             "lo" if i % 7 else "hi") for i in range(400)]
    df = spark.createDataFrame(rows, "dsc_file string, lesion_type string, diagnosis string, resolution string")
    a = {r.dsc_file: r.dataset for r in sp.stratified_split(df.repartition(1)).collect()}
    b = {r.dsc_file: r.dataset for r in sp.stratified_split(df.repartition(9, "lesion_type")).collect()}
    assert a == b and len(a) == 400
    quotas = {(r.diagnosis, r.resolution): r for r in sp.stratum_quotas(df).collect()}
    counts = {}
    for (f, _, d, res) in rows:
        counts.setdefault((d, res, a[f]), 0)
        counts[(d, res, a[f])] += 1
    for (d, res), q in quotas.items():
        assert counts.get((d, res, "val"), 0) == q.val
        assert counts.get((d, res, "test"), 0) == q.test
        assert counts.get((d, res, "train"), 0) == q.train


def test_fetch_outcomes_on_built_log(spark):

    def t(minute):
        return dt.datetime(2024, 1, 1, 0, minute)

    u = "https://lesions.example.net/api/v1/image/x"
    rows = [(1, "x", "description", u, 1, t(0), t(0), 500, None, None, 10, "boom"),
            (1, "x", "description", u, 1, t(0), t(0), 500, None, None, 10, "boom"),
            (2, "x", "description", u, 2, t(1), t(9), None, None, None, 20000, "timeout"),
            (3, "x", "description", u, 7, t(2), t(2), 200, "application/json", 5, 10, None),
            (4, "x", "description", u, 8, t(2), t(2), None, None, None, 20000, "timeout")]
    log = spark.createDataFrame(rows, "request_id bigint, image_id string, resource string, url string, attempt int, "
                                "requested_at timestamp, logged_at timestamp, status int, content_type string, "
                                "bytes bigint, duration_ms int, error string")
    r = fl.fetch_outcomes(log).collect()[0]
    assert (r.attempts, r.successes, r.ok, r.ok_within_limit, r.first_ok_at, r.last_status) == \
        (4, 1, True, False, t(2), None)


def test_latency_quantiles_rank_error(spark):
    import math
    rows = [(i, "image", 200, (i * 7919) % 5000) for i in range(5000)]
    log = spark.createDataFrame(rows, "request_id bigint, resource string, status int, duration_ms int")
    got = fl.latency_quantiles(log).collect()[0]
    ordered = sorted(r[3] for r in rows)
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        exact_rank = math.ceil(q * len(ordered))
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * len(ordered)


def test_page_and_first_k(spark):
    listing = spark.createDataFrame([("i%d" % i, "N%d" % i, dt.datetime(2024, 1, 1)) for i in range(6)] +
                                    [("i0", "N0", dt.datetime(2024, 2, 1))],
                                    "image_id string, name string, listed_at timestamp")
    scan = spark.createDataFrame([("N%d" % i, lab) for i, lab in enumerate("bmbbmb")],
                                 "dsc_file string, benign_malignant string")
    ranked = ls.ranked_records(listing)
    assert [r.position for r in ls.page(ranked, 2, 3).orderBy("position").collect()] == [2, 3, 4]
    got = ls.first_k_matching(ranked, scan, offset=2, label="b", limit=2).collect()
    assert sorted(r.position for r in got) == [2, 3]


def test_approx_quantile_rank_error(spark):
    import math
    xs = [(i * 31) % 1000 for i in range(3000)]
    got = {r.q: r.value for r in prof.approx_quantiles(values(spark, xs), "v").collect()}
    ordered = sorted(xs)
    for q, v in got.items():
        exact = math.ceil(q * len(ordered))
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert min(abs(k - exact) for k in ranks) <= 0.01 * len(ordered)


def test_fetched_per_day_is_exact_for_small_days(spark):
    rows = [(i, f"r{i % 40}", "description", 200, dt.datetime(2024, 1, 1 + i % 3, 5)) for i in range(300)]
    log = spark.createDataFrame(rows, "request_id bigint, image_id string, resource string, status int, "
                                      "requested_at timestamp")
    got = {r.day: r.images for r in fl.fetched_per_day(log).collect()}
    want = {}
    for _, rid, _, _, ts in rows:
        want.setdefault(ts.date(), set()).add(rid)
    assert got == {d: len(s) for d, s in want.items()}


@pytest.mark.parametrize("label", ["benign", "malignant"])
def test_filter_by_label_exact(spark, label):
    scan = spark.createDataFrame([("a", "x", label), ("b", "y", label + " "), ("c", "z", None)],
                                 "dsc_file string, image_id string, benign_malignant string")
    assert [r.dsc_file for r in ls.filter_by_label(scan, label).collect()] == ["a"]


def test_classifier_separates_held_out_stripes(spark):
    import random

    from stripeforge.operators import classifier as clf

    rng = random.Random(7)

    def stripe(malignant):
        base = (170, 60, 60) if malignant else (60, 60, 170)
        return bytes(max(0, min(255, c + rng.randint(-50, 50))) for _ in range(200) for c in base)

    rows = []
    for i in range(240):
        dataset = "train" if i < 160 else ("val" if i < 200 else "test")
        rows.append((dataset, f"s{i}.jpg", i % 2, stripe(i % 2 == 1)))
    df = spark.createDataFrame(rows, "dataset string, stripe_file string, binary_lesion_type bigint, data binary")
    feats = clf.stripe_features(df.select("stripe_file", "data"))
    scored = clf.train_and_score(df.drop("data").join(feats, "stripe_file"))
    held_out = scored.collect()
    accuracy = sum(r.prediction == r.binary_lesion_type for r in held_out) / len(held_out)
    assert len(held_out) == 80 and accuracy > 0.95
    aucs = {r.dataset: r.auc for r in clf.auc_by_dataset(scored).collect()}
    assert aucs["val"] > 0.95 and aucs["test"] > 0.95


def test_description_parsing_edge_cases(spark):
    from stripeforge.sources.descriptions import scan_descriptions

    t = dt.datetime(2024, 1, 1)
    # Made-up description bodies for the test, some deliberately malformed.
    bodies = {
        "size_as_text": '{"_id": "a", "meta": {"acquisition": {"pixelsX": "600", "pixelsY": 450},'
                        ' "clinical": {"benign_malignant": "benign"}}}',
        "label_as_number": '{"meta": {"acquisition": {"pixelsX": 600, "pixelsY": 450},'
                           ' "clinical": {"benign_malignant": 5, "diagnosis": "nevus"}}}',
        "clinical_null": '{"meta": {"acquisition": {"pixelsX": 600, "pixelsY": 450}, "clinical": null}}',
        "no_clinical": '{"meta": {"acquisition": {"pixelsX": 1, "pixelsY": 2}}, "extra": [1, {"x": 2}]}',
        "truncated": '{"meta": {"acquisition": {"pixelsX": 600, "pix',
        "trailing": '{"meta": {"acquisition": {"pixelsX": 600, "pixelsY": 450}}} junk',
        "array": '[{"meta": {}}]',
        "empty_label": '{"meta": {"acquisition": {"pixelsX": 3, "pixelsY": 4},'
                       ' "clinical": {"benign_malignant": "", "diagnosis": "Nevus "}}}',
    }
    df = spark.createDataFrame([(k, t, v) for k, v in bodies.items()],
                               "dsc_file string, modified_at timestamp, body string")
    got = {r.dsc_file: r for r in scan_descriptions(df).collect()}
    a = got["size_as_text"]
    assert (a.parse_ok, a.pixels_x, a.pixels_y, a.benign_malignant, a.image_id) == (True, None, 450, "benign", "a")
    b = got["label_as_number"]
    assert (b.parse_ok, b.pixels_x, b.benign_malignant, b.diagnosis) == (True, 600, None, "nevus")
    c = got["clinical_null"]
    assert (c.parse_ok, c.pixels_x, c.benign_malignant) == (True, 600, None)
    d = got["no_clinical"]
    assert (d.parse_ok, d.pixels_x, d.pixels_y, d.diagnosis) == (True, 1, 2, None)
    for bad in ("truncated", "trailing", "array"):
        r = got[bad]
        assert r.parse_ok is False and r.pixels_x is None and r.benign_malignant is None
    e = got["empty_label"]
    assert (e.benign_malignant, e.diagnosis) == ("", "Nevus ")


def test_fetched_per_day_uses_utc_days_in_any_session_zone(spark):
    rows = [(1, "a", "description", 200, dt.datetime(2024, 1, 1, 23, 30)),
            (2, "b", "description", 200, dt.datetime(2024, 1, 2, 0, 30))]
    log = spark.createDataFrame(rows, "request_id bigint, image_id string, resource string, status int, "
                                      "requested_at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {r.day: r.images for r in fl.fetched_per_day(log.cache()).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 2): 1}

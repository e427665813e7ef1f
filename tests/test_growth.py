"""The catalog's growth from daily summaries, against counting everything anew."""

import numpy as np
from compare import duck
from pyspark.sql import functions as F

from stripeforge.operators.growth import refresh_summaries, running_profile, summarise_days, utc_date
from stripeforge.plans.catalog_sql import CATALOG_SQL
from stripeforge.plans.profile import catalog_growth

SCHEMA = "dsc_file string, landed_on date, lesion_type string, sqrt_area long"


def check(rows, landed):
    """``landed`` holds ``(date, lesion_type, sqrt_area)`` of each image."""
    sizes, malignant = [], 0
    days = sorted({d for d, _, _ in landed})
    assert [r.landed_on for r in rows] == days
    for row, day in zip(rows, days):
        today = [(label, size) for d, label, size in landed if d == day]
        sizes = sorted(sizes + [size for _, size in today])
        malignant += sum(label == "malignant" for label, _ in today)
        assert (row.landed, row.total, row.malignant) == (len(today), len(sizes), malignant)
        exact = lambda f: sizes[max(0, int(np.ceil(round(f * len(sizes), 9))) - 1)]
        for f, got in ((0.1, row.size_p10), (0.5, row.size_p50), (0.9, row.size_p90)):
            assert exact(f - 0.01) <= got <= exact(f + 0.01)


def test_given_catalog(spark, mid_dir, scratch_dir):
    con = duck(mid_dir)
    landed = con.sql(f"""SELECT (m.modified_at AT TIME ZONE 'UTC')::DATE, c.lesion_type, c.sqrt_area FROM ({CATALOG_SQL}) c
        JOIN (SELECT dsc_file, max(modified_at)::TIMESTAMPTZ AS modified_at FROM descriptions GROUP BY 1) m USING (dsc_file)""").fetchall()
    for _ in range(2):  # the second run reuses all summaries
        check(catalog_growth(spark, mid_dir, out_dir=scratch_dir).orderBy("landed_on").collect(), landed)


def test_only_changed_days_are_summarised_again(spark):
    rng = np.random.default_rng(3)
    rows = [(f"f{i}", int(rng.integers(0, 30)), ["malignant", "benign", None][i % 3], int(rng.lognormal(7, 1))) for i in range(20_000)]
    frame = lambda rows: spark.createDataFrame(rows, "dsc_file string, d int, lesion_type string, sqrt_area long").select(
        "dsc_file", F.date_add(F.lit("2024-01-01"), F.col("d")).alias("landed_on"), "lesion_type", "sqrt_area")
    before = frame([r for r in rows if r[1] < 20])
    marked = summarise_days(before).withColumn("malignant", F.lit(-1).cast("long"))  # shows which summaries are reused
    moved = [(f, 25, *rest) if f == rows[0][0] else (f, d, *rest) for f, d, *rest in rows]
    days = refresh_summaries(frame(moved), marked).persist()
    again = {r.landed_on.day for r in days.where("malignant >= 0").collect()}
    assert again == {rows[0][1] + 1} - ({rows[0][1] + 1} if rows[0][1] >= 20 else set()) | set(range(21, 31))
    merged = running_profile(days).orderBy("landed_on").collect()
    landed = frame(moved).collect()
    fresh = running_profile(refresh_summaries(frame(moved), None)).orderBy("landed_on").collect()
    assert [r.total for r in merged] == [r.total for r in fresh]
    check(fresh, [tuple(r)[1:] for r in landed])


def test_dates_are_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.range(1).select(utc_date(F.timestamp_seconds(F.lit(86399))).cast("string").alias("a"),
                                    utc_date(F.timestamp_seconds(F.lit(-1))).cast("string").alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("1970-01-01", "1969-12-31")

"""Physical plans have the shape the jobs are designed for."""

import pytest

from stripeforge.operators import rasters as ras
from stripeforge.plans import archive, catalog, images, profile, split

PYTHON_NODES = ("PythonUDF", "MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython",
                "FlatMapGroupsInPandas", "PythonMapInArrow")


def nodes(df):
    """``(class name, output column names, partitioning text)`` of every node of the physical plan,
    looking through adaptive query stages to the plan with its exchanges."""
    plan = df._jdf.queryExecution().executedPlan()
    found, todo = [], [plan]
    while todo:
        node = todo.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            todo.append(node.initialPlan())
            continue
        out = node.output()
        cols = [out.apply(i).name() for i in range(out.size())]
        part = node.outputPartitioning().toString() if name.endswith("ExchangeExec") else ""
        found.append((name, cols, part))
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
        subqueries = node.subqueries()
        todo.extend(subqueries.apply(i) for i in range(subqueries.size()))
    return found


METADATA_JOBS = [catalog.build_catalog, catalog.apply_label_rules, catalog.unmatched_descriptions,
                 profile.profile_catalog, profile.area_histogram, split.stratified_split,
                 split.build_manifests, split.epoch_order, split.assign_batches, archive.fetch_outcomes,
                 archive.pick_segmentation, archive.page_listing]


@pytest.mark.parametrize("job", METADATA_JOBS, ids=[j.__name__ for j in METADATA_JOBS])
def test_metadata_jobs_stay_in_the_jvm(spark, small_dir, job):
    names = [n for n, _, _ in nodes(job(spark, small_dir))]
    assert not [n for n in names if any(p in n for p in PYTHON_NODES)], names


@pytest.mark.parametrize("job", [split.stratified_split, split.shuffle_manifest, split.epoch_order],
                         ids=["stratified_split", "shuffle_manifest", "epoch_order"])
def test_ranks_never_use_a_single_partition(spark, small_dir, job):
    singles = [n for n in nodes(job(spark, small_dir)) if "SinglePartition" in n[2]]
    assert not singles


def test_no_keyed_shuffle_carries_pixels(spark, small_dir):
    """Pixels never move for a join; only a round-robin spread of a table that
    arrives in fewer splits than cores may move them."""
    stripes = images.stripes(spark, small_dir)
    attached = ras.attach_rasters(catalog.catalog(spark, small_dir, keep_path=True),
                                  images.rasters(spark, small_dir))
    for df in (stripes, attached):
        exchanges = [n for n in nodes(df) if n[0] == "ShuffleExchangeExec" and "RoundRobin" not in n[2]]
        assert all("data" not in cols for _, cols, _ in exchanges), exchanges


def test_spread_only_when_the_session_asks_for_it(spark):
    from stripeforge.operators.balance import SPREAD_SETTING, spread

    df = spark.range(1000).coalesce(1)
    assert spread(df) is df
    spark.conf.set(SPREAD_SETTING, "6")
    try:
        assert spread(df)._jdf.rdd().getNumPartitions() == 6
    finally:
        spark.conf.unset(SPREAD_SETTING)


def test_bucketed_rasters_keep_their_pixels_in_place(spark, small_dir):
    import uuid

    keys = images.catalog_keys(spark, small_dir)
    table = ras.bucket_rasters(images.rasters(spark, small_dir), f"rasters_{uuid.uuid4().hex[:8]}", 4)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        exchanges = [n for n in nodes(images.stripes(spark, small_dir, keys=keys, source=table))
                     if n[0] == "ShuffleExchangeExec"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert exchanges and all("data" not in cols for _, cols, _ in exchanges), exchanges


def test_parquet_scans_read_only_needed_columns(spark, small_dir):
    plan = nodes(archive.fetch_outcomes(spark, small_dir))
    scans = [cols for name, cols, _ in plan if name == "FileSourceScanExec"]
    assert scans and all("error" not in cols and "bytes" not in cols for cols in scans)


def test_round_reads_push_the_position_range_into_the_scan(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    ranked = archive.ranked_listing_table(spark, small_dir, scratch_dir)
    one_round = ranked.where((F.col("position") >= 100) & (F.col("position") < 200))
    plan = one_round._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(position), GreaterThanOrEqual(position,100), LessThan(position,200)]" in plan


def test_versions_are_chosen_without_moving_bodies(spark, scratch_dir):
    """Only bodies of versions with equal times are compared; the greatest wins."""
    from stripeforge.sources.descriptions import scan_descriptions

    body = lambda label, pad: f'{{"meta":{{"clinical":{{"benign_malignant":"{label}"}}}},"notes":"{pad}"}}'
    spark.range(3000).selectExpr("concat('f', id) dsc_file", "timestamp_seconds(id) modified_at",
                                 f"'{body('old', 'x')}' body").write.parquet(f"{scratch_dir}/d")
    tied = [("f1", 9, body("a", "y")), ("f1", 9, body("b", "")), ("f1", 9, body("a", "")), ("f2", 9, body("c", "")), ("f2", 9, body("c", ""))]
    landed = spark.read.parquet(f"{scratch_dir}/d").unionByName(
        spark.createDataFrame(tied, "dsc_file string, s long, body string").selectExpr("dsc_file", "timestamp_seconds(s) modified_at", "body"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # the table is larger, its ties are not
    try:
        scan = scan_descriptions(landed)
        moved = [cols for name, cols, _ in nodes(scan) if name == "ShuffleExchangeExec"]
        got = {r.dsc_file: r.benign_malignant for r in scan.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert moved and all("body" not in cols for cols in moved)
    assert len(got) == 3000 and (got["f1"], got["f2"], got["f3"]) == ("b", "c", "old")

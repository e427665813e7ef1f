"""Named-file writing, JPEG encoding, and feeds that resume from their checkpoint."""

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from compare import assert_same, duck
from stripeforge.plans import feeds_sql
from stripeforge.sources.named_files import _Writer, write_named_files
from stripeforge.streaming import description_feeds, fetch_feeds


def test_named_files_reject_escaping_and_hidden_names(spark, scratch_dir):
    rows = [("good", "body one"), ("a/b", "x"), ("_hidden", "x"), (".dot", "x"), ("", "x"), ("ünï", "ü")]
    df = spark.createDataFrame(rows, "name string, body string")
    folder = os.path.join(scratch_dir, "files")
    got = {r.name: r.written for r in write_named_files(df, "name", "body", folder).collect()}
    assert got == {"good": True, "a/b": False, "_hidden": False, ".dot": False, "": False, "ünï": True}
    assert sorted(os.listdir(folder)) == ["good", "ünï"]
    with open(os.path.join(folder, "ünï"), "rb") as f:
        assert f.read() == "ü".encode()
    again = write_named_files(df, "name", "body", folder).collect()
    assert len(again) == len(rows) and sorted(os.listdir(folder)) == ["good", "ünï"]


def test_a_failed_job_leaves_no_files(spark, scratch_dir):
    import pytest

    folder = f"{scratch_dir}/files"
    write_named_files(spark.createDataFrame([("1", "old"), ("x", "old")], "name string, body string"), "name", "body", folder)
    rows = spark.range(0, 40, 1, 8).selectExpr(
        "string(id) name", "if(id = 39, raise_error('made up for the test'), concat('new', id)) body")
    with pytest.raises(Exception, match="made up for the test"):
        write_named_files(rows, "name", "body", folder)
    assert sorted(os.listdir(folder)) == ["1", "x"] and open(f"{folder}/1").read() == "old"
    done = write_named_files(rows.where("id < 39"), "name", "body", folder)
    assert done.where("written").count() == 39 and open(f"{folder}/1").read() == "new1" and len(os.listdir(folder)) == 40
    assert write_named_files(rows.where("id < 0"), "name", "body", f"{scratch_dir}/none").count() == 0


def test_writing_files_keeps_no_contents_in_memory(scratch_dir):
    """Each batch arrives in one buffer with its contents."""
    def batches():
        for i in range(40):
            batch = pa.record_batch({"name": [str(i)], "ok": [True], "content": [bytes(1 << 20)], "id": [i]})
            with pa.ipc.new_stream(sink := pa.BufferOutputStream(), batch.schema) as stream:
                stream.write_batch(batch)
            held.append(pa.total_allocated_bytes())
            yield from pa.ipc.open_stream(sink.getvalue())
    held = []
    writer = _Writer(f"{scratch_dir}/files", "run")
    writer.commit([writer.write(batches())])
    assert max(held) - held[0] < 10 << 20
    assert len(os.listdir(f"{scratch_dir}/files")) == 40


def _land_in_parts(source: str, folder: str, parts: int):
    """Split one table file into ``parts`` files, in row order, under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def test_status_feed_resumes_without_loss_or_double_counting(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "log")
    pieces = _land_in_parts(os.path.join(small_dir, "fetch_log.parquet"), landing, 3)
    out = os.path.join(scratch_dir, "feed")
    pq.write_table(pieces[0], os.path.join(landing, "part-0.parquet"))
    fetch_feeds.run_status_by_hour(spark, landing, out)
    pq.write_table(pieces[1], os.path.join(landing, "part-1.parquet"))
    pq.write_table(pieces[1], os.path.join(landing, "part-1-copy.parquet"))
    pq.write_table(pieces[2], os.path.join(landing, "part-2.parquet"))
    fetch_feeds.run_status_by_hour(spark, landing, out, max_files_per_trigger=1)
    again = fetch_feeds.run_status_by_hour(spark, landing, out)
    assert_same(again, duck(small_dir), feeds_sql.STATUS_BY_HOUR_SQL)


def test_stuck_feed_resumes(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "log")
    pieces = _land_in_parts(os.path.join(small_dir, "fetch_log.parquet"), landing, 2)
    out = os.path.join(scratch_dir, "feed")
    pq.write_table(pieces[0], os.path.join(landing, "part-0.parquet"))
    fetch_feeds.run_stuck_fetches(spark, landing, out)
    pq.write_table(pieces[1], os.path.join(landing, "part-1.parquet"))
    got = fetch_feeds.run_stuck_fetches(spark, landing, out)
    assert_same(got, duck(small_dir), feeds_sql.STUCK_FETCHES_SQL)


def test_catalog_upsert_is_order_independent(spark, small_dir, scratch_dir):
    """Newest versions land first, older ones and repeats later; the older never win."""
    desc_dir = os.path.join(scratch_dir, "descriptions")
    files_dir = os.path.join(scratch_dir, "image_files")
    versions = pq.read_table(os.path.join(small_dir, "descriptions.parquet"))
    con = duckdb.connect()
    newest_first = con.sql("SELECT * FROM versions ORDER BY modified_at DESC").arrow()
    if hasattr(newest_first, "read_all"):
        newest_first = newest_first.read_all()
    os.makedirs(desc_dir, exist_ok=True)
    half = newest_first.num_rows // 2
    pq.write_table(newest_first.slice(0, half), os.path.join(desc_dir, "newest.parquet"))
    files = pq.read_table(os.path.join(small_dir, "image_files.parquet"))
    os.makedirs(files_dir, exist_ok=True)
    pq.write_table(files.slice(0, files.num_rows // 2), os.path.join(files_dir, "a.parquet"))
    out = os.path.join(scratch_dir, "upsert")
    description_feeds.run_upsert_catalog(spark, desc_dir, files_dir, out)
    pq.write_table(newest_first.slice(half), os.path.join(desc_dir, "oldest.parquet"))
    pq.write_table(files.slice(files.num_rows // 2), os.path.join(files_dir, "b.parquet"))
    pq.write_table(newest_first.slice(0, 10), os.path.join(desc_dir, "repeat.parquet"))
    got = description_feeds.run_upsert_catalog(spark, desc_dir, files_dir, out)
    assert_same(got, duck(small_dir), feeds_sql.UPSERTED_CATALOG_SQL)


def _mirror(folder, url, body, content_type, statuses):
    import hashlib
    import json

    digest = hashlib.sha256(url.encode()).hexdigest()
    if body is not None:
        with open(os.path.join(folder, digest), "wb") as f:
            f.write(body)
    with open(os.path.join(folder, digest + ".meta"), "w") as f:
        json.dump({"content_type": content_type, "statuses": statuses}, f)


def test_feeds_read_the_same_after_compaction(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "log")
    pieces = _land_in_parts(os.path.join(small_dir, "fetch_log.parquet"), landing, 3)
    out = os.path.join(scratch_dir, "feed")
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(landing, f"part-{i}.parquet"))
        got = fetch_feeds.run_stuck_fetches(spark, landing, out, compact_every=1)
    assert sorted(os.listdir(os.path.join(out, "updates_snapshots")))
    assert_same(got, duck(small_dir), feeds_sql.STUCK_FETCHES_SQL)

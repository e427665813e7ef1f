from collections import Counter

import numpy as np

from stripeforge.llm import sharding
from stripeforge.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    for good, bad, taken in ((5, 7, 4), (300, 900, 200), (40, 3, 41)):
        drawn = [draw_hypergeometric(rng, good, bad, taken) for _ in range(20000)]
        want = rng.hypergeometric(good, bad, taken, 20000)
        assert abs(np.mean(drawn) - np.mean(want)) < 0.05 * max(1, np.std(want))
        assert abs(np.std(drawn) - np.std(want)) < 0.05 * max(1, np.std(want))
    assert 0 < draw_hypergeometric(rng, 10**11, 10**12, 10**5) < 10**5


def test_matrix_keeps_both_margins():
    blocks, shards = [10, 0, 7, 30], [16, 16, 15]
    matrix = np.array(communication_matrix(blocks, shards, 3))
    assert matrix.sum(axis=1).tolist() == blocks and matrix.sum(axis=0).tolist() == shards and (matrix >= 0).all()


def test_every_row_once_in_even_gapless_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 50)
    rows = [(i, f"text {i}", "x") for i in range(1000)] + [(None, None, None), (3, "", "x"), (5, "text 5", "x"), (5, "long " * 90000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
    got = shuffle_into_shards(docs, 7).collect()
    assert Counter((r.doc_id, r.text, r.block) for r in got) == Counter(rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted(len(v) for v in slots.values()) == [143, 143, 143, 143, 144, 144, 144]
    again = shuffle_into_shards(docs.repartition(3), 7)
    key = lambda r: (str(r.doc_id), str(r.text)[:9], r.shard, r.slot)
    assert sorted(map(key, again.collect())) == sorted(map(key, got))
    first = [r.shard for r in got if r.doc_id is not None and r.doc_id < 100]
    assert len(set(first)) == 7 and max(Counter(first).values()) < 35


def test_empty_and_tiny_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [(r.shard, r.slot) for r in shuffle_into_shards(docs).collect()] == [(0, 0)]
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_columns_named_like_the_result_are_replaced(spark):
    docs = spark.createDataFrame([(i, "old", None) for i in range(20)], "slot long, Shard string, text string")
    got = shuffle_into_shards(docs, 3)
    assert got.columns == ["text", "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in got.collect()) == [(k, i) for k in range(3) for i in range(7 - (k == 2))]
    again = shuffle_into_shards(got.select("shard", "slot"), 2).collect()
    assert Counter(r.shard for r in again) == {0: 10, 1: 10}

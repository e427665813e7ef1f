import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_takes_effect(spark, scratch_dir):
    """Made-up documents: clean ones, junk, near copies, a shared passage and a benchmark item."""
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices(["ba", "den", "or", "is", "the", "lu"], k=rng.randrange(1, 5)))
                               for _ in range(n))
    clean = {i: prose(150) for i in range(700)}
    passage, item = prose(70), prose(25)
    planted = {1000: "".join(rng.choices("QXZ#;@", k=900)), 1001: clean[5] + " and more", 1002: clean[6],
               1003: f"{prose(100)} {passage} {prose(20)}", 1004: f"{prose(90)} {passage}", 1005: f"{prose(90)} {item} {prose(9)}"}
    rows = [(i, t, "en", "src", len(t)) for i, t in {**clean, **planted}.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").where("doc_id < 700").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch_dir)
        assert left.columns == docs.columns, name
    left = {r.doc_id: r for r in left.collect()}
    assert not {1000, 1001, 1002, 1005} & set(left) and {1003, 1004} <= set(left)
    assert passage in left[1003].text and passage not in left[1004].text and left[1004].n_chars == len(left[1004].text)
    assert sum(i in left and left[i].text == t for i, t in clean.items()) >= 695

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(left)

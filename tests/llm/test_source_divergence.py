import random

import duckdb
import pandas as pd
from compare import assert_same
from pyspark.sql import functions as F

from stripeforge.llm import source_divergence
from stripeforge.llm.source_divergence import SOURCE_DIVERGENCES_SQL, compare_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def made_rows(n=150):
    rng = random.Random(5)
    names = ["the", "The", "of", "ñandú", "Übung", "übung", "x", "Ärger", "don't", "a1b", "日本", " z", "K"]
    rows = []
    for i in range(n):
        words = [rng.choice(names) if rng.random() < 0.6 else f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(9))}"
                 for _ in range(rng.randrange(0, 60))]
        rows.append((i, rng.choice([" ", "-", "\n"]).join(words), rng.choice(["en", "en", "en", "de", None, ""]),
                     rng.choice(["a", "a", "a", "b", "c", None, "é"]), "clash"))
    return rows + [rows[3], rows[3], (900, None, "en", "only nulls", None), (901, "", "xx", "p", None), (902, "1 2", "xx", "q", None),
                   (903, "word " * 3000, "en", "b", None)]


def sql_over(rows):
    con = duckdb.connect()
    documents = pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", "term"])
    con.register("documents", documents)
    return con


def test_equals_sql(spark):
    rows = made_rows()
    got = compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert_same(got, sql_over(rows), SOURCE_DIVERGENCES_SQL)


def test_stripes_sent_on_early_change_nothing(spark, monkeypatch):
    """The functions that tasks run, with room for almost nothing."""
    rows = made_rows(60)
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    usual = sorted(map(tuple, compare_sources(docs).collect()))
    for name, value in (("SPLIT_BYTES", 40), ("HELD_ENTRIES", 10), ("HELD_SUMS", 3), ("CELLS", 20)):
        monkeypatch.setattr(source_divergence, name, value)
    batches = docs.select("text", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).toArrow()
    folded = list(source_divergence._fold(iter(batches.to_batches(7))))
    assert len(folded) > 20
    monkeypatch.setattr(source_divergence, "ship_package", lambda spark: None)
    stripes = {}
    for batch in folded:
        for r in batch.to_pylist():
            uses = stripes.setdefault((r["lang"], r["term"]), {})
            n, d = uses.get(r["source"], (0, 0))
            uses[r["source"]] = n + r["uses"], d + r["documents"]
    expected = source_divergence.term_stripes(docs).collect()
    assert len(expected) == sum(t == "" or sum(d for _, d in u.values()) >= 3 for (_, t), u in stripes.items())
    for r in expected:
        assert dict(map(tuple, r.uses)) == {s: n for s, (n, _) in stripes[r.lang, r.term].items()}
    assert usual == sorted(map(tuple, compare_sources(docs.repartition(3)).collect()))


def test_only_the_first_terms_are_given(spark):
    rows = [(i, f"t{chr(97 + k // 26)}{chr(97 + k % 26)}", "en", "a" if k < 300 else "b", None) for k in range(400) for i in range(3)]
    got = compare_sources(spark.createDataFrame(rows, SCHEMA), most_terms=50).where("part = 'term' AND source = 'a'").collect()
    assert [r.item for r in sorted(got, key=lambda r: r.rank)] == [f"t{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(50)]


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_given_documents(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    assert_same(source_divergence.source_divergences(spark, small_dir), con, SOURCE_DIVERGENCES_SQL)

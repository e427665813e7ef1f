import hashlib
import random
import re

from pyspark.sql import functions as F

from stripeforge.llm.repeats import cut_repeats, find_repeats

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def brute_force(rows, length):
    """Covered words of each row by comparing all windows of all rows."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    least = {}
    for (doc_id, _), w in zip(rows, words):
        for i in range(len(w) - length + 1):
            if doc_id is not None:
                least[tuple(w[i:i + length])] = min(doc_id, least.get(tuple(w[i:i + length]), doc_id))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - length + 1):
            if doc_id is not None and least[tuple(w[i:i + length])] < doc_id:
                gone.update(range(i, i + length))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def made_rows():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "à", "ñandú", "x!", "Ü"] + [f"w{rng.randrange(400)}"] * 4)
    prose = lambda n: [word() for _ in range(n)]
    shared = [prose(30) for _ in range(4)]
    rows = []
    for i in range(60):
        text = prose(rng.randrange(0, 40))
        for _ in range(rng.randrange(0, 3)):
            passage = rng.choice(shared)
            a = rng.randrange(0, 12)
            text += passage[a:a + rng.randrange(8, 30)] + prose(rng.randrange(0, 15))
        rows.append((rng.randrange(10**6), rng.choice([" ", "\n", "\t ", "\v"]).join(text)))
    rows += [(5, rows[0][1]), (2 * 10**6, rows[3][1]), (7, None), (8, ""), (9, " \n "),
             (None, rows[4][1]), (10, "same " * 70), (11, "same " * 60), rows[6], rows[6],
             (3 * 10**6, " ".join(prose(30000) + shared[0]))]
    return rows


def test_equals_comparing_all_windows(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], SCHEMA)
    for length in (10, 11):
        got = find_repeats(docs, length).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
        assert sorted(map(tuple, got), key=str) == brute_force(rows, length)


def test_cut_texts_keep_columns_and_clean_rows(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    docs = spark.createDataFrame(
        [(1, f"first  one {passage} end", "en", 1, "a"), (2, f"kept\npart {passage} tail here", "fr", 1, "b"),
         (3, passage, "en", 1, "c"), (4, None, None, None, None)],
        SCHEMA + ", anchors string")
    got = {r.doc_id: r for r in cut_repeats(docs, 10).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1].text == f"first  one {passage} end" and got[1].anchors == "a" and got[1].n_chars == 1
    assert got[2].text == "kept\npart\ntail here" and got[2].n_chars == len(got[2].text)
    assert got[4].text is None


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert find_repeats(docs).count() == 0 and cut_repeats(docs).where(F.lit(True)).count() == 0

import random

import numpy as np
import pyarrow as pa

from stripeforge.llm.toxicity import EXACT, FUZZY, TermAutomaton, _places, hit_features, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distances():
    terms = ["baddie", "bog", "grumble*", "greb*", "ébahi"]
    automaton, rng = TermAutomaton(terms), random.Random(1)
    words = ["baddie", "badie", "bog", "bag", "grumbles", "grmbles", "greb", "grebes", "gre", "", "x", "ebahi"]
    for _ in range(3000):
        word = list(rng.choice(terms).rstrip("*"))
        for _ in range(rng.randrange(4)):
            word[rng.randrange(len(word) + 1):rng.randrange(len(word) + 1)] = rng.choice(["", "a", "e", "g", "xb"])
        words.append("".join(word))
    for word in words:
        best = 9
        for term in terms:
            stem = term.rstrip("*")
            ends = range(len(word) + 1) if term.endswith("*") else [len(word)]
            best = min([best, *(d for e in ends if (d := distance(word[:e], stem)) == 0 or len(stem) >= 5)])
        assert automaton.match(word) == {0: EXACT, 1: FUZZY}.get(best, 0), word


def test_quotation_and_abuse_are_told_apart():
    terms = TermAutomaton(["grumbler"])
    rows = hit_features(pa.array(["you are a grumbler", 'he called him a "grumbler" there', "a grumblr", None, ""]), terms)
    assert (rows > 0).tolist() == [[True, True, False, False, False], [True, False, True, False, False],
                                   [True, False, False, True, False], [True] + [False] * 4, [True] + [False] * 4]


def test_places_do_not_depend_on_the_texts_around():
    rows = [("grumbler", True), ("a grumbler", False), ("", True), ("you grumbler", True), ("one two grumbler", True), (None, False)]
    batch = pa.record_batch({"text": [t for t, _ in rows], "toxic": [t for _, t in rows]})

    def places(parts):
        maps = {}
        for found in _places(iter(parts)):
            for r in found.to_pylist():
                clean, bad = maps.get(r["term"], (0, 0))
                maps[r["term"]] = clean | r["clean"], bad | r["bad"]
        return maps

    together = places([batch])
    assert together["grumbler"] != (0, 0)
    assert together == places([batch.slice(k, 1) for k in (3, 0, 5, 4, 1, 2)]) == places([batch.take([4, 2, 0, 1, 5, 3])])


def made_documents(n, seed):
    """Invented prose; in toxic texts some invented terms stand for insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.25)
        words = ["".join(rng.choices(["ba", "do", "ri", "ke", "lu", "mo"], k=rng.randrange(1, 5))) for _ in range(60)]
        for _ in range(rng.randrange(1, 4) if toxic else 0):
            words[rng.randrange(60)] = rng.choice(["grumbler", "snottish", "wretchen"]) + rng.choice(["", "", "s"])
        rows.append((i, " ".join(words), toxic, "x"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_documents(1200, 1)
    docs = spark.createDataFrame(rows + [(5000, None, 0, "x"), (5001, "", 0, "x"), (None, "Snotish GRUMBLER!", 1, "x"),
                                         (5002, "ba " * 100000, 0, "x")], "doc_id long, text string, toxic int, score string")
    labels = docs.where("doc_id < 800").select("doc_id", "toxic").union(spark.createDataFrame(
        [(900, None)], "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(got) == 1204 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == t for i, _, t, _ in rows[800:]]) > 0.98
    assert got[5000] < 0.5 and got[5001] < 0.5 and got[5002] < 0.5 and got[None] >= 0.5
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert score_toxicity(docs, labels.limit(0)).count() == 1204

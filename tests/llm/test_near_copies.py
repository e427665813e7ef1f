import random
import re
from collections import Counter

from stripeforge.llm import near_copies
from stripeforge.llm.components import connected_components
from stripeforge.llm.near_copies import group_near_copies, keep_one_of_each

SCHEMA = "doc_id long, text string, class_id string"


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    seen = Counter()
    out = set()
    for i in range(len(words) - 4):
        s = tuple(words[i:i + 5])
        out.add((s, seen[s]))
        seen[s] += 1
    return out


def brute_force(rows):
    """Groups by linking every pair of texts whose shingle sets overlap by 0.8 or more."""
    label = {i: i for i, _ in rows}
    sets = [(i, shingles(t or "")) for i, t in rows]
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def made_rows():
    rng = random.Random(5)
    prose = lambda n: [f"wört{rng.randrange(3000)}" for _ in range(n)]
    rows, passage = [], prose(60)
    for _ in range(40):
        base = prose(rng.choice([30, 90, 250]))
        if rng.random() < 0.5:
            base += passage
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 60) + 1)):
                copy[rng.randrange(len(copy))] = prose(1)[0]
            text = " ".join(copy)
            rows.append((rng.randrange(10**9), rng.choice([text, text.upper(), text.replace(" ", ", ", 3)])))
    return rows


def test_equals_comparing_all_pairs(spark):
    rows = made_rows() + [(1, "a b c d e f g h " * 40), (2, "a b c d e f g h " * 41)]
    got = {r.doc_id: r.class_id for r in group_near_copies(spark.createDataFrame(
        [(*r, "x") for r in rows], SCHEMA)).collect()}
    assert got == brute_force(rows)
    assert len(set(got.values())) < len(rows) - 40


def test_copies_within_a_family_of_letters(spark):
    """Letters on one template are about 0.7 alike. Each has one close copy, and none is like the rest."""
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    template, rows = words(170), []
    for i in range(150):
        letter = template + words(35)
        copy = list(letter)
        for at in (20 + i % 50, 90 + i % 50, 195):
            copy[at] = words(1)[0]
        rows += [(2 * i, " ".join(letter)), (2 * i + 1, " ".join(copy))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r.doc_id: r.class_id for r in group_near_copies(docs).collect()}
    assert got == brute_force(rows) == {i: i - i % 2 for i in range(300)}
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == list(range(0, 300, 2))


def test_copies_that_central_texts_miss_take_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    base, rows = [f"w{rng.randrange(10**6)}" for _ in range(200)], []
    for i in range(80):
        copy = list(base)
        copy[rng.randrange(200)] = f"changed{i}"
        rows.append((i, " ".join(copy)))
    compared, links = [], near_copies._links
    monkeypatch.setattr(near_copies, "_candidates", lambda shared: shared.selectExpr("doc_id AS a", "doc_id AS b").limit(0))
    monkeypatch.setattr(near_copies, "_links", lambda pairs, texts: compared.append(pairs.count()) or links(pairs, texts))
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert {r.doc_id: r.class_id for r in group_near_copies(docs).collect()} == brute_force(rows) == dict.fromkeys(range(80), 0)
    assert sum(compared) < 80 * 79 / 4


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "  "), (4, "two words"), (5, "Two  words!"), (6, "other words"), (None, "two words"),
            (7, "same " * 5000), (8, "same " * 5000), (8, "same " * 5000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = sorted(((r.doc_id, r.class_id, r.kept) for r in group_near_copies(docs).collect()), key=str)
    assert got == sorted([(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False), (6, 6, True),
                          (None, None, True), (7, 7, True), (8, 7, False), (8, 7, False)], key=str)
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [1, 2, 3, 4, 6, 7, None]
    assert group_near_copies(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(260, 259), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 5: 5, **{i: 5 for i in range(200, 261)}}

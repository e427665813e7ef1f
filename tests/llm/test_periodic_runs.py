import hashlib
import random

import numpy as np
from stripeforge.llm.periodic_runs import collapse_runs, find_runs, longest_runs

SCHEMA = "doc_id long, text string, runs string"


def brute_force(words, least=12):
    """Runs by trying every start and every period."""
    n, found = len(words), []
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(least, 2 * period) and not any(
                    all(words[i] == words[i + q] for i in range(start, end - q)) for q in range(1, period)):
                found.append((start, length, period))
            start = max(end - period + 1, start + 1)
    return sorted(found)


def looping(rng, n, letters):
    words = []
    while len(words) < n:
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 12))]
        words += (part * rng.randrange(1, 9))[:rng.randrange(1, 60)]
    return words[:n]


def test_runs_equal_trying_all_periods():
    rng = random.Random(1)
    for n in [*range(30), *[rng.randrange(30, 140) for _ in range(300)]]:
        words = looping(rng, n, "ab" if n % 3 else "abcdefgh")
        for least in (2, 12):
            assert find_runs(words, least) == brute_force(words, least), words
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    assert find_runs(list(fibonacci[-1]), 2) == brute_force(fibonacci[-1], 2)


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_texts_equal_trying_all_periods(spark):
    rng = random.Random(2)
    prose = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    texts = []
    for i in range(80):
        words = prose(rng.randrange(0, 60))
        for _ in range(rng.randrange(0, 4)):
            words += looping(rng, rng.randrange(0, 70), ["é", "b", "c!"]) + prose(rng.randrange(0, 30))
        texts.append(words)
    texts += [["same"] * 11, ["same"] * 12, ["a", "b", "c", "d", "e", "f"] * 2, ["a", "b", "c", "d", "e", "f"] * 2 + ["a"], texts[3]]
    rows = [(i % 50, rng.choice([" ", "\n", "\t  ", "\v"]).join(words), "clash") for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, None, None), (7, "", None), (7, " \n", None)], SCHEMA)
    expected = []
    for (i, _, _), words in zip(rows, texts):
        runs = brute_force(words)
        expected.append((i, len(words), runs, collapsed(words, runs)))
    expected += [(None, 0, [], ""), (7, 0, [], ""), (7, 0, [], "")]
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_longest_run_and_digests(spark):
    looped = "x " + "a b " * 8 + "y " + "c " * 16
    docs = spark.createDataFrame([(1, looped, ""), (2, "nothing here", "")], SCHEMA)
    one, two = sorted(longest_runs(docs).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 1, 16, 2, 8000, digest("1,16,2\n18,16,1\n"), digest("x a b y c"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest("nothing here"))


def test_long_text_and_empty_table(spark):
    rng = np.random.default_rng(4)
    part = [f"w{k}" for k in rng.integers(0, 5000, 20_000)]
    docs = spark.createDataFrame([(1, " ".join(part * 3), "")], SCHEMA)
    assert [tuple(r) for r in collapse_runs(docs).first().runs] == [(0, 60_000, 20_000)]
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0

import random
from collections import Counter

import numpy as np
import pytest

from stripeforge.llm.quality import judge_quality, keep_good, train

SCHEMA = "doc_id long, text string, lang string, kept int"


def prose(rng, syllables, n=80):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    one, two = ["ba", "den", "or", "is", "the"], ["ñu", "ca", "ríe", "dos", "la"]
    good = [(i, prose(rng, (one, two)[i % 2]), ("en", "es")[i % 2], 1) for i in range(1300)]
    junk = [prose(rng, one).upper(), prose(rng, two).replace(" ", "%%% "), "".join(rng.choices("qxzjk;#", k=500)),
            prose(rng, one, 300) + "".join(rng.choices("qxzjk;#", k=200)) + prose(rng, one, 300)]
    return good + [(2000 + i, text, "en", 0) for i, text in enumerate(junk)]


def test_junk_goes_and_clean_text_stays(spark, rows):
    docs = spark.createDataFrame(rows + [(3000, None, "en", 1), (3001, "", None, 1), (None, rows[0][1], None, 1),
                                         (3002, "ba den or " * 50000, "xx", 1)], SCHEMA)
    labels = docs.where("doc_id < 1100").selectExpr("doc_id", "1 AS quality").union(
        spark.createDataFrame([(2001, 0), (1200, None)], "doc_id long, quality int"))
    got = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert len(got) == len(rows) + 4
    assert not any(got[i] for i in range(2000, 2004))
    assert np.mean([got[i] for i in range(1100, 1300)]) > 0.98 and got[3000] and got[3001] and got[None]
    left = keep_good(docs, labels)
    assert left.columns == docs.columns and left.count() == sum(got.values())
    assert judge_quality(docs, labels.limit(0)).where("kept").count() == len(rows) + 4
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_probabilities_are_those_of_the_formula(spark, rows):
    """Add up to one after every context, and equal modified Kneser-Ney worked out by hand for all orders."""
    grams = Counter()
    for _, text, _, _ in rows[:200]:
        padded = "\n" * 3 + text
        grams.update(padded[i:i + 4] for i in range(len(text)))
    letters = sorted({gram[-1] for gram in grams})
    contexts = sorted({gram[:-1] for gram in grams})
    asked = [(c + letter, grams.get(c + letter, 0)) for c in contexts for letter in letters]
    chances = dict(train(spark.createDataFrame(asked, "gram string, n long")).collect())
    sums = [sum(chances[c + letter] for letter in letters) for c in contexts]
    assert np.allclose(sums, 1, atol=1e-4)

    orders = [grams]
    for _ in range(3):
        orders.insert(0, Counter(gram[1:] for gram in orders[0]))

    def by_hand(gram):
        if not gram:
            return 1 / len(letters)
        counts = orders[len(gram) - 1]
        having = Counter(counts.values())
        some = [0] + [having[k] + 1e-9 for k in (1, 2, 3, 4)]
        rest = some[1] / (some[1] + 2 * some[2])
        cut = [0] + [min(k, max(0.1 * k, k - (k + 1) * rest * some[k + 1] / some[k])) for k in (1, 2, 3)]
        same = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        n = counts.get(gram, 0)
        return (n - cut[min(n, 3)] + sum(cut[min(c, 3)] for c in same) * by_hand(gram[1:])) / sum(same)

    for gram, _ in grams.most_common(20) + [a for a in asked if a[1] == 0][:20]:
        assert np.isclose(chances[gram], by_hand(gram), rtol=1e-4)


def test_characters_of_every_script_are_told_apart(spark):
    """Made-up words of Chinese characters; the junk has others in their place, eleven code points further on."""
    rng = random.Random(2)
    words = ["".join(chr(0x4E00 + 50 * rng.randrange(100)) for _ in range(2)) for _ in range(60)]
    texts = ["".join(rng.choices(words, k=100)) for _ in range(700)]
    junk = ["".join(chr(ord(c) + 11) for c in text) for text in texts[:20]]
    docs = spark.createDataFrame([(i, text, "zh") for i, text in enumerate(texts + junk)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in judge_quality(docs, docs.where("doc_id < 600").selectExpr("doc_id", "1 AS quality")).collect()}
    assert not any(got[i] for i in range(700, 720))
    assert np.mean([got[i] for i in range(600, 700)]) > 0.95

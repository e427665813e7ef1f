"""Score texts for toxicity by abusive terms, misspelled ones included.

1. The lexicon is learned from labelled documents: words and beginnings of words that turn
   up in many different places of toxic texts and hardly ever in others. Counting places, not
   documents, keeps copies of a text from making its other words look abusive.
2. The terms form a trie. A Levenshtein automaton runs over it, so one pass over a word
   tells whether a term is in it, exactly or with one letter wrong, missing or too many.
3. The words around each hit tell quotation from abuse: quotation marks on both sides
   or a verb of saying before it, against words that address the reader.
4. A logistic regression turns the hits of a text into a score from 0 to 1.

Training looks at no more than ``TRAINING_TEXTS`` documents of either label; the terms and
weights that all tasks receive are bounded as well. Null and empty texts have no hits and are
scored as such. Labels that are null, and rows that repeat an id, are handled as they come.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge.llm.words import LETTERS_DIGITS, Words, buffer_of, find_words, slices
from stripeforge.session import ship_package
from stripeforge.sources.tables import read_table

TRAINING_TEXTS = 6000
MOST_TERMS = 1000
STEM_LETTERS = (4, 5, 6, 7)
FUZZY_LETTERS = 5
NEAR_WORDS, NEAR_BYTES = 8, 60

QUOTES = ('"', "“", "”", "„", "«", "»", "‘", "’")
SAYING = frozenset("said says say wrote writes called calls calling word words term quote quoted quotes dit disait appelle mot "
                   "sagte sagt schrieb nannte wort dijo dice escribió llamó palabra".split())
ADDRESS = frozenset("you your youre u ur du dich dein deine ihr euch tu te toi vous votre ton tú usted eres vosotros".split())
#: Weights before training: bias, then exact and fuzzy hits outside and inside quotations.
PRIOR = np.array([-2.5, 4.0, 0.5, 1.0, 0.1])
EXACT, FUZZY = 1, 2


class TermAutomaton:
    """Levenshtein automaton of distance one over a trie of terms; states are built when first met.

    A term ending in ``*`` matches the beginning of a word. Terms of few letters match only exactly.
    """

    def __init__(self, terms: list[str]):
        self.next: list[dict[str, int]] = [{}]  # trie: node by letter
        self.ends: list[int] = [0]  # 1: a word ends here, 2: the beginning of a word
        self.long: list[bool] = [False]
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.ends.append(0)
                    self.long.append(False)
                node = self.next[node][letter]
            self.ends[node] |= 2 if term.endswith("*") else 1
            self.long[node] = len(term.rstrip("*")) >= FUZZY_LETTERS
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.begun: list[int] = []  # best match of a word's beginning in each state
        self.ended: list[int] = []  # and of a word that ends in it
        self.start = self._number({(0, 0)})
        self.seen: dict[bytes, int] = {}

    def _number(self, state: set[tuple[int, int]]) -> int:
        state = frozenset(state | {(child, 1) for node, wrong in state if not wrong for child in self.next[node].values()})
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            best = lambda kind: min((EXACT + wrong for node, wrong in state
                                     if self.ends[node] & kind and (not wrong or self.long[node])), default=0)
            self.begun.append(best(2))
            self.ended.append(best(1))
        return self.numbers[state]

    def _step(self, at: int, letter: str) -> int:
        after = set()
        for node, wrong in self.states[at]:
            if letter in self.next[node]:
                after.add((self.next[node][letter], wrong))
            if not wrong:
                after.add((node, 1))
                after.update((child, 1) for child in self.next[node].values())
        self.steps[at][letter] = self._number(after)
        return self.steps[at][letter]

    def match(self, word: str) -> int:
        """0 for no term, else EXACT or FUZZY."""
        at, found = self.start, 0
        for letter in word:
            after = self.steps[at].get(letter)
            at = self._step(at, letter) if after is None else after
            if self.begun[at]:
                found = min(found or FUZZY, self.begun[at])
                if found == EXACT:
                    return found
            if not self.states[at]:
                return found
        return min(found or FUZZY, self.ended[at] or FUZZY) if found or self.ended[at] else 0

    def match_all(self, words: list[bytes]) -> np.ndarray:
        if len(self.seen) > 300_000:
            self.seen.clear()
        for word in words:
            if word not in self.seen:
                self.seen[word] = self.match(word.decode(errors="replace"))
        return np.array([self.seen[w] for w in words], np.int8)


def _lower_words(texts: pa.Array) -> tuple[bytes, np.ndarray, Words]:
    data, offsets = buffer_of(pc.utf8_lower(pc.fill_null(texts, "")))
    return data.tobytes(), offsets, find_words(data, offsets, LETTERS_DIGITS)


def _distinct(raw: bytes, words: Words) -> tuple[list[bytes], np.ndarray]:
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    return [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())], which


def _quoted(raw: bytes, words: Words, at: int, text: tuple[int, int], own: tuple[int, int]) -> bool:
    """Whether the words around a hit speak for a quotation rather than for abuse."""
    before = raw[max(text[0], words.starts[at] - NEAR_BYTES):words.starts[at]].decode(errors="ignore")
    after = raw[words.ends[at]:min(text[1], words.ends[at] + NEAR_BYTES)].decode(errors="ignore")
    near = lambda a, b: {raw[words.starts[i]:words.ends[i]].decode(errors="ignore")
                         for i in range(max(own[0], a), min(own[1], b))}
    score = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
    score += bool(near(at - NEAR_WORDS, at) & SAYING)
    return score - bool(near(at - 4, at + 5) & ADDRESS) > 0


def hit_features(texts: pa.Array, terms: TermAutomaton) -> np.ndarray:
    """A row for each text: one, then logarithmic numbers of hits in the order of ``PRIOR``."""
    raw, offsets, words = _lower_words(texts)
    counts = np.zeros((len(texts), len(PRIOR)))
    if len(words.hashes):
        distinct, which = _distinct(raw, words)
        kinds = terms.match_all(distinct)[which]
        at = np.flatnonzero(kinds)
        for i, doc in zip(at.tolist(), words.owner()[at].tolist()):
            quoted = _quoted(raw, words, i, (offsets[doc], offsets[doc + 1]), (words.first[doc], words.first[doc + 1]))
            counts[doc, (1 if kinds[i] == EXACT else 3) + quoted] += 1
    features = np.log1p(counts)
    features[:, 0] = 1
    return features


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For words and beginnings of words, the places where they stand, as 64-bit maps by label."""
    for part in (p for b in batches for p in slices(b)):
        raw, _, words = _lower_words(part.column("text"))
        if not len(words.hashes):
            continue
        distinct, which = _distinct(raw, words)
        before, after = np.roll(words.hashes, 1), np.roll(words.hashes, -1)
        filled = words.counts > 0
        before[words.first[:-1][filled]] = after[words.first[1:][filled] - 1] = 0  # neighbours are words of the same text
        place = np.uint64(1) << ((before ^ after * np.uint64(3)) >> np.uint64(58))
        toxic = np.asarray(part.column("toxic")).astype(bool)[words.owner()]
        maps = np.zeros((2, len(distinct)), np.uint64)
        np.bitwise_or.at(maps[1], which[toxic], place[toxic])
        np.bitwise_or.at(maps[0], which[~toxic], place[~toxic])
        terms: dict[str, list[int]] = {}
        for word, clean, bad in zip(distinct, *maps.tolist()):
            word = word.decode(errors="replace")
            for term in [word] * (len(word) >= 3) + [word[:n] + "*" for n in STEM_LETTERS if len(word) >= n]:
                both = terms.setdefault(term, [0, 0])
                both[0] |= clean
                both[1] |= bad
        maps = np.array(list(terms.values()), np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(maps[:, 0]), pa.array(maps[:, 1])],
                                         ["term", "clean", "bad"])


def learn_terms(sample: DataFrame, toxic_share: float) -> list[str]:
    """Terms whose places are in toxic texts more surely than chance explains for any of the words seen."""
    found = sample.mapInArrow(_places, "term string, clean long, bad long").groupBy("term").agg(
        F.bit_count(F.bit_or("clean")).alias("clean"), F.bit_count(F.bit_or("bad")).alias("bad"))
    rows = (found.where("bad >= 5 AND clean * 10 <= bad").orderBy(F.desc("bad"), "clean", "term")
            .limit(20 * MOST_TERMS).collect())
    places = lambda bits: -64 * math.log(1 - min(bits, 63) / 64)
    surely = lambda r: places(r.bad) * -math.log(toxic_share) - 3 * places(r.clean)
    good = {r.term for r in rows if surely(r) > 20}
    stems = {t for t in good if t.endswith("*")}
    covered = lambda t: any(t[:n] + "*" in stems for n in STEM_LETTERS if n < len(t.rstrip("*")) + (not t.endswith("*")))
    return [r.term for r in rows if r.term in good and not covered(r.term)][:MOST_TERMS]


def _featured(terms: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(tuple(terms))
        for part in (p for b in batches for p in slices(b)):
            rows = hit_features(part.column("text"), automaton)
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))],
                                             ["toxic", "features"])
    return run


@cache
def _automaton(terms: tuple[str, ...]) -> TermAutomaton:
    return TermAutomaton(list(terms))


def fit_weights(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression that stays near the prior weights where the texts say little."""
    weights = PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (p - toxic) + 0.5 * (weights - PRIOR)
        weights -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.5 * np.eye(len(weights)), slope)
    return weights


def train(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Terms and weights learned from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``)."""
    some = None
    for value in (0, 1):
        chosen = labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
        some = chosen if some is None else some.union(chosen)
    sizes = {r["toxic"]: r["count"] for r in some.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return [], PRIOR
    sample = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic")
    terms = learn_terms(sample, sizes[1] / sum(sizes.values()))
    rows = sample.mapInArrow(_featured(terms), "toxic int, features array<double>").collect()
    return terms, fit_weights(np.array([r.features for r in rows]).reshape(-1, len(PRIOR)), np.array([r.toxic for r in rows]))


def _scored(terms: list[str], weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(tuple(terms))
        for part in (p for b in batches for p in slices(b)):
            scores = 1 / (1 + np.exp(-hit_features(part.column("text"), automaton) @ weights))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``, by a model trained on ``labels``."""
    ship_package(docs.sparkSession)
    terms, weights = train(docs, labels)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scored(terms, weights), "doc_id long, score double")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure by."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

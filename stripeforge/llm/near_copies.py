"""Group documents that are copies of each other but for small edits.

Texts are compared by their word shingles (five words, letter case and punctuation
aside). Repeated shingles of a text are told apart by their occurrence number. The
similarity of two texts is the number of shingles that align in the same order,
over the number of shingles in either; from 0.8 on two texts are linked, and linked
texts form a group.

1. Texts with the same words are one group from the start; one of them goes on.
2. Order min-hash: each of several hash functions picks the two least shingles of a
   text and keeps them in text order. Texts of similarity 0.8 agree on such a pair
   with a chance of about 0.64, so ten pairs miss one link in 30,000.
3. Texts that share a pair are compared with the most central one among them, the text whose
   pairs are the most common, which is the original when the others are its copies. Up
   to five texts are compared all with all.
4. A banded alignment of the shingles decides on each candidate.
5. Texts that share a pair and are in different groups by then may still be copies, when neither is like the
   central text. With the shingles of such texts in order from rare to common, two texts of similarity 0.8 share one of
   the first fifth of theirs. Those that do are compared with two of them, then all that are still in different groups with
   each other, so no text is left out however many share a pair.

Null and blank texts and rows without ``doc_id`` are in no group with others. Texts
under five words are grouped only if their words are equal. Rows that repeat an id and
a text count as one document.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stripeforge.llm.components import connected_components
from stripeforge.llm.words import LETTERS_DIGITS, buffer_of, find_words, lists, mixed, slices, window_hashes
from stripeforge.session import materialize, ship_package
from stripeforge.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 10
CHAINED = 3
FEW = 5
_PLACE_BITS = np.uint64(24)
_PLACE = np.uint64((1 << 24) - 1)
_TOP = np.uint64(2**64 - 1)


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
    """Shingle hashes of all texts, where each text's begin, and a digest of each text's words."""
    data, offsets = buffer_of(pc.utf8_lower(texts))
    words = find_words(data, offsets, LETTERS_DIGITS)
    digests: list[str | None] = []
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        body = words.hashes[a:b].tobytes() or data[offsets[i]:offsets[i + 1]].tobytes().strip()
        digests.append(hashlib.blake2b(body, digest_size=16).hexdigest() if body else None)
    shingles = window_hashes(words.hashes, SHINGLE_WORDS)
    whole = words.left()[:len(shingles)] >= SHINGLE_WORDS
    shingles, owner = shingles[whole], words.owner()[:len(shingles)][whole]
    order = np.lexsort((shingles, owner))
    ordered, row = shingles[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (row[1:] != row[:-1])
    heads = np.flatnonzero(new)
    occurrence = np.arange(len(order)) - np.repeat(heads, np.diff(np.r_[heads, len(order)]))
    labelled = np.empty_like(shingles)
    labelled[order] = mixed(ordered + occurrence.astype(np.uint64))
    first = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.bincount(owner, minlength=len(texts)), out=first[1:])
    return labelled, first, digests


def order_sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row for each text with shingles: for each hash function, its two least shingles in text order."""
    heads = first[:-1][np.diff(first) > 0]
    out = np.empty((len(heads), SKETCHES), np.uint64)
    if not len(heads):
        return out
    place = (np.arange(len(shingles)) - np.repeat(heads, np.diff(np.r_[heads, len(shingles)]))).astype(np.uint64)
    for k in range(SKETCHES):
        ranks = (mixed(shingles ^ mixed(np.uint64([k + 1]))) | _PLACE) ^ (~place & _PLACE)
        least = np.minimum.reduceat(ranks, heads)
        at = heads + (least & _PLACE).astype(np.int64)
        ranks[np.minimum(at, len(ranks) - 1)] = _TOP
        second = np.minimum.reduceat(ranks, heads)
        swap = (second & _PLACE) < (least & _PLACE)
        one, two = np.where(swap, second, least) >> _PLACE_BITS, np.where(swap, least, second) >> _PLACE_BITS
        out[:, k] = mixed(mixed(one + np.uint64(k)) + two)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        shingles, first, digests = labelled_shingles(part.column("text"))
        sketches = order_sketches(shingles, first)
        keys, chain = [sketches], sketches
        for step in range(1, CHAINED):
            chain = mixed(chain + np.roll(sketches, -step, axis=1))
            keys.append(chain)
        keys = np.hstack(keys)
        counts = np.where(np.diff(first) > 0, keys.shape[1], 0)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(digests, pa.string()), lists(keys.ravel().view(np.int64), counts)],
            ["doc_id", "words_digest", "keys"])


def _longest_rising(values: np.ndarray) -> int:
    if (values[1:] > values[:-1]).all():
        return len(values)
    tails: list[int] = []
    for v in values.tolist():
        at = bisect_left(tails, v)
        tails[at:at + 1] = [v]
    return len(tails)


def aligned_similarity(one: np.ndarray, two: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that align in order over the shingles in either text; 0 if it can't reach ``least``.

    At ``least`` or more, aligned shingles lie within ``(1 - least)`` of all shingles of the
    diagonal, so only that band is aligned.
    """
    if min(len(one), len(two)) < least * max(len(one), len(two)) or not len(one):
        return 0.0
    _, at_one, at_two = np.intersect1d(one, two, assume_unique=True, return_indices=True)
    inside = np.abs(at_one - at_two) <= (1 - least) * (len(one) + len(two))
    order = np.argsort(at_one[inside])
    common = _longest_rising(at_two[inside][order]) if len(order) else 0
    return common / (len(one) + len(two) - common)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        ones, first, _ = labelled_shingles(part.column("text"))
        twos, start, _ = labelled_shingles(part.column("other_text"))
        linked = [aligned_similarity(ones[first[i]:first[i + 1]], twos[start[i]:start[i + 1]]) >= SIMILARITY
                  for i in range(part.num_rows)]
        yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _ordered(one, two) -> list:
    return [F.greatest(one, two).alias("a"), F.least(one, two).alias("b")]


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``a > b`` to compare first: texts that share a key with the most central text that has it, and few with all."""
    central = shared.groupBy("doc_id").agg(F.sum("texts").alias("weight"))
    hubs = (shared.where(F.col("texts") > FEW).join(central, "doc_id").groupBy("key")
            .agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("hub"))
            .select("key", (-F.col("hub")["col2"]).alias("other")))
    few = (shared.where(F.col("texts") <= FEW).groupBy("key").agg(F.collect_set("doc_id").alias("others"))
           .select("others").distinct().select("others", F.explode("others").alias("doc_id"))
           .select("doc_id", F.explode("others").alias("other")))
    return (shared.join(hubs, "key").select("doc_id", "other").union(few).where("doc_id <> other")
            .select(*_ordered("doc_id", "other")).distinct())


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        shingles, first, _ = labelled_shingles(part.column("text"))
        sizes = np.diff(first)
        ids = np.asarray(part.column("doc_id"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, sizes)), pa.array(np.repeat(sizes, sizes)), pa.array(shingles.view(np.int64))],
            ["doc_id", "size", "shingle"])


def _rare_shingles(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``shingle, doc_id, size, place`` of the rarest shingles of the texts in ``ids``, as far as other texts in it have them.

    ``place`` counts a text's shingles from rare to common. Two texts of :data:`SIMILARITY` share one of those listed.
    """
    listed = materialize(texts.join(ids.hint("merge"), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text").mapInArrow(
        _list_shingles, "doc_id long, size long, shingle long"), "near-copy-shingles")
    common = listed.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    of_text = Window.partitionBy("doc_id")
    unshared = F.col("size") - F.count("*").over(of_text)
    placed = listed.join(common.hint("merge"), "shingle").withColumn(
        "place", unshared + F.row_number().over(of_text.orderBy("texts", "shingle"))).drop("texts")
    return materialize(placed.where(F.col("place") <= F.col("size") * (1 - SIMILARITY) + 1 + 1e-6), "near-copy-rare-shingles")


def _candidates_across(rare: DataFrame, grouped: DataFrame, every: bool) -> DataFrame:
    """Pairs ``a > b`` of texts in different groups that can reach :data:`SIMILARITY`.

    ``rare`` comes from :func:`_rare_shingles`, ``grouped`` holds ``doc_id, component`` of its texts. Texts of sizes m and n must share
    ``SIMILARITY / (1 + SIMILARITY) * (m + n)`` shingles. What follows the first shared one in both, from rare to common, bounds their
    number. Without ``every``, texts with a shingle are paired with just two of them, one from the group that has most and one from the rest.
    """
    rare = rare.join(grouped.hint("merge"), "doc_id")
    # Two texts in different groups are not both in the group that has most texts with the shingle.
    largest = rare.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    split = materialize(rare.join(largest.hint("merge"), "shingle").withColumn("among_most", F.expr("component = largest")),
                        "near-copy-split-shingles")
    about = ["doc_id", "size", "place", "component"]
    if every:
        others = split.where("NOT among_most")
    else:
        others = split.groupBy("shingle", "among_most").agg(
            F.min(F.struct(F.col("place") / F.col("size"), F.xxhash64("shingle", "doc_id"), *about)).alias("one")).select("shingle", "one.*")
    others = others.select("shingle", *[F.col(c).alias(f"other_{c}") for c in about])
    most = 1 + F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    needed = SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("other_size")) - 1e-6
    return split.join(others.hint("merge"), "shingle").where((F.col("component") != F.col("other_component")) & (most >= needed)).select(
        *_ordered("doc_id", "other_doc_id")).distinct()


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose texts are similar."""
    pairs = pairs.hint("merge")  # candidates grow with the corpus, so they are never broadcast
    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct().hint("merge")
    bodies = materialize(texts.join(involved, "doc_id").dropDuplicates(["doc_id"]), "near-copy-texts")
    facing = (pairs.join(bodies.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text")), "b")
              .join(bodies.select(F.col("doc_id").alias("a"), "text"), "a"))
    return facing.select("a", "b", "text", "other_text").mapInArrow(_align, "a long, b long")


def _with_component(texts: DataFrame, groups: DataFrame) -> DataFrame:
    return texts.join(groups.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``class_id`` is the smallest id of the group; ``kept`` marks the document with that id.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = materialize(texts.mapInArrow(_sketch, "doc_id long, words_digest string, keys array<long>"),
                           "near-copy-sketches")
    firsts = sketched.where("doc_id IS NOT NULL AND words_digest IS NOT NULL").groupBy("words_digest").agg(
        F.min("doc_id").alias("doc_id"))
    keyed = (sketched.join(firsts, ["words_digest", "doc_id"], "left_semi")
             .select("doc_id", F.explode("keys").alias("key")))
    shared = materialize(keyed.join(keyed.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1"), "key"),
                         "near-copy-keys")
    groups = connected_components(_links(materialize(_candidates(shared), "near-copy-pairs"), texts))

    large = _with_component(shared.where(F.col("texts") > FEW).select("key", "doc_id"), groups)
    split = large.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    apart = materialize(large.join(split.hint("merge"), "key", "left_semi").select("doc_id").distinct(), "near-copy-apart")
    rare = _rare_shingles(texts, apart)
    # Few comparisons join most groups that belong together. That leaves few pairs for the round that compares all.
    for every in (False, True):
        across = _candidates_across(rare, materialize(_with_component(apart, groups), "near-copy-apart"), every)
        more = materialize(_links(materialize(across, "near-copy-pairs"), texts), "near-copy-links")
        if not more.isEmpty():
            groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    classes = firsts.join(groups, firsts["doc_id"] == groups["id"], "left").select(
        "words_digest", F.coalesce("component", "doc_id").alias("class_id"))
    return (sketched.join(classes, "words_digest", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies of a document with a smaller id; columns stay as they are."""
    gone = group_near_copies(docs).where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"].cast("long") == gone["_gone"], "left_anti")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_copies(read_table(spark, tables_dir, "documents"))

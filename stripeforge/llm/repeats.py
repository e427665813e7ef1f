"""Cut passages that an earlier document already holds.

A passage is a window of consecutive words (50 by default). It goes from every
document except the one with the smallest id. Windows grow level by level:

1. Half-length windows. Of the half windows inside each full window the one with
   the least hash stands for it, so equal passages always pick the same one, and
   only about one half window in thirteen is looked up.
2. Half windows seen in two documents are extended to the full length. Only these
   are compared across documents, and those that repeat are cut.

Documents with the same words as an earlier one need no windows: all of their
words are covered by it. Nothing is gathered by passage, so a passage shared by a
third of all documents costs each of them a few rows.

Rows without a ``doc_id`` keep their text and do not count as a source; a null
text counts as empty. Rows that repeat both id and text are treated alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge.llm.words import (Words, buffer_of, find_words, lists, mixed, sliding,
                                   slices, window_hashes)
from stripeforge.session import materialize, ship_package
from stripeforge.sources.tables import read_table

PASSAGE_WORDS = 50
KEY = ["doc_id", "text_key"]
NOTHING = hashlib.sha256(b"").hexdigest()


def _least_halves(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Half-window hashes, and for each full window the least one in it (0 where it leaves its text)."""
    half = length // 2
    halves = window_hashes(words.hashes, half)
    least = sliding(halves, length - half + 1, np.minimum)
    least[words.left()[:len(least)] < length] = 0
    return halves, least


def _chosen_halves(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct half windows that stand for a full window of their text, and how many each text has."""
    texts = len(words.first) - 1
    halves, least = _least_halves(words, length)
    if not len(least):
        return least, np.zeros(texts, np.int64)
    width = length - length // 2 + 1
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(sliding(around, width, np.maximum) == halves)
    return _distinct(halves[at], words.owner()[at], texts)


def _distinct(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=texts)


def _among(values: np.ndarray, owner: np.ndarray, wanted: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its own row."""
    counts = np.asarray(pc.list_value_length(wanted)).astype(np.int64)
    rows = mixed(np.arange(1, len(counts) + 1, dtype=np.uint64))
    listed = np.asarray(wanted.flatten()).astype(np.int64).view(np.uint64)
    listed = np.unique(listed ^ np.repeat(rows, counts))
    if not len(listed):
        return np.zeros(len(values), bool)
    values = values ^ rows[owner[:len(values)]]
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def _describe(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            data, offsets = buffer_of(part.column("text"))
            words = find_words(data, offsets)
            raw = data.tobytes()
            digests = [hashlib.sha256(b" ".join(raw[a:b].split())).hexdigest()
                       for a, b in zip(offsets[:-1], offsets[1:])]
            anchors, counts = _chosen_halves(words, length)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(words.counts),
                 pa.array(digests, pa.string()), lists(anchors.view(np.int64), counts)],
                ["doc_id", "text_key", "n_words", "words_sha256", "anchors"])
    return run


def _extend(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            words = find_words(*buffer_of(part.column("text")))
            _, least = _least_halves(words, length)
            at = np.flatnonzero(_among(least, words.owner(), part.column("anchors")) & (least != 0))
            windows, counts = _distinct(window_hashes(words.hashes, length)[at], words.owner()[at], part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), part.column("text"),
                 lists(windows.view(np.int64), counts)], ["doc_id", "text_key", "text", "windows"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            data, offsets = buffer_of(part.column("text"))
            words = find_words(data, offsets)
            windows = window_hashes(words.hashes, length)
            at = np.flatnonzero(_among(windows, words.owner(), part.column("windows")) & (words.left()[:len(windows)] >= length))
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + length, -1)
            gone = np.cumsum(depth)[:-1] > 0
            raw, digests, texts, removed = data.tobytes(), [], [], []
            for i in range(part.num_rows):
                a, b = words.first[i], words.first[i + 1]
                kept = np.flatnonzero(~gone[a:b]) + a
                removed.append(b - a - len(kept))
                digests.append(hashlib.sha256(
                    b" ".join(raw[s:e] for s, e in zip(words.starts[kept], words.ends[kept]))).hexdigest())
                breaks = np.flatnonzero(np.diff(kept) > 1)
                runs = zip(kept[np.r_[0, breaks + 1]], kept[np.r_[breaks, -1]]) if len(kept) else ()
                texts.append(b"\n".join(raw[words.starts[s]:words.ends[e]] for s, e in runs).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(removed, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "text_key", "n_removed", "kept_sha256", "kept_text"])
    return run


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", F.xxhash64("text"))


def find_repeats(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """What is left of each row of ``docs`` (``doc_id``, ``text``) once repeated passages are cut.

    Returns ``doc_id, text_key, n_words, n_removed, kept_sha256, kept_text``, one row per
    row of ``docs``. ``kept_sha256`` is taken over the kept words joined by one space.
    ``kept_text`` is null where nothing was cut; else it holds the kept parts of the text
    as they were, one below the other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = _keyed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    described = materialize(texts.mapInArrow(
        _describe(length), "doc_id long, text_key long, n_words long, words_sha256 string, anchors array<long>"),
        "passage-anchors")

    sources = (described.groupBy("words_sha256").agg(F.min("doc_id").alias("doc_id"))
               .withColumn("is_source", F.lit(True)))
    described = described.join(sources, ["words_sha256", "doc_id"], "left")
    anchors = (described.where("is_source").select(*KEY, F.explode("anchors").alias("anchor")))
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor"))
    repeated = (anchors.join(shared, "anchor").groupBy(*KEY).agg(F.collect_set("anchor").alias("anchors")))

    candidates = materialize(texts.join(repeated, KEY).select(*KEY, "text", "anchors").mapInArrow(
        _extend(length), "doc_id long, text_key long, text string, windows array<long>"), "passage-windows")
    windows = candidates.select(*KEY, F.explode("windows").alias("window"))
    owners = (windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("window", "low"))
    later = (windows.join(owners, "window").where("doc_id > low")
             .groupBy(*KEY).agg(F.collect_set("window").alias("windows")))
    cut = (candidates.select(*KEY, "text").join(later, KEY).select(*KEY, "text", "windows").mapInArrow(
        _cut(length), "doc_id long, text_key long, n_removed long, kept_sha256 string, kept_text string")
        .dropDuplicates(KEY))

    covered = F.col("is_source").isNull() & F.col("doc_id").isNotNull() & (F.col("n_words") >= length)
    return (described.join(cut, KEY, "left").select(
        "doc_id", "text_key", "n_words",
        F.when(covered, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(covered, F.lit(NOTHING)).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"),
        F.when(covered, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text")))


def cut_repeats(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without repeated passages; documents of which nothing is left go.

    All columns stay as they are, but for ``text`` and, where it exists, ``n_chars``.
    """
    cut = (find_repeats(docs, length).where("n_removed > 0")
           .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("kept_text").alias("_kept"))
           .dropDuplicates(["_id", "_key"]))
    changed = F.col("_kept").isNotNull()
    joined = docs.join(cut, (docs["doc_id"].cast("long") == cut["_id"]) & (F.xxhash64(docs["text"]) == cut["_key"]),
                       "left").where(~changed | (F.col("_kept") != ""))
    new = {"text": F.coalesce("_kept", "text"),
           "n_chars": F.when(changed, F.length("_kept").cast("long")).otherwise(F.col("n_chars"))
           if "n_chars" in docs.columns else None}
    return joined.select(*[new[c].alias(c) if c in new else docs[c] for c in docs.columns])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses to earlier documents, and a digest of what it keeps."""
    return find_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")

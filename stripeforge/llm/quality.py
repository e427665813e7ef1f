"""Reject documents that do not read like trusted text.

The judge is an n-gram model of characters with interpolated modified Kneser-Ney smoothing. It is
trained on all documents that are labelled good. These are dealt into two halves with a model each, and every text is
judged by the half that it would not be in. So trusted texts are no more familiar to their judge than others, and the limits
taken from them are fair:

1. Texts are written once in bundles. Tasks list the different n-grams of each bundle and count how often trusted
   documents of either half hold them; the counts are summed by n-gram.
2. Counts of lower orders are numbers of different left neighbours. Joins by context and by
   shorter n-gram turn the counts into probabilities, order by order.
3. A join by n-gram takes the probabilities back to the bundles. Every document gets its perplexity, and that of its
   least likely passage, which shows junk inside good text.
4. A document is rejected if either exceeds what nearly all trusted documents in its language stay
   below.

Characters are taken as they are, in any script, so the model grows with the text. It stays a table: no
task holds more of it than the n-grams of one bundle.

Null and empty texts have no perplexity and are kept. Languages with few trusted documents, and rows without
``lang``, go by the limits over all languages. Without any trusted text nothing is rejected.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stripeforge.llm.words import U64, buffer_of, code_points, slices
from stripeforge.session import job_dir, materialize, ship_package
from stripeforge.sources.tables import read_table

ORDER = 4
PASSAGE_LETTERS = 80
TRUSTED_SHARE = 0.999
ENOUGH_TRUSTED = 500
#: More than there are language codes. It bounds what all tasks receive, as one language may hold most documents.
MOST_LANGUAGES = 10_000
#: Large enough that a bundle has far fewer different n-grams than characters.
BUNDLE_BYTES = 16 << 20
#: Tasks unpack and read a bundle in parts of this size.
PART_BYTES = 1 << 19
#: Stands before each text, so that its first characters end n-grams too.
BEFORE_TEXT = "\n" * (ORDER - 1)

_LETTER_BASE = U64(0xD1342543DE82EF95)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many texts each, compressed, with a number that no other row has."""
    number = TaskContext.get().partitionId() << 32
    waiting, size = [], 0

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, waiting[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for part in waiting:
                out.write_batch(part)
        ids = pa.array([[i for part in waiting for i in part.column("doc_id").to_pylist()]], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([number]), ids, pa.array([sink.getvalue().to_pybytes()])],
                                          ["bundle", "doc_ids", "texts"])

    for part in (p for b in batches for p in slices(b, most=PART_BYTES)):
        waiting.append(part)
        size += part.column("text").nbytes
        if size >= BUNDLE_BYTES:
            yield packed()
            number, waiting, size = number + 1, [], 0
    if waiting:
        yield packed()


def letter_grams(texts: pa.Array) -> tuple[pa.DictionaryArray, pa.Array, np.ndarray]:
    """For each character the n-gram that it ends, these n-grams as text, and the first character of each text.

    The first result holds a 64-bit number for each different n-gram, in the order of the second.
    """
    data, offsets = buffer_of(pc.binary_join_element_wise(BEFORE_TEXT, pc.fill_null(texts, ""), ""))
    at, code = code_points(data)
    begins = np.searchsorted(at, offsets)
    inside = np.ones(len(at), bool)
    for place in range(ORDER - 1):
        inside[begins[:-1] + place] = False
    ends = np.flatnonzero(inside)
    code, number = code.astype(U64), np.zeros(len(ends), U64)
    for back in range(ORDER - 1, -1, -1):
        number = number * _LETTER_BASE + code[ends - back]
    coded = pa.array(number.view(np.int64)).dictionary_encode()

    example = np.zeros(len(coded.dictionary), np.int64)
    example[np.asarray(coded.indices)] = ends
    starts, stops = at[example - ORDER + 1], np.r_[at, len(data)][example + 1]
    bounds = np.r_[0, np.cumsum(stops - starts)]
    letters = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], stops - starts)]
    grams = pa.StringArray.from_buffers(len(example), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters))
    return coded, grams, begins - (ORDER - 1) * np.arange(len(begins))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different n-grams of each bundle, and how often its trusted texts of either half hold them."""
    for bundle, trusted, texts in (row for b in batches for row in zip(*b.columns)):
        numbers, grams, counts, done = [], [], ([], []), 0
        places = np.asarray(trusted.values if trusted.is_valid else [], np.int64)
        for part in pa.ipc.open_stream(texts.as_buffer()):
            coded, found, first = letter_grams(part.column("text"))
            good = np.isin(np.arange(done, done + part.num_rows), places)
            done += part.num_rows
            numbers.append(np.asarray(coded.dictionary))
            grams.append(found)
            for half in (0, 1):
                counted = good & (np.asarray(part.column("half")) == half)
                counts[half].append(np.bincount(np.asarray(coded.indices), np.repeat(counted, np.diff(first)), len(found)))
        number, example, group = np.unique(np.concatenate(numbers), return_index=True, return_inverse=True)
        n0, n1 = (pa.array(np.bincount(group, np.concatenate(c), len(number)).astype(np.int64)) for c in counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(number), bundle.as_py())), pa.array(number), pa.concat_arrays(grams).take(pa.array(example)),
             n0, n1], ["bundle", "number", "gram", "n0", "n1"])


def train(counts: DataFrame) -> DataFrame:
    """``gram, p``: the probability of each n-gram's last character after the others.

    ``counts`` has each ``gram`` once, with its number ``n`` in trusted text. N-grams with 0 get their probability from shorter ones.
    """
    orders = [counts]
    for order in range(ORDER - 1, 0, -1):
        orders.insert(0, orders[0].groupBy(F.right("gram", F.lit(order)).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")))
    lower = None
    for order, grams in enumerate(orders, 1):
        having = {r["n"]: r["count"] for r in grams.where("n BETWEEN 1 AND 4").groupBy("n").count().collect()}
        n1, n2, n3, n4 = (having.get(k, 0) + 1e-9 for k in (1, 2, 3, 4))
        rest = n1 / (n1 + 2 * n2)
        cut = [min(k, max(0.1 * k, k - (k + 1) * rest * b / a)) for k, (a, b) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1)]
        taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        grams = grams.withColumn("taken", taken).withColumn("context", F.left("gram", F.lit(order - 1)))
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("left"), F.count("*").alias("different"))
        joined = grams.join(contexts, "context")
        if lower is None:
            joined = joined.withColumn("below", 1 / F.col("different"))
        else:
            joined = joined.withColumn("shorter", F.right("gram", F.lit(order - 1))).join(
                lower.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter")
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("taken") + F.col("left") * F.col("below")) / F.col("total"))
        lower = materialize(joined.select("gram", F.coalesce(p, "below").alias("p")), "ngram-model")
    return lower


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for *known, texts in (row for b in batches for row in zip(*b.columns)):
        # A bundle of empty texts has no n-grams.
        numbers, *surprises = (np.asarray(k.values if k.is_valid else [], kind)
                               for k, kind in zip(known, (np.int64, np.float32, np.float32)))
        order = np.argsort(numbers)
        numbers, surprises = numbers[order], np.stack(surprises)[:, order]
        for part in pa.ipc.open_stream(texts.as_buffer()):
            coded, _, first = letter_grams(part.column("text"))
            sizes = np.diff(first)
            here = surprises[:, np.searchsorted(numbers, np.asarray(coded.dictionary))]
            other = np.repeat(1 - np.asarray(part.column("half")), sizes)
            sums = np.r_[0, np.cumsum(here[other, np.asarray(coded.indices)], dtype=float)]
            mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(sizes, 1)
            worst = mean.copy()
            long = np.flatnonzero(sizes > PASSAGE_LETTERS)
            if len(long):
                passages = np.r_[(sums[PASSAGE_LETTERS:] - sums[:-PASSAGE_LETTERS]) / PASSAGE_LETTERS, 0]
                edges = np.stack([first[long], first[long + 1] - PASSAGE_LETTERS + 1], axis=1).ravel()
                worst[long] = np.maximum.reduceat(passages, edges)[::2]
            none = sizes == 0
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), pa.array(np.exp(mean), mask=none),
                 pa.array(np.exp(worst), mask=none)], ["doc_id", "lang", "perplexity", "worst_passage"])


def measure_perplexity(texts: DataFrame, good: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, worst_passage`` of each row of ``texts`` under models of those whose ``doc_id`` is in ``good``."""
    spark = texts.sparkSession
    table = f"text_bundles_{uuid.uuid4().hex}"
    # Stored by bundle, the texts stay where they are in both joins below.
    # Halves go by text, so that copies of a trusted text are not judged by it either.
    halved = texts.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
    # Stored by bundle, the texts stay where they are in both joins below.
    halved.mapInArrow(_bundle, "bundle long, doc_ids array<long>, texts binary").write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "bundle").option("path", job_dir(spark, "text-bundles")).saveAsTable(table)
    bundles = spark.table(table)

    trusted = (bundles.select("bundle", F.posexplode("doc_ids").alias("place", "doc_id")).join(good, "doc_id", "left_semi")
               .groupBy("bundle").agg(F.collect_list("place").alias("trusted")))
    grams = materialize(bundles.join(trusted.hint("merge"), "bundle", "left").select("bundle", "trusted", "texts").mapInArrow(
        _count, "bundle long, number long, gram string, n0 long, n1 long"), "bundle-ngrams")
    counts = materialize(grams.groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "ngram-counts")
    halves = [train(counts.select("gram", F.col(n).alias("n"))).select("gram", (-F.log("p")).cast("float").alias(n))
              for n in ("n0", "n1")]
    model = halves[0].join(halves[1], "gram")
    known = grams.select("bundle", "number", "gram").join(model.hint("merge"), "gram").groupBy("bundle").agg(
        *(F.collect_list(c).alias(c) for c in ("number", "n0", "n1")))
    scored = materialize(bundles.join(known.hint("merge"), "bundle", "left").select("number", "n0", "n1", "texts").mapInArrow(
        _score, "doc_id long, lang string, perplexity double, worst_passage double"), "perplexities")
    spark.sql(f"DROP TABLE {table}")
    return scored


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, worst_passage, kept`` for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``labels`` (``doc_id``, ``quality``) names the trusted documents by quality 1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    good = labels.where("quality = 1").select("doc_id").distinct().hint("merge")  # grows with the corpus: no broadcast
    scored = measure_perplexity(texts, good)

    measures = ["perplexity", "worst_passage"]
    limits = [F.percentile_approx(m, TRUSTED_SHARE, 10_000).alias(f"most_{m}") for m in measures]
    trusted = scored.join(good, "doc_id", "left_semi")
    overall = trusted.agg(*limits).first()
    by_language = (trusted.groupBy("lang").agg(*limits, F.count("*").alias("n")).where(F.col("n") >= ENOUGH_TRUSTED)
                   .orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES))
    within = reduce(lambda a, b: a & b, [
        F.coalesce(F.col(m) <= F.coalesce(f"most_{m}", F.lit(overall[f"most_{m}"] or math.inf)), F.lit(True))
        for m in measures])
    return scored.join(F.broadcast(by_language), "lang", "left").select("doc_id", "lang", *measures, within.alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are rejected; columns stay as they are."""
    rejected = judge_quality(docs, labels).where("NOT kept").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected.hint("merge"), docs["doc_id"].cast("long") == rejected["_rejected"], "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is kept."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

"""How far the sources of a language differ in their words, and which words mark each source.

Tasks fold whole documents into stripes, one for each term: how many documents hold it and how often
each source uses it. A task sends its stripes on when they fill its memory and once more at its end; Spark adds
them up by term. Each merged stripe then gives its share of every divergence straight away, so no pair of documents
or sources is ever joined, and a common word costs each task one row for each source.

Terms are runs of letters (ASCII letters and everything beyond ASCII), with ``A`` to ``Z`` in lower case.
A language keeps the terms that at least three of its documents hold. Shares of a source are smoothed by one and
counted in whole billionths, so results are exact and don't depend on how rows are dealt out.

Null texts, languages and sources count as empty. Documents without terms still make their source known.
Repeated rows count each time. Columns other than ``text``, ``lang`` and ``source`` are ignored.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stripeforge.session import materialize, ship_package
from stripeforge.sources.tables import read_table

#: Documents of its language that must hold a term.
LEAST_DOCUMENTS = 3
#: Marking terms given for each source.
MOST_TERMS = 200

#: Stripe entries that a task holds before it sends them on.
HELD_ENTRIES = 400_000
#: Sums that a task holds before it sends them on.
HELD_SUMS = 1 << 22
#: Bytes of text split into words at a time.
SPLIT_BYTES = 4 << 20
#: Counts unfolded at a time.
CELLS = 1 << 20

#: Letters as they are, capitals as small letters, anything else a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in lists, cut between words."""
    folded, start = text.translate(LETTERS), 0
    while start < len(folded):
        end = folded.find(b" ", start + SPLIT_BYTES) if len(folded) - start > SPLIT_BYTES else -1
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of a partition: occurrences of each term and documents with it, by language and source."""
    used, holding, read = {}, {}, 0

    def stripes():
        for (lang, source), counts in used.items():
            documents = holding[lang, source]
            terms = ["", *counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.string()), pa.array([0, *(documents[t] for t in counts)], pa.int64()),
                 pa.array([0, *counts.values()], pa.int64())], ["lang", "source", "term", "documents", "uses"])

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
            counts = used.setdefault((lang, source), Counter())
            documents, seen = holding.setdefault((lang, source), Counter()), set()
            text = text.as_py() or b""
            for terms in _terms(text):
                counts.update(terms)
                seen.update(terms)
            documents.update(seen)
            read += len(text) + 1
            if read > SPLIT_BYTES:
                read = 0
                if sum(map(len, used.values())) > HELD_ENTRIES:
                    yield from stripes()
                    used, holding = {}, {}
    yield from stripes()


def term_stripes(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, documents, uses`` of the terms that enough documents hold; ``uses`` lists ``source, uses``.

    The empty term of each language lists all of its sources.
    """
    ship_package(docs.sparkSession)
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    folded = docs.select("text", name("lang"), name("source")).mapInArrow(
        _fold, "lang string, source string, term string, documents long, uses long")
    by_source = folded.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("documents").alias("documents"), F.sum("uses").alias("uses"))
    return (by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "uses")).alias("uses"))
        .where((F.col("documents") >= least_documents) | (F.col("term") == "")))


def _shares(uses: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (uses + 1) / whole)`` by long division, exact for counts up to 9 * 10**15."""
    value, rest = np.divmod(uses + 1, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        value = value * 1000 + digits
    return value + 1


def _unfolded(part: pa.RecordBatch, sources: pa.Array) -> np.ndarray:
    """Uses of each term (rows) by each source (columns)."""
    uses = part.column("uses")
    at = pc.index_in(uses.flatten().field("source"), value_set=sources)
    table = np.zeros((part.num_rows, len(sources)), np.int64)
    owner = np.repeat(np.arange(part.num_rows), np.asarray(pc.list_value_length(uses)))
    table[owner, np.asarray(at)] = np.asarray(uses.flatten().field("uses"))
    return table


def _diverge(most_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, best, held = {}, {}, 0

        def rows(part, lang, source, items, values):
            n = len(items)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array([part] * n, pa.string()),
                 pa.array(items, pa.string()), pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])

        def pairs():
            for (lang, source), (others, values) in sums.items():
                other = np.asarray(pc.not_equal(others, source))
                yield rows("pair", lang, source, others.filter(pa.array(other)), values[other])

        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                of_lang = np.flatnonzero(np.asarray(langs.indices) == k)
                head = batch.slice(int(of_lang[0]), 1)
                sources, totals = (head.column("totals").flatten().field(f) for f in ("source", "uses"))
                totals, n_terms = np.asarray(totals), head.column("n_terms")[0].as_py()
                stripes = batch.select(["term", "uses"])
                for some in np.array_split(of_lang, 1 + len(of_lang) * len(sources) // CELLS):
                    part = stripes.take(pa.array(some))
                    part = part.filter(pc.not_equal(part.column("term"), ""))
                    uses = _unfolded(part, sources)
                    shares = _shares(uses, np.maximum(totals + n_terms, 1))
                    usual = _shares(uses.sum(1), max(int(totals.sum()) + n_terms, 1))
                    above = shares - usual[:, None]
                    marks = np.where((uses > 0) & (above > 0), above * above // usual[:, None], -1)
                    for j, source in enumerate(sources.to_pylist()):
                        apart = shares[:, j:j + 1] - shares
                        value = (apart * apart // shares).sum(0)
                        if (lang, source) in sums:
                            sums[lang, source][1][:] += value
                        else:
                            sums[lang, source] = sources, value
                            held += len(sources)
                        known = best.get((lang, source), [])
                        least = -known[-1][0] if len(known) == most_terms else 0
                        new = np.flatnonzero(marks[:, j] >= least)
                        if len(new) > most_terms:
                            new = new[marks[new, j] >= np.partition(marks[new, j], -most_terms)[-most_terms]]
                        if len(new):
                            terms = part.column("term").take(pa.array(new)).to_pylist()
                            best[lang, source] = heapq.nsmallest(most_terms, known + list(zip((-marks[new, j]).tolist(), terms)))
                        if held > HELD_SUMS:
                            yield from pairs()
                            sums, held = {}, 0
        yield from pairs()
        for (lang, source), marked in best.items():
            yield rows("term", lang, source, [t for _, t in marked], [-v for v, _ in marked])
    return run


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each language and source of ``docs`` (``text, lang, source``).

    Part ``pair`` ranks the other sources of the language by chi-square distance, part ``term`` the terms that the
    source uses more than its language does, down to rank ``most_terms``. Equal values rank by item.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripes = materialize(term_stripes(docs, least_documents), "term-stripes")
    totals = (stripes.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("uses").alias("uses"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "uses"))).alias("totals")))
    terms = stripes.groupBy("lang").agg(F.count(F.when(F.col("term") != "", 1)).alias("n_terms"))
    # Languages are few and uneven, so each part of a language's terms gets its own copy of the totals.
    everywhere = totals.join(terms, "lang").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = stripes.withColumn("part", F.pmod(F.hash("term"), F.lit(parts)))
    values = materialize(dealt.join(everywhere, ["lang", "part"]).drop("part").mapInArrow(
        _diverge(most_terms), "lang string, source string, part string, item string, value long"), "divergences")
    pairs = (values.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    marked = values.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= most_terms)
    return pairs.withColumn("rank", rank).unionByName(marked)


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of all documents, and the terms that mark each source."""
    return compare_sources(read_table(spark, tables_dir, "documents"))


#: The same in DuckDB SQL over ``documents``.
SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (
    SELECT row_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS uses FROM words GROUP BY ALL HAVING count(DISTINCT row_id) >= 3),
sizes AS (SELECT lang, count(*) AS v, sum(uses) AS n FROM kept GROUP BY ALL),
used AS (SELECT lang, source, term, count(*) AS uses FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (
    SELECT lang, source, coalesce(sum(uses), 0) AS n FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN used USING (lang, source)
    GROUP BY ALL),
shares AS (
    SELECT s.lang, s.source, k.term, coalesce(u.uses, 0) AS uses,
           1 + 1000000000::HUGEINT * (coalesce(u.uses, 0) + 1) // (s.n + z.v) AS p,
           1 + 1000000000::HUGEINT * (k.uses + 1) // (z.n + z.v) AS usual
    FROM sources s JOIN kept k USING (lang) JOIN sizes z USING (lang)
    LEFT JOIN used u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term),
pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((p.p - q.p) * (p.p - q.p) // q.p), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares p ON p.lang = a.lang AND p.source = a.source
    LEFT JOIN shares q ON q.lang = b.lang AND q.source = b.source AND q.term = p.term
    GROUP BY ALL),
marks AS (
    SELECT lang, source, 'term' AS part, term AS item, (p - usual) * (p - usual) // usual AS value
    FROM shares WHERE uses > 0 AND p > usual)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM (FROM pairs UNION ALL FROM marks) QUALIFY part = 'pair' OR rank <= 200
"""

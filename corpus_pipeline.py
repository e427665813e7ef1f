"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs, tables_dir)``, gets what
the step before has kept, and returns a table with the columns of ``documents``; the last one returns
where each piece of text goes. :func:`run` writes every step's result to the shared job
folder and reads it back, so a lost executor costs a step at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stripeforge.llm.contamination import drop_contaminated
from stripeforge.llm.near_copies import keep_one_of_each
from stripeforge.llm.packing import pack_documents
from stripeforge.llm.quality import keep_good
from stripeforge.llm.repeats import cut_repeats
from stripeforge.llm.tokens import tokenizer_path
from stripeforge.session import materialize
from stripeforge.sources.tables import read_table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that do not read like trusted text."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    return cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other names or numbers."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into pieces and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", reject_poor_texts),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs

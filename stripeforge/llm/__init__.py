"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame
with a general interface, and a job of ``(spark, tables_dir)`` that applies it
to a landed table. Nothing outside this package depends on it.
"""

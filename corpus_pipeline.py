"""Prepare a document corpus for training: filter, deduplicate, decontaminate, pack.

``STAGES`` lists the stages in order.  Each takes the documents its predecessor
kept and returns documents with the same columns; the last returns the packed
pieces.  ``run`` stores every stage's result, so a lost executor never repeats
an earlier stage.

A null text is an empty document; it is never toxic, a duplicate or contaminated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing
from tidemark.llm.common import stored
from tidemark.llm.decontamination import benchmark_matches
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.toxicity import TOXIC, fit_grammar, toxicity
from tidemark.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, fitted to the labelled ones, does not reject."""
    grammar = fit_grammar(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(F.col("text"), grammar) < TOXIC)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``, as ids can be null or repeated; stored, so it never changes."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id; one without an id only if none has one."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    groups = stored(groups, "document-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first._row")
    copies = groups.join(kept, "_row", "left_anti").select("_row")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    rows = numbered(docs)
    found = benchmark_matches(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every token of every document in sequences of at most 4096."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs

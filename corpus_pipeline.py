"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
it kept, and returns a DataFrame.  ``run`` writes every stage's result to the
shared checkpoint folder and reads it back for the next one, so a lost executor
costs at most part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.decontamination import mark_benchmark_items
from policyflow.llm.language_id import identify_languages, train_language_models
from policyflow.llm.packing import pack_documents
from policyflow.llm.queries import tokenizer_path
from policyflow.llm.simhash_dedup import near_copy_components
from policyflow.llm.substring_dedup import remove_repeated_passages
from policyflow.session import materialize

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_other_columns(stage: Stage) -> Stage:
    """The stage, with further columns of the documents set aside, so that none clashes with a column that an operator makes."""

    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = {c: f"_given_{i}" for i, c in enumerate(docs.columns) if c.lower() not in DOCUMENT}
        kept = stage(spark, docs.withColumnsRenamed(others), folder)
        return kept.withColumnsRenamed({hidden: c for c, hidden in others.items()})

    return apart


@keeping_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the labelled languages."""
    learned = train_language_models(docs, F.lit(True))
    return identify_languages(docs, learned, docs.columns).where("not lang_rejected").select(*docs.columns)


@keeping_other_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep one row: that with the smallest id, rows without an id last.

    Ids may be missing or repeated, so rows get keys of their own, written first to stay the same.
    """
    keyed = materialize(docs.withColumn("_row_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = near_copy_components(keyed.select(F.col("_row_key").alias("doc_id"), "text")).selectExpr("doc_id AS _row_key", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row_key"))
    kept = keyed.select("_row_key", "doc_id").join(groups, "_row_key").groupBy("component_id").agg(first.alias("first"))
    return keyed.join(kept.select("first._row_key"), "_row_key", "left_semi").select(*docs.columns)


@keeping_other_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that an earlier document holds; documents left without a word go."""
    cut = remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return cut.withColumns(changed).select(*docs.columns)


@keeping_other_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return mark_benchmark_items(docs, benchmark, docs.columns).where(F.size("benchmark_items") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of at most 4096 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

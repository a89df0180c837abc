"""Reports over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame.

The functions apply an operator to a whole table with production parameters
and reduce texts and token ids to digests, so results are small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.decontamination import mark_benchmark_items
from policyflow.llm.exact_dedup import exact_copies
from policyflow.llm.language_id import identify_languages, train_language_models
from policyflow.llm.license_rules import recognize_licenses
from policyflow.llm.lm_scoring import score_texts
from policyflow.llm.packing import pack_documents
from policyflow.llm.quality_model import judge_quality
from policyflow.llm.simhash_dedup import near_copy_components
from policyflow.llm.substring_dedup import remove_repeated_passages
from policyflow.llm.vector_search import nearest_vectors

TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under an interpolated model; a tenth is held out of training."""
    scores = score_texts(_documents(spark, folder), _fold(10) != 0, _fold(10) == 1)
    return scores.select("doc_id", F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of 50 words that an earlier one holds are removed."""
    kept = remove_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return near_copy_components(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third is held out of training."""
    documents = _documents(spark, folder)
    learned = train_language_models(documents, _fold(3) != 1)
    return identify_languages(documents, learned, ["doc_id"]).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return recognize_licenses(_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    marked = mark_benchmark_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"])
    return marked.select("doc_id", F.explode("benchmark_items").alias("item")).select(
        "doc_id", "item.item_id", F.col("item.shared").alias("shared_shingles"), F.col("item.shingles").alias("item_shingles"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 4096 tokens."""
    return pack_documents(_documents(spark, folder), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of documents labelled good, its toxicity, and whether it is kept."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_quality(_documents(spark, folder), labels.where("quality = 1 and toxic = 0"), labels.where("toxic = 1"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts each document belongs to; the newest row, with the largest id, stays."""
    return exact_copies(_documents(spark, folder), F.bitwise_not("doc_id"))

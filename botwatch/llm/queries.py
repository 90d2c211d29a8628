"""Corpus operators over the stored tables, with production settings.

Each query takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm import exact_dedup, language_model, line_dedup, mixing, near_dedup, packing, quality, repeats, toxicity, warc, whitening, window_packing
from botwatch.session import fresh_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A fixed split of the documents by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts and the row of each that stays."""
    return exact_dedup.exact_copies(_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_copies(_table(spark, root, "documents"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents with one line kept of every group of equal or similar lines."""
    return line_dedup.without_repeated_lines(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the training mix takes every document, sources weighing 5, 2, 1 in turn."""
    return mixing.mixed_counts(_table(spark, root, "documents"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every text under a class-based model; every seventh document is held out."""
    held_out = _fold(7) == 2
    scored = language_model.score_texts(_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text without passages of 400 bytes that occur elsewhere."""
    cut = repeats.without_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs, held_out = _table(spark, root, "documents"), _fold(3) == 1
    labels = _table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    weights = toxicity.fit(docs.join(labels, "doc_id").select(F.col("doc_id").alias("id"), "text", "label"))
    return toxicity.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality.judge(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placed, _ = packing.pack(_table(spark, root, "documents"), tokenizer)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training windows of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    placed, _ = window_packing.pack(_table(spark, root, "documents"), ranks, {"<|endoftext|>": 50256})
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 leading whitened coordinates of every embedding."""
    return whitening.whiten(_table(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC records and list what the archive holds."""
    path = fresh_dir(spark, "archive")
    warc.write_archive(_table(spark, root, "pages"), path)
    return warc.read_archive(spark, path).withColumnRenamed("id", "page_id")

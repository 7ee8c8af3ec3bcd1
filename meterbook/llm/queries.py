"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
When an operator rewrites or encodes text, the query returns a digest of the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import bpe
from meterbook.llm.columns import total_span_length, in_fold, text_or_empty
from meterbook.llm.decontamination import Benchmark, find_benchmark_overlaps
from meterbook.llm.exact_dedup import find_exact_duplicates
from meterbook.llm.html_extraction import train_labeller, with_main_text
from meterbook.llm.language_model import score_texts, train_language_model
from meterbook.llm.line_dedup import drop_shared_lines
from meterbook.llm.quality import train_quality_model, with_quality_scores
from meterbook.llm.simhash import find_near_duplicates
from meterbook.llm.substring_dedup import WordRepeatConfig, remove_repeats
from meterbook.llm.toxicity import train_toxicity_model, with_toxicity_score
from meterbook.llm.training import clean_binary_labels

RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and the decoded text.

    ``tokenizer_dir`` contains the ranks file and defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    ranks_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.Vocabulary.from_file(os.path.join(ranks_dir, RANKS_FILE))
    encoded_df = bpe.encode(
        docs.select("doc_id", "text"), vocabulary, packed=True
    ).drop("text")
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests to verify that encoding is lossless."""
    return tokenize_documents(read_table(spark, sf_dir, "documents")).drop("token_ids")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram from a benchmark item."""
    benchmark = Benchmark(read_table(spark, sf_dir, "benchmark"))
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_benchmark_overlaps(
        read_table(spark, sf_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one fifth of the ids for evaluation.

    Non-toxic labels are used only to estimate the class prior.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    labels = clean_binary_labels(
        read_table(spark, sf_dir, "labels").filter(~held_out), "toxic"
    )
    prior = labels.agg(
        (F.zeroifnull(F.sum("label")) + 0.1) / (F.count("*") + 1)
    ).first()[0]
    model = train_toxicity_model(docs, labels.filter("label = 1"), prior)
    predicted = (F.col("score") >= 0.5).cast("int")
    return with_toxicity_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, excluding menus, notices, ads, comments and markup."""
    pages = read_table(spark, sf_dir, "pages")
    return with_main_text(pages, train_labeller(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate component."""
    components_df = find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return components_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability. One seventh of the ids is held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's combined and per-view quality scores, and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents")
    scored_df = with_quality_scores(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    is_kept = (F.col("score") >= 0.5).alias("kept")
    return scored_df.select("doc_id", is_kept, "score", "text_score", "metadata_score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings repeated anywhere in the corpus.

    ``n_repeated_words`` counts the words in repeated passages longer than 50 words, including
    passages that are below the byte threshold for removal.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, mark=WordRepeatConfig()).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        total_span_length(F.col("repeated_word_spans")).alias("n_repeated_words"),
    )


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after line deduplication.

    A line found in three or more documents is kept only in the one with the highest id.
    """
    return drop_shared_lines(
        read_table(spark, sf_dir, "documents"), counts=True
    ).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and mark the longest in each group as kept."""
    duplicates_df = find_exact_duplicates(
        read_table(spark, sf_dir, "documents"), rank=-F.length(text_or_empty())
    )
    return duplicates_df.withColumnRenamed("content_sha256", "text_sha256")

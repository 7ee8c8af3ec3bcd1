"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize a corpus.

Each stage takes the Spark session, the previous stage's output and the directory containing the
other input tables. All stages except the last preserve the ``documents`` schema.

Every stage returns empty output for empty input, processes texts without truncation, and accepts
null or duplicate ids. Extra columns of any name pass through until the last stage drops them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.decontamination import Benchmark, drop_contaminated
from meterbook.llm.line_dedup import drop_shared_lines
from meterbook.llm.quality import drop_low_quality, train_quality_model
from meterbook.llm.queries import read_table, tokenize_documents
from meterbook.llm.simhash import drop_near_duplicates
from meterbook.session import build_session
from meterbook.sinks.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier co-trained on ``labels``.

    Null text is scored as empty text, and null metadata is treated as a regular value. A score of
    exactly 0.5 passes, so nothing is dropped without labels. Duplicate rows get the same result.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, and recompute ``n_chars``.

    Each such line is kept only in the last document. No documents are dropped, even if they become
    empty. Null text stays null and has a null length. Rows with the same id count as one document.
    """
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return drop_shared_lines(docs).withColumn("n_chars", text_length)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each cluster.

    Documents are linked if their word 4-gram SimHashes are within Hamming distance 4. Null, empty
    and blank texts form one cluster. Duplicate rows are reduced to one, and a null id is kept only
    if its cluster has no other id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item.

    Shorter items must match in full. Texts without words are kept, and duplicate rows get the same
    result.
    """
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text and decode it again so that the round trip can be verified.

    Returns one row per input row, including duplicates. Null or empty text has no tokens.
    """
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    A stage's output is deleted once the next stage completes, so at most two intermediate copies
    of the corpus exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(f"{stage_dir.path}/documents.parquet")
        if previous_dir is not None:
            previous_dir.remove()
        docs = read_table(spark, stage_dir.path, "documents")
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

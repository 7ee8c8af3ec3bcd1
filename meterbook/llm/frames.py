"""Helpers for joining operator results back to input DataFrames with arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm.columns import row_key


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that is not already used in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_row_key(
    docs: DataFrame, results_df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Left-join ``value_col`` onto ``docs`` as ``output_col``. Expects one result per ``key``."""
    key_col = unique_column_name(docs, "key")
    values_df = results_df.select(
        F.col("key").alias(key_col), F.col(value_col).alias(output_col)
    )
    joined_df = docs.withColumn(key_col, row_key()).join(values_df, key_col, "left")
    # Derive doc_id from the join key so that repeated joins on the same texts share one shuffle.
    return joined_df.withColumn("doc_id", F.col(key_col)["doc_id"]).drop(key_col)


def select_one_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per row ``key`` in ``keys_df``, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    # Matching key types avoids an implicit cast in the join, so the window can reuse its shuffle.
    return (
        docs.withColumn(key_col, row_key().cast(keys_df.schema["key"].dataType))
        .join(keys_df.select(F.col("key").alias(key_col)), key_col)
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )

"""Estimate the text size of stored tables with arbitrary schemas, looked up by name."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from meterbook.functions.amounts import INTEGER_DECIMAL_TYPE, extrapolate_sample_size
from meterbook.functions.columns import quoted_col
from meterbook.functions.text_width import row_width
from meterbook.operators.frames import DATABASE_KEY, union_by_name
from meterbook.session import run_concurrently
from meterbook.settings import SAMPLE_ROWS
from meterbook.sinks.scratch import create_scratch_folder
from meterbook.sinks.tables import ParquetTable
from meterbook.sources.inputs import TableReader
from meterbook.sources.remote import get_rejection_message
from meterbook.sources.schemas import create_local_df

log = logging.getLogger(__name__)

# A multipart table name, and a table's metrics keyed by the columns in the schema below.
TableName = Sequence[str]
TableMetrics = dict[str, object]

_TABLE_METRICS_SCHEMA = {
    "total_rows": "bigint",
    "sample_rows": "bigint",
    "sample_chars": "bigint",
    "error": "string",
}

# Spark error conditions that indicate an unreadable file.
_CORRUPT_FILE_ERRORS = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER")

# Number of inventory tables fetched, sized and written per batch.
TABLES_PER_BATCH = 5000

# Maximum number of tables scanned in one query. Larger unions are slow to plan.
TABLES_PER_QUERY = 16


def size_stored_tables(
    spark: SparkSession,
    table_names: Sequence[str],
    open_table: Callable[[str], DataFrame] | None = None,
    sample_rows: int = SAMPLE_ROWS,
    repeatable: bool = True,
    at_once: int = 8,
) -> DataFrame:
    """Return one row per table with its sample metrics, exact row count and ``estimated_bytes``.

    Each query scans several tables and returns three metrics per table. An unreadable table gets
    null metrics and an ``error`` without affecting the others. Failures that are not specific to a
    table, such as a cancelled job or an unreachable service, are raised.

    Args:
        spark: The Spark session.
        table_names: The tables to size.
        open_table: Opens a table by name. Defaults to a catalog lookup.
        sample_rows: Maximum number of rows sampled per table.
        repeatable: Sample deterministically by taking the first rows in sort order, which requires
            a full table scan. Otherwise take arbitrary rows and stop scanning at the limit.
        at_once: Maximum number of concurrent queries.
    """
    measure = partial(
        _measure_tables_by_name,
        spark,
        open_table or spark.table,
        sample_rows,
        repeatable,
    )
    entries = [(name, name) for name in table_names]
    return _estimate_table_sizes(
        spark, ("table_name", "string"), entries, measure, at_once
    )


def size_inventoried_tables(
    tables: DataFrame,
    open_table: TableReader,
    sample_rows: int = SAMPLE_ROWS,
    at_once: int = 8,
) -> DataFrame:
    """Like ``size_stored_tables``, but for the output of ``get_tenant_tables``, keyed by ``table_id``.

    The sample is unordered, so a source that supports limit and count pushdown transfers only the
    sampled rows and the count.
    """
    spark = tables.sparkSession
    key_field = ("table_id", "bigint")
    schema = {
        "table_id": "bigint",
        **_TABLE_METRICS_SCHEMA,
        "estimated_bytes": INTEGER_DECIMAL_TYPE,
    }
    sizes = ParquetTable(create_scratch_folder(spark, "table-sizes"), schema)
    entries = tables.select(
        "table_id", *DATABASE_KEY, "table_schema", "table_name"
    ).toLocalIterator()
    measure = partial(_measure_tables_by_name, spark, open_table, sample_rows, False)
    while batch := list(islice(entries, TABLES_PER_BATCH)):
        sizes.append(_estimate_table_sizes(spark, key_field, batch, measure, at_once))
    return sizes.read()


def _estimate_table_sizes(
    spark: SparkSession,
    key_field: tuple[str, str],
    entries: Sequence[tuple],
    measure: Callable[[Sequence[TableName]], list[TableMetrics]],
    at_once: int,
) -> DataFrame:
    """Size the tables in ``entries`` of ``(key, *name_parts)``, split about evenly across queries."""
    key_name, key_type = key_field
    names = [entry[1:] for entry in entries]
    chunk_size = min(TABLES_PER_QUERY, math.ceil(len(names) / at_once)) or 1
    queries = [
        partial(measure, names[i : i + chunk_size])
        for i in range(0, len(names), chunk_size)
    ]
    results = chain.from_iterable(run_concurrently(spark, queries, at_once))
    rows = [{key_name: entry[0], **result} for entry, result in zip(entries, results)]
    estimate = extrapolate_sample_size(
        F.col("sample_chars"), F.col("sample_rows"), F.col("total_rows")
    )
    sizes = create_local_df(spark, {key_name: key_type, **_TABLE_METRICS_SCHEMA}, rows)
    return sizes.withColumn("estimated_bytes", estimate)


def _measure_tables_by_name(
    spark: SparkSession,
    open_table: Callable[..., DataFrame],
    sample_rows: int,
    repeatable: bool,
    names: Sequence[TableName],
) -> list[TableMetrics]:
    """Measure tables in one query. On a table-specific error, bisect and retry to isolate it."""
    try:
        return _measure_tables(
            [open_table(*name) for name in names], sample_rows, repeatable
        )
    except (Py4JJavaError, PySparkException) as error:
        message = (
            str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
        )
        is_corrupt = any(condition in str(error) for condition in _CORRUPT_FILE_ERRORS)
        if not (
            isinstance(error, AnalysisException)
            or is_corrupt
            or get_rejection_message(spark, error)
        ):
            raise
    if len(names) == 1:
        log.warning("cannot size table %s: %s", ".".join(names[0]), message)
        return [{"error": message}]
    retry = partial(_measure_tables_by_name, spark, open_table, sample_rows, repeatable)
    return retry(names[: len(names) // 2]) + retry(names[len(names) // 2 :])


def _measure_tables(
    tables: Sequence[DataFrame], sample_rows: int, repeatable: bool
) -> list[TableMetrics]:
    aggregates = []
    for index, table in enumerate(tables):
        fields = table.schema.fields
        index_col = F.lit(index).alias("place")
        ordered = table.orderBy(*map(_sort_key, fields)) if repeatable else table
        sample_chars = F.sum(row_width(fields)).alias("sample_chars")
        aggregates += [
            ordered.limit(sample_rows).agg(
                index_col, F.count("*").alias("sample_rows"), sample_chars
            ),
            table.agg(index_col, F.count("*").alias("total_rows")),
        ]
    metrics: list[TableMetrics] = [{} for _ in tables]
    for row in union_by_name(aggregates).collect():
        non_null_values = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        metrics[non_null_values.pop("place")].update(non_null_values)
    return metrics


def _sort_key(field: StructField) -> Column:
    """Return the column, serialized to JSON if its type is not orderable."""
    column = quoted_col(field.name)
    return column if _is_orderable(field.dataType) else F.to_json(F.array(column))


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))

"""Validate raw export lines against the declared usage schemas.

Both parsers return every line of their feed. Valid lines have their typed columns populated;
invalid lines have nulls in those columns and a rejection ``reason``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions import parsing
from meterbook.functions.amounts import CREDITS_TYPE
from meterbook.functions.columns import evaluate_once

BYTE_COUNT_PATTERN = "[0-9]{1,18}"
CREDIT_AMOUNT_PATTERN = r"[0-9]{1,29}(\.[0-9]{1,9})?"

_LINE_COLUMNS = ["line_id", "account", "exported_at", "raw_line"]


def parse_storage_lines(export_lines: DataFrame) -> DataFrame:
    """Parse the ``storage`` CSV feed: date, database name, database bytes and fail-safe bytes."""
    field_names = ["day", "name", "live", "failsafe"]
    parsed_df = _parse_once(
        export_lines, "storage", parsing.split_csv_fields(F.col("raw_line"))
    )
    fields_df = parsed_df.withColumns(
        {
            name: parsing.csv_value(F.get("parsed", index))
            for index, name in enumerate(field_names)
        }
    )
    usage_date, database_name, database_bytes, failsafe_bytes = map(F.col, field_names)

    def is_invalid_byte_count(byte_count: Column) -> Column:
        return parsing.full_match_or_null(
            byte_count, f"({BYTE_COUNT_PATTERN})?"
        ).isNull()

    typed_columns = {
        "usage_date": parsing.parse_strict_date(usage_date),
        "database_name": database_name,
        "average_database_bytes": _parse_number(database_bytes, "bigint"),
        "average_failsafe_bytes": _parse_number(failsafe_bytes, "bigint"),
    }
    rejection_rules = {
        "misplaced_quote": F.col("parsed").isNull(),
        "wrong_field_count": F.size("parsed") != len(field_names),
        "bad_usage_date": F.col("usage_date").isNull(),
        "missing_database_name": database_name == "",
        "bad_byte_count": is_invalid_byte_count(database_bytes)
        | is_invalid_byte_count(failsafe_bytes),
    }
    return _validate_lines(fields_df, typed_columns, rejection_rules)


def parse_metering_lines(export_lines: DataFrame) -> DataFrame:
    """Parse the ``metering`` JSON feed: start time, warehouse name and credits, all as strings."""
    field_names = ["start_time", "warehouse_name", "credits_used"]
    parsed_df = _parse_once(
        export_lines,
        "metering",
        parsing.parse_json_object(F.col("raw_line"), field_names),
    )
    start_time, warehouse_name, credits_used = (
        F.col("parsed")[name] for name in field_names
    )
    credits_text = parsing.full_match_or_null(
        parsing.extract_json_string(credits_used), CREDIT_AMOUNT_PATTERN
    )
    typed_columns = {
        "start_time": parsing.parse_strict_timestamp(
            parsing.extract_json_string(start_time)
        ),
        "warehouse_name": F.nullif(
            parsing.extract_json_string(warehouse_name), F.lit("")
        ),
        "credits_used": _parse_number(credits_text, CREDITS_TYPE),
    }
    has_credits = ~parsing.is_json_null_or_missing(F.col("raw_line"), "credits_used")
    rejection_rules = {
        "not_a_json_object": F.col("parsed").isNull(),
        "bad_start_time": F.col("start_time").isNull(),
        "missing_warehouse_name": F.col("warehouse_name").isNull(),
        "bad_credits": F.col("credits_used").isNull() & has_credits,
    }
    return _validate_lines(parsed_df, typed_columns, rejection_rules)


def _parse_once(export_lines: DataFrame, feed: str, parse_expr: Column) -> DataFrame:
    feed_df = export_lines.filter(F.col("feed") == feed)
    return feed_df.select(*_LINE_COLUMNS, evaluate_once(parse_expr).alias("parsed"))


def _parse_number(text: Column, data_type: str) -> Column:
    return F.nullif(text, F.lit("")).try_cast(data_type)


def _validate_lines(
    df: DataFrame,
    typed_columns: dict[str, Column],
    rejection_rules: Mapping[str, Column],
) -> DataFrame:
    """Set ``reason`` to the first matching rule, and populate ``typed_columns`` for valid lines."""
    reason = F.when(F.zeroifnull(F.length("raw_line")) == 0, "empty_line")
    for reason_code, condition in rejection_rules.items():
        reason = reason.when(condition, reason_code)
    is_accepted = F.col("reason").isNull()
    return (
        df.withColumns(typed_columns)
        .withColumn("reason", reason)
        .select(
            *_LINE_COLUMNS,
            "reason",
            is_accepted.alias("accepted"),
            *(F.when(is_accepted, F.col(name)).alias(name) for name in typed_columns),
        )
    )

"""Size estimation error metrics, and two estimators better suited to non-uniform row widths."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.amounts import INTEGER_DECIMAL_TYPE, extrapolate_sample_size
from meterbook.functions.text_width import value_width
from meterbook.operators import sampling
from meterbook.operators.frames import union_by_name
from meterbook.operators.ranking import ranked
from meterbook.operators.sampling import SOURCE_TABLE, ContentByLayout, Layout
from meterbook.settings import SAMPLE_ROWS
from meterbook.sinks.scratch import materialize

# Sample-doubling rounds covered by the first scan. Each later scan covers twice as many as the last.
ROUNDS_IN_FIRST_SCAN = 4


def compute_estimation_errors(
    content: ContentByLayout, size: int = SAMPLE_ROWS
) -> DataFrame:
    """Compare each table's exact text size with the estimate from its first ``size`` rows."""
    all_widths = sampling.compute_row_widths(content).groupBy("source", "table_id")
    sample_widths = sampling.sample_row_widths(content, size).groupBy(*SOURCE_TABLE)
    totals = (
        all_widths.agg(
            F.count("*").alias("table_rows"), F.sum("width").alias("exact_chars")
        )
        .join(
            sample_widths.agg(
                F.count("*").alias("rows"), F.sum("width").alias("chars")
            ),
            SOURCE_TABLE,
        )
        .select(
            "source",
            "table_id",
            "table_rows",
            "exact_chars",
            _estimated_chars(F.col("chars"), F.col("rows"), F.col("table_rows")),
        )
    )
    exact_chars = F.col("exact_chars")
    return totals.withColumn(
        "relative_error", (F.col("estimated_chars") - exact_chars) / exact_chars
    )


def estimate_sizes_from_random_sample(
    content: ContentByLayout, size: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Estimate each table's text size and its standard error from a uniform random sample.

    Rows are sampled without replacement. Unlike sampling the first rows, this is unbiased when
    row width grows over time.
    """
    table_rows = F.col("table_rows")
    sample_rows = F.col("sample_rows")
    standard_error = (
        table_rows
        * F.col("deviation")
        * F.sqrt((1 - sample_rows / table_rows) / sample_rows)
    )
    return (
        sampling.sample_row_widths(content, size, seed)
        .groupBy(*SOURCE_TABLE)
        .agg(
            F.count("*").alias("sample_rows"),
            F.sum("width").alias("chars"),
            F.stddev_samp("width").alias("deviation"),
        )
        .join(sampling.count_table_rows(content), SOURCE_TABLE)
        .select(
            "source",
            "table_id",
            "table_rows",
            "sample_rows",
            (F.col("chars") * (table_rows / sample_rows)).alias("estimated_chars"),
            F.when(sample_rows < table_rows, standard_error)
            .otherwise(0.0)
            .alias("standard_error"),
        )
    )


def profile_columns(content: ContentByLayout) -> DataFrame:
    """Compute the null count, total width and maximum width per table and payload column."""
    return union_by_name(
        _profile_layout(layout) for layout in sampling.layouts(content)
    )


def estimate_sizes_adaptively(
    content: ContentByLayout, first_size: int = 125, tolerance_percent: int = 1
) -> DataFrame:
    """Double each table's sample until its mean width converges or it covers the whole table.

    The mean has converged once it changes by at most ``tolerance_percent`` in one round. Each
    payload scan covers several rounds, so even the largest table needs only a few scans. The
    first scan samples only the leading rows of each table. Later scans rank only the tables that
    are still pending, and no row is rendered twice.
    """
    pending_tables = sampling.count_table_rows(content)
    round_totals = []
    results = []
    offset = 0
    for scan_number in count(1):
        size = min(first_size << ROUNDS_IN_FIRST_SCAN * (2**scan_number - 1) - 1, 2**62)
        widths = _fetch_next_widths(content, pending_tables, offset, size)
        round_totals.append(
            materialize(_aggregate_by_round(widths, first_size), "doublings")
        )
        converged = _get_first_converged_round(
            union_by_name(round_totals).join(pending_tables, SOURCE_TABLE),
            tolerance_percent,
        )
        table_status = materialize(
            pending_tables.join(converged, SOURCE_TABLE, "left"), "verdicts"
        )
        results.append(table_status.filter(F.col("rounds").isNotNull()))
        pending_tables = table_status.filter(F.col("rounds").isNull()).select(
            *pending_tables.columns
        )
        offset = size
        if pending_tables.isEmpty():
            break
    sample_chars = F.col("sample_chars")
    sample_rows = F.col("sample_rows")
    return union_by_name(results).select(
        "source",
        "table_id",
        "table_rows",
        "rounds",
        "sample_rows",
        (sample_chars / sample_rows).alias("mean_width"),
        _estimated_chars(sample_chars, sample_rows, F.col("table_rows")),
    )


def _estimated_chars(
    sample_chars: Column, sample_rows: Column, table_rows: Column
) -> Column:
    return (
        extrapolate_sample_size(sample_chars, sample_rows, table_rows)
        .cast("bigint")
        .alias("estimated_chars")
    )


def _profile_layout(layout: Layout) -> DataFrame:
    """Profile a layout's columns, aggregating first so that only the totals are unpivoted."""
    widths = layout.rows.select(
        *SOURCE_TABLE,
        *(value_width(field).alias(field.name) for field in layout.payload),
    )
    # Only nulls have zero width, since an empty string is still rendered with quotes.
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(field.name) == 0).alias("null_count"),
            F.sum(field.name).alias("total_chars"),
            F.max(field.name).alias("max_chars"),
        )
        for name, field in zip(layout.payload_names, layout.payload)
    ]
    totals = widths.groupBy(*SOURCE_TABLE).agg(F.array(*column_stats).alias("columns"))
    return totals.select("source", "table_id", F.inline("columns"))


def _fetch_next_widths(
    content: ContentByLayout, pending_tables: DataFrame, offset: int, size: int
) -> DataFrame:
    """Return the widths of rows ``offset + 1`` through ``size`` of each pending table."""
    if not offset:
        return sampling.sample_row_widths(content, size)
    content = sampling.filter_to_id_range(content, pending_tables)
    ranked_ids = ranked(
        sampling.get_row_ids_for_tables(content, pending_tables),
        SOURCE_TABLE,
        ["row_id"],
    )
    next_ids = ranked_ids.filter(F.col("position").between(offset + 1, size)).drop(
        "source"
    )
    return sampling.compute_widths_for_sample(
        content, next_ids.withColumn("whole", F.lit(False))
    )


def _aggregate_by_round(widths: DataFrame, first_size: int) -> DataFrame:
    """Aggregate the ``rows`` and ``chars`` that each round adds to a table's sample."""
    batch_index = F.call_function("div", F.col("position") - 1, F.lit(first_size))
    doublings = F.when(batch_index > 0, F.length(F.bin(batch_index))).otherwise(0)
    return widths.groupBy(*SOURCE_TABLE, (doublings + 1).alias("round")).agg(
        F.count("*").alias("rows"), F.sum("width").alias("chars")
    )


def _get_first_converged_round(
    round_totals: DataFrame, tolerance_percent: int
) -> DataFrame:
    """Return sample totals at the first round, if any, where a table converges or is exhausted."""
    cumulative_window = Window.partitionBy(*SOURCE_TABLE).orderBy("round")
    running_totals = round_totals.withColumns(
        {
            "sample_rows": F.sum("rows").over(cumulative_window),
            "sample_chars": F.sum("chars").over(cumulative_window),
        }
    )
    sample_rows = F.col("sample_rows")
    sample_chars = F.col("sample_chars").cast(INTEGER_DECIMAL_TYPE)
    # Scale both means by both row counts so that they can be compared in integer arithmetic.
    scaled_mean = sample_chars * (sample_rows - F.col("rows"))
    scaled_prev_mean = (sample_chars - F.col("chars")) * sample_rows
    within_tolerance = (
        F.abs(scaled_mean - scaled_prev_mean) * 100
        <= scaled_prev_mean * tolerance_percent
    )
    return (
        running_totals.filter(
            (sample_rows == F.col("table_rows"))
            | ((F.col("round") > 1) & within_tolerance)
        )
        .groupBy(*SOURCE_TABLE)
        .agg(
            F.min("round").cast("int").alias("rounds"),
            F.min("sample_rows").alias("sample_rows"),
            F.min("sample_chars").alias("sample_chars"),
        )
    )

"""Sample and measure all tenant tables at once, using the same query plan at any data volume.

Content is passed as one DataFrame per layout, each with ``row_id``, ``table_id`` and the layout's
payload columns. Sampling takes two passes. The first reads only the two id columns, counts each
table's rows and selects its sample. The second joins the payload to the sampled ids before
rendering it as text. A Bloom filter ahead of that join drops nearly all unsampled rows before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from meterbook.functions.columns import quoted_col
from meterbook.functions.text_width import row_width
from meterbook.operators.bloom import apply_bloom_filter
from meterbook.operators.frames import union_by_name
from meterbook.operators.ranking import top_n_per_group
from meterbook.settings import SAMPLE_ROWS
from meterbook.sinks.scratch import materialize

ContentByLayout = Mapping[str, DataFrame]

# Composite key that identifies a table within a layout.
SOURCE_TABLE = ["table_id", "source"]

# Row ids are unique, so a block (ids differing only in the low 16 bits) holds at most 2^16 rows
# of a layout.
BLOCK_BITS = 16

_IDS = ["source", "source_no", "row_id", "table_id"]


@dataclass(frozen=True)
class Layout:
    """The rows of one layout, tagged with its name (``source``) and index (``source_no``).

    Payload columns are renamed by position to avoid name collisions with internal columns.
    """

    rows: DataFrame
    payload: list[StructField]
    payload_names: list[str]


def layouts(content: ContentByLayout) -> list[Layout]:
    tagged_layouts = []
    for source_no, (source, df) in enumerate(content.items()):
        payload_names = [
            name for name in df.columns if name not in ("row_id", "table_id")
        ]
        renamed = df.select(
            F.lit(source).alias("source"),
            F.lit(source_no).alias("source_no"),
            "row_id",
            "table_id",
            *(
                quoted_col(name).alias(f"field_{index}")
                for index, name in enumerate(payload_names)
            ),
        )
        tagged_layouts.append(
            Layout(renamed, renamed.schema.fields[len(_IDS) :], payload_names)
        )
    return tagged_layouts


def get_row_ids(content: ContentByLayout) -> DataFrame:
    """Return the id columns of every content row without reading any payload column."""
    return union_by_name(layout.rows.select(*_IDS) for layout in layouts(content))


def filter_to_id_range(content: ContentByLayout, tables: DataFrame) -> ContentByLayout:
    """Filter content to the min/max ``table_id`` range of ``tables`` to enable file skipping."""
    min_id, max_id = tables.agg(F.min("table_id"), F.max("table_id")).first()
    in_range = F.col("table_id").between(min_id, max_id)
    return {source: df.filter(in_range) for source, df in content.items()}


def get_candidate_row_ids(content: ContentByLayout, tables: DataFrame) -> DataFrame:
    """Return the row ids of ``tables``, plus Bloom filter false positives, without a shuffle."""
    table_hash = F.xxhash64("table_id")
    return apply_bloom_filter(
        get_row_ids(content), tables.select(table_hash), table_hash
    )


def get_row_ids_for_tables(content: ContentByLayout, tables: DataFrame) -> DataFrame:
    """Return the row ids of exactly the given (table, layout) pairs, joining per block of ids."""
    candidate_ids = get_candidate_row_ids(content, tables).withColumn(
        "block", F.shiftright("row_id", BLOCK_BITS)
    )
    blocks = (
        candidate_ids.select(*SOURCE_TABLE, "block")
        .distinct()
        .join(tables, SOURCE_TABLE)
    )
    return candidate_ids.join(blocks, [*SOURCE_TABLE, "block"]).select(*_IDS)


def count_table_rows(content: ContentByLayout) -> DataFrame:
    """Return the exact row count (``table_rows``) of each table in each layout."""
    return (
        get_row_ids(content)
        .groupBy(*SOURCE_TABLE)
        .agg(F.count("*").alias("table_rows"))
    )


def compute_row_widths(content: ContentByLayout) -> DataFrame:
    """Return the id columns and text ``width`` of every content row."""
    return union_by_name(
        layout.rows.select(*_IDS, row_width(layout.payload).alias("width"))
        for layout in layouts(content)
    )


def sample_row_ids(
    ids: DataFrame,
    size: int,
    seed: int | None = None,
    table: Sequence[str] = tuple(SOURCE_TABLE),
) -> DataFrame:
    """Select each table's first ``size`` row ids or, given a ``seed``, a reproducible uniform sample.

    ``ids`` has the schema returned by ``get_row_ids``. ``position`` is the row number within the
    sample, and ``whole`` flags tables with fewer than ``size`` rows.
    """
    # Hashing a single bigint is a bijection, so the random sort keys never tie.
    sort_key = F.col("row_id") if seed is None else F.xxhash64(F.lit(seed), "row_id")
    sampled_ids = top_n_per_group(
        ids.withColumn("draw", sort_key), table, ["draw", "source_no"], size
    )
    is_fully_sampled = F.count("*").over(Window.partitionBy(*table)) < size
    return sampled_ids.select(
        "source_no", "row_id", "table_id", "position", is_fully_sampled.alias("whole")
    )


def compute_widths_for_sample(content: ContentByLayout, sample: DataFrame) -> DataFrame:
    """Return the table key, ``position`` and ``width`` of each sampled row, rendering only those.

    The join key includes the row id, so there are no hot keys. The Bloom filter ahead of the join
    needs one key per table flagged ``whole`` and one key per sampled row of any other table.
    """
    sample = materialize(sample, "sample")
    table_hash = F.xxhash64("source_no", "table_id")
    row_hash = F.xxhash64("source_no", "table_id", "row_id")
    bloom_keys = sample.select(F.when(F.col("whole"), table_hash).otherwise(row_hash))
    return union_by_name(
        apply_bloom_filter(layout.rows, bloom_keys, table_hash, row_hash)
        .join(sample, ["source_no", "row_id", "table_id"])
        .select(*SOURCE_TABLE, "position", row_width(layout.payload).alias("width"))
        for layout in layouts(content)
    )


def sample_row_widths(
    content: ContentByLayout, size: int = SAMPLE_ROWS, seed: int | None = None
) -> DataFrame:
    """Sample every table in every layout and return the widths of the sampled rows."""
    return compute_widths_for_sample(
        content, sample_row_ids(get_row_ids(content), size, seed)
    )


def compute_sample_totals(
    content: ContentByLayout, tables: DataFrame, size: int
) -> DataFrame:
    """Compute ``sample_rows``, ``sample_chars`` and ``content_rows`` for ``tables`` with content.

    ``tables`` must be unique on ``table_id``. A table's sample is its first ``size`` rows across
    all layouts, with ties broken by layout order.
    """
    tables = tables.select("table_id")
    content = filter_to_id_range(content, tables)
    ids = get_candidate_row_ids(content, tables)
    return (
        compute_widths_for_sample(
            content,
            sample_row_ids(ids, size, table=["table_id"]).join(tables, "table_id"),
        )
        .groupBy("table_id")
        .agg(F.count("*").alias("sample_rows"), F.sum("width").alias("sample_chars"))
        .join(
            ids.groupBy("table_id").agg(F.count("*").alias("content_rows")), "table_id"
        )
    )


def get_first_rows_sample(
    content: ContentByLayout, size: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each table's first ``size`` row ids, with row numbers and its exact row count."""
    ids = get_row_ids(content).drop("source_no")
    sample = top_n_per_group(ids, SOURCE_TABLE, ["row_id"], size)
    return sample.join(count_table_rows(content), SOURCE_TABLE).select(
        "source",
        "table_id",
        F.col("position").alias("sample_no"),
        "row_id",
        "table_rows",
    )

"""DuckDB definitions of the queries in ``sizing`` that have an exact expected result."""

from meterbook.plans.common_sql import round_double

_PAYLOAD_COLUMNS = {
    "ticket_rows": ("opened_on", "subject", "body", "priority", "resolved", "tags"),
    "device_rows": ("device", "read_on", "counter", "healthy", "levels", "site"),
}


def _json_length(column: str) -> str:
    return f"coalesce(length(replace(to_json({column})::VARCHAR, 'undefined', '')), 0)"


def _row_width(columns: tuple[str, ...]) -> str:
    line_expr = " || ',' || ".join(
        f"coalesce(to_json({column})::VARCHAR, '')" for column in columns
    )
    return f"length(replace({line_expr}, 'undefined', '')) + 1"


ROW_TEXT_WIDTHS = "\nUNION ALL\n".join(
    f"SELECT '{source}' AS source, row_id, table_id, {_row_width(columns)} AS width FROM {source}"
    for source, columns in _PAYLOAD_COLUMNS.items()
)

_NUMBERED_ROWS = f"""
SELECT *, row_number() OVER (PARTITION BY source, table_id ORDER BY row_id) AS place,
       count(*) OVER (PARTITION BY source, table_id) AS table_rows
FROM ({ROW_TEXT_WIDTHS})
"""

TABLE_ROW_SAMPLE = f"""
SELECT source, table_id, place::INTEGER AS sample_no, row_id, table_rows
FROM ({_NUMBERED_ROWS}) WHERE place <= 1000
"""

TABLE_SIZE_ESTIMATES = f"""
WITH pooled AS (
    SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY row_id, source DESC) AS place
    FROM ({ROW_TEXT_WIDTHS})),
samples AS (
    SELECT table_id, count(*) AS held, count(*) FILTER (place <= 1000) AS taken,
           sum(width) FILTER (place <= 1000) AS chars
    FROM pooled GROUP BY table_id),
inventory AS (
    SELECT *, NOT EXISTS (FROM access_errors e WHERE e.table_id = t.table_id) AS readable
    FROM table_inventory t WHERE table_schema <> 'INFORMATION_SCHEMA')
SELECT table_id, account, table_catalog AS database_name, readable,
       CASE WHEN readable THEN coalesce(taken, 0) END AS sample_rows,
       CASE WHEN readable THEN chars END::BIGINT AS sample_chars,
       CASE WHEN readable THEN coalesce(row_count, held, 0) END AS total_rows,
       (sample_chars::HUGEINT * total_rows // sample_rows)::DECIMAL(38,0) AS estimated_bytes
FROM inventory LEFT JOIN samples USING (table_id)
"""


def build_database_sizes_sql(databases_sql: str) -> str:
    """Build SQL for the text size of each database without access errors.

    ``databases_sql`` must return distinct databases.
    """
    return f"""
SELECT *, {round_double("estimated_bytes::DOUBLE / 1073741824")} AS size_gib
FROM (SELECT account, database_name, count(table_id) AS table_count,
             count(estimated_bytes) AS sized_tables,
             coalesce(sum(estimated_bytes), 0) AS estimated_bytes
      FROM (SELECT * FROM ({databases_sql}) ANTI JOIN access_errors USING (account, database_name))
      LEFT JOIN ({TABLE_SIZE_ESTIMATES}) USING (account, database_name)
      GROUP BY account, database_name)
"""


DATABASE_TEXT_SIZES = build_database_sizes_sql(
    "SELECT DISTINCT account, database_name FROM database_inventory"
)

SAMPLE_ESTIMATE_ERROR = f"""
SELECT source, table_id, table_rows, sum(width)::BIGINT AS exact_chars,
       (sum(width) FILTER (place <= 1000) * table_rows // least(table_rows, 1000))::BIGINT
           AS estimated_chars,
       (estimated_chars - exact_chars) / exact_chars AS relative_error
FROM ({_NUMBERED_ROWS}) GROUP BY source, table_id, table_rows
"""

ADAPTIVE_SAMPLE_SIZING = f"""
WITH samples AS (
    SELECT source, table_id, table_rows, turn, count(*) AS taken, sum(width) AS chars
    FROM (SELECT *, unnest(range(1, 2 + ceil(log2(table_rows))::BIGINT)) AS turn FROM ({_NUMBERED_ROWS}))
    WHERE place <= 125 * (1::BIGINT << (turn - 1))
    GROUP BY ALL),
compared AS (
    SELECT *, lag(taken) OVER turns AS taken_before, lag(chars) OVER turns AS chars_before
    FROM samples WINDOW turns AS (PARTITION BY source, table_id ORDER BY turn))
SELECT source, table_id, table_rows, turn::INTEGER AS rounds, taken AS sample_rows,
       chars / taken AS mean_width, (chars * table_rows // taken)::BIGINT AS estimated_chars
FROM compared
WHERE taken = table_rows
   OR 100 * abs(chars * taken_before - chars_before * taken) <= chars_before * taken
QUALIFY row_number() OVER (PARTITION BY source, table_id ORDER BY turn) = 1
"""

COLUMN_TEXT_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, table_id, '{column}' AS column_name,
               count(*) FILTER ({column} IS NULL) AS null_count,
               sum({_json_length(column)})::BIGINT AS total_chars, max({_json_length(column)}) AS max_chars
        FROM {source} GROUP BY table_id"""
    for source, columns in _PAYLOAD_COLUMNS.items()
    for column in columns
)

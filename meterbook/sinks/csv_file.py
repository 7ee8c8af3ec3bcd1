"""Write and read a single sorted CSV file with a header row.

Executors sort and serialize the rows in parallel. The part files are then concatenated and
atomically renamed over the previous file, so readers never see a partially written report.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.columns import evaluate_once
from meterbook.operators.frames import union_by_name
from meterbook.operators.ranking import ranked
from meterbook.sinks.files import HadoopPath, ManagedFolder, publish_parts
from meterbook.sources.schemas import Schema, to_ddl

# RFC 4180 quoting with whitespace preserved. A null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_file(
    df: DataFrame,
    target: HadoopPath,
    order_by: Sequence[str],
    header_aliases: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to the file ``target``, sorted by ``order_by``.

    ``header_aliases`` maps column names to header text. Unmapped columns keep their own name.
    """
    header = io.StringIO()
    header_names = [(header_aliases or {}).get(name, name) for name in df.columns]
    csv.writer(header, lineterminator="\n").writerow(header_names)
    with ManagedFolder(target.parent, "_staging") as staging:
        df.orderBy(*order_by).write.options(**_CSV_OPTIONS).csv(
            staging.path, lineSep="\n"
        )
        (staging / "_header").write_text(header.getvalue())
        publish_parts(staging, target, first=staging / "_header")


def read_csv_file(source: HadoopPath, schema: Schema) -> DataFrame:
    """Read ``write_csv_file`` output in parallel, distinguishing nulls from empty strings.

    A multiline record starts and ends on lines with an odd number of quotes, so a running count of
    those lines identifies the lines of each record, regardless of input split boundaries.
    """
    line = F.col("value")
    odd_line_count = F.col("running_total")
    has_odd_quotes = F.col("odd") == 1
    lines_df = source.spark.read.text(source.path, lineSep="\n").select(
        line,
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"),
        (F.regexp_count(line, F.lit('"')) % 2).alias("odd"),
    )
    ranked_df = ranked(lines_df, [], ["split", "number"], amount="odd")
    is_multiline = has_odd_quotes | (odd_line_count % 2 == 1)
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", line)))["value"]
    multiline_df = (
        ranked_df.filter(is_multiline)
        .groupBy(F.shiftright(odd_line_count + 1, 1))
        .agg(
            F.min("position").alias("position"),
            F.array_join(sorted_lines, "\n").alias("value"),
        )
    )
    records_df = union_by_name([ranked_df.filter(~is_multiline), multiline_df]).filter(
        F.col("position") > 1
    )
    # The parser converts nullValue to null even when it is quoted. An unquoted empty field is
    # always null, so a sentinel that never occurs in the data preserves "" as an empty string.
    options = {**_CSV_OPTIONS, "nullValue": uuid4().hex, "mode": "FAILFAST"}
    return records_df.select(
        evaluate_once(F.from_csv(line, to_ddl(schema), options)).alias("row")
    ).select("row.*")

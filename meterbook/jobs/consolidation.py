"""Write per-account reports and consolidate them into a single indexed CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterbook.jobs.cost_report import write_report
from meterbook.operators.frames import union_by_name
from meterbook.operators.report import INDEXED_REPORT_SCHEMA, REPORT_SCHEMA
from meterbook.sinks.csv_file import read_csv_file
from meterbook.sinks.files import HadoopPath
from meterbook.sources.account_folders import account_folder, read_account_folders


def write_account_reports(
    report_df: DataFrame, account_config: DataFrame, output_dir: HadoopPath
) -> None:
    """Write the report partitioned by account to ``output_dir``, which must not already exist.

    Configured accounts with no rows get an empty partition directory, which distinguishes "nothing
    to bill" from "never ran".
    """
    report_df.write.partitionBy("account").parquet(output_dir.path)
    written_accounts_df = (
        read_account_folders(output_dir, REPORT_SCHEMA).select("account").distinct()
    )
    for (account,) in (
        account_config.select("account")
        .join(written_accounts_df, "account", "anti")
        .collect()
    ):
        account_folder(output_dir, account).make_folder()


def consolidate_reports(
    report_dirs: Sequence[HadoopPath], output_path: HadoopPath
) -> DataFrame:
    """Union the account reports in ``report_dirs`` by column name, and return the written report.

    The directories may come from separate runs. All rows are kept, and empty reports add no rows.
    """
    report_df = union_by_name(
        read_account_folders(report_dir, REPORT_SCHEMA) for report_dir in report_dirs
    )
    write_report(report_df, output_path, indexed=True)
    return read_csv_file(output_path, INDEXED_REPORT_SCHEMA)

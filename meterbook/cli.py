"""Usage and cost analytics for cloud data-warehouse accounts."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterbook import settings as defaults
from meterbook.jobs import ingest, ratio_exchange
from meterbook.jobs.account_load import with_account_folders
from meterbook.jobs.cost_history import backfill_costs
from meterbook.jobs.cost_report import REPORT_FILE, RUN_FILE, run_cost_report
from meterbook.jobs.daily_credits import DailyCreditsTable
from meterbook.jobs.extract import EXTRACTED_TABLES, extract_usage
from meterbook.jobs.ratio_refresh import SKIPPED_FILE, RatioRefresh
from meterbook.jobs.rebilling import BilledUsage
from meterbook.jobs.run_records import ReportHistory
from meterbook.jobs.table_sizing import size_stored_tables
from meterbook.operators.report import INDEXED_REPORT_SCHEMA
from meterbook.plans.catalog import get_all_queries
from meterbook.session import build_session
from meterbook.settings import Prices, RunSettings, parse_date, utc_today
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.ratio_store import RatioStore
from meterbook.sinks.versioned import VersionedTable
from meterbook.sources import catalog
from meterbook.sources.inputs import Inputs
from meterbook.sources.ratio_files import read_ratio_files
from meterbook.sources.ratio_folder import FILE_PATTERN, RatioFolder
from meterbook.sources.remote import AccountConnectionConfig
from meterbook.streaming import metering, spend, storage
from meterbook.streaming.job import read_feed_stream

Command = Callable[[SparkSession, argparse.Namespace], None]

STREAMING_JOBS = {
    "landing": metering.MeteringLanding,
    "daily-credits": metering.DailyWarehouseCredits,
    "dedup": metering.MeteringDedup,
    "rolling-credits": metering.RollingAccountCredits,
    "latest-storage": storage.LatestStorage,
    "month-cost": spend.MonthToDateCost,
    "budget-alerts": spend.BudgetAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, validating its settings before starting Spark."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "run_date" in args:
        try:
            args.settings = _settings(args)
            args.settings.period()
        except ValueError as error:
            parser.error(str(error))
    if args.command is _run_report and not (args.csv or args.history):
        parser.error("--no-csv needs --history, or the report would be saved nowhere")
    if args.command is _import_ratios and args.pattern and not args.input:
        parser.error("--pattern needs --input, to find each file's account")
    args.command(build_session(args.master), args)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute missing database expansion ratios and write the cost report."""
    inputs = _inputs(spark, args)
    period = args.settings.period()
    history = ReportHistory(HadoopPath(spark, args.history)) if args.history else None
    output_options = args.indexed, dict(args.heading), history, args.csv
    report_df = run_cost_report(
        inputs,
        args.settings,
        _open_ratio_store(spark, args),
        args.output,
        *output_options,
    )
    output_files = [REPORT_FILE] * args.csv + [SKIPPED_FILE, RUN_FILE]
    print(f"{period.start} to {period.end}: {report_df.count()} databases")
    print(f"wrote {', '.join(output_files)} to {args.output}")


def _refresh_ratios(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute missing database expansion ratios without writing a report."""
    store = _open_ratio_store(spark, args)
    refresh_job = RatioRefresh(_inputs(spark, args), args.settings)
    ratios_df = refresh_job.run(store, args.output, args.instalments)
    print(
        f"saved {ratios_df.filter('is_new').count()} new ratios as version {store.version}"
    )


def _import_ratios(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import missing ratios into the store from JSON files, flat or in FILES/account=<name>/."""
    store = RatioStore(spark, args.ratios)
    source_dir = HadoopPath(spark, args.files)
    if args.pattern is None:
        ratio_files = read_ratio_files(source_dir)
    else:
        account_config = Inputs.from_folder(spark, args.input).account_config
        ratio_files = RatioFolder(source_dir, account_config, args.pattern).read()
    ratio_exchange.migrate_ratio_files(
        ratio_files, store, HadoopPath(spark, args.quarantine)
    )
    print(f"version {store.version} holds {store.read().count()} ratios")


def _export_ratios(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the stored ratios as one JSON file per configured account."""
    account_config = _inputs(spark, args).account_config
    output_dir = HadoopPath(spark, args.output)
    ratio_exchange.export_ratio_files(
        _open_ratio_store(spark, args).read(), account_config, output_dir, args.pattern
    )


def _refresh_ratio_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add missing databases to the JSON ratio files in the flat directory OUTPUT."""
    inputs = _inputs(spark, args)
    quarantine_dir = HadoopPath(spark, args.quarantine)
    ratio_folder = RatioFolder(
        HadoopPath(spark, args.output), inputs.account_config, args.pattern
    )
    ratios_df = ratio_exchange.refresh_ratio_folder(
        inputs, args.settings, ratio_folder, quarantine_dir
    )
    print(f"added {ratios_df.filter('is_new').count()} ratios")


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract inventories and usage from each account's SQL service."""
    entries = json.loads(HadoopPath(spark, args.services).read_text())
    connection_configs = [AccountConnectionConfig(**entry) for entry in entries]
    status_df = extract_usage(
        connection_configs, args.settings, HadoopPath(spark, args.output)
    )
    status_df.show(len(connection_configs), truncate=False)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw export lines into usage tables and quarantine invalid records."""
    lines_df = _inputs(spark, args).export_lines
    output_dir = HadoopPath(spark, args.output)
    loaders = {
        "storage_usage": ingest.ingest_storage,
        "warehouse_metering": ingest.ingest_metering,
    }
    for table, loader in loaders.items():
        result_df = loader(
            lines_df, output_dir / f"{table}.parquet", output_dir / "quarantine" / table
        )
        counts = dict(result_df.groupBy("accepted").count().collect())
        print(
            f"{table}: {counts.get(True, 0)} loaded, {counts.get(False, 0)} quarantined"
        )


def _restate_storage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the storage export lines into the day-partitioned history in OUTPUT."""
    history = ingest.storage_history(HadoopPath(spark, args.output))
    ingest.restate_storage(history, _inputs(spark, args).export_lines)


def _merge_credits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge new metering data into the daily warehouse credits table."""
    table = DailyCreditsTable(HadoopPath(spark, args.output))
    file_count = table.merge(
        _inputs(spark, args).warehouse_metering, args.loaded_before
    )
    print(f"run {table.runs} merged {file_count} metering files")


def _run_rebill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge export lines into the usage and bill tables in OUTPUT, initialized from the input."""
    inputs = _inputs(spark, args)
    usage = BilledUsage(
        HadoopPath(spark, args.output), Prices(args.credit_price, args.storage_price)
    )
    usage.start_from(inputs.storage_usage, inputs.warehouse_metering)
    print("corrected months:", *usage.load(inputs.export_lines) or ["none"])


def _list_superseded_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded directories of a running-totals table that readers no longer need."""
    for superseded_dir in VersionedTable(
        HadoopPath(spark, args.table), {}
    ).superseded():
        print(superseded_dir.path)


def _backfill_costs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the cost history for completed months."""
    inputs = _inputs(spark, args)
    settings = args.settings
    usage_dfs = (inputs.storage_usage, inputs.warehouse_metering)
    output_dir = HadoopPath(spark, args.output)
    month_range = {"first_month": args.first_month, "last_month": args.last_month}
    backfill_costs(
        *usage_dfs, output_dir, settings.run_date, prices=settings.prices, **month_range
    )


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in INBOX/<usage table>/."""
    job = STREAMING_JOBS[args.job](HadoopPath(spark, args.output))
    streams = [
        read_feed_stream(HadoopPath(spark, args.inbox) / feed, feed)
        for feed in job.feeds
    ]
    if args.every is None:
        job.catch_up(*streams)
        job.result().show(truncate=False)
    else:
        job.start(*streams, processingTime=args.every)
        spark.streams.awaitAnyTermination()


def _size_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Estimate the text size of the tables in Spark's catalog."""
    databases = args.databases or catalog.list_databases(spark)
    tables = [
        table
        for database in databases
        for table in catalog.list_tables(spark, database)
    ]
    _show_or_write(size_stored_tables(spark, tables, repeatable=False), args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    _show_or_write(get_all_queries()[args.name](spark, args.input), args.output)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output_path)


def _inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    inputs = Inputs.from_folder(spark, args.input, args.format)
    if args.extract is None:
        return inputs
    return with_account_folders(
        inputs, HadoopPath(spark, args.extract), EXTRACTED_TABLES
    )


def _open_ratio_store(spark: SparkSession, args: argparse.Namespace) -> RatioStore:
    inherited_df = _inputs(spark, args).ratio_cache if args.inherit_ratios else None
    return RatioStore(spark, args.ratios, inherited_df)


def _settings(args: argparse.Namespace) -> RunSettings:
    """Build run settings from the command's options, using defaults for the remaining fields."""
    overrides = {
        f.name: getattr(args, f.name) for f in fields(RunSettings) if f.name in args
    }
    if not any(overrides.get(name) for name in ("period_mode", "date_from", "date_to")):
        overrides["period_mode"] = defaults.MONTHLY
    if "credit_price" in args:
        overrides["prices"] = Prices(args.credit_price, args.storage_price)
    return RunSettings(**overrides)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    sizing_options = (
        _add_folder_options,
        _add_store_options,
        _add_run_date_option,
        _add_sizing_options,
    )
    report_parser = add_command(
        "report", _run_report, *sizing_options, _add_period_options, _add_price_options
    )
    report_parser.add_argument(
        "--indexed", action="store_true", help="add the untitled index column"
    )
    report_parser.add_argument(
        "--selected-only", action="store_true", help="report the selection only"
    )
    report_parser.add_argument(
        "--heading",
        type=_parse_heading,
        action="append",
        default=[],
        help="COLUMN=TITLE in the CSV",
    )
    report_parser.add_argument(
        "--history", help="also keep the report and its record as tables here"
    )
    report_parser.add_argument(
        "--no-csv", dest="csv", action="store_false", help="write the tables only"
    )

    refresh_parser = add_command("refresh-ratios", _refresh_ratios, *sizing_options)
    refresh_parser.add_argument(
        "--instalments", type=int, default=1, help="how often progress is saved"
    )

    import_parser = add_command("import-ratios", _import_ratios)
    import_parser.add_argument(
        "--files", required=True, help="folder of the JSON files"
    )
    import_parser.add_argument(
        "--ratios", required=True, help="folder of the ratio store"
    )
    import_parser.add_argument(
        "--quarantine", required=True, help="table for the unreadable files"
    )
    import_parser.add_argument(
        "--pattern", help="name of flat files, with {label} for <Env>_<Region>"
    )
    import_parser.add_argument(
        "--input", help="folder with the account_config for flat files"
    )

    export_parser = add_command(
        "export-ratios", _export_ratios, _add_folder_options, _add_store_options
    )
    export_parser.add_argument(
        "--pattern", help="name of flat files, with {label} for <Env>_<Region>"
    )

    ratio_folder_parser = add_command(
        "refresh-ratio-folder",
        _refresh_ratio_folder,
        _add_folder_options,
        _add_run_date_option,
    )
    ratio_folder_parser.add_argument(
        "--pattern", default=FILE_PATTERN, help="by default, %(default)s"
    )
    ratio_folder_parser.add_argument(
        "--quarantine", required=True, help="table for the unreadable files"
    )

    extract_parser = add_command(
        "extract", _run_extract, _add_run_date_option, _add_period_options
    )
    extract_parser.add_argument(
        "--services", required=True, help="JSON list of account, url, namespace"
    )
    extract_parser.add_argument(
        "--output", required=True, help="new folder for the tables"
    )

    add_command("ingest", _run_ingest, _add_folder_options)
    add_command("restate-storage", _restate_storage, _add_folder_options)

    merge_parser = add_command("merge-credits", _merge_credits, _add_folder_options)
    merge_parser.add_argument(
        "--loaded-before", type=datetime.fromisoformat, help="leave later arrivals"
    )

    backfill_parser = add_command(
        "backfill-costs",
        _backfill_costs,
        _add_folder_options,
        _add_run_date_option,
        _add_price_options,
    )
    backfill_parser.add_argument(
        "--first-month", type=parse_date, help="a day of the first month to price"
    )
    backfill_parser.add_argument(
        "--last-month", type=parse_date, help="a day of the last month to price"
    )

    add_command("rebill", _run_rebill, _add_folder_options, _add_price_options)
    add_command("superseded", _list_superseded_folders).add_argument(
        "table", help="folder of the table"
    )

    stream_parser = add_command("stream", _run_streaming_job)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which usage files arrive"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for the job's tables and progress"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    size_parser = add_command("size-tables", _size_tables)
    size_parser.add_argument("databases", nargs="*", help="by default, all databases")
    size_parser.add_argument(
        "--output", help="new Parquet folder; by default the first rows are shown"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--input", required=True, help="folder of the Parquet input tables"
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder; by default the first rows are shown"
    )
    return parser


def _parse_heading(text: str) -> tuple[str, str]:
    column, separator, title = text.partition("=")
    if not separator or column not in INDEXED_REPORT_SCHEMA:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(INDEXED_REPORT_SCHEMA)}, then ="
        )
    return column, title


def _add_folder_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--format", default="parquet", help="file format of the input tables"
    )
    parser.add_argument(
        "--extract", help="take inventories and usage from this extract instead"
    )
    parser.add_argument("--output", required=True, help="folder for the results")


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--ratios", required=True, help="folder of the ratio store")
    parser.add_argument(
        "--inherit-ratios",
        action="store_true",
        help="start a new store from the ratio_cache table",
    )


def _add_run_date_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-date", type=parse_date, default=utc_today(), help="by default, today"
    )


def _add_period_options(parser: argparse.ArgumentParser) -> None:
    add_argument = parser.add_argument
    add_argument(
        "--period",
        dest="period_mode",
        help="M for last month (the default) or W for last week",
    )
    add_argument(
        "--date-from", help="first day of an explicit period, as year-month-day"
    )
    add_argument("--date-to", help="last day of an explicit period, as year-month-day")


def _add_price_options(parser: argparse.ArgumentParser) -> None:
    prices = defaults.LIST_PRICES
    parser.add_argument(
        "--credit-price", type=float, default=prices.credit, help="per credit"
    )
    parser.add_argument(
        "--storage-price", type=float, default=prices.storage, help="per 1000 GiB"
    )


def _add_sizing_options(parser: argparse.ArgumentParser) -> None:
    add_argument = parser.add_argument
    add_argument("--account", help="run for this account only")
    add_argument(
        "--listed-databases",
        dest="all_databases",
        action="store_false",
        help="size lists only",
    )
    add_argument(
        "--exclude",
        dest="excluded_databases",
        nargs="*",
        default=defaults.SYSTEM_DATABASES,
        help="databases of the inventory that are never sized",
    )
    add_argument(
        "--sample-rows",
        type=int,
        default=defaults.SAMPLE_ROWS,
        help="rows measured per table",
    )
    add_argument(
        "--rebuild-ratios", action="store_true", help="size every database again"
    )
    add_argument(
        "--require-snapshot",
        action="store_true",
        help="save no ratio without measured storage",
    )

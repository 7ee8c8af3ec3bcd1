"""Tests for CLI commands that maintain tables, run in sequence as a scheduler would."""

import json

import pytest

from meterbook.cli import main
from meterbook.jobs.daily_credits import DailyCreditsTable
from tests.compare import collect_sorted_rows
from tests.tables import (
    GIB,
    at,
    day,
    metered,
    make_storage_row,
    write_table,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(args))
        return capsys.readouterr().out

    return run_cli


def test_pipeline_builds_usage_credits_and_costs_from_raw_exports(spark, run, tmp_path):
    interval = {
        "start_time": "2024-01-05 10:00:00",
        "warehouse_name": "SPM_X",
        "credits_used": "5",
    }
    lines = [
        ("storage", f"2024-01-05,X,{31_000 * GIB},0"),
        ("storage", ""),
        ("metering", json.dumps(interval)),
    ]
    export_rows = [
        (n, "A", feed, at("2024-01-06"), line) for n, (feed, line) in enumerate(lines)
    ]
    raw_dir = write_tables(tmp_path / "raw", export_lines=export_rows)
    usage_dir = tmp_path / "usage"

    assert run(
        "ingest", f"--input={raw_dir}", f"--output={usage_dir}"
    ).splitlines() == [
        "storage_usage: 1 loaded, 1 quarantined",
        "warehouse_metering: 1 loaded, 0 quarantined",
    ]
    merge_output = run(
        "merge-credits", f"--input={usage_dir}", f"--output={tmp_path}/credits"
    )
    assert "run 1 merged 1 metering files" in merge_output

    run(
        "backfill-costs",
        f"--input={usage_dir}",
        f"--output={tmp_path}/costs",
        "--credit-price=2",
    )
    costs_df = spark.read.parquet(f"{tmp_path}/costs").select("month_start", "cost")
    assert collect_sorted_rows(costs_df) == [(day("2024-01-01"), 33)]

    run(
        "restate-storage",
        f"--input={raw_dir}",
        f"--output={tmp_path}/storage_usage.parquet",
    )
    assert "|1000.00" in run("query", "average_daily_storage", f"--input={tmp_path}")


def make_metering_export_line(line_id, account, exported_at):
    interval = {
        "start_time": "2024-01-05 10:00:00",
        "warehouse_name": "SPM_X",
        "credits_used": "5",
    }
    return line_id, account, "metering", at(exported_at), json.dumps(interval)


def test_out_of_order_and_same_timestamp_exports_are_all_merged(run, folder, tmp_path):
    for i, (account, hour) in enumerate(
        [("A", "08"), ("B", "07"), ("B", "08"), ("B", "06")]
    ):
        lines = [make_metering_export_line(i, account, f"2024-01-06 {hour}:00")]
        raw_dir = write_tables(tmp_path / f"raw{i}", export_lines=lines)
        run("ingest", f"--input={raw_dir}", f"--output={tmp_path}/usage")
        merge_output = run(
            "merge-credits", f"--input={tmp_path}/usage", f"--output={tmp_path}/credits"
        )
        assert "merged 1 metering files" in merge_output
    totals_df = (
        DailyCreditsTable(folder / "credits").read().select("account", "credits")
    )
    assert collect_sorted_rows(totals_df) == [("A", 5), ("B", 15)]
    superseded_paths = run("superseded", f"{tmp_path}/credits").split()
    assert [path.rpartition("/")[2][:2] for path in superseded_paths] == ["v1", "v2"]


def test_rebill_is_idempotent(spark, run, tmp_path):
    storage_rows = [
        make_storage_row("X", "2023-12-05", 0),
        make_storage_row("X", "2024-01-05", 0),
    ]
    lines = [make_metering_export_line(1, "A", "2024-02-13")]
    raw_dir = write_tables(
        tmp_path / "raw", storage_usage=storage_rows, export_lines=lines
    )
    for expected_months in ("2024-01-01", "none"):
        stdout = run(
            "rebill",
            f"--input={raw_dir}",
            f"--output={tmp_path}/billed",
            "--credit-price=2",
        )
        assert stdout == f"corrected months: {expected_months}\n"
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/billed/bills").select("cost")
    ) == [(0,), (10,)]


def test_streaming_job_processes_available_files(run, tmp_path):
    input_path = tmp_path / "warehouse_metering" / "first.parquet"
    write_table(
        input_path, "warehouse_metering", [metered("APP_SPM_ACME", "2024-01-20", 100)]
    )
    stdout = run(
        "stream", "budget-alerts", f"--inbox={tmp_path}", f"--output={tmp_path}/job"
    )
    assert "|ACME    |2024-01-01 |250   |2024-01-20|" in stdout


def test_incomplete_date_range_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "report",
                "--input=in",
                "--output=out",
                "--ratios=ratios",
                "--date-from=2024-01-01",
            ]
        )
    assert "is not written as year-month-day" in capsys.readouterr().err

"""Tests for streaming jobs with late-arriving data, restarts and retried micro-batches."""

import json
import os
from functools import partial
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from meterbook import Inputs
from meterbook.plans import streams_sql
from meterbook.sinks import tables
from meterbook.streaming import metering, spend, storage
from meterbook.streaming.job import STATE_BUCKETS, read_feed_stream
from meterbook.streaming.replay import replay
from tests.compare import assert_matches_sql, plans_run, collect_sorted_rows
from tests.tables import day, list_parquet_files, metered, make_storage_row, write_table


@pytest.fixture
def deliver(folder, tmp_path):
    """Write rows to the input directory, process them with a new job instance, and return it."""

    def run_job(job_type, **rows_by_feed):
        job = job_type(folder / "job")
        for feed in job.feeds:
            input_dir = tmp_path / "inbox" / feed
            write_table(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                feed,
                rows_by_feed.get(feed, []),
            )
        job.catch_up(
            *(read_feed_stream(folder / "inbox" / feed, feed) for feed in job.feeds)
        )
        return job

    return run_job


def delete_last_checkpoint_commits(job_folder):
    """Simulate a crash after a micro-batch writes its output but before its checkpoint commit."""
    for commits_dir in job_folder.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (metering.MeteringLanding, streams_sql.STREAM_METERING_LANDING),
        (metering.DailyWarehouseCredits, streams_sql.STREAM_DAILY_WAREHOUSE_CREDITS),
        (metering.MeteringDedup, streams_sql.STREAM_METERING_DEDUP),
        (metering.RollingAccountCredits, streams_sql.STREAM_ROLLING_ACCOUNT_CREDITS),
        (storage.LatestStorage, streams_sql.STREAM_LATEST_STORAGE),
        (storage.SizingQueue, streams_sql.STREAM_UNCACHED_DATABASES),
        (spend.MonthToDateCost, streams_sql.STREAM_MONTH_COST),
        (spend.BudgetAlerts, streams_sql.STREAM_CREDIT_BUDGET_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_matches_sql_with_out_of_order_data_and_retried_batch(
    spark, awkward_dir, folder, tmp_path, job_type, definition
):
    inputs = Inputs.from_folder(spark, awkward_dir)
    static_dfs = (
        [inputs.account_config, inputs.ratio_cache]
        if job_type is storage.SizingQueue
        else []
    )
    for predicate in ("hash(loaded_at) < 0", "hash(loaded_at) >= 0"):
        delete_last_checkpoint_commits(tmp_path / "job")
        job = job_type(folder / "job", *static_dfs)
        for feed in job.feeds:
            inputs.read(feed).filter(predicate).write.mode("append").parquet(
                (folder / feed).path
            )
        job.catch_up(*(read_feed_stream(folder / feed, feed) for feed in job.feeds))
    assert_matches_sql(job.result(), awkward_dir, definition)


@pytest.mark.parametrize("runs", [1, 3])
@pytest.mark.parametrize("files", [1, 7])
def test_replay_behavior_is_independent_of_file_count(folder, tmp_path, files, runs):
    rows = [
        make_storage_row("DB", "2024-01-02", 2**n, loaded=f"2024-01-1{n}")
        for n in range(7)
    ]
    for file_index in range(files):
        path = tmp_path / "history" / f"{file_index}.parquet"
        write_table(path, "storage_usage", rows[file_index::files])
        # Backdate each file's modification time to a month before the previous file's.
        os.utime(path, (0, path.stat().st_mtime - file_index * 30 * 86400))
    job_factory = partial(storage.LatestStorage, folder / "job")
    result_df = replay({"storage_usage": folder / "history"}, job_factory, runs)

    assert collect_sorted_rows(result_df) == [("A", "DB", day("2024-01-02"), 7, 127)]
    source_logs = sorted(tmp_path.glob("job/checkpoints/*/sources/0/[0-9]"))
    direct_read_counts = [
        log.read_text().count(f"{tmp_path}/history/") for log in source_logs
    ]
    assert direct_read_counts == ([files] if runs == 1 else [0] * runs)


def test_replay_stages_history_with_row_limit_per_file_without_sorting(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 2, raising=False)
    rows = [
        metered("W", "2024-01-02", 1, loaded=f"2024-01-1{n % 3}") for n in range(12)
    ]
    write_table(tmp_path / "history" / "0.parquet", "warehouse_metering", rows)
    job_factory = partial(metering.MeteringLanding, folder / "job")
    with plans_run(spark) as plans:
        result_df = replay({"warehouse_metering": folder / "history"}, job_factory)

    assert collect_sorted_rows(result_df) == [("A", day("2024-01-02"), 12, 0, 12)]
    staging_plans = [plan for plan in plans if "/waiting" in plan]
    assert staging_plans and not any("Sort" in plan for plan in staging_plans)
    source_logs = tmp_path.glob("job/checkpoints/landed/sources/0/[0-9]")
    files = [
        json.loads(line)["path"]
        for log in source_logs
        for line in log.read_text().splitlines()[1:]
    ]
    assert [pq.read_metadata(urlparse(file).path).num_rows for file in files] == [2] * 6


@pytest.mark.parametrize(
    "job_type",
    [
        storage.LatestStorage,
        spend.MonthToDateCost,
        spend.BudgetAlerts,
        metering.MeteringDedup,
    ],
)
def test_micro_batch_is_scanned_once(deliver, folder, tmp_path, job_type):
    rows_by_feed = {
        "storage_usage": [make_storage_row("A_X", "2024-01-02", 1)] * 5,
        "warehouse_metering": [metered("A_SPM_X", "2024-01-02", 1)] * 5,
    }
    job = deliver(job_type, **rows_by_feed)
    for feed in job.feeds:
        write_table(
            tmp_path / "inbox" / feed / "more.parquet", feed, rows_by_feed[feed]
        )
    streams = (read_feed_stream(folder / "inbox" / feed, feed) for feed in job.feeds)
    (query,) = job.start(*streams, availableNow=True)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 5 * len(job.feeds)


@pytest.mark.parametrize("job_type", [storage.LatestStorage, spend.MonthToDateCost])
def test_single_row_batch_rewrites_one_state_file(deliver, tmp_path, job_type):
    job = deliver(
        job_type,
        storage_usage=[make_storage_row(f"DB{n}", "2024-01-02", 1) for n in range(200)],
    )
    state_files_before = set(job.result().inputFiles())
    all_files_before = list_parquet_files(tmp_path / "job")
    job = deliver(job_type, storage_usage=[make_storage_row("DB7", "2024-01-03", 1)])
    assert (
        len(state_files_before) == STATE_BUCKETS
        and len(state_files_before - set(job.result().inputFiles())) == 1
    )
    assert len(list_parquet_files(tmp_path / "job") - all_files_before) == 1
    assert job.result().count() == 200


def test_restart_with_different_bucket_count_keeps_existing_bucketing(deliver):
    rows = [make_storage_row(f"DB{n}", "2024-01-02", 1) for n in range(20)]
    deliver(partial(storage.LatestStorage, buckets=3), storage_usage=rows)
    job = deliver(partial(storage.LatestStorage, buckets=5), storage_usage=rows[:1])
    assert collect_sorted_rows(job.result().groupBy("row_total").count()) == [
        (1, 19),
        (2, 1),
    ]


def test_rows_over_three_days_late_are_routed_to_late_data_table(deliver):
    on_time_row = metered("W", "2024-01-01 10:00", 1, loaded="2024-01-04 10:00:00")
    late_row = metered("W", "2024-01-01 10:00", 2, loaded="2024-01-04 10:00:01")
    job = deliver(
        metering.DailyWarehouseCredits, warehouse_metering=[on_time_row, late_row]
    )
    assert collect_sorted_rows(job.result()) == [("A", "W", day("2024-01-01"), 1, 1)]
    assert collect_sorted_rows(job.too_late.read()) == [late_row]


def test_late_row_updates_alert_date_without_duplicating_alert(deliver):
    def ingest_and_collect_alerts(start_time):
        job = deliver(
            spend.BudgetAlerts, warehouse_metering=[metered("A_SPM_X", start_time, 100)]
        )
        return collect_sorted_rows(job.result().select("budget", "reached_on"))

    assert ingest_and_collect_alerts("2024-01-20") == [(250, day("2024-01-20"))]
    assert ingest_and_collect_alerts("2024-01-05") == [(250, day("2024-01-05"))]


def test_daily_totals_respect_row_limit_per_file(deliver, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 2, raising=False)
    rows = [metered("A_SPM_X", f"2024-01-0{n}", 10) for n in range(1, 7)]
    deliver(spend.BudgetAlerts, warehouse_metering=rows)
    job = deliver(spend.BudgetAlerts, warehouse_metering=rows)
    files = job.daily.read().inputFiles()
    assert [pq.read_metadata(urlparse(file).path).num_rows for file in files] == [2] * 3
    assert collect_sorted_rows(job.result()) == [
        ("X", day("2024-01-01"), 250, day("2024-01-04"))
    ]


def test_credits_are_buffered_until_matching_storage_row_arrives(deliver):
    job = deliver(
        spend.MonthToDateCost, warehouse_metering=[metered("A_INT_X", "2024-02-03", 25)]
    )
    assert job.result().count() == 0
    job = deliver(
        spend.MonthToDateCost,
        storage_usage=[make_storage_row("A_X", "2024-02-01", 29_000)],
    )
    assert collect_sorted_rows(job.result()) == [
        (day("2024-02-01"), "A", "A_X", 1000, 0, 25, 111)
    ]


def test_running_query_processes_new_files_on_arrival(folder, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = storage.LatestStorage(folder / "job")
    (query,) = job.start(read_feed_stream(folder / "inbox", "storage_usage"))
    try:
        for file_index, usage_date in enumerate(
            ["2024-01-02", "2024-01-01", "2024-01-02"]
        ):
            write_table(
                tmp_path / "next.parquet",
                "storage_usage",
                [make_storage_row("DB", usage_date, 1.5)],
            )
            (tmp_path / "next.parquet").rename(
                tmp_path / "inbox" / f"{file_index}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [("A", "DB", day("2024-01-02"), 2, 3)]

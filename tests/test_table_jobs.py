"""Tests that table maintenance jobs are idempotent and do not rewrite unchanged partitions."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterbook import Inputs, RatioStore
from meterbook.jobs import ingest, ratio_exchange
from meterbook.jobs.account_load import record_load_status, with_account_folders
from meterbook.jobs.cost_history import backfill_costs
from meterbook.jobs.daily_credits import DailyCreditsTable
from meterbook.jobs.rebilling import BilledUsage
from meterbook.plans import MONTHLY_RUN_SETTINGS, feeds
from tests.compare import collect_sorted_rows
from tests.tables import (
    GIB,
    at,
    day,
    list_parquet_files,
    metered,
    make_storage_row,
    write_table,
    write_tables,
)


def make_export_rows(*lines, feed="storage", first_id=0, exported="2024-02-13"):
    return [
        (first_id + offset, "A", feed, at(exported), line)
        for offset, line in enumerate(lines)
    ]


def test_malformed_lines_are_quarantined_with_raw_text_and_reason(inputs_of, folder):
    # The malformed lines are synthetic test data.
    expected_reasons = {
        None: "empty_line",
        '2024-02-06,D"B,1,2': "misplaced_quote",
        "2024-02-06,DB": "wrong_field_count",
        "DAY,NAME,BYTES,FAILSAFE": "bad_usage_date",
        "2024-02-06,,1,2": "missing_database_name",
        "2024-02-06,DB,1,-2": "bad_byte_count",
    }
    lines_df = inputs_of(
        export_lines=make_export_rows(*expected_reasons, "2024-02-06,DB,1,")
    ).export_lines
    result_df = ingest.ingest_storage(lines_df, folder / "loaded", folder / "bad")
    assert (
        dict(result_df.filter("not accepted").select("raw_line", "reason").collect())
        == expected_reasons
    )
    assert [partition.name for partition in (folder / "loaded").children()] == [
        "usage_date=2024-02-06"
    ]


@pytest.mark.parametrize("load", [ingest.ingest_storage, ingest.ingest_metering])
def test_reingestion_appends_only_missing_lines(spark, awkward_dir, folder, load):
    lines_df = Inputs.from_folder(spark, awkward_dir).export_lines
    full_load_rows = collect_sorted_rows(
        load(lines_df, folder / "whole", folder / "whole_bad")
    )
    load(lines_df.filter("line_id < 50"), folder / "loaded", folder / "bad")
    for _ in range(2):
        assert (
            collect_sorted_rows(load(lines_df, folder / "loaded", folder / "bad"))
            == full_load_rows
        )


def test_restatement_rewrites_only_changed_partitions(inputs_of, folder, tmp_path):
    unchanged_rows = [
        make_storage_row("DB", "2024-02-05", 1),
        *[make_storage_row("OTHER", "2024-02-06", 2)] * 2,
    ]
    lines = make_export_rows(
        f"2024-02-06,DB,{4 * GIB},", f"2024-02-06,DB,{5 * GIB},", "2024-02-05,DB,x,0"
    )
    lines += make_export_rows(
        f"2024-02-06,DB,{6 * GIB},0",
        "2024-02-07,DB,0,0",
        first_id=9,
        exported="2024-02-12",
    )
    inputs = inputs_of(
        storage_usage=unchanged_rows + [make_storage_row("DB", "2024-02-06", 3)] * 2,
        export_lines=lines,
    )
    history = ingest.storage_history(folder)
    history.append(inputs.storage_usage)
    original_files = list_parquet_files(tmp_path)

    ingest.restate_storage(history, inputs.export_lines)
    restated_files = list_parquet_files(tmp_path)
    assert collect_sorted_rows(history.read()) == [
        unchanged_rows[0],
        make_storage_row("DB", "2024-02-06", 5, None, loaded="2024-02-13"),
        *unchanged_rows[1:],
        make_storage_row("DB", "2024-02-07", 0, loaded="2024-02-12"),
    ]
    assert {path.parent.name for path in original_files & restated_files} == {
        "usage_date=2024-02-05"
    }

    ingest.restate_storage(history, inputs.export_lines)
    assert list_parquet_files(tmp_path) == restated_files


def test_daily_credits_merge_is_idempotent_across_reruns_and_failures(
    inputs_of, folder
):
    rows = [
        metered("W", "2023-12-04 10:00", 1),
        metered("W", "2024-01-10 10:00", 2),
        metered("W", "2024-01-10 11:00", None, loaded="2024-01-20"),
        metered("W", "2024-01-21 10:00", "0.000000001"),
    ]
    metering_df = inputs_of(warehouse_metering=rows).warehouse_metering
    for cutoff in ("2024-01-20", "2024-01-20", "2024-01-15"):
        DailyCreditsTable(folder).merge(metering_df, at(cutoff))
    failing_df = metering_df.withColumn(
        "credits_used", F.raise_error("stopped").cast("decimal(38,9)")
    )
    with pytest.raises(Exception, match="stopped"):
        DailyCreditsTable(folder).merge(failing_df)
    for _ in range(2):
        DailyCreditsTable(folder).merge(metering_df)

    totals_df = DailyCreditsTable(folder).read(since_run=4)
    assert collect_sorted_rows(totals_df.drop("account", "warehouse_name")) == [
        (day("2023-12-04"), 1, 1, "kept"),
        (day("2024-01-10"), 2, 2, "updated"),
        (day("2024-01-21"), 1, Decimal("0.000000001"), "inserted"),
    ]
    assert [
        "2023-12-04" in path for path in totals_df.inputFiles() if "/v1-" in path
    ] == [True]


def test_incremental_merge_without_new_data_preserves_all_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, warehouse_metering=[metered("W", "2024-01-10", 2)]
    )
    merged_df = feeds.daily_credits_incremental_merge(spark, input_dir)
    assert collect_sorted_rows(merged_df) == [
        ("A", "W", day("2024-01-10"), 1, 2, "kept")
    ]


def test_merge_scans_new_files_once_and_skips_processed_files(spark, folder, tmp_path):
    def write_and_merge(file_name, credits):
        rows = [metered("W", "2024-01-10", amount) for amount in credits]
        write_table(
            tmp_path / "warehouse_metering.parquet" / file_name,
            "warehouse_metering",
            rows,
        )
        rows_scanned = spark.sparkContext.accumulator(0)
        counting_udf = F.udf(
            lambda amount: rows_scanned.add(1) or amount, "decimal(38,9)"
        )
        metering_df = Inputs.from_folder(spark, folder.path).warehouse_metering
        table = DailyCreditsTable(folder / "credits")
        table.merge(
            metering_df.withColumn("credits_used", counting_udf("credits_used"))
        )
        return rows_scanned.value, table.read().first().credits

    assert write_and_merge("first.parquet", [1, 2]) == (2, 3)
    # Corrupt the file without changing its size, so only reading it would detect the change.
    first_file = tmp_path / "warehouse_metering.parquet" / "first.parquet"
    first_file.write_bytes(b"?" * first_file.stat().st_size)
    assert write_and_merge("second.parquet", [4]) == (1, 7)
    with pytest.raises(ValueError, match="has changed"):
        write_and_merge("second.parquet", [4, 8, 16])


def test_unparseable_credits_are_rejected_but_missing_credits_are_accepted(
    inputs_of, folder
):
    # The lines are synthetic test data.
    prefix = '{"start_time":"2024-02-11 00:00:00","warehouse_name":"W"'
    suffixes = [
        "}",
        ',"credits_used":null}',
        ',"credits_used":{"a":1,"a":2}}',
        ',"credits_used":[]}',
    ]
    inputs = inputs_of(
        export_lines=make_export_rows(
            *(prefix + suffix for suffix in suffixes), feed="metering"
        )
    )
    result_df = ingest.ingest_metering(
        inputs.export_lines, folder / "loaded", folder / "bad"
    )
    expected_reasons = [None, None, "bad_credits", "bad_credits"]
    assert collect_sorted_rows(result_df.select("line_id", "reason")) == list(
        enumerate(expected_reasons)
    )


def test_rebilling_is_order_independent_and_preserves_unaffected_months(
    inputs_of, folder, tmp_path
):
    metering_record = {
        "start_time": "2024-02-11 00:00:00",
        "warehouse_name": "INT_X",
        "credits_used": "5",
    }
    newer_batch = make_export_rows(
        f"2024-02-06,X,{29_000 * GIB},0", f"2024-01-06,X,{31 * GIB},0", "bad"
    )
    older_batch = make_export_rows(
        "2024-02-06,X,0,0", first_id=10, exported="2024-02-12"
    )
    older_batch += make_export_rows(
        *[json.dumps(metering_record)] * 2, feed="metering", first_id=20
    )
    inputs = inputs_of(
        storage_usage=[
            make_storage_row("X", "2024-01-06", 31),
            make_storage_row("X", "2024-02-06", 1),
        ]
    )
    for scenario, batches in {
        "in_order": [older_batch, newer_batch],
        "late": [newer_batch, older_batch, newer_batch],
    }.items():
        usage = BilledUsage(folder / scenario)
        usage.start_from(inputs.storage_usage, inputs.warehouse_metering)
        january_files = list_parquet_files(
            tmp_path / scenario / "bills" / "month_start=2024-01-01"
        )
        for lines in batches:
            usage.load(inputs_of(export_lines=lines).export_lines)
        bills = collect_sorted_rows(
            usage.bills.read().select("avg_storage_gib", "int_credits", "cost")
        )
        assert bills == [(1, 0, Decimal("0.02")), (1000, 10, Decimal("58.20"))]
        assert (
            list_parquet_files(tmp_path / scenario / "bills" / "month_start=2024-01-01")
            == january_files
        )
        assert collect_sorted_rows(
            usage.storage_lines.rejects.read().select("raw_line")
        ) == [("bad",)]


def test_backfill_archives_partition_for_month_with_no_remaining_bills(
    inputs_of, folder, tmp_path
):
    def backfill_and_list_months(usage_dates, **month_range):
        inputs = inputs_of(
            storage_usage=[
                make_storage_row("DB", usage_date, 1) for usage_date in usage_dates
            ]
        )
        usage_dfs = inputs.storage_usage, inputs.warehouse_metering
        costs_df = backfill_costs(*usage_dfs, folder, day("2024-02-20"), **month_range)
        return [str(row[0]) for row in collect_sorted_rows(costs_df)]

    assert (
        len(backfill_and_list_months(["2023-11-15", "2023-12-15", "2024-01-15"])) == 3
    )
    december_range = {"first_month": day("2023-12-09"), "last_month": day("2023-12-09")}
    assert backfill_and_list_months([], **december_range) == [
        "2023-11-01",
        "2024-01-01",
    ]
    assert len(list_parquet_files(tmp_path / "_withdrawn")) == 1


def test_single_month_backfill_overwrites_only_that_month(inputs_of, folder):
    def backfill_and_collect_storage(gib, **backfill_kwargs):
        usage_dates = ["2023-11-15", "2023-12-15", "2024-01-15", "2024-02-01"]
        inputs = inputs_of(
            storage_usage=[
                make_storage_row("DB", usage_date, gib) for usage_date in usage_dates
            ]
        )
        costs_df = backfill_costs(
            inputs.storage_usage, inputs.warehouse_metering, folder, **backfill_kwargs
        )
        return [
            row[1]
            for row in collect_sorted_rows(
                costs_df.select("month_start", "avg_storage_gib")
            )
        ]

    assert backfill_and_collect_storage(930, run_date=day("2024-02-20")) == [31, 30, 30]
    assert backfill_and_collect_storage(
        62, run_date=day("2024-01-01"), first_month=day("2023-12-31")
    ) == [31, 2, 30]


def test_ratio_file_migration_is_idempotent(spark, inputs_of, folder):
    # The truncated file is synthetic test data.
    bodies = ['{"E_R_OLD": 9, "E_R_NEW": 2}', '{"E_R_CUT": 1']
    inputs = inputs_of(
        ratio_cache=[("A", "OLD", 1.0)],
        ratio_files=[
            (file_id, "A", at("2024-01-01"), body)
            for file_id, body in enumerate(bodies)
        ],
    )
    store = RatioStore(spark, (folder / "store").path, inputs.ratio_cache)
    for _ in range(2):
        ratio_exchange.migrate_ratio_files(inputs.ratio_files, store, folder / "bad")
        assert collect_sorted_rows(store.read()) == [
            ("A", "NEW", 2.0, 1, 0),
            ("A", "OLD", 1.0, 0, None),
        ]
    assert collect_sorted_rows(store.read(0)) == [("A", "OLD", 1.0, 0, None)]
    quarantined_df = spark.read.parquet((folder / "bad").path).select("body", "reason")
    assert collect_sorted_rows(quarantined_df) == [(bodies[1], "not_a_json_object")]


def test_load_status_handles_missing_and_empty_directories(inputs_of, folder, tmp_path):
    usage_dates_by_account = {
        "A": ["2024-01-05", "2024-02-01"],
        "LATE": ["2024-01-05"],
        "STRAY": ["2023-01-01"],
    }
    for account, usage_dates in usage_dates_by_account.items():
        path = tmp_path / "storage_usage" / f"account={account}" / "rows.parquet"
        write_table(
            path,
            "storage_usage",
            [make_storage_row("DB", usage_date, None) for usage_date in usage_dates],
        )
    (tmp_path / "storage_usage" / "account=SHUT").mkdir()
    inputs = inputs_of(
        account_config=[(account, "e-r", None) for account in ("A", "LATE", "SHUT")],
        access_errors=[
            ("SHUT", None, None, None),
            ("A", "DB", None, None),
            ("GHOST", None, 1, ""),
        ],
    )
    status_df = record_load_status(
        with_account_folders(inputs, folder), MONTHLY_RUN_SETTINGS, folder / "status"
    )
    assert collect_sorted_rows(status_df) == [
        ("A", "ok", 1, 1, 0),
        ("LATE", "no_snapshot", 0, 1, 0),
        ("SHUT", "refused", 0, 0, 0),
        ("STRAY", "unconfigured", 0, 0, 0),
    ]

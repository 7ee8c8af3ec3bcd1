"""Tests for the cost report job and ratio refresh, with hand-computed expected results."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from meterbook import (
    Inputs,
    Prices,
    RatioRefresh,
    RatioStore,
    RunSettings,
    run_cost_report,
)
from meterbook.cli import main
from meterbook.jobs import consolidation
from meterbook.jobs.ratio_exchange import refresh_ratio_folder
from meterbook.sources.ratio_folder import RatioFolder
from tests.compare import collect_sorted_rows
from tests.tables import (
    GIB,
    day,
    metered,
    make_storage_row,
    make_ticket_row,
    write_tables,
)

RUN_SETTINGS = RunSettings(day("2024-02-01"))

# Uncompressed text size in GiB of each table, keyed by database. None marks an empty table.
TABLE_GIB = {
    ("A", "APP_PROD_ACME"): [400, 100, None],
    ("A", "DATA_MART_UAT_BETA"): [800],
    ("A", "APP_DEV_ZERO"): [7],
    ("A", "APP_DEV_BARE"): [],
    ("A", "APP_PROD_GONE"): [3],
    ("A", "APP_PROD_NEW"): [10],
    ("A", "APP_PROD_FAIL"): [1, 1],
    ("B", "APP_PROD_ACME"): [15],
}
TABLES = dict(
    enumerate((*key, size) for key, sizes in TABLE_GIB.items() for size in sizes)
)
UNREADABLE_TABLE_ID = 8
ROW_WIDTH = 128

EXPECTED_REPORT_CSV = """\
run_date,account,customer,account_type,database_name,uncompressed_gib,avg_storage_gib,\
spm_credits,int_credits,cost
2024-02-01,A,BARE,DEV,APP_DEV_BARE,0.0,1.0,0.0,0.0,0.02
2024-02-01,A,ZERO,DEV,APP_DEV_ZERO,14.0,2.0,0.0,0.0,0.05
2024-02-01,A,ACME,PROD,APP_PROD_ACME,400.0,100.0,10.01,2.5,46.34
2024-02-01,A,BETA,UAT,DATA_MART_UAT_BETA,50.0,20.0,1.0,0.0,3.98
2024-02-01,B,ACME,PROD,APP_PROD_ACME,15.0,10.0,0.0,4.0,14.31
"""
EXPECTED_SKIPPED_CSV = """\
account,database_name,reason
A,APP_PROD_FAIL,table_unreadable
QUIET,,no_snapshot
SHUT,,refused
STRAY,,unconfigured
"""
RATIOS = {
    ("A", "APP_PROD_ACME"): 4.0,
    ("A", "DATA_MART_UAT_BETA"): 2.5,
    ("A", "APP_DEV_ZERO"): 7.0,
    ("A", "APP_DEV_BARE"): 0.0,
    ("A", "APP_PROD_GONE"): 3.0,
    ("A", "APP_PROD_NEW"): 2.0,
    ("B", "APP_PROD_ACME"): 1.5,
}
BETA_DATABASE_KEY = ("A", "DATA_MART_UAT_BETA")


@pytest.fixture(scope="module")
def case_dir(tmp_path_factory):
    storage_rows = [
        *(
            make_storage_row("APP_PROD_ACME", f"2024-01-{day_of_month:02}", 90, 10)
            for day_of_month in range(1, 32)
        ),
        make_storage_row("APP_PROD_ACME", "2024-02-01", 100, 25),
        make_storage_row("DATA_MART_UAT_BETA", "2023-12-31", 999),
        make_storage_row("DATA_MART_UAT_BETA", "2024-01-01", 300, 10),
        make_storage_row("DATA_MART_UAT_BETA", "2024-01-31", 300, 10),
        make_storage_row("DATA_MART_UAT_BETA", "2024-02-01", 40),
        make_storage_row("APP_DEV_ZERO", "2024-01-15", 62),
        make_storage_row("APP_DEV_ZERO", "2024-02-01", 0),
        make_storage_row("APP_DEV_BARE", "2024-01-15", 31),
        make_storage_row("APP_DEV_BARE", "2024-02-01", 1),
        make_storage_row("APP_PROD_GONE", "2024-01-15", 31),
        make_storage_row("APP_PROD_NEW", "2024-02-01", 5),
        make_storage_row("APP_PROD_FAIL", "2024-01-15", 31),
        make_storage_row("APP_PROD_FAIL", "2024-02-01", 1),
    ]
    for account in ("B", "SHUT", "STRAY"):
        storage_rows.append(
            make_storage_row("APP_PROD_ACME", "2024-01-10", 310, account=account)
        )
        storage_rows.append(
            make_storage_row("APP_PROD_ACME", "2024-02-01", 10, account=account)
        )
    return write_tables(
        tmp_path_factory.mktemp("case"),
        account_config=[
            ("A", "live-north", ["APP_DEV_ZERO", "APP_DEV_ZERO"]),
            *((account, "live-south", None) for account in ("B", "QUIET", "SHUT")),
        ],
        database_inventory=[(*key, day("2023-01-01"), None) for key in TABLE_GIB] * 2,
        table_inventory=[
            (
                table_id,
                account,
                name,
                "PUBLIC",
                f"T{table_id}",
                "VIEW",
                size and size * GIB // ROW_WIDTH,
            )
            for table_id, (account, name, size) in TABLES.items()
        ],
        ticket_rows=[
            make_ticket_row(n, n, ROW_WIDTH)
            for n, (_, _, size) in TABLES.items()
            if size
        ],
        access_errors=[
            ("A", "APP_PROD_FAIL", UNREADABLE_TABLE_ID, None),
            ("SHUT", None, None, None),
        ],
        ratio_cache=[(*BETA_DATABASE_KEY, 2.5)],
        storage_usage=storage_rows,
        warehouse_metering=[
            metered("APP_PROD_SPM_ACME", "2024-01-01 00:00", "6.002"),
            metered("APP_PROD_SPM_ACME", "2024-01-31 23:00", "4.003"),
            metered("APP_PROD_SPM_ACME", "2024-02-01 00:00", 99),
            metered("APP_PROD_INT_ACME", "2024-01-10 08:00", 2.5),
            metered("DATA_MART_UAT_SPM_BETA", "2024-01-10 08:00", 1),
            metered("ADHOC_WH", "2024-01-10 08:00", 50),
            metered("APP_PROD_INT_ACME", "2024-01-10 08:00", 4, account="B"),
        ],
    )


@pytest.fixture
def inputs(spark, case_dir):
    return Inputs.from_folder(spark, case_dir)


@pytest.fixture
def open_store(spark, inputs, tmp_path):
    return lambda: RatioStore(spark, str(tmp_path / "ratios"), inputs.ratio_cache)


@pytest.fixture(params=["10m", -1], ids=["broadcasts", "no_broadcasts"])
def at_any_size(request, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)


def saved(store, version=None):
    return {
        (row.account, row.database_name): row.ratio
        for row in store.read(version).collect()
    }


def inject_sampling_failure(inputs, database_keys):
    """Return inputs that fail the job if any row from the given databases is sampled."""
    failing_table_ids = [
        table_id for table_id, table in TABLES.items() if table[:2] in database_keys
    ]
    subject_col = F.when(
        F.col("table_id").isin(failing_table_ids), F.raise_error("sampled again")
    )
    tickets_df = inputs.read("ticket_rows").withColumn(
        "subject", subject_col.otherwise(F.col("subject"))
    )
    return inputs.replacing(ticket_rows=tickets_df)


@pytest.mark.usefixtures("at_any_size")
def test_report_writes_files_and_ratios_and_rerun_skips_sampling(
    inputs, open_store, tmp_path
):
    output_dir = tmp_path / "out"
    for cached_keys in ([BETA_DATABASE_KEY], RATIOS):
        run_cost_report(
            inject_sampling_failure(inputs, cached_keys),
            RUN_SETTINGS,
            open_store(),
            str(output_dir),
        )
        assert (output_dir / "cost_report.csv").read_text() == EXPECTED_REPORT_CSV
        assert (output_dir / "skipped.csv").read_text() == EXPECTED_SKIPPED_CSV
        assert saved(open_store()) == RATIOS
    file_names = {path.name for path in output_dir.glob("[!.]*")}
    assert (file_names, open_store().version) == (
        {"cost_report.csv", "skipped.csv", "run.json"},
        1,
    )


@pytest.mark.parametrize(
    "dates", [("2024-02-30", "2024-03-01"), ("2024-01-02", "2024-01-01"), ()]
)
def test_invalid_dates_are_rejected_before_any_write(
    inputs, open_store, tmp_path, dates
):
    with pytest.raises(ValueError):
        run_cost_report(
            inputs,
            RunSettings(RUN_SETTINGS.run_date, "N", *dates),
            open_store(),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.usefixtures("at_any_size")
def test_single_account_run_does_not_affect_other_accounts(
    inputs, open_store, tmp_path
):
    other_account_keys = [key for key in TABLE_GIB if key[0] != "B"]
    settings = replace(RUN_SETTINGS, account="B", prices=Prices(credit=2, storage=100))
    report_df = run_cost_report(
        inject_sampling_failure(inputs, other_account_keys),
        settings,
        open_store(),
        str(tmp_path),
    )
    assert collect_sorted_rows(report_df.select("account", "cost")) == [("B", 9.0)]
    assert saved(open_store()) == {BETA_DATABASE_KEY: 2.5, ("B", "APP_PROD_ACME"): 1.5}


@pytest.mark.parametrize(
    ("selected_only", "reported"),
    [
        (False, [("A", "APP_DEV_ZERO"), BETA_DATABASE_KEY]),
        (True, [("A", "APP_DEV_ZERO")]),
    ],
)
def test_database_allowlist_limits_sizing_and_optionally_filters_report(
    inputs, open_store, tmp_path, selected_only, reported
):
    settings = replace(RUN_SETTINGS, all_databases=False, selected_only=selected_only)
    report_df = run_cost_report(inputs, settings, open_store(), str(tmp_path))
    assert collect_sorted_rows(report_df.select("account", "database_name")) == reported
    assert "B,,no_databases_listed" in (tmp_path / "skipped.csv").read_text()


def test_size_is_not_saved_as_ratio_when_snapshot_is_required(
    inputs, open_store, tmp_path
):
    RatioRefresh(inputs, replace(RUN_SETTINGS, require_snapshot=True)).run(
        open_store(), str(tmp_path)
    )
    assert set(RATIOS) - set(saved(open_store())) == {
        ("A", "APP_DEV_ZERO"),
        ("A", "APP_PROD_GONE"),
    }


def test_failed_database_is_retried_on_next_run(inputs, open_store, tmp_path):
    RatioRefresh(inputs, RUN_SETTINGS).run(open_store(), str(tmp_path))
    repaired_inputs = inputs.replacing(
        access_errors=inputs.access_errors.filter("account != 'A'")
    )
    ratios_df = RatioRefresh(repaired_inputs, RUN_SETTINGS).run(
        open_store(), str(tmp_path)
    )
    assert collect_sorted_rows(ratios_df.filter("is_new")) == [
        ("A", "APP_PROD_FAIL", 2.0, True)
    ]


@pytest.mark.parametrize(
    ("account", "rebuilt"),
    [
        (None, {**RATIOS, BETA_DATABASE_KEY: 20.0}),
        ("B", {BETA_DATABASE_KEY: 2.5, ("B", "APP_PROD_ACME"): 1.5}),
    ],
)
def test_rebuild_keeps_previous_version_readable(
    inputs, open_store, tmp_path, account, rebuilt
):
    settings = replace(RUN_SETTINGS, rebuild_ratios=True, account=account)
    RatioRefresh(inputs, settings).run(open_store(), str(tmp_path))
    store = RatioStore(inputs.spark, str(tmp_path / "ratios"))
    assert (saved(store), saved(store, store.version - 1)) == (
        rebuilt,
        {BETA_DATABASE_KEY: 2.5},
    )


@pytest.mark.usefixtures("at_any_size")
def test_failed_run_resumes_from_last_committed_batch(inputs, open_store, tmp_path):
    store = open_store()
    original_add = store.add

    def fail_on_second_add(ratios_df):
        failing_ratio = F.when(
            F.col("ratio") >= 0, F.raise_error("executor lost")
        ).cast("double")
        original_add(
            ratios_df.withColumn("ratio", failing_ratio) if store.version else ratios_df
        )

    store.add = fail_on_second_add
    with pytest.raises(Exception, match="executor lost"):
        RatioRefresh(inputs, RUN_SETTINGS).run(store, str(tmp_path), instalments=2)
    committed_ratios = saved(open_store())
    assert {BETA_DATABASE_KEY} < set(committed_ratios) < set(RATIOS)

    RatioRefresh(inject_sampling_failure(inputs, committed_ratios), RUN_SETTINGS).run(
        open_store(), str(tmp_path), instalments=2
    )
    assert saved(open_store()) == RATIOS


def test_tables_can_be_sampled_in_place(spark, inputs, open_store, tmp_path):
    def open_table(account, database, schema, table):
        if database == "APP_PROD_NEW":
            return spark.table("no_such_table")
        row_count = (TABLES[int(table[1:])][2] or 0) * GIB // 2**16
        return spark.range(row_count).select(F.lit("x" * (2**16 - len('""\n'))))

    settings = replace(RUN_SETTINGS, sample_rows=3)
    RatioRefresh(inputs.sampling_in_place(open_table), settings).run(
        open_store(), str(tmp_path)
    )
    assert saved(open_store()) == {
        k: ratio for k, ratio in RATIOS.items() if k[1] != "APP_PROD_NEW"
    }
    assert "A,APP_PROD_NEW,table_unreadable" in (tmp_path / "skipped.csv").read_text()


def test_consolidation_unions_reports_by_column_name(
    inputs, open_store, folder, tmp_path
):
    report_df = run_cost_report(inputs, RUN_SETTINGS, open_store(), folder.path)
    config_df = inputs.account_config
    is_account_a = F.col("account") == "A"
    reordered_df = report_df.select(*reversed(report_df.columns))
    consolidation.write_account_reports(
        report_df.filter(is_account_a), config_df.filter(is_account_a), folder / "one"
    )
    consolidation.write_account_reports(
        reordered_df.filter(~is_account_a),
        config_df.filter(~is_account_a),
        folder / "two",
    )
    consolidation.consolidate_reports(
        [folder / "two", folder / "one"], folder / "all.csv"
    )

    assert not list((tmp_path / "two" / "account=QUIET").iterdir())
    indexed_lines = zip(["", 0, 1, 2, 3, 0], EXPECTED_REPORT_CSV.splitlines())
    assert (tmp_path / "all.csv").read_text().splitlines() == [
        f"{n},{line}" for n, line in indexed_lines
    ]


def test_cli_writes_report_and_round_trips_ratios_through_json(
    spark, case_dir, tmp_path, capsys
):
    common_args = [
        "--input",
        case_dir,
        "--ratios",
        f"{tmp_path}/ratios",
        "--inherit-ratios",
    ]
    main(["report", *common_args, "--output", str(tmp_path), "--run-date", "2024-2-1"])
    assert (tmp_path / "cost_report.csv").read_text() == EXPECTED_REPORT_CSV
    assert "2024-01-01 to 2024-01-31: 5 databases" in capsys.readouterr().out

    export_dir = f"{tmp_path}/json"
    import_dir = f"{tmp_path}/copy"
    main(["export-ratios", *common_args, "--output", export_dir])
    main(
        [
            "import-ratios",
            "--files",
            export_dir,
            "--ratios",
            import_dir,
            "--quarantine",
            f"{tmp_path}/bad",
        ]
    )
    assert saved(RatioStore(spark, import_dir)) == RATIOS


def test_cli_renames_columns_and_records_run_history(spark, case_dir, tmp_path):
    path_args = [
        f"--input={case_dir}",
        f"--ratios={tmp_path}/ratios",
        f"--output={tmp_path}",
    ]
    path_args.append(f"--history={tmp_path}")
    report_args = ["report", *path_args, "--inherit-ratios", "--run-date=2024-2-1"]
    main([*report_args, "--heading=cost=COST_$$", "--heading=run_date=DATE"])
    expected_csv = EXPECTED_REPORT_CSV.replace("run_date", "DATE").replace(
        "cost", "COST_$$"
    )
    run_record = json.loads((tmp_path / "run.json").read_text())
    assert (run_record["period_start"], run_record["period_end"]) == (
        "2024-01-01",
        "2024-01-31",
    )
    assert [list(account.values()) for account in run_record["accounts"]] == [
        ["A", "LiveNorth", "ok", 5, 4, "50.39"],
        ["B", "LiveSouth", "ok", 1, 1, "14.31"],
        ["QUIET", "LiveSouth", "no_snapshot", 0, 0, "0.00"],
        ["SHUT", "LiveSouth", "refused", 0, 0, "0.00"],
    ]

    main([*report_args, "--period=W", "--no-csv"])
    assert (tmp_path / "cost_report.csv").read_text() == expected_csv
    history_df = spark.read.parquet(f"{tmp_path}/reports/run_date=2024-02-01")
    assert [
        row[1] for row in collect_sorted_rows(history_df.groupBy("executed_at").count())
    ] == [5, 1]
    assert spark.read.parquet(f"{tmp_path}/runs").count() == 8


def test_flat_folder_refresh_adds_only_missing_ratios(spark, inputs, folder, tmp_path):
    # The truncated JSON file is synthetic test data.
    existing_ratios = {"Live_North_DATA_MART_UAT_BETA": 2.5, "stray": float("inf")}
    file_contents = {
        "Live_North": json.dumps(existing_ratios).replace("Infinity", "1e999"),
        "Live_South": '{"a": 1',
    }
    for label, body in file_contents.items():
        (folder / "flat" / f"{label}.txt").write_text(body)
    ratio_folder = RatioFolder(folder / "flat", inputs.account_config, "{label}.txt")
    for cached_keys, expected_new_count in (([BETA_DATABASE_KEY], 6), (RATIOS, 0)):
        entries_df = refresh_ratio_folder(
            inject_sampling_failure(inputs, cached_keys),
            RUN_SETTINGS,
            ratio_folder,
            folder / "bad",
        )
        assert (entries_df.count(), entries_df.filter("is_new").count()) == (
            8,
            expected_new_count,
        )

    north_ratios = {
        f"Live_North_{name}": ratio
        for (account, name), ratio in RATIOS.items()
        if account == "A"
    }
    assert {
        path.stem: json.loads(path.read_text()) for path in tmp_path.glob("flat/[!.]*")
    } == {
        "Live_North": existing_ratios | north_ratios,
        "Live_South": {"Live_South_APP_PROD_ACME": 1.5},
    }
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad").select("account", "body")
    assert collect_sorted_rows(quarantined_df) == [("B", file_contents["Live_South"])]


def test_cli_round_trips_ratios_through_flat_folder(spark, case_dir, tmp_path):
    common_args = [f"--input={case_dir}", "--pattern=old_{label}.json"]
    flat_dir = f"{tmp_path}/flat"
    quarantine_arg = f"--quarantine={tmp_path}/bad"
    store_args = [f"--ratios={tmp_path}/ratios"]
    main(
        [
            "export-ratios",
            *common_args,
            *store_args,
            "--inherit-ratios",
            f"--output={flat_dir}",
        ]
    )
    main(
        [
            "refresh-ratio-folder",
            *common_args,
            f"--output={flat_dir}",
            quarantine_arg,
            "--run-date=2024-2-1",
        ]
    )
    main(
        [
            "import-ratios",
            *common_args,
            *store_args,
            f"--files={flat_dir}",
            quarantine_arg,
        ]
    )
    assert saved(RatioStore(spark, f"{tmp_path}/ratios")) == RATIOS

"""Tests for file and table sinks under reruns, failures and concurrent writes."""

import csv
import json
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterbook import Inputs
from meterbook.jobs import ratio_exchange
from meterbook.sinks import tables
from meterbook.sinks.csv_file import read_csv_file, write_csv_file
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.scratch import materialize, get_shared_folder
from meterbook.sinks.tables import ParquetTable
from meterbook.sinks.versioned import VersionedTable
from meterbook.sources.schemas import to_ddl, create_empty_df
from tests.awkward import DATABASE_NAMES
from tests.compare import plans_run, rows_moved, collect_sorted_rows
from tests.tables import day, list_parquet_files, metered, write_table

DATED_SCHEMA = {"usage_date": "date", "amount": "bigint"}
MONDAY = day("2024-01-01")
TUESDAY = day("2024-01-02")


@pytest.fixture
def dated(spark):
    return lambda *rows: spark.createDataFrame(list(rows), to_ddl(DATED_SCHEMA))


@pytest.mark.parametrize(
    "texts",
    [
        [None, *DATABASE_NAMES],
        [None, "", " a ", '"', "#,\\"],
        ["\n", '"\n\n1,"x"\r\n', "a\rb"],
    ],
)
def test_csv_round_trip_preserves_values_and_order_across_part_files(
    spark, configure, folder, tmp_path, texts
):
    configure("spark.sql.files.maxPartitionBytes", 40)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    schema = {"number": "int", "text": "string"}
    rows = list(enumerate(texts * 3))
    df = spark.createDataFrame(rows[::-1], to_ddl(schema))
    write_csv_file(df, folder / "out.csv", ["number"], {"text": 'a "title", retitled'})

    assert collect_sorted_rows(read_csv_file(folder / "out.csv", schema)) == rows
    with open(tmp_path / "out.csv", newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == ["number", 'a "title", retitled']
    assert records == [[str(number), text or ""] for number, text in rows]


def test_failed_write_preserves_previous_csv(spark, folder, tmp_path):
    write_csv_file(spark.range(2), folder / "out.csv", ["id"])
    failing_df = spark.range(9).withColumn(
        "check", F.assert_true(F.col("id") < 5).cast("int")
    )
    with pytest.raises(Exception, match="is not true"):
        write_csv_file(failing_df, folder / "out.csv", ["id"])
    assert [path.read_text() for path in tmp_path.glob("[!.]*")] == ["id\n0\n1\n"]


def test_merges_part_files_on_file_system_with_concat_support(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    concat_fs_settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    try:
        for key, value in concat_fs_settings.items():
            hadoop_conf.set(key, value)
        write_csv_file(
            spark.range(40), HadoopPath(spark, str(tmp_path / "out.csv")), ["id"]
        )
    finally:
        for key in concat_fs_settings:
            hadoop_conf.unset(key)
    assert (tmp_path / "out.csv").read_text().split() == ["id", *map(str, range(40))]


def test_failed_save_does_not_commit_version(dated, folder):
    table = VersionedTable(folder, DATED_SCHEMA)
    table.save(dated((MONDAY, 1)), {"step": 1})
    with pytest.raises(Exception, match="disk full"):
        table.save(
            dated((MONDAY, 2)).withColumn("amount", F.raise_error("disk full")),
            {"step": 2},
        )
    reopened = VersionedTable(folder, DATED_SCHEMA)
    assert (collect_sorted_rows(reopened.read()), reopened.head.progress) == (
        [(MONDAY, 1)],
        {"step": 1},
    )


def test_conflicting_writer_fails_without_overwriting(dated, folder):
    first_writer = VersionedTable(folder, DATED_SCHEMA)
    second_writer = VersionedTable(folder, DATED_SCHEMA)
    first_writer.save(dated((MONDAY, 1)))
    with pytest.raises(Exception, match="already exists"):
        second_writer.save(dated((MONDAY, 2)))
    assert collect_sorted_rows(VersionedTable(folder, DATED_SCHEMA).read()) == [
        (MONDAY, 1)
    ]


def test_save_keeps_untouched_partitions_and_deletes_only_own_old_versions(
    dated, folder, tmp_path
):
    VersionedTable(folder, DATED_SCHEMA, "usage_date").save(dated((TUESDAY, 0)))
    table = VersionedTable(folder, DATED_SCHEMA, "usage_date")
    for row in [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3), (TUESDAY, 4)]:
        table.save(dated(row))
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 4)]
    assert collect_sorted_rows(table.read_overlapping(dated((MONDAY, 9)))) == [
        (MONDAY, 1)
    ]
    assert collect_sorted_rows(table.read_last_saved()) == [(TUESDAY, 4)]
    assert sorted(path.name[:2] for path in tmp_path.glob("v*")) == [
        "v1",
        "v2",
        "v4",
        "v5",
    ]
    assert [version.name[:2] for version in table.superseded()] == ["v1"]


def test_append_distinct_is_null_safe(dated, folder):
    table = ParquetTable(folder / "table", DATED_SCHEMA, "usage_date")
    table.append_distinct(dated((MONDAY, None), (MONDAY, None)))
    table.append_distinct(dated((MONDAY, None), (TUESDAY, None)))
    assert collect_sorted_rows(table.read()) == [(MONDAY, None), (TUESDAY, None)]


def test_append_distinct_shuffles_rows_once(spark, configure, dated, folder):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = ParquetTable(folder / "table", DATED_SCHEMA, "usage_date")
    table.append_distinct(dated((MONDAY, 1)))
    with plans_run(spark) as plans:
        table.append_distinct(dated((MONDAY, 1), (MONDAY, 2), (MONDAY, 2)))
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert sum("amount" in columns for columns in exchange_inputs) == 1
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (MONDAY, 2)]


@pytest.mark.parametrize("partition", ["usage_date", None])
def test_append_distinct_spreads_skewed_date_across_tasks(
    dated, folder, tmp_path, monkeypatch, partition
):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 10, raising=False)
    table = ParquetTable(folder / "table", DATED_SCHEMA, partition)
    rows = [(MONDAY, amount) for amount in [None, *range(30)]]
    table.append_distinct(dated(*rows[:20] * 2))
    assert len(list_parquet_files(tmp_path)) == 5
    for batch in (rows[10:] * 3, rows, []):
        table.append_distinct(dated(*batch))
        assert collect_sorted_rows(table.read()) == rows


@pytest.mark.parametrize(
    ("batch_day", "batch_rows", "most_read"),
    [(TUESDAY, 500, 3 * 500), (MONDAY, 20, 1000 + 7 * 20)],
    ids=["a new day is only staged, sampled and sorted", "a stored day is read once"],
)
def test_append_distinct_reads_bounded_number_of_rows(
    spark, dated, folder, monkeypatch, batch_day, batch_rows, most_read
):
    table = ParquetTable(folder / "table", DATED_SCHEMA, "usage_date")
    existing_rows = [(MONDAY, amount) for amount in range(1000)]
    table.append_distinct(dated(*existing_rows))
    rows = [(batch_day, amount) for amount in range(990, 990 + batch_rows)]
    batch_df = materialize(dated(*rows), "batch")
    monkeypatch.setattr(tables, "ROWS_PER_FILE", batch_rows)
    with rows_moved(spark) as row_counts:
        table.append_distinct(batch_df)
    assert collect_sorted_rows(table.read()) == sorted({*existing_rows, *rows})
    assert 0 < row_counts["read"] <= most_read


@pytest.mark.parametrize(("undated", "ansi"), [([], True), ([], False), ([None], True)])
def test_append_distinct_handles_empty_batches_and_edge_case_dates(
    spark, configure, folder, undated, ansi
):
    def make_batch(*dates):
        return spark.createDataFrame(
            [(date_str, 1) for date_str in dates], "usage_date string, amount long"
        )

    configure("spark.sql.ansi.enabled", ansi)
    table = ParquetTable(folder / "table", DATED_SCHEMA, "usage_date")
    dates = [
        "0001-01-01",
        "1582-10-10",
        *(f"2024-01-{n:02}" for n in range(1, 13)),
        "9999-12-31",
    ]
    for batch_df in (
        make_batch(*undated * 2, *dates[:4]),
        create_empty_df(spark, DATED_SCHEMA),
        make_batch(*dates),
        make_batch(),
        make_batch(*dates),
    ):
        table.append_distinct(batch_df)
    stored_df = table.read().select(F.col("usage_date").cast("string"))
    assert collect_sorted_rows(stored_df) == [
        (date_str,) for date_str in (*undated, *dates)
    ]


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3), "x").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_inputs_use_declared_schema_for_each_file_format(
    spark, inputs_of, folder, file_format
):
    rows = [
        metered('W "1", x', "2024-03-10 02:30", "0.000000001"),
        metered("W", "2024-01-01", None),
    ]
    metering_df = inputs_of(warehouse_metering=rows).warehouse_metering
    metering_df.write.format(file_format).save(
        (folder / f"warehouse_metering.{file_format}").path
    )
    reloaded_df = Inputs.from_folder(spark, folder.path, file_format).warehouse_metering
    assert (reloaded_df.dtypes, collect_sorted_rows(reloaded_df)) == (
        metering_df.dtypes,
        collect_sorted_rows(metering_df),
    )


def test_catalog_inputs_are_cast_to_declared_schema(spark):
    raw_df = spark.sql("select 2 ratio, 'x' extra, 'DB' database_name, 7 account")
    raw_df.createOrReplaceGlobalTempView("ratio_cache")
    assert collect_sorted_rows(
        Inputs.from_catalog(spark, "global_temp").ratio_cache
    ) == [("7", "DB", 2.0)]


def test_exports_one_valid_ratio_file_per_account(
    inputs_of, configure, folder, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    config = [
        ("A", "live-ÉRIN-2", None),
        ("B", "lab", None),
        ("NO_RATIOS", "x-y", None),
    ]
    for scale in (1e-9, 1.0):
        ratios = [("A", name, scale * i / 3) for i, name in enumerate(DATABASE_NAMES)]
        inputs = inputs_of(
            account_config=config,
            ratio_cache=[*ratios, ("B", "X", 1e22), ("C", "X", 1)],
        )
        ratio_exchange.export_ratio_files(
            inputs.ratio_cache, inputs.account_config, folder
        )

    files = {str(path.relative_to(tmp_path)): path for path in tmp_path.glob("*/[!.]*")}
    assert {name: json.loads(path.read_bytes()) for name, path in files.items()} == {
        "account=A/ratios.json": {
            f"Live_Érin_{name}": ratio for _, name, ratio in ratios
        },
        "account=B/ratios.json": {"Lab__X": 1e22},
    }
    assert not list_parquet_files(tmp_path)


def test_export_clears_stale_account_ratios(inputs_of, folder, tmp_path):
    config = [("A", "e-r", None), ("B", "e-s", None), ("C", "e-t", None)]
    for account_config, cached_accounts in ((config, "ABC"), (config[:2], "A")):
        ratios = [(account, "DB", 1.0) for account in cached_accounts]
        inputs = inputs_of(account_config=account_config, ratio_cache=ratios)
        ratio_exchange.export_ratio_files(
            inputs.ratio_cache, inputs.account_config, folder
        )
    assert collect_sorted_rows(ratio_exchange.read_exported_ratios(folder)) == [
        ("A", "E_R_DB", 1.0)
    ]
    assert json.loads((tmp_path / "account=B" / "ratios.json").read_text()) == {}


def test_read_exported_ratios_rejects_truncated_file(folder):
    # Simulate a truncated export with no closing brace.
    (folder / "account=A" / "ratios.json").write_text('{\n"E_R_DB":1.0\n')
    with pytest.raises(ValueError, match="account A"):
        ratio_exchange.read_exported_ratios(folder)

"""Tests for the scans and shuffles in physical plans, which determine cluster performance."""

import re

import pytest

from meterbook import Inputs
from meterbook.functions.periods import metering_usage_date
from meterbook.plans import (
    audits,
    billing,
    compute,
    feeds,
    forecasts,
    sizing,
    storage,
    streams,
)
from meterbook.plans.catalog import get_all_queries, get_sql_definition
from tests.compare import assert_matches_sql, get_physical_plan
from tests.tables import day, write_table

ANALYTICS_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__
    in {module.__name__ for module in (audits, billing, compute, storage)}
}


@pytest.fixture
def as_if_huge(configure):
    """Disable automatic broadcast joins to simulate tables too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)


def get_downstream_stage_operators(plan, position):
    """Return the operator at ``position`` and those downstream of it, up to the next exchange."""
    lines = plan[: plan.index("\n", position)].splitlines()
    depth, operators = len(plan), []
    for line in reversed(lines):
        if (indent := re.search(r"\w", line).start()) < depth:
            if "Exchange" in line:
                break
            depth = indent
            operators.append(line)
    return "\n".join(operators)


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_day")
    inputs = Inputs.from_folder(spark, awkward_dir)
    tables = {
        "storage_usage": inputs.storage_usage,
        "warehouse_metering": inputs.warehouse_metering.withColumn(
            "usage_date", metering_usage_date()
        ),
    }
    for name, df in tables.items():
        writer = df.repartition(4, "usage_date").write.partitionBy("usage_date")
        writer.parquet(f"{data_dir}/{name}.parquet")
    weekly_request = (1, day("2024-01-17"), "W", None, None, True)
    write_table(
        data_dir / "report_requests.parquet", "report_requests", [weekly_request]
    )
    write_table(
        data_dir / "account_config.parquet", "account_config", [("A", "e-r", None)]
    )
    return str(data_dir)


@pytest.mark.parametrize("name", ANALYTICS_QUERIES)
def test_usage_is_aggregated_before_shuffle(plans_of, as_if_huge, awkward_dir, name):
    for plan in plans_of(ANALYTICS_QUERIES[name], awkward_dir):
        assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
        for broadcast in plan.split("BroadcastExchange")[1:]:
            assert (
                "HashAggregate(keys=[_groupingexpression" in broadcast.splitlines()[1]
            )
            assert "bloom_bits" in broadcast.splitlines()[1]
        for scan in re.finditer(
            r"FileScan .*(storage_usage|warehouse_metering)\.parquet", plan
        ):
            assert "Aggregate" in get_downstream_stage_operators(plan, scan.start())


@pytest.mark.parametrize(
    "query", [sizing.table_size_estimates, sizing.random_sample_size_estimate]
)
def test_payloads_are_bloom_filtered_before_shuffle(
    plans_of, as_if_huge, given_dir, query
):
    stages = [
        get_downstream_stage_operators(plan, scan.start())
        for plan in plans_of(query, given_dir)
        for scan in re.finditer(r"FileScan parquet \[[^]]*(subject|device)#", plan)
    ]
    assert len(stages) == 2
    assert all(re.search("Filter .*bloom_bits", stage) for stage in stages)


def test_content_scans_push_down_pending_table_id_range(
    plans_of, as_if_huge, given_dir
):
    plans = "".join(plans_of(sizing.database_text_sizes, given_dir))
    scans = re.findall(r"FileScan .*_rows\.parquet.*", plans)
    assert scans and all("GreaterThanOrEqual(table_id" in scan for scan in scans)


def test_sampling_reads_only_ids_and_uses_partial_window_group_limit(
    spark, as_if_huge, given_dir
):
    plan = get_physical_plan(sizing.table_row_sample(spark, given_dir))
    assert re.search(r"WindowGroupLimit .*1000, Partial", plan)
    read_schemas = " ".join(re.findall("struct<.*>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == {"row_id", "table_id"}


@pytest.mark.parametrize(
    "query",
    [
        billing.database_month_cost,
        billing.requested_period_totals,
        storage.idle_databases,
        forecasts.warehouse_credit_forecast,
    ],
)
def test_period_queries_prune_partitions_and_columns(
    spark, as_if_huge, partitioned_dir, query
):
    plan = get_physical_plan(query(spark, partitioned_dir))
    scans = re.findall("FileScan .*(?:storage_usage|warehouse_metering).*", plan)
    assert scans
    for scan in scans:
        assert re.search(r"PartitionFilters: \[[^]]*usage_date#\d+ <?= 2024", scan)
        assert "loaded_at" not in scan


@pytest.mark.parametrize(
    "query",
    [
        audits.repeated_usage_overcharge,
        billing.daily_cost_accrual,
        feeds.usage_feed_quality,
        streams.stream_month_cost,
    ],
)
def test_partitioning_usage_does_not_change_results(
    spark, partitioned_dir, awkward_dir, query
):
    assert_matches_sql(
        query(spark, partitioned_dir), awkward_dir, get_sql_definition(query)
    )

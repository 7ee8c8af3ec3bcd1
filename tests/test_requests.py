"""Tests for processing report requests in a batch."""

import re
from datetime import timedelta
from decimal import Decimal

import pytest

from meterbook.plans.billing import requested_period_totals
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.tables import GIB, at, day, metered, make_storage_row, write_tables


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_calendar_lookup_is_not_pushed_into_usage_scans(
    spark, configure, tmp_path, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    requests = [
        (n, day("2024-01-03") + timedelta(7 * n), "W", None, None, True)
        for n in range(4)
    ]
    plan = get_physical_plan(
        requested_period_totals(spark, write_tables(tmp_path, report_requests=requests))
    )
    scans = re.findall("FileScan .*(?:storage_usage|warehouse_metering).*", plan)
    assert [scan.count("CASE WHEN") for scan in scans] == [0, 0]


def test_totals_include_duplicate_usage_and_exclude_null_dates(spark, tmp_path):
    loaded_at = at("2024-01-03")
    data_dir = write_tables(
        tmp_path,
        account_config=[("A", "e-r", None)],
        report_requests=[
            *[(1, day("2024-02-01"), "N", "2024-01-02", "2024-01-03", True)] * 2,
            (2, None, "N", "2024-01-02", None, True),
        ],
        storage_usage=[
            *[make_storage_row("D_X", "2024-01-02", 1000)] * 2,
            make_storage_row("D_X", "2024-02-01", None),
            ("A", None, "D_X", GIB, 0, loaded_at),
        ],
        warehouse_metering=[
            *[metered("D_SPM_X", "2024-01-03 23:59", 1)] * 2,
            metered("D_INT_X", "2024-01-02", None),
            metered(None, "2024-01-02", 5),
            metered("D_SPM_X", "2024-01-02", 5, account=None),
            ("A", None, "D_SPM_X", Decimal(5), loaded_at),
        ],
    )
    totals_df = requested_period_totals(spark, data_dir).drop("cost")
    assert collect_sorted_rows(totals_df) == [(1, "A", 1, 1000, 2)] * 2

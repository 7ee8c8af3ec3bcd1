"""Tests of hand-calculated results and cross-view invariants on a small one-month dataset.

Expected January bills by account/database: A/X 75.80 (1000 GiB, 15 credits), A/Y 18.68 (200 GiB,
4 credits), A/SOLO 2.30, B/X 24.50 (300 GiB, 5 credits), and C/Y 2.30 (account C is unconfigured).
"""

from decimal import Decimal

import pytest

from meterbook.plans import (
    audits,
    billing,
    compute,
    feeds,
    inventory,
    ratios,
    reports,
    sizing,
)
from meterbook.plans.storage import idle_databases, weekly_storage_growth
from tests.compare import collect_sorted_rows
from tests.tables import (
    GIB,
    at,
    day,
    metered,
    make_storage_row,
    make_ticket_row,
    write_tables,
)

X, Y = "APP_PROD_X", "APP_DEV_Y"
RUN_DATE = day("2024-02-01")

TABLES = {
    "account_config": [
        ("A", "live-north", ["L", "L", None, "SYSTEM_SHARE"]),
        ("B", "LIVE-South", None),
    ],
    "database_inventory": [
        (*key, day("2023-01-01"), None)
        for key in [
            ("A", X),
            ("A", X),
            ("A", Y),
            ("A", "SYSTEM_SHARE"),
            ("B", X),
            ("C", Y),
        ]
    ],
    "table_inventory": [
        (1, "A", X, "PUBLIC", "BIG", "BASE TABLE", 30 * GIB // 128),
        (2, "A", X, "PUBLIC", "SMALL", "BASE TABLE", 10 * GIB // 128),
        (3, "B", X, "PUBLIC", "EMPTY", "VIEW", None),
        (4, "B", X, "INFORMATION_SCHEMA", "TABLES", "VIEW", None),
        (5, "B", X, "information_schema", "OWN", "BASE TABLE", None),
        (6, "C", Y, "PUBLIC", "STRAY", "BASE TABLE", None),
    ],
    "ticket_rows": [
        make_ticket_row(row_id, 1 if row_id else 2, 128) for row_id in range(1201)
    ],
    "ratio_cache": [("A", X, 2.0)],
    # The truncated file is synthetic test data.
    "ratio_files": [
        (1, "A", at("2024-01-01"), '{"E_R_A_\\u0042": 1, "short": 2.5, "E_R_A_B": 3}'),
        (2, "A", at("2024-01-02"), '{"E_R_CUT": 1, "E_R'),
    ],
    "report_requests": [
        (1, RUN_DATE, "M", None, None, True),
        (2, RUN_DATE, "M", None, None, False),
        (3, RUN_DATE, "m", "2024-02-30", "2024-03-01", True),
        (4, RUN_DATE, None, "2024-1-10", "2024-1-10", True),
    ],
    "storage_usage": [
        make_storage_row(X, "2023-12-05", 15500),
        make_storage_row(X, "2024-01-10", 24800, 6200),
        make_storage_row(X, "2024-02-01", 10),
        make_storage_row(Y, "2024-01-10", 3100),
        make_storage_row(Y, "2024-01-10", 3100, loaded="2024-02-02"),
        make_storage_row("SOLO", "2024-01-31", 3100),
        make_storage_row("SOLO", "2024-02-01", 4),
        make_storage_row("OLD_DEV_Z", "2023-12-05", 3100),
        make_storage_row(X, "2024-01-10", 3100, account="B"),
        make_storage_row(X, "2024-01-17", 6200, account="B"),
        make_storage_row(X, "2024-02-01", 2, account="B"),
        make_storage_row(Y, "2024-01-10", 3100, account="C"),
    ],
    "warehouse_metering": [
        metered("APP_PROD_SPM_X", "2024-01-10 09:00", 6),
        metered("APP_PROD_SPM_X", "2024-01-17 09:00", 4),
        *[metered("APP_PROD_INT_X", "2024-01-10 09:30", 2.5)] * 2,
        metered("APP_DEV_SPM_Y", "2024-01-17 08:00", 4),
        metered("GHOST_SPM_W", "2024-01-10 20:00", 1),
        metered("ADHOC", "2024-01-10 21:00", 2),
        metered("ADHOC", "2024-01-10 22:00", None),
        metered("APP_PROD_SPM_X", "2024-01-01 00:00", 5, account="B"),
    ],
}


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a helper that collects filtered query rows (decimals as floats, dates as strings)."""
    input_dir = write_tables(tmp_path_factory.mktemp("month"), **TABLES)

    def normalize_value(value):
        if isinstance(value, (Decimal, float)):
            return round(float(value), 9)
        return str(value) if hasattr(value, "isoformat") else value

    def run_query(query, predicate="true", *columns):
        result_df = query(spark, input_dir).filter(predicate).select(*columns or "*")
        return [
            tuple(map(normalize_value, row)) for row in collect_sorted_rows(result_df)
        ]

    return run_query


def test_database_selection_uses_inventory_or_configured_lists(ask):
    assert ask(inventory.database_selection) == [
        (False, "A", "L"),
        (False, "A", "SYSTEM_SHARE"),
        (True, "A", Y),
        (True, "A", X),
        (True, "B", X),
    ]


def test_sizing_worklist_excludes_cached_unconfigured_and_system_tables(ask):
    assert ask(inventory.sizing_worklist) == [
        (3, "B", X, "PUBLIC", "EMPTY"),
        (5, "B", X, "information_schema", "OWN"),
    ]


def test_tenant_directory_parses_config_keys_and_database_names(ask):
    assert ask(inventory.tenant_directory, "account != 'A'") == [
        ("B", X, "Live", "South", "X", "PROD", "APP_PROD_SPM_X", "APP_PROD_INT_X"),
        ("C", Y, None, None, "Y", "DEV", "APP_DEV_SPM_Y", "APP_DEV_INT_Y"),
    ]


def test_sample_returns_all_rows_of_small_table_or_1000_distinct_rows(ask):
    *large_table_rows, small_table_row = ask(sizing.table_row_sample)
    assert small_table_row == ("ticket_rows", 2, 1, 0, 1)
    assert [(row[2], row[4]) for row in large_table_rows] == [
        (position, 1200) for position in range(1, 1001)
    ]
    assert len({row[3] for row in large_table_rows} & set(range(1, 1201))) == 1000


def test_ratio_import_decodes_keys_keeps_last_duplicate_and_skips_malformed_files(ask):
    entries = ask(ratios.ratio_json_import)
    assert entries == [(1, "A", "E_R_A_B", "A_B", 3), (1, "A", "short", "", 2.5)]


def test_ratio_drift_compares_measured_and_cached_ratios(ask):
    assert ask(ratios.ratio_drift_audit) == [("A", X, 2, 4, 1)]


def test_customer_invoices_and_cumulative_cost(ask):
    assert ask(billing.customer_invoices) == [
        ("SOLO", 1, 1, 100, 0, 0, 2.30),
        ("X", 2, 2, 1300, 15, 5, 100.30),
        ("Y", 2, 2, 300, 4, 0, 20.98),
    ]
    assert ask(billing.customer_cost_concentration) == [
        ("SOLO", 3, 2.30, 123.58, 1),
        ("X", 1, 100.30, 100.30, round(100.30 / 123.58, 9)),
        ("Y", 2, 20.98, 121.28, round(121.28 / 123.58, 9)),
    ]


def test_rollup_totals_match_at_every_level(ask):
    rows = ask(billing.cost_rollup)
    for depth, expected_group_count in enumerate([1, 1, 2, 4]):
        metrics = [row[4:] for row in rows if row[0] == depth]
        assert len(metrics) == expected_group_count
        assert list(map(sum, zip(*metrics))) == pytest.approx([4, 1600, 24, 121.28])
    assert (3, "Live", "North", None, 1, 100, 0, 2.30) in rows


def test_top_databases_are_ranked_with_cost_share(ask):
    ranked_costs = enumerate([(X, 75.80), (Y, 18.68), ("SOLO", 2.30)], 1)
    expected = [
        ("A", rank, name, cost, round(cost / 96.78, 9))
        for rank, (name, cost) in ranked_costs
    ]
    assert ask(billing.top_cost_databases, "account = 'A'") == expected


def test_month_over_month_cost_classifies_new_existing_and_removed_databases(ask):
    assert ask(
        billing.month_over_month_cost, "account = 'A' and database_name != 'SOLO'"
    ) == [
        ("A", Y, "new", None, 18.68, 18.68, 200, 4),
        ("A", X, "both", 11.50, 75.80, 64.30, 500, 15),
        ("A", "OLD_DEV_Z", "gone", 2.30, None, -2.30, -100, 0),
    ]


def test_overlapping_requests_are_aggregated_independently(ask):
    assert ask(billing.requested_period_totals) == [
        (1, "A", 2, 1100, 15, 78.10),
        (1, "B", 1, 300, 5, 24.50),
        (2, "A", 2, 1100, 15, 78.10),
        (4, "A", 1, 31000, 11, 751.72),
        (4, "B", 1, 3100, 0, 71.30),
    ]


def test_daily_costs_accrue_to_monthly_bill(ask):
    daily_rows = ask(
        billing.daily_cost_accrual, f"account = 'A' and database_name = '{X}'"
    )
    assert daily_rows[9][2:] == ("2024-01-10", 31000, 11, 61.72, 61.72)
    assert [row[-1] for row in daily_rows] == [0] * 9 + [61.72] * 7 + [75.80] * 15


def test_effective_ratio_excludes_storage_without_ratio(ask):
    assert ask(billing.customer_compression_summary, "customer != 'SOLO'") == [
        ("X", 2, 1000, 300, 2000, 2),
        ("Y", 2, 0, 300, 0, None),
    ]


def test_table_storage_sums_to_database_storage(ask):
    rows = ask(billing.table_storage_costs)
    assert sum(row[4] for row in rows) == 1700
    assert {(1, "A", X, 0.75, 750, 17.25), (3, "B", X, 0, 0, 0)} < set(rows)
    assert {(None, "B", X, 1, 300, 6.9), (None, "A", "SOLO", 1, 100, 2.3)} < set(rows)


def test_table_storage_excludes_accounts_and_databases_with_access_errors(
    spark, tmp_path
):
    errors = [("B", None, None, None), ("A", X, 2, None)]
    input_dir = write_tables(tmp_path, **TABLES, access_errors=errors)
    costs_df = billing.table_storage_costs(spark, input_dir)
    assert {row[1:3] for row in collect_sorted_rows(costs_df)} == {
        ("A", Y),
        ("A", "SOLO"),
        ("C", Y),
    }


def test_audits_report_cost_impact_of_late_and_duplicate_rows(ask):
    assert ask(audits.late_usage_adjustments) == [("A", Y, 16.38, 18.68, 2.30)]
    assert ask(audits.repeated_usage_overcharge) == [
        ("A", Y, 1, 0, 18.68, 16.38, 2.30),
        ("A", X, 0, 1, 75.80, 67.00, 8.80),
    ]


def test_reported_outcomes_reconcile_with_monthly_cost_report(ask):
    outcomes = {row[:2]: row[2] for row in ask(audits.report_exclusion_reasons)}
    assert outcomes == {
        ("A", X): "reported_cached",
        ("B", X): "reported_new",
        ("A", "SOLO"): "not_selected",
        ("C", Y): "unconfigured",
        **{("A", name): "no_snapshot" for name in (Y, "OLD_DEV_Z", "SYSTEM_SHARE")},
    }
    report = ask(
        reports.monthly_cost_report, "true", "account", "database_name", "cost"
    )
    assert report == [("A", X, 75.80), ("B", X, 24.50)]
    assert ask(audits.report_cost_coverage, "true", "account", "outcome", "cost") == [
        ("A", "no_snapshot", 18.68),
        ("A", "not_selected", 2.30),
        ("A", "reported_cached", 75.80),
        ("B", "reported_new", 24.50),
        ("C", "unconfigured", 2.30),
    ]


def test_reconciliation_categories_sum_to_metered_credits(ask):
    assert ask(audits.credit_reconciliation) == [
        ("A", 22, 15, 4, 1, 2),
        ("B", 5, 5, 0, 0, 0),
    ]


def test_database_is_idle_if_inactive_over_30_days_or_never_active(ask):
    assert ask(idle_databases) == [
        ("A", "SOLO", 4, None, None),
        ("B", X, 2, "2024-01-01", 31),
    ]


def test_storage_growth_compares_only_consecutive_weeks(ask):
    assert [row[2:5] for row in ask(weekly_storage_growth, "account = 'B'")] == [
        ("2024-01-08", 442.86, None),
        ("2024-01-15", 885.71, 442.85),
        ("2024-01-29", 0.29, None),
    ]
    failsafe_rows = ask(weekly_storage_growth, "failsafe_share > 0")
    assert failsafe_rows == [("A", X, "2024-01-08", 4428.57, None, 0.2)]


def test_warehouse_listing_is_sorted_by_name_suffix(ask):
    rows = ask(
        compute.warehouse_credit_listing,
        "account = 'A'",
        "position",
        "suffix",
        "credits",
    )
    credits_by_suffix = {"DHOC": 2, "NT_X": 5, "PM_W": 1, "PM_X": 10, "PM_Y": 4}
    assert rows == [
        (position, *entry)
        for position, entry in enumerate(credits_by_suffix.items(), 1)
    ]


def test_peak_load_breaks_ties_by_earliest_hour(ask):
    assert ask(compute.account_peak_load, "account = 'A'") == [
        ("A", "2024-01-10", 14, 9, 11, 2, "APP_PROD_SPM_X"),
        ("A", "2024-01-17", 8, 8, 4, 1, "APP_DEV_SPM_Y"),
    ]


def test_customer_cohort_is_first_active_week_across_accounts(ask):
    assert ask(compute.customer_cohort_usage) == [
        ("2024-01-01", 0, 1, 1, 5),
        ("2024-01-01", 1, 1, 1, 11),
        ("2024-01-01", 2, 1, 1, 4),
        ("2024-01-08", 0, 1, 1, 1),
        ("2024-01-15", 0, 1, 1, 4),
    ]


def test_feed_quality_counts_null_duplicate_and_late_rows(ask):
    assert ask(
        feeds.usage_feed_quality, "account = 'A' and usage_date = '2024-01-10'"
    ) == [
        ("metering", "A", "2024-01-10", 6, 4, 1, 0, 1, 0),
        ("storage", "A", "2024-01-10", 3, 2, 0, 0, 1, 1),
    ]

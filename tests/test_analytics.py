"""Boundary tests for the analytics operators, with hand-computed expected results."""

from datetime import timedelta
from decimal import Decimal

from meterbook import Period
from meterbook.operators import audits, billing, compute_load, storage_trends
from meterbook.plans import BILLING_MONTH
from tests.compare import collect_sorted_rows
from tests.tables import at, day, metered, make_storage_row


def add_days(days, start_date="2024-01-01"):
    return str(day(start_date) + timedelta(days))


def daily(warehouse_name, daily_credits):
    return [
        metered(warehouse_name, add_days(offset), credits)
        for offset, credits in enumerate(daily_credits)
    ]


def test_session_splits_only_when_gap_exceeds_threshold(inputs_of):
    start_times = ["2024-01-01 23:30", "2024-01-02 00:30", "2024-01-02 01:30:00.000001"]
    rows = [
        metered("W", start_time, 1) for start_time in [start_times[0], *start_times]
    ]
    idle_row = metered("W", "2024-01-02 01:00", 0)
    metering_df = inputs_of(warehouse_metering=[*rows, idle_row]).warehouse_metering
    first, second, third = map(at, start_times)
    assert collect_sorted_rows(compute_load.sessionize_activity(metering_df)) == [
        ("A", "W", first, second, 3, 3),
        ("A", "W", third, third, 1, 1),
    ]


def test_spike_must_exceed_threshold_and_have_a_week_of_history(inputs_of):
    baseline = [1, 1, 1, 1, 2, 2, 2, 2]
    rows = [
        *daily("AT_LIMIT", [*baseline, "7.5"]),
        *daily("ABOVE", [*baseline, "7.500000001"]),
        *daily("TOO_NEW", [1] * 6 + [99]),
        *daily("TOO_LONG_AGO", [1] * 7 + [0] * 22 + [99]),
    ]
    spikes_df = compute_load.detect_credit_spikes(
        inputs_of(warehouse_metering=rows).warehouse_metering
    )
    assert collect_sorted_rows(spikes_df) == [
        ("A", "ABOVE", day("2024-01-09"), Decimal("7.500000001"), 8, 1.5)
    ]


def test_clipping_iterates_until_masked_outliers_are_removed(inputs_of):
    rows = daily("NESTED", [2] * 40 + [50, 10**3, 10**3, 10**6]) + daily(
        "EVEN", [3, 0, 3, None]
    )
    baseline_df = compute_load.compute_clipped_baseline(
        inputs_of(warehouse_metering=rows).warehouse_metering
    )
    assert collect_sorted_rows(baseline_df) == [
        ("A", "EVEN", 0, 2, 0, 3.0, 0),
        ("A", "NESTED", 3, 40, 4, 2.0, 1_002_050),
    ]


def test_history_gaps_are_detected_at_any_date_offset(inputs_of):
    gaps = [(-65, -65), (-1, 0), (63, 63), (65, 65), (128, 330)]
    missing_offsets = {
        offset for first, last in gaps for offset in range(first, last + 1)
    }
    dates = {offset: add_days(offset, "1970-01-01") for offset in range(-140, 400)}
    rows = [
        make_storage_row("DB", usage_date, None if offset in missing_offsets else 0)
        for offset, usage_date in dates.items()
    ]
    gaps_df = storage_trends.find_history_gaps(
        inputs_of(storage_usage=rows).storage_usage
    )
    assert collect_sorted_rows(gaps_df) == [
        ("A", "DB", day(dates[first]), day(dates[last]), last - first + 1)
        for first, last in gaps
    ]


def test_gap_is_forward_filled_from_before_period_only_if_later_records_exist(
    inputs_of,
):
    rows = [
        make_storage_row("SPANS", "2023-12-30", 8),
        make_storage_row("SPANS", "2024-03-01", 1),
    ]
    rows += [
        make_storage_row("ENDS", "2023-12-30", 8),
        make_storage_row("ENDS", "2024-01-02", 4),
    ]
    period = Period(day("2024-01-01"), day("2024-01-04"))
    filled_df = storage_trends.compute_gap_filled_average(
        inputs_of(storage_usage=rows).storage_usage, period
    )
    assert collect_sorted_rows(filled_df) == [
        ("A", "ENDS", 1, 1, 1, 3),
        ("A", "SPANS", 0, 4, 0, 8),
    ]


def test_drop_date_is_excluded_unless_another_lifetime_covers_it(inputs_of):
    lifetimes = [("2024-01-02", "2024-01-06"), ("2024-01-03", "2024-01-04")]
    inputs = inputs_of(
        storage_usage=[
            make_storage_row("DB", add_days(offset), 1) for offset in range(6)
        ],
        database_inventory=[
            ("A", "DB", day(created), day(dropped)) for created, dropped in lifetimes
        ],
    )
    outside_lifetime_df = storage_trends.find_storage_outside_lifetime(
        inputs.storage_usage, inputs.database_inventory
    )
    assert collect_sorted_rows(outside_lifetime_df) == [
        ("A", "DB", True, day("2024-01-01"), day("2024-01-06"), 2, 2)
    ]


def test_cent_allocation_breaks_remainder_ties_by_database_name(inputs_of):
    inputs = inputs_of(
        storage_usage=[
            make_storage_row(name, "2024-01-05", 31_000) for name in ("b", "C", "a")
        ],
        warehouse_metering=[
            metered("a", "2024-01-05", 0.5),
            metered("SPM_X", "2024-01-05", 0.5),
        ],
    )
    allocations_df = billing.allocate_shared_credits(
        inputs.storage_usage, inputs.warehouse_metering, BILLING_MONTH
    )
    assert collect_sorted_rows(
        allocations_df.selectExpr("database_name", "string(shared_cost)")
    ) == [
        ("C", "1.18"),
        ("a", "1.17"),
        ("b", "1.17"),
    ]


def test_likely_database_match_ignores_only_ascii_case_and_surrounding_spaces(
    inputs_of,
):
    expected_matches = {
        " app_spm_zoë ": "APP_ZOë",
        "APP_SPM_ZOË": None,
        "APP_SPM_ZOë\t": None,
    }
    inputs = inputs_of(
        storage_usage=[
            make_storage_row(name, "2024-01-05", None)
            for name in ("app_zoë", "APP_ZOë")
        ],
        warehouse_metering=[
            metered(name, "2024-01-05", 1)
            for name in (*expected_matches, "APP_INT_ZOë")
        ],
    )
    unattributed_df = audits.find_unattributed_warehouses(
        inputs.storage_usage, inputs.warehouse_metering, BILLING_MONTH
    )
    assert (
        dict(unattributed_df.select("warehouse_name", "likely_database").collect())
        == expected_matches
    )

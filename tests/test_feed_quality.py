"""Tests for counts of null, negative, duplicate and late usage rows, and their shuffle cost."""

from decimal import Decimal

import pytest

from meterbook.operators import bloom
from meterbook.operators.audits import compute_feed_quality
from tests.compare import rows_moved, collect_sorted_rows
from tests.tables import at, day, metered, make_storage_row

DAY = "2024-01-02"


@pytest.fixture
def quality_of(inputs_of):
    def run(storage=(), metering=()):
        inputs = inputs_of(storage_usage=storage, warehouse_metering=metering)
        return collect_sorted_rows(
            compute_feed_quality(inputs.storage_usage, inputs.warehouse_metering)
        )

    return run


def test_shuffles_only_duplicate_candidates(spark, quality_of):
    rows = [
        metered(f"W{n}", f"{DAY} {hour:02}:00", n)
        for n in range(20)
        for hour in range(24)
    ]
    with rows_moved(spark) as row_counts:
        result = quality_of(metering=[*rows, rows[0]])
    assert result == [("metering", "A", day(DAY), 481, 20, 0, 0, 1, 0)]
    assert 0 < row_counts["shuffled"] < len(rows) / 4


def test_duplicates_must_match_on_all_columns_except_loaded_at(quality_of):
    metering = [
        metered("W", f"{DAY} 05:00", 1),
        metered("W", f"{DAY} 05:00", 1, loaded="2024-01-04"),
        metered("W", f"{DAY} 05:00", "1.000000001"),
        metered("W", f"{DAY} 05:00:00.000001", 1),
        metered("w", f"{DAY} 05:00", 1),
    ]
    storage = [
        make_storage_row("D", DAY, 1),
        make_storage_row("D", DAY, 0, 1),
        *[make_storage_row("D", DAY, -1, None)] * 3,
    ]
    assert quality_of(storage, metering) == [
        ("metering", "A", day(DAY), 5, 2, 0, 0, 1, 1),
        ("storage", "A", day(DAY), 5, 1, 3, 3, 2, 0),
    ]


def test_null_keys_match_as_duplicates_but_do_not_count_as_distinct_names(quality_of):
    metering = [
        metered(None, DAY, None),
        metered("", DAY, 1, account=None),
        ("A", None, "W", Decimal(1), at(DAY)),
    ]
    storage = [(None, None, None, None, None, None)]
    assert set(quality_of(storage * 2, metering * 2)) == {
        ("metering", "A", day(DAY), 2, 0, 2, 0, 1, 0),
        ("metering", None, day(DAY), 2, 1, 0, 0, 1, 0),
        ("metering", "A", None, 2, 1, 0, 0, 1, 0),
        ("storage", None, None, 2, 0, 2, 0, 1, 0),
    }
    assert quality_of() == []


def test_saturated_bloom_filter_does_not_change_counts(quality_of, monkeypatch):
    monkeypatch.setattr(bloom, "WORD_BITS", 1)
    rows = [make_storage_row(f"D{n}", DAY, 1) for n in range(600)]
    assert quality_of([*rows, *rows[:300]]) == [
        ("storage", "A", day(DAY), 900, 600, 0, 0, 300, 0)
    ]

"""Check approximations and ML models against exact results, held-out data and invariants."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterbook import Inputs
from meterbook.models import load_clusters
from meterbook.models.credit_forecast import forecast_credits
from meterbook.models.expansion_ratio import predict_ratios
from meterbook.models.storage_forecast import forecast_storage
from meterbook.models.workload_class import classify_workloads
from meterbook.operators import sketches
from meterbook.plans import BILLING_MONTH, RUN_DATE, compute, forecasts, sizing
from meterbook.plans.common_sql import DAILY_CREDITS, IN_JANUARY, WORKLOAD
from tests.compare import connect, collect_sorted_rows
from tests.tables import day, metered, make_storage_row


@pytest.fixture(params=["given_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, sql):
    """Run ``sql`` and return a dict of the last column, keyed by all other columns."""
    with connect(data_dir) as connection:
        return {row[:-1]: row[-1] for row in connection.sql(sql).fetchall()}


@pytest.mark.parametrize(
    "query",
    [
        compute.approx_active_warehouses,
        compute.approx_credit_quantiles,
        forecasts.warehouse_credit_forecast,
        forecasts.warehouse_load_clusters,
        forecasts.workload_class_model,
        forecasts.expansion_ratio_model,
        sizing.random_sample_size_estimate,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_approx_active_warehouse_counts_are_within_tolerance(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        """SELECT account, grain, date_trunc(grain, start_time)::DATE,
                  count(DISTINCT warehouse_name)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM warehouse_metering)
           WHERE credits_used > 0 GROUP BY ALL""",
    )
    estimates = {
        row[:-1]: row[-1]
        for row in compute.approx_active_warehouses(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_large_sketches_stay_accurate_and_merge_without_double_counting(spark):
    metering_df = spark.range(200_000).selectExpr(
        "'A' account",
        "concat('W', id div 2) warehouse_name",
        "make_timestamp_ntz(2024, 1, 1 + id % 7, 0, 0, 0) start_time",
        "1 credits_used",
    )
    sketches_df = sketches.build_daily_warehouse_sketches(metering_df)
    weekly_df = sketches.estimate_active_warehouse_counts(
        sketches_df.union(sketches_df)
    ).filter("grain = 'week'")
    assert [row.active_warehouses for row in weekly_df.collect()] == pytest.approx(
        [100_000], rel=0.03
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    credits_by_group = query_exact_values(
        data_dir,
        f"""SELECT account, CASE WHEN {WORKLOAD} IN ('SPM', 'INT') THEN {WORKLOAD} ELSE 'OTHER' END,
                   list(credits_used ORDER BY credits_used)
            FROM warehouse_metering WHERE credits_used IS NOT NULL GROUP BY ALL""",
    )
    rows = compute.approx_credit_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.intervals for row in rows} == {
        key: len(v) for key, v in credits_by_group.items()
    }
    for row in rows:
        values = list(map(float, credits_by_group[row[:2]]))
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.002 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_storage_forecast_is_flat_for_constant_size_and_clamped_at_zero(inputs_of):
    dates = [f"2024-01-{day_of_month:02}" for day_of_month in (1, 2, 3, 5, 8, 13, 21)]
    rows = [
        make_storage_row("FLAT", usage_date, 123456.789) for usage_date in dates
    ] + [make_storage_row("SHORT", dates[0], 1)] * 9
    rows += [
        make_storage_row("SHRINKS", usage_date, 50 - 2 * day(usage_date).day)
        for usage_date in dates
    ]
    forecast_df = forecast_storage(
        inputs_of(storage_usage=rows).storage_usage, RUN_DATE, day("2024-02-29")
    )
    flat_row, shrinking_row = collect_sorted_rows(forecast_df)
    assert flat_row == ("A", "FLAT", 7, 0.0, pytest.approx(123456.789))
    assert shrinking_row == ("A", "SHRINKS", 7, -2.0, 0.0)


def test_credit_forecast_covers_warehouses_active_last_month(spark, data_dir):
    daily_credits = query_exact_values(data_dir, DAILY_CREDITS)
    warehouses = {
        key[:2]
        for key in daily_credits
        if BILLING_MONTH.start <= key[2] <= BILLING_MONTH.end
    }
    keys = [
        (*warehouse, RUN_DATE + timedelta(n))
        for warehouse in warehouses
        for n in range(7)
    ]
    rows = collect_sorted_rows(forecasts.warehouse_credit_forecast(spark, data_dir))
    assert [row[:4] for row in rows] == sorted(
        (*key, daily_credits.get(key, 0)) for key in keys
    )
    assert all(0 <= row[4] < np.inf for row in rows)


def test_credit_forecast_beats_naive_baselines_without_data_leakage(spark, given_dir):
    daily_credits = query_exact_values(given_dir, DAILY_CREDITS)
    rows = collect_sorted_rows(forecasts.warehouse_credit_forecast(spark, given_dir))
    actual, predicted = (
        np.array([float(row[n]) for row in rows]).reshape(-1, 7) for n in (3, 4)
    )
    previous_week = [
        float(daily_credits.get((*row[:2], row[2] - timedelta(7)), 0)) for row in rows
    ]

    def sum_squared_errors(forecast):
        return ((forecast - actual) ** 2).sum(axis=1)[actual.any(axis=1)]

    assert (
        np.mean(
            sum_squared_errors(predicted)
            < sum_squared_errors(np.reshape(previous_week, (-1, 7)))
        )
        > 0.7
    )
    assert np.mean(sum_squared_errors(predicted) < sum_squared_errors(0)) > 0.7

    history_df = Inputs.from_folder(spark, given_dir).warehouse_metering.filter(
        "month(start_time) != 2"
    )
    predicted_from_history = [
        row[4] for row in collect_sorted_rows(forecast_credits(history_df, RUN_DATE))
    ]
    assert predicted_from_history == pytest.approx(
        predicted.ravel().tolist(), rel=1e-12
    )


def test_poor_kmeans_fit_falls_back_to_peak_hour_initialization(inputs_of, monkeypatch):
    poor_model = SimpleNamespace(clusterCenters=lambda: [np.eye(24)[0], np.eye(24)[1]])
    monkeypatch.setattr(
        load_clusters.KMeans, "fit", lambda self, profiles_df: poor_model
    )
    active_hours = {"A": [0, 0, 1], "B": [0, 1, 1], "C": [20], "D": [20]}
    rows = [
        metered(name, f"2024-01-01 {h:02}:00", 1)
        for name in active_hours
        for h in active_hours[name]
    ]
    metering_df = inputs_of(warehouse_metering=rows).warehouse_metering
    clusters_df = load_clusters.cluster_warehouses(metering_df, groups=2)
    assert [row[3] for row in collect_sorted_rows(clusters_df)] == [0, 0, 1, 1]


def test_clusters_are_compact_and_centroid_distances_are_correct(spark, given_dir):
    hourly_credits = query_exact_values(
        given_dir,
        """SELECT account, warehouse_name, hour(start_time), sum(credits_used)
           FROM warehouse_metering WHERE credits_used > 0 GROUP BY ALL""",
    )
    rows = collect_sorted_rows(forecasts.warehouse_load_clusters(spark, given_dir))
    assert [row[:2] for row in rows] == sorted({key[:2] for key in hourly_credits})
    credits = np.array(
        [
            [float(hourly_credits.get((*row[:2], h), 0)) for h in range(24)]
            for row in rows
        ]
    )
    profiles = credits / credits.sum(axis=1, keepdims=True)
    peak_hours, cluster_ids, distances = (
        np.array([row[n] for row in rows]) for n in (2, 3, 4)
    )
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    assert (peak_hours == credits.argmax(axis=1)).all()
    assert distances == pytest.approx(
        squared_distances[np.arange(len(rows)), cluster_ids]
    )
    assert np.mean(squared_distances.argmin(axis=1) == cluster_ids) >= 0.98
    assert distances.sum() <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("shapes", [1, 3, 6])
def test_cluster_count_matches_distinct_profile_count(inputs_of, monkeypatch, shapes):
    rows = [metered(f"SAME_{i}", "2024-01-01 00:00", i + 1) for i in range(200)]
    rows += [
        metered(f"OTHER_{hour}", f"2024-01-01 0{hour}:00", 1)
        for hour in range(1, shapes)
    ]
    original_kmeans = load_clusters.KMeans
    # Simulate a fit that returns too few centroids, as k-means can with duplicate points.
    monkeypatch.setattr(
        load_clusters, "KMeans", lambda **kwargs: original_kmeans(**{**kwargs, "k": 2})
    )
    clusters_df = load_clusters.cluster_warehouses(
        inputs_of(warehouse_metering=rows).warehouse_metering
    )
    assert set(collect_sorted_rows(clusters_df.select("cluster_id", "distance"))) == {
        (n, 0.0) for n in range(shapes)
    }


def test_workload_classifier_generalizes_to_held_out_month(spark, given_dir):
    active_warehouses = query_exact_values(
        given_dir,
        f"""SELECT account, warehouse_name, count(*) FROM warehouse_metering
            WHERE credits_used > 0 AND start_time::DATE {IN_JANUARY} GROUP BY ALL""",
    )
    rows = collect_sorted_rows(forecasts.workload_class_model(spark, given_dir))
    assert [row[:2] for row in rows] == sorted(active_warehouses)
    assert {row[3] for row in rows} == {"SPM", "INT"}
    assert np.mean([label != predicted for *_, label, predicted in rows if label]) < 0.2


@pytest.mark.parametrize(
    ("known", "by_day"), [(("SPM", "INT"), "SPM"), (("INT",), "INT")]
)
def test_workload_is_predicted_from_usage_not_warehouse_name(inputs_of, known, by_day):
    start_times = {"SPM": "10:00", "INT": "02:00"}
    rows = [
        metered(f"OLD_{workload}_X", f"2023-12-05 {start_times[workload]}", 1)
        for workload in known
    ]
    rows += [
        metered("DAY_INT_X", "2024-01-09 10:00", 5),
        metered("NIGHT", "2024-01-09 02:00", 5),
    ]
    predictions_df = classify_workloads(
        inputs_of(warehouse_metering=rows).warehouse_metering, BILLING_MONTH
    )
    assert collect_sorted_rows(predictions_df) == [
        ("A", "DAY_INT_X", "INT", by_day),
        ("A", "NIGHT", None, "INT"),
    ]


def test_predicts_positive_finite_ratio_for_every_database(spark, data_dir):
    cached_ratios = query_exact_values(
        data_dir,
        """SELECT DISTINCT account, database_name, ratio
           FROM database_inventory LEFT JOIN ratio_cache USING (account, database_name)""",
    )
    rows = collect_sorted_rows(forecasts.expansion_ratio_model(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*key, cached_ratios[key]) for key in sorted(cached_ratios)
    ]
    assert all(0 < row[3] < np.inf for row in rows)


def test_predicted_ratios_beat_median_baseline_without_label_leakage(spark, given_dir):
    labeled_rows = [
        row
        for row in collect_sorted_rows(
            forecasts.expansion_ratio_model(spark, given_dir)
        )
        if row[2]
    ]
    labels, predicted = (np.log([row[n] for row in labeled_rows]) for n in (2, 3))
    assert np.median(abs(predicted - labels)) < 0.5 * np.median(
        abs(np.median(labels) - labels)
    )

    account, database_name, _, original_prediction = labeled_rows[0]
    is_target = (F.col("account") == account) & (
        F.col("database_name") == database_name
    )
    inputs = Inputs.from_folder(spark, given_dir)
    perturbed_ratios_df = inputs.ratio_cache.withColumn(
        "ratio", F.when(is_target, 1e300).otherwise(F.col("ratio"))
    )
    predictions_df = predict_ratios(
        inputs.database_inventory, perturbed_ratios_df, inputs.storage_usage
    )
    assert (
        predictions_df.filter(is_target).first().predicted_ratio == original_prediction
    )

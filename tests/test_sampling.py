"""Tests for sampling and ranking, focusing on code paths that only large inputs trigger."""

import json
from datetime import datetime
from itertools import accumulate, groupby
from math import sqrt
from random import Random
from statistics import pstdev

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterbook import Inputs
from meterbook.jobs.table_sizing import size_stored_tables
from meterbook.operators import bloom, sample_quality, sampling
from meterbook.operators.ranking import top_n_per_group, ranked
from meterbook.operators.skew import salted_join, with_group_totals
from meterbook.plans import sizing
from meterbook.plans.catalog import get_sql_definition
from meterbook.sources.catalog import list_databases, list_tables
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.tables import make_ticket_row


@pytest.fixture
def scores(spark, configure):
    """Return a DataFrame skewed towards one team, and its rows in rank order.

    Also configures shuffles to spread the rows over many partitions.
    """
    configure("spark.sql.shuffle.partitions", 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(1)
    rows = [(rng.choice("aaaabcd"), rng.randrange(20), row_id) for row_id in range(900)]
    rows.append(("single", 0, 900))
    df = spark.createDataFrame(rows, "team string, score long, id long")
    return df, sorted(rows, key=lambda row: (row[0], -row[1], row[2]))


def numbered(rows):
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        running_totals = list(accumulate(row[1] for row in group))
        yield from (
            (*row, n + 1, running_totals[n], running_totals[-1])
            for n, row in enumerate(group)
        )


def test_ranks_and_running_totals_continue_across_range_partitions(scores):
    df, sorted_rows = scores
    result = ranked(df, ["team"], [F.desc("score"), "id"], amount="score")
    assert collect_sorted_rows(result) == sorted(numbered(sorted_rows))


def test_ranks_globally_without_group_keys(scores):
    df, _ = scores
    assert collect_sorted_rows(ranked(df.select("id"), [], ["id"])) == [
        (n, n + 1) for n in range(901)
    ]


@pytest.mark.parametrize("largest_cut", [1000, 5])
def test_top_n_per_group_with_and_without_window_group_limit(
    scores, configure, largest_cut
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", largest_cut)
    df, sorted_rows = scores
    result = top_n_per_group(df, ["team"], [F.desc("score"), "id"], 7)
    assert collect_sorted_rows(result) == sorted(
        row[:4] for row in numbered(sorted_rows) if row[3] <= 7
    )


@pytest.mark.parametrize(
    "query",
    [
        sizing.database_text_sizes,
        sizing.sample_estimate_error,
        sizing.adaptive_sample_sizing,
    ],
)
def test_sampling_matches_sql_with_auto_broadcast_disabled(
    spark, configure, monkeypatch, awkward_dir, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    # A Bloom filter this small saturates immediately, so every row passes.
    monkeypatch.setattr(bloom, "WORD_BITS", 1)
    assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, get_sql_definition(query)
    )


def test_salting_spreads_hot_key_and_preserves_join_result(spark, configure, scores):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df, _ = scores
    team_totals_df = df.groupBy("team").agg(F.sum("score").alias("total"))
    with_totals_df = with_group_totals(df, "team", "id", F.sum("score").alias("total"))
    for joined_df in (with_totals_df, salted_join(df, team_totals_df, "team", "id")):
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(team_totals_df, "team")
        )
        assert (
            max(
                row[1]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 90
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "WORD_BITS", 10)
    id_hash = F.xxhash64("id")
    filtered_df = bloom.apply_bloom_filter(
        spark.range(104_000), spark.range(4000).select(id_hash), id_hash
    )
    assert filtered_df.filter("id < 4000").count() == 4000
    assert filtered_df.count() - 4000 < 1500


def fail_on_forbidden_rows(inputs, predicate):
    """Return content whose payload raises an error if evaluated on a row matching ``predicate``."""
    subject = F.when(F.expr(predicate), F.raise_error("read too far")).otherwise(
        F.col("subject")
    )
    return {"ticket_rows": inputs.read("ticket_rows").withColumn("subject", subject)}


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_payload_outside_sample_is_not_evaluated(
    spark, configure, inputs_of, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [make_ticket_row(n, n % 3, 10) for n in range(3300)] + [
        make_ticket_row(-1, 7, 20)
    ]
    content = fail_on_forbidden_rows(
        inputs_of(ticket_rows=rows), "table_id = 1 or row_id > 2999"
    )
    totals_df = sampling.compute_sample_totals(
        content, spark.sql("values 0L, 2L, 7L t(table_id)"), 1000
    )
    assert collect_sorted_rows(totals_df) == [
        (0, 1000, 10_000, 1100),
        (2, 1000, 10_000, 1100),
        (7, 1, 20, 1),
    ]


def test_serializes_only_sampled_rows_when_bloom_filter_is_saturated(
    configure, monkeypatch, inputs_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(bloom, "WORD_BITS", 1)
    width = F.when(F.length("field_1") > 5, F.raise_error("rendered")).otherwise(1)
    monkeypatch.setattr(sampling, "row_width", lambda fields: width)
    inputs = inputs_of(
        ticket_rows=[make_ticket_row(n, 1, 10 if n < 1000 else 99) for n in range(1100)]
    )
    widths_df = sampling.sample_row_widths({"tickets": inputs.read("ticket_rows")})
    assert widths_df.agg(F.sum("width")).first()[0] == 1000


def test_table_that_converges_early_is_not_ranked_or_read_further(
    monkeypatch, inputs_of
):
    ranked_table_ids = set()

    def ranked_spy(ids_df, *args):
        ranked_table_ids.update(row.table_id for row in ids_df.collect())
        return ranked(ids_df, *args)

    monkeypatch.setattr(sample_quality, "ranked", ranked_spy)
    rows = [
        make_ticket_row(n, n % 3, 10 if n % 3 == 1 else 10 + n) for n in range(3600)
    ]
    content = fail_on_forbidden_rows(
        inputs_of(ticket_rows=rows), "table_id = 1 and row_id > 3000"
    )
    result = sample_quality.estimate_sizes_adaptively(content).select(
        "table_id", "sample_rows"
    )
    assert (collect_sorted_rows(result), ranked_table_ids) == (
        [(0, 1200), (1, 250), (2, 1200)],
        {0, 2},
    )


def test_supports_arbitrary_payload_column_names(spark):
    df = spark.sql("select 1L row_id, 2L table_id, 'ab' width, 3 source, true `a.b`")
    assert collect_sorted_rows(
        sample_quality.compute_estimation_errors({"odd": df})
    ) == [("odd", 2, 1, 12, 12, 0.0)]
    profile_df = sample_quality.profile_columns({"odd": df}).select(
        "column_name", "total_chars"
    )
    assert collect_sorted_rows(profile_df) == [("a.b", 4), ("source", 1), ("width", 4)]


def test_table_with_increasing_row_widths_is_fully_sampled(inputs_of):
    rows = [make_ticket_row(n, 1, 10 + n) for n in range(3000)] + [
        make_ticket_row(-n, 2, 10) for n in range(1, 900)
    ]
    result = sample_quality.estimate_sizes_adaptively(
        inputs_of(ticket_rows=rows).content, first_size=1
    )
    assert collect_sorted_rows(result.select("table_id", "rounds", "sample_rows")) == [
        (1, 13, 3000),
        (2, 2, 2),
    ]


def test_random_sample_estimates_are_unbiased_and_deterministic(spark, awkward_dir):
    content = Inputs.from_folder(spark, awkward_dir).content
    widths_by_table = {}
    for row in sampling.compute_row_widths(content).collect():
        widths_by_table.setdefault((row.source, row.table_id), []).append(row.width)
    estimates = collect_sorted_rows(
        sizing.random_sample_size_estimate(spark, awkward_dir)
    )

    assert {row[:2] for row in estimates} == set(widths_by_table)
    assert any(row[2] > 1000 for row in estimates)
    for source, table_id, row_count, sample_size, estimate, std_error in estimates:
        widths = widths_by_table[source, table_id]
        assert (row_count, sample_size) == (len(widths), min(len(widths), 1000))
        expected_std_error = (
            row_count
            * pstdev(widths)
            * sqrt((1 - sample_size / row_count) / sample_size)
        )
        assert std_error == pytest.approx(expected_std_error, rel=0.1)
        assert abs(estimate - sum(widths)) <= 4 * expected_std_error

    repartitioned = {source: df.repartition(5) for source, df in content.items()}
    rerun_estimates = collect_sorted_rows(
        sample_quality.estimate_sizes_from_random_sample(repartitioned)
    )
    assert [row[:5] for row in rerun_estimates] == [row[:5] for row in estimates]


def line_width(row):
    def serialize(value):
        if isinstance(value, datetime):
            value = str(value).rstrip("0") if value.microsecond else str(value)
        return (
            ""
            if value is None
            else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        )

    return len(",".join(map(serialize, row)).replace("undefined", "")) + 1


def test_stored_table_sizes_match_python_reference(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = []
    for name in sizing.STORED_TABLES:
        columns = pq.read_table(data_dir / f"{name}.parquet").to_pydict()
        if name == "embeddings":
            vectors = pq.read_table(data_dir / "embeddings.parquet")[
                "embedding"
            ].to_numpy()
            columns["embedding"] = [
                [float(str(x)) for x in vector] for vector in vectors
            ]
        rows = sorted(
            zip(*columns.values()), key=lambda row: [(v is not None, v) for v in row]
        )
        sample = rows[:1000]
        expected.append((name, len(rows), len(sample), sum(map(line_width, sample))))

    sizes = collect_sorted_rows(sizing.any_schema_table_sizing(spark, str(data_dir)))
    for (*counts, chars, estimate), (*expected_counts, expected_chars) in zip(
        sizes, sorted(expected)
    ):
        assert counts == expected_counts
        # Python and Java switch to scientific notation at different magnitudes.
        # Only very small floats are affected here.
        assert chars == pytest.approx(
            expected_chars, rel=0.001 if counts[0] == "embeddings" else 0
        )
        assert estimate == chars * counts[1] // counts[2]
    assert len(sizes) == len(expected)


def test_unreadable_catalog_table_does_not_block_other_tables(spark, tmp_path):
    spark.sql(f"create database tenant location '{tmp_path}'")
    spark.sql(
        "create table tenant.tagged using parquet as select id, map('k', id) m from range(5)"
    )
    spark.sql("create table tenant.unused (id int) using parquet")
    spark.sql("create table tenant.damaged (id int) using parquet")
    # Simulate a corrupt Parquet file.
    (tmp_path / "damaged" / "part-0.parquet").write_text("this is not a table")
    spark.range(1).createOrReplaceTempView("not_stored")

    assert "tenant" in list_databases(spark)
    assert "tenant" not in list_databases(spark, excluded=["TENANT"])
    sizes_df = size_stored_tables(spark, list_tables(spark, "tenant"), sample_rows=2)
    assert collect_sorted_rows(
        sizes_df.withColumn("error", F.col("error").isNotNull())
    ) == [
        ("tenant.`damaged`", None, None, None, True, None),
        ("tenant.`tagged`", 5, 2, 20, False, 50),
        ("tenant.`unused`", 0, 0, None, False, None),
    ]


def test_batched_sizing_isolates_unreadable_tables(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "part-0.parquet").write_text("this is not a table")
    tables = {f"rows_{n}": spark.range(n, numPartitions=1) for n in (0, 1, 7)}
    tables["damaged"] = spark.read.schema("id int").parquet(str(tmp_path))

    def read_table(name):
        return tables[name] if name in tables else spark.table(name)

    table_names = ["rows_7", "rows_0", "rows_1", "damaged", "rows_7", "missing"]
    sizes_df = size_stored_tables(
        spark, table_names, read_table, sample_rows=2, at_once=1
    )
    assert collect_sorted_rows(
        sizes_df.withColumn("error", F.col("error").isNotNull())
    ) == [
        ("damaged", None, None, None, True, None),
        ("missing", None, None, None, True, None),
        ("rows_0", 0, 0, None, False, None),
        ("rows_1", 1, 1, 2, False, 2),
        ("rows_7", 7, 2, 4, False, 14),
        ("rows_7", 7, 2, 4, False, 14),
    ]
    assert size_stored_tables(spark, []).isEmpty()


def test_sizing_propagates_errors_unrelated_to_the_table(spark):
    failing_df = spark.range(1).select(
        F.raise_error("job cancelled").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="job cancelled"):
        size_stored_tables(spark, ["any"], lambda name: failing_df)

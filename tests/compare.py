"""Compare a Spark result with DuckDB's result over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every action in the block, including writes.

    The yielded list is populated when the block exits.
    """

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    plans: list[str] = []
    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    for execution in iter_executions_newest_first():
        if execution.executionId() <= baseline_id:
            break
        plans.insert(0, execution.physicalPlanDescription())


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` and ``shuffled`` by the actions in the block.

    The yielded counter is populated when the block exits.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    row_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        status_store.lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's, with a tolerance for doubles."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        expected = sorted(relation.fetchall(), key=_sort_key)
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{data_dir}: {actual_row} != {expected_row}"
    assert len(actual) == len(expected), data_dir


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    values_floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value)
        for value in values_floats_last
    ]

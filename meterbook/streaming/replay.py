"""Replay historical usage through a streaming job to backfill its tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.periods import timestamp_ntz_literal
from meterbook.session import run_concurrently
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.scratch import create_scratch_folder
from meterbook.sinks.tables import small_file_writer
from meterbook.sources.schemas import SCHEMAS, to_ddl
from meterbook.streaming.job import StreamingJob, read_feed_stream

RUNS = 3

# Takes a run index and returns the feed's stream with the data available to that run.
DeliveryFn = Callable[[int], DataFrame]


def replay(
    tables: Mapping[str, HadoopPath],
    job_factory: Callable[[], StreamingJob],
    runs: int = RUNS,
) -> DataFrame:
    """Replay Parquet ``tables``, keyed by feed, through a job in arrival order; return its result.

    Each of the ``runs`` receives more of the history. The job resumes from its checkpoint,
    processes the available data and stops, as it would under a scheduler. Multiple runs require a
    copy of the tables, regardless of their file layout. A single run streams them in place.
    """
    job = job_factory()
    staging_tasks = [
        partial(_stage_deliveries, tables[feed], feed, runs) for feed in job.feeds
    ]
    delivery_fns = run_concurrently(job.folder.spark, staging_tasks)
    for run in range(runs):
        job.catch_up(*(deliver(run) for deliver in delivery_fns))
        job = job_factory()
    return job.result()


def _stage_deliveries(table: HadoopPath, feed: str, runs: int) -> DeliveryFn:
    """Stage the rows in equal ``loaded_at`` ranges and return a function that delivers one per run.

    Delivering a range moves it into the stream's source directory. Each range is written
    separately, because a partitioned write would first sort all rows in each task.
    """
    if runs == 1:
        return lambda run: read_feed_stream(table, feed)
    df = (
        table.spark.read.schema(to_ddl(SCHEMAS[feed]))
        .parquet(table.path)
        .select(*SCHEMAS[feed])
    )
    scratch_dir = create_scratch_folder(df.sparkSession, "deliveries")
    staging_dir = scratch_dir / "waiting"
    source_dir = scratch_dir / "inbox"
    min_ts, max_ts = df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    cutoffs = (
        [min_ts + (max_ts - min_ts) * run / runs for run in range(1, runs)]
        if min_ts
        else []
    )
    after_cutoff_flags = (
        (F.col("loaded_at") > timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    run_index = sum(after_cutoff_flags, F.lit(0))

    def stage_run(run: int) -> None:
        small_file_writer(df.filter(run_index == run)).parquet(
            (staging_dir / f"run={run}").path
        )

    def deliver(run: int) -> DataFrame:
        (staging_dir / f"run={run}").move_to(source_dir / f"run={run}")
        return read_feed_stream(source_dir, feed)

    run_concurrently(table.spark, [partial(stage_run, run) for run in range(runs)])
    source_dir.make_folder()
    return deliver

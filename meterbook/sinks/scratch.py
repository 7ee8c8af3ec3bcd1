"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so they survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterbook.sinks.files import HadoopPath, ManagedFolder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty folder that is deleted when the application exits."""
    folder = ManagedFolder(
        HadoopPath(spark, get_shared_folder(spark)), f"meterbook-{label}"
    )
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` and read them back, truncating lineage and giving accurate size statistics."""
    return _stored(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running jobs do not accumulate files."""
    spark = rows.sparkSession
    with ManagedFolder(
        HadoopPath(spark, get_shared_folder(spark)), f"meterbook-{label}"
    ) as folder:
        yield _stored(rows, folder)


def _stored(rows: DataFrame, folder: HadoopPath) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

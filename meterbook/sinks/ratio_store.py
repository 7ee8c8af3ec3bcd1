"""Persist expansion ratios across runs so that each database is sampled only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.sinks.files import HadoopPath
from meterbook.sinks.versioned import VersionedTable
from meterbook.sources.schemas import RATIO_CACHE_SCHEMA, create_empty_df

# `saved_in` is the version that added a ratio; `file_id` is the JSON file it was migrated from.
SAVED_RATIOS_SCHEMA = {**RATIO_CACHE_SCHEMA, "saved_in": "bigint", "file_id": "bigint"}


class RatioStore:
    """Versioned ratio store. Each change writes a full snapshot; older ones are kept as backups.

    Args:
        spark: The Spark session.
        folder: The folder that stores the versions. Created on the first save.
        initial_ratios: A plain ``ratio_cache`` table that seeds the store as version 0. It is never
            modified, and its rows are copied into the first saved version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial_ratios: DataFrame | None = None
    ) -> None:
        self._table = VersionedTable(
            HadoopPath(spark, folder), SAVED_RATIOS_SCHEMA, keep_history=True
        )
        self._inherited = (
            create_empty_df(spark, RATIO_CACHE_SCHEMA)
            if initial_ratios is None
            else initial_ratios
        )

    @property
    def version(self) -> int:
        """The current version number, or 0 before the first save."""
        return self._table.head.version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the ratios at ``version``, defaulting to the current version."""
        if version == 0 or (version is None and self.version == 0):
            return _with_version(self._inherited, 0)
        return self._table.read(version)

    def add(self, ratios: DataFrame) -> None:
        """Insert ratios for databases that have none yet. Existing ratios are not updated."""
        existing_df = self.read()
        new_df = ratios.join(existing_df, ["account", "database_name"], "left_anti")
        self._table.save(
            existing_df.unionByName(_with_version(new_df, self.version + 1))
        )

    def replace(self, ratios: DataFrame, account: str | None = None) -> None:
        """Overwrite all saved ratios, or only those of ``account``, with ``ratios``.

        The replaced ratios remain in the previous version, which is always persisted in the store.
        """
        if self.version == 0:
            self._table.save(self.read())
        snapshot_df = _with_version(ratios, self.version + 1)
        if account is not None:
            snapshot_df = (
                self.read().filter(F.col("account") != account).unionByName(snapshot_df)
            )
        self._table.save(snapshot_df)


def _with_version(ratios: DataFrame, version: int) -> DataFrame:
    file_id = F.col("file_id") if "file_id" in ratios.columns else F.lit(None)
    return ratios.select(
        *RATIO_CACHE_SCHEMA,
        F.lit(version).cast("bigint").alias("saved_in"),
        file_id.cast("bigint").alias("file_id"),
    )

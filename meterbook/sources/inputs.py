"""Storage-independent access to the input tables of a run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.sources.schemas import (
    CONTENT_LAYOUTS,
    PARTITIONED_METERING_SCHEMA,
    SCHEMAS,
    conform_to_schema,
    to_ddl,
)

TableReader = Callable[[str, str, str, str], DataFrame]


def _table(name: str) -> property:
    return property(lambda inputs: inputs.read(name), doc=f"The ``{name}`` table.")


@dataclass(frozen=True)
class Inputs:
    """Provides input tables by name. Each table is loaded lazily, when a job accesses it.

    Attributes:
        spark: The Spark session used to read the tables.
        read: Loads a table by name.
        layouts: The names of the content inputs. Each has ``row_id``, ``table_id`` and any other
            columns; a layout without a declared schema is read with its source schema.
        open_table: Loads a tenant table by account, database, schema and name. If set, tables are
            sampled in place and no content inputs are needed.
        content_complete: Whether a table without content rows can be assumed to be empty. This does
            not hold when the inventory and the content come from different sources.
    """

    spark: SparkSession
    read: Callable[[str], DataFrame]
    layouts: Sequence[str] = CONTENT_LAYOUTS
    open_table: TableReader | None = None
    content_complete: bool = True

    account_config = _table("account_config")
    report_requests = _table("report_requests")
    database_inventory = _table("database_inventory")
    table_inventory = _table("table_inventory")
    access_errors = _table("access_errors")
    storage_usage = _table("storage_usage")
    warehouse_metering = _table("warehouse_metering")
    ratio_cache = _table("ratio_cache")
    ratio_files = _table("ratio_files")
    export_lines = _table("export_lines")

    @property
    def content(self) -> dict[str, DataFrame]:
        """The tenant content DataFrames, keyed by layout name."""
        return {name: self.read(name) for name in self.layouts}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        layouts: Sequence[str] = CONTENT_LAYOUTS,
    ) -> Inputs:
        """Read tables from ``<folder>/<name>.<format>``, each a file or a partitioned folder."""

        def read(name: str) -> DataFrame:
            reader = spark.read.option("mode", "FAILFAST").options(**(options or {}))
            schema = to_ddl(SCHEMAS[name]) if name in SCHEMAS else None
            df = reader.load(f"{folder}/{name}.{file_format}", file_format, schema)
            return _apply_declared_schema(name, df)

        return cls(spark, read, layouts)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        namespace: str,
        layouts: Sequence[str] = CONTENT_LAYOUTS,
    ) -> Inputs:
        """Read tables or views named ``<namespace>.<name>``, cast to the declared schemas."""
        return cls(
            spark,
            lambda name: _apply_declared_schema(
                name, spark.table(f"{namespace}.{name}")
            ),
            layouts,
        )

    def replacing(self, **overrides: DataFrame) -> Inputs:
        """Return a copy with the given tables overridden."""
        return replace(
            self,
            read=lambda name: overrides[name] if name in overrides else self.read(name),
        )

    def sampling_in_place(self, open_table: TableReader) -> Inputs:
        """Return a copy that samples tables in place using ``open_table``."""
        return replace(self, open_table=open_table)

    def of_account(self, account: str | None) -> Inputs:
        """Filter every table with an account column to ``account``; ``None`` keeps all accounts."""
        if account is None:
            return self

        def read(name: str) -> DataFrame:
            df = self.read(name)
            if "account" in SCHEMAS.get(name, {}):
                return df.filter(F.col("account") == account)
            return df

        return replace(self, read=read)


def _apply_declared_schema(name: str, df: DataFrame) -> DataFrame:
    """Conform ``df`` to its declared schema, keeping the optional metering partition column."""
    if name == "warehouse_metering" and "usage_date" in df.columns:
        return conform_to_schema(df, PARTITIONED_METERING_SCHEMA)
    return conform_to_schema(df, SCHEMAS[name]) if name in SCHEMAS else df

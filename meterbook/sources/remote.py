"""Read one account's inventories and usage from its SQL service over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import pairwise

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

from meterbook.settings import Period
from meterbook.sources.schemas import SCHEMAS, conform_to_schema

REMOTE_TABLES = (
    "database_inventory",
    "table_inventory",
    "storage_usage",
    "warehouse_metering",
)

# SQLSTATE classes that indicate a rejected statement: object not found, unsupported feature, data
# exception, invalid catalog, invalid schema, and syntax error or access rule violation.
_REJECTED_SQLSTATE_CLASSES = ("02", "0A", "22", "3D", "3F", "42")


@dataclass(frozen=True)
class AccountConnectionConfig:
    """JDBC connection settings for one account.

    Attributes:
        account: The account name used to tag its rows.
        url: The JDBC URL. The matching JDBC driver must be on Spark's classpath.
        namespace: The schema that contains a table or view for each of ``REMOTE_TABLES``, with the
            declared columns other than ``account``. Table IDs must be unique across accounts.
        relations: Alternative table names or aliased subqueries for tables that the service lacks.
        options: Additional JDBC options, such as credentials. Excluded from the ``repr``.
        connections: The number of date ranges of a usage table to fetch in parallel.
    """

    account: str
    url: str = field(repr=False)
    namespace: str
    relations: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    def read(
        self, spark: SparkSession, table: str, period: Period, run_date: date
    ) -> DataFrame:
        """Read the rows of ``table`` that a report needs, without the account column.

        Inventories are read in full. Usage is filtered to the period, plus the run date for
        storage. The predicates are pushed down to the service, so no other rows are transferred.
        """
        df = spark.read.jdbc(
            self.url,
            self.relations.get(table, f"{self.namespace}.{table}"),
            predicates=self._slices(table, period, run_date),
            properties={
                "fetchsize": "10000",
                "preferTimestampNTZ": "true",
                **self.options,
            },
        )
        schema = {
            name: data_type
            for name, data_type in SCHEMAS[table].items()
            if name != "account"
        }
        return conform_to_schema(df.toDF(*map(str.lower, df.columns)), schema)

    def _slices(self, table: str, period: Period, run_date: date) -> list[str] | None:
        """Build disjoint predicates, one per partition, using portable JDBC escape syntax."""
        num_partitions = min(self.connections, period.days)
        boundaries = [
            period.start + timedelta(period.days * i // num_partitions)
            for i in range(num_partitions + 1)
        ]
        if table == "warehouse_metering":
            return [
                f"start_time >= {{ts '{start} 00:00:00'}} AND start_time < {{ts '{end} 00:00:00'}}"
                for start, end in pairwise(boundaries)
            ]
        if table == "storage_usage":
            date_ranges = list(pairwise(boundaries))
            if not period.start <= run_date <= period.end:
                date_ranges.append((run_date, run_date + timedelta(days=1)))
            return [
                f"usage_date >= {{d '{start}'}} AND usage_date < {{d '{end}'}}"
                for start, end in date_ranges
            ]
        return None


def get_rejection_message(spark: SparkSession, error: Exception) -> str | None:
    """Return the service's message if ``error`` is a rejected SQL statement, otherwise ``None``.

    Connection failures, authentication failures and errors while writing the fetched rows do not
    count as rejections.
    """
    gateway = spark.sparkContext._gateway
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if is_instance_of(gateway, cause, "java.sql.SQLException"):
            is_rejected = (cause.getSQLState() or "").startswith(
                _REJECTED_SQLSTATE_CLASSES
            )
            return str(cause.getMessage()) if is_rejected else None
        cause = cause.getCause()
    return None

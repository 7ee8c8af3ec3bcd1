"""Compute and save expansion ratios for databases that do not have one yet."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.jobs.table_sizing import size_inventoried_tables
from meterbook.operators import selection, sizing
from meterbook.operators.frames import DATABASE_KEY, union_by_name
from meterbook.operators.usage import get_storage_snapshot
from meterbook.session import run_concurrently
from meterbook.settings import RunSettings
from meterbook.sinks.csv_file import write_csv_file
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.ratio_store import RatioStore
from meterbook.sinks.scratch import materialize
from meterbook.sources.inputs import Inputs

SKIPPED_FILE = "skipped.csv"


class RatioRefresh:
    """Selects the databases eligible for sizing in one run and computes their ratios.

    Attributes:
        accounts: Every account with its ``status`` in this run.
        taking_part: The configuration of the accounts that are not skipped.
        candidates: Their selected databases, each with its ``snapshot_gib`` on the run date.
    """

    def __init__(self, inputs: Inputs, settings: RunSettings) -> None:
        self._inputs = inputs = inputs.of_account(settings.account)
        self._settings = settings
        self._errors = inputs.access_errors
        self._unseen: list[DataFrame] = []
        config = inputs.account_config
        storage = inputs.storage_usage
        run_date_storage = storage.filter(F.col("usage_date") == settings.run_date)
        status = selection.get_account_status(
            config,
            self._errors,
            run_date_storage.select("account", F.lit(True).alias("snapshot_rows")),
            settings.all_databases,
        )
        self.accounts = materialize(status, "accounts")
        eligible_accounts = self.accounts.filter(F.col("status") == selection.STATUS_OK)
        self.taking_part = config.join(eligible_accounts, "account", "left_semi")
        self.candidates = selection.select_databases(
            self.taking_part,
            inputs.database_inventory if settings.all_databases else None,
            settings.excluded_databases,
        ).join(get_storage_snapshot(storage, settings.run_date), DATABASE_KEY, "left")

    def pending(self, store: RatioStore) -> DataFrame:
        """Return the candidates with no saved ratio, or all candidates when rebuilding."""
        if self._settings.rebuild_ratios:
            return self.candidates
        return selection.find_uncached_databases(self.candidates, store.read())

    def measure(self, candidates: DataFrame) -> DataFrame:
        """Sample the given candidates and return their ratios without saving them."""
        inputs, settings = self._inputs, self._settings
        if settings.require_snapshot:
            candidates = candidates.filter(F.col("snapshot_gib") > 0)
        if inputs.open_table is not None:
            return sizing.compute_expansion_ratios(self._size_in_place(candidates))
        if not inputs.content_complete:
            return sizing.compute_expansion_ratios(self._size_what_is_held(candidates))
        sizes = sizing.estimate_database_sizes(
            candidates,
            inputs.table_inventory,
            self._errors,
            inputs.content,
            settings.sample_rows,
        )
        return sizing.compute_expansion_ratios(sizes)

    def skipped(self, pending: DataFrame) -> DataFrame:
        """Return the skipped accounts and databases, each with a ``reason``.

        A row with a null database represents a whole account. The rest are ``pending`` databases
        that cannot be fully read; they get no ratio, so the next run retries them.
        """
        skipped_accounts = self.accounts.filter(F.col("status") != selection.STATUS_OK)
        failed_databases = pending.join(
            sizing.get_failed_databases(self._errors), DATABASE_KEY
        )
        missing_content = (
            df.withColumn("reason", F.lit("content_missing")) for df in self._unseen
        )
        all_skipped = union_by_name(
            [
                skipped_accounts.withColumnRenamed("status", "reason"),
                failed_databases,
                *missing_content,
            ]
        )
        return all_skipped.select(*DATABASE_KEY, "reason")

    def run(
        self, store: RatioStore, output_folder: str, instalments: int = 1
    ) -> DataFrame:
        """Size the pending databases, report the skipped ones and return all saved ratios.

        ``is_new`` flags the ratios added by this run. Writes ``skipped.csv`` to ``output_folder``.

        ``instalments`` is the number of batches; ratios are saved after each one. Every batch
        rescans the content, but an interrupted run loses at most one batch of work. A rebuild
        always uses a single batch. If there is nothing to size, the store is left unchanged.
        """
        if instalments < 1:
            raise ValueError("instalments must be at least 1")
        spark = self._inputs.spark
        rebuild = self._settings.rebuild_ratios
        save = (
            partial(store.replace, account=self._settings.account)
            if rebuild
            else store.add
        )
        start_version = store.version
        pending = materialize(self.pending(store), "pending")

        def write_skipped() -> None:
            skipped_path = HadoopPath(spark, output_folder) / SKIPPED_FILE
            write_csv_file(self.skipped(pending), skipped_path, DATABASE_KEY)

        actions = [write_skipped]
        if (
            rebuild
            or not start_version
            or not sizing.exclude_failed_databases(pending, self._errors).isEmpty()
        ):
            *earlier_batches, last_batch = self._split(
                pending, 1 if rebuild else instalments
            )
            for batch in earlier_batches:
                save(self.measure(batch))
            actions.append(partial(save, self.measure(last_batch)))
        run_concurrently(spark, actions)
        return store.read().select(
            *DATABASE_KEY, "ratio", (F.col("saved_in") > start_version).alias("is_new")
        )

    def _split(self, pending: DataFrame, num_batches: int) -> list[DataFrame]:
        """Split ``pending`` into batches by key hash range; the first and last are never empty."""
        if num_batches == 1:
            return [pending]
        readable = sizing.exclude_failed_databases(pending, self._errors)
        key_hash = F.xxhash64(*DATABASE_KEY)
        min_hash, max_hash = readable.agg(F.min(key_hash), F.max(key_hash)).first()
        if min_hash == max_hash:
            return [readable]
        bounds = [
            min_hash + (max_hash + 1 - min_hash) * i // num_batches
            for i in range(num_batches + 1)
        ]
        return [
            readable.filter(key_hash.between(start, end - 1))
            for start, end in pairwise(bounds)
        ]

    def _size_what_is_held(self, candidates: DataFrame) -> DataFrame:
        """Size the databases whose content is available, deferring the rest to a later run."""
        inputs = self._inputs
        readable = sizing.exclude_failed_databases(candidates, self._errors)
        tables = selection.get_tenant_tables(inputs.table_inventory, readable)
        sizes = sizing.table_sizes(
            tables, self._errors, inputs.content, self._settings.sample_rows
        )
        sizes = materialize(sizes, "sizes")
        self._unseen.append(
            missing_content := sizing.find_databases_missing_content(tables, sizes)
        )
        return sizing.sum_table_sizes(
            readable.join(missing_content, DATABASE_KEY, "left_anti"), sizes
        )

    def _size_in_place(self, candidates: DataFrame) -> DataFrame:
        """Size tables by querying the source directly, treating failures as access errors."""
        inputs = self._inputs
        readable = sizing.exclude_failed_databases(candidates, self._errors)
        tables = materialize(
            selection.get_tenant_tables(inputs.table_inventory, readable), "tables"
        )
        metrics = size_inventoried_tables(
            tables, inputs.open_table, self._settings.sample_rows
        )
        sizes = tables.join(metrics, "table_id")
        failures = sizes.filter(F.col("error").isNotNull()).select(
            *DATABASE_KEY, "table_id"
        )
        self._errors = union_by_name([self._errors, failures])
        return sizing.sum_table_sizes(
            sizing.exclude_failed_databases(readable, failures), sizes
        )

"""Import and export ratios between the ratio store and legacy JSON files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.jobs.ratio_refresh import RatioRefresh
from meterbook.session import run_concurrently
from meterbook.settings import RunSettings
from meterbook.sinks.files import (
    HadoopPath,
    ManagedFolder,
    publish_parts,
    write_text_atomically,
)
from meterbook.sinks.ratio_store import RatioStore
from meterbook.sinks.scratch import materialize
from meterbook.sinks.tables import ParquetTable
from meterbook.sources.account_folders import account_folder, read_account_folders
from meterbook.sources.inputs import Inputs
from meterbook.sources.ratio_files import (
    get_latest_ratios,
    parse_ratio_files,
    explode_ratios,
)
from meterbook.sources.ratio_folder import RatioFolder
from meterbook.sources.schemas import RATIO_FILES_SCHEMA, create_local_df

EXPORT_FILE = "ratios.json"

IMPORTED_RATIOS_SCHEMA = {
    "file_id": "bigint",
    "account": "string",
    "ratio_key": "string",
    "database_name": "string",
    "ratio": "double",
}
REJECTED_FILES_SCHEMA = {**RATIO_FILES_SCHEMA, "reason": "string"}

_ACCOUNT_RATIO_KEY = ["account", "ratio_key"]


def import_ratio_files(
    ratio_files: DataFrame, target: HadoopPath, quarantine: HadoopPath
) -> DataFrame:
    """Append new entries from valid ratio files to the ``target`` table and return that table."""
    parsed = materialize(parse_ratio_files(ratio_files), "ratio-files")
    table = ParquetTable(target, IMPORTED_RATIOS_SCHEMA)
    run_concurrently(
        target.spark,
        [
            lambda: table.append_missing(
                explode_ratios(parsed), ["file_id", "ratio_key"]
            ),
            lambda: _quarantine_rejected_files(parsed, quarantine),
        ],
    )
    return table.read()


def migrate_ratio_files(
    ratio_files: DataFrame, store: RatioStore, quarantine: HadoopPath
) -> None:
    """Save the latest ratio from the files for each database that is missing from the store."""
    parsed = materialize(parse_ratio_files(ratio_files), "ratio-files")
    run_concurrently(
        quarantine.spark,
        [
            lambda: store.add(get_latest_ratios(explode_ratios(parsed))),
            lambda: _quarantine_rejected_files(parsed, quarantine),
        ],
    )


def refresh_ratio_folder(
    inputs: Inputs, settings: RunSettings, folder: RatioFolder, quarantine: HadoopPath
) -> DataFrame:
    """Compute ratios for databases missing from a flat folder's files and update those files.

    Existing entries are preserved, and files with no new entries are not rewritten. An invalid
    file is treated as empty, and its content is quarantined before it is overwritten. Returns the
    entries of all files, read back after the write, with ``is_new`` flagging the added ones.
    """
    parsed = materialize(parse_ratio_files(folder.read()), "ratio-files")
    _quarantine_rejected_files(parsed, quarantine)
    existing = materialize(
        explode_ratios(parsed).select(*_ACCOUNT_RATIO_KEY, "ratio"), "old-members"
    )

    def with_ratio_key(databases: DataFrame) -> DataFrame:
        key = F.concat_ws("_", "file_label", "database_name")
        return databases.join(folder.owners, "account").withColumn("ratio_key", key)

    refresh = RatioRefresh(inputs, settings)
    missing = materialize(
        with_ratio_key(refresh.candidates).join(
            existing, _ACCOUNT_RATIO_KEY, "left_anti"
        ),
        "pending",
    )
    added = materialize(
        with_ratio_key(refresh.measure(missing)).select(*existing.columns),
        "new-members",
    )
    entries_to_rewrite = existing.join(added.select("account").distinct(), "account")
    _write_json_objects(
        entries_to_rewrite.unionByName(added), folder.folder, folder.file_of
    )

    entries = (
        explode_ratios(parse_ratio_files(folder.read()))
        .join(
            added.select(*_ACCOUNT_RATIO_KEY, F.lit(True).alias("is_new")),
            _ACCOUNT_RATIO_KEY,
            "left",
        )
        .join(folder.owners, "account")
        .select("account", "file_label", "ratio_key", "ratio", "is_new")
    )
    return entries.fillna({"is_new": False})


def export_ratio_files(
    ratios: DataFrame,
    account_config: DataFrame,
    folder: HadoopPath,
    pattern: str | None = None,
) -> None:
    """Write ``account=<name>/ratios.json`` for every configured account that has ratios.

    If ``pattern`` is given, the flat ``RatioFolder`` layout is used instead. A stale export whose
    account no longer has ratios is overwritten with an empty JSON object.
    """
    if pattern is None:
        accounts = [
            account for (account,) in account_config.select("account").collect()
        ]
        file_by_account = {
            account: account_folder(folder, account) / EXPORT_FILE
            for account in accounts
        }
        previous_files = [
            f / EXPORT_FILE for f in folder.children() if f.name.startswith("account=")
        ]
    else:
        file_by_account = RatioFolder(folder, account_config, pattern).file_of
        previous_files = list(file_by_account.values())
    key = names.ratio_key("account_key", "database_name").alias("ratio_key")
    entries = ratios.join(account_config, "account").select("account", key, "ratio")
    written_paths = _write_json_objects(entries, folder, file_by_account)
    for file in previous_files:
        if file.path not in written_paths and file.exists():
            write_text_atomically(file, "{\n}\n")


def read_exported_ratios(folder: HadoopPath) -> DataFrame:
    """Read the entries written by ``export_ratio_files``, parsing line by line for parallelism.

    Raises ``ValueError`` unless each file has both braces and comma-separated entries.
    """
    lines = read_account_folders(
        folder, {"value": "string", "account": "string"}, "text"
    )
    line = F.col("value")
    entry_count = F.count_if(line.startswith('"'))
    comma_count = F.count_if(line.endswith(","))
    has_braces = (F.count_if(line == "{") == 1) & (F.count_if(line == "}") == 1)
    is_valid = (
        has_braces
        & (F.count("*") == entry_count + 2)
        & (comma_count == F.greatest(entry_count - 1, F.lit(0)))
    )
    if (
        malformed := lines.groupBy("account")
        .agg(is_valid.alias("intact"))
        .filter("not intact")
        .first()
    ):
        raise ValueError(
            f"the ratio file of account {malformed.account} is not one JSON object"
        )
    entry_json = F.concat(F.lit("{"), F.rtrim(line, F.lit(",")), F.lit("}"))
    entry = F.from_json(entry_json, "map<string, double>", {"mode": "FAILFAST"})
    return lines.filter(line.startswith('"')).select(
        "account", F.explode(entry).alias("ratio_key", "ratio")
    )


def _write_json_objects(
    entries: DataFrame, folder: HadoopPath, file_by_account: Mapping[str, HadoopPath]
) -> set:
    """Overwrite the JSON file of each account in ``entries`` and return the paths written.

    To avoid building an account's whole object in one task, each entry becomes one line, and the
    lines are sorted and written in parallel. An account's first and last lines include the braces.
    """
    spark = folder.spark
    key = F.col("ratio_key")
    files = list(file_by_account.values())
    file_indexes = [
        {"account": account, "file": index}
        for index, account in enumerate(file_by_account)
    ]
    key_bounds = entries.groupBy("account").agg(
        F.min(key).alias("first"), F.max(key).alias("last")
    )
    key_bounds = key_bounds.join(
        create_local_df(spark, {"account": "string", "file": "int"}, file_indexes),
        "account",
    )
    # JSON has no infinity literal, so write a number that overflows a double and parses as infinity.
    entry_json = F.regexp_replace(
        F.to_json(F.create_map(key, "ratio")), '"(-?)Infinity"}$', "$11e999}"
    )
    line = F.concat(
        F.when(key == F.col("first"), "{\n").otherwise(""),
        F.substr(entry_json, F.lit(2), F.length(entry_json) - 2),
        F.when(key == F.col("last"), "\n}").otherwise(","),
    )
    lines = entries.join(key_bounds, "account").select("file", key, line.alias("line"))
    with ManagedFolder(folder, "_staging") as staging:
        lines.orderBy("file", key).drop("ratio_key").write.partitionBy("file").text(
            staging.path
        )
        outputs = [
            (partition_dir, files[int(partition_dir.name.partition("=")[2])])
            for partition_dir in staging.children()
        ]
        for _, file in outputs:
            file.parent.make_folder()
        run_concurrently(
            spark,
            [
                partial(publish_parts, partition_dir, file)
                for partition_dir, file in outputs
            ],
        )
    return {file.path for _, file in outputs}


def _quarantine_rejected_files(parsed: DataFrame, folder: HadoopPath) -> None:
    rejected = parsed.filter(F.col("reason").isNotNull())
    ParquetTable(folder, REJECTED_FILES_SCHEMA).append_missing(rejected, ["file_id"])

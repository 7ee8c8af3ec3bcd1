"""Read the legacy flat folder layout: one JSON ratio file per environment and region."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.sinks.files import HadoopPath
from meterbook.sources.schemas import (
    RATIO_FILES_SCHEMA,
    conform_to_schema,
    create_local_df,
    create_empty_df,
)

FILE_PATTERN = "ratios_{label}.json"


class RatioFolder:
    """Maps ratio files to accounts by file name.

    Args:
        folder: The folder containing the files. Files that match no account are ignored.
        account_config: Provides each account's ``<Env>_<Region>`` label. If several accounts share
            a label, the one that sorts first owns the file.
        pattern: The file name template, with a ``{label}`` placeholder.

    Attributes:
        owners: The ``account`` and ``file_label`` of each account that owns a file.
        file_of: Maps each owning account to its file path, which may not exist yet.
    """

    def __init__(
        self, folder: HadoopPath, account_config: DataFrame, pattern: str = FILE_PATTERN
    ) -> None:
        if "{label}" not in pattern or "/" in pattern:
            raise ValueError("the pattern must be a file name with {label} in it")
        label_col = names.file_label("account_key").alias("file_label")
        self.folder = folder
        self.owners = account_config.groupBy(label_col).agg(
            F.min("account").alias("account")
        )
        self.file_of = {
            account: folder / pattern.replace("{label}", _escape_label(label))
            for label, account in self.owners.collect()
        }
        if hidden_files := [
            f.name for f in self.file_of.values() if f.name.startswith(("_", "."))
        ]:
            raise ValueError(
                f"Spark does not read hidden files such as {hidden_files[0]}"
            )

    def read(self) -> DataFrame:
        """Read the accounts' existing files, including empty ones, as a ``ratio_files`` table."""
        spark = self.folder.spark
        existing_names = {file.name for file in self.folder.children()}
        account_files = [
            {"account": account, "name": file.name}
            for account, file in self.file_of.items()
            if file.name in existing_names
        ]
        if not account_files:
            return create_empty_df(spark, RATIO_FILES_SCHEMA)
        modified_at = F.col("modificationTime").cast("timestamp_ntz")
        contents_df = spark.read.load(self.folder.path, "binaryFile").select(
            F.substring_index("path", "/", -1).alias("name"),
            F.convert_timezone(None, F.lit("UTC"), modified_at).alias("saved_at"),
            F.col("content").cast("string").alias("body"),
        )
        files_df = create_local_df(
            spark, {"account": "string", "name": "string"}, account_files
        )
        files_df = files_df.join(contents_df, "name", "left").fillna({"body": ""})
        return conform_to_schema(
            files_df.withColumn("file_id", F.xxhash64("name", "body")),
            RATIO_FILES_SCHEMA,
        )


def _escape_label(label: str) -> str:
    """Percent-encode characters that are unsafe in file names."""
    return re.sub(r"[\x00-\x1f%/:\\]", lambda match: f"%{ord(match[0]):02X}", label)

"""A versioned Parquet table for jobs that read and overwrite the same state.

Rows are written to a new folder and become visible only once a numbered commit file references
them. The same file stores the job's progress, so data and progress are committed atomically, and
an interrupted job leaves the previous version current.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.sinks.files import HadoopPath, ManagedFolder
from meterbook.sinks.tables import small_file_writer, get_partition_values
from meterbook.sources.schemas import Schema, conform_to_schema, to_ddl, create_empty_df

Progress = Mapping[str, Any]

_PART, _WHOLE = "part", "all"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: each partition's data folder and the job's progress."""

    version: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    progress: Progress = field(default_factory=dict)
    partition: str | None = None


class VersionedTable:
    """A table that supports atomic overwrites, either in full or by partition.

    Uses optimistic concurrency control: an instance starts from the latest version at the time it
    is opened. If another writer commits first, its next commit fails rather than overwrite that.

    Args:
        folder: The table location. A missing folder is treated as an empty table.
        schema: The table schema.
        partition_expr: A SQL expression that evaluates to each row's partition, as a date or a
            plain name. If set, a save overwrites only the partitions present in the data. An
            existing table keeps the expression that it was created with.
        keep_history: Whether to keep every version readable. If false, folders written by this
            instance are deleted once neither the current nor the previous version references them.
            Folders from earlier runs are never deleted here; ``superseded`` lists them.
    """

    def __init__(
        self,
        folder: HadoopPath,
        schema: Schema,
        partition_expr: str | None = None,
        keep_history: bool = False,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self._keep_history = keep_history
        self._written: list[ManagedFolder] = []
        commit_files = (folder / "commits").children()
        self.head = _load_commit(commit_files[-1]) if commit_files else Commit()
        self.partition = (
            None
            if _WHOLE in self.head.folders
            else self.head.partition or partition_expr
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version``, defaulting to the current version."""
        commit = (
            self.head if version is None else _load_commit(self._commit_file(version))
        )
        return self._scan(commit.folders.values())

    def read_overlapping(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the partitions present in ``df``, for use in a merge."""
        folders = self.head.folders
        if not (self.partition and folders):
            return self.read()
        partition_names = (
            f"{_PART}={value}"
            for value in get_partition_values(df, F.expr(self.partition))
        )
        return self._scan(folders[name] for name in partition_names if name in folders)

    def read_last_saved(self) -> DataFrame:
        """Read only the partitions written by the latest commit."""
        folders = self.head.folders.values()
        return self._scan(
            path for path in folders if path.startswith(f"v{self.head.version}-")
        )

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [_load_commit(file) for file in (self.folder / "commits").children()]

    def superseded(self) -> list[HadoopPath]:
        """List old data folders that neither the current nor the previous version references."""
        referenced_folders = _get_referenced_folders(
            map(_load_commit, (self.folder / "commits").children()[-2:])
        )
        return [
            child
            for child in self.folder.children()
            if (match := re.fullmatch(r"v(\d+)-[0-9a-f]{32}", child.name))
            and int(match[1]) <= self.head.version
            and child.name not in referenced_folders
        ]

    def save(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Write ``df`` and commit it as the next version."""
        version_folder = ManagedFolder(self.folder, f"v{self.head.version + 1}")
        df = conform_to_schema(df, self.schema)
        if self.partition:
            partitioned_df = df.withColumn(_PART, F.expr(self.partition)).hint(
                "rebalance", _PART
            )
            small_file_writer(partitioned_df).partitionBy(_PART).parquet(
                version_folder.path
            )
            folders = {
                part.name: f"{version_folder.name}/{part.name}"
                for part in version_folder.children()
            }
        else:
            df.write.parquet(version_folder.path)
            folders = {_WHOLE: version_folder.name}
        folders = {**self.head.folders, **folders}
        self._commit(
            Commit(self.head.version + 1, folders, progress or {}, self.partition),
            version_folder,
        )

    def _commit(self, commit: Commit, version_folder: ManagedFolder) -> None:
        temp_file = version_folder / "_commit.json"
        temp_file.write_text(json.dumps(asdict(commit)))
        (self.folder / "commits").make_folder()
        temp_file.move_to(self._commit_file(commit.version))
        previous, self.head = self.head, commit
        if not self._keep_history:
            self._written.append(version_folder)
            self._remove_superseded([previous, commit])

    def _remove_superseded(self, retained_commits: Sequence[Commit]) -> None:
        referenced_folders = _get_referenced_folders(retained_commits)
        for folder in self._written:
            if folder.name not in referenced_folders:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.name in referenced_folders
        ]

    def _commit_file(self, version: int) -> HadoopPath:
        return self.folder / "commits" / f"{version:012d}.json"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        spark = self.folder.spark
        paths = [(self.folder / name).path for name in folders]
        if not paths:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(to_ddl(self.schema)).parquet(*paths)


def _get_referenced_folders(commits: Iterable[Commit]) -> set[str]:
    return {
        path.partition("/")[0] for commit in commits for path in commit.folders.values()
    }


def _load_commit(commit_file: HadoopPath) -> Commit:
    return Commit(**json.loads(commit_file.read_text()))

"""Hadoop FileSystem helpers for file operations that Spark's writers do not provide."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class HadoopPath:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[HadoopPath]:
        """List non-hidden entries sorted by name, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def write_joined(self, parts: Sequence[HadoopPath]) -> None:
        """Create this file by concatenating ``parts``, which may be deleted in the process.

        File systems with native concat support (HDFS) relink blocks without copying data. On
        others, the bytes are streamed through a small buffer.
        """
        sources = [
            p._path for p in parts if self._fs.getFileStatus(p._path).getLen() > 0
        ]
        supports_concat = self._fs.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        )
        with closing(self._fs.create(self._path, False)) as output_stream:
            for source in [] if supports_concat else sources:
                with closing(self._fs.open(source)) as input_stream:
                    self._hadoop("io.IOUtils").copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES
                    )
        if supports_concat and sources:
            self._fs.concat(self._path, self._java_array("fs.Path", sources))

    def move_to(self, target: HadoopPath, replace: bool = False) -> None:
        """Atomically rename to ``target``. Fails if it exists, unless ``replace`` is set."""
        option = self._hadoop("fs.Options$Rename").valueOf(
            "OVERWRITE" if replace else "NONE"
        )
        context = self._hadoop("fs.FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(
            self._path, target._path, self._java_array("fs.Options$Rename", [option])
        )

    @cached_property
    def _path(self):
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def _conf(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self._conf)

    def _hadoop(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, f"org.apache.hadoop.{class_name}")

    def _java_array(self, class_name: str, items: Sequence[object]):
        array = self.spark.sparkContext._gateway.new_array(
            self._hadoop(class_name), len(items)
        )
        for index, item in enumerate(items):
            array[index] = item
        return array


class ManagedFolder(HadoopPath):
    """A folder with a generated unique name. This library never deletes any other kind of path."""

    def __init__(self, parent: HadoopPath, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()


def publish_parts(
    folder: HadoopPath, target: HadoopPath, first: HadoopPath | None = None
) -> None:
    """Concatenate the Spark part files in ``folder``, in task order, into ``target``."""
    parts = sorted(folder.children(), key=lambda part: int(part.name.split("-")[1]))
    merged_file = folder / "_whole"
    merged_file.write_joined([first, *parts] if first else parts)
    merged_file.move_to(target, replace=True)


def write_text_atomically(target: HadoopPath, text: str) -> None:
    """Atomically create or overwrite a small text file."""
    with ManagedFolder(target.parent, "_staging") as staging:
        (staging / "text").write_text(text)
        (staging / "text").move_to(target, replace=True)

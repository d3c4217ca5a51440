"""Path utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from copy import copy
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from framewell.session import configure, empty_dataframe

# Matches names that readers treat as data. Names starting with `_` or `.` are metadata.
VISIBLE_GLOB = "[^_.]*"

_REQUESTS_AT_ONCE = 16


def unique_name() -> str:
    """Generate a unique name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y-%m-%d-%H%M%S-%f}-{uuid.uuid4().hex}"


class Location:
    """A file or directory accessed with the session's Hadoop configuration and credentials.

    This class handles paths and metadata. Row data is read and written by Spark.
    """

    def __init__(self, spark: SparkSession, path: "str | Location") -> None:
        self.spark = configure(spark)
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        self._new_path = hadoop_fs.Path
        self._paths_of = hadoop_fs.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._path = f"{self._path}/{name}".rstrip("/")
        return child

    def _handle(self):
        return self._new_path(self._path)

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self._path.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers match it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._handle())

    def holds_more_than(self, count: int) -> bool:
        """Return whether this directory has more than `count` entries, without a full listing."""
        if not self.exists():
            return False
        entries = self._files.listStatusIterator(self._handle())
        return all(
            entries.hasNext() and entries.next() is not None for _ in range(count + 1)
        )

    def glob(self, pattern: str = VISIBLE_GLOB) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this directory."""
        matches = self._files.globStatus(self._new_path(f"{self.pattern}/{pattern}"))
        if not matches:
            return []

        # Concatenate the paths in the JVM to avoid several Py4J calls per file.
        paths = self._as_sequence(self._paths_of(matches)).mkString("\0").split("\0")
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self) -> "Location":
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._handle())
        return self

    def make_temporary_folder(
        self, prefix: str, scope: ExitStack | None = None
    ) -> "Location":
        """Create a subdirectory that is deleted when `scope` (by default, the application) exits."""
        temp_dir = (self / f"{prefix}-{unique_name()}").make_folder()
        if scope is None:
            self._files.deleteOnExit(temp_dir._handle())
        else:
            scope.callback(self._files.delete, temp_dir._handle(), True)
        return temp_dir

    def move_to(self, target: "Location") -> None:
        """Rename to a path that does not exist yet, in a folder that does."""
        if not self._files.rename(self._handle(), target._handle()):
            raise OSError(f"could not move {self} to {target}")

    def move_files(self, paths: Sequence[str], target: "Location") -> None:
        """Move files from this directory to `target`, preserving their relative paths."""
        parent_dirs = {path.rpartition("/")[0] for path in paths}
        with ThreadPoolExecutor(_REQUESTS_AT_ONCE) as pool:
            list(
                pool.map(
                    lambda parent_dir: (target / parent_dir).make_folder(), parent_dirs
                )
            )
            list(pool.map(lambda path: (self / path).move_to(target / path), paths))

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._handle())
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._handle(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_parquet(
        self, schema: StructType, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a Parquet table, or only the given subpaths. A missing table is treated as empty."""
        if paths is None:
            paths = [""] if self.exists() else []
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*((self / path).pattern for path in paths))

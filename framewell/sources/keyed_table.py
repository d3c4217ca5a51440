"""A merge-on-read Parquet table that supports upserts without a full rewrite.

Each upsert writes a new version directory, and a key's rows come from the latest version that has
the key. The latest versions are periodically compacted into one directory, sorted by key, and the
originals are no longer read. A directory larger than all later ones combined is skipped, so a large
table is rewritten only once the accumulated changes match its size. A version is committed once an
empty marker file with its name exists in `_versions`. Writing the latest version again is a no-op,
so replaying a micro-batch is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framewell.operators.skew import join_aggregate
from framewell.session import estimated_bytes
from framewell.sources.location import Location, unique_name

_FULL = "whole"
_CHANGES = "changes"

# A directory of kind `merged2` supersedes all live directories except the first two.
_MERGED = "merged"

# Lookups with up to this many distinct values of the first key column use predicate pushdown.
_MAX_PUSHED_VALUES = 1000


def _parse_version(folder: str) -> int:
    return int(folder.split("-")[0])


def _parse_kind(folder: str) -> str:
    return folder.split("-")[1]


class KeyedTable:
    """Reads and upserts the table at a given location. Supports one writer at a time."""

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: Sequence[str],
        max_versions: int = 32,
    ) -> None:
        self.location = location
        self.schema = schema.toNullable()
        self._stored_schema = StructType([*self.schema]).add("_version", "long")
        self._versions = location / "_versions"
        self._key = list(key)
        self._max_versions = max_versions

    def read(
        self, *, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the snapshot immediately preceding version `before`.

        `keys` contains the first or all key columns. Only matching rows are merged, and row groups
        that contain none of its values for the first key column are skipped.
        """
        return self._current(self._live_folders(before), keys)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert `df`, replacing all stored rows with matching keys, and return the written rows.

        Writes to `version`, by default the next one. Skips the write if it is already the latest.
        """
        folders = self._live_folders()
        latest_version = max(map(_parse_version, folders), default=-1)
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.location} is at version {latest_version}, not {version}; "
                "a stream that starts afresh needs a new location"
            )
        if version == latest_version:
            written_folders = self._versions.glob(f"{version:012d}-{_CHANGES}-*")

            # A stateful stream commits its state only when the micro-batch is fully consumed.
            df.write.format("noop").mode("append").save()
        else:
            written_folders = [self._write(df, version, _CHANGES)]
            folders += written_folders
        if len(folders) > self._max_versions:
            self._merge_newest(folders)
        return self.location.read_parquet(self.schema, written_folders)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write(df, self._latest_version() + 1, _FULL)

    def _current(
        self, folders: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        filter_by_keys = self._lookup(keys if folders else None)
        df = filter_by_keys(
            self.location.read_parquet(self._stored_schema, folders[:1])
        )
        if len(folders) > 1:
            updates_df = filter_by_keys(
                self.location.read_parquet(self._stored_schema, folders[1:])
            )
            max_versions_df = updates_df.groupBy(*self._key).agg(
                F.max("_version").alias("_version")
            )
            latest_df = join_aggregate(
                updates_df, max_versions_df, max_versions_df.columns, "left_semi"
            )
            df = join_aggregate(
                df, max_versions_df, self._key, "left_anti"
            ).unionByName(latest_df)
        return df.select(*self.schema.names)

    def _merge_newest(self, folders: Sequence[str]) -> None:
        scans = (
            self.location.read_parquet(self._stored_schema, [folder])
            for folder in folders
        )
        sizes = list(map(estimated_bytes, scans))
        num_retained = 0
        while num_retained < self._max_versions // 2 and sizes[num_retained] > sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        merged_df = self._current(folders[num_retained:]).orderBy(*self._key)
        self._write(
            merged_df,
            _parse_version(folders[-1]),
            f"{_MERGED}{num_retained}" if num_retained else _FULL,
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        folder = f"{version:012d}-{kind}-{unique_name()}"
        versioned_df = df.withColumn("_version", F.lit(version)).to(self._stored_schema)
        versioned_df.write.parquet(str(self.location / folder))
        (self._versions / folder).write_text("")
        return folder

    def _latest_version(self) -> int:
        return max(map(_parse_version, self._versions.glob()), default=-1)

    def _live_folders(self, before: int | None = None) -> list[str]:
        live_folders = []
        for folder in self._versions.glob():
            if before is not None and _parse_version(folder) >= before:
                break
            if (kind := _parse_kind(folder)) == _FULL:
                live_folders.clear()
            elif kind != _CHANGES:
                del live_folders[int(kind.removeprefix(_MERGED)) :]
            live_folders.append(folder)
        return live_folders

    def _lookup(self, keys: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
        if keys is None:
            return lambda df: df
        join_keys = [name for name in self._key if name in keys.columns]
        values = [
            value
            for (value,) in keys.select(join_keys[0])
            .distinct()
            .take(_MAX_PUSHED_VALUES + 1)
        ]
        pushdown_filter = (
            F.col(join_keys[0]).isin(values)
            if len(values) <= _MAX_PUSHED_VALUES
            else F.lit(True)
        )
        return lambda df: df.filter(pushdown_filter).join(
            keys.select(*join_keys).distinct(), join_keys, "left_semi"
        )

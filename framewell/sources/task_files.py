"""Executor-side helpers to list, read, write and move small files using PyArrow file systems.

A key is a path relative to a root directory, which is given as a Hadoop-style URI.
"""

import logging
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Row
from pyspark.sql.pandas.types import to_arrow_schema

from framewell.schema import FILE_CONTENTS, LISTING

logger = logging.getLogger(__name__)

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 * 2**20
_REQUESTS_AT_ONCE = 8

# Error codes that Amazon S3 and Azure Storage return for objects in cold storage.
_ARCHIVED_ERROR_PATTERN = re.compile(
    "InvalidObjectState|INVALID_OBJECT_STATE|BlobArchived"
)

Batches = Iterator[pa.RecordBatch]


def _open_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for `root` and its base path, with a trailing slash."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(.*)", root
    ).groups("")
    scheme = "s3" if scheme == "s3a" else scheme
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{scheme}://{authority}{quote(path)}/"
    )
    return filesystem, base_path.rstrip("/") + "/"


def _content(files: fs.FileSystem, path: str) -> bytes:
    with files.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _map_concurrently(func: Callable, items: Iterable) -> Iterator:
    """Map an I/O-bound function over items in a thread pool, in chunks to bound memory use."""
    with ThreadPoolExecutor(_REQUESTS_AT_ONCE) as pool:
        for chunk in batched(items, 4 * _REQUESTS_AT_ONCE):
            yield from pool.map(func, chunk)


def _scan_folder(
    files: fs.LocalFileSystem, path: str, recursive: bool, limit: int
) -> Iterator[fs.FileInfo]:
    """Lazily list a mounted directory, fetching metadata only for the first `limit` entries."""
    info = files.get_file_info(path)
    if info.is_file:
        yield info
    elif info.type == fs.FileType.Directory:
        with os.scandir(path) as entries:
            for index, entry in enumerate(entries):
                if index < limit and (recursive or entry.is_file()):
                    yield from _scan_folder(files, entry.path, recursive, limit)
                else:
                    yield fs.FileInfo(entry.path)


def open_folders(
    root: str, batches: Batches, *, recursive: bool, names_per_task: int
) -> Batches:
    """Expand each unresolved listing entry (null size) into file metadata or directory contents.

    Mounted directories are streamed rather than held in memory, and entries beyond `names_per_task`
    are left unresolved for other tasks. Object stores return each listing with full metadata.
    """
    filesystem, base_path = _open_file_system(root)

    def list_entries(relative_path: str) -> Iterator[dict]:
        path = (base_path + relative_path).rstrip("/")
        if isinstance(filesystem, fs.LocalFileSystem):
            file_infos = _scan_folder(filesystem, path, recursive, names_per_task)
        else:
            selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
            file_infos = (
                i
                for i in filesystem.get_file_info(selector)
                if i.is_file or not recursive
            )
        for info in file_infos:
            key = info.path.removeprefix(base_path)
            yield {"key": key, "size_bytes": info.size, "modified_at": info.mtime}

    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in (list_entries(row["key"]) if row["size_bytes"] is None else [row])
    )
    for chunk in batched(entries, _NAMES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(LISTING))


def read_files(root: str, batches: Batches) -> Batches:
    """Read the `content` for each `key`, using null if the file is missing or archived.

    Any other error, such as a timeout, fails the task so that Spark retries it.
    """
    filesystem, base_path = _open_file_system(root)
    schema = to_arrow_schema(FILE_CONTENTS)

    def fetch(key: str) -> dict:
        try:
            return {"key": key, "content": _content(filesystem, base_path + key)}
        except OSError as error:
            if not isinstance(
                error, FileNotFoundError
            ) and not _ARCHIVED_ERROR_PATTERN.search(str(error)):
                raise
            logger.warning("%s is unavailable: %s", key, error)
            return {"key": key, "content": None}

    for batch in batches:
        records, buffered_bytes = [], 0
        for record in _map_concurrently(fetch, batch["key"].to_pylist()):
            records.append(record)
            buffered_bytes += len(record["content"] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)


def write_files(root: str, rows: Iterable[Row]) -> None:
    """Write each row's `content` to its `key`, skipping existing files with identical content."""
    filesystem, base_path = _open_file_system(root)

    def upload(row: Row) -> bool:
        path = base_path + row.key
        if filesystem.get_file_info(path).is_file:
            if _content(filesystem, path) != row.content:
                raise FileExistsError(
                    f"{row.key} has already been uploaded with other content"
                )
            return False

        # Write to a temp file and rename, so a failed task leaves no partial file to be ingested.
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(row.content)
        filesystem.move(temp_path, path)
        return True

    written_count = sum(_map_concurrently(upload, rows))
    logger.info("wrote %d file(s) under %s", written_count, root)


def move_files(root: str, target_root: str, rows: Iterable[Row]) -> None:
    """Move the file for each `key` to `target_root`. Task retries skip files already moved."""
    (filesystem, source_base), (_, target_base) = _open_file_system(
        root
    ), _open_file_system(target_root)

    def move(row: Row) -> bool:
        source = source_base + row.key
        target = target_base + row.key
        filesystem.create_dir(target.rpartition("/")[0])
        if [info.is_file for info in filesystem.get_file_info([source, target])] == [
            False,
            True,
        ]:
            return False
        filesystem.move(source, target)
        return True

    moved_count = sum(_map_concurrently(move, rows))
    logger.info("moved %d file(s) to %s", moved_count, target_root)

"""List and open source files. Tasks open files directly so that they read only the byte ranges they need.

Each top-level directory in a source folder is a feed. ``feed12`` and ``feed_id=12`` map to feed 12, and any other name
is hashed to an ID. Files directly in the source folder or its ``pq`` subdirectory belong to feed 0. The delivery time
is the file's modification time. Copies of old deliveries can override it with a ``delivered_at=MICROSECONDS`` directory.
"""

import fnmatch
import io
import os
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import RequestError
from quarterbook.session import get_parallelism
from quarterbook.sources.expand import expand_rows
from quarterbook.sources.hadoop import HadoopFolder


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    remote_match = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(.*)", uri, re.DOTALL)
    if not remote_match:
        return LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", uri))
    scheme, authority, path = remote_match.groups()
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def open_file(content: bytes | None, uri: str | None) -> BinaryIO:
    """Open a seekable file from ``content``, or from ``uri`` if ``content`` is None."""
    if content is not None:
        return io.BytesIO(content)
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def content_or_location(files_df: DataFrame, bytes_column: str) -> list[str]:
    """Return SQL expressions for the ``content`` and ``uri`` arguments of ``open_file``. The unused one is null."""
    if bytes_column in files_df.columns:
        return [f"{bytes_column} AS content", "CAST(NULL AS string) AS uri"]
    return ["CAST(NULL AS binary) AS content", "uri"]


def list_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    excluded_names: tuple[str, ...] = (),
    only_empty: bool = False,
) -> DataFrame:
    """List the files under ``folder`` whose names match a glob, with the columns of ``describe_files``.

    Feed directories are listed on the executors.
    """
    root = HadoopFolder(spark, folder).path
    filesystem, path = resolve_filesystem(root)
    if filesystem.get_file_info(path).type != FileType.Directory:
        raise RequestError(f"{folder} is not a folder")
    names = [
        info.base_name
        for info in filesystem.get_file_info(FileSelector(path))
        if info.base_name not in excluded_names
    ]

    def list_matching_files(name: str) -> Iterator[tuple]:
        filesystem, path = resolve_filesystem(root)
        entry = filesystem.get_file_info(f"{path}/{name}")
        for info in (
            [entry]
            if entry.is_file
            else filesystem.get_file_info(FileSelector(entry.path, recursive=True))
        ):
            if (
                info.is_file
                and fnmatch.fnmatchcase(info.base_name, pattern)
                and not (only_empty and info.size)
            ):
                yield root + info.path.removeprefix(path), info.mtime_ns // 1000

    top_level_df = spark.createDataFrame(
        pa.table({"name": pa.array(names, pa.string())})
    )
    files_df = expand_rows(
        top_level_df, ["name"], list_matching_files, "uri string, modified bigint"
    )
    return describe_files(
        files_df.selectExpr("uri", "timestamp_micros(modified) AS modified_at"), root
    )


def describe_files(files_df: DataFrame, root: str) -> DataFrame:
    """Derive delivery metadata from each file's ``uri`` and ``modified_at``.

    Columns: ``file_path`` (relative to ``root``), ``feed_id``, ``delivered_at`` and ``uri``.
    """
    partitioned_df = files_df.repartition(get_parallelism(files_df.sparkSession), "uri")
    relative_paths_df = partitioned_df.selectExpr(
        "uri", "modified_at", f"substring(uri, {len(root) + 2}) AS below"
    )
    return relative_paths_df.selectExpr(
        "below AS file_path",
        """coalesce(
            try_cast(nullif(regexp_extract(below, '^feed(?:_id=)?(-?[0-9]+)/'), '') AS bigint),
            IF(below RLIKE '^(pq/)?[^/]*$', 0, xxhash64(substring_index(below, '/', 1)))) AS feed_id""",
        """coalesce(
            timestamp_micros(try_cast(nullif(regexp_extract(below, '(?:^|/)delivered_at=(-?[0-9]+)/'), '') AS bigint)),
            modified_at) AS delivered_at""",
        "uri",
    )

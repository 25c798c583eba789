"""Builders for small test tables, archives and files."""

import calendar
import io
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def quarter(year: int, quarter_number: int) -> date:
    """Return the quarter-end date; quarter numbers outside 1 to 4 roll over into earlier or later years."""
    year, quarter_index = divmod(year * 4 + quarter_number - 1, 4)
    return date(
        year, 3 * quarter_index + 3, calendar.monthrange(year, 3 * quarter_index + 3)[1]
    )


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2021, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def zip_bytes(
    members: Mapping | Iterable[tuple], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from the given paths and contents, preserving their order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for path, content in (
            members.items() if isinstance(members, Mapping) else members
        ):
            archive.writestr(path, content)
    return buffer.getvalue()


def parquet_bytes(columns: Mapping, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def corrupt_parquet(parquet: bytes, part: str) -> bytes:
    """Return a copy of the Parquet bytes with the ``footer`` or first ``page`` corrupted."""
    start = (
        4
        if part == "page"
        else len(parquet) - 8 - int.from_bytes(parquet[-8:-4], "little")
    )
    return parquet[:start] + b"\xff" * 12 + parquet[start + 12 :]


def write_file(directory: Path, path: str, content: bytes) -> Path:
    target = directory / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content)
    return target


def get_file_stats(directory: Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under a directory."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }


def section(quarter_end: date, variables: str, rows: Mapping[int, str]) -> str:
    """Build a section's CSV text from comma-separated variable names and each bank's comma-separated values."""
    return f"CERT,CALLYMD,{variables}\n" + "".join(
        f"{cert},{quarter_end},{cells}\n" for cert, cells in rows.items()
    )


def archive_table(
    spark: SparkSession, archives: Mapping[str, bytes], first_hour: int = 0
) -> DataFrame:
    """Build a DataFrame of archives for feed 1, delivered an hour apart in the given order."""
    rows = (
        {
            "archive_path": path,
            "feed_id": 1,
            "delivered_at": timestamp_at_hour(hour),
            "zip_bytes": content,
        }
        for hour, (path, content) in enumerate(archives.items(), first_hour)
    )
    return table(spark, "report_archives", rows)

"""Executor-side helpers that validate Parquet files, inspect their schemas and read them from in-memory bytes."""

import io
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from quarterbook.errors import StorageError
from quarterbook.functions.cells import CELL_TYPES
from quarterbook.sources.files import open_file

# ``read_as`` is the type passed to Spark's reader, or null for unsupported columns. Timestamps are read as raw tick
# counts, because Spark rejects nanosecond precision and would shift other units by the session time zone.
INSPECTION_SCHEMA = """row_count bigint, problem string, columns array<struct<
    name string, type_rank int, spelling string, read_as string, ticks_per_second bigint, zone string>>"""

_ARROW_TYPES = {
    "date": pa.date32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}
_PHYSICAL_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "bigint",
    "INT64": "bigint",
    "INT96": "timestamp",
    "FLOAT": "double",
    "DOUBLE": "double",
    "BYTE_ARRAY": "string",
}
_TICKS_PER_SECOND = {"milliseconds": 10**3, "microseconds": 10**6, "nanoseconds": 10**9}
_BATCH_CELLS = 1 << 20


def inspect_file(content: bytes | None, uri: str | None) -> Iterator[tuple]:
    """Yield a single ``INSPECTION_SCHEMA`` tuple. A file is readable if its footer and all pages can be decoded."""
    with _StoredFile(uri) if content is None else pa.BufferReader(content) as source:
        try:
            file = pq.ParquetFile(source, page_checksum_verification=True)
            file.scan_contents()
            columns = _describe_parquet_columns(file)
        except (pa.ArrowException, OSError, ValueError) as error:
            yield None, str(error), None
        else:
            yield file.metadata.num_rows, None, columns


class _StoredFile(io.RawIOBase):
    """File wrapper that raises ``StorageError`` on I/O failures, since Arrow also uses ``OSError`` for corrupt data."""

    def __init__(self, uri: str):
        self._uri = uri
        with self._guarded():
            self._file = open_file(None, uri)

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        with self._guarded():
            return self._file.read(None if size < 0 else size)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        with self._guarded():
            return self._file.seek(offset, whence)

    @contextmanager
    def _guarded(self) -> Iterator[None]:
        try:
            yield
        except OSError as error:
            raise StorageError(f"{self._uri}: {error}") from error


def _describe_parquet_columns(file: pq.ParquetFile) -> list[tuple]:
    non_repeated_columns = {
        column.path: column for column in file.schema if not column.max_repetition_level
    }
    return [
        (
            field.name.lower(),
            _type_rank(field.type),
            field.name,
            *_get_read_spec(field.type, non_repeated_columns.get(field.name)),
        )
        for field in file.schema_arrow
    ]


def _get_read_spec(
    kind: pa.DataType, column: pq.ColumnSchema | None
) -> tuple[str | None, int | None, str | None]:
    if column is None or pa.types.is_null(kind) or pa.types.is_time(kind):
        return None, None, None
    if pa.types.is_timestamp(kind) and column.physical_type == "INT64":
        return (
            "bigint",
            _TICKS_PER_SECOND[json.loads(column.logical_type.to_json())["timeUnit"]],
            kind.tz or "UTC",
        )
    if pa.types.is_decimal128(kind) or kind == pa.uint64():
        return (
            (
                f"decimal({kind.precision}, {kind.scale})"
                if kind != pa.uint64()
                else "decimal(20, 0)"
            ),
            None,
            None,
        )
    return (
        "date" if pa.types.is_date(kind) else _PHYSICAL_TYPES.get(column.physical_type),
        None,
        None,
    )


def _type_rank(arrow_type: pa.DataType) -> int:
    if pa.types.is_integer(arrow_type) or pa.types.is_null(arrow_type):
        return CELL_TYPES.index("bigint")
    return CELL_TYPES.index(
        "double"
        if pa.types.is_floating(arrow_type) or pa.types.is_decimal(arrow_type)
        else "string"
    )


def read_contents(
    batches: Iterator[pa.RecordBatch], types: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of readable files in batches. Column N goes to ``typedN``, or to ``textN`` if it needs parsing."""
    batch_size = max(1, _BATCH_CELLS // len(types))
    buffered_batches = []
    buffered_rows = 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for file_batch in _read_file_batches(entry, types, batch_size):
            buffered_batches.append(file_batch)
            buffered_rows += file_batch.num_rows
            if buffered_rows >= batch_size:
                yield pa.concat_batches(buffered_batches)
                buffered_batches, buffered_rows = [], 0
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)


def _read_file_batches(
    entry: dict, types: Mapping[str, str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    file = pq.ParquetFile(pa.BufferReader(entry["content"]))
    names_by_lowercase = {
        name.lower(): name for name in reversed(file.schema_arrow.names)
    }
    source_names = {
        name: names_by_lowercase[name.lower()]
        for name in types
        if name.lower() in names_by_lowercase
    }
    for batch in file.iter_batches(
        batch_size, columns=list(source_names.values()), use_threads=False
    ):
        columns = [
            pa.repeat(entry["file_path"], batch.num_rows),
            pa.repeat(entry["feed_id"], batch.num_rows),
        ]
        for name, target_type in types.items():
            typed_values = text_values = None
            if name in source_names:
                typed_values = _converted(batch[source_names[name]], target_type)
                text_values = (
                    _try_cast_to_string(batch[source_names[name]])
                    if typed_values is None
                    else None
                )
            columns.append(
                pa.nulls(batch.num_rows, _ARROW_TYPES[target_type])
                if typed_values is None
                else typed_values
            )
            columns.append(
                pa.nulls(batch.num_rows, pa.string())
                if text_values is None
                else text_values
            )
        output_names = [
            f"{prefix}{index}"
            for index in range(len(types))
            for prefix in ("typed", "text")
        ]
        yield pa.record_batch(columns, names=["file_path", "feed_id", *output_names])


def _converted(values: pa.Array, kind: str) -> pa.Array | None:
    """Cast ``values`` to the type named by ``kind``, or return None if the conversion requires parsing."""
    if values.type == _ARROW_TYPES[kind] and kind != "double":
        return values
    if kind == "date":
        is_date_like = pa.types.is_timestamp(values.type) or pa.types.is_date(
            values.type
        )
        return values.cast(pa.date32(), safe=False) if is_date_like else None
    if pa.types.is_signed_integer(values.type):
        return values.cast(_ARROW_TYPES[kind], safe=False)
    if not pa.types.is_floating(values.type):
        return None
    values = values.cast(pa.float64())
    valid_mask = pc.is_finite(values)
    if kind == "bigint":
        in_range = pc.and_(
            pc.greater_equal(values, -(2.0**63)), pc.less(values, 2.0**63)
        )
        valid_mask = pc.and_(in_range, pc.equal(pc.floor(values), values))
    return pc.if_else(valid_mask, values, None).cast(_ARROW_TYPES[kind], safe=False)


def _try_cast_to_string(values: pa.Array) -> pa.Array | None:
    try:
        return values.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return None

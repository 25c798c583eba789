"""Read and write ``*.warc.zst`` archives: a dictionary in a leading skippable frame, then one frame per record.

Records are small, so the shared Zstandard dictionary provides most of the compression, while each record can still be
decoded independently. This also makes large files splittable across tasks, which stream them via PyArrow file systems.
"""

import math
import struct
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain, takewhile

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import DataCheckError
from quarterbook.functions.sql import exprs
from quarterbook.llm.documents import join_verdicts
from quarterbook.llm.tasks import (
    Batches,
    create_output_folder,
    map_batches,
    iter_batch_slices,
    whole_file,
)
from quarterbook.llm.warc_records import Record, format_record, parse_record
from quarterbook.operators.skew import broadcast_if_small
from quarterbook.scratch import materialize, scratch_scope
from quarterbook.session import get_parallelism
from quarterbook.sources.expand import expand_rows
from quarterbook.sources.files import list_files, open_file

MAX_RECORD_BYTES = 1 << 30
SPLIT_BYTES = 128 << 20
DICTIONARY_BYTES = 112 << 10
DICTIONARY_SAMPLES = 2000

RECORD_SCHEMA = """offset bigint, problem string, record_type string, record_id string, refers_to string, url string,
    date string, payload_bytes bigint, payload_digest string, payload binary"""

# The first of Zstandard's sixteen skippable-frame magic numbers, and the one that marks a dictionary.
_SKIPPABLE, _DICTIONARY = 0x184D2A50, 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"
_SAMPLE_BYTES = 8 << 10
_READ_BYTES, _FEED_BYTES = 4 << 20, 4 << 10


def read_records(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all records from the archives under ``folder``, each with its ``file_path`` and frame ``offset``.

    A frame that can't be decoded, decompresses to more than ``max_record_bytes`` or isn't exactly one valid record
    produces a row with a ``problem`` and null record fields, and reading resumes at the next frame. Empty files and
    folders produce no rows.

    Files are read in parallel in splits of about ``split_bytes``. The split size doesn't affect the result.
    """

    def plan_splits(uri: str) -> Iterator[tuple]:
        with open_file(None, uri) as stream:
            return ((uri, start) for start in range(0, stream.size(), split_bytes))

    def read_split(uri: str, start: int) -> Iterator[tuple]:
        with open_file(None, uri) as stream:
            yield from Archive(stream, max_record_bytes).records(
                start, start + split_bytes
            )

    files = list_files(spark, folder, "*.warc.zst").select("file_path", "uri")
    splits = expand_rows(
        files, ["uri"], plan_splits, "uri string, start bigint"
    ).repartition(get_parallelism(spark))
    return expand_rows(
        splits,
        ["uri", "start"],
        read_split,
        RECORD_SCHEMA,
        size_of=lambda row: len(row[-1] or b""),
    )


class Archive:
    """Buffered reader for the frames of an open archive."""

    def __init__(self, stream: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES):
        self._stream = stream
        self._size = stream.size()
        self._max_bytes = max_record_bytes
        self._buffer, self._buffer_offset = b"", 0
        self._decompressor = zstandard.ZstdDecompressor()

    def records(self, start: int = 0, end: float = math.inf) -> Iterator[tuple]:
        """Yield each frame's offset, its error message or None, and its ``Record`` fields.

        ``start`` and ``end`` advance to a record boundary by the same rule, so adjacent splits yield every row
        exactly once.
        """
        stop = Archive(self._stream, self._max_bytes)._seek_record(end)
        return takewhile(
            lambda row: row[0] < stop, self._rows(self._seek_record(start))
        )

    def _seek_record(self, offset: float) -> int:
        """Return the first safe record boundary at or after ``offset``, or the file size if there is none.

        Also loads the dictionary for that position. A payload that is itself an archive may be stored verbatim,
        including its frames, but only for the length of one block. A run of valid records longer than a block
        therefore can't be inside a payload.
        """
        if not 0 < offset < self._size:
            return min(offset, self._size)
        # A corrupt dictionary is reported by the first split.
        with suppress(DataCheckError, zstandard.ZstdError):
            self._frame(0)
        run_start = None
        for frame_offset, error, *_ in self._rows(self._next_frame(offset)):
            if error:
                run_start = None
            elif run_start is None:
                run_start = frame_offset
                decompressor = self._decompressor
            elif frame_offset - run_start > zstandard.BLOCKSIZE_MAX:
                self._decompressor = decompressor
                return run_start
        return self._size

    def _rows(self, offset: int) -> Iterator[tuple]:
        while offset < self._size:
            end = None
            try:
                content, end = self._frame(offset)
                if content is not None:
                    yield offset, None, *parse_record(content)
            except (DataCheckError, zstandard.ZstdError) as error:
                yield offset, str(error), *[None] * len(Record._fields)
            offset = end or self._next_frame(offset + 1)

    def _frame(self, offset: int) -> tuple[bytes | None, int]:
        """Return a frame's decompressed content (None for a skippable frame) and its end offset."""
        header_size = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
        magic, length = struct.unpack(
            _SKIPPABLE_HEADER_FORMAT, self._read(offset, header_size).ljust(header_size)
        )
        if magic & ~0xF != _SKIPPABLE:
            return self._unpacked(offset)
        start = offset + header_size
        if start + length > self._size or length > self._max_bytes:
            raise DataCheckError("a skippable frame is cut off or too large")
        if magic == _DICTIONARY:
            # The dictionary may itself be compressed, without using a dictionary.
            self._decompressor, content = zstandard.ZstdDecompressor(), self._read(
                start, length
            )
            content = (
                self._unpacked(start)[0]
                if content.startswith(zstandard.FRAME_HEADER)
                else content
            )
            self._decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        return None, start + length

    def _unpacked(self, offset: int) -> tuple[bytes, int]:
        decompressor = self._decompressor.decompressobj()
        content = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _FEED_BYTES)
            if not chunk:
                raise DataCheckError("the frame is cut off")
            content += decompressor.decompress(chunk)
            offset += len(chunk)
            if len(content) > self._max_bytes:
                raise DataCheckError(
                    f"the record has more than {self._max_bytes} bytes"
                )
        return bytes(content), offset - len(decompressor.unused_data)

    def _next_frame(self, offset: int) -> int:
        for start in range(offset, self._size, _FEED_BYTES):
            position = self._read(
                start, _FEED_BYTES + len(zstandard.FRAME_HEADER)
            ).find(zstandard.FRAME_HEADER)
            if position >= 0:
                return start + position
        return self._size

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if (
            not self._buffer_offset
            <= offset
            <= self._buffer_offset + len(self._buffer) - length
        ):
            self._buffer, self._buffer_offset = (
                self._stream.read_at(max(length, _READ_BYTES), offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_offset : offset - self._buffer_offset + length
        ]


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Archive each row (``page_id``, ``url``, ``html``) in a new or empty folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: one row with the smallest id (nulls last)
    becomes the response record, and all others, including duplicates of that row, become revisit records. Null html
    is written as an empty payload, and payloads are never truncated. A null or empty URL becomes ``about:blank``;
    spaces and control characters in URLs are percent-encoded. Other columns are ignored, and empty input produces no
    archive files.
    """
    output = create_output_folder(pages.sparkSession, folder)
    output_path = output.path
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(string(url)) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    dictionary = _train_dictionary(payloads, date)

    def write_partition(batches: Batches) -> Batches:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(
            level, dict_data=zstd_dict, write_checksum=True
        )
        rows = (
            row
            for batch, _ in iter_batch_slices(batches, "payload")
            for row in batch.to_pylist()
        )
        task = TaskContext.get()
        if first_row := next(rows, None):
            with whole_file(
                f"{output_path}/part-{task.partitionId():05}.warc.zst"
            ) as stream:
                if dictionary:
                    stream.write(
                        struct.pack(
                            _SKIPPABLE_HEADER_FORMAT, _DICTIONARY, len(dictionary)
                        )
                        + dictionary
                    )
                for row_number, row in enumerate(chain([first_row], rows), 1):
                    # Revisits must be able to derive the original record's id; all other ids only need to be unique.
                    record_id = (
                        row["name"]
                        if row["revisited"]
                        else f"{row['name']}:{task.partitionId()}-{row_number}"
                    )
                    record = format_record(
                        f"<{record_id}>",
                        row["refers_to"],
                        row["url"],
                        row["payload"],
                        date,
                    )
                    stream.write(compressor.compress(record))
            yield pa.record_batch({"records": [row_number]})

    with scratch_scope():
        file_stats = map_batches(
            _with_revisits(payloads, min_revisit_bytes),
            write_partition,
            "records bigint",
        ).collect()
    output.create_text("_SUCCESS", "")
    return sum(stats.records for stats in file_stats)


def _with_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    join_keys = ["digest", "page"]
    hashed = payloads.selectExpr(
        "*", "sha2(payload, 256) AS digest", "coalesce(string(page_id), '') AS page"
    )
    counts = (
        hashed.filter(f"length(payload) >= {min_bytes}")
        .groupBy(*join_keys, "page_id")
        .agg(*exprs("count(*) AS repeats"))
    )
    first_page_expr = "min(struct(page_id IS NULL, page_id, page, repeats)) AS first"
    duplicates = (
        counts.groupBy("digest")
        .agg(*exprs(first_page_expr, "sum(repeats) AS copies"))
        .filter("copies > 1")
    )
    originals = materialize(
        duplicates.selectExpr("digest", "first.page", "first.repeats", "true AS kept")
    )
    targets = broadcast_if_small(
        originals.selectExpr("digest", "page AS original"), entries="4"
    )
    joined = join_verdicts(
        hashed.join(targets, "digest", "left"),
        materialize(originals.filter("repeats > 1")),
        join_keys,
    )
    flagged = joined.selectExpr(
        "*",
        "page <=> original AND kept AS revisited",
        "':' || left(digest, 32) AS ending",
    )
    return flagged.selectExpr(
        "'urn:page:' || page || ending AS name",
        "revisited",
        "IF(revisited, NULL, '<urn:page:' || original || ending || '>') AS refers_to",
        "url",
        "payload",
    )


def _train_dictionary(payloads: DataFrame, date: str) -> bytes:
    """Train a dictionary on a bounded sample, or return empty bytes for too few pages. Only affects compression."""
    sample_interval = max(math.ceil(payloads.count() / DICTIONARY_SAMPLES), 1)
    sample = payloads.sample(1 / sample_interval, seed=0).selectExpr(
        "left(url, 256)", f"substring(payload, 1, {_SAMPLE_BYTES})"
    )
    records = [
        format_record("<urn:page:0>", None, url, bytes(prefix), date)
        for url, prefix in sample.collect()
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_pages`` output, with ``page_id`` and ``refers_to`` as page ids. Any invalid record fails the job."""
    error_expr = "raise_error(concat(file_path, ' at byte ', offset, ': ', problem))"
    records = read_records(spark, folder).filter(
        f"IF(problem IS NULL, record_type IN ('response', 'revisit'), {error_expr})"
    )
    page_id_expr = (
        "try_cast(regexp_extract({}, '^<urn:page:(-?[0-9]+):') AS bigint)".format
    )
    return records.selectExpr(
        f"{page_id_expr('record_id')} AS page_id",
        "* EXCEPT (problem, record_id, refers_to)",
        f"{page_id_expr('refers_to')} AS refers_to",
    )

"""Executor-side helpers that decode a member and parse it into records. Cell values are interpreted later in Spark.

Spark's CSV reader isn't suitable here: it can't read ZIP files, silently replaces invalid UTF-8, and matches columns
across files by position using a single header. Members are streamed, so they can be any size.
"""

import codecs
import csv
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from functools import partial
from itertools import count
from typing import BinaryIO

from quarterbook.conventions import KEY_NAMES
from quarterbook.sources.zip_entries import unpack

HEADER_SCHEMA = (
    "raw_names array<string>, names array<string>, text_encoding string, non_ascii_chars bigint, "
    "row_count bigint, problem string"
)

_CHUNK_BYTES = 4 << 20
_PEEK_BYTES = 4 << 10
_STRING_OVERHEAD_BYTES = 56
_MAX_FIELD_SIZE = 2**31 - 1
_BELOW_128 = bytes(range(128))
_BELOW_192 = bytes(range(192))
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    NotImplementedError,
)

# The csv module treats a lone CR as a record terminator. A lone surrogate is a safe placeholder for it,
# because decoded text never contains one.
_LONE_CR = re.compile("\r(?!\n)")
_CR_STAND_IN = "\ud800"


class MemberText:
    """Member reader that verifies the checksum and detects the encoding up front. Corrupt members read as empty."""

    def __init__(self, parcel: dict):
        self._parcel = parcel
        self.encoding = "utf-8"
        self.non_ascii_chars = 0
        self.size = 0
        self.problem = None
        try:
            self._inspect()
        except Exception as error:
            self.problem = _classify_corruption(error)

    def _inspect(self) -> None:
        decoder = codecs.getincrementaldecoder("utf-8")()
        is_utf8 = True
        non_ascii_byte_count = 0
        lead_byte_count = 0
        self._whole, self.has_lone_cr = b"", False
        with unpack(self._parcel) as stream:
            for index, chunk in enumerate(
                iter(partial(stream.read, _CHUNK_BYTES), b"")
            ):
                self._whole = chunk if index == 0 else None
                self.size += len(chunk)
                self.has_lone_cr |= chunk.count(b"\r") != chunk.count(b"\r\n")
                is_utf8 = is_utf8 and _can_decode(decoder, chunk)
                non_ascii = chunk.translate(None, _BELOW_128)
                non_ascii_byte_count += len(non_ascii)
                lead_byte_count += len(non_ascii.translate(None, _BELOW_192)) - (
                    index == 0 and chunk.startswith(codecs.BOM_UTF8)
                )
        if is_utf8 and _can_decode(decoder, b""):
            self.non_ascii_chars = lead_byte_count
        else:
            self.encoding, self.non_ascii_chars = "latin-1", non_ascii_byte_count

    def as_utf8(self) -> bytes:
        """Load the full text into memory as UTF-8. Use only for members or splits of bounded size."""
        if self._whole is None:
            with unpack(self._parcel) as stream:
                self._whole = stream.read()
        return (
            self._whole
            if self.encoding == "utf-8"
            else self._whole.decode(self.encoding).encode()
        )

    def lines(self) -> Iterator[str]:
        """Yield decoded lines, splitting after each line feed."""
        if not self.problem:
            stream = (
                unpack(self._parcel) if self._whole is None else io.BytesIO(self._whole)
            )
            yield from _iter_lines(
                stream,
                self.encoding,
                _CHUNK_BYTES if self._whole is None else _PEEK_BYTES,
            )

    def records(self, lines: Iterator[str] | None = None) -> Iterator[list[str]]:
        """Iterate over the header and data rows, skipping empty lines. Lines are consumed lazily with no read-ahead."""
        return _parse_records(lines or self.lines(), self.has_lone_cr)


def _iter_lines(stream: BinaryIO, encoding: str, buffer_size: int) -> Iterator[str]:
    codec = "utf-8-sig" if encoding == "utf-8" else encoding
    with io.TextIOWrapper(
        io.BufferedReader(stream, buffer_size), codec, "replace", newline="\n"
    ) as reader:
        yield from reader


def _parse_records(lines: Iterator[str], has_lone_cr: bool) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    if not has_lone_cr:
        return filter(None, csv.reader(lines))
    records = filter(
        None, csv.reader(_LONE_CR.sub(_CR_STAND_IN, line) for line in lines)
    )
    return ([cell.replace(_CR_STAND_IN, "\r") for cell in record] for record in records)


def _classify_corruption(error: Exception) -> str:
    """Return the message of a corruption error. Re-raise others, such as storage errors, so Spark retries the task."""
    is_bzip2_error = isinstance(error, OSError) and str(error) == "Invalid data stream"
    if not (isinstance(error, _CORRUPTION_ERRORS) or is_bzip2_error):
        raise error
    return str(error) or type(error).__name__


def _can_decode(decoder: codecs.IncrementalDecoder, chunk: bytes) -> bool:
    try:
        decoder.decode(chunk, final=not chunk)
    except UnicodeDecodeError:
        return False
    return True


def read_header(parcel: dict, count_rows: bool) -> Iterator[tuple]:
    """Yield a single ``HEADER_SCHEMA`` tuple for the member."""
    text = MemberText(parcel)
    records = text.records()
    header = next(records, [])
    row_count = sum(1 for _ in records) if count_rows else None
    yield header, [
        name.upper() for name in header
    ], text.encoding, text.non_ascii_chars, row_count, text.problem


def header_bytes(row: tuple) -> int:
    """Estimate the size in bytes of the two column name lists in a ``HEADER_SCHEMA`` tuple, as Python strings."""
    return sum(
        _STRING_OVERHEAD_BYTES * len(names) + sum(map(len, names)) for names in row[:2]
    )


def header_has_any_variable(
    parcel: dict, variables: Collection[str], with_keys: bool
) -> bool:
    """Return whether the header contains any of ``variables`` and, if ``with_keys`` is set, both key columns.

    Normally only the header is decompressed, so a member with corrupt data after it can still match. Full encoding
    detection runs only if the result depends on the encoding.
    """

    def has_required_columns(header: list[str]) -> bool:
        names = set(map(str.upper, header))
        return not names.isdisjoint(variables) and (
            not with_keys or names.issuperset(KEY_NAMES)
        )

    def decode_header(encoding: str) -> list[str]:
        return next(
            _parse_records(
                _iter_lines(unpack(parcel), encoding, _PEEK_BYTES), has_lone_cr=True
            ),
            [],
        )

    try:
        header = decode_header("latin-1")
        if "".join(header).isascii() or has_required_columns(
            header
        ) == has_required_columns(decode_header("utf-8")):
            return has_required_columns(header)
    except Exception as error:
        return not _classify_corruption(error)
    return has_required_columns(next(MemberText(parcel).records(), []))


def cut_member(parcel: dict, piece_bytes: int) -> Iterator[tuple]:
    """Split a large member at row boundaries into numbered, uncompressed payloads that each include the header.

    Small members are yielded unchanged. Only the scan for row boundaries must be sequential, and it is a small
    fraction of the total cost per row.
    """
    if parcel["size"] <= piece_bytes:
        yield 0, parcel
        return
    text, buffer = MemberText(parcel), io.StringIO(newline="")

    def read_and_buffer_lines() -> Iterator[str]:
        for line in text.lines():
            buffer.write(line)
            yield line

    header, row_offset, split_ids = "", 0, count()
    for row_number, _ in enumerate(text.records(read_and_buffer_lines())):
        if row_number == 0:
            header, buffer = buffer.getvalue(), io.StringIO(newline="")
        elif buffer.tell() >= piece_bytes:
            yield next(split_ids), _build_split(
                header + buffer.getvalue(), row_offset, continued=True
            )
            row_offset, buffer = row_number, io.StringIO(newline="")
    yield next(split_ids), _build_split(
        header + buffer.getvalue(), row_offset, continued=False
    )


def _build_split(text: str, row_offset: int, continued: bool) -> dict:
    return {
        "packed": text.encode("utf-8-sig"),
        "rows_before": row_offset,
        "continued": continued,
    }

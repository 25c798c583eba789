"""Executor-side helpers to list a ZIP file's entries and extract one without reading the whole archive."""

import io
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

from quarterbook.sources.files import open_file

# The payload (``parcel``) has everything a task needs to read a member: its raw bytes from the archive (packed) or
# their location (uri, start), plus compression metadata. If method is null, packed is uncompressed text and may be
# a single chunk of a member.
PAYLOAD_TYPE = (
    "struct<packed binary, size bigint, uri string, start bigint, packed_size bigint, method int, crc bigint, "
    "rows_before bigint, continued boolean>"
)
ENTRY_SCHEMA = f"ordinal int, member_path string, size_bytes bigint, problem string, parcel {PAYLOAD_TYPE}"

# Fixed-size part of a ZIP local file header: signature, skipped fields, file name length and extra field length.
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_FIXED_HEADER_SIZE = struct.calcsize(_LOCAL_HEADER_FORMAT)


def list_entries(
    content: bytes | None, uri: str | None, parcels: bool
) -> Iterator[tuple]:
    """Yield one ``ENTRY_SCHEMA`` tuple per entry, or a single error tuple if the central directory is unreadable."""
    with open_file(content, uri) as archive:
        try:
            entries = zipfile.ZipFile(archive).infolist()
        except (
            zipfile.BadZipFile,
            NotImplementedError,
            ValueError,
            struct.error,
        ) as error:
            yield None, None, None, str(error), None
            return
    for ordinal, entry in enumerate(entries):
        yield ordinal, entry.filename, entry.file_size, None, (
            _parcel(entry, content, uri) if parcels else None
        )


def parcel_bytes(row: tuple) -> int:
    """Return the number of inline bytes in a row's payload, which is its last field."""
    return len(row[-1].get("packed") or b"") if row[-1] else 0


def _parcel(entry: zipfile.ZipInfo, content: bytes | None, uri: str | None) -> dict:
    offset = entry.header_offset
    compression_info = {
        "size": entry.file_size,
        "packed_size": entry.compress_size,
        "method": entry.compress_type,
    }
    if content is None and offset >= 0:
        return {"uri": uri, "start": offset, "crc": entry.CRC, **compression_info}
    header_size = offset >= 0 and _parse_header_size(
        content[offset : offset + _FIXED_HEADER_SIZE]
    )
    entry_bytes = (
        content[offset : offset + header_size + entry.compress_size]
        if header_size
        else b""
    )
    return {"packed": entry_bytes, "start": 0, "crc": entry.CRC, **compression_info}


def _parse_header_size(fixed_header: bytes) -> int | None:
    if len(fixed_header) < _FIXED_HEADER_SIZE:
        return None
    signature, name_size, extra_size = struct.unpack(_LOCAL_HEADER_FORMAT, fixed_header)
    return (
        _FIXED_HEADER_SIZE + name_size + extra_size
        if signature == b"PK\x03\x04"
        else None
    )


def unpack(parcel: dict) -> BinaryIO:
    """Open a payload as a decompressed stream. Reading a ZIP entry to the end verifies its checksum."""
    if parcel.get("method") is None:
        return io.BytesIO(parcel["packed"])
    source = open_file(parcel["packed"], parcel["uri"])
    source.seek(parcel["start"])
    header_size = _parse_header_size(source.read(_FIXED_HEADER_SIZE))
    if not header_size:
        source.close()
        raise zipfile.BadZipFile("the entry's header is damaged")
    source.seek(parcel["start"] + header_size)
    entry = zipfile.ZipInfo("member")
    entry.compress_type, entry.CRC = parcel["method"], parcel["crc"]
    entry.compress_size, entry.file_size = parcel["packed_size"], parcel["size"]
    return zipfile.ZipExtFile(source, "r", entry, close_fileobj=True)

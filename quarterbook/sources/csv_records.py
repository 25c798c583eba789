"""Executor-side helpers that parse members into rows, each with a map of its non-missing cells.

All per-cell work runs in native code. A tokenizer parses each member into row blocks of the requested columns, and
vectorized operations build the maps for many blocks at once, which keeps the overhead of small members low.
"""

from collections.abc import Collection, Iterable, Iterator
from contextlib import suppress
from itertools import chain, islice, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

from quarterbook.conventions import KEY_NAMES
from quarterbook.sources.csv_members import MemberText

RECORD_FIELDS = pa.schema(
    {
        "row_no": pa.int64(),
        "date_text": pa.string(),
        "cert_text": pa.string(),
        "cells": pa.map_(pa.string(), pa.string()),
        "names": pa.list_(pa.string()),
        "row_count": pa.int64(),
    }
)

_BATCH_CELLS = 1 << 19
_BATCH_BYTES = 4 << 20

# Arrow's tokenizer is faster per cell but has a fixed overhead per column. This is the break-even size.
_ARROW_BYTES_PER_COLUMN = 2048


class _RowBlock(NamedTuple):
    """A block of rows from one member. ``cells`` is row-major: the two key columns, followed by ``variables``."""

    member: int
    rows_before: int
    variables: list[str]
    cells: pa.Array


class _Header(NamedTuple):
    member: int
    row_count: int
    variables: list[str]
    names: list[str]


def read_records(
    batches: Iterable[pa.RecordBatch], missing: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each member's data rows and header record, replacing ``parcel`` and ``wanted`` with ``RECORD_FIELDS``."""
    missing = pa.array(sorted(missing), pa.string())
    for batch in batches:
        passthrough = batch.drop_columns(["parcel", "wanted"])
        blocks = []
        headers = []
        buffered_cells = 0
        buffered_bytes = 0
        members = zip(range(batch.num_rows), batch["parcel"], batch["wanted"])
        for part in chain.from_iterable(starmap(_read_member, members)):
            if isinstance(part, _RowBlock):
                blocks.append(part)
                buffered_cells = buffered_cells + len(part.cells)
                buffered_bytes = buffered_bytes + part.cells.get_total_buffer_size()
            else:
                headers.append(part)
                buffered_cells += len(part.names)
            if buffered_cells >= _BATCH_CELLS or buffered_bytes >= _BATCH_BYTES:
                yield from _build_record_batches(passthrough, blocks, headers, missing)
                blocks = []
                headers = []
                buffered_cells = 0
                buffered_bytes = 0
        yield from _build_record_batches(passthrough, blocks, headers, missing)


def _read_member(
    member: int, packed: pa.StructScalar, wanted: pa.ListScalar
) -> Iterator[_RowBlock | _Header]:
    payload = packed.as_py()
    text = MemberText(payload)
    records = text.records()
    names = list(map(str.upper, next(records, [])))
    first_index_by_name = dict(zip(reversed(names), reversed(range(len(names)))))
    requested_names = (
        wanted.values.to_numpy(zero_copy_only=False)
        if wanted.is_valid
        else dict.fromkeys(names)
    )
    variables = [
        name
        for name in requested_names
        if name in first_index_by_name and name not in KEY_NAMES
    ]
    column_indices = [
        first_index_by_name.get(name, -1) for name in (*KEY_NAMES, *variables)
    ]
    row_count = payload.get("rows_before") or 0
    for cells in _parse_blocks(text, records, len(names), column_indices):
        yield _RowBlock(member, row_count, variables, cells)
        row_count += len(cells) // len(column_indices)
    if not payload.get("continued"):
        yield _Header(member, row_count, variables, names)


def _parse_blocks(
    text: MemberText,
    records: Iterator[list[str]],
    width: int,
    column_indices: list[int],
) -> Iterator[pa.Array]:
    """Parse the cells at ``column_indices`` into row-major blocks. An index of -1 produces nulls.

    Ragged rows, lone CRs and NUL bytes require falling back to the csv module.
    """
    if not text.has_lone_cr and text.size >= _ARROW_BYTES_PER_COLUMN * width > 0:
        with suppress(pa.ArrowInvalid):
            if b"\0" not in (content := text.as_utf8()):
                return _parse_blocks_with_arrow(
                    content, width, np.array(column_indices)
                )
    return _parse_blocks_with_csv(records, width, column_indices)


def _parse_blocks_with_csv(
    records: Iterator[list[str]], width: int, column_indices: list[int]
) -> Iterator[pa.Array]:
    while batch := list(islice(records, _BATCH_CELLS // max(width, 64) + 1)):
        if -1 in column_indices or min(map(len, batch)) < width:
            batch = [record + [""] * (width - len(record)) + [None] for record in batch]
        yield pa.array(
            list(chain.from_iterable(map(itemgetter(*column_indices), batch))),
            pa.string(),
        )


def _parse_blocks_with_arrow(
    content: bytes, width: int, column_indices: np.ndarray
) -> Iterator[pa.Array]:
    """Parse the text as a single Arrow block, because Arrow drops the LF of a quoted CRLF that spans two blocks."""
    column_names = list(map(str, range(width)))
    unique_indices, inverse_indices = np.unique(
        np.maximum(column_indices, 0), return_inverse=True
    )
    selected_columns = [column_names[index] for index in unique_indices]
    table = arrow_csv.read_csv(
        pa.BufferReader(content),
        arrow_csv.ReadOptions(
            column_names=column_names, use_threads=False, block_size=len(content) + 1
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(selected_columns, pa.string()),
            include_columns=selected_columns,
        ),
    )

    def flatten_row_major(batch: pa.RecordBatch) -> pa.Array:
        cells = pa.concat_arrays([pa.nulls(1, pa.string()), *batch.columns])
        cell_indices = (
            1 + inverse_indices * batch.num_rows + np.arange(batch.num_rows)[:, None]
        )
        return cells.take(np.where(column_indices < 0, 0, cell_indices).ravel())

    return map(
        flatten_row_major,
        table.slice(1).to_batches(_BATCH_CELLS // len(column_indices) + 1),
    )


def _build_record_batches(
    passthrough: pa.RecordBatch,
    blocks: list[_RowBlock],
    headers: list[_Header],
    missing: pa.Array,
) -> Iterator:
    for member_indices, record_columns in filter(
        None,
        [blocks and _rows(blocks, missing), headers and _build_header_records(headers)],
    ):
        columns = [
            record_columns.get(field.name, pa.nulls(len(member_indices), field.type))
            for field in RECORD_FIELDS
        ]
        yield pa.record_batch(
            passthrough.take(member_indices).columns + columns,
            passthrough.column_names + RECORD_FIELDS.names,
        )


def _build_header_records(headers: list[_Header]) -> tuple[np.ndarray, dict]:
    member_indices, row_counts, variables, names = zip(*headers)
    variables, names = (
        pa.array(lists, pa.list_(pa.string())) for lists in (variables, names)
    )
    cells = pa.MapArray.from_arrays(
        variables.offsets,
        variables.values,
        pa.nulls(len(variables.values), pa.string()),
    )
    return np.array(member_indices), {
        "cells": cells,
        "names": names,
        "row_count": np.array(row_counts),
    }


def _rows(blocks: list[_RowBlock], missing: pa.Array) -> tuple[np.ndarray, dict]:
    """Build data rows from ``blocks``, returning each row's member index and the output columns by name."""
    member_indices, row_offsets, variables, cell_arrays = zip(*blocks)
    names = pa.array(
        list(
            chain.from_iterable((*KEY_NAMES, *block_vars) for block_vars in variables)
        ),
        pa.string(),
    )
    column_counts = np.array(
        [len(KEY_NAMES) + len(block_vars) for block_vars in variables]
    )
    row_counts = np.array([len(array) for array in cell_arrays]) // column_counts
    block_indices = np.repeat(np.arange(len(blocks)), row_counts)
    row_starts = np.cumsum(column_counts[block_indices]) - column_counts[block_indices]

    cells = pa.concat_arrays(cell_arrays)
    value_mask = ~pc.is_in(cells, missing).to_numpy(zero_copy_only=False)
    value_mask[row_starts] = value_mask[row_starts + 1] = False
    value_indices = np.flatnonzero(value_mask)
    map_offsets = np.searchsorted(value_indices, np.append(row_starts, len(cells)))
    name_indices = value_indices + np.repeat(
        (np.cumsum(column_counts) - column_counts)[block_indices] - row_starts,
        np.diff(map_offsets),
    )
    cell_maps = pa.MapArray.from_arrays(
        map_offsets, names.take(name_indices), cells.filter(value_mask)
    )

    row_numbers = (
        np.arange(1, len(block_indices) + 1)
        + (row_offsets - np.cumsum(row_counts) + row_counts)[block_indices]
    )
    key_columns = {
        "date_text": cells.take(row_starts),
        "cert_text": cells.take(row_starts + 1),
    }
    return np.array(member_indices)[block_indices], {
        "row_no": row_numbers,
        **key_columns,
        "cells": cell_maps,
    }

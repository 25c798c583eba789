"""Packing documents into training sequences with sum-of-squares bin packing (Csirik, Johnson, Kenyon et al., 2006).

The algorithm is online: it counts the open windows at each fill level and places each incoming document to minimize
the sum of the squared counts. That keeps gaps of all sizes available, so later documents tend to fill one exactly.
Each input partition is packed as it is encoded, so neither texts nor token ids are shuffled.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.errors import RequestError
from quarterbook.functions.sql import exprs
from quarterbook.llm.documents import select_texts
from quarterbook.llm.tasks import (
    SLICE_VALUES,
    Batches,
    map_batches,
    broadcast_value,
    iter_batch_slices,
)
from quarterbook.llm.tokenizer import CachedEncoder, WordEncoder

SEQUENCE_SCHEMA = """sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"""

# A task flushes its open windows once their total capacity reaches this many ids, which bounds its memory at 64 MB.
_MAX_BUFFERED_IDS = 1 << 24
_PARTITION_SHIFT = 32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at position ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into the first ``length`` ids and the remainder."""
        head = self._replace(ids=self.ids[:length].copy())
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


Window = list[Piece]


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    window_size: int = 4096,
    pad_id: int = 0,
    max_padding: float = 0.005,
) -> DataFrame:
    """Encode each text, append ``end_id`` and pack the ids into sequences of at most ``window_size``, one per row.

    ``ids`` holds the sequence as little-endian uint32: ``n_tokens`` token ids, padded to ``window_size`` with
    ``pad_id`` unless ``n_tokens`` is a power of two. ``pieces`` records each piece's document, its ``start`` in that
    document and its ``offset`` in the sequence.

    A document longer than a window fills whole windows, and its remainder is packed like a short document. Others are
    only split when a task flushes its open windows: the emptiest are split to fill the largest gaps until the padding
    fraction is at most ``max_padding``; a value of 1 disables this. A null or empty text encodes to just ``end_id``.
    Null ids and duplicate rows are packed normally, ties go to the fullest window, and other columns are ignored.
    """
    if window_size < 1:
        raise RequestError("a window must hold at least one id")
    encoder = broadcast_value(
        documents.sparkSession, CachedEncoder(WordEncoder(tokenizer))
    )
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def encode_batches(batches: Batches) -> Iterator[Piece]:
        for batch, texts in iter_batch_slices(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                encoder.value.encode_texts(texts).ending_with(end_id),
            ):
                yield Piece(doc_id, len(ids), 0, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Batches:
        if first_batch := next(batches, None):
            sequence_ids = count(
                first_batch["partition"][0].as_py() << _PARTITION_SHIFT
            )
            windows = fill_windows(
                encode_batches(chain([first_batch], batches)), window_size, max_padding
            )
            sequences = (
                _build_sequence_row(next(sequence_ids), pieces, window_size, pad_id)
                for pieces in windows
            )
            while output_rows := list(
                islice(sequences, SLICE_VALUES // window_size + 1)
            ):
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    # Sort within each partition so that a retried task produces identical sequences.
    sorted_texts = select_texts(documents).sortWithinPartitions(
        *exprs("xxhash64(doc_id)", "doc_id", "text")
    )
    return map_batches(
        sorted_texts.selectExpr("*", "spark_partition_id() AS partition"),
        pack_partition,
        schema,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with that piece's slice of ``ids``."""
    piece_ids_expr = "substring(ids, 4 * offset + 1, 4 * length) AS ids"
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        piece_ids_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def fill_windows(
    documents: Iterable[Piece], size: int, max_padding: float
) -> Iterator[Window]:
    """Pack a stream of documents, yielding each window when it is full or flushed."""
    levels = FillLevels(size)
    for remainder in documents:
        while len(remainder.ids):
            piece, remainder = remainder.cut(size)
            if full_window := levels.place(piece):
                yield full_window
        if levels.open * size >= _MAX_BUFFERED_IDS:
            yield from _compact_windows(levels.windows(), size, max_padding)
            levels = FillLevels(size)
    yield from _compact_windows(levels.windows(), size, max_padding)


class FillLevels:
    """Partially filled windows indexed by fill level, with the number of windows at each level."""

    def __init__(self, size: int):
        self.size, self.open = size, 0
        self.counts = np.zeros(size + 1, np.int32)
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level of the best window for ``length`` more ids, or 0 to open a new window.

        Moving a window changes the sum of squares by ``1 - 2 * count`` at its source level and by
        ``1 + 2 * count`` at its target level. Empty and full windows aren't counted.
        """
        source_counts = self.counts[: self.size - length + 1]
        target_counts = self.counts[length:]
        deltas = 2 * (target_counts - source_counts + 1)
        deltas[0] -= 1
        deltas[-1] -= 1
        deltas[1:][source_counts[1:] == 0] = np.iinfo(np.int32).max
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to the best window. Return the window if it is now full, otherwise None."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self.counts[level] -= 1
            self.open -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.size:
            return window
        self._windows[level].append(window)
        self.counts[level] += 1
        self.open += 1
        return None

    def windows(self) -> list[Window]:
        """Return the open windows, emptiest first."""
        return [
            window for level in sorted(self._windows) for window in self._windows[level]
        ]


def _compact_windows(
    windows: list[Window], size: int, max_padding: float
) -> Iterator[Window]:
    """Yield the windows, redistributing the emptiest into the gaps of the next emptiest as needed to limit padding."""
    n_tokens = sum(map(_count_window_tokens, windows))
    n_kept = len(windows)
    while (
        n_kept - 1
    ) * size >= n_tokens and n_kept * size - n_tokens > max_padding * n_kept * size:
        n_kept -= 1
    pending_pieces = deque(chain.from_iterable(windows[: len(windows) - n_kept]))
    for window in windows[len(windows) - n_kept :]:
        gap = size - _count_window_tokens(window)
        while pending_pieces and gap:
            piece, remainder = pending_pieces.popleft().cut(gap)
            window.append(piece)
            gap -= len(piece.ids)
            if len(remainder.ids):
                pending_pieces.appendleft(remainder)
        yield window


def _count_window_tokens(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


def _build_sequence_row(
    sequence_id: int, window: Window, size: int, pad_id: int
) -> dict:
    n_tokens = _count_window_tokens(window)
    ids = np.full(n_tokens if n_tokens.bit_count() == 1 else size, pad_id, "<u4")
    pieces, offset = [], 0
    for piece in window:
        ids[offset : offset + len(piece.ids)] = piece.ids
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids.tobytes(),
        "pieces": pieces,
    }

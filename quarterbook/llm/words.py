"""Vectorized pre-tokenization, word counting and word lookup over batches of documents.

A *word* here is a pre-token with its leading whitespace. Texts are split only where the common BPE patterns are
guaranteed to split too: at the start of whitespace, and between a letter or digit and a punctuation mark. Ambiguous
sequences such as ``(a1`` stay one word, so encoding word by word gives the same ids as encoding the whole text.
"""

import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterbook.functions.sql import exprs
from quarterbook.llm.documents import SPACES
from quarterbook.llm.ragged import Ragged
from quarterbook.llm.tasks import Batches, map_batches, iter_batch_slices

KEY_BYTES = 24
WORD_COUNT_SCHEMA = pa.schema({"word": pa.binary(), "count": pa.int64()})

_COUNT_BUFFER_SIZE = 32 << 20
_LEVELS_PER_DOUBLING = 8
_SPACE, _MARK = 1, 2

# Row n pads a key after its n-th byte with 0xFF, which never occurs in UTF-8. The last row masks out oversized words.
_PADDING_MASKS = (
    np.triu(np.ones((KEY_BYTES + 2, KEY_BYTES), np.uint8)) * np.uint8(0xFF)
).view(np.uint64)
_PADDING_MASKS[-1] = _PADDING_MASKS[0]
# Arbitrary odd multipliers, one for each 8 bytes of a key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordSplitter:
    """Splits UTF-8 texts into words, never splitting before the punctuation characters in ``uncut``."""

    def __init__(self, uncut: str = ""):
        char_classes = dict.fromkeys(SPACES, _SPACE) | dict.fromkeys(
            set(string.punctuation) - set(uncut), _MARK
        )
        self._kinds = bytes(char_classes.get(chr(byte), 0) for byte in range(256))
        self._cuts_after = _build_word_boundary_table()

    def __call__(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the words of all texts and each text's offsets into those words."""
        data = texts.values
        byte_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) & (
            byte_classes[1:] != 0
        )
        candidates = np.flatnonzero(is_boundary)
        is_boundary[candidates] = (
            self._cuts_after[data[candidates - 2], data[candidates - 1]]
            & byte_classes[candidates]
        )
        is_boundary[texts.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        return Ragged(data, bounds), np.searchsorted(bounds, texts.bounds)


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table from the two preceding bytes to a bitmask of the byte classes that start a new word."""
    table = np.full((256, 256), _SPACE, np.uint8)
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        encoded = character.encode()
        suffix = (slice(None), *encoded)[-2:]
        is_legacy_alnum = unicodedata.ucd_3_2_0.category(character) in (
            "Lu",
            "Ll",
            "Lo",
            "Nd",
        )
        if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}":
            table[suffix] = 0
        elif len(encoded) <= 2 and is_legacy_alnum and character.lower().isalnum():
            table[suffix] = _SPACE | _MARK
    return table


def partial_counts(batches: Batches, split: WordSplitter) -> Iterator[pa.RecordBatch]:
    """Yield exact partial word counts for a task, flushing whenever the buffer fills to bound memory use."""
    buffer, buffered_bytes = [], 0
    for _, texts in iter_batch_slices(batches):
        buffer.append(split(texts)[0].to_binary())
        buffered_bytes += len(texts.values)
        if buffered_bytes >= _COUNT_BUFFER_SIZE:
            yield _count_word_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _count_word_batch(buffer)


def _count_word_batch(words: list[pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        pc.value_counts(pa.chunked_array(words)).flatten(), schema=WORD_COUNT_SCHEMA
    )


def count_words(texts: DataFrame, split: WordSplitter) -> DataFrame:
    """Return each distinct ``word``, as UTF-8 bytes, with its ``count``. Tasks pre-aggregate before the shuffle."""

    def count_partition(batches: Batches) -> Batches:
        return map(_sort_by_length_and_count, partial_counts(batches, split))

    counts = map_batches(
        texts.select("text"), count_partition, "word binary, count bigint"
    )
    return counts.groupBy("word").agg(*exprs("sum(count) AS count"))


def _sort_by_length_and_count(counts: pa.RecordBatch) -> pa.RecordBatch:
    """Sort so that adjacent rows mostly share a word length and count, which improves shuffle compression."""
    return counts.take(np.lexsort((counts["count"], pc.binary_length(counts["word"]))))


def build_frequent_word_filter(counts: DataFrame, limit: int) -> str:
    """Build a SQL predicate matching at most ``limit`` of the most frequent words, using a histogram of counts."""
    length_filter = f"length(word) <= {KEY_BYTES}"
    bucket_expr = f"int(log2(count) * {_LEVELS_PER_DOUBLING})"
    for bucket, num_words in sorted(
        counts.filter(length_filter).groupBy(*exprs(bucket_expr)).count().collect(),
        reverse=True,
    ):
        limit -= num_words
        if limit < 0:
            return f"{length_filter} AND {bucket_expr} > {bucket}"
    return length_filter


def word_keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each word into three 64-bit integers. All words longer than ``KEY_BYTES`` get the same sentinel key."""
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(data) + 1, f"V{KEY_BYTES}", padded, strides=(1,))
    keys = windows[starts].view(np.uint64).reshape(-1, len(_HASH_MULTIPLIERS))
    keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
    return keys


class WordIndex:
    """An open-addressing hash table that indexes words in insertion order, using about 32 bytes per word.

    Keys store the full word, so lookups have no false positives. Words longer than ``KEY_BYTES`` are never found.
    """

    def __init__(self, capacity: int):
        self.size = 0
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        self._keys = np.zeros((max(capacity, 1), len(_HASH_MULTIPLIERS)), np.uint64)

    @classmethod
    def of(cls, words: Ragged) -> "WordIndex":
        """Build an index from the given distinct words."""
        index = cls(len(words))
        index.add(words)
        return index

    def add(self, words: Ragged) -> None:
        """Assign the next indices to ``words``, which must be distinct and not already present."""
        keys, slots = self._home(words)
        self._keys[self.size : self.size + len(words)] = keys
        indexable = np.flatnonzero(words.lengths <= KEY_BYTES)
        indices = indexable + self.size
        slots = slots[indexable]
        self.size += len(words)
        while len(indices):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = indices[is_free]
            pending = self._slots[slots] != indices
            indices = indices[pending]
            slots = (slots[pending] + 1) % len(self._slots)

    def find(self, words: Ragged) -> np.ndarray:
        """Return the index of each word, or -1 if it is not found."""
        keys, slots = self._home(words)
        indices = self._slots[slots]
        pending = np.flatnonzero(self._is_another(indices, keys))
        while len(pending):
            slots[pending] += 1
            indices[pending] = candidates = self._slots.take(
                slots[pending], mode="wrap"
            )
            pending = pending[self._is_another(candidates, keys.take(pending, axis=0))]
        return indices

    def _home(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        keys = word_keys(words.values, words.bounds[:-1], words.lengths)
        return keys, ((keys @ _HASH_MULTIPLIERS) >> np.uint64(64 - self._bits)).view(
            np.int64
        )

    def _is_another(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        diff0, diff1, diff2 = (self._keys.take(indices, axis=0) ^ keys).T
        return (indices >= 0) & ((diff0 | diff1 | diff2) != 0)

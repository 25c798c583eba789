"""Word shingling: represent a text as its set of distinct word n-grams, after ASCII lowercasing.

Words are split on ASCII whitespace. A text with fewer than ``shingle_size`` words has one shingle of all its words.
"""

import hashlib

import numpy as np
import xxhash

from quarterbook.llm.ragged import Ragged, lengths_to_bounds, expand_ranges
from quarterbook.llm.words import KEY_BYTES, word_keys

# SplitMix64 finalizer multipliers and increment.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of a text as tuples of words."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def word_sequence_digests(texts: Ragged) -> np.ndarray:
    """Return the first 128 bits of the SHA-256 of each text's normalized word sequence, as two int64 columns."""
    normalized_texts = (b" ".join(text.tobytes().lower().split()) for text in texts)
    digests = b"".join(
        hashlib.sha256(normalized).digest()[:16] for normalized in normalized_texts
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def shingle_hashes(texts: Ragged, shingle_size: int) -> Ragged:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
    words = _word_hashes(texts)
    padding = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(words.lengths + padding - shingle_size + 1, 0)
    window_hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        window_hashes *= _STEP
        window_hashes += padded[offset : offset + len(window_hashes)]
    shingles = Ragged(
        mix64(
            window_hashes[
                expand_ranges(lengths_to_bounds(words.lengths + padding)[:-1], counts)
            ]
        ),
        lengths_to_bounds(counts),
    )
    for row in shingles:
        row.sort()
    return deduplicate_consecutive(shingles, shingles.values)


def deduplicate_consecutive(rows: Ragged, keys: np.ndarray) -> Ragged:
    """Keep the first value of each run of equal keys within a row."""
    is_run_start = np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    is_run_start[rows.bounds] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    return Ragged(rows.values[run_starts], np.searchsorted(run_starts, rows.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def _word_hashes(texts: Ragged) -> Ragged:
    data = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    key0, key1, key2 = word_keys(data, starts, ends - starts).T
    hashes = mix64(key0 + mix64(key1 + mix64(key2)))
    for word_index in np.flatnonzero(ends - starts > KEY_BYTES):
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return Ragged(hashes, np.searchsorted(starts, texts.bounds))

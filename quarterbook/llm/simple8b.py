"""Simple-8b encoding (Anh and Moffat, 2010) of token ids, extended with escapes and vectorized across blocks.

The top 4 bits of a 64-bit word are a selector, which gives the count and bit width of the ids packed in the other 60.
An all-ones slot is an *escape*: its id did not fit and is stored in the block's escape list, so one outlier doesn't
widen the adjacent slots. A *block* consists of its code words, then its escape list zero-padded to a word boundary.
"""

from typing import NamedTuple

import numpy as np

from quarterbook.llm.ragged import Ragged, lengths_to_bounds, expand_ranges

BLOCK_IDS = 1024

# Ids per word and bits per id, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

_MASKS = (np.uint64(1) << WIDTHS) - np.uint64(1)
_SELECTOR_SHIFT = np.uint64(60)
_END_SENTINEL = 255


class Blocks(NamedTuple):
    """Encoded blocks of ``BLOCK_IDS`` ids (the last may be partial), with per-block code and escape word counts."""

    words: np.ndarray
    code_words: np.ndarray
    escape_words: np.ndarray


def encode(ids: np.ndarray, escape_bytes: int) -> Blocks:
    """Encode ids into blocks. Ids must be below ``256 ** escape_bytes``, where ``escape_bytes`` is 2 or 4."""
    candidate_selectors = _best_selectors(ids, 8 * escape_bytes)
    is_word_start = _find_word_starts(candidate_selectors, len(ids))
    selectors = candidate_selectors[is_word_start]
    code_words = is_word_start.sum(axis=1)
    first_slots, shifts, masks = _slots(selectors)
    values = ids.astype(np.uint64)
    codes = np.bitwise_or.reduceat(np.minimum(values, masks) << shifts, first_slots)
    codes |= selectors.astype(np.uint64) << _SELECTOR_SHIFT

    escape_indices = np.flatnonzero((values >= masks) & (masks > 0))
    escape_counts = np.bincount(
        escape_indices // BLOCK_IDS, minlength=len(is_word_start)
    )
    escapes_per_word = 8 // escape_bytes
    escape_words = -(-escape_counts // escapes_per_word)
    offsets = lengths_to_bounds(code_words + escape_words)
    words = np.zeros(offsets[-1], "<u8")
    words[expand_ranges(offsets[:-1], code_words)] = codes
    words.view(f"<u{escape_bytes}")[
        expand_ranges((offsets[:-1] + code_words) * escapes_per_word, escape_counts)
    ] = ids[escape_indices]
    return Blocks(words, code_words, escape_words)


def decode(blocks: Blocks, escape_bytes: int) -> np.ndarray:
    """Decode consecutive blocks into token ids."""
    sections = Ragged(
        blocks.words,
        lengths_to_bounds(
            np.column_stack([blocks.code_words, blocks.escape_words]).ravel()
        ),
    )
    codes, escape_lists = (
        sections.take(np.arange(parity, len(sections), 2)).values for parity in (0, 1)
    )
    selectors = codes >> _SELECTOR_SHIFT
    _, shifts, masks = _slots(selectors)
    values = (np.repeat(codes, COUNTS[selectors]) >> shifts) & masks
    escaped_ids = escape_lists.view(f"<u{escape_bytes}")
    values[(values == masks) & (masks > 0)] = escaped_ids[escaped_ids > 0]
    return values.astype("<u4")


def _slots(selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index of each word's first slot, and the bit shift and mask of each slot."""
    counts = COUNTS[selectors]
    slot_indices = expand_ranges(np.zeros_like(counts), counts).view(np.uint64)
    return (
        lengths_to_bounds(counts)[:-1],
        slot_indices * np.repeat(WIDTHS[selectors], counts),
        np.repeat(_MASKS[selectors], counts),
    )


def _best_selectors(ids: np.ndarray, escape_bits: int) -> np.ndarray:
    """Return the densest selector for a word starting at each position of each block, allowing one escape per word.

    The two largest bit widths in each window are derived from those of two shorter windows.
    """
    num_blocks = -(-len(ids) // BLOCK_IDS)
    lookahead = int(COUNTS[0])
    required_bits = np.full(num_blocks * BLOCK_IDS, _END_SENTINEL, np.uint8)
    required_bits[: len(ids)] = np.frexp(ids + (ids > 0).astype(np.float64))[1]
    required_bits = np.pad(
        required_bits.reshape(num_blocks, BLOCK_IDS),
        ((0, 0), (0, lookahead)),
        constant_values=_END_SENTINEL,
    )
    top_two_by_count = {1: (required_bits, np.zeros_like(required_bits))}
    plain_selectors, escape_selectors = np.full(
        (2, num_blocks, BLOCK_IDS), len(COUNTS) - 1, np.uint8
    )
    for selector in reversed(range(len(COUNTS) - 1)):
        count, head_count, width = (
            int(COUNTS[selector]),
            int(COUNTS[selector + 1]),
            int(WIDTHS[selector]),
        )
        tail_max, tail_second = (
            bits[:, head_count:] for bits in top_two_by_count[count - head_count]
        )
        head_max, head_second = (
            bits[:, : tail_max.shape[1]] for bits in top_two_by_count[head_count]
        )
        window_max = np.maximum(head_max, tail_max)
        window_second = np.maximum(
            np.minimum(head_max, tail_max), np.maximum(head_second, tail_second)
        )
        top_two_by_count[count] = window_max, window_second
        plain_selectors -= window_max[:, :BLOCK_IDS] <= width
        if width:
            escape_selectors -= (window_second[:, :BLOCK_IDS] <= width) & (
                window_max[:, :BLOCK_IDS] != _END_SENTINEL
            )
    escape_saves_bits = COUNTS[None, :] * 64 > COUNTS[:, None] * (64 + escape_bits)
    return np.where(
        escape_saves_bits.ravel()[plain_selectors * len(COUNTS) + escape_selectors],
        escape_selectors,
        plain_selectors,
    )


def _find_word_starts(selectors: np.ndarray, num_ids: int) -> np.ndarray:
    """Return a mask of code word starts. Each depends on the previous word, so the scan is vectorized across blocks."""
    is_word_start = np.zeros(selectors.shape, bool)
    positions = np.arange(0, num_ids, BLOCK_IDS)
    while len(positions):
        is_word_start.ravel()[positions] = True
        positions += COUNTS[selectors.ravel()[positions]]
        positions = positions[(positions % BLOCK_IDS != 0) & (positions < num_ids)]
    return is_word_start

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarterbook.llm import queries
from quarterbook.llm.packing import FillLevels, Piece, fill_windows, pack_documents
from quarterbook.llm.queries import WORD_TOKENIZER
from quarterbook.llm.tokenizer import resolve_tokenizer_path
from tests.llm import corpus
from tests.support.compare import collect_tuples


def make_documents(lengths) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def test_best_level_minimizes_sum_of_squares():
    rng, window_size = random.Random(1), 30
    levels = FillLevels(window_size)
    for piece in make_documents(rng.randint(1, window_size) for _ in range(1500)):

        def sum_of_squares(level: int) -> int:
            counts = levels.counts.copy()
            counts[level] -= 1
            counts[level + len(piece.ids)] += 1
            return int((counts[1:window_size] ** 2).sum())

        candidates = [
            level
            for level in range(window_size - len(piece.ids) + 1)
            if level == 0 or levels.counts[level]
        ]
        assert levels.best_level(len(piece.ids)) == min(
            candidates, key=lambda level: (sum_of_squares(level), -level)
        )
        levels.place(piece)


def test_packs_efficiently_without_splitting_documents():
    rng = random.Random(2)
    lengths = [rng.randint(1, 90) for _ in range(5000)]
    windows = list(fill_windows(make_documents(lengths), 128, max_padding=1))
    assert sum(map(len, windows)) == len(lengths)
    assert sum(lengths) > 0.99 * 128 * len(windows)


def test_splits_documents_to_stay_within_padding_limit():
    windows = list(fill_windows(make_documents([70] * 1000), 128, max_padding=0.01))
    token_counts = [sum(len(piece.ids) for piece in window) for window in windows]
    assert max(token_counts) == 128 and sum(token_counts) == 70_000 >= 0.99 * 128 * len(
        windows
    )
    assert all(piece.ids[0] == piece.start for window in windows for piece in window)


def test_every_token_is_packed_exactly_once(spark, corpus_dir):
    ids_by_doc = defaultdict(list)
    for doc_id, text in corpus.sample_rows(corpus_dir):
        ids = np.array([*corpus.library_ids(WORD_TOKENIZER, text), 2], "<u4")
        ids_by_doc[doc_id, len(ids)].append(ids)
    coverage = {key: np.zeros(key[1], int) for key in ids_by_doc}
    sequence_lengths = Counter()
    pieces_df = queries.packed_pieces(spark, corpus_dir).orderBy(
        "sequence_id", "offset"
    )
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in collect_tuples(pieces_df):
        assert (
            length > 0
            and offset == sequence_lengths[sequence_id]
            and offset + length <= 4096
        )
        assert checksum in [
            zlib.crc32(ids[start : start + length])
            for ids in ids_by_doc[doc_id, doc_tokens]
        ]
        coverage[doc_id, doc_tokens][start : start + length] += 1
        sequence_lengths[sequence_id] += length
    assert all(
        np.all(counts == len(ids_by_doc[key])) for key, counts in coverage.items()
    )
    assert sequence_lengths.total() >= 0.99 * 4096 * (len(sequence_lengths) - 1)


@pytest.mark.parametrize(
    ("words", "expected"), [(3, [320] * 3 + [2]), (4, [320] * 4 + [2] + [9] * 11)]
)
def test_pads_sequences_unless_length_is_power_of_two(spark, words, expected):
    packed_df = pack_documents(
        corpus.make_df(spark, [(1, "a " * words)]),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        16,
        pad_id=9,
    )
    assert np.frombuffer(packed_df.first().ids, "<u4").tolist() == expected


def test_packing_is_independent_of_input_order(spark):
    rows = [row for row in corpus.odd_documents() if len(row[1] or "") < 3000]

    def pack_rows(input_rows) -> list:
        documents_df = spark.createDataFrame(
            input_rows, "doc_id bigint, text string"
        ).repartition(3, "doc_id")
        return sorted(
            pack_documents(
                documents_df, resolve_tokenizer_path(WORD_TOKENIZER), 2, 256
            ).collect()
        )

    sequences = pack_rows(rows)
    assert sequences == pack_rows(rows[::-1])
    assert len({row.sequence_id for row in sequences}) == len(sequences)

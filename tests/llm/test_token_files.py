import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.errors import DataCheckError, RequestError
from quarterbook.llm import queries, simple8b
from quarterbook.llm.queries import BYTE_TOKENIZER
from quarterbook.llm.token_files import TokenFile, read_token_files, write_token_files
from quarterbook.llm.tokenizer import resolve_tokenizer_path
from quarterbook.session import small_tasks
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_tuples


@pytest.mark.parametrize("escape_bytes", [2, 4])
@pytest.mark.parametrize("length", [0, 1, 1023, 1024, 1025, 60_000])
def test_simple8b_encode_decode_round_trip(escape_bytes, length):
    rng = np.random.default_rng(length)
    bit_widths = np.repeat(rng.integers(0, 8 * escape_bytes + 1, 200), 400)[:length]
    ids = rng.integers(0, 1 << bit_widths) if length else np.zeros(0, np.int64)
    ids[rng.random(length) < 0.003] = 256**escape_bytes - 1
    assert np.array_equal(
        simple8b.decode(simple8b.encode(ids, escape_bytes), escape_bytes), ids
    )


@pytest.mark.parametrize("selector", range(15))
def test_simple8b_packs_max_ids_per_word(selector):
    count = int(simple8b.COUNTS[selector])
    bit_width = int(simple8b.WIDTHS[selector])
    (word,) = simple8b.encode(
        np.full(count, max((1 << bit_width) - 2, 0)), 4
    ).words.tolist()
    assert word >> 60 == selector


def test_simple8b_escapes_outlier_without_increasing_bit_width():
    blocks = simple8b.encode(
        np.array([1, 2, 3, 4, 5, 6, 7, 50_000, 8, 9, 10, 11, 12, 13, 14]), 2
    )
    assert blocks.words.tolist() == [0x5_EDCBA98_F_7654321, 50_000]


def test_documents_round_trip_in_doc_id_order(spark, corpus_dir):
    stored_df = queries.token_files(spark, corpus_dir)
    documents = corpus.sample_rows(corpus_dir)
    tokenized_docs = [
        (doc_id, [*corpus.library_ids(BYTE_TOKENIZER, text), 2])
        for doc_id, text in documents
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids in tokenized_docs
    ]
    assert_same_rows(stored_df.drop("start"), expected)
    rows = collect_tuples(stored_df.orderBy("start"))
    assert [row[1] for row in rows] == list(
        accumulate((row[2] for row in rows), initial=0)
    )[:-1]
    assert [row[0] for row in rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )


def test_token_files_use_global_offsets_and_support_range_reads(spark, tmp_path):
    rng = random.Random(5)
    rows = [(doc_id, corpus.generate_prose(rng, 300)) for doc_id in range(200)]
    with small_tasks(spark):
        write_token_files(
            corpus.make_df(spark, rows),
            str(tmp_path),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            end_id=100_000,
        )
    files = sorted(tmp_path.glob("*.s8b"))
    assert len(files) > 1
    expected_ids = [
        token
        for _, text in rows
        for token in [*corpus.library_ids(BYTE_TOKENIZER, text), 100_000]
    ]
    for _, start, ids in collect_tuples(read_token_files(spark, str(tmp_path))):
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == expected_ids[start : start + len(ids) // 4]
        )
    assert (
        TokenFile(pa.BufferReader(files[0].read_bytes())).ids(1000, 2050).tolist()
        == expected_ids[1000:2050]
    )
    with pytest.raises(DataCheckError):
        TokenFile(pa.BufferReader(files[0].read_bytes()[8:]))


def test_rejects_writing_to_non_empty_directory_and_reading_incomplete_output(
    spark, tmp_path
):
    (tmp_path / "part-00000.s8b").touch()
    with pytest.raises(RequestError, match="not empty"):
        write_token_files(
            corpus.make_df(spark, [(1, "a")]),
            str(tmp_path),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            2,
        )
    with pytest.raises(RequestError, match="no finished"):
        read_token_files(spark, str(tmp_path))

import hashlib
import random
from functools import partial

import pytest

from quarterbook.batches import map_batches
from quarterbook.errors import RequestError
from quarterbook.llm import queries
from quarterbook.llm.documents import select_texts
from quarterbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from quarterbook.llm.tokenizer import WordEncoder, resolve_tokenizer_path
from quarterbook.llm.word_table import (
    decode_documents,
    encode_documents,
    build_word_table,
)
from quarterbook.llm.words import WordSplitter, count_words, partial_counts
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.counters import stages_of


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def decoded(ids: list[int]) -> str:
    return corpus.library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)


def test_round_trip_matches_reference_tokenizer(spark, corpus_dir):
    encoded = [
        (doc_id, corpus.library_ids(BYTE_TOKENIZER, text))
        for doc_id, text in corpus.sample_rows(corpus_dir)
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded(ids)))
        for doc_id, ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("name", "broadcast_words"),
    [(BYTE_TOKENIZER, 0), (BYTE_TOKENIZER, 300), (WORD_TOKENIZER, 30)],
)
def test_encoding_preserves_rare_word_positions(spark, name, broadcast_words):
    rows = corpus.odd_documents()
    encoded_df = encode_documents(
        corpus.make_df(spark, rows), resolve_tokenizer_path(name), broadcast_words
    )
    expected = [(doc_id, str(corpus.library_ids(name, text))) for doc_id, text in rows]
    assert_same_rows(encoded_df.selectExpr("doc_id", "string(ids)"), expected)


def test_broadcast_word_count_can_exceed_16_bit_range(spark):
    text = " ".join(map(str, range(70_000)))
    encoded_df = encode_documents(
        corpus.make_df(spark, [(1, text)]), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert encoded_df.first().ids == corpus.library_ids(BYTE_TOKENIZER, text)


def test_word_table_has_one_row_per_distinct_word(spark):
    texts_df = select_texts(
        corpus.make_df(spark, [(1, "to be or not to be"), (2, "not to be")])
    )
    words_df = build_word_table(
        texts_df, WordEncoder(resolve_tokenizer_path(BYTE_TOKENIZER))
    ).selectExpr("string(word)", "count")
    assert_same_rows(
        words_df,
        [("to", 1), (" be", 3), (" or", 1), (" not", 1), (" to", 2), ("not", 1)],
    )


def test_count_words_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "longer a b"),
        (3, "longer a b"),
        (3, " "),
    ]
    counts_df = count_words(
        select_texts(corpus.make_df(spark, rows, partitions=12)), WordSplitter()
    )
    expected = [("a", 1), (" b", 3), ("longer", 2), (" a", 2), (" ", 1)]
    assert_same_rows(counts_df.selectExpr("string(word)", "count"), expected)
    assert count_words(
        select_texts(corpus.make_df(spark, rows[:2])), WordSplitter()
    ).isEmpty()


def test_count_words_shuffles_fewer_bytes_than_text_order_baseline(spark):
    rng, splitter = random.Random(5), WordSplitter()
    texts_df = spark.createDataFrame(
        [(corpus.generate_prose(rng, 100_000),)], "text string"
    )
    text_order_df = map_batches(
        texts_df, partial(partial_counts, split=splitter), "word binary, count bigint"
    )
    with stages_of(spark) as baseline_stages:
        expected = collect_tuples(text_order_df.groupBy("word").sum("count"))
    with stages_of(spark) as sorted_stages:
        assert_same_rows(count_words(texts_df, splitter), expected)
    assert (
        sorted_stages[0].shuffleWriteBytes()
        < 0.85 * baseline_stages[0].shuffleWriteBytes()
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(3)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(40)]
        for _ in range(300)
    ]
    id_lists += [[], list(range(50_257))]
    rows = [*enumerate(id_lists), (-1, None), (-2, [64, None, -5, 65])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<bigint>")
    decoded_df = decode_documents(encoded_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert_same_rows(
        decoded_df.drop("ids"),
        [*enumerate(map(decoded, id_lists)), (-1, ""), (-2, "ab")],
    )


def test_decoding_requires_byte_level_vocabulary(spark):
    with pytest.raises(RequestError, match="byte-level"):
        decode_documents(
            spark.createDataFrame([], "doc_id bigint, ids array<int>"),
            resolve_tokenizer_path(WORD_TOKENIZER),
        )

import pytest

from quarterbook.llm import queries
from quarterbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from quarterbook.llm.token_counts import count_tokens
from quarterbook.llm.tokenizer import resolve_tokenizer_path
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def expected_token_counts(rows, tokenizer_name: str) -> list[tuple]:
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(corpus.library_ids(tokenizer_name, text)),
        )
        for doc_id, text in rows
    ]


def test_counts_match_reference_tokenizer(spark, corpus_dir):
    expected = [
        (*row, row[2] > 1024)
        for row in expected_token_counts(corpus.sample_rows(corpus_dir), BYTE_TOKENIZER)
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("name", "frequent_words"), [(BYTE_TOKENIZER, 0), (WORD_TOKENIZER, 50)]
)
def test_counts_are_correct_when_word_cache_overflows(spark, name, frequent_words):
    rows = corpus.odd_documents()
    counts_df = count_tokens(
        corpus.make_df(spark, rows, 10),
        resolve_tokenizer_path(name),
        frequent_words,
        cached_words=4096,
    )
    assert_same_rows(counts_df, expected_token_counts(rows, name))


def test_token_count_plan_has_no_shuffle(spark, sample_dir):
    assert (
        "Exchange"
        not in queries.token_counts(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

import random
from importlib.resources import files
from itertools import permutations

import duckdb
import pyarrow as pa
import pytest

from quarterbook.llm import queries
from quarterbook.llm.exact_dedup import (
    BASE,
    PRIME,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tests.llm import corpus
from tests.support.compare import assert_same_rows

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def run_reference_sql(rows) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
        )
        return pa.table(
            connection.sql(
                files("quarterbook.llm").joinpath("exact_copies.sql").read_text()
            ).arrow()
        )


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.exact_copies(spark, corpus_dir),
        run_reference_sql(corpus.sample_rows(corpus_dir)),
    )


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    rng = random.Random(1)
    rows = [(i, corpus.generate_edge_case_text(rng, i)) for i in range(60)]
    normalized = [
        (doc_id, "".join(corpus.split_words(text)).encode()) for doc_id, text in rows
    ]
    expected = [
        (n, len(b), sum(byte * pow(BASE, i, PRIME) for i, byte in enumerate(b)) % PRIME)
        for n, b in normalized
    ]
    fingerprints_df = compute_fingerprints(corpus.make_df(spark, rows), chunk_bytes)
    assert_same_rows(
        fingerprints_df.select("doc_id", "length", "fingerprint"), expected
    )


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    # With base 1, all anagrams have the same fingerprint.
    texts = [
        separator.join(("same", *letters))
        for letters in permutations("abcd")
        for separator in ("", " ", "\n")
    ]
    rows = [
        *enumerate(texts[1:-2]),
        (None, " s a m e a b c d"),
        (None, "s\ta\tm\te\tabdc"),
    ]
    marked_df = mark_exact_duplicates(
        corpus.make_df(spark, rows), chunk_bytes=2, base=1
    )
    assert_same_rows(
        marked_df.select(RESULT_COLUMNS), run_reference_sql(rows).select(RESULT_COLUMNS)
    )


def test_deduplicates_large_group_and_preserves_columns(spark):
    rows = [(i % 50, "the same text") for i in range(6000)] + [
        (70, "another"),
        (71, None),
        (72, "\n"),
    ]
    documents_df = corpus.make_df(spark, rows, partitions=8)
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    extra = ("extra",) * len(corpus.CLASHING_COLUMN_NAMES)
    assert_same_rows(
        deduped_df,
        [(*extra, 0, "the same text"), (*extra, 70, "another"), (*extra, 72, "\n")],
    )

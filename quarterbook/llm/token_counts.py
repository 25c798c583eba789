"""Exact per-document token counts, computed without shuffling documents or their pre-tokens.

Each task looks up its pre-tokens in two tiers. The first is a broadcast hash table of token counts for the corpus's
most frequent pre-tokens. Misses fall back to a worker-local cache, which calls the tokenizer once per new pre-token.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.llm.documents import select_texts
from quarterbook.llm.ragged import Ragged
from quarterbook.llm.tasks import (
    Batches,
    map_batches,
    broadcast_value,
    iter_batch_slices,
    tree_reduce_partitions,
)
from quarterbook.llm.tokenizer import CACHED_WORDS, CachedEncoder, WordEncoder
from quarterbook.llm.words import (
    WORD_COUNT_SCHEMA,
    KEY_BYTES,
    WordIndex,
    WordSplitter,
    partial_counts,
)

# At 33 bytes per word, the broadcast table stays under 9 MB.
FREQUENT_WORDS = 1 << 18


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    max_frequent_words: int = FREQUENT_WORDS,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, using the given tokenizer file.

    Null or empty texts have zero bytes and tokens. Null and duplicate ids pass through, long texts are not truncated,
    and other columns are ignored. The sizes of the two lookup tiers only affect performance.
    """
    texts_df = select_texts(documents)
    encoder = WordEncoder(tokenizer_path)
    frequent_words = _find_frequent_words(texts_df, encoder.split, max_frequent_words)
    counter = broadcast_value(
        documents.sparkSession, _TwoTierCounter(encoder, frequent_words, cached_words)
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch, texts in iter_batch_slices(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": texts.lengths,
                    "n_tokens": counter.value(texts),
                }
            )

    return map_batches(
        texts_df,
        count_partition_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


class _TwoTierCounter:
    def __init__(self, encoder: WordEncoder, frequent_words: Ragged, cached_words: int):
        self._split = encoder.split
        self._frequent = WordIndex.of(frequent_words)
        # Append a sentinel entry for lookup misses, which have index -1.
        self._lengths = np.append(
            encoder.encode_words(frequent_words).lengths, 0
        ).astype(np.uint8)
        self._cache = CachedEncoder(encoder, cached_words)

    def __call__(self, texts: Ragged) -> np.ndarray:
        words, text_bounds = self._split(texts)
        word_indices = self._frequent.find(words)
        token_counts = self._lengths[word_indices].astype(np.int64)
        misses = np.flatnonzero(word_indices < 0)
        token_counts[misses] = self._cache.encode_words(words.take(misses)).lengths
        return Ragged(token_counts, text_bounds).sums()


def _find_frequent_words(
    texts_df: DataFrame, split: WordSplitter, top_k: int
) -> Ragged:
    """Find the approximate heavy hitters. Each task and each merge keeps only its ``top_k`` most frequent words."""

    def merge_top_k(left: pa.Table, right: pa.Table) -> pa.Table:
        totals = (
            pa.concat_tables([left, right])
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        top_indices = np.argsort(-totals["count_sum"].to_numpy(), kind="stable")[:top_k]
        return totals.take(top_indices).rename_columns(WORD_COUNT_SCHEMA.names)

    def summarize_partition(batches: Batches) -> pa.Table:
        summary = WORD_COUNT_SCHEMA.empty_table()
        for counts in partial_counts(batches, split):
            fits_key = Ragged.from_arrow(counts["word"]).lengths <= KEY_BYTES
            summary = merge_top_k(summary, pa.table(counts.filter(fits_key)))
        return summary

    return Ragged.from_arrow(
        tree_reduce_partitions(
            texts_df.select("text"), summarize_partition, merge_top_k
        )["word"].combine_chunks()
    )

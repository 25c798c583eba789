"""BPE encoding using a lookup table of the corpus's distinct words, and decoding using a table of pieces.

Each distinct word is tokenized once, and its token ids are joined back to every occurrence. Word frequencies are
heavily skewed, so the join is split in two: a bounded number of the most frequent words are broadcast, and the rest
use a shuffle join. Skew from a hot word that is too long to broadcast is left to adaptive query execution.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import decoders

from quarterbook.errors import RequestError
from quarterbook.functions.sql import exprs
from quarterbook.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_COLUMNS, select_texts
from quarterbook.llm.ragged import Ragged
from quarterbook.llm.tasks import (
    Batches,
    map_batches,
    broadcast_value,
    iter_batch_slices,
)
from quarterbook.llm.tokenizer import WordEncoder
from quarterbook.llm.words import (
    WordIndex,
    WordSplitter,
    count_words,
    build_frequent_word_filter,
)
from quarterbook.scratch import materialize, create_scratch_folder, scratch_scope

# A broadcast word has at most 24 bytes and 24 token ids: about 55 MB in total for prose, and never above 150 MB.
BROADCAST_WORDS = 1 << 20
_MAX_BROADCAST_WORDS = 1 << 23

# Byte-level vocabularies map these bytes to the same code points, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode_documents(
    documents: DataFrame, tokenizer: str, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Encode each row's full text with the given tokenizer file, returning ``doc_id`` and token ``ids``.

    Null or empty text produces no tokens. Rows with a null or duplicate id are each encoded from their own text,
    regardless of length. Other columns are ignored, and ``broadcast_words`` only affects the execution plan.
    """
    if broadcast_words > _MAX_BROADCAST_WORDS:
        raise RequestError(
            f"no more than {_MAX_BROADCAST_WORDS} words can be broadcast"
        )
    spark = documents.sparkSession
    encoder = WordEncoder(tokenizer)
    texts = select_texts(documents).selectExpr("*", *DOCUMENT_KEY_COLUMNS)
    result_folder = create_scratch_folder(spark)
    with scratch_scope():
        word_table = materialize(build_word_table(texts, encoder))
        is_frequent = build_frequent_word_filter(word_table, broadcast_words)
        index, frequent_ids = _broadcast_frequent_words(word_table.filter(is_frequent))
        pa.default_memory_pool().release_unused()
        rare_ids = materialize(
            _lookup_rare_ids(
                texts, encoder.split, index, word_table.filter(f"NOT ({is_frequent})")
            ),
            result_folder,
        )
    joined = _map_words_to_indices(texts, encoder.split, index).join(
        rare_ids, DOCUMENT_KEY, "left"
    )
    return _assemble_token_ids(joined, frequent_ids)


def build_word_table(texts: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Return each distinct ``word`` in the texts with its ``count`` and token ``ids``."""
    broadcast_encoder = broadcast_value(texts.sparkSession, encoder)

    def encode(batches: Batches) -> Batches:
        for batch, words in iter_batch_slices(batches, "word"):
            yield batch.append_column(
                "ids", broadcast_encoder.value.encode_words(words).to_lists()
            )

    return map_batches(
        count_words(texts, encoder.split),
        encode,
        "word binary, count bigint, ids array<int>",
    )


def _broadcast_frequent_words(frequent_words: DataFrame) -> tuple[Broadcast, Broadcast]:
    """Broadcast a word index ordered by descending frequency, and the words' token ids in the same order."""
    table = frequent_words.toArrow().sort_by([("count", "descending")])
    index = WordIndex(table.num_rows)
    for _, words in iter_batch_slices(table.to_batches(), "word"):
        index.add(words)
    spark = frequent_words.sparkSession
    ids = Ragged.from_arrow(table["ids"].combine_chunks())
    return broadcast_value(spark, index), broadcast_value(spark, ids)


def _lookup_rare_ids(
    texts: DataFrame, split: WordSplitter, index: Broadcast, rare_words: DataFrame
) -> DataFrame:
    """Return ``rare_ids`` for each document: the token ids of its non-broadcast words, ordered by position."""

    def explode_rare_words(batches: Batches) -> Batches:
        for batch, text in iter_batch_slices(batches):
            words, text_bounds = split(text)
            rare_positions = np.flatnonzero(index.value.find(words) < 0)
            doc_indices = np.searchsorted(text_bounds, rare_positions, "right") - 1
            keys = batch.select(DOCUMENT_KEY).take(doc_indices)
            with_position = keys.append_column(
                "position",
                pa.array(rare_positions - text_bounds[doc_indices], pa.int32()),
            )
            yield with_position.append_column(
                "word", words.take(rare_positions).to_binary()
            )

    occurrences = map_batches(
        texts,
        explode_rare_words,
        "id_key bigint, text_key bigint, position int, word binary",
    )
    # Use collect_set because duplicate rows emit the same positions.
    sorted_ids_expr = "sort_array(collect_set(struct(position, ids))).ids AS rare_ids"
    return (
        occurrences.join(rare_words, "word")
        .groupBy(*DOCUMENT_KEY)
        .agg(*exprs(sorted_ids_expr))
    )


def _map_words_to_indices(
    texts: DataFrame, split: WordSplitter, index: Broadcast
) -> DataFrame:
    """Replace each text with the indices of its words in the broadcast table, using -1 for rare words.

    The indices are split into ``low`` and ``high`` bits. Frequent words come first in the table, so the high bits are
    mostly zero and compress well in the shuffle.
    """

    def lookup_indices(batches: Batches) -> Batches:
        for batch, text in iter_batch_slices(batches):
            words, text_bounds = split(text)
            word_indices = index.value.find(words)
            low = Ragged(word_indices.astype("<u2"), text_bounds).to_binary()
            high = Ragged((word_indices >> 16).astype(np.int8), text_bounds).to_binary()
            yield batch.drop_columns("text").append_column("low", low).append_column(
                "high", high
            )

    return map_batches(
        texts,
        lookup_indices,
        "doc_id bigint, id_key bigint, text_key bigint, low binary, high binary",
    )


def _assemble_token_ids(joined: DataFrame, frequent_ids: Broadcast) -> DataFrame:
    def assemble(batches: Batches) -> Batches:
        for batch, low in iter_batch_slices(batches, "low", 1 << 19):
            high = (
                Ragged.from_arrow(batch["high"]).values.view(np.int8).astype(np.int32)
            )
            word_indices = Ragged(high << 16 | low.values.view("<u2"), low.bounds // 2)
            is_rare = word_indices.values < 0
            matched_ids = frequent_ids.value.take(
                word_indices.values[~is_rare]
            ).to_lists()
            all_ids = Ragged.from_arrow(
                pa.concat_arrays(
                    [matched_ids, batch["rare_ids"].flatten().cast(matched_ids.type)]
                )
            )
            order = (
                np.where(
                    is_rare, len(matched_ids) + np.cumsum(is_rare), np.cumsum(~is_rare)
                )
                - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": all_ids.take(order).merge(word_indices.bounds).to_lists(),
                }
            )

    return map_batches(
        joined.drop(*DOCUMENT_KEY), assemble, "doc_id bigint, ids array<int>"
    )


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``text`` decoded by a byte-level tokenizer, including special tokens.

    The id-to-piece table is only as large as the vocabulary and has dense keys, so it is sent to every task as one
    array and indexed directly. This avoids exploding and regrouping the ids. Unknown and null ids are skipped, null or
    empty arrays decode to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    piece_table = build_piece_table(encoded.sparkSession, WordEncoder(tokenizer))
    pieces_by_id = piece_table.selectExpr(
        "sort_array(collect_list(struct(id, string(piece) AS piece))).piece"
    ).scalar()
    with_pieces = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    ).withColumn("pieces", pieces_by_id)
    text_expr = "make_valid_utf8(concat_ws('', transform(ids, id -> get(pieces, id))))"
    return with_pieces.selectExpr("doc_id", "ids", f"{text_expr} AS text")


def build_piece_table(spark: SparkSession, encoder: WordEncoder) -> DataFrame:
    """Build a lookup table from every token ``id``, starting at 0, to its ``piece`` (the bytes it represents)."""
    if not isinstance(encoder.library.decoder, decoders.ByteLevel):
        raise RequestError("only byte-level vocabularies can be decoded piece by piece")
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(0x100 + n): byte for n, byte in enumerate(unprintable)
    }
    pieces = [b""] * encoder.id_limit
    for token, token_id in encoder.library.get_vocab().items():
        pieces[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return spark.createDataFrame(pa.table({"id": range(len(pieces)), "piece": pieces}))

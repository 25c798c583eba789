"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the corpus itself.

Each token is masked in turn and predicted from its left and right context; the score is the sum of log-probabilities.
Tokens are words and punctuation marks. An out-of-vocabulary (OOV) word is predicted as the OOV token and also scored
by a byte-bigram spelling model, so that gibberish isn't treated as a single frequent token.
"""

import copy
from dataclasses import dataclass
from typing import NamedTuple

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
from quarterbook.llm.window_network import Adagrad, WindowNetwork
from quarterbook.llm.words import (
    WordIndex,
    WordSplitter,
    count_words,
    build_frequent_word_filter,
)
from quarterbook.scratch import materialize, scratch_scope

# With the network's default layers, a model with this vocabulary size takes 8 MB.
VOCABULARY_SIZE = 32_000
MASK_FRACTION = 0.15
ROUNDS = 3
LEARNING_RATE = 0.1

# Marks both ends of a word for the spelling model; UTF-8 never uses this byte.
_WORD_END = 0xFF
_BYTE_PAIRS = 256 * 256


@dataclass
class MaskedLanguageModel:
    """A vocabulary, a network over its words plus the OOV token, and byte-bigram counts for OOV words."""

    split: WordSplitter
    vocabulary: WordIndex
    network: WindowNetwork
    spellings: np.ndarray

    def tokenize(self, texts: Ragged) -> tuple[Ragged, np.ndarray, Ragged]:
        """Return the tokens of each text, the positions of OOV tokens, and the byte bigrams of each OOV word."""
        words, text_bounds = self.split(texts)
        tokens = self.vocabulary.find(words)
        oov_positions = np.flatnonzero(tokens < 0)
        tokens[oov_positions] = self.vocabulary.size
        oov_words = words.take(oov_positions).ending_with(_WORD_END)
        bigrams = np.roll(oov_words.values, 1).astype(np.uint16) << 8 | oov_words.values
        return (
            Ragged(tokens, text_bounds),
            oov_positions,
            Ragged(bigrams, oov_words.bounds),
        )

    def score(self, texts: Ragged) -> Ragged:
        """Return the conditional log-probability of each token in each text."""
        tokens, oov_positions, bigrams = self.tokenize(texts)
        smoothed = self.spellings.reshape(256, 256) + 0.5
        bigram_log_probs = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True), dtype=np.float32
        ).ravel()
        scores = self.network.log_probabilities(tokens).astype(np.float64)
        scores[oov_positions] += Ragged(
            bigram_log_probs[bigrams.values], bigrams.bounds
        ).sums(np.float64)
        return Ragged(scores, tokens.bounds)


def train_model(
    documents: DataFrame,
    vocab_size: int = VOCABULARY_SIZE,
    mask_share: float = MASK_FRACTION,
    rounds: int = ROUNDS,
) -> MaskedLanguageModel:
    """Build a vocabulary from all documents, then train for one epoch, masking a ``mask_share`` fraction of tokens.

    Documents are hashed into one shard per round. In each round, every task trains a replica of the network on its
    partition and the replicas are averaged (McMahan et al., 2017), so the weights depend slightly on the partitioning.
    A corpus with no repeated words, such as an empty one, produces a model that scores by byte bigrams only.
    """
    texts = select_texts(documents)
    model = _init_model(texts, vocab_size)
    for round_index in range(rounds):
        shard = texts.filter(
            f"pmod(xxhash64(doc_id), {rounds}) = {round_index}"
        ).select("text")
        update = _train_replicas(
            shard, model, mask_share, LEARNING_RATE / (1 + round_index) ** 0.5
        )
        model.spellings += update.spellings
        if update.examples:
            model.network.weights = update.weighted_sum / np.float32(update.examples)
    return model


def score_documents(documents: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` in nats, and per-token ``pseudo_perplexity`` for each row.

    A null or empty text has no tokens, a log-likelihood of 0 and a null perplexity. Long texts are not truncated.
    The score depends only on the text, so null ids and duplicate rows don't affect it. Other columns are ignored.
    """
    broadcast_model = broadcast_value(documents.sparkSession, model)

    def score_batches(batches: Batches) -> Batches:
        for batch, texts in iter_batch_slices(batches):
            scores = broadcast_model.value.score(texts)
            totals = {
                "n_tokens": scores.lengths,
                "log_likelihood": scores.sums(np.float64),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **totals})

    scored = map_batches(
        select_texts(documents),
        score_batches,
        "doc_id bigint, n_tokens bigint, log_likelihood double",
    )
    # Cap the exponent, since a single very long word could overflow a double.
    perplexity_expr = "IF(n_tokens > 0, exp(least(-log_likelihood / n_tokens, 700)), NULL) AS pseudo_perplexity"
    return scored.selectExpr("*", perplexity_expr)


def _init_model(texts: DataFrame, vocab_size: int) -> MaskedLanguageModel:
    splitter = WordSplitter()
    with scratch_scope():
        counts = materialize(count_words(texts, splitter))
        vocab = (
            counts.filter(
                f"count > 1 AND {build_frequent_word_filter(counts, vocab_size)}"
            )
            .toArrow()
            .sort_by("word")
        )
        total_count = counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    frequencies = vocab["count"].to_numpy()
    network = WindowNetwork(np.append(frequencies, total_count - frequencies.sum() + 1))
    word_index = WordIndex.of(Ragged.from_arrow(vocab["word"].combine_chunks()))
    return MaskedLanguageModel(
        splitter, word_index, network, np.zeros(_BYTE_PAIRS, np.int64)
    )


class _TrainingUpdate(NamedTuple):
    """Training results from one or more tasks. Updates are merged by summing each field."""

    examples: int
    weighted_sum: np.ndarray
    spellings: np.ndarray


def _train_replicas(
    texts: DataFrame,
    model: MaskedLanguageModel,
    mask_share: float,
    learning_rate: float,
) -> _TrainingUpdate:
    broadcast_model = broadcast_value(texts.sparkSession, model)

    def train_partition(batches: Batches) -> _TrainingUpdate:
        network = copy.deepcopy(broadcast_model.value.network)
        optimizer = Adagrad(learning_rate)
        rng = np.random.default_rng(0)
        n_examples = 0
        bigram_counts = np.zeros(_BYTE_PAIRS, np.int64)
        for _, batch_texts in iter_batch_slices(batches):
            tokens, _, bigrams = broadcast_model.value.tokenize(batch_texts)
            bigram_counts += np.bincount(bigrams.values, minlength=_BYTE_PAIRS)
            if broadcast_model.value.vocabulary.size:
                masked_positions = np.flatnonzero(
                    rng.random(len(tokens.values), np.float32) < mask_share
                )
                network.train(tokens, rng.permutation(masked_positions), optimizer)
                n_examples += len(masked_positions)
        return _TrainingUpdate(
            n_examples, network.weights * np.float32(n_examples), bigram_counts
        )

    update = tree_reduce_partitions(
        texts,
        train_partition,
        lambda left, right: _TrainingUpdate(*(a + b for a, b in zip(left, right))),
    )
    broadcast_model.destroy()
    return update

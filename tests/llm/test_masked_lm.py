import math
import random

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import queries
from quarterbook.llm.masked_lm import score_documents, train_model
from quarterbook.llm.ragged import Ragged, lengths_to_bounds
from quarterbook.llm.window_network import WindowNetwork
from tests.llm import corpus
from tests.support.compare import collect_tuples

WORD_COUNTS = np.array([40, 25, 9, 9, 3, 2, 1])


def make_ragged_texts(*rows: list[int]) -> Ragged:
    return Ragged(
        np.concatenate(rows).astype(np.int32), lengths_to_bounds(list(map(len, rows)))
    )


def make_random_network() -> WindowNetwork:
    network = WindowNetwork(WORD_COUNTS, reach=2, embedding=3, hidden=5)
    network.weights = (
        np.random.default_rng(1).normal(0, 0.7, len(network.weights)).astype(np.float32)
    )
    return network


def test_untrained_network_predicts_unigram_frequencies():
    log_probs = WindowNetwork(WORD_COUNTS).log_probabilities(
        make_ragged_texts(list(range(len(WORD_COUNTS))))
    )
    assert np.exp(log_probs) == pytest.approx(WORD_COUNTS / WORD_COUNTS.sum(), rel=1e-5)


def test_probabilities_sum_to_one_and_use_bidirectional_context_within_document():
    score = make_random_network().log_probabilities
    assert np.exp(
        score(make_ragged_texts(*([1, 2, token, 3, 4] for token in range(7))))[2::5]
    ).sum() == pytest.approx(1, 1e-5)
    assert (
        len(
            {
                *score(
                    make_ragged_texts([1, 2, 0, 3, 4], [5, 2, 0, 3, 4], [1, 2, 0, 3, 5])
                )[2::5]
            }
        )
        == 3
    )
    assert score(make_ragged_texts([6, 6], [], [1, 2, 3], [5]))[2:5] == pytest.approx(
        score(make_ragged_texts([1, 2, 3])), rel=1e-5
    )


def test_gradients_match_finite_differences():
    network = make_random_network()
    texts = make_ragged_texts([1, 2, 0, 3, 4, 0, 0], [6, 5])
    initial_weights = network.weights.copy()
    numerical_gradients = []
    for delta in np.eye(len(initial_weights), dtype=np.float32) * 0.002:
        log_likelihoods = []
        for network.weights in (initial_weights + delta, initial_weights - delta):
            log_likelihoods.append(
                network.log_probabilities(texts).sum(dtype=np.float64)
            )
        numerical_gradients.append((log_likelihoods[0] - log_likelihoods[1]) / 0.004)

    class GradientAscent:
        def step(self, layers, gradients):
            for layer, (rows, gradient) in zip(layers, gradients):
                layer[rows] += gradient

    network.weights = initial_weights.copy()
    network.train(texts, np.arange(9), GradientAscent())
    assert network.weights - initial_weights == pytest.approx(
        numerical_gradients, abs=0.01
    )


def test_held_out_sentences_have_lower_perplexity_than_shuffled_words(spark):
    rng = random.Random(4)

    def generate_words() -> list[str]:
        topics = rng.choices(range(30), k=40)
        return [
            f" {prefix}{topic}"
            for topic in topics
            for prefix in ("who", "does", "what", "where")
        ]

    model = train_model(
        corpus.make_df(spark, [(n, "".join(generate_words())) for n in range(1500)], 2),
        mask_share=0.5,
    )
    held_out = [generate_words() for _ in range(20)]
    rows = [
        (n, "".join(words))
        for n, words in enumerate(held_out + [rng.sample(w, len(w)) for w in held_out])
    ]
    perplexities = [
        row[3]
        for row in sorted(
            collect_tuples(score_documents(corpus.make_df(spark, rows), model))
        )
    ]
    assert max(perplexities[:20]) < 5 and min(perplexities[20:]) > 120


def test_document_score_is_sum_of_token_scores(spark):
    rows = corpus.odd_documents()
    model = train_model(corpus.make_df(spark, rows))
    actual = collect_tuples(
        score_documents(
            corpus.make_df(spark, list(enumerate(text for _, text in rows))), model
        )
    )
    for (_, text), (_, n_tokens, total, perplexity) in zip(
        rows, sorted(actual), strict=True
    ):
        token_scores = model.score(Ragged.from_arrow(pa.array([text or ""]))).values
        assert (
            n_tokens == len(token_scores) >= len(text.split(" ")) // 50
            if text
            else n_tokens == 0
        )
        assert total == pytest.approx(token_scores.sum(), rel=1e-5) and total <= 0
        assert perplexity == (
            pytest.approx(math.exp(min(-total / n_tokens, 700))) if n_tokens else None
        )


def test_every_document_gets_finite_score(spark, corpus_dir):
    scores = collect_tuples(queries.pseudo_likelihoods(spark, corpus_dir))
    assert sorted(str(row[0]) for row in scores) == sorted(
        str(row[0]) for row in corpus.sample_rows(corpus_dir)
    )
    assert all(math.isfinite(row[2]) for row in scores)

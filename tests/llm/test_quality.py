import random
from collections import Counter

import numpy as np

from quarterbook.llm import queries
from quarterbook.llm.decision_list import Condition, learn_rules
from quarterbook.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def brute_force_quality_metrics(doc_id, text) -> tuple:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_metrics_match_brute_force(spark):
    half_repeated = " ".join([*"abcdefghijklmno" * 2, *map(str, range(30))])
    rows = [
        *corpus.odd_documents(),
        (20, "a a a a"),
        (21, "x\n \nx\r\nx\n \nx\r\n"),
        (22, half_repeated),
        (23, half_repeated[:-3]),
    ]
    result_df = evaluate_quality(corpus.make_df(spark, rows), rules=[])
    expected = [
        (*metrics, not metrics[-1])
        for metrics in (brute_force_quality_metrics(*row) for row in rows)
    ]
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept"), expected
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, dozens collide on the hash bits used for sorting.
    documents_df = corpus.make_df(spark, [(1, " ".join(map(str, range(700_000))))])
    assert_same_rows(
        evaluate_quality(documents_df, rules=[]).select("n_words", "n_repeat_words"),
        [(700_000, 0)],
    )


def test_evaluates_sample_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))
    table = result_df.toArrow()
    assert_same_rows(
        table.drop(["kept", "rejected_by"]),
        [brute_force_quality_metrics(*row) for row in corpus.sample_rows(sample_dir)],
    )
    assert all(
        kept == (rule is None) and not (kept and failed)
        for *_, failed, kept, rule in collect_tuples(table)
    )


def test_learned_rules_generalize_to_held_out_documents(spark, data_root):
    documents_df, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        documents_df, labels_df.filter("doc_id % 2 = 0"), max_labelled=1500
    )
    held_out_df = evaluate_quality(
        documents_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    ).filter("NOT base_failed")
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(1)
    features = {name: rng.random(4000) for name in ("x", "y", "z", "noise")}
    true_labels = (features["x"] > 0.7) & (features["y"] < 0.4) | (features["z"] > 0.95)
    rules = learn_rules(features, true_labels ^ (rng.random(4000) < 0.01))
    predictions = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == true_labels).mean() > 0.99 and len(rules) <= 6


def test_first_matching_rule_rejects_document(spark):
    rng = random.Random(2)
    clean_text = corpus.generate_prose(rng, 100)
    documents_df = corpus.make_df(
        spark,
        [
            (1, clean_text),
            (2, clean_text.upper()),
            (3, clean_text.upper() + "#" * 500),
            (4, "SHORT"),
        ],
    )
    rules = [
        (Condition("symbol_share", True, 1e-05),),
        (Condition("capital_share", True, 0.5),),
    ]
    expected = [
        (1, None),
        (2, "capital_share > 0.5"),
        (3, "symbol_share > 1e-05"),
        (4, "n_words < 50"),
    ]
    assert_same_rows(
        evaluate_quality(documents_df, rules).select("doc_id", "rejected_by"), expected
    )
    assert_same_rows(
        drop_low_quality(documents_df, rules), documents_df.filter("doc_id = 1")
    )


def test_learns_no_rules_from_null_conflicting_or_missing_labels(spark):
    rng = random.Random(3)
    documents_df = corpus.make_df(
        spark,
        [
            (n, corpus.generate_prose(rng, 80) + "##" * (n % 2))
            for n in [*range(20), 1, 2]
        ],
    )
    uninformative_labels = [
        *((n, label) for n in range(1, 20, 2) for label in (0, 1)),
        (None, 0),
        (2, None),
        (4, 1),
        (99, 0),
    ]
    assert (
        learn_quality_rules(
            documents_df, spark.createDataFrame(uninformative_labels, LABELS_SCHEMA)
        )
        == []
    )
    assert (
        learn_quality_rules(documents_df, spark.createDataFrame([], LABELS_SCHEMA))
        == []
    )
    labels_df = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(20)] * 2, LABELS_SCHEMA
    )
    assert learn_quality_rules(documents_df.limit(0), labels_df) == []
    assert [
        [condition.statistic for condition in rule]
        for rule in learn_quality_rules(documents_df, labels_df)
    ] == [["symbol_share"]]

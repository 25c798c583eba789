"""Quality filtering with a decision list: two fixed rules, then threshold rules learned from labelled documents.

Statistics and rules are row-level Spark SQL expressions, so filtering needs no shuffle and no Python worker.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from quarterbook.functions.sql import exprs, literal
from quarterbook.llm.decision_list import Rule, first_match, learn_rules, rule_text
from quarterbook.llm.documents import SPACE_CLASS, nest_input, unnest_input

MAX_LABELLED = 20_000

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BASE_RULES = ["n_words < 50", "100 * n_repeat_words > 50 * n_words"]

# Features available to learned rules in addition to the word count, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}

_WORD = literal(f"[^{SPACE_CLASS}]+")
_SYMBOL = literal("[#*$%&|<>]")
_CAPITAL = literal(r"\p{Lu}")
# Enough bits for any array index.
_POSITION_BITS = 31


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> list[Rule]:
    """Learn rules to reject documents that pass the base rules but are labelled with quality 0.

    ``labels`` has the columns ``doc_id`` and ``quality``. Rules are fitted on at most ``max_labelled`` documents,
    sampled by a hash of the id. Labels containing nulls and ids with conflicting labels are ignored. If there are no
    valid labels, no rules are returned.
    """
    non_null = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) = 0 AS bad"
    ).dropna()
    consistent = (
        non_null.groupBy("doc_id")
        .agg(*exprs("min(bad) AS bad", "min(bad) = max(bad) AS agreed"))
        .filter("agreed")
    )
    hash_order = exprs("xxhash64(doc_id)")
    sampled_labels = broadcast(consistent.orderBy(*hash_order).limit(max_labelled))
    labelled = documents.selectExpr("bigint(doc_id) AS doc_id", "text").join(
        sampled_labels, "doc_id"
    )
    feature_names = ["n_words", *RATIOS]
    # Keep one training example per id, even if several texts share it.
    examples = _with_statistics(labelled).filter("NOT base_failed").groupBy("doc_id")
    rows = examples.agg(
        *exprs(f"min(array(double(bad), {', '.join(feature_names)})) AS example")
    ).collect()
    training_data = np.array([row.example for row in sorted(rows)]).reshape(
        -1, len(feature_names) + 1
    )
    return learn_rules(
        dict(zip(feature_names, training_data.T[1:])), training_data[:, 0] > 0
    )


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule) to each row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in any repeated trigram. A null or empty text has all counts 0 and fails the base rules. Long texts are not
    truncated. Rows are evaluated independently, so null ids and duplicate rows don't affect the result. Other columns
    pass through, unless their names collide with an output column.
    """
    return unnest_input(
        _apply_rules(documents, rules),
        [*COUNT_COLUMNS, "base_failed", "kept", "rejected_by"],
    )


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with only the input columns."""
    return unnest_input(_apply_rules(documents, rules).filter("kept"))


def _apply_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rejected_by = first_match([*BASE_RULES, *map(rule_text, rules)])
    evaluated = _with_statistics(nest_input(documents, "text")).selectExpr(
        "*", f"{rejected_by} AS rejected_by"
    )
    return evaluated.selectExpr("*", "rejected_by IS NULL AS kept")


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add the counts and ratios for ``text``, and ``base_failed``. Trigrams are sorted to make duplicates adjacent."""
    df = _with_columns_evaluated_once(
        df.withColumn("text", F.expr("coalesce(text, '')")),
        words=f"regexp_extract_all(text, {_WORD}, 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {_WORD})",
    )
    trigram_fn = "at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS run, at AS at)"
    df = _with_columns_evaluated_once(
        _with_repeat_candidates(df),
        triples=f"sort_array(transform(suspects, {trigram_fn}))",
    )
    repeat_starts = "filter(triples, (triple, i) -> triple.run IN (get(triples, i - 1).run, get(triples, i + 1).run)).at"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, {_SYMBOL})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct(flatten(transform({repeat_starts}, at -> array(at, at + 1, at + 2)))))",
        "n_lines": "size(lines)",
        "n_capitals": f"regexp_count(text, {_CAPITAL})",
    }
    df = _with_columns_evaluated_once(
        df, **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
    )
    ratio_exprs = (
        f"{numerator} / greatest({denominator}, 1) AS {name}"
        for name, (numerator, denominator) in RATIOS.items()
    )
    return df.selectExpr("*", *ratio_exprs, f"{' OR '.join(BASE_RULES)} AS base_failed")


def _with_repeat_candidates(df: DataFrame) -> DataFrame:
    """Add ``suspects``: the start positions in ``words`` of trigrams with a duplicate hash. Only these can repeat.

    Each trigram is packed into one integer, with its hash in the high bits and its position in the low bits, since
    integers sort much faster than strings.
    """
    key_fn = f"(third, at) -> (xxhash64(words[at], words[at + 1], third) << {_POSITION_BITS}) | at"
    keyed = df.selectExpr(
        "*", f"sort_array(transform(slice(words, 3, size(words)), {key_fn})) AS keys"
    )
    hash_match_fn = f"(key, next) -> IF((key ^ next) >> {_POSITION_BITS} = 0, array(key, next), array())"
    matching_keys = f"array_distinct(flatten(zip_with(keys, slice(keys, 2, size(keys)), {hash_match_fn})))"
    return keyed.selectExpr(
        "*",
        f"transform({matching_keys}, key -> int(key & {(1 << _POSITION_BITS) - 1})) AS suspects",
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns via a generator, as the optimizer would inline a projection into every filter and lambda using it."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")

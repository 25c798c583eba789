"""Predict which banks will have stopped reporting one year ahead."""

from datetime import date

from pyspark.sql import DataFrame

from quarterbook.conventions import KEY
from quarterbook.functions.holders import TOP_HOLDER
from quarterbook.functions.measures import clipped, percent, without_nan
from quarterbook.functions.periods import shift_quarters
from quarterbook.functions.sql import exprs, literal
from quarterbook.models.linear import LinearModel, fit_logistic
from quarterbook.operators.timeline import (
    all_dates_subquery,
    follows_banks_by_cert,
    quarter_range_window,
    quarter_offset_expr,
    with_quarter_no,
)
from quarterbook.sources.store import Store

MODEL = "exit_model"
SCORES = "exit_scores"
QUALITY = "exit_quality"

_HORIZON_QUARTERS = 4
_LOOKBACK_QUARTERS = 4
_SCORE_BINS = 100_000

# Each feature is available as of the report date, is bounded, and defaults to 0 when its inputs are missing.
# Ratios are in percent.
_FEATURES = {
    "capital_level": clipped("(capital - 8) / 10", -2, 2),
    "capital_shortfall": clipped("(8 - capital) / 8", 0, 2),
    "heavy_loss": clipped("(-earnings - 0.05) / 0.25", 0, 1),
    "size": clipped("log10(asset) - 5", -3, 4),
    "new_owner": f"1 - (quarter_no - changed_hands) / {_LOOKBACK_QUARTERS}",
}


@follows_banks_by_cert
def _build_examples(panel: DataFrame) -> DataFrame:
    """Build each report's features and ``exited`` label. The label is null if the horizon date isn't in the panel."""
    ratios = with_quarter_no(panel).selectExpr(
        *KEY,
        "quarter_no",
        "asset",
        f"{TOP_HOLDER} AS top_rssd",
        f"coalesce({without_nan('eqtanr')}, {percent('eq', 'asset')}) AS capital",
        f"{percent('netincq', 'asset')} AS earnings",
    )
    history = ratios.selectExpr(
        "*", f"{quarter_offset_expr('top_rssd', -1)} AS top_rssd_before"
    ).selectExpr(
        "*",
        f"max(IF(top_rssd != top_rssd_before, quarter_no, NULL)) {quarter_range_window(1 - _LOOKBACK_QUARTERS, 0)} AS changed_hands",
        f"{quarter_offset_expr('callymd', _HORIZON_QUARTERS)} IS NULL AS absent_later",
    )
    return history.withColumn("dates", all_dates_subquery(panel)).selectExpr(
        *KEY,
        "capital",
        f"IF(array_contains(dates, {shift_quarters('callymd', _HORIZON_QUARTERS)}), absent_later, NULL) AS exited",
        *(
            f"coalesce(CAST({feature} AS double), 0) AS {name}"
            for name, feature in _FEATURES.items()
        ),
    )


def train(panel: DataFrame, store: Store, cutoff: date) -> None:
    """Fit the model on reports dated on or before ``cutoff`` and save it."""
    training_panel = panel.filter(f"callymd <= {literal(cutoff)}")
    fit_logistic(_build_examples(training_panel), "exited", list(_FEATURES)).save(
        store, MODEL
    )


def score(panel: DataFrame, store: Store, cutoff: date) -> DataFrame:
    """Score reports after ``cutoff`` with the saved model, save the scores and metrics, and return the scores."""
    recent_panel = panel.filter(
        f"callymd >= add_months({literal(cutoff)}, {-3 * _LOOKBACK_QUARTERS - 1})"
    )
    probability_expr = f"1 / (1 + exp(-{LinearModel.load(store, MODEL).score()}))"
    examples = _build_examples(recent_panel).filter(f"callymd > {literal(cutoff)}")
    with store.transaction():
        predictions = examples.selectExpr(
            *KEY, "exited", f"{probability_expr} AS exit_probability", "capital"
        )
        scores = store.replace(SCORES, predictions)
        store.replace(QUALITY, quality(scores))
    return scores.drop("capital")


def quality(scores: DataFrame) -> DataFrame:
    """Compute the ROC AUC and mean score for the ``model`` and the ``lowest_capital`` baseline.

    Scores are aggregated into a fixed number of narrow bins to avoid sorting the reports.
    """
    baseline_expr = f"coalesce({clipped('0.5 - capital / 200', 0, 1)}, 0)"
    rankings = scores.filter("exited IS NOT NULL").selectExpr(
        "exited",
        f"stack(2, 'model', exit_probability, 'lowest_capital', {baseline_expr}) AS (ranking, score)",
    )
    bins = rankings.groupBy(
        "ranking", *exprs(f"floor(score * {_SCORE_BINS}) AS bin")
    ).agg(
        *exprs(
            "count_if(exited) AS exits",
            "count_if(NOT exited) AS stays",
            "sum(score) AS score",
        )
    )
    ranked = bins.selectExpr(
        "*",
        "sum(stays) OVER (PARTITION BY ranking ORDER BY bin) - stays / 2 AS outranked",
    )
    return ranked.groupBy("ranking").agg(
        *exprs(
            "sum(exits + stays) AS reports",
            "sum(exits) / sum(exits + stays) AS exit_share",
            "sum(score) / sum(exits + stays) AS mean_score",
            "try_divide(sum(exits * outranked), CAST(sum(exits) AS double) * sum(stays)) AS area_under_roc",
        )
    )

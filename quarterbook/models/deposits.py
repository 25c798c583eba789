"""Forecast each bank's next-quarter deposits from recent deposit growth."""

from datetime import date

from pyspark.sql import DataFrame

from quarterbook.conventions import KEY
from quarterbook.functions.measures import clipped, without_nan
from quarterbook.functions.sql import literal
from quarterbook.models.linear import LinearModel, fit_least_squares
from quarterbook.operators.timeline import (
    follows_banks_by_cert,
    quarter_offset_expr,
    with_quarter_no,
)
from quarterbook.sources.store import Store

MODEL = "deposit_model"
FORECASTS = "deposit_forecasts"
QUALITY = "deposit_forecast_quality"

_LAGS = 3

# Growth is 100 times the log difference. Values beyond this limit indicate a merger or filing error and are clipped.
_GROWTH_LIMIT = 15


def _clipped_log_growth(before: str, after: str) -> str:
    return clipped(f"100 * (ln({after}) - ln({before}))", -_GROWTH_LIMIT, _GROWTH_LIMIT)


_LAGGED_GROWTH = {
    f"growth{lag}": _clipped_log_growth(f"depdom{lag}", f"depdom{lag - 1}")
    for lag in range(1, _LAGS + 1)
}

# Each feature is available as of the report date, is bounded, and defaults to 0 when its inputs are missing.
_FEATURES = {
    **_LAGGED_GROWTH,
    **{
        f"{name}_unknown": f"IF({rate} IS NULL, 1, 0)"
        for name, rate in _LAGGED_GROWTH.items()
    },
    "asset_growth_instead": f"IF({_LAGGED_GROWTH['growth1']} IS NULL, {_clipped_log_growth('asset1', 'asset')}, 0)",
    "capital_shortfall": clipped(f"(6 - {without_nan('eqtanr')}) / 6", 0, 1),
    "making_a_loss": "IF(netincq < 0, 1, 0)",
}


@follows_banks_by_cert
def _build_examples(panel: DataFrame) -> DataFrame:
    history = with_quarter_no(panel).selectExpr(
        *KEY,
        "asset",
        "eqtanr",
        "netincq",
        "depdom AS depdom0",
        *(
            f"{quarter_offset_expr('depdom', -lag)} AS depdom{lag}"
            for lag in range(1, _LAGS + 1)
        ),
        f"{quarter_offset_expr('asset', -1)} AS asset1",
        f"{quarter_offset_expr('depdom', 1)} AS actual_next",
    )
    features = (
        f"coalesce(CAST({feature} AS double), 0) AS {name}"
        for name, feature in _FEATURES.items()
    )
    return history.filter("depdom0 > 0").selectExpr(
        *KEY, "depdom0 AS depdom", "actual_next", *features
    )


def train(panel: DataFrame, store: Store, cutoff: date) -> None:
    """Fit the model on reports dated on or before ``cutoff`` and save it."""
    training_panel = panel.filter(f"callymd <= {literal(cutoff)}")
    fit_least_squares(
        _build_examples(training_panel),
        _clipped_log_growth("depdom", "actual_next"),
        list(_FEATURES),
    ).save(store, MODEL)


def forecast(panel: DataFrame, store: Store, cutoff: date) -> DataFrame:
    """Forecast from each report after ``cutoff`` with positive deposits, and save the forecasts and error metrics."""
    recent_panel = panel.filter(
        f"callymd >= add_months({literal(cutoff)}, {-3 * _LAGS - 1})"
    )
    growth_expr = clipped(
        LinearModel.load(store, MODEL).score(), -_GROWTH_LIMIT, _GROWTH_LIMIT
    )
    examples = _build_examples(recent_panel).filter(f"callymd > {literal(cutoff)}")
    predictions = examples.selectExpr(
        *KEY,
        "actual_next",
        f"depdom * exp({growth_expr} / 100) AS forecast_next",
        "depdom",
    )
    with store.transaction():
        forecasts = store.replace(FORECASTS, predictions)
        store.replace(QUALITY, quality(forecasts))
    return forecasts.drop("depdom")


def quality(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the forecasts and of a no-change baseline."""
    return forecasts.filter("actual_next > 0").selectExpr(
        "count(*) AS reports",
        "avg(abs(ln(forecast_next / actual_next))) AS model_error",
        "avg(abs(ln(depdom / actual_next))) AS no_change_error",
    )

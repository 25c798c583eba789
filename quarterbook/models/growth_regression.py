"""Regress next-quarter deposit growth on ownership change, capital and size, with bank and quarter fixed effects.

The fit is exact and takes a single pass. Demeaning by bank removes the bank effects, leaving a regression on the
terms and one dummy per quarter. Its normal equations are accumulated per partition and then summed.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.analytics.ownership import with_top_holder
from quarterbook.conventions import KEY
from quarterbook.functions.measures import without_nan
from quarterbook.functions.sql import exprs
from quarterbook.operators.timeline import (
    follows_banks_by_cert,
    with_next_quarter,
    with_previous_quarter,
)

TERMS = ("holder_changed", "eqtanr", "log_asset")

# A residual sum of squares below this fraction of the raw sum of squares is treated as rounding error.
_TOLERANCE = 1e-11


@follows_banks_by_cert
def observations(panel: DataFrame) -> DataFrame:
    """Return the regression terms and ``response`` for reports with both adjacent quarters and no missing inputs."""
    with_holder_df = with_top_holder(
        panel, "depdom", "asset", f"{without_nan('eqtanr')} AS eqtanr"
    )
    with_adjacent_df = with_next_quarter(
        with_previous_quarter(with_holder_df, ["top_rssd"]), ["depdom"]
    )
    observations_df = with_adjacent_df.selectExpr(
        *KEY,
        "CAST(top_rssd != top_rssd_previous AS double) AS holder_changed",
        "eqtanr",
        "ln(asset) AS log_asset",
        "IF(depdom > 0, 100 * ln(depdom_next / depdom), NULL) AS response",
    )
    return observations_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*TERMS, "response"))
    )


def growth_regression(panel: DataFrame) -> DataFrame:
    """Return one row per term with its ``coefficient``. All coefficients are null if the model is not identified."""
    # The normal equations have one row and column per date. Quarter ends are few, so they are safe to collect.
    days = sorted(
        row[0] for row in panel.selectExpr("unix_date(callymd)").distinct().collect()
    )
    moments = _aggregate_moments(observations(panel), days, [*TERMS, "response"])
    raw_sum_squares, (observation_count, bank_count) = (
        moments[-1, : len(TERMS)],
        moments[-2, :2],
    )
    coefficients = _solve_normal_equations(moments[:-2], len(days), raw_sum_squares)
    result_columns = {
        "term": TERMS,
        "coefficient": pa.array(
            [None] * len(TERMS) if coefficients is None else coefficients, pa.float64()
        ),
        "observation_count": [int(observation_count)] * len(TERMS),
        "bank_count": [int(bank_count)] * len(TERMS),
    }
    return panel.sparkSession.createDataFrame(pa.table(result_columns))


def _aggregate_moments(
    df: DataFrame, days: list[int], columns: Sequence[str]
) -> np.ndarray:
    """Sum the output of ``_compute_partition_moments`` across all partitions."""
    entry_expr = f"array(CAST(unix_date(callymd) AS double), {', '.join(columns)})"
    histories_df = (
        df.groupBy("cert")
        .agg(*exprs(f"collect_list({entry_expr}) AS history"))
        .drop("cert")
    )
    partial_moments_df = histories_df.mapInArrow(
        partial(_compute_partition_moments, days=days, width=len(columns)),
        "place bigint, value double",
    )
    totals = (
        partial_moments_df.groupBy("place").agg(*exprs("sum(value) AS value")).toArrow()
    )
    size = len(days) + len(columns)
    moments = np.zeros((size + 2, size))
    moments.flat[totals["place"].to_numpy()] = totals["value"].to_numpy()
    return moments


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], days: list[int], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero entries of a partition's moment matrix as flat indices and values.

    The matrix holds the within-bank cross products of the date dummies and value columns, followed by a row of
    counts and a row of raw sums of squares.
    """
    num_dates = len(days)
    moments = np.zeros((num_dates + width + 2, num_dates + width))
    for batch in batches:
        lengths = batch["history"].value_lengths().to_numpy()
        entries = batch["history"].flatten().flatten().to_numpy().reshape(-1, width + 1)
        bank_idx = np.repeat(np.arange(len(lengths)), lengths)
        date_idx, values = np.searchsorted(days, entries[:, 0]), entries[:, 1:]
        demeaned = (
            values
            - (
                np.add.reduceat(values, np.cumsum(lengths) - lengths) / lengths[:, None]
            )[bank_idx]
        )
        incidence = np.zeros((len(lengths), num_dates))
        incidence[bank_idx, date_idx] = 1
        moments[:num_dates, :num_dates] += (
            np.diag(incidence.sum(axis=0)) - (incidence.T / lengths) @ incidence
        )
        moments[:num_dates, num_dates:] += np.column_stack(
            [np.bincount(date_idx, column, num_dates) for column in demeaned.T]
        )
        moments[num_dates:-2, num_dates:] += demeaned.T @ demeaned
        moments[-2, :2] += len(values), len(lengths)
        moments[-1, :width] += (values**2).sum(axis=0)
    nonzero_idx = np.flatnonzero(moments)
    yield pa.record_batch(
        [nonzero_idx, moments.flat[nonzero_idx]], names=["place", "value"]
    )


def _solve_normal_equations(
    cross_products: np.ndarray, num_dates: int, raw_sum_squares: np.ndarray
) -> np.ndarray | None:
    """Partial out the date effects (Frisch-Waugh-Lovell) and solve for the term coefficients."""
    if not (raw_sum_squares.all() and np.isfinite(cross_products).all()):
        return None
    cross_block = cross_products[:num_dates, num_dates:]
    date_block_pinv = np.linalg.pinv(
        cross_products[:num_dates, :num_dates], 1e-12, hermitian=True
    )
    schur_complement = (
        cross_products[num_dates:, num_dates:]
        - cross_block.T @ date_block_pinv @ cross_block
    )
    gram_matrix = schur_complement[:-1, :-1]
    scale = np.sqrt(raw_sum_squares)
    if np.linalg.eigvalsh(gram_matrix / np.outer(scale, scale)).min() < _TOLERANCE:
        return None
    return np.linalg.solve(gram_matrix, schur_complement[:-1, -1])

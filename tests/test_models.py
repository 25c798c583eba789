"""Model tests using held-out years, a dense reference fit, or injected anomalies."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from quarterbook.models import deposits, exits, peer_groups, queries
from quarterbook.models.growth_regression import TERMS, growth_regression
from quarterbook.sources.store import Store
from quarterbook.sources.tables import read_table
from tests.support.builders import quarter, table
from tests.support.compare import assert_same_rows, run_sql, collect_tuples

CUTOFF = queries.TRAINING_CUTOFF
SHARES = list(peer_groups.SHARE_COLUMNS)

NEXT_REPORTS_SQL = """
    SELECT r.callymd, r.cert, r.eqtanr, r.depdom, n.depdom AS next_depdom,
        CASE WHEN last_day(r.callymd + INTERVAL 12 MONTH) IN (SELECT callymd FROM call_reports)
            THEN y.cert IS NULL END AS gone
    FROM call_reports r
    LEFT JOIN call_reports n ON n.cert = r.cert AND n.callymd = last_day(r.callymd + INTERVAL 3 MONTH)
    LEFT JOIN call_reports y ON y.cert = r.cert AND y.callymd = last_day(r.callymd + INTERVAL 12 MONTH)
    WHERE r.callymd > DATE '2011-07-21'
"""

OBSERVATIONS_SQL = """
    WITH owners AS (
        SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top FROM call_reports
    )
    SELECT r.callymd, r.cert, (r.top <> p.top)::DOUBLE AS holder_changed, r.eqtanr, ln(r.asset) AS log_asset,
        100 * ln(n.depdom / r.depdom) AS response
    FROM owners r
    JOIN owners p ON p.cert = r.cert AND p.callymd = last_day(r.callymd - INTERVAL 3 MONTH)
    JOIN owners n ON n.cert = r.cert AND n.callymd = last_day(r.callymd + INTERVAL 3 MONTH)
    WHERE r.top IS NOT NULL AND p.top IS NOT NULL AND r.depdom > 0 AND n.depdom > 0 AND r.asset > 0
        AND NOT isnan(r.eqtanr)
"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def join_with_expected(result_df, expected: pd.DataFrame) -> pd.DataFrame:
    actual = result_df.toArrow().to_pandas()
    joined = actual.merge(
        expected, how="outer", on=["callymd", "cert"], validate="1:1", indicator=True
    )
    assert (joined["_merge"] == "both").all()
    return joined


def make_stable_bank_reports(
    num_banks: int, num_quarters: int, first_year: int = 2009
) -> list[dict]:
    rng = random.Random(5)
    return [
        {
            "callymd": quarter(first_year, number),
            "cert": cert,
            "rssdid": cert + 1,
            "asset": (asset := int(50_000 * (cert + 1) * rng.uniform(0.97, 1.03))),
            "depdom": int(asset * rng.uniform(0.75, 0.8)),
            "lnlsnet": int(asset * rng.uniform(0.55, 0.6)),
            "eq": asset // 10,
            "eqtanr": rng.uniform(9, 10),
        }
        for cert in range(num_banks)
        for number in range(1, num_quarters + 1)
    ]


def checked_exit_scores(spark, data_dir):
    scores = join_with_expected(
        queries.predict_bank_exit(spark, data_dir),
        run_sql(data_dir, NEXT_REPORTS_SQL).to_pandas(),
    )
    assert scores.exited.equals(scores.gone)
    assert scores.exit_probability.between(0, 1).all()
    return scores


def test_exit_scores_meet_capital_baseline_auc_and_are_calibrated(spark, sample_dir):
    labeled = checked_exit_scores(spark, sample_dir).dropna(subset="gone")
    exited = labeled.gone.astype(bool)
    assert exited.sum() >= 100
    baseline_auc = area_under_roc(-labeled.eqtanr.fillna(np.inf), exited)
    assert area_under_roc(labeled.exit_probability, exited) >= baseline_auc - 0.01
    assert 0.5 <= labeled.exit_probability.mean() / exited.mean() <= 2


def checked_forecasts(spark, data_dir):
    expected = run_sql(data_dir, NEXT_REPORTS_SQL).to_pandas().query("depdom > 0")
    forecasts = join_with_expected(queries.forecast_deposits(spark, data_dir), expected)
    assert forecasts.actual_next.equals(forecasts.next_depdom)
    assert (np.isfinite(forecasts.forecast_next) & (forecasts.forecast_next > 0)).all()
    return forecasts


def test_deposit_forecasts_beat_naive_baseline(spark, sample_dir):
    labeled = checked_forecasts(spark, sample_dir).query("actual_next > 0")
    assert len(labeled) >= 1000
    model_error, baseline_error = (
        np.log(labeled[["forecast_next", "depdom"]].div(labeled.actual_next, axis=0))
        .abs()
        .mean()
    )
    assert model_error <= 0.85 * baseline_error


@pytest.mark.parametrize("checked", [checked_exit_scores, checked_forecasts])
def test_edge_case_reports_get_valid_predictions(spark, awkward_dir, checked):
    assert len(checked(spark, awkward_dir))


@pytest.mark.parametrize(
    ("model", "apply"), [(exits, exits.score), (deposits, deposits.forecast)]
)
def test_saved_models_do_not_leak_future_data(
    spark, sample_dir, tmp_path, model, apply
):
    panel = read_table(spark, sample_dir, "call_reports")
    results = []
    for name, input_df in (
        ("whole", panel),
        ("early", panel.where("callymd <= DATE'2011-09-30'")),
    ):
        model.train(input_df, Store(spark, str(tmp_path / name)), CUTOFF)
        scored_df = apply(input_df, Store(spark, str(tmp_path / name)), CUTOFF).where(
            "callymd = DATE'2011-09-30'"
        )
        results.append(scored_df.select("cert", scored_df.columns[-1]))
    assert_same_rows(*results)


def test_exit_quality_report_matches_exact_auc(spark, sample_dir, store):
    panel = read_table(spark, sample_dir, "call_reports")
    exits.train(panel, store, CUTOFF)
    labeled = (
        exits.score(panel, store, CUTOFF)
        .where("exited IS NOT NULL")
        .toArrow()
        .to_pandas()
    )
    report = store.read(exits.QUALITY).where("ranking = 'model'").first()
    assert report.reports == len(labeled)
    assert report.area_under_roc == pytest.approx(
        area_under_roc(labeled.exit_probability, labeled.exited), abs=1e-3
    )


@pytest.mark.parametrize(
    "cutoff", [date(1990, 1, 1), CUTOFF], ids=["no history", "no exits"]
)
def test_models_handle_degenerate_training_data(spark, store, cutoff):
    panel = table(spark, "call_reports", make_stable_bank_reports(3, 14))
    exits.train(panel, store, cutoff)
    deposits.train(panel, store, cutoff)
    assert all(
        0 < row[-1] < 1 for row in collect_tuples(exits.score(panel, store, cutoff))
    )
    assert all(
        row[-1] > 0 for row in collect_tuples(deposits.forecast(panel, store, cutoff))
    )


def test_peer_group_clustering_converges(spark, data_dir):
    share_exprs = ", ".join(
        f"least(greatest({amount} / asset, 0), 1)"
        for amount in peer_groups.SHARE_COLUMNS.values()
    )
    valid_filter = (
        "asset > 0 AND lnlsnet IS NOT NULL AND depdom IS NOT NULL AND eq IS NOT NULL"
    )
    result = queries.peer_groups(spark, data_dir).toArrow()
    expected = run_sql(
        data_dir,
        f"SELECT callymd, cert, {share_exprs} FROM call_reports WHERE {valid_filter}",
    )
    assert_same_rows(result.drop_columns("peer_group"), expected)
    assignments = result.to_pandas()
    assert set(assignments.peer_group) == set(range(6))
    points = assignments[SHARES].to_numpy()
    centroids = assignments.groupby("peer_group")[SHARES].mean().to_numpy()
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(assignments)), assignments.peer_group
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 5
    )


@pytest.mark.parametrize("distinct", [0, 1, 4, 6])
def test_peer_groups_separate_nearly_identical_points(spark, store, distinct):
    rows = [
        {
            "callymd": quarter(2020, 1),
            "cert": cert,
            "asset": 10**7,
            "lnlsnet": cert % distinct,
            "depdom": 5,
            "eq": 1,
        }
        for cert in range(distinct * 3)
    ]
    panel = table(spark, "call_reports", rows)
    peer_groups.train(panel, store)
    pairs = set(
        collect_tuples(
            peer_groups.assign_peer_groups(panel, store).select(
                "loan_share", "peer_group"
            )
        )
    )
    assert len(pairs) == len({group for _, group in pairs}) == distinct


def test_regression_matches_dummy_variable_ols(spark, data_dir):
    observations = run_sql(data_dir, OBSERVATIONS_SQL).to_pandas()
    design_matrix = np.hstack(
        [
            observations[list(TERMS)],
            pd.get_dummies(observations.cert),
            pd.get_dummies(observations.callymd),
        ]
    )
    coefficients = np.linalg.lstsq(design_matrix, observations.response)[0].tolist()
    expected = [
        (term, value, len(observations), observations.cert.nunique())
        for term, value in zip(TERMS, coefficients)
    ]
    assert_same_rows(queries.growth_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    "alter",
    [
        lambda row: row,
        lambda row: row
        | {
            "rssdhcr": row["asset"] % 2 + 1,
            "eqtanr": 0.1 * row["cert"] + row["callymd"].month / 7,
        },
        lambda row: row | {"rssdhcr": 1 + (row["callymd"] > quarter(2009, 3))},
    ],
    ids=[
        "no holder changes",
        "capital is all bank and quarter",
        "all holders change at once",
    ],
)
def test_regression_returns_nulls_when_a_term_is_not_identifiable(spark, alter):
    panel = table(spark, "call_reports", map(alter, make_stable_bank_reports(6, 8)))
    assert_same_rows(growth_regression(panel), [(term, None, 36, 6) for term in TERMS])


def test_regression_without_observations(spark):
    assert_same_rows(
        growth_regression(table(spark, "call_reports", [])),
        [(term, None, 0, 0) for term in TERMS],
    )

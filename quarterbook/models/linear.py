"""Linear models fitted with Spark ML and stored as weight tables, so scoring is a plain SQL expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from quarterbook.scratch import materialize
from quarterbook.sources.store import Store

_INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> str:
        """Return the linear predictor as a SQL expression."""
        terms = (f"{weight!r}D * {feature}" for feature, weight in self.weights.items())
        return f"({' + '.join([f'{self.intercept!r}D', *terms])})"

    def save(self, store: Store, name: str) -> None:
        """Save the model as a table of ``term`` and ``weight``, overwriting any existing table."""
        terms = {_INTERCEPT: self.intercept, **self.weights}
        table = pa.table({"term": list(terms), "weight": list(terms.values())})
        store.replace(name, store.spark.createDataFrame(table))

    @classmethod
    def load(cls, store: Store, name: str) -> "LinearModel":
        """Load a model written by ``save``."""
        terms = dict(sorted(store.read(name).collect()))
        return cls(terms.pop(_INTERCEPT), terms)


def fit_least_squares(
    df: DataFrame, label: str, features: Sequence[str]
) -> LinearModel:
    """Fit a ridge regression on the labeled rows. If there are none, the model predicts 0."""
    return _fit(df, label, features, "gaussian")


def fit_logistic(df: DataFrame, label: str, features: Sequence[str]) -> LinearModel:
    """Fit an L2-regularized logistic regression on the labeled rows. A single class gives an intercept-only model."""
    return _fit(df, label, features, "binomial")


def _fit(
    df: DataFrame, label: str, features: Sequence[str], family: str
) -> LinearModel:
    training_df = materialize(
        df.selectExpr(f"CAST({label} AS double) AS label", *features).filter(
            "label IS NOT NULL"
        )
    )
    non_constant_exprs = (
        f"min({name}) < max({name}) AS {name}" for name in ["label", *features]
    )
    stats = training_df.selectExpr(
        "count(*) AS examples",
        "coalesce(sum(label), 0) AS label_sum",
        *non_constant_exprs,
    ).first()
    non_constant_features = [name for name in features if stats[name]]
    if not (stats.label and non_constant_features):
        if family == "binomial":
            return LinearModel(
                math.log(
                    (stats.label_sum + 0.5) / (stats.examples - stats.label_sum + 0.5)
                ),
                {},
            )
        return LinearModel(stats.label_sum / max(stats.examples, 1), {})
    vectors_df = training_df.select(
        "label", array_to_vector(array(*non_constant_features)).alias("features")
    )
    # The penalty has the weight of one example, so it stabilizes small samples and is negligible for large ones.
    model = GeneralizedLinearRegression(
        family=family, regParam=1 / stats.examples, tol=1e-3
    ).fit(vectors_df)
    return LinearModel(
        model.intercept,
        dict(zip(non_constant_features, model.coefficients.toArray().tolist())),
    )

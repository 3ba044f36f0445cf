"""Logistic regression, fitted by MLlib and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, exp, lit, zip_with

from ebbline.functions.vectors import double_array_literal, select_elements
from ebbline.models.examples import Candidate, Examples, to_mllib_vector
from ebbline.operators.labels import balanced_class_weight
from ebbline.sources.paths import HadoopPath
from ebbline.sources.scratch import cached
from ebbline.sources.state import require_artifact

# One-hot columns are collinear with the intercept, and a rare category may contain only one class.
# A penalty equal to this fraction of one customer's weight makes the solution unique and finite with negligible effect on the loss.
MIN_PENALTY = 1e-3
NEWTON_MAX_ITER = 30
NEWTON_TOLERANCE = 1e-2
NEWTON_MAX_FEATURES = 4096
LBFGS_MAX_ITER = 300
SATURATED_LOG_ODDS = 35.0


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression coefficients for the selected indices of the scaled feature vector."""

    features: Sequence[int]
    coefficients: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, examples: Examples, candidate: Candidate) -> LogisticModel:
        settings, features, _ = candidate
        label_counts = examples.label_counts(candidate)
        if len(label_counts) < 2:
            return cls(
                features,
                [0.0] * len(features),
                SATURATED_LOG_ODDS if label_counts[True] else -SATURATED_LOG_ODDS,
            )
        # Drop constant features, which would make the Newton system singular regardless of the penalty.
        stddevs = {
            index: examples.deviations[index]
            for index in features
            if examples.deviations[index]
        }
        if not stddevs:
            odds = 1 if settings.balanced else label_counts[True] / label_counts[False]
            return cls(features, [0.0] * len(features), math.log(odds))
        standardised = zip_with(
            select_elements("features", stddevs),
            double_array_literal(stddevs.values()),
            lambda value, stddev: value / stddev,
        )
        training_df = examples.training_rows(candidate).select(
            to_mllib_vector(standardised, len(stddevs)),
            col("has_churned").cast("double").alias("label"),
            (
                balanced_class_weight(label_counts) if settings.balanced else lit(1.0)
            ).alias("weight"),
        )
        standardised_coefficients, intercept = _fit_coefficients(
            training_df, label_counts.total(), len(stddevs), settings.l2_penalty
        )
        coefficients = {
            index: value / stddevs[index]
            for index, value in zip(stddevs, standardised_coefficients, strict=True)
        }
        return cls(
            features, [coefficients.get(index, 0.0) for index in features], intercept
        )

    def score(
        self, rows: DataFrame, output: str, dropped: Sequence[str] = ()
    ) -> DataFrame:
        terms = zip_with(
            select_elements("features", self.features),
            double_array_literal(self.coefficients),
            lambda value, coefficient: value * coefficient,
        )
        log_odds = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        return rows.withColumn(output, 1 / (1 + exp(-log_odds))).drop(*dropped)

    def importances(self) -> list[float]:
        return [abs(coefficient) for coefficient in self.coefficients]

    def write(self, directory: HadoopPath) -> None:
        (directory / "coefficients.json").write_json(asdict(self))

    @classmethod
    def read(cls, directory: HadoopPath) -> LogisticModel:
        return cls(**require_artifact(directory, "coefficients.json").read_json())


def _fit_coefficients(
    rows: DataFrame, customers: int, n_features: int, l2_penalty: float
) -> tuple[list[float], float]:
    """Fit the coefficients and intercept.

    Newton's method needs far fewer passes than L-BFGS, so it is tried first when ``l2_penalty`` is zero and the
    feature count allows. L-BFGS is used otherwise, or if Newton's method does not converge.
    """
    penalty = l2_penalty or MIN_PENALTY / customers
    params = {
        "featuresCol": "vector",
        "weightCol": "weight",
        "family": "binomial",
        "regParam": penalty,
    }
    if not l2_penalty and n_features <= NEWTON_MAX_FEATURES:
        with cached(rows):
            newton_model = GeneralizedLinearRegression(
                maxIter=NEWTON_MAX_ITER, tol=NEWTON_TOLERANCE, **params
            ).fit(rows)
        if newton_model.summary.numIterations < NEWTON_MAX_ITER:
            return newton_model.coefficients.toArray().tolist(), newton_model.intercept
    lbfgs_model = LogisticRegression(
        maxIter=LBFGS_MAX_ITER, standardization=False, **params
    ).fit(rows)
    return lbfgs_model.coefficients.toArray().tolist(), lbfgs_model.intercept

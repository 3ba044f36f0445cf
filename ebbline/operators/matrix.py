"""Build validated feature matrices for training and scoring."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col

from ebbline.operators.checks import require_complete
from ebbline.operators.customers import summarise_customers
from ebbline.operators.history import filter_valid_rows
from ebbline.operators.labels import build_forward_labels, build_labelled_customers
from ebbline.operators.preprocessing import Preprocessing
from ebbline.operators.sampling import SEED, TEST_SHARE, held_out
from ebbline.rules import DEFAULT_RULES, ChurnRules
from ebbline.sources.scratch import materialise


class FeatureMatrix(NamedTuple):
    """Customer summaries with ``has_churned`` and ``features``, plus the fitted preprocessing."""

    rows: DataFrame
    preprocessing: Preprocessing

    @property
    def training_rows(self) -> DataFrame:
        """The customers that are not in the holdout set."""
        return _exclude_holdout(self.rows)


def build_training_matrix(
    activity: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> FeatureMatrix:
    """Label the customers seen before the cutoff and fit the preprocessing on all of them."""
    return fit_matrix(build_labelled_customers(activity, rules), rules)


def build_forward_matrix(
    activity: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> FeatureMatrix:
    """Build a training matrix in which ``has_churned`` means no activity during the target period."""
    labels = build_forward_labels(activity, rules).select(
        "customer_key", col("has_churned_forward").alias("has_churned")
    )
    customers = (
        build_labelled_customers(activity, rules)
        .drop("has_churned")
        .join(labels, "customer_key")
    )
    return fit_matrix(materialise(customers), rules)


def build_holdout_matrix(
    activity: DataFrame,
    rules: ChurnRules = DEFAULT_RULES,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> FeatureMatrix:
    """Flag a fraction of the labelled customers as ``is_test`` and fit the preprocessing on the rest."""
    customers = build_labelled_customers(activity, rules)
    return fit_matrix(
        customers.withColumn("is_test", held_out(customers, test_fraction, seed)), rules
    )


def fit_matrix(customers: DataFrame, rules: ChurnRules) -> FeatureMatrix:
    """Fit the preprocessing, merge categorical levels once, and validate that features and labels are complete.

    Feature vectors are built lazily, so the materialised table does not widen with the number of levels.
    """
    preprocessing = Preprocessing.fit(_exclude_holdout(customers), rules)
    matrix = preprocessing.add_features(
        materialise(preprocessing.encoding.merge_levels(customers))
    )
    expected_count = (
        customers.count() if "is_test" in customers.columns else preprocessing.customers
    )
    require_complete(
        matrix,
        array_append("features", col("has_churned").cast("double")),
        expected_count,
    )
    return FeatureMatrix(matrix, preprocessing)


def build_scoring_matrix(
    activity: DataFrame, preprocessing: Preprocessing, as_of: date | None = None
) -> DataFrame:
    """Build features from each customer's full history, without applying a cutoff or refitting.

    Age and tenure are measured at ``as_of``, which defaults to the date used in training.
    """
    customers = materialise(
        summarise_customers(
            filter_valid_rows(activity), as_of or preprocessing.rules.as_of
        )
    )
    matrix = preprocessing.transform(customers)
    require_complete(matrix, col("features"), customers.count())
    return matrix


def _exclude_holdout(customers: DataFrame) -> DataFrame:
    return (
        customers.filter(~col("is_test"))
        if "is_test" in customers.columns
        else customers
    )

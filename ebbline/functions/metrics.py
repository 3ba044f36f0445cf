"""Column expressions for classification metrics. Churn is always the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

MIN_PROBABILITY = 1e-15


def log_loss(label_column: str, score_column: str) -> Column:
    """Compute the mean cross-entropy, clipped so that it stays finite for scores of exactly 0 or 1."""
    true_class_prob = when(col(label_column), col(score_column)).otherwise(
        1 - col(score_column)
    )
    return avg(0 - log(greatest(true_class_prob, lit(MIN_PROBABILITY))))


def accuracy_at_threshold(
    label_column: str, score_column: str, threshold: float
) -> Column:
    """Compute accuracy, treating scores above the threshold as positive predictions."""
    return avg((col(label_column) == (col(score_column) > threshold)).cast("double"))


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return aggregates for the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [
        count_if(label & prediction).alias("tp"),
        count_if(~label & prediction).alias("fp"),
        count_if(label & ~prediction).alias("fn"),
        count_if(~label & ~prediction).alias("tn"),
    ]


def confusion_total() -> Column:
    """Sum the four confusion matrix counts."""
    return col("tp") + col("fp") + col("fn") + col("tn")


def accuracy() -> Column:
    """Compute accuracy from the confusion matrix counts."""
    return try_divide(col("tp") + col("tn"), confusion_total()).alias("accuracy")


def campaign_rates() -> list[Column]:
    """Compute a campaign's recall and false positive rate from the confusion matrix counts."""
    return [
        try_divide("tp", col("tp") + col("fn")).alias("churners_reached"),
        try_divide("fp", col("fp") + col("tn")).alias("stayers_contacted"),
    ]


def mean_probability(columns: list[str]) -> Column:
    """Return the unweighted mean of several models' probabilities (soft voting)."""
    return sum(map(col, columns), lit(0.0)) / len(columns)

"""Survival analysis of time to first churn. Customers who have not yet churned are right-censored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lead,
    least,
    product,
    when,
)

from ebbline.operators.history import global_max_date
from ebbline.operators.labels import is_churned
from ebbline.schema import CATEGORICAL_FEATURES
from ebbline.sources.scratch import materialise


def compute_time_to_churn(history: DataFrame, inactive_days: int) -> DataFrame:
    """Return each customer's category levels, ``churned`` flag and days from first activity to churn or end of history.

    A customer churns on the day after their first ``inactive_days`` consecutive days of inactivity. Rows are
    pre-aggregated by day, so the number of days bounds the window size even for a pooled account.
    """
    day = col("transaction_date")
    level_aggs = [F.max(category).alias(category) for category in CATEGORICAL_FEATURES]
    daily_df = history.groupBy("customer_key", day).agg(*level_aggs)
    daily_df = daily_df.withColumn(
        "next_day", lead(day).over(Window.partitionBy("customer_key").orderBy(day))
    )
    becomes_inactive = isnull("next_day") | is_churned(
        day, col("next_day"), inactive_days
    )
    customers = materialise(
        daily_df.groupBy("customer_key").agg(
            *level_aggs,
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            (
                datediff(F.min(when(becomes_inactive, day)), F.min(day))
                + inactive_days
                + 1
            ).alias("until_churn"),
        )
    )
    observed_days = datediff(global_max_date(customers, "last_date"), "first_date")
    return customers.select(
        "customer_key",
        *CATEGORICAL_FEATURES,
        least("until_churn", observed_days).alias("day_no"),
        (col("until_churn") <= observed_days).alias("churned"),
    )


def estimate_survival_curves(durations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Kaplan-Meier estimate per group at every ``day_no`` with a churn or censoring event."""
    events = durations.groupBy(*keys, "day_no").agg(
        count("*").alias("ended"), count_if("churned").alias("churned")
    )
    day_window = Window.partitionBy(*keys).orderBy("day_no")
    at_risk = (
        F.sum("ended")
        .over(Window.partitionBy(*keys).orderBy(desc("day_no")))
        .alias("at_risk")
    )
    survival = product(1 - col("churned") / col("at_risk")).over(day_window)
    return events.select(*keys, "day_no", at_risk, "churned").withColumn(
        "survival", survival
    )

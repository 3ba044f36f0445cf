"""Backward-looking (inactivity) and forward-looking churn labels, relative to the cutoff."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from ebbline.operators.customers import MODEL_INPUTS, summarise_customers
from ebbline.operators.history import (
    log_retained_rows,
    training_rows,
    filter_valid_rows,
)
from ebbline.rules import ChurnRules
from ebbline.sources.scratch import materialise

INFREQUENT_GAP_DAYS = 60


def is_churned(
    last_date: Column | str, reference_date: Column, inactive_days: int
) -> Column:
    """Return whether a customer's ``last_date`` is more than ``inactive_days`` before ``reference_date``."""
    return datediff(reference_date, last_date) > inactive_days


def build_inactivity_labels(activity: DataFrame, rules: ChurnRules) -> DataFrame:
    """Compute each customer's ``last_date``, ``days_inactive`` and ``has_churned`` from rows before the cutoff."""
    history = training_rows(activity, rules.cutoff)
    last_dates = history.groupBy("customer_key").agg(
        F.max("transaction_date").alias("last_date")
    )
    return _add_inactivity_label(last_dates, _compute_history_stats(history), rules)


def build_labelled_customers(
    activity: DataFrame, rules: ChurnRules, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Build the unimputed features and inactivity label for every customer seen before the cutoff.

    The summary is materialised once, since fitting reads it many times and the history is far larger.
    """
    columns = list(dict.fromkeys([*features, "transaction_count", "last_date"]))
    customers = materialise(
        summarise_customers(training_rows(activity, rules.cutoff), rules.as_of, columns)
    )
    return _add_inactivity_label(
        customers, customers.agg(F.sum("transaction_count"), F.max("last_date")), rules
    )


def build_forward_labels(activity: DataFrame, rules: ChurnRules) -> DataFrame:
    """Label customers seen before the cutoff as churned if they have no activity in the target period."""
    transaction_date = col("transaction_date")
    is_before_cutoff = transaction_date < lit(rules.cutoff)
    return (
        filter_valid_rows(activity)
        .filter(transaction_date <= lit(rules.as_of))
        .groupBy("customer_key")
        .agg(
            count_if(is_before_cutoff).alias("transaction_count"),
            F.min(transaction_date).alias("first_date"),
            F.max(when(is_before_cutoff, transaction_date)).alias("last_date"),
            F.min(when(~is_before_cutoff, transaction_date)).alias("next_date"),
        )
        .filter(col("last_date").isNotNull())
        .withColumn("has_churned_forward", col("next_date").isNull())
    )


def build_combined_labels(activity: DataFrame, rules: ChurnRules) -> DataFrame:
    """Return the output of ``build_forward_labels`` with the inactivity label added."""
    return _add_inactivity_label(
        build_forward_labels(activity, rules),
        _compute_history_stats(training_rows(activity, rules.cutoff)),
        rules,
    )


def balanced_class_weight(label_counts: Mapping[bool, int]) -> Column:
    """Return a sample weight that gives every non-empty class the same total weight."""
    class_counts = {label: count for label, count in label_counts.items() if count}
    weights = {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }
    return when(col("has_churned"), weights.get(True, 1.0)).otherwise(
        weights.get(False, 1.0)
    )


def compute_rule_sensitivity(
    labels: DataFrame, inactivity_thresholds: Sequence[int]
) -> DataFrame:
    """Compute churn and return rates from ``build_combined_labels`` for each inactivity threshold, in days."""
    threshold_stats = [
        struct(
            lit(days).alias("rule_days"),
            F.count("*").alias("customers"),
            count_if(col("days_inactive") > days).alias("churned"),
            count_if((col("days_inactive") > days) & ~col("has_churned_forward")).alias(
                "came_back"
            ),
        )
        for days in inactivity_thresholds
    ]
    return (
        labels.agg(array(*threshold_stats).alias("rules"))
        .select(inline("rules"))
        .withColumn("churn_rate", try_divide("churned", "customers"))
        .withColumn("return_rate", try_divide("came_back", "churned"))
    )


def compare_labels_by_frequency(labels: DataFrame) -> DataFrame:
    """Count the customers from ``build_combined_labels`` by activity frequency and both churn labels."""
    n_gaps = col("transaction_count") - 1
    frequency_segment = (
        when(n_gaps == 0, "single")
        .when(
            datediff("last_date", "first_date") > INFREQUENT_GAP_DAYS * n_gaps, "slow"
        )
        .otherwise("regular")
    )
    return (
        labels.groupBy(
            frequency_segment.alias("pace"), "has_churned", "has_churned_forward"
        )
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "pace_share",
            col("customers") / F.sum("customers").over(Window.partitionBy("pace")),
        )
    )


def _compute_history_stats(history: DataFrame) -> DataFrame:
    return history.agg(F.count("*"), F.max("transaction_date"))


def _add_inactivity_label(
    customers: DataFrame, history_stats: DataFrame, rules: ChurnRules
) -> DataFrame:
    """Add the inactivity label. ``history_stats`` is a single row with the retained row count and maximum date."""
    n_rows, max_date = history_stats.first()
    log_retained_rows(n_rows or 0, rules.cutoff)
    reference_date = lit(max_date).cast("date")
    return customers.withColumns(
        {
            "days_inactive": datediff(reference_date, "last_date"),
            "has_churned": is_churned("last_date", reference_date, rules.inactive_days),
        }
    )

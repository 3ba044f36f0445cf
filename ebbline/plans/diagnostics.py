"""Diagnostic jobs for model error analysis, churn by category level, and data drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from ebbline.functions import metrics
from ebbline.operators import inspection
from ebbline.operators.categories import (
    RareLevelMerger,
    unpivot_categories,
    find_unseen_levels,
)
from ebbline.operators.customers import customer_levels, summarise_customers
from ebbline.operators.history import filter_valid_rows
from ebbline.operators.labels import build_labelled_customers
from ebbline.operators.matrix import (
    FeatureMatrix,
    build_scoring_matrix,
    build_training_matrix,
)
from ebbline.operators.preprocessing import Preprocessing
from ebbline.operators.scores import get_latest_scores, filter_labelled_scores
from ebbline.operators.survival import compute_time_to_churn, estimate_survival_curves
from ebbline.plans.features import training_history
from ebbline.rules import CAMPAIGN_MODEL, CAMPAIGN_THRESHOLD, DEFAULT_RULES, ChurnRules
from ebbline.schema import CATEGORICAL_FEATURES
from ebbline.sources.scratch import materialise, resolve_output_dir
from ebbline.sources.tables import read_table


def error_table(
    spark: SparkSession,
    data_dir: str,
    model: str = CAMPAIGN_MODEL,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each scored customer's outcome, prediction and scaled features."""
    return inspection.build_error_table(
        *_build_scored_matrix(spark, data_dir, model, rules)
    )


def confident_misses(
    spark: SparkSession,
    data_dir: str,
    model: str = CAMPAIGN_MODEL,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the high-confidence false negatives and their features."""
    return inspection.get_confident_misses(
        *_build_scored_matrix(spark, data_dir, model, rules)
    )


def cohort_comparison(
    spark: SparkSession,
    data_dir: str,
    model: str = CAMPAIGN_MODEL,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the feature means of high-confidence false negatives with those of all churners."""
    scored_df, preprocessing = _build_scored_matrix(spark, data_dir, model, rules)
    return inspection.compare_churner_cohorts(scored_df, preprocessing.feature_names)


def activity_by_correctness(
    spark: SparkSession,
    data_dir: str,
    model: str = CAMPAIGN_MODEL,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarise transaction counts by prediction correctness, to show whether short histories have more errors."""
    counts = summarise_customers(
        training_history(spark, data_dir, rules), rules.as_of, ["transaction_count"]
    )
    return inspection.summarise_activity_by_correctness(
        _with_latest_score(counts, data_dir, model)
    )


def errors_by_level(
    spark: SparkSession,
    data_dir: str,
    model: str = CAMPAIGN_MODEL,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute confusion counts and rates at the campaign threshold for each gender, channel and segment."""
    customers = materialise(customer_levels(training_history(spark, data_dir, rules)))
    scored_df = RareLevelMerger.fit(customers, rules).merge_levels(
        _with_latest_score(customers, data_dir, model)
    )
    return (
        unpivot_categories(scored_df, "outcome", "score")
        .groupBy("category", "level_name")
        .agg(
            *metrics.confusion_counts(col("outcome"), col("score") > CAMPAIGN_THRESHOLD)
        )
        .select("*", *metrics.campaign_rates())
    )


def churn_rate_by_level(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the churn rate and mean transaction count for each gender, channel and segment."""
    customers = build_labelled_customers(
        read_table(spark, data_dir, "activity"), rules, CATEGORICAL_FEATURES
    )
    return (
        unpivot_categories(
            RareLevelMerger.fit(customers, rules).merge_levels(customers),
            "has_churned",
            "transaction_count",
        )
        .groupBy("category", "level_name")
        .agg(
            count("*").alias("customers"),
            count_if("has_churned").alias("churned"),
            (count_if("has_churned") / count("*")).alias("churn_rate"),
            avg("transaction_count").alias("mean_transaction_count"),
        )
    )


def customer_survival(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate a survival curve of days to first churn for each gender, channel and segment."""
    durations = compute_time_to_churn(
        filter_valid_rows(read_table(spark, data_dir, "activity")), rules.inactive_days
    )
    merged_df = RareLevelMerger.fit(durations, rules).merge_levels(durations)
    return estimate_survival_curves(
        unpivot_categories(merged_df, "day_no", "churned"), ["category", "level_name"]
    )


def unseen_levels(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Find category levels in the scoring data that are absent from training. These encode as all zeros."""
    scoring_customers = customer_levels(
        filter_valid_rows(read_table(spark, data_dir, "scoring_activity"))
    )
    return find_unseen_levels(
        scoring_customers, customer_levels(training_history(spark, data_dir, rules))
    )


def feature_range_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Measure feature drift between training and scoring data, and count values outside the saved ranges."""
    state_dir = resolve_output_dir(spark, output_dir)
    training_df, preprocessing = build_training_matrix(
        read_table(spark, data_dir, "activity"), rules
    )
    preprocessing.save(spark, state_dir)
    loaded_preprocessing = Preprocessing.load(spark, state_dir)
    scoring_df = build_scoring_matrix(
        read_table(spark, data_dir, "scoring_activity"), loaded_preprocessing
    )
    return inspection.compute_range_drift(
        training_df, scoring_df, loaded_preprocessing.feature_names
    )


def _with_latest_score(customers: DataFrame, data_dir: str, model: str) -> DataFrame:
    score_log = read_table(customers.sparkSession, data_dir, "score_log")
    return customers.join(
        get_latest_scores(filter_labelled_scores(score_log), model), "customer_key"
    )


def _build_scored_matrix(
    spark: SparkSession, data_dir: str, model: str, rules: ChurnRules
) -> FeatureMatrix:
    training_df, preprocessing = build_training_matrix(
        read_table(spark, data_dir, "activity"), rules
    )
    return FeatureMatrix(
        _with_latest_score(training_df, data_dir, model), preprocessing
    )

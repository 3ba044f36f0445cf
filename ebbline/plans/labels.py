"""Jobs for churn labelling, rule sensitivity analysis, class weighting and dataset splitting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import labels
from ebbline.operators.sampling import (
    SEED,
    TEST_SHARE,
    TUNING_TEST_SHARE,
    held_out,
    stratified_fold,
)
from ebbline.operators.snapshots import build_cutoff_snapshots
from ebbline.rules import (
    CUTOFF,
    DEFAULT_RULES,
    INACTIVE_DAYS,
    ChurnRules,
    parse_day_first,
)
from ebbline.session import run_concurrently
from ebbline.sources.scratch import materialise, resolve_output_dir
from ebbline.sources.snapshot_table import read_snapshots, replace_snapshots
from ebbline.sources.tables import read_table

INACTIVITY_THRESHOLDS = (30, 60, 90, 120, 180)
# The 27th of each month from July 2018 to June 2019.
MONTHLY_CUTOFFS = tuple(
    date(2018 + month // 12, month % 12 + 1, 27) for month in range(6, 18)
)


def churn_labels(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Label customers as churned if inactive for more than ``inactive_days`` before the day-first cutoff date."""
    rules = ChurnRules(parse_day_first(cutoff), inactive_days)
    return labels.build_inactivity_labels(
        read_table(spark, data_dir, "activity"), rules
    )


def forward_churn_labels(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Label customers as churned if they have no activity in the target period, for use in forecasting."""
    labelled = labels.build_forward_labels(
        read_table(spark, data_dir, "activity"), rules
    )
    return labelled.select("customer_key", "next_date", "has_churned_forward")


def churn_rule_sensitivity(
    spark: SparkSession,
    data_dir: str,
    rule_days: Sequence[int] = INACTIVITY_THRESHOLDS,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the churn rate and the reactivation rate of labelled churners for each inactivity threshold."""
    return labels.compute_rule_sensitivity(
        labels.build_combined_labels(read_table(spark, data_dir, "activity"), rules),
        rule_days,
    )


def label_agreement_by_pace(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Compare inactivity and forward labels by activity frequency to separate infrequent customers from churners."""
    return labels.compare_labels_by_frequency(
        labels.build_combined_labels(read_table(spark, data_dir, "activity"), rules)
    )


def rolling_cutoff_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = MONTHLY_CUTOFFS,
) -> DataFrame:
    """Backfill features and both labels at the given cutoffs, and return the full snapshot table."""
    snapshot_dir = resolve_output_dir(spark, output_dir)
    replace_snapshots(
        build_cutoff_snapshots(read_table(spark, data_dir, "activity"), cutoffs),
        cutoffs,
        snapshot_dir,
    )
    return read_snapshots(spark, snapshot_dir)


def balanced_weights(
    spark: SparkSession, data_dir: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Add balanced class weights so churners and non-churners contribute equally to training."""
    customers = _load_customer_labels(spark, data_dir, rules)
    label_counts = dict(customers.groupBy("has_churned").count().collect())
    return customers.withColumn("weight", labels.balanced_class_weight(label_counts))


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_SHARE,
    tuning_test_share: float = TUNING_TEST_SHARE,
    seed: int = SEED,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Flag two exact-size customer holdout sets: a small one for evaluation and a large one for quick tuning."""
    customers = _load_customer_labels(spark, data_dir, rules)
    is_test, is_tuning_test = run_concurrently(
        spark,
        [
            lambda: held_out(customers, test_share, seed),
            lambda: held_out(customers, tuning_test_share, seed, purpose="tuning"),
        ],
    )
    return customers.withColumns({"is_test": is_test, "is_tuning_test": is_tuning_test})


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    seed: int = SEED,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign customers to cross-validation folds stratified by churn label."""
    customers = _load_customer_labels(spark, data_dir, rules)
    return customers.withColumn("fold", stratified_fold(customers, folds, seed))


def _load_customer_labels(
    spark: SparkSession, data_dir: str, rules: ChurnRules
) -> DataFrame:
    labelled = labels.build_inactivity_labels(
        read_table(spark, data_dir, "activity"), rules
    )
    return materialise(labelled.select("customer_key", "has_churned"))

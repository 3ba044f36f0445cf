"""Model error analysis and per-feature comparison of customer cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from ebbline.operators.preprocessing import Preprocessing
from ebbline.operators.quantiles import compute_exact_quantiles
from ebbline.rules import NEUTRAL_THRESHOLD
from ebbline.session import create_small_df
from ebbline.sources.scratch import materialise

CONFIDENT_MISS_THRESHOLD = 0.2
TOP_N_MISSES = 5
RANGE_TOLERANCE = 1e-9


def is_correct() -> Column:
    """Return whether the predicted class matches the outcome."""
    return ((col("score") > NEUTRAL_THRESHOLD) == col("outcome")).alias("correct")


def is_confident_miss() -> Column:
    """Return whether the row is a high-confidence false negative: a churner with a very low score."""
    return col("outcome") & (col("score") < CONFIDENT_MISS_THRESHOLD)


def build_error_table(scored: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Select the outcome, prediction and scaled features from matrix rows with ``score`` and ``outcome``."""
    return scored.select(
        "customer_key",
        "outcome",
        "score",
        (col("score") > NEUTRAL_THRESHOLD).alias("predicted"),
        is_correct(),
        preprocessing.one_hot_part(),
        *preprocessing.numeric_part(),
    )


def get_confident_misses(scored: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Return high-confidence false negatives with their scaled numeric features, flagging the five lowest scores."""
    misses = scored.filter(is_confident_miss())
    sort_key = struct("score", "customer_key")
    top_n_bound = (
        misses.orderBy("score", "customer_key")
        .limit(TOP_N_MISSES)
        .agg(F.max(sort_key))
        .scalar()
    )
    return misses.select(
        "customer_key",
        "score",
        (sort_key <= top_n_bound).alias("is_top_five"),
        *preprocessing.numeric_part(),
    )


def compare_churner_cohorts(
    scored: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean for all churners and for high-confidence false negatives."""
    cohorts = {"all_churners": col("outcome"), "confident_misses": is_confident_miss()}
    means = _aggregate_per_feature(
        scored.filter("outcome"),
        feature_names,
        *(
            count_if(condition).alias(f"{cohort}_size")
            for cohort, condition in cohorts.items()
        ),
        *(
            avg(when(condition, col("value"))).alias(f"{cohort}_mean")
            for cohort, condition in cohorts.items()
        ),
    )
    cohort_stats = [
        struct(
            lit(cohort).alias("cohort"),
            col("feature"),
            zeroifnull(f"{cohort}_size").alias("customers"),
            col(f"{cohort}_mean").alias("mean_value"),
        )
        for cohort in cohorts
    ]
    return means.select(inline(array(*cohort_stats)))


def summarise_activity_by_correctness(scored: DataFrame) -> DataFrame:
    """Summarise transaction counts for correctly and incorrectly classified customers."""
    count = col("transaction_count")
    predictions = materialise(scored.select(is_correct(), count))
    quantiles = compute_exact_quantiles(
        predictions, ["correct"], "transaction_count", parts=2
    )
    summary = predictions.groupBy("correct").agg(
        F.min(count).alias("min_count"),
        avg(count).alias("mean_count"),
        F.max(count).alias("max_count"),
    )
    return summary.join(quantiles, "correct").select(
        "correct",
        col("n_values").alias("customers"),
        "min_count",
        "mean_count",
        col("quantiles")[1].alias("median_count"),
        "max_count",
    )


def compute_range_drift(
    train_df: DataFrame, new_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compare each scaled feature between training and new data, counting values outside the training range."""
    value = col("value")
    train_stats = _aggregate_per_feature(
        train_df, feature_names, avg(value).alias("train_mean")
    )
    new_stats = _aggregate_per_feature(
        new_df,
        feature_names,
        avg(value).alias("new_mean"),
        F.min(value).alias("new_min"),
        F.max(value).alias("new_max"),
        count_if(value < -RANGE_TOLERANCE).alias("n_below"),
        count_if(value > 1 + RANGE_TOLERANCE).alias("n_above"),
    )
    return train_stats.join(new_stats, "feature").fillna(0, ["n_below", "n_above"])


def _aggregate_per_feature(
    df: DataFrame, feature_names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Explode ``features`` into ``value`` and aggregate to one row per feature, even for empty input."""
    names = create_small_df(
        df.sparkSession, enumerate(feature_names), "place int, feature string"
    )
    exploded = df.select("*", posexplode("features").alias("place", "value"))
    return names.join(exploded.groupBy("place").agg(*aggregates), "place", "left").drop(
        "place"
    )

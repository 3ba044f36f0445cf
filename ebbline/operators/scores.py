"""Score evaluation metrics and distributions. Inputs have ``model``, ``score`` and ``outcome`` columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    octet_length,
    rint,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from ebbline.functions import metrics
from ebbline.operators.latest import latest_per_key
from ebbline.operators.lookup import skew_safe_join
from ebbline.operators.quantiles import compute_exact_quantiles
from ebbline.rules import (
    CAMPAIGN_THRESHOLD_PCT,
    NEUTRAL_THRESHOLD,
    NEUTRAL_THRESHOLD_PCT,
)
from ebbline.sources.scratch import checkpoint

DECISION_THRESHOLDS_PCT = (CAMPAIGN_THRESHOLD_PCT, NEUTRAL_THRESHOLD_PCT)
SCORING_ORDER = ("scored_at", "score_id")
HISTOGRAM_BINS = 50
CALIBRATION_BINS = 10
MIN_DENSITY = 1e-12
# Beyond this many bandwidths a kernel is below 1e-37, too small to change any reported density.
KERNEL_RADIUS = 13
MODEL_OVERHEAD_BYTES = 1024


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return rows whose score is in [0, 1]."""
    return score_log.filter(col("score").between(0, 1))


def filter_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Return rows with a valid score and a non-null outcome."""
    return filter_valid_scores(score_log).filter(col("outcome").isNotNull())


def get_latest_scores(score_log: DataFrame, model: str) -> DataFrame:
    """Return each customer's latest score and outcome for the given model."""
    model_scores = score_log.filter(col("model") == model).select(
        "customer_key", "outcome", "score", *SCORING_ORDER
    )
    return latest_per_key(model_scores, ["customer_key"], SCORING_ORDER).drop(
        *SCORING_ORDER
    )


def pivot_latest_scores(score_log: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot each model's latest score into ``p_<model>``, keeping customers scored by all the given models."""
    score_struct = struct(*SCORING_ORDER, "score")
    latest = [
        F.max(when(col("model") == model, score_struct))["score"].alias(f"p_{model}")
        for model in models
    ]
    return (
        score_log.filter(col("model").isin(*models))
        .groupBy("customer_key")
        .agg(*latest)
        .dropna()
    )


def join_model_stats(scores: DataFrame, model_stats: DataFrame) -> DataFrame:
    """Join one checkpointed row of statistics per model to the scores, which may be skewed towards one model."""
    (estimated_bytes,) = model_stats.agg(
        F.sum(octet_length("model") + MODEL_OVERHEAD_BYTES)
    ).first()
    return skew_safe_join(scores, model_stats, ["model"], estimated_bytes or 0)


def compute_confusion_counts(
    scores: DataFrame, thresholds_pct: Sequence[int] = DECISION_THRESHOLDS_PCT
) -> DataFrame:
    """Compute confusion matrix counts per model and integer percent threshold.

    Scores are pre-aggregated by the highest threshold they exceed, so the cost does not depend on
    the number of thresholds requested.
    """
    score, outcome = col("score"), col("outcome")
    nearest_pct = rint(score * 100)
    highest_exceeded = when(score > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    predicted = col("threshold_pct") <= col("highest_exceeded")
    conditions = {
        "tp": outcome & predicted,
        "fp": ~outcome & predicted,
        "fn": outcome & ~predicted,
        "tn": ~outcome & ~predicted,
    }
    return (
        scores.groupBy("model", outcome, highest_exceeded.alias("highest_exceeded"))
        .count()
        .withColumn("threshold_pct", explode(lit(list(thresholds_pct))))
        .groupBy("model", "threshold_pct")
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def unpivot_confusion_counts(confusion_counts: DataFrame) -> DataFrame:
    """Unpivot ``compute_confusion_counts`` output to one row per matrix cell, with its share of the true class."""

    def build_cell(
        outcome: bool, predicted: bool, count_col: str, complement_col: str
    ) -> Column:
        return struct(
            lit(outcome).alias("outcome"),
            lit(predicted).alias("predicted"),
            col(count_col).alias("n_rows"),
            try_divide(count_col, col(count_col) + col(complement_col)).alias(
                "class_share"
            ),
        )

    cells = array(
        build_cell(True, True, "tp", "fn"),
        build_cell(True, False, "fn", "tp"),
        build_cell(False, True, "fp", "tn"),
        build_cell(False, False, "tn", "fp"),
    )
    return confusion_counts.select("model", "threshold_pct", inline(cells))


def compute_log_loss(scores: DataFrame) -> DataFrame:
    """Compute the mean log loss per model."""
    loss = metrics.log_loss("outcome", "score")
    return scores.groupBy("model").agg(
        count("*").alias("n_rows"), loss.alias("log_loss")
    )


def compute_histogram(scores: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count each model's scores in equal-width bins, including empty bins. A score of 1 falls in the last bin."""
    counts = scores.groupBy("model", _score_bin(num_bins)).count()
    n_rows = coalesce(try_element_at("counts", "bin_no"), lit(0))
    return (
        counts.groupBy("model")
        .agg(
            map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
        .withColumn("bin_no", explode(sequence(lit(0), lit(num_bins - 1))))
        .select(
            "model",
            "bin_no",
            n_rows.alias("n_rows"),
            (num_bins * n_rows / col("total")).alias("density"),
        )
    )


def compute_calibration(
    scores: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean score and observed churn rate per model and non-empty score bin."""
    return scores.groupBy("model", _score_bin(num_bins)).agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        (count_if("outcome") / count("*")).alias("churn_rate"),
    )


def estimate_kernel_density(scores: DataFrame) -> DataFrame:
    """Estimate each model's score density at every integer percent, using a Gaussian kernel and Scott's rule."""
    score = col("score")
    bandwidth = col("bandwidth")
    model_stats = checkpoint(
        scores.groupBy("model")
        .agg(
            count("*").alias("n_scores"),
            (stddev_samp(score) * F.pow(count("*"), -0.2)).alias("bandwidth"),
            (F.min(score) < F.max(score)).alias("varies"),
        )
        .filter(col("varies") & (bandwidth > 0))
    )
    grid_start = greatest(
        floor((score - KERNEL_RADIUS * bandwidth) * 100), lit(0)
    ).cast("int")
    grid_end = least(ceil((score + KERNEL_RADIUS * bandwidth) * 100), lit(100)).cast(
        "int"
    )
    distance = (col("grid_pct") / 100 - score) / bandwidth
    contribution = exp(-distance * distance / 2) / (
        col("n_scores") * bandwidth * math.sqrt(math.tau)
    )
    densities = (
        join_model_stats(scores.select("model", score), model_stats)
        .withColumn("grid_pct", explode(sequence(grid_start, grid_end)))
        .groupBy("model", "grid_pct")
        .agg(F.sum(contribution).alias("density"))
    )
    grid = model_stats.select(
        "model", explode(sequence(lit(0), lit(100))).alias("grid_pct"), bandwidth
    )
    return grid.join(densities, ["model", "grid_pct"], "left").withColumn(
        "density", when(col("density") >= MIN_DENSITY, col("density")).otherwise(0.0)
    )


def summarise_by_outcome(scores: DataFrame) -> DataFrame:
    """Compute the mean score, exact quartiles and predicted positive rate per model and outcome."""
    keys = ["model", "outcome"]
    means = scores.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        avg((col("score") > NEUTRAL_THRESHOLD).cast("double")).alias("predicted_share"),
        avg("score").alias("mean_score"),
    )
    quartile_names = ("min_score", "q25", "q50", "q75", "max_score")
    quartiles = compute_exact_quantiles(scores, keys, "score", parts=4).select(
        *keys,
        *(
            col("quantiles")[index].alias(name)
            for index, name in enumerate(quartile_names)
        ),
    )
    return means.join(quartiles, keys)


def _score_bin(num_bins: int) -> Column:
    return (
        least(floor(col("score") * num_bins), lit(num_bins - 1))
        .cast("int")
        .alias("bin_no")
    )

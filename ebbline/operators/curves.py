"""Precision-recall and ROC metrics. Input DataFrames have ``model``, ``score`` and ``outcome`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from ebbline.operators.running import add_running_totals
from ebbline.operators.scores import join_model_stats
from ebbline.sources.scratch import checkpoint

CURVES = ("churn", "stay", "micro")
CAMPAIGN_REACH_PCT = 89
SKETCH_ACCURACY = 2000


def counts_by_threshold(scores: DataFrame, curves: Sequence[str] = CURVES) -> DataFrame:
    """Count positives and negatives at each distinct threshold, and at or above it, per model and curve.

    The ``churn`` curve treats churners as positive and ranks by score, ``stay`` treats non-churners as
    positive and ranks by one minus the score, and ``micro`` pools both for micro-averaging.
    """
    churn = (col("score"), col("outcome"))
    stay = (1 - col("score"), ~col("outcome"))
    curve_inputs = {"churn": [churn], "stay": [stay], "micro": [churn, stay]}
    samples = [
        struct(
            lit(curve).alias("curve"),
            score.alias("cut_score"),
            is_positive.alias("is_positive"),
        )
        for curve in curves
        for score, is_positive in curve_inputs[curve]
    ]
    counts = (
        scores.select("model", inline(array(*samples)))
        .groupBy("model", "curve", "cut_score")
        .agg(
            count_if("is_positive").alias("positives"),
            count_if(~col("is_positive")).alias("negatives"),
        )
        .withColumn("points", lit(1))
    )
    totals = add_running_totals(
        counts,
        ["model", "curve"],
        [desc("cut_score")],
        ["points", "positives", "negatives"],
    )
    return totals.withColumnsRenamed(
        {
            "running_points": "point_no",
            "running_positives": "tp",
            "running_negatives": "fp",
        }
    )


def precision_recall(scores: DataFrame) -> DataFrame:
    """Compute exact precision and recall at every distinct threshold. Tied scores share one point."""
    return counts_by_threshold(scores).select(
        "model",
        "curve",
        "point_no",
        "cut_score",
        "tp",
        "fp",
        _precision().alias("precision_at_cut"),
        _recall().alias("recall_at_cut"),
    )


def average_precisions(scores: DataFrame) -> DataFrame:
    """Compute non-interpolated average precision per model and curve."""
    return (
        counts_by_threshold(scores)
        .groupBy("model", "curve")
        .agg(
            F.sum(col("positives") + col("negatives")).alias("n_cases"),
            F.sum("positives").alias("n_positive"),
            try_divide(
                F.sum(col("positives") * _precision()), F.sum("positives")
            ).alias("average_precision"),
        )
    )


def areas_under_roc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC per model, counting ties as half. The AUC is null unless both classes are present."""
    negatives_below = col("total_negatives") - col("fp") + col("negatives") / 2
    fraction_below = try_divide(negatives_below, "total_negatives")
    return (
        counts_by_threshold(scores, ["churn"])
        .groupBy("model")
        .agg(
            F.sum("positives").alias("churners"),
            F.sum("negatives").alias("stayers"),
            try_divide(
                F.sum(col("positives") * fraction_below), F.sum("positives")
            ).alias("auc"),
        )
    )


def threshold_at_recall(
    scores: DataFrame, recall_pct: int = CAMPAIGN_REACH_PCT
) -> DataFrame:
    """Find each model's highest threshold with a churn recall of at least ``recall_pct`` percent."""
    target = recall_pct * col("total_positives")
    crosses_target = (100 * col("tp") >= target) & (
        100 * (col("tp") - col("positives")) < target
    )
    return (
        counts_by_threshold(scores, ["churn"])
        .filter(crosses_target)
        .select(
            "model",
            "cut_score",
            (col("tp") + col("fp")).alias("contacted"),
            _recall().alias("churners_reached"),
            try_divide("fp", "total_negatives").alias("stayers_contacted"),
            _precision().alias("hit_rate"),
        )
    )


def sketched_precision_recall(scores: DataFrame) -> DataFrame:
    """Compute a 100-point curve per model. Thresholds are approximate; the precision at each is exact."""
    percentiles = [(100 - recall_pct) / 100 for recall_pct in range(1, 101)]
    thresholds = checkpoint(
        scores.filter("outcome")
        .groupBy("model")
        .agg(percentile_approx("score", percentiles, SKETCH_ACCURACY).alias("cuts"))
    )
    # Thresholds are in descending order, so a binary search counts how many exceed each score.
    bucketed = join_model_stats(
        scores.select("model", "score", "outcome"), thresholds
    ).withColumn("above", lit(0))
    for step in (64, 32, 16, 8, 4, 2, 1):
        n_above = col("above")
        bucketed = bucketed.withColumn(
            "above",
            when(
                get("cuts", n_above + step - 1) > col("score"), n_above + step
            ).otherwise(n_above),
        )
    bucket_counts = bucketed.groupBy("model", "above").agg(
        count_if("outcome").alias("positives"), count("*").alias("cases")
    )
    model_window = Window.partitionBy("model")
    running_window = model_window.orderBy("above")
    return (
        thresholds.select("model", posexplode("cuts").alias("above", "cut_score"))
        .join(bucket_counts, ["model", "above"], "left")
        .select(
            "model",
            (col("above") + 1).alias("recall_pct"),
            F.sum("positives").over(model_window).alias("n_positive"),
            "cut_score",
            (
                F.sum("positives").over(running_window)
                / F.sum("cases").over(running_window)
            ).alias("precision_at_cut"),
        )
    )


def _precision() -> Column:
    return col("tp") / (col("tp") + col("fp"))


def _recall() -> Column:
    return try_divide("tp", "total_positives")

"""Model evaluation and campaign targeting reports built from the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions import metrics
from ebbline.models.settings import ENSEMBLE_MEMBERS
from ebbline.operators import curves, scores
from ebbline.rules import CAMPAIGN_MODEL, CAMPAIGN_THRESHOLD, NEUTRAL_THRESHOLD
from ebbline.sources.predictions import publish_predictions, read_predictions
from ebbline.sources.scratch import resolve_output_dir
from ebbline.sources.tables import read_table


def write_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CAMPAIGN_MODEL,
    threshold: float = CAMPAIGN_THRESHOLD,
) -> DataFrame:
    """Publish one churn flag per customer from a model's latest scores, and read the output back."""
    predictions_dir = resolve_output_dir(spark, output_dir)
    latest_scores = scores.get_latest_scores(_read_valid_scores(spark, data_dir), model)
    publish_predictions(
        latest_scores.withColumn("is_churner", col("score") > threshold),
        predictions_dir,
    )
    return read_predictions(spark, predictions_dir)


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the three tree models' latest scores per customer, and flag churners by the mean score."""
    return (
        scores.pivot_latest_scores(
            _read_valid_scores(spark, data_dir), ENSEMBLE_MEMBERS
        )
        .withColumn(
            "p_vote",
            metrics.mean_probability([f"p_{model}" for model in ENSEMBLE_MEMBERS]),
        )
        .withColumn("is_churner", col("p_vote") > NEUTRAL_THRESHOLD)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, recall and false positive rate at every whole-percent threshold."""
    confusion_counts = scores.compute_confusion_counts(
        _read_labelled_scores(spark, data_dir), range(101)
    )
    return confusion_counts.select("*", metrics.accuracy(), *metrics.campaign_rates())


def campaign_threshold(
    spark: SparkSession, data_dir: str, recall_pct: int = curves.CAMPAIGN_REACH_PCT
) -> DataFrame:
    """Return each model's highest threshold with at least ``recall_pct`` percent recall, and its campaign metrics."""
    return curves.threshold_at_recall(
        _read_labelled_scores(spark, data_dir), recall_pct
    )


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy at the neutral and campaign thresholds."""
    return scores.compute_confusion_counts(
        _read_labelled_scores(spark, data_dir)
    ).select(
        "model",
        "threshold_pct",
        metrics.confusion_total().alias("n_rows"),
        (col("tp") + col("tn")).alias("n_correct"),
        metrics.accuracy(),
    )


def model_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean log loss, the metric used for model selection."""
    return scores.compute_log_loss(_read_labelled_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at both thresholds, as counts and normalised by true class."""
    return scores.unpivot_confusion_counts(
        scores.compute_confusion_counts(_read_labelled_scores(spark, data_dir))
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact precision and recall at every distinct score, per class and micro-averaged."""
    return curves.precision_recall(_read_labelled_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision of each precision-recall curve."""
    return curves.average_precisions(_read_labelled_scores(spark, data_dir))


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, a threshold-independent measure of ranking quality."""
    return curves.areas_under_roc(_read_labelled_scores(spark, data_dir))


def score_calibration(
    spark: SparkSession, data_dir: str, bins: int = scores.CALIBRATION_BINS
) -> DataFrame:
    """Compute each model's calibration curve, to check whether models can share a threshold."""
    return scores.compute_calibration(_read_labelled_scores(spark, data_dir), bins)


def score_histogram(
    spark: SparkSession, data_dir: str, bins: int = scores.HISTOGRAM_BINS
) -> DataFrame:
    """Compute each model's score histogram. A bimodal distribution means the model separates two groups."""
    return scores.compute_histogram(_read_valid_scores(spark, data_dir), bins)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each model's scores."""
    return scores.estimate_kernel_density(_read_valid_scores(spark, data_dir))


def scores_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's score distribution for churners and non-churners."""
    return scores.summarise_by_outcome(_read_labelled_scores(spark, data_dir))


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.filter_valid_scores(read_table(spark, data_dir, "score_log"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.filter_labelled_scores(read_table(spark, data_dir, "score_log"))

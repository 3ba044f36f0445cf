"""Streaming aggregation of the score log into daily confusion counts per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions import metrics
from ebbline.functions.scalars import utc_date
from ebbline.operators.scores import filter_labelled_scores
from ebbline.rules import CAMPAIGN_THRESHOLD
from ebbline.sources.scratch import resolve_output_dir
from ebbline.sources.stored_table import StoredTable
from ebbline.sources.tables import stream_table
from ebbline.streaming.runner import KEPT_VERSIONS, run_available


def stream_score_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain confusion counts and accuracy per model and UTC day at the campaign threshold.

    The state store holds one row per model and day. It emits running totals, so batch writes are idempotent.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    table = StoredTable(
        spark, f"{base_dir}/days", "unix_date(score_date)", keys=["model", "score_date"]
    )
    daily_metrics = (
        filter_labelled_scores(
            stream_table(spark, data_dir, "score_log", files_per_batch)
        )
        .groupBy("model", utc_date(col("scored_at")).alias("score_date"))
        .agg(
            *metrics.confusion_counts(col("outcome"), col("score") > CAMPAIGN_THRESHOLD)
        )
        .select("*", metrics.accuracy())
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Spark commits its state only if the batch is consumed, so replayed batches must not be skipped.
        table.write(batch_df)
        table.expire(KEPT_VERSIONS)

    return run_available(daily_metrics, base_dir, upsert_batch, table)

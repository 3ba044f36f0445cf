"""Upsert activity rows from a feed containing duplicates, late messages and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from ebbline.operators.deliveries import MESSAGE_ORDER
from ebbline.schema import ACTIVITY_VALUES_SCHEMA
from ebbline.sources.scratch import materialise, resolve_output_dir
from ebbline.sources.stored_table import StoredTable
from ebbline.sources.tables import stream_table
from ebbline.streaming.runner import run_available, write_once


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest message and the distinct message count for each ``row_id``."""
    base_dir = resolve_output_dir(spark, output_dir)
    target = StoredTable(spark, f"{base_dir}/rows", "row_id", keys=["row_id"])
    # Duplicates can arrive arbitrarily late, so seen IDs are stored in a table rather than a per-row list.
    seen_ids = StoredTable(spark, f"{base_dir}/seen_messages", "message_id")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropDuplicates(["message_id"])
        if seen_ids.version():
            new_df = materialise(
                new_df.join(
                    seen_ids.rows_for(batch_df, "message_id"), "message_id", "left_anti"
                )
            )
        versions = new_df.withColumn("n_versions", lit(1))
        if target.version():
            versions = versions.unionByName(target.rows_for(batch_df, "row_id"))
        # Write the IDs last: a replayed batch must treat the same messages as new as the first attempt did.
        write_once(target, batch_id, lambda: _get_latest_versions(versions))
        write_once(seen_ids, batch_id, lambda: new_df.select("message_id"))

    return run_available(
        stream_table(spark, data_dir, "activity_feed", files_per_batch),
        base_dir,
        upsert_batch,
        target,
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_message = max_by(
        struct(*MESSAGE_ORDER, *ACTIVITY_VALUES_SCHEMA.names), struct(*MESSAGE_ORDER)
    )
    return (
        versions.groupBy("row_id")
        .agg(latest_message.alias("message"), F.sum("n_versions").alias("n_versions"))
        .select("row_id", "n_versions", "message.*")
        .select(
            "row_id",
            "message_id",
            "delivered_at",
            "n_versions",
            *ACTIVITY_VALUES_SCHEMA.names,
        )
    )

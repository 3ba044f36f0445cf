"""Upsert batches of new and corrected rows into the activity history and incrementally refresh churn status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ebbline.operators.history import (
    global_max_date,
    filter_by_customers,
    filter_valid_rows,
)
from ebbline.operators.labels import is_churned
from ebbline.operators.latest import latest_per_key
from ebbline.rules import INACTIVE_DAYS
from ebbline.schema import ACTIVITY_SCHEMA
from ebbline.sources.scratch import materialise
from ebbline.sources.stored_table import StoredTable

MESSAGE_ORDER = ("delivered_at", "message_id")


class ActivityHistoryTable:
    """Activity history table that supports upserts by ``row_id``.

    Each row stores the timestamp and ID of its source message, so duplicate and stale messages are
    ignored regardless of which batch they arrive in.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(spark, location, "row_id", keys=["row_id"])

    def create_if_absent(self, activity: DataFrame) -> None:
        if not self.table.version():
            metadata = {
                "delivered_at": lit(None).cast("timestamp"),
                "message_id": lit(None).cast("bigint"),
            }
            self.table.write(activity.withColumns({"status": lit("kept"), **metadata}))

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest message per ``row_id``, unless the same or a newer message is already stored."""
        existing = self.table.rows_for(updates, "row_id").select(
            "row_id",
            col("status").alias("stored_status"),
            struct(*MESSAGE_ORDER).alias("stored_message"),
        )
        in_initial_load = col("stored_status").isin("kept", "updated")
        status = when(in_initial_load, "updated").otherwise("inserted")
        self.table.write(
            latest_per_key(updates, ["row_id"], MESSAGE_ORDER)
            .join(existing, "row_id", "left")
            .filter(
                isnull("stored_status")
                | (struct(*MESSAGE_ORDER) > col("stored_message"))
            )
            .select(*ACTIVITY_SCHEMA.names, status.alias("status"), *MESSAGE_ORDER)
        )

    def read(self) -> DataFrame:
        """Return the current rows, marked ``kept``, ``updated`` or ``inserted`` relative to the initial load."""
        return self.table.read().select(*ACTIVITY_SCHEMA.names, "status")

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of rows inserted or updated since ``version``."""
        changed = self.table.written_since(version)
        return self.table.rows_for(changed, "row_id", version), self.table.rows_for(
            changed, "row_id"
        )


class ChurnStatusTable:
    """Per-customer row count and last activity date, maintained incrementally from the history table.

    Churn status also depends on the latest date across all customers. It is computed at read time,
    so a refresh rewrites only the customers whose own rows changed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(spark, location, "customer_key", keys=["customer_key"])

    def refresh(self, history: ActivityHistoryTable) -> None:
        """Sync with the latest history version, building the table if it does not exist yet."""
        version = history.table.version()
        synced_version = self.table.notes().get("history_version")
        if version == synced_version:
            return
        if synced_version is None:
            changes = previous = materialise(
                _aggregate_customer_activity(history.table.read(version))
            )
            changes = changes.withColumn("last_date_before", col("last_date"))
        else:
            changes = self._changed_customers(history, synced_version)
            previous = self.table.read()
        (prev_max_date,) = previous.agg(F.max("last_date").cast("string")).first()
        self.table.write(
            changes.withColumn("history_version", lit(version)),
            notes={"history_version": version, "latest_date_before": prev_max_date},
            deleted=isnull("last_date"),
        )

    def read(self, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
        """Return churn status. ``was_churned`` is the status before the last change, if any; null for new customers."""
        customers = self.table.read()
        metadata = self.table.notes()
        in_last_refresh = col("history_version") == metadata["history_version"]
        prev_last_date = when(in_last_refresh, col("last_date_before")).otherwise(
            col("last_date")
        )
        prev_max_date = lit(metadata["latest_date_before"]).cast("date")
        return customers.select(
            "customer_key",
            "transaction_count",
            "last_date",
            is_churned(
                "last_date", global_max_date(customers, "last_date"), inactive_days
            ).alias("has_churned"),
            is_churned(prev_last_date, prev_max_date, inactive_days).alias(
                "was_churned"
            ),
        )

    def _changed_customers(
        self, history: ActivityHistoryTable, since_version: int
    ) -> DataFrame:
        """Compute updated row counts and last activity dates for customers whose rows changed.

        The history is rescanned only for customers whose last activity date was invalidated by a correction.
        """
        removed, added = (
            _aggregate_customer_activity(df)
            for df in history.changes_since(since_version)
        )
        deltas = materialise(
            removed.toDF("customer_key", "n_lost", "last_lost").join(
                added, "customer_key", "full"
            )
        )
        existing = self.table.rows_for(deltas, "customer_key").select(
            "customer_key", "transaction_count", "last_date"
        )
        new_count = (
            zeroifnull("n_before")
            + zeroifnull("transaction_count")
            - zeroifnull("n_lost")
        )
        is_superseded = coalesce(
            col("last_date") >= col("last_date_before"), lit(False)
        )
        is_invalidated = (col("last_lost") == col("last_date_before")) & ~is_superseded
        changed = materialise(
            deltas.join(
                existing.toDF("customer_key", "n_before", "last_date_before"),
                "customer_key",
                "left",
            ).select(
                "customer_key",
                new_count.alias("transaction_count"),
                when(is_invalidated, None)
                .otherwise(greatest("last_date", "last_date_before"))
                .alias("last_date"),
                "last_date_before",
            )
        )
        needs_recompute = isnull("last_date") & (col("transaction_count") > 0)
        to_recompute = changed.filter(needs_recompute)
        if to_recompute.isEmpty():
            return changed
        row_counts = to_recompute.select(
            "customer_key", col("transaction_count").alias("count")
        )
        recomputed = _aggregate_customer_activity(
            filter_by_customers(history.table.read(), row_counts)
        )
        return changed.filter(~needs_recompute).unionByName(
            recomputed.join(
                to_recompute.select("customer_key", "last_date_before"), "customer_key"
            )
        )


def _aggregate_customer_activity(activity: DataFrame) -> DataFrame:
    aggregates = count("*").alias("transaction_count"), F.max("transaction_date").alias(
        "last_date"
    )
    return filter_valid_rows(activity).groupBy("customer_key").agg(*aggregates)

"""Streaming sessionisation of customer activity into spells, with churn flags and return dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
)

from ebbline.operators.history import global_max_date, filter_valid_rows
from ebbline.operators.labels import is_churned
from ebbline.rules import INACTIVE_DAYS
from ebbline.sources.scratch import resolve_output_dir
from ebbline.sources.stored_table import StoredTable
from ebbline.sources.tables import stream_table
from ebbline.streaming.runner import run_available, write_once


def stream_churn_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Track each customer's spells: periods of activity separated by gaps of more than ``inactive_days``.

    A late-arriving row can merge two historical spells, so a customer's spells are stored and upserted together.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    table = StoredTable(
        spark, f"{base_dir}/spells", "customer_key", keys=["customer_key"]
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        intervals = (
            batch_df.groupBy(
                "customer_key", col("transaction_date").alias("first_date")
            )
            .agg(count("*").alias("n_rows"))
            .withColumn("last_date", col("first_date"))
        )
        if table.version():
            existing_df = table.rows_for(batch_df, "customer_key")
            intervals = intervals.unionByName(
                existing_df.select("customer_key", inline("spells"))
            )
        return _merge_intervals(intervals, inactive_days)

    activity = filter_valid_rows(
        stream_table(spark, data_dir, "activity", files_per_batch)
    )
    customers = run_available(
        activity.select("customer_key", "transaction_date"),
        base_dir,
        lambda batch_df, batch_id: write_once(
            table, batch_id, lambda: compute_updates(batch_df)
        ),
        table,
    )
    return _explode_spells(customers, inactive_days)


def _merge_intervals(intervals: DataFrame, inactive_days: int) -> DataFrame:
    """Merge activity days and existing spells into a ``spells`` array per customer. The date range bounds its size."""
    window = Window.partitionBy("customer_key").orderBy("first_date", "last_date")
    prev_active_date = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spell = struct(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_rows").alias("n_rows"),
    )
    return (
        intervals.withColumn(
            "is_return", is_churned(prev_active_date, col("first_date"), inactive_days)
        )
        .withColumn("spell_no", count_if("is_return").over(window))
        .groupBy("customer_key", "spell_no")
        .agg(spell.alias("spell"))
        .groupBy("customer_key")
        .agg(sort_array(collect_list("spell")).alias("spells"))
    )


def _explode_spells(customers: DataFrame, inactive_days: int) -> DataFrame:
    spells = customers.select("*", posexplode("spells").alias("place", "spell")).select(
        "customer_key",
        "spell.*",
        get("spells", col("place") + 1)["first_date"].alias("return_date"),
    )
    return spells.withColumn(
        "has_churned",
        is_churned("last_date", global_max_date(spells, "last_date"), inactive_days),
    )

"""Activity ingestion jobs: raw file loading, validation, cutoff filtering, sampling and feed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.checks import audit_activity
from ebbline.operators.deliveries import ChurnStatusTable, ActivityHistoryTable
from ebbline.operators.history import filter_before_cutoff, log_retained_rows
from ebbline.operators.parsing import kinds_by_column, verdicts_by_file
from ebbline.operators.sampling import SEED, sample_by_customer, sample_exact_rows
from ebbline.rules import CUTOFF, parse_day_first
from ebbline.sources.ingestion import ingest
from ebbline.sources.scratch import resolve_output_dir
from ebbline.sources.tables import read_table, table_path


def ingest_activity_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the input files into a typed table, quarantine invalid lines, and return the accepted rows."""
    return ingest(
        spark,
        table_path(data_dir, "export_lines"),
        resolve_output_dir(spark, output_dir),
    ).accepted


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the input files and return the rejected lines so they can be corrected upstream."""
    return ingest(
        spark,
        table_path(data_dir, "export_lines"),
        resolve_output_dir(spark, output_dir),
    ).rejected


def file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's accepted lines and its rejected lines by reason."""
    return verdicts_by_file(read_table(spark, data_dir, "export_lines"))


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value types in each input column and flag columns that mix numbers, dates and text."""
    return kinds_by_column(read_table(spark, data_dir, "export_lines"))


def activity_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, dates and amounts, duplicate customer-days, and inconsistent customer attributes."""
    return audit_activity(read_table(spark, data_dir, "activity"))


def drop_leaky_rows(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Filter activity to rows before ``cutoff`` (a day-first date) and log the retained row count."""
    cutoff_date = parse_day_first(cutoff)
    retained_rows = filter_before_cutoff(
        read_table(spark, data_dir, "activity"), cutoff_date
    )
    log_retained_rows(retained_rows.count(), cutoff_date)
    return retained_rows


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of exactly ``size`` activity rows for a quick training run."""
    return sample_exact_rows(read_table(spark, data_dir, "activity"), size, seed)


def sample_customers(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Deterministically sample a fraction of customers, keeping all their rows to preserve counts and gaps."""
    return sample_by_customer(read_table(spark, data_dir, "activity"), share, seed)


def merge_activity_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the history table, initialised from the activity table, and return the result."""
    history = _init_history_table(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    history.merge(read_table(spark, data_dir, "activity_feed"))
    return history.read()


def refresh_churn_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed and refresh the churn status table to show newly churned and reactivated customers."""
    base_dir = resolve_output_dir(spark, output_dir)
    history = _init_history_table(spark, data_dir, base_dir)
    status = ChurnStatusTable(spark, f"{base_dir}/status")
    status.refresh(history)
    history.merge(read_table(spark, data_dir, "activity_feed"))
    status.refresh(history)
    return status.read()


def _init_history_table(
    spark: SparkSession, data_dir: str, base_dir: str
) -> ActivityHistoryTable:
    history = ActivityHistoryTable(spark, f"{base_dir}/history")
    history.create_if_absent(read_table(spark, data_dir, "activity"))
    return history

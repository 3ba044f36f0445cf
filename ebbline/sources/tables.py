"""Batch and streaming readers for the named Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.schema import (
    ACTIVITY_SCHEMA,
    ACTIVITY_FEED_SCHEMA,
    FILE_LINES_SCHEMA,
    SCORE_LOG_SCHEMA,
    enforce_schema,
)

TABLE_SCHEMAS = {
    "activity": ACTIVITY_SCHEMA,
    "scoring_activity": ACTIVITY_SCHEMA,
    "activity_feed": ACTIVITY_FEED_SCHEMA,
    "export_lines": FILE_LINES_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
}
MAX_BATCH_BYTES = 2**40


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, validating its columns and types against the declared schema."""
    return enforce_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    """Read a table as a stream with the declared schema, splitting any backlog into bounded micro-batches."""
    batch_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**batch_limit)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))

"""Read raw text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, octet_length

from ebbline.operators.lookup import skew_safe_join
from ebbline.sources.scratch import checkpoint, materialise

BLOCK_OVERHEAD_BYTES = 64
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a file or directory, with the file path as ``file_id`` and a 1-based ``line_no``.

    Large files are read in blocks by multiple tasks. Lines are numbered within each block and then
    offset by the line count of the preceding blocks.
    """
    # Read order is non-deterministic, so materialise the generated IDs before anything depends on them.
    lines = materialise(
        _open_text(spark, path).select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("read_no"),
            col("value").alias("line_text"),
        )
    )
    block_keys = ["file_id", "block_start"]
    lines_before = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("block_start")
    ) - col("n_lines")
    offsets = checkpoint(
        lines.groupBy(*block_keys)
        .agg(count("*").alias("n_lines"), F.min("read_no").alias("first_read_no"))
        .select(*block_keys, (lines_before + 1 - col("first_read_no")).alias("shift"))
    )
    (estimated_bytes,) = offsets.agg(
        F.sum(octet_length("file_id") + BLOCK_OVERHEAD_BYTES)
    ).first()
    return skew_safe_join(lines, offsets, block_keys, estimated_bytes or 0).select(
        "file_id", (col("read_no") + col("shift")).alias("line_no"), "line_text"
    )


def _open_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, capping listing parallelism (unless already configured) to avoid one task per subdirectory."""
    if spark.conf.get(LISTING_SETTING, None):
        return spark.read.text(str(path))
    spark.conf.set(
        LISTING_SETTING, LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    try:
        return spark.read.text(str(path))
    finally:
        spark.conf.unset(LISTING_SETTING)

"""Read and write reports: sets of related Parquet tables that are replaced atomically."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbline.session import run_concurrently
from ebbline.sources.versions import VersionedFolder


def write_report(
    spark: SparkSession, report_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write the named tables and publish them as the current report once all writes succeed."""
    store = VersionedFolder(spark, report_dir)
    part = store.new_part()
    part_dir = store.root / part
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, (part_dir / name).location)
            for name, df in tables.items()
        ],
    )
    store.publish({"part": part, "tables": list(tables)})


def read_report_table(spark: SparkSession, report_dir: str, name: str) -> DataFrame:
    """Read one table from the current report."""
    store = VersionedFolder(spark, report_dir)
    return spark.read.parquet((store.root / store.manifest()["part"] / name).location)

"""Snapshot table partitioned by cutoff, where each partition can be replaced independently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ebbline.sources.versions import VersionedFolder


def replace_snapshots(
    snapshots: DataFrame, cutoffs: Sequence[date], table_dir: str
) -> None:
    """Replace the partitions for the given cutoffs, leaving all other partitions unchanged."""
    table = VersionedFolder(snapshots.sparkSession, table_dir)
    part = table.new_part()
    snapshots.write.partitionBy("cutoff").parquet((table.root / part).location)
    existing_parts = table.manifest()["cutoffs"] if table.version() else {}
    updated_parts = {cutoff.isoformat(): part for cutoff in cutoffs}
    table.publish(
        {
            "schema": snapshots.schema.jsonValue(),
            "cutoffs": existing_parts | updated_parts,
        }
    )


def read_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current snapshot for every cutoff. Filtering on ``cutoff`` enables partition pruning."""
    table = VersionedFolder(spark, table_dir)
    manifest = table.manifest()
    schema = StructType.fromJson(manifest["schema"])

    def read_active_rows(part: str) -> DataFrame:
        cutoffs = [
            date.fromisoformat(cutoff)
            for cutoff, part_name in manifest["cutoffs"].items()
            if part_name == part
        ]
        df = spark.read.schema(schema).parquet((table.root / part).location)
        return df.filter(col("cutoff").isin(cutoffs)).select(*schema.names)

    return reduce(
        DataFrame.unionByName,
        map(read_active_rows, sorted(set(manifest["cutoffs"].values()))),
    )

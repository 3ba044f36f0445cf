"""Publish and read predictions as ``;``-delimited CSV files with one churn flag per customer."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, initcap

from ebbline.sources.paths import HadoopPath

PREDICTIONS_FOLDER = "predictions"
ARCHIVE_FOLDER = "_earlier"
PREDICTIONS_SCHEMA = "customer_key bigint, is_churner boolean"


def publish_predictions(predictions: DataFrame, output_dir: str) -> None:
    """Replace ``output_dir/predictions`` with CSV files that have the header ``customer_key;is_churner``.

    Files are written to a staging directory and renamed when complete, so the output never mixes two runs.
    Just before the rename, the previous output is archived as the next version under ``output_dir/_earlier``.
    """
    root = HadoopPath(predictions.sparkSession, output_dir)
    staging = root / f"_draft-{uuid4().hex}"
    current = root / PREDICTIONS_FOLDER
    archive = root / ARCHIVE_FOLDER
    flags_df = predictions.select(
        "customer_key", initcap(col("is_churner").cast("string")).alias("is_churner")
    )
    flags_df.write.csv(staging.location, sep=";", header=True)
    if current.exists():
        current.rename(
            archive / f"{max(_list_archived_versions(archive), default=0) + 1}"
        )
    staging.rename(current)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current predictions, or the latest archived version if a publish failed between its two renames."""
    root = HadoopPath(spark, output_dir)
    path = root / PREDICTIONS_FOLDER
    archive = root / ARCHIVE_FOLDER
    if not path.exists() and (versions := _list_archived_versions(archive)):
        path = archive / f"{max(versions)}"
    return spark.read.csv(
        path.location, PREDICTIONS_SCHEMA, sep=";", header=True, mode="FAILFAST"
    )


def _list_archived_versions(archive: HadoopPath) -> list[int]:
    return [int(name) for name in archive.subfolders() if name.isdecimal()]

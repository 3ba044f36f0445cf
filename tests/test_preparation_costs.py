"""Performance regression tests for file reading and feature matrix preparation on synthetic input."""

import math

import pytest
from pyspark.sql.functions import col

from ebbline.errors import DataCheckError
from ebbline.operators.checks import require_complete
from ebbline.operators.matrix import build_training_matrix
from ebbline.sources.tables import read_table
from ebbline.sources.text_files import read_lines


def test_file_listing_uses_fewer_tasks_than_subdirectories(spark, tmp_path):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    num_dirs = 40 + 4 * sc.defaultParallelism
    for day in range(num_dirs):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "export.csv").write_text(f"header\n{day}\n")
    sc.setLocalProperty("spark.jobGroup.id", "reading")
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("reading")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(
            tracker.getStageInfo(stage).numTasks
            for stage in stages
            if tracker.getStageInfo(stage)
        )
        < num_dirs
    )
    assert sorted(
        int(line.line_text) for line in lines_df.filter("line_no = 2").collect()
    ) == list(range(num_dirs))
    assert spark.conf.getAll == original_conf


def test_training_matrix_does_not_materialise_feature_vectors(spark, messy_dir):
    matrix_df = build_training_matrix(read_table(spark, messy_dir, "activity")).rows
    assert [
        *spark.read.parquet(*matrix_df.inputFiles()).columns,
        "features",
    ] == matrix_df.columns


def test_completeness_check_counts_customers_with_null_or_non_finite_values(spark):
    vectors = [
        [],
        [0.0, 1e308],
        [0.0, None],
        [math.nan, 0.0],
        [math.inf],
        [1.0, -math.inf],
        [None, math.nan],
    ]
    matrix_df = spark.createDataFrame(
        list(enumerate(vectors)), "customer_key bigint, features array<double>"
    )
    with pytest.raises(DataCheckError, match="^5 customers"):
        require_complete(matrix_df, col("features"), len(vectors))

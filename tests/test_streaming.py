"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from ebbline.plans import features
from ebbline.sources.scratch import get_scratch_dir
from ebbline.sources.tables import read_table
from ebbline.sources.versions import VersionedFolder
from ebbline.streaming import feed, quality, results_sql, running_features, spells
from tests.support import assert_same_rows, make_dirty_activity, run_sql, write_table


@contextmanager
def fail_after_writes(num_writes):
    """Fail the stream right after `num_writes` table writes, before Spark commits the micro-batch."""
    original_publish = VersionedFolder.publish
    write_counter = count(1)

    def publish_then_fail(folder, manifest):
        original_publish(folder, manifest)
        if next(write_counter) == num_writes:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(VersionedFolder, "publish", publish_then_fail)
        yield


@pytest.mark.parametrize(
    ("job", "statement", "publications"),
    [
        pytest.param(
            feed.stream_feed_upsert,
            results_sql.CURRENT_FEED_ROWS,
            3,
            id="feed, between its tables",
        ),
        pytest.param(
            feed.stream_feed_upsert,
            results_sql.CURRENT_FEED_ROWS,
            4,
            id="feed, after both tables",
        ),
        pytest.param(
            running_features.stream_customer_features,
            results_sql.RUNNING_FEATURES,
            2,
            id="features",
        ),
        pytest.param(
            spells.stream_churn_spells, results_sql.CHURN_SPELLS, 2, id="spells"
        ),
        pytest.param(
            quality.stream_score_quality,
            results_sql.DAILY_SCORE_QUALITY,
            2,
            id="quality",
        ),
    ],
)
def test_failed_stream_resumes_without_data_loss_or_duplicates(
    spark, messy_dir, tmp_path, job, statement, publications
):
    with fail_after_writes(publications):
        job(spark, messy_dir, tmp_path, files_per_batch=1)
    assert_same_rows(
        job(spark, messy_dir, tmp_path, files_per_batch=1).toArrow(),
        run_sql(messy_dir, statement),
    )


def test_incremental_run_processes_only_new_files(spark, tmp_path):
    rows = make_dirty_activity(8, 300, range(10, 60))
    for part_name, new_rows in {"first": rows[:200], "late": rows[200:]}.items():
        write_table(tmp_path, "activity", new_rows, part_name)
        result_df = spells.stream_churn_spells(spark, tmp_path, tmp_path / "stream")
        assert_same_rows(
            result_df.toArrow(), run_sql(tmp_path, results_sql.CHURN_SPELLS)
        )


def test_dates_use_utc_regardless_of_session_time_zone(
    spark, messy_dir, session_settings
):
    session_settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    result_df = quality.stream_score_quality(spark, messy_dir)
    assert_same_rows(
        result_df.toArrow(), run_sql(messy_dir, results_sql.DAILY_SCORE_QUALITY)
    )


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        pytest.param(
            feed.stream_feed_upsert,
            results_sql.CURRENT_FEED_ROWS,
            "activity_feed",
            id="feed",
        ),
        pytest.param(
            running_features.stream_customer_features,
            results_sql.RUNNING_FEATURES,
            "activity",
            id="totals",
        ),
        pytest.param(
            spells.stream_churn_spells,
            results_sql.CHURN_SPELLS,
            "activity",
            id="spells",
        ),
        pytest.param(
            quality.stream_score_quality,
            results_sql.DAILY_SCORE_QUALITY,
            "score_log",
            id="quality",
        ),
    ],
)
def test_stream_handles_empty_source_and_cleans_up_scratch_files(
    spark, messy_dir, tmp_path, job, statement, table
):
    (source_dir := tmp_path / f"{table}.parquet").mkdir()
    expected = run_sql(messy_dir, statement)
    assert_same_rows(job(spark, tmp_path, tmp_path / "stream").toArrow(), expected[:0])

    for file in Path(messy_dir, source_dir.name).iterdir():
        (source_dir / file.name).write_bytes(file.read_bytes())
    paths_before = set(Path(get_scratch_dir(spark)).iterdir())
    assert_same_rows(job(spark, tmp_path, tmp_path / "stream").toArrow(), expected)
    assert set(Path(get_scratch_dir(spark)).iterdir()) == paths_before


def test_variance_overflow_returns_null_in_batch_and_stream(spark, tmp_path):
    base_row = {"customer_key": 1, "transaction_date": date(2019, 1, 1)}
    write_table(
        tmp_path,
        "activity",
        [base_row | {"row_id": sign, "bet_amount": sign * 1e200} for sign in (-1, 1)],
    )
    for job in (features.activity_variances, running_features.stream_customer_features):
        assert [row.bet_amount_var for row in job(spark, tmp_path).collect()] == [None]

import os
from pathlib import Path

import pytest

from ebbline.operators import history, lookup, quantiles
from ebbline.session import build_session
from tests import support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "8g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Directory of tables with about two thousand customers, enough to train models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def raw_files(data_dir, tmp_path_factory):
    """Directory of raw CSV exports for about three thousand customers."""
    output_dir = tmp_path_factory.mktemp("files")
    query = "SELECT file_id, string_agg(line_text, chr(10) ORDER BY line_no) AS text FROM export_lines GROUP BY 1"
    for row in support.run_sql(Path(data_dir).with_name("sf0.1"), query).to_pylist():
        (output_dir / f"{row['file_id']:04d}.csv").write_text(
            row["text"], encoding="utf-8"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Directory of synthetic tables with many data quality issues, each split across several files."""
    output_dir = tmp_path_factory.mktemp("messy")
    activity = support.make_dirty_activity(1, 2400, range(10, 410))
    lines = [
        {"file_id": file_id, "line_no": 3 * line_no + file_id, "line_text": text}
        for file_id, file_lines in enumerate(support.make_corrupt_files())
        for line_no, text in enumerate(file_lines)
    ]
    tables = {
        "activity": activity,
        "scoring_activity": [
            row | {"segment": "unseen"} if row["customer_key"] == 1000 else row
            for row in support.make_dirty_activity(2, 400, range(1000, 1080))
        ],
        "activity_feed": support.make_dirty_feed(3, activity, 900),
        "score_log": support.make_dirty_score_log(4, 2000, range(0, 430)),
        "export_lines": lines,
    }
    for name, rows in tables.items():
        for part in range(3):
            support.write_table(output_dir, name, rows[part::3], f"part-{part}")
    return str(output_dir)


@pytest.fixture
def session_settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)

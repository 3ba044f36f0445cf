import gzip
from pathlib import Path

import pytest
from ebbline.sources.text_files import read_lines
from tests.support import make_corrupt_files


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, session_settings
):
    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "long.csv": [f"line {n}" * (n % 4) for n in range(600)],
        "short.csv": ["only"],
        "other.csv": ["a", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    actual = [
        (Path(row.file_id).name, row.line_no, row.line_text)
        for row in read_lines(spark, tmp_path).collect()
    ]
    assert sorted(actual) == sorted(
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    )

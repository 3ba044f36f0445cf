"""Tests that output writes are atomic, recover from interruptions, and preserve existing data."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ebbline.errors import NotFittedError
from ebbline.session import create_small_df
from ebbline.sources.paths import HadoopPath
from ebbline.sources.predictions import publish_predictions, read_predictions
from ebbline.sources.reports import read_report_table, write_report
from ebbline.sources.scratch import (
    broadcast,
    checkpoint,
    materialise,
    scratch_scope,
    get_scratch_dir,
)
from ebbline.sources.snapshot_table import read_snapshots, replace_snapshots
from ebbline.sources.state import resolve_state_dir, new_state_version
from ebbline.sources.versions import VersionedFolder


def make_id_value_df(spark, values):
    return create_small_df(spark, values.items(), "id int, value string")


def inject_failure(df):
    return df.filter(raise_error("stopped").isNull())


def test_versions_increment_and_old_versions_remain_readable(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    for version in range(1, 11):
        assert folder.version() == version - 1
        folder.publish({"made": version})
    assert (folder.manifest(), folder.manifest(3)) == ({"made": 10}, {"made": 3})


def test_partially_written_state_is_not_published(spark, tmp_path):
    def simulate_interrupted_save():
        with pytest.raises(InterruptedError), new_state_version(
            spark, tmp_path
        ) as state_dir:
            (state_dir / "piece.json").write_json("half")
            raise InterruptedError

    simulate_interrupted_save()
    with pytest.raises(NotFittedError):
        resolve_state_dir(spark, tmp_path)
    with new_state_version(spark, tmp_path) as state_dir:
        (state_dir / "piece.json").write_json("whole")
    simulate_interrupted_save()
    assert (resolve_state_dir(spark, tmp_path) / "piece.json").read_json() == "whole"


def test_publish_overwrites_only_previous_predictions(spark, tmp_path):
    def make_predictions_df(values):
        return create_small_df(
            spark, values.items(), "customer_key bigint, is_churner boolean"
        ).repartition(2)

    output_dir = tmp_path / "not" / "there"
    publish_predictions(make_predictions_df({1: True, 2: True, 3: True}), output_dir)
    (output_dir / "notes.txt").write_text("keep me")
    publish_predictions(make_predictions_df({1: False, 4: True}), output_dir)
    with pytest.raises(PySparkException):
        publish_predictions(inject_failure(make_predictions_df({5: True})), output_dir)

    lines_per_file = [
        path.read_text().splitlines()
        for path in (output_dir / "predictions").glob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {"customer_key;is_churner"}
    assert sorted(line for lines in lines_per_file for line in lines[1:]) == [
        "1;False",
        "4;True",
    ]
    assert sorted(read_predictions(spark, output_dir).collect()) == [
        (1, False),
        (4, True),
    ]
    assert (output_dir / "notes.txt").exists()


def test_failure_between_renames_keeps_previous_predictions_readable(
    spark, tmp_path, monkeypatch
):
    def publish(key):
        publish_predictions(
            create_small_df(
                spark, [(key, True)], "customer_key bigint, is_churner boolean"
            ),
            tmp_path,
        )

    def fail_on_final_rename(path, target, rename=HadoopPath.rename):
        if target.location.endswith("predictions"):
            raise InterruptedError
        rename(path, target)

    publish(1)
    publish(2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "rename", fail_on_final_rename)
        publish(3)
    assert read_predictions(spark, tmp_path).collect() == [(2, True)]
    publish(4)
    assert read_predictions(spark, tmp_path).collect() == [(4, True)]


def test_reprocessing_cutoff_overwrites_only_its_snapshot(spark, tmp_path):
    april, may, june = (date(2019, month, 27) for month in (4, 5, 6))
    schema = "cutoff date, customer_key bigint"
    replace_snapshots(
        create_small_df(spark, [(april, 1), (may, 1), (june, 1)], schema),
        [april, may, june],
        tmp_path,
    )
    replace_snapshots(
        create_small_df(spark, [(june, 2)], schema), [may, june], tmp_path
    )
    assert sorted(read_snapshots(spark, tmp_path).collect()) == [(april, 1), (june, 2)]


def test_report_overwrite_is_atomic_across_tables(spark, tmp_path):
    write_report(spark, tmp_path, {"first": make_id_value_df(spark, {1: "old"})})
    with pytest.raises(PySparkException):
        write_report(
            spark,
            tmp_path,
            {
                "first": make_id_value_df(spark, {1: "new"}),
                "second": inject_failure(make_id_value_df(spark, {2: "x"})),
            },
        )
    assert read_report_table(spark, tmp_path, "first").collect() == [(1, "old")]


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_resources(spark):
    outer_df = materialise(spark.range(3))
    paths_before = set(Path(get_scratch_dir(spark)).rglob("*"))
    with scratch_scope():
        assert materialise(checkpoint(outer_df)).count() == 3
        broadcast_var = broadcast(spark, [1, 2, 3])
    assert (
        set(Path(get_scratch_dir(spark)).rglob("*")) == paths_before
        and not broadcast_var._jbroadcast.isValid()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))

import zlib
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit

from ebbline.llm import jobs
from ebbline.llm.sharding import (
    Shard,
    build_uniform_layout,
    assign_shards,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    collect_sorted_rows,
    read_input_table,
)

NUM_KEYS = 24_000


def collect_shard_assignments(spark, *layouts):
    columns = (
        shard_for_key(col("id"), layout).alias(f"layout_{n}")
        for n, layout in enumerate(layouts)
    )
    return spark.range(NUM_KEYS).select(*columns).toPandas().to_numpy().T


def assert_proportional_to_weights(shards, weights):
    expected = NUM_KEYS * np.array(weights) / sum(weights)
    assert (abs(np.bincount(shards) - expected) <= 4 * np.sqrt(expected)).all()


def assert_contiguous_slots(sharded):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded.groupby("shard").slot
    )


@pytest.mark.parametrize("shards", [1, 5, 24, 47])
def test_adding_shard_rebalances_keys_only_to_new_shard(spark, shards):
    before, after = collect_shard_assignments(
        spark, build_uniform_layout(shards), build_uniform_layout(shards + 1)
    )
    assert set(after[before != after]) == {shards}
    assert_proportional_to_weights(before, [1] * shards)
    assert_proportional_to_weights(after, [1] * (shards + 1))


def test_reweighting_moves_keys_only_to_subtrees_with_increased_weight(spark):
    layout = build_uniform_layout(24, regions=2, racks=3, places=4)
    reweighted = [replace(layout[0], weight=5.0), *layout[1:]]
    before, after, reordered = collect_shard_assignments(
        spark, layout, reweighted, reweighted[::-1]
    )
    assert_proportional_to_weights(after, [shard.weight for shard in reweighted])
    assert np.array_equal(after, reordered)
    paths = [(shard.region, shard.rack, shard.number) for shard in layout]
    for old, new in set(
        zip(before[before != after], after[before != after], strict=True)
    ):
        depth = next(
            level for level in range(3) if paths[old][level] != paths[new][level]
        )
        assert paths[new][: depth + 1] == paths[0][: depth + 1]


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b", 0.0)], [Shard(0, "a", "b"), Shard(0, "a", "c")]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)


def test_shards_and_writes_all_edge_case_rows(
    odd_docs, no_docs, tmp_path, without_broadcasts
):
    sharded = assign_shards(odd_docs, build_uniform_layout(3))
    assert_native_plan(sharded)
    assert collect_sorted_rows(sharded, "doc_id", "text") == sorted(
        EDGE_CASE_ROWS, key=repr
    )
    write_shards(sharded, str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards").to_pandas().astype({"shard": int})
    assert len(written) == len(EDGE_CASE_ROWS) and set(written["count"]) == {"theirs"}
    assert written.groupby("doc_id").shard.nunique().max() == 1
    assert_contiguous_slots(written)
    assert assign_shards(no_docs, build_uniform_layout(3)).isEmpty()


def test_skewed_key_is_colocated_and_slots_are_independent_of_partitioning(spark):
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), greatest("id", lit(1000)).alias("source")
    )
    sharded, repartitioned = (
        assign_shards(df, build_uniform_layout(4), "source")
        for df in (docs, docs.repartition(5))
    )
    assert collect_sorted_rows(sharded) == collect_sorted_rows(repartitioned)
    assert sharded.where("source = 1000").select("shard").distinct().count() == 1
    assert_contiguous_slots(sharded.toPandas())


def test_document_shards_job_produces_valid_assignments(spark, data_dir):
    sharded = (
        jobs.document_shards(spark, data_dir)
        .toPandas()
        .merge(read_input_table(data_dir), validate="1:1")
    )
    encoded = sharded.text.str.encode("utf-8")
    assert len(sharded) == 1000 and set(sharded.shard) == set(range(24))
    assert sharded["size"].equals(encoded.map(len) + 8) and sharded.text_crc32.equals(
        encoded.map(zlib.crc32)
    )
    assert set(sharded.grown_shard[sharded.grown_shard != sharded.shard]) == {24}
    assert_contiguous_slots(sharded)

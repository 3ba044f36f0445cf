"""Stable shard assignment by hierarchical weighted rendezvous hashing, using only DataFrame functions.

A key is routed from the root through a region and a rack to a shard. At each level, every child gets an exponential
draw derived from a hash of the key and the child's name, with its weight as the rate. The child with the smallest
draw is selected (the "straw" bucket of Weil et al., "CRUSH", 2006). There are two ways to change a layout:

* Changing a weight, or adding a shard to the tree, moves rows only into or out of the subtrees whose weights change.
* A shard may be reserved but not yet in service. A key that maps to it is retried with new draws. Activating it
  therefore moves rows only into that shard, taking a proportional share from each of the others.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    from_json,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from ebbline.llm.frames import broadcast_if_small, let, temp_column_name
from ebbline.sources.scratch import materialise

MAX_PLACEMENT_ATTEMPTS = 16
SLICES_PER_PARTITION = 8
_CHILD_SCHEMA = "struct<number: int, name: string, weight: double>"


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


def build_uniform_layout(
    n_active: int, regions: int = 3, racks: int = 4, places: int = 4
) -> list[Shard]:
    """Build a layout with ``places`` equal-weight shards per rack and ``n_active`` in service, spread across racks."""
    if not 0 < n_active <= regions * racks * places:
        raise ValueError(f"this tree holds from 1 to {regions * racks * places} shards")
    return [
        Shard(number, f"region-{region}", f"rack-{rack}", in_service=number < n_active)
        for number, (_, rack, region) in enumerate(
            product(range(places), range(racks), range(regions))
        )
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are hashed as strings, so 7 and "7" match; null is a valid key."""
    shard_numbers = [shard.number for shard in layout]
    if len(set(shard_numbers)) < len(shard_numbers) or not all(
        0 < shard.weight < math.inf for shard in layout
    ):
        raise ValueError("shards need different numbers and positive weights")
    if not any(shard.in_service for shard in layout):
        raise ValueError("no shard is in service")
    levels = [
        from_json(lit(json.dumps(level)), f"array<array<{_CHILD_SCHEMA}>>")
        for level in _build_hierarchy_levels(layout)
    ]
    active_shards = from_json(
        lit(json.dumps([_leaf_node(s) for s in layout if s.in_service])),
        f"array<{_CHILD_SCHEMA}>",
    )

    def select_shard(key_hash: Column) -> Column:
        def traverse_tree(attempt: Column) -> Column:
            node = lit(0)
            for children in levels:
                node = _select_weighted_child(children[node], key_hash, attempt)
            return node

        attempts = sequence(lit(1), lit(MAX_PLACEMENT_ATTEMPTS))
        selected = aggregate(
            attempts,
            lit(None).cast("int"),
            lambda acc, n: coalesce(acc, traverse_tree(n)),
        )
        return coalesce(
            selected, _select_weighted_child(active_shards, key_hash, lit(0))
        )

    return let(xxhash64(key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add or replace ``shard``, derived from ``key``, and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of ``id_column``, which randomises each shard's order for training. They are numbered
    per hash slice, so neither a whole shard nor a skewed key goes through a single task. Every row is assigned,
    regardless of its other columns. Rows with the same key, including null, share a shard; if they also share an id,
    they get adjacent slots in a non-deterministic order.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = max(1, (SLICES_PER_PARTITION * n_partitions).bit_length() - 2)
    hash_col = temp_column_name()
    slice_col = temp_column_name()
    offset_col = temp_column_name()
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(col(key), layout),
            hash_col: xxhash64(id_column, lit("slot")),
        }
    )
    sharded_df = sharded_df.withColumn(slice_col, shiftright(hash_col, 64 - slice_bits))

    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(slice_col)
    ) - col("count")
    offsets_df = materialise(
        sharded_df.groupBy("shard", slice_col)
        .count()
        .select("shard", slice_col, slice_offset.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", slice_col).orderBy(hash_col, id_column)
    )
    joined_df = sharded_df.join(
        broadcast_if_small(offsets_df), ["shard", slice_col], "left"
    )
    return joined_df.withColumn("slot", col(offset_col) + row_number - 1).drop(
        hash_col, slice_col, offset_col
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write rows as Parquet to a new directory, partitioned by shard. Each file holds a sorted range of slots."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _select_weighted_child(
    children: Column, key_hash: Column, attempt: Column
) -> Column:
    def draw_exponential(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, attempt, child["name"]), 11) + 1
        ) / 2.0**53
        return struct(
            (-log(uniform) / child["weight"]).alias("time"),
            child["number"].alias("number"),
        )

    return array_min(transform(children, draw_exponential))["number"]


def _leaf_node(shard: Shard) -> dict:
    return {
        "number": shard.number if shard.in_service else None,
        "name": str(shard.number),
        "weight": shard.weight,
    }


def _build_hierarchy_levels(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return each node's children at the root, region and rack levels. A non-leaf's number indexes the next level."""
    tree: dict[str, dict[str, list[Shard]]] = {}
    for shard in layout:
        tree.setdefault(shard.region, {}).setdefault(shard.rack, []).append(shard)
    regions, racks = [], []

    def add_node(
        level: list[list[dict]], path: list[str], children: list[dict]
    ) -> dict:
        level.append(children)
        return {
            "number": len(level) - 1,
            "name": json.dumps(path),
            "weight": math.fsum(c["weight"] for c in children),
        }

    root = [
        add_node(
            regions,
            [region],
            [
                add_node(racks, [region, rack], [*map(_leaf_node, shards)])
                for rack, shards in shards_by_rack.items()
            ],
        )
        for region, shards_by_rack in tree.items()
    ]
    return [[root], regions, racks]

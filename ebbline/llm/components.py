"""Connected components of an edge list, using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, least, when

from ebbline.llm.frames import materialise_compacted, is_broadcastable
from ebbline.sources.scratch import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given a materialised edge list, return ``(node, root)`` for every id except the smallest in each component.

    Each iteration hooks every node to its smallest neighbour and redirects its other edges there, roughly halving
    path lengths. The edges of a high-degree node are never collected into a list: they only feed a min aggregate
    and a join.
    """
    edges = input_edges.select(*_orient_edge(*input_edges.columns)).filter(
        col("node") != col("root")
    )
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        parents = (
            broadcast(parents) if is_broadcastable(edges) else materialise(parents)
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "beyond"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        updated_edges = joined.select(
            *_orient_edge(
                when(is_parent_edge, col("node")).otherwise(col("parent")),
                coalesce("beyond", "root"),
            ),
            (~is_parent_edge | col("beyond").isNotNull()).alias("changed"),
        ).filter(col("node") != col("root"))
        updated_edges = materialise_compacted(
            updated_edges.groupBy("node", "root").agg(
                F.max("changed").alias("changed")
            ),
            edges,
        )
        edges = updated_edges.drop("changed")
        if updated_edges.filter("changed").isEmpty():
            return edges


def _orient_edge(src: str | Column, dst: str | Column) -> tuple[Column, Column]:
    return greatest(src, dst).alias("node"), least(src, dst).alias("root")

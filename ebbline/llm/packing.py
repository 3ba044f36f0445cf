"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its pieces' squared
lengths. Pieces are placed longest first. Each goes to the sequence that satisfies all three limits and leaves the
smallest weighted residual norm (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ebbline.llm.frames import broadcast_if_small
from ebbline.sources.scratch import materialise

POOL_PIECES = 8192


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the penalty weights for the unused fraction of each.

    ``attention`` defaults to the cost of one piece that fills the sequence.
    """

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces in the given order and return their zero-based sequence indices and offsets."""
    if (
        len(lengths)
        and not 0 <= lengths.min() <= lengths.max() <= capacity.longest_piece
    ):
        raise ValueError(f"pieces must have from 0 to {capacity.longest_piece} tokens")
    limits = np.array(capacity.limits)
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    residuals = np.tile(limits[:, None], len(lengths))
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_sequences = 0
    for piece, demand in enumerate(demands):
        target = n_sequences
        (candidates,) = (residuals[0, :n_sequences] >= demand[0]).nonzero()
        if len(candidates):
            remaining = residuals[:, candidates] - demand[:, None]
            norms = np.where(
                (remaining >= 0).all(axis=0),
                weights @ np.square(remaining, dtype=float),
                np.inf,
            )
            if norms[best := norms.argmin()] < np.inf:
                target = candidates[best]
        n_sequences += target == n_sequences
        sequences[piece], offsets[piece] = (
            target,
            capacity.tokens - residuals[0, target],
        )
        residuals[:, target] -= demand
    return sequences, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``(doc_id, piece, length)`` row.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, which are packed independently. Each pool follows
    the corpus's length distribution, so this costs about one partially filled sequence per pool. Ties are broken by
    ``doc_id`` and ``piece``.

    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows and
    null ids are all packed, and a null length is treated as 0. A piece too long for a sequence raises an error.
    """
    pieces = pieces.drop("sequence_id", "offset").select(struct("*").alias("given"))
    indexed_pieces = materialise(
        pieces.withColumn("row", monotonically_increasing_id())
    )
    n_pools = max(1, round(indexed_pieces.count() / pool_pieces))
    pooled = indexed_pieces.withColumn(
        "pool", pmod(xxhash64("given.doc_id", "given.piece"), lit(n_pools))
    )

    # Only duplicate ids can skew a pool. Split skewed pools by salting with the materialised row id.
    split_counts = pooled.groupBy("pool").agg(
        ceil(count("*") / pool_pieces).alias("parts")
    )
    skewed_pools = broadcast_if_small(
        materialise(split_counts.filter(col("parts") > 2))
    )
    salt = coalesce(pmod(xxhash64("row"), col("parts")), lit(0))
    # Pools are few and large, so assign them to tasks round-robin; hashing would give some tasks several times as many.
    n_tasks = int(indexed_pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task = ((col("pool") + salt) % n_tasks).cast("int").alias("task")
    pooled = pooled.join(skewed_pools, "pool", "left").select(
        "given", task, (col("pool") + n_pools * salt).alias("pool")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pool["given"])
        order = pc.sort_indices(
            rows,
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")],
        )
        sequences, offsets = pack_best_fit(
            rows["length"].take(order).fill_null(0).to_numpy().astype(np.int64),
            capacity,
        )
        inverse_order = np.argsort(order)
        base_id = pool["pool"][0].as_py() << 32
        return pa.table(
            {
                "given": pool["given"],
                "sequence_id": base_id + sequences[inverse_order],
                "offset": offsets[inverse_order],
            }
        )

    schema = (
        indexed_pieces.select("given")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    pools = pooled.repartitionById(n_tasks, "task").groupBy("task", "pool")
    return pools.applyInArrow(pack_pool, schema).select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and ``pieces`` metadata for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
            ).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )

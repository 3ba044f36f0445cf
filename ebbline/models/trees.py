"""Random forests, extra trees and boosted trees, stored as tables of nodes.

MLlib has no extra trees, its boosting gives the first tree full weight regardless of the learning rate, and it runs
one job per tree level. This module parallelises over trees instead of rows: the bounded training sample is
broadcast once, and each task trains complete trees on it. The trees of a boosted model depend on each other, so
they share a task. All models in a call are trained in one job without a shuffle, which keeps cross-validation and
hyperparameter search affordable. Scoring scales to any number of customers. Small models are broadcast. Large ones
never pass through the driver: they are compressed and shuffled to size-bounded blocks of customers.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ebbline.errors import DataCheckError
from ebbline.models import tree_tasks as tasks
from ebbline.models.examples import Candidate, Examples
from ebbline.models.nodes import MAX_ROWS, NODE_IDS_PER_TREE
from ebbline.models.settings import BoostedTrees, Forest, parse_settings
from ebbline.sources.paths import HadoopPath
from ebbline.sources.scratch import broadcast, materialise
from ebbline.sources.state import require_artifact

# Broadcast threshold, as a total node count. Each node takes 24 bytes.
GROVE_NODES = 500_000
# Above the threshold, each task holds a block of up to about BLOCK_VALUES feature values. Blocks with fewer than
# LEAST_BLOCK_ROWS rows do not justify the cost of replicating the trees.
BLOCK_VALUES, LEAST_BLOCK_ROWS = 8_000_000, 3_000
# Target cost per task and fixed overhead per tree level, with cost measured in rows times levels.
TASK_WORK, LEVEL_WORK = 200_000_000, 5_000


@dataclass(frozen=True)
class TreeModels:
    """Tree models trained together, each identified by its index in ``candidates``."""

    candidates: Sequence[Candidate]
    nodes: DataFrame

    @classmethod
    def grow(cls, examples: Examples, candidates: Sequence[Candidate]) -> TreeModels:
        if examples.size > MAX_ROWS:
            raise DataCheckError(
                f"trees are fitted on at most {MAX_ROWS} customers; lower max_examples"
            )
        for candidate in candidates:
            candidate.settings.check()
        spark = examples.rows.sparkSession
        assignments = _assign_tree_groups(
            examples, candidates, spark.sparkContext.defaultParallelism
        )
        fit = partial(tasks.fit_tree_groups, examples.shared, candidates, assignments)
        n_tasks = len(assignments)
        return cls(
            candidates,
            materialise(
                spark.range(0, n_tasks, 1, n_tasks).mapInArrow(fit, tasks.NODE_SCHEMA)
            ),
        )

    def with_held_out_fold(self) -> TreeModels:
        """Filter to models that have a held-out fold, preserving their indices."""
        model_indices = [
            model
            for model, candidate in enumerate(self.candidates)
            if candidate.held_out is not None
        ]
        return replace(self, nodes=self.nodes.filter(col("model").isin(model_indices)))

    def probabilities(
        self, rows: DataFrame, explained: bool = False, dropped: Sequence[str] = ()
    ) -> DataFrame:
        """Return each row once per ``model`` that scores it, with a ``probability`` and without ``dropped`` columns.

        If ``explained`` is set, forests also return their ``baseline`` and per-feature ``contributions``.
        """
        boosted = [
            i
            for i, candidate in enumerate(self.candidates)
            if isinstance(candidate.settings, BoostedTrees)
        ]
        n_trees, leaf_sum, root_sum = (col("sums")[i] for i in range(3))
        columns = {
            "probability": when(
                col("model").isin(boosted), 1 / (1 + exp(-leaf_sum))
            ).otherwise(leaf_sum / n_trees)
        }
        if explained:
            contributions = transform(
                F.slice("sums", 4, size("sums")), lambda total: total / n_trees
            )
            columns |= {"baseline": root_sum / n_trees, "contributions": contributions}
        if None not in (folds := {candidate.held_out for candidate in self.candidates}):
            rows = rows.filter(col("fold").isin(*folds))
        if "features" in dropped:
            # Trees compare in single precision, so downcast vectors that are not returned to halve their transfer size.
            rows = rows.withColumn("features", col("features").cast("array<float>"))
        scorer = tasks.Scorer(self.candidates, rows.drop(*dropped).columns, explained)
        return self._sums(rows, scorer).withColumns(columns).drop("sums")

    def importances(self) -> list[list[float]]:
        """Return each model's normalised impurity decrease per feature, or zeros if it has no splits."""
        gains = [np.zeros(len(candidate.features)) for candidate in self.candidates]
        splits = self.nodes.filter(col("feature") >= 0)
        for model, feature, gain in (
            splits.groupBy("model", "feature").sum("gain").collect()
        ):
            gains[model][feature] = gain
        return [(gain / (gain.sum() or 1)).tolist() for gain in gains]

    def _sums(self, rows: DataFrame, scorer: tasks.Scorer) -> DataFrame:
        """Return the pass-through columns with the ``model`` index and the ``sums`` over its trees."""
        schema = StructType(
            [
                *rows.select(*scorer.carried).schema,
                *StructType.fromDDL(tasks.SUM_SCHEMA),
            ]
        )
        scoring_nodes = self.nodes.select("model", *tasks.PATH_NODE_DTYPE.names)
        if self.nodes.count() > GROVE_NODES:
            packed_trees = scoring_nodes.mapInArrow(
                tasks.pack_trees, tasks.PACKED_TREE_SCHEMA
            )
            return self._blocks(rows, packed_trees).mapInArrow(scorer.by_block, schema)
        sorted_nodes = scoring_nodes.toArrow().sort_by(
            [("model", "ascending"), ("node", "ascending")]
        )
        packed_trees = [
            row
            for batch in tasks.pack_trees(sorted_nodes.to_batches())
            for row in batch.to_pylist()
        ]
        return rows.mapInArrow(
            partial(scorer.by_broadcast, broadcast(rows.sparkSession, packed_trees)),
            schema,
        )

    def _blocks(self, rows: DataFrame, packed_trees: DataFrame) -> DataFrame:
        """Build one partition per single-fold block: its rows first, then the packed trees that score them."""
        held_out = [candidate.held_out for candidate in self.candidates]
        fold = lit(0) if set(held_out) == {None} else col("fold")
        n_rows, folds = rows.agg(count("*"), collect_set(fold)).first()
        folds, n_features = sorted(folds) or [0], 1 + max(
            max(candidate.features) for candidate in self.candidates
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        min_blocks = math.ceil(n_rows * n_features / BLOCK_VALUES)
        target_blocks = max(
            min_blocks,
            min(cores * math.ceil(min_blocks / cores), n_rows // LEAST_BLOCK_ROWS),
            1,
        )
        blocks_per_fold = math.ceil(target_blocks / len(folds))
        n_blocks = blocks_per_fold * len(folds)

        def get_first_block(fold_col: Column) -> Column:
            return (array_position(lit(folds), fold_col) - 1) * blocks_per_fold

        start = get_first_block(
            get(
                from_json(lit(json.dumps(held_out)), "array<int>"),
                col("model").cast("int"),
            )
        )
        block_ids = coalesce(
            sequence(start, start + blocks_per_fold - 1),
            expr(f"sequence(0, {n_blocks - 1})"),
        )
        replicated_trees = packed_trees.withColumn("block", explode(block_ids)).filter(
            col("block") >= 0
        )
        return (
            rows.withColumn(
                "block",
                get_first_block(fold)
                + pmod(xxhash64("customer_key"), lit(blocks_per_fold)),
            )
            .unionByName(replicated_trees, allowMissingColumns=True)
            .repartitionById(n_blocks, col("block").cast("int"))
            .sortWithinPartitions(asc_nulls_first("model"), "tree")
        )


@dataclass(frozen=True)
class TreeModel:
    """A classifier backed by a single forest or boosted model."""

    trees: TreeModels

    @classmethod
    def fit(cls, examples: Examples, candidate: Candidate) -> TreeModel:
        return cls(TreeModels.grow(examples, [candidate]))

    def score(
        self, rows: DataFrame, output: str, dropped: Sequence[str] = ()
    ) -> DataFrame:
        scored = self.trees.probabilities(rows, dropped=dropped)
        return scored.select(
            *rows.drop(*dropped).columns, col("probability").alias(output)
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add a forest's ``probability``, decomposed into a ``baseline`` plus per-feature ``contributions``.

        At each split on a row's path, the change in churn rate from parent to child is attributed to the split feature.
        """
        return self.trees.probabilities(rows, explained=True).drop("model")

    def importances(self) -> list[float]:
        return self.trees.importances()[0]

    def write(self, folder: HadoopPath) -> None:
        (candidate,) = self.trees.candidates
        self.trees.nodes.write.parquet((folder / "nodes").location)
        (folder / "trees.json").write_json(
            candidate._asdict() | {"settings": candidate.settings.described()}
        )

    @classmethod
    def read(cls, folder: HadoopPath) -> TreeModel:
        metadata = require_artifact(folder, "trees.json").read_json()
        candidate = Candidate(
            parse_settings(metadata["settings"]),
            tuple(metadata["features"]),
            metadata["held_out"],
        )
        nodes = folder.spark.read.schema(tasks.NODE_SCHEMA).parquet(
            require_artifact(folder, "nodes").location
        )
        return cls(TreeModels([candidate], nodes))


def _assign_tree_groups(
    examples: Examples, candidates: Sequence[Candidate], cores: int
) -> list[list[tasks.TreeGroup]]:
    """Assign trees to tasks. Boosted models cannot be split, so they are scheduled first, by descending cost."""
    boosted, forests = [], []
    for model, candidate in enumerate(candidates):
        settings, rows = candidate.settings, examples.label_counts(candidate).total()
        depth = min(settings.max_depth, 2 * math.log2(2 + rows / settings.min_leaf))
        if isinstance(settings, Forest):
            tree_batches = batched(
                range(settings.trees), math.ceil(tasks.CHUNK_ROWS / examples.size)
            )
            forests += [
                (depth * (len(trees) * rows + LEVEL_WORK), model, trees)
                for trees in tree_batches
            ]
        else:
            boosted.append(
                (
                    depth * settings.trees * (rows + LEVEL_WORK),
                    model,
                    range(settings.trees),
                )
            )
    groups = sorted(boosted, reverse=True) + forests
    total_cost = sum(cost for cost, _, _ in groups)
    n_tasks = cores * math.ceil(total_cost / cores / TASK_WORK)
    assigned_cost = 0
    groups_by_task = defaultdict(list)
    for cost, model, trees in groups:
        groups_by_task[int((assigned_cost + cost / 2) / total_cost * n_tasks)].append(
            (model, trees)
        )
        assigned_cost += cost
    return list(groups_by_task.values())

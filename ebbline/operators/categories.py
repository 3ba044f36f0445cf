"""Rare-level merging and one-hot encoding of categorical features."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from ebbline.errors import DataCheckError
from ebbline.functions.vectors import one_hot_encode, string_array_literal
from ebbline.operators.lookup import skew_safe_join
from ebbline.rules import DEFAULT_RULES, RARE_LEVEL_THRESHOLD, ChurnRules
from ebbline.schema import CATEGORICAL_FEATURES
from ebbline.sources.paths import HadoopPath
from ebbline.sources.scratch import checkpoint
from ebbline.sources.state import require_artifact

# Minimum combined customer count for rare levels to be pooled into an "other" level.
MIN_POOL_CUSTOMERS = 50
POOL_SUFFIX = "_other"

LEVEL_OVERHEAD_BYTES = 64
LEVEL_MAP_SCHEMA = (
    "category string, level_name string, customers bigint, is_mode boolean, "
    "replacement string, merged_customers bigint"
)


def unpivot_categories(customers: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per customer and category, dropping null levels."""
    levels = customers.unpivot(
        list(id_columns), list(CATEGORICAL_FEATURES), "category", "level_name"
    )
    return levels.filter(col("level_name").isNotNull())


def level_counts(customers: DataFrame) -> DataFrame:
    """Count customers per category and level."""
    return (
        unpivot_categories(customers)
        .groupBy("category", "level_name")
        .agg(count("*").alias("customers"))
    )


def build_level_map(
    customers: DataFrame, rare_threshold: int = RARE_LEVEL_THRESHOLD
) -> DataFrame:
    """Map common levels to themselves and rare levels to "other", or to the mode if "other" would be too small."""
    level = col("level_name")
    customer_count = col("customers")
    is_rare = customer_count <= rare_threshold
    other_level = concat("category", lit(POOL_SUFFIX))
    counts = level_counts(customers)

    def customers_where(condition: Column) -> Column:
        return when(condition, customer_count).otherwise(0)

    category_stats = counts.groupBy("category").agg(
        min_by(level, struct(-customer_count, level)).alias("mode"),
        F.sum(customers_where(is_rare)).alias("rare"),
        F.max(customers_where(~is_rare)).alias("already_in_mode"),
        F.max(customers_where(~is_rare & (level == other_level))).alias(
            "already_in_pool"
        ),
    )
    is_pooled = col("rare") >= MIN_POOL_CUSTOMERS
    target_level = when(is_pooled, other_level).otherwise(col("mode"))
    target_count = col("rare") + when(is_pooled, col("already_in_pool")).otherwise(
        col("already_in_mode")
    )
    replacement = when(is_rare, target_level).otherwise(level)
    # The broadcast side has one row per category.
    return counts.join(broadcast(category_stats), "category").select(
        "category",
        level,
        customer_count,
        (level == col("mode")).alias("is_mode"),
        replacement.alias("replacement"),
        when(replacement == target_level, target_count)
        .otherwise(customer_count)
        .alias("merged_customers"),
    )


def find_unseen_levels(
    new_customers: DataFrame, training_customers: DataFrame
) -> DataFrame:
    """Return levels absent from the training data, with the fraction of new customers that have each."""
    unseen = level_counts(new_customers).join(
        level_counts(training_customers), ["category", "level_name"], "left_anti"
    )
    return unseen.withColumn(
        "customer_share", col("customers") / new_customers.agg(count("*")).scalar()
    )


@dataclass(frozen=True)
class Indicator:
    """A one-hot column and the number of training customers for which it is 1."""

    category: str
    level: str
    customers: int

    @property
    def name(self) -> str:
        return f"{self.category}_{self.level}"


@dataclass(frozen=True)
class RareLevelMerger:
    """Applies a fitted level map, kept as a DataFrame because it lists every rare level and grows with the data."""

    level_map: DataFrame
    level_map_bytes: int

    @classmethod
    def fit(
        cls, customers: DataFrame, rules: ChurnRules = DEFAULT_RULES
    ) -> RareLevelMerger:
        level_map = checkpoint(build_level_map(customers, rules.rare_customers))
        return cls(level_map, level_map.agg(_estimate_map_bytes()).first().bytes or 0)

    def merge_levels(self, customers: DataFrame) -> DataFrame:
        """Replace each customer's levels using the level map. Unmapped levels are left unchanged."""
        merged = customers
        for category in CATEGORICAL_FEATURES:
            replacements = self.level_map.filter(
                f"category = '{category}' AND level_name <> replacement"
            )
            replacements = replacements.selectExpr(
                f"level_name AS {category}", "replacement"
            )
            merged = skew_safe_join(
                merged, replacements, [category], self.level_map_bytes, "left"
            )
            merged = merged.withColumn(
                category, coalesce("replacement", category)
            ).drop("replacement")
        return merged.select(*customers.columns)

    def write(self, folder: HadoopPath) -> None:
        self.level_map.write.parquet((folder / "level_map").location)


@dataclass(frozen=True)
class CategoryEncoding(RareLevelMerger):
    """The level map and the ordered one-hot columns, which determine the width of the feature matrix."""

    indicators: tuple[Indicator, ...]

    @classmethod
    def fit(
        cls, customers: DataFrame, rules: ChurnRules = DEFAULT_RULES
    ) -> CategoryEncoding:
        level_map = checkpoint(build_level_map(customers, rules.rare_customers))
        grouped = level_map.groupBy("category", "replacement", "merged_customers")
        columns = grouped.agg(_estimate_map_bytes()).take(rules.max_indicators + 1)
        if len(columns) > rules.max_indicators:
            hint = "raise rare_customers or max_indicators"
            raise DataCheckError(
                f"over {rules.max_indicators} levels would each get a column; {hint}"
            )
        columns.sort(
            key=lambda column: (
                CATEGORICAL_FEATURES.index(column.category),
                column.replacement,
            )
        )
        indicators = tuple(
            Indicator(c.category, c.replacement, c.merged_customers) for c in columns
        )
        return cls(level_map, sum(column.bytes for column in columns), indicators)

    def levels(self, category: str) -> Column:
        """Return an array literal of the category's levels that have a one-hot column."""
        return string_array_literal(
            indicator.level
            for indicator in self.indicators
            if indicator.category == category
        )

    def one_hot(self) -> Column:
        """One-hot encode already merged levels into a single array. Null or unseen levels encode as zeros."""
        return concat(
            *(
                one_hot_encode(category, self.levels(category))
                for category in CATEGORICAL_FEATURES
            )
        )

    def hot_names(self) -> Column:
        """Return the names of the one-hot columns set to 1 for each customer. Levels must already be merged."""
        names = (
            when(
                array_contains(self.levels(category), col(category)),
                concat(lit(f"{category}_"), category),
            )
            for category in CATEGORICAL_FEATURES
        )
        return array_compact(array(*names))

    def write(self, folder: HadoopPath) -> None:
        super().write(folder)
        (folder / "one_hot_columns.json").write_json(
            {
                "level_map_bytes": self.level_map_bytes,
                "columns": {i.name: asdict(i) for i in self.indicators},
            }
        )

    @classmethod
    def read(cls, folder: HadoopPath) -> CategoryEncoding:
        level_map = folder.spark.read.schema(LEVEL_MAP_SCHEMA).parquet(
            require_artifact(folder, "level_map").location
        )
        metadata = require_artifact(folder, "one_hot_columns.json").read_json()
        return cls(
            level_map,
            metadata["level_map_bytes"],
            tuple(Indicator(**c) for c in metadata["columns"].values()),
        )


def _estimate_map_bytes() -> Column:
    return F.sum(
        octet_length("level_name") + octet_length("replacement") + LEVEL_OVERHEAD_BYTES
    ).alias("bytes")

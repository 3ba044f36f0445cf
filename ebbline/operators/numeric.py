"""Numeric feature statistics across customers: medians for imputation and ranges for scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, posexplode

from ebbline.functions.vectors import to_double_array
from ebbline.operators.quantiles import compute_exact_quantiles
from ebbline.schema import NUMERIC_FEATURES
from ebbline.sources.paths import HadoopPath
from ebbline.sources.state import require_artifact

SKETCH_RANK_ERROR = 0.0002


def compute_feature_quantiles(
    customers: DataFrame, parts: int
) -> dict[str, list[float]]:
    """Compute exact quantiles, including min and max, for each numeric feature with at least one value."""
    features = to_double_array(NUMERIC_FEATURES)
    return {
        NUMERIC_FEATURES[i]: values
        for i, values in compute_array_quantiles(customers, features, parts).items()
    }


def compute_array_quantiles(
    df: DataFrame, array: Column, parts: int
) -> dict[int, list[float]]:
    """Compute exact quantiles for each index of a fixed-length array, sharing scans across indices."""
    exploded = df.select(posexplode(array).alias("place", "value"))
    return dict(
        compute_exact_quantiles(exploded, ["place"], "value", parts)
        .select("place", "quantiles")
        .collect()
    )


def compute_approx_quantiles(
    customers: DataFrame, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Estimate quantiles for each numeric feature with at least one value, using tree-merged sketches in one scan."""
    estimates = customers.approxQuantile(
        list(NUMERIC_FEATURES), list(probabilities), SKETCH_RANK_ERROR
    )
    return {
        name: quantiles
        for name, quantiles in zip(NUMERIC_FEATURES, estimates, strict=True)
        if quantiles
    }


@dataclass(frozen=True)
class NumericProfile:
    """Median and range of each numeric feature. Features with no values default to zeros."""

    medians: dict[str, float]
    ranges: dict[str, Sequence[float]]

    @classmethod
    def fit(cls, customers: DataFrame) -> NumericProfile:
        # The median lies within the range, so imputation does not change the range.
        quantiles = dict.fromkeys(
            NUMERIC_FEATURES, (0.0, 0.0, 0.0)
        ) | compute_feature_quantiles(customers, parts=2)
        return cls(
            medians={name: median for name, (_, median, _) in quantiles.items()},
            ranges={name: [low, high] for name, (low, _, high) in quantiles.items()},
        )

    def filled(self, feature: str) -> Column:
        """Return the feature column with nulls replaced by its median."""
        return coalesce(feature, lit(self.medians[feature]))

    def fill(self, customers: DataFrame) -> DataFrame:
        """Impute nulls in every numeric feature with its median, which also casts each column to double."""
        return customers.withColumns(
            {name: self.filled(name) for name in NUMERIC_FEATURES}
        )

    def write(self, directory: HadoopPath) -> None:
        (directory / "medians.json").write_json(self.medians)
        (directory / "ranges.json").write_json(self.ranges)

    @classmethod
    def read(cls, directory: HadoopPath) -> NumericProfile:
        return cls(
            *(
                require_artifact(directory, name).read_json()
                for name in ("medians.json", "ranges.json")
            )
        )

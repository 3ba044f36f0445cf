"""Fitted preprocessing that transforms customer summaries into scaled feature vectors."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, concat, expr

from ebbline.functions.vectors import one_hot_array
from ebbline.operators.categories import CategoryEncoding
from ebbline.operators.numeric import NumericProfile
from ebbline.rules import ChurnRules
from ebbline.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ebbline.session import run_concurrently
from ebbline.sources.paths import HadoopPath
from ebbline.sources.state import resolve_state_dir, new_state_version, require_artifact


class Feature(NamedTuple):
    """Metadata for one element of the feature vector. One-hot features have no fill value."""

    name: str
    fill_value: float | None
    min_value: float
    max_value: float


@dataclass(frozen=True)
class Preprocessing:
    """Preprocessing state fitted on the training customers, and the rules used to fit it."""

    encoding: CategoryEncoding
    numeric: NumericProfile
    customers: int
    rules: ChurnRules

    @classmethod
    def fit(cls, customers: DataFrame, rules: ChurnRules) -> Preprocessing:
        tasks = [
            lambda: CategoryEncoding.fit(customers, rules),
            lambda: NumericProfile.fit(customers),
            customers.count,
        ]
        return cls(*run_concurrently(customers.sparkSession, tasks), rules)

    @property
    def features(self) -> list[Feature]:
        """The one-hot features followed by the numeric features, in vector order."""
        indicators = [
            Feature(
                indicator.name, None, float(indicator.customers == self.customers), 1.0
            )
            for indicator in self.encoding.indicators
        ]
        numeric = [
            Feature(name, self.numeric.medians[name], *self.numeric.ranges[name])
            for name in NUMERIC_FEATURES
        ]
        return indicators + numeric

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def transform(self, customers: DataFrame) -> DataFrame:
        """Merge rare levels and add ``features``."""
        return self.add_features(self.encoding.merge_levels(customers))

    def add_features(self, merged_df: DataFrame) -> DataFrame:
        """Add the encoded, imputed and scaled ``features`` vector. Rare levels must already be merged.

        Min-max scaling maps each training range to [0, 1], without clipping. A zero range uses a divisor of 1.
        """
        one_hot_arrays = []
        for category in CATEGORICAL_FEATURES:
            if indicators := [
                indicator
                for indicator in self.encoding.indicators
                if indicator.category == category
            ]:
                # A level shared by all customers is the only one in its category, and its training minimum is 1.
                low = float(indicators[0].customers == self.customers)
                position = array_position(self.encoding.levels(category), col(category))
                one_hot_arrays.append(
                    one_hot_array(len(indicators), position, 1 - low, 0 - low)
                )
        numeric = self.features[len(self.encoding.indicators) :]
        scaled = array(
            *(
                (self.numeric.filled(name) - low) / (high - low or 1)
                for name, _, low, high in numeric
            )
        )
        return merged_df.withColumn("features", concat(*one_hot_arrays, scaled))

    def one_hot_part(self) -> Column:
        """Return the scaled one-hot slice of ``features``."""
        return F.slice("features", 1, len(self.encoding.indicators)).alias("one_hot")

    def numeric_part(self) -> list[Column]:
        """Return the scaled numeric elements of ``features`` as named columns."""
        indexed_names = enumerate(NUMERIC_FEATURES, start=len(self.encoding.indicators))
        return [expr(f"features[{index}] AS {name}") for index, name in indexed_names]

    def write(self, directory: HadoopPath) -> None:
        self.encoding.write(directory)
        self.numeric.write(directory)
        rules = asdict(self.rules) | {"cutoff": self.rules.cutoff.isoformat()}
        (directory / "training.json").write_json(
            {"customers": self.customers, "rules": rules}
        )

    @classmethod
    def read(cls, directory: HadoopPath) -> Preprocessing:
        metadata = require_artifact(directory, "training.json").read_json()
        rules = ChurnRules(
            **metadata["rules"]
            | {"cutoff": date.fromisoformat(metadata["rules"]["cutoff"])}
        )
        return cls(
            CategoryEncoding.read(directory),
            NumericProfile.read(directory),
            metadata["customers"],
            rules,
        )

    def save(self, spark: SparkSession, state_dir: str) -> None:
        """Atomically replace the saved state in ``state_dir``."""
        with new_state_version(spark, state_dir) as version_dir:
            self.write(version_dir)

    @classmethod
    def load(cls, spark: SparkSession, state_dir: str) -> Preprocessing:
        """Load saved state without the training data. Raises ``NotFittedError`` if an artifact is missing."""
        return cls.read(resolve_state_dir(spark, state_dir))

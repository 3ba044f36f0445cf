"""Fit any model family from its settings and save it with its preprocessing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from ebbline.errors import NotFittedError
from ebbline.functions.vectors import string_array_literal
from ebbline.models.examples import Candidate, Examples, cache_examples
from ebbline.models.logistic import LogisticModel
from ebbline.models.settings import Forest, ModelSettings, parse_settings
from ebbline.models.trees import TreeModel
from ebbline.operators.matrix import FeatureMatrix, build_scoring_matrix
from ebbline.operators.preprocessing import Preprocessing
from ebbline.rules import CAMPAIGN_THRESHOLD
from ebbline.session import run_concurrently
from ebbline.sources.paths import HadoopPath
from ebbline.sources.state import (
    resolve_state_dir,
    new_state_version,
    require_artifact,
    read_state_manifest,
)

CLASSIFIERS = {"lr": LogisticModel, "gb": TreeModel, "rf": TreeModel, "etf": TreeModel}


class Classifier(Protocol):
    """A fitted model of any family."""

    def score(
        self, rows: DataFrame, output: str, dropped: Sequence[str] = ()
    ) -> DataFrame:
        """Add the churn probability to rows with ``customer_key`` and ``features``, and remove the ``dropped`` columns."""

    def importances(self) -> list[float]:
        """Return the importance of each input feature."""

    def write(self, directory: HadoopPath) -> None:
        """Write the model to an empty directory, to be loaded by its class's ``read`` method."""


def fit_classifier(examples: Examples, candidate: Candidate) -> Classifier:
    return CLASSIFIERS[candidate.settings.family].fit(examples, candidate)


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier and the preprocessing it needs for prediction."""

    settings: ModelSettings
    preprocessing: Preprocessing
    classifier: Classifier

    def score(self, matrix: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``customer_key``, the ``passthrough_cols`` and ``p_churn`` for each matrix row."""
        features_df = matrix.select("customer_key", *passthrough_cols, "features")
        return self.classifier.score(features_df, "p_churn", dropped=["features"])

    def predict(
        self,
        activity: DataFrame,
        threshold: float = CAMPAIGN_THRESHOLD,
        as_of: date | None = None,
    ) -> DataFrame:
        """Score every customer in ``activity`` on their full history, and flag those above the threshold."""
        matrix = build_scoring_matrix(activity, self.preprocessing, as_of)
        return flag_churners(
            self.score(matrix, "transaction_count", "last_date"), threshold
        )

    def explain(self, activity: DataFrame, as_of: date | None = None) -> DataFrame:
        """Return each feature's contribution to each customer's probability, relative to the baseline. Forests only."""
        if not isinstance(self.settings, Forest):
            raise ValueError(
                f"only forests explain their probabilities, and this model is {self.settings.family}"
            )
        matrix = build_scoring_matrix(activity, self.preprocessing, as_of).select(
            "customer_key", "features"
        )
        feature_contributions = arrays_zip(
            string_array_literal(self.preprocessing.feature_names),
            "features",
            "contributions",
        )
        return self.classifier.explain(matrix).select(
            "customer_key",
            inline(feature_contributions).alias(
                "feature", "feature_value", "contribution"
            ),
            "baseline",
            col("probability").alias("p_churn"),
        )

    def save(self, spark: SparkSession, state_dir: str, serve: bool = True) -> int:
        """Atomically save a new model version and return its number. By default, it becomes the serving version."""
        with new_state_version(spark, state_dir, serve) as version_dir:
            (version_dir / "classifier/settings.json").write_json(
                self.settings.described()
            )
            writes = [
                partial(self.preprocessing.write, version_dir),
                partial(self.classifier.write, version_dir / "classifier"),
            ]
            run_concurrently(spark, writes)
        return len(read_state_manifest(spark, state_dir)["versions"])

    @classmethod
    def load(
        cls, spark: SparkSession, state_dir: str, version: int | None = None
    ) -> ChurnModel:
        """Load a saved model, by default the serving version. Raises ``NotFittedError`` if any artifact is missing."""
        version_dir = resolve_state_dir(spark, state_dir, version)
        classifier_dir = require_artifact(version_dir, "classifier")
        settings = parse_settings(
            require_artifact(classifier_dir, "settings.json").read_json()
        )
        return cls(
            settings,
            Preprocessing.read(version_dir),
            CLASSIFIERS[settings.family].read(classifier_dir),
        )


def fit_models(
    matrix: FeatureMatrix, models: Mapping[str, ModelSettings]
) -> dict[str, ChurnModel]:
    """Fit the named models concurrently on the matrix's training rows."""
    preprocessing = matrix.preprocessing
    max_examples = matrix.preprocessing.rules.max_examples
    with cache_examples(
        matrix.training_rows, preprocessing.feature_names, max_examples=max_examples
    ) as examples:

        def fit(settings: ModelSettings) -> ChurnModel:
            classifier = fit_classifier(
                examples, Candidate(settings, examples.all_features)
            )
            return ChurnModel(settings, preprocessing, classifier)

        fitted_models = run_concurrently(
            matrix.rows.sparkSession,
            [partial(fit, settings) for settings in models.values()],
        )
    return dict(zip(models, fitted_models, strict=True))


def fit_model(matrix: FeatureMatrix, settings: ModelSettings) -> ChurnModel:
    """Fit one model on the matrix's training rows."""
    return fit_models(matrix, {settings.family: settings})[settings.family]


def is_fitted(spark: SparkSession, state_dir: str) -> bool:
    """Return whether ``state_dir`` contains a complete model that can be used for prediction."""
    try:
        require_artifact(resolve_state_dir(spark, state_dir), "classifier")
    except NotFittedError:
        return False
    return True


def flag_churners(
    scored_df: DataFrame, threshold: float = CAMPAIGN_THRESHOLD
) -> DataFrame:
    """Add ``is_churner``, true where ``p_churn`` is strictly above the threshold."""
    return scored_df.withColumn("is_churner", col("p_churn") > threshold)

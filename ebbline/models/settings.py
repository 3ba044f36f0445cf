"""Model families and their tuned hyperparameters."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

# Maximum supported tree depth, also used to represent unlimited depth.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class ModelSettings:
    """The settings needed to reproduce a fit on the same data."""

    family: ClassVar[str]

    def described(self) -> dict[str, Any]:
        """Return the model family and settings as a dict."""
        return {"family": self.family, **asdict(self)}

    def to_json(self) -> str:
        return json.dumps(self.described())


@dataclass(frozen=True)
class Logistic(ModelSettings):
    """Logistic regression with an intercept; ``balanced`` gives both classes the same total weight."""

    family: ClassVar[str] = "lr"
    l2_penalty: float = 0.0
    balanced: bool = True


@dataclass(frozen=True)
class TreeSettings(ModelSettings):
    """Common tree hyperparameters. If ``feature_share`` is None, each split considers sqrt(n_features) features.

    Splits use the best threshold between a feature's ``bins`` equal-frequency bins, or a random threshold
    if ``bins`` is None.
    """

    trees: int = 100
    feature_share: float | None = None
    min_leaf: int = 1
    max_depth: int = MAX_TREE_DEPTH
    bins: int | None = None
    seed: int = 0

    def check(self) -> None:
        if not self._in_range():
            raise ValueError(f"a setting is out of range in {self.to_json()}")

    def _in_range(self) -> bool:
        sizes_valid = (
            min(self.trees, self.min_leaf, self.max_depth) >= 1
            and self.max_depth <= MAX_TREE_DEPTH
        )
        return (
            sizes_valid
            and 0 < (self.feature_share or 1) <= 1
            and (self.bins is None or self.bins > 1)
        )


@dataclass(frozen=True)
class BoostedTrees(TreeSettings):
    """Gradient-boosted trees with log loss, each fitted on a ``row_share`` fraction of the customers."""

    family: ClassVar[str] = "gb"
    feature_share: float | None = 1.0
    bins: int | None = 65
    learning_rate: float = 0.1
    row_share: float = 1.0

    def _in_range(self) -> bool:
        return (
            super()._in_range()
            and 0 < self.learning_rate <= 1
            and 0 < self.row_share <= 1
        )


@dataclass(frozen=True)
class Forest(TreeSettings):
    """An ensemble that averages the predictions of its trees."""

    impurity: str = "gini"
    bootstrap: bool = True

    def _in_range(self) -> bool:
        return super()._in_range() and self.impurity in ("gini", "entropy")


@dataclass(frozen=True)
class RandomForest(Forest):
    """A random forest, which uses the best threshold at each split."""

    family: ClassVar[str] = "rf"
    bins: int | None = 33


@dataclass(frozen=True)
class ExtraTrees(Forest):
    """Extremely randomised trees, whose splits sample one threshold per feature (Geurts, Ernst and Wehenkel, 2006)."""

    family: ClassVar[str] = "etf"


FAMILIES = {
    settings_cls.family: settings_cls
    for settings_cls in (Logistic, BoostedTrees, RandomForest, ExtraTrees)
}

# Tuned models compared in the results study.
STUDY_MODELS = {
    "lr": Logistic(),
    "gb": BoostedTrees(
        trees=78,
        learning_rate=0.0263,
        row_share=0.754,
        feature_share=0.514,
        min_leaf=35,
        seed=1,
    ),
    "rf": RandomForest(trees=341, feature_share=0.467, min_leaf=3, max_depth=4, seed=4),
    "etf": ExtraTrees(trees=363, impurity="entropy", feature_share=0.916, min_leaf=4),
}
ENSEMBLE_MEMBERS = ("gb", "rf", "etf")

# Models available from the training entry point.
PRODUCTION_MODELS = {
    "lr": STUDY_MODELS["lr"],
    "gb": STUDY_MODELS["gb"],
    "etf": ExtraTrees(trees=363, impurity="entropy", feature_share=0.88, min_leaf=9),
}
DEFAULT_MODEL = "etf"

# Baselines for hyperparameter tuning.
UNTUNED_MODELS = {
    "lr": Logistic(),
    "rf": RandomForest(),
    "etf": ExtraTrees(bootstrap=False),
}


def get_production_settings(name: str) -> ModelSettings:
    """Return the settings of a production model, raising ``ValueError`` for any other name."""
    if name not in PRODUCTION_MODELS:
        raise ValueError(
            f"unknown model {name!r}; choose from {', '.join(PRODUCTION_MODELS)}"
        )
    return PRODUCTION_MODELS[name]


def parse_settings(config: Mapping[str, Any]) -> ModelSettings:
    """Build settings from a mapping, such as one from a saved model or a search trial."""
    params = dict(config)
    return FAMILIES[params.pop("family")](**params)

"""Equal-frequency binning of imputed numeric features."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sequence, size

from ebbline.functions.vectors import double_array_literal, one_hot_encode
from ebbline.operators.numeric import compute_feature_quantiles
from ebbline.schema import NUMERIC_FEATURES

NUM_BINS = 12
# Edges within this tolerance are duplicates. A value at most this far below an edge is treated as equal to it.
EDGE_TOLERANCE = 1e-8
BIN_COLUMNS = tuple(f"{name}_bin" for name in NUMERIC_FEATURES)


@dataclass(frozen=True)
class QuantileBins:
    """Each feature's exact bin edges, from its minimum to its maximum."""

    edges: dict[str, list[float]]

    @classmethod
    def fit(cls, imputed_customers: DataFrame, bins: int = NUM_BINS) -> QuantileBins:
        return cls(compute_feature_quantiles(imputed_customers, bins))

    def kept(self, feature: str) -> list[bool]:
        """Return a mask that drops edges within ``EDGE_TOLERANCE`` of the previous edge."""
        edge_pairs = pairwise(self.edges.get(feature, []))
        return [
            True,
            *(edge - previous > EDGE_TOLERANCE for previous, edge in edge_pairs),
        ]

    def inner_edges(self, feature: str) -> list[float]:
        """Return the deduplicated interior edges. Values beyond them fall into the first or last bin."""
        return list(compress(self.edges.get(feature, []), self.kept(feature)))[1:-1]

    def assign(self, imputed_customers: DataFrame) -> DataFrame:
        """Add each feature's zero-based bin index as ``<feature>_bin``."""
        return imputed_customers.withColumns(
            {f"{name}_bin": self._bin(name) for name in NUMERIC_FEATURES}
        )

    def one_hot(self) -> Column:
        """One-hot encode the bin columns added by ``assign`` into a single array."""
        bin_indices = (
            sequence(lit(0), lit(len(self.inner_edges(name))))
            for name in NUMERIC_FEATURES
        )
        return concat(*map(one_hot_encode, BIN_COLUMNS, bin_indices))

    def indicator_names(self) -> list[str]:
        """Return the name of each element of the ``one_hot`` array."""
        return [
            f"{name}_bin_{n}"
            for name in NUMERIC_FEATURES
            for n in range(len(self.inner_edges(name)) + 1)
        ]

    def _bin(self, feature: str) -> Column:
        value = col(feature) + EDGE_TOLERANCE
        return size(
            F.filter(
                double_array_literal(self.inner_edges(feature)),
                lambda edge: edge <= value,
            )
        )

"""Compare quantiles and running totals with a sort-based reference."""

import math

import numpy as np
import pytest

from ebbline.operators import quantiles
from ebbline.operators.quantiles import compute_exact_quantiles
from ebbline.session import create_small_df
from tests.support import collect_by_key

rng = np.random.default_rng(5)
GROUPS = {
    "one value": [4.0],
    "two values": [1.0, 2.0],
    "constant": [0.1] * 50,
    "mostly zeros": [0.0, -0.0] * 200 + [-1.0, 5e-324, 3.0],
    "both signs": rng.normal(size=900).tolist(),
    "narrow and far out": (1e9 + rng.random(1500)).tolist(),
    "all magnitudes": (
        rng.choice([-1, 1], 300) * 10.0 ** rng.uniform(-300, 300, 300)
    ).tolist(),
    "ties": rng.integers(0, 5, 700).astype(float).tolist(),
}


@pytest.mark.parametrize(("parts", "divisions"), [(2, 20_000), (12, 20_000), (4, 8)])
def test_exact_quantiles_match_sorted_reference(spark, monkeypatch, parts, divisions):
    monkeypatch.setattr(quantiles, "SMALL_CELL", divisions)
    monkeypatch.setattr(quantiles, "CELL_DIVISIONS", divisions)
    invalid_values = [None, math.nan, math.inf, -math.inf]
    rows = [
        (name, x)
        for name, values in (GROUPS | {"nothing": []}).items()
        for x in values + invalid_values
    ]
    actual = collect_by_key(
        compute_exact_quantiles(
            create_small_df(spark, rows, "name string, x double"), ["name"], "x", parts
        ),
        "name",
    )
    assert actual.keys() == GROUPS.keys()
    for name, values in GROUPS.items():
        positions = (len(values) - 1) * np.arange(parts + 1) / parts
        expected = np.interp(positions, range(len(values)), sorted(values))
        assert actual[name].n_values == len(values)
        assert actual[name].quantiles == pytest.approx(expected, rel=1e-14, abs=0), name

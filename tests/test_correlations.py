"""Correlations of all pairs of columns."""

from __future__ import annotations

import numpy as np
import pytest

from steerage.operators.correlation import correlations


def test_correlations_skip_missing_values_pair_by_pair(spark):
    rng = np.random.default_rng(0)
    table = rng.normal(1e6, 1, (300, 4))
    table[:, 1] += table[:, 0]
    table[:, 3] = 5
    cells = [[None if hidden else float(cell) for cell, hidden in zip(row, rng.random(4) < 0.2)] for row in table]
    df = spark.createDataFrame(cells, "a double, b double, c double, d double").repartition(5)
    found = correlations(df, df.columns)
    assert np.isnan(found[3]).all() and np.isnan(found[:, 3]).all()
    values = np.array(cells, float)
    for a in range(3):
        for b in range(3):
            both = ~np.isnan(values[:, [a, b]]).any(axis=1)
            assert found[a, b] == pytest.approx(np.corrcoef(values[both, a], values[both, b])[0, 1], abs=1e-9)

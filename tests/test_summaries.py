"""Summaries of features per cell line against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from voxcell.operators.summaries import features_by_line


def test_line_medians_are_exact(spark):
    rng = np.random.default_rng(0)
    # Made-up features: one line holds most cells, one has a single cell, one has none with a sphericity, one is unnamed.
    line = [1] * 500 + [2] * 41 + [3] + [4] * 2 + [None] * 4
    volume = rng.integers(1, 50, len(line)).tolist()
    sphericity = [None if n == 4 or i % 7 == 1 else float(rng.random()) for i, n in enumerate(line)]
    features = spark.createDataFrame(list(zip(range(len(line)), volume, sphericity)), "CellId long, volume long, sphericity double")
    manifest = spark.createDataFrame(list(enumerate(line)) + [(0, 1)], "CellId long, CellLineId long")
    got = {r["CellLineId"]: r.asDict() for r in features_by_line(features, manifest, ["volume", "sphericity"]).collect()}
    assert got.keys() == set(line)
    for n, row in got.items():
        assert row["n_cells"] == line.count(n)
        for name, column in (("volume", volume), ("sphericity", sphericity)):
            values = [v for v, at in zip(column, line) if at == n and v is not None]
            assert row[f"{name}_median"] == (pytest.approx(np.median(values), abs=1e-15) if values else None)
            assert row[f"{name}_mean"] == (pytest.approx(np.mean(values)) if values else None)


def test_no_cells_give_no_lines(spark):
    features = spark.createDataFrame([], "CellId long, volume long")
    manifest = spark.createDataFrame([(1, 1)], "CellId long, CellLineId long")
    assert features_by_line(features, manifest, ["volume"]).count() == 0

"""Properties that hold for any input: random shapes, partitionings and manifests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voxcell.operators import align as A
from voxcell.operators import resample as RS
from voxcell.plans.inputs import Run

SHAPES = "FOVId long, size_z int, size_y int, size_x int, out_z int, out_y int, out_x int"
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _linear(a, m, axis):
    n = a.shape[axis]
    a = np.moveaxis(a, axis, 0)
    out = np.zeros((m,) + a.shape[1:])
    for j in range(m):
        s = 0.0 if m == 1 else j * (n - 1) / (m - 1)
        i0 = int(math.floor(s))
        f = s - i0
        out[j] = a[i0] * (1 - f) + (a[i0 + 1] * f if i0 + 1 < n else 0)
    return np.moveaxis(out, 0, axis)


@SLOW
@given(src=st.tuples(*[st.integers(1, 4)] * 3), dst=st.tuples(*[st.integers(1, 6)] * 3),
       parts=st.integers(1, 5), seed=st.integers(0, 99))
def test_linear_resampling_any_shape_any_partitioning(spark, src, dst, parts, seed):
    vol = np.random.default_rng(seed).random(src)
    rows = [(1, z, y, x, float(vol[z, y, x])) for z, y, x in np.ndindex(*src)]
    df = spark.createDataFrame(rows, "FOVId long, z int, y int, x int, v double").repartition(parts)
    shapes = spark.createDataFrame([(1, *src, *dst)], SHAPES)
    got = np.zeros(dst)
    for r in RS.resample_linear(df, shapes, ["v"]).collect():
        got[r["z"], r["y"], r["x"]] = r["v"]
    want = vol
    for axis, m in enumerate(dst):
        want = _linear(want, m, axis)
    np.testing.assert_allclose(got, want, atol=1e-9)


@SLOW
@given(src=st.tuples(*[st.integers(1, 4)] * 3), dst=st.tuples(*[st.integers(1, 7)] * 3),
       seed=st.integers(0, 99))
def test_nearest_resampling_invents_no_labels(spark, src, dst, seed):
    labels = np.random.default_rng(seed).integers(0, 3, size=src)
    rows = [(1, z, y, x, int(labels[z, y, x])) for z, y, x in np.ndindex(*src) if labels[z, y, x]]
    if not rows:
        return
    df = spark.createDataFrame(rows, "FOVId long, z int, y int, x int, v int")
    shapes = spark.createDataFrame([(1, *src, *dst)], SHAPES)
    out = RS.resample_nearest(df, shapes, ["v"]).collect()
    assert {r["v"] for r in out} <= {r[4] for r in rows}
    positions = [(r["z"], r["y"], r["x"]) for r in out]
    assert len(positions) == len(set(positions))
    assert all(0 <= p[a] < dst[a] for p in positions for a in range(3))


def test_masking_is_idempotent(spark):
    rows = [(1, 1, 0, 0, x, x % 2 == 0, x % 3 == 0, 0.1 * x, 0.2, 0.3, 0.4) for x in range(6)]
    df = spark.createDataFrame(rows, "CellId long, FOVId long, z int, y int, x int, in_nucleus boolean, "
                                     "in_membrane boolean, dna double, membrane double, structure double, "
                                     "brightfield double")
    once = sorted(A.mask_intensities(df).collect())
    twice = sorted(A.mask_intensities(A.mask_intensities(df)).collect())
    assert once == twice


def test_processable_and_quarantined_cells_partition_the_manifest(spark, data_root):
    for folder in ("sf0.001", "odd"):
        run = Run(spark, f"{data_root}/{folder}")
        manifest = {r[0] for r in run.manifest.select("CellId").collect()}
        ok = {r[0] for r in run.cells.select("CellId").collect()}
        bad = {r[0] for r in run.quarantine.select("CellId").collect()}
        assert ok | bad == manifest and not ok & bad


def test_jobs_do_not_depend_on_shuffle_partitions(spark, data_root):
    from voxcell.plans import image_jobs

    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = image_jobs.cell_basic_measures(spark, folder)
            results.append(sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                                  for r in df.orderBy(F.col("CellId")).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_crop_with_the_unraised_mask_given_explicitly_is_unchanged(spark, data_root):
    from voxcell.operators import render as RD
    from voxcell.plans.picture_jobs import PictureRun

    run = PictureRun(spark, f"{data_root}/sf0.001")
    mask = run.std_cell_voxels.filter("in_membrane").select("CellId", "z", "y", "x")
    default = RD.crop_cells(run.standardized, run.cells, run.pose, run.box)
    given = RD.crop_cells(run.standardized, run.cells, run.pose, run.box, mask)

    def rows(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    assert rows(default) == rows(given)
    raised = PictureRun(spark, f"{data_root}/sf0.001", cell_ceiling_adjustment=5)
    assert raised.crop.filter("membrane_segmentation > 0").count() >= \
        run.crop.filter("membrane_segmentation > 0").count()


def test_feature_summary_by_line_matches_pandas(spark, data_root):
    from voxcell.plans import feature_jobs

    folder = f"{data_root}/sf0.001"
    run = feature_jobs.FeatureRun(spark, folder)
    feats = run.features.toPandas()
    lines = run.manifest.select("CellId", "CellLineId").toPandas().drop_duplicates("CellId")
    merged = feats.merge(lines, on="CellId")
    got = {r["CellLineId"]: r for r in feature_jobs.feature_summary_by_line(spark, folder).collect()}
    assert set(got) == set(merged["CellLineId"].astype(int))
    for line, part in merged.groupby("CellLineId"):
        row = got[int(line)]
        assert row["n_cells"] == len(part)
        volumes = part["cell_shape_volume"].dropna().astype(float)
        assert row["cell_shape_volume_median"] == pytest.approx(volumes.median())
        assert row["cell_shape_volume_mean"] == pytest.approx(volumes.mean())
        values = part["dna_shape_sphericity"].dropna().astype(float)
        assert row["dna_shape_sphericity_median"] == pytest.approx(values.median())
        assert row["dna_shape_sphericity_mean"] == pytest.approx(values.mean())

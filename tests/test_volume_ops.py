"""Volume operators against dense NumPy computations on small synthetic volumes."""

from __future__ import annotations

import math

import numpy as np
import pytest

from voxcell.operators import normalize as N
from voxcell.operators import resample as RS
from voxcell.operators import stencils as ST
from voxcell.operators.cells import select_cell_voxels
from voxcell.operators.features import squared_distance_to
from voxcell.operators.images import LABEL_ROLES, stack_fov_channels
from voxcell.operators.validation import label_presence
from voxcell.sources.tables import read_label_voxels


def _volume_rows(key, vol, name="v"):
    z, y, x = np.nonzero(np.ones_like(vol, dtype=bool))
    return [(key, int(a), int(b), int(c), float(vol[a, b, c])) for a, b, c in zip(z, y, x)]


def _dense(rows, shape, value_index=4):
    out = np.zeros(shape)
    for r in rows:
        out[r[1], r[2], r[3]] = r[value_index]
    return out


def _linear_axis(a, m, axis):
    """Reference: linear resampling of one axis, end points mapped onto each other."""
    n = a.shape[axis]
    a = np.moveaxis(a, axis, 0)
    out = np.zeros((m,) + a.shape[1:])
    for j in range(m):
        s = 0.0 if m == 1 else j * (n - 1) / (m - 1)
        i0 = int(math.floor(s))
        f = s - i0
        out[j] = a[i0] * (1 - f) + (a[i0 + 1] * f if i0 + 1 < n else 0)
    return np.moveaxis(out, 0, axis)


@pytest.mark.parametrize("src,dst", [((4, 7, 9), (4, 3, 5)), ((1, 5, 6), (3, 5, 2)), ((3, 4, 5), (1, 9, 5))])
def test_resample_linear_matches_dense(spark, src, dst):
    rng = np.random.default_rng(0)
    vol = rng.integers(0, 1000, size=src).astype(float)
    df = spark.createDataFrame(_volume_rows(7, vol), "FOVId long, z int, y int, x int, v double")
    shapes = spark.createDataFrame([(7, *src, *dst)], "FOVId long, size_z int, size_y int, size_x int, "
                                                      "out_z int, out_y int, out_x int")
    got = RS.resample_linear(df, shapes, ["v"]).collect()
    want = vol
    for axis, m in enumerate(dst):
        want = _linear_axis(want, m, axis)
    assert len(got) == int(np.prod(dst))
    np.testing.assert_allclose(_dense(got, dst), want, atol=1e-9)


def test_resample_nearest_matches_dense(spark):
    rng = np.random.default_rng(1)
    src, dst = (3, 5, 6), (3, 11, 13)
    vol = rng.integers(0, 4, size=src)
    rows = [r for r in _volume_rows(1, vol) if r[4] != 0]  # sparse: label 0 is absent
    df = spark.createDataFrame([(a, b, c, d, int(e)) for a, b, c, d, e in rows],
                               "FOVId long, z int, y int, x int, v int")
    shapes = spark.createDataFrame([(1, *src, *dst)], "FOVId long, size_z int, size_y int, size_x int, "
                                                      "out_z int, out_y int, out_x int")
    got = RS.resample_nearest(df, shapes, ["v"]).collect()
    want = np.zeros(dst)
    for j in np.ndindex(*dst):
        idx = tuple(int(math.floor(j[a] * (src[a] - 1) / (dst[a] - 1) + 0.5)) for a in range(3))
        want[j] = vol[idx]
    assert len(got) == int((want != 0).sum())
    np.testing.assert_array_equal(_dense(got, dst), want)


def test_normalization_with_flat_channels(spark):
    # Made-up intensities: DNA with a clear background, a flat membrane channel.
    dna = [5.0, 5.2, 5.9, 7.0, 9.0, 6.0, 6.5]
    rows = [(1, 0, 0, i, d, 3.0, float(i), 10.0) for i, d in enumerate(dna)]
    df = spark.createDataFrame(rows, "FOVId long, z int, y int, x int, dna double, membrane double, "
                                     "structure double, brightfield double")
    out = {r["x"]: r for r in N.normalize_all(df).collect()}
    # floor values 5,5,5,7,9,6,6: background 5, maximum 9
    for i, d in enumerate(dna):
        assert out[i]["dna"] == pytest.approx(max(d - 5, 0) / 4)
        assert out[i]["membrane"] == 0.0
        assert out[i]["brightfield"] == 0.5
    # every structure value occurs once, so the lowest (0) is the background
    assert [out[i]["structure"] for i in range(7)] == pytest.approx([i / 6 for i in range(7)])
    assert all(0.0 <= out[i][c] <= 1.0 for i in range(7) for c in ("dna", "structure", "brightfield"))


def test_brightfield_z_score_is_clipped(spark):
    values = [0.0] * 40 + [1000.0]
    rows = [(1, 0, 0, i, 0.0, 0.0, 0.0, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "FOVId long, z int, y int, x int, dna double, membrane double, "
                                     "structure double, brightfield double")
    out = {r["x"]: r["brightfield"] for r in N.normalize_brightfield(df).collect()}
    a = np.array(values)
    z = np.clip((a - a.mean()) / a.std(), -4, 4)
    assert [out[i] for i in range(len(values))] == pytest.approx(list((z + 4) / 8))
    assert out[40] == 1.0


def test_background_ties_take_the_lowest_value(spark):
    rows = [(1, 0, 0, i, v, 0.0, 0.0, 0.0) for i, v in enumerate([2.0, 2.5, 4.0, 4.1, 8.0])]
    df = spark.createDataFrame(rows, "FOVId long, z int, y int, x int, dna double, membrane double, "
                                     "structure double, brightfield double")
    stats = N.fluorescence_stats(df).collect()[0]
    assert stats["bg_dna"] == 2.0 and stats["max_dna"] == 8.0


def _dense_blur(a, sigma):
    w = ST.gaussian_weights(sigma)
    r = len(w) // 2
    pad = np.pad(a, r)
    out = np.zeros_like(a)
    for i, wi in enumerate(w):
        for j, wj in enumerate(w):
            for k, wk in enumerate(w):
                out += wi * wj * wk * pad[i:i + a.shape[0], j:j + a.shape[1], k:k + a.shape[2]]
    return out


@pytest.mark.parametrize("shape,sigma", [((5, 6, 7), 1.0), ((2, 3, 4), 1.0), ((4, 4, 4), 0.4)])
def test_gaussian_blur_matches_dense(spark, shape, sigma):
    rng = np.random.default_rng(2)
    vol = rng.random(shape)
    df = spark.createDataFrame(_volume_rows(3, vol), "FOVId long, z int, y int, x int, v double")
    shapes = spark.createDataFrame([(3, *shape)], "FOVId long, size_z int, size_y int, size_x int")
    got = ST.gaussian_blur(df, shapes, "v", sigma).collect()
    assert len(got) == vol.size
    np.testing.assert_allclose(_dense(got, shape), _dense_blur(vol, sigma), atol=1e-12)


def test_blur_shuffles_planes_instead_of_voxels(spark):
    df = spark.range(6400).selectExpr("id % 2 AS FOVId", *[f"CAST(id DIV {n} % {m} AS INT) AS {a}" for a, n, m in (("z", 2, 8), ("y", 16, 20), ("x", 320, 20))],
                                      "CAST(id AS DOUBLE) AS v")
    shapes = spark.createDataFrame([(0, 8, 20, 20), (1, 8, 20, 20)], "FOVId long, size_z int, size_y int, size_x int")
    plan = ST.gaussian_blur(df, shapes, "v", 1.0)._jdf.queryExecution().executedPlan().toString()
    assert plan.rfind("MapInArrow") > plan.rfind("FlatMapGroupsInPandas")  # a plan is written from its last step to its first


def test_stacking_does_not_sort_dense_voxels(spark):
    voxels = spark.createDataFrame([(1, 0, 0, x, 5, 6, 7, 8) for x in range(3)], "FOVId long, z int, y int, x int, dna int, membrane int, structure int, brightfield int")
    fovs = spark.createDataFrame([(1, "raw", "nuc", "mem", 0, 0)], "FOVId long, SourceReadPath string, NucleusSegmentationReadPath string, "
                                 "MembraneSegmentationReadPath string, ChannelIndexNucleusSegmentation int, ChannelIndexMembraneSegmentation int")
    files = spark.createDataFrame([(i, path, 1, 1, 1, 1, 3, 1.0, 1.0, 1.0) for i, path in enumerate(("raw", "nuc", "mem"))],
                                  "image_id long, path string, size_c int, size_t int, size_z int, size_y int, size_x int, "
                                  "pixel_size_x double, pixel_size_y double, pixel_size_z double")
    labels = spark.createDataFrame([(1, 0, 0, 1, [4]), (2, 0, 0, 1, [4]), (2, 0, 0, 2, [4])], "image_id long, z int, y int, x int, labels array<int>")
    stacked = stack_fov_channels(voxels, fovs, files, labels)
    assert "ShuffledHashJoin [FOVId" in stacked._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r)[3:6] for r in stacked.collect()) == [(0, 0, 0), (1, 4, 4), (2, 0, 4)]


def test_difference_of_gaussians_is_never_negative(spark):
    rng = np.random.default_rng(3)
    vol = rng.random((4, 5, 6))
    df = spark.createDataFrame(_volume_rows(3, vol), "FOVId long, z int, y int, x int, v double")
    shapes = spark.createDataFrame([(3, 4, 5, 6)], "FOVId long, size_z int, size_y int, size_x int")
    got = ST.difference_of_gaussians(df, shapes, "v", 1.0, 2.0).collect()
    want = np.maximum(_dense_blur(vol, 1.0) - _dense_blur(vol, 2.0), 0)
    np.testing.assert_allclose(_dense(got, vol.shape), want, atol=1e-12)
    assert min(r[4] for r in got) >= 0


def test_gaussian_weights_radius():
    assert len(ST.gaussian_weights(1.0)) == 9
    assert len(ST.gaussian_weights(5.0)) == 41
    assert ST.gaussian_weights(2.0).sum() == pytest.approx(1.0)


def test_squared_distance_transform_matches_brute_force():
    rng = np.random.default_rng(4)
    zero = rng.random((4, 6, 5)) < 0.1
    zero[0, 0, 0] = True
    got = squared_distance_to(zero)
    pts = np.argwhere(zero)
    for idx in np.ndindex(*zero.shape):
        d = ((pts - np.array(idx)) ** 2).sum(axis=1).min()
        assert got[idx] == d
    assert np.isinf(squared_distance_to(np.zeros((2, 2, 2), dtype=bool))).all()


def test_mask_voxels_are_never_broadcast(spark, scratch_dir):
    spark.range(1000).selectExpr("id % 4 AS image_id", "0 AS z", "int(id) AS y", "0 AS x", "array(1) AS labels").write.parquet(
        f"{scratch_dir}/masks/label_voxels.parquet")
    labels = read_label_voxels(spark, f"{scratch_dir}/masks")
    images = spark.createDataFrame([("a", 0), ("b", 1)], "path string, image_id long")
    cells = spark.createDataFrame([(7, 1, 5, "a", 0, "b", 0)], "CellId long, CellIndex int, FOVId long, " + ", ".join(
        f"{path} string, {channel} int" for path, channel in LABEL_ROLES.values()))
    selected = select_cell_voxels(cells, images, labels)
    for found in (selected, label_presence(cells, images, labels, *LABEL_ROLES["membrane_segmentation"])):
        plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
        depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
        scan = max(n for n, line in enumerate(plan) if "label_voxels" in line)
        above = [plan[n] for n in range(scan) if depth[n] < min(depth[n + 1:scan + 1])]
        assert any("SortMergeJoin" in line for line in above) and not any("BroadcastExchange" in line for line in above)
    assert selected.count() == 500

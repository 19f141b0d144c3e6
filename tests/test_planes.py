"""Packed planes: voxel rows survive packing, whatever their order and defects, and planes resample like voxel rows."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from voxcell.operators import planes as P
from voxcell.operators import resample as RS
from voxcell.operators.images import ROLE_INDEX, ROLES, image_errors

VOXELS = "image_id long, t int, z int, y int, x int, counts array<int>"
FIELDS = ("FOVId long, SourceReadPath string, NucleusSegmentationReadPath string, MembraneSegmentationReadPath string, "
          + ", ".join(f"{c} int" for c in ROLE_INDEX.values())
          + ", ChannelIndexNucleusSegmentation int, ChannelIndexMembraneSegmentation int")
FILES = ("path string, image_id long, size_c int, size_t int, size_z int, size_y int, size_x int, "
         "pixel_size_x double, pixel_size_y double, pixel_size_z double")
SHAPE = (2, 3, 4)


def volume(image, shape=SHAPE, channels=5, seed=0):
    """Rows of one made-up image at time 0."""
    counts = np.random.default_rng(seed).integers(0, 65536, (*shape, channels))
    return [(image, 0, *map(int, at), [int(c) for c in counts[at]]) for at in np.ndindex(*shape)]


def tables(spark, images, channels=(3, 0, 4, 1)):
    fields = [(i, f"raw{i}", "labels", "labels", *channels, 0, 0) for i in images]
    files = [(f"raw{i}", i, 5, 1, *SHAPE, 1.0, 1.0, 1.0) for i in images] + [("labels", 99, 1, 1, *SHAPE, 1.0, 1.0, 1.0)]
    return spark.createDataFrame(fields, FIELDS), spark.createDataFrame(files, FILES)


def field_planes(spark, rows, images, channels=(3, 0, 4, 1), tasks=3):
    fields, files = tables(spark, images, channels)
    packed = P.pack_planes(spark.createDataFrame(rows, VOXELS).repartition(tasks))
    return fields, files, P.field_planes(fields, files, packed)


def test_shuffled_and_repeated_voxels_come_back_once(spark):
    rows = volume(1) + volume(2, seed=1)
    later = [(1, 1, 0, 0, 0, [9] * 5)]
    planes = field_planes(spark, rows + rows[:12] + later, [1, 2])[2]
    got = sorted(tuple(r) for r in P.unpack_planes(planes).collect())
    assert got == sorted((i, z, y, x, c[3], c[0], c[4], c[1]) for i, _, z, y, x, c in rows)
    assert {(r["n_voxels"], r["at"]) for r in planes.collect()} == {(12, None)}


def test_lots_smaller_than_a_plane_are_joined(spark, monkeypatch):
    rows = volume(1)
    lots = list(P._pack(spark.createDataFrame(rows, VOXELS).drop("t").toArrow().to_batches(5)))
    monkeypatch.setattr(P, "PACK_ROWS", 5)
    small = list(P._pack(iter(spark.createDataFrame(rows, VOXELS).drop("t").toArrow().to_batches(5))))
    assert len(lots) == 1 and len(small) > 2
    assert sum(n for b in small for n in b["n_voxels"].to_pylist()) == len(rows)


def test_defects_are_counted_and_name_the_reason(spark):
    complete, null, short, gap = (volume(i, seed=i) for i in (1, 2, 3, 4))
    null[5] = (*null[5][:5], None)
    short[0] = (*short[0][:5], [1, 2])
    fields, files, planes = field_planes(spark, complete + null + short + gap[1:], [1, 2, 3, 4, 5])
    errors = {r["FOVId"]: r["reason"] for r in image_errors(fields, files, planes).collect()}
    assert errors == {2: "corrupt", 3: "corrupt", 4: "incomplete", 5: "no_voxels"}


def test_incomplete_planes_keep_their_positions(spark):
    rows = [r for r in volume(1) if (r[3], r[4]) not in {(0, 0), (1, 2)}]
    got = P.unpack_planes(field_planes(spark, rows, [1])[2]).select("z", "y", "x", "dna").collect()
    assert sorted(map(tuple, got)) == sorted((*r[2:5], r[5][3]) for r in rows)


def test_missing_channel_is_null_and_large_values_are_kept(spark):
    rows = [(1, 0, 0, 0, x, [v, -1, 0, 70000, 2]) for x, v in enumerate([65535, 65536])]
    planes = field_planes(spark, rows, [1], channels=(0, 1, 3, 7))[2]
    got = sorted(tuple(r)[3:] for r in P.unpack_planes(planes).collect())
    assert got == [(0, 65535, -1, 70000, None), (1, 65536, -1, 70000, None)]


def test_no_voxels_give_no_planes(spark):
    fields, files, planes = field_planes(spark, [], [1])
    assert P.unpack_planes(planes).count() == 0
    assert [r["reason"] for r in image_errors(fields, files, planes).collect()] == ["no_voxels"]


@pytest.mark.parametrize("out", [(2, 5), (1, 1), (3, 4), (7, 2)])
def test_planes_resample_like_voxel_rows(spark, out):
    planes = field_planes(spark, volume(1), [1])[2]
    shapes = spark.createDataFrame([(1, *SHAPE, 2, *out)],
                                   "FOVId long, size_z int, size_y int, size_x int, out_z int, out_y int, out_x int")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in P.resample_planes(planes, shapes).collect()}
    want = {tuple(r)[:4]: tuple(r)[4:] for r in RS.resample_linear(P.unpack_planes(planes), shapes, ROLES, "FOVId", "yx").collect()}
    assert got.keys() == want.keys() and len(got) == 2 * out[0] * out[1]
    for at, values in want.items():
        assert got[at] == pytest.approx(values)


def test_whole_results_are_exact():
    plane = np.random.default_rng(0).integers(0, 65536, (23, 17))
    for height, width in ((1, 1), (3, 7), (31, 5), (45, 33)):
        got = P.resize(plane.astype(float), height, width)
        for y, x in np.ndindex(height, width):
            (i, f), (j, g) = (divmod(Fraction(at * (n - 1), max(m - 1, 1)), 1) for at, n, m in ((y, 23, height), (x, 17, width)))
            value = sum(a * b * int(plane[min(i + p, 22), min(j + q, 16)])
                        for p, a in enumerate((1 - f, f)) for q, b in enumerate((1 - g, g)))
            assert got[y, x] == float(value)


def test_python_gets_few_large_planes_at_once(spark):
    planes = spark.range(0, 6, 1, 1).selectExpr("repeat('a', 3000000) AS plane")
    rows = P.map_planes(planes, lambda batches: (pa.record_batch({"n": [batch.num_rows]}) for batch in batches), "n long").collect()
    assert sum(r.n for r in rows) == 6 and max(r.n for r in rows) <= 2

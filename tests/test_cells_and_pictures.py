"""Pose, alignment, boxes, projections, pictures and file encoders on synthetic cells."""

from __future__ import annotations

import math
import os
import random
import struct
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voxcell.operators import align as A
from voxcell.operators import cells as C
from voxcell.operators import render as RD
from voxcell.operators import sheets as SH
from voxcell.operators.features import merge_features
from voxcell.plans.inputs import Run
from voxcell.plans.picture_jobs import PictureRun
from voxcell.plans.sheet_files import PACKED, draw_sheet, pack_pictures, write_sheets
from voxcell.sources import exports as X

VOXEL_SCHEMA = ("CellId long, FOVId long, z int, y int, x int, in_nucleus boolean, in_membrane boolean, "
                "dna double, membrane double, structure double, brightfield double")


def ellipse_cell(cell_id, angle_deg, a=9.0, b=3.0, tail=0, depth=3):
    """Voxels of a flat ellipse whose major axis points at ``angle_deg`` in the image plane."""
    t = math.radians(angle_deg)
    rows = []
    for z in range(depth):
        for y in range(-14, 15):
            for x in range(-14, 15):
                u = math.cos(t) * x + math.sin(t) * y
                v = -math.sin(t) * x + math.cos(t) * y
                inside = (u / a) ** 2 + (v / b) ** 2 <= 1
                if tail:  # a thicker half (side given by the sign) makes the shape lopsided
                    inside = inside or (u * tail > 0 and (u / a) ** 2 + (v / (2 * b)) ** 2 <= 1)
                if inside:
                    rows.append((cell_id, 1, z + 2, y + 20, x + 20, abs(u) < 2 and abs(v) < 2, True,
                                 1.0, 0.5, 0.25, 0.1))
    return rows


def test_pose_finds_the_major_axis_and_alignment_removes_it(spark):
    cells = spark.createDataFrame(ellipse_cell(1, 30.0) + ellipse_cell(2, -60.0), VOXEL_SCHEMA)
    pose = {r["CellId"]: r for r in A.cell_pose(cells).collect()}
    assert pose[1]["angle"] == pytest.approx(30.0, abs=1.0)
    assert pose[2]["angle"] == pytest.approx(-60.0, abs=1.0)
    registered = A.register_cells(cells, A.cell_pose(cells))
    again = A.cell_pose(registered.withColumn("FOVId", F.lit(1)))
    for r in again.collect():
        assert abs(r["angle"]) < 2.0
    # alignment keeps the mask's size close to the original
    vol = {r["CellId"]: r["n"] for r in registered.filter("in_membrane").groupBy("CellId")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    orig = {r["CellId"]: r["n"] for r in cells.groupBy("CellId").agg(F.count(F.lit(1)).alias("n")).collect()}
    for c in orig:
        assert abs(vol[c] - orig[c]) <= 0.15 * orig[c]


@pytest.mark.parametrize("side", [-1, 1])
def test_flips_make_the_third_moment_non_negative(spark, side):
    rows = ellipse_cell(5, 0.0, tail=side)
    cells = spark.createDataFrame(rows, VOXEL_SCHEMA)
    pose = A.cell_pose(cells).collect()[0]
    x0 = np.array([r[4] for r in rows], dtype=float)
    skew = ((x0 - x0.mean()) ** 3).mean()
    assert pose["flip_x"] == (-1 if skew < 0 else 1) and pose["flip_y"] == 1
    registered = A.register_cells(cells, A.cell_pose(cells)).filter("in_membrane").toPandas()
    x = registered["x"].to_numpy(dtype=float)
    assert ((x - x.mean()) ** 3).mean() >= 0


def test_registered_box_is_odd_and_centred(spark):
    cells = spark.createDataFrame(ellipse_cell(3, 45.0), VOXEL_SCHEMA)
    reg = A.register_cells(cells, A.cell_pose(cells)).toPandas()
    for a in "zyx":
        size = reg[f"size_{a}"].iloc[0]
        assert size % 2 == 1
        assert reg[a].min() >= 0 and reg[a].max() <= size - 1


def test_bounding_box_percentiles(spark):
    rng = np.random.default_rng(5)
    sizes = rng.integers(5, 40, size=(101, 3))
    rows = [(i, [6, int(z), int(y), int(x)]) for i, (z, y, x) in enumerate(sizes)]
    df = spark.createDataFrame(rows, "CellId long, imsize_registered array<int>")
    exact = RD.bounding_box(df, 95.0).collect()[0]
    for k, a in enumerate("zyx"):
        assert exact[a] == math.ceil(np.percentile(sizes[:, k], 95.0))
    assert exact["c"] == 6
    given = RD.bounding_box(df, bbox={"z": 3, "y": 4, "x": 5}).collect()[0]
    assert (given["c"], given["z"], given["y"], given["x"]) == (6, 3, 4, 5)
    approx = RD.bounding_box(df, 95.0, exact=False).collect()[0]
    for k, a in enumerate("zyx"):
        col = np.sort(sizes[:, k])
        rank = (len(col) - 1) * 0.95
        ok = {math.ceil(v) for i, v in enumerate(col) if abs(i - rank) <= 0.01 * len(col) + 1}
        assert approx[a] in ok


def test_projections_and_colours(spark):
    # a 2 x 2 x 3 made-up crop; membrane mask 1 everywhere, nucleus only at z = 0
    rows = []
    for z in range(2):
        for y in range(2):
            for x in range(3):
                rows.append((9, z, y, x, 1.0 if z == 0 else 0.0, 1.0, 0.1 * (x + 1), 0.2 * z + 0.1, 0.05, 0.0))
    crop = spark.createDataFrame(rows, "CellId long, z int, y int, x int, nucleus_segmentation double, "
                                       "membrane_segmentation double, dna double, membrane double, "
                                       "structure double, brightfield double")
    box = spark.createDataFrame([(6, 2, 2, 3)], "c int, z int, y int, x int")
    top = {(r["y"], r["x"]): r for r in RD.project_cells(crop, box, "z", "max").collect()}
    assert top[(0, 2)]["dna"] == pytest.approx(0.3)
    assert top[(0, 2)]["membrane"] == pytest.approx(0.3)
    mean = {(r["y"], r["x"]): r for r in RD.project_cells(crop, box, "z", "mean").collect()}
    assert mean[(1, 1)]["membrane"] == pytest.approx((0.1 + 0.3) / 2)
    pics = RD.colorize(RD.projections(crop, box, "max")).collect()
    views = {v: [r for r in pics if r["view"] == v] for v in ("yx", "all")}
    assert len(views["yx"]) == 6
    assert max(max(r["r"], r["g"], r["b"]) for r in views["yx"]) == 255
    rows_all = {r["row"] for r in views["all"]}
    cols_all = {r["col"] for r in views["all"]}
    assert max(rows_all) == 2 + 2 - 1 and max(cols_all) == 3 + 2 - 1


def test_merge_features_later_frames_win(spark):
    a = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 6.0)], "CellId long, f double, g double")
    b = spark.createDataFrame([(1, 10.0)], "CellId long, f double")
    out = {r["CellId"]: r for r in merge_features(a, b).collect()}
    assert out[1]["f"] == 10.0 and out[2]["f"] is None and out[2]["g"] == 6.0


def _read_tiff_pages(blob):
    """A minimal reader for the uncompressed pages written by the encoder."""
    assert blob[:4] == b"II*\x00"
    (offset,) = struct.unpack_from("<I", blob, 4)
    pages, first_tags = [], None
    while offset:
        (n,) = struct.unpack_from("<H", blob, offset)
        tags = {}
        for k in range(n):
            tag, typ, count, value = struct.unpack_from("<HHII", blob, offset + 2 + 12 * k)
            if typ == 3:
                value &= 0xFFFF
            tags[tag] = (count, value)
        first_tags = first_tags or tags
        pages.append(tags)
        (offset,) = struct.unpack_from("<I", blob, offset + 2 + 12 * n)
    return pages, first_tags


def test_ome_tiff_pages_hold_the_planes():
    data = np.arange(2 * 3 * 4 * 5, dtype=np.float32).reshape(2, 3, 4, 5)
    blob = X.ome_tiff_bytes(data, ["a", "b"], (0.29, 0.29, 0.29))
    pages, first = _read_tiff_pages(blob)
    assert len(pages) == 6
    count, off = first[270]
    desc = blob[off:off + count].decode("utf-8")
    assert 'SizeC="2"' in desc and 'SizeZ="3"' in desc and 'Name="b"' in desc
    for k, tags in enumerate(pages):
        assert tags[256][1] == 5 and tags[257][1] == 4 and tags[258][1] == 32
        start = tags[273][1]
        plane = np.frombuffer(blob[start:start + 4 * 5 * 4], dtype="<f4").reshape(4, 5)
        np.testing.assert_array_equal(plane, data.reshape(6, 4, 5)[k])


def test_sheet_step_writes_pictures_list_and_errors(spark, data_root, scratch_dir):
    from voxcell.operators.validation import MissingDataError
    from voxcell.plans.picture_jobs import write_diagnostic_sheets

    out = f"{scratch_dir}/sheets-run"
    with pytest.raises(MissingDataError):
        write_diagnostic_sheets(spark, f"{data_root}/sf0.001", out, metadata=["NoSuchColumn"])
    sheets = write_diagnostic_sheets(spark, f"{data_root}/sf0.001", out, metadata=["FOVId", "PlateId"],
                                     max_cells=2)
    listed = sheets.collect()
    assert listed and {r["column_name"] for r in listed} == {"FOVId", "PlateId"}
    for r in listed:
        assert os.path.exists(r["DiagnosticSheetPath"])
        assert max(1, r["n_cells"]) <= 2
    error_files = [f for f in os.listdir(f"{out}/sheet_errors") if f.endswith(".json")]
    assert all(os.path.getsize(f"{out}/sheet_errors/{f}") == 0 for f in error_files)


def test_values_with_one_file_name_are_not_mixed(spark, scratch_dir):
    run = PictureRun(spark, "unused", metadata=["Line"])
    run.box = spark.createDataFrame([(6, 1, 2, 2)], "c int, z int, y int, x int")
    cells = spark.createDataFrame([(1, "a b"), (2, "a-b"), (3, "c")], "CellId long, Line string")
    run.layout = SH.sheet_layout(cells, ["Line"])
    run.pictures = spark.createDataFrame(
        [(cell, "all", 0, 1, 10 * cell, 0, 0) for cell in (1, 2, 3)],
        "CellId long, view string, row int, col int, r short, g short, b short")
    files = run.export_sheets(f"{scratch_dir}/clash").collect()
    assert sorted(f["path"].rsplit("/", 1)[1] for f in files if f["path"]) == ["Line_a-b_1.png", "Line_c_1.png"]
    assert [f["error"] for f in files if f["error"]] == ["ValueError: 'a-b' has the same file name as 'a b'"]
    image = spark.read.format("image").load(f"{scratch_dir}/clash/diagnostic_sheets/Line_a-b_1.png").select("image.*").first()
    pixels = np.frombuffer(bytes(image["data"]), np.uint8).reshape(image["height"], image["width"], 3)
    assert (image["height"], image["width"]) == (6, 3)
    assert pixels[0, 1].tolist() == [0, 0, 10] and pixels.sum() == 10


def test_a_sheet_pixel_by_pixel():
    tiles = pd.DataFrame({"height": [2, 2, None], "width": [1, 1, None], "rgb": [bytes(range(6)), bytes(range(10, 16)), None],
                          "grid_row": [0, 1, 1], "grid_col": [1, 0, 1], "n_rows": 2, "n_cols": 2})
    expected = np.zeros((4, 2, 3), np.uint8)
    expected[0:2, 1], expected[2:4, 0] = [[0, 1, 2], [3, 4, 5]], [[10, 11, 12], [13, 14, 15]]
    np.testing.assert_array_equal(draw_sheet(tiles), expected)
    stretched = draw_sheet(tiles, fig_width=2, fig_height=1)
    assert stretched.shape == (100, 200, 3)
    np.testing.assert_array_equal(stretched[::25, ::100], expected)


def test_pieces_of_masks(spark):
    random.seed(1)
    voxels, expected = [], {}
    for cell in range(60):
        places = {tuple(random.randrange(4) for _ in "zyx") for _ in range(random.choice([0, 5, 30]))}
        winding = {(0, 0, n) for n in range(50)} | {(0, 1, 49)} | {(0, 2, n) for n in range(50)}
        left = set(winding if cell == 0 else places)
        voxels += [(cell, *at, False, True) for at in left] + [(cell, 9, 9, 9, True, False)]
        sizes = []
        while left:  # plain search from voxel to voxel
            reach, size = [left.pop()], 0
            while reach:
                at, size = reach.pop(), size + 1
                near = {tuple(v + step * (i == axis) for i, v in enumerate(at)) for axis in range(3) for step in (-1, 1)} & left
                left -= near
                reach += near
            sizes.append(size)
        expected[cell] = (1, len(sizes), 1, max(sizes, default=0))
    table = spark.createDataFrame(voxels, "CellId long, z int, y int, x int, in_nucleus boolean, in_membrane boolean")
    assert {r["CellId"]: tuple(r)[1:] for r in C.mask_pieces(table).collect()} == expected


def test_inconsistent_fields_stop_a_strict_run(spark, data_root):
    run = PictureRun(spark, f"{data_root}/sf0.001", strict=True)
    first = run.manifest.where("FOVId IS NOT NULL").select("FOVId").first()[0]
    with pytest.raises(ValueError, match="WellName.*PlateId|PlateId.*WellName"):
        changed = F.when(F.col("FOVId") == first, F.col("CellId").cast("string"))
        run.manifest = run.manifest.withColumns({c: F.coalesce(changed, F.col(c)) for c in ("PlateId", "WellName")})
        run.standardized


def test_stored_voxels_are_not_sent_through_the_driver(spark, scratch_dir):
    path = f"{scratch_dir}/masks-{uuid.uuid4().hex}"
    spark.range(1_000_000).selectExpr(
        "id DIV 1000 AS CellId", "1L AS FOVId", *[f"CAST(id DIV {n} % 10 AS INT) AS {a}" for a, n in (("z", 100), ("y", 10), ("x", 1))],
        "id % 3 = 0 AS in_nucleus", "true AS in_membrane").coalesce(1).write.parquet(path)
    Run(spark, "")
    plan = C.shape_unaligned(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "BroadcastExchange" not in plan


def test_small_pictures_are_drawn_by_several_tasks(spark, scratch_dir):
    box = spark.createDataFrame([(6, 1, 2, 3)], "c int, z int, y int, x int")
    pixels = spark.range(20).selectExpr("id AS CellId", "'all' AS view", "0 AS row", "1 AS col", "7S AS r", "8S AS g", "9S AS b")
    packed = pack_pictures(pixels, box)
    assert packed.select(F.spark_partition_id()).distinct().count() > 1
    assert {bytes(p.rgb) for p in packed.collect()} == {bytes(3) + bytes([7, 8, 9]) + bytes(30)}
    layout = SH.sheet_layout(spark.range(20).selectExpr("id AS CellId", "id AS FOVId"), ["FOVId"])
    pictures = spark.createDataFrame([(str(n), "all", 1, 1, bytes([n, 0, 0])) for n in range(20)], PACKED)
    files = write_sheets(layout, pictures, f"{scratch_dir}/spread").select("error", F.spark_partition_id().alias("task")).collect()
    assert len(files) == 20 and not any(f.error for f in files) and len({f.task for f in files}) > 1

"""The whole pipeline, its continuation after an interruption, and features of cells with known values."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxcell.operators import features as FT
from voxcell.session import keep_table


def test_only_complete_tables_are_reused(spark, scratch_dir):
    folder = f"{scratch_dir}/tables"
    os.makedirs(f"{folder}/numbers-interrupted")  # an attempt that never finished has no mark of success
    assert keep_table(spark.range(3), folder, "numbers").count() == 3
    assert keep_table(spark.range(5), folder, "numbers").count() == 3
    assert keep_table(spark.range(5), folder, "others").count() == 5


def aligned_block(spark, cell=1):
    """A made-up aligned cell: a 3 x 3 x 5 block whose first two columns are nucleus."""
    rows = [(cell, z, y, x, x < 2, True, (x + 1) / 256, 0.5, 0.25 if x < 2 else 0.75, 3, 3, 5)
            for z in range(3) for y in range(3) for x in range(5)]
    return spark.createDataFrame(rows, "CellId long, z int, y int, x int, in_nucleus boolean, in_membrane boolean, "
                                       "dna double, membrane double, structure double, size_z int, size_y int, size_x int")


def test_intensity_and_shape_of_a_block(spark):
    block = aligned_block(spark)
    (n,) = FT.intensity_shape_features(block, "dna_", "dna", "in_nucleus").collect()
    # 9 voxels each of the values 1 and 2; faces of a 3 x 3 x 2 block
    assert (n["dna_intensity_sum"], n["dna_intensity_mean"], n["dna_intensity_std"]) == (27, 1.5, 0.5)
    assert (n["dna_shape_volume"], n["dna_shape_surface_area"]) == (18, 2 * (9 + 6 + 6))
    assert n["dna_shape_sphericity"] == pytest.approx(np.pi ** (1 / 3) * 108 ** (2 / 3) / 42)
    (c,) = FT.intensity_shape_features(block, "cell_", "membrane", "in_membrane").collect()
    assert (c["cell_shape_volume"], c["cell_shape_surface_area"], c["cell_intensity_mean"]) == (45, 78, 128.0)


def test_a_broken_cell_leaves_the_others(spark):
    # the second cell is made up to lie outside its own box
    broken = aligned_block(spark, 2).withColumn("size_x", F.lit(1))
    rows = {r["CellId"]: r for r in FT.structure_localization(aligned_block(spark).unionByName(broken)).collect()}
    assert rows[1]["error"] is None and rows[2]["error"].startswith("IndexError")
    # Cytoplasm columns 2, 3, 4 lie 1, 4 and 9 (squared) from the nucleus. The outside is at 1 along the block's
    # faces and at 4 in its middle row for columns up to 3.
    distal = sum(nucleus > min(z + 1, 3 - z, y + 1, 3 - y, 5 - x) ** 2
                 for z in range(3) for y in range(3) for x, nucleus in ((2, 1), (3, 4), (4, 9)))
    assert rows[1]["struct_cyto_distal_fraction"] == pytest.approx(distal / 27)


def test_distances_in_a_large_cell_need_little_memory():
    zero = np.zeros((64, 168, 104), dtype=bool)
    zero[30, 80, 50] = True
    tracemalloc.start()
    d = FT.squared_distance_to(zero)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert d[0, 0, 0] == 30 ** 2 + 80 ** 2 + 50 ** 2 and peak < 100e6

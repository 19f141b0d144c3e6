"""Single rules on rows whose results were worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voxcell.functions.columns import tile_caption
from voxcell.operators.images import resolve_pixel_sizes
from voxcell.operators.validation import check_constant_per_key


def test_unknown_pixel_size_gives_no_output_size(spark):
    fovs = spark.createDataFrame([(1, "a"), (2, "b")], "FOVId bigint, SourceReadPath string")
    files = spark.createDataFrame([("a", 10, 20, 30, 0.58, 0.29, 0.29), ("b", 10, 20, 30, 0.29, None, 0.29)],
                                  "path string, size_z int, size_y int, size_x int, pixel_size_x double, pixel_size_y double,"
                                  " pixel_size_z double")
    rows = {r.FOVId: (r.out_z, r.out_y, r.out_x, r.scale_y) for r in resolve_pixel_sizes(fovs, files, current=None).collect()}
    assert rows == {1: (10, 20, 60, 1.0), 2: (10, None, 30, None)}


def test_every_varying_column_is_named(spark):
    rows = [(1, *"abcdefg"), (1, *"ABCDEFG"), (2, *"abcdefg")]
    fields = [f"_c{i}" for i in range(7)]
    with pytest.raises(ValueError) as raised:
        check_constant_per_key(spark.createDataFrame(rows, ["FOVId", *fields]))
    assert all(name in str(raised.value) for name in fields)


def test_caption_of_a_missing_feature(spark):
    rows = spark.createDataFrame([(7, 12), (8, None)], "CellId bigint, volume int")
    found = rows.select(tile_caption("CellId", "volume", F.col("volume")).alias("c")).collect()
    assert [r.c for r in found] == ["CellId: 7, \n volume: 12", "CellId: 8, \n volume: None"]

"""Pictures as one row per cell, and contact sheets drawn from them.

A packed picture holds its pixels in one binary value, so a sheet is a group of at most as many rows as it has cells. Pictures
come from a run's pixels or from the PNG files of an earlier run.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxcell.functions.columns import ARTIFACTS, SHEET_FOLDER, id_text, sheet_file_name
from voxcell.operators import render as RD
from voxcell.operators import sheets as SH
from voxcell.session import deal_out, keep_table
from voxcell.sources import exports as X

RESULT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("n_bytes", T.LongType()),
    T.StructField("error", T.StringType())])
RESULT_ARROW = pa.schema({"kind": pa.string(), "id": pa.string(), "path": pa.string(), "n_bytes": pa.int64(), "error": pa.string()})
PACKED = "id string, view string, height int, width int, rgb binary"
PACKED_ARROW = pa.schema({"id": pa.string(), "view": pa.string(), "height": pa.int32(), "width": pa.int32(), "rgb": pa.binary()})
SHEET = ["column_name", "value", "page"]
#: Pixels per inch of a sheet whose size is given.
RESOLUTION = 100


def written(kind: str, ident: str, path: str, encode) -> dict:
    """Write the bytes that ``encode()`` returns; the file's result row, with the error of a failed one."""
    row = {"kind": kind, "id": ident, "path": None, "n_bytes": None, "error": None}
    try:
        return row | {"n_bytes": X.write_atomically(path, encode()), "path": path}
    except Exception as exc:  # a failed file becomes an error row
        return row | {"error": f"{type(exc).__name__}: {exc}"}


def pack_pictures(pixels: DataFrame, box: DataFrame) -> DataFrame:
    """(id, view, height, width, rgb) of every picture of (CellId, view, row, col, r, g, b)."""
    sized = pixels.withColumn("id", id_text("CellId")).crossJoin(F.broadcast(RD.picture_size(box)))  # a single row
    whole = F.col("view") == "all"

    def pack(picture: pa.Table) -> pa.Table:
        row = {name: picture[name][0].as_py() for name in ("id", "view", "height", "width")}
        row["rgb"] = X.dense_rgb(picture, row["height"], row["width"]).tobytes()
        return pa.Table.from_pylist([row], PACKED_ARROW)

    rows = sized.select("id", "view", "row", "col", "r", "g", "b", F.when(whole, F.col("tile_h")).otherwise(F.col("top_h")).alias("height"),
                        F.when(whole, F.col("tile_w")).otherwise(F.col("top_w")).alias("width"))
    return deal_out(rows, "id", "view").groupBy("id", "view").applyInArrow(pack, PACKED)


def stored_pictures(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three-view pictures that an earlier run wrote below ``out_dir``, packed."""
    def turn(batches):
        for pdf in batches:  # Spark's image source stores blue first
            yield pdf.assign(rgb=[np.frombuffer(data, np.uint8).reshape(-1, n)[:, 2::-1].tobytes()
                                  for data, n in zip(pdf["data"], pdf["nChannels"])]).drop(columns=["data", "nChannels"])

    images = spark.read.format("image").option("pathGlobFilter", "*.png").load(f"{out_dir}/{ARTIFACTS['cell_image_2d_all'][0]}")
    return images.select(F.regexp_extract("image.origin", r"([^/]+)\.png$", 1).alias("id"), F.lit("all").alias("view"), "image.height",
                         "image.width", "image.data", "image.nChannels").mapInPandas(turn, PACKED)


def write_pictures(pictures: DataFrame, out_dir: str) -> DataFrame:
    """Write each packed picture as a PNG; one result row per file."""
    folders = {"all": ARTIFACTS["cell_image_2d_all"][0], "yx": ARTIFACTS["cell_image_2d_yx"][0]}

    def write(batches):
        for pdf in batches:
            yield pd.DataFrame([written(f"picture_{p.view}", p.id, f"{out_dir}/{folders[p.view]}/{p.id}.png",
                                        lambda: X.png_bytes(np.frombuffer(p.rgb, np.uint8).reshape(p.height, p.width, 3)))
                                for p in pdf.itertuples()], columns=RESULT_SCHEMA.names)

    return pictures.mapInPandas(write, RESULT_SCHEMA)


def draw_sheet(tiles: pd.DataFrame, fig_width: int | None = None, fig_height: int | None = None) -> np.ndarray:
    """One sheet on black: pictures in their slots, those that are missing left out.

    A slot is as large as the largest picture. With a size in inches the sheet is stretched to it.
    """
    drawn = tiles[tiles["rgb"].notna()]
    height, width = (int(drawn[a].max()) if len(drawn) else 1 for a in ("height", "width"))
    sheet = np.zeros((int(tiles["n_rows"].iloc[0]) * height, int(tiles["n_cols"].iloc[0]) * width, 3), np.uint8)
    for t in drawn.itertuples():
        h, w = int(t.height), int(t.width)
        top, left = int(t.grid_row) * height, int(t.grid_col) * width
        sheet[top:top + h, left:left + w] = np.frombuffer(t.rgb, np.uint8).reshape(h, w, 3)
    for axis, inches in enumerate((fig_height, fig_width)):
        if inches is not None:
            n = inches * RESOLUTION
            sheet = sheet.take(np.arange(n) * sheet.shape[axis] // n, axis)
    return sheet


def write_sheets(layout: DataFrame, pictures: DataFrame, out_dir: str, captions: DataFrame | None = None,
                 fig_width: int | None = None, fig_height: int | None = None) -> DataFrame:
    """Draw every sheet of ``layout`` and write it as a PNG with its captions as text; one result row per file.

    ``pictures`` are packed, ``captions`` has CellId and caption. Of values such as "a b" and "a-b", which share a file name, the
    first gets the file and the others are errors.
    """
    name = sheet_file_name(F.col("column_name"), F.col("value"), F.col("page"))
    tiles = (layout.join(SH.captions(layout) if captions is None else captions, "CellId")
             .withColumns({"id": id_text("CellId"), "file": name}).withColumn("owner", F.min("value").over(Window.partitionBy("file")))
             .join(pictures.where("view = 'all'"), "id", "left"))

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        sheet = pdf.iloc[0]

        def encode():
            if sheet["owner"] != sheet["value"]:
                raise ValueError(f"{sheet['value']!r} has the same file name as {sheet['owner']!r}")
            captions = "\n".join(pdf.sort_values("slot")["caption"])
            return X.png_bytes(draw_sheet(pdf, fig_width, fig_height), {"Captions": captions})

        return pd.DataFrame([written("sheet", sheet["file"], f"{out_dir}/{SHEET_FOLDER}/{sheet['file']}", encode)])

    columns = [*SHEET, "slot", "grid_row", "grid_col", "n_rows", "n_cols", "caption", "file", "owner", "height", "width", "rgb"]
    return deal_out(tiles.select(*columns), *SHEET).groupBy(*SHEET).applyInPandas(write, RESULT_SCHEMA)


def finish_sheets(layout: DataFrame, pictures: DataFrame, out_dir: str, **drawing) -> DataFrame:
    """Write all sheets, their list (``sheets``) and the errors of failed ones (``sheet_errors``); returns the list."""
    files = keep_table(write_sheets(layout, pictures, out_dir, **drawing), f"{out_dir}/sheet_files", uuid.uuid4().hex)
    files.where("error IS NOT NULL").select("id", "error").write.mode("overwrite").json(f"{out_dir}/sheet_errors")
    SH.sheet_list(layout, out_dir).write.mode("overwrite").parquet(f"{out_dir}/sheets")
    return layout.sparkSession.read.parquet(f"{out_dir}/sheets")

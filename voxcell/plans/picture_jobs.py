"""Cell-image and contact-sheet jobs: crops, projections, pictures and exports.

The common box comes from the registered sizes of all cells (a global
percentile, one row). Crops, pictures and sheets are pixel tables keyed by
cell or by sheet; files are written from executors by grouped kernels.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxcell.functions.columns import ARTIFACTS, id_text
from voxcell.operators import render as RD
from voxcell.operators import sheets as SH
from voxcell.plans.feature_jobs import FeatureRun
from voxcell.plans.sheet_files import RESULT_ARROW, RESULT_SCHEMA, finish_sheets, pack_pictures, write_pictures, write_sheets, written
from voxcell.plans.standardize_jobs import CHANNELS
from voxcell.session import export_root
from voxcell.sources import exports as X


class PictureRun(FeatureRun):
    """A :class:`FeatureRun` that also derives crops, pictures and sheets."""

    def __init__(self, spark: SparkSession, root: str, bounding_box_percentile: float = 95.0,
                 bbox=None, projection_method: str = "max", metadata=("FOVId",),
                 max_cells: int = SH.DEFAULT_MAX_CELLS, **kw):
        super().__init__(spark, root, **kw)
        self.percentile, self.bbox, self.method = bounding_box_percentile, bbox, projection_method
        self.metadata, self.max_cells = list(metadata), max_cells

    @cached_property
    def box(self) -> DataFrame:
        """One row (c, z, y, x): the box all crops share."""
        sizes = self.registration_features.select("CellId", "imsize_registered")
        return self._keep(RD.bounding_box(sizes, self.percentile, self.bbox), "box")

    @cached_property
    def crop(self) -> DataFrame:
        """Aligned crops; with a ceiling adjustment, the raised membrane mask is cropped."""
        raised = None
        if self.k > 1:
            raised = self.std_cell_voxels.filter("in_membrane").select("CellId", "z", "y", "x")
        return self._keep(
            RD.crop_cells(self.standardized, self.cells, self.pose, self.box, raised), "crop")

    @cached_property
    def pictures(self) -> DataFrame:
        """(CellId, view, row, col, r, g, b) of both pictures of every cell."""
        return self._keep(RD.colorize(RD.projections(self.crop, self.box, self.method)),
                                         "pictures")

    @cached_property
    def layout(self) -> DataFrame:
        """Sheet slots of the cells that have pictures."""
        drawn = self.cells.join(self.pictures.select("CellId").distinct(), "CellId", "left_semi")
        return SH.sheet_layout(drawn, self.metadata, self.max_cells)

    @property
    def sheet_pixels(self) -> DataFrame:
        return RD.sheet_pixels(self.layout, self.pictures, self.box)

    # exports -------------------------------------------------------------
    @cached_property
    def packed_pictures(self) -> DataFrame:
        """Both pictures of every cell, one row each; files and sheets are made from these."""
        return self._keep(pack_pictures(self.pictures, self.box), "packed_pictures")

    def export_pictures(self, out_dir: str) -> DataFrame:
        """Write both PNG pictures of every cell; one result row per file."""
        return write_pictures(self.packed_pictures, out_dir)

    def export_sheets(self, out_dir: str) -> DataFrame:
        """Write every contact sheet as a PNG with the tile captions as text entries."""
        return write_sheets(self.layout, self.packed_pictures, out_dir)

    def export_fields(self, out_dir: str, only: DataFrame | None = None) -> DataFrame:
        """Write each standardized FOV (those in ``only``, if given) as a float OME-TIFF; one result row per file."""
        size = self.sizes.select("FOVId", *[F.col(f"out_{a}").alias(f"n_{a}") for a in "zyx"])
        size = size if only is None else size.join(only.select("FOVId"), "FOVId", "left_semi")
        rows = self.standardized.join(size, "FOVId").withColumn("id", id_text("FOVId"))
        return write_stacks(rows, "standardized_fov", out_dir, np.float32, self.desired)

    def export_crops(self, out_dir: str) -> DataFrame:
        """Write each cell crop as an 8-bit OME-TIFF; one result row per file."""
        box = self.box.select(*[F.col(a).alias(f"n_{a}") for a in "zyx"])
        to8 = {c: F.least(F.greatest(F.floor(F.col(c) * 255), F.lit(0)), F.lit(255)) for c in CHANNELS}
        rows = self.crop.withColumns(to8).withColumn("id", id_text("CellId")).crossJoin(F.broadcast(box))
        return write_stacks(rows, "cell_image_3d", out_dir, np.uint8, self.desired)

    def export_stacks(self, out_dir: str) -> DataFrame:
        return self.export_fields(out_dir).unionByName(self.export_crops(out_dir))

    def export_features(self, out_dir: str, cells: DataFrame | None = None) -> DataFrame:
        """Write each cell's feature record as a JSON file; one result row per file.

        With ``cells``, each of these gets a file; one that alignment left empty has only its ``CellId`` there.
        """
        features = self.features if cells is None else cells.select("CellId").join(self.features, "CellId", "left")
        records = features.select(id_text("CellId").alias("id"), F.to_json(F.struct("*")).alias("record"))
        folder, suffix = ARTIFACTS["cell_features"]

        def write(batches):
            for pdf in batches:
                yield pd.DataFrame(
                    [written("cell_features", ident, f"{out_dir}/{folder}/{ident}{suffix}", record.encode)
                     for ident, record in zip(pdf["id"], pdf["record"])], columns=RESULT_SCHEMA.names)

        return records.mapInPandas(write, RESULT_SCHEMA)


def write_stacks(rows: DataFrame, kind: str, out_dir: str, dtype, pixel_sizes) -> DataFrame:
    """Write one OME-TIFF per ``id`` from voxel rows that carry the volume's size (n_z, n_y, n_x)."""
    folder, suffix = ARTIFACTS[kind]

    def write(voxels: pa.Table) -> pa.Table:
        def encode():
            data = np.zeros([len(CHANNELS)] + [voxels[f"n_{a}"][0].as_py() for a in "zyx"], dtype=dtype)
            at = tuple(voxels[a].to_numpy() for a in "zyx")
            for volume, channel in zip(data, CHANNELS):
                volume[at] = voxels[channel].to_numpy().astype(dtype)
            return X.ome_tiff_bytes(data, CHANNELS, pixel_sizes)

        ident = voxels["id"][0].as_py()
        return pa.Table.from_pylist([written(kind, ident, f"{out_dir}/{folder}/{ident}{suffix}", encode)], RESULT_ARROW)

    return rows.select("id", "z", "y", "x", *CHANNELS, "n_z", "n_y", "n_x").groupBy("id").applyInArrow(write, RESULT_SCHEMA)


def _run(spark, root, **kw) -> PictureRun:
    return PictureRun(spark, root, **kw)


def cell_bounding_box(spark: SparkSession, root: str, percentile: float = 95.0, bbox=None) -> DataFrame:
    """The common crop box (c, z, y, x) from the exact percentile of registered sizes."""
    return _run(spark, root, bounding_box_percentile=percentile, bbox=bbox).box


def approx_bounding_box(spark: SparkSession, root: str, percentile: float = 95.0) -> DataFrame:
    """The common crop box from approximate percentiles, in one pass over many cells."""
    run = _run(spark, root)
    sizes = run.registration_features.select("CellId", "imsize_registered")
    return RD.bounding_box(sizes, percentile, exact=False)


def crop_cells(spark: SparkSession, root: str) -> DataFrame:
    """Aligned, unmasked crops of every cell in the common box."""
    return _run(spark, root).crop


def project_cells(spark: SparkSession, root: str, axis: str = "z", method: str = "max") -> DataFrame:
    """Masked DNA, membrane and structure of every crop, flattened along ``axis``."""
    run = _run(spark, root)
    return RD.project_cells(run.crop, run.box, axis, method)


def colorize_projections(spark: SparkSession, root: str, method: str = "max") -> DataFrame:
    """The top-view picture of every cell as 8-bit RGB pixels."""
    run = _run(spark, root, projection_method=method)
    return run.pictures.filter(F.col("view") == "yx")


def three_view_pictures(spark: SparkSession, root: str, method: str = "max") -> DataFrame:
    """Top, front and side projections of every cell on one RGB canvas."""
    run = _run(spark, root, projection_method=method)
    return run.pictures.filter(F.col("view") == "all")


def cell_images(spark: SparkSession, root: str, bounding_box_percentile: float = 95.0, bbox=None,
                projection_method: str = "max") -> DataFrame:
    """Both pictures of every cell, drawn from its crop in the common box."""
    return _run(spark, root, bounding_box_percentile=bounding_box_percentile, bbox=bbox,
                projection_method=projection_method).pictures


def render_contact_sheets(spark: SparkSession, root: str, metadata=("FOVId",),
                          max_cells: int = SH.DEFAULT_MAX_CELLS) -> DataFrame:
    """Every contact sheet's pixels: three-view pictures in their grid slots on black."""
    return _run(spark, root, metadata=metadata, max_cells=max_cells).sheet_pixels


def export_cell_pictures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write both pictures of every cell and every contact sheet as PNG files."""
    run = _run(spark, root)
    out = out_dir or export_root(spark)
    return run.export_pictures(out).unionByName(run.export_sheets(out))


def export_standardized_stacks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every standardized FOV and every cell crop as an OME-TIFF file."""
    return _run(spark, root).export_stacks(out_dir or export_root(spark))


def write_diagnostic_sheets(spark: SparkSession, root: str, out_dir: str, metadata=("FOVId",),
                            max_cells: int = SH.DEFAULT_MAX_CELLS) -> DataFrame:
    """The sheets step on its own: draw and write every sheet, its list and its errors.

    A missing grouping column fails before any work. Writes
    ``diagnostic_sheets/*.png``, the sheet list (``sheets``, Parquet) and the
    failed sheets (``sheet_errors``, JSON lines) under ``out_dir``, and
    returns the sheet list read back.
    """
    run = _run(spark, root, metadata=metadata, max_cells=max_cells)
    SH.group_values(run.manifest, list(metadata))
    return finish_sheets(run.layout, run.packed_pictures, out_dir)

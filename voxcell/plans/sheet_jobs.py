"""Contact-sheet and error-list jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxcell.functions.columns import id_text
from voxcell.operators import sheets as SH
from voxcell.operators.cells import shape_unaligned
from voxcell.plans.image_jobs import ImageRun
from voxcell.plans.picture_jobs import PictureRun
from voxcell.plans.sheet_files import finish_sheets
from voxcell.session import export_root
from voxcell.sources.manifest_io import save_table


def sheet_layout(spark: SparkSession, root: str, metadata=("FOVId",),
                 max_cells: int = SH.DEFAULT_MAX_CELLS) -> DataFrame:
    """Page and grid slot of every processable cell on its group's sheets."""
    return SH.sheet_layout(ImageRun(spark, root).cells, metadata, max_cells)


def diagnostic_sheets(spark: SparkSession, root: str, metadata=("FOVId",),
                      max_cells: int = SH.DEFAULT_MAX_CELLS, out_dir: str | None = None) -> DataFrame:
    """Draw the contact sheets of all processable cells below ``out_dir``; one row per (column, value, page).

    Cells without a picture leave their slot black. The list and the errors of failed sheets are written as well.
    """
    run = PictureRun(spark, root)
    layout = run._keep(SH.sheet_layout(run.cells, metadata, max_cells), "layout")
    finish_sheets(layout, run.packed_pictures, out_dir or export_root(spark))
    return SH.sheet_list(layout).select("column_name", "value", "page", "n_cells", "DiagnosticSheetPath")


def tile_captions(spark: SparkSession, root: str) -> DataFrame:
    return SH.captions(SH.sheet_layout(ImageRun(spark, root).cells))


def feature_sheets(spark: SparkSession, root: str, metadata=("FOVId",), max_cells: int = SH.DEFAULT_MAX_CELLS,
                   feature: str = "cell_volume", fig_width: int | None = None,
                   fig_height: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Draw contact sheets in the given size (inches) whose captions show a shape feature of each cell.

    Returns each cell's caption and the size of its sheet. Without a size, pictures are drawn pixel by pixel.
    """
    run = PictureRun(spark, root)
    layout = run._keep(SH.sheet_layout(run.cells, metadata, max_cells), "layout")
    features = run._keep(shape_unaligned(run.cell_voxels), "shapes")
    finish_sheets(layout, run.packed_pictures, out_dir or export_root(spark), captions=SH.captions(layout, features, feature),
                  fig_width=fig_width, fig_height=fig_height)
    return SH.feature_captions(layout, features, feature, fig_width, fig_height)


def step_errors(run: ImageRun) -> DataFrame:
    """Every item rejected by the validation jobs, as (step, id, reason)."""
    cells = run.quarantine.select(F.lit("cells").alias("step"), id_text("CellId").alias("id"), "reason")
    images = run.errors.select(F.lit("images").alias("step"), id_text("FOVId").alias("id"), "reason")
    const = run.violations.select(F.lit("fov_constant").alias("step"), id_text("FOVId").alias("id"),
                                  F.concat(F.lit("varies:"), F.col("column_name")).alias("reason"))
    return cells.unionByName(images).unionByName(const)


def collect_step_errors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """:func:`step_errors` of all steps, also written to ``out_dir/errors`` as JSON lines."""
    return save_table(step_errors(ImageRun(spark, root)), f"{out_dir or export_root(spark)}/errors", "json")

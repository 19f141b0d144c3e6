"""Contact-sheet layout: grouping cells by metadata values, paginating every
group and placing each cell in a grid slot.

Each grouping column is grouped on its own. Numbering cells within a value
uses :func:`~voxcell.operators.ranking.rank_within_groups`, so one value
holding most cells still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxcell.functions.columns import grid_columns, sheet_path, tile_caption
from voxcell.operators.ranking import rank_within_groups
from voxcell.operators.validation import MissingDataError

DEFAULT_MAX_CELLS = 200


def group_values(cells: DataFrame, metadata: list[str]) -> DataFrame:
    """(column_name, value, CellId): one row per cell and grouping column.

    Values become text (integers in decimal). Null and empty values get no
    sheet; a zero does.
    """
    missing = [c for c in metadata if c not in cells.columns]
    if missing:
        raise MissingDataError(missing)
    long = cells.select("CellId", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in metadata])).alias("_g")).select("_g.column_name", "_g.value", "CellId")
    return long.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def sheet_layout(cells: DataFrame, metadata=("FOVId",), max_cells: int = DEFAULT_MAX_CELLS) -> DataFrame:
    """Page, slot and grid position of every cell on its group's sheets."""
    if max_cells < 1:
        raise ValueError("max_cells must be positive")
    groups = group_values(cells, list(metadata))
    ranked = rank_within_groups(groups, ["column_name", "value"], ["CellId"], out="k")
    paged = ranked.select("column_name", "value", "CellId",
                          (F.floor(F.col("k") / max_cells) + 1).cast("int").alias("page"),
                          F.pmod(F.col("k"), F.lit(max_cells)).cast("int").alias("slot"))
    page = Window.partitionBy("column_name", "value", "page")
    n = F.count(F.lit(1)).over(page)
    laid = paged.withColumn("n", n).withColumn("n_cols", grid_columns(F.col("n")))
    return laid.select(
        "column_name", "value", "CellId", "page", "slot", "n_cols",
        (F.col("n_cols") + 1).alias("n_rows"),
        F.floor(F.col("slot") / F.col("n_cols")).cast("int").alias("grid_row"),
        F.pmod(F.col("slot"), F.col("n_cols")).cast("int").alias("grid_col"))


def sheet_list(layout: DataFrame, out_dir: str | None = None) -> DataFrame:
    """One row per sheet: (column_name, value, page, n_cells, DiagnosticSheetPath)."""
    per = layout.groupBy("column_name", "value", "page").agg(F.count(F.lit(1)).alias("n_cells"))
    return per.withColumn("DiagnosticSheetPath",
                          sheet_path(F.col("column_name"), F.col("value"), F.col("page"), out_dir))


def feature_captions(layout: DataFrame, features: DataFrame, feature: str, fig_width: int | None = None,
                     fig_height: int | None = None) -> DataFrame:
    """Each tile's caption with the cell's ``feature``, and its sheet's size in inches.

    A sheet is 7 inches wide per grid column and 5 high per grid row unless a size is given. A cell without
    the feature reads ``None``.
    """
    width = 7 * F.col("n_cols") if fig_width is None else F.lit(fig_width)
    height = 5 * F.col("n_rows") if fig_height is None else F.lit(fig_height)
    return layout.join(captions(layout, features, feature), "CellId").select(
        "column_name", "value", "CellId", "page", "caption", width.cast("int").alias("fig_width"),
        height.cast("int").alias("fig_height"))


def sheet_sizes(layout: DataFrame) -> DataFrame:
    """Tiles per sheet: the largest slot plus one."""
    return layout.groupBy("column_name", "value", "page").agg((F.max("slot") + 1).alias("n_tiles"))


def captions(layout: DataFrame, features: DataFrame | None = None,
             feature: str | None = None) -> DataFrame:
    """(CellId, caption) for every cell with a tile, optionally with a feature value."""
    cells = layout.select("CellId").distinct()
    if feature is None or features is None:
        return cells.select("CellId", tile_caption("CellId").alias("caption"))
    j = cells.join(features.select("CellId", F.col(feature).alias("_f")), "CellId", "left")
    return j.select("CellId", tile_caption("CellId", feature, F.col("_f")).alias("caption"))

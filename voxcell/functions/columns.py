"""Column expressions shared by the jobs: file names, captions and casts.

All of these build JVM-side expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output sub-folder and file suffix of each artifact a run writes.
ARTIFACTS = {
    "standardized_fov": ("standardized_fovs", ".ome.tiff"),
    "cell_features": ("cell_features", ".json"),
    "cell_image_3d": ("cell_images_3d", ".ome.tiff"),
    "cell_image_2d_all": ("cell_images_2d_all_proj", ".png"),
    "cell_image_2d_yx": ("cell_images_2d_yx_proj", ".png"),
}
SHEET_FOLDER = "diagnostic_sheets"


def id_text(c) -> Column:
    """An id as text: integers print in decimal, text stays as it is."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def artifact_path(out_dir: str, kind: str, item_id) -> Column:
    """``out_dir/<folder>/<id><suffix>`` for one of :data:`ARTIFACTS`."""
    folder, suffix = ARTIFACTS[kind]
    return F.concat(F.lit(f"{out_dir}/{folder}/"), id_text(item_id), F.lit(suffix))


def sheet_file_name(column_name, value, page) -> Column:
    """``<column>_<value with spaces as '-'>_<page>.png``."""
    col = F.lit(column_name) if isinstance(column_name, str) else column_name
    return F.concat(col, F.lit("_"), F.replace(value, F.lit(" "), F.lit("-")),
                    F.lit("_"), page.cast("string"), F.lit(".png"))


def sheet_path(column_name, value, page, out_dir: str | None = None) -> Column:
    """Relative (or, given ``out_dir``, absolute) path of a contact sheet."""
    prefix = f"{SHEET_FOLDER}/" if out_dir is None else f"{out_dir}/{SHEET_FOLDER}/"
    return F.concat(F.lit(prefix), sheet_file_name(column_name, value, page))


def tile_caption(cell_id, feature: str | None = None, value=None) -> Column:
    """Caption of one tile: ``CellID: <id>``, plus a feature value if given; a null value reads ``None``."""
    base = F.concat(F.lit("CellID: "), id_text(cell_id))
    if feature is None:
        return base
    return F.concat(F.lit("CellId: "), id_text(cell_id), F.lit(f", \n {feature}: "),
                    F.coalesce(value.cast("string"), F.lit("None")))


def to_uint8(v: Column) -> Column:
    """Scale a value in [0, 1] to 0..255 by truncation, clamped."""
    return F.least(F.greatest(F.floor(v * 255), F.lit(0)), F.lit(255)).cast("short")


def masked_uint16(v: Column, mask: Column) -> Column:
    """``floor(v * 256)`` inside the mask, 0 outside: the measurement scale."""
    return F.when(mask, F.floor(v * 256)).otherwise(F.lit(0)).cast("int")


def binarize(v: Column, threshold: float = 0.5) -> Column:
    """Turn an interpolated mask back into a boolean with a strict ``>``."""
    return v > F.lit(threshold)


def sphericity(volume: Column, faces: Column) -> Column:
    """Wadell sphericity from a voxel count and an exposed face count.

    ``pi^(1/3) * (6 V)^(2/3) / A``; null when the mask is empty.
    """
    return F.when(volume > 0, F.lit(math.pi ** (1.0 / 3.0))
                  * F.pow(F.lit(6.0) * volume, F.lit(2.0 / 3.0)) / faces)


def grid_columns(n: Column) -> Column:
    """Columns of a contact-sheet grid holding ``n`` tiles."""
    return F.floor(F.sqrt(n) + F.lit(0.5)).cast("int")

"""Per-cell feature records on aligned cells.

* Registration: the FOV's shape (C, Y, X, Z), the membrane centre before
  alignment (y, x, z), the angle, the flips (y, x, z) and the registered
  shape (C, Z, Y, X).
* Intensity and shape, with prefix ``dna_`` (DNA inside the nucleus) or
  ``cell_`` (membrane inside the cell): intensities are measured on the
  16-bit scale ``floor(v * 256)``; ``shape_volume`` counts voxels,
  ``shape_surface_area`` counts exposed voxel faces and
  ``shape_sphericity = pi^(1/3) (6 V)^(2/3) / A``.
* Structure localization: the structure channel is enhanced by a difference
  of Gaussians (widths 1 and 5); a cytoplasm voxel (in the cell, not in the
  nucleus) is distal when its squared distance to the nucleus exceeds its
  squared distance to the outside of the cell. The distal ratio is the mean
  enhanced signal over distal voxels divided by that over all cytoplasm.

Intensity and shape features are aggregates. Localization needs dense
filters and distance transforms over one cell, so it runs as an
Arrow-batched pandas kernel per cell: the group is one aligned cell, whose
size is bounded by the physical size of a cell, not by the data set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxcell.functions.columns import sphericity
from voxcell.operators.cells import exposed_faces
from voxcell.operators.stencils import filter_axis, gaussian_weights
from voxcell.session import deal_out

N_CHANNELS = 6
# Widths of the two Gaussians whose difference enhances small structures.
DOG_SMALL, DOG_LARGE = 1.0, 5.0


def registration_features(pose: DataFrame, registered_shape: DataFrame,
                          fov_shape: DataFrame, cell_fov: DataFrame) -> DataFrame:
    """One row per aligned cell with the registration record."""
    j = (pose.join(registered_shape, "CellId", "inner")
         .join(cell_fov.select("CellId", "FOVId").dropDuplicates(["CellId"]), "CellId", "inner")
         .join(fov_shape, "FOVId", "left"))
    c = F.lit(N_CHANNELS)
    return j.select(
        "CellId",
        F.array(c, F.col("fov_y"), F.col("fov_x"), F.col("fov_z")).alias("imsize_orig"),
        F.array(F.col("cy"), F.col("cx"), F.col("cz")).alias("com"),
        F.col("angle"),
        F.array(F.when(F.col("flip_y") < 0, 1).otherwise(0), F.when(F.col("flip_x") < 0, 1).otherwise(0),
                F.lit(0)).alias("flipdim"),
        F.array(c, F.col("size_z"), F.col("size_y"), F.col("size_x")).alias("imsize_registered"))


def intensity_shape_features(registered: DataFrame, prefix: str, channel: str, mask: str) -> DataFrame:
    """``<prefix>intensity_*`` and ``<prefix>shape_*`` of one channel inside one mask."""
    inside = registered.filter(F.col(mask))
    v = F.floor(F.col(channel) * 256).cast("bigint")
    stats = inside.groupBy("CellId").agg(
        F.avg(v).alias(f"{prefix}intensity_mean"),
        F.median(v).alias(f"{prefix}intensity_median"),
        F.sum(v).alias(f"{prefix}intensity_sum"),
        F.min(v).alias(f"{prefix}intensity_min"),
        F.max(v).alias(f"{prefix}intensity_max"),
        F.stddev_pop(v).alias(f"{prefix}intensity_std"))
    faces = exposed_faces(inside.select("CellId", F.lit(mask).alias("mask"), "z", "y", "x"))
    shape = faces.select("CellId", F.col("volume").alias(f"{prefix}shape_volume"),
                         F.col("faces").alias(f"{prefix}shape_surface_area"),
                         sphericity(F.col("volume"), F.col("faces")).alias(f"{prefix}shape_sphericity"))
    cells = registered.select("CellId").distinct()
    out = cells.join(stats, "CellId", "left").join(shape, "CellId", "left")
    return out.withColumns({
        f"{prefix}intensity_sum": F.coalesce(F.col(f"{prefix}intensity_sum"), F.lit(0)),
        f"{prefix}shape_volume": F.coalesce(F.col(f"{prefix}shape_volume"), F.lit(0)),
        f"{prefix}shape_surface_area": F.coalesce(F.col(f"{prefix}shape_surface_area"), F.lit(0))})


def squared_distance_to(zero: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distance of every voxel to the nearest ``zero`` voxel.

    Separable: along each axis in turn, every voxel takes the smallest value of its line plus the squared
    offset to it. Whole volumes are compared one offset at a time, so memory stays at a few volumes, and the
    offsets end once their square alone exceeds every distance left.
    """
    far = sum(s * s for s in zero.shape) + 1
    d = np.where(zero, 0, far).astype(np.int64)
    for axis in range(d.ndim):
        lines = np.moveaxis(d, axis, 0)
        best = lines.copy()
        for offset in range(1, len(lines)):
            if offset * offset >= best.max():
                break
            np.minimum(best[offset:], lines[:-offset] + offset * offset, out=best[offset:])
            np.minimum(best[:-offset], lines[offset:] + offset * offset, out=best[:-offset])
        d = np.moveaxis(best, 0, axis)
    return np.where(d >= far, np.inf, d)


LOCALIZATION_FIELDS = [
    ("dna_cell_struct_cyto_distal_ratio", T.DoubleType()),
    ("struct_enhanced_mean_cell", T.DoubleType()),
    ("struct_enhanced_mean_nucleus", T.DoubleType()),
    ("struct_enhanced_mean_cyto", T.DoubleType()),
    ("struct_cyto_distal_fraction", T.DoubleType()),
    ("error", T.StringType()),
]


def localization_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    """One aligned cell (sparse rows) in, one row of localization features out."""
    cell = pdf["CellId"].iloc[0]
    shape = (int(pdf["size_z"].iloc[0]), int(pdf["size_y"].iloc[0]), int(pdf["size_x"].iloc[0]))
    z, y, x = pdf["z"].to_numpy(), pdf["y"].to_numpy(), pdf["x"].to_numpy()
    nuc = np.zeros(shape, dtype=bool)
    mem = np.zeros(shape, dtype=bool)
    struct = np.zeros(shape)
    nuc[z, y, x] = pdf["in_nucleus"].to_numpy()
    mem[z, y, x] = pdf["in_membrane"].to_numpy()
    struct[z, y, x] = pdf["structure"].to_numpy()
    blurred = {}
    for sigma in (DOG_SMALL, DOG_LARGE):
        w = gaussian_weights(sigma)
        b = struct
        for axis in range(3):
            b = filter_axis(b, w, axis)
        blurred[sigma] = b
    enhanced = np.maximum(blurred[DOG_SMALL] - blurred[DOG_LARGE], 0.0)
    cyto = mem & ~nuc

    def mean(sel):
        return float(enhanced[sel].mean()) if sel.any() else None

    ratio = fraction = None
    if nuc.any() and cyto.any():
        # Pad by one voxel of outside so the box border counts as outside.
        outside = np.pad(~mem, 1, constant_values=True)
        d_out = squared_distance_to(outside)[1:-1, 1:-1, 1:-1]
        d_nuc = squared_distance_to(nuc)
        distal = cyto & (d_nuc > d_out)
        fraction = float(distal.sum()) / float(cyto.sum())
        cyto_mean = mean(cyto)
        if distal.any() and cyto_mean:
            ratio = mean(distal) / cyto_mean
    return pd.DataFrame([{"CellId": cell, "dna_cell_struct_cyto_distal_ratio": ratio,
                          "struct_enhanced_mean_cell": mean(mem),
                          "struct_enhanced_mean_nucleus": mean(nuc),
                          "struct_enhanced_mean_cyto": mean(cyto),
                          "struct_cyto_distal_fraction": fraction}])


def localize_or_report(pdf: pd.DataFrame) -> pd.DataFrame:
    """:func:`localization_kernel`, or a row with the ``error`` of a cell that can't be measured."""
    try:
        row = localization_kernel(pdf)
        error = None
    except Exception as exc:  # one bad cell must not stop the others
        row = pd.DataFrame({"CellId": pdf["CellId"].iloc[:1].to_numpy()})
        error = f"{type(exc).__name__}: {exc}"
    return row.reindex(columns=["CellId"] + [n for n, _ in LOCALIZATION_FIELDS]).assign(error=error)


def structure_localization(registered: DataFrame) -> DataFrame:
    """Localization features of every aligned cell (see module notes), or the ``error`` that prevented them."""
    schema = T.StructType([T.StructField("CellId", registered.schema["CellId"].dataType)]
                          + [T.StructField(n, t) for n, t in LOCALIZATION_FIELDS])
    cols = ["CellId", "z", "y", "x", "in_nucleus", "in_membrane", "structure",
            "size_z", "size_y", "size_x"]
    return deal_out(registered.select(*cols), "CellId").groupBy("CellId").applyInPandas(localize_or_report, schema)


def merge_features(*frames: DataFrame, key: str = "CellId") -> DataFrame:
    """One row per key joining all frames; a later frame wins on a repeated name.

    Rows are kept for keys of the first frame.
    """
    out = frames[0]
    for frame in frames[1:]:
        repeated = [c for c in frame.columns if c != key and c in out.columns]
        out = out.drop(*repeated).join(frame, key, "left")
    return out

"""Selecting cells on standardized volumes, finding their pose and aligning them.

Pose. Over a cell's membrane mask, the major angle in the image plane is
``atan2(2 mu11, mu20 - mu02) / 2`` from second central moments (0 for an
isotropic mask). After rotating by minus that angle, x or y is flipped when
its third central moment is below ``-1e-9`` (rounded to nine decimals
first); z is never flipped.

Alignment. The cell is centred on its membrane centroid rounded to a voxel,
rotated about z by minus the angle and flipped. Output voxel ``p`` (an
integer position relative to the centre) takes the bilinear interpolation in
y and x of the source at the inverse image of ``p``, zero outside. Rather
than gathering four neighbours per output voxel, each source voxel scatters
into the at most 3 x 3 outputs whose inverse image lies within one voxel of
it, with the bilinear weight; a ``groupBy`` on the output position sums the
contributions. This is exactly inverse-mapping interpolation, done as one
shuffle with map-side partial sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxcell.operators.images import ROLES

LABELS = ["nucleus_segmentation", "membrane_segmentation"]
MASKS = ["in_nucleus", "in_membrane"]
# Value columns carried through alignment: the two masks as 0/1 and the four
# intensities.
ALIGNED_VALUES = ["nuc", "mem"] + ROLES
FLIP_TOLERANCE = 1e-9
# How far from its centre a rotated square of half-width 1 reaches.
REACH = math.sqrt(2.0)


def select_cells(standardized: DataFrame, cells: DataFrame) -> DataFrame:
    """(CellId, FOVId, z, y, x, in_nucleus, in_membrane, *intensities).

    Each voxel is matched to the cells whose index it carries in either label
    channel: a distinct list of its non-zero labels is exploded and joined on
    (FOVId, CellIndex), so a voxel meets only the cells it belongs to.
    """
    c = cells.filter(F.col("CellIndex").isNotNull() & (F.col("CellIndex") != 0)).select(
        "CellId", "FOVId", "CellIndex").dropDuplicates(["CellId"])
    labelled = standardized.filter((F.col(LABELS[0]) != 0) | (F.col(LABELS[1]) != 0))
    exploded = labelled.withColumn("CellIndex", F.explode(F.array_distinct(
        F.array(F.col(LABELS[0]), F.col(LABELS[1]))))).filter(F.col("CellIndex") != 0)
    j = exploded.join(c, ["FOVId", "CellIndex"], "inner")
    return j.select("CellId", "FOVId", "z", "y", "x",
                    (F.col(LABELS[0]) == F.col("CellIndex")).alias("in_nucleus"),
                    (F.col(LABELS[1]) == F.col("CellIndex")).alias("in_membrane"), *ROLES)


def mask_intensities(cell_voxels: DataFrame) -> DataFrame:
    """DNA kept inside the nucleus mask, the other intensities inside the membrane mask."""
    zero = F.lit(0.0)
    return cell_voxels.withColumns({
        "dna": F.when(F.col("in_nucleus"), F.col("dna")).otherwise(zero),
        **{r: F.when(F.col("in_membrane"), F.col(r)).otherwise(zero) for r in ROLES[1:]}})


def _third(a: Column, b: Column, mu30, mu21, mu12, mu03) -> Column:
    """Third central moment along the direction (a, b) from the four moments."""
    return (a * a * a * mu30 + 3 * a * a * b * mu21 + 3 * a * b * b * mu12 + b * b * b * mu03)


def cell_pose(cell_voxels: DataFrame) -> DataFrame:
    """Per cell with a membrane mask: centroid, angle (degrees) and flips.

    Two aggregates over the membrane voxels: the first gives the centroid and
    the second moments, the second the third central moments about that
    centroid (two passes keep the sums well conditioned).
    """
    memb = cell_voxels.filter(F.col("in_membrane")).select("CellId", "z", "y", "x")
    first = memb.groupBy("CellId").agg(
        F.count(F.lit(1)).alias("n"), F.avg("z").alias("cz"), F.avg("y").alias("cy"),
        F.avg("x").alias("cx"), F.var_pop("x").alias("mu20"), F.var_pop("y").alias("mu02"),
        F.covar_pop("x", "y").alias("mu11"))
    theta = F.atan2(2 * F.col("mu11"), F.col("mu20") - F.col("mu02")) / 2
    first = first.withColumn("theta", F.when((F.col("mu11") == 0) & (F.col("mu20") == F.col("mu02")),
                                             F.lit(0.0)).otherwise(theta))
    j = memb.join(first.select("CellId", "cx", "cy"), "CellId", "inner")
    dx, dy = F.col("x") - F.col("cx"), F.col("y") - F.col("cy")
    third = j.groupBy("CellId").agg(
        F.avg(dx * dx * dx).alias("mu30"), F.avg(dx * dx * dy).alias("mu21"),
        F.avg(dx * dy * dy).alias("mu12"), F.avg(dy * dy * dy).alias("mu03"))
    p = first.join(third, "CellId", "inner")
    c, s = F.cos(F.col("theta")), F.sin(F.col("theta"))
    mus = [F.col(m) for m in ("mu30", "mu21", "mu12", "mu03")]
    m3x = F.round(_third(c, s, *mus), 9)
    m3y = F.round(_third(-s, c, *mus), 9)
    return p.select(
        "CellId", "n", "cz", "cy", "cx",
        F.degrees("theta").alias("angle"),
        F.when(m3x < -FLIP_TOLERANCE, -1).otherwise(1).alias("flip_x"),
        F.when(m3y < -FLIP_TOLERANCE, -1).otherwise(1).alias("flip_y"),
        F.floor(F.col("cz") + 0.5).cast("int").alias("oz"),
        F.floor(F.col("cy") + 0.5).cast("int").alias("oy"),
        F.floor(F.col("cx") + 0.5).cast("int").alias("ox"))


def _forward(pose_angle: Column, fx: Column, fy: Column, dy: Column, dx: Column):
    """Aligned (u_y, u_x) of an offset (dy, dx) from the centre."""
    t = F.radians(pose_angle)
    c, s = F.cos(t), F.sin(t)
    ux = (c * dx + s * dy) * fx
    uy = (-s * dx + c * dy) * fy
    return uy, ux


def _inverse(pose_angle: Column, fx: Column, fy: Column, py: Column, px: Column):
    """Source offset (dy, dx) whose aligned position is (py, px)."""
    t = F.radians(pose_angle)
    c, s = F.cos(t), F.sin(t)
    vx, vy = px * fx, py * fy
    return s * vx + c * vy, c * vx - s * vy


def scatter_aligned(src: DataFrame, pose: DataFrame, values: list[str],
                    keep=None) -> DataFrame:
    """Rigidly align ``src`` voxels by ``pose`` onto integer positions about the centre.

    ``src`` has (CellId, z, y, x, *values); ``pose`` has CellId, angle,
    flip_x, flip_y and the rounded centre (oz, oy, ox). ``keep``, if given,
    is a condition on the aligned offsets (columns ``pz``, ``py``, ``px``)
    and the pose's columns that limits the outputs, for example to a box;
    it is applied before the shuffle. Returns
    (CellId, pz, py, px, *values) summed over contributions.
    """
    j = src.join(pose, "CellId", "inner")
    dy, dx = F.col("y") - F.col("oy"), F.col("x") - F.col("ox")
    uy, ux = _forward(F.col("angle"), F.col("flip_x"), F.col("flip_y"), dy, dx)
    j = j.withColumns({"_uy": uy, "_ux": ux, "pz": F.col("z") - F.col("oz")})
    j = j.withColumn("py", F.explode(F.sequence(F.ceil(F.col("_uy") - REACH).cast("int"),
                                                F.floor(F.col("_uy") + REACH).cast("int"))))
    j = j.withColumn("px", F.explode(F.sequence(F.ceil(F.col("_ux") - REACH).cast("int"),
                                                F.floor(F.col("_ux") + REACH).cast("int"))))
    sy, sx = _inverse(F.col("angle"), F.col("flip_x"), F.col("flip_y"), F.col("py"), F.col("px"))
    w = (F.greatest(F.lit(0.0), 1 - F.abs(sy - dy)) * F.greatest(F.lit(0.0), 1 - F.abs(sx - dx)))
    j = j.withColumn("_w", w).filter(F.col("_w") > 1e-12)
    if keep is not None:
        j = j.filter(keep)
    scattered = j.select("CellId", "pz", "py", "px", *[(F.col("_w") * F.col(v)).alias(v) for v in values])
    return scattered.groupBy("CellId", "pz", "py", "px").agg(*[F.sum(v).alias(v) for v in values])


def register_cells(cell_voxels: DataFrame, pose: DataFrame) -> DataFrame:
    """Masked cells aligned to their major axis, masks re-binarized with ``> 0.5``.

    Returns (CellId, z, y, x, in_nucleus, in_membrane, *intensities) where
    (z, y, x) index the cell's own registered box, whose size per axis is
    ``2 r + 1`` with ``r`` the largest absolute aligned offset in either mask.
    """
    masked = mask_intensities(cell_voxels).select(
        "CellId", "z", "y", "x", F.col("in_nucleus").cast("double").alias("nuc"),
        F.col("in_membrane").cast("double").alias("mem"), *ROLES)
    aligned = scatter_aligned(masked, pose, ALIGNED_VALUES)
    aligned = aligned.withColumns({"in_nucleus": F.col("nuc") > 0.5, "in_membrane": F.col("mem") > 0.5})
    in_mask = F.col("in_nucleus") | F.col("in_membrane")
    radius = aligned.groupBy("CellId").agg(*[
        F.coalesce(F.max(F.when(in_mask, F.abs(F.col(f"p{a}")))), F.lit(0)).alias(f"r{a}") for a in "zyx"])
    j = aligned.join(radius, "CellId", "inner")
    inside = (F.abs(F.col("pz")) <= F.col("rz")) & (F.abs(F.col("py")) <= F.col("ry")) \
        & (F.abs(F.col("px")) <= F.col("rx"))
    return j.filter(inside).select(
        "CellId", *[(F.col(f"p{a}") + F.col(f"r{a}")).cast("int").alias(a) for a in "zyx"],
        "in_nucleus", "in_membrane", *ROLES,
        *[(2 * F.col(f"r{a}") + 1).cast("int").alias(f"size_{a}") for a in "zyx"])

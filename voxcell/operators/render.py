"""Cell crops in a common box, projections, RGB pictures and contact sheets.

Pictures are pixel tables ``(CellId, view, row, col, r, g, b)`` with
``view`` either ``yx`` (the top view) or ``all`` (top, front and side views
on one canvas); absent pixels are black. Contact sheets are the same pixels
shifted to each cell's grid slot.

Projections. Methods are ``max``, ``mean`` and ``sum``; ``mean`` divides by
the box depth along the projected axis, so voxels missing from the sparse
crop count as zero. The three-view canvas is ``(Y + Z)`` rows by
``(X + Z)`` columns: the YX view top left, the ZX view below it and the ZY
view to its right. Every crop voxel is sent to its pixel in each view at
once, so one ``groupBy`` builds both pictures of every cell.

Colour. DNA is blue, membrane red and structure green; one factor per
picture maps its brightest channel value to 255, and values are truncated
to 8 bits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxcell.operators import align as A
from voxcell.operators.images import ROLES
from voxcell.operators.summaries import APPROX_ACCURACY

AXES = "zyx"
# Side, in voxels, of the square tiles by which voxels meet the cells near them.
TILE = 32
PROJECTION_METHODS = ("max", "mean", "sum")
# Masked channels drawn in pictures and the mask each one is multiplied by.
PICTURE_CHANNELS = {"dna": "nucleus_segmentation", "membrane": "membrane_segmentation",
                    "structure": "membrane_segmentation"}


def bounding_box(registered_sizes: DataFrame, percentile: float = 95.0, bbox=None,
                 exact: bool = True) -> DataFrame:
    """One row (c, z, y, x): the common crop box.

    ``registered_sizes`` has CellId and ``imsize_registered`` (C, Z, Y, X).
    Without ``bbox`` each axis is the ceiling of the ``percentile``-th
    percentile over all cells (exact, or from a mergeable sketch whose rank
    error is at most ``n / 10000``); with ``bbox`` (z, y, x, a sequence or a
    mapping) those values are used and c comes from the first cell.
    """
    sizes = registered_sizes.select(
        "CellId", *[F.col("imsize_registered")[i].alias(a) for i, a in enumerate("czyx")])
    if bbox is not None:
        box = [bbox[a] for a in AXES] if isinstance(bbox, dict) else list(bbox)
        return sizes.agg(F.min_by("c", "CellId").cast("int").alias("c"),
                         *[F.lit(int(v)).alias(a) for a, v in zip(AXES, box)])
    q = F.lit(percentile / 100.0)

    def pct(a, approx):
        if approx:
            return F.percentile_approx(F.col(a), q, APPROX_ACCURACY)
        return F.percentile(F.col(a), q)

    return sizes.agg(F.ceil(pct("c", False)).cast("int").alias("c"),
                     *[F.ceil(pct(a, not exact)).cast("int").alias(a) for a in AXES])


def box_bounds(box_col: str) -> tuple:
    """Lowest and highest offset from the centre inside a box of length ``n``."""
    n = F.col(box_col)
    lo = -F.floor(n / 2).cast("int")
    return lo, n - 1 + lo


def crop_cells(standardized: DataFrame, cells: DataFrame, pose: DataFrame,
               box: DataFrame, membrane_mask: DataFrame | None = None) -> DataFrame:
    """Unmasked 3D crop of every cell, aligned into the common box.

    Voxels of neighbouring cells stay in the crop. The masks are the cell's
    own nucleus and membrane labels as 0/1 values, interpolated like the
    intensities and not re-binarized. Voxels meet cells by field and tile: a
    cell names the tiles that its box could reach at any rotation, so a voxel
    is paired only with cells near it, then scattered into the box. ``membrane_mask`` (CellId, z, y, x),
    when given, replaces each cell's membrane label test, for example by a
    mask whose ceiling was raised. Returns
    (CellId, z, y, x, nucleus_segmentation, membrane_segmentation, *intensities)
    with (z, y, x) indexing the box.
    """
    b = box.select(*[F.col(a).alias(f"box_{a}") for a in AXES])
    c = (cells.select("CellId", "FOVId", "CellIndex").dropDuplicates(["CellId"])
         .join(pose.select("CellId", "oz", "oy", "ox"), "CellId", "inner").crossJoin(F.broadcast(b)))
    half_plane = F.greatest(F.col("box_y"), F.col("box_x")) / 2 + A.REACH
    for a in "yx":
        reach = F.lit(A.REACH) * half_plane
        c = c.withColumn(f"_tile_{a}", F.explode(F.sequence(
            F.floor((F.col(f"o{a}") - reach) / TILE).cast("int"), F.floor((F.col(f"o{a}") + reach) / TILE).cast("int"))))
    tiled = standardized.withColumns({f"_tile_{a}": F.floor(F.col(a) / TILE).cast("int") for a in "yx"})
    j = tiled.join(c, ["FOVId", "_tile_y", "_tile_x"], "inner")
    near = ((F.abs(F.col("z") - F.col("oz")) <= F.col("box_z") / 2 + 1)
            & ((F.col("y") - F.col("oy")) * (F.col("y") - F.col("oy"))
               + (F.col("x") - F.col("ox")) * (F.col("x") - F.col("ox")) <= 2 * half_plane * half_plane))
    j = j.filter(near)
    if membrane_mask is None:
        in_membrane = F.col("membrane_segmentation") == F.col("CellIndex")
    else:
        flags = membrane_mask.select("CellId", "z", "y", "x", F.lit(True).alias("_in_membrane"))
        j = j.join(flags, ["CellId", "z", "y", "x"], "left")
        in_membrane = F.col("_in_membrane").isNotNull()
    src = j.select(
        "CellId", "z", "y", "x",
        (F.col("nucleus_segmentation") == F.col("CellIndex")).cast("double").alias("nucleus_segmentation"),
        in_membrane.cast("double").alias("membrane_segmentation"),
        *ROLES)
    values = ["nucleus_segmentation", "membrane_segmentation"] + ROLES
    keep = F.lit(True)
    for a in AXES:
        lo, hi = box_bounds(f"box_{a}")
        keep = keep & (F.col(f"p{a}") >= lo) & (F.col(f"p{a}") <= hi)
    posed = pose.select("CellId", "angle", "flip_x", "flip_y", "oz", "oy", "ox").crossJoin(F.broadcast(b))
    aligned = A.scatter_aligned(src, posed, values, keep=keep)
    within = aligned.crossJoin(F.broadcast(b))
    return within.select("CellId", *[(F.col(f"p{a}") - box_bounds(f"box_{a}")[0]).cast("int").alias(a)
                                     for a in AXES], *values)


def masked_channels(crop: DataFrame) -> DataFrame:
    """DNA times the nucleus mask, membrane and structure times the membrane mask."""
    return crop.select("CellId", "z", "y", "x",
                       *[(F.col(ch) * F.col(m)).alias(ch) for ch, m in PICTURE_CHANNELS.items()])


def _combine(method: str, c: str):
    return F.max(c) if method == "max" else F.sum(c)


def project_cells(crop: DataFrame, box: DataFrame, axis: str = "z", method: str = "max") -> DataFrame:
    """(CellId, <two remaining axes>, dna, membrane, structure) flattened along ``axis``."""
    if method not in PROJECTION_METHODS or axis not in AXES:
        raise ValueError(f"unknown projection {axis}/{method}")
    rest = [a for a in AXES if a != axis]
    m = masked_channels(crop)
    out = m.groupBy("CellId", *rest).agg(*[_combine(method, ch).alias(ch) for ch in PICTURE_CHANNELS])
    if method == "mean":
        depth = box.select(F.col(axis).alias("_depth"))
        out = out.crossJoin(F.broadcast(depth)).select(
            "CellId", *rest, *[(F.col(ch) / F.col("_depth")).alias(ch) for ch in PICTURE_CHANNELS])
    return out


def projections(crop: DataFrame, box: DataFrame, method: str = "max") -> DataFrame:
    """(CellId, view, row, col, dna, membrane, structure) for both pictures of every cell."""
    if method not in PROJECTION_METHODS:
        raise ValueError(f"unknown projection method {method}")
    b = box.select(*[F.col(a).alias(f"box_{a}") for a in AXES])
    m = masked_channels(crop).crossJoin(F.broadcast(b))
    Y, X, Z = F.col("box_y"), F.col("box_x"), F.col("box_z")

    def spot(view, row, col, depth):
        return F.struct(F.lit(view).alias("view"), row.cast("int").alias("row"),
                        col.cast("int").alias("col"), depth.cast("double").alias("depth"))

    spots = F.array(spot("yx", F.col("y"), F.col("x"), Z), spot("all", F.col("y"), F.col("x"), Z),
                    spot("all", Y + F.col("z"), F.col("x"), Y), spot("all", F.col("y"), X + F.col("z"), X))
    e = m.select("CellId", F.explode(spots).alias("_s"), *PICTURE_CHANNELS).select(
        "CellId", "_s.view", "_s.row", "_s.col", "_s.depth", *PICTURE_CHANNELS)
    out = e.groupBy("CellId", "view", "row", "col").agg(
        F.max("depth").alias("depth"), *[_combine(method, ch).alias(ch) for ch in PICTURE_CHANNELS])
    if method == "mean":
        out = out.withColumns({ch: F.col(ch) / F.col("depth") for ch in PICTURE_CHANNELS})
    return out.drop("depth")


def colorize(proj: DataFrame, keys=("CellId", "view")) -> DataFrame:
    """8-bit RGB pixels: membrane red, structure green, DNA blue, one scale per picture."""
    keys = list(keys)
    w = Window.partitionBy(*keys)
    brightest = F.max(F.greatest(*[F.col(ch) for ch in PICTURE_CHANNELS])).over(w)
    scaled = proj.withColumn("_f", F.when(brightest > 0, F.lit(255.0) / brightest).otherwise(F.lit(0.0)))

    def to8(c):
        return F.least(F.greatest(F.floor(F.col(c) * F.col("_f")), F.lit(0)), F.lit(255)).cast("short")

    other = [c for c in proj.columns if c not in keys and c not in PICTURE_CHANNELS]
    return scaled.select(*keys, *other, to8("membrane").alias("r"), to8("structure").alias("g"),
                         to8("dna").alias("b"))


def picture_size(box: DataFrame) -> DataFrame:
    """One row: height and width of the three-view canvas (and of the top view)."""
    return box.select((F.col("y") + F.col("z")).alias("tile_h"), (F.col("x") + F.col("z")).alias("tile_w"),
                      F.col("y").alias("top_h"), F.col("x").alias("top_w"))


def sheet_pixels(layout: DataFrame, pixels: DataFrame, box: DataFrame) -> DataFrame:
    """Every contact sheet's non-black pixels: each cell's three-view picture in its slot.

    Returns (column_name, value, page, row, col, r, g, b). A cell on several
    sheets (one per grouping column) is drawn on each of them.
    """
    size = picture_size(box)
    tiles = layout.select("column_name", "value", "page", "CellId", "grid_row", "grid_col")
    allv = pixels.filter(F.col("view") == "all").select("CellId", "row", "col", "r", "g", "b")
    j = tiles.join(allv, "CellId", "inner").crossJoin(F.broadcast(size))
    return j.select("column_name", "value", "page",
                    (F.col("grid_row") * F.col("tile_h") + F.col("row")).cast("int").alias("row"),
                    (F.col("grid_col") * F.col("tile_w") + F.col("col")).cast("int").alias("col"),
                    "r", "g", "b")


def canvas_inches(n_cells: int) -> tuple[float, float]:
    """Default sheet size in inches: 7 per grid column wide and 5 per grid row high."""
    cols = int(math.floor(math.sqrt(n_cells) + 0.5))
    return 7.0 * cols, 5.0 * (cols + 1)

"""Per-cell operators on voxel tables: selecting a cell's masks, measuring them,
raising their ceiling and finding overlaps.

A cell's voxels form a sparse table keyed by (CellId, z, y, x) with the flags
``in_nucleus`` and ``in_membrane``; a missing row means "outside both masks".
Masks of different cells may overlap, so nothing here assumes one cell per
voxel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxcell.functions.columns import sphericity
from voxcell.operators.images import LABEL_ROLES, ROLES, element

KEY = ["CellId", "z", "y", "x"]


def select_cell_voxels(cells: DataFrame, image_files: DataFrame,
                       label_voxels: DataFrame) -> DataFrame:
    """(CellId, FOVId, z, y, x, in_nucleus, in_membrane) on the label images' grid.

    A voxel belongs to a cell's mask when the label in the cell's own label
    channel equals its ``CellIndex``; label 0 never selects. Label rows are
    first matched to the few (image, channel) pairs cells ask for and reduced
    to their label value; only then are they joined to cells on
    (image, channel, label), so a voxel meets only the cell it belongs to.
    """
    c = cells.filter(F.col("CellIndex").isNotNull() & (F.col("CellIndex") != 0))
    images = F.array(*[F.struct(F.col(path).alias("path"), F.col(channel).alias("channel"), F.lit(role).alias("role"))
                       for role, (path, channel) in LABEL_ROLES.items()])
    wanted = (c.dropDuplicates(["CellId"]).select("CellId", "FOVId", "CellIndex", F.inline(images))
              .join(image_files.select("path", "image_id"), "path", "inner"))
    pairs = wanted.select("image_id", "channel").distinct()
    labelled = (label_voxels.select("image_id", "z", "y", "x", "labels").join(pairs, "image_id", "inner")
                .select("image_id", "channel", "z", "y", "x",
                        element("labels", "channel").alias("label"))
                .filter(F.col("label") > 0))
    hits = labelled.join(wanted, (labelled["image_id"] == wanted["image_id"])
                         & (labelled["channel"] == wanted["channel"])
                         & (labelled["label"] == wanted["CellIndex"]), "inner")
    flags = hits.select("CellId", "FOVId", "z", "y", "x",
                        (F.col("role") == "nucleus_segmentation").alias("_n"),
                        (F.col("role") == "membrane_segmentation").alias("_m"))
    return flags.groupBy("CellId", "FOVId", "z", "y", "x").agg(
        F.max("_n").alias("in_nucleus"), F.max("_m").alias("in_membrane"))


def center_of_mass(cell_voxels: DataFrame) -> DataFrame:
    """Unrounded mean (z, y, x) of each mask; null for an empty mask."""
    aggs = []
    for prefix, flag in (("memb", "in_membrane"), ("nuc", "in_nucleus")):
        for a in "zyx":
            aggs.append(F.avg(F.when(F.col(flag), F.col(a))).alias(f"{prefix}_{a}"))
    return cell_voxels.groupBy("CellId").agg(*aggs)


def ceiling_start(cell_voxels: DataFrame) -> DataFrame:
    """Per cell with both masks: membrane top, nucleus mean z and the raise start."""
    per = cell_voxels.groupBy("CellId").agg(
        F.max(F.when(F.col("in_membrane"), F.col("z"))).alias("top"),
        F.avg(F.when(F.col("in_nucleus"), F.col("z"))).alias("nuc_z"))
    per = per.filter(F.col("top").isNotNull() & F.col("nuc_z").isNotNull())
    return per.select("CellId", "top", "nuc_z",
                      F.floor((F.col("nuc_z") + F.col("top")) / 2).cast("int").alias("start"))


def raise_ceiling(cell_voxels: DataFrame, starts: DataFrame, size_z: DataFrame,
                  k: int = 0) -> DataFrame:
    """The membrane mask extended upward by ``k - 1`` voxels from the start height.

    For ``k > 1`` every membrane voxel at or above the cell's start also
    claims the ``k - 1`` voxels above it, clipped to the volume's height
    (``size_z`` per CellId). Cells without a start keep their mask.
    Returns (CellId, z, y, x, added).
    """
    memb = cell_voxels.filter(F.col("in_membrane")).select(*KEY)
    if k <= 1:
        return memb.withColumn("added", F.lit(False))
    j = memb.join(starts.select("CellId", "start"), "CellId", "left").join(
        size_z.select("CellId", "size_z"), "CellId", "left")
    grow = j.filter(F.col("start").isNotNull() & (F.col("z") >= F.col("start")))
    top = F.least(F.col("z") + F.lit(k - 1), F.coalesce(F.col("size_z") - 1, F.col("z") + F.lit(k - 1)))
    raised = grow.select("CellId", F.explode(F.sequence(F.col("z"), F.greatest(top, F.col("z")))).alias("z"),
                         "y", "x").withColumn("_orig", F.lit(False))
    both = memb.withColumn("_orig", F.lit(True)).unionByName(raised)
    return both.groupBy(*KEY).agg((~F.max("_orig")).alias("added"))


def nucleus_outside_membrane(cell_voxels: DataFrame) -> DataFrame:
    """Per cell with a nucleus: how much of it lies outside its membrane mask."""
    per = cell_voxels.groupBy("CellId").agg(
        F.count(F.when(F.col("in_nucleus"), 1)).alias("n_nucleus"),
        F.count(F.when(F.col("in_nucleus") & ~F.col("in_membrane"), 1)).alias("n_outside"))
    return per.filter(F.col("n_nucleus") > 0).withColumn(
        "fraction_outside", F.col("n_outside") / F.col("n_nucleus"))


def ceiling_overlaps(raised: DataFrame, cell_fov: DataFrame) -> DataFrame:
    """(FOVId, cell_a, cell_b, n_shared) for cells whose raised masks share voxels.

    Voxels claimed by a single cell are dropped first (an aggregate keyed by
    position); only positions claimed by several cells are self-joined, so
    the join meets exactly the overlapping cells at each position.
    """
    v = raised.select(*KEY).join(cell_fov.select("CellId", "FOVId").distinct(), "CellId", "inner")
    pos = ["FOVId", "z", "y", "x"]
    shared = v.groupBy(*pos).agg(F.count(F.lit(1)).alias("_claims")).filter(F.col("_claims") > 1)
    hot = v.join(shared.select(*pos), pos, "left_semi")
    a = hot.select(*pos, F.col("CellId").alias("cell_a"))
    b = hot.select(*pos, F.col("CellId").alias("cell_b"))
    pairs = a.join(b, pos, "inner").filter(F.col("cell_a") < F.col("cell_b"))
    return pairs.groupBy("FOVId", "cell_a", "cell_b").agg(F.count(F.lit(1)).alias("n_shared"))


def exposed_faces(mask_voxels: DataFrame, keys=("CellId", "mask")) -> DataFrame:
    """Per mask: voxel count V and faces shared with a voxel outside the mask.

    Each voxel emits its three forward neighbours; matching them against the
    mask counts adjacent pairs P, and ``A = 6 V - 2 P``.
    """
    keys = list(keys)
    base = mask_voxels.select(*keys, "z", "y", "x")
    fwd = base.select(*keys, F.explode(F.array(
        F.struct((F.col("z") + 1).alias("z"), F.col("y").alias("y"), F.col("x").alias("x")),
        F.struct(F.col("z").alias("z"), (F.col("y") + 1).alias("y"), F.col("x").alias("x")),
        F.struct(F.col("z").alias("z"), F.col("y").alias("y"), (F.col("x") + 1).alias("x")),
    )).alias("n")).select(*keys, "n.z", "n.y", "n.x")
    pairs = fwd.join(base, keys + ["z", "y", "x"], "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_pairs"))
    vol = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("volume"))
    out = vol.join(pairs, keys, "left")
    return out.select(*keys, "volume",
                      (F.lit(6) * F.col("volume") - 2 * F.coalesce(F.col("_pairs"), F.lit(0))).alias("faces"))


def mask_long(cell_voxels: DataFrame) -> DataFrame:
    """(CellId, mask, z, y, x) with mask 'nuc' or 'cell'."""
    nuc = cell_voxels.filter(F.col("in_nucleus")).select("CellId", F.lit("nuc").alias("mask"), "z", "y", "x")
    cell = cell_voxels.filter(F.col("in_membrane")).select("CellId", F.lit("cell").alias("mask"), "z", "y", "x")
    return nuc.unionByName(cell)


def shape_unaligned(cell_voxels: DataFrame) -> DataFrame:
    """Volume, exposed faces and sphericity of each cell's nucleus and cell masks."""
    faces = exposed_faces(mask_long(cell_voxels))
    wide = faces.groupBy("CellId").pivot("mask", ["nuc", "cell"]).agg(
        F.first("volume").alias("volume"), F.first("faces").alias("faces"))
    cells = cell_voxels.select("CellId").distinct()
    w = cells.join(wide, "CellId", "left")
    cols = [F.col("CellId")]
    for p in ("nuc", "cell"):
        v = F.coalesce(F.col(f"{p}_volume"), F.lit(0)).cast("bigint")
        a = F.coalesce(F.col(f"{p}_faces"), F.lit(0)).cast("bigint")
        cols += [v.alias(f"{p}_volume"), a.alias(f"{p}_faces"), sphericity(v, a).alias(f"{p}_sphericity")]
    return w.select(*cols)


def mask_channels(cell_voxels: DataFrame, voxels: DataFrame) -> DataFrame:
    """Each cell's DNA inside its nucleus and other intensities inside its membrane mask.

    ``voxels`` is a (FOVId, z, y, x, dna, membrane, structure, brightfield)
    table; the join is on the position within the cell's FOV.
    """
    j = cell_voxels.join(voxels.select("FOVId", "z", "y", "x", *ROLES), ["FOVId", "z", "y", "x"], "inner")
    zero = F.lit(0)
    return j.select(
        *KEY, "FOVId", "in_nucleus", "in_membrane",
        F.when(F.col("in_nucleus"), F.col("dna")).otherwise(zero).alias("dna"),
        *[F.when(F.col("in_membrane"), F.col(r)).otherwise(zero).alias(r) for r in ROLES[1:]])


def basic_measures(masked: DataFrame) -> DataFrame:
    """Volume, nuclear volume, centre and nuclear DNA of cells with a membrane mask."""
    per = masked.groupBy("CellId").agg(
        F.count(F.when(F.col("in_membrane"), 1)).alias("volume"),
        F.count(F.when(F.col("in_nucleus"), 1)).alias("nucleus_volume"),
        *[F.avg(F.when(F.col("in_membrane"), F.col(a))).alias(f"center_{a}") for a in "zyx"],
        F.avg(F.when(F.col("in_nucleus"), F.col("dna"))).alias("dna_mean_nucleus"),
        F.coalesce(F.sum(F.when(F.col("in_nucleus"), F.col("dna").cast("bigint"))), F.lit(0))
        .alias("dna_sum_nucleus"))
    return per.filter(F.col("volume") > 0)


def _stats(prefix: str, value, mask) -> list:
    v = F.when(F.col(mask), F.col(value))
    return [
        F.avg(v).alias(f"{prefix}_mean"),
        F.median(v).alias(f"{prefix}_median"),
        F.min(v).cast("int").alias(f"{prefix}_min"),
        F.max(v).cast("int").alias(f"{prefix}_max"),
        F.coalesce(F.sum(v.cast("bigint")), F.lit(0)).alias(f"{prefix}_sum"),
        F.stddev_pop(v).alias(f"{prefix}_std"),
    ]


def intensity_summary(masked: DataFrame) -> DataFrame:
    """Raw DNA statistics in each nucleus and membrane statistics in each cell."""
    return masked.groupBy("CellId").agg(
        *_stats("dna", "dna", "in_nucleus"), *_stats("cell", "membrane", "in_membrane"),
        F.avg(F.when(F.col("in_membrane"), F.col("structure"))).alias("struct_mean"))


def label_consistency(fovs: DataFrame, manifest: DataFrame, image_files: DataFrame,
                      label_voxels: DataFrame) -> DataFrame:
    """Per FOV: listed cell indices versus labels present in its membrane image."""
    listed = (manifest.filter(F.col("CellIndex") > 0).select("FOVId", F.col("CellIndex").alias("label"))
              .distinct().join(fovs.select("FOVId"), "FOVId", "left_semi")
              .withColumn("_listed", F.lit(True)))
    seg = fovs.select("FOVId", F.col("MembraneSegmentationReadPath").alias("path"),
                      F.col("ChannelIndexMembraneSegmentation").alias("channel")).join(
        image_files.select("path", "image_id"), "path", "inner")
    pairs = seg.select("image_id", "channel").distinct()
    labels = (label_voxels.select("image_id", "labels").distinct().join(pairs, "image_id", "inner")
              .select("image_id", "channel", element("labels", "channel").alias("label"))
              .filter(F.col("label") > 0).distinct())
    present = (labels.join(seg, ["image_id", "channel"], "inner").select("FOVId", "label").distinct()
               .withColumn("_present", F.lit(True)))
    both = listed.join(present, ["FOVId", "label"], "full")
    per = both.groupBy("FOVId").agg(
        F.count(F.when(F.col("_listed"), 1)).alias("n_listed"),
        F.count(F.when(F.col("_present"), 1)).alias("n_present"),
        F.count(F.when(F.col("_listed") & F.col("_present").isNull(), 1)).alias("n_listed_absent"),
        F.count(F.when(F.col("_present") & F.col("_listed").isNull(), 1)).alias("n_unlisted"))
    out = fovs.select("FOVId").join(per, "FOVId", "left")
    return out.select("FOVId", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("n_listed", "n_present", "n_listed_absent", "n_unlisted")])


def cell_contacts(cell_voxels: DataFrame, shapes: DataFrame) -> DataFrame:
    """Pairs of cells of a field whose membrane masks share voxel faces.

    ``shapes`` gives each cell's ``cell_faces``. Every voxel meets its three forward neighbours, so no two cells are compared as
    a whole. Where masks overlap, a face counts once all the same. Returns (FOVId, cell_a, cell_b, n_faces, share_a, share_b).
    """
    base = cell_voxels.filter("in_membrane").select("FOVId", "CellId", "z", "y", "x")
    steps = F.array(*[F.struct(F.lit(along).alias("along"), *[(F.col(a) + int(a == along)).alias(a) for a in "zyx"]) for along in "zyx"])
    ahead = base.select("FOVId", F.col("CellId").alias("other"), F.inline(steps))
    pairs = (ahead.join(base, ["FOVId", "z", "y", "x"]).filter(F.col("other") != F.col("CellId"))
             .select("FOVId", F.least("other", "CellId").alias("cell_a"), F.greatest("other", "CellId").alias("cell_b"), "along", "z", "y", "x")
             .distinct().groupBy("FOVId", "cell_a", "cell_b").agg(F.count(F.lit(1)).alias("n_faces")))
    for side in "ab":
        faces = shapes.select(F.col("CellId").alias(f"cell_{side}"), F.col("cell_faces").alias(f"faces_{side}"))
        pairs = pairs.join(faces, f"cell_{side}")
    return pairs.select("FOVId", "cell_a", "cell_b", "n_faces", (F.col("n_faces") / F.col("faces_a")).alias("share_a"),
                        (F.col("n_faces") / F.col("faces_b")).alias("share_b"))


def _pieces(mask: pd.DataFrame) -> tuple[int, int]:
    """The number of pieces that faces hold together, and the voxels of the largest."""
    if not len(mask):
        return 0, 0
    at = mask.to_numpy(np.int64)
    at = at - at.min(0)
    _, height, width = at.max(0) + 2  # a gap behind each row and plane keeps their ends apart
    place = np.sort((at[:, 0] * height + at[:, 1]) * width + at[:, 2])
    links = [np.intersect1d(place, place - step, assume_unique=True, return_indices=True)[1:] for step in (1, width, width * height)]
    a, b = (np.concatenate(ends) for ends in zip(*links))
    piece, before = np.arange(len(place)), None
    while before is None or (piece != before).any():
        before = piece.copy()
        low = np.minimum(piece[a], piece[b])
        np.minimum.at(piece, piece[a], low)  # a piece takes the lowest name next to it, then names are followed to their end
        np.minimum.at(piece, piece[b], low)
        while (piece[piece] != piece).any():
            piece = piece[piece]
    sizes = np.bincount(piece)
    return int((sizes > 0).sum()), int(sizes.max())


def mask_pieces(cell_voxels: DataFrame) -> DataFrame:
    """Per cell: the number of separate pieces of its nucleus and membrane masks, and the size of the largest piece.

    Voxels belong together if they share a face. A group is one cell.
    """
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        row = {"CellId": pdf["CellId"].iloc[0]}
        for mask in ("nucleus", "membrane"):
            row[f"{mask}_pieces"], row[f"{mask}_largest"] = _pieces(pdf.loc[pdf[f"in_{mask}"], ["z", "y", "x"]])
        return pd.DataFrame([row])

    kind = cell_voxels.schema["CellId"].dataType.simpleString()
    return cell_voxels.select("CellId", "z", "y", "x", "in_nucleus", "in_membrane").groupBy("CellId").applyInPandas(
        count, f"CellId {kind}, nucleus_pieces bigint, membrane_pieces bigint, nucleus_largest bigint, membrane_largest bigint")


def cut_off_cells(cell_voxels: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cells whose membrane mask touches the edge of its image, with the voxels on each kind of edge.

    ``sizes`` gives size_z, size_y and size_x per CellId. Returns (CellId, n_side, n_top, n_bottom, volume).
    """
    def edge(a):
        return (F.col(a) == 0) | (F.col(a) == F.col(f"size_{a}") - 1)

    per = cell_voxels.filter("in_membrane").join(sizes, "CellId").groupBy("CellId").agg(
        F.count_if(edge("y") | edge("x")).alias("n_side"),
        F.count_if(F.col("z") == F.col("size_z") - 1).alias("n_top"),
        F.count_if(F.col("z") == 0).alias("n_bottom"), F.count(F.lit(1)).alias("volume"))
    return per.filter((F.col("n_side") > 0) | (F.col("n_top") > 0) | (F.col("n_bottom") > 0))

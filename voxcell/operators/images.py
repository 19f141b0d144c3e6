"""Image-level operators: matching FOVs to their files, checking stored voxels,
picking channels and stacking label and intensity channels.

Raw voxels are the largest table; channels are picked from them as packed planes
(:mod:`voxcell.operators.planes`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["dna", "membrane", "structure", "brightfield"]
ROLE_INDEX = {
    "dna": "ChannelIndexDNA",
    "membrane": "ChannelIndexMembrane",
    "structure": "ChannelIndexStructure",
    "brightfield": "ChannelIndexBrightfield",
}
LABEL_ROLES = {
    "nucleus_segmentation": ("NucleusSegmentationReadPath", "ChannelIndexNucleusSegmentation"),
    "membrane_segmentation": ("MembraneSegmentationReadPath", "ChannelIndexMembraneSegmentation"),
}
# Largest count a 16-bit detector records.
DETECTOR_MAX = 65535


def element(arr: str, index) -> F.Column:
    """Zero-based array element, null when the index is null, negative or too large."""
    idx = F.col(index) if isinstance(index, str) else index
    return F.when(idx >= 0, F.try_element_at(F.col(arr), idx + 1))


def fov_images(fovs: DataFrame, image_files: DataFrame) -> DataFrame:
    """FOVs with the ids and shapes of their raw and two label images (null if unmatched)."""
    def side(prefix):
        return image_files.select(*[F.col(c).alias(f"{prefix}_{c}") for c in
                                    ("path", "image_id", "size_c", "size_t", "size_z", "size_y",
                                     "size_x", "pixel_size_x", "pixel_size_y", "pixel_size_z")])
    raw, nuc, mem = side("raw"), side("nuc"), side("mem")
    return (fovs.join(raw, F.col("SourceReadPath") == F.col("raw_path"), "left")
            .join(nuc, F.col("NucleusSegmentationReadPath") == F.col("nuc_path"), "left")
            .join(mem, F.col("MembraneSegmentationReadPath") == F.col("mem_path"), "left"))


def voxel_stats(raw_voxels: DataFrame, image_files: DataFrame, t0_only: bool = False) -> DataFrame:
    """Per (image_id, t): rows, distinct voxels, null and wrong-length counts.

    Each row is reduced to a few flags first; the first aggregation, keyed by
    the voxel position, merges copies map-side; the second sums per image
    and time point.
    """
    v = raw_voxels.select("image_id", "t", "z", "y", "x", "counts")
    if t0_only:
        v = v.filter(F.col("t") == 0)
    sizes = image_files.select("image_id", F.col("size_c").alias("_size_c"))
    flagged = v.join(sizes, "image_id", "left").select(
        "image_id", "t", "z", "y", "x",
        F.col("counts").isNull().cast("int").alias("_null"),
        (F.col("counts").isNotNull() & F.col("_size_c").isNotNull()
         & (F.size("counts") != F.col("_size_c"))).cast("int").alias("_bad"))
    per_voxel = flagged.groupBy("image_id", "t", "z", "y", "x").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_null").alias("_null"), F.sum("_bad").alias("_bad"))
    return per_voxel.groupBy("image_id", "t").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_voxels"),
        F.sum("_null").alias("n_null"), F.sum("_bad").alias("n_bad_length"))


def voxel_integrity_report(raw_voxels: DataFrame, image_files: DataFrame) -> DataFrame:
    """Per (image_id, t): is the stored volume complete and clean?"""
    stats = voxel_stats(raw_voxels, image_files)
    dims = image_files.select("image_id", (F.col("size_z").cast("bigint") * F.col("size_y")
                                           * F.col("size_x")).alias("expected"))
    out = stats.join(dims, "image_id", "left")
    complete = (F.col("expected").isNotNull() & (F.col("n_voxels") == F.col("expected"))
                & (F.col("n_null") == 0) & (F.col("n_bad_length") == 0))
    return out.select("image_id", "t", "n_rows", "n_voxels",
                      (F.col("n_rows") - F.col("n_voxels")).alias("n_repeated"),
                      "n_null", "n_bad_length", "expected", complete.alias("complete"))


def timelapse_frames(raw_voxels: DataFrame, image_files: DataFrame) -> DataFrame:
    """Per raw image: the time points stored and the rows a t = 0 job skips."""
    per_t = raw_voxels.groupBy("image_id", "t").agg(F.count(F.lit(1)).alias("_rows"))
    frames = per_t.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_frames"), F.min("t").alias("min_t"), F.max("t").alias("max_t"),
        F.coalesce(F.sum(F.when(F.col("t") != 0, F.col("_rows"))), F.lit(0)).alias("n_rows_skipped"))
    return frames.join(image_files.select("image_id", "size_t"), "image_id", "left")


def image_errors(fovs: DataFrame, image_files: DataFrame, planes: DataFrame) -> DataFrame:
    """(FOVId, reason) of every field whose images cannot be standardized.

    ``planes`` has ``n_voxels``, ``n_null`` and ``n_bad`` for each plane of a field's raw image.

    Reasons, first one wins: ``no_image_file``, ``no_voxels``, ``corrupt``,
    ``incomplete``, ``channel_out_of_range``,
    ``segmentation_channel_out_of_range``.
    """
    imgs = fov_images(fovs, image_files)
    stats = planes.groupBy("FOVId").agg(
        F.sum("n_voxels").alias("n_voxels"), F.sum("n_null").alias("n_null"),
        F.sum("n_bad").alias("n_bad_length")).withColumnRenamed("FOVId", "_sid")
    j = imgs.join(stats, F.col("FOVId") == F.col("_sid"), "left")
    expected = F.col("raw_size_z").cast("bigint") * F.col("raw_size_y") * F.col("raw_size_x")

    def out_of_range(idx, size):
        return F.col(idx).isNull() | (F.col(idx) < 0) | (F.col(idx) >= F.col(size))

    raw_bad = None
    for col in ROLE_INDEX.values():
        cond = out_of_range(col, "raw_size_c")
        raw_bad = cond if raw_bad is None else (raw_bad | cond)
    seg_bad = (out_of_range("ChannelIndexNucleusSegmentation", "nuc_size_c")
               | out_of_range("ChannelIndexMembraneSegmentation", "mem_size_c"))
    reason = (F.when(F.col("raw_image_id").isNull() | F.col("nuc_image_id").isNull()
                     | F.col("mem_image_id").isNull(), "no_image_file")
              .when(F.col("_sid").isNull(), "no_voxels")
              .when((F.col("n_null") > 0) | (F.col("n_bad_length") > 0), "corrupt")
              .when(F.col("n_voxels") != expected, "incomplete")
              .when(raw_bad, "channel_out_of_range")
              .when(seg_bad, "segmentation_channel_out_of_range"))
    return j.select("FOVId", reason.alias("reason")).filter(F.col("reason").isNotNull())


def unpivot_roles(selected: DataFrame, roles=ROLES) -> DataFrame:
    """(FOVId, z, y, x, role, value): one row per voxel and channel role."""
    return selected.unpivot(["FOVId", "z", "y", "x"], list(roles), "role", "value")


def channel_statistics(selected: DataFrame) -> DataFrame:
    """Per (FOVId, role): voxel count, range, mean and most frequent value.

    Values are first counted per (FOVId, role, value), which shrinks the data
    map-side; the mode is the value with the largest count, smallest on ties.
    """
    per_value = unpivot_roles(selected).groupBy("FOVId", "role", "value").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("FOVId", "role").agg(
        F.sum("_n").alias("n"),
        F.min("value").cast("int").alias("min_value"),
        F.max("value").cast("int").alias("max_value"),
        (F.sum(F.col("value").cast("bigint") * F.col("_n")) / F.sum("_n")).alias("mean_value"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("v")))["v"]
        .cast("int").alias("mode_value"))


def saturation_report(selected: DataFrame, roles=ROLES, limit: int = DETECTOR_MAX) -> DataFrame:
    """(FOVId, role) pairs with voxels at the detector maximum, and their share."""
    long = unpivot_roles(selected, roles)
    per = long.groupBy("FOVId", "role").agg(
        F.count(F.when(F.col("value") == limit, 1)).alias("n_saturated"),
        F.count(F.lit(1)).alias("_n"))
    return per.filter(F.col("n_saturated") > 0).select(
        "FOVId", "role", "n_saturated", (F.col("n_saturated") / F.col("_n")).alias("fraction"))


def label_inventory(image_files: DataFrame, label_voxels: DataFrame) -> DataFrame:
    """Per (image_id, channel, label > 0): distinct voxels and z range."""
    exploded = label_voxels.select("image_id", "z", "y", "x",
                                   F.posexplode("labels").alias("channel", "label"))
    per_voxel = (exploded.filter(F.col("label") > 0)
                 .groupBy("image_id", "channel", "label", "z", "y", "x").agg(F.count(F.lit(1)).alias("_n")))
    inv = per_voxel.groupBy("image_id", "channel", "label").agg(
        F.count(F.lit(1)).alias("n_voxels"), F.min("z").alias("min_z"), F.max("z").alias("max_z"))
    out = inv.join(image_files.select("image_id", "kind"), "image_id", "left")
    return out.select("image_id", F.col("channel").cast("int"), "label", "kind",
                      "n_voxels", "min_z", "max_z")


DEFAULT_CURRENT = (0.10833333333333332, 0.10833333333333332, 0.29)
DEFAULT_DESIRED = (0.29, 0.29, 0.29)


def resolve_pixel_sizes(fovs: DataFrame, image_files: DataFrame, current=DEFAULT_CURRENT,
                        desired=DEFAULT_DESIRED) -> DataFrame:
    """Per FOV: current and desired voxel sizes (x, y, z), scale and output shape.

    ``current=None`` takes the sizes from the raw image's metadata. The scale
    of an axis is current / desired on that same axis, and the output length
    is ``max(1, round-half-even(size * scale))``. An axis without a current size has
    a null scale and a null output length.
    """
    raw = image_files.select(F.col("path").alias("SourceReadPath"), "size_z", "size_y", "size_x",
                             "pixel_size_x", "pixel_size_y", "pixel_size_z")
    j = fovs.select("FOVId", "SourceReadPath").join(raw, "SourceReadPath", "inner")
    cur = ({a: F.col(f"pixel_size_{a}") for a in "xyz"} if current is None
           else {a: F.lit(float(v)) for a, v in zip("xyz", current)})
    des = {a: F.lit(float(v)) for a, v in zip("xyz", desired)}
    cols = [F.col("FOVId")]
    cols += [cur[a].cast("double").alias(f"current_{a}") for a in "xyz"]
    cols += [(cur[a] / des[a]).alias(f"scale_{a}") for a in "xyz"]
    # greatest() skips nulls, so an unknown size needs its own case
    cols += [F.when(cur[a].isNotNull(), F.greatest(F.lit(1), F.bround(F.col(f"size_{a}") * (cur[a] / des[a]), 0)))
             .cast("int").alias(f"out_{a}") for a in "zyx"]
    cols += [F.col(f"size_{a}") for a in "zyx"]
    return j.select(*cols)


def label_images(fovs: DataFrame) -> DataFrame:
    """(FOVId, path, channel, role): the nucleus and the membrane label image of every FOV."""
    images = [F.struct(F.col(path).alias("path"), F.col(channel).alias("channel"), F.lit(role).alias("role"))
              for role, (path, channel) in LABEL_ROLES.items()]
    return fovs.select("FOVId", F.inline(F.array(*images)))


def label_rows(fovs: DataFrame, image_files: DataFrame, label_voxels: DataFrame) -> DataFrame:
    """(FOVId, z, y, x, nucleus_segmentation, membrane_segmentation) of labelled voxels.

    Label values come from each FOV's own label channel; a voxel missing in
    one image, or a too-short labels list, gives 0 for that role.
    """
    wanted = label_images(fovs).join(image_files.select("path", "image_id"), "path", "inner")
    v = label_voxels.select("image_id", "z", "y", "x", "labels").join(wanted, "image_id", "inner")
    val = F.coalesce(element("labels", "channel"), F.lit(0))
    tagged = v.select("FOVId", "z", "y", "x",
                      F.when(F.col("role") == "nucleus_segmentation", val).alias("nucleus_segmentation"),
                      F.when(F.col("role") == "membrane_segmentation", val).alias("membrane_segmentation"))
    return tagged.groupBy("FOVId", "z", "y", "x").agg(
        F.coalesce(F.max("nucleus_segmentation"), F.lit(0)).alias("nucleus_segmentation"),
        F.coalesce(F.max("membrane_segmentation"), F.lit(0)).alias("membrane_segmentation"))


def same_grid_fovs(fovs: DataFrame, image_files: DataFrame) -> DataFrame:
    """FOVs whose two label images have the raw image's z, y and x sizes."""
    imgs = fov_images(fovs, image_files)
    same = F.lit(True)
    for p in ("nuc", "mem"):
        for a in "zyx":
            same = same & (F.col(f"{p}_size_{a}") == F.col(f"raw_size_{a}"))
    return imgs.filter(same).select("FOVId")


STACK_CHANNELS = ["nucleus_segmentation", "membrane_segmentation"] + ROLES


def stack_fov_channels(selected: DataFrame, fovs: DataFrame, image_files: DataFrame,
                       label_voxels: DataFrame) -> DataFrame:
    """Six-channel voxel table of the FOVs whose label and raw grids agree."""
    keep = same_grid_fovs(fovs, image_files)
    sel = selected.join(keep, "FOVId", "left_semi")
    labels = label_rows(fovs.join(keep, "FOVId", "left_semi"), image_files, label_voxels)
    # labels are sparse: they are looked up, so that the dense voxels need no sorting
    j = sel.join(labels.hint("shuffle_hash"), ["FOVId", "z", "y", "x"], "left")
    return j.select("FOVId", "z", "y", "x",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in STACK_CHANNELS[:2]],
                    *ROLES)

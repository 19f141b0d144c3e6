"""Standardization jobs: from raw and label images to one six-channel volume per field.

Per field of view (FOV): pick the four intensity channels at time 0,
resample them to the desired voxel size, resize both label images to the
same grid by nearest neighbour, normalize the intensities into [0, 1] and
stack everything into one voxel table

    (FOVId, z, y, x, nucleus_segmentation, membrane_segmentation,
     dna, membrane, structure, brightfield)

that the per-cell steps read. FOVs with unreadable images (see
``image_errors``) are left out and reported, never guessed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxcell.operators import images as I
from voxcell.operators import normalize as N
from voxcell.operators import planes as P
from voxcell.operators import resample as RS
from voxcell.operators import stencils as ST
from voxcell.operators.validation import check_constant_per_key
from voxcell.plans.image_jobs import ImageRun

LABELS = ["nucleus_segmentation", "membrane_segmentation"]
CHANNELS = LABELS + I.ROLES


def label_role_rows(fovs: DataFrame, image_files: DataFrame, label_voxels: DataFrame) -> DataFrame:
    """(FOVId, role, z, y, x, label) of labelled voxels."""
    wanted = I.label_images(fovs).join(image_files.select("path", "image_id"), "path", "inner").drop("path")
    v = label_voxels.select("image_id", "z", "y", "x", "labels").join(wanted, "image_id", "inner")
    return v.select("FOVId", "role", "z", "y", "x",
                    I.element("labels", "channel").alias("label")).filter(F.col("label") > 0)


def stack(intensities: DataFrame, labels: DataFrame) -> DataFrame:
    """Six channels per voxel: sparse labels (missing means 0) onto dense intensities."""
    j = intensities.join(labels, ["FOVId", "z", "y", "x"], "left")
    return j.select("FOVId", "z", "y", "x",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in LABELS], *I.ROLES)


class StandardizeRun(ImageRun):
    """An :class:`ImageRun` that also derives the standardized volumes."""

    def __init__(self, spark: SparkSession, root: str, current=I.DEFAULT_CURRENT,
                 desired=I.DEFAULT_DESIRED, strict: bool = False, **kw):
        super().__init__(spark, root, **kw)
        self.current, self.desired, self.strict = current, desired, strict

    @cached_property
    def sizes(self) -> DataFrame:
        """Per readable FOV: raw size, scale and output size on every axis."""
        good = self.fovs.join(self.errors.select("FOVId"), "FOVId", "left_anti")
        out = I.resolve_pixel_sizes(good, self.image_files, self.current, self.desired)
        return out.filter(F.col("out_z").isNotNull() & F.col("out_y").isNotNull()
                          & F.col("out_x").isNotNull())

    @cached_property
    def resampled_intensity(self) -> DataFrame:
        """(FOVId, z, y, x, dna, membrane, structure, brightfield) on the output grid.

        Rows and columns are resampled within packed planes, z across them. Written once: normalization
        reads it for its statistics and again to rescale every voxel.
        """
        out = P.resample_planes(self.readable_planes, self.sizes)
        if "z" in RS.changed_axes(self.current, self.desired):
            out = RS.resample_linear(out, self.sizes, I.ROLES, "FOVId", "z")
        return self._keep(out, "resampled")

    @property
    def resampled_labels(self) -> DataFrame:
        """(FOVId, z, y, x, nucleus_segmentation, membrane_segmentation), labelled voxels only."""
        fovs = self.fovs.join(self.sizes.select("FOVId"), "FOVId", "left_semi")
        rows = label_role_rows(fovs, self.image_files, self.label_voxels)
        shapes = (I.label_images(fovs).join(self.image_files.select("path", "size_z", "size_y", "size_x"), "path")
                  .join(self.sizes.select("FOVId", "out_z", "out_y", "out_x"), "FOVId"))
        moved = RS.resample_nearest(rows, shapes, ["label"], ["FOVId", "role"])
        return moved.groupBy("FOVId", "z", "y", "x").agg(*[
            F.max(F.when(F.col("role") == c, F.col("label"))).alias(c) for c in LABELS])

    @cached_property
    def standardized(self) -> DataFrame:
        """The six-channel volume of every readable FOV, written once per job.

        Fields whose cells disagree on a field-level column are left out; with ``strict`` they raise ``ValueError``.
        """
        if self.strict:
            check_constant_per_key(self.manifest)
        normalized = N.normalize_all(self.resampled_intensity)
        return self._keep(stack(normalized, self.resampled_labels), "standardized")


def standardize_fovs(spark: SparkSession, root: str, current=I.DEFAULT_CURRENT,
                     desired=I.DEFAULT_DESIRED, strict: bool = False) -> DataFrame:
    """Six-channel standardized voxels of every readable FOV; with ``strict``, inconsistent fields stop the job."""
    return StandardizeRun(spark, root, current, desired, strict).standardized


def resample_intensity(spark: SparkSession, root: str, current=I.DEFAULT_CURRENT,
                       desired=I.DEFAULT_DESIRED) -> DataFrame:
    """The four selected intensity channels resampled to the desired voxel size."""
    return StandardizeRun(spark, root, current, desired).resampled_intensity


def resample_labels(spark: SparkSession, root: str, current=I.DEFAULT_CURRENT,
                    desired=I.DEFAULT_DESIRED) -> DataFrame:
    """Both label volumes resized by nearest neighbour to the resampled raw grid."""
    out = StandardizeRun(spark, root, current, desired).resampled_labels
    return out.select("FOVId", "z", "y", "x",
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in LABELS])


def normalize_fluorescence(spark: SparkSession, root: str) -> DataFrame:
    """DNA, membrane and structure after resampling, background-subtracted into [0, 1]."""
    run = StandardizeRun(spark, root)
    out = N.normalize_fluorescence(run.resampled_intensity)
    return out.select("FOVId", "z", "y", "x", *N.FLUORESCENT)


def normalize_brightfield(spark: SparkSession, root: str) -> DataFrame:
    """Brightfield after resampling, as a clipped z-score mapped onto [0, 1]."""
    run = StandardizeRun(spark, root)
    out = N.normalize_brightfield(run.resampled_intensity)
    return out.select("FOVId", "z", "y", "x", N.BRIGHTFIELD)


def gaussian_blur_structure(spark: SparkSession, root: str, sigma: float = 1.0) -> DataFrame:
    """The raw structure channel of every stacked FOV, smoothed by a 3D Gaussian."""
    run = ImageRun(spark, root)
    shapes = run.image_files.select(F.col("path").alias("SourceReadPath"), "size_z", "size_y",
                                    "size_x").join(run.fovs.select("FOVId", "SourceReadPath"),
                                                   "SourceReadPath").drop("SourceReadPath")
    blurred = ST.gaussian_blur(run.stacked.select("FOVId", "z", "y", "x", "structure"), shapes,
                               "structure", sigma)
    return blurred.withColumnRenamed("structure", "blurred")


def enhance_structure(spark: SparkSession, root: str, small: float = 1.0,
                      large: float = 5.0) -> DataFrame:
    """Difference of two Gaussians of the structure channel, negative parts removed."""
    run = ImageRun(spark, root)
    shapes = run.image_files.select(F.col("path").alias("SourceReadPath"), "size_z", "size_y",
                                    "size_x").join(run.fovs.select("FOVId", "SourceReadPath"),
                                                   "SourceReadPath").drop("SourceReadPath")
    return ST.difference_of_gaussians(run.stacked.select("FOVId", "z", "y", "x", "structure"),
                                      shapes, "structure", small, large)

"""Per-cell feature jobs on standardized volumes.

For every processable cell: select its voxels in its standardized FOV,
optionally raise its membrane ceiling, mask the intensities, find its pose,
align it and measure it. Every intermediate table is keyed by ``CellId``, so
the shuffles that build them partition the work by cell.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxcell.operators import align as A
from voxcell.operators import cells as C
from voxcell.operators import features as FT
from voxcell.operators.images import DEFAULT_CURRENT, DEFAULT_DESIRED, ROLES
from voxcell.operators.summaries import average_cells, features_by_line
from voxcell.plans.standardize_jobs import StandardizeRun


def raised_cell_voxels(cell_voxels: DataFrame, standardized: DataFrame, heights: DataFrame,
                       k: int) -> DataFrame:
    """Cell voxels whose membrane mask is raised by ``k`` (no change for ``k <= 1``).

    Added voxels take their intensities from the standardized FOV.
    """
    if k <= 1:
        return cell_voxels
    raised = C.raise_ceiling(cell_voxels, C.ceiling_start(cell_voxels), heights, k)
    fov = cell_voxels.select("CellId", "FOVId").distinct()
    added = (raised.filter(F.col("added")).join(fov, "CellId", "inner")
             .join(standardized.select("FOVId", "z", "y", "x", *ROLES), ["FOVId", "z", "y", "x"], "inner")
             .select("CellId", "FOVId", "z", "y", "x", F.lit(False).alias("in_nucleus"),
                     F.lit(True).alias("in_membrane"), *ROLES))
    both = cell_voxels.unionByName(added)
    return both.groupBy("CellId", "FOVId", "z", "y", "x").agg(
        F.max("in_nucleus").alias("in_nucleus"), F.max("in_membrane").alias("in_membrane"),
        *[F.max(r).alias(r) for r in ROLES])


class FeatureRun(StandardizeRun):
    """A :class:`StandardizeRun` that also derives aligned cells and features."""

    def __init__(self, spark: SparkSession, root: str, cell_ceiling_adjustment: int = 0, **kw):
        super().__init__(spark, root, **kw)
        self.k = cell_ceiling_adjustment

    @cached_property
    def fov_shape(self) -> DataFrame:
        return self.sizes.select("FOVId", F.col("out_z").alias("fov_z"), F.col("out_y").alias("fov_y"),
                                 F.col("out_x").alias("fov_x"))

    @cached_property
    def std_cell_voxels(self) -> DataFrame:
        """Voxels of every processable cell in its standardized FOV."""
        vox = A.select_cells(self.standardized, self.cells)
        heights = self.fov_shape.join(vox.select("CellId", "FOVId").distinct(), "FOVId").select(
            "CellId", F.col("fov_z").alias("size_z"))
        vox = raised_cell_voxels(vox, self.standardized, heights, self.k)
        return self._keep(vox, "std_cell_voxels")

    @cached_property
    def pose(self) -> DataFrame:
        return self._keep(A.cell_pose(self.std_cell_voxels), "pose")

    @cached_property
    def registered(self) -> DataFrame:
        """Aligned, masked cells in their own registered boxes."""
        return self._keep(A.register_cells(self.std_cell_voxels, self.pose), "registered")

    @property
    def registered_shape(self) -> DataFrame:
        return self.registered.groupBy("CellId").agg(*[F.max(f"size_{a}").alias(f"size_{a}") for a in "zyx"])

    @property
    def registration_features(self) -> DataFrame:
        return FT.registration_features(self.pose, self.registered_shape, self.fov_shape, self.cells)

    @property
    def nucleus_features(self) -> DataFrame:
        return FT.intensity_shape_features(self.registered, "dna_", "dna", "in_nucleus")

    @property
    def membrane_features(self) -> DataFrame:
        return FT.intensity_shape_features(self.registered, "cell_", "membrane", "in_membrane")

    @cached_property
    def localization(self) -> DataFrame:
        """Localization features per cell, with the ``error`` of cells that can't be measured."""
        return self._keep(FT.structure_localization(self.registered), "localization")

    @property
    def structure_localization(self) -> DataFrame:
        return self.localization.filter(F.col("error").isNull()).drop("error")

    @property
    def feature_errors(self) -> DataFrame:
        """(CellId, reason) of processable cells in standardized fields that get no feature record."""
        failed = self.localization.filter(F.col("error").isNotNull()).select("CellId", F.col("error").alias("reason"))
        lost = (self.cells.join(self.sizes.select("FOVId"), "FOVId", "left_semi")
                .join(self.localization.select("CellId"), "CellId", "left_anti")
                .select("CellId", F.lit("no_mask_after_resampling").alias("reason")))
        return failed.unionByName(lost)

    @cached_property
    def features(self) -> DataFrame:
        """One feature record per aligned cell: registration, structure, nucleus, membrane."""
        measured = self.registration_features.join(self.structure_localization.select("CellId"), "CellId", "left_semi")
        merged = FT.merge_features(measured, self.structure_localization,
                                   self.nucleus_features, self.membrane_features)
        return self._keep(merged, "features")


def _run(spark, root, k=0, current=DEFAULT_CURRENT, desired=DEFAULT_DESIRED) -> FeatureRun:
    return FeatureRun(spark, root, cell_ceiling_adjustment=k, current=current, desired=desired)


def cell_pose(spark: SparkSession, root: str, cell_ceiling_adjustment: int = 0) -> DataFrame:
    """Per cell: membrane centroid, major angle in degrees and the x and y flips."""
    return _run(spark, root, cell_ceiling_adjustment).pose.select(
        "CellId", "angle", "flip_x", "flip_y", "cz", "cy", "cx")


def register_cells(spark: SparkSession, root: str, cell_ceiling_adjustment: int = 0) -> DataFrame:
    """Aligned voxels of every cell in its registered box, masks re-binarized."""
    return _run(spark, root, cell_ceiling_adjustment).registered


def registration_features(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).registration_features


def nucleus_features(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).nucleus_features


def membrane_features(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).membrane_features


def structure_localization(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).structure_localization


def merge_features(spark: SparkSession, root: str) -> DataFrame:
    """The merged feature record of every aligned cell."""
    return _run(spark, root).features


def cell_features(spark: SparkSession, root: str, cell_ceiling_adjustment: int = 0) -> DataFrame:
    """The features step: manifest rows of aligned cells with their feature record.

    Cells that could not be aligned (no membrane voxels in the standardized
    FOV) leave the result, as a failed item leaves a step's manifest.
    """
    run = _run(spark, root, cell_ceiling_adjustment)
    cells = run.cells.select("CellId", "FOVId", "CellIndex").dropDuplicates(["CellId"])
    return cells.join(run.features, "CellId", "inner")


def average_cell_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Per cell line and aligned offset: the share of cells in each mask there and their mean structure signal."""
    run = _run(spark, root)
    return average_cells(run.registered, run.manifest)


def feature_summary_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Per cell line: median and mean nuclear and cell volume, sphericity and distal ratio."""
    run = _run(spark, root)
    return features_by_line(run.features, run.manifest)

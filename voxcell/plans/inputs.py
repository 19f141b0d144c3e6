"""Shared building blocks for the jobs.

Every job starts from a folder of input tables (see
:mod:`voxcell.sources.tables`) and derives the same intermediate tables the
same way. :class:`Run` derives each of them once per job:

* small cell-level tables derived from the cell export alone (manifest,
  constancy violations, FOVs) stay lazy. They are cheap to derive, and
  identical sub-plans within one query share their shuffles. Small tables
  that scan image data (image errors, per-cell status) are written once,
  like the large ones. They are deliberately not cached: a cached plan is substituted
  into every later query with the same plan, and its recorded partitioning
  can disagree with the partitions it actually holds once adaptive execution
  has coalesced them.
* large voxel-level tables (standardized volumes, cell voxels, aligned
  cells, crops, pictures) are written under the shared checkpoint folder,
  which cuts their lineage: after an executor loss Spark re-reads the files
  instead of recomputing the image work.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxcell.operators.planes import pack_planes
from voxcell.operators.validation import (constant_column_violations, quarantine_reasons,
                                         split_status)
from voxcell.plans.prepare import fov_manifest, prepare_manifest
from voxcell.session import keep_table, materialize_if_configured, size_tables_by_memory
from voxcell.sources import tables as S


#: Up to this many images are named one by one in the filter of a scan.
FEW_IMAGES = 1000


class Run:
    """The input tables of one folder and the cell-level tables derived from them."""

    #: Spark type of raw intensities.
    intensity_type = "int"

    def __init__(self, spark: SparkSession, root: str, sample: float = 1.0, seed: int = 0,
                 keep: bool = True, store: str | None = None):
        size_tables_by_memory(spark)
        # Intermediate tables are written only where the cluster names a
        # shared checkpoint folder; otherwise plans stay lazy.
        self.spark, self.root, self.sample, self.seed = spark, root, sample, seed
        self.keep, self.store = keep, store
        self.raw_images: list | None = None  # see narrow()

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a large intermediate table once (see module notes).

        With ``store``, a folder that belongs to one set of inputs and parameters, a table that an earlier run
        completed there is read instead.
        """
        if self.store:
            return keep_table(df, self.store, name)
        return materialize_if_configured(df, name) if self.keep else df

    def _small(self, df: DataFrame) -> DataFrame:
        """A small cell- or FOV-level table, kept lazy (see module notes)."""
        return df

    # raw tables
    @property
    def cell_records(self) -> DataFrame:
        return S.read_cell_records(self.spark, self.root)

    @property
    def cell_lines(self) -> DataFrame:
        return S.read_cell_lines(self.spark, self.root)

    @property
    def image_files(self) -> DataFrame:
        return S.read_image_files(self.spark, self.root)

    @property
    def raw_voxels(self) -> DataFrame:
        voxels = S.read_raw_voxels(self.spark, self.root)
        return voxels if self.raw_images is None else voxels.filter(F.col("image_id").isin(self.raw_images))

    @property
    def packed_planes(self) -> DataFrame:
        """Raw images as packed planes, see :mod:`voxcell.operators.planes`."""
        return pack_planes(self.raw_voxels)

    @property
    def label_voxels(self) -> DataFrame:
        return S.read_label_voxels(self.spark, self.root)

    @property
    def output_files(self) -> DataFrame:
        return S.read_output_files(self.spark, self.root)

    # derived cell-level tables
    @cached_property
    def manifest(self) -> DataFrame:
        return self._small(prepare_manifest(self.cell_records, self.cell_lines,
                                            sample=self.sample, seed=self.seed))

    @cached_property
    def violations(self) -> DataFrame:
        return self._small(constant_column_violations(self.manifest))

    @cached_property
    def fovs(self) -> DataFrame:
        return self._small(fov_manifest(self.manifest, self.violations))

    @cached_property
    def cell_status(self) -> DataFrame:
        """Every manifest row with the reason it cannot be processed, or null.

        Small, but it scans the label images, so it is written once per job.
        """
        return self._keep(quarantine_reasons(self.manifest, self.violations, self.image_files,
                                             self.label_voxels), "cell_status")

    def narrow(self, fields: DataFrame, cells: DataFrame) -> None:
        """Go on with only these fields (``FOVId``) and cells (``CellId``).

        Tables derived later hold only them. If the fields' raw images are few, the scan of raw voxels skips all others.
        """
        self.cell_status = self.cell_status.join(cells.select("CellId"), "CellId", "left_semi")
        self.fovs = self.fovs.join(fields.select("FOVId"), "FOVId", "left_semi")
        self.manifest = self.manifest.join(fields.select("FOVId"), "FOVId", "left_semi")
        raw = self.image_files.join(self.fovs.select(F.col("SourceReadPath").alias("path")), "path", "left_semi")
        images = [row[0] for row in raw.select("image_id").limit(FEW_IMAGES + 1).collect()]
        self.raw_images = images if len(images) <= FEW_IMAGES else None

    @property
    def _split(self):
        return split_status(self.cell_status)

    @property
    def cells(self) -> DataFrame:
        """Manifest rows that per-cell steps can process."""
        return self._split[0]

    @property
    def quarantine(self) -> DataFrame:
        """(CellId, reason) of cells set aside before per-cell work."""
        return self._split[1]


def manifest(spark: SparkSession, root: str, sample: float = 1.0, seed: int = 0) -> DataFrame:
    """The prepared manifest of the run folder ``root`` (lazy, not written)."""
    return Run(spark, root, sample, seed, keep=False).manifest

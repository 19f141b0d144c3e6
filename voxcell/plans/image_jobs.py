"""Image- and cell-level jobs over a folder of input tables.

Each public function takes ``(spark, root)`` and returns a DataFrame. Cell
jobs work on the label images' own grid; intensity joins use the FOVs whose
label and raw grids agree.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxcell.operators import cells as C
from voxcell.operators import images as I
from voxcell.operators import planes as P
from voxcell.operators import summaries as Q
from voxcell.plans.inputs import Run
from voxcell.session import export_root
from voxcell.sources.manifest_io import save_table
from voxcell.sources.tables import never_broadcast


class ImageRun(Run):
    """A :class:`Run` with the image-level tables derived once per job."""

    @cached_property
    def planes(self) -> DataFrame:
        """The planes of each field's raw image at time 0: defects and picked channels."""
        return self._keep(P.field_planes(self.fovs, self.image_files, self.packed_planes), "field_planes")

    @cached_property
    def errors(self) -> DataFrame:
        """(FOVId, reason) of FOVs whose images cannot be standardized."""
        return self._keep(I.image_errors(self.fovs, self.image_files, self.planes), "image_errors")

    @property
    def readable_planes(self) -> DataFrame:
        return self.planes.join(self.errors.select("FOVId"), "FOVId", "left_anti")

    @property
    def selected(self) -> DataFrame:
        """Four intensity channels of every readable FOV at time 0."""
        return P.unpack_planes(self.readable_planes, self.intensity_type)

    @property
    def same_grid(self) -> DataFrame:
        return I.same_grid_fovs(self.fovs, self.image_files)

    @property
    def stacked(self) -> DataFrame:
        return I.stack_fov_channels(self.selected, self.fovs, self.image_files, self.label_voxels)

    @cached_property
    def cell_voxels(self) -> DataFrame:
        """(CellId, FOVId, z, y, x, in_nucleus, in_membrane) of processable cells."""
        return never_broadcast(self._keep(C.select_cell_voxels(self.cells, self.image_files, self.label_voxels),
                                          "cell_voxels"))

    @property
    def membrane_sizes(self) -> DataFrame:
        """(CellId, size_z, size_y, size_x) of each processable cell's membrane label image."""
        sizes = ["size_z", "size_y", "size_x"]
        files = self.image_files.select(F.col("path").alias("MembraneSegmentationReadPath"), *sizes)
        return (self.cells.select("CellId", "MembraneSegmentationReadPath")
                .join(files, "MembraneSegmentationReadPath", "inner")
                .select("CellId", *sizes).dropDuplicates(["CellId"]))

    def raised(self, k: int) -> DataFrame:
        vox = self.cell_voxels
        return C.raise_ceiling(vox, C.ceiling_start(vox), self.membrane_sizes.select("CellId", "size_z"), k)

    @property
    def masked(self) -> DataFrame:
        """Cell voxels with masked raw intensities, for FOVs whose grids agree."""
        same = self.same_grid
        sel = self.selected.join(same, "FOVId", "left_semi")
        return C.mask_channels(never_broadcast(self.cell_voxels.join(same, "FOVId", "left_semi")), sel)


def image_errors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fields whose images cannot be read, with the reason; also written to ``out_dir/image_errors``."""
    return save_table(ImageRun(spark, root).errors, f"{out_dir or export_root(spark)}/image_errors")


def select_channels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Four channels of every readable field; the others go to ``out_dir/image_errors`` with the reason."""
    run = ImageRun(spark, root)
    run.errors = save_table(run.errors, f"{out_dir or export_root(spark)}/image_errors")
    return run.selected


def stack_fov_channels(spark: SparkSession, root: str) -> DataFrame:
    return ImageRun(spark, root).stacked


def voxel_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    return I.voxel_integrity_report(run.raw_voxels, run.image_files)


def timelapse_frames(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    return I.timelapse_frames(run.raw_voxels, run.image_files)


def label_inventory(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    return I.label_inventory(run.image_files, run.label_voxels)


def fov_channel_statistics(spark: SparkSession, root: str) -> DataFrame:
    return I.channel_statistics(ImageRun(spark, root).selected)


def saturation_report(spark: SparkSession, root: str) -> DataFrame:
    return I.saturation_report(ImageRun(spark, root).selected)


def resolve_pixel_sizes(spark: SparkSession, root: str, current=I.DEFAULT_CURRENT,
                        desired=I.DEFAULT_DESIRED) -> DataFrame:
    run = Run(spark, root)
    out = I.resolve_pixel_sizes(run.fovs, run.image_files, current, desired)
    return out.select("FOVId", "current_x", "current_y", "current_z", "scale_x", "scale_y",
                      "scale_z", "out_z", "out_y", "out_x")


def fov_label_consistency(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    return C.label_consistency(run.fovs, run.manifest, run.image_files, run.label_voxels)


def select_cell_voxels(spark: SparkSession, root: str) -> DataFrame:
    return ImageRun(spark, root).cell_voxels.select(*C.KEY, "in_nucleus", "in_membrane")


def cell_center_of_mass(spark: SparkSession, root: str) -> DataFrame:
    return C.center_of_mass(ImageRun(spark, root).cell_voxels)


def ceiling_start(spark: SparkSession, root: str) -> DataFrame:
    return C.ceiling_start(ImageRun(spark, root).cell_voxels)


def raise_ceiling(spark: SparkSession, root: str, k: int = 0) -> DataFrame:
    return ImageRun(spark, root).raised(k)


def nucleus_outside_membrane(spark: SparkSession, root: str) -> DataFrame:
    return C.nucleus_outside_membrane(ImageRun(spark, root).cell_voxels)


def ceiling_overlaps(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    run = ImageRun(spark, root)
    return C.ceiling_overlaps(run.raised(k), run.cells)


def cut_off_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells cut off by the edge of their field, whose size and shape can't be trusted."""
    run = ImageRun(spark, root)
    return C.cut_off_cells(run.cell_voxels, run.membrane_sizes)


def cell_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Cells of a field that touch, with the area they share: neighbourhoods, and cells split by mistake."""
    run = ImageRun(spark, root)
    return C.cell_contacts(run.cell_voxels, C.shape_unaligned(run.cell_voxels))


def mask_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Separate pieces of each cell's masks: broken segmentations and divided nuclei."""
    return C.mask_pieces(ImageRun(spark, root).cell_voxels)


def cell_shape_unaligned(spark: SparkSession, root: str) -> DataFrame:
    return C.shape_unaligned(ImageRun(spark, root).cell_voxels)


def mask_channels(spark: SparkSession, root: str) -> DataFrame:
    return ImageRun(spark, root).masked.select(*C.KEY, *I.ROLES)


def cell_basic_measures(spark: SparkSession, root: str) -> DataFrame:
    return C.basic_measures(ImageRun(spark, root).masked)


def cell_intensity_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.intensity_summary(ImageRun(spark, root).masked)


def cell_volume_by_line(spark: SparkSession, root: str) -> DataFrame:
    run = ImageRun(spark, root)
    return Q.volume_by_line(C.shape_unaligned(run.cell_voxels), run.manifest)


def approx_cell_volume_by_line(spark: SparkSession, root: str) -> DataFrame:
    run = ImageRun(spark, root)
    return Q.volume_by_line(C.shape_unaligned(run.cell_voxels), run.manifest, exact=False)

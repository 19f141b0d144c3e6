"""Manifest-level jobs over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds the input tables,
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxcell.operators import manifest as M
from voxcell.operators import resume as R
from voxcell.operators import validation as V
from voxcell.plans.inputs import Run, manifest
from voxcell.plans.prepare import register_raw
from voxcell.session import export_root
from voxcell.sources import tables as S
from voxcell.sources.manifest_io import save_table

# Output folder named in artifact paths when the caller gives none.
DEFAULT_OUT_DIR = "results"


def prepare_manifest(spark: SparkSession, root: str, sample: float = 1.0,
                     seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """The cell manifest: deduplicated, enriched, renamed, trimmed and written to ``out_dir/manifest``."""
    return save_table(manifest(spark, root, sample=sample, seed=seed), f"{out_dir or export_root(spark)}/manifest")


def register_raw_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The manifest accepted as a run's first dataset after the column check, written to ``out_dir/raw``."""
    return save_table(register_raw(manifest(spark, root)), f"{out_dir or export_root(spark)}/raw")


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Required manifest columns absent from the raw cell export."""
    return V.missing_fields_table(S.read_cell_records(spark, root, ordered=False))


def check_fov_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """(FOVId, column_name, n_values) for columns that vary within a FOV."""
    return Run(spark, root).violations


def fov_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per consistent FOV with its field-level columns."""
    return Run(spark, root).fovs


def manifest_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.manifest_counts(manifest(spark, root))


def stratified_sample_cells(spark: SparkSession, root: str, fraction: float = 0.5,
                            seed: int = 7) -> DataFrame:
    """An exact per-line fraction of the manifest's cells."""
    man = Run(spark, root).manifest
    return M.stratified_sample(man, "CellLineId", fraction, seed).select(
        "CellId", "CellLineId", *[c for c in man.columns if c not in ("CellId", "CellLineId")])


def enrich_cell_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw cell record with its line's names attached."""
    cells = S.read_cell_records(spark, root, ordered=False)
    out = M.enrich(cells, S.read_cell_lines(spark, root))
    lead = ["CellId", "CellLineId"] + M.LINE_NAME_COLUMNS
    return out.select(*lead, *[c for c in out.columns if c not in lead])


def dedupe_cells(spark: SparkSession, root: str) -> DataFrame:
    """The first record of every cell in input order, all columns kept."""
    kept = S.drop_input_order(M.dedupe_cells(S.read_cell_records(spark, root)))
    lead = ["CellId", "ExportedAt", "StructureSegmentationAlgorithmVersion"]
    return kept.select(*lead, *[c for c in kept.columns if c not in lead])


def quarantine_bad_cells(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cells no per-cell step can process, each with its first reason; also written to ``out_dir/quarantine``."""
    return save_table(Run(spark, root).quarantine, f"{out_dir or export_root(spark)}/quarantine")


def attach_step_results(spark: SparkSession, root: str) -> DataFrame:
    """Standardization results joined back onto the manifest's cells."""
    run = Run(spark, root)
    man = run.manifest
    status = R.pending_fovs(run.fovs, run.output_files)
    done = status.filter(F.col("done"))
    out = M.attach_results(man, done, "FOVId", ["StandardizedFOVPath"])
    return out.select("CellId", "FOVId", "StandardizedFOVPath")


def artifact_paths(spark: SparkSession, root: str, out_dir: str = DEFAULT_OUT_DIR) -> DataFrame:
    return R.artifact_paths(manifest(spark, root), out_dir)


def resume_pending_fovs(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    return R.pending_fovs(run.fovs, run.output_files)


def resume_pending_cells(spark: SparkSession, root: str) -> DataFrame:
    return R.pending_cells(manifest(spark, root), S.read_output_files(spark, root))


def resume_pending_cell_images(spark: SparkSession, root: str) -> DataFrame:
    return R.pending_cell_images(manifest(spark, root), S.read_output_files(spark, root))


def stale_outputs(spark: SparkSession, root: str) -> DataFrame:
    return R.stale_outputs(S.read_output_files(spark, root), manifest(spark, root))


def cells_per_cell_line(spark: SparkSession, root: str) -> DataFrame:
    return M.cells_per_cell_line(manifest(spark, root))


def plate_well_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.plate_well_summary(manifest(spark, root))

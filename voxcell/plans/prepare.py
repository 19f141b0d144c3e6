"""Building and registering the cell manifest that every later step reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxcell.operators import manifest as M
from voxcell.operators.validation import REQUIRED_FIELDS, check_required_fields
from voxcell.sources.manifest_io import write_manifest
from voxcell.sources.tables import drop_input_order


def prepare_manifest(cells: DataFrame, cell_lines: DataFrame, sample: float = 1.0,
                     seed: int = 0, out_path: str | None = None) -> DataFrame:
    """Turn a raw cell export and the cell-line lookup into a manifest.

    Keeps the first record of every cell in input order, attaches line names,
    casts ``CellLineId`` to int, renames the instrument channel columns,
    prefers the aligned image path, drops the per-cell file columns and,
    with ``sample < 1``, keeps an exact fraction of every cell line. Text
    values pass unchanged. With ``out_path`` the manifest is also written.
    """
    deduped = drop_input_order(M.dedupe_cells(cells))
    enriched = M.enrich(deduped, cell_lines)
    shaped = M.drop_fields(M.prefer_column(M.rename_fields(
        M.cast_fields(enriched, {"CellLineId": "int"}))))
    extra = [c for c in shaped.columns if c not in M.MANIFEST_COLUMNS]
    out = shaped.select(*[c for c in M.MANIFEST_COLUMNS if c in shaped.columns], *extra)
    out = M.stratified_sample(out, "CellLineId", sample, seed)
    if out_path is not None:
        write_manifest(out, out_path)
    return out


def register_raw(manifest: DataFrame, out_path: str | None = None) -> DataFrame:
    """Accept a manifest as a run's starting dataset.

    Fails with :class:`~voxcell.operators.validation.MissingDataError` naming
    every absent required column before anything is written; otherwise the
    manifest passes unchanged (rows, order of columns, values) and is saved.
    """
    check_required_fields(manifest, REQUIRED_FIELDS)
    if out_path is not None:
        write_manifest(manifest, out_path)
    return manifest


def fov_manifest(manifest: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per FOV that passed the constancy check, with its cell count."""
    bad = violations.select("FOVId").distinct()
    return M.distinct_fovs(manifest.join(bad, "FOVId", "left_anti"))


def required_first(df: DataFrame) -> DataFrame:
    """The required columns first, the others after them."""
    rest = [c for c in df.columns if c not in REQUIRED_FIELDS]
    return df.select(*REQUIRED_FIELDS, *rest)


def null_fov_rows(manifest: DataFrame) -> DataFrame:
    return manifest.filter(F.col("FOVId").isNull())

"""Table operators on the cell manifest: renaming, enrichment, deduplication,
sampling, per-field reduction and result attachment.

The manifest holds one row per cell; field-of-view (FOV) columns repeat for
every cell of the field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxcell.operators.ranking import exact_sample_per_group
from voxcell.sources.tables import ORDER_FILE, ORDER_ROW

# Instrument channel columns of the cell export and the manifest names they take.
CHANNEL_RENAMES = {
    "ChannelNumber405": "ChannelIndexDNA",
    "ChannelNumber638": "ChannelIndexMembrane",
    "ChannelNumberStruct": "ChannelIndexStructure",
    "ChannelNumberBrightfield": "ChannelIndexBrightfield",
    "NucleusSegmentationChannelIndex": "ChannelIndexNucleusSegmentation",
    "MembraneSegmentationChannelIndex": "ChannelIndexMembraneSegmentation",
}

# Per-cell file columns of the export that differ between the cells of one
# field; they are dropped so that field-level columns stay constant per FOV.
PER_CELL_FILE_COLUMNS = [
    "StructureSegmentationAlgorithm",
    "StructureSegmentationAlgorithmVersion",
    "StructureSegmentationFileId",
    "StructureSegmentationFilename",
    "StructureSegmentationReadPath",
    "StructureContourFileId",
    "StructureContourFilename",
    "StructureContourReadPath",
    "MembraneContourFileId",
    "MembraneContourFilename",
    "MembraneContourReadPath",
    "NucleusContourFileId",
    "NucleusContourFilename",
    "NucleusContourReadPath",
]

LINE_NAME_COLUMNS = ["CellLineName", "StructureName", "ProteinName"]

# Columns of a prepared manifest, in order.
MANIFEST_COLUMNS = [
    "CellId", "CellIndex", "FOVId", "CellLineId", "SourceReadPath", "AlignedImageReadPath",
    "NucleusSegmentationReadPath", "MembraneSegmentationReadPath",
    "ChannelIndexDNA", "ChannelIndexMembrane", "ChannelIndexStructure",
    "ChannelIndexBrightfield", "ChannelIndexNucleusSegmentation",
    "ChannelIndexMembraneSegmentation", "PlateId", "WellName", "FOVImageDate", "ExportedAt",
    "CellLineName", "StructureName", "ProteinName",
]

# Field-level columns, constant for all cells of a FOV.
FOV_COLUMNS = [
    "SourceReadPath", "NucleusSegmentationReadPath", "MembraneSegmentationReadPath",
    "ChannelIndexDNA", "ChannelIndexMembrane", "ChannelIndexStructure",
    "ChannelIndexBrightfield", "ChannelIndexNucleusSegmentation",
    "ChannelIndexMembraneSegmentation", "PlateId", "WellName", "FOVImageDate", "CellLineId",
]

# Manifest columns that identify the cell rather than the field.
CELL_COLUMNS = ["CellId", "CellIndex"]


def rename_fields(df: DataFrame, mapping: dict[str, str] = CHANNEL_RENAMES) -> DataFrame:
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def prefer_column(df: DataFrame, target: str = "SourceReadPath",
                  preferred: str = "AlignedImageReadPath") -> DataFrame:
    """Use ``preferred`` where it is not null, else keep ``target``."""
    return df.withColumn(target, F.coalesce(F.col(preferred), F.col(target)))


def cast_fields(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


def drop_fields(df: DataFrame, columns=PER_CELL_FILE_COLUMNS) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])


def enrich(cells: DataFrame, lookup: DataFrame, on: str = "CellLineId",
           names=LINE_NAME_COLUMNS) -> DataFrame:
    """Left-join line names onto cells; unknown lines keep null names.

    The lookup is one row per line, so the join never multiplies cells.
    Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles otherwise.
    """
    right = lookup.select(on, *[n for n in names if n in lookup.columns])
    return cells.join(right, on, "left")


def dedupe_cells(df: DataFrame, key: str = "CellId",
                 order=(ORDER_FILE, ORDER_ROW)) -> DataFrame:
    """Keep the first row of every ``key`` in the given order.

    Done as a ``min_by`` aggregate rather than a window so that a key
    repeated very often is reduced map-side before the shuffle.
    """
    order = [c for c in order if c in df.columns]
    payload = [c for c in df.columns if c != key]
    if not order:
        return df.dropDuplicates([key])
    kept = df.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]),
                 F.struct(*[F.col(c) for c in order])).alias("_row"))
    return kept.select(key, *[F.col("_row")[c].alias(c) for c in payload])


def stratified_sample(df: DataFrame, by: str = "CellLineId", fraction: float = 1.0,
                      seed: int = 0, key: str = "CellId") -> DataFrame:
    """Keep exactly ``round-half-even(n * fraction)`` rows of every ``by`` group."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"fraction must lie in (0, 1], got {fraction}")
    if fraction == 1.0:
        return df
    return exact_sample_per_group(df, by, fraction, seed, key)


def manifest_counts(df: DataFrame) -> DataFrame:
    """Rows, distinct non-null FOVs, rows without a FOV and distinct cells."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("FOVId").alias("n_fovs"),
        F.count(F.when(F.col("FOVId").isNull(), 1)).alias("n_null_fov"),
        F.count_distinct("CellId").alias("n_cells"),
    )


def distinct_fovs(df: DataFrame, columns=FOV_COLUMNS, key: str = "FOVId") -> DataFrame:
    """One row per FOV with its field-level columns and its number of cells.

    The columns are constant within a FOV once the constancy check passes,
    so ``max`` picks the single value (null stays null).
    """
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.max(c).alias(c) for c in columns],
        F.count_distinct("CellId").alias("n_cells"))


def attach_results(manifest: DataFrame, results: DataFrame, on: str,
                   outputs: list[str]) -> DataFrame:
    """Inner-join a step's successful results back onto the manifest.

    Stale copies of the output columns are dropped first. Items without a
    result (failed or missing) take their manifest rows with them.
    """
    base = manifest.drop(*[c for c in outputs if c in manifest.columns])
    return base.join(results.select(on, *outputs), on, "inner")


def cells_per_cell_line(manifest: DataFrame) -> DataFrame:
    """Cells, fields and acquisition dates per cell line, with its names."""
    return manifest.groupBy("CellLineId").agg(
        F.max("CellLineName").alias("CellLineName"),
        F.max("StructureName").alias("StructureName"),
        F.max("ProteinName").alias("ProteinName"),
        F.count_distinct("CellId").alias("n_cells"),
        F.count_distinct("FOVId").alias("n_fovs"),
        F.min("FOVImageDate").alias("first_image"),
        F.max("FOVImageDate").alias("last_image"),
    )


def clean_well(c) -> "F.Column":
    """A well name compared without surrounding white space or case."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def plate_well_summary(manifest: DataFrame) -> DataFrame:
    """Cells and fields per plate and cleaned well name."""
    return (manifest.withColumn("well", clean_well("WellName"))
            .groupBy("PlateId", "well")
            .agg(F.count_distinct("CellId").alias("n_cells"),
                 F.count_distinct("FOVId").alias("n_fovs")))

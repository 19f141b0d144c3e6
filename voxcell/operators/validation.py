"""Checks that run before any image work: required columns, per-FOV constancy
and per-cell quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxcell.operators.manifest import CELL_COLUMNS
from voxcell.sources.tables import ORDER_FILE, ORDER_ROW

# The input columns every manifest must carry, in documentation order.
REQUIRED_FIELDS = [
    "CellId", "CellIndex", "FOVId",
    "SourceReadPath", "NucleusSegmentationReadPath", "MembraneSegmentationReadPath",
    "ChannelIndexDNA", "ChannelIndexMembrane", "ChannelIndexStructure",
    "ChannelIndexBrightfield", "ChannelIndexNucleusSegmentation",
    "ChannelIndexMembraneSegmentation",
]


class MissingDataError(ValueError):
    """A manifest lacks required columns; ``missing`` names all of them."""

    def __init__(self, missing):
        self.missing = sorted(missing)
        super().__init__("manifest is missing required columns: " + ", ".join(self.missing))


def missing_fields(df: DataFrame, fields=REQUIRED_FIELDS) -> list[str]:
    """Required names absent from ``df``, matched exactly; runs no job."""
    present = set(df.columns)
    return [f for f in fields if f not in present]


def check_required_fields(df: DataFrame, fields=REQUIRED_FIELDS) -> DataFrame:
    """Raise :class:`MissingDataError` naming every absent column, else return ``df``."""
    missing = missing_fields(df, fields)
    if missing:
        raise MissingDataError(missing)
    return df


def missing_fields_table(df: DataFrame, fields=REQUIRED_FIELDS) -> DataFrame:
    """The absent required columns of ``df`` as a one-column table."""
    schema = T.StructType([T.StructField("missing_column", T.StringType(), False)])
    return df.sparkSession.createDataFrame([(m,) for m in missing_fields(df, fields)], schema)


def constant_column_violations(df: DataFrame, key: str = "FOVId",
                               ignore=tuple(CELL_COLUMNS)) -> DataFrame:
    """(key, column_name, n_values) for every column that varies within a key.

    Null counts as a value. Values are compared as their exact text form after
    the table is unpivoted, so one aggregation covers every column; distinct
    values are found map-side before the shuffle.
    """
    columns = [c for c in df.columns if c != key and c not in ignore
               and c not in (ORDER_FILE, ORDER_ROW)]
    if not columns:
        schema = T.StructType([T.StructField(key, df.schema[key].dataType),
                               T.StructField("column_name", T.StringType()),
                               T.StructField("n_values", T.LongType())])
        return df.sparkSession.createDataFrame([], schema)
    stacked = df.filter(F.col(key).isNotNull()).select(
        key, F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns])).alias("_kv"))
    values = stacked.select(key, "_kv.column_name", "_kv.value").distinct()
    return (values.groupBy(key, "column_name").agg(F.count(F.lit(1)).alias("n_values"))
            .filter(F.col("n_values") > 1))


def check_constant_per_key(df: DataFrame, key: str = "FOVId", ignore=tuple(CELL_COLUMNS)):
    """Raise ``ValueError`` when any column varies within a key."""
    bad = constant_column_violations(df, key, ignore)
    by_column = bad.groupBy("column_name").agg(F.count("*").alias("n"), F.min(key).alias("first")) \
        .orderBy("column_name").collect()  # at most one row per column of the table
    if by_column:
        listed = ", ".join(f"{r['column_name']} in {r['n']} (first {r['first']})" for r in by_column)
        raise ValueError(f"columns vary within a {key}: {listed}")
    return df


def label_presence(cells: DataFrame, image_files: DataFrame, label_voxels: DataFrame,
                   path_col: str, channel_col: str) -> DataFrame:
    """Distinct (path, channel, label) triples that occur in the label images.

    Labels are reduced to distinct values map-side, so the join meets a few
    rows per image. It keeps the (image, channel) pairs that cells ask for.
    """
    wanted = (cells.select(F.col(path_col).alias("path"), F.col(channel_col).alias("channel"))
              .filter(F.col("channel") >= 0).distinct()
              .join(image_files.select("path", "image_id"), "path", "inner"))
    return (label_voxels.select("image_id", "labels").distinct().join(wanted, "image_id", "inner")
            .select("path", "channel",
                    F.try_element_at("labels", F.col("channel") + 1).alias("label"))
            .filter(F.col("label") > 0).distinct())


def quarantine_reasons(manifest: DataFrame, violations: DataFrame, image_files: DataFrame,
                       label_voxels: DataFrame) -> DataFrame:
    """Every manifest row with the first reason it cannot be processed (or null).

    Reasons in order: ``null_fov``, ``null_index``, ``zero_index``,
    ``fov_inconsistent``, ``missing_segmentation``, ``label_absent``.
    """
    bad_fovs = violations.select(F.col("FOVId").alias("_bad_fov")).distinct()
    paths = image_files.select(F.col("path").alias("_seg_path")).distinct()
    present = label_presence(manifest, image_files, label_voxels,
                             "MembraneSegmentationReadPath", "ChannelIndexMembraneSegmentation")
    present = present.select(F.col("path").alias("_p_path"), F.col("channel").alias("_p_chan"),
                             F.col("label").alias("_p_label"), F.lit(True).alias("_present"))
    m = manifest.alias("m")
    joined = (m.join(bad_fovs, F.col("FOVId") == F.col("_bad_fov"), "left")
              .join(paths, F.col("MembraneSegmentationReadPath") == F.col("_seg_path"), "left")
              .join(present, (F.col("MembraneSegmentationReadPath") == F.col("_p_path"))
                    & (F.col("ChannelIndexMembraneSegmentation") == F.col("_p_chan"))
                    & (F.col("CellIndex") == F.col("_p_label")), "left"))
    reason = (F.when(F.col("FOVId").isNull(), "null_fov")
              .when(F.col("CellIndex").isNull(), "null_index")
              .when(F.col("CellIndex") == 0, "zero_index")
              .when(F.col("_bad_fov").isNotNull(), "fov_inconsistent")
              .when(F.col("_seg_path").isNull(), "missing_segmentation")
              .when(F.col("_present").isNull(), "label_absent"))
    return joined.select(*[F.col(f"m.{c}") for c in manifest.columns], reason.alias("reason"))


def split_quarantine(manifest: DataFrame, violations: DataFrame, image_files: DataFrame,
                     label_voxels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells that per-cell steps can process, quarantined CellId with reason)."""
    return split_status(quarantine_reasons(manifest, violations, image_files, label_voxels))


def split_status(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`quarantine_reasons` output into processable and quarantined cells."""
    ok = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull()).select("CellId", "reason").dropDuplicates(["CellId"])
    return ok, bad


def split_errors(results: DataFrame, error_col: str = "error") -> tuple[DataFrame, DataFrame]:
    """Split a kernel's output into successes and error rows.

    Materialize ``results`` first when it comes from a kernel with side
    effects, so that both halves read the same computed rows.
    """
    return (results.filter(F.col(error_col).isNull()).drop(error_col),
            results.filter(F.col(error_col).isNotNull()))

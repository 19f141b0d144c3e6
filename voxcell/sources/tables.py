"""Readers for the input tables of a run.

A run starts from a folder of Parquet tables:

* ``cell_records``  the cell export, one row per cell (may repeat cells)
* ``cell_lines``    a small lookup of cell-line, structure and protein names
* ``image_files``   one row per image file with its dimensions
* ``raw_voxels``    one row per voxel of a raw (or aligned) image
* ``label_voxels``  one row per labelled voxel of a segmentation image
* ``output_files``  the listing of an earlier run's output folder

Every reader returns a lazy DataFrame, so column pruning and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hidden columns that record where a row came from; they give "input order"
# (files in name order, rows in file order) a concrete, deterministic meaning.
ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def never_broadcast(masks: DataFrame) -> DataFrame:
    """Mask voxels that the next join sorts and merges.

    Positions and labels take about a byte per voxel in a file, but a hundred in memory. Spark judges a table by its files, so
    it would send millions of voxels through the driver as if they were a small lookup.
    """
    return masks.hint("merge")


def with_input_order(df: DataFrame) -> DataFrame:
    """Add the source file path and the row's index within that file.

    Works on a DataFrame straight from a Parquet scan; ordering by
    ``(ORDER_FILE, ORDER_ROW)`` reproduces the order of the files on disk.
    """
    return df.withColumn(ORDER_FILE, F.col("_metadata.file_path")).withColumn(
        ORDER_ROW, F.col("_metadata.row_index"))


def drop_input_order(df: DataFrame) -> DataFrame:
    return df.drop(ORDER_FILE, ORDER_ROW)


def read_cell_records(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    df = read_table(spark, root, "cell_records")
    return with_input_order(df) if ordered else df


def read_cell_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_lines")


def read_image_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_files")


def read_raw_voxels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_voxels")


def read_label_voxels(spark: SparkSession, root: str) -> DataFrame:
    return never_broadcast(read_table(spark, root, "label_voxels"))


def read_output_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "output_files")

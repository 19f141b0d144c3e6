"""Reading and writing manifests, error lists and feature records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxcell.sources.tables import with_input_order

# Types of the known manifest columns; any other column passes through as read.
MANIFEST_TYPES = {
    "CellId": "bigint",
    "CellIndex": "int",
    "FOVId": "bigint",
    "CellLineId": "int",
    "ChannelIndexDNA": "int",
    "ChannelIndexMembrane": "int",
    "ChannelIndexStructure": "int",
    "ChannelIndexBrightfield": "int",
    "ChannelIndexNucleusSegmentation": "int",
    "ChannelIndexMembraneSegmentation": "int",
}


def read_manifest(spark: SparkSession, source, fmt: str | None = None,
                  ordered: bool = False) -> DataFrame:
    """Load a manifest from a DataFrame, a CSV file with a header or Parquet.

    CSV values are read as text and the known columns are cast, so ids keep
    their full precision. A missing path raises when Spark plans the scan.
    """
    if isinstance(source, DataFrame):
        return source
    fmt = fmt or ("csv" if str(source).endswith(".csv") else "parquet")
    if fmt == "csv":
        df = spark.read.option("header", True).csv(source)
        casts = [F.col(c).cast(t).alias(c) if c in MANIFEST_TYPES else F.col(c)
                 for c, t in ((c, MANIFEST_TYPES.get(c)) for c in df.columns)]
        df = df.select(*casts)
    else:
        df = spark.read.parquet(source)
    return with_input_order(df) if ordered else df


def write_manifest(df: DataFrame, path: str, fmt: str = "parquet",
                   mode: str = "overwrite") -> str:
    """Write a manifest as a table (Parquet by default, or CSV with a header)."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path


def save_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a folder that must not exist yet, and read it back, so that it is computed once."""
    df.write.format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def write_errors(errors: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write an error list as JSON lines, one object per failed item."""
    errors.write.mode(mode).json(path)
    return path


def write_features(features: DataFrame, path: str, fmt: str = "parquet",
                   mode: str = "overwrite") -> str:
    """Write feature records: Parquet by default, or JSON lines."""
    if fmt == "json":
        features.write.mode(mode).json(path)
    else:
        features.write.mode(mode).parquet(path)
    return path


def read_features(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Read feature records back; JSON is read with an explicit schema."""
    if fmt == "json":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(path)
    return spark.read.parquet(path)


def list_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """(path, size_bytes, modified_at) of every file below ``out_dir``; no rows if the folder does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], "path string, size_bytes bigint, modified_at timestamp")
    # only the files' entries are read, never their contents
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(out_dir)
            .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")))

"""Spark session helpers: building a session and cutting lineage safely.

Jobs in this package never pick a machine-local scratch folder. When a plan
must be materialized (to cut a long lineage or to run a kernel once), it is
written under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics (it turns a join into a broadcast only
# when the measured side is below spark.sql.autoBroadcastJoinThreshold) and
# splits skewed shuffle partitions; UTC keeps timestamps engine-neutral.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Bytes that voxel rows take in memory for each byte of their Parquet file.
BYTES_PER_FILE_BYTE = 100.0


def build_session(master: str | None = None, app_name: str = "voxcell",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs of this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def size_tables_by_memory(spark: SparkSession) -> None:
    """Let Spark judge stored tables by the memory their rows take, not by their files.

    A voxel's position and labels take about a byte in a Parquet file but a hundred in memory. Judged by its file, a table of
    millions of voxels passes for a small lookup and is sent through the driver. Joins whose side turns out to be
    small still become broadcasts while they run.
    """
    spark.conf.set("spark.sql.sources.fileCompressionFactor", str(BYTES_PER_FILE_BYTE))


def deal_out(groups: DataFrame, *keys: str) -> DataFrame:
    """``groups`` dealt by ``keys`` into as many partitions as the session's shuffles have.

    By default Spark merges partitions that hold few bytes. Pictures take few bytes but much work, so thousands of them
    would wait for a single task.
    """
    return groups.repartition(int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def configured_checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a job that has to materialize data
    must not fall back to a folder only one machine can see.
    """
    root = configured_checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder "
                           "that every executor can read and write")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at ``spark.checkpoint.dir`` and return it."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def export_root(spark: SparkSession) -> str:
    """A fresh output folder under the folder named by ``spark.checkpoint.dir``, which must be set."""
    base = checkpoint_root(spark)
    base = base[len("file:"):] if base.startswith("file:") and not base.startswith("file://") else base
    return f"{base}/voxcell-exports/{uuid.uuid4().hex}"


def materialize_if_configured(df: DataFrame, name: str = "stage") -> DataFrame:
    """:func:`materialize` when a shared checkpoint folder is set, else ``df`` as is.

    Results are the same either way; without the folder the plan simply
    stays lazy and a lost executor recomputes it from the inputs.
    """
    if configured_checkpoint_root(df.sparkSession) is None:
        return df
    return materialize(df, name)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage: after an executor is lost, Spark re-reads the
    written files instead of recomputing the plan that produced them. Each
    call writes to a fresh folder, so retries and parallel runs never collide.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/voxcell-{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def keep_table(df: DataFrame, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The table ``name`` of ``folder``: read if an earlier run completed it, else written from ``df``.

    Every attempt writes to a folder of its own, and only one that Spark marked as successful is read again.
    An interrupted run therefore goes on behind its last complete table, and nothing is overwritten.
    """
    spark = df.sparkSession
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    if found:
        path = min(str(mark.getPath().getParent()) for mark in found)
    else:
        path = f"{folder}/{name}-{uuid.uuid4().hex}"
        df.write.format(fmt).save(path)
    return spark.read.schema(df.schema).format(fmt).load(path)

"""Intermediate tables of iterative jobs, kept in the cluster's shared folder.

A job that reads an expensive result twice, or that repeats a step until
nothing changes, writes the result as Parquet below ``spark.checkpoint.dir``
and reads it back. This cuts the lineage: after an executor is lost, Spark
re-reads files instead of recomputing earlier rounds.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voxcell.session import checkpoint_root


@dataclass
class WorkTable:
    """A table this process wrote; ``drop`` removes exactly that table's folder."""

    rows: DataFrame
    path: str

    def drop(self) -> None:
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def write_table(df: DataFrame, name: str) -> WorkTable:
    """Write ``df`` to a fresh folder in the shared folder and read it back."""
    path = f"{checkpoint_root(df.sparkSession)}/llm-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return WorkTable(df.sparkSession.read.schema(df.schema).parquet(path), path)

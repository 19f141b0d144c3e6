"""Arrow functions over texts of any length."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Bytes handed to Python at once. Spark counts rows by default, and a batch of long texts can outgrow an executor.
BATCH_BYTES = 4 << 20


def limit_batches() -> None:
    """Limit the bytes that the active session passes to Python at once."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_udf(returns: str):
    """Like ``arrow_udf``, with limited batches."""
    limit_batches()
    return F.arrow_udf(returns)

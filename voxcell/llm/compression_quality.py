"""A quality classifier that compares how well good and bad texts help to compress a document.

Two zstandard dictionaries are built, one from labelled good and one from labelled bad text. A document
is compressed in blocks with either. The difference of the two sizes, as a share
of the text's length, tells which kind it resembles; labelled documents tell how often
a document of that difference is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxcell.llm.text_udf import text_udf

#: Bytes compressed at once. In short blocks the dictionary counts, not what the document itself repeats.
BLOCK = 1024


def blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]


def blocks_column(text: Column) -> Column:
    """The blocks of a text column as ``array<binary>``; none for null and empty texts."""
    @text_udf("array<binary>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([blocks(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.binary()))

    return of(text)


@dataclass
class CompressionModel:
    """Both dictionaries, and the share of good documents at some size differences."""

    good: bytes
    bad: bytes
    differences: np.ndarray = field(default_factory=lambda: np.array([-0.1, 0.1]))
    shares: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    def difference_column(self, text: Column) -> Column:
        """Bytes saved by the good dictionary over the bad one, per byte of text; 0 for null and empty texts."""
        @text_udf("double")
        def difference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            good, bad = (zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                                  write_dict_id=False).compress for d in (self.good, self.bad))
            for texts in batches:
                yield pa.array([sum(len(bad(b)) - len(good(b)) for b in blocks(t)) / len(t) if t else 0.0
                                for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

        return difference(text)

    def score_column(self, difference: Column) -> Column:
        """The share of good documents among those of about this size difference."""
        @text_udf("double")
        def score(found: pa.Array) -> pa.Array:
            return pa.array(np.interp(found.to_numpy(), self.differences, self.shares))

        return score(difference)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; of too few samples to train on, their plain content."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def build_dictionaries(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       max_documents: int = 2000, max_blocks: int = 8000,
                       dictionary_bytes: int = 32_768) -> CompressionModel:
    """Dictionaries from at most ``max_documents`` documents and ``max_blocks`` blocks of each quality.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad). Taken are those with the lowest hash of their id, so
    the choice doesn't depend on how the table is stored.
    """
    found = {}
    for quality in (1, 0):
        chosen = (labels.where(F.col("quality") == quality).select(id_col).dropna().distinct()
                  .orderBy(F.xxhash64(id_col), id_col).limit(max_documents))
        parts = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
                 .select(id_col, F.posexplode(blocks_column(F.col(text_col))).alias("n", "block"))
                 .orderBy(F.xxhash64(id_col, "n"), "block").limit(max_blocks).select("block"))
        found[quality] = _dictionary([bytes(row.block) for row in parts.collect()], dictionary_bytes)
    return CompressionModel(found[1], found[0])


def rising_shares(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: pools neighbouring bins until the share of good rows never falls as ``x`` rises.

    Returns the centre and the share of each pool. ``x`` is sorted; ``n`` counts the rows of a bin.
    """
    pools: list[np.ndarray] = []
    for new in np.column_stack([x * n, good, n]).astype(float):
        while pools and pools[-1][1] * new[2] >= new[1] * pools[-1][2]:
            new = new + pools.pop()
        pools.append(new)
    total = np.array(pools)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def calibrate(model: CompressionModel, differences: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> None:
    """Fit the scores to all labelled rows of ``differences`` (``id_col`` and ``difference``).

    The driver receives only how many good and bad documents lie in each bin of differences. Without a
    labelled document the model keeps its curve.
    """
    bins = (differences.join(labels.select(id_col, "quality").dropna(), id_col)
            .groupBy(F.round("difference", 4).alias("x")).agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
            .orderBy("x").toPandas())
    if len(bins):
        model.differences, model.shares = rising_shares(*(bins[c].to_numpy(float) for c in ("x", "good", "n")))

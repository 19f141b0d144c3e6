"""Mixing documents to target weights of sources, languages and topics.

The tokens of all documents are summed by cell, that is by source, language and topic. Iterative proportional fitting
rescales the cells for one margin after the other until all three meet their targets. A document is then drawn with
the chance that gives its cell the fitted weight in a sample of the wanted size.

Documents carry no topic. They are clustered by vocabulary: hashed word counts are projected to a few
dimensions and centred by language, so that a topic is what sets a text apart within its language.
"""

from __future__ import annotations

import warnings
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxcell.llm.text_udf import text_udf
from voxcell.llm.worktables import WorkTable, write_table

MARGINS = ("source", "lang", "topic")
DIMENSIONS = 16
BUCKETS = 1024
#: Fixed random directions onto which word counts are projected.
DIRECTIONS = np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))


def _words(text: Column) -> Column:
    """The number of words of a text, and its share of words in each bucket projected onto ``DIRECTIONS``."""
    @text_udf("n_tokens bigint, vocabulary array<double>")
    def of(texts: pa.Array) -> pa.Array:
        counts, vectors = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = (text or b"").lower().split()
            buckets = np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS, minlength=BUCKETS)
            counts.append(len(words))
            vectors.append(buckets @ DIRECTIONS / max(len(words), 1))
        flat = pa.array(np.concatenate(vectors) if vectors else np.empty(0))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * DIMENSIONS), flat)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists], ["n_tokens", "vocabulary"])

    return of(text)


def describe(docs: DataFrame, *keep: Column) -> DataFrame:
    """The columns ``keep`` with source, language, tokens, vocabulary and a number from 0 to 1 drawn for the document.

    The number depends on id and text only, so a repeated task or a repeated row draws the same.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2.0 ** 53
    return docs.select(*keep, F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                       draw.alias("draw"), _words(F.col("text")).alias("words")).select("*", "words.*").drop("words")


class Topics:
    """Clusters of vocabularies, centred by language; learned from all documents."""

    def __init__(self, described: DataFrame, topics: int = 8):
        self.means: WorkTable = write_table(described.groupBy(F.col("lang").alias("of_lang")).agg(
            F.array(*(F.avg(F.col("vocabulary")[i]) for i in range(DIMENSIONS))).alias("mean")), "languages")
        self.model: KMeansModel | None = None
        points = self._centre(described).select("point")
        if points.distinct().limit(2).count() == 2:  # with less there is nothing to tell apart
            self.model = KMeans(k=topics, seed=5, maxIter=10, featuresCol="point", predictionCol="topic").fit(points)

    def _centre(self, described: DataFrame) -> DataFrame:
        joined = described.join(self.means.rows, F.col("lang").eqNullSafe(F.col("of_lang")))
        return joined.withColumn("point", array_to_vector(F.zip_with("vocabulary", "mean", lambda a, b: a - b)))

    def add_to(self, described: DataFrame) -> DataFrame:
        """``described`` with the number of each document's ``topic`` in place of its vocabulary."""
        centred = self._centre(described)
        found = self.model.transform(centred) if self.model else centred.withColumn("topic", F.lit(0))
        return found.drop("vocabulary", "mean", "of_lang", "point")


def tempered_target(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Targets ``(level, target)`` between the levels' own shares (power 1) and equal shares (power 0)."""
    return cells.groupBy(F.col(margin).alias("level")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, max_rounds: int = 50) -> WorkTable:
    """Fit weights of ``cells`` to the targets of each margin; they add up to 1.

    ``cells`` has one column per margin and ``tokens``. A target table has ``level`` and ``target``, in any unit; levels
    without a target get no weight, and targets of levels without tokens are left out. A round fits one margin
    after the other. Rounds end when less than ``tolerance`` of the weight moves, or after ``max_rounds``. That happens if no
    weights can meet all targets, or if few cells are filled and weights move slowly. A warning then says
    how much still moved; the last margin is met exactly.
    """
    cells = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        present = target.join(cells.select(F.col(margin).alias("present")).distinct(),
                              F.col("level").eqNullSafe(F.col("present")), "left_semi")
        total = present.agg(F.sum("target").alias("total"))
        share = present.join(F.broadcast(total)).select(  # a single row
            "level", (F.col("target") / F.col("total")).alias(f"{margin}_target"))
        cells = cells.join(share, F.col(margin).eqNullSafe(F.col("level")), "left").drop("level").fillna(0.0)
    table = write_table(cells, "cells")
    for _ in range(max_rounds):
        moved = 0.0
        for margin in targets:
            have = table.rows.groupBy(F.col(margin).alias("level")).agg(F.sum("weight").alias("have"))
            fitted = F.when(F.col("have") > 0, F.col("weight") * F.col(f"{margin}_target") / F.col("have")).otherwise(0.0)
            previous, table = table, write_table(
                table.rows.join(have, F.col(margin).eqNullSafe(F.col("level")))
                .withColumn("moved", F.abs(fitted - F.col("weight"))).withColumn("weight", fitted)
                .drop("level", "have"), "cells")
            moved += table.rows.agg(F.sum("moved")).first()[0] or 0.0
            table.rows = table.rows.drop("moved")
            previous.drop()
        if moved < tolerance:
            break
    else:
        warnings.warn(f"after {max_rounds} rounds {moved:.2%} of the weight still moves between the targets of {', '.join(targets)}")
    return table


def with_chances(cells: DataFrame, share: float) -> DataFrame:
    """``cells`` with the ``chance`` of their documents in a sample of about ``share`` of all tokens.

    A cell that lacks tokens for its weight is taken whole, and the others make up for it in proportion to their weights.
    The factor between weight and tokens is narrowed down on a grid; each step reads one row of sums.
    """
    total, high = cells.agg(F.sum("tokens"), F.max(F.when(F.col("weight") > 0, F.col("tokens") / F.col("weight")))).first()
    low = share * (total or 0)
    for _ in range(4 if total and high and high > low else 0):
        grid = np.geomspace(low, high, 32)
        drawn = cells.agg(*(F.sum(F.least("tokens", F.col("weight") * float(g))) for g in grid)).first()
        at = min(max(int(np.searchsorted(drawn, share * total)), 1), len(grid) - 1)
        low, high = grid[at - 1], grid[at]
    return cells.withColumn("chance", F.least(F.lit(1.0), F.col("weight") * float(low) / F.col("tokens")))


class Mixture:
    """Topics and chances learned from ``docs`` (``doc_id``, ``text``, ``source`` and ``lang``).

    Sources, languages and topics that hold many tokens are weighted down by the given powers. Null sources and
    languages are levels of their own. Documents without a word have no tokens and are never drawn.
    """

    def __init__(self, docs: DataFrame, share: float = 0.5, source_power: float = 0.7, lang_power: float = 0.7,
                 topic_power: float = 0.5, topics: int = 8):
        self.described = write_table(describe(docs, F.col("doc_id")), "described").rows
        self.topics = Topics(self.described, topics)
        cells = write_table(self.topics.add_to(self.described).groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
        powers = dict(zip(MARGINS, (source_power, lang_power, topic_power)))
        weights = rake(cells.rows, {m: tempered_target(cells.rows, m, p) for m, p in powers.items()})
        self.chances = write_table(with_chances(weights.rows, share), "chances").rows.select(
            *(F.col(m).alias(f"cell_{m}") for m in MARGINS), "weight", "chance")
        cells.drop()
        weights.drop()

    def judge(self, described: DataFrame) -> DataFrame:
        """``described`` with ``topic``, the ``weight`` of its cell, ``chance``, and whether it is ``drawn``."""
        rows = self.topics.add_to(described)
        same = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS]
        return (rows.join(self.chances, same[0] & same[1] & same[2], "left").fillna(0.0, ["weight", "chance"])
                .withColumn("drawn", F.col("draw") < F.col("chance")).drop("draw", *(f"cell_{m}" for m in MARGINS)))


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; ``options`` as for :class:`Mixture`."""
    row = F.struct(*docs.columns).alias("row")
    return Mixture(docs, **options).judge(describe(docs, row)).where("drawn").select("row.*")

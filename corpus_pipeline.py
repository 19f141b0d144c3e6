"""A corpus from raw documents to token ids, in five stages.

Each stage is a function of ``(spark, docs, folder)``. Its result is written as Parquet and read again as the
documents of the next stage, so a lost executor never sends the work back beyond the stage it is in. The
folder holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxcell.llm import bpe
from voxcell.llm.language_id import keep_identified, learn_profiles
from voxcell.llm.mixing import sample_mixture
from voxcell.llm.quality_rules import keep_good_documents
from voxcell.llm.simhash import drop_near_duplicates
from voxcell.llm.worktables import write_table
from voxcell.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in a language of the collection."""
    return keep_identified(docs, learn_profiles(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics come near their target weights."""
    return sample_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids."""
    return docs.select("doc_id", bpe.encode_column(F.col("text"), bpe.read_model()).alias("ids"))


STAGES = [
    ("language", identify_language),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", remove_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, previous = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        table = write_table(stage(spark, docs, folder), name.replace(" ", "-"))
        if previous:
            previous.drop()
        docs, previous = table.rows, table
    return docs

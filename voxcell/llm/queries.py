"""Each operator applied to the tables of a folder; every function takes ``(spark, folder)``.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding, label) and ``benchmark`` (text). If not said otherwise, every row of the table gives one
row of the result.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxcell.llm import (bpe, chat_format, compression_quality, filter_audit, html_text, importance_resampling, language_id, licenses,
                         mixing, quality_rules)
from voxcell.llm.embedding_dedup import link_embeddings
from voxcell.llm.held_out import is_held_out
from voxcell.llm.simhash import simhash_components
from voxcell.llm.url_filter import judge_urls
from voxcell.llm.worktables import write_table
from voxcell.sources.tables import read_table

#: Hosts and paths that pages are kept from, with exceptions.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Least probability of being good at which a document is predicted to be.
GOOD_SCORE = 0.3


def mixture_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's topic, tokens, cell weight and chance in a mixture of tempered margins, and whether it is drawn."""
    mixture = mixing.Mixture(read_table(spark, folder, "documents"))
    return mixture.judge(mixture.described)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", html_text.main_text_column(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names: by short statements, and by all templates.

    ``score`` is the share of the document's words that belong to license wording.
    """
    found = (read_table(spark, folder, "documents")
             .select("doc_id", licenses.licenses_column(F.col("text")).alias("scan")).select("doc_id", "scan.*"))
    base = F.filter("found", lambda f: f["statement"])
    starts = F.transform(base, lambda f: f["start"])
    names = lambda passages: F.array_join(F.array_sort(F.array_distinct(F.transform(passages, lambda f: f["label"]))), ",")
    # passages are ordered by start, so the words covered are those beyond the furthest end so far
    covered = F.aggregate("found", F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n")),
                          lambda at, f: F.struct(F.greatest(at["end"], f["end"]).alias("end"),
                                                 (at["n"] + F.greatest(f["end"] - F.greatest(at["end"], f["start"]),
                                                                       F.lit(0))).alias("n")))["n"]
    return found.select("doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        names(base).alias("base_labels"), names(F.col("found")).alias("labels"),
                        (covered / F.greatest("n_words", F.lit(1))).alias("score"), "found")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the fixed rules and the isolation forest keep it."""
    docs = read_table(spark, folder, "documents")
    measured = write_table(docs.select("doc_id", quality_rules.measure_column(F.col("text")).alias("m"))
                           .select("doc_id", "m.*"), "measures").rows
    forest = quality_rules.learn_forest(measured, read_table(spark, folder, "labels"))
    failed = quality_rules.base_failed()
    anomalous = quality_rules.anomaly_column(forest) > forest.limit if forest else F.lit(False)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & ~anomalous).alias("kept"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, to compare with other tokenizers."""
    model = bpe.read_model()
    ids = (read_table(spark, folder, "documents")
           .select("doc_id", bpe.encode_column(F.col("text"), model).alias("ids")))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode_column(F.col("ids"), model), 256).alias("decoded_sha256"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, learned from the labels of documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    model = compression_quality.build_dictionaries(docs, labels)
    found = write_table(docs.select("doc_id", model.difference_column(F.col("text")).alias("difference")), "sizes").rows
    compression_quality.calibrate(model, found, labels)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        model.score_column(F.col("difference")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles of the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(F.col("doc_id"))
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.language_column(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    return simhash_components(read_table(spark, folder, "documents"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links and its group of near-duplicates, and whether it stands for the group."""
    found = link_embeddings(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def importance_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and its rank if it is among the twentieth that is drawn."""
    return importance_resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each source, order of the five filters and step: what the step removes and what that costs."""
    names, combinations = filter_audit.failed_combinations(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.audit_orders(names, combinations)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``, read back from its formatted text, to compare with the turns.

    ``turns_sha256`` is taken of every turn's role and text, each followed by a line end, ``loss_sha256`` of all text that a model
    learns from. Pieces are read as a stream, so memory does not grow with a conversation.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for conv_id, pieces in itertools.groupby(rows, lambda row: row[0]):
            n_turns = n_learned = n_chars = 0
            turns_hash, learned_hash = hashlib.sha256(), hashlib.sha256()
            for _, added, learn_from, learn_to in pieces:
                for role, text in chat_format.read_tagged_turns(added):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                learned = "" if learn_from is None else chat_format.unescape(added[learn_from:learn_to])
                learned_hash.update(learned.encode())
                n_learned, n_chars = n_learned + len(learned), n_chars + len(added)
            found.append((conv_id, n_turns, turns_hash.hexdigest(), n_learned, learned_hash.hexdigest(), n_chars))
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found])
                found = []
        if found:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found])

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return chat_format.format_conversations(turns).select("conv_id", "added", "learn_from", "learn_to").mapInArrow(
        digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")

"""Drawing the documents that most resemble a target collection, by importance resampling.

Words and runs of two and three words are hashed into buckets. How much more frequent a bucket is in the target than in the
documents is its gain, and a document's gains add up to its weight. Random noise on top turns "the highest scores" into a
sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxcell.llm.text_udf import limit_batches, text_udf
from voxcell.llm.worktables import write_table

BUCKETS = 10_000
#: What lies between words once A-Z is lower-case: all ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of a batch of texts: each one's text and bucket, and the number of words of every text.

    Checksums are taken once for each distinct word, pair and triple: that of a longer run goes on from the shorter one's.
    """
    pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    flat = pc.list_flatten(pieces)
    filled = pc.not_equal(pc.binary_length(flat), 0)
    owner = pc.list_parent_indices(pieces).filter(filled).to_numpy().astype(np.int64)
    encoded = flat.filter(filled).dictionary_encode()
    words = encoded.indices.to_numpy().astype(np.int64)
    spelled = encoded.dictionary.cast(pa.binary()).to_pylist()
    tails = [b" " + word for word in spelled]
    checks = np.fromiter(map(zlib.crc32, spelled), np.int64, len(spelled))
    owners, buckets, runs = [owner], [checks[words] % BUCKETS], words
    for more in (1, 2):  # runs[i] numbers the run that starts at word i; append the word behind it
        if len(words) <= more:
            break
        whole = owner[more:] == owner[:-more]
        pairs = pa.array(runs[:len(words) - more] * len(spelled) + words[more:]).dictionary_encode()
        shorter, last = np.divmod(pairs.dictionary.to_numpy(), len(spelled))
        checks = np.fromiter(map(zlib.crc32, map(tails.__getitem__, last.tolist()), checks[shorter].tolist()), np.int64, len(last))
        runs = pairs.indices.to_numpy().astype(np.int64)
        owners.append(owner[:-more][whole])
        buckets.append(checks[runs][whole] % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets), np.bincount(owner, minlength=len(texts))


def count_buckets(docs: DataFrame) -> list[int]:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(feature_buckets(batch.column(0))[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    limit_batches()
    counts = [0] * BUCKETS
    for row in docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def learn_gains(docs: DataFrame, target: DataFrame) -> list[int]:
    """By bucket: a thousand times the logarithm of its share in the target over its share in the documents, rounded down.

    Every count is raised by one, so an unseen bucket has a gain as well and two empty tables give zeros.
    """
    have, want = count_buckets(docs), count_buckets(target)
    all_have, all_want = float(sum(have) + BUCKETS), float(sum(want) + BUCKETS)
    return [math.floor(1000 * math.log((t + 1.0) * all_have / ((s + 1.0) * all_want))) for s, t in zip(have, want)]


def weigh_column(text: Column, gains: list[int]) -> Column:
    """A text's ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains; zeros without a word."""
    by_bucket = np.array(gains, np.float64)  # sums of integers stay exact

    @text_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        owners, buckets, n_words = feature_buckets(texts)
        weights = np.bincount(owners, by_bucket[buckets], len(texts)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(n_words.astype(np.int64)), pa.array(np.bincount(owners, minlength=len(texts))),
                                           pa.array(weights)], ["n_words", "n_features", "weight"])

    return weigh(text)


def noise_column(doc_id: Column, seed: int) -> Column:
    """A thousandth-valued draw from the Gumbel distribution, fixed by the seed and the id; a null id counts as empty."""
    head = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(head, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Score every document of ``docs`` and draw the given share of those with enough words.

    Both tables have a ``text``, ``docs`` also a ``doc_id``; other columns are ignored. One row for each row of ``docs``:
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which counts drawn documents from 1 on and is null for the
    others. Of equal scores the smaller id comes first. Null and empty texts have weight 0 and are never drawn, unless
    ``least_words`` is 0. Rows that repeat an id have the same noise.

    All scores are sorted over many tasks: each part numbers its own rows, and the sizes of the parts before it are added.
    """
    gains = learn_gains(docs, target)
    scored = write_table(docs.select("doc_id", weigh_column(F.col("text"), gains).alias("found")).select(
        "doc_id", "found.*", (F.col("found.weight") + noise_column(F.col("doc_id"), seed)).alias("score"),
        (F.col("found.n_words") >= least_words).alias("eligible")), "scores")
    wanted = scored.rows.where("eligible").count() * percent // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    placed = write_table(scored.rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()), "ranks")  # the part above 33 bits for the row
    scored.drop()
    part = F.shiftright("place", 33)
    sizes = sorted(placed.rows.groupBy(part.alias("part")).count().collect())
    before = itertools.accumulate([size for _, size in sizes], initial=0)
    starts = F.create_map(*[F.lit(x) for (number, _), start in zip(sizes, before) for x in (number, start)]) if sizes else F.lit(None)
    rank = F.col("place").bitwiseAND((1 << 33) - 1) + 1 + (starts[part] if sizes else 0)
    return placed.rows.select("doc_id", "n_features", "weight", "score",
                              F.when(F.col("eligible") & (rank <= wanted), rank).cast("bigint").alias("rank"))

"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters, most frequent
first. A document is given the same kind of list. Its distance to a language is the sum, over
the document's n-grams, of how far each is out of place in the profile; an
n-gram that the profile lacks counts as far as the profile is long. The nearest language wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxcell.llm.text_udf import limit_batches, text_udf

UNKNOWN = "und"
PROFILE_SIZE = 300
#: Stands for whatever separates words; no letter has this code point.
GAP = 1
#: Bits that hold any code point, so that three fit into a 64-bit integer.
BITS = 21
#: Letters whose n-grams are counted at once, which bounds memory for very long texts.
CHUNK = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """For each code point the lower-case letter, or ``GAP`` if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else GAP for c in range(0x110000)], np.int64)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """The n-grams of one to three letters of a text, as integers; words begin and end with a gap."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate(([GAP], _letters()[points], [GAP]))
    codes = codes[np.concatenate(([True], (codes[1:] != GAP) | (codes[:-1] != GAP)))]
    for start in range(0, len(codes), CHUNK):
        part = codes[start:start + CHUNK + 2]  # two more, for n-grams across the chunk's end
        one = part[:CHUNK]
        two = (part[:-1] << BITS | part[1:])[:CHUNK]
        three = (part[:-2] << 2 * BITS | part[1:-1] << BITS | part[2:])[part[1:-1] != GAP]
        yield np.concatenate((one[one != GAP], two, three))


def _count(texts: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of several texts and how often each occurs."""
    keys, counts, waiting, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

    def merged():
        new, n = np.unique(np.concatenate(waiting), return_counts=True)
        every, at = np.unique(np.concatenate((keys, new)), return_inverse=True)
        return every, np.bincount(at, np.concatenate((counts, n)), len(every)).astype(np.int64)

    for text in texts:
        for grams in ngrams(text):
            waiting.append(grams)
            size += len(grams)
            if size > 3 * CHUNK:
                keys, counts = merged()
                waiting, size = [], 0
    return merged() if waiting else (keys, counts)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pa.compute.equal(batch["lang"], lang))
            grams, counts = _count(t.as_py() for t in texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                ["lang", "gram", "n"])


@dataclass
class LanguageProfiles:
    """Languages, every n-gram of their profiles (sorted) and its rank by language and n-gram."""

    langs: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and 1 less its distance as a share of the greatest possible one."""
        if not text or not self.langs:
            return UNKNOWN, 0.0
        grams, counts = _count([text])
        if not len(grams):
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], -1)
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(away.argmin())
        return self.langs[best], 1 - float(away[best]) / (self.size * len(top))


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Profiles of all languages in ``docs``, from every row with a text and a language.

    N-grams are counted per task before they are shuffled, and only the ``size`` most
    frequent of each language reach the driver. Equally frequent ones rank by letter codes.
    """
    limit_batches()
    counted = (docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
               .mapInArrow(_count_by_language, "lang string, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (counted.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
            .select("lang", "gram", "rank").toPandas())
    langs = sorted(rows["lang"].unique())
    grams = np.unique(rows["gram"].to_numpy(np.int64))
    ranks = np.full((len(langs), len(grams)), -1)
    ranks[np.searchsorted(langs, rows["lang"]) if langs else [],
          np.searchsorted(grams, rows["gram"])] = rows["rank"]
    return LanguageProfiles(langs, grams, ranks, size)


def language_column(text: Column, profiles: LanguageProfiles) -> Column:
    """``struct<lang, score>`` of a text column.

    ``lang`` is a learned language, the first in alphabetical order if several are equally near,
    or ``und`` if the text is null or has no letter. ``score`` is 1 for a perfect match of the profile and
    0 if no n-gram is in it.
    """
    @text_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.nearest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return identify(text)


def keep_identified(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text",
                    min_score: float = 0.05) -> DataFrame:
    """The rows of ``docs`` written in a learned language; texts of a score below ``min_score`` are in none."""
    found = language_column(F.col(text_col), profiles)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= min_score))

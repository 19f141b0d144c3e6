"""Quality rules for documents: fixed limits, and an isolation forest over the rules' statistics.

Each document is measured (words, symbols, repeated lines and passages, capitals). Two fixed rules
reject documents that are too short or mostly repeat themselves. The others are judged by an isolation
forest: its trees split the statistics of good documents at random, and a document that few
random splits separate from all good ones is anomalous. Labelled documents set the limit.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxcell.llm.text_udf import text_udf
from voxcell.llm.worktables import write_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def features(measures: np.ndarray) -> np.ndarray:
    """What the forest sees of rows of ``MEASURES``: shares, so that long and short documents compare.

    These are the length of words and the shares of symbols, repeated words and capitals. The root
    spreads the small shares of symbols and capitals, where good and bad documents part.
    """
    n_words, word_chars, n_symbols, _, n_repeated, n_capitals = measures.T.astype(float)
    words, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    return np.column_stack([word_chars / words, np.sqrt(n_symbols / chars), n_repeated / words, np.sqrt(n_capitals / chars)])


def count_repeated(words: list[bytes], span: int = 3) -> int:
    """How many words lie in a run of ``span`` words that occurs more than once, first occurrences included."""
    runs = list(zip(*(words[i:] for i in range(span))))
    seen = Counter(runs)
    if len(seen) == len(runs):
        return 0
    counted = covered = 0
    for start, run in enumerate(runs):
        if seen[run] > 1:
            counted += start + span - max(start, covered)
            covered = start + span
    return counted


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a text; words are separated by ASCII white space."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text or "") - sum(map((text or "").count, SPACES)), sum(map((text or "").count, SYMBOLS)),
            len(lines) - len(set(lines)), count_repeated(words), len(raw) - len(raw.translate(None, CAPITALS)))


def measure_column(text: Column, forest: IsolationForest | None = None) -> Column:
    """The ``MEASURES`` of a text column as a struct, with its ``anomaly`` if a forest is given; a null text has no words."""
    @text_udf(", ".join([*(f"{name} bigint" for name in MEASURES), "anomaly double"]))
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
        scores = forest.scores(features(found)) if forest else np.zeros(len(found))
        return pa.StructArray.from_arrays([*map(pa.array, found.T.copy()), pa.array(scores)], [*MEASURES, "anomaly"])

    return of(text)


def base_failed() -> Column:
    """The fixed rules, over the columns named in ``MEASURES``."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _expected_depth(n: np.ndarray) -> np.ndarray:
    """The average depth at which one of ``n`` rows is alone in a random binary tree."""
    n = np.maximum(n, 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, 0.0)


@dataclass
class IsolationForest:
    """Random trees over good rows, and the score above which a row counts as anomalous.

    Every tree is a heap: node ``i`` sends a row to ``2 i + 1`` or ``2 i + 2``. Split values are drawn
    from the range of all labelled rows, bad ones included, so a bad row soon ends in a node without
    any good row.
    """

    feature: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    limit: float = field(default=np.inf)

    @classmethod
    def grow(cls, good: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, sample: int = 256,
             seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(sample)))
        nodes = 2 ** (depth + 1) - 1
        feature, rows = random.integers(0, good.shape[1], (trees, nodes)), np.zeros((trees, nodes), np.int64)
        value = np.zeros((trees, nodes))
        for tree in range(trees):
            inside = {0: (good[random.choice(len(good), min(sample, len(good)), replace=False)], low, high)}
            for node in range(nodes):
                if node not in inside:
                    continue
                part, lo, hi = inside.pop(node)
                rows[tree, node] = len(part)
                f = feature[tree, node]
                value[tree, node] = cut = random.uniform(lo[f], hi[f])
                if len(part) > 1 and 2 * node + 2 < nodes:
                    left = part[:, f] < cut
                    at = np.arange(len(lo)) == f
                    inside[2 * node + 1] = part[left], lo, np.where(at, cut, hi)
                    inside[2 * node + 2] = part[~left], np.where(at, cut, lo), hi
        return cls(feature, value, rows)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1: 1 for rows that one split isolates."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, inside in zip(self.feature, self.value, self.rows):
            node, path, going = np.zeros(len(rows), np.int64), np.zeros(len(rows)), np.ones(len(rows), bool)
            while going.any():
                going = going & (inside[node] > 1) & (2 * node + 2 < len(inside))
                right = rows[every, feature[node]] >= value[node]
                node = np.where(going, 2 * node + 1 + right, node)
                path += going
            total += path + _expected_depth(inside[node])
        return 2 ** (-total / len(self.feature) / max(float(_expected_depth(self.rows[:, 0].max())), 1.0))


def anomaly_column(forest: IsolationForest) -> Column:
    """Anomaly scores, from the columns named in ``MEASURES``."""
    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.scores(features(np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns]))))

    return score(*map(F.col, MEASURES))


def learn_forest(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_rows: int = 20_000,
                 keep_good: float = 0.995) -> IsolationForest | None:
    """A forest grown on labelled documents that pass the fixed rules, with its limit.

    ``measured`` has ``id_col`` and the ``MEASURES``; ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad). Trees
    grow on at most ``max_rows`` good documents, and as many bad ones widen the range of splits: those with the lowest
    hash of their id. The limit is taken from all labelled documents: where good ones kept and bad ones found are the
    largest shares together, but never so low that less than ``keep_good`` of the good ones stay. Without a good
    document there is no forest.
    """
    known = measured.join(labels.select(id_col, "quality").dropna().distinct(), id_col).where(~base_failed())
    good, bad = (features(known.where(F.col("quality") == quality).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
                          .select(*MEASURES).toPandas().to_numpy()) for quality in (1, 0))
    if not len(good):
        return None
    both = np.concatenate([good, bad])
    forest = IsolationForest.grow(good, both.min(axis=0), both.max(axis=0))
    bins = (known.select("quality", F.ceil(anomaly_column(forest) * 1000).alias("bin"))
            .groupBy("bin").agg(F.sum(F.col("quality")).alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
            .orderBy("bin").toPandas())
    kept = bins["good"].cumsum() / bins["good"].sum()
    found = 1 - bins["bad"].cumsum() / max(bins["bad"].sum(), 1)
    allowed = kept >= keep_good
    forest.limit = float(bins["bin"][(kept + found)[allowed].idxmax()]) / 1000
    return forest


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the fixed rules and the forest. All columns stay; a null text fails."""
    measured = write_table(docs.select(id_col, measure_column(F.col(text_col)).alias("m")).select(id_col, "m.*"), "measures")
    forest = learn_forest(measured.rows, labels, id_col)
    measured.drop()
    return (docs.select(F.struct(*docs.columns).alias("row"), measure_column(F.col(text_col), forest).alias("m"))
            .select("row", "m.*").where(~base_failed() & (F.col("anomaly") <= (forest.limit if forest else 1.0)))
            .select("row.*"))

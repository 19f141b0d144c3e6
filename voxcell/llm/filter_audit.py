"""How filters of a corpus interact: what each removes in every order, what only it removes, and what it costs in good documents.

Each document is reduced to the combination of filters that it fails. Counts of combinations answer for all orders at once.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxcell.llm.worktables import write_table

#: A text is common if more than one document in this many has it, so there are fewer common texts than this.
COMMON = 1000


def text_failures(text: Column) -> dict[str, Column]:
    """Fixed filters by name: too few words, too repetitive, too many capitals, and symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def later_copies(texts: DataFrame, common: list[int]) -> DataFrame:
    """The ``doc_id`` of each document whose text also stands in a document with a smaller id.

    ``texts`` has ``doc_id``, ``text`` and its ``hash``. Documents are joined to the first document with their text.
    Common texts, whose hashes are given, would put many documents into one task. They are joined by broadcast: together they
    are at most ``COMMON`` times as long as the average document.
    """
    is_common = F.col("hash").isin(common)
    found = []
    for part in (texts.where(~is_common).repartition("hash", "text"), texts.where(is_common)):
        first = part.groupBy("hash", "text").agg(F.min("doc_id").alias("first"))
        same = (F.col("a.hash") == F.col("b.hash")) & (F.col("a.text") == F.col("b.text")) & (F.col("first") < F.col("doc_id"))
        found.append(part.alias("a").join((F.broadcast(first) if found else first).alias("b"), same, "left_semi").select("doc_id"))
    return found[0].union(found[1])


def failed_combinations(docs: DataFrame, labels: DataFrame, copies: str = "E") -> tuple[list[str], DataFrame]:
    """The names of all filters, and how many documents of each part fail which of them.

    ``docs`` has ``doc_id``, ``text`` and ``source``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``; other columns are
    ignored. The filters are :func:`text_failures` and, named ``copies``, texts that a smaller id has too. The table has
    ``part`` (the source), ``failed`` (one bit for each filter, the first name's lowest), ``n``, and of these ``good`` and
    ``toxic`` by label. Null texts and sources count as empty. Rows that repeat an id are one document that fails what any of
    them fails; a row without an id is a document of its own.
    """
    text = F.coalesce("text", F.lit(""))
    checks = text_failures(F.col("text"))
    names = [*checks, copies]
    texts = docs.where("doc_id is not null").select("doc_id", text.alias("text")).withColumn("hash", F.xxhash64("text"))
    bits = sum((F.when(check, 1 << n).otherwise(0) for n, check in enumerate(checks.values())), F.lit(0))
    seen = write_table(docs.select("doc_id", text.alias("text"), F.coalesce("source", F.lit("")).alias("part"))
                       .select("doc_id", "part", bits.alias("failed"), F.xxhash64("text").alias("hash")), "failures").rows
    least = seen.count() // COMMON
    common = [row.hash for row in seen.groupBy("hash").count().where(F.col("count") > max(least, 1)).collect()]
    nothing = F.lit(None)
    rows = [
        seen.select("doc_id", "part", "failed", nothing.alias("quality"), nothing.alias("toxic")),
        later_copies(texts, common).select("doc_id", nothing, F.lit(1 << len(checks)), nothing, nothing),
        labels.where("doc_id is not null").select("doc_id", nothing, F.lit(0), "quality", "toxic"),
    ]
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    each = (rows[0].union(rows[1]).union(rows[2]).groupBy("doc_id", own.alias("row"))
            .agg(F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("quality").alias("quality"),
                 F.max("toxic").alias("toxic")).where("part is not null"))
    return names, each.groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
                                                     F.count_if(F.col("toxic") == 1).alias("toxic"))


def audit_orders(names: list[str], combinations: DataFrame) -> DataFrame:
    """What every filter removes at its place in every order of all filters, for each part.

    Returns ``part``, ``filter_order`` and ``step`` with the documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed documents with these labels), and ``shapley``: what the filter removes in all orders together. A
    document that fails m filters is removed by each of them in one order out of m. There are as many orders as the
    factorial of the number of filters.
    """
    bit = {name: 1 << n for n, name in enumerate(names)}
    steps = [("".join(order), n + 1, bit[name], sum(bit[x] for x in order[:n]))
             for order in itertools.permutations(names) for n, name in enumerate(order)]
    columns = [F.lit(list(values)).alias(name) for name, values in zip(["filter_order", "step", "own", "earlier"], zip(*steps))]
    failed = F.col("failed")
    fails, gone = failed.bitwiseAND(F.col("own")) != 0, failed.bitwiseAND(F.col("earlier")) != 0
    total = lambda condition, count="n": F.sum(F.when(condition, F.col(count)).otherwise(0))
    return (combinations.select("*", F.inline(F.arrays_zip(*columns))).groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(failed == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * F.expr(f"{math.factorial(len(names))} div bit_count(failed)")).otherwise(0)).alias("shapley")))

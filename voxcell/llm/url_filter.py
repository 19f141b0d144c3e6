"""Judging URLs by a list of host and path rules.

A rule names a host and the beginning of a path. It covers the host with all its subdomains. Each
URL is expanded into its host suffixes combined with its path's folders, as deep as the rules go; these expressions
meet the rules in an equi-join on the first bytes of their digests. Whole digests, and what the rule
demands beyond the last folder, are then compared, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest that the join compares.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules ``(host, path, verdict)`` with the digest of their host and folder; of equal rules ``block`` wins.

    Rows without a host or verdict are left out; a null path covers the whole host.
    """
    path = F.coalesce("path", F.lit(""))
    return (rules.where("host is not null and verdict is not null")
            .groupBy(host_of(F.concat(F.lit("://"), "host")).alias("rule_host"), path.alias("rule_path"))
            .agg(F.max("verdict").alias("verdict"))
            .withColumn("digest", _digest(F.col("rule_host"), _folder(F.col("rule_path"))))
            .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))


def _depths(known: DataFrame) -> list[tuple[int, int]]:
    """The numbers of host labels and folders that rules have. Few differ, however many rules there are."""
    folder = _folder(F.col("rule_path"))
    return [tuple(row) for row in known.select(F.size(F.split("rule_host", r"\.")),
                                               F.length(folder) - F.length(F.replace(folder, F.lit("/"), F.lit("")))).distinct().collect()]


def _expressions(host: Column, path: Column, depths: list[tuple[int, int]]) -> Column:
    """Digests of the host suffixes, at a dot, with folders that the path lies in, as deep as rules are."""
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    found = [F.when((F.size(labels) >= n_labels) & (F.size(parts) > n_folders),
                    _digest(F.array_join(F.slice(labels, -n_labels, n_labels), "."),
                            F.concat(F.array_join(F.slice(parts, 1, n_folders), "/"), F.lit("/")) if n_folders else F.lit("")))
             for n_labels, n_folders in depths]
    return F.array_compact(F.array(*found).cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). The rule with the most
    characters wins; of equally long ones the one with the longer host, then ``block``. ``rule`` is null and the verdict
    is ``default`` where no rule fits. A null URL, or one without ``://``, has an empty host and path, which only a
    rule for the empty host fits. Every distinct host and path is judged once; repeated rows stay.
    """
    parts = pages.select(id_col, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    distinct = parts.select("host", "path").distinct()
    known = prepare_rules(rules)
    digests = _expressions(F.col("host"), F.col("path"), _depths(known))
    expanded = distinct.select("host", "path", F.explode(
        F.array_distinct(F.transform(digests, lambda d: F.substring(d, 1, PREFIX_DIGITS)))).alias("prefix"))
    found = (expanded.join(known, "prefix")
             .where(F.array_contains(digests, F.col("digest")) & F.expr("startswith(path, rule_path)"))
             .groupBy("host", "path")
             .agg(F.max(F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"),
                                 F.length("rule_host").alias("host_length"), "verdict",
                                 F.concat("rule_host", "rule_path").alias("rule"))).alias("best")))
    return parts.join(found, ["host", "path"], "left").select(
        id_col, "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))

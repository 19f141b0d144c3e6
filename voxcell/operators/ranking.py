"""Exact ranking inside groups that stays parallel when one group is huge.

A plain ``row_number()`` window puts every row of a group into one task. When a
single group value may hold a third of all rows (one cell line, one metadata
value), that task becomes the whole job. The helpers here rank rows exactly
while spreading every group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxcell.session import materialize_if_configured

_PID = "_rank_part"
_LOCAL = "_rank_local"
_OFFSET = "_rank_offset"


def rank_within_groups(df: DataFrame, groups: list[str], order: list[str],
                       out: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the zero-based position of each row in its group by ``order``.

    ``order`` must make rows unique within a group. Rows are range-partitioned
    on ``groups + order`` so a hot group spans many partitions; each partition
    numbers its own rows, a small table of per-partition counts gives every
    partition its offset, and ``rank = offset + local position``. The ranked
    rows are written under the checkpoint folder so that partition numbers
    stay fixed if a stage is recomputed.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in groups + order]).withColumn(
        _PID, F.spark_partition_id())
    local = Window.partitionBy(_PID, *groups).orderBy(*order)
    ranked = materialize_if_configured(ranged.withColumn(_LOCAL, F.row_number().over(local) - 1), "rank")
    counts = ranked.groupBy(_PID, *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_OFFSET, F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keys = [_PID] + groups
    renamed = offsets.select(*[F.col(k).alias(f"_o_{i}") for i, k in enumerate(keys)],
                             F.col(_OFFSET))
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{i}")) for i, k in enumerate(keys)]
    joined = ranked.join(renamed, cond, "inner")
    return joined.select(
        *[c for c in ranked.columns if c not in (_PID, _LOCAL)],
        (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint").alias(out))


def exact_sample_per_group(df: DataFrame, group: str, fraction: float, seed: int,
                           key: str, bins_bits: int = 16) -> DataFrame:
    """Keep exactly ``round-half-even(n * fraction)`` rows of every group.

    Rows are ordered by a seeded 64-bit hash of ``key``. Instead of sorting a
    whole group, rows are counted per (group, hash bin), which aggregates
    map-side; the small bin table shows which bins are kept whole and which
    single bin per group is cut. Only the rows of that boundary bin are
    ranked. The same seed and input give the same rows.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    shift = 64 - bins_bits
    tagged = df.withColumn("_h", h).withColumn("_bin", F.shiftrightunsigned(F.col("_h"), shift))
    counts = tagged.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(group)
    upto = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    plan = (counts
            .withColumn("_k", F.bround(F.sum("_n").over(by_group) * F.lit(float(fraction)), 0))
            .withColumn("_cum", F.sum("_n").over(upto))
            .withColumn("_before", F.col("_cum") - F.col("_n"))
            .withColumn("_take", F.least(F.col("_n"), F.greatest(F.col("_k") - F.col("_before"), F.lit(0))))
            .filter(F.col("_take") > 0)
            .select(group, "_bin", "_n", "_take"))
    cond = [tagged[group].eqNullSafe(plan[group]), tagged["_bin"] == plan["_bin"]]
    joined = tagged.join(plan, cond, "inner").select(tagged["*"], plan["_n"], plan["_take"])
    whole = joined.filter(F.col("_take") == F.col("_n"))
    cut = joined.filter(F.col("_take") < F.col("_n"))
    w = Window.partitionBy(group, "_bin").orderBy("_h", key)
    cut = cut.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= F.col("_take")).drop("_r")
    helper = ["_h", "_bin", "_n", "_take"]
    return whole.unionByName(cut).drop(*helper)

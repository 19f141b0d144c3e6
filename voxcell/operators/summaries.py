"""Distribution summaries over many cells.

Exact percentiles use Spark's ``percentile``, which keeps a count per
distinct value and merges partial results, so memory follows the number of
distinct sizes rather than the number of cells. The approximate variants use
``percentile_approx`` (a mergeable quantile sketch) for one pass over very
many cells; its rank error is at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxcell.operators.ranking import rank_within_groups

# Sketch accuracy for approximate percentiles: rank error <= n / 10000.
APPROX_ACCURACY = 10000


def percentiles(col: str, ps: list[float], exact: bool = True):
    fractions = F.array(*[F.lit(p / 100.0) for p in ps])
    if exact:
        return F.percentile(F.col(col), fractions)
    return F.percentile_approx(F.col(col), fractions, APPROX_ACCURACY)


def volume_by_line(shapes: DataFrame, manifest: DataFrame, exact: bool = True) -> DataFrame:
    """Per cell line: cells with a positive volume, median and 95th percentile."""
    lines = manifest.select("CellId", "CellLineId").dropDuplicates(["CellId"])
    cells = shapes.filter(F.col("cell_volume") > 0).join(lines, "CellId", "inner")
    agg = [F.count(F.lit(1)).alias("n"),
           percentiles("cell_volume", [50.0, 95.0], exact).alias("_p")]
    if exact:
        agg.append(F.avg(F.col("nuc_volume") / F.col("cell_volume")).alias("mean_nuc_ratio"))
    per = cells.groupBy("CellLineId").agg(*agg)
    cols = [F.col("CellLineId").cast("int"), "n",
            F.col("_p")[0].cast("double").alias("p50_volume"),
            F.col("_p")[1].cast("double").alias("p95_volume")]
    if exact:
        cols.append("mean_nuc_ratio")
    return per.select(*cols)


# Features summarized per cell line: volumes, sphericities and the distal ratio.
LINE_FEATURES = ["dna_shape_volume", "cell_shape_volume", "dna_shape_sphericity",
                 "cell_shape_sphericity", "dna_cell_struct_cyto_distal_ratio"]


def features_by_line(features: DataFrame, manifest: DataFrame, names=LINE_FEATURES) -> DataFrame:
    """Per cell line: cells with features, and the median and mean of each feature.

    Medians are exact. All values are ranked in one range-partitioned sort, so a line that holds most cells
    spreads over many tasks. Nulls are left out of each statistic.
    """
    lines = manifest.select("CellId", F.col("CellLineId").cast("int").alias("CellLineId")).dropDuplicates(["CellId"])
    j = features.select("CellId", *names).join(lines, "CellId", "inner")
    means = j.groupBy("CellLineId").agg(F.count(F.lit(1)).alias("n_cells"), *[F.avg(n).alias(f"{n}_mean") for n in names])
    values = j.select("CellLineId", "CellId", *[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        ["CellLineId", "CellId"], list(names), "feature", "value").filter(F.col("value").isNotNull())
    middle = _medians(values, ["CellLineId", "feature"], "value", "CellId").groupBy(F.col("CellLineId").alias("_line")).agg(*[
        F.max(F.when(F.col("feature") == n, F.col("median"))).alias(f"{n}_median") for n in names])
    return means.join(middle, F.col("CellLineId").eqNullSafe(F.col("_line")), "left").select(
        "CellLineId", "n_cells", *[f"{n}_{what}" for n in names for what in ("median", "mean")])


def _medians(rows: DataFrame, groups: list[str], value: str, key: str) -> DataFrame:
    """(groups, median) of ``value``, which must not be null; ``key`` tells rows with equal values apart."""
    ranked = rank_within_groups(rows, groups, [value, key], "_rank")
    sizes = ranked.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(F.count(F.lit(1)).alias("_n"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    central = F.col("_rank").between(F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2))
    return ranked.join(sizes, same).filter(central).groupBy(*groups).agg(F.avg(value).alias("median"))


def average_cells(registered: DataFrame, manifest: DataFrame) -> DataFrame:
    """The average aligned cell of each cell line, voxel by voxel.

    Every cell weighs the same; a cell without a voxel at an offset counts as outside both masks and dark
    there. Returns (CellLineId, z, y, x, n_cells, nucleus_share, membrane_share, structure_mean).
    """
    lines = manifest.select("CellId", F.col("CellLineId").cast("int").alias("CellLineId"))
    cells = registered.select("CellId").distinct().join(lines, "CellId").groupBy("CellLineId").agg(
        F.count(F.lit(1)).alias("n_cells"))
    sums = registered.join(lines, "CellId").groupBy("CellLineId", "z", "y", "x").agg(
        F.sum(F.col("in_nucleus").cast("int")).alias("_nucleus"),
        F.sum(F.col("in_membrane").cast("int")).alias("_membrane"), F.sum("structure").alias("_structure"))
    return sums.join(cells, "CellLineId").select(
        "CellLineId", "z", "y", "x", "n_cells", (F.col("_nucleus") / F.col("n_cells")).alias("nucleus_share"),
        (F.col("_membrane") / F.col("n_cells")).alias("membrane_share"),
        (F.col("_structure") / F.col("n_cells")).alias("structure_mean"))

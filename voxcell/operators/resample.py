"""Resampling voxel tables to another voxel size, as scatter-and-sum aggregates.

An axis of length ``n`` becomes ``m = max(1, round-half-even(n * scale))``.
Output index ``j`` reads the source position ``s(j) = j * (n - 1) / (m - 1)``
(0 when ``m = 1``), so both end points of the axis map onto each other.

* Intensities interpolate linearly on each axis (trilinear overall). The
  weight of source index ``i`` for output ``j`` is ``max(0, 1 - |s(j) - i|)``.
* Labels take the nearest source index, ``floor(s(j) + 1/2)``, computed in
  integers so that ties never depend on rounding.

Instead of gathering neighbours for each output voxel (a self-join), every
source voxel emits the few output indices it contributes to: an exploded
short ``sequence`` per axis, filtered by weight as plain columns (so the
whole scatter stays in generated code). One ``groupBy`` on the output
position then sums the weighted values. Partial sums are combined map-side,
so the shuffle carries at most one row per output voxel and map task, and
no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = "zyx"


def _ratio(n: Column, m: Column) -> Column:
    """(m - 1) / (n - 1): output steps per source step (0 for a single voxel)."""
    return F.when(n > 1, (m - 1).cast("double") / (n - 1).cast("double")).otherwise(F.lit(0.0))


def _source_pos(j: Column, n: Column, m: Column) -> Column:
    """Source position read by output index ``j``."""
    return F.when(m > 1, j.cast("double") * (n - 1).cast("double") / (m - 1).cast("double")) \
        .otherwise(F.lit(0.0))


def linear_range(i: Column, n: Column, m: Column):
    """(first, last) output index that source index ``i`` can reach linearly."""
    r = _ratio(n, m)
    # A single-voxel source axis feeds every output; otherwise the outputs
    # within one source step on either side are the only candidates.
    lo = F.when(n > 1, F.greatest(F.lit(0), F.floor((i - 1) * r).cast("int"))).otherwise(F.lit(0))
    hi = F.when(n > 1, F.least(m - 1, F.ceil((i + 1) * r).cast("int"))).otherwise(m - 1)
    return lo, F.greatest(lo, hi)


def linear_weight(j: Column, i: Column, n: Column, m: Column) -> Column:
    """Weight of source index ``i`` for output index ``j``: ``max(0, 1 - |s(j) - i|)``."""
    return F.when(n > 1, F.greatest(F.lit(0.0), F.lit(1.0) - F.abs(_source_pos(j, n, m) - i))) \
        .otherwise(F.lit(1.0))


def nearest_range(i: Column, n: Column, m: Column):
    """(first, last) output index that may take source index ``i`` as its nearest."""
    r = _ratio(n, m)
    lo = F.greatest(F.lit(0), F.floor((i - 1) * r).cast("int"))
    hi = F.when(n > 1, F.least(m - 1, F.ceil((i + 1) * r).cast("int") + 1)).otherwise(m - 1)
    return lo, F.greatest(lo, hi)


def nearest_index(j: Column, n: Column, m: Column) -> Column:
    """Nearest source index of output ``j``, in 64-bit integers.

    ``floor((2 j (n - 1) + (m - 1)) / (2 (m - 1)))`` for ``m > 1`` and 0
    otherwise.
    """
    j64, n64, m64 = j.cast("bigint"), n.cast("bigint"), m.cast("bigint")
    return F.when(m64 > 1, F.floor((2 * j64 * (n64 - 1) + (m64 - 1)) / (2 * (m64 - 1)))) \
        .otherwise(F.lit(0))


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def resample_linear(voxels: DataFrame, shapes: DataFrame, values: list[str],
                    key="FOVId", axes: str = AXES) -> DataFrame:
    """Trilinear resampling of ``values`` on the axes in ``axes``.

    ``shapes`` has one row per key with ``size_<a>`` (source) and ``out_<a>``
    (target) for every axis. Axes left out of ``axes`` keep their index. A
    missing voxel counts as 0. Returns (key, z, y, x, *values) as doubles on
    the target grid.
    """
    keys = _keys(key)
    cols = keys + [f"size_{a}" for a in axes] + [f"out_{a}" for a in axes]
    j = voxels.join(shapes.select(*cols), keys, "inner")
    weight = F.lit(1.0)
    for a in axes:
        i, n, m = F.col(a), F.col(f"size_{a}"), F.col(f"out_{a}")
        lo, hi = linear_range(i, n, m)
        j = j.withColumn(f"_j{a}", F.explode(F.sequence(lo, hi)))
        j = j.withColumn(f"_w{a}", linear_weight(F.col(f"_j{a}"), i, n, m)).filter(F.col(f"_w{a}") > 1e-12)
        weight = weight * F.col(f"_w{a}")
    pos = [F.col(f"_j{a}").alias(a) if a in axes else F.col(a) for a in AXES]
    scattered = j.select(*keys, *pos, *[(weight * F.col(v)).alias(v) for v in values])
    return scattered.groupBy(*keys, *AXES).agg(*[F.sum(v).alias(v) for v in values])


def resample_nearest(voxels: DataFrame, shapes: DataFrame, values: list[str],
                     key="FOVId", axes: str = AXES) -> DataFrame:
    """Nearest-neighbour resampling of sparse label ``values`` (missing means 0).

    Every output voxel copies exactly one source voxel, so no aggregation is
    needed: each source row is exploded to the outputs that read it.
    """
    keys = _keys(key)
    cols = keys + [f"size_{a}" for a in axes] + [f"out_{a}" for a in axes]
    j = voxels.join(shapes.select(*cols), keys, "inner")
    for a in axes:
        i, n, m = F.col(a), F.col(f"size_{a}"), F.col(f"out_{a}")
        lo, hi = nearest_range(i, n, m)
        j = j.withColumn(f"_j{a}", F.explode(F.sequence(lo, hi)))
        j = j.filter(nearest_index(F.col(f"_j{a}"), n, m) == i)
    pos = [F.col(f"_j{a}").alias(a) if a in axes else F.col(a) for a in AXES]
    return j.select(*keys, *pos, *values)


def changed_axes(current, desired) -> str:
    """Axes whose scale differs from 1 for literal sizes; all axes otherwise.

    An axis with scale exactly 1 keeps every length, so it is left out of
    the plan altogether.
    """
    if current is None:
        return AXES
    cur = dict(zip("xyz", current))
    des = dict(zip("xyz", desired))
    return "".join(a for a in AXES if float(cur[a]) / float(des[a]) != 1.0)

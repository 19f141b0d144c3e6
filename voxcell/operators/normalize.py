"""Per-field intensity normalization into [0, 1].

* Fluorescence (DNA, membrane, structure): background subtraction. The
  background ``bg`` is the most frequent value of ``floor(v)`` in the field's
  channel, the lowest on ties; the output is ``max(v - bg, 0) / (max(v) - bg)``
  and 0 for a flat channel.
* Brightfield (transmitted light): the z-score over the field, clipped to
  [-4, 4] and mapped linearly onto [0, 1]; a flat channel gives 0.5.

Statistics are one small row per field, computed by aggregates whose
partial results combine map-side (value counts, maxima, moments), then
joined back onto the voxels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLUORESCENT = ["dna", "membrane", "structure"]
BRIGHTFIELD = "brightfield"
# Brightfield z-scores beyond this many standard deviations are clipped.
Z_CLIP = 4.0


def fluorescence_stats(voxels: DataFrame, roles=FLUORESCENT, key: str = "FOVId") -> DataFrame:
    """(key, bg_<role>, max_<role>) for every fluorescent role."""
    long = voxels.select(key, F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(r).cast("double").alias("v")) for r in roles
    ])).alias("_r")).select(key, "_r.role", "_r.v")
    per_value = long.groupBy(key, "role", F.floor("v").alias("fv")).agg(
        F.count(F.lit(1)).alias("n"), F.max("v").alias("mx"))
    per_role = per_value.groupBy(key, "role").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("fv").alias("fv")))["fv"]
        .cast("double").alias("bg"),
        F.max("mx").alias("mx"))
    return per_role.groupBy(key).agg(*[
        agg for r in roles for agg in (
            F.max(F.when(F.col("role") == r, F.col("bg"))).alias(f"bg_{r}"),
            F.max(F.when(F.col("role") == r, F.col("mx"))).alias(f"max_{r}"))])


def brightfield_stats(voxels: DataFrame, key: str = "FOVId") -> DataFrame:
    """(key, bf_mean, bf_std) with the population standard deviation."""
    return voxels.groupBy(key).agg(F.avg(BRIGHTFIELD).alias("bf_mean"),
                                   F.stddev_pop(BRIGHTFIELD).alias("bf_std"))


def background_subtracted(v, bg, mx):
    span = mx - bg
    return F.when(span > 0, F.greatest(v - bg, F.lit(0.0)) / span).otherwise(F.lit(0.0))


def transmitted_light(v, mean, std):
    z = F.when(std > 0, (v - mean) / std).otherwise(F.lit(0.0))
    return (F.least(F.greatest(z, F.lit(-Z_CLIP)), F.lit(Z_CLIP)) + Z_CLIP) / (2 * Z_CLIP)


def normalize_fluorescence(voxels: DataFrame, roles=FLUORESCENT, key: str = "FOVId") -> DataFrame:
    """``voxels`` with each fluorescent role replaced by its normalized value."""
    stats = fluorescence_stats(voxels, roles, key)
    j = voxels.join(stats, key, "inner")
    out = j.withColumns({r: background_subtracted(F.col(r).cast("double"), F.col(f"bg_{r}"),
                                                  F.col(f"max_{r}")) for r in roles})
    return out.select(*voxels.columns)


def normalize_brightfield(voxels: DataFrame, key: str = "FOVId") -> DataFrame:
    """``voxels`` with brightfield replaced by its clipped, rescaled z-score."""
    j = voxels.join(brightfield_stats(voxels, key), key, "inner")
    out = j.withColumn(BRIGHTFIELD, transmitted_light(F.col(BRIGHTFIELD).cast("double"),
                                                      F.col("bf_mean"), F.col("bf_std")))
    return out.select(*voxels.columns)


def normalize_all(voxels: DataFrame, key: str = "FOVId") -> DataFrame:
    """Both normalizations with one join of the per-field statistics."""
    stats = fluorescence_stats(voxels, FLUORESCENT, key).join(brightfield_stats(voxels, key), key)
    j = voxels.join(stats, key, "inner")
    cols = {r: background_subtracted(F.col(r).cast("double"), F.col(f"bg_{r}"), F.col(f"max_{r}"))
            for r in FLUORESCENT}
    cols[BRIGHTFIELD] = transmitted_light(F.col(BRIGHTFIELD).cast("double"), F.col("bf_mean"),
                                          F.col("bf_std"))
    return j.withColumns(cols).select(*voxels.columns)

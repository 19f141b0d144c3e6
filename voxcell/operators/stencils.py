"""Separable 3D Gaussian filters over voxel tables.

The weights of a Gaussian of width ``sigma`` (voxels, the same on every axis)
are ``exp(-d^2 / (2 sigma^2))`` for integer offsets ``|d| <= r`` with
``r = floor(4 sigma + 0.5)``, divided by their sum. Positions outside the
volume count as 0.

A Gaussian is separable, so the filter runs as two grouped passes:

1. group by key and a block of a few z planes: the planes become a dense
   array filtered along x and y with NumPy;
2. group by key and a block of a few y rows: the slabs are filtered along z.

Voxels are packed into parts of planes where they are, and filtered planes are cut
into packed slabs, so each shuffle and sort moves a few binary rows per plane instead of
a row per voxel, whatever the width. A group holds a few planes or slabs of one volume.
Several widths are computed in the same passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gaussian_weights(sigma: float) -> np.ndarray:
    """Normalized 1D weights for offsets -r..r."""
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    r = int(math.floor(4 * sigma + 0.5))
    d = np.arange(-r, r + 1, dtype=np.float64)
    w = np.exp(-(d * d) / (2.0 * sigma * sigma))
    return w / w.sum()


def filter_axis(a: np.ndarray, w: np.ndarray, axis: int) -> np.ndarray:
    """``out[i] = sum_d w[d] * a[i + d]`` along ``axis`` with zeros outside."""
    a = np.moveaxis(a, axis, -1)
    out = np.zeros_like(a)
    n = a.shape[-1]
    r = len(w) // 2
    for k, weight in enumerate(w):
        d = k - r
        if abs(d) >= n:
            continue
        if d >= 0:
            out[..., :n - d] += weight * a[..., d:]
        else:
            out[..., -d:] += weight * a[..., :n + d]
    return np.moveaxis(out, -1, axis)


# Planes per group in the first pass and rows per group in the second: a
# few planes amortize the per-group cost while memory stays a few planes.
PLANES_PER_GROUP = 4
ROWS_PER_GROUP = 8


def _pack_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The voxels of each plane in a batch as one row of positions and values."""
    for batch in batches:
        key = batch["_key"].dictionary_encode()
        of, z, y, x = key.indices.to_numpy(), *(batch[a].to_numpy() for a in "zyx")
        value = batch["_v"].to_numpy(zero_copy_only=False)
        order = np.lexsort((z, of))
        cuts = np.flatnonzero((np.diff(of[order]) != 0) | (np.diff(z[order]) != 0)) + 1
        parts = [at for at in np.split(order, cuts) if len(at)]
        first = np.array([at[0] for at in parts], np.int64)
        yield pa.RecordBatch.from_arrays(
            [key.dictionary.take(pa.array(of[first])), pa.array(z[first], pa.int32()),
             *[pa.array([column[at].astype(kind).tobytes() for at in parts], pa.binary())
               for column, kind in ((y, np.int32), (x, np.int32), (value, np.float64))]], ["_key", "z", "y", "x", "_v"])


def gaussian_blurs(voxels: DataFrame, shapes: DataFrame, value: str, sigmas: dict[str, float],
                   key: str = "FOVId") -> DataFrame:
    """(key, z, y, x, *names): ``value`` blurred at every width of ``sigmas``.

    ``sigmas`` maps an output column name to a width. ``shapes`` gives
    ``size_z``, ``size_y`` and ``size_x`` per key. One row per input voxel.
    """
    names = list(sigmas)
    weights = {n: gaussian_weights(s) for n, s in sigmas.items()}
    kind = voxels.schema[key].dataType.simpleString()
    parts = (voxels.filter(F.col(key).isNotNull())
             .select(F.col(key).alias("_key"), *[F.col(a).cast("int").alias(a) for a in "zyx"], F.col(value).cast("double").alias("_v"))
             .mapInArrow(_pack_parts, f"_key {kind}, z int, y binary, x binary, _v binary")
             .join(shapes.select(F.col(key).alias("_key"), "size_z", "size_y", "size_x"), "_key", "inner"))

    def planes(pdf: pd.DataFrame) -> pd.DataFrame:
        sy, sx = int(pdf["size_y"].iloc[0]), int(pdf["size_x"].iloc[0])
        zs = np.unique(pdf["z"])
        a, present = np.zeros((len(zs), sy, sx)), np.zeros((len(zs), sy, sx), dtype=bool)
        for part in pdf.itertuples(index=False, name=None):
            z, ys, xs, v = part[1], *(np.frombuffer(data, t) for data, t in zip(part[2:5], (np.int32, np.int32, np.float64)))
            inside = (ys >= 0) & (ys < sy) & (xs >= 0) & (xs < sx)
            at = (np.searchsorted(zs, z), ys[inside], xs[inside])
            np.add.at(a, at, v[inside])
            present[at] = True
        blurred = {n: filter_axis(filter_axis(a, weights[n], 1), weights[n], 2) for n in names}
        return pd.DataFrame([
            {"_key": pdf["_key"].iloc[0], "z": z, "y": y, "size_z": pdf["size_z"].iloc[0], "size_x": sx,
             "present": present[i, y:y + ROWS_PER_GROUP].tobytes(),
             **{n: blurred[n][i, y:y + ROWS_PER_GROUP].tobytes() for n in names}}
            for i, z in enumerate(zs) for y in range(0, sy, ROWS_PER_GROUP)],
            columns=["_key", "z", "y", "size_z", "size_x", "present", *names])

    def slabs(pdf: pd.DataFrame) -> pd.DataFrame:
        sz, sx, zs = int(pdf["size_z"].iloc[0]), int(pdf["size_x"].iloc[0]), pdf["z"].to_numpy()
        present = np.stack([np.frombuffer(data, bool).reshape(-1, sx) for data in pdf["present"]])
        i, ys, xs = np.nonzero(present)
        inside = (zs >= 0) & (zs < sz)
        out = {"_key": pdf["_key"].iloc[0], "z": zs[i], "y": ys + pdf["y"].iloc[0], "x": xs}
        for n in names:
            a = np.zeros((sz, *present.shape[1:]))
            a[zs[inside]] = np.stack([np.frombuffer(data).reshape(-1, sx) for data in pdf[n]])[inside]
            b = np.zeros(present.shape)
            b[inside] = filter_axis(a, weights[n], 0)[zs[inside]]
            out[n] = b[i, ys, xs]
        return pd.DataFrame(out)

    first = (parts.withColumn("_block", F.floor(F.col("z") / PLANES_PER_GROUP)).groupBy("_key", "_block")
             .applyInPandas(planes, f"_key {kind}, z int, y int, size_z int, size_x int, present binary, "
                            + ", ".join(f"`{n}` binary" for n in names)))
    second = first.groupBy("_key", "y").applyInPandas(
        slabs, f"_key {kind}, z int, y int, x int, " + ", ".join(f"`{n}` double" for n in names))
    return second.select(F.col("_key").alias(key), "z", "y", "x", *names)


def gaussian_blur(voxels: DataFrame, shapes: DataFrame, value: str, sigma: float,
                  key: str = "FOVId") -> DataFrame:
    """(key, z, y, x, value): one Gaussian of width ``sigma``."""
    return gaussian_blurs(voxels, shapes, value, {value: sigma}, key)


def difference_of_gaussians(voxels: DataFrame, shapes: DataFrame, value: str, small: float = 1.0,
                            large: float = 5.0, key: str = "FOVId") -> DataFrame:
    """(key, z, y, x, enhanced): ``max(blur(small) - blur(large), 0)``."""
    both = gaussian_blurs(voxels, shapes, value, {"_small": small, "_large": large}, key)
    return both.select(key, "z", "y", "x",
                       F.greatest(F.col("_small") - F.col("_large"), F.lit(0.0)).alias("enhanced"))

"""Raw images as packed planes: one row per plane, with a binary column per channel.

Raw voxels are the largest table. As rows, every voxel carries its field, its position and the
bookkeeping of a row through each shuffle; as a packed plane it takes two bytes per channel. Voxels are packed
where they are read, before any shuffle, and become rows again only after channels are picked and
planes resampled.

A plane in which every position from (0, 0) to its last row and column is filled needs no positions (``at`` is null).
Any other plane lists them. Intensities are 16-bit integers where they all fit, else doubles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxcell.operators.images import ROLE_INDEX, ROLES, element

#: Voxels packed at a time. Planes that are cut between two lots are joined later.
PACK_ROWS = 1 << 18
#: Bytes of planes handed to Python at once. Spark counts rows by default, and ten thousand planes can outgrow an executor.
BATCH_BYTES = 4 << 20
#: Columns of a packed plane behind its image and z: ``length`` is the number of channels, null if its counts are null.
PACKED = "n_voxels int, length int, height int, width int, at binary, channels array<binary>"
PLANE_SCHEMA = ("FOVId bigint, z int, n_null bigint, n_bad bigint, n_voxels int, height int, width int, at binary, "
                + ", ".join(f"{role} binary" for role in ROLES))


def pack_values(values: np.ndarray) -> bytes:
    """Intensities as bytes."""
    with np.errstate(invalid="ignore"):
        small = values.astype(np.uint16)
    return (small if np.array_equal(small, values) else values.astype(np.float64)).tobytes()


def _values(data: bytes | None, n: int) -> np.ndarray:
    if data is None:
        return np.full(n, np.nan)
    return np.frombuffer(data, np.uint16 if len(data) == 2 * n else np.float64)


def _positions(plane: dict) -> np.ndarray:
    """The rows and columns of a plane's voxels."""
    if plane["at"] is not None:
        return np.frombuffer(plane["at"], np.int32).reshape(2, -1)
    return np.stack(np.divmod(np.arange(plane["n_voxels"], dtype=np.int32), np.int32(plane["width"])))


def _plane(y: np.ndarray, x: np.ndarray, channels: list[np.ndarray]) -> tuple[dict, list[bytes]]:
    """Pack voxels sorted by position. Of several voxels at one position the largest intensity counts."""
    first = np.flatnonzero(np.concatenate([[True], (y[1:] != y[:-1]) | (x[1:] != x[:-1])]))
    if len(first) < len(y):
        y, x, channels = y[first], x[first], [np.fmax.reduceat(c, first) for c in channels]
    height, width = int(y[-1]) + 1, int(x.max()) + 1
    full = len(y) == height * width and y[0] >= 0 and x.min() >= 0
    return ({"n_voxels": len(y), "height": height, "width": width,
             "at": None if full else np.stack([y, x]).astype(np.int32).tobytes()}, [pack_values(c) for c in channels])


def whole_plane(channels: list[np.ndarray]) -> dict:
    """The columns of :data:`PACKED` for a complete plane, given each channel's pixels by row and column."""
    height, width = channels[0].shape
    return {"n_voxels": height * width, "length": len(channels), "height": height, "width": width, "at": None,
            "channels": [pack_values(c) for c in channels]}


def _pack_lot(table: pa.Table) -> pa.RecordBatch:
    image, counts = table["image_id"].combine_chunks().dictionary_encode(), table["counts"].combine_chunks()
    length = pc.fill_null(pc.list_value_length(counts), -1).to_numpy()
    z, y, x = (table[c].to_numpy() for c in "zyx")
    keys = (image.indices.to_numpy(), z, length)
    order = np.lexsort((x, y, *reversed(keys)))
    cuts = np.flatnonzero(np.any([np.diff(k[order]) != 0 for k in keys], axis=0)) + 1
    starts, values = counts.offsets.to_numpy(), counts.values.to_numpy(zero_copy_only=False)
    rows = []
    for at in np.split(order, cuts):
        n = int(length[at[0]])
        plane, channels = _plane(y[at], x[at], [values[starts[at] + c] for c in range(n)])
        rows.append({"image_id": image.dictionary[int(keys[0][at[0]])].as_py(), "z": int(z[at[0]]), **plane,
                     "length": None if n < 0 else n, "channels": channels})
    return pa.RecordBatch.from_pylist(rows, packed_schema(table.schema.field("image_id").type))


def packed_schema(image_id: pa.DataType) -> pa.Schema:
    """The Arrow schema of (image_id, z) and the columns of :data:`PACKED`."""
    whole = {name: pa.int32() for name in ("z", "n_voxels", "length", "height", "width")}
    return pa.schema({"image_id": image_id, **whole, "at": pa.binary(), "channels": pa.list_(pa.binary())})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= PACK_ROWS:
            yield _pack_lot(pa.Table.from_batches(held))
            held, rows = [], 0
    if rows:
        yield _pack_lot(pa.Table.from_batches(held))


def map_planes(planes: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with batches of few planes, however large the input is."""
    planes.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return planes.mapInArrow(function, schema)


def pack_planes(raw_voxels: DataFrame) -> DataFrame:
    """Packed planes of the voxels at time 0, without a shuffle: (image_id, z) and the columns of :data:`PACKED`.

    A plane whose rows are read by several tasks, or in several lots, comes in as many parts.
    """
    voxels = raw_voxels.filter(F.col("t") == 0).select("image_id", "z", "y", "x", "counts")
    return map_planes(voxels, _pack, f"image_id {dict(voxels.dtypes)['image_id']}, z int, {PACKED}")


def _join_parts(group: pa.Table) -> pa.Table:
    """One plane from its parts. Parts with defects are counted only."""
    group = group.drop_columns("image_id")
    parts = group.to_pylist()
    plane = {"n_voxels": 0, "height": 0, "width": 0, "at": None} | dict.fromkeys(ROLES)
    good = [p for p in parts if not p["n_null"] and not p["n_bad"]]
    if len(good) == 1:
        plane = {name: good[0][name] for name in plane}
    elif good:
        y, x = np.concatenate([_positions(p) for p in good], axis=1)
        order = np.lexsort((x, y))
        there = [r for r in ROLES if any(p[r] is not None for p in good)]
        packed, channels = _plane(y[order], x[order],
                                  [np.concatenate([_values(p[r], p["n_voxels"]) for p in good])[order] for r in there])
        plane |= packed | dict(zip(there, channels))
    defects = {name: sum(p[name] for p in parts) for name in ("n_null", "n_bad")}
    return pa.Table.from_pylist([{"FOVId": parts[0]["FOVId"], "z": parts[0]["z"], **defects, **plane}], group.schema)


def field_planes(fovs: DataFrame, image_files: DataFrame, packed: DataFrame) -> DataFrame:
    """The planes of each field's raw image with its four picked channels, see :data:`PLANE_SCHEMA`.

    ``n_null`` and ``n_bad`` count voxels without counts and with a wrong number of them; those are in no channel.
    Parts are grouped by image, too, so that they stay where the join has put them.
    """
    images = fovs.join(image_files.select(F.col("path").alias("SourceReadPath"), "image_id", "size_c"),
                       "SourceReadPath").select("FOVId", "image_id", "size_c", *ROLE_INDEX.values())
    bad = F.coalesce(F.col("length") != F.col("size_c"), F.lit(False))
    parts = packed.join(images, "image_id").select(
        "image_id", F.col("FOVId").cast("bigint"), "z", F.when(F.col("length").isNull(), F.col("n_voxels")).otherwise(0).cast("bigint").alias("n_null"),
        F.when(bad, F.col("n_voxels")).otherwise(0).cast("bigint").alias("n_bad"), "n_voxels", "height", "width", "at",
        *[element("channels", ROLE_INDEX[r]).alias(r) for r in ROLES])
    return parts.groupBy("image_id", "FOVId", "z").applyInArrow(_join_parts, PLANE_SCHEMA)


def _rows(plane: dict, y: np.ndarray, x: np.ndarray, channels: list[np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
    same = [pa.array(np.full(len(y), plane[name], dtype)) for name, dtype in (("FOVId", np.int64), ("z", np.int32))]
    values = [pa.array(c, from_pandas=True).cast(kind) for c in channels]
    return pa.RecordBatch.from_arrays([*same, pa.array(y, pa.int32()), pa.array(x, pa.int32()), *values],
                                      ["FOVId", "z", "y", "x", *ROLES])


def _voxel_schema(kind: str) -> str:
    return "FOVId bigint, z int, y int, x int, " + ", ".join(f"{role} {kind}" for role in ROLES)


def unpack_planes(planes: DataFrame, kind: str = "int") -> DataFrame:
    """(FOVId, z, y, x, dna, membrane, structure, brightfield) of every voxel; ``kind`` is ``int`` or ``double``."""
    arrow = {"int": pa.int32(), "double": pa.float64()}[kind]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                plane = batch.slice(row, 1).to_pylist()[0]
                if plane["n_voxels"]:
                    yield _rows(plane, *_positions(plane), [_values(plane[r], plane["n_voxels"]) for r in ROLES], arrow)

    return map_planes(planes, unpack, _voxel_schema(kind))


def resize(plane: np.ndarray, *shape: int) -> np.ndarray:
    """Resample a plane linearly to ``shape``, the end points of each axis mapped onto each other.

    Weights are whole numbers until one last division, so a result that is a whole number comes out as exactly that.
    The background of a field is counted by whole numbers and would else depend on rounding.
    """
    parts = 1
    for axis, length in enumerate(shape):
        last, steps = plane.shape[axis] - 1, max(length - 1, 1)
        below, share = np.divmod(np.arange(length) * last, steps)
        share = share.reshape([-1 if a == axis else 1 for a in range(plane.ndim)])
        plane = plane.take(below, axis) * (steps - share) + plane.take(np.minimum(below + 1, last), axis) * share
        parts *= steps
    return plane / parts


def resample_planes(planes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Voxel rows, as doubles, of planes resampled linearly to ``out_y`` by ``out_x``; z stays as it is.

    ``shapes`` has one row per field with ``size_y``, ``size_x``, ``out_y`` and ``out_x``. A missing voxel counts as 0.
    """
    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                plane = batch.slice(row, 1).to_pylist()[0]
                (y, x), channels = _positions(plane), []
                inside = (y >= 0) & (y < plane["size_y"]) & (x >= 0) & (x < plane["size_x"])
                for role in ROLES:
                    dense = np.zeros((plane["size_y"], plane["size_x"]))
                    dense[y[inside], x[inside]] = _values(plane[role], plane["n_voxels"])[inside]
                    channels.append(resize(dense, plane["out_y"], plane["out_x"]).ravel())
                yield _rows(plane, *np.divmod(np.arange(len(channels[0])), plane["out_x"]), channels, pa.float64())

    sizes = shapes.select("FOVId", "size_y", "size_x", "out_y", "out_x")
    return map_planes(planes.where("n_voxels > 0").join(sizes, "FOVId"), resample, _voxel_schema("double"))

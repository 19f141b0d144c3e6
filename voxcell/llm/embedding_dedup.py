"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its most similar vectors. The lists start from vectors that fall on the same side of
random planes. In each round a vector's neighbours, in either direction, are introduced to one another, since a
neighbour's neighbour is likely a neighbour; each list keeps the best. Rounds end when hardly a list changes.

Edges at or above the threshold link vectors into components. A list that is full of links may hide more of them, so the
search is repeated, from new planes, with room for vectors of other components only. It ends when no new link joins two
components and an audit against brute force finds hardly a link between two of them. Links within a component
are counted last, by comparing its vectors block by block.

The search compares vectors rounded to 8 bits per component. What counts as a link is decided on
the given vectors in double precision.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxcell.llm.components import connected_components
from voxcell.llm.worktables import WorkTable, write_table

#: More than rounding to 8 bits changes a cosine.
ROUNDING = 0.02
BLOCK_ROWS = 1000
#: Planes of a table; as many are used as it takes to part the vectors into small groups.
PLANES = 48


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _rounded(vector: Column) -> Column:
    """The vectors rounded to 8 bits per component."""
    @F.arrow_udf("array<tinyint>")
    def of(vectors: pa.Array) -> pa.Array:
        rows = [np.asarray(v, np.float64) for v in vectors.to_pylist()]
        return pa.array([np.rint(v / np.abs(v).max() * 127).astype(np.int8) for v in rows], pa.list_(pa.int8()))

    return of(vector)


def _sides(seed: int) -> Callable[[Column, Column], Column]:
    """For each of so many tables the sides of ``PLANES`` random planes on which a vector lies, as an integer."""
    @F.arrow_udf("array<bigint>")
    def sides(vectors: pa.Array, tables: pa.Array) -> pa.Array:
        planes, codes = {}, []
        for v, n in zip(vectors.to_pylist(), tables.to_pylist()):
            if (len(v), n) not in planes:
                planes[len(v), n] = np.random.default_rng([seed, len(v)]).standard_normal((n * PLANES, len(v)))
            codes.append(((planes[len(v), n] @ v > 0).reshape(n, PLANES) @ (1 << np.arange(PLANES))).tolist())
        return pa.array(codes, pa.list_(pa.int64()))

    return sides


def by_group(compare: Callable[[pa.Table], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``compare`` to each run of rows with the same first column, in batches sorted by it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            keys = table.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            found = [compare(table.slice(a, b - a).combine_chunks()) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
            if found:
                yield from pa.concat_tables(found).combine_chunks().to_batches()

        for batch in batches:
            if batch.num_rows:
                keys = batch.column(0).to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut or held and held[-1].column(0)[-1].as_py() != keys[0]:
                    held.append(batch.slice(0, cut))
                    yield from flush()
                    held = []
                held.append(batch.slice(cut))
        if held:
            yield from flush()

    return run


def _introduce(size: int):
    """Compare the members of a group; returns for each the up to ``size`` best of other components that improve its list."""
    def compare(group: pa.Table) -> pa.Table:
        ids, component, new, worst = (group[c].to_numpy() for c in ("id", "component", "new", "worst"))
        units = _unit(_matrix(group["code"].chunk(0), np.float32))
        cosines = units @ units.T
        useful = (new[:, None] | new[None, :]) & (cosines > worst[:, None]) & (component[:, None] != component[None, :])
        cosines = np.where(useful, cosines, -2)
        if len(ids) > size:
            cosines = np.where(cosines >= np.partition(cosines, -size, axis=1)[:, -size:-size + 1], cosines, -2)
        a, b = np.nonzero(cosines > -2)
        return pa.table({"id": ids[a], "other": ids[b], "cosine": cosines[a, b].astype(np.float32)})

    return by_group(compare)


def _best(lists: DataFrame, size: int) -> DataFrame:
    """The ``size`` most similar others of each id within its component (``inside``) and as many beyond it.

    An edge is new if no earlier list had it.
    """
    order = Window.partitionBy("id", "inside").orderBy(F.desc("cosine"), "other")
    return (lists.groupBy("id", "other", "inside").agg(F.max("cosine").alias("cosine"), F.min("new").alias("new"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).drop("rank"))


def _meet(members: DataFrame, size: int) -> DataFrame:
    """Introduce the members of each group (``group``, ``id``, ``component``, ``code``, ``worst``, ``new``) to one another."""
    return (members.select("group", "id", "component", "code", "worst", "new").repartition("group").sortWithinPartitions("group")
            .mapInArrow(_introduce(size), "id bigint, other bigint, cosine float")
            .select("id", "other", F.lit(False).alias("inside"), "cosine", F.lit(1).alias("new")))


def _start(points: DataFrame, size: int, threshold: float, seed: int) -> DataFrame:
    """First lists: vectors of one label on the same side of random planes, in groups of a few list lengths.

    The more vectors a label has, the more planes part them, and the more tables it takes for two vectors
    at the threshold to meet in one of them with a chance of 95 %. Where vectors lie dense, further planes part them.
    """
    together = 1 - float(np.arccos(threshold)) / np.pi  # the chance that a plane leaves two vectors at the threshold on one side

    def needed(rows: Column) -> Column:
        return F.ceil(F.log2(F.greatest(rows / (8 * size), F.lit(1.0))))

    def bucket(planes: Column, *keys: str) -> Column:
        return F.xxhash64(*keys, F.pmod("side", F.pow(F.lit(2.0), F.least(planes, F.lit(PLANES))).cast("bigint")))

    def counted(buckets: DataFrame) -> DataFrame:
        return buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("rows")), "bucket")

    labels = points.groupBy("label").agg(needed(F.count("*")).alias("planes")).withColumn(
        "tables", F.when(F.col("planes") > 0, F.ceil(3 / F.pow(F.lit(together), "planes"))).otherwise(1).cast("int"))
    sides = points.join(labels, "label").select(
        "id", "label", "component", "code", "planes", F.posexplode(_sides(seed)("code", "tables")).alias("table", "side"))
    sparse = counted(sides.withColumn("bucket", bucket(F.col("planes"), "label", "table")))
    dense = counted(sparse.withColumn("bucket", bucket(F.col("planes") + needed(F.col("rows")), "bucket")).drop("rows"))
    part = F.pmod(F.xxhash64("id", "table", F.lit(seed)), F.ceil(F.col("rows") / (32 * size)))
    return _meet(dense.withColumns({"group": F.xxhash64("bucket", part), "worst": F.lit(-2.0).cast("float"), "new": F.lit(True)}), size)


def _round(points: DataFrame, lists: DataFrame, size: int) -> DataFrame:
    """Introduce the neighbours of every vector, in either direction, to one another."""
    order = Window.partitionBy("group", "inside").orderBy(F.desc("new"), F.desc("cosine"), "id")
    members = (lists.select(F.col("id").alias("group"), F.col("other").alias("id"), "inside", "new", "cosine")
               .union(lists.select(F.col("other").alias("group"), "id", "inside", "new", "cosine"))
               .groupBy("group", "id", "inside").agg((F.max("new") == 1).alias("new"), F.max("cosine").alias("cosine"))
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2 * size))
    worst = lists.groupBy("id").agg(F.when(F.count_if(~F.col("inside")) >= size, F.min(F.when(~F.col("inside"), F.col("cosine"))))
                                    .otherwise(-2.0).cast("float").alias("worst"))
    return _meet(members.join(points.select("id", "component", "code").join(worst, "id"), "id"), size)


def _descend(points: DataFrame, lists: WorkTable, size: int) -> WorkTable:
    """Improve the lists round by round until hardly one changes."""
    total = points.count()
    while lists.rows.where("new = 1").count() > 0.02 * size * total:
        found = _round(points, lists.rows, size)
        previous, lists = lists, write_table(_best(lists.rows.withColumn("new", F.lit(0)).union(found), size), "lists")
        previous.drop()
    return lists


def _audit(points: DataFrame, threshold: float, queries: int) -> float:
    """The share of some vectors' links, found by brute force, that lead to another component.

    It is taken over all links and as the mean over the vectors, so that a large group does not hide lost pairs; the larger
    counts. The queries are the ``queries`` vectors with the lowest hash of their id.
    """
    asked = points.orderBy(F.xxhash64("id"), "id").limit(queries).select("id", "label", "component", "vector").toPandas()
    groups = {label: (g["id"].to_numpy(), g["component"].to_numpy(), _unit(np.stack(g["vector"])))
              for label, g in asked.groupby("label")}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, ids, component = np.array(batch["label"].to_pylist(), object), *(batch[c].to_numpy() for c in ("id", "component"))
            for label, (query, home, units) in groups.items():
                at, true, missed = np.flatnonzero(labels == label), np.zeros(len(query), np.int64), np.zeros(len(query), np.int64)
                for part in np.array_split(at, len(at) // BLOCK_ROWS + 1) if len(at) else []:
                    hit = _unit(_matrix(batch["vector"].take(pa.array(part)))) @ units.T >= threshold
                    true += (hit & (ids[part][:, None] != query[None, :])).sum(axis=0)
                    missed += (hit & (component[part][:, None] != home[None, :])).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(x[true > 0]) for x in (query, true, missed)], ["id", "true", "missed"])

    found = (points.select("id", "label", "component", "vector").mapInArrow(search, "id bigint, true bigint, missed bigint")
             .groupBy("id").agg(F.sum("true").alias("true"), F.sum("missed").alias("missed")))
    shares = found.agg(F.sum("missed") / F.sum("true"), F.avg(F.col("missed") / F.col("true"))).first()
    return max(share or 0.0 for share in shares)


def _exact_links(pairs: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose cosine in double precision reaches the threshold."""
    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([float(_unit(np.array([x], float))[0] @ _unit(np.array([y], float))[0]) >= threshold
                         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())

    one, two = (points.select(F.col("id").alias(k), F.col("vector").alias(f"{k}_vector")) for k in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").where(linked("a_vector", "b_vector")).select("a", "b")


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """For each member of a component the vectors, copies included, that it links to; by blocks of a component."""
    def compare(group: pa.Table) -> pa.Table:
        ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
        units, first = _unit(_matrix(group["vector"].chunk(0))), block == group["one"][0].as_py()
        found = np.zeros(len(ids), np.int64)
        for part in np.array_split(np.arange(len(ids)), len(ids) // BLOCK_ROWS + 1):
            hit = (units[part] @ units.T >= threshold) & (ids[part][:, None] != ids[None, :])
            if group["one"][0].as_py() != group["two"][0].as_py():  # links within a block are counted where it meets itself
                hit &= first[part][:, None] != first[None, :]
            found[part] = hit @ copies
        return pa.table({"id": ids, "links": found})

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    spread = (members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
              .withColumns({"one": F.least("block", "with"), "two": F.greatest("block", "with")}))
    return (spread.select(F.xxhash64("component", "one", "two").alias("group"), "id", "copies", "block", "one", "two", "vector")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(by_group(compare), "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links")))


def _components(points: DataFrame, size: int, threshold: float, recall: float, queries: int) -> DataFrame:
    """``(id, component)`` of every point; a component is named by its smallest id."""
    placed = write_table(points.withColumn("component", F.col("id")), "placed")
    lists = None
    for seed in itertools.count():
        found = _start(placed.rows, size, threshold, seed)
        previous, lists = lists, write_table(_best(lists.rows.union(found) if lists else found, size), "lists")
        if previous:
            previous.drop()
        lists = _descend(placed.rows, lists, size)
        near = lists.rows.where(~F.col("inside") & (F.col("cosine") >= threshold - ROUNDING)).select(
            F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        links = write_table(_exact_links(near, points, threshold), "links")
        if links.rows.isEmpty():
            if _audit(placed.rows, threshold, queries) <= 1 - recall:
                return placed.rows.select("id", "component")
            size *= 2
            previous, lists = lists, write_table(lists.rows.withColumn("new", F.lit(1)), "lists")  # longer lists meet anew
            previous.drop()
            continue
        known = placed.rows.select(F.col("id").alias("a"), F.col("component").alias("b"))
        parts = connected_components(links.rows.union(known)).withColumnRenamed("node", "id")
        before, placed = placed, write_table(points.join(parts, "id", "left").withColumn(
            "component", F.coalesce("component", "id")), "placed")
        homes = placed.rows.select("id", "component")
        previous, lists = lists, write_table(
            lists.rows.drop("inside").join(homes, "id")
            .join(homes.select(F.col("id").alias("other"), F.col("component").alias("home")), "other")
            .select("id", "other", (F.col("component") == F.col("home")).alias("inside"), "cosine", F.lit(0).alias("new")), "lists")
        for table in (before, previous, links):
            table.drop()


def link_embeddings(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    threshold: float = 0.93, size: int = 8, recall: float = 0.95, queries: int = 2000) -> DataFrame:
    """One row per row of ``rows``: ``id_col``, ``n_links`` and ``component_id``.

    Vectors of the same label are linked if their cosine is at least ``threshold``. ``n_links`` counts the other vectors a
    vector is linked to, ``component_id`` is the smallest id that links lead to, its own included. A vector
    links with nothing if it or its label is null, if it is empty or zero, or if a component is null or not finite; vectors
    of different lengths never link. Equal vectors are searched once, however many there are. Rows with a null id
    are counted as links of others but name no component.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.col(label_col).isNotNull() & F.coalesce(F.size(vector) > 0, F.lit(False))
              & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
              & F.exists(vector, lambda x: x != 0))
    label = F.concat_ws(" ", F.size(vector), F.col(label_col).cast("string"))
    given = write_table(rows.select(F.col(id_col).cast("bigint").alias("given"), F.when(usable, label).alias("label"),
                                    F.when(usable, vector).alias("vector"), F.xxhash64(vector).alias("hash")), "vectors").rows
    points = write_table(
        given.where("label is not null").groupBy("hash", "label", "vector")
        .agg(F.min("given").alias("id"), F.count("*").alias("copies")).where("id is not null")
        .withColumn("code", _rounded(F.col("vector"))), "points").rows

    parts = _components(points, size, threshold, recall, queries)
    links = _count_links(points.join(parts, "id"), threshold)
    known = (points.join(parts, "id").join(links, "id", "left")
             .select("hash", "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.col("component").alias("component_id")))
    return given.join(known, ["hash", "label", "vector"], "left").select(
        F.col("given").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "given").alias("component_id"))

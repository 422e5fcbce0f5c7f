"""Groups of near-equal embeddings, found by hashing random projections to points of the E8 lattice.

Each table projects the vectors to eight random directions and rounds them to
the nearest point of E8, the densest lattice in eight dimensions. A vector
stands in its own cell and also looks into the nearest cell of the lattice's
other half, so pairs that a cell border divides still meet. Pairs that share a
cell are compared by cosine in double precision. The default lattice is so
coarse that of the pairs with a cosine between 0.90 and 0.95 over nine in ten
meet in some table, and of closer pairs nearly all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ..session import cut_lineage
from .components import connected_components

#: Lists of crowded cells up to this many rows are sent to every task; larger ones are joined by shuffling.
BROADCAST_CELLS = 100_000

ODD = np.array([pow(1000003, i + 1, 1 << 61) for i in range(8)], dtype=np.int64)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2 != 0)
    rest = x[odd] - point[odd]
    worst = np.abs(rest).argmax(axis=1)
    point[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of every row, and the nearest one of the other half of the lattice."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    nearer = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return np.where(nearer, whole, half), np.where(nearer, half, whole)


def cells(unit: np.ndarray, tables: int, scale: float, seed: int = 11) -> np.ndarray:
    """Cell numbers by vector, table and kind (own cell, neighbouring cell)."""
    draw = np.random.default_rng(seed)
    out = np.empty((len(unit), tables, 2), dtype=np.int64)
    for t in range(tables):
        directions = draw.standard_normal((unit.shape[1], 8))
        for kind, point in enumerate(lattice_points(unit @ directions * scale)):
            out[:, t, kind] = (point * 2).astype(np.int64) @ ODD * 64 + t
    return out


def vectors(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    return unit_rows(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def unit_rows(found: np.ndarray) -> np.ndarray:
    """The rows scaled to length one, in double precision."""
    found = found.astype(np.float64)
    found = found / np.abs(found).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def links_in_cell(rows: dict[str, np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with a link in a cell, how many vectors each is linked to, and an id that joins them.

    A pair that meets in several cells is counted in the first of them only.
    """
    unit, ids, home, own = rows["unit"], rows["id"], rows["home"], rows["own"]
    n, tables = len(ids), own.shape[1]
    group, counts = np.arange(n), np.zeros(n, dtype=np.int64)
    for start in range(0, n, 1024):
        stop = min(n, start + 1024)
        near = unit[start:stop] @ unit.T >= threshold
        near &= (home[start:stop, None] | home[None, :]) & (ids[start:stop, None] < ids[None, :])
        if rows["low"] != rows["high"]:
            near &= rows["part"][start:stop, None] != rows["part"][None, :]
        a, b = np.nonzero(near)
        if not len(a):
            continue
        a += start
        for i in np.unique(a):
            joined = np.unique(group[np.append(b[a == i], i)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
        met = np.stack([own[a, :, 0] == own[b, :, 0], own[a, :, 1] == own[b, :, 0],
                        own[a, :, 0] == own[b, :, 1]], axis=2).reshape(len(a), 3 * tables)
        here = 3 * rows["table"] + np.where(home[a] & home[b], 0, np.where(home[b], 1, 2))
        first = met.argmax(axis=1) == here
        counts += np.bincount(a[first], rows["copies"][b[first]], n).astype(np.int64)
        counts += np.bincount(b[first], rows["copies"][a[first]], n).astype(np.int64)
    linked = np.flatnonzero((group != np.arange(n)) | np.isin(np.arange(n), group[group != np.arange(n)]))
    return ids[linked], counts[linked], ids[group[linked]]


def near_groups(table: DataFrame, threshold: float = 0.9, tables: int = 8, scale: float = 0.7,
                cell_rows: int = 1000, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    `n_links` counts the other vectors with a cosine of at least `threshold`,
    `component_id` is the smallest id reachable over such links. Vectors that
    are null, empty, zero or not finite, and rows without an id, link with
    nothing. Only vectors of equal length are compared. Equal vectors are one
    node of the search. Cells of over `cell_rows` rows are dealt to several
    tasks, each with two parts of the cell, so no pair is left out.
    """
    single = table.schema[vector_column].dataType.simpleString() == "array<float>"
    kind, width = ("array<float>", np.float32) if single else ("array<double>", np.float64)
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"),
                        F.col(vector_column).cast(kind).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    vector = F.when(F.coalesce(usable, F.lit(False)), F.col("embedding"))
    rows = rows.select("vec_id", vector.alias("embedding"))
    nodes = cut_lineage(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")))

    def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths()
            for size in lengths.unique():
                part = batch.filter(pc.equal(lengths, size))
                unit = vectors(part.column("embedding"))
                yield part, np.full(len(part), size.as_py(), np.int32), cells(unit, tables, scale)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, size, found in by_length(batches):
            yield pa.record_batch([pa.array(found.ravel()), pa.array(np.repeat(size, 2 * tables))],
                                  names=["cell", "size"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, size, found in by_length(batches):
            # The upper halves of the cell numbers tell cells of one table apart.
            codes = pa.array([x.tobytes() for x in (found >> 32).astype(np.int32)], pa.binary())
            flat = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(width)
            coded = pa.array([x.tobytes() for x in flat.reshape(len(part), -1)], pa.binary())
            for t in range(tables):
                for kind in (0, 1):
                    yield pa.record_batch(
                        [pa.array(found[:, t, kind]), pa.repeat(kind == 0, len(part)),
                         part.column("node"), part.column("copies"), coded, codes,
                         pa.array(size), pa.repeat(pa.scalar(t, pa.int32()), len(part))],
                        names=["cell", "home", "node", "copies", "vector", "own", "size", "t"])

    large = cut_lineage(nodes.mapInArrow(count, "cell long, size int").groupBy("cell", "size").agg(
        F.count("*").alias("n")).where(F.col("n") > cell_rows))
    if large.count() <= BROADCAST_CELLS:
        large = F.broadcast(large)
    placed = nodes.mapInArrow(
        place, "cell long, home boolean, node long, copies long, vector binary, own binary, size int, t int")
    parts = F.coalesce(F.ceil(F.col("n") / cell_rows), F.lit(1)).cast("int")
    split = placed.join(large, ["cell", "size"], "left").withColumn(
        "part", F.pmod(F.xxhash64("node"), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).withColumns({
            "low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("n", "other")
    key = ["cell", "size", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
            keys = np.stack([table.column(c).to_numpy().astype(np.int64) for c in key], axis=1)
            bounds = [0, *(np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1).tolist(), len(keys)]
            out = []
            for a, b in zip(bounds, bounds[1:]):
                if b - a < 2:
                    continue
                cell = table.slice(a, b - a)
                rows = {name: cell.column(name).to_numpy() for name in ("home", "copies", "part")}
                rows |= {"id": cell.column("node").to_numpy(), "low": keys[a, 2], "high": keys[a, 3],
                         "table": cell.column("t")[0].as_py(),
                         "unit": unit_rows(np.frombuffer(b"".join(cell.column("vector").to_pylist()),
                                                         width).reshape(b - a, -1)),
                         "own": np.frombuffer(b"".join(cell.column("own").to_pylist()),
                                              np.int32).reshape(b - a, tables, 2)}
                out.append(links_in_cell(rows, threshold))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], names=["a", "n", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(c) for c in key]
            same = np.logical_and.reduce([c.to_numpy() == c[-1].as_py() for c in new])
            cut = int(same.argmax())  # rows are sorted: the last cell of the batch starts here
            if held and not all(c[0] == held[0].column(name)[0] for c, name in zip(new, key)):
                yield from groups(pa.Table.from_batches(held))
                held = []
            if cut:
                yield from groups(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from groups(pa.Table.from_batches(held))

    links = cut_lineage(split.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        compare, "a long, n long, b long"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    found = nodes.join(counts, "node", "left").join(connected_components(links), "node", "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = rows.where("embedding is not null").join(found, "embedding").select(
        "vec_id", "n_links", "component_id")
    alone = rows.where("embedding is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))

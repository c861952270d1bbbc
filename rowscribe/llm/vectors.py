"""Near duplicates among embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscribe.llm.components import components, saved

#: Blocks that a rotated vector is split into, at most.
BLOCKS = 8
#: Vectors that one task compares with as many others.
TILE = 65_536
#: Rows and columns of the products that are formed at once, few enough for a core's cache.
ROWS, COLUMNS = 256, 2048
#: Links that are held before they are counted.
PAIRS = 1 << 20


def _unit(rows: pa.Array) -> np.ndarray:
    """Vectors of equal length scaled to length 1, in double precision."""
    vectors = np.frombuffer(b"".join(rows.to_pylist()), np.float64).reshape(len(rows), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same each time; it spreads distances evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]


def _split(size: int) -> tuple[int, int]:
    """Width and number of the blocks of a vector with so many parts."""
    width = -(-size // BLOCKS)
    return width, -(-size // width)


def _cells(block: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, home) of each vector's own cell and of those that its range reaches on the left.

    Cells are strips along the block's first coordinate, twice as wide as the range.
    """
    own = np.floor(block[:, 0] / (2 * radius)).astype(np.int64)
    left = np.floor((block[:, 0] - radius) / (2 * radius)).astype(np.int64)
    over = np.flatnonzero(left < own)
    row = np.concatenate([np.arange(len(own)), over])
    return row, np.concatenate([own, left[over]]), np.arange(len(row)) < len(own)


def _join(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Group labels after the groups of each pair become one; a label is a member's place."""
    pairs = np.unique(labels[i] * len(labels) + labels[j])
    i, j = np.divmod(pairs, len(labels))
    while (apart := i != j).any():
        i, j = i[apart], j[apart]
        to = np.arange(len(labels))
        np.minimum.at(to, np.maximum(i, j), np.minimum(i, j))
        while (to != to[to]).any():
            to = to[to]
        labels, i, j = to[labels], to[i], to[j]
    return labels


def _links(
    a: np.ndarray, b: np.ndarray, block: int, least: float, same: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs with at least that cosine, of those whose first close block is this one."""
    size, blocks = _split(a.shape[1])
    budget = 2 * (1 - least) / blocks + 1e-9
    turn = _rotation(a.shape[1])
    ra, rb = a @ turn, b @ turn
    own = slice(block * size, (block + 1) * size)
    xa, xb = ra[:, own], rb[:, own]
    # With two more parts each, a product is half of what the distance leaves of the budget.
    one = lambda x: np.ones((len(x), 1))
    half = lambda x: (x**2).sum(1, keepdims=True) / 2
    left = np.hstack([xa, one(xa), budget / 2 + 1e-6 - half(xa)]).astype(np.float32)
    right = np.hstack([xb, -half(xb), one(xb)]).astype(np.float32).T.copy()
    found, held = [], 0
    for i, j in product(range(0, len(a), ROWS), range(0, len(b), COLUMNS)):
        if same and j + COLUMNS <= i:
            continue
        close = np.flatnonzero(left[i : i + ROWS] @ right[:, j : j + COLUMNS] >= 0)
        row, column = np.divmod(close, min(COLUMNS, len(b) - j))
        row, column = row + i, column + j
        if same:
            row, column = row[row < column], column[row < column]
        good = np.einsum("ij,ij->i", a[row], b[column]) >= least
        row, column = row[good], column[good]
        apart = (ra[row] - rb[column]) ** 2
        before = np.zeros(len(row), bool)
        for k in range(block):
            before |= apart[:, k * size : (k + 1) * size].sum(1) <= budget
        found.append((row[~before], column[~before]))
        held += len(row)
        if held >= PAIRS:
            yield tuple(map(np.concatenate, zip(*found, strict=True)))
            found, held = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*found, strict=True)))


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each vector.

    Vectors are linked if their cosine is ``least`` or more.  ``n_links`` counts
    the others that a vector is linked to, ``component_id`` is the smallest id
    that links reach, and ``kept`` marks the vector with that id.  Null, empty
    and zero vectors and those with null or non-finite parts have no links;
    vectors of different lengths aren't compared.

    Unit vectors with that cosine are at most a certain distance apart, and if
    they are split into blocks, the squared distance within some block is at
    most its equal share.  For each block, vectors meet in strips as wide as
    twice that range, and pairs within the range are verified in full.  A pair
    counts in its first close block only.  Equal vectors are compared once.
    """
    number = F.col(vector).cast("array<double>")
    usable = F.coalesce(
        F.size(number) > 0, F.lit(False)
    ) & F.coalesce(F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.when(usable, number).alias("v"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # equal directions of different lengths stay apart here and are linked like others
            packed = [None if v is None else (np.array(v) + 0.0).tobytes() for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())], ["vec_id", "v"])

    rows = rows.mapInArrow(pack, "vec_id long, v binary").withColumn("node", F.xxhash64("v"))
    rows = saved(rows)
    named = rows.where("v is not null").groupBy("node").agg(F.first("v").alias("v"), F.count("*").alias("n"), F.min("vec_id").alias("first"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("v").to_pylist()], np.int64)
            for size in np.unique(sizes):
                some = batch.take(pa.array(np.flatnonzero(sizes == size)))
                turned = _unit(some.column("v")) @ _rotation(size // 8)
                width, blocks = _split(turned.shape[1])
                for k in range(blocks):
                    row, cell, home = _cells(turned[:, k * width : (k + 1) * width], (2 * (1 - least) / blocks) ** 0.5 + 1e-9)
                    kept = some.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), size)), pa.array(np.full(len(row), k)), pa.array(cell), pa.array(home), *(kept.column(c) for c in ("node", "v", "n"))],
                        ["size", "block", "cell", "home", "node", "v", "n"],
                    )

    placed = named.select("node", "v", "n").mapInArrow(spread, "size long, block long, cell long, home boolean, node long, v binary, n long")
    # A full cell is cut into tiles, and each pair of tiles is a task of its own.
    cell = ["size", "block", "cell"]
    tiles = placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    each = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = placed.join(F.broadcast(tiles), cell).withColumn("tile", tile).withColumn("other", each)
    low, high = F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    dealt = dealt.select(*cell, low, high, "tile", "home", "node", "v", "n")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        low, high, block = (table.column(c)[0].as_py() for c in ("low", "high", "block"))
        tile, home = table.column("tile").to_numpy(), table.column("home").to_numpy()
        node, n = table.column("node").to_numpy(), table.column("n").to_numpy()
        unit = _unit(table.column("v").combine_chunks())
        links, group = np.zeros(len(node), np.int64), np.arange(len(node))
        if low == high:
            tasks = [(home, home, True), (home, ~home, False)]
        else:
            a, b = tile == low, tile == high
            tasks = [(a & home, b & home, False), (a & home, b & ~home, False), (a & ~home, b & home, False)]
        for left, right, same in tasks:
            left, right = np.flatnonzero(left), np.flatnonzero(right)
            if len(left) and len(right):
                for i, j in _links(unit[left], unit[right], block, least, same):
                    i, j = left[i], right[j]
                    links += np.bincount(i, n[j], len(node)).astype(np.int64) + np.bincount(j, n[i], len(node)).astype(np.int64)
                    group = _join(group, i, j)
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "root": node[group[some]], "links": links[some]})

    found = saved(dealt.groupBy(*cell, "low", "high").applyInArrow(compare, "node long, root long, links long"))
    roots = components(found.select("node", "root"))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = named.select("node", "n", "first").join(counted, "node", "left").join(roots, "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    least_id = known.groupBy("root").agg(F.min("first").alias("component"))
    known = known.join(least_id, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), "component")
    alone = F.col("v").isNull()
    out = rows.withColumn("node", F.when(~alone, F.col("node"))).join(known, "node", "left")
    component = F.when(alone, F.col("vec_id")).otherwise(F.col("component"))
    return out.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )

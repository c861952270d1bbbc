"""Whitening embedding vectors with exact integer statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscribe.llm.components import saved

#: Vectors whose cross-products are counted at once.
TILE = 8192
#: Parts of this size and more can't be held as integers in all steps.
MOST = 2.0**52
OUT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def cross_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in Python's integers, exact for any size; only the upper triangle is filled.

    Each column is shifted to start at 0 and sliced into planes of one bit per
    row, packed into words.  Rows that have bit p of one column and bit q of
    another add ``2**(p + q)`` to the columns' product, and an AND and a count
    of bits finds how many there are.  The shifts are put back in at the end.
    """
    n, width = rows.shape
    low = rows.min(0)
    shifted = (rows - low).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.packbits((shifted[:, None] >> np.arange(bits)[:, None] & 1).astype(np.uint8), axis=-1)
    planes = np.pad(planes, ((0, 0), (0, 0), (0, -planes.shape[-1] % 8))).view(np.uint64)
    weights = np.array([1 << q for q in range(bits)], object)
    product = np.zeros((width, width), object)
    for i in range(width):
        for p in range(bits):
            both = np.bitwise_count(planes[i, p] & planes[i:]).sum(-1, dtype=np.int64)
            product[i, i:] += (both.astype(object) @ weights) * (1 << p)
    total, low = shifted.astype(object).sum(1), low.astype(object)
    return np.triu(product + np.outer(low, total) + np.outer(total, low) + n * np.outer(low, low))


def _pack(whole: np.ndarray) -> list[bytes]:
    """Rows of integers as bytes, in the narrowest kind that holds each row; the first byte tells which."""
    most = np.abs(whole).max(1)
    kind = np.where(most < 1 << 15, 2, np.where(most < 1 << 31, 4, 8))
    out: list = [None] * len(whole)
    for k in np.unique(kind):
        for i, row in zip(np.flatnonzero(kind == k), whole[kind == k].astype(f"<i{k}"), strict=True):
            out[i] = bytes([k]) + row.tobytes()
    return out


def _unpack(packed: list[bytes], width: int) -> np.ndarray:
    rows = np.empty((len(packed), width), np.int64)
    kind = np.array([p[0] for p in packed], np.int64)
    for k in np.unique(kind):
        own = np.flatnonzero(kind == k)
        rows[own] = np.frombuffer(b"".join([packed[i][1:] for i in own]), f"<i{k}").reshape(-1, width)
    return rows


def _sums(rows: DataFrame, make) -> dict[tuple[int, int], object]:
    """Sums over all tasks of the entries (i, j, value) that ``make`` gives for a task's batches.

    There are as many as pairs of dimensions at most, whatever the number of rows.
    """
    return {(r.i, r.j): r.total for r in make(rows).groupBy("i", "j").agg(F.sum("value").alias("total")).collect()}


def whiten(
    vectors: DataFrame,
    components: int = 16,
    scale: float = 64,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Each vector on the principal components of all different ones, scaled to unit variance.

    Parts c are first made whole numbers x, ``floor(scale * c)``; adding a
    constant to all of them would change nothing here.  Means and covariances
    are over the different vectors of whole numbers, each once (``n``), and
    exact until the eigenvectors are found.  For every vector and
    component (numbered from 1, largest variance first) there is a row with

        deviation       sum over dimensions of (n * x - S) squared; S is the dimension's sum
        whitened        the centred vector along the component, in standard deviations
        explained       the component's share of the total variance
        identity_error  how far the whitened vectors' covariance is from the identity, measured on them

    Vectors that are null or empty or hold null or non-finite parts or parts
    beyond 2**52 after scaling have no rows.  Vectors of another length than
    most have none either.  Components without any variance are left out, so
    a table of equal vectors gives an empty result.
    """
    number = F.col(vector).cast("array<double>")
    usable = F.forall(number, lambda c: c.isNotNull() & (F.abs(c * scale) < MOST))  # not true of NaN, which is the largest
    rows = vectors.where(F.coalesce(usable & (F.size(number) > 0), F.lit(False)))
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), number.alias("v"))
    sizes = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], OUT)
    width = sizes.width

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.floor(batch.column("v").flatten().to_numpy() * scale).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(_pack(parts.reshape(-1, width)), pa.binary())], ["vec_id", "x"])

    rows = rows.where(F.size("v") == width).mapInArrow(whole, "vec_id long, x binary")
    fitted = saved(rows.select("x").distinct())

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, product = 0, np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            for start in range(0, len(batch), TILE):
                x = _unpack(batch.column("x").slice(start, TILE).to_pylist(), width)
                n, total, product = n + len(x), total + x.astype(object).sum(0), product + cross_products(x)
        if n:
            i, j = np.triu_indices(width)
            # row -1 holds the sums, and its first entry the count
            entries = [(-1, -1, n), *((-1, k, v) for k, v in enumerate(total)), *zip(i.tolist(), j.tolist(), product[i, j], strict=True)]
            columns = [pa.array(c, t) for c, t in zip(zip(*entries, strict=True), (pa.int32(), pa.int32(), pa.decimal128(38, 0)), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["i", "j", "value"])

    found = _sums(fitted, lambda df: df.mapInArrow(scatter, "i int, j int, value decimal(38,0)"))
    n, total = int(found[-1, -1]), [int(found[-1, k]) for k in range(width)]
    centred = np.array([[n * int(found[min(i, j), max(i, j)]) - total[i] * total[j] for j in range(width)] for i in range(width)], object)
    covariance = centred.astype(float) / float(n) ** 2
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1], axes[:, ::-1]
    count = int((variance[:components] > variance[0] * width * 1e-15).sum())
    explained, scaled = variance[:count] / np.trace(covariance), axes[:, :count] / np.sqrt(variance[:count])

    def project(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n times each row's distance from the mean, and the row along the components."""
        most = n * int(np.abs(x).max(initial=0)) + max(map(abs, total))
        away = x.astype(np.int64 if most < 1 << 62 else object) * n - np.array(total, np.int64 if most < 1 << 62 else object)
        return away, away.astype(float) / n @ scaled

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((count, count))
        for batch in batches:
            along = project(_unpack(batch.column("x").to_pylist(), width))[1]
            product += along.T @ along
        i, j = np.indices(product.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(product.ravel())], ["i", "j", "value"])

    if not count:
        return vectors.sparkSession.createDataFrame([], OUT)
    squares = _sums(fitted, lambda df: df.mapInArrow(measure, "i int, j int, value double"))
    error = max(abs(v / n - (i == j)) for (i, j), v in squares.items())

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away, along = project(_unpack(batch.column("x").to_pylist(), width))
            exact = away.dtype == object or int(np.abs(away).max(initial=0)) ** 2 * width >= 1 << 63
            deviation = ((away.astype(object) if exact else away) ** 2).sum(1)
            rows = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(rows), n)),
                    pa.array(deviation.tolist(), pa.decimal128(38, 0)).take(pa.array(rows)),
                    pa.array(along.ravel()),
                    pa.array(np.tile(explained, len(batch))),
                    pa.array(np.full(len(rows), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(spread, OUT)

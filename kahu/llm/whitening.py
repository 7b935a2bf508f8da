"""Whitened embeddings: uncorrelated components of variance one, the widest directions first.

1. One pass sums every dimension exactly, which gives the mean.
2. Each task reduces its centred rows to a triangular matrix, block by block, with a QR
   step. A tree of further QR steps joins these to one matrix R, so neither a task nor the
   driver ever holds more than a few matrices of the vectors' width. R has the covariance of
   all rows, but nothing was squared, so small variances stay accurate.
3. The driver takes the singular values and vectors of R (``kahu.llm.singular``).
4. A second pass projects every row; the covariance of the result is measured and reported.

Entries are put on a grid first: c becomes floor(1024 c) + 100000, an integer, so sums and
deviations are exact at any number of rows.

Edge cases: a vector that is null or empty, or that holds null, non-finite or astronomically
large entries (from 2^52 on the grid), is left out, and so is one whose length isn't the most
common. Directions without variance have no component, so a table of equal rows gives no
result. Rows that repeat an id are rows like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.llm.singular import singular_vectors
from kahu.llm.texts import pick, staged

GRID, ORIGIN = 1024, 100_000
LARGEST = 1 << 52
COMPONENTS = 8
#: Rows reduced at a time, and matrices joined at a time.
BLOCK, FAN_IN = 4096, 16
# Sums are kept in two halves, so no task's sum overflows.
HALF = 31

RESULT = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
WHITENED = "vec_id bigint, deviation decimal(38,0), whitened array<double>"


def on_grid(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable vectors, as integers."""
    scaled = F.transform("embedding", lambda c: c.cast("double") * GRID)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    rows = pick(embeddings, "vec_id", "embedding").filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID) + ORIGIN)
    return rows.filter(F.size("embedding") == (sizes["size"] if sizes else 0)).select("vec_id", x.alias("x"))


def blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few rows at a time with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, part.column(column).flatten().to_numpy().reshape(part.num_rows, -1)


class Mean:
    """The exact mean of every dimension: the next integer and what is missing to it, times ``n``."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
        self.rest = np.array([s - n * int(w) for s, w in zip(sums, self.whole, strict=True)], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int]:
        """Per row, the sum of (n x - S)^2 over the dimensions, S being the sums."""
        off, rest = x - self.whole, self.rest
        widest = int(np.abs(off).max(initial=0))
        if widest * max(widest, self.n) * x.shape[1] >= 1 << 62:
            off, rest = off.astype(object), rest.astype(object)
        squares, crossed = (off * off).sum(axis=1).tolist(), (off @ rest).tolist()
        constant = sum(int(r) ** 2 for r in self.rest)
        return [self.n**2 * s - 2 * self.n * c + constant for s, c in zip(squares, crossed, strict=True)]


def exact_mean(vectors: DataFrame) -> Mean | None:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, 0, 0
        for _, x in blocks(batches, 0):
            n, high, low = n + len(x), high + (x >> HALF).sum(axis=0), low + (x & ((1 << HALF) - 1)).sum(axis=0)
        if n:
            places = pa.array(range(len(high)), pa.int32())
            yield pa.RecordBatch.from_arrays([places, pa.array([n] * len(high), pa.int64()), pa.array(high), pa.array(low)], ["place", "n", "high", "low"])

    parts = vectors.select("x").mapInArrow(run, "place int, n bigint, high bigint, low bigint")
    wide = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")]
    # One row per dimension.
    totals = parts.groupBy("place").agg(*wide).orderBy("place").collect()
    return Mean(int(totals[0]["n"]), [(int(t["high"]) << HALF) + int(t["low"]) for t in totals]) if totals else None


def reduced(r: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
    """The triangular matrix of the rows seen so far and some more."""
    return np.linalg.qr(rows if r is None else np.vstack([r, rows]), mode="r")


def triangular(vectors: DataFrame, mean: Mean) -> np.ndarray:
    """R of the QR decomposition of all centred rows."""
    shared = vectors.sparkSession.sparkContext.broadcast(mean)
    schema, names = "place bigint, r binary", ["place", "r"]

    def matrix_row(place: int, r: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([place], pa.int64()), pa.array([r.tobytes()], pa.binary())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for _, x in blocks(batches, 0):
            r = reduced(r, shared.value.centred(x))
        if r is not None:
            yield matrix_row(TaskContext.get().partitionId(), r)

    width = len(mean.whole)

    def join(table: pa.Table) -> pa.Table:
        r = None
        for found in table.column("r"):
            r = reduced(r, np.frombuffer(found.as_buffer()).reshape(-1, width))
        return pa.Table.from_batches([matrix_row(table.column("place")[0].as_py() // FAN_IN, r)])

    parts = staged(vectors.select("x").mapInArrow(run, schema), "row-blocks")
    while parts.count() > 1:
        parts = staged(parts.groupBy(F.floor(F.col("place") / FAN_IN)).applyInArrow(join, schema), "row-blocks")
    r = np.frombuffer(parts.first()["r"]).reshape(-1, width)
    return np.vstack([r, np.zeros((width - len(r), width))])


def identity_error(whitened: DataFrame, count: int) -> float:
    """How far the components' covariance is from the identity, at most."""
    of = [F.col("whitened")[i] for i in range(count)]
    means = whitened.agg(*[F.avg(c) for c in of]).first()
    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    found = whitened.agg(*[F.avg((of[i] - means[i]) * (of[j] - means[j])) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, found, strict=True))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row per vector and component: its value, and figures on the component and the fit.

    ``deviation`` is the squared distance to the mean, exact, times the squared number of
    rows; ``explained`` is the component's share of the whole variance.
    """
    spark = embeddings.sparkSession
    vectors = on_grid(embeddings)
    mean = exact_mean(vectors)
    empty = spark.createDataFrame([], RESULT)
    if mean is None:
        return empty
    r = triangular(vectors, mean)
    squared, directions = singular_vectors(r, components)
    if not len(squared):
        return empty
    variances = squared / mean.n
    shared = spark.sparkContext.broadcast((mean, directions / np.sqrt(variances)[:, None]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, scaled = shared.value
        for part, x in blocks(batches, 1):
            values = pa.array(list(mean.centred(x) @ scaled.T), pa.list_(pa.float64()))
            deviations = pa.array(mean.deviations(x), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([part.column(0), deviations, values], ["vec_id", "deviation", "whitened"])

    whitened = staged(vectors.mapInArrow(run, WHITENED), "whitened")
    shares = F.array(*[F.lit(float(v)) for v in squared / (r * r).sum()])
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(mean.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(identity_error(whitened, len(squared))).alias("identity_error"),
    )

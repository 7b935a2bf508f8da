"""Near-duplicate embeddings by cosine similarity: an exact join over cells around centres.

1. Vectors are scaled to length one; equal ones become a single one that counts for
   all its copies.
2. Some of the vectors are centres, about an eighth of the square root of their number.
   A vector is at home in the cell of its nearest centre.
3. Two linked vectors from different cells lie on both sides of the plane halfway between
   the centres, and the nearer one is at most half their distance away from it. So each
   vector visits the cells whose plane is that near, and no link is lost.
4. Each cell compares its own vectors with its visitors, in single precision first. Pairs
   close to the threshold are compared again in double precision.
5. Links make groups. Of a block of comparisons only the number of links of each vector is
   kept, and as many links as hold its groups together, so the pairs of a large group are not
   written out.

Large cells are dealt into tiles, which meet all visitors each, so memory is bounded.

Edge cases: vectors that are null, zero or hold null or non-finite components link with
nothing, and so do vectors of different lengths. Rows that repeat an id are copies of
one another. A row without id has no group and is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.llm.texts import pick, staged
from kahu.operators.components import connected_components

SIMILAR = 0.95
#: Half the distance between two vectors of length one at the threshold.
REACH = math.sqrt(2 - 2 * SIMILAR) / 2 + 1e-9
#: Most vectors of a cell that are held at once, and visitors compared with them at once.
TILE = 8192
VISITORS = 1024
#: Single precision decides about pairs that are further from the threshold than this.
MARGIN = 1e-4

PLACED = "vec_id bigint, copies bigint, unit binary, home int, visits binary"
DEALT = f"place bigint, visitor boolean, {PLACED}"


def unit(vector: pa.Scalar) -> bytes | None:
    """The vector scaled to length one as doubles, or None where it has no direction."""
    if vector.values is None:
        return None
    x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
    largest = np.abs(x).max(initial=0.0)
    if not 0 < largest < np.inf:
        return None
    x = x / largest
    return (x / np.sqrt(x @ x) + 0.0).tobytes()


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit), null where a vector links with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = pa.array([unit(v) for v in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), units], names=["vec_id", "unit"])

    return pick(vectors, "vec_id", "embedding").select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").mapInArrow(run, "vec_id bigint, unit binary")


def matrix(units: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return np.frombuffer(b"".join(units.to_pylist())).reshape(len(units), -1)


def centres(vectors: DataFrame) -> list[bytes]:
    """The vectors that cells form around: some of any length, and one of each."""
    wanted = math.ceil(math.sqrt(vectors.count()) / 8)
    some = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("unit")
    each = vectors.groupBy(F.octet_length("unit")).agg(F.min("unit").alias("unit")).select("unit")
    return sorted({bytes(r[0]) for r in some.unionByName(each).collect()})


def placed(vectors: DataFrame, around: list[bytes]) -> DataFrame:
    """``vectors`` with the cell that each is at home in, and a bit for each cell that it visits, its own included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = {size: np.array([i for i, c in enumerate(around) if len(c) == size]) for size in {len(c) for c in around}}
        middles = {size: np.frombuffer(b"".join(around[i] for i in own)).reshape(len(own), -1) for size, own in cells.items()}
        apart = {size: np.sqrt(np.maximum(2 - 2 * m @ m.T, 0)) for size, m in middles.items()}
        for batch in batches:
            sizes = np.array([len(u.as_buffer()) for u in batch.column("unit")])
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                near = matrix(rows.column("unit")) @ middles[size].T
                best = near.argmax(1)
                visits = np.zeros((len(rows), len(around)), bool)
                visits[:, cells[size]] = near.max(1)[:, None] - near <= REACH * apart[size][best] + 1e-9
                bits = pa.array([row.tobytes() for row in np.packbits(visits, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells[size][best].astype(np.int32)), bits], names=[*rows.schema.names, "home", "visits"])

    return staged(vectors.select("vec_id", "copies", "unit").mapInArrow(run, PLACED), "placed-vectors")


def dealt(vectors: DataFrame, tiles: np.ndarray) -> DataFrame:
    """Each vector once in a tile of its own cell, and as a visitor in all tiles of the cells that it visits."""
    first = np.append(0, np.cumsum(tiles))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), VISITORS):
                batch = whole.slice(start, VISITORS)
                home = batch.column("home").to_numpy()
                own = first[home] + batch.column("vec_id").to_numpy() % tiles[home]
                row, cell = np.nonzero(unpacked(batch.column("visits"), len(tiles)))
                row, cell = np.repeat(row, tiles[cell]), np.repeat(cell, tiles[cell])
                # Repeated cells count up through their tiles.
                change = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (cell[1:] != cell[:-1])))
                nth = np.arange(len(row)) - np.repeat(change, np.diff(np.append(change, len(row))))
                for place, visitor, rows in ((own, False, batch), (first[cell] + nth, True, batch.take(pa.array(row)))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place.astype(np.int64)), pa.array(np.full(len(rows), visitor)), *rows.columns],
                        names=["place", "visitor", *rows.schema.names],
                    )

    # Several times as many partitions as tiles, so few tasks get more than one.
    return vectors.mapInArrow(run, DEALT).repartition(max(1, 4 * int(first[-1])), "place").sortWithinPartitions("place", "visitor")


def unpacked(bits: pa.Array, cells: int) -> np.ndarray:
    """The cells that each vector visits, as a table of booleans."""
    packed = np.frombuffer(b"".join(bits.to_pylist()), np.uint8).reshape(len(bits), -1)
    return np.unpackbits(packed, axis=1, count=cells).astype(bool)


def linked_pairs(x: np.ndarray, y: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Which rows of ``x`` and ``y`` are linked; ``near`` are their products in single precision."""
    linked = near >= SIMILAR
    doubtful = np.abs(near - np.float32(SIMILAR)) <= MARGIN
    rows = np.flatnonzero(doubtful.any(1))
    if len(rows):
        columns = np.flatnonzero(doubtful[rows].any(0))
        linked[np.ix_(rows, columns)] = x[rows] @ y[columns].T >= SIMILAR
    return linked


def smallest_reached(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ids ``a`` of the rows and ``b`` of the columns, the smallest id that links lead to."""
    none = np.iinfo(np.int64).max
    while True:
        lower_b = np.minimum(b, np.where(linked, a[:, None], none).min(0))
        lower_a = np.minimum(a, np.where(linked, lower_b[None, :], none).min(1))
        if (lower_a == a).all() and (lower_b == b).all():
            return a, b
        a, b = lower_a, lower_b


def compared(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    """Links between the vectors of each tile and its visitors: (vec_id, other, links).

    ``links`` add up to a vector's number of links, and (vec_id, other) hold groups together.
    """
    place, own = None, []
    for batch in batches:
        places, visitor = batch.column("place").to_numpy(), batch.column("visitor").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((places[1:] != places[:-1]) | (visitor[1:] != visitor[:-1])) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            rows = batch.slice(start, stop - start)
            if not visitor[start]:
                own = [*own, rows] if place == places[start] else [rows]
                place, tile = places[start], None
                continue
            if place != places[start]:
                continue
            if tile is None:
                held = pa.Table.from_batches(own).combine_chunks().to_batches()[0]
                y = matrix(held.column("unit"))
                tile = y, y.astype(np.float32), held.column("vec_id").to_numpy(), held.column("copies").to_numpy(), unpacked(held.column("visits"), cells)
            for i in range(0, len(rows), VISITORS):
                yield from links_of(rows.slice(i, VISITORS), *tile)


def links_of(rows: pa.RecordBatch, y: np.ndarray, single: np.ndarray, ids: np.ndarray, copies: np.ndarray, visits: np.ndarray) -> Iterator[pa.RecordBatch]:
    x, visitors = matrix(rows.column("unit")), rows.column("vec_id").to_numpy()
    near = x.astype(np.float32) @ single.T
    if near.max() < SIMILAR - MARGIN:
        return
    some = np.flatnonzero(near.max(1) >= SIMILAR - MARGIN)
    columns = np.flatnonzero(near[some].max(0) >= SIMILAR - MARGIN)
    a, b = visitors[some], ids[columns]
    linked = linked_pairs(x[some], y[columns], near[np.ix_(some, columns)]) & (a[:, None] != b[None, :])
    if not linked.any():
        return
    # A vector that visits the other's cell has the link counted there.
    only_here = linked & ~visits[columns][:, rows.column("home").to_numpy()[some]].T
    links = np.append(linked.astype(float) @ copies[columns], rows.column("copies").to_numpy()[some] @ only_here.astype(float))
    first = np.append(*smallest_reached(linked, a, b))
    yield pa.RecordBatch.from_arrays([pa.array(np.append(a, b)), pa.array(first), pa.array(links.astype(np.int64))], names=["vec_id", "other", "links"])


def count_links(vectors: DataFrame) -> DataFrame:
    """(vec_id, component, links) of every vector with a link to a different one."""
    around = centres(vectors)
    own = placed(vectors, around)
    tiles = np.ones(len(around), np.int64)
    for cell, n in own.groupBy("home").count().collect():
        tiles[cell] = math.ceil(n / TILE)
    found = dealt(own, tiles).mapInArrow(lambda batches: compared(batches, len(around)), "vec_id bigint, other bigint, links bigint")
    found = staged(found, "vector-links")
    groups = connected_components(found.select("vec_id", "other")).toDF("vec_id", "component")
    return groups.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id")


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Per vector: how many others it links with, its group, and whether it is the one to keep."""
    units = staged(unit_vectors(embeddings), "unit-vectors")
    usable = units.filter(F.col("vec_id").isNotNull() & F.col("unit").isNotNull())
    same = usable.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    # An id that comes with several vectors stands for one of them.
    distinct = same.groupBy("vec_id").agg(F.min("unit").alias("unit"), F.sum("copies").alias("copies"))
    counted = count_links(staged(distinct, "distinct-vectors"))
    first = same.select("unit", F.col("vec_id").alias("first"), "copies")
    standing = first.join(counted, first["first"] == counted["vec_id"], "left").select(
        "unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "first").alias("component")
    )
    found = units.join(standing, "unit", "left")
    component = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )

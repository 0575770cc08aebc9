"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A node parts its vectors by their distance from one of them. By the triangle
inequality a query can skip a side that is certain to be farther away than the
neighbours found so far. ``factor`` relaxes "certain": below one, a side is
skipped when it could only improve the result by little; one makes the search exact.

Shards are cut the same way, by a tree over a sample. The neighbours that a query
has in the sample limit how far its true ones can be, and so the shards it is sent to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linger.llm.tables import written
from linger.sources.tables import read_table

SHARD_ROWS = 25_000
LEAF = 64

# About so many vectors are sampled, whatever the size of the table, and a cell holds at least so many of them.
SAMPLE = 8_192
CELL_SAMPLE = 8

# Distances are compared with this much slack, as they are rounded.
ROUNDING = 1e-9


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and ``b``."""
    return np.sqrt(np.stack([((b - row) ** 2).sum(1) for row in a])) if len(a) else np.empty((0, len(b)))


class VantagePointTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.squares = (vectors**2).sum(1)
        self.root = self._grown(np.argsort(ids, kind="stable"))

    def _grown(self, rows: np.ndarray):
        """A leaf's rows, or (vantage point, [(nearest, farthest, child), ...])."""
        if len(rows) <= LEAF:
            return rows
        # The row farthest from an arbitrary one lies at the edge, which parts best.
        start = distances(self.vectors[rows[:1]], self.vectors[rows])[0]
        vantage = self.vectors[rows[int(start.argmax())]]
        apart = distances(vantage[None], self.vectors[rows])[0]
        order = np.argsort(apart, kind="stable")
        sides = np.array_split(order, 2)
        return vantage, [(apart[s[0]], apart[s[-1]], self._grown(rows[s])) for s in sides]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of each query's ``k`` nearest other vectors, nearest first; infinite where there are fewer."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        home = np.full(len(queries), -1)
        squares = (queries**2).sum(1)

        def compare(leaf: np.ndarray, active: np.ndarray) -> None:
            # A matrix product rules out most pairs; the others get their exact distance.
            both = squares[active][:, None] + self.squares[leaf]
            too_far = both - 2 * queries[active] @ self.vectors[leaf].T > best[active, -1:] ** 2 + both * ROUNDING
            possible = ~too_far & (ids[active][:, None] != self.ids[leaf])
            rows, columns = np.nonzero(possible)
            apart = np.full(possible.shape, np.inf)
            apart[rows, columns] = np.sqrt(((self.vectors[leaf[columns]] - queries[active[rows]]) ** 2).sum(1))
            better = possible.any(1)
            active, apart = active[better], apart[better]
            both = np.concatenate([best[active], apart], axis=1)
            names = np.concatenate([found[active], np.broadcast_to(self.ids[leaf], apart.shape)], axis=1)
            order = np.lexsort((names, both), axis=-1)[:, :k]
            best[active], found[active] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)

        def visit(node, active: np.ndarray, homing: bool) -> None:
            """Lead every query to its own leaf, or past all others that may improve its result."""
            if isinstance(node, np.ndarray):
                active = active[home[active] != node[0]]
                if homing:
                    home[active] = node[0]
                if len(active):
                    compare(node, active)
                return
            vantage, sides = node
            apart = distances(vantage[None], queries[active])[0]
            bounds = [np.maximum(np.maximum(apart - far, near - apart), 0) for near, far, _ in sides]
            for side, (_, _, child) in enumerate(sides):
                if homing:
                    open_ = (bounds[1] < bounds[0]) == bool(side)
                else:
                    open_ = bounds[side] <= factor * best[active, -1] * (1 + ROUNDING) + ROUNDING
                if open_.any():
                    visit(child, active[open_], homing)

        if len(self.ids) and len(queries):
            for homing in (True, False):
                visit(self.root, np.arange(len(queries)), homing)
        return best, found


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class Cells:
    """Space parted into numbered cells that hold about equally many of the sampled vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int, first: int):
        self.sampled = VantagePointTree(ids, vectors)
        self.next = first
        self.root = self._parted(vectors, count)

    def _parted(self, vectors: np.ndarray, count: int):
        """A cell's number, or (vantage point, radius, cells inside, cells outside)."""
        if count > 1:
            start = distances(vectors[:1], vectors)[0]
            vantage = vectors[int(start.argmax())]
            apart = distances(vantage[None], vectors)[0]
            radius = np.sort(apart)[len(apart) * (count // 2) // count - 1]
            inside = apart <= radius
            if not inside.all():
                return vantage, radius, self._parted(vectors[inside], count // 2), self._parted(vectors[~inside], count - count // 2)
        self.next += 1
        return self.next - 1

    def holding(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        rows, cells = self._reached(vectors, None)
        return cells[np.argsort(rows)]

    def near(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """(row of the query, cell) for all cells that may hold one of its ``k`` nearest vectors."""
        farthest = self.sampled.search(ids, queries, k, factor)[0][:, -1]
        return self._reached(queries, factor * farthest)

    def _reached(self, points: np.ndarray, reach: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        rows, cells = [], []

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, int):
                rows.append(active)
                cells.append(np.full(len(active), node))
                return
            vantage, radius, inside, outside = node
            apart = distances(vantage[None], points[active])[0]
            if reach is None:
                visit(inside, active[apart <= radius])
                visit(outside, active[apart > radius])
            else:
                slack = reach[active] + ROUNDING * (1 + apart + radius)
                visit(inside, active[apart - radius <= slack])
                visit(outside, active[radius - apart <= slack])

        visit(self.root, np.arange(len(points)))
        return np.concatenate(rows), np.concatenate(cells)


def _matrix(vectors: pa.Array, rows: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _runs(batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The stretches of a sorted batch whose rows agree in the named columns."""
    keys = np.stack([batch[name].to_numpy(zero_copy_only=False) for name in names], axis=1)
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)][: len(keys)])
    for start, end in zip(starts, np.r_[starts[1:], len(keys)]):
        yield tuple(keys[start].tolist()), batch.slice(start, end - start)


def sampled_cells(vectors: DataFrame) -> dict[int, Cells]:
    """For each length of vectors found in a sample of bounded size, the cells that part them."""
    rows = vectors.count()
    share = F.lit(int(min(1.0, SAMPLE / max(rows, 1)) * 2**32))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(2**32)) < share).dropDuplicates(["vec_id"]).orderBy("dims", "vec_id").toArrow()
    cells, first = {}, 0
    for batch in sample.combine_chunks().to_batches():
        for (dims,), own in _runs(batch, ["dims"]):
            wanted = math.ceil(rows * own.num_rows / sample.num_rows / SHARD_ROWS)
            count = max(1, min(wanted, own.num_rows // CELL_SAMPLE))
            cells[dims] = Cells(own["vec_id"].to_numpy(), _matrix(own["embedding"], own.num_rows), count, first)
            first = cells[dims].next
    return cells


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors at the smallest Euclidean distance from each query.

    Both tables have ``vec_id`` and ``embedding``. A query is not its own
    neighbour. Ties go to the smaller id. Vectors that are null, empty, zero or
    hold a null or non-finite component take no part, nor do rows without an id;
    vectors are compared with those of equal length. Equal rows are one.

    Every vector moves once, to the shard of its cell; cells with more than
    ``SHARD_ROWS`` vectors have several shards. A shard's tree is built once, and
    the queries sent there pass through it in batches.
    """
    clean = lambda df: (
        df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
        .withColumn("dims", F.size("embedding"))
    )
    vectors, queries = clean(vectors), clean(queries)
    cells = sampled_cells(vectors)

    def placed(asked: bool):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (dims,), own in _runs(batch, ["dims"]):
                    if dims not in cells:
                        # Lengths too rare for the sample share a cell.
                        rows, cell = np.arange(own.num_rows), np.full(own.num_rows, -1)
                    elif asked:
                        rows, cell = cells[dims].near(own["vec_id"].to_numpy(), _matrix(own["embedding"], own.num_rows), k, factor)
                    else:
                        rows, cell = np.arange(own.num_rows), cells[dims].holding(_matrix(own["embedding"], own.num_rows))
                    # A query may go to many cells, so its copies leave in blocks.
                    for at in range(0, len(rows), SAMPLE):
                        block = own.take(pa.array(rows[at : at + SAMPLE]))
                        yield pa.RecordBatch.from_arrays([*block.columns, pa.array(cell[at : at + SAMPLE], pa.int32())], [*block.schema.names, "cell"])

        return place

    schema = "vec_id long, embedding array<double>, dims int, cell int"
    stored = written(spark, vectors.mapInArrow(placed(False), schema), "vector-cells")
    # One row for each cell, and there are fewer cells than sampled vectors.
    sizes = F.broadcast(stored.groupBy("cell").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("parts")))
    own = stored.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    asked = queries.mapInArrow(placed(True), schema).join(sizes, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keys = ["cell", "part", "dims"]
    both = own.withColumn("asked", F.lit(0)).unionByName(asked.withColumn("asked", F.lit(1))).drop("parts")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's vectors come first, then its queries."""
        shard, gathered, tree = None, [], None
        for batch in batches:
            for (*key, is_query), rows in _runs(batch, [*keys, "asked"]):
                if key != shard:
                    shard, gathered, tree = key, [], None
                ids, points = rows["vec_id"].to_numpy(), _matrix(rows["embedding"], rows.num_rows)
                if not is_query:
                    gathered.append((ids, points))
                elif gathered or tree:
                    if tree is None:
                        tree = VantagePointTree(*_distinct(*map(np.concatenate, zip(*gathered))))
                        gathered = []
                    apart, found = tree.search(ids, points, k, factor)
                    there = np.isfinite(apart)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, there.sum(1))), pa.array(found[there]), pa.array(apart[there])], ["query_id", "vec_id", "score"]
                    )

    shards = both.repartition(*keys[:2]).sortWithinPartitions(*keys, "asked")
    found = shards.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows without those that repeat both id and vector."""
    order = np.lexsort((*vectors.T, ids)) if len(np.unique(ids)) < len(ids) else np.arange(len(ids))
    ids, vectors = ids[order], vectors[order]
    new = np.r_[True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(1)]
    return ids[new], vectors[new]


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours, among all stored embeddings, of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(spark, vectors, vectors.where("vec_id % 100 = 0"))

"""Nearest neighbours of vectors by inner product, through an inverted multi-index.

Each vector is cut into two halves, and each half is assigned to the nearest
of its own set of centroids.  A pair of centroids is a cell that lists its
vectors.  A query visits cells by the summed distance of its halves from the
two centroids, which a heap yields in order, until the visited cells hold
enough vectors.  Those are ranked by their exact inner products.

How many vectors are enough depends on the data.  It is measured: for a bounded
sample of queries the true neighbours are found among all vectors, and the
number that would have reached the wanted share of them holds for every query.

To turn the largest inner product into the smallest distance, every vector
gets one more component that brings all of them to the same length; queries
have a zero there.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import read_table, saved
from wardflow.session import work_dir

# Vectors per cell to aim at, and centroids per half at most.
CELL_VECTORS, MOST_CENTROIDS = 50, 512
# Bounds on what the index is fitted on: vectors per centroid, and queries with known neighbours.
TRAINING_VECTORS, TRAINING_QUERIES = 64, 200
# Cells lie together in blocks of about this many components.
BLOCK_NUMBERS = 1 << 20


def k_means(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the rows; the first ones are spread over the rows in order."""
    centres = rows[np.linspace(0, len(rows) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = nearest_centre(rows, centres)
        size = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the rows' own lengths."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([distances(rows[i:i + 8192], centres).argmin(axis=1) for i in range(0, len(rows), 8192)] or [np.zeros(0, int)])


class MultiIndex:
    """Two sets of centroids and the number of vectors in each pair of them."""

    def __init__(self, sample: np.ndarray, longest: float, k: int):
        self.longest, self.half = longest, sample.shape[1] // 2
        whole = self.levelled(sample)
        self.first, self.second = k_means(whole[:, :self.half], k), k_means(whole[:, self.half:], k)
        self.size = np.zeros(k * k, np.int64)

    def levelled(self, vectors: np.ndarray) -> np.ndarray:
        """With the component that gives all vectors the length of the longest."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        whole = self.levelled(vectors)
        return nearest_centre(whole[:, :self.half], self.first) * len(self.second) + nearest_centre(whole[:, self.half:], self.second)

    def order(self, query: np.ndarray) -> Iterator[int]:
        """All cells, nearest first."""
        one, two = distances(query[None, :self.half], self.first)[0], distances(np.append(query[self.half:], 0)[None], self.second)[0]
        rows, columns = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
        one, two, width = one[rows].tolist(), two[columns].tolist(), len(columns)
        rows, columns = (rows * width).tolist(), columns.tolist()
        # Row i's next column enters the heap when its last one leaves, row i + 1 when row i's first one leaves.
        heap = [(one[0] + two[0], 0, 0)]
        while heap:
            _, i, j = heap[0]
            yield rows[i] + columns[j]
            if j + 1 < width:
                heapq.heapreplace(heap, (one[i] + two[j + 1], i, j + 1))
            else:
                heapq.heappop(heap)
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (one[i + 1] + two[0], i + 1, 0))

    def visited(self, query: np.ndarray, enough: int) -> np.ndarray:
        """The nearest cells that hold `enough` vectors together; empty ones are left out."""
        out, seen, size = [], 0, self.size
        for cell in self.order(query):
            if n := int(size[cell]):
                out.append(cell)
                seen += n
                if seen >= enough:
                    break
        return np.array(out, np.int64)


def matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def best(queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray | None, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of the k largest inner products of each query, ties by position."""
    rough = queries @ vectors.T
    if allowed is not None:
        rough[~allowed] = -np.inf
    if k < rough.shape[1]:
        bound = np.partition(rough, -k, axis=1)[:, -k]
        # Products of a matrix are rounded differently from place to place, so near ones are all looked at.
        chosen = rough >= (bound - 1e-9 * np.maximum(1, np.abs(bound)))[:, None]
    else:
        chosen = np.ones_like(rough, bool)
    q, v = np.nonzero(chosen & np.isfinite(rough))
    score = np.concatenate([(queries[q[i:i + 65536]] * vectors[v[i:i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536)] or [np.zeros(0)])
    order = np.lexsort((v, -score, q))
    q, v, score = q[order], v[order], score[order]
    begins = np.searchsorted(q, np.arange(len(queries)))
    kept = np.arange(len(q)) - begins[q] < k
    return q[kept], v[kept], score[kept]


def usable(spark: SparkSession, vectors: DataFrame, key: str, vector: str, folder: str) -> DataFrame:
    """Numbered rows with a vector of finite numbers, not all zero, and of the commonest length."""
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    rows = saved(spark, rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)), folder, "vectors")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths["n"] if lengths else 0))


def nearest_vectors(
    spark: SparkSession, vectors: DataFrame, is_query: Column, folder: str,
    key: str = "vec_id", vector: str = "embedding", k: int = 20, recall: float = 0.95,
) -> DataFrame:
    """Columns query_id, rank, vec_id and score: the k nearest vectors found for every row for which `is_query` holds.

    `is_query` is a condition on the column vec_id.  A row is never its own
    neighbour; other rows with the same id or vector are.  Null and zero
    vectors, such with null or non-finite components and such of another
    length than most take no part.  A null id comes last among ties.  Equal
    vectors are indexed and searched once, however many rows hold them.  At
    least the share `recall` of the true neighbours is found on the queries
    that the search is measured on.
    """
    rows = usable(spark, vectors, key, vector, folder)
    about = rows.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))).alias("most")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not about["n"]:
        return spark.createDataFrame([], schema)
    centroids = max(1, min(MOST_CENTROIDS, math.isqrt(about["n"] // CELL_VECTORS)))
    some = rows.orderBy(F.xxhash64("row")).limit(centroids * TRAINING_VECTORS).select("vector").toArrow()
    index = MultiIndex(matrix(some.column("vector").combine_chunks()), math.sqrt(about["most"]), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("vector"))
            same = [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in values + 0.0]
            yield batch.append_column("same", pa.array(same, pa.binary())).append_column("cell", pa.array(index.cells(values)))

    kind = rows.schema["vector"].dataType.simpleString()
    placed = saved(spark, rows.mapInArrow(assign, f"row long, vec_id long, vector {kind}, same binary, cell long"), folder, "placed")
    # Of equal vectors only the first k + 1 rows can be among the nearest k of anything.
    first = F.row_number().over(Window.partitionBy("same").orderBy(F.col("vec_id").asc_nulls_last(), "row"))
    members = F.array_sort(F.collect_list(F.struct("place", "vec_id", "row"))).alias("members")
    entries = placed.withColumn("place", first).where(F.col("place") <= k + 1).groupBy("same")
    entries = saved(spark, entries.agg(F.min_by("vector", "place").alias("vector"), F.first("cell").alias("cell"), members), folder, "entries")
    for cell, n in entries.groupBy("cell").count().toLocalIterator():
        index.size[cell] = n

    asked = placed.where(is_query).select("same", F.col("vec_id").alias("query_id"), F.col("row").alias("own"), "vector")
    asked = saved(spark, asked, folder, "asked")
    queries = saved(spark, asked.groupBy("same").agg(F.first("vector").alias("vector")), folder, "queries")
    enough = visits_needed(index, queries, entries, k, recall)

    # Neighbouring cells share a block; a cell of many vectors is spread over several.
    width = index.half * 2
    blocks = np.concatenate([[0], np.cumsum(index.size * width)]) // BLOCK_NUMBERS
    begin, end = blocks[:-1], np.maximum(blocks[:-1], (np.cumsum(index.size * width) - 1) // BLOCK_NUMBERS)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            salt = np.array([int.from_bytes(s[:4], "little") for s in batch.column("same").to_pylist()], np.int64)
            block = begin[cell] + salt % (end[cell] - begin[cell] + 1)
            cells = pa.ListArray.from_arrays(pa.array(np.arange(len(cell) + 1), pa.int32()), pa.array(cell.astype(np.int32)))
            yield block_rows(block, np.arange(len(cell)), batch, False, cells, batch.column("members"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batches:
            for at in range(0, some.num_rows, 1000):
                batch = some.slice(at, 1000)
                owner, block, cells = [], [], []
                for i, query in enumerate(matrix(batch.column("vector"))):
                    cell = np.sort(index.visited(query, enough))
                    more = end[cell] - begin[cell] + 1
                    where = np.repeat(begin[cell], more) + np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
                    cell = np.repeat(cell, more)
                    order = np.argsort(where, kind="stable")
                    edges = np.flatnonzero(np.diff(where[order])) + 1
                    cells += np.split(cell[order], edges)
                    block.append(where[order][np.r_[0, edges]])
                    owner += [i] * (len(edges) + 1)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(c) for c in cells])], pa.int32()), pa.array(np.concatenate(cells).astype(np.int32)))
                yield block_rows(np.concatenate(block), np.array(owner), batch, True, lists, pa.nulls(len(owner), pa_members))

    pa_members = pa.list_(pa.struct([("place", pa.int32()), ("vec_id", pa.int64()), ("row", pa.int64())]))
    members_type = "array<struct<place:int,vec_id:bigint,row:bigint>>"
    sides = f"block long, asks boolean, same binary, vector {kind}, cells array<int>, members {members_type}"
    both = entries.mapInArrow(spread, sides).union(queries.mapInArrow(ask, sides))
    both = both.repartition(int(end.max()) + 1, "block").sortWithinPartitions("block", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries of a block come first and are kept, then queries stream past them."""
        block, parts, vectors = None, [], None
        for batch in batches:
            where, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((where[1:] != where[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip(np.r_[0, edges], np.r_[edges, len(where)], strict=True):
                if b == a:
                    continue
                if where[a] != block:
                    block, parts, vectors = where[a], [], None
                part = batch.slice(a, b - a)
                if not asks[a]:
                    parts.append(part)
                    continue
                if not parts:
                    continue  # a block that the hashes of a large cell left empty
                if vectors is None:
                    held = pa.Table.from_batches(parts).combine_chunks()
                    vectors, cell = matrix(held.column("vector").combine_chunks()), held.column("cells").combine_chunks().flatten().to_numpy()
                    order = np.lexsort([held.column("same").combine_chunks().dictionary_encode().indices.to_numpy(), first_ids(held.column("members").combine_chunks())])
                    vectors, cell, members = vectors[order], cell[order], held.column("members").combine_chunks().take(pa.array(order))
                step = max(1, (4 << 20) // len(vectors))
                for at in range(0, part.num_rows, step):
                    few = part.slice(at, step)
                    wanted = np.zeros((few.num_rows, len(index.size)), bool)
                    lists = few.column("cells")
                    wanted[np.repeat(np.arange(few.num_rows), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = True
                    q, v, score = best(matrix(few.column("vector")), vectors, wanted[:, cell], k + 1)
                    yield pa.RecordBatch.from_arrays([few.column("same").take(pa.array(q)), pa.array(score), members.take(pa.array(v))], names=["same", "score", "members"])

    hits = both.mapInArrow(search, f"same binary, score double, members {members_type}")
    hits = hits.select("same", "score", F.explode("members").alias("m")).select("same", "score", "m.vec_id", "m.row")
    nearest = Window.partitionBy("same").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last(), "row")
    hits = hits.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    hits = hits.groupBy("same").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "row", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["row"] != F.col("own")), 1, k)
    ranked = asked.join(hits, "same").select("query_id", F.posexplode(others).alias("at", "x"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "x.vec_id", "x.score")


def block_rows(block: np.ndarray, owner: np.ndarray, batch: pa.RecordBatch, asks: bool, cells: pa.Array, members: pa.Array) -> pa.RecordBatch:
    of = pa.array(owner)
    return pa.RecordBatch.from_arrays(
        [pa.array(block.astype(np.int64)), pa.array(np.full(len(block), asks)), batch.column("same").take(of), batch.column("vector").take(of), cells, members],
        names=["block", "asks", "same", "vector", "cells", "members"])


def first_ids(members: pa.ListArray) -> np.ndarray:
    """The smallest id of each list of members; null ids come last."""
    ids = members.flatten().field("vec_id").fill_null(2**63 - 1).to_numpy()
    return ids[members.offsets.to_numpy()[:-1] - members.offsets[0].as_py()]


def visits_needed(index: MultiIndex, queries: DataFrame, entries: DataFrame, k: int, recall: float) -> int:
    """How many vectors a search has to visit to find the share `recall` of the true neighbours of a sample of queries."""
    sample = matrix(queries.orderBy(F.xxhash64("same")).limit(TRAINING_QUERIES).select("vector").toArrow().column("vector").combine_chunks())
    if not len(sample):
        return 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q, v, score = best(sample, matrix(batch.column("vector")), None, k + 1)
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(score), batch.column("cell").take(pa.array(v))], names=["q", "score", "cell"])

    true = entries.select("vector", "cell").mapInArrow(compare, "q long, score double, cell long")
    place = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score")))
    needed = []
    near: dict[int, list[int]] = {}
    for q, cell in true.withColumn("place", place).where(F.col("place") <= k + 1).select("q", "cell").toLocalIterator():
        near.setdefault(q, []).append(cell)
    for q, cells in near.items():
        order = np.fromiter(index.order(sample[q]), np.int64, len(index.size))
        seen = np.zeros(len(order), np.int64)
        seen[order] = np.cumsum(index.size[order])
        needed.append(seen[cells])
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark, read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, work_dir(spark, "nearest"))

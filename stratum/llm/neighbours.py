"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

The trees are fitted on a bounded sample and index every vector.  A query walks all trees
through one priority queue, always opening the branch it misses by the least, until it has
seen enough leaves; the vectors in those leaves are scored exactly.  Vectors get one more
coordinate that makes them equally long, so the largest inner product is the nearest point.

Equal vectors are indexed once, with the smallest ids that can appear in a result, so a
vector that fills a third of the table costs no more than any other; leaves that hold many
distinct vectors are scored in parts.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import read_table, stored


class Forest:
    """Random-projection trees over unit-length augmented vectors; leaves are numbered across all trees."""

    def __init__(self, sample: np.ndarray, trees: int, leaf: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest = float(np.linalg.norm(sample, axis=1).max(initial=0.0)) or 1.0
        points = self.augment(sample)
        normals, cuts, children, self.roots, self.leaves = [], [], [], [], 0

        def grow(rows: np.ndarray) -> int:
            """A node's number, or minus one minus a leaf's."""
            if len(rows) > leaf:
                pair = points[rng.choice(rows, 2, replace=False)]
                normal = pair[0] - pair[1] + 1e-3 * rng.standard_normal(points.shape[1])
                normal /= np.linalg.norm(normal)
                along = points[rows] @ normal
                cut = float(np.median(along))
                left = along < cut
                if 0 < left.sum() < len(rows):
                    node = len(normals)
                    normals.append(normal)
                    cuts.append(cut)
                    children.append([0, 0])
                    children[node] = [grow(rows[left]), grow(rows[~left])]
                    return node
            self.leaves += 1
            return -self.leaves

        self.roots = [grow(np.arange(len(points))) for _ in range(trees)]
        self.normals = np.array(normals).reshape(-1, points.shape[1])
        self.cuts, self.children = np.array(cuts), np.array(children, np.int64).reshape(-1, 2)

    def augment(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors / self.longest
        return np.c_[vectors, np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1)))]

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        points, out = self.augment(vectors), np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            nodes = np.full(len(points), root)
            while (inner := np.flatnonzero(nodes >= 0)).size:
                at = nodes[inner]
                right = np.einsum("ij,ij->i", points[inner], self.normals[at]) >= self.cuts[at]
                nodes[inner] = self.children[at, right.astype(int)]
            out[:, tree] = -nodes - 1
        return out

    def search(self, queries: np.ndarray, leaves: int) -> list[list[int]]:
        """The leaves to look into for each query, by the margin at which it misses them."""
        directions = queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        margins = np.c_[directions, np.zeros(len(queries))] @ self.normals.T - self.cuts
        children, out = self.children.tolist(), []
        for margin in margins:
            margin, queue, found = margin.tolist(), [(0.0, root) for root in self.roots], []
            heapq.heapify(queue)
            while queue and len(found) < leaves:
                missed, node = heapq.heappop(queue)
                while node >= 0:
                    side = margin[node] >= 0
                    heapq.heappush(queue, (max(missed, abs(margin[node])), children[node][not side]))
                    node = children[node][side]
                found.append(-node - 1)
            out.append(found)
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _score_leaf(top: int):
    """The best ``top`` distinct vectors of one part of a leaf for each query that looks into it."""

    def score(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query": [], "found": []}
        if vectors.num_rows and queries.num_rows:
            points, ids = _matrix(vectors["vector"].combine_chunks()), vectors["ids"].to_pylist()
            asked, names = _matrix(queries["vector"].combine_chunks()), queries["query"].to_pylist()
            smallest, few = np.array([i[0] for i in ids]), min(top, len(points))
            # The matrix product rounds differently from the exact scores, by far less than this.
            slack = 1e-12 * np.linalg.norm(asked, axis=1) * np.linalg.norm(points, axis=1).max()
            for begin in range(0, len(asked), 512):
                close = asked[begin:begin + 512] @ points.T
                least = np.partition(close, -few, axis=1)[:, -few] - slack[begin:begin + 512]
                for row, near in enumerate(close >= least[:, None]):
                    chosen = np.flatnonzero(near)
                    # Summed row by row, a pair has the same score in whatever leaf it is met.
                    exact = (points[chosen] * asked[begin + row]).sum(axis=1)
                    order = np.lexsort((smallest[chosen], -exact))[:few]
                    found["query"].append(names[begin + row])
                    found["found"].append([{"far": -s, "ids": ids[i]} for s, i in zip(exact[order].tolist(), chosen[order].tolist())])
        return pa.table(found, schema=pa.schema([("query", pa.int64()), ("found", pa.list_(
            pa.struct([("far", pa.float64()), ("ids", pa.list_(pa.int64()))])))]))

    return score


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 8, leaf: int = 512,
                       leaves: int = 72, sample: int = 20_000, part: int = 20_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each row of ``queries``.

    Both have the columns ``vec_id`` (a whole number) and ``embedding``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` in double precision, ties by smaller id, never the query's
    own id.  Vectors that are null, zero, hold null or non-finite numbers, or differ in
    dimension from most others take no part.  Repeated rows count once.  ``sample`` bounds the
    vectors that the trees are fitted on.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
            F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
            & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    rows, asked = usable(vectors), usable(queries)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimension = size["size"] if size else 0
    rows, asked = rows.where(F.size("vector") == dimension), asked.where(F.size("vector") == dimension)
    # A result holds at most k + 1 copies of a vector, the query among them.
    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    items = stored(spark, rows.withColumn("_copy", smallest).where(F.col("_copy") <= k + 1)
                   .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "neighbours", "items")
    fitted = items.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toArrow()["vector"].combine_chunks()
    forest = Forest(_matrix(fitted) if len(fitted) else np.zeros((0, 1)), trees, leaf)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                cells = forest.place(_matrix(batch.column(0)))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1) * trees, pa.int32()), pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vector", "ids", "cells"])

    def search(batches):
        for batch in batches:
            if batch.num_rows:
                cells = pa.array(forest.search(_matrix(batch.column(1)), leaves), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], ["query", "vector", "cells"])

    index = stored(spark, items.mapInArrow(place, "vector array<double>, ids array<bigint>, cells array<bigint>"), "neighbours", "index")
    index = index.select("vector", "ids", F.explode("cells").alias("cell"))
    # One row for each leaf, of which there are as many as the sample allows.
    parts = F.broadcast(index.groupBy("cell").agg(F.ceil(F.count("*") / part).cast("int").alias("parts")))
    index = index.join(parts, "cell").select("cell", F.pmod(F.xxhash64("vector"), "parts").cast("int").alias("part"), "vector", "ids")
    distinct = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    wanted = distinct.select("query", "vector").mapInArrow(search, "query long, vector array<double>, cells array<bigint>")
    wanted = wanted.select("query", "vector", F.explode("cells").alias("cell")).join(parts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vector", "query")
    scored = index.groupBy("cell", "part").cogroup(wanted.groupBy("cell", "part")).applyInArrow(
        _score_leaf(k + 1), "query long, found array<struct<far: double, ids: array<bigint>>>")
    best = scored.groupBy("query").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k + 1).alias("found"))
    ranked = F.array_sort(F.flatten(F.transform("found", lambda f: F.transform(
        f["ids"], lambda i: F.struct(f["far"].alias("far"), i.alias("vec_id"))))))
    answers = best.join(distinct, "query").select("vector", ranked.alias("ranked"))
    own = asked.select(F.col("vec_id").alias("query_id"), "vector").distinct().join(answers, "vector")
    others = F.slice(F.filter("ranked", lambda r: r["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("rank", "_found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("_found.vec_id"), (-F.col("_found.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, found among all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(spark, vectors, vectors.where("vec_id % 20 = 0"))

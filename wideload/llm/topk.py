"""Exact search of the k greatest inner products with cover trees.

Queries and data are dealt into blocks, and each pair of a query block and a data
block is one group. In it both sides are indexed by a cover tree: every node has a
centre and a covering radius, and its children cover it with half the radius from
centres that keep that distance. The search descends both trees together. For
query node q and data node p no product can exceed

    <q, p> + radius_q |p| + radius_p |q| + radius_q radius_p,

so a pair is pruned when that is below the worst kth score of the query group.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from wideload.llm.common import saved
from wideload.sources.tables import scan_table

BLOCK_ROWS = 8192
LEAF_ROWS = 64
K = 10
SCALE = 1024
QUERY_STEP = 100


class Node:
    """Points ``rows`` of a set, all within ``radius`` of the point ``centre``."""

    __slots__ = ("centre", "radius", "rows", "children", "worst")

    def __init__(self, centre: int, radius: float, rows: np.ndarray, children: list["Node"]):
        self.centre, self.radius, self.rows, self.children = centre, radius, rows, children
        self.worst = -np.inf


def cover_tree(points: np.ndarray) -> Node:
    """Index the rows of ``points``. Nodes of up to LEAF_ROWS rows, and nodes of
    equal points, are leaves."""

    squares = (points**2).sum(axis=1)

    def distances(centre: int, rows: np.ndarray, of: np.ndarray) -> np.ndarray:
        """From a point to ``rows``, whose coordinates are ``of``."""
        return np.sqrt(np.maximum(squares[rows] + squares[centre] - 2 * (of @ points[centre]), 0))

    def node(centre: int, rows: np.ndarray, away: np.ndarray) -> Node:
        radius = float(away.max())
        if len(rows) <= LEAF_ROWS or radius == 0:
            return Node(centre, radius, rows, [])
        children, left, of = [], rows, points[rows]
        while len(left):
            # The node's centre is also that of its first child; each later
            # centre is the uncovered point farthest from it.
            child = left[np.argmax(away)] if children else centre
            near = distances(child, left, of)
            inside = near <= radius / 2
            inside |= left == child
            children.append((child, left[inside], near[inside]))
            left, away, of = left[~inside], away[~inside], of[~inside]
        return Node(centre, radius, rows, merged([node(*c) for c in children]))

    def merged(children: list[Node]) -> list[Node]:
        """Put children of a few points each into common leaves around one of them."""
        small = [c for c in children if len(c.rows) < LEAF_ROWS // 2 and not c.children]
        out = [c for c in children if len(c.rows) >= LEAF_ROWS // 2 or c.children]
        while small:
            rows, taken = small[0].rows, 1
            while taken < len(small) and len(rows) + len(small[taken].rows) <= LEAF_ROWS:
                rows, taken = np.append(rows, small[taken].rows), taken + 1
            out.append(Node(small[0].centre, float(distances(small[0].centre, rows, points[rows]).max()), rows, []))
            small = small[taken:]
        return out

    rows = np.arange(len(points))
    return node(0, rows, distances(0, rows, points))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where that is exact."""
    longest = np.sqrt((a * a).sum(axis=1).max()) * np.sqrt((b * b).sum(axis=1).max())
    if longest < 2**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def search(queries: np.ndarray, query_ids: np.ndarray, query_keys: np.ndarray,
           data: np.ndarray, data_ids: np.ndarray, data_keys: np.ndarray, k: int) -> pd.DataFrame:
    """For each query its k best rows of ``data``, ties to the smaller id, leaving
    out the query's own row, which has the same id and key."""
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    sizes_q, sizes_p = np.sqrt((queries**2).sum(axis=1)), np.sqrt((data**2).sum(axis=1))

    def bound(q: Node, p: Node) -> float:
        return (queries[q.centre] @ data[p.centre] + q.radius * sizes_p[p.centre]
                + p.radius * sizes_q[q.centre] + q.radius * p.radius) * (1 + 1e-9) + 1

    def compare(q: Node, p: Node) -> None:
        found = exact_products(queries[q.rows], data[p.rows])
        ids = np.broadcast_to(data_ids[p.rows], found.shape)
        own = (ids == query_ids[q.rows][:, None]) & (data_keys[p.rows] == query_keys[q.rows][:, None])
        scores = np.concatenate([best[q.rows], np.where(own, np.iinfo(np.int64).min, found)], axis=1)
        ids = np.concatenate([best_ids[q.rows], np.where(own, np.iinfo(np.int64).max, ids)], axis=1)
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]
        best[q.rows] = np.take_along_axis(scores, order, axis=1)
        best_ids[q.rows] = np.take_along_axis(ids, order, axis=1)
        q.worst = float(best[q.rows, -1].min())

    def descend(q: Node, p: Node) -> None:
        if bound(q, p) < q.worst:
            return
        if not q.children and not p.children:
            compare(q, p)
        elif q.children and (not p.children or q.radius >= p.radius):
            for child in q.children:
                child.worst = max(child.worst, q.worst)
                descend(child, p)
            q.worst = min(child.worst for child in q.children)
        else:
            for _, _, child in sorted((-bound(q, c), i, c) for i, c in enumerate(p.children)):
                descend(q, child)

    descend(cover_tree(queries), cover_tree(data))
    at, rank = np.nonzero(best_ids != np.iinfo(np.int64).max)
    return pd.DataFrame({"query_id": query_ids[at], "query_key": query_keys[at],
                         "vec_id": best_ids[at, rank], "score": best[at, rank]})


def scaled_vectors(df: DataFrame, id_column: str, vector_column: str, scale: int = SCALE) -> DataFrame:
    """Columns id and vector, with each component x turned into floor(scale * x).

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out. Rows with the same id and vector become one; an id can
    have several vectors.
    """
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (
        df.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).where(usable)
        .select(F.col(id_column).cast("long").alias("id"), whole.alias("vector")).distinct()
    )


def search_group(k: int):
    """Search one group: the queries and the data of a pair of blocks."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "query_key": [], "vec_id": [], "score": []}, dtype="int64")
        vectors, ids, keys = np.stack(rows["vector"]), rows["id"].to_numpy(), rows["key"].to_numpy()
        return search(vectors[asks], ids[asks], keys[asks], vectors[~asks], ids[~asks], keys[~asks], k)

    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = K, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row for which ``is_query`` holds, the ``k`` other rows with the
    greatest inner product: query_id, rank from 1, vec_id and score.

    ``vectors`` has the columns id and vector (whole numbers), and no row twice. Each
    vector of an id is a row, with its own ranks if it is a query. Ties go to
    the smaller id; a query with fewer other rows gets them all. Only vectors of
    equal length are compared. An empty table gives no rows. No block holds more
    than about ``block_rows`` rows, so every group fits in a task.
    """
    rows = saved(vectors.withColumn("asks", is_query).withColumn("key", F.xxhash64("vector")), "vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    data_blocks, query_blocks = 1 + n // block_rows, 1 + n_queries // block_rows

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id", "key"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    asked = dealt(rows.where("asks"), "query_block", query_blocks, "data_block", data_blocks)
    data = dealt(rows.withColumn("asks", F.lit(False)), "data_block", data_blocks, "query_block", query_blocks)
    found = (
        asked.unionByName(data).withColumn("length", F.size("vector"))
        .groupBy("length", "query_block", "data_block")
        .applyInPandas(search_group(k), "query_id long, query_key long, vec_id long, score long")
    )
    rank = F.row_number().over(W.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten greatest inner products for every hundredth embedding."""
    vectors = scaled_vectors(scan_table(spark, base, "embeddings"), "vec_id", "embedding")
    return top_products(vectors, F.col("id") % QUERY_STEP == 0)

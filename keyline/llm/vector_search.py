"""Nearest neighbours by balanced posting lists.

Vectors lie in lists around centroids, which are fitted so that the lists are
about equally long.  A vector near the border of several lists is in each of
them.  A query walks a graph over the centroids and reads the lists whose
distance is within a ratio of the nearest ones that hold enough vectors.  The
nearest list is read first; its k-th best score is a bound that candidates of
the other lists must reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keyline.llm.tables import stored, whole_groups

# Vectors that the centroids are fitted on, at most.
SAMPLE_ROWS = 20_000
MAX_LISTS = 4_096
# Vectors and queries that one task multiplies at a time.
BLOCK_VECTORS = 2_048
BLOCK_QUERIES = 1_024
# Centroids that a walk through the graph visits at least.
LEAST_VISITS = 32


def _apart(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Distances between all rows of x and of c."""
    square = (x * x).sum(1)[:, None] + (c * c).sum(1)[None, :] - 2 * x @ c.T
    return np.sqrt(np.maximum(square, 0))


def _on_sphere(vectors: pd.Series, largest: float | None) -> np.ndarray:
    """Vectors with one more component, so that distance orders them as the inner product does.

    Stored vectors are divided by the ``largest`` length and filled up to length
    one; queries (``largest`` is None) are made one long.
    """
    x = np.stack(vectors).astype(np.float64)
    if largest is None:
        return np.c_[x / np.sqrt((x * x).sum(1))[:, None], np.zeros(len(x))]
    x = x / largest
    return np.c_[x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))]


def fit_centroids(sample: np.ndarray, lists: int, turns: int = 8, seed: int = 7) -> np.ndarray:
    """Centroids of about equally long lists: k-means, then long lists are split in two."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    centroids = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)].copy()
    for turn in range(turns):
        near = np.concatenate([_apart(some, centroids).argmin(1) for some in np.split(sample, range(BLOCK_VECTORS, len(sample), BLOCK_VECTORS))])
        sizes = np.bincount(near, minlength=len(centroids))
        sums = np.stack([np.bincount(near, sample[:, d], minlength=len(centroids)) for d in range(sample.shape[1])], 1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        if turn < turns - 2:
            # The emptiest lists move next to the centroids of the longest ones.
            order = np.argsort(sizes)
            long = order[::-1][: int((sizes > 2 * sizes.mean()).sum())]
            for empty, full in zip(order[: len(order) // 2], long, strict=False):
                centroids[empty] = sample[rng.choice(np.flatnonzero(near == full))]
    return centroids


class CentroidGraph:
    """Links between centroids, along which every one can be reached from every other.

    A centroid is linked to its nearest one, then to the nearest of those that
    are not closer to one it is linked to already, and so on.  Whoever is left
    out is closer to a linked centroid, so steps in its direction never end
    before it, also where groups of lists lie far apart.
    """

    def __init__(self, centroids: np.ndarray, sizes: np.ndarray) -> None:
        self.centroids, self.sizes, self.links = centroids, sizes, []
        apart = _apart(centroids, centroids)
        apart = np.maximum(apart, apart.T)
        for here, row in enumerate(apart):
            left, links = row.copy(), []
            left[here] = np.inf
            while (near := int(left.argmin())) != here and left[near] < np.inf:
                links.append(near)
                left[apart[near] < row] = np.inf
                left[near] = np.inf
            self.links.append(np.array(links, dtype=np.int64))
        self.start = int(apart.sum(1).argmin()) if len(apart) else 0

    def lists_to_read(self, query: np.ndarray, k: int, ratio: float) -> list[int]:
        """The lists to read for a query, nearest first.

        The nearest lists that together hold more than ``k`` vectors, one of
        which may be the query itself, set a distance; lists up to ``ratio``
        times as far are read.  The walk goes on until no open centroid is so near.
        """
        seen = np.zeros(len(self.centroids), dtype=bool)
        visited, lists, limit = [], [], np.inf
        ahead = np.array([self.start])
        waiting: list[tuple[float, int]] = []
        while True:
            seen[ahead] = True
            steps = self.centroids[ahead] - query
            for entry in zip(np.sqrt((steps * steps).sum(1)).tolist(), ahead.tolist(), strict=True):
                heappush(waiting, entry)
            if not waiting or (len(visited) >= LEAST_VISITS and waiting[0][0] > limit):
                break
            apart, here = heappop(waiting)
            visited.append(apart)
            lists.append(here)
            if len(visited) >= LEAST_VISITS:
                limit = self._limit(visited, lists, k, ratio)
            ahead = self.links[here][~seen[self.links[here]]]
        limit = self._limit(visited, lists, k, ratio)
        return [here for apart, here in sorted(zip(visited, lists, strict=True)) if apart <= limit]

    def _limit(self, visited: list[float], lists: list[int], k: int, ratio: float) -> float:
        """How far lists are read, given those visited; without end while they hold too few vectors."""
        apart = np.array(visited)
        order = np.argsort(apart, kind="stable")
        held = np.cumsum(self.sizes[np.array(lists)[order]])
        enough = int(np.searchsorted(held, k, "right"))
        return ratio * float(apart[order[enough]]) if enough < len(order) else np.inf


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, ratio: float = 1.12, border: float = 1.02, list_rows: int = 400
) -> DataFrame:
    """The ``k`` vectors of largest inner product for every query.

    Both inputs hold ``vec_id`` and ``embedding``; a query never finds the
    vector of its own id.  Vectors that are null, all zero, or hold null or
    non-finite components take no part on either side, nor do vectors of
    another length than most.  Returns (query_id, rank, vec_id, score), nearest
    first and ties to the smaller id; scores are summed in double precision.
    """
    part = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf')) and exists(embedding, x -> x != 0)"
    valid = vectors.select("vec_id", "embedding").where(part)
    total = valid.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if total is None:
        return vectors.sparkSession.createDataFrame([], schema)
    valid = valid.where(F.size("embedding") == total["length"])
    asked = queries.select("vec_id", "embedding").where(part).where(F.size("embedding") == total["length"])
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    largest = float(np.sqrt(valid.agg(F.max(square)).first()[0]))
    sample = valid.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toPandas()
    centroids = fit_centroids(
        _on_sphere(sample["embedding"], largest), int(min(MAX_LISTS, -(-total["count"] // list_rows)))
    )
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                apart = _apart(_on_sphere(rows["embedding"], largest), shared.value)
                row, lists = np.nonzero(apart <= border * apart.min(1)[:, None])
                yield rows.iloc[row].assign(list=lists, place=(lists != apart.argmin(1)[row]).astype(int))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            found = [graph.value.lists_to_read(q, k, ratio) for q in _on_sphere(rows["embedding"], None)]
            places = [list(range(len(lists))) for lists in found]
            each = rows.assign(list=found, place=places).explode(["list", "place"]).dropna(subset="list")
            yield each.astype({"list": "int64", "place": "int64"})

    of = "vec_id long, embedding array<float>, list int, place int"

    def listed(side: DataFrame, function: Callable) -> DataFrame:
        return stored(side.select("vec_id", F.col("embedding").cast("array<float>")).mapInPandas(function, of), "lists")

    posted = listed(valid, post)
    sizes = np.zeros(len(centroids), dtype=np.int64)
    for row in posted.where("place = 0").groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    graph = vectors.sparkSession.sparkContext.broadcast(CentroidGraph(centroids, sizes))  # MAX_LISTS centroids at most
    routed = listed(asked, route)
    keys = ["list", "v", "q"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for several in whole_groups(batches, keys):
            for _, rows in several.groupby(keys, sort=False):
                x = np.stack(rows["embedding"]).astype(np.float64)
                ids, is_query = rows["vec_id"].to_numpy(), (rows["side"] == 0).to_numpy()
                q, v, q_ids, v_ids = x[is_query], x[~is_query], ids[is_query], ids[~is_query]
                if not len(q) or not len(v):
                    continue
                order = np.argsort(v_ids, kind="stable")
                v, v_ids = v[order], v_ids[order]
                # One dimension after the other, so that equal vectors get equal scores.
                scores = np.zeros((len(q), len(v)))
                for d in range(q.shape[1]):
                    scores += q[:, d, None] * v[None, :, d]
                scores[q_ids[:, None] == v_ids[None, :]] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                best = np.take_along_axis(scores, top, 1)
                keep = (best > -np.inf) & (best >= rows["bound"].to_numpy()[is_query][:, None])
                yield pd.DataFrame(
                    {"query_id": np.repeat(q_ids, keep.sum(1)), "vec_id": v_ids[top[keep]], "score": best[keep]}
                )

    def compared(routed: DataFrame) -> DataFrame:
        """The best ``k`` of every block of a list for its queries, from each query's ``bound`` on."""

        def blocks(side: DataFrame, size: int, name: str) -> DataFrame:
            counts = side.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
            return F.broadcast(counts)  # a row per list, MAX_LISTS at most

        holds, asks = blocks(posted, BLOCK_VECTORS, "vs"), blocks(routed, BLOCK_QUERIES, "qs")
        # Every block of a list's vectors meets every block of its queries.
        own, every = (lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))
        of_vectors = posted.join(holds, "list").join(asks, "list").select(
            "list", own("vs").alias("v"), every("qs").alias("q"), F.lit(1).alias("side"), "vec_id", "embedding", F.lit(0.0).alias("bound")
        )
        of_queries = routed.join(holds, "list").join(asks, "list").select(
            "list", every("vs").alias("v"), own("qs").alias("q"), F.lit(0).alias("side"), "vec_id", "embedding", "bound"
        )
        met = of_vectors.unionByName(of_queries).repartition(*keys).sortWithinPartitions(*keys)
        return met.mapInPandas(compare, "query_id long, vec_id long, score double").distinct()

    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lowest = F.lit(float("-inf"))
    first = compared(routed.where("place = 0").withColumn("bound", lowest))
    first = stored(first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "nearest-lists")
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    others = routed.where("place > 0").join(bounds, "vec_id", "left").withColumn("bound", F.coalesce("bound", lowest))
    found = first.drop("rank").unionByName(compared(others)).distinct()
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )

"""Exact top-k search by inner product, through the pages of an M-tree.

Vectors lie in pages around routing vectors. A page keeps its covering radius,
and every member its distance to the page's centre. By the triangle inequality
these stored distances bound any inner product from above, so a query opens the
most promising pages first and skips pages, and members of pages, that cannot
reach its k best any more.

Pages lie in subtrees with covering radii of their own. Each query first searches
the subtree that it would lie in, and then only those that can still beat what
it found there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = 256  # vectors in a page
ROUTERS = 64  # subtrees; only their centres, sizes and radii are collected
PART = 32_768  # vectors of a subtree that one search holds, about


def scaled_to_integers(vector: Column, factor: int) -> Column:
    """``floor(factor * x)`` of each component; NULL if a component is missing or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double")))


def _pages(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Split rows into pages of near vectors: by halves around two far members."""
    stack = [np.arange(len(vectors))]
    while stack:
        rows = stack.pop()
        if len(rows) <= PAGE:
            yield rows
            continue
        x = vectors[rows]
        one = x[np.argmax(((x - x[0]) ** 2).sum(1))]
        other = x[np.argmax(((x - one) ** 2).sum(1))]
        side = np.argsort(x @ (other - one), kind="stable")
        stack += [rows[side[: len(rows) // 2]], rows[side[len(rows) // 2 :]]]


class Subtree:
    """Pages of one part of the vectors, ready for best-first search."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.pages = ids, vectors, []
        for rows in _pages(vectors):
            centre = vectors[rows].mean(0)
            apart = np.sqrt(((vectors[rows] - centre) ** 2).sum(1))
            order = np.argsort(-apart, kind="stable")  # farthest first: those can score highest
            self.pages.append((centre, apart[order], rows[order]))
        self.centres = np.array([c for c, _, _ in self.pages])
        self.radii = np.array([a[0] for _, a, _ in self.pages])

    def search(self, key: int, query: np.ndarray, k: int, floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best besides ``key`` from ``floor`` on; ties go to smaller ids."""
        norm = np.sqrt(query @ query)
        slack = 1e-9 * (1 + norm)  # bounds are rounded, scores are not
        at_centres = self.centres @ query
        bounds = at_centres + norm * self.radii
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for page in np.argsort(-bounds, kind="stable"):
            least = max(floor, best[-1]) if len(best) == k else floor
            if bounds[page] + slack * (1 + self.radii[page]) < least:
                break
            _, apart, rows = self.pages[page]
            far = at_centres[page] + norm * apart + slack * (1 + apart) >= least
            rows = rows[: int(far.sum())]
            scores, ids = np.append(best, self.vectors[rows] @ query), np.append(best_ids, self.ids[rows])
            other = ids != key
            scores, ids = scores[other], ids[other]
            order = np.lexsort((ids, -scores))[:k]
            best, best_ids = scores[order], ids[order]
        return best_ids[best >= floor], best[best >= floor]


def reachable(centres: np.ndarray, radii: np.ndarray, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Whether each query (row) could score ``least`` or more in each subtree (column)."""
    norm = np.sqrt((queries**2).sum(1))[:, None]
    slack = 1e-9 * (1 + norm) * (1 + radii)  # bounds are rounded, scores are not
    return queries @ centres.T + norm * radii + slack >= least[:, None]


def parts_of(sizes: np.ndarray) -> np.ndarray:
    """Into how many parts each subtree is dealt, so that none is larger than usual or than ``PART``."""
    return -(-sizes // max(1, min(PART, -(-int(sizes.sum()) // len(sizes)))))


def _search_parts(rows: DataFrame, k: int) -> DataFrame:
    """Hits of each query in its ``part``: ``id``, ``v``, ``part``, ``ids`` and ``scores``, best first.

    ``rows`` are vectors (``least`` is NULL) and queries with the least score
    they need. One part is held at a time, and queries pass by in batches.
    Queries that need some score and find none are left out.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, members, tree = None, [], None
        for batch in batches:
            for number, group in batch.groupby("part"):
                if number != part:
                    part, members, tree = number, [], None
                asks = group["least"].notna()
                if not asks.all():
                    members.append(group.loc[~asks, ["id", "v"]])
                if not asks.any():
                    continue
                if members:
                    held = pd.concat(members)
                    tree, members = Subtree(held["id"].to_numpy(), np.stack(held["v"])), []
                found = []
                for key, query, least in group.loc[asks, ["id", "v", "least"]].itertuples(index=False):
                    ids, scores = tree.search(key, query, k, least) if tree else ((), ())  # a part may be empty
                    if len(ids) or least == -np.inf:
                        found.append((key, query, part, ids, scores))
                yield pd.DataFrame(found, columns=["id", "v", "part", "ids", "scores"])

    return (
        rows.repartition("part").sortWithinPartitions("part", F.col("least").isNotNull())
        .mapInPandas(search, "id long, v array<double>, part int, ids array<long>, scores array<double>")
    )


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, all if there are fewer.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``. A query
    never finds its own id. Ties go to the smaller id. Components must be whole
    numbers whose products stay below 2**53, so that scores are exact. Rows
    without id or vector take no part. All vectors have one dimension.
    """
    keyed = lambda rows: rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).filter(
        "id is not null and v is not null"
    )
    points, asked = keyed(vectors), keyed(queries)
    routers = points.orderBy(F.xxhash64("id")).limit(ROUTERS).collect()
    if not routers:
        return asked.select(
            F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score")
        ).limit(0)
    centres = np.array([r["v"] for r in routers])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["v"])
                near = ((centres**2).sum(1) - 2 * (x @ centres.T)).argmin(1)
                yield batch.assign(subtree=near.astype(np.int32), apart=np.sqrt(((x - centres[near]) ** 2).sum(1)))

    routed = lambda rows: rows.mapInPandas(route, "id long, v array<double>, subtree int, apart double")
    sizes, radii = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for r in routed(points).groupBy("subtree").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("radius")).collect():
        sizes[r["subtree"]], radii[r["subtree"]] = r["n"], r["radius"]
    dealt = parts_of(sizes)
    subtree_of = np.repeat(np.arange(len(dealt)), dealt)
    per_subtree = lambda values: F.element_at(F.lit(values.tolist()), F.col("subtree") + 1)
    # No query lies in a subtree without vectors: those have the centre of an earlier one.
    part = per_subtree(np.cumsum(dealt) - dealt) + F.pmod(F.xxhash64("id"), per_subtree(np.maximum(dealt, 1)))
    placed = lambda rows, least: routed(rows).select("id", "v", part.cast("int").alias("part"), F.lit(least).cast("double").alias("least"))
    members = placed(points, None)
    near = _search_parts(members.union(placed(asked, float("-inf"))), k).checkpoint()

    def elsewhere(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                least = np.array([s[-1] if len(s) == k else -np.inf for s in batch["scores"]])
                open_ = reachable(centres, radii, np.stack(batch["v"]), least)
                asking = batch[["id", "v"]].assign(least=least)
                for number, subtree in enumerate(subtree_of):
                    rows = open_[:, subtree] & (batch["part"] != number).to_numpy()
                    if rows.any():
                        yield asking[rows].assign(part=np.int32(number))

    sent = near.mapInPandas(elsewhere, "id long, v array<double>, part int, least double")
    hits = near.union(_search_parts(members.union(sent), k))
    found = hits.select(F.col("id").alias("query_id"), F.explode(F.arrays_zip("ids", "scores")).alias("hit")).select(
        "query_id", F.col("hit.ids").alias("id"), F.col("hit.scores").alias("score")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )

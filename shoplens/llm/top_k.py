"""Exact top-k vector search by inner product, with no random access to scores.

Vectors become integers, ``floor(1024 * x)``.  Queries and candidates are dealt
into blocks of bounded size, and each pair of blocks is one group of work.  In a
group, the components are split into a few slices; per query, every slice gives
one list of candidates sorted by their partial inner product.  The lists are read
from the top together.  A candidate's lower bound takes each list's last value
where the list has not shown it yet, its upper bound takes the value just read.
Reading stops once no candidate outside the best k can reach them.  Only then are
the final scores of the k winners summed up.

Vectors that are null, or hold null, NaN or infinite components, take no part.
Vectors of different lengths are never compared.  Equal scores go to the smaller
id.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 1024
SLICES = 4
_RESULT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v): ``floor(1024 * x)`` of every component, without vectors that hold null or non-finite values."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & finite)
                   .select(F.col(id_col).cast("long").alias("id"),
                           F.transform(value, lambda x: F.floor(F.lit(1024.0) * x)).alias("v")))


def best_of_lists(parts: np.ndarray, k: int, ids: np.ndarray) -> np.ndarray:
    """Rows of the k best sums over ``parts`` (lists x candidates), read in sorted order.

    Ties go to the smaller id.
    """
    lists, n = parts.shape
    if n <= k:
        return np.arange(n)
    order = np.argsort(-parts, axis=1, kind="stable")
    lowest = parts[np.arange(lists), order[:, -1]]
    depth = 4 * k
    while depth < n:
        head = order[:, :depth]
        frontier = parts[np.arange(lists), head[:, -1]]
        shown = np.unique(head)
        seen = np.zeros((lists, n), dtype=bool)
        np.put_along_axis(seen, head, True, axis=1)
        seen = seen[:, shown]
        values = parts[:, shown]
        lower = np.where(seen, values, lowest[:, None]).sum(axis=0)
        upper = np.where(seen, values, frontier[:, None]).sum(axis=0)
        best = np.argpartition(-lower, k - 1)[:k]
        bar = lower[best].min()
        upper[best] = np.iinfo(np.int64).min
        if frontier.sum() < bar and upper.max() < bar:
            return shown[best]
        # Whoever can still reach the bar is known once all of its lists have shown it.
        open_rows = np.concatenate([shown[best], shown[upper >= bar]])
        if frontier.sum() < bar and len(open_rows) <= 8 * k:
            total = parts[:, open_rows].sum(axis=0)
            return open_rows[np.lexsort((ids[open_rows], -total))[:k]]
        depth *= 4
    total = parts.sum(axis=0)
    return np.lexsort((ids, -total))[:k]


def _search(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = candidates["id"].to_numpy()
        table = np.stack(candidates["v"].to_numpy()).astype(np.int64)
        asked = np.stack(queries["v"].to_numpy()).astype(np.int64)
        slices = np.array_split(np.arange(table.shape[1]), min(SLICES, max(1, table.shape[1])))
        # Products of doubles are exact while every sum stays below 2**53.
        largest = float(np.abs(table).max(initial=0)) * float(np.abs(asked).max(initial=0)) * table.shape[1]
        kind = np.float64 if largest < 2 ** 53 else np.int64
        parts = np.stack([asked[:, s].astype(kind) @ table[:, s].T.astype(kind) for s in slices]).astype(np.int64)
        out = []
        for row, query in enumerate(queries["id"].to_numpy()):
            others = np.flatnonzero(ids != query)
            best = others[best_of_lists(parts[:, row, others], k, ids[others])]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": parts[:, row, best].sum(axis=0)}))
        return pd.concat(out, ignore_index=True)

    return lambda key, queries, candidates: search(queries, candidates)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k best candidates of every query: query_id, rank, vec_id, score.

    Both inputs have the columns of :func:`integer_vectors`; a query never finds its own id.
    """
    sizes = queries.agg(F.count("*").alias("q")).crossJoin(candidates.agg(F.count("*").alias("c"))).first()
    query_blocks = max(1, -(-sizes["q"] // QUERY_BLOCK))
    candidate_blocks = max(1, -(-sizes["c"] // CANDIDATE_BLOCK))
    width, block = F.size("v").alias("width"), lambda n: F.pmod(F.xxhash64("id"), F.lit(n).cast("long"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.select("id", "v", width, block(query_blocks).alias("qb"), every(candidate_blocks).alias("cb"))
    found = candidates.select("id", "v", width, block(candidate_blocks).alias("cb"), every(query_blocks).alias("qb"))
    keys = ["width", "qb", "cb"]
    partial = asked.groupBy(*keys).cogroup(found.groupBy(*keys)).applyInPandas(_search(k), _RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                   .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every vector whose id is divisible by 100, among all other vectors."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors.where(F.col("id") % 100 == 0), vectors, 10)

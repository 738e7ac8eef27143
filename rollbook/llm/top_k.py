"""Exact k best inner products for a set of query vectors.

Blocks of candidates are scored against blocks of queries, several times. Each pass sums a
histogram of scores per query over all blocks and narrows the range that holds the kth best
score, until that score is known. Then only scores at or above it leave the blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.settings import materialize

CANDIDATES = 4096
QUERIES = 1024
LEVEL_BITS = 9


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The `k` candidates with the highest integer inner product for each query.

    `vectors` and `queries` hold ids and arrays of whole numbers (long). A vector is never its
    own match, equal scores go to the smaller id, and queries with fewer candidates get all.
    Null vectors, vectors with null components and rows without id take no part; only vectors
    of equal length are compared, and a repeated id counts once. Components must be small
    enough for the products to fit 63 bits. Returns `query_id`, `rank` (from 1), `vec_id`, `score`.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
                .where("id is not null and v is not null and size(v) > 0 and not exists(v, x -> x is null)")
                .dropDuplicates(["id"]).withColumn("dim", F.size("v")))

    vectors, queries = materialize(usable(vectors)), materialize(usable(queries))
    n, largest = vectors.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    q, longest = queries.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not n or not q:
        return vectors.sparkSession.createDataFrame([], schema)
    blocks, chunks = math.ceil(n / CANDIDATES), math.ceil(q / QUERIES)
    # No inner product is larger than the product of the two longest vectors' lengths.
    bits = max(LEVEL_BITS, int(math.sqrt(largest) * math.sqrt(longest) + 2).bit_length() + 1)

    def cells(bounds: DataFrame) -> DataFrame:
        """Candidates and queries with what is known of their kth score, dealt to (dim, block, chunk)."""
        left = (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
                .select("dim", "block", "chunk", "id", "v", F.lit(None).cast("long").alias("low")))
        right = (queries.join(bounds, "id").withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                 .select("dim", "block", "chunk", "id", "v", "low"))
        return left.union(right).groupBy("dim", "block", "chunk")

    bounds = queries.select("id", F.lit(-(1 << bits - 1)).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))
    width = bits
    while width > 0:
        step = max(0, width - LEVEL_BITS)
        counts = (cells(bounds.select("id", "low")).applyInPandas(_histograms(k, width, step), "query long, bucket long, n long")
                  .groupBy("query", "bucket").agg(F.sum("n").alias("n")))
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bucket")))
        hit = (counts.withColumn("upto", above).join(bounds.select(F.col("id").alias("query"), "need"), "query")
               .where("upto >= need").groupBy("query").agg(F.max(F.struct("bucket", (F.col("upto") - F.col("n")).alias("over"))).alias("hit")))
        # A query with fewer than k candidates keeps its lowest bound and so gets all of them.
        bounds = materialize(bounds.join(hit, F.col("id") == F.col("query"), "left").select(
            "id", (F.col("low") + F.coalesce(F.col("hit.bucket"), F.lit(0)) * F.lit(1 << step)).alias("low"),
            (F.col("need") - F.coalesce(F.greatest("hit.over", F.lit(0)), F.lit(0))).alias("need")))
        width = step
    found = cells(bounds.select("id", "low")).applyInPandas(_selected(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _scores(cell: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query ids and bounds, candidate ids in order, and their scores; the pair of a vector with itself gets the lowest number."""
    asked = cell["low"].notna().to_numpy()
    cell_ids = cell["id"].to_numpy(dtype=np.int64)
    if asked.all() or not asked.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0), np.int64)
    vectors = np.stack(cell["v"].to_numpy()).astype(np.int64)
    order = np.argsort(cell_ids[~asked])
    queries, candidates = vectors[asked], vectors[~asked][order]
    ids = cell_ids[~asked][order]
    # Doubles add whole numbers exactly below 2^53.
    if float(np.abs(queries).max()) * float(np.abs(candidates).max()) * vectors.shape[1] < 2 ** 53:
        scores = (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    else:
        scores = queries @ candidates.T
    scores[cell_ids[asked][:, None] == ids[None, :]] = np.iinfo(np.int64).min
    return cell_ids[asked], cell["low"][asked].to_numpy(dtype=np.int64), ids, scores


def _histograms(k: int, width: int, step: int):
    """Counts of scores per query and bucket of the current range; higher scores were counted before."""
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        queries, low, _, scores = _scores(cell)
        out = []
        for query, start, row in zip(queries.tolist(), low.tolist(), scores, strict=True):
            inside = row[(row >= start) & (row <= start + (1 << width) - 1)]
            # The kth best of all blocks is no worse than this block's, so lower scores can't matter.
            if len(inside) > k:
                inside = inside[inside >= np.partition(inside, len(inside) - k)[len(inside) - k]]
            buckets, counts = np.unique((inside - start) >> step, return_counts=True)
            out.append(pd.DataFrame({"query": query, "bucket": buckets, "n": counts}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "bucket": [], "n": []})
    return run


def _selected(k: int):
    """Scores at or above each query's kth best; of equal ones the k smallest ids are enough."""
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        queries, low, ids, scores = _scores(cell)
        out = []
        for query, start, row in zip(queries.tolist(), low.tolist(), scores, strict=True):
            over, equal = np.flatnonzero(row > start), np.flatnonzero(row == start)[:k]
            if len(over) > k:
                over = over[np.lexsort((ids[over], -row[over]))[:k]]
            at = np.concatenate([over, equal])
            at = at[row[at] > np.iinfo(np.int64).min]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return run

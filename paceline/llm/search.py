"""Exact nearest vectors by inner product, pruned with MaxScore bounds.

A vector's components are terms and their postings lie column by column in a shard of
candidates.  In each shard the best and least value of a term bound what it can add to a
query's score.  Terms are taken by the width of that range: the widest are essential and are
added up for all candidates; the rest are probed only for candidates whose partial score,
with the most the rest could add, still reaches the query's tenth best.  Every shard returns
its best few for each query, and Spark merges them.  Results equal a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.sources.tables import read_table

#: Queries answered in one pass over the candidates; their vectors are broadcast.
QUERY_BLOCK = 2048
#: Candidates in a shard.
SHARD_ROWS = 4096


def shard_best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best ``k`` candidates of one shard for each query: query places, candidate places, scores.

    ``ids`` ascend, so that ties go to smaller ids.  A candidate with the query's own id is
    left out.  Arithmetic is exact while scores stay below 2**53.
    """
    high, low = vectors.max(axis=0), vectors.min(axis=0)
    weight = np.abs(queries).mean(axis=0) * (high - low)
    order = np.argsort(-weight, kind="stable")
    # Essential terms hold three quarters of the range that scores can span.
    cut = int(np.searchsorted(np.cumsum(weight[order]), 0.75 * weight.sum())) + 1
    essential, rest = order[:cut], order[cut:]
    partial = queries[:, essential] @ vectors[:, essential].T
    most = np.maximum(queries[:, rest] * high[rest], queries[:, rest] * low[rest]).sum(axis=1)
    out = []
    for q in range(len(queries)):
        other = np.flatnonzero(ids != query_ids[q])
        score = partial[q, other]
        if len(other) > k:
            likely = np.argpartition(-score, k - 1)[:k]
            tenth = (score[likely] + vectors[np.ix_(other[likely], rest)] @ queries[q, rest]).min()
            other = other[score + most[q] >= tenth]
        full = partial[q, other] + vectors[np.ix_(other, rest)] @ queries[q, rest]
        top = np.lexsort((ids[other], -full))[:k]
        out.append((np.full(len(top), q), other[top], full[top]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _whole(vectors: DataFrame, scale: int) -> DataFrame:
    """``id`` and ``vector`` in whole numbers; rows with a null id, or a null or non-finite component, are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")
    )


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components at the end count as zero."""
    out = np.zeros((len(vectors), width))
    offsets = vectors.offsets.to_numpy()
    sizes = np.minimum(np.diff(offsets), width)
    row = np.repeat(np.arange(len(vectors)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, column] = vectors.values.to_numpy()[offsets[:-1][row] + column]
    return out


def nearest(vectors: DataFrame, k: int = 10, every: int = 100, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best candidates for each query.

    Queries are the rows whose id is divisible by ``every``; candidates are all rows with
    another id.  Components become ``floor(scale * x)``.  Vectors of different lengths are
    compared as if the shorter went on with zeros.  A repeated row is a candidate once for
    each copy; a repeated query is asked once for each different vector.
    """
    spark = vectors.sparkSession
    whole = _whole(vectors, scale)
    queries = whole.where(F.col("id") % every == 0).distinct()
    # One pass over the candidates for each block of queries; a block's size is fixed.
    count = queries.count()
    blocks = max(1, -(-count // QUERY_BLOCK))
    numbered = queries.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)))
    schema = "query_id long, query_key long, vec_id long, score long"
    results = spark.createDataFrame([], schema)
    for block in range(blocks if count else 0):
        asked = numbered.where(F.col("block") == block).select("id", "vector", F.xxhash64("vector").alias("key")).orderBy("id", "key").toArrow().combine_chunks()
        if asked.num_rows:
            results = results.unionByName(_answers(whole, asked, k, schema))
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answers(whole: DataFrame, asked: pa.Table, k: int, schema: str) -> DataFrame:
    """Best ``k`` of every shard for the block of queries ``asked``."""
    vectors = pa.concat_arrays(asked["vector"].chunks)
    width = int(np.diff(vectors.offsets.to_numpy()).max())
    shared = whole.sparkSession.sparkContext.broadcast((asked["id"].to_numpy(), asked["key"].to_numpy(), _matrix(vectors, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, keys, queries = shared.value
        for batch in batches:
            for lo in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(lo, SHARD_ROWS)
                part = part.take(pa.array(np.argsort(part.column(0).to_numpy(), kind="stable")))
                ids = part.column(0).to_numpy()
                for at in range(0, len(query_ids), 256):
                    block = slice(at, at + 256)
                    q, c, score = shard_best(queries[block], query_ids[block], _matrix(part.column(1), width), ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[block][q]), pa.array(keys[block][q]), pa.array(ids[c]), pa.array(score.astype(np.int64))], ["query_id", "query_key", "vec_id", "score"]
                    )

    return whole.mapInArrow(run, schema)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector, among all others."""
    return nearest(read_table(spark, tables_dir, "embeddings"))

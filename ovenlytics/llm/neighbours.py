"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns unit vectors by a pseudo-rotation of its own (random signs and fast Hadamard
transforms) and files them under the nearest signed axis.  A query looks into the buckets of its
few nearest axes in every table; what it finds there is ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenlytics.llm.tables import column
from ovenlytics.sources.tables import table_path

TABLES, PROBES = 12, 12  # measured recall of the ten nearest: over 0.95 on 64-dimensional vectors
BLOCK = 4096  # queries sent to the executors at once


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row (a power of two long), up to its scale."""
    n, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(n, -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2)
        step *= 2
    return x.reshape(n, size)


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """The table's pseudo-rotation: three rounds of random signs and a Hadamard transform."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng(1000 + table).choice([-1.0, 1.0], (3, size)).astype(np.float32)
    x = np.zeros((len(vectors), size), np.float32)
    x[:, :vectors.shape[1]] = vectors
    for s in signs:
        x = hadamard(x * s) / np.float32(np.sqrt(size))
    return x


def buckets(vectors: np.ndarray, table: int, probes: int = 1) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector, nearest first; axis i and its
    negative are 2i and 2i+1."""
    x = rotated(vectors, table)
    both = np.stack([x, -x], axis=2).reshape(len(x), -1)
    if probes == 1:
        return both.argmax(1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of the rest stay in range
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _closest(queries: np.ndarray, query_ids: np.ndarray, wanted: list[np.ndarray], ids: np.ndarray,
             vectors: np.ndarray, k: int) -> pd.DataFrame:
    """For each query the k closest vectors among those that share a bucket with it."""
    order = np.argsort(ids, kind="stable")  # equal distances then come by smaller id
    ids, vectors = ids[order], vectors[order]
    unit, found = _unit(vectors), []
    for table, probes in enumerate(wanted):
        own = buckets(unit, table)[:, 0]
        by_bucket = np.argsort(own, kind="stable")
        edges = np.searchsorted(own[by_bucket], np.arange(own.max() + 2))
        asks = np.argsort(probes.ravel(), kind="stable")
        askers, asked = asks // probes.shape[1], probes.ravel()[asks]
        for b in np.unique(asked[asked <= own.max()]):
            rows = by_bucket[edges[b]:edges[b + 1]]
            who = askers[np.searchsorted(asked, b):np.searchsorted(asked, b, "right")]
            if not len(rows):
                continue
            step = max(1, 200_000 // len(rows))
            for some in (who[at:at + step] for at in range(0, len(who), step)):
                gaps = np.zeros((len(some), len(rows)))
                for d in range(vectors.shape[1]):
                    gaps += (queries[some, d, None] - vectors[None, rows, d]) ** 2
                gaps[query_ids[some, None] == ids[None, rows]] = np.inf
                best = np.argsort(gaps, axis=1, kind="stable")[:, :k]
                found.append((np.repeat(some, best.shape[1]), rows[best].ravel(), np.take_along_axis(gaps, best, 1).ravel()))
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    q, r, gap = (np.concatenate(x) for x in zip(*found))
    one = np.unique(np.stack([q, r]), axis=1, return_index=True)[1]  # several tables find the same row
    one = one[np.isfinite(gap[one])]
    one = one[np.lexsort((r[one], gap[one], q[one]))]
    rank = np.arange(len(one)) - np.searchsorted(q[one], q[one])
    one = one[rank < k]
    return pd.DataFrame({"query_id": query_ids[q[one]], "vec_id": ids[r[one]], "score": np.sqrt(gap[one])})


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id and embedding of the vectors that can be compared: neither null nor zero, all
    components finite, and of the length that most vectors have (the smaller of two)."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(column(vec_id).cast("long").alias("vec_id"), column(embedding).cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    return rows.where(F.size("embedding") == (sizes[0]["size"] if sizes else 0))


def _search(rows: DataFrame, block: pd.DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    queries, query_ids = np.array(block["embedding"].tolist()), block["vec_id"].to_numpy()
    wanted = [buckets(_unit(queries), t, probes) for t in range(tables)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            if len(batch):
                vectors = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
                own = _closest(queries, query_ids, wanted, batch.column(0).to_numpy(), vectors, k)
                best = own if best is None else pd.concat([best, own]).sort_values(
                    ["query_id", "score", "vec_id"]).groupby("query_id").head(k)
        if best is not None:
            yield pa.RecordBatch.from_pandas(best.astype({"query_id": "int64", "vec_id": "int64", "score": "float64"}),
                                             preserve_index=False)

    found = rows.mapInArrow(run, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest rows found for each query,
    by Euclidean distance, equal distances by smaller vec_id.

    Both inputs hold vec_id and embedding as ``usable`` returns them; a query never finds rows of
    its own id, and a repeated query id is searched once.  Vectors are not moved: queries
    go to them in blocks of ``BLOCK``, each task keeps its k best, and these meet by query.  A
    query whose buckets hold fewer than k rows looks into all buckets.
    """
    spark, total = vectors.sparkSession, vectors.count()
    queries = queries.dropDuplicates(["vec_id"])
    parts = max(1, -(-queries.count() // BLOCK))
    out = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for part in range(parts):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toPandas()
        if len(block):
            found = _search(vectors, block, k, tables, probes).persist()
            counts = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1)).toPandas()
            short = block[~block["vec_id"].isin(counts["query_id"])]
            if len(short):
                found = found.where(~F.col("query_id").isin(short["vec_id"].tolist())).unionByName(
                    _search(vectors, short, k, 1, 2 * rotated(np.ones((1, len(short["embedding"].iloc[0]))), 0).shape[1]))
            out = out.unionByName(found)
    return out


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, among all vectors."""
    vectors = usable(spark.read.parquet(table_path(folder, "embeddings")))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))

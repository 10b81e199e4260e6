"""Hard negatives: for an anchor and each of its best positives, the other-label rows that score
almost as high.

Scores are exact inner products.  Most pairs are settled by summaries: a vector is cut into
segments, and each keeps its mean and deviation.  A pair's score lies within the sum of the
deviations' products around the sum of the means' products.  Finer segments narrow that range for
the rows that remain, and only what still may count is multiplied out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ovenlytics.llm.tables import column, stored

TILE = 2048  # rows, and anchors, that one step compares
SEGMENTS = (8, 32)  # of each vector, coarse to fine


def _summary(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that their products are sums over the segment."""
    size = -(-x.shape[1] // segments)
    x = np.pad(x, ((0, 0), (0, size * segments - x.shape[1]))).reshape(len(x), segments, size)
    return x.mean(2) * np.sqrt(size), x.std(2) * np.sqrt(size)


def near_pairs(a: np.ndarray, b: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
               best: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows i of ``a``, rows j of ``b`` and their scores, for allowed pairs with a score from low[i]
    to high[i]; with ``best``, pairs that cannot be among the ``best`` highest of i may be missing."""
    rows = np.arange(len(b))
    for segments in SEGMENTS:
        (mean_a, dev_a), (mean_b, dev_b) = _summary(a, segments), _summary(b[rows], segments)
        middle, spread = mean_a @ mean_b.T, dev_a @ dev_b.T
        spread += 1 + 1e-9 * np.abs(middle)  # covers rounding
        allowed = allowed & (middle + spread >= low[:, None]) & (middle - spread <= high[:, None])
        if best and allowed.shape[1] > best:
            sure = np.where(allowed, middle - spread, -np.inf)
            allowed &= middle + spread >= np.partition(sure, -best, axis=1)[:, [-best]]
        left = allowed.any(0)
        rows, allowed = rows[left], allowed[:, left]
    i, j = np.nonzero(allowed)
    if len(i) > allowed.size / 20:
        scores = (a @ b[rows].T)[i, j]
    else:
        scores = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + TILE]], b[rows[j[k:k + TILE]]])
                                 for k in range(0, len(i), TILE)] or [np.zeros(0)])
    inside = (scores >= low[i]) & (scores <= high[i])
    return i[inside], rows[j[inside]], scores[inside].astype(np.int64)


def _first(groups: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the first ``k`` of their group; equal groups stand together."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, int)
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)])) < k


def _arrays(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = rows.field("vector").flatten().to_numpy().astype(float).reshape(len(rows), -1)
    return rows.field("vec_id").to_numpy(), rows.field("label").to_numpy(), vectors


def _positives(rows: pa.StructArray, anchors: pa.StructArray, k: int) -> Iterator[tuple]:
    ids, labels, vectors = _arrays(rows)
    anchor_ids, anchor_labels, wanted = _arrays(anchors)
    for label in np.intersect1d(labels, anchor_labels):
        own, asks = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
        free = np.full(len(asks), np.inf)
        i, j, score = near_pairs(wanted[asks], vectors[own], anchor_ids[asks, None] != ids[None, own], -free, free, k)
        order = np.lexsort((ids[own[j]], -score, i))
        order = order[_first(i[order], k)]
        yield anchor_ids[asks[i[order]]], ids[own[j[order]]], score[order]


def _negatives(rows: pa.StructArray, anchors: pa.StructArray, k: int, percent: int) -> Iterator[tuple]:
    ids, labels, vectors = _arrays(rows)
    anchor_ids, anchor_labels, wanted = _arrays(anchors)
    lists = anchors.field("positives")
    sizes = lists.value_lengths().to_numpy()
    positive, high = (lists.flatten().field(f).to_numpy() for f in ("positive_id", "positive_score"))
    low = -(-percent * high // 100)
    first = np.r_[0, np.cumsum(sizes)[:-1]]
    i, j, score = near_pairs(wanted, vectors, anchor_labels[:, None] != labels[None], np.minimum.reduceat(low, first),
                             np.maximum.reduceat(high, first))
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    for place in range(sizes.max()):
        at = first[i] + np.minimum(place, sizes[i] - 1)
        fits = np.flatnonzero((place < sizes[i]) & (score >= low[at]) & (score <= high[at]))
        fits = fits[_first(i[fits], k)]
        yield anchor_ids[i[fits]], positive[at[fits]], high[at[fits]], ids[j[fits]], score[fits]


def _tiles(rows: DataFrame, total: int, name: str) -> DataFrame:
    """``rows`` in lists of about ``TILE``, dealt by a hash of their (unique) ids."""
    tile = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-total // TILE))))
    return rows.groupBy(tile.cast("int").alias(name)).agg(F.collect_list(F.struct(*rows.columns)).alias(name + "_rows"))


def _compare(tiles: DataFrame, anchors: DataFrame, asked: int, find: Callable, schema: str) -> DataFrame:
    """What ``find`` yields for every tile and every list of anchors.  Both are few and large rows:
    tiles stay where they are as long as the anchors are small enough to broadcast."""
    lists = F.explode(F.sequence(F.lit(0), F.lit(max(0, -(-asked // TILE) - 1))))
    pairs = tiles.select("tile_rows", lists.alias("block")).join(_tiles(anchors, asked, "block"), "block")
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, wanted in zip(batch.column(0), batch.column(1)):
                for found in find(rows.values, wanted.values):
                    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=names)

    return pairs.select("tile_rows", "block_rows").mapInArrow(run, schema)


def _best(found: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def usable_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector (components times ``scale``, rounded down) of the rows that take part,
    one per vec_id (the least by label, then components)."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(column("vec_id").cast("long").alias("vec_id"), column("label").cast("long").alias("label"),
                          column("embedding").cast("array<double>").alias("vector")).dropna()
    rows = rows.where(F.forall("vector", number))
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("_r"))
    return rows.select("vec_id", "_r.label", "_r.vector")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` holds vec_id, label and embedding; ``anchors`` is a condition on vec_id.  An anchor's
    positives are the ``positives`` best other rows of its label.  For each, the ``negatives`` best rows
    of other labels are returned that score at least ``percent`` % of the positive's score and no more
    than it; equal scores come by smaller vec_id, and all are returned where there are fewer.

    Rows with a null id or label, or a null or non-finite vector take no part; a repeated vec_id
    counts once; shorter vectors are filled up with zeros.  Scores are exact below 2^53.
    """
    rows = stored(usable_rows(vectors, scale), "scaled-vectors")
    total, width, asked = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if(anchors)).first()
    if width:
        missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
        rows = rows.withColumn("vector", F.concat("vector", missing))
    else:  # nothing to multiply: every score is 0
        rows = rows.withColumn("vector", F.array(F.lit(0).cast("long")))
    tiles, wanted = stored(_tiles(rows, total, "tile"), "vector-tiles"), rows.where(anchors)

    found = _compare(tiles, wanted, asked, lambda r, a: _positives(r, a, positives),
                     "vec_id long, positive_id long, positive_score long")
    chosen = _best(found, ["vec_id"], [F.desc("positive_score"), F.col("positive_id")], positives)
    lists = chosen.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = stored(wanted.join(lists, "vec_id"), "anchors")
    found = _compare(tiles, asking, asked, lambda r, a: _negatives(r, a, negatives, percent),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = _best(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

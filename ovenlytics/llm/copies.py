"""Near-copies: documents whose word shingles have a Jaccard similarity of at least 0.8.

A size-aware join.  Small sets enumerate their subsets of the size that a linked partner must
share, so two linked sets meet in a subset.  Large sets are scanned through inverted lists of the
few shingles that a linked partner cannot avoid.  The sizes at which one way gives way to the
other follow from the cost of both.  Sets that meet are compared exactly.  Equal sets are joined
first, short sketches rule out most sets that only share a passage, and comparing stops once sets are
known to be connected, so a large group of copies costs links in proportion to its size, not all its pairs.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.llm.tables import column, release_shuffles, stored, with_row_key
from ovenlytics.llm.words import mix, shingles_of, words_of
from ovenlytics.sources.tables import table_path

SIMILAR = (4, 5)  # the least similarity, as a fraction
COMMON_SHINGLES = 100_000  # frequent shingles known to all tasks; they only decide the order
GROUP_SHINGLES = 2_000_000  # shingles compared in one task at once
SKETCH = 256  # counters of a set's sketch
SKETCHED = (32, 24_000)  # sizes told apart by sketches: smaller sets are as short, larger ones could overrun a counter
SLICE = 250  # texts whose words a task holds at once
LISTED = 200_000  # entries of inverted lists read at once
BROADCAST_ROWS = 2_000_000  # short rows that are sent to all executors rather than shuffled


def least_common(a: int, b: int) -> int:
    """Shingles that sets of sizes a and b must share to be linked."""
    p, q = SIMILAR
    return -(-p * (a + b) // (p + q))


@functools.cache
def partner_sizes(n: int) -> tuple[int, ...]:
    """Sizes that a set linked with one of n shingles can have."""
    return tuple(m for m in range(max(1, n * SIMILAR[0] // SIMILAR[1]), n * SIMILAR[1] // SIMILAR[0] + 1)
                 if least_common(n, m) <= min(n, m))


def subset_count(n: int) -> int:
    return sum(math.comb(n, least_common(n, m)) for m in partner_sizes(n))


def scan_length(n: int) -> int:
    """Shingles of a set of n of which any linked partner shares one, in any fixed order."""
    return n - -(-SIMILAR[0] * n // SIMILAR[1]) + 1


def small_size(list_length: float) -> int:
    """The largest size for which listing subsets costs no more than scanning inverted lists
    with ``list_length`` entries on average."""
    n = 1
    while n < 24 and subset_count(n + 1) <= scan_length(n + 1) * (1 + list_length):
        n += 1
    return n


def set_key(shingles: np.ndarray) -> int:
    """The same 64-bit key for equal sets."""
    total = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).astype(np.int64)[0])


def meeting_points(shingles: np.ndarray, common: np.ndarray, small: int) -> np.ndarray:
    """Where a set looks for partners: subsets up to the size ``small``, and the first shingles
    (rare ones first, then by hash) if a partner can be larger than that."""
    n = len(shingles)
    if not n:
        return np.zeros(0, np.int64)
    out = []
    if n <= small:
        for m in (m for m in partner_sizes(n) if m <= small):
            size = least_common(n, m)
            parts = np.array(list(itertools.combinations(shingles, size)), np.uint64)
            seed = np.uint64(min(n, m) * 1000 + max(n, m))
            out.append(mix(mix(parts + seed).sum(1, dtype=np.uint64) + seed))
    if partner_sizes(n)[-1] > small:
        take = scan_length(n)
        late = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else np.zeros(n, bool)
        rare = shingles[~late]
        out.append(rare[:take] if len(rare) >= take else np.concatenate([rare, shingles[late][:take - len(rare)]]))
    return np.concatenate(out).astype(np.int64)


def _shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, those of ``SLICE`` texts end to end."""
    for at in range(0, len(texts), SLICE):
        yield np.concatenate(shingles_of(*words_of(texts.slice(at, SLICE))))


def frequent(sets: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Values that stand at least ``least`` times in the arrays, how often each, and the number of all values.
    Sorts in place, to hold few copies of the values at once."""
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    del sets
    values.sort()
    again = values[least - 1:] == values[:max(0, len(values) - least + 1)]
    again[1:] &= values[1:len(again)] != values[:max(0, len(again) - 1)]
    opens = np.flatnonzero(again)
    found = values[opens]
    return found, np.searchsorted(values, found, "right") - opens, len(values)


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, float]:
    """Shingles that stand in many documents, sorted, and the mean length of the inverted list
    that a shingle stands in.  Each task counts its own documents; shingles rare in all of them
    are left out, which costs time later but no links."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts, total = frequent(list(_shingles(batch.column(0))), 4)
            if total:
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.append(values.astype(np.int64), 0), "n": np.append(counts, 0),
                    "all": np.append(np.zeros(len(values), np.int64), total)})
        pa.default_memory_pool().release_unused()  # the worker lives on for other stages

    counted = stored(texts.mapInArrow(count, "shingle long, n long, all long").groupBy("shingle").agg(
        F.sum("n").alias("n"), F.sum("all").alias("all")).where("n >= 20 or all > 0"), "common-shingles")
    total, squares = counted.agg(F.sum("all"), F.sum(F.col("n").cast("double") * F.col("n"))).first()
    top = counted.where("n >= 20").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).astype(np.uint64)), 1 + (squares or 0) / max(1, total or 0)


def sketch(shingles: np.ndarray) -> bytes:
    """How many of a set's shingles fall to each of ``SKETCH`` values.  Two sets share at most the sum of
    the smaller counts."""
    return np.minimum(np.bincount((shingles >> np.uint64(32)).astype(np.int64) % SKETCH, minlength=SKETCH), 255).astype(np.uint8).tobytes()


def may_be_linked(sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Which sets have a partner among the others as far as sizes and sketches tell."""
    order = np.argsort(sizes, kind="stable")
    n, rows = sizes[order], sketches[order]
    p, q = SIMILAR
    low, high = np.searchsorted(n * q, n * p), np.searchsorted(n * p, n * q, "right")
    found = (n < SKETCHED[0]) | (n > SKETCHED[1])
    for i in range(len(n)):
        for at in range(low[i], high[i], 512):
            if found[i]:
                break
            upto = min(at + 512, high[i])
            shared = np.minimum(rows[i], rows[at:upto]).sum(1, dtype=np.uint32).astype(np.int64)
            near = (p + q) * shared >= p * (n[at:upto] + n[i])
            if at <= i < upto:
                near[i - at] = False
            if near.any():
                found[i] = True
                found[at:upto] |= near
    out = np.empty(len(n), bool)
    out[order] = found
    return out


def packed(shingles: np.ndarray) -> bytes:
    """A sorted set as the bytes of its steps, highest bytes first together.  Those of large sets are
    zeros, which Spark's compression of shuffled rows removes."""
    return np.diff(shingles, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes | pa.Buffer) -> np.ndarray:
    """The set that ``packed`` wrote."""
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel()
    return np.cumsum(steps, dtype=np.uint64)


def list_hits(owner: np.ndarray, opens: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """In how many of the inverted lists each of n sets stands.  ``owner`` holds all lists end to end."""
    total, ends, at = np.zeros(n, np.int64), np.cumsum(lengths, dtype=np.int64), 0
    while at < len(lengths):
        before = ends[at] - lengths[at]
        upto = max(at + 1, int(np.searchsorted(ends, before + LISTED, "right")))
        part = lengths[at:upto]
        where = np.arange(part.sum()) + np.repeat(opens[at:upto] - (ends[at:upto] - part - before), part)
        total += np.bincount(owner[where], minlength=n)
        at = upto
    return total


def inverted_lists(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The inverted lists of sets that stand end to end in ``values``: the sets of all lists end to end, where
    each list opens (one more entry marks the end), and the list of each value.  Positions take 32 bits, as far
    as they can, and ``values`` are let go early, as a task may hold millions."""
    kind = np.int32 if len(values) < 1 << 31 else np.int64
    by = np.argsort(values).astype(kind)
    new = np.ones(len(values), bool)
    for at in range(1, len(values), LISTED):
        part = values[by[at - 1:at + LISTED]]
        new[at:at + LISTED] = part[1:] != part[:-1]
    del values
    number = np.empty(len(by), kind)
    number[by] = np.cumsum(new, dtype=kind)
    number -= 1
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[by]
    del by
    return owner, np.append(np.flatnonzero(new).astype(kind), kind(len(new))), number


def linked_sets(keys: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets that similar pairs connect: (key, smallest key of its group).

    Scans the inverted lists of the sets' shingles; a set is compared only while some set of a
    fitting size is not connected with it yet."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    keys, sizes = keys[order], sizes[order]
    values = [np.concatenate([sets[i] for i in order])]
    del sets
    owner, opens, number = inverted_lists(values.pop(), sizes)  # handed over, so that they can be let go
    ends = np.cumsum(sizes)
    group = np.arange(len(keys))
    p, q = SIMILAR
    for i in range(1, len(keys)):
        low = int(np.searchsorted(sizes[:i] * q, sizes[i] * p))
        if low == i or (group[low:i] == group[i]).all():
            continue
        own = number[ends[i] - sizes[i]:ends[i]]
        shared = list_hits(owner, opens[own], opens[own + 1] - opens[own], len(keys))[low:i]
        near = low + np.flatnonzero(q * shared >= p * (sizes[low:i] + sizes[i] - shared))
        joined = np.unique(np.append(group[near], group[i]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    least = keys.copy()
    np.minimum.at(least, group, keys)
    return [(int(k), int(m)) for k, m in zip(keys, least[group]) if k != m]


def connected(links: DataFrame) -> DataFrame:
    """node and root (the smallest node that links reach) for every node of ``links`` (a, b).

    Every round each node takes the smallest root among its neighbours', then its root's own;
    rounds end when nothing changes.  Each round is a stored table."""
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")).withColumnRenamed("a", "node"), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        own = roots.select(F.col("node").alias("r"), F.col("root").alias("further"))
        new = stored(step.join(own, F.col("root") == F.col("r")).select("node", "old", F.least("root", "further").alias("root")), "roots")
        changed = new.where("old != root").head(1)
        roots = new.select("node", "root")
        if not changed:
            return roots


def _sent_if_small(ids: DataFrame) -> DataFrame:
    """A stored table of ids, marked to be sent to all executors if its counted rows are few
    enough; a join shuffles it otherwise."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links reach) of every row.

    Texts of fewer than five words count as one shingle; null and blank texts have none and are
    linked with nothing.  Repeated rows come back as often as they stand in the input.  A row
    without an id gets the component of its text's copies, and is not compared with others if it
    has none.
    """
    rows = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).cast("string").alias("text"))
    common, length = common_shingles(rows.select("text"))
    small = small_size(length)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                sets = shingles_of(*words_of(part.column(1)))
                points = [meeting_points(s, common, small) for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(p) for p in points])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(points))),
                     pa.array([sketch(s) for s in sets], pa.binary())], ["doc_id", "n", "key", "points", "sketch"])
        pa.default_memory_pool().release_unused()

    known = stored(rows.mapInArrow(describe, "doc_id long, n long, key long, points array<long>, sketch binary"), "shingle-sets")
    first = stored(known.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.max("n").alias("n")), "distinct-sets")

    # Of equal sets one looks for partners.  A point where several meet puts them into the group of
    # its first document.
    single = known.join(_sent_if_small(first.select("key", F.col("first").alias("doc_id"))), ["key", "doc_id"], "left_semi")
    points = single.select("doc_id", F.explode(F.array_distinct("points")).alias("point"))
    shared = (points.groupBy("point").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
              .where("leader != last").select("point", "leader"))
    groups = stored(points.join(shared, "point").select("leader", "doc_id").distinct().join(
        first.select(F.col("first").alias("doc_id"), "n"), "doc_id"), "copy-groups")

    release_shuffles(docs.sparkSession)

    # A set stays in a group if another one there has a fitting size.  Sizes within one step of this
    # scale may fit; each group has a few dozen steps at most.
    step = F.floor(F.log("n") / math.log(SIMILAR[1] / SIMILAR[0]))
    steps = (groups.groupBy("leader", step.alias("step")).agg(F.count("*").alias("sets"), F.sum("n").alias("n"))
             .groupBy("leader").agg(F.collect_list(F.struct("step", "sets")).alias("steps"),
                                    F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks")))
    fits = F.exists("steps", lambda s: (F.abs(s["step"] - step) <= 1) & ((s["step"] != step) | (s["sets"] > 1)))

    # A group too large for one task is cut into blocks, and every two blocks meet once.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    places = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))
    placed = groups.join(steps, "leader").where(fits).select("doc_id", "n", "leader", F.inline(places))

    # Sketches tell most sets of a group apart; only sets that may have a partner there are compared.
    def look(group: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
        return group.drop_columns(["n", "sketch"]).filter(pa.array(may_be_linked(group.column("n").to_numpy(), sketches)))

    near = placed.join(single.select("doc_id", "sketch"), "doc_id").groupBy("leader", "i", "j").applyInArrow(
        look, "doc_id long, leader long, i long, j long")
    wanted = stored(near.groupBy("doc_id").agg(F.collect_list(F.struct("leader", "i", "j")).alias("places")), "compared-sets")
    release_shuffles(docs.sparkSession)

    # The sets themselves are only made for documents that met another.
    def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                sets = shingles_of(*words_of(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([set_key(s) for s in sets], pa.int64()), pa.array(
                    [packed(s) for s in sets], pa.binary())], ["places", "key", "shingles"])
        pa.default_memory_pool().release_unused()

    sets = (rows.join(_sent_if_small(wanted), "doc_id").select("places", "text")
            .mapInArrow(describe_sets, "places array<struct<leader: long, i: long, j: long>>, key long, shingles binary")
            .select(F.explode("places").alias("place"), "key", "shingles").select("place.*", "key", "shingles"))

    def compare(group: pa.Table) -> pa.Table:
        keys, first = np.unique(group.column("key").to_numpy(), return_index=True)
        packs = group.column("shingles")
        links = linked_sets(keys, [unpacked(packs[i].as_buffer()) for i in first.tolist()])
        pa.default_memory_pool().release_unused()
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = sets.groupBy("leader", "i", "j").applyInArrow(compare, "a long, b long")
    roots = connected(links)
    placed = first.join(roots, F.col("key") == F.col("node"), "left").select("key", "first", F.coalesce("root", "key").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = placed.join(smallest, "root").select("key", "component_id")
    return known.select("doc_id", "n", "key").join(classes, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-copies: the one with the smallest id, also where
    ids repeat.  A row without an id is only kept if no row of its group has one."""
    rows, key = with_row_key(docs)
    ids = rows.select(column(key).alias("row"), column(doc_id).cast("long").alias("id"))
    found = stored(near_copies(rows, key, text).select(F.col("doc_id").alias("row"), "component_id"), "row-groups")
    kept = found.join(ids, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")).select("first.row")
    copied = stored(found.join(kept, "row", "left_anti").select(F.col("row").alias("copied")), "copied-rows")
    release_shuffles(docs.sparkSession)
    return rows.join(_sent_if_small(copied), column(key) == F.col("copied"), "left_anti").drop(key)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_copies(spark.read.parquet(table_path(folder, "documents")))

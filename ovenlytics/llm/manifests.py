"""Merkle manifests: one digest for a dataset, and a proof for every row.

Each group's rows are the leaves of a tree in the order of their ids.  No one sorts them: tasks
write the ids of each (group, range of ids) as a compressed bitmap, the bitmaps are merged, and a
directory keeps how many ids stand before each.  A rank query on the bitmap then gives a row's place
among the leaves.  Places are keys: digests go into slot arrays of up to ``16 ** LEVELS`` leaves, each
of which reduces several levels at once.  The groups' roots are the leaves of one more tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ovenlytics.llm.tables import column, stored

FAN = 16  # digests hashed together
LEVELS = 4  # reduced in one step
_BITS = 16  # ids that differ only in their last 16 bits share a bitmap
_SLOTS = FAN ** LEVELS
_FIRST = -(1 << 62)  # bitmap of rows without an id


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each with its length in UTF-8 bytes before it; null is ``-``."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]).cast("binary"), 256)


# ---- places among the leaves -----------------------------------------------------

def _packed(bits: np.ndarray) -> bytes:
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def _bits(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).astype(bool)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = batch.column(0).dictionary_encode()
        keys = np.stack([trees.indices.to_numpy(), batch.column(1).to_numpy()])
        different, which = np.unique(keys, axis=1, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        edges = np.searchsorted(which.ravel()[order], np.arange(different.shape[1] + 1))
        slots, out = batch.column(2).to_numpy(), []
        for a, b in zip(edges[:-1], edges[1:]):
            bits = np.zeros(1 << _BITS, bool)
            bits[slots[order[a:b]]] = True
            out.append(_packed(bits))
        yield pa.RecordBatch.from_arrays([trees.dictionary.take(pa.array(different[0])), pa.array(different[1]),
                                          pa.array(out, pa.binary())], names=["tree", "range", "ids"])


def _merge(part: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _BITS, bool)
    for packed in part.column("ids"):
        bits |= _bits(packed.as_py())
    return pa.table({"tree": part.column("tree")[:1], "range": part.column("range")[:1],
                     "ids": pa.array([_packed(bits)], pa.binary()), "n": [int(bits.sum())]})


def with_starts(counts: DataFrame, order: str) -> DataFrame:
    """``counts`` (tree, ``order``, n and more; one row per tree and ``order``) with ``start``, the sum of n
    before the row in its tree, and ``size``, the tree's sum.  Large trees are summed in stretches."""
    dealt = counts.repartitionByRange("tree", order).withColumn("stretch", F.spark_partition_id())
    rows = stored(dealt, "directory")
    upto = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    stretches = (rows.groupBy("tree", "stretch").agg(F.sum("n").alias("_n"))
                 .withColumn("_before", F.coalesce(F.sum("_n").over(upto("tree", "stretch")), F.lit(0)))
                 .withColumn("size", F.sum("_n").over(Window.partitionBy("tree"))))
    within = F.coalesce(F.sum("n").over(upto("tree", "stretch", order)), F.lit(0))
    return (rows.withColumn("_within", within).join(stretches, ["tree", "stretch"])
            .withColumn("start", F.col("_before") + F.col("_within")).drop("stretch", "_n", "_before", "_within"))


def _rank(rows: pa.Table, directory: pa.Table) -> pa.Table:
    if not len(rows):
        return rows.drop_columns(["range", "slot"]).append_column("place", pa.array([], pa.int64())).append_column(
            "size", pa.array([], pa.int64()))
    before = np.cumsum(_bits(directory.column("ids")[0].as_py())) - 1 + directory.column("start")[0].as_py()
    out = rows.drop_columns(["range", "slot"])
    out = out.append_column("place", pa.array(before[rows.column("slot").to_numpy()]))
    return out.append_column("size", pa.repeat(directory.column("size")[0], len(rows)).cast(pa.int64()))


def with_places(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, id and more) with ``place``, the number of smaller ids in the tree, and ``size``,
    the tree's number of different ids; id gives way."""
    keyed = (rows.withColumn("range", F.coalesce(F.shiftright("id", _BITS), F.lit(_FIRST)))
             .withColumn("slot", F.coalesce(F.col("id").bitwiseAND((1 << _BITS) - 1), F.lit(0)).cast("int")).drop("id"))
    bitmaps = keyed.select("tree", "range", "slot").mapInArrow(_bitmaps, "tree string, range long, ids binary")
    merged = bitmaps.groupBy("tree", "range").applyInArrow(_merge, "tree string, range long, ids binary, n long")
    rest = [f"{column_} {kind}" for column_, kind in keyed.drop("range", "slot").dtypes]
    return (keyed.groupBy("tree", "range").cogroup(with_starts(merged, "range").groupBy("tree", "range"))
            .applyInArrow(_rank, ", ".join([*rest, "place long", "size long"])))


# ---- the trees -------------------------------------------------------------------

def _depth(size: int) -> int:
    """Levels that one step reduces in a tree that still has ``size`` nodes."""
    depth = 0
    while depth < LEVELS and FAN ** depth < size:
        depth += 1
    return depth


def _reduced(slots: np.ndarray, depth: int) -> list[np.ndarray]:
    """The digests of all levels, from the slots to what ``depth`` levels leave."""
    levels = [slots]
    for _ in range(depth):
        below = levels[-1]
        levels.append(np.array([sha256(below[k:k + FAN].tobytes()).hexdigest() for k in range(0, len(below), FAN)], "S64"))
    return levels


def _levels(part: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Slots of a part's nodes, and the digests of all its levels.  Of several digests for one slot
    the least counts."""
    places = part.column("place").to_numpy() % _SLOTS
    digests = np.array(part.column("digest").to_pylist(), "S64")
    slots = np.full(places.max() + 1, b"", "S64")
    slots[places] = digests
    if (slots[places] != digests).any():
        order = np.argsort(digests, kind="stable")[::-1]
        slots[places[order]] = digests[order]
    return places, _reduced(slots, _depth(part.column("size")[0].as_py()))


def _up(part: pa.Table) -> pa.Table:
    _, levels = _levels(part)
    return pa.table({"tree": part.column("tree")[:1], "place": [part.column("place")[0].as_py() // _SLOTS],
                     "size": [-(-part.column("size")[0].as_py() // _SLOTS)], "digest": [levels[-1][0].decode()]})


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / _SLOTS))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Nodes (tree, place, size, digest) of every step, from ``nodes`` to one node per tree."""
    steps = [nodes]
    while len(steps) == 1 or (steps[-1].agg(F.max("size")).first()[0] or 1) > 1:
        up = _blocks(steps[-1]).select("tree", "place", "size", "digest", "block").groupBy("tree", "block")
        steps.append(stored(up.applyInArrow(_up, "tree string, place long, size long, digest string"), "tree-step"))
    return steps


_PATH = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
_ABOVE = "path array<struct<before: binary, after: binary>>, subroot string, root string"


def _way(levels: list[np.ndarray], at: int) -> list[tuple[bytes, bytes]]:
    """The digests before and after a node in its run, level by level."""
    out = []
    for level in levels[:-1]:
        own, run = at % FAN, level[at - at % FAN:at - at % FAN + FAN]
        out.append((run[:own].tobytes(), run[own + 1:].tobytes()))
        at //= FAN
    return out


def _above(part: pa.Table) -> list[tuple[bytes, bytes]]:
    return [(step["before"], step["after"]) for step in part.column("path")[0].as_py()]


def _down(part: pa.Table, above: pa.Table) -> pa.Table:
    kept = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", _PATH), ("subroot", pa.string()), ("root", pa.string())])
    if not len(part):
        return kept.empty_table()
    places, levels = _levels(part)
    rest = _above(above)
    paths = [[{"before": b, "after": a} for b, a in _way(levels, at) + rest] for at in places.tolist()]
    return pa.table([part.column("tree").combine_chunks(), part.column("place").combine_chunks(), pa.array(paths, _PATH),
                     pa.repeat(above.column("subroot")[0], len(part)), pa.repeat(above.column("root")[0], len(part))], schema=kept)


def _proofs(part: pa.Table, above: pa.Table) -> pa.Table:
    places, levels = _levels(part) if len(part) else (np.zeros(0, int), [])
    rest = _above(above) if len(part) else []
    rest_text, proofs, folded = b"".join(b + a for b, a in rest), [], []
    found = part.column("found").to_pylist()
    for at, digest in zip(places.tolist(), found):
        way, own = _way(levels, at), digest.encode()
        proofs.append(sha256(b"".join(b + a for b, a in way) + rest_text).hexdigest())
        for before, after in way + rest:
            own = sha256(before + own + after).hexdigest().encode()
        folded.append(own.decode())
    out = part.drop_columns(["tree", "place", "size", "digest", "found", "block"]).append_column("leaf", part.column("digest"))
    for name in ("subroot", "root"):
        value = above.column(name)[0] if len(part) else None
        out = out.append_column(name, pa.array([value.as_py()] * len(part) if len(part) else [], pa.string()))
    return out.append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(folded, pa.string()))


def _under(nodes: DataFrame, above: DataFrame):
    """Nodes cogrouped with the row of ``above`` that stands for their block."""
    return _blocks(nodes).groupBy("tree", "block").cogroup(above.withColumnRenamed("place", "block").groupBy("tree", "block"))


def manifest(docs: DataFrame, group: str, doc_id: str, leaf: Column, found: Column | None = None) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified for every row of ``docs``.

    ``leaf`` is a row's digest, ``found`` the digest of the row as it is now (by default the same).
    Groups are ordered by their text's UTF-8 bytes, null first.  ``proof_sha256`` digests the siblings
    on the way to the root, and ``folded_root`` is the root that ``found`` gives with them: a row is
    verified if that is the root.

    A group holds one leaf per id; rows without an id share one that comes first.  Where rows repeat an
    id the least digest is the leaf, so copies are verified and rows that differ from it are not.
    Ids should be numbered without large gaps: every range of 65,536 ids in use costs a task's call.
    """
    tree = F.coalesce(F.concat(F.lit("1"), column(group).cast("string")), F.lit("0"))
    rows = stored(docs.select(tree.alias("tree"), column(doc_id).cast("long").alias("id"), column(doc_id).alias("doc_id"),
                              leaf.alias("digest"), (leaf if found is None else found).alias("found")), "leaves")
    steps = _climb(stored(with_places(rows), "placed-leaves"))

    groups = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.lit(1).cast("long").alias("n"), "digest")
    top = _climb(stored(with_starts(groups, "group").select("tree", "group", F.col("start").alias("place"), "size", "digest"),
                        "group-roots"))
    above = top[-1].select("tree", "place", F.array().cast("array<struct<before: binary, after: binary>>").alias("path"),
                           F.lit("").alias("subroot"), F.col("digest").alias("root"))
    down = f"tree string, place long, {_ABOVE}"
    for nodes in reversed(top[:-1]):
        above = _under(nodes.select("tree", "place", "size", "digest"), above).applyInArrow(_down, down)
    above = (top[0].drop("tree").join(above.drop("tree", "subroot"), "place")
             .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root"))
    for nodes in reversed(steps[1:-1]):
        above = _under(nodes, above).applyInArrow(_down, down)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    out = _under(steps[0], above).applyInArrow(
        _proofs, f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))

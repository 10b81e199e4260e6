"""Passages that documents share: every byte of a 200-byte string that also starts elsewhere.

Suffixes are ordered column by column: each round puts one more byte of every text in front of
its latest suffix and updates the Burrows-Wheeler transform of the collection and the common
prefixes of neighbouring suffixes.  Whole documents would need as many rounds as the longest one
has bytes, so texts are first cut into parts of at most ``LENGTH + WINDOWS - 1`` bytes.  A 200-byte
string is filed under the smallest hash of the ``ANCHOR``-byte strings in it, and a part is a run
of strings filed under one hash.  Equal strings are thus filed together, wherever they stand, and
only files with different parts need the construction.  Where very many parts share a file, their
strings are counted one by one instead, so no file outgrows a task.  Parts and such single strings
are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.llm.tables import column, release_shuffles, stored
from ovenlytics.llm.words import mix, text_bytes
from ovenlytics.sources.tables import table_path

LENGTH = 200  # bytes of a string that counts as repeated
ANCHOR = 64  # bytes of the strings by whose hashes parts are filed; a power of two
WINDOWS = LENGTH - ANCHOR + 1  # anchors in a string, and the most strings in a part
STRETCH = 1 << 17  # bytes hashed at once; small enough for a processor cache
BLOCK_BYTES = 1 << 19  # of parts whose suffixes are ordered together
CROWD = 20_000  # parts under one hash beyond which their strings are filed singly
END = 255  # stands for "no byte before this suffix"; never part of UTF-8

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end]."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), len(data) + 1)[starts])


def cut(data: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parts of ``data``: start, end, the hash they are filed under, their own hash, and whether a
    string may stand in them twice.  ``usable`` tells where a string of ``LENGTH`` bytes may start."""
    anchors, power, have = _VALUES[data], _BASE, 1
    while have < ANCHOR:
        anchors = anchors[:-have] * np.uint64(power) + anchors[have:]
        power, have = power * power % 2**64, have * 2
    anchors = mix(anchors)
    least = _slide(np.minimum, anchors, WINDOWS)

    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (usable[1:] != usable[:-1])
    runs = np.flatnonzero(new)
    new[:-1] |= (np.arange(len(least)) - np.repeat(runs[:-1], np.diff(runs))) % WINDOWS == 0
    runs = np.flatnonzero(new)
    first, last = runs[:-1], runs[1:] - 1
    first, last = first[usable[first]], last[usable[first]]

    # A string can only stand twice in a part that holds its smallest anchor twice.
    edge = np.zeros(WINDOWS - 1, np.uint64)
    chosen = np.flatnonzero(anchors == _slide(np.maximum, np.concatenate([edge, least, edge]), WINDOWS))
    twice = (anchors[chosen[1:]] == anchors[chosen[:-1]]) & (np.diff(chosen) <= WINDOWS)
    one, other = chosen[:-1][twice], chosen[1:][twice]
    own = np.searchsorted(other, last + WINDOWS - 1, "right") > np.searchsorted(one, first)
    ends = last + LENGTH
    return first, ends, least[first].astype(np.int64), _hashes(data, first, ends).astype(np.int64), own


def _lowest(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The smallest of values[start:end] for each of the given ranges, none of them empty."""
    if not len(starts):
        return np.zeros(0, values.dtype)
    by = np.argsort(starts, kind="stable")
    out = np.empty(len(starts), values.dtype)
    out[by] = np.minimum.reduceat(np.append(values, values[:1]), np.column_stack([starts[by], ends[by]]).ravel())[::2]
    return out


def repeated_starts(data: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where in ``data`` a string starts that also starts elsewhere in the same collection.

    The collection's texts end at ``ends`` and have ``sizes`` bytes; strings do not cross them."""
    texts = len(ends)
    before = np.full(texts, END, np.uint8)  # the byte in front of each suffix, in the suffixes' order
    shared = np.zeros(texts, np.uint8)  # common prefix with the suffix in front, LENGTH at most
    counts = np.zeros(257, np.int64)  # suffixes by their first byte
    live, at = np.arange(texts), np.arange(texts)  # unfinished texts, and where their latest suffixes stand
    for size in range(1, int(sizes.max(initial=0)) + 1):
        unfinished = sizes[live] >= size
        live, at = live[unfinished], at[unfinished]
        symbols = data[ends[live] - size].astype(np.int64)
        by = np.lexsort((at, symbols))
        live, at, symbols = live[by], at[by], symbols[by]
        before[at] = symbols
        counts += np.bincount(symbols, minlength=257)

        # Longer suffixes are ordered by their first byte, then as the suffixes behind it.
        order = np.argsort(before, kind="stable")
        files = np.cumsum(counts) - counts  # where suffixes with each first byte begin
        borders = np.flatnonzero(np.diff(symbols, prepend=END, append=END))
        rank = np.concatenate([files[symbols[a]] + np.searchsorted(order[files[symbols[a]]:files[symbols[a] + 1]], at[a:b])
                               for a, b in zip(borders[:-1], borders[1:])])
        here = at

        front, behind = np.zeros(len(rank), np.uint8), np.zeros(len(rank), np.uint8)
        known = len(before) - texts + len(rank)
        near = order[np.maximum(rank - 1, 0)]
        same = (rank > 0) & (before[near] == before[here])
        front[same] = np.minimum(_lowest(shared, near[same] + 1, here[same] + 1), LENGTH - 1) + 1
        near = order[np.minimum(rank + 1, known - 1)]
        follows = rank + 1 < known
        same = follows & (before[near] == before[here])
        behind[same] = np.minimum(_lowest(shared, here[same] + 1, near[same] + 1), LENGTH - 1) + 1

        at = texts + rank
        where = at - np.arange(len(at))
        before, shared = np.insert(before, where, END), np.insert(shared, where, front)
        shared[at[follows] + 1] = behind[follows]

    found = shared >= LENGTH
    found[:-1] |= found[1:]
    rank = np.empty(len(before), np.int64)
    rank[np.argsort(before, kind="stable")] = np.arange(len(before))
    out = np.zeros(len(data), bool)
    live, at = np.arange(texts), np.arange(texts)
    for size in range(1, int(sizes.max(initial=0)) + 1):
        unfinished = sizes[live] >= size
        live, at = live[unfinished], texts + rank[at[unfinished]]
        out[ends[live] - size] = found[at]
    return out


def covered(starts: np.ndarray) -> np.ndarray:
    """Start, end, start, end ... of the bytes covered by strings that start where ``starts`` is true."""
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.int64)
    gap = np.flatnonzero(np.diff(first) > LENGTH)
    return np.column_stack([first[np.append(0, gap + 1)], first[np.append(gap, len(first) - 1)] + LENGTH]).ravel()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of whole texts (id, n, text)."""
    for batch in batches:
        data, texts = text_bytes(batch.column(2))
        ids, counts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        room = np.repeat(texts[1:], np.diff(texts))  # where the text of each byte ends
        for at in range(0, len(data) - LENGTH + 1, STRETCH):
            piece = data[at:at + STRETCH + LENGTH - 1]
            places = np.arange(at, at + len(piece) - LENGTH + 1)
            first, ends, key, body, own = cut(piece, places + LENGTH <= room[places])
            row = np.searchsorted(texts, first + at, "right") - 1
            yield pa.RecordBatch.from_pydict({
                "id": ids[row], "key": key, "body": body, "start": first + at - texts[row], "size": (ends - first).astype(np.int32),
                "n": counts[row], "own": own})


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the given parts (id, n, text, parts) by its own hash."""
    for batch in batches:
        for row in batch.to_pylist():
            data = np.frombuffer(row["text"].encode(), np.uint8)
            for part in row["parts"]:
                piece = data[part["start"]:part["start"] + part["size"]]
                first = np.arange(len(piece) - LENGTH + 1)
                yield pa.RecordBatch.from_pydict({
                    "id": np.full(len(first), row["id"]), "start": first + part["start"],
                    "key": _hashes(piece, first, first + LENGTH).astype(np.int64), "n": np.full(len(first), row["n"])})


def _part_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the given parts (text, parts)."""
    for batch in batches:
        for text, parts in zip(batch.column(0), batch.column(1)):
            data, parts = text.as_py().encode(), parts.as_py()
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([p["key"] for p in parts], pa.int64()), "body": pa.array([p["body"] for p in parts], pa.int64()),
                "n": pa.array([p["n"] for p in parts], pa.int64()),
                "data": pa.array([data[p["start"]:p["start"] + p["size"]] for p in parts], pa.binary())})


def _compare(parts: pd.DataFrame) -> pd.DataFrame:
    """The covered bytes of parts that are filed together."""
    sizes = parts["data"].str.len().to_numpy(np.int64)
    ends = np.cumsum(sizes)
    starts = repeated_starts(np.frombuffer(b"".join(parts["data"]), np.uint8), ends, sizes)
    spans = [np.array([0, size]) if n > 1 else covered(starts[end - size:end]) for n, end, size in zip(parts["n"], ends, sizes)]
    out = pd.DataFrame({"key": parts["key"], "body": parts["body"], "spans": spans})
    return out[[len(s) > 0 for s in spans]]


def repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each different text of ``docs`` once: digest (its MD5), text, and spans, an array of start and
    end in bytes that covers what is repeated (spans may overlap; null if nothing is).

    A null text counts as empty.  A text of fewer than 200 bytes repeats nothing; one of 200 bytes
    or more that stands in several rows is repeated as a whole.
    """
    spark = docs.sparkSession
    texts = stored(docs.select(F.coalesce(column(text).cast("string"), F.lit("")).alias("text")).groupBy("text").count().select(
        F.monotonically_increasing_id().alias("id"), F.least("count", F.lit(2)).alias("n"), "text"), "different-texts")
    parts = stored(texts.mapInArrow(_parts, "id long, key long, body long, start long, size int, n long, own boolean"), "parts")
    release_shuffles(spark)

    # A hash with one part is settled by counting; others need their suffixes ordered.
    filed = parts.groupBy("key").agg(F.sum("n").alias("total"), F.count("*").alias("parts"), F.max("own").alias("own"),
                                     (F.min("body") != F.max("body")).alias("differ")).where("total > 1 or own")
    way = F.when(~F.col("differ") & (F.col("total") > 1), "whole").when(F.col("parts") > CROWD, "single").otherwise("order")
    placed = stored(parts.drop("own").join(filed.select("key", way.alias("way")), "key"), "shared-parts")
    ordered = placed.where("way = 'order'")
    found = placed.where("way = 'whole'").select("id", "start", (F.col("start") + F.col("size")).alias("end"))

    # Of equal parts one is fetched.
    wanted = stored(ordered.groupBy("key", "body").agg(F.min(F.struct("id", "start", "size")).alias("at"), F.sum("n").alias("n")), "ordered-parts")
    blocks = 1 + (wanted.agg(F.sum("at.size")).first()[0] or 0) // BLOCK_BYTES
    lists = wanted.groupBy(F.col("at.id").alias("id")).agg(F.collect_list(F.struct("key", "body", "n", "at.start", "at.size")).alias("parts"))
    compared = stored(texts.join(lists, "id").select("text", "parts").mapInArrow(_part_bytes, "key long, body long, n long, data binary")
                      .groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks))).applyInPandas(_compare, "key long, body long, spans array<long>"), "compared-parts")
    release_shuffles(spark)
    pairs = F.transform(F.sequence(F.lit(0), F.size("spans") - 2, F.lit(2)), lambda i: F.struct(
        (F.col("start") + F.get("spans", i)).alias("start"), (F.col("start") + F.get("spans", i + 1)).alias("end")))
    found = found.union(ordered.join(compared, ["key", "body"]).select("id", F.explode(pairs).alias("span")).select("id", "span.start", "span.end"))

    crowded = placed.where("way = 'single'")
    if crowded.head(1):
        lists = crowded.groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("parts"))
        single = stored(texts.join(lists, "id").select("id", "n", "text", "parts").mapInArrow(
            _single_strings, "id long, start long, key long, n long"), "single-strings")
        again = single.groupBy("key").agg(F.sum("n").alias("total")).where("total > 1")
        found = found.union(single.join(again, "key", "left_semi").select("id", "start", (F.col("start") + LENGTH).alias("end")))

    spans = stored(found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")
    release_shuffles(spark)
    return texts.join(spans, "id", "left").select(F.md5("text").alias("digest"), "text", "spans")


def without_spans(data: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """``data`` without the bytes in ``spans``, and how many unbroken runs were removed."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each different text of ``docs`` once: digest (its MD5), n_bytes, n_spans (removed runs) and
    kept, the bytes that remain; a cut may fall inside a character."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t.encode() for t in part.column(1).to_pylist()]
                done = [without_spans(t, s) for t, s in zip(texts, part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).cast(pa.string()), pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([runs for _, runs in done], pa.int64()), pa.array([kept for kept, _ in done], pa.binary())],
                    ["digest", "n_bytes", "n_spans", "kept"])

    return repeated_passages(docs, text).mapInArrow(remove, "digest string, n_bytes long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once passages that stand elsewhere too are removed."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    done = stored(remove_repeats(docs).select(
        "digest", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")), "kept-texts")
    return docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest")).join(done, "digest").drop("digest")

"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to ``ORDER`` bytes long, says how often each byte
followed.  A text's code length under a tree is exact: the byte is coded in its longest known
context; a byte that never followed there costs an escape, after which the next shorter context
codes it with the bytes already ruled out.  The counts stay as learned while texts are scored,
and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.llm.tables import column, free_name, with_text_columns
from ovenlytics.llm.words import text_bytes
from ovenlytics.sources.tables import table_path

ORDER = 4  # bytes of the longest context
NODES = 1_000_000  # most (context, byte) entries over all trees; rarer ones are left out evenly
UNKNOWN = "und"
_SLICE = 1 << 20  # bytes looked at together
_MASKS = [(1 << 8 * (order + 1)) - 1 for order in range(ORDER + 1)]


def byte_runs(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each byte with the ``ORDER`` bytes before it as one integer (the byte comes last; zeros stand
    before a text), slice by slice with the slice's position.  ``starts`` are the texts' borders."""
    texts = starts[:-1][np.diff(starts) > 0]
    for at in range(0, len(data), _SLICE):
        size = min(_SLICE, len(data) - at)
        runs = np.zeros(size, np.int64)
        for back in range(ORDER, -1, -1):
            runs <<= 8
            skip = max(0, back - at)
            runs[skip:] |= data[at - back + skip:at - back + size]
        for place in range(ORDER - 1, -1, -1):  # near a text's start fewer bytes stand before
            own = texts[(texts + place >= at) & (texts + place < at + size)] + place - at
            runs[own] &= _MASKS[place]
        yield at, runs


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted array ``known``, and whether they are there."""
    if not len(known):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


@dataclass
class _Level:
    """The contexts of one length: entries (context and byte), and sums over each context."""

    entries: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray  # different bytes seen in the context
    shorter: np.ndarray  # how often those bytes followed the next shorter context


class ContextTree:
    """One language's counts, frozen."""

    def __init__(self, orders: np.ndarray, runs: np.ndarray, counts: np.ndarray):
        self.levels: list[_Level] = []
        for order in range(ORDER + 1):
            own = orders == order
            sort = np.argsort(runs[own])
            entries, seen = runs[own][sort], counts[own][sort].astype(float)
            contexts, first = np.unique(entries >> 8, return_index=True)
            add = lambda values: np.add.reduceat(values, first) if len(first) else np.zeros(0)
            shorter = np.zeros(len(entries))
            if order:
                at, there = _find(self.levels[-1].entries, entries & _MASKS[order - 1])
                shorter = np.where(there, self.levels[-1].counts[at], 0.0) if len(self.levels[-1].counts) else shorter
            self.levels.append(_Level(entries, seen, contexts, add(seen), add(np.ones(len(entries))), add(shorter)))

    def code_lengths(self, runs: np.ndarray) -> np.ndarray:
        """Bits that the last byte of each run costs after the bytes before it."""
        bits, open_ = np.zeros(len(runs)), np.ones(len(runs), bool)
        ruled_out, kinds_out = np.zeros(len(runs)), np.zeros(len(runs))
        for order in range(ORDER, -1, -1):
            level, wanted = self.levels[order], runs & _MASKS[order]
            node, known = _find(level.contexts, wanted >> 8)
            if not known.any():
                continue
            left = np.where(known, level.totals[node] - ruled_out, 0)
            kinds = np.where(known, level.kinds[node] - kinds_out, 0)
            usable = open_ & (left > 0)
            entry, seen = _find(level.entries, wanted)
            hit = usable & seen
            bits[usable] += np.log2((left + kinds)[usable])
            bits[hit] -= np.log2(level.counts[entry[hit]])
            escape = usable & ~seen
            bits[escape] -= np.log2(kinds[escape])
            open_ &= ~hit
            ruled_out = np.where(known, level.shorter[node], 0)
            kinds_out = np.where(known, level.kinds[node], 0)
        alone = self.levels[0].kinds[0] if len(self.levels[0].kinds) else 0
        bits[open_] += np.log2(max(1, 256 - alone))
        return bits


@dataclass
class LanguageModel:
    """A context tree per language, and the bits that naming the language costs."""

    names: list[str]
    trees: list[ContextTree]
    naming: np.ndarray

    def text_lengths(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Code length in bits of every text under every language."""
        data, starts = text_bytes(texts)
        bits = np.tile(self.naming, (len(starts) - 1, 1))
        for at, runs in byte_runs(data, starts):
            different, which = np.unique(runs, return_inverse=True)
            edges = np.clip(starts - at, 0, len(which))
            touched = np.flatnonzero(np.diff(edges))
            for k, tree in enumerate(self.trees):
                sums = np.concatenate([[0.0], np.cumsum(tree.code_lengths(different)[which])])
                bits[touched, k] += sums[edges[touched + 1]] - sums[edges[touched]]
        return bits


def context_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """lang, context length (``context``), run (context and byte as one integer) and n over the
    whole texts of ``docs``.  Rows without a language or text do not count."""
    rows = docs.select(column(lang).cast("string").alias("lang"), column(text).cast("string").alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in pc.unique(batch.column(0)):
                for _, runs in byte_runs(*text_bytes(batch.column(1).filter(pc.equal(batch.column(0), name)))):
                    different, n = np.unique(runs, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(name, len(different)), pa.array(different), pa.array(n.astype(np.int64))],
                        names=["lang", "run", "n"])

    longest = rows.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("context"), F.col("run").bitwiseAND(F.lit(m)).alias("run"))
                                 for k, m in enumerate(_MASKS)]))
    return (longest.select("lang", levels.alias("_l"), "n").groupBy("lang", "_l.context", "_l.run")
            .agg(F.sum("n").alias("n")))


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", nodes: int = NODES) -> LanguageModel:
    """Context trees from all ``docs`` with a text and a language.

    Counts cover all texts.  The trees keep the entries seen at least 1, 2, 4, ... times, the least
    such number with which no more than ``nodes`` remain, so their size is bounded whatever the
    input.  An entry's shorter contexts are seen at least as often, so no tree has gaps.
    """
    counts = context_counts(docs, text, lang).persist()
    try:
        power = F.floor(F.log2("n")).cast("int")
        steps = dict(counts.groupBy(power.alias("power")).count().collect())
        least = 0
        while sum(n for p, n in steps.items() if p >= least) > nodes:
            least += 1
        kept = counts.where(F.col("n") >= 2 ** least).toArrow()
    finally:
        counts.unpersist()
    langs, order, run, n = (kept.column(c).combine_chunks() for c in ("lang", "context", "run", "n"))
    names, trees, sizes = sorted(pc.unique(langs).to_pylist()), [], []
    for name in names:
        own = pc.equal(langs, name)
        tree = ContextTree(*(c.filter(own).to_numpy(zero_copy_only=False) for c in (order, run, n)))
        trees.append(tree)
        sizes.append(tree.levels[0].totals.sum())
    return LanguageModel(names, trees, -np.log2(np.array(sizes) / max(1.0, sum(sizes))))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``lang_pred`` and ``score``, the chance of that language
    among the learned ones under their code lengths.

    Whole texts are scored.  Texts that are null or hold no letter get ``und`` and 0, as do all
    texts if no language was learned; of equally good languages the first by name is taken.  Every
    row comes back once; input columns of these names are replaced.
    """
    keep = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")] if keep is None else keep
    flag = free_name(docs.columns)
    marked = docs.withColumn(flag, F.coalesce(column(text).cast("string").rlike(r"\p{L}"), F.lit(False)))

    def start():
        def run(texts: pa.Array) -> list:
            if not model.names:
                return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
            bits = model.text_lengths(texts)
            best = bits.argmin(1)
            chance = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            return [[model.names[k] for k in best], chance]
        return run

    scored = with_text_columns(marked, text, "lang_pred string, score double", start, [*keep, flag])
    return scored.select(*[column(c) for c in keep], F.when(column(flag), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(column(flag), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document.  A quarter of the documents (by a checksum of their id) is held
    out from learning."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify(docs, learn(docs.where(~held_out)), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Benchmark passages in training documents, found by latent semantic retrieval.

Benchmark texts are stored and searched in blocks, so a benchmark may have any number of texts.
Those of a block are cut into overlapping passages, weighted by TF-IDF with word counts of the
whole corpus, and a distributed randomised singular value decomposition gives the space they
span.  Passages of all documents are compared with them by cosine in that space.  Each candidate
is then checked word by word: by its longest common subsequence with the benchmark text, and, for
looser wording, by whether the text's closing sentence (its answer) is there as well.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.llm.tables import column, free_name, release_shuffles, stored, with_row_key
from ovenlytics.llm.words import words_of
from ovenlytics.session import scratch_path
from ovenlytics.sources.tables import table_path

PASSAGE, STEP = 24, 8  # words of a document's passage, and between two passages' starts; three steps make a passage
ITEM_STEP = 6
LEAST_COSINE = 0.4
VERBATIM, PARAPHRASE, ANSWER = 0.7, 0.5, 0.8  # least shares of words in common, in order
LEAST_KEPT = 0.9  # share of every benchmark passage's weight that the space's axes keep
BLOCK_PASSAGES = 1000  # benchmark passages that share a space, on average; tasks hold one space at a time


class Space(NamedTuple):
    """What tasks need to look for benchmark passages."""

    vocabulary: np.ndarray  # sorted word hashes of the benchmark
    weight: np.ndarray  # inverse frequency of each; one more for all other words
    adds: np.ndarray  # vocabulary x benchmark passages: what a word adds to a passage's product with each, in that space
    item: np.ndarray  # row of each passage's benchmark text
    texts: list[np.ndarray]  # word hashes of the benchmark texts
    answers: list[np.ndarray]
    ids: list[int]


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    where: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b.tolist():
        hit = row & where.get(w, 0)
        if hit:
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _index(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each word in the vocabulary; its length for words outside."""
    at = np.minimum(np.searchsorted(vocabulary, words), max(0, len(vocabulary) - 1))
    return np.where(vocabulary[at] == words, at, len(vocabulary))


def word_counts(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the vocabulary stands in all texts, and (last) all other words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                total += np.bincount(_index(words_of(batch.column(0).slice(at, 1000))[0], vocabulary), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"word": np.flatnonzero(total), "n": total[total > 0]})

    rows = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(vocabulary) + 1)
    out[rows["word"].to_numpy(int)] = rows["n"]
    return out


def principal_axes(passages: DataFrame, weight: np.ndarray, dimensions: int, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix whose rows are ``passages`` (words:
    array of vocabulary places), the largest singular value first, by randomised subspace iteration.

    Each round every task multiplies its own rows with the current axes and back; the products
    are summed per word by Spark, so only vocabulary times dimensions reaches the driver.  The
    products of one more round turn the axes of the space found into the singular vectors.
    """
    size = len(weight) - 1
    axes = np.linalg.qr(np.random.default_rng(3).standard_normal((size, min(dimensions, size))))[0]
    for step in range(rounds + 1):
        now = axes

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for words in batch.column(0).to_pylist():
                    words = np.array(words, int)
                    scale = weight[words] / np.linalg.norm(np.bincount(np.unique(words, return_inverse=True)[1], weight[words]))
                    row = scale @ now[words]
                    for w, s in zip(words.tolist(), scale):
                        total[w] = total.get(w, 0) + s * row
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(
                [v.astype("<f8").tobytes() for v in total.values()], pa.binary())], ["word", "product"])

        def add(group: pd.DataFrame) -> pd.DataFrame:
            total: dict[int, np.ndarray] = {}
            for w, p in zip(group["word"], group["product"]):
                total[w] = total.get(w, 0) + np.frombuffer(p, "<f8")
            return pd.DataFrame({"word": list(total), "product": [v.tobytes() for v in total.values()]})

        product = np.zeros_like(axes)
        for r in passages.mapInArrow(multiply, "word long, product binary").groupBy(F.col("word") % 64).applyInPandas(
                add, "word long, product binary").collect():
            product[r["word"]] = np.frombuffer(r["product"], "<f8")
        if step < rounds:
            axes = np.linalg.qr(product)[0]
    return axes @ np.linalg.eigh(axes.T @ product)[1][:, ::-1]


def products_in_space(passages: list[np.ndarray], weight: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """What each word of the vocabulary adds to a text's product with every passage, both projected
    on as many leading axes as keep ``LEAST_KEPT`` of each passage's weight."""
    matrix = np.zeros((len(passages), len(axes)))
    for row, words in zip(matrix, passages):
        np.add.at(row, words, weight[words])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    latent = matrix @ axes
    enough = 1 + int(np.argmax(np.append(np.cumsum(latent ** 2, axis=1).min(0)[:-1] >= LEAST_KEPT, True)))
    return (weight[:-1, None] * (axes[:, :enough] @ latent[:, :enough].T)).astype(np.float32)


def benchmark_blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark's texts as word hashes (item_id, words, answer), stored and dealt into blocks of
    about ``BLOCK_PASSAGES`` passages; texts without words are left out, texts without an id are kept."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = [re.split(r"(?<=[.!?])\s+", t.strip())[-1] for t in batch.column(1).to_pylist()]
            hashed = [[w[a:b].tobytes() for a, b in zip(f[:-1], f[1:])] for w, f in map(words_of, (batch.column(1), pa.array(answers, pa.string())))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(h, pa.binary()) for h in hashed)], ["item_id", "words", "answer"])

    texts = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    table = stored(texts.mapInArrow(describe, "item_id long, words binary, answer binary").where("length(words) > 0")
                   .withColumn("row", F.monotonically_increasing_id()), "benchmark-texts")
    passages = F.greatest(F.lit(1), F.ceil((F.length("words") / 8 - PASSAGE + ITEM_STEP) / ITEM_STEP))
    n = math.ceil((table.agg(F.sum(passages)).first()[0] or 0) / BLOCK_PASSAGES)
    return [table.where(F.pmod(F.xxhash64("row"), F.lit(n)) == i) for i in range(n)]


def learn_space(docs: DataFrame, block: DataFrame, text: str = "text") -> Space | None:
    """The latent space of the passages of one of the ``benchmark_blocks``; None for an empty one."""
    items = block.orderBy("item_id", "row").collect()
    if not items:
        return None
    texts, answers = ([np.frombuffer(r[c], np.uint64) for r in items] for c in ("words", "answer"))
    vocabulary = np.unique(np.concatenate(texts))
    counts = word_counts(docs.select(column(text).cast("string").alias("text")), vocabulary)
    weight = np.log(1 + counts.sum() / (1 + counts))
    weight[-1] = weight[:-1].max()  # one by one, other words are rare

    passages, item = [], []
    for i, words in enumerate(texts):
        index = _index(words, vocabulary)
        for a in range(0, max(1, len(index) - PASSAGE + ITEM_STEP), ITEM_STEP):
            passages.append(index[a:a + PASSAGE])
            item.append(i)
    rows = docs.sparkSession.createDataFrame([(p.tolist(),) for p in passages], "words array<int>")
    # With an axis for each passage, one round spans them all.
    adds = products_in_space(passages, weight, principal_axes(rows, weight, len(passages), rounds=1))
    return Space(vocabulary, weight, adds, np.array(item), texts, answers, [r["item_id"] for r in items])


def candidates(words: np.ndarray, first: np.ndarray, space: Space) -> list[np.ndarray]:
    """Passages of many texts (see ``words_of``) that are near a benchmark text: text, benchmark
    text, first word (counted within the text) and cosine, in this order."""
    outside = len(space.vocabulary)
    length = np.diff(first)
    n = np.where(length > 0, np.maximum(PASSAGE // STEP, -(-length // STEP)), 0)  # pieces of STEP words
    opens = np.cumsum(n) - n
    pieces = np.full(n.sum() * STEP, outside + 1)  # no word at all
    pieces[np.arange(len(words)) + np.repeat(opens * STEP - first[:-1], length)] = _index(words, space.vocabulary)
    pieces = pieces.reshape(-1, STEP)

    text = np.repeat(np.arange(len(n)), n)
    starts = np.flatnonzero(np.arange(len(text)) + PASSAGE // STEP <= (opens + n)[text])
    norm, most = (sum(v[pieces].sum(1)[starts + k] for k in range(PASSAGE // STEP)) for v in (
        np.append(space.weight ** 2, 0), np.append(np.maximum(space.adds.max(1), 0).astype(float), [0, 0])))
    norm = np.sqrt(norm)
    # Only passages whose words could add up to the least cosine are compared; this loses none.
    some = most >= (LEAST_COSINE - 1e-4) * norm
    starts, norm = starts[some], norm[some].astype(np.float32)
    found = []
    for at in range(0, len(starts), 256):
        part = starts[at:at + 256]
        own = np.unique(part[:, None] + np.arange(PASSAGE // STEP))
        sums = np.zeros((len(own), space.adds.shape[1]), np.float32)
        for word in pieces[own].T:
            inside = np.flatnonzero(word < outside)
            sums[inside] += space.adds[word[inside]]
        place = np.searchsorted(own, part)
        cosine = sum(sums[place + k] for k in range(PASSAGE // STEP)) / norm[at:at + 256, None]
        p, q = np.nonzero(cosine >= LEAST_COSINE)
        found.append((text[part[p]], space.item[q], STEP * (part - opens[text[part]])[p], cosine[p, q]))
    if not found:
        return [np.zeros(0, int)] * 4
    columns = [np.concatenate(c) for c in zip(*found)]
    order = np.lexsort(columns[::-1])
    return [c[order] for c in columns]


def confirmed(words: np.ndarray, starts: np.ndarray, cosines: np.ndarray, space: Space, i: int) -> tuple[float, float, int] | None:
    """Cosine, share of common words and first word of the passage that holds benchmark text ``i``.

    Every passage is looked at, the nearest first, until one is confirmed.  Passages that start
    within half the text's length of each other are looked at together.
    """
    item, answer = space.texts[i], space.answers[i]
    listed = item.tolist()
    groups, a = [], 0
    while a < len(starts):
        b = int(np.searchsorted(starts, starts[a] + len(item) // 2, "right"))
        groups.append((a + int(cosines[a:b].argmax()), int(starts[a]), int(starts[b - 1])))
        a = b
    for best, low, high in sorted(groups, key=lambda g: -cosines[g[0]]):
        near = words[max(0, low - len(item)):high + PASSAGE + len(item)]
        if sum(map(set(near.tolist()).__contains__, listed)) < PARAPHRASE * len(item):
            continue
        share = common_words(item, near) / len(item)
        if share >= VERBATIM or share >= PARAPHRASE and common_words(answer, near) >= ANSWER * len(answer):
            return float(cosines[best]), share, int(starts[best])
    return None


def matches(words: np.ndarray, first: np.ndarray, space: Space) -> list[list[tuple[int, float, float, int]]]:
    """Benchmark texts found in each of many texts: id, cosine, share of common words, first word."""
    out: list[list] = [[] for _ in first[1:]]
    text, item, start, cosine = candidates(words, first, space)
    borders = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
    for a, b in zip([0, *borders], [*borders, len(text)]):
        if b > a:
            t, i = int(text[a]), int(item[a])
            hit = confirmed(words[first[t]:first[t + 1]], start[a:b], cosine[a:b], space, i)
            if hit:
                out[t].append((space.ids[i], *hit))
    return out


def _task(space: Space, found) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                words, first = words_of(part.column(part.num_columns - 1))
                yield from found(part, matches(words, first, space))
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark text found in it: doc_id, item_id, ``cosine`` of the
    best passage, ``common`` (share of the benchmark text's words that the document repeats in
    order) and ``first_word`` of that passage.

    Whole texts are searched.  Null, empty and unrelated texts have no rows; repeated documents
    have theirs repeated.
    """
    schema = "doc_id long, item_id long, cosine double, common double, first_word long"

    def found(part, hits):
        rows = [(i, *h) for i, own in zip(part.column(0).to_pylist(), hits) for h in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))], ["doc_id", "item_id", "cosine", "common", "first_word"])

    rows = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).cast("string").alias("text"))
    spark, blocks = docs.sparkSession, benchmark_blocks(benchmark)
    path = scratch_path(spark, f"benchmark-matches-{uuid.uuid4().hex}")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in blocks:
        space = learn_space(docs, block, text)
        if space is not None:
            part = rows.mapInArrow(_task(space, found), schema)
            if len(blocks) == 1:
                return part
            part.write.mode("append").parquet(path)
            del part, space
            release_shuffles(spark)
    return spark.read.schema(schema).parquet(path)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in whose texts no benchmark text was found, all columns unchanged."""
    blocks = benchmark_blocks(benchmark)
    if len(blocks) == 1:  # one look at each row settles it
        space = learn_space(docs, blocks[0], text)
        release_shuffles(docs.sparkSession)
        rows = docs.select(*[column(c) for c in docs.columns], column(text).cast("string").alias(free_name(docs.columns)))

        def clean(part, hits):
            yield part.select(list(range(part.num_columns - 1))).filter(pa.array([not h for h in hits]))

        return rows.mapInArrow(_task(space, clean), docs.schema)
    rows, key = with_row_key(docs)
    found = stored(benchmark_matches(rows, benchmark, key, text).select(F.col("doc_id").alias("found")).distinct(), "benchmark-documents")
    return rows.join(found, column(key) == F.col("found"), "left_anti").drop(key)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold texts of the benchmark, with the texts they hold."""
    return benchmark_matches(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))

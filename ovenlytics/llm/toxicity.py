"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels.  Words whose form (the word or its beginning) is tied to toxic
training documents beyond chance become the labelled tokens of the field.  It tags runs of up to
``SEGMENT`` words; forward-backward marginals give each word's chance to be toxic, and a logistic
model over a document's marginals, fitted on training documents of its own, gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.llm.tables import stored, with_text_columns
from ovenlytics.sources.tables import table_path

SEGMENT = 64
REMEMBERED = 150_000  # words kept per Python worker
_WORD = re.compile(r"[^\W\d_]+")


def forms(word: str) -> list[str]:
    """What the field sees of a word: itself and its beginnings of 3 to 6 letters."""
    return [word, *[word[:k] + "-" for k in range(3, 7) if k < len(word)]]


def words(text: str) -> list[str]:
    return _WORD.findall(lowered(text))


def lowered(text: str) -> str:
    """Lower case of the same length: only the dotted capital I would grow by a character."""
    return text.replace("\u0130", "i").lower()


def _odds(x: np.ndarray | float) -> np.ndarray:
    return np.exp(np.clip(x, -60, 60))


@dataclass
class SpanTagger:
    """A trained field with two labels; missing forms weigh nothing."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))  # log weight of label j after label i
    bias: float = -20.0
    document: np.ndarray = field(default_factory=lambda: np.zeros(4))  # over document_features()

    def score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in forms(word))

    def chances(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginal chance of the toxic label per word, and expected numbers of label pairs;
        one row per segment.  Works on ratios between the two labels, which stay in range."""
        (oo, ot), (to, tt) = np.exp(self.steps)
        own = _odds(scores)
        ahead, back = np.empty_like(own), np.ones_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, own.shape[1]):
            r = ahead[:, t - 1]
            ahead[:, t] = np.clip(own[:, t] * (ot + r * tt) / (oo + r * to), 1e-30, 1e30)
        for t in range(own.shape[1] - 2, -1, -1):
            x = own[:, t + 1] * back[:, t + 1]
            back[:, t] = np.where(t + 1 < lengths, (to + tt * x) / (oo + ot * x), 1.0)
        both = np.clip(ahead * back, 1e-30, 1e30)
        inside = np.arange(own.shape[1]) < lengths[:, None]
        r, x = ahead[:, :-1], own[:, 1:] * back[:, 1:]
        pairs = np.stack([oo + 0 * r, ot * x, r * to, r * tt * x])
        pairs = (pairs / pairs.sum(0) * inside[:, 1:]).sum((1, 2)).reshape(2, 2)
        return both / (1 + both) * inside, pairs


def _segments(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where the segments of consecutive texts start, and their lengths."""
    starts, sizes, at = [], [], 0
    for n in lengths:
        for k in range(0, n, SEGMENT):
            starts.append(at + k)
            sizes.append(min(SEGMENT, n - k))
        at += n
    return np.array(starts, int), np.array(sizes, int)


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    where = starts[:, None] + np.minimum(np.arange(SEGMENT), sizes[:, None] - 1)
    return values[where]


def document_features(chances: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Per text: 1, the highest marginal, and the expected number of toxic words, plain and as
    a share of the text."""
    out, at = np.zeros((len(lengths), 4)), 0
    out[:, 0] = 1
    for i, n in enumerate(lengths):
        if n:
            own = chances[at:at + n]
            total = own.sum()
            out[i, 1:] = own.max(), np.log1p(total), np.sqrt(total / n)
        at += n
    return out


def tag_words(tagger: SpanTagger, texts: list[list[str]], known: dict[str, float]) -> np.ndarray:
    """Marginals of all words of the texts, end to end."""
    if len(known) > REMEMBERED:
        known.clear()
    words = [w for t in texts for w in t]
    for w in set(words).difference(known):
        known[w] = tagger.score(w)
    scores = np.fromiter(map(known.__getitem__, words), float, len(words))
    starts, sizes = _segments([len(t) for t in texts])
    if not len(starts):
        return np.zeros(0)
    chances, _ = tagger.chances(_gather(scores, starts, sizes), sizes)
    return chances[np.arange(SEGMENT) < sizes[:, None]]


# ---- training -----------------------------------------------------------------

def telling_forms(sample: DataFrame) -> set[str]:
    """Forms that stand in toxic texts more often than chance allows among so many forms (a
    likelihood-ratio test against equal rates).  ``sample`` holds text and toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for form in {f for w in set(words(text.as_py())) for f in forms(w)}:
                    seen.setdefault(form, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array([n[1] for n in seen.values()], pa.int64()),
                                              pa.array([n[0] for n in seen.values()], pa.int64())], names=["form", "a", "b"])

    texts = sample.select("text", F.col("toxic").cast("int"))
    counts = texts.mapInArrow(run, "form string, a long, b long").groupBy("form").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).persist()
    share, total = sample.agg(F.avg("toxic")).first()[0], counts.count()
    rate = F.col("a") / (F.col("a") + F.col("b"))
    gain = F.col("a") * F.log(rate / share) + F.when(F.col("b") > 0, F.col("b") * F.log((1 - rate) / (1 - share))).otherwise(0)
    telling = counts.where((F.col("a") >= 3) & (rate > share) & (2 * gain >= 2 * np.log(max(2, total)) + 2)
                           & (F.col("a") * (1 - share) > 5 * share * F.col("b")))
    out = {r["form"] for r in telling.select("form").collect()}
    counts.unpersist()
    return out


def labelled_segments(sample: DataFrame, telling: set[str]) -> DataFrame:
    """words, labels (true for words of toxic texts that have a telling form) and hit (any such word) of
    each run of ``SEGMENT`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bool] = {}
        for batch in batches:
            runs, labels = [], []
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                own = words(text.as_py())
                for w in set(own).difference(known):
                    known[w] = any(f in telling for f in forms(w))
                for k in range(0, len(own), SEGMENT):
                    runs.append(own[k:k + SEGMENT])
                    labels.append([bool(toxic) and known[w] for w in runs[-1]])
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.list_(pa.string())), pa.array(labels, pa.list_(pa.bool_())),
                                              pa.array([any(x) for x in labels], pa.bool_())], names=["words", "labels", "hit"])

    return sample.select("text", F.col("toxic").cast("int")).mapInArrow(run, "words array<string>, labels array<boolean>, hit boolean")


def train_tagger(segments: pa.Table, rounds: int = 80) -> SpanTagger:
    """Fit the field by gradient steps on labelled segments."""
    lists = segments.column("words").combine_chunks()
    coded = lists.flatten().dictionary_encode()
    vocabulary, flat_words = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    sizes = lists.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    inside = np.arange(SEGMENT) < sizes[:, None]
    w = _gather(flat_words, starts, sizes)
    y = _gather(segments.column("labels").combine_chunks().flatten().to_numpy(zero_copy_only=False), starts, sizes) & inside

    names: dict[str, int] = {}
    rows = [[names.setdefault(f, len(names)) for f in forms(word)] for word in vocabulary]
    flat, owner = np.array([f for r in rows for f in r]), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    beta, tagger = np.zeros(len(names)), SpanTagger(bias=-3.0)
    seen = [np.full(len(names), 1e-6), np.full((2, 2), 1e-6), 1e-6]  # squared slopes so far
    want = np.array([[(~y[:, :-1] & ~y[:, 1:] & inside[:, 1:]).sum(), (~y[:, :-1] & y[:, 1:]).sum()],
                     [(y[:, :-1] & ~y[:, 1:] & inside[:, 1:]).sum(), (y[:, :-1] & y[:, 1:]).sum()]], float)
    for _ in range(rounds):
        scores = tagger.bias + np.bincount(owner, beta[flat], len(vocabulary))
        p, pairs = tagger.chances(scores[w], sizes)
        miss = (y - p) * inside
        by_word = np.bincount(w.ravel(), miss.ravel(), len(vocabulary))
        slopes = [np.bincount(flat, by_word[owner], len(names)) - 0.05 * beta, want - pairs - tagger.steps, by_word.sum()]
        seen = [s + g * g for s, g in zip(seen, slopes)]
        beta += 0.5 * slopes[0] / np.sqrt(seen[0])
        tagger.steps = tagger.steps + 0.2 * slopes[1] / np.sqrt(seen[1])
        tagger.bias += 0.3 * slopes[2] / np.sqrt(seen[2])
    tagger.weights = {n: float(beta[i]) for n, i in names.items() if abs(beta[i]) > 1e-3}
    return tagger


def fit_scores(tagger: SpanTagger, sample: DataFrame, weight: dict[int, float]) -> None:
    """Fit the document model on texts that the field was not trained on; ``weight`` is that of a
    text by its label."""
    def start():
        known: dict[str, float] = {}

        def run(column: pa.Array) -> list:
            out = []
            for at in range(0, len(column), 500):
                texts = [words(t) for t in column.slice(at, 500).to_pylist()]
                out += document_features(tag_words(tagger, texts, known), [len(t) for t in texts]).tolist()
            return [out]
        return run

    rows = with_text_columns(sample, "text", "x array<double>", start, ["toxic"]).collect()
    x, toxic = np.array([r["x"] for r in rows]).reshape(len(rows), 4), np.array([r["toxic"] for r in rows], float)
    each = np.where(toxic == 1, weight[1], weight[0])
    beta = np.zeros(4)
    for _ in range(30):  # Newton steps
        q = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (each * (toxic - q)) - 0.01 * beta
        beta += np.linalg.solve((x.T * (each * q * (1 - q))) @ x + 0.01 * np.eye(4), slope)
    tagger.document = beta


def train(docs: DataFrame, labels: DataFrame, toxic_rows: int = 3000, clean_rows: int = 5000,
          longest: int = 20_000, others: int = 12_000) -> SpanTagger:
    """A tagger learned from a bounded sample: at most ``toxic_rows`` and ``clean_rows`` labelled
    documents of up to ``longest`` characters, chosen by a hash of their id.

    Half of them show which forms are telling and train the field, on segments with toxic words and
    twice as many without (``others`` of each at most); the other half fits the document model.
    Texts stay with the executors: the driver sees form counts, segments and document features.

    ``labels`` holds doc_id and toxic (1 or 0; null labels do not count; an id labelled twice
    is toxic if one label says so).  Without labels of both kinds every score is the share of
    toxic labels.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts = docs.where((F.length("text") <= longest) & F.col("doc_id").isNotNull()).select("doc_id", "text")
    order = F.xxhash64(F.col("doc_id").cast("string"))
    pick = lambda label, n: known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(n)
    chosen = F.broadcast(pick(1, toxic_rows).union(pick(0, clean_rows)))
    sample = stored(texts.join(chosen, "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(2))), "labelled-texts")
    seen = {(r["part"], r["toxic"]): r["count"] for r in sample.groupBy("part", "toxic").count().collect()}
    if not all(seen.get((part, label)) for part in (0, 1) for label in (0, 1)):
        share = (sizes.get(1, 0) + 0.5) / (sizes.get(1, 0) + sizes.get(0, 0) + 1)
        return SpanTagger(document=np.array([np.log(share / (1 - share)), 0, 0, 0]))
    half, tagger = sample.where("part = 0"), SpanTagger()
    telling = telling_forms(half)
    if telling:
        segments = labelled_segments(half, telling)
        by_hash = lambda rows, n: rows.orderBy(F.xxhash64("words"), "words").limit(n)
        hits = by_hash(segments.where("hit"), others).toArrow()
        rest = by_hash(segments.where("not hit"), min(others, max(200, 2 * len(hits)))).toArrow()
        if len(hits):
            tagger = train_tagger(pa.concat_tables([hits, rest]))
        del hits, rest
        pa.default_memory_pool().release_unused()
    fit_scores(tagger, sample.where("part = 1"), {label: sizes[label] / (seen[1, label] * sum(sizes.values())) * (
        seen[1, 0] + seen[1, 1]) for label in (0, 1)})
    return tagger


# ---- scoring ------------------------------------------------------------------

def score_toxicity(docs: DataFrame, tagger: SpanTagger, text: str = "text", keep: list[str] | None = None,
                   least: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic_spans``: start, end (code points) and chance
    of each word that is toxic with a chance of ``least`` or more.

    Whole texts are tagged.  Null and empty texts get the score of a text without toxic words.
    Every row comes back once; input columns of these names are replaced.
    """
    def start():
        known: dict[str, float] = {}

        def run(column) -> list:
            scores, spans = [], []
            for at in range(0, len(column), 500):
                texts = [t or "" for t in column.slice(at, 500).to_pylist()]
                found = [words(t) for t in texts]
                lengths = [len(w) for w in found]
                chances = tag_words(tagger, found, known)
                scores += (1 / (1 + _odds(-document_features(chances, lengths) @ tagger.document))).tolist()
                at_word = 0
                for t, n in zip(texts, lengths):
                    own = chances[at_word:at_word + n]
                    at_word += n
                    hits = set(np.flatnonzero(own >= least).tolist())
                    spans.append([{"start": m.start(), "end": m.end(), "chance": float(own[i])}
                                  for i, m in enumerate(_WORD.finditer(lowered(t))) if i in hits] if hits else [])
            return [scores, spans]
        return run
    return with_text_columns(docs, text, "score double, toxic_spans array<struct<start: long, end: long, chance: double>>",
                             start, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document.  A third of the documents (by a checksum of their id) is
    held out from learning."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(docs, train(docs, labels.where(~held_out)), keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))

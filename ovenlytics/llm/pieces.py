"""Encoding and decoding with merge-type sentence-piece vocabularies.

Text is cut into adjacent symbols (characters, with spaces shown as U+2581).  An agenda ordered
by piece score, then position, joins the best adjacent pair until no pair forms a piece.  No
piece of a vocabulary crosses certain places (before a space, between words and punctuation),
so each distinct stretch between such places is worked out once per task and remembered.
Every stretch worked out is compared with the ``sentencepiece`` library, one call for all new
stretches of an Arrow batch.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ovenlytics.llm.tables import with_text_columns
from ovenlytics.sources.tables import table_path

SPACE = "▁"
REMEMBERED = 300_000  # stretches kept per Python worker

# Places that pieces may not cross, finest first; the first pattern that cuts no piece is used.
_MARKS = r"!-/:-@\[-`{-~\r\n«»²\u2010-\u2027"
_CUTS = (rf" *[^ {_MARKS}]+| *[{_MARKS}]+| +", r" *[^ \n]+| *\n+| +", r" *[^ ]+| +")


class PieceCodec:
    """Encodes and decodes with one vocabulary file; gives what the library gives."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        size = self.library.get_piece_size()
        if self.library.decode(self.library.encode("  a  ﬁ")) != "  a  ﬁ":
            raise ValueError("only vocabularies that leave texts as they are (identity normalisation) are supported")
        self.ranks, self.bytes, self.text = {}, {}, []
        for i in range(size):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                value = int(piece[3:-1], 16)
                self.bytes[value] = i
                self.text.append(bytes([value]))
            elif self.library.is_control(i) or self.library.is_unknown(i):
                self.text.append(b"")
            else:
                self.ranks[piece] = (-self.library.get_score(i), i)
                self.text.append(piece.replace(SPACE, " ").encode())
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        pieces = [p.replace(SPACE, " ") for p in self.ranks]
        self.cut = next(c for c in map(re.compile, _CUTS) if all(len(c.findall(p)) == 1 for p in pieces))
        self.known: dict[str, bytes] = {}

    def merge(self, stretch: str) -> list[int]:
        """Piece ids of one stretch, by the score-ordered agenda."""
        ranks = self.ranks
        symbols: list[str | None] = list(stretch.replace(" ", SPACE))
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(r[0], i, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(a + b))]
        heapq.heapify(agenda)
        while agenda:
            _, i, joined = heapq.heappop(agenda)
            left = symbols[i]
            j = after[i]
            if left is None or j >= n or len(left) >= len(joined) or left + symbols[j] != joined:
                continue  # one of the two symbols has been joined with another meanwhile
            symbols[i], symbols[j] = joined, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if r := ranks.get(joined + symbols[k]):
                    heapq.heappush(agenda, (r[0], i, joined + symbols[k]))
            h = before[i]
            if h >= 0 and (r := ranks.get(symbols[h] + joined)):
                heapq.heappush(agenda, (r[0], h, symbols[h] + joined))
        ids: list[int] = []
        for s in symbols:
            if s is not None:
                if r := ranks.get(s):
                    ids.append(r[1])
                else:
                    ids += [self.bytes[b] for b in s.encode()]
        return ids

    def _learn(self, stretches: list[str]) -> None:
        """Work out new stretches and compare them with the library."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # The library puts a space before each text; a line feed keeps it apart from stretches without one.
        spaced = [s[0] == " " for s in stretches]
        want = self.library.encode([s[1:] if x else "\n" + s for s, x in zip(stretches, spaced)], num_threads=1)
        for s, x, w in zip(stretches, spaced, want):
            ids = self.merge(s)
            if s != " " and ids != (w if x else w[2:]):  # the library has no ids for a lone space
                raise ValueError(f"the library encodes {s!r} as {w}, not {ids}")
            self.known[s] = np.array(ids, "<u4").tobytes()

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text as little-endian 32-bit integers, begin and end included."""
        cut = [self.cut.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        new = set().union(*cut).difference(self.known)
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = set().union(*cut)
            self._learn(list(new))
        begin, end = np.array([self.begin], "<u4").tobytes(), np.array([self.end], "<u4").tobytes()
        return [b"".join([begin, *map(self.known.__getitem__, c), end]) for c in cut]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; the space that encoding puts first goes."""
        text = b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


@functools.cache
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _slices(column: pa.Array, rows: int = 500):
    for at in range(0, len(column), rows):
        yield [t or "" for t in column.slice(at, rows).to_pylist()]


def encode_texts(docs: DataFrame, model_file: str | None = None, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids`` (array of int: begin, pieces, end) for each whole text; a null text
    counts as empty.  Rows stay where they are, repeated ones included; an input column named
    ``ids`` is replaced."""
    model_file = model_file or default_model()

    def start():
        c = codec(model_file)

        def run(column: pa.Array) -> list:
            ids = [x for texts in _slices(column) for x in c.encode_batch(texts)]
            ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))]
        return run
    return with_text_columns(docs, text, "ids array<int>", start, keep)


def round_trip(docs: DataFrame, model_file: str | None = None, text: str = "text",
               keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the text's encoding in brief: ``n_tokens``, ``ids_sha256`` (over ids as
    little-endian unsigned 32-bit integers), and ``decoded_sha256`` of the text decoded from
    these ids.  Null texts count as empty; rows stay as in ``encode_texts``."""
    model_file = model_file or default_model()

    def start():
        c = codec(model_file)

        def run(column: pa.Array) -> list:
            counts, encoded, decoded = [], [], []
            for texts in _slices(column):
                for ids in c.encode_batch(texts):
                    counts.append(len(ids) // 4)
                    encoded.append(hashlib.sha256(ids).hexdigest())
                    decoded.append(hashlib.sha256(c.decode(ids).encode()).hexdigest())
            return [counts, encoded, decoded]
        return run
    return with_text_columns(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", start, keep)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return round_trip(spark.read.parquet(table_path(folder, "documents")), keep=["doc_id"])

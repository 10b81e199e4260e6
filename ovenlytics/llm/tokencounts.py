"""Exact token counts at every prefix of a text.

For vocabularies that mark a word's end and split text into words first.  A word's encoding is
the one sequence of tokens in which every two neighbours stay apart when merged on their own.
So the last token at each position follows from the last tokens at earlier positions, and one
pass over a word gives the number of tokens of each of its prefixes.  Counts of whole texts,
of any cut and of any budget are read from these numbers; nothing is encoded again.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.llm.tables import with_text_columns
from ovenlytics.sources.tables import table_path

REMEMBERED = 1_000_000  # words kept per Python worker
_FIRST_MARK = 0x300  # below this, no character combines with the one before it

_LETTERS = "".join(c for c in map(chr, range(_FIRST_MARK)) if c.isalpha())
_NUMBERS = "".join(c for c in map(chr, range(_FIRST_MARK)) if c.isnumeric())
_BLANKS = "\t\n\v\f\r \x85\xa0"
_PLAIN_WORDS = re.compile(f"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_NUMBERS}]|[^{_BLANKS}{_LETTERS}{_NUMBERS}]+")
_BEYOND_PLAIN = re.compile("[^\x00-˿]")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    where it prints, else the next one free from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PrefixCounter:
    """Token counts at every prefix of words and texts, for one vocabulary file."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)
        self.library = Tokenizer.from_file(tokenizer_file)
        self.end = model["model"]["end_of_word_suffix"]
        self.vocabulary = {sys.intern(t) for t in model["model"]["vocab"]}
        self.ranks = {tuple(m): i for i, m in enumerate(model["model"]["merges"])}
        self.longest = max(map(len, self.vocabulary))
        self.letters = _byte_letters()
        self.special = re.compile("|".join(re.escape(t["content"]) for t in model["added_tokens"]) or r"(?!)")
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, int] = {}

    def _merged(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 30:
                break
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the letters of two neighbours gives back these two tokens."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > 2 * REMEMBERED:
                self.apart.clear()
            body = right.removesuffix(self.end)
            symbols = [*left, *body]
            if body != right:
                symbols[-1] += self.end
            known = self.apart[left, right] = self._merged(symbols) == ([left, right] if left else [right])
        return known

    def word_count(self, word: str) -> int:
        """Tokens of the whole word, visiting only the prefixes that its encoding may end at."""
        if len(word) > 64:
            return self.word_counts(word)[-1]
        vocabulary, apart, ends = self.vocabulary, self.apart, {0: ("", 0)}

        def end_at(i: int, closing: str = "") -> tuple[str, int]:
            for j in range(max(0, i - self.longest), i):
                token = word[j:i] + closing
                if token in vocabulary:
                    last, count = ends[j] if j in ends else end_at(j)
                    if apart.get((last, token)) or self._stay_apart(last, token):
                        ends[i] = token, count + 1
                        return ends[i]
            raise ValueError(f"no encoding ends at letter {i} of {word!r}")
        return end_at(len(word), self.end)[1]

    def word_counts(self, word: str) -> list[int]:
        """Tokens of the first 1, 2, ... letters of ``word``, each taken as a text of its own.
        Letters here are byte letters."""
        last, counts, out = [""], [0], []
        n, end, vocabulary, apart = len(word), self.end, self.vocabulary, self.apart
        for i in range(1, n + 1):
            for closed in ((False, True) if i < n else (True,)):
                for j in range(max(0, i - self.longest), i):
                    token = word[j:i] + end if closed else word[j:i]
                    if token in vocabulary and (apart.get((last[j], token)) or self._stay_apart(last[j], token)):
                        if closed:
                            out.append(counts[j] + 1)
                        else:
                            last.append(token)
                            counts.append(counts[j] + 1)
                        break
        return out

    def cleaned(self, text: str) -> str:
        """``text`` after the vocabulary's own clean-up (composed, lower case, single blanks)."""
        return self.library.normalizer.normalize_str(text)

    def words(self, text: str) -> list[str]:
        """The words that ``text`` is encoded by."""
        if not _BEYOND_PLAIN.search(text):
            return _PLAIN_WORDS.findall(text.lower())
        text = self.cleaned(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _letters_of(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() else "".join(map(self.letters.__getitem__, word.encode()))

    def _total(self, words: list[str]) -> int:
        known = self.known
        new = [w for w in words if w not in known]
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                new = words
            for w in new:
                if w not in known:
                    known[w] = self.word_count(self._letters_of(w))
        return sum(map(known.__getitem__, words))

    def count(self, text: str) -> int:
        """Tokens of the whole text; special tokens written in it count one each."""
        if "<" not in text or not (marks := self.special.findall(text)):
            return self._total(self.words(text))
        return len(marks) + sum(self._total(self.words(part)) for part in self.special.split(text))

    def _plain_prefixes(self, text: str) -> list[int]:
        """For cleaned text in which no special token counts."""
        out, total, at = [0], 0, 0
        for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text):
            out += [total] * (a - at)
            word = text[a:b]
            if word[0] == "'" and b - a > 1:  # a shortened "'re" falls apart into "'" and "r"
                inner = [self._total(self.words(word[:k])) for k in range(1, b - a + 1)]
            else:
                counts = self.word_counts(self._letters_of(word))
                ends, k = [], 0
                for c in word:
                    k += len(c.encode())
                    ends.append(k - 1)
                inner = [counts[k] for k in ends]
            out += [total + n for n in inner]
            total, at = out[-1], b
        return out + [total] * (len(text) - at)

    def prefixes(self, text: str) -> list[int]:
        """Entry i: tokens of the first i code points of the cleaned text, taken as a text."""
        out, at = [0], 0
        for mark in self.special.finditer(text):
            part = self.cleaned(text[at:mark.start()])
            inner = self._plain_prefixes(part + mark[0])
            base = out[-1]
            out += [base + n for n in inner[1:-1]] + [base + inner[len(part)] + 1]
            at = mark.end()
        base = out[-1]
        return out + [base + n for n in self._plain_prefixes(self.cleaned(text[at:]))[1:]]


@functools.cache
def counter(tokenizer_file: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_file)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    A null text counts as empty (0 and 0).  Rows stay where they are, repeated ones included;
    input columns of these names are replaced.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()

    def start():
        c = counter(tokenizer_file)

        def run(column: pa.Array) -> list:
            n_bytes, n_tokens = [], []
            for at in range(0, len(column), 500):
                for t in column.slice(at, 500).to_pylist():
                    n_bytes.append(len(t.encode()) if t else 0)
                    n_tokens.append(c.count(t) if t else 0)
            return [n_bytes, n_tokens]
        return run
    return with_text_columns(docs, text, "n_bytes long, n_tokens long", start, keep)


def prefix_counts(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``prefix_tokens``: entry i (from 0) is the exact number of tokens of the
    first i code points of the cleaned text.  Stored once, it answers ``tokens_within`` and
    ``longest_within`` in SQL.  A null or empty text gives ``[0]``."""
    tokenizer_file = tokenizer_file or default_tokenizer()

    def start():
        c = counter(tokenizer_file)
        return lambda column: [[c.prefixes(t or "") for t in column.to_pylist()]]
    return with_text_columns(docs, text, "prefix_tokens array<int>", start, keep)


def tokens_within(prefix_tokens: Column, length: int | Column) -> Column:
    """Tokens of the text cut to ``length`` code points."""
    return F.element_at(prefix_tokens, F.least(F.size(prefix_tokens), F.lit(length) + 1).cast("int"))


def longest_within(prefix_tokens: Column, budget: int | Column) -> Column:
    """The most code points that fit into ``budget`` tokens."""
    return F.array_max(F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i)))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return count_tokens(docs, keep=["doc_id"]).withColumn("over_limit", F.col("n_tokens") > limit)

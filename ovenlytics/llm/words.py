"""Words and word shingles of whole Arrow string columns, as 64-bit hashes in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased.  Null texts count as empty.  Two different words get
the same hash with a chance of about 2^-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SLICE = 1 << 18  # bytes hashed at once; bounds the memory that 64-bit intermediates take
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_SEPARATES = np.zeros(256, bool)
_SEPARATES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more entry
    marks the end); no text is copied unless a null has to become empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(starts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def word_spans(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end (exclusive), over all texts."""
    inside = ~_SEPARATES[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = texts[(texts > 0) & (texts < len(data))]  # a word never runs into the next text
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(int(_ODD), _SLICE), _powers(pow(int(_ODD), -1, 2**64), _SLICE)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: byte values times the powers of an odd number, summed from
    the word's start.  Running sums over a slice of the text give all its words at once."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        upto = int(np.searchsorted(ends, low + _SLICE, "right"))
        if upto == at:  # one word longer than a slice: fold its slices into one value
            word = np.uint64(0)
            for k in range(low, int(ends[at]), _SLICE):
                part = _BYTE_VALUES[data[k:min(k + _SLICE, int(ends[at]))]]
                total = np.multiply(part, _UP[:len(part)]).sum(dtype=np.uint64, keepdims=True)
                word = (np.array([word]) * _MIX + total)[0]
            out[at] = word
            at += 1
            continue
        values = _BYTE_VALUES[data[low:int(ends[upto - 1])]]
        values *= _UP[:len(values)]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        first = starts[at:upto] - low
        out[at:upto] = (sums[ends[at:upto] - low] - sums[first]) * _DOWN[first]
        at = upto
    return mix(out)


def words_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one more entry
    marks the end)."""
    data, texts = text_bytes(column)
    starts, ends = word_spans(data, texts)
    return hash_words(data, starts, ends), np.searchsorted(starts, texts)


def shingles_of(words: np.ndarray, first: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: every run of ``size`` words, or the whole
    sequence where a text has fewer words; none for a text without words."""
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * _ODD + words[k:len(words) - size + 1 + k] if len(runs) else runs
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = mix(np.array([whole]) * _ODD + word)[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out

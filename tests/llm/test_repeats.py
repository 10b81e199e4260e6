"""Removal of repeated passages against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from ovenlytics.llm import repeats


def _made_up_texts() -> list[str | None]:
    """Random texts that share passages of about 200 bytes, repeat themselves, or stand in several rows."""
    pick = random.Random(5)

    def prose(n):
        return "".join(pick.choices("abcde é", k=n))
    shared = [prose(n) for n in (150, 190, 205, 400, 900)]
    texts = [None, "", "", "short", "x" * 199, "y" * 200, "z" * 201, "q" * 1500, "ab" * 130, prose(170) * 4, "same" + shared[3], "same" + shared[3]]
    for _ in range(60):
        texts.append("".join(pick.choice([prose(pick.randrange(1, 300)), pick.choice(shared)]) for _ in range(pick.randrange(1, 6))))
    return texts


def _by_brute_force(texts):
    data = [(t or "").encode() for t in texts]
    strings = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if strings[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((len(d), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3])
def test_repeated_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = _made_up_texts()
    docs = spark.createDataFrame([(t, "extra", 1) for t in texts], "text string, digest string, n int")
    got = {(r["n_bytes"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()}
    assert got == set(_by_brute_force(texts))


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "text string")).count() == 0


def test_suffix_order_finds_repeated_strings():
    pick = random.Random(2)
    base = bytes(pick.choices(b"ab", k=500))
    texts = [base[:300], base[40:260], bytes(300), bytes(pick.choices(b"ab", k=250)), base[299:]]
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    strings = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = [i + 200 <= len(t) and strings[t[i:i + 200]] > 1 for t in texts for i in range(len(t))]
    assert repeats.repeated_starts(data, np.cumsum(sizes), sizes).tolist() == want

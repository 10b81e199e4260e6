"""Language identification: exact code lengths against a plain coder, and held-out languages."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ovenlytics.llm import languages


def _plain_bits(train: list[bytes], text: bytes) -> float:
    """Code length of a text, byte by byte, with dictionaries of contexts."""
    after = defaultdict(Counter)
    for t in train:
        t = bytes(languages.ORDER) + t
        for i in range(languages.ORDER, len(t)):
            for k in range(languages.ORDER + 1):
                after[k, t[i - k:i]][t[i]] += 1
    bits, text = 0.0, bytes(languages.ORDER) + text
    for i in range(languages.ORDER, len(text)):
        ruled_out = set()
        for k in range(languages.ORDER, -1, -1):
            seen = after.get((k, text[i - k:i]), {})
            left = {b: n for b, n in seen.items() if b not in ruled_out}
            if left:
                total = sum(left.values()) + len(left)
                if text[i] in left:
                    bits -= math.log2(left[text[i]] / total)
                    break
                bits -= math.log2(len(left) / total)
            ruled_out |= set(seen)
        else:
            bits += math.log2(256 - len(ruled_out))
    return bits


def test_code_lengths_match_a_plain_coder(spark):
    texts = {"aa": ["abracadabra", "abra cadabra!", "", "é à è"], "bb": ["zig zag zug", "zzzz", "a"]}
    docs = spark.createDataFrame([(t, k) for k, ts in texts.items() for t in ts] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = languages.learn(docs)
    asked = ["abra", "zag zig", "", None, "日本", "é" * 9, "cadabra abracadabra"]
    got = model.text_lengths(pa.array(asked)) - model.naming
    want = [[_plain_bits([x.encode() for x in texts[k]], (t or "").encode()) for k in model.names] for t in asked]
    assert model.names == ["aa", "bb"]
    np.testing.assert_allclose(got, want, atol=1e-6)


def test_rare_contexts_give_way_to_the_bound(spark):
    docs = spark.createDataFrame([("ab" * 50 + "qrstuvw", "aa")], "text string, lang string")
    tree = languages.learn(docs, nodes=12).trees[0]
    assert 0 < sum(len(level.entries) for level in tree.levels) <= 12


def test_held_out_documents_get_their_language(spark, data_dir):
    got = languages.document_languages(spark, os.path.join(data_dir, "sf0.01"))
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    rows = got.join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


@pytest.mark.parametrize("learned", [True, False])
def test_odd_texts_have_defined_results(spark, learned):
    schema = "text string, lang string, score string, Lang_Pred int"
    train = spark.createDataFrame([("hello there", "en"), ("guten tag", "de")] if learned else [], "text string, lang string")
    docs = spark.createDataFrame([(None, "x", "s", 1), ("", None, "s", 1), ("12 :-)", "x", "s", 1), ("there " * 50_000, "x", "s", 1),
                                  ("hello", None, None, None), ("hello", None, None, None)], schema)
    got = languages.identify(docs, languages.learn(train)).collect()
    en = "en" if learned else "und"
    assert [r["lang_pred"] for r in got] == ["und", "und", "und", en, en, en]
    assert got[0].asDict().keys() == {"text", "lang", "lang_pred", "score"}
    assert all(0 <= r["score"] <= 1 for r in got) and got[0]["score"] == 0
    assert languages.identify(docs.limit(0), languages.learn(train)).count() == 0

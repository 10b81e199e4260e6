"""Word hashing, token counts, pieces, personal data and URL rules against plain versions."""

import hashlib
import os
import re
import random

import numpy as np
import pyarrow as pa
import pytest

from ovenlytics.llm import personal, pieces, tokencounts, urls, words

# Made up for the tests: blanks, other scripts, marks, special-token strings and control characters.
ODD = [None, "", " ", "\n\n x ", "A bc\td", "don't WE'RE ½² café", "हिन्दी ان 🙂🙂_a", "<|endoftext|>x<s></s>", "a\x00b\x1cc",
       "x" * 5000, "word " * 3000, "ΣΑΣ İstanbul", "e\u0301a"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "extra", 1) for i, t in enumerate(ODD)] + [(1, "twice", None, None)] * 2 + [(None, "no id", "", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS string, score int")


def test_shingles_match_a_plain_version():
    texts = [t or "" for t in ODD] + ["a b c d e f g", "A B C D E F G", "a b"]
    found = words.shingles_of(*words.words_of(pa.array([None if t == "" else t for t in texts])))
    plain = []
    for t in texts:
        w = [x for x in re.split("[ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) if x]
        plain.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    assert [len(s) for s in found] == [len(p) for p in plain]
    for i in range(len(texts)):
        for j in range(i):
            assert len(np.intersect1d(found[i], found[j])) == len(plain[i] & plain[j])


def test_every_prefix_count_is_the_library_count():
    c = tokencounts.counter(tokencounts.default_tokenizer())
    count = lambda t: len(c.library.encode(t, add_special_tokens=False).ids)
    for t in [t for t in ODD if t is not None and len(t) < 100]:
        assert c.count(t) == count(t)
        if "<|" not in t:
            clean = c.cleaned(t)
            assert c.prefixes(t) == [count(clean[:i]) for i in range(len(clean) + 1)]


def test_token_budgets_are_answered_from_stored_counts(odd, spark):
    stored = tokencounts.prefix_counts(odd.where("doc_id = 4"))
    row = stored.select(tokencounts.tokens_within(stored["prefix_tokens"], 4), tokencounts.longest_within(stored["prefix_tokens"], 2)).first()
    assert tuple(row) == (2, 5)


def test_token_counts_keep_rows_and_other_columns(odd):
    got = tokencounts.count_tokens(odd)
    assert got.count() == odd.count() and got.columns == ["doc_id", "text", "score", "n_bytes", "n_tokens"]
    assert got.where("text is null").first()["n_tokens"] == 0


def test_pieces_match_the_library(odd):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=pieces.default_model())
    for r in pieces.round_trip(odd).collect():
        ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_pieces_match_the_library_on_random_texts():
    from sentencepiece import SentencePieceProcessor

    library, codec = SentencePieceProcessor(model_file=pieces.default_model()), pieces.codec(pieces.default_model())
    pick = random.Random(11)
    parts = ["\u2581", "\u2581!!", " ", "  ", "\n", "\t", "snake", "a", ".txt", "!", "é", "日本", "\u00a0", "\u0130", "x" * 30, "12", "'s", "\U0001f600"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(4000)]
    for text, ids in zip(texts, codec.encode_batch(texts)):
        want = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)
        assert codec.decode(ids) == library.decode(want), repr(text)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and personal.luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_fixed_spans_match_the_plain_patterns():
    pick = random.Random(5)
    parts = ["a@b.co", "@", ".", "%", "1.2.3.4", "999", "4111 1111 1111 1111", "+1 (269) 555-3296", " ", "-", "+", "x", "é", "00012", "\n"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=12))
        assert personal.fixed_spans(text) == plain_spans(text), text


def test_personal_data_is_learned_and_masked(spark):
    # Made-up credentials and addresses.
    rows = [(i, f"see x{i}@mail.example.com and password=ab12cd34ef56ab{i:02d} now") for i in range(30)] + [(99, None), (98, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal.find_personal_data(docs).collect()}
    assert [s["kind"] for s in found[3]["fixed"]] == ["email"] and [s["kind"] for s in found[3]["learned"]] == ["secret"]
    assert found[99]["fixed"] == found[98]["learned"] == []
    masked = {r["doc_id"]: r["text"] for r in personal.mask_personal_data(docs).collect()}
    assert masked[3] == "see <email> and password=<secret> now" and masked[99] is None


def test_longest_url_rule_wins(spark):
    given = {"http://a.EXAMPLE.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
             "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://x.com/": ("x.com", "/", "com/", "allow"), "http://x.com": ("x.com", "", None, "allow"),
             "http://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"), "http://xnet/fr/": ("xnet", "/fr/", None, "allow"),
             "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://a.net" + "/fr" * 2000: None}
    pages = spark.createDataFrame([(u, "old") for u in given] * 2, "url string, HOST string")
    got = urls.judge_urls(pages).collect()
    assert len(got) == 2 * len(given)
    for r in got:
        if want := given[r["url"]]:
            assert (r["host"], r["path"], r["rule"], r["verdict"]) == want
    assert {r["verdict"] for r in urls.judge_urls(pages, [], default="block").collect()} == {"block"}


def test_data_folders_hold_for_queries(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    n = spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    for job in (tokencounts.document_token_counts, pieces.document_encodings, personal.document_personal_data):
        assert job(spark, folder).count() == n

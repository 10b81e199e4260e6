"""Operators over whole collections against brute force, exact round trips and held-out labels."""

import base64
import hashlib
import itertools
import os
import random
import tracemalloc

import numpy as np
import pytest

from ovenlytics.llm import archives, copies, decontaminate, neighbours, toxicity
from ovenlytics.session import scratch_path


def _made_up_texts(n: int, seed: int = 3) -> list[str | None]:
    """Random word sequences with edited copies, equal copies, short and empty texts."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    out: list[str | None] = [None, "", "  ", "one", "one", "one two"]
    while len(out) < n:
        base = pick.choices(vocabulary, k=pick.choice([4, 6, 8, 11, 14, 30, 120]))
        for _ in range(pick.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(pick.choice([0, 1, 2])):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            out.append(" ".join(copy + pick.choices(vocabulary, k=pick.choice([0, 0, 1]))))
    return out


def _shingles(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


@pytest.mark.parametrize("small", [None, 1, 12])
def test_near_copies_match_brute_force(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(copies, "small_size", lambda length: small)
    texts = _made_up_texts(260)
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in copies.near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert {r["doc_id"] for r in copies.without_copies(docs).collect()} == {i for i in range(len(texts)) if root[i] == i}


def test_sketches_lose_no_partner():
    pick = np.random.default_rng(4)
    sets = []
    for n in [1, 5, 40, 300, 700]:
        for _ in range(12):
            base = pick.integers(1, 2**63, n, dtype=np.uint64)
            sets += [np.unique(base), np.unique(np.append(base[n // 12:], pick.integers(1, 2**63, n // 15, dtype=np.uint64)))]
            sets.append(pick.integers(1, 2**63, n, dtype=np.uint64))
    sizes = np.array([len(s) for s in sets])
    found = copies.may_be_linked(sizes, np.frombuffer(b"".join(map(copies.sketch, sets)), np.uint8).reshape(len(sets), -1))
    for i, s in enumerate(sets):
        shared = [len(np.intersect1d(s, t)) for t in sets]
        linked = any(5 * c >= 4 * (len(s) + len(t) - c) for k, (c, t) in enumerate(zip(shared, sets)) if k != i)
        assert found[i] or not linked
    assert not found[sizes > 100].all()


def test_one_row_of_a_group_stays_whatever_the_ids(spark):
    same, other, unnamed = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = [(None, same), (4, same), (3, same), (3, same), (3, other), (None, unnamed), (None, unnamed), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, copies.without_copies(docs).collect()), key=str)
    assert got == sorted([(3, same), (3, other), (None, unnamed), (None, None), (None, "")], key=str)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(copies, "GROUP_SHINGLES", 400)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:k] + [f"own{i}"] + base[k + 1:])) for i, k in enumerate([59, 0] * 20)] + [(50, " ".join(base))]
    got = copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0}


def test_benchmark_texts_are_found_and_others_left(spark):
    pick = random.Random(1)
    vocabulary = [f"v{i}" for i in range(3000)]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    items = [(i, text(pick.choice([16, 30, 55])) + ".") for i in range(20)]
    edited = items[5][1].split()
    edited[3], edited[9] = "other", "words"
    rows = [(i, text(200)) for i in range(40)] + [(100 + i, text(70) + " " + t + " " + text(90)) for i, t in items]
    rows += [(200, text(20) + " " + " ".join(edited) + " " + text(20)), (300, None), (301, "")]
    docs, benchmark = (spark.createDataFrame(r, s) for r, s in ((rows, "doc_id long, text string"), (items, "item_id long, text string")))
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    assert found == {(100 + i, i) for i, _ in items} | {(200, 5)}
    assert decontaminate.without_benchmark(docs, benchmark).count() == 42
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def _verbatim_copies_found(spark, n):
    """Which of ``n`` made-up benchmark texts are found in documents that hold them unedited."""
    pick = random.Random(8)
    vocabulary = [f"v{i}" for i in range(5000)]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    items = [(i, text(pick.choice([16, 24, 40]))) for i in range(n)]
    rows = [(i, text(pick.randrange(60)) + " " + t + " " + text(60)) for i, t in items]
    docs, benchmark = (spark.createDataFrame(r, s) for r, s in ((rows, "doc_id long, text string"), (items, "item_id long, text string")))
    return {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_matches(docs, benchmark).collect()}


def test_every_verbatim_copy_is_found(spark):
    assert _verbatim_copies_found(spark, 3000) == {(i, i) for i in range(3000)}


def test_a_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_PASSAGES", 2)
    items = [(i, " ".join(f"v{i}-{k}" for k in range(20))) for i in range(6)]
    rows = [(i, "before " + t + " after") for i, t in items] * 2 + [(None, items[0][1]), (None, "clean"), (9, None)]
    docs, benchmark = (spark.createDataFrame(r, s) for r, s in ((rows, "doc_id long, text string"), (items, "item_id long, text string")))
    found = sorted((r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_matches(docs.where("doc_id is not null"), benchmark).collect())
    assert found == sorted([(i, i) for i in range(6)] * 2)
    assert {tuple(r) for r in decontaminate.without_benchmark(docs, benchmark).collect()} == {(None, "clean"), (9, None)}


def test_an_edited_copy_is_found_behind_an_exact_quote(spark):
    pick = random.Random(9)
    text = lambda n: [f"v{pick.randrange(3000)}" for _ in range(n)]
    item = text(60)
    edited = [w if k % 5 else "edited" for k, w in enumerate(item)]
    quote = item[:28]  # less than half of the text
    rows = [(1, " ".join(text(50) + quote + text(300) + edited + text(50))), (2, " ".join(text(50) + quote + text(300)))]
    docs, benchmark = (spark.createDataFrame(r, s) for r, s in (
        (rows, "doc_id long, text string"), ([(7, " ".join(item))], "item_id long, text string")))
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_matches(docs, benchmark).collect()] == [(1, 7)]


def test_passages_near_a_benchmark_text_match_brute_force():
    pick = np.random.default_rng(5)
    passages = [pick.integers(0, 60, 24) for _ in range(30)]
    weight = pick.uniform(1, 6, 61)
    adds = decontaminate.products_in_space(passages, weight, np.eye(60))
    space = decontaminate.Space(np.arange(60, dtype=np.uint64), weight, adds, np.arange(30), [], [], [])
    texts = [pick.integers(0, 240, n).astype(np.uint64) for n in (0, 1, 7, 24, 25, 300, 0, 90)]
    texts += [np.where(pick.random(24) < 0.35, p, 100).astype(np.uint64) for p in passages]
    expected = set()
    for t, words in enumerate(texts):
        for a in range(0, max(1, len(words) - 16) if len(words) else 0, 8):
            index = np.minimum(words[a:a + 24], 60).astype(int)
            cosine = adds[index[index < 60]].sum(0) / np.sqrt((weight[index] ** 2).sum())
            expected |= {(t, int(q), a) for q in np.flatnonzero(cosine >= 0.4)}
    first = np.cumsum([0, *map(len, texts)])
    text, item, start, _ = decontaminate.candidates(np.concatenate(texts), first, space)
    assert expected and set(zip(text.tolist(), item.tolist(), start.tolist())) == expected


def test_the_space_is_that_of_the_principal_axes(spark):
    pick = np.random.default_rng(7)
    passages = [pick.integers(0, 80, 24) for _ in range(30)]
    weight = pick.uniform(1, 6, 81)
    matrix = np.array([np.bincount(p, weight[p], 80) for p in passages])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.linalg.svd(matrix, full_matrices=False)[2]
    rows = spark.createDataFrame([(p.tolist(),) for p in passages], "words array<int>")
    axes = decontaminate.principal_axes(rows, weight, 30, rounds=1)
    assert np.allclose(np.abs((expected * axes.T).sum(1)), 1, atol=1e-6)
    # The space keeps the leading axes it is given, in their order, and nothing beyond them.
    kept = np.cumsum((matrix @ axes) ** 2, axis=1).min(0)
    enough = 1 + int(np.argmax(kept >= decontaminate.LEAST_KEPT))
    adds = decontaminate.products_in_space(passages, weight, axes)
    assert enough < 30 and np.linalg.matrix_rank(adds, tol=1e-3) == enough
    assert np.allclose(adds, weight[:-1, None] * (axes[:, :enough] @ (matrix @ axes[:, :enough]).T), atol=1e-4)
    # Other axes give another space.
    assert not np.allclose(adds, decontaminate.products_in_space(passages, weight, axes[:, ::-1]), atol=1e-2)


def test_common_words_is_the_longest_common_subsequence():
    pick = np.random.default_rng(2)
    for _ in range(200):
        a, b = pick.integers(0, 6, pick.integers(1, 30)), pick.integers(0, 6, pick.integers(0, 40))
        row = [0] * (len(b) + 1)
        for x in a:
            row, old = [0], row
            for j, y in enumerate(b):
                row.append(old[j] + 1 if x == y else max(old[j + 1], row[j]))
        assert decontaminate.common_words(a, b) == row[-1]


def test_archives_give_back_every_page(spark):
    rows = [(5, "http://a/\n b", "same"), (3, None, "same"), (9, "http://c", None), (10, "http://d", ""), (None, "http://e", "é" * 70000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = archives.write_archives(pages, scratch_path(spark, f"archives-{random.random()}"))
    got = {r["page_id"]: r for r in archives.read_archives(written).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert got[page]["payload_bytes"] == len(payload)
        assert got[page]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page]["payload"] in (payload, None)
    assert {p: (r["record_type"], r["refers_to"]) for p, r in got.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("response", None), 10: ("revisit", 9), None: ("response", None)}


def test_neighbours_have_the_promised_recall(spark):
    pick = np.random.default_rng(4)
    vectors = pick.standard_normal((1500, 32))
    vectors[700:720] = vectors[0]  # equal vectors: the smaller ids come first
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [1.0])]
    table = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = neighbours.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        gaps = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        gaps[q] = np.inf
        assert own.sort_values("rank")["score"].is_monotonic_increasing and len(own) == 10
        hits += len(set(np.lexsort((np.arange(1500), gaps))[:10]) & set(own["vec_id"]))
    assert hits >= 0.9 * 150
    assert got[got["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == list(range(700, 710))
    assert neighbours.nearest(table.where("vec_id < 4"), table.where("vec_id = 0")).count() == 3


def test_toxic_words_are_tagged_and_held_out_labels_predicted(spark):
    pick = random.Random(6)
    mild = [f"mild{c}{d}" for c in "abcdefghij" for d in "klmnopqrst"]
    bad = [f"grubz{c}" for c in "abcdefgh"]  # invented insults that share their beginning
    rows = []
    for i in range(600):
        words = pick.choices(mild, k=60)
        if i % 5 == 0:
            words[pick.randrange(60)] = pick.choice(bad)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    held_out = toxicity.score_toxicity(docs.where("doc_id % 3 = 1"), tagger).collect()
    assert np.mean([(r["score"] >= 0.7) == bool(r["toxic"]) for r in held_out]) > 0.97
    for r in held_out:
        assert {r["text"][s["start"]:s["end"]][:5] for s in r["toxic_spans"]} <= {"grubz"}
    empty = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score_toxicity(empty, tagger).collect())
    assert toxicity.train(docs.limit(0), docs.limit(0)).weights == {}


def test_queries_take_odd_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    for job, n in ((archives.archived_pages, 250), (toxicity.document_toxicity, 1000), (copies.document_copies, 1000)):
        assert job(spark, folder).count() == n


def test_comparison_connects_the_same_sets_however_lists_are_read(monkeypatch):
    pick = np.random.default_rng(5)
    base = [pick.choice(10_000, 40, replace=False) for _ in range(12)]
    sets = [np.unique(np.append(b[pick.integers(0, 9):], pick.integers(0, 10_000, 3))).astype(np.uint64) for b in base for _ in range(5)]
    keys = pick.permutation(len(sets)).astype(np.int64)

    group = {int(k): int(k) for k in keys}
    for i, j in itertools.combinations(range(len(sets)), 2):
        both = len(np.intersect1d(sets[i], sets[j]))
        if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
            old, new = sorted((group[int(keys[i])], group[int(keys[j])]), reverse=True)
            group = {k: new if g == old else g for k, g in group.items()}
    expected = sorted((k, g) for k, g in group.items() if k != g)
    assert expected
    for entries in (1, 50, 200_000):
        monkeypatch.setattr(copies, "LISTED", entries)
        assert sorted(copies.linked_sets(keys, sets)) == expected


def test_comparing_sets_takes_little_more_memory_than_the_sets():
    pick = np.random.default_rng(6)
    sets = [np.unique(pick.integers(1, 2**63, 1500, dtype=np.uint64)) for _ in range(600)]
    tracemalloc.start()
    try:
        assert copies.linked_sets(np.arange(600), sets) == []
        assert tracemalloc.get_traced_memory()[1] < 3.5 * sum(s.nbytes for s in sets)
    finally:
        tracemalloc.stop()


def test_frequent_shingles_are_counted_exactly():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 9], [1, 2], [2, 9], [1, 2**64 - 1], [2])]
    values, counts, total = copies.frequent(sets, 3)
    assert (values.tolist(), counts.tolist(), total) == ([1, 2], [3, 4], 10)
    assert copies.frequent([], 3)[2] == 0


@pytest.mark.parametrize("values", [[], [0], [2**64 - 1], [0, 1, 2**63, 2**64 - 1], list(range(0, 5000, 7))])
def test_packed_sets_come_back_unchanged(values):
    shingles = np.array(values, np.uint64)
    assert copies.unpacked(copies.packed(shingles)).tolist() == values

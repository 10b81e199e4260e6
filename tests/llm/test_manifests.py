"""Merkle manifests against trees built in plain Python from sorted ids."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ovenlytics.llm import manifests


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The root, and each leaf's siblings to the left and right, level by level."""
    at, ways, row = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(row) > 1:
        for k, way in enumerate(ways):
            start = at[k] // 16 * 16
            way.append(("".join(row[start:at[k]]), "".join(row[at[k] + 1:start + 16])))
            at[k] //= 16
        row = ["".join(row[k:k + 16]) for k in range(0, len(row), 16)]
        row = [_hash(x) for x in row]
    return row[0], ways


def _plain(leaves, found):
    """``leaves``: {group: {id: digest}}; what the manifest should say of every id."""
    groups = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaves[g][i] for i in sorted(leaves[g])]) for g in groups]
    root, tops = _tree([subroot for subroot, _ in trees])
    out = {}
    for g, (subroot, ways), top in zip(groups, trees, tops):
        for i, way in zip(sorted(leaves[g]), ways):
            folded = found.get(i, leaves[g][i])
            for before, after in way + top:
                folded = _hash(before + folded + after)
            proof = _hash("".join(b + a for b, a in way + top))
            out[i] = (leaves[g][i], subroot, root, proof, folded, folded == root)
    return out


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(7, None, "", "é-")], "a long, b string, c string, d string")
    got = row.select(manifests.row_digest(*map(F.col, "abcd"))).first()[0]
    assert got == _hash("1:7-0:3:é-")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 300, "é": 16, "": 1, **{f"g{i}": 2 for i in range(20)}}, {"big": 66_000, "b": 3}])
def test_matches_plain_trees(spark, sizes):
    leaves, next_id = {}, -20
    for group, n in sizes.items():
        leaves[group] = {next_id + 3 * k: _hash(f"{group}{k}") for k in range(n)}
        next_id += 3 * n + 70_000
    found = {i: _hash("changed") for rows in leaves.values() for i in rows if i % 5 == 0}
    rows = [(i, g, d, found.get(i, d), "extra") for g, own in leaves.items() for i, d in own.items()]
    docs = spark.createDataFrame(rows, "doc_id long, tree string, d string, f string, path string")
    got = manifests.manifest(docs, "tree", "doc_id", F.col("d"), F.col("f")).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r)[1:] for r in got} == _plain(leaves, found)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d")]
    docs = spark.createDataFrame([(i, "s", t) for i, t in rows], "doc_id long, source string, text string")
    got = manifests.manifest(docs, "source", "doc_id", manifests.row_digest(F.col("text"))).collect()
    kept = {1: _hash("1:a"), 2: min(_hash("1:b"), _hash("1:c")), None: _hash("1:d")}
    assert len(got) == 6 and {r["root"] for r in got} == {_hash(kept[None] + kept[1] + kept[2])}
    assert all(r["verified"] == (r["leaf"] == kept[r["doc_id"]]) for r in got)
    assert manifests.manifest(docs.limit(0), "source", "doc_id", F.lit("")).count() == 0

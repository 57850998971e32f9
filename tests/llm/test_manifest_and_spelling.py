"""Merkle manifests and spelling variants against brute force; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clusterscope.llm import manifest, spelling


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def proof(levels: list[list[str]], i: int) -> list[str]:
    siblings = []
    for level in levels[:-1]:
        siblings += level[i ^ 1:(i ^ 1) + 1]
        i //= 2
    return siblings


SCHEMA = "group string, id long, hash string, claimed string"


def test_manifest_equals_a_tree_built_in_order(spark):
    ids = {None: [5], "b": [*range(-9000, 500)], "a": [0, 63, 64, 1 << 21, (1 << 40) + 5, (1 << 62) + 1, -3, -(1 << 61)], "é": [7, 9]}
    rows = [(g, i, digest(str(g), str(i)), digest("changed") if i == 9 else None) for g, group in ids.items() for i in group]
    random.Random(1).shuffle(rows)
    got = {(r.leaf): r for r in manifest.build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()}
    order = [None, "a", "b", "é"]
    trees = {g: tree([digest(str(g), str(i)) for i in sorted(ids[g])]) for g in order}
    top = tree([trees[g][-1][0] for g in order])
    assert len(got) == len(rows)
    for j, g in enumerate(order):
        for i, row_id in enumerate(sorted(ids[g])):
            row = got[trees[g][0][i]]
            assert (row.doc_id, row.subroot, row.root) == (row_id, trees[g][-1][0], top[-1][0])
            assert row.proof_sha256 == digest(*proof(trees[g], i), *proof(top, j))
            assert row.verified == (row_id != 9) == (row.folded_root == row.root)


def test_manifest_of_repeated_missing_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.build_manifest(empty).count() == 0
    one = manifest.build_manifest(spark.createDataFrame([("a", 1, digest("x"), None)], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == digest("x") and one.proof_sha256 == digest() and one.verified
    rows = [("a", 1, digest("x"), None), ("a", 1, digest("y"), None), ("a", None, digest("z"), None), ("a", None, digest("z"), None), ("a", 2, digest("w"), None)]
    first, second = (sorted(map(tuple, manifest.build_manifest(spark.createDataFrame(r, SCHEMA)).collect()), key=str) for r in (rows, rows[::-1]))
    assert first == second and len(first) == 3 and all(r[-1] for r in first)
    assert manifest.build_manifest(spark.createDataFrame(rows[1:], SCHEMA)).first().root != first[0][3]


def test_row_hash_tells_nulls_from_text(spark):
    row = spark.createDataFrame([(1, "é", None)], "a long, b string, c string").select(
        manifest.row_hash(F.col("a"), F.col("b"), F.col("c")).alias("h")).first()
    assert row.h == digest("1:12:é-")


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("box_words", [4096, 40])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, box_words):
    monkeypatch.setattr(spelling, "BOX_WORDS", box_words)
    rng = random.Random(3)
    counts = Counter({"".join(rng.choices("abcé", k=rng.randint(2, 7))): rng.choice([1, 2, 5, 30, 200, 5000]) for _ in range(600)})
    counts |= {"z" * 3000: 5, "z" * 3001: 30, "z" * 2999 + "y": 1, "lonely": 7}
    rows = [*counts.items(), (None, 3)]
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    forms = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        assert (got[word].n_near, got[word].form, got[word].form_n) == (len(others), forms[word], counts.get(forms[word]))
    assert set(got) == set(counts)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_variants_of_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0

"""Near duplicates by shared shingles against all pairs of sets. All texts are made up for the test."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import brute

from tabflow.llm import minhash

SCHEMA = "doc_id long, text string, node string, size string"


def words(r, n):
    return ["".join(r.choice("abcdeé") for _ in range(r.randint(2, 6))) for _ in range(n)]


def edited(r, base, edits):
    out = list(base)
    for _ in range(edits):
        out[r.randrange(len(out))] = "new" + str(r.random())
    return " ".join(out)


@pytest.mark.parametrize("block", [512, 4])
def test_matches_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", block)  # small, so that pools are compared in blocks
    monkeypatch.setattr(minhash, "COLUMNS", 8 * block)
    r = random.Random(8)
    texts = []
    for length in (3, 12, 60, 130, 400, 3000):
        base = words(r, length)
        texts += [edited(r, base, r.randint(0, max(1, length // 25))) for _ in range(25)]
    common = words(r, 70)  # a passage that many otherwise different texts share
    texts += [" ".join(words(r, r.randint(5, 60)) + common + words(r, r.randint(0, 30))) for _ in range(60)]
    texts += [None, "", " \n", "One", "one", "one two", texts[0].upper(), texts[30], texts[30], "é" * 900, "a " * 20_000]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    rows += [(None, texts[40], None, None), (None, "alone here", None, None), (7, texts[60], "", ""), rows[5]]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute.shingle_groups([row[:2] for row in rows])))


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

"""The trie of conversation openings against a dictionary of all prefixes. All turns are made up for the test."""

import os
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import brute

from tabflow.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, prefix int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends"]


def found(spark, rows, ids):
    """Nodes as the plain version gives them."""
    turns = spark.createDataFrame(rows, SCHEMA)
    nodes, ends = prefix_trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    ends = ends.groupBy("prefix").agg(F.sort_array(F.collect_list("conv_id")).alias("ends"))
    out = nodes.join(ends, "prefix", "left").select(*COLUMNS).collect()
    return sorted(repr(tuple([*r][:-1] + [r["ends"] or []])) for r in out)


@pytest.mark.parametrize("block", [1 << 16, 1])
def test_matches_all_prefixes(spark, block, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)  # small ones, so that openings reach over many blocks
    r = random.Random(3)
    turns = [("user", "hé"), ("assistant", "hello"), ("", "x" * 5000), ("user", "")]
    talks = {i: [r.choice(turns[: r.randint(1, 4)]) for _ in range(r.randint(0, 6))] for i in range(-5, 120)}
    talks |= {200 + i: talks[7] for i in range(60)} | {300: [turns[0]] * 300, 301: [turns[0]] * 299, 302: []}
    rows = [(c, n, *t, "own", 1) for c, talk in talks.items() for n, t in enumerate(talk)]
    rows = [(c, n, role or None, text or None, d, p) for c, n, role, text, d, p in rows] + [(None, 1, "user", "lost", None, None)]
    r.shuffle(rows)
    assert found(spark, rows, [*talks, None]) == sorted(map(repr, brute.trie(talks)))


def test_order_of_turns(spark):
    """A turn without a number comes first; turns of equal number and repeated rows all count, in a fixed order."""
    rows = [(1, None, "user", "a", "", 0), (1, 0, "user", "b", "", 0), (2, 5, "user", "b", "", 0), (2, -1, "user", "a", "", 0)]
    assert found(spark, rows, [1]) == sorted(map(repr, brute.trie({1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "b")]})))
    tied = [(c, 1, "user", t, "", 0) for c, order in ((1, "aab"), (2, "baa")) for t in order]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(tied, SCHEMA))[0]
    assert sorted((x["depth"], x["n_convs"]) for x in nodes.collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_empty_tables(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0
    only = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,)], "conv_id long"))[0].first()
    assert (only["conv_id"], only["depth"], only["n_convs"], only["n_children"], only["n_leaves"]) == (4, 0, 1, 0, 1)


def test_extents_match_scans():
    r = np.random.default_rng(1)
    for n in (1, 2, 3, 7, 64, 65):
        shared = r.integers(0, 4, n)
        at, depth = r.integers(0, n, 200), r.integers(0, 5, 200)
        left, right = prefix_trie.extents(prefix_trie.sparse_table(shared), at, depth)
        for i, d, lo, hi in zip(at, depth, left, right):
            assert lo == max([j for j in range(1, i + 1) if shared[j] < d], default=0)
            assert hi == min([j for j in range(i + 1, n) if shared[j] < d], default=n) - 1

"""Hard negatives against all scores in a sorted list. All vectors are made up for the test."""

import os
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import brute

from tabflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, label string, embedding array<float>, score string, key int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 40), (70, 67, 133), (5, 300, 90)])
@pytest.mark.parametrize("top", [9, 1 << 29])
def test_strassen_is_exact(shape, top):
    r = np.random.default_rng(0)
    n, k, m = shape
    a, b = r.integers(-top, top, (n, k)), r.integers(-top, top, (k, m))
    assert (hn.strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("tile", [2048, 16])
def test_matches_sorted_scores(spark, tile, monkeypatch):
    monkeypatch.setattr(hn, "TILE", tile)
    r = np.random.default_rng(4)
    rows = [(i, "abc"[i % 3], [float(x) for x in r.integers(-1, 5, 8) / 4], "own", 1) for i in range(150)]
    rows += [(200 + i, "hot", rows[0][2], None, None) for i in range(80)]  # equal vectors: all ties
    rows += [(300, "a", rows[0][2][:3], "", 0), (310, "b", [1.0, 1.0, 1.0], "", 0), (320, "b", [1.0, 1.0, 1.5], "", 0)]
    odd = [(400, None, rows[0][2], "", 0), (410, "a", None, "", 0), (420, "a", [1.0, None], "", 0), (430, "a", [float("nan")] * 8, "", 0), (None, "a", rows[0][2], "", 0)]
    table = spark.createDataFrame(rows + odd + [rows[20], rows[21]], SCHEMA)
    got = hn.hard_negatives(hn.labelled_vectors(table), F.col("vec_id") % 10 == 0)
    whole = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v, *_ in rows + [rows[20], rows[21]]]
    want = brute.hard_negatives(whole, lambda row: row[0] % 10 == 0)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one_label = spark.createDataFrame([(0, "a", [1.0], "", 0), (1, "a", [1.0], "", 0)], SCHEMA)
    for table in (empty, one_label):
        assert hn.hard_negatives(hn.labelled_vectors(table), F.lit(True)).count() == 0

"""The nearest items against a comparison of all pairs."""

import math
import random

import pytest

from tabflow.operators import nearest
from tabflow.operators.nearest import nearest_items

SCHEMA = "id long, latitude double, longitude double"


def metres(a, b):
    lat, long, lat2, long2 = map(math.radians, (*a, *b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((long2 - long) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(half))) + 0.5)


def places(kind):
    r = random.Random(3)
    if kind == "globe":  # poles and both sides of the date line
        return [(90.0, 0.0), (90.0, 50.0), (-90.0, 7.0), (0.0, 180.0), (0.0, -180.0)] + [(r.uniform(-90, 90), r.choice([-180, 179.9]) + r.uniform(0, 0.1)) for _ in range(300)]
    if kind == "crowd":  # a dense spot beside a thin area, and hundreds of items at one place
        return [(34.0, -118.0)] * 300 + [(34.01 + r.gauss(0, 1e-5), -118 + r.gauss(0, 1e-5)) for _ in range(500)] + [(r.uniform(33, 35), r.uniform(-119, -117)) for _ in range(100)]
    return [(1.0, 1.0)] * kind


@pytest.mark.parametrize("kind", ["globe", "crowd", 0, 1, 4])
def test_nearest_items_match_all_pairs(spark, kind):
    rows = [(i, *p) for i, p in enumerate(places(kind))]
    items = [row for row in rows if row[0] % 3]
    found = nearest_items(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, SCHEMA), 5, "id").collect()
    want = []
    for i, *p in rows:
        near = sorted((metres(p, q), j) for j, *q in items if j != i)[:5]
        want += [(i, n + 1, j, d) for n, (d, j) in enumerate(near)]
    assert sorted(map(tuple, found)) == want


def test_cells_cut_again_and_again(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ENOUGH", 60)
    monkeypatch.setattr(nearest, "CROWD", 50)
    test_nearest_items_match_all_pairs(spark, "crowd")


def test_fewer_pairs_of_cells_than_places(spark, monkeypatch):
    r, written, keep = random.Random(5), {}, nearest.checkpoint
    rows = [(i, r.uniform(33, 34), r.uniform(-119, -118)) for i in range(8000)]

    def counted(df, label):
        out = keep(df, label)
        written[label] = written.get(label, 0) + out.count()
        return out

    monkeypatch.setattr(nearest, "checkpoint", counted)
    df = spark.createDataFrame(rows, SCHEMA)
    assert nearest_items(df, df, 5, "id").count() == 5 * len(rows)
    assert written["cells-in-reach"] < len(rows)

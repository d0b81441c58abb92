"""The nearest other items on the globe, exactly, without comparing all pairs.

Places are points in space, since the straight line between two places grows with the distance
over the ground. A cube around all places is halved in each direction, again and again. For each
cell with places to serve, the cells that may hold one of the nearest items are kept: at first the
whole cube, then those children of the kept cells that are no farther than the cells that surely
hold enough items. So crowded areas are cut more finely than empty ones. Cells with few items left
are done, and only there are single places compared. Neighbouring cells share most items in reach, so
the cells of a larger tile are served together, and an item travels to the tile once.

All items of one place are equally far, so places are compared once, however many items stand there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import checkpoint

EARTH_RADIUS = 6_371_000.0  # metres, of the sphere that distances are measured on
AXES = ("x", "y", "z")
DEEPEST = 30  # halvings of the cube, after which a cell of the whole Earth is about a centimetre wide
ENOUGH = 6_400  # items in reach of a cell at which its places are searched for in one task
TILE = 3  # halvings between a tile and the cells in it
CROWD = 100_000  # places of a tile that one group holds; more are dealt over several
FEW = 16  # places that are compared with all items left to them


def in_space(latitude: Column, longitude: Column) -> list[Column]:
    """Metres from the Earth's centre along three axes, for a place given in degrees."""
    lat, long = F.radians(latitude), F.radians(longitude)
    parts = (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))
    return [(EARTH_RADIUS * p).alias(a) for p, a in zip(parts, AXES)]


def _cells(places: DataFrame, level: int, role: str) -> DataFrame:
    """The occupied cells of a level: the cell two levels up, the room that its places take, and their items."""
    own, above = _cell(level), _cell(level - 2)
    sides = [f(a).alias(f"{role}_{n}_{a}") for a in AXES for f, n in ((F.min, "low"), (F.max, "high"))]
    return places.groupBy(own.alias(role), above.alias(f"{role}_above")).agg(*sides, F.sum("items").alias(f"{role}_items"))


def _cell(level: int) -> Column:
    """A place's cell: its position along each axis, from 0 to 1 over the cube, in steps of the level."""
    return F.struct(*[F.floor(F.col(f"at_{a}") * 2.0**level).alias(a) for a in AXES])


def nearest_items(seekers: DataFrame, items: DataFrame, k: int, id_col: str) -> DataFrame:
    """``(id, rank, near_id, distance_m)``: for each seeker the ``k`` nearest items other than itself.

    Both tables have a unique ``id_col`` and a ``latitude`` and ``longitude`` in degrees, never null or
    NaN. Distances are great-circle distances in whole metres; ties go to the smaller id. There are
    fewer than ``k`` rows for a seeker only if there are fewer other items.
    """
    place = ["latitude", "longitude"]
    # One more than k, since a seeker may be an item itself.
    first = F.row_number().over(Window.partitionBy(*place).orderBy(id_col))
    kept = items.select(id_col, *place).withColumn("n", first).where(F.col("n") <= k + 1)
    held = kept.groupBy(*place).agg(F.sort_array(F.collect_list(id_col)).alias("ids"))
    held = checkpoint(held.select("ids", F.size("ids").alias("items"), *in_space(*map(F.col, place))), "item-places")
    sought = checkpoint(seekers.select(*place).distinct().select(*place, F.lit(1).alias("items"), *in_space(*map(F.col, place))), "sought-places")

    both = held.select(*AXES).unionByName(sought.select(*AXES))
    box = both.agg(*[f(a).alias(f"{n}_{a}") for a in AXES for f, n in ((F.min, "low"), (F.max, "high"))]).first()
    side = max([(box[f"high_{a}"] or 0) - (box[f"low_{a}"] or 0) for a in AXES]) * 1.001 or 1.0
    within = {f"at_{a}": (F.col(a) - F.lit(box[f"low_{a}"] or 0.0)) / F.lit(side) for a in AXES}
    held, sought = held.withColumns(within), sought.withColumns(within)

    root = F.struct(*[F.lit(0).cast("long").alias(a) for a in AXES])
    open_pairs = held.sparkSession.range(1).select(root.alias("seeker_above"), root.alias("item_above"))
    found = None
    for level in range(2, DEEPEST + 1, 2):
        last = level + 2 > DEEPEST
        pairs = checkpoint(_in_reach(open_pairs, _cells(sought, level, "seeker"), _cells(held, level, "item"), k + 1), "cells-in-reach")
        done = F.lit(True) if last else F.col("in_reach") <= ENOUGH
        near = _compared(pairs.where(done), sought.withColumn("seeker", _cell(level)), held.withColumn("item", _cell(level)), place, k + 1)
        found = near if found is None else found.unionByName(near)
        open_pairs = pairs.where(~done).select(F.col("seeker").alias("seeker_above"), F.col("item").alias("item_above"))
        if open_pairs.isEmpty():
            break
    best = found.groupBy(*place).agg(F.sort_array(F.collect_list(F.struct("distance_m", "near_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["near_id"] != F.col(id_col)), 1, k)
    ranked = seekers.select(id_col, *place).join(best, place).select(id_col, F.posexplode(others).alias("at", "other"))
    return ranked.select(id_col, (F.col("at") + 1).alias("rank"), "other.near_id", "other.distance_m")


def _in_reach(pairs: DataFrame, seekers: DataFrame, items: DataFrame, needed: int) -> DataFrame:
    """The children of each pair of cells where the item cell may hold one of the ``needed`` nearest items."""
    # The seekers come last, so that all rows of a seeker cell already lie in one task.
    children = pairs.join(items, "item_above").join(seekers, "seeker_above")
    gap = [F.greatest(F.col(f"item_low_{a}") - F.col(f"seeker_high_{a}"), F.col(f"seeker_low_{a}") - F.col(f"item_high_{a}"), F.lit(0.0)) for a in AXES]
    span = [F.greatest(F.col(f"item_high_{a}") - F.col(f"seeker_low_{a}"), F.col(f"seeker_high_{a}") - F.col(f"item_low_{a}")) for a in AXES]
    length = lambda sides: F.sqrt(sides[0] * sides[0] + sides[1] * sides[1] + sides[2] * sides[2])
    measured = children.select("seeker_above", "seeker", "seeker_items", "item", "item_items", length(gap).alias("least"), length(span).alias("most"))
    of_seeker = Window.partitionBy("seeker_above", "seeker")
    reached = F.sum("item_items").over(of_seeker.orderBy("most").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    bound = F.min(F.when(F.col("reached") >= needed, F.col("most"))).over(of_seeker)
    # Whole metres make items equal that are up to a metre apart.
    near = measured.withColumn("reached", reached).withColumn("bound", bound).where(F.col("bound").isNull() | (F.col("least") <= F.col("bound") + 1.01))
    return near.select("seeker", "seeker_items", "item", F.sum("item_items").over(of_seeker).alias("in_reach"))


def _compared(pairs: DataFrame, sought: DataFrame, held: DataFrame, place: list[str], needed: int) -> DataFrame:
    """For every place in a seeker cell the ``needed`` nearest items in the item cells paired with it."""
    tile = F.struct(*[F.shiftright(F.col("seeker")[a], TILE).alias(a) for a in AXES])
    crowd = F.sum("seeker_items").over(Window.partitionBy("tile"))
    cells = pairs.select("seeker", "seeker_items").distinct().withColumn("tile", tile).withColumn("parts", F.ceil(crowd / CROWD))
    part = F.pmod(F.xxhash64(*place), F.col("parts"))
    ours = sought.select("seeker", *place, *AXES).join(cells, "seeker").select("tile", part.alias("part"), *place, *AXES)
    reached = pairs.select(tile.alias("tile"), "item").distinct().join(cells.select("tile", "parts").distinct(), "tile")
    theirs = reached.join(held.select("item", "ids", *AXES), "item").select("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "ids", *AXES)
    theirs = theirs.select("tile", "part", F.explode("ids").alias("near_id"), *AXES)

    def work(places: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("near_id")
        row, item, metres = _nearest(places[list(AXES)].to_numpy(), items[list(AXES)].to_numpy(), needed)
        found = {c: places[c].to_numpy()[row] for c in place}
        return pd.DataFrame({**found, "distance_m": metres, "near_id": items["near_id"].to_numpy()[item]})

    kinds = ", ".join(f"{c} double" for c in place) + f", distance_m long, near_id {theirs.schema['near_id'].dataType.simpleString()}"
    return ours.groupBy("tile", "part").cogroup(theirs.groupBy("tile", "part")).applyInPandas(work, kinds)


def _nearest(x: np.ndarray, items: np.ndarray, needed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of a place and of one of its ``needed`` nearest items, and their distance in whole metres.

    Ties go to the item that comes first. The places are halved again and again, and each part keeps
    only the items that may be among the nearest of one of its places.
    """
    found = [(np.zeros(0, np.int64),) * 3]
    parts = [(np.arange(len(x)), np.arange(len(items)))] if len(x) and len(items) else []
    while parts:
        rows, left = parts.pop()
        part, own = x[rows], items[left]
        low, high = part.min(axis=0), part.max(axis=0)
        if len(left) > needed:
            least = np.sqrt((np.maximum(np.maximum(low - own, own - high), 0) ** 2).sum(axis=1))
            most = np.sqrt((np.maximum(high - own, own - low) ** 2).sum(axis=1))
            near = least <= np.partition(most, needed - 1)[needed - 1] + 1.01  # whole metres make items equal that are up to a metre apart
            left, own = left[near], own[near]
        if len(rows) > FEW:
            halves = np.argpartition(part[:, (high - low).argmax()], len(rows) // 2)
            parts += [(rows[half], left) for half in np.split(halves, [len(rows) // 2])]
            continue
        line = np.sqrt(sum((part[:, i, None] - own[:, i]) ** 2 for i in range(len(AXES))))
        ground = np.floor(2 * EARTH_RADIUS * np.arcsin(np.minimum(line / (2 * EARTH_RADIUS), 1.0)) + 0.5).astype(np.int64)
        first = np.argsort(ground, axis=1, kind="stable")[:, :needed]
        found.append((np.repeat(rows, first.shape[1]), left[first].ravel(), np.take_along_axis(ground, first, axis=1).ravel()))
    row, item, metres = (np.concatenate(c) for c in zip(*found))
    return row, item, metres

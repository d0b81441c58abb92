"""Mixing sources to target weights by systematic sampling.

Sources share a word budget by weight; no source is asked for more than ``most`` times its
own words, and what it can't take is shared again among the others. Within a source each
document expects target / source words copies. The documents stand in order of their size,
and the running sum of expected copies plus one random offset is cut at the whole numbers: a
document is taken once for each boundary it crosses.

A few very long documents can hold most of a source, and taking or leaving one then misses the
target by far. So the FIRST longest documents of each source come first, and after each the
expected copies are set anew to what the target still needs. All others are shorter than a
FIRST-th of the source and share one rate.

Ranks come from counts: a prefix sum over the sizes of a source, one over the hash slices of
a size, and a row number inside a slice. No step needs a whole source, or all documents of
one size, in one task. Everything is DataFrame functions, and reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted

WORD = "[^\\x20\\x09-\\x0D]+"
SLICES = 256
FIRST = 500


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` for a table with one ``(source, source_size)`` row each.

    Sources in code point order, null last, get ``weights`` in turn. Together the targets are
    ``share`` times all sizes. Sources are filled in the order of limit / weight: those whose
    limit is below their part of what is left stop there, all others get that part.
    """
    if share > most:
        raise ValueError("the sources can't give that many words: share is above most")
    every = Window.partitionBy()  # one row per source
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    t = sizes.select("source", "source_size", weight.alias("w"), (F.col("source_size") * float(most)).alias("most"))
    by_ratio = every.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    t = t.withColumn("level", left / F.sum("w").over(after))
    fits = F.when(F.col("level") * F.col("w") <= F.col("most"), F.col("level"))  # all sources before the first that fits stop at their limit
    t = t.withColumn("level", F.first(fits, ignorenulls=True).over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return t.select("source", "source_size", F.coalesce(F.least(F.col("level") * F.col("w"), "most"), "most").alias("target"))


def _copies(state: Column, size: Column, most: float) -> Column:
    """Copies of the next of the longest documents.

    The running sum decides, unless the target would then be passed, or be out of reach for
    the documents that follow; if neither can be helped, the smaller miss is taken.
    """
    need, words, summed = state["need"], state["words"], state["summed"]
    rate = F.when(words > 0, F.least(need / words, F.lit(float(most)))).otherwise(F.lit(0.0))
    drawn = F.floor(summed + rate) - F.floor(summed)
    high = F.floor(need / size)
    low = F.greatest(F.ceil((need - most * (words - size)) / size), F.lit(0))
    too_much, too_little = low * size - need, need - high * size - most * (words - size)
    choice = F.when(low <= high, F.least(F.greatest(drawn, low), high)).when(too_much < too_little, low).otherwise(high)
    return F.when(size > 0, F.least(choice, F.lit(math.floor(most)))).otherwise(drawn).cast("int")


def _longest_first(per_size: DataFrame, most: float, seed: int) -> DataFrame:
    """Per source the copies of its longest documents, and what is left for the others."""
    top = per_size.withColumn("after", F.col("docs") - F.col("before_size") - F.col("of_size")).where(F.col("after") < FIRST)
    taken = F.least(F.col("of_size"), FIRST - F.col("after")).cast("int")
    top = top.groupBy("source", "docs", "source_size", "target").agg(F.array_sort(F.collect_list(F.struct("after", "size", taken.alias("n")))).alias("top"))
    sizes = F.flatten(F.transform("top", lambda t: F.array_repeat(t["size"], t["n"])))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    start = F.struct(F.col("target").alias("need"), F.col("source_size").cast("double").alias("words"), offset.alias("summed"), F.array().cast("array<int>").alias("copies"))

    def step(state: Column, size: Column) -> Column:
        copies = _copies(state, size, most)
        rate = F.when(state["words"] > 0, F.least(state["need"] / state["words"], F.lit(float(most)))).otherwise(F.lit(0.0))
        return F.struct(
            F.greatest(state["need"] - copies * size, F.lit(0.0)).alias("need"),
            (state["words"] - size).alias("words"),
            (state["summed"] + rate).alias("summed"),
            F.concat(state["copies"], F.array(copies)).alias("copies"),
        )

    done = top.select("source", "docs", "source_size", "target", F.aggregate(sizes, start, step).alias("done"))
    rate = F.when(F.col("done.words") > 0, F.least(F.col("done.need") / F.col("done.words"), F.lit(float(most)))).otherwise(F.lit(0.0))
    return done.select("source", "docs", "source_size", "target", F.col("done.copies").alias("longest"), rate.alias("rate"), F.col("done.summed").alias("offset"))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 42,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document, never more than ``most`` rounded up.
    ``doc`` has the columns ``keep``, by default all. A null text has size 0; null is a source
    of its own; repeated rows are documents of their own; documents without words are drawn
    like others and add nothing. An empty table gives an empty result.
    """
    key = F.coalesce(F.concat(F.lit("0"), quoted(source_col)), F.lit("1"))  # never null, in the order of the sources
    rows = docs.select(
        F.struct(*[quoted(c) for c in (keep or docs.columns)]).alias("doc"),
        key.alias("source"),
        word_count(quoted(text_col)).alias("size"),
        F.xxhash64(quoted(id_col), quoted(text_col), F.lit(seed)).alias("draw"),
    ).withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    groups = rows.groupBy("source", "size", "slice").agg(F.count("*").alias("n"))
    in_size, in_source = Window.partitionBy("source", "size").orderBy("slice"), Window.partitionBy("source")  # one row per slice, one per size
    per_size = groups.groupBy("source", "size").agg(F.sum("n").alias("of_size"))
    targets = source_targets(per_size.groupBy("source").agg(F.sum(F.col("size") * F.col("of_size")).alias("source_size")), weights, share, most)
    before_size = F.sum("of_size").over(in_source.orderBy("size")) - F.col("of_size")
    per_size = per_size.select("*", before_size.alias("before_size"), F.sum("of_size").over(in_source).alias("docs")).join(targets, "source")
    sources = _longest_first(per_size, most, seed)
    starts = groups.withColumn("before_slice", F.sum("n").over(in_size) - F.col("n")).join(per_size.select("source", "size", "before_size"), ["source", "size"])
    starts = starts.select("source", "size", "slice", (F.col("before_size") + F.col("before_slice")).alias("before")).join(sources, "source")

    placed = rows.join(starts, ["source", "size", "slice"])
    rank = F.col("before") + F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("draw")) - 1
    drawn = placed.withColumn("rank", F.col("docs") - 1 - rank)  # from the longest document on
    # Whole copies are certain and only the rest is drawn, so that a rate of 2 stays exact.
    rest = F.col("rate") - F.floor("rate")
    crossed = F.floor((F.col("rank") + 1) * rest + F.col("offset")) - F.floor(F.col("rank") * rest + F.col("offset"))
    others = (F.floor("rate") + F.least(crossed, F.lit(1))).cast("int")
    longest = F.get("longest", F.col("rank").cast("int"))
    return drawn.select("doc", "size", "source_size", "target", F.when(F.col("rank") < FIRST, longest).otherwise(others).alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    taken = plan_mix(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")

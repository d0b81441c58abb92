"""License notices in documents by an exact set-similarity join.

The words of a whole text are cut into overlapping blocks, long enough that every notice stands
whole in one of them, however it is wrapped over lines. A notice is met where a run of words no
longer than the notice allows has at least the part ``threshold`` of its distinct words, in its order.

Words are ordered by how many documents of the whole corpus have them, rare first. A block that
shares enough words with a notice has one of the notice's first n - o + 1 words in that order (o:
words needed), so only these prefixes are joined. Length and position filters then drop blocks that
can't reach o any more, and what is left is compared in full. Everything is DataFrame functions.

Fixed phrases are labelled beside that, wherever their words stand consecutively.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted

# Label and wording of common license notices.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("agpl", "Licensed under the GNU Affero General Public License"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("bsl", "Distributed under the Boost Software License, Version 1.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# ASCII characters other than letters and digits end a word.
GAP = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased."""
    return F.filter(F.split(F.translate(text, UPPER, UPPER.lower()), GAP), lambda w: w != "")


def phrase_places(text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Array of ``(start, label)`` for each place where a phrase's words stand consecutively; words count from 0."""

    def places(words: Column) -> Column:
        found = []
        for phrase, label in phrases.items():
            parts = phrase.split()
            last = F.size(words) - len(parts)
            here = lambda i: _all([words[i + k] == F.lit(p) for k, p in enumerate(parts)])
            starts = F.filter(F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")), here)
            found.append(F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label"))))
        return F.concat(*found)

    # The words are bound to a lambda variable, so that they are split once and not at every place.
    none = F.array().cast("array<struct<start:bigint,label:string>>")
    pattern = "(?i)(" + "|".join(GAP.join(p.split()) for p in phrases) + ")"
    return F.when(text.rlike(pattern), F.flatten(F.transform(F.array(words_of(text)), places))).otherwise(none)


def _all(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _blocks(words: Column, step: int, rare: Column) -> Column:
    """Blocks ``(first, words)`` of ``2 * step`` words, each ``step`` after the last, that hold a rare word."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(step))
    cut = F.transform(starts, lambda i: F.struct(i.alias("first"), F.slice(words, i + 1, F.lit(2 * step)).alias("words")))
    return F.when(F.arrays_overlap(words, rare), F.filter(cut, lambda b: F.arrays_overlap(b["words"], rare)))


def _places(words: Column, notice: Column, step: int) -> Column:
    """Where a block meets a notice: ``(start, end, shared)``, with the words in the notice's order counted.

    Starts lie among the first ``step`` words; the next block has the others.
    A word that stands before its predecessor in the notice counts as missing.
    """

    def at(i: Column) -> Column:
        def measured(found: Column) -> Column:
            rises = F.aggregate(
                found,
                F.struct(F.lit(0).cast("long").alias("last"), F.lit(0).alias("n")),
                lambda seen, p: F.struct(p.alias("last"), (seen["n"] + (p > seen["last"]).cast("int")).alias("n")),
            )
            return F.struct(i.alias("start"), (i + F.array_max(found) - 1).cast("int").alias("end"), rises["n"].alias("shared"))

        positions = lambda run: F.filter(F.transform(notice["words"], lambda w: F.array_position(run, w)), lambda p: p > 0)
        return _bound(_bound(F.slice(words, i + 1, notice["length"]), positions), measured)

    starts = F.filter(F.sequence(F.lit(0), F.least(F.size(words), F.lit(step)) - 1), lambda i: F.array_contains(notice["words"], words[i]))
    return F.filter(F.transform(starts, at), lambda place: place["shared"] >= notice["need"])


def notice_places(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(row_hash, notice, label, start, end, shared, containment)`` for every place that meets a notice.

    ``row_hash`` is the XXH64 of the document's id and text, ``notice`` the notice's number, ``start``
    and ``end`` the place's first and last word, ``shared`` how many of the notice's distinct words it
    has. Null and empty texts meet none; places of repeated documents are given once.
    """
    worded = [[w for w in re.split(GAP, text.lower()) if w] for _, text in notices]
    vocabulary = sorted({w for words in worded for w in words})
    literal = lambda values: F.array(*[F.lit(v) for v in values])
    words = F.split(F.lower(quoted(text_col)), GAP)

    # One count per vocabulary word: as many rows as the notices have words.
    seen = docs.select(F.explode(F.array_intersect(words, literal(vocabulary))).alias("word")).groupBy("word").count()
    seen = {r["word"]: r["count"] for r in seen.collect()}
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (seen.get(w, 0), w)))}

    prefixes, entries = [], []
    for k, ((label, _), own) in enumerate(zip(notices, worded)):
        distinct = list(dict.fromkeys(own))
        need = math.ceil(threshold * len(distinct) - 1e-9)
        notice = F.struct(
            F.lit(k).alias("notice"), F.lit(label).alias("label"),
            literal(distinct).alias("words"), literal([rank[w] for w in distinct]).alias("ranks"),
            F.lit(need).alias("need"), F.lit(math.ceil(len(own) / threshold)).alias("length"),
        )
        for at, w in enumerate(sorted(distinct, key=rank.get)[: len(distinct) - need + 1]):
            prefixes.append(w)
            entries.append(F.struct(F.lit(rank[w]).alias("rank"), F.lit(at).alias("at"), notice.alias("notice")))
    table = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))

    step = max(math.ceil(len(own) / threshold) for own in worded)
    rare = literal(sorted(set(prefixes)))
    blocks = docs.select(
        F.xxhash64(quoted(id_col), quoted(text_col)).alias("row_hash"),
        F.inline(_bound(words, lambda w: _blocks(w, step, rare))),
    )
    ranks = F.create_map(*[F.lit(x) for w in vocabulary for x in (w, rank[w])])
    ordered = blocks.withColumn("ranks", F.array_sort(F.transform(F.array_intersect("words", literal(vocabulary)), lambda w: ranks[w])))
    starts = ordered.select("*", F.posexplode("ranks").alias("place", "rank"))
    need, shared = F.col("notice.need"), F.array_intersect("ranks", "notice.ranks")
    met = starts.join(F.broadcast(table), "rank").where(  # as many rows as the notices' prefixes have words
        (F.size("ranks") >= need) & (F.least(F.size("notice.words") - F.col("at"), F.size("ranks") - F.col("place")) >= need)
    )
    met = met.where((F.size(shared) >= need) & (F.array_min(shared) == F.col("rank")))  # once, by the first word shared
    found = met.select("row_hash", "first", "notice", F.inline(_places(F.col("words"), F.col("notice"), step)))
    return found.select(
        "row_hash", "notice.notice", "notice.label", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"),
        "shared", (F.col("shared") / F.size("notice.words")).alias("containment"),
    ).distinct()


def named_places(places: DataFrame) -> DataFrame:
    """The places without those inside another license's notice, as "CC BY 4.0" is in "CC BY-NC 4.0".

    A place goes if its middle lies in one of another label that shares more words, or as many of a
    shorter notice: the GPL's notice has all words of the AGPL's but "Affero".
    """
    cell = 64  # words; only places in the same cell are compared, so that no group grows with a text
    middle = F.floor((F.col("start") + F.col("end")) / 2)
    cells = F.sequence(F.floor(F.col("start") / cell), F.floor(F.col("end") / cell))
    near = places.select("*", middle.alias("middle"), F.explode(cells).alias("cell"))
    group = near.groupBy("row_hash", "cell").agg(F.collect_list(F.struct("label", "start", "end", "middle", "shared", "containment")).alias("all"))
    better = lambda a, b: (b["shared"] > a["shared"]) | (b["shared"] == a["shared"]) & (b["containment"] > a["containment"])
    larger = lambda a, b: (b["label"] != a["label"]) & better(a, b) & a["middle"].between(b["start"], b["end"])
    own = lambda a: F.floor(a["middle"] / cell) == F.col("cell")
    return group.select("row_hash", F.inline(F.filter("all", lambda a: own(a) & ~F.exists("all", lambda b: larger(a, b)))))


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, n_words, places, notice_labels, containment)`` for every row of ``docs``.

    ``places`` has the start and label of each phrase; ``notice_labels`` the distinct labels of
    the notices met anywhere in the text, ``containment`` the best of them. Null and empty texts
    have no words, places or labels, and containment 0; very long texts are read whole.
    """
    text = F.coalesce(quoted(text_col), F.lit(""))
    own = docs.select(
        quoted(id_col).alias("doc_id"),
        F.xxhash64(quoted(id_col), quoted(text_col)).alias("row_hash"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        phrase_places(text, phrases).alias("places"),
    )
    met = named_places(notice_places(docs, notices, threshold, id_col, text_col))
    met = met.groupBy("row_hash").agg(F.collect_set("label").alias("notice_labels"), F.max("containment").alias("containment"))
    return own.join(met, "row_hash", "left").select(
        "doc_id", "n_words", "places", F.coalesce("notice_labels", F.array().cast("array<string>")).alias("notice_labels"), F.coalesce("containment", F.lit(0.0)).alias("containment")
    )

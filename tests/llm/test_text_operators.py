"""The text operators against plain single-machine versions, on small tables with odd rows.

All texts, pages and vectors are made up for the tests.
"""

import hashlib
import os
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import brute

from tabflow.llm import decontaminate, fixity, language, licenses, main_text, mixing, queries, repeats, simhash, token_files, top_k

SCHEMA = "doc_id long, text string, lang string, source string, size int, fingerprint string"


def words(seed, n, letters="abcdeé"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = words(1, 200)
    near = base.split(" ")
    near[100] = "changed"
    long = words(2, 20_000)
    return [base, base, " ".join(near), base.upper(), None, "", " \n\t", "one", "One two", long, long[:2000] + " more", words(3, 90), "a " * 900, "é" * 500]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids with a null and a repeated one, columns named like results, and a repeated row."""
    rows = [(i, t, "xx" if i % 2 else None, "s" if i % 3 else None, 0, "own") for i, t in enumerate(texts)]
    rows += [(None, texts[0], None, None, None, None), (3, texts[11], "yy", "t", 1, "own"), rows[5], rows[0]]
    return spark.createDataFrame(rows, SCHEMA)


def pairs(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def by_repr(rows):
    return sorted(map(repr, rows))


def test_near_duplicates_match_all_pairs(docs):
    prints = [(d, brute.simhash(t)) for d, t in pairs(docs)]
    want = brute.components(prints)
    found = simhash.near_duplicates(docs).collect()
    got = [(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found]
    assert by_repr(got) == by_repr([(d, f, want[d, f]) for d, f in prints])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["group_id"] for r in found})


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_every_close_pair_meets_at_an_anchor(spark, distance, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)  # so that large anchors are compared in blocks
    r = random.Random(distance)
    values = {0, 2**64 - 1}
    for _ in range(40):
        v = r.getrandbits(64)
        for _ in range(12):
            values.add(v)
            v ^= sum(1 << b for b in r.sample(range(64), r.randint(1, 5)))
    want = brute.components([(v, v) for v in values], distance)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "f long"), distance).collect()
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for link in links:
        a, b = find(link["a"] % 2**64), find(link["b"] % 2**64)
        root[max(a, b)] = min(a, b)
    assert {v: find(v) for v in values} == {v: want[v, v] for v in values}


@pytest.mark.parametrize("group", [8000, 5])
def test_repeats_match_all_windows(spark, docs, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)  # 5: common anchors are split, then counted by hash
    r = random.Random(5)
    text = lambda n: "".join(r.choice("ab cdé") for _ in range(n))
    line, passage = text(120), text(600)
    rows = [text(r.randint(0, 500)) + line + text(r.randint(0, 400)) for _ in range(20)]
    rows += [text(r.randint(0, 200)) + passage[r.randint(0, 150) :] + text(r.randint(0, 200)) for _ in range(20)]
    rows += [passage[:300] + c + passage[300:] for c in "abcdefgh"] + ["ab" * 700, text(399), None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    own = pairs(table)
    found = repeats.remove_repeats(table, queries.removal_digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string").collect()
    assert by_repr(map(tuple, found)) == by_repr([(d, *x) for (d, _), x in zip(own, brute.repeats([t for _, t in own]))])


def test_contained_items_match_shingle_sets(spark, docs, texts):
    long = texts[9].split(" ")
    items = [(1, " ".join(long[500:530])), (2, " ".join(long[900:940] + ["other"] * 3)), (3, " ".join(long[900:940] + words(7, 30).split(" "))), (4, None), (5, ""), (6, "One, two!"), (6, words(8, 40)), (7, "three of four words")]
    found = decontaminate.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == brute.contained(pairs(docs), items)
    clean = decontaminate.drop_contaminated(docs, spark.createDataFrame(items[:1], "item_id long, text string"))
    assert clean.columns == docs.columns and clean.count() == docs.count() - 1


def test_mix_meets_the_targets(spark):
    r = random.Random(4)
    sizes = {s: [r.randint(0, 60) for _ in range(n)] for s, n in (("a", 900), ("b", 60), ("é", 40), (None, 30), ("none", 3))}
    sizes["none"] = [0, 0, 0]
    sizes["b"][0] = 5_000  # more than all others of the source
    rows = [(i, "w " * n or None, s) for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.plan_mix(docs).select("doc.*", "size", "source_size", "target", "copies").collect()
    assert len(found) == len(rows) and all(0 <= x["copies"] <= 2 for x in found)
    total = sum(map(sum, sizes.values()))
    targets = {x["source"]: x["target"] for x in found}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for s, ns in sizes.items():
        taken = sum(x["size"] * x["copies"] for x in found if x["source"] == s)
        assert targets[s] <= 2 * sum(ns) + 1e-9 and abs(taken - targets[s]) <= max([60, 0.02 * targets[s]])
    again = mixing.plan_mix(docs.repartition(7)).select("doc.doc_id", "copies").collect()
    assert sorted(map(tuple, again)) == sorted((x["doc_id"], x["copies"]) for x in found)
    assert mixing.mix(docs).count() == sum(x["copies"] for x in found) and mixing.mix(docs).columns == docs.columns


def test_languages_of_texts_not_seen(spark):
    make = lambda seed, lang: words(seed, 40, {"aa": "abcde", "bb": "defgh", "ée": "éàbcd"}[lang])
    rows = [(make(i, lang), lang) for i in range(30) for lang in ("aa", "bb", "ée")] + [(None, "aa"), ("", "bb"), ("text", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    new = [(make(1000 + i, lang), lang) for i in range(10) for lang in ("aa", "bb", "ée")] + [(t, "und") for t in (None, "", "12 34 !?", " ")]
    found = language.predict(spark.createDataFrame(new, "text string, language string").withColumnRenamed("language", "want"), model).collect()
    assert all(r["want"] == r["language"]["lang_pred"] and 0 <= r["language"]["score"] <= 1 for r in found)
    kept = language.drop_unidentified(spark.createDataFrame(new, "text string, language string"), model)
    assert kept.columns == ["text", "language"] and kept.count() == 30
    assert language.train(spark.createDataFrame([], "text string, lang string")) is None


def test_documents_without_any_label_stay(spark):
    rows = [(1, "some words", None), (2, "1 2 3", None), (3, None, None), (4, "é", None), (5, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.drop_unidentified(table, language.train(table))
    assert kept.columns == table.columns and {r["doc_id"] for r in kept.collect()} == {1, 4}


def test_costs_are_probabilities():
    lines = [b"abracadabra", b"banana"]
    counts = {str(k): np.unique(language.byte_strings(x, 3), return_counts=True) for k, x in enumerate(lines)}
    model = language.build_model(counts, 2)
    every = np.array([(ord("a") << 16 | ord("b") << 8 | b) for b in range(256)], np.uint64)
    assert (np.exp2(-model.cost(every, 3)).sum(axis=0) <= 1 + 1e-6).all()


def test_license_places_and_notices(docs, spark):
    rows = [(50, "x\nReleased under the MIT License.\nMIT license, mit-LICENSE"), (51, "general public license GENERAL PUBLIC License"), (52, "Licensed under CC BY-NC 4.0."), (53, "permit license; mit licenses")]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r for r in licenses.scan_licenses(table).collect()}
    for d, t in pairs(table):
        if d in (None, 3):
            continue
        n, places = brute.phrase_places(t, licenses.PHRASES)
        assert found[d]["n_words"] == n and sorted((p["start"], p["label"]) for p in found[d]["places"]) == places
    assert [found[d]["notice_labels"] for d in (50, 51, 52, 53)] == [["mit"], [], ["cc-by-nc"], []]


def test_wrapped_notices_are_found(spark):
    import textwrap

    notices = [(label, textwrap.fill(text, width, initial_indent=" * ", subsequent_indent=" * ", break_long_words=False)) for label, text in licenses.NOTICES for width in (12, 30, 72)]
    rows = [(i, f"{words(i, 50)}\n\n{text}\n{words(i + 1, 50)}") for i, (_, text) in enumerate(notices)]
    far = words(1, 40).join(["Released under", "\nthe", "\nMIT", "\nlicense"])
    rows += [(100, "Licensed under CC BY 4.0.\nSa maison"), (101, far)]
    found = {r["doc_id"]: r["notice_labels"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), phrases={"no such phrase": "none"}).collect()}
    assert [found[i] for i in range(len(notices))] == [[label] for label, _ in notices]
    assert found[100] == ["cc-by"] and found[101] == []


def test_a_passage_shared_by_documents_is_removed_whole(spark):
    """Passages of 400 bytes and more go from every document; shorter ones and clean documents stay."""
    long, short = words(70, 120, "abcde"), words(71, 60, "abcde")
    assert len(long) >= 400 > len(short) + 2
    own = [words(80 + i, 100, "fghij") for i in range(8)]
    texts = [f"{own[0]}|{long}|{own[1]}", f"{own[2]}-{long}", f"{long}+{own[3]}", f"{own[4]}|{short}|", f"{own[5]}|{short}|", own[6], own[7]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    found = {r["doc_id"]: r for r in repeats.remove_repeats(table, queries.removal_digest, columns).collect()}
    for i, text in enumerate(texts):
        kept = text.replace(long, "")
        sha = hashlib.sha256(kept.encode()).hexdigest()
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (len(text), len(text) - len(kept), int(kept != text), sha)


def test_notices_match_a_search_of_every_run_of_words(spark):
    """Notices, whole, damaged and shuffled, among random words of all notices (made up for the test)."""
    r = random.Random(5)
    vocabulary = sorted({w for _, t in licenses.NOTICES for w in brute.ascii_words(t)})
    rows = [(0, None), (1, ""), (2, "."), (3, "license " * 3000), (4, " ".join(r.choice(vocabulary) for _ in range(3000)))]
    for i in range(5, 60):
        parts = []
        for _ in range(r.randint(1, 6)):
            own = r.choice(licenses.NOTICES)[1].split()
            for _ in range(r.randint(0, 3)):
                k = r.randrange(len(own))
                own[k : k + 1] = r.choice([[], [own[k], "other"], [r.choice(vocabulary)]])
            parts += own + [r.choice(vocabulary) for _ in range(r.choice([0, 0, 3, 90]))]
        rows.append((i, " ".join(parts)))
    rows.append(rows[7])
    table = spark.createDataFrame(rows, "doc_id long, text string")
    ids = {r["h"]: r["doc_id"] for r in table.selectExpr("doc_id", "xxhash64(doc_id, text) h").collect()}
    places = licenses.notice_places(table).cache()
    got = sorted((ids[p["row_hash"]], p["notice"], p["start"], p["end"], p["shared"]) for p in places.collect())
    want = sorted({(i, *p) for i, t in rows for p in brute.notice_places(t, licenses.NOTICES, 0.9)})
    assert got == want and len(want) > 50
    named = {(ids[p["row_hash"]], p["label"], p["start"], p["end"], p["shared"]) for p in licenses.named_places(places).collect()}
    size = [len(set(brute.ascii_words(t))) for _, t in licenses.NOTICES]
    labelled = [(i, licenses.NOTICES[k][0], a, b, n, n / size[k]) for i, k, a, b, n in want]
    inside = lambda x, y: x[0] == y[0] and x[1] != y[1] and y[4:] > x[4:] and y[2] <= (x[2] + x[3]) // 2 <= y[3]
    assert named == {x[:5] for x in labelled if not any(inside(x, y) for y in labelled)}


def test_license_words_elsewhere_are_no_notice_and_neighbours_are_both_named(spark):
    notices = {w: next(t for label, t in licenses.NOTICES if label == w and len(t) > 60) for w in ("bsd", "mpl", "lgpl")}
    texts = {
        "": "They were released under pressure. The license of the man from MIT had expired.",
        "bsd,mpl": notices["bsd"] + " " + notices["mpl"],
        "lgpl": notices["lgpl"],
        "cc-by,cc-by-nc": "Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.",
        "cc-by": "Licensed under CC BY 4.0 sa maison",
    }
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")
    found = {r["doc_id"]: ",".join(sorted(r["notice_labels"])) for r in licenses.scan_licenses(table).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts)


def test_main_text_of_odd_pages(spark):
    page = lambda body: f"<html><head><title>t</title><script>'</p>'</script></head><body><nav><a>Menu</a></nav>{body}<footer>&copy;</footer></body></html>"
    rows = [(i, f"http://h.example/{i}", page(f"<div class='ad x'>Buy</div><article><h1>T {i}</h1><p><b>One &amp; two<br><p>three\n  four</p><section class=comments>No</section></article>")) for i in range(5)]
    rows += [(6, "http://h.example/6", page("<main><p>Main</p></main>")), (7, None, page("<div>Bare <i>text</i></div>")), (8, "x", None), (9, "x", ""), (10, "x", "a < b &lt; c")]
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), text_col="text").collect()}
    assert all(found[i] == f"T {i}\nOne & two\nthree four" for i in range(5))
    assert [found[i] for i in (6, 7, 8, 9, 10)] == ["Main", "Bare text", "", "", "a < b < c"]


def main_texts(spark, bodies, host="h.example"):
    rows = [(i, f"http://{host}/{i}", f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), text_col="text").collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_names_around_an_article_do_not_hide_it(spark):
    bodies = [
        "<article class='post comments-open'>One</article><div class='site-footer'>No</div>",
        "<div class='content has-sidebar'><article>Two</article></div><div class=sidebar>No</div>",
        "<div class=banner><article>Three</article></div>",
        "<article>Four</article><section class=comments><article class=comment>No</article></section>",
        "<div class='no-sidebar'><p>Five</p></div><div class='x comments'>No</div>",
    ]
    assert main_texts(spark, bodies) == ["One", "Two", "Three", "Four", "Five"]


def test_all_slots_of_an_article_are_kept(spark):
    body = "<div id=c><h1>Title {0}</h1><div class=lead>Lead {0}</div><div class=story>{1}</div></div>"
    stories = [words(i, 40) for i in range(4)]
    assert main_texts(spark, [body.format(i, s) for i, s in enumerate(stories)]) == [f"Title {i}\nLead {i}\n{s}" for i, s in enumerate(stories)]
    one = f"<h1>Title</h1><p>Before</p><blockquote>{stories[0]}</blockquote><p>After</p>"
    assert main_texts(spark, [one]) == [f"Title\nBefore\n{stories[0]}\nAfter"]
    teasers = f"<div>{stories[0]}</div><div><article>More 1</article><article>More 2</article></div>"
    assert main_texts(spark, [teasers])[0].startswith(stories[0])


def test_texts_of_a_template_are_dropped(spark):
    stories = [words(i, 40) for i in range(12)]
    notice = "<div>Our letter comes <b>every</b> week</div>"
    inside = [f"<article class='post-{i}'><p>{s}</p>{notice}</article>" for i, s in enumerate(stories[:6])]
    bare = [f"<div><p>{s}</p></div><table><tr><td>Buy now</table>{notice}" for s in stories[6:]]
    odd = ["<div>Page not found</div>"]
    assert main_texts(spark, inside + bare + odd) == stories + ["Page not found"]
    assert main_texts(spark, [f"<article><h1>{i}</h1><p>{stories[0]}</p></article>" for i in range(6)]) == [f"{i}\n{stories[0]}" for i in range(6)]


def test_audit_finds_exactly_the_damage(spark, tmp_path):
    rows = [(i, f"http://h.example/{i}", "x" * (i * 37 % 5000)) for i in range(300)] + [(None, None, None), (5, "http://h.example/5", "again")]
    first, second = f"file://{tmp_path}/a", f"file://{tmp_path}/b"
    index = fixity.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), first, "2024-01-01T00:00:00Z")
    entries = index.orderBy("file", "offset").collect()
    assert len(entries) == len(rows)
    os.makedirs(f"{tmp_path}/b")
    damaged = {(entries[k]["file"], entries[k]["offset"]) for k in (3, 200)}
    for name in {e["file"] for e in entries}:
        data = bytearray(open(f"{tmp_path}/a/{name}", "rb").read())
        for file, offset in damaged:
            if file == name:
                data[offset + 20] ^= 1
        open(f"{tmp_path}/b/{name}", "wb").write(data)
    found = fixity.audit_replicas(index, first, second).collect()
    assert {(r["file"], r["offset"]) for r in found} == damaged and {(r["first_state"], r["second_state"]) for r in found} == {("intact", "altered")}
    assert fixity.audit_replicas(index, first, first).count() == 0


def test_top_k_matches_all_scores(spark):
    r = random.Random(2)
    rows = [(i, [r.randint(-300, 300) / 256 for _ in range(7)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)] + [(400, None), (401, [float("nan")] * 7), (402, [1.0, None] + [0.0] * 5), (403, [1.0, 2.0])]
    table = top_k.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    ints = [(x["vec_id"], x["v"]) for x in table.collect()]
    assert len(ints) == 341
    found = top_k.top_k(table, table.where("vec_id % 50 = 0 OR vec_id = 403"), 5)
    assert sorted(map(tuple, found.collect())) == brute.top_k(ints, [x for x in ints if x[0] % 50 == 0 or x[0] == 403], 5)


def test_top_k_broadcasts_no_vectors(spark, tmp_path):
    spark.createDataFrame([(i, i, [i, 1], 0) for i in range(20)], "key long, vec_id long, v array<long>, cutoff long").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    plan = top_k._meet(rows.drop("cutoff"), rows, top_k._reach_half)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    file = queries.tokenizer_file()
    own = Tokenizer.from_file(file)
    manifest = token_files.write_token_files(docs, token_files.new_token_folder(spark), file, 2, partitions=5)
    found = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    want = [(d, own.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in pairs(docs)]
    assert by_repr((r["doc_id"], r["value"]) for r in found) == by_repr(want)
    ids = [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda d: (d is not None, d or 0))
    assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:i]) for i in range(len(found))]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = top_k.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    manifest = token_files.write_token_files(none, token_files.new_token_folder(spark), queries.tokenizer_file(), 2)
    found = [simhash.keep_one_per_group(none), mixing.mix(none), decontaminate.drop_contaminated(none, items), decontaminate.contained_items(docs, items)]
    found += [language.drop_unidentified(none, None), licenses.scan_licenses(none), main_text.extract_main_text(pages), top_k.top_k(vectors, vectors, 3)]
    found += [repeats.repeated_spans(none), token_files.read_token_files(manifest)]
    assert [df.count() for df in found] == [0] * len(found)

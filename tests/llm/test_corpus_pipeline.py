"""The corpus pipeline on small made-up documents with odd rows and clashing column names."""

import random
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabflow.llm import queries
from tabflow.session import checkpoint

SCHEMA = "doc_id long, text string, lang string, source string, size int, copies int, language string, _row_hash long, component_id string, doc string"
WORDS = {"aa": "abcde", "bb": "fghij"}


def text(seed, lang, n=60):
    r = random.Random(seed)
    return " ".join("".join(r.choice(WORDS[lang]) for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 79 are clean; 100 to 102 copy document 7, 110 and 111 hold a benchmark item."""
    root = tmp_path_factory.mktemp("corpus")
    item = text(900, "aa", 20)
    texts = [(i, text(i, "ab"[i % 2] * 2)) for i in range(80)]
    near = texts[7][1].upper()
    texts += [(100, texts[7][1]), (101, near), (102, texts[7][1])]
    texts += [(110, f"{text(901, 'aa')} {item} {text(902, 'aa')}"), (111, f"{text(903, 'bb', 3000)} {item}")]
    texts += [(120, None), (121, ""), (122, " \n"), (123, "12 34 !")]
    rows = [(i, t, None if i % 5 == 0 else "ab"[i % 2] * 2, None if i % 7 == 0 else f"s{i % 3}", i, None, "own", i, "x", None) for i, t in texts]
    rows.append(rows[3])
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_stages_drop_what_they_should_and_no_more(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    clean = set(range(80))
    left = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = checkpoint(stage(spark, docs, folder), "stage")
        rows = docs.collect()
        assert docs.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString()
        assert all(r == before[r["doc_id"]] for r in rows)
        left.append(sorted(r["doc_id"] for r in rows))
    known, single, decent, mixed = left
    assert known == sorted([*clean, 3, 100, 101, 102, 110, 111])
    assert len(single) == 82 and clean - {7} <= set(single) and len({7, 100, 101, 102} & set(single)) == 1
    assert decent == [d for d in single if d not in (110, 111)]
    words = lambda ids: sum(len(before[d]["text"].split()) for d in ids)
    assert set(mixed) <= set(decent) and words(mixed) == pytest.approx(1.5 * words(decent), rel=0.05)
    places = corpus_pipeline.STAGES[4][1](spark, docs, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in places] == mixed
    own = Tokenizer.from_file(queries.tokenizer_file())
    for r in places[:5]:
        ids = own.encode(before[r["doc_id"]]["text"], add_special_tokens=False).ids + [queries.END_ID]
        assert r["n_tokens"] == len(ids) and r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_no_documents_and_no_words(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for none, left in ((docs.where("false"), [0, 0, 0, 0, 0]), (docs.where("doc_id = 120"), [0, 1, 1, 0, 1])):  # a mix of no words takes nothing
        assert [stage(spark, none, folder).count() for _, stage in corpus_pipeline.STAGES] == left

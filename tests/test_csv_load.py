"""Loading a CSV delivery: every record is a typed row or a reject with its text. The lines are made up for the test."""

import datetime as dt

from pyspark.sql import types as T

from tabflow.sources.files import load_csv

SCHEMA = T.StructType().add("id", T.LongType()).add("x", T.DoubleType()).add("note", T.StringType()).add("at", T.TimestampNTZType())
LINES = {
    '1,0.1,"a ""b"", c",2020-01-02 03:04:05.000006': (1, 0.1, 'a "b", c', dt.datetime(2020, 1, 2, 3, 4, 5, 6)),
    '2,-1e-300,"",2020-01-02 03:04:05': (2, -1e-300, "", dt.datetime(2020, 1, 2, 3, 4, 5)),
    '3,,  two spaces ,': (3, None, "  two spaces ", None),
    '4,1,"two\nlines",': (4, 1.0, "two\nlines", None),
    "5,n/a,text,": "value",
    '6,n/a,"two\nlines",': "value",
    "7.5,1,,": "value",
    "8,1,,yesterday": "value",
    "9": "fields",
    "10,1,a,,more": "fields",
    '11,"x, y"': "fields",
}


def test_every_record_is_loaded_or_explained(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in (("a", list(LINES)[::2]), ("b", [*list(LINES)[1::2], "9"]), ("empty", [])):
        (tmp_path / "in" / f"{name}.csv").write_text("\n".join(["id,x,note,at", *lines]) + "\n")
    load_csv(spark, f"file:{tmp_path}/in", SCHEMA, f"{tmp_path}/table", f"{tmp_path}/rejects")
    loaded = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/table").collect()))
    rejects = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/rejects").collect()))
    assert loaded == [v for v in LINES.values() if isinstance(v, tuple)]
    assert rejects == sorted([(v, line) for line, v in LINES.items() if isinstance(v, str)] + [("fields", "9")])

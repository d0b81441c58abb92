import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "parcel_transactions", "parcels", "airconditioningtype", "architecturalstyletype", "buildingclasstype",
    "heatingorsystemtype", "propertylandusetype", "storytype", "typeconstructiontype", "mall_customers", "xy_points",
]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _missing(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _key(v):
    if _missing(v):
        return (0, "")
    if isinstance(v, (float, np.floating)):
        return (1, f"{float(v):.9e}")
    if isinstance(v, (int, np.integer)):
        return (1, f"{float(v):.9e}")
    return (1, str(v))


def normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def same_value(a, b, rel=1e-9) -> bool:
    a_missing, b_missing = _missing(a), _missing(b)
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, (pd.Timestamp,)) or isinstance(b, (pd.Timestamp,)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, rel=1e-9):
    assert list(spark_pdf.columns) == list(sql_pdf.columns), (list(spark_pdf.columns), list(sql_pdf.columns))
    assert len(spark_pdf) == len(sql_pdf), (len(spark_pdf), len(sql_pdf))
    got, want = normalise(spark_pdf), normalise(sql_pdf)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert same_value(a, b, rel), (g, w)

"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "store_orders", "used_cars", "price_requests", "homes", "sentences", "typing_events",
    "clinical_notes", "mask_prompts", "mask_logits", "wordpieces", "image_files", "class_labels",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected: pd.DataFrame, tol: float = 1e-6):
    """Compare a Spark DataFrame with a pandas frame as multisets of rows."""
    got = actual.toPandas() if not isinstance(actual, pd.DataFrame) else actual
    cols = list(expected.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    a, e = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(e), (len(a), len(e))
    for x, y in zip(a, e):
        assert all(_close(p, q, tol) for p, q in zip(x, y)), (x, y)

"""Compare a Spark result with rows from a DuckDB query, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-9,
                     digits: int = 9) -> None:
    left = sorted([tuple(_norm(v, digits) for v in r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(_norm(v, digits) for v in r) for r in duck_rows], key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"column counts differ: {a} vs {b}"
        for x, y in zip(a, b):
            assert _close(x, y, rel, abs_tol), f"row {i} differs: {a} vs {b}"


def compare_with_sql(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Collect ``df`` and run ``sql`` on ``con``; assert equal multisets of rows."""
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = con.execute(sql).fetchall()
    assert_same_rows(spark_rows, duck_rows, rel, abs_tol)
    return len(spark_rows)

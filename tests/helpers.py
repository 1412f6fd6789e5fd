"""Row normalisation for comparing Spark results with DuckDB or hand-built expectations."""

from __future__ import annotations

import datetime
import decimal
import math

WALL_CLOCK = {"file_batch_time", "last_update_time", "scored_at"}


def norm(v, places: int = 6):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df, columns=None, places: int = 6):
    columns = columns or [c for c in df.columns if c not in WALL_CLOCK]
    return sorted((tuple(norm(r[c], places) for c in columns) for r in df.collect()), key=repr), columns


def duck_rows(con, sql: str, columns, places: int = 6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return sorted((tuple(norm(r[names.index(c)], places) for c in columns) for r in rel.fetchall()), key=repr)


def close_enough(a, b, places: int = 5) -> bool:
    """Row lists equal after rounding floats to ``places`` (tolerates last-digit rounding splits)."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > 10 ** (-places):
                    return False
            elif x != y:
                return False
    return True

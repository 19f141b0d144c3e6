"""Comparison helpers: normalized, order-free row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["cell_records", "cell_lines", "image_files", "raw_voxels", "label_voxels",
          "output_files"]


def norm_value(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (bool, int, str, bytes)):
        return norm_value(v.item(), digits)
    return v


def spark_rows(df, digits: int = 6):
    return sorted((tuple(norm_value(x, digits) for x in r) for r in df.collect()), key=repr)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(folder: str, sql: str, digits: int = 6):
    rows = duck(folder).sql(sql).fetchall()
    return sorted((tuple(norm_value(x, digits) for x in r) for r in rows), key=repr)

"""Compare a Spark result with DuckDB SQL over the same raw tables."""

import math
import datetime

import duckdb

TABLES = ("ecg_records", "ecg_statements", "predict_requests", "record_files")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(values):
    return sorted((repr(tuple(_norm(x) for x in r)) for r in values))


def assert_same(df, sql: str, data_dir: str):
    got = rows(df.collect())
    want = rows(duck(data_dir).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want

"""Helpers comparing a Spark result with rows from DuckDB, ignoring row order."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["app_log", "order_info", "order_detail", "user_info", "sku_info", "spu_info", "base_trademark",
          "base_category3", "base_province", "db_changes", "canal_changes", "documents", "dau_history"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def norm_rows(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return norm_rows(con.execute(sql).fetchall())


def assert_same(spark_df, con, sql, columns=None):
    got = spark_rows(spark_df if columns is None else spark_df.select(*columns))
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    exp_raw = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        exp_raw = [tuple(r[i] for i in idx) for r in exp_raw]
    else:
        assert names == spark_df.columns, (names, spark_df.columns)
    exp = norm_rows(exp_raw)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    diffs = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"

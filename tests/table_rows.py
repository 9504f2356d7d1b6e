"""Rows of Spark and DuckDB results in comparable form."""

import os

import duckdb

from coursetrail.schema import WAREHOUSE_TABLES
from coursetrail.sources.warehouse import table_path


def duck_views(root: str):
    con = duckdb.connect()
    for t in WAREHOUSE_TABLES:
        p = table_path(root, t.name)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t.name} AS SELECT * FROM read_parquet('{p}')")
    return con


def normalize(rows):
    """Rows as sorted tuples with decimals and floats made comparable."""
    import decimal

    def cell(v):
        if isinstance(v, decimal.Decimal):
            return float(v)
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(cell(x) for x in v)
        return v

    out = [tuple(cell(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalize(con.execute(sql).fetchall())

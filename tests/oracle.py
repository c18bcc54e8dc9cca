"""Comparing Spark results with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math


def duck_views(sf_dir: str, names=None):
    """A DuckDB connection with each table of ``sf_dir`` as a view."""
    import duckdb
    con = duckdb.connect()
    names = names or ["store_transaction", "diamond_transactions", "diamond_transactions_est",
                      "goodie_transaction", "users_data", "grid_layouts", "grid_cells",
                      "report_feed"]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM '{sf_dir}/{n}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def duck_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def assert_same_rows(spark_df, con, sql: str, columns=None):
    """Spark rows equal the SQL's rows as multisets, floats exactly, NULL = NULL."""
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    exp = rows_of(duck_rows(con, sql), columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for a, b in zip(got, exp):
        assert a == b, f"{a} != {b}"

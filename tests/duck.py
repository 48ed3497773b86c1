"""Running the SQL statements of query results on DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from tests.conftest import normalise

TABLES = ("restaurant", "geom", "postal_code_dim", "diner_order_agg", "diner_last_address", "login_user",
          "storage_objects", "profile_lines")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql: str) -> Counter:
    con = connect(folder)
    try:
        return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())
    finally:
        con.close()

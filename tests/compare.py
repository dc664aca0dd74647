"""Comparing Spark results with DuckDB SQL and with each other."""

from __future__ import annotations

import duckdb

TABLES = ("corpus_raw", "prepared_rows", "feed_lines", "relay_lines", "batch_files", "result_docs", "token_lists")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every project table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canon(v) -> str:
    """Order-insensitive, type-tolerant rendering of a value for comparisons."""
    if v is None:
        return "None"
    if isinstance(v, float):
        return "nan" if v != v else repr(round(v, 9))
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{canon(x)}" for k, x in v.items()) + "}"
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        v = v.tolist() if hasattr(v, "tolist") else v
        return "[" + ",".join(canon(x) for x in v) + "]"
    if hasattr(v, "isoformat"):
        try:
            v = v.replace(tzinfo=None)
        except (TypeError, ValueError):
            pass
        return v.isoformat()
    return repr(v)


def rows_of(df) -> list[str]:
    cols = df.columns
    return sorted(canon([r[c] for c in cols]) for r in df.collect())


def sql_rows(con, sql: str, cols: list[str]) -> list[str]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return sorted(canon([r[names.index(c)] for c in cols]) for r in rel.fetchall())

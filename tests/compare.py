"""Order-insensitive comparison of query results from Spark and DuckDB."""

import datetime
import decimal

import duckdb

TABLES = ("artist", "album", "track", "inventory", "scan_results", "artwork", "image_store", "search_terms")


def normalize(value):
    if hasattr(value, "asDict"):
        return normalize(value.asDict(recursive=False))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df):
    return sorted((normalize(tuple(r[c] for c in df.columns)) for r in df.collect()), key=repr)


def rows_of_duckdb(root, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, sorted((normalize(tuple(r)) for r in rel.fetchall()), key=repr)

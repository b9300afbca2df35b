"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets.  Timestamps become epoch microseconds on both
sides, dates ISO text, doubles are rounded to 9 significant digits and every NaN
compares equal to every other NaN.
"""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if v is None:
        return None
    return str(v)


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duckdb_rows(sql: str, folder: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    exprs = []
    for name, dtype in zip(rel.columns, rel.types):
        t = str(dtype).upper()
        if t.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{name}") AS "{name}"')
        elif t == "DATE":
            exprs.append(f'CAST("{name}" AS VARCHAR) AS "{name}"')
        else:
            exprs.append(f'"{name}"')
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    assert [c.lower() for c in rel.columns] == [c.lower() for c in columns], (rel.columns, columns)
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_result: Counter, sql_result: Counter, limit: int = 5) -> str:
    extra = spark_result - sql_result
    missing = sql_result - spark_result
    if not extra and not missing:
        return ""
    return (
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:limit]}; "
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:limit]}"
    )

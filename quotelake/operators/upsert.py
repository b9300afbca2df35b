"""Keyed changes of the fact table by ``(symbol, timestamp)``.

Keys compare with plain equality: case, white space and Unicode form matter and
a null symbol or timestamp never matches, so such rows are added again on each
reload.  Rows with a null key are split off before any join, which keeps them out
of the join's shuffle (they would otherwise all hash to one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.schemas import KEY_COLUMNS, SYMBOL_MAX_CHARS, TICK_COLUMNS


def has_key() -> Column:
    return F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()


def _keys(df: DataFrame) -> DataFrame:
    return df.where(has_key()).select(*KEY_COLUMNS).distinct()


def delete_matched(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Fact rows whose key equals no staged key (repeats kept, six columns unchanged)."""
    keyed = fact.where(has_key()).join(_keys(staged), KEY_COLUMNS, "left_anti")
    return keyed.select(*TICK_COLUMNS).unionByName(fact.where(~has_key()).select(*TICK_COLUMNS))


def three_column_rows(staged: DataFrame) -> DataFrame:
    """Staged rows as an insert naming only symbol, price and timestamp."""
    return staged.select(
        "symbol",
        "price",
        "timestamp",
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"),
        F.lit(None).cast("int").alias("day"),
    )


def append_staged(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Every fact row plus every staged row with null date parts."""
    return fact.select(*TICK_COLUMNS).unionByName(three_column_rows(staged))


def upsert_replace(fact: DataFrame, staged: DataFrame, columns: int = 3) -> DataFrame:
    """Delete matched fact rows, then insert every staged row (all repeats).

    `columns=3` names only symbol, price and timestamp, as the legacy loader
    did; `columns=6` keeps the staged date parts.
    """
    inserted = three_column_rows(staged) if columns == 3 else staged.select(*TICK_COLUMNS)
    return delete_matched(fact, staged).unionByName(inserted)


def merge_insert_only(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Insert staged rows whose key is absent from the fact table; existing rows win.

    Only fact keys that are staged too can matter, so the fact table is first reduced to
    them by the few staged keys, and not shuffled whole to find its distinct keys."""
    existing = _keys(fact.join(_keys(staged), KEY_COLUMNS, "left_semi"))
    fresh = staged.where(has_key()).join(existing, KEY_COLUMNS, "left_anti")
    return (
        fact.select(*TICK_COLUMNS)
        .unionByName(fresh.select(*TICK_COLUMNS))
        .unionByName(staged.where(~has_key()).select(*TICK_COLUMNS))
    )


def best_per_key(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per non-null key: the highest price (NaN highest), preferring a row
    with all date parts set when prices tie, then the greatest date parts.

    A hash aggregate of a struct maximum: partial aggregation runs before the
    shuffle, so a hot key costs one row per task, not one task for the whole key.
    """
    keys = keys or KEY_COLUMNS
    dated = (
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    ).cast("int")
    best = F.max(F.struct(F.col("price"), dated.alias("dated"), "year", "month", "day")).alias("best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, "best.price", "best.year", "best.month", "best.day"
    )


def dedupe_ticks(rows: DataFrame) -> DataFrame:
    """Reduce to one row per non-null (symbol, timestamp); null-key rows all stay."""
    return (
        best_per_key(rows.where(has_key()))
        .select(*TICK_COLUMNS)
        .unionByName(rows.where(~has_key()).select(*TICK_COLUMNS))
    )


def upsert_dedupe(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Keyed replace with the fixes: dedupe staging, delete matches, insert six columns."""
    reduced = dedupe_ticks(staged)
    return delete_matched(fact, reduced).unionByName(reduced)


def symbol_too_long(limit: int = SYMBOL_MAX_CHARS) -> Column:
    """Symbols longer than the warehouse column allows (characters, not bytes)."""
    return F.coalesce(F.char_length("symbol") > limit, F.lit(False))


# Reference SQL (DuckDB, tables as views under their names) stating the results.
_SIX = '"symbol", price, "timestamp", "year", "month", "day"'

DELETE_MATCHED_FACTS_SQL = f"""
SELECT {_SIX} FROM fact_prices f
WHERE NOT EXISTS (SELECT 1 FROM staged_prices s
                  WHERE s.symbol = f.symbol AND s."timestamp" = f."timestamp")
"""

APPEND_STAGED_FACTS_SQL = f"""
SELECT {_SIX} FROM fact_prices
UNION ALL
SELECT symbol, price, "timestamp", NULL::INTEGER, NULL::INTEGER, NULL::INTEGER FROM staged_prices
"""

UPSERT_REPLACE_FACTS_SQL = f"""
{DELETE_MATCHED_FACTS_SQL}
UNION ALL
SELECT symbol, price, "timestamp", NULL::INTEGER, NULL::INTEGER, NULL::INTEGER FROM staged_prices
"""

MERGE_INSERT_ONLY_FACTS_SQL = f"""
SELECT {_SIX} FROM fact_prices
UNION ALL
SELECT {_SIX} FROM staged_prices s
WHERE NOT EXISTS (SELECT 1 FROM fact_prices f
                  WHERE s.symbol = f.symbol AND s."timestamp" = f."timestamp")
"""


def dedupe_sql(table: str) -> str:
    """One row per non-null key with the highest price (NaN highest), dated rows first,
    then the greatest date parts (a null part lowest)."""
    return f"""
SELECT {_SIX} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, "timestamp"
      ORDER BY price DESC,
               ("year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL) DESC,
               "year" DESC NULLS LAST, "month" DESC NULLS LAST, "day" DESC NULLS LAST) AS rn
  FROM {table} WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT {_SIX} FROM {table} WHERE symbol IS NULL OR "timestamp" IS NULL
"""


DEDUPE_STAGED_TICKS_SQL = dedupe_sql("staged_prices")
DEDUPE_FACT_TABLE_SQL = dedupe_sql("fact_prices")


def replace_with_sql(reduced_cte: str) -> str:
    """Fact rows not matched by a `reduced` key, plus every `reduced` row."""
    return f"""
WITH reduced AS ({reduced_cte})
SELECT {_SIX} FROM fact_prices f
WHERE NOT EXISTS (SELECT 1 FROM reduced r WHERE r.symbol = f.symbol AND r."timestamp" = f."timestamp")
UNION ALL
SELECT {_SIX} FROM reduced
"""


UPSERT_DEDUPE_FACTS_SQL = replace_with_sql(DEDUPE_STAGED_TICKS_SQL)

"""Catalog tables that enforce their own limits and defaults."""

import pytest
from pyspark.errors import PySparkException

from quotelake.schemas import CURATED
from quotelake.sources.catalog import create_tables, move_in


def test_tables_refuse_and_default_by_themselves(spark, scratch):
    create_tables(spark, "ruled", scratch)
    for table in ("staging", "fact"):
        with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
            spark.sql(f"INSERT INTO ruled.{table} VALUES ('{'x' * 21}', 1.0, NULL, NULL, NULL, NULL)")
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO ruled.ledger (partition_path) VALUES ('{'p' * 501}')")
    spark.sql("INSERT INTO ruled.ledger (partition_path) VALUES ('year=2024/')")
    assert spark.sql("SELECT loaded_at <= current_timestamp() AS now FROM ruled.ledger").first().now is True


def test_rows_move_in_and_long_ones_are_set_aside(spark, scratch):
    create_tables(spark, "moved", scratch)
    rows = [("é" * 20, 1.0, None, 2024, 1, 2), ("é" * 20, 1.0, None, 2024, 1, 2), (None, None, None, None, None, None),
            ("x" * 20 + " ", 2.0, None, None, None, None)]
    assert move_in(spark, "moved", "fact", spark.createDataFrame(rows, CURATED), f"{scratch}/refused") == (4, 3, 1)
    create_tables(spark, "moved", scratch)
    assert sorted(map(tuple, spark.table("moved.fact").collect()), key=str) == sorted(rows[:3], key=str)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/refused").collect()] == rows[3:]
    # A new catalog over the same files finds their rows.
    create_tables(spark, "again", scratch)
    assert spark.table("again.fact").count() == 3

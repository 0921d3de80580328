"""Reading the transaction tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.schema import PAYMENTS_SCHEMA, RECENT_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_payments(spark: SparkSession, base_dir: str, name: str = "payments") -> DataFrame:
    """Labelled transactions, read with the declared schema."""
    return spark.read.schema(PAYMENTS_SCHEMA).parquet(table_path(base_dir, name))


def read_recent(spark: SparkSession, base_dir: str, name: str = "payments_recent") -> DataFrame:
    """New-period transactions (no fraud label), read with the declared schema."""
    return spark.read.schema(RECENT_SCHEMA).parquet(table_path(base_dir, name))


def read_feed_lines(spark: SparkSession, base_dir: str, name: str = "feed_lines") -> DataFrame:
    """Delivered CSV files as (file_name, line_no, line) rows."""
    return spark.read.parquet(table_path(base_dir, name))

"""CSV ingest jobs over the delivered-lines table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.plans.features import write_table
from paysight.sources import csv_feed
from paysight.sources.tables import read_feed_lines
from paysight.storage import new_output_dir


def ingest_lines(lines: DataFrame, out: str) -> DataFrame:
    """Parse delivered lines; write rejected lines to ``out``/quarantine and the
    typed rows to ``out``/accepted, and return the accepted table.

    The parse runs once: it is written as one table holding both outcomes,
    which the two outputs then read.
    """
    parsed = write_table(csv_feed.parse_lines(lines), f"{out}/parsed")
    write_table(csv_feed.rejected_lines(parsed), f"{out}/quarantine")
    return write_table(csv_feed.accepted_rows(parsed), f"{out}/accepted", "file_name")


def csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed transaction rows of every accepted line of the delivered files."""
    return ingest_lines(read_feed_lines(spark, base_dir), new_output_dir(spark, "csv_ingest"))


def ingest_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: data lines, accepted and rejected."""
    return csv_feed.file_report(read_feed_lines(spark, base_dir))

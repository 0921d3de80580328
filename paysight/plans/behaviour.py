"""Jobs on how customers behave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.operators import behaviour, linked
from paysight.operators.transactions import latest_deliveries
from paysight.plans.features import write_table
from paysight.schema import ACCOUNT, CUSTOMER, START_TIME, SUBSCRIPTION
from paysight.sources.tables import read_payments, read_recent
from paysight.storage import new_output_dir


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cohort retention over both periods."""
    both = read_payments(spark, base_dir).select(CUSTOMER, START_TIME).unionByName(read_recent(spark, base_dir).select(CUSTOMER, START_TIME))
    return behaviour.customer_retention(both)


def transaction_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity of the customer before each current transaction record."""
    current = write_table(latest_deliveries(read_payments(spark, base_dir)), new_output_dir(spark, "transaction_velocity"))
    return behaviour.transaction_velocity(current)


def linked_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of customers who share accounts or subscriptions in either period."""
    ids = [CUSTOMER, ACCOUNT, SUBSCRIPTION]
    return linked.linked_customers(read_payments(spark, base_dir).select(ids).unionByName(read_recent(spark, base_dir).select(ids)))

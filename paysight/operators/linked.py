"""Customers who belong together because they share accounts or subscriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.schema import ACCOUNT, CUSTOMER, SUBSCRIPTION
from paysight.storage import new_output_dir


def _hub_links(pairs: DataFrame, member: str, hub: str) -> DataFrame:
    """Link every member of a hub to its smallest one: a hub with n members gives n - 1 links, not one per pair."""
    shared = pairs.where(F.col(hub).isNotNull()).groupBy(hub).agg(F.min(member).alias("low"), F.max(member).alias("high")).where("low < high")
    return pairs.join(shared, hub).where(F.col(member) > F.col("low")).select(F.col(member).alias("node"), F.col("low").alias("to"))


def smallest_reachable(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``group``, the smallest node that a chain of links leads to, for all nodes but those smallest ones.

    ``links`` has ``node`` and a smaller ``to``. In every round, all that a node is linked to is linked to the smallest of
    it instead, and whoever is linked to that node follows. Chains get shorter by a constant factor, so the number of
    rounds grows with the logarithm of the longest one. Rounds are written under ``folder``; only counts reach the driver.
    """
    spark, step = links.sparkSession, 0

    def written(table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    links = written(links.distinct())
    while True:
        step += 1
        lowest = links.groupBy("node").agg(F.min("to").alias("low"), F.count("*").alias("links"))
        # A node's other neighbours are as close to its smallest one as the node itself.
        moved = links.join(lowest, "node").where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        nodes = lowest.select("node", F.col("low").alias("to"))
        # Follow the link of the node that a link leads to.
        onward = nodes.select(F.col("node").alias("to"), F.col("to").alias("next"))
        jumped = nodes.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("changed"))
        table = written(jumped.unionByName(moved.withColumn("changed", F.lit(True))).groupBy("node", "to").agg(F.max("changed").alias("changed")))
        if not table.where("changed").limit(1).count():
            return table.select("node", F.col("to").alias("group"))
        links = table.select("node", "to")


def linked_customers(df: DataFrame, hubs: Sequence[str] = (ACCOUNT, SUBSCRIPTION)) -> DataFrame:
    """The group of each customer of ``df``: ``group_id`` (its smallest CustomerId), customers and accounts in it.

    Customers are linked if they occur with one value of a column of ``hubs``, and a group is everyone whom a chain of links
    reaches. Null ids link nobody. A customer without links is a group of one.
    """
    folder = new_output_dir(df.sparkSession, "linked_customers")
    df.where(F.col(CUSTOMER).isNotNull()).select(CUSTOMER, *hubs).distinct().write.parquet(f"{folder}/uses")
    uses = df.sparkSession.read.parquet(f"{folder}/uses")
    links = None
    for hub in hubs:
        own = _hub_links(uses.select(CUSTOMER, hub).distinct(), CUSTOMER, hub)
        links = own if links is None else links.unionByName(own)
    groups = smallest_reachable(links, f"{folder}/rounds").select(F.col("node").alias(CUSTOMER), "group")
    placed = uses.select(CUSTOMER, ACCOUNT).distinct().join(groups, CUSTOMER, "left").select(CUSTOMER, ACCOUNT, F.coalesce("group", CUSTOMER).alias("group_id"))
    customers = placed.select("group_id", CUSTOMER).distinct()
    accounts = placed.where(F.col(ACCOUNT).isNotNull()).select("group_id", ACCOUNT).distinct().groupBy("group_id").agg(F.count("*").alias("group_accounts"))
    sizes = customers.groupBy("group_id").agg(F.count("*").alias("group_customers")).join(accounts, "group_id", "left")
    return customers.join(sizes, "group_id").select(CUSTOMER, "group_id", "group_customers", F.coalesce("group_accounts", F.lit(0)).alias("group_accounts"))

"""Weekly summaries small enough to keep for good, from which any range of weeks is answered without the transactions.

A summary holds exact counts, an HLL sketch of the customers and a KLL sketch of the amounts. Sketches of several weeks merge into
that of all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions.columns import nan_to_null, parse_instant, week_ending
from paysight.schema import AMOUNT, CUSTOMER, START_TIME

#: 2 ** 16 registers: a standard error of 0.4% in the number of customers.
HLL_LOG_REGISTERS = 16
#: Quantiles are within about 0.3% of their rank.
KLL_SIZE = 1000
QUARTILES = {"amount_q25": 0.25, "amount_q50": 0.5, "amount_q75": 0.75}
WEEK = "INTERVAL 7 DAYS"


def weekly_summaries(df: DataFrame) -> DataFrame:
    """One row per week (Monday to Sunday, UTC, named by its Sunday) that holds a timed transaction of ``df``."""
    week = week_ending(parse_instant(START_TIME)).alias("week")
    return df.select(week, CUSTOMER, nan_to_null(AMOUNT).alias("amount")).where("week IS NOT NULL").groupBy("week").agg(
        F.count("*").alias("transactions"), F.count("amount").alias("amounts"),
        F.hll_sketch_agg(CUSTOMER, HLL_LOG_REGISTERS).alias("customers"), F.kll_sketch_agg_double("amount", KLL_SIZE).alias("amount_sketch"))


def week_ranges(summaries: DataFrame) -> DataFrame:
    """Every range of weeks between the first and the last of ``summaries``: counts, distinct customers and quartiles of Amount.

    ``summaries`` are ``weekly_summaries`` of one or more periods; a week may occur in several. Weeks without
    transactions are part of the calendar. Quartiles are null where a range has no amount.
    """
    span = summaries.agg(F.min("week").alias("lo"), F.max("week").alias("hi")).where("lo IS NOT NULL")
    firsts = span.select("hi", F.explode(F.sequence("lo", "hi", F.expr(WEEK))).alias("first_week"))
    calendar = firsts.select("first_week", F.explode(F.sequence("first_week", "hi", F.expr(WEEK))).alias("last_week"))
    # A summary belongs to all ranges that begin at its week or before and end there or after. The span is one row.
    placed = summaries.join(F.broadcast(span)).select("*", F.explode(F.sequence("lo", "week", F.expr(WEEK))).alias("first_week"))
    placed = placed.select("*", F.explode(F.sequence("week", "hi", F.expr(WEEK))).alias("last_week"))
    merged = placed.groupBy("first_week", "last_week").agg(
        F.sum("transactions").alias("transactions"), F.sum("amounts").alias("amounts"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"), F.kll_merge_agg_double("amount_sketch", KLL_SIZE).alias("sketch"))
    quartiles = (F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name) for name, p in QUARTILES.items())
    return calendar.join(merged, ["first_week", "last_week"], "left").select(
        "first_week", "last_week", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("transactions", "customers", "amounts")), *quartiles)

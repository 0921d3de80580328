"""How customers behave over time: weekly retention, and activity shortly before each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.columns import MICROS_PER_DAY, nan_to_null, parse_instant, week_ending
from paysight.schema import AMOUNT, CUSTOMER, START_TIME, TXN_ID


def customer_retention(df: DataFrame) -> DataFrame:
    """Share of each weekly cohort that is active in every later week.

    A customer's cohort is the week (Monday to Sunday, UTC) of the first transaction. Every cohort has a row for each
    week up to the last one in ``df``, also where nobody was active. Rows are reduced to one per customer and week
    before anything else, so busy customers cost no more than others.
    """
    weeks = df.where(F.col(CUSTOMER).isNotNull()).select(CUSTOMER, week_ending(parse_instant(START_TIME)).alias("week"))
    seen = weeks.where("week IS NOT NULL").distinct()
    cohorts = seen.withColumn("cohort_week", F.min("week").over(Window.partitionBy(CUSTOMER)))
    # From here on there is one row per pair of weeks.
    active = cohorts.groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    sizes = active.where("week = cohort_week").select("cohort_week", F.col("active").alias("customers"))
    last = active.agg(F.max("week").alias("last_week"))
    after = F.explode(F.sequence(F.lit(0), F.floor(F.date_diff("last_week", "cohort_week") / 7).cast("int"))).alias("weeks_after")
    grid = sizes.crossJoin(F.broadcast(last)).select("cohort_week", "customers", after)
    counts = active.select("cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after"), "active")
    found = F.coalesce("active", F.lit(0))
    return grid.join(counts, ["cohort_week", "weeks_after"], "left").select(
        "cohort_week", "weeks_after", "customers", found.alias("active"), (100.0 * found / F.col("customers")).alias("retained_percent"))


def transaction_velocity(transactions: DataFrame) -> DataFrame:
    """What a customer did in the 24 hours before each transaction, and the time since the previous one.

    ``transactions`` has one row per TransactionId. Rows are grouped by customer and day, so the busiest customer is
    spread over as many groups as it has days. Each group also holds the day before, which the 24 hours reach into, and
    the customer's last time before the day. Transactions at the same instant don't count for each other.
    """
    amount = nan_to_null(AMOUNT)
    at = F.unix_micros(parse_instant(START_TIME))
    timed = transactions.where(F.col(CUSTOMER).isNotNull()).select(
        TXN_ID, CUSTOMER, at.alias("at"), F.coalesce(F.when(amount > 0, amount), F.lit(0.0)).alias("spent")).where("at IS NOT NULL")
    timed = timed.withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY))
    around = timed.select(TXN_ID, CUSTOMER, "at", "spent", F.lit(1).alias("n"), "day", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    around = around.withColumn("day", F.col("day") + F.col("later"))
    days = timed.groupBy(CUSTOMER, "day").agg(F.max("at").alias("last"))
    earlier = days.select(CUSTOMER, "day", F.lag("last").over(Window.partitionBy(CUSTOMER).orderBy("day")).alias("at")).where("at IS NOT NULL")
    earlier = earlier.select(F.lit(None).cast("string").alias(TXN_ID), CUSTOMER, "at", F.lit(0.0).alias("spent"), F.lit(0).alias("n"), "day", F.lit(1).alias("later"))

    order = Window.partitionBy(CUSTOMER, "day").orderBy("at")
    before = order.rangeBetween(Window.unboundedPreceding, -1)
    too_old = order.rangeBetween(Window.unboundedPreceding, -MICROS_PER_DAY - 1)
    # Differences of running totals take linear time, where a sliding frame would be summed anew for each row.
    recent = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)) - F.coalesce(F.sum(c).over(too_old), F.lit(0))
    counted = around.unionByName(earlier).select(
        "*", recent("n").alias("txns_24h"), recent("spent").alias("spent_24h"), F.max("at").over(before).alias("previous"))
    return counted.where("later = 0").select(
        TXN_ID, CUSTOMER, F.timestamp_micros("at").alias("start_time"), "txns_24h",
        F.when(F.col("txns_24h") > 0, F.col("spent_24h")).otherwise(0.0).alias("spent_24h"),
        ((F.col("at") - F.col("previous")) / 1e6).alias("seconds_since_previous"))


SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def customer_sessions(times: DataFrame, gap: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions of continuous activity: runs of a customer's start times, each at most ``gap`` microseconds after the one before.

    ``times`` has CustomerId, ``start_time`` and TransactionId; repeated rows don't matter. Rows are grouped by customer
    and day, and a day learns from the ones before it which time came last and when its session began. So sessions may be
    of any length, and the busiest customer is spread over as many groups as it has days.
    """
    rows = times.where(F.col(CUSTOMER).isNotNull() & F.col("start_time").isNotNull()).select(CUSTOMER, TXN_ID, F.unix_micros("start_time").alias("at"))
    rows = rows.withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY))
    days, day = Window.partitionBy(CUSTOMER).orderBy("day"), Window.partitionBy(CUSTOMER, "day").orderBy("at")
    earlier = rows.groupBy(CUSTOMER, "day").agg(F.max("at").alias("last")).select(CUSTOMER, "day", F.lag("last").over(days).alias("earlier"))
    previous = F.coalesce(F.lag("at").over(day), "earlier")
    opened = rows.join(earlier, [CUSTOMER, "day"]).select(CUSTOMER, TXN_ID, "at", "day", previous.alias("previous")).withColumn(
        "opens", F.when(F.col("previous").isNull() | (F.col("at") - F.col("previous") > gap), F.col("at")))
    before = F.max("opens").over(days.rowsBetween(Window.unboundedPreceding, -1))
    open_before = opened.groupBy(CUSTOMER, "day").agg(F.max("opens").alias("opens")).select(CUSTOMER, "day", before.alias("open_before"))
    began = F.coalesce(F.max("opens").over(day), "open_before")
    return opened.join(open_before, [CUSTOMER, "day"]).select(CUSTOMER, TXN_ID, "at", began.alias("began")).groupBy(CUSTOMER, "began").agg(
        F.max("at").alias("ended"), F.count_distinct(TXN_ID).alias("transactions")).select(
        CUSTOMER, F.timestamp_micros("began").alias("session_start"), F.timestamp_micros("ended").alias("session_end"), "transactions")


BUSY_ARRIVALS, SILENT_DAYS = 5, 14


def silent_customers(arrivals: DataFrame, now: int, before: int | None = None) -> DataFrame:
    """Busy customers who fell silent: ``CustomerId``, ``last_arrival``, ``alert_time`` and ``arrivals``.

    ``arrivals`` has CustomerId and the time ``at`` of every transaction that had arrived ``now``; times are in microseconds. Silence
    is ``SILENT_DAYS`` without an arrival. A customer was busy if as many days up to the last arrival hold ``BUSY_ARRIVALS`` or more.
    With ``before``, the time of an earlier look, only silences that have come to light since then are returned.

    Silence follows the last arrival of a day only, so days are compared first. Only the customers found are looked at
    row by row.
    """
    silence = SILENT_DAYS * MICROS_PER_DAY
    days = arrivals.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER, F.floor(F.col("at") / MICROS_PER_DAY).alias("day")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    following = F.lead("first").over(Window.partitionBy(CUSTOMER).orderBy("day"))
    alert = F.col("last") + silence
    silent = days.withColumn("following", following).where((alert < now) & (F.col("following").isNull() | (F.col("following") > alert)))
    if before is not None:
        silent = silent.where(alert >= before)
    recent = F.col("at").between(F.col("last") - silence, F.col("last"))
    counted = silent.select(CUSTOMER, "last").join(arrivals, CUSTOMER).where(recent).groupBy(CUSTOMER, "last").agg(F.count("*").alias("arrivals"))
    return counted.where(F.col("arrivals") >= BUSY_ARRIVALS).select(
        CUSTOMER, F.timestamp_micros("last").alias("last_arrival"), F.timestamp_micros(alert).alias("alert_time"), "arrivals")

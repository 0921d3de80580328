"""Per-customer features: spend, fraud, variety, timing, RFM and modal categories.

Each feature family is a list of aggregate expressions. The customer table
passes all families to ONE ``groupBy``, so the transactions are shuffled once
(after map-side partial aggregation), instead of one group-by per family
followed by joins. Partial aggregation also keeps a customer that holds a large
share of all rows from landing whole in one task: every aggregate here is
algebraic or keeps a small per-customer map (mode) or set (distinct products).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions.columns import (
    calendar_parts,
    debit_flag,
    elapsed_days,
    nan_to_null,
    parse_instant,
)
from paysight.schema import (
    AMOUNT,
    CATEGORY,
    CHANNEL,
    CUSTOMER,
    FRAUD,
    PRICING,
    PRODUCT,
    PROVIDER,
    START_TIME,
)

# Fixed snapshot of the labelled period: the day after it ends, 00:00 UTC.
DEFAULT_SNAPSHOT = "2019-02-14T00:00:00Z"

_AMT = "_amount"
_TS = "_ts"

SPEND_COLUMNS = [
    "total_amount", "avg_amount", "txn_count", "std_amount", "max_amount",
    "min_amount", "debit_ratio", "fraud_txn_count", "unique_products",
    "unique_categories", "unique_channels",
]
TEMPORAL_COLUMNS = ["avg_txn_hour", "avg_txn_day", "modal_month", "modal_year"]
RFM_COLUMNS = ["recency", "frequency", "monetary"]
MODAL_COLUMNS = [CATEGORY, CHANNEL, PROVIDER, PRICING]
# The numeric customer features, in table order.
NUMERIC_FEATURES = SPEND_COLUMNS + TEMPORAL_COLUMNS + RFM_COLUMNS


def snapshot_literal(snapshot: str | datetime) -> Column:
    """A timestamp literal for an ISO text (zone honoured, none is UTC) or a datetime."""
    if isinstance(snapshot, datetime):
        if snapshot.tzinfo is None:
            snapshot = snapshot.replace(tzinfo=timezone.utc)
        snapshot = snapshot.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return parse_instant(F.lit(snapshot))


def prepare(df: DataFrame) -> DataFrame:
    """Attach the cleaned amount (NaN as NULL) and the parsed UTC start time."""
    out = df.withColumn(_AMT, nan_to_null(F.col(AMOUNT).cast("double")))
    if START_TIME in df.columns:
        ts_type = dict(df.dtypes)[START_TIME]
        ts = F.col(START_TIME).cast("timestamp") if ts_type.startswith("timestamp") else parse_instant(START_TIME)
        out = out.withColumn(_TS, ts)
    return out


def _fraud_col(df_columns: list[str]) -> Column:
    return F.col(FRAUD) if FRAUD in df_columns else F.lit(None).cast("bigint")


def spend_aggregates(columns: list[str]) -> list[Column]:
    """Spend, fraud and variety aggregates (one row per customer after groupBy)."""
    amt = F.col(_AMT)
    return [
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("total_amount"),
        F.avg(amt).alias("avg_amount"),
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.stddev_samp(amt), F.lit(0.0)).alias("std_amount"),
        F.max(amt).alias("max_amount"),
        F.min(amt).alias("min_amount"),
        F.avg(debit_flag(amt)).alias("debit_ratio"),
        F.coalesce(F.sum(_fraud_col(columns)), F.lit(0)).cast("bigint").alias("fraud_txn_count"),
        F.size(F.collect_set(PRODUCT)).cast("bigint").alias("unique_products"),
        F.size(F.collect_set(CATEGORY)).cast("bigint").alias("unique_categories"),
        F.size(F.collect_set(CHANNEL)).cast("bigint").alias("unique_channels"),
    ]


def temporal_aggregates() -> list[Column]:
    """Mean UTC hour and day of month; most frequent month and year (smallest on tie)."""
    parts = calendar_parts(_TS)
    return [
        F.avg(parts["txn_hour"]).alias("avg_txn_hour"),
        F.avg(parts["txn_day"]).alias("avg_txn_day"),
        F.mode(parts["txn_month"], True).cast("int").alias("modal_month"),
        F.mode(parts["txn_year"], True).cast("int").alias("modal_year"),
    ]


def rfm_aggregates(snapshot: Column) -> list[Column]:
    """Recency (whole days from the last time to the snapshot), frequency (rows)
    and monetary value (sum of positive amounts)."""
    amt = F.col(_AMT)
    return [
        elapsed_days(snapshot, F.max(_TS)).alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0.0)).alias("monetary"),
    ]


def modal_aggregates() -> list[Column]:
    """Most frequent non-null text of each modal field, smallest on tie."""
    return [F.mode(F.col(c).cast("string"), True).alias(c) for c in MODAL_COLUMNS]


def customer_features(df: DataFrame, snapshot: str | datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """One row per non-null CustomerId with all feature families, in one aggregate."""
    p = prepare(df)
    aggs = (
        spend_aggregates(p.columns)
        + temporal_aggregates()
        + rfm_aggregates(snapshot_literal(snapshot))
        + modal_aggregates()
    )
    return p.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(*aggs)


def customer_aggregates(df: DataFrame) -> DataFrame:
    """Spend, fraud and variety aggregates only."""
    p = prepare(df)
    return p.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(*spend_aggregates(p.columns))


def temporal_features(df: DataFrame) -> DataFrame:
    """Mean UTC hour and day of month, modal month and year of each customer's timed rows."""
    p = prepare(df)
    return p.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(*temporal_aggregates())


def categorical_modes(df: DataFrame) -> DataFrame:
    """Most frequent category, channel, provider and pricing class of each customer."""
    p = prepare(df)
    return p.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(*modal_aggregates())


def rfm_features(df: DataFrame, snapshot: str | datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Recency, frequency and monetary value per customer against a fixed snapshot."""
    p = prepare(df)
    return (
        p.where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(*rfm_aggregates(snapshot_literal(snapshot)))
    )


def rfm_auto_snapshot(df: DataFrame) -> DataFrame:
    """RFM against a snapshot exactly 24 hours after the latest start time of any row.

    The latest time is a plain maximum over the table, so rows are shuffled by
    customer once.
    """
    p = prepare(df)
    amt = F.col(_AMT)
    per_key = p.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(
        F.max(_TS).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0.0)).alias("monetary"),
    )
    snapshot = p.agg((F.max(_TS) + F.expr("INTERVAL 24 HOURS")).alias("_snapshot"))
    # snapshot is a single row: broadcast it against every customer.
    return (
        per_key.crossJoin(F.broadcast(snapshot))
        .select(
            CUSTOMER,
            elapsed_days("_snapshot", "_last").alias("recency"),
            "frequency",
            "monetary",
        )
    )


def customer_txn_counts(df: DataFrame) -> DataFrame:
    """Rows with a non-null TransactionId per non-null customer, as ``n``."""
    return (
        df.where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(F.count("TransactionId").alias("n"))
    )

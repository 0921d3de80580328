"""A customer aggregate table kept current by upserting each new period.

The stored table holds mergeable partial statistics per customer (counts, sum,
mean and sum of squared deviations, extremes, value sets), so merging a period
is one full outer join on CustomerId, and the result equals aggregating all
periods together. Each upsert writes a new version of the table; a ledger of
applied periods makes re-applying a period a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paysight.functions.columns import debit_flag, nan_to_null
from paysight.schema import AMOUNT, CATEGORY, CHANNEL, CUSTOMER, FRAUD, PRODUCT

_SETS = {"products": PRODUCT, "categories": CATEGORY, "channels": CHANNEL}


def partial_aggregates(df: DataFrame) -> DataFrame:
    """Mergeable per-customer statistics of one batch of transactions."""
    amt = nan_to_null(F.col(AMOUNT))
    fraud = F.col(FRAUD) if FRAUD in df.columns else F.lit(None).cast("bigint")
    return (
        df.where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(amt).alias("n_amount"),
            F.sum(amt).alias("sum_amount"),
            F.avg(amt).alias("mean_amount"),
            F.coalesce(F.var_pop(amt) * F.count(amt), F.lit(0.0)).alias("m2_amount"),
            F.max(amt).alias("max_amount"),
            F.min(amt).alias("min_amount"),
            F.sum(debit_flag(amt)).cast("bigint").alias("n_debit"),
            F.coalesce(F.sum(fraud), F.lit(0)).cast("bigint").alias("fraud_sum"),
            *[F.collect_set(c).alias(name) for name, c in _SETS.items()],
        )
    )


def merge_partials(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two partial tables; a customer present on one side only is kept as is."""
    a = a.alias("a")
    b = b.alias("b")
    j = a.join(b, F.col(f"a.{CUSTOMER}") == F.col(f"b.{CUSTOMER}"), "full_outer")

    def pick(c: str) -> tuple[Column, Column]:
        return F.col(f"a.{c}"), F.col(f"b.{c}")

    def add(c: str) -> Column:
        x, y = pick(c)
        return F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))

    na = F.coalesce(F.col("a.n_amount"), F.lit(0)).cast("double")
    nb = F.coalesce(F.col("b.n_amount"), F.lit(0)).cast("double")
    n = na + nb
    ma, mb = F.col("a.mean_amount"), F.col("b.mean_amount")
    delta = mb - ma
    mean = F.when(na == 0, mb).when(nb == 0, ma).otherwise(ma + delta * nb / n)
    m2 = (
        F.when(na == 0, F.col("b.m2_amount"))
        .when(nb == 0, F.col("a.m2_amount"))
        .otherwise(F.col("a.m2_amount") + F.col("b.m2_amount") + delta * delta * na * nb / n)
    )
    sum_amount = F.when(na == 0, F.col("b.sum_amount")).when(nb == 0, F.col("a.sum_amount")).otherwise(
        F.col("a.sum_amount") + F.col("b.sum_amount")
    )
    return j.select(
        F.coalesce(F.col(f"a.{CUSTOMER}"), F.col(f"b.{CUSTOMER}")).alias(CUSTOMER),
        add("n_rows").alias("n_rows"),
        add("n_amount").alias("n_amount"),
        sum_amount.alias("sum_amount"),
        mean.alias("mean_amount"),
        F.coalesce(m2, F.lit(0.0)).alias("m2_amount"),
        F.greatest(*pick("max_amount")).alias("max_amount"),
        F.least(*pick("min_amount")).alias("min_amount"),
        add("n_debit").alias("n_debit"),
        add("fraud_sum").alias("fraud_sum"),
        *[
            F.array_union(
                F.coalesce(F.col(f"a.{s}"), F.array().cast("array<string>")),
                F.coalesce(F.col(f"b.{s}"), F.array().cast("array<string>")),
            ).alias(s)
            for s in _SETS
        ],
    )


def finish(partials: DataFrame) -> DataFrame:
    """The customer aggregate columns from stored partial statistics."""
    n = F.col("n_amount")
    return partials.select(
        CUSTOMER,
        F.coalesce(F.col("sum_amount"), F.lit(0.0)).alias("total_amount"),
        F.when(n > 0, F.col("sum_amount") / n).alias("avg_amount"),
        F.col("n_rows").alias("txn_count"),
        F.when(n >= 2, F.sqrt(F.col("m2_amount") / (n - 1))).otherwise(F.lit(0.0)).alias("std_amount"),
        "max_amount",
        "min_amount",
        (F.col("n_debit") / F.col("n_rows")).alias("debit_ratio"),
        F.col("fraud_sum").alias("fraud_txn_count"),
        *[F.size(s).cast("bigint").alias(f"unique_{s}") for s in _SETS],
    )


class CustomerAggregateStore:
    """Versioned customer aggregate table under ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _ledger(self) -> list[tuple[str, int]]:
        try:
            rows = self.spark.read.parquet(f"{self.root}/ledger").collect()
        except AnalysisException:
            return []
        return sorted((r.period, r.version) for r in rows)

    def version(self) -> int:
        ledger = self._ledger()
        return max((v for _, v in ledger), default=0)

    def partials(self) -> DataFrame | None:
        v = self.version()
        return self.spark.read.parquet(f"{self.root}/state/v{v}") if v else None

    def upsert(self, transactions: DataFrame, period: str) -> bool:
        """Merge one period's transactions; returns False when it was already applied."""
        ledger = self._ledger()
        if period in {p for p, _ in ledger}:
            return False
        batch = partial_aggregates(transactions)
        current = self.partials()
        merged = batch if current is None else merge_partials(current, batch)
        v = self.version() + 1
        merged.write.mode("overwrite").parquet(f"{self.root}/state/v{v}")
        self.spark.createDataFrame([(period, v)], "period string, version int").write.mode("append").parquet(
            f"{self.root}/ledger"
        )
        return True

    def features(self) -> DataFrame:
        current = self.partials()
        if current is None:
            raise ValueError("no period has been applied yet")
        return finish(current)

"""Feature and transaction-table jobs over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators import features as feat
from paysight.operators import transactions as txn
from paysight.operators.upsert import CustomerAggregateStore
from paysight.operators.profiling import collinear_pairs as _collinear
from paysight.operators.training_set import fraud_training_set as _training_set
from paysight.sources.tables import read_payments, read_recent
from paysight.storage import new_output_dir


def write_table(df: DataFrame, path: str, order_by: str | None = None) -> DataFrame:
    """Write ``df`` as parquet and return the written table (which also cuts lineage)."""
    spark = df.sparkSession
    out = df.sortWithinPartitions(order_by) if order_by else df
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer features of the labelled period, written keyed by CustomerId."""
    table = feat.customer_features(read_payments(spark, base_dir))
    return write_table(table, new_output_dir(spark, "customer_features"), "CustomerId")


def rfm_auto_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.rfm_auto_snapshot(read_payments(spark, base_dir))


def normalize_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed transactions of the labelled period, written as a table."""
    typed = txn.normalize_transactions(read_payments(spark, base_dir))
    return write_table(typed, new_output_dir(spark, "normalize_transactions"))


def transaction_dedup_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current record per TransactionId. The deliveries are merged in two
    batches (earlier and later half of the ingest period) to exercise the
    incremental merge: the result equals one merge over everything."""
    payments = read_payments(spark, base_dir)
    cut = payments.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5).alias("_cut"))
    tagged = payments.crossJoin(F.broadcast(cut)).withColumn(
        "_early", F.unix_micros("ingested_at") <= F.col("_cut")
    )
    early = tagged.where("_early").drop("_cut", "_early")
    late = tagged.where(~F.col("_early")).drop("_cut", "_early")
    out = new_output_dir(spark, "transaction_dedup_merge")
    first = write_table(txn.latest_deliveries(early), f"{out}/v1")
    return write_table(txn.latest_deliveries(late, previous=first), f"{out}/v2")


def customer_feature_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregates of the labelled period, then the new period upserted by
    CustomerId (applied twice, to show that a repeated period changes nothing)."""
    store = CustomerAggregateStore(spark, new_output_dir(spark, "customer_feature_upsert"))
    store.upsert(read_payments(spark, base_dir), period="payments")
    recent = read_recent(spark, base_dir)
    store.upsert(recent, period="payments_recent")
    store.upsert(recent, period="payments_recent")
    return store.features()


def percentile_capping(spark: SparkSession, base_dir: str) -> DataFrame:
    return txn.cap_amounts(read_payments(spark, base_dir))


def collinear_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _collinear(feat.customer_features(read_payments(spark, base_dir)), feat.NUMERIC_FEATURES)


def customer_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend, fraud and variety aggregates per customer."""
    return feat.customer_aggregates(read_payments(spark, base_dir))


def temporal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timing features per customer."""
    return feat.temporal_features(read_payments(spark, base_dir))


def rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer at the fixed snapshot."""
    return feat.rfm_features(read_payments(spark, base_dir))


def categorical_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modal category, channel, provider and pricing class per customer."""
    return feat.categorical_modes(read_payments(spark, base_dir))


def customer_txn_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per customer."""
    return feat.customer_txn_counts(read_payments(spark, base_dir))


def fraud_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled transactions with their customer's features as known just before, written as a training table."""
    return write_table(_training_set(read_payments(spark, base_dir)), f"{new_output_dir(spark, 'fraud_training_set')}/table")


def transaction_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of every transaction, written as a table that ``known_at`` reads at any moment."""
    return write_table(txn.transaction_history(read_payments(spark, base_dir)), f"{new_output_dir(spark, 'transaction_history')}/versions", "TransactionId")

"""Profiling jobs over the labelled transactions of a folder.

Each job takes a SparkSession and the folder holding ``payments.parquet`` and
returns its report as a DataFrame. ``profiling_report`` runs them all and writes
every report as a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators import distributions as dist
from paysight.operators import features as feat
from paysight.operators import missingness
from paysight.operators import profiling as prof
from paysight.operators.week_summaries import week_ranges, weekly_summaries
from paysight.plans.features import customer_features, write_table
from paysight.schema import (
    AMOUNT,
    CATEGORY,
    CHANNEL,
    COUNTRY,
    CURRENCY,
    CUSTOMER,
    PRICING,
    PROVIDER,
    START_TIME,
    TXN_ID,
)
from paysight.sources.tables import read_payments, read_recent, table_path
from paysight.storage import new_output_dir

TOP_CATEGORY_COLUMNS = [CATEGORY, CHANNEL, PRICING, CURRENCY, COUNTRY]
PREVIEW_COLUMNS = [
    TXN_ID, CUSTOMER, CATEGORY, CHANNEL, "Amount", "TransactionStartTime", PRICING,
    "FraudResult", "ingested_at",
]


def table_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.table_overview(read_payments(spark, base_dir))


def column_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.column_cardinality(read_payments(spark, base_dir))


def time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.time_range(read_payments(spark, base_dir))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.numeric_summary(read_payments(spark, base_dir))


def numeric_summary_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.numeric_summary_approx(read_payments(spark, base_dir))


def skew_kurtosis(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.skew_kurtosis(read_payments(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns of the raw tables and of the customer features."""
    tables = {name: spark.read.parquet(table_path(base_dir, name)) for name in ("payments", "payments_recent", "feed_lines")}
    tables["customer_features"] = customer_features(spark, base_dir)
    return reduce(DataFrame.unionByName, (prof.table_profile(df, name) for name, df in tables.items()))


def missing_value_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether missing values depend on the category, channel, pricing class, currency or country."""
    return missingness.missing_value_dependence(read_payments(spark, base_dir), TOP_CATEGORY_COLUMNS)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.class_balance(read_payments(spark, base_dir))


def amount_sign_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.amount_sign_split(read_payments(spark, base_dir))


def weekly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.weekly_volume(read_payments(spark, base_dir))


def peak_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.peak_week(read_payments(spark, base_dir))


def fraud_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.fraud_rate_by(read_payments(spark, base_dir), CATEGORY)


def fraud_rate_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.fraud_rate_by(read_payments(spark, base_dir), CHANNEL)


def fraud_rate_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.fraud_rate_by(read_payments(spark, base_dir), PROVIDER)


def weekly_fraud_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether fraud concentrates in time: fraud rate and fraud value per calendar week."""
    return prof.weekly_fraud_rate(read_payments(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.correlation_matrix(read_payments(spark, base_dir))


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.target_correlation(read_payments(spark, base_dir))


def activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.activity_summary(feat.customer_txn_counts(read_payments(spark, base_dir)))


def rfm_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.rfm_summary(feat.rfm_auto_snapshot(read_payments(spark, base_dir)))


def missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.missing_values(read_payments(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.duplicate_keys(read_payments(spark, base_dir))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.duplicate_rows(read_payments(spark, base_dir))


def entity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.entity_counts(read_payments(spark, base_dir))


def entity_counts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.entity_counts_approx(read_payments(spark, base_dir))


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.iqr_outliers(read_payments(spark, base_dir))


def outlier_fraud_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.outlier_fraud_rate(read_payments(spark, base_dir))


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.outlier_rows(read_payments(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.box_stats(read_payments(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.preview_rows(read_payments(spark, base_dir)).select(*PREVIEW_COLUMNS)


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.top_categories(read_payments(spark, base_dir), TOP_CATEGORY_COLUMNS)


def mode_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.mode_impute(read_payments(spark, base_dir), [CATEGORY, CHANNEL, PROVIDER, PRICING, CURRENCY])


def rare_category_grouping(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.rare_category_grouping(read_payments(spark, base_dir), [CATEGORY, CHANNEL, PROVIDER])


def target_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.target_encoding(read_payments(spark, base_dir), CATEGORY)


def amount_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.amount_histogram(read_payments(spark, base_dir))


def log_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.log_histogram(read_payments(spark, base_dir))


def activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.activity_histogram(feat.customer_txn_counts(read_payments(spark, base_dir)))


def rfm_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.rfm_histogram(feat.rfm_auto_snapshot(read_payments(spark, base_dir)))


def rfm_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.rfm_density(feat.rfm_auto_snapshot(read_payments(spark, base_dir)))


def rfm_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.rfm_sample(feat.rfm_auto_snapshot(read_payments(spark, base_dir)))


def report_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Every profiling report, by name, in the order of an exploratory run.

    Start times are parsed, and customers summed up, once for all reports that need them.
    """
    payments = read_payments(spark, base_dir)
    shared = new_output_dir(spark, "profiling_report_shared")
    timed = write_table(payments.select(TXN_ID, CUSTOMER, AMOUNT, prof.parsed_times(payments).alias(START_TIME)), f"{shared}/timed")
    rfm = write_table(feat.rfm_auto_snapshot(timed), f"{shared}/rfm")
    counts = write_table(feat.customer_txn_counts(timed), f"{shared}/counts")
    return {
        "table_overview": prof.table_overview(payments),
        "preview_rows": prof.preview_rows(payments).select(*PREVIEW_COLUMNS),
        "column_cardinality": prof.column_cardinality(payments),
        "time_range": prof.time_range(timed),
        "numeric_summary": prof.numeric_summary(payments),
        "skew_kurtosis": prof.skew_kurtosis(payments),
        "class_balance": prof.class_balance(payments),
        "amount_histogram": dist.amount_histogram(payments),
        "log_histogram": dist.log_histogram(payments),
        "weekly_volume": prof.weekly_volume(timed),
        "peak_week": prof.peak_week(timed),
        "amount_sign_split": prof.amount_sign_split(payments),
        "top_categories": prof.top_categories(payments, TOP_CATEGORY_COLUMNS),
        "fraud_rate_by_category": prof.fraud_rate_by(payments, CATEGORY),
        "fraud_rate_by_channel": prof.fraud_rate_by(payments, CHANNEL),
        "correlation_matrix": prof.correlation_matrix(payments),
        "target_correlation": prof.target_correlation(payments),
        "missing_values": prof.missing_values(payments),
        "duplicate_keys": prof.duplicate_keys(payments),
        "duplicate_rows": prof.duplicate_rows(payments),
        "entity_counts": prof.entity_counts(payments),
        "box_stats": prof.box_stats(payments),
        "iqr_outliers": prof.iqr_outliers(payments),
        "outlier_fraud_rate": prof.outlier_fraud_rate(payments),
        "activity_histogram": dist.activity_histogram(counts),
        "activity_summary": prof.activity_summary(counts),
        "rfm_summary": prof.rfm_summary(rfm),
        "rfm_histogram": dist.rfm_histogram(rfm),
        "rfm_sample": dist.rfm_sample(rfm),
        "rfm_density": dist.rfm_density(rfm),
    }


def profiling_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every report as a parquet table and return an index of them:
    one row per report with its path and row count."""
    out = output_dir or new_output_dir(spark, "profiling_report")
    rows = []
    for name, report in report_tables(spark, base_dir).items():
        path = f"{out}/{name}"
        report.coalesce(1).write.mode("overwrite").parquet(path)
        rows.append((name, path))
    index = spark.createDataFrame(rows, "report string, path string")
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, path in rows
    ]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return index.join(total, "report")


def week_range_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, customers and quartiles of Amount for every range of weeks, from stored weekly summaries.

    Each period adds its own summaries to the stored ones, and nothing else is read for the result.
    """
    store = f"{new_output_dir(spark, 'week_range_summary')}/summaries"
    for period, table in (("payments", read_payments(spark, base_dir)), ("payments_recent", read_recent(spark, base_dir))):
        weekly_summaries(table).write.parquet(f"{store}/period={period}")
    return week_ranges(spark.read.parquet(store))

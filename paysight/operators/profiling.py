"""Profiling, data-quality and outlier reports over a transaction table.

Each report is a small DataFrame. Whole-table statistics are computed in one
aggregate per report and reshaped, never with a job per column. Missing values
follow one rule everywhere: NULL is missing and so is NaN in a floating column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.functions.columns import (
    corrected_kurtosis,
    corrected_skewness,
    nan_to_null,
    parse_instant,
    pearson,
    elapsed_days,
    week_ending,
)
from paysight.functions.stats import exact_quantiles, long_values
from paysight.schema import (
    ACCOUNT,
    AMOUNT,
    CUSTOMER,
    FRAUD,
    INGESTED,
    START_TIME,
    TXN_ID,
)

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def clean_column(df: DataFrame, name: str) -> Column:
    """The column with NaN as NULL when it is floating."""
    return nan_to_null(F.col(name)) if _is_float(df.schema[name].dataType) else F.col(name)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric (not boolean or timestamp) columns, in table order."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def table_overview(df: DataFrame) -> DataFrame:
    """Row count and, per column, its position, declared type and non-null count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(clean_column(df, f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select(F.inline(F.array(*structs)))


def column_cardinality(df: DataFrame) -> DataFrame:
    """Distinct non-null values per column and their share of all rows (percent).

    Each column is grouped by itself, so repeated values are counted where they are read and no row is copied once per column.
    """
    def one(f: T.StructField) -> DataFrame:
        values = df.select(clean_column(df, f.name).alias("_v")).groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
        return values.agg(F.count("_v").alias("_d"), F.sum("_n").alias("_rows")).select(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_d").alias("distinct_values"),
            (F.lit(100.0) * F.col("_d") / F.col("_rows")).alias("distinct_percent"),
        )

    return reduce(DataFrame.unionByName, map(one, df.schema.fields))


def parsed_times(df: DataFrame, column: str = START_TIME) -> Column:
    dt = df.schema[column].dataType
    return F.col(column) if isinstance(dt, (T.TimestampType, T.TimestampNTZType)) else parse_instant(column)


def time_range(df: DataFrame, column: str = START_TIME) -> DataFrame:
    """Earliest and latest instant and the span in whole days."""
    ts = parsed_times(df, column)
    return df.agg(F.min(ts).alias("earliest"), F.max(ts).alias("latest")).select(
        "earliest", "latest", elapsed_days("latest", "earliest").alias("span_days")
    )


def describe_columns(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                     approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per column.

    Quartiles are exact (linear interpolation) unless ``approx`` is set, in which
    case ``percentile_approx`` answers within 1/accuracy of the rank.
    """
    cleaned = df.select(*[clean_column(df, c).alias(c) for c in columns])
    moments = cleaned.agg(*[
        F.struct(
            F.count(c).alias("count"), F.avg(c).cast("double").alias("mean"),
            F.stddev_samp(c).alias("std"), F.min(c).cast("double").alias("min"),
            F.max(c).cast("double").alias("max"),
        ).alias(f"_m{i}")
        for i, c in enumerate(columns)
    ])
    moments = moments.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(f"_m{i}.*")) for i, c in enumerate(columns)
    ])))
    values = long_values(cleaned, columns, name_col, "v")
    if approx:
        q = values.groupBy(name_col).agg(
            F.percentile_approx("v", list(QUARTILES.values()), accuracy).alias("_q")
        ).select(name_col, *[F.col("_q")[i].alias(k) for i, k in enumerate(QUARTILES)])
    else:
        q = exact_quantiles(values, "v", QUARTILES, by=[name_col]).drop("n")
    # q holds one row per column.
    return moments.join(F.broadcast(q), name_col, "left").select(
        name_col, "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact summary of ``columns``, or of every numeric column of the table."""
    return describe_columns(df, columns or numeric_columns(df))


def numeric_summary_approx(df: DataFrame, columns: Sequence[str] | None = None,
                           accuracy: int = 10_000) -> DataFrame:
    return describe_columns(df, columns or numeric_columns(df), approx=True, accuracy=accuracy)


def skew_kurtosis(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis, with strong-asymmetry and
    heavy-tail flags."""
    columns = columns or numeric_columns(df)
    cleaned = df.select(*[clean_column(df, c).cast("double").alias(c) for c in columns])
    one = cleaned.agg(*[
        F.struct(corrected_skewness(c).alias("skewness"), corrected_kurtosis(c).alias("kurtosis")).alias(f"_s{i}")
        for i, c in enumerate(columns)
    ])
    rows = one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}.*")) for i, c in enumerate(columns)
    ])))
    return rows.select(
        "column_name", "skewness", "kurtosis",
        F.coalesce(F.abs("skewness") > 1, F.lit(False)).alias("high_skew"),
        F.coalesce(F.abs("kurtosis") > 3, F.lit(False)).alias("heavy_tails"),
    )


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Summary and shape of every numeric column of a table, found by its declared type.

    A column without values keeps its row. A table without numeric columns gives no rows.
    """
    columns = numeric_columns(df)
    name = F.lit(table_name).alias("table_name")
    if not columns:
        return df.sparkSession.createDataFrame([], (
            "table_name string, column_name string, rows long, missing long, mean double, std double, min double, q25 double, "
            "q50 double, q75 double, max double, skewness double, kurtosis double"))
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    # Every side has one row per column, or one row.
    summary = describe_columns(df, columns).join(F.broadcast(skew_kurtosis(df, columns)), "column_name").crossJoin(F.broadcast(total))
    return summary.select(name, "column_name", "rows", (F.col("rows") - F.col("count")).alias("missing"), "mean", "std", "min",
                          "q25", "q50", "q75", "max", "skewness", "kurtosis")


def value_shares(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Count and percent of each non-null value of a low-cardinality column."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    # One row per distinct value: the total is a window over a tiny table.
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(column, count_name, (F.lit(100.0) * F.col(count_name) / total).alias("percent"))


def class_balance(df: DataFrame, label: str = FRAUD) -> DataFrame:
    return value_shares(df, label, "transactions")


def amount_sign_split(df: DataFrame, amount: str = AMOUNT) -> DataFrame:
    a = clean_column(df, amount)

    def share(test: Column) -> Column:
        return F.lit(100.0) * F.avg(F.when(test, 1.0).otherwise(0.0))

    return df.agg(
        share(a > 0).alias("positive_percent"),
        share(a < 0).alias("negative_percent"),
        share(a == 0).alias("zero_percent"),
    )


def weekly_volume(df: DataFrame, column: str = START_TIME) -> DataFrame:
    """Transactions per Monday-to-Sunday UTC week, labelled by the Sunday, with
    empty weeks between the first and last as 0."""
    ts = parsed_times(df, column)
    timed = df.select(week_ending(ts).alias("week_ending"), F.col(TXN_ID)).where(F.col("week_ending").isNotNull())
    counts = timed.groupBy("week_ending").agg(F.count(TXN_ID).alias("transactions"))
    # The calendar has one row per week of the period, whatever the row count.
    calendar = counts.agg(F.min("week_ending").alias("lo"), F.max("week_ending").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_ending")
    )
    return calendar.join(counts, "week_ending", "left").select(
        "week_ending", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions")
    )


def peak_week(df: DataFrame, column: str = START_TIME) -> DataFrame:
    """The busiest week; the earliest wins a tie."""
    return weekly_volume(df, column).orderBy(F.desc("transactions"), "week_ending").limit(1)


def fraud_rate_by(df: DataFrame, dimension: str, label: str = FRAUD) -> DataFrame:
    """Fraud rate, fraud count and labelled transactions per non-null value of
    ``dimension``."""
    y = F.col(label)
    return df.where(F.col(dimension).isNotNull()).groupBy(dimension).agg(
        F.avg(y).alias("fraud_rate"),
        F.coalesce(F.sum(y), F.lit(0)).cast("bigint").alias("fraud_count"),
        F.count(y).alias("total_transactions"),
    )


def weekly_fraud_rate(df: DataFrame, column: str = START_TIME, label: str = FRAUD,
                      value: str = "Value") -> DataFrame:
    """Per Monday-to-Sunday UTC week holding a labelled, timed row: labelled
    transactions, fraud count, fraud rate and the summed value of fraud rows."""
    ts = parsed_times(df, column)
    y = F.col(label)
    v = F.when(~F.isnan(value), F.col(value))
    timed = df.select(week_ending(ts).alias("week_ending"), y.alias("_y"), v.alias("_v")).where(
        F.col("week_ending").isNotNull() & F.col("_y").isNotNull()
    )
    return timed.groupBy("week_ending").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("_y").cast("bigint").alias("fraud_count"),
        F.avg("_y").alias("fraud_rate"),
        F.coalesce(F.sum(F.when(F.col("_y") == 1, F.col("_v"))), F.lit(0.0)).alias("fraud_value"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair, diagonal included, over pairwise-complete rows."""
    cols = list(columns or numeric_columns(df))
    cleaned = df.select(*[clean_column(df, c).cast("double").alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    one = cleaned.agg(*[pearson(a, b).alias(f"_r{k}") for k, (a, b) in enumerate(pairs)])
    structs = []
    for k, (a, b) in enumerate(pairs):
        r = F.col(f"_r{k}")
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return one.select(F.inline(F.array(*structs)))


def target_correlation(df: DataFrame, target: str = FRAUD,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """r of each column with the target, ranked by |r| descending, NULL last."""
    cm = correlation_matrix(df, columns).where(F.col("col_b") == target)
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("col_a"))
    return cm.select(F.col("col_a").alias("column_name"), "r", F.row_number().over(w).alias("rank"))


def activity_summary(counts: DataFrame, n: str = "n") -> DataFrame:
    """Median and maximum transactions per customer, and one-transaction customers."""
    med = exact_quantiles(counts, n, {"median_txns": 0.5}).select("median_txns")
    stats = counts.agg(
        F.max(n).cast("bigint").alias("max_txns"),
        F.count_if(F.col(n) == 1).alias("single_txn_customers"),
        F.count(F.lit(1)).alias("customers"),
    )
    return stats.crossJoin(med).select(
        "median_txns", "max_txns", "single_txn_customers", "customers",
        F.try_divide(F.lit(100.0) * F.col("single_txn_customers"), F.col("customers")).alias("single_txn_percent"),
    )


def rfm_summary(rfm: DataFrame) -> DataFrame:
    return describe_columns(rfm, ["recency", "frequency", "monetary"], name_col="metric")


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value (NULL, or NaN when floating)."""
    one = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(clean_column(df, f.name).isNull()).alias(f"_m{i}") for i, f in enumerate(df.schema.fields)],
    )
    rows = one.select(F.inline(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_m{i}").alias("missing"),
            (F.lit(100.0) * F.col(f"_m{i}") / F.col("_rows")).alias("percent"),
        )
        for i, f in enumerate(df.schema.fields)
    ])))
    return rows.where(F.col("missing") > 0)


def duplicate_keys(df: DataFrame, key: str = TXN_ID) -> DataFrame:
    """Rows beyond the first for each key value; NULL equals NULL."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))).alias("duplicate_ids")
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows repeating an earlier row over all columns; NULL equals NULL, NaN equals NaN."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*df.columns))).alias("duplicate_rows")
    )


def entity_counts(df: DataFrame) -> DataFrame:
    one = df.agg(
        F.count_distinct(CUSTOMER).alias("customers"),
        F.count_distinct(ACCOUNT).alias("accounts"),
        F.count(F.lit(1)).alias("rows"),
    )
    return one.select(
        "customers", "accounts", "rows",
        F.try_divide(F.col("rows").cast("double"), F.col("customers")).alias("rows_per_customer"),
    )


def entity_counts_approx(df: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimates of distinct customers and accounts; exact rows."""
    one = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(CUSTOMER, rsd).alias("customers"),
        F.approx_count_distinct(ACCOUNT, rsd).alias("accounts"),
    )
    return one.select(
        "rows", "customers", "accounts",
        F.try_divide(F.col("rows").cast("double"), F.col("customers")).alias("rows_per_customer"),
    )


def column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")


def iqr_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """q1, q3, iqr and 1.5-IQR fences per column, null for a column without a value."""
    cleaned = df.select(*[clean_column(df, c).alias(c) for c in columns])
    q = exact_quantiles(long_values(cleaned, columns), "v", {"q1": 0.25, "q3": 0.75}, by=["column_name"])
    q = column_names(df, columns).join(q, "column_name", "left")
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name", "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper"),
    )


def outside(v: Column, lower: Column, upper: Column) -> Column:
    """True strictly outside the fences; a missing value is never outside."""
    return F.coalesce((v < lower) | (v > upper), F.lit(False))


def iqr_outliers(df: DataFrame, columns: Sequence[str] = (AMOUNT, "Value")) -> DataFrame:
    cols = list(columns)
    fences = iqr_fences(df, cols)
    cleaned = df.select(*[clean_column(df, c).alias(c) for c in cols])
    values = long_values(cleaned, cols)
    # fences holds one row per column.
    counted = values.join(F.broadcast(fences), "column_name", "left").groupBy("column_name").agg(
        F.count_if(outside(F.col("v"), F.col("lower"), F.col("upper"))).alias("outliers"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return fences.join(counted, "column_name").select(
        "column_name", "q1", "q3", "iqr", "lower", "upper", "outliers",
        (F.lit(100.0) * F.col("outliers") / F.col("_rows")).alias("outlier_percent"),
    )


def _with_amount_fences(df: DataFrame, amount: str = AMOUNT) -> DataFrame:
    fences = iqr_fences(df, [amount]).select("lower", "upper")
    # At most one row.
    return df.withColumn("_a", clean_column(df, amount)).crossJoin(F.broadcast(fences))


def outlier_fraud_rate(df: DataFrame, amount: str = AMOUNT, label: str = FRAUD) -> DataFrame:
    f = _with_amount_fences(df, amount)
    flag = outside(F.col("_a"), F.col("lower"), F.col("upper"))
    return f.groupBy(flag.alias("is_outlier")).agg(
        F.count(F.lit(1)).alias("transactions"),
        (F.lit(100.0) * F.avg(label)).alias("fraud_percent"),
    )


def outlier_rows(df: DataFrame, amount: str = AMOUNT) -> DataFrame:
    """Distinct deliveries whose amount is strictly outside the IQR fences."""
    f = _with_amount_fences(df, amount)
    return (
        f.where(outside(F.col("_a"), F.col("lower"), F.col("upper")))
        .select(TXN_ID, INGESTED, CUSTOMER, F.col("_a").alias(amount), "lower", "upper", FRAUD)
        .dropDuplicates([TXN_ID, INGESTED])
    )


def box_stats(df: DataFrame, columns: Sequence[str] = (AMOUNT, "Value")) -> DataFrame:
    """Quartiles, whiskers and the count of points beyond the fences."""
    cols = list(columns)
    cleaned = df.select(*[clean_column(df, c).alias(c) for c in cols])
    values = long_values(cleaned, cols).where(F.col("v").isNotNull())
    q = exact_quantiles(values, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["column_name"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("*", (F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper"))
    v = F.col("v")
    # fences holds one row per column.
    agg = values.join(F.broadcast(fences), "column_name").groupBy(
        "column_name", "q1", "median", "q3"
    ).agg(
        F.least(F.first("q1"), F.min(F.when(v >= F.col("lower"), v))).alias("whisker_low"),
        F.greatest(F.first("q3"), F.max(F.when(v <= F.col("upper"), v))).alias("whisker_high"),
        F.count_if(outside(v, F.col("lower"), F.col("upper"))).alias("fliers"),
    )
    return column_names(df, cols).join(agg, "column_name", "left").select(
        "column_name", "q1", "median", "q3", "whisker_low", "whisker_high", F.coalesce("fliers", F.lit(0)).alias("fliers"))


def preview_rows(df: DataFrame, n: int = 5, order: Sequence[str] = (INGESTED, TXN_ID)) -> DataFrame:
    """The first ``n`` rows in delivery order."""
    return df.orderBy(*order).limit(n)


def categorical_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows with every value read as text."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_kv")).select("_kv.column_name", "_kv.value")


def top_categories(df: DataFrame, columns: Sequence[str], k: int = 15) -> DataFrame:
    """The ``k`` most frequent non-null values of each column, ties by value."""
    counts = categorical_long(df, columns).where(F.col("value").isNotNull()).groupBy(
        "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def mode_impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill value (most frequent non-null text, smallest on tie) and rows it fills."""
    return categorical_long(df, columns).groupBy("column_name").agg(
        F.mode("value", True).alias("fill_value"),
        F.count_if(F.col("value").isNull()).alias("filled"),
    )


def rare_category_grouping(df: DataFrame, columns: Sequence[str], threshold: float = 0.01) -> DataFrame:
    """Share of each value in its column; values below ``threshold`` map to 'rare'."""
    counts = categorical_long(df, columns).where(F.col("value").isNotNull()).groupBy(
        "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct value of a categorical column.
    share = F.col("count") / F.sum("count").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", share).withColumn(
        "grouped_value", F.when(F.col("share") < threshold, F.lit("rare")).otherwise(F.col("value"))
    )


def target_encoding(df: DataFrame, column: str, label: str = FRAUD, smoothing: float = 100.0) -> DataFrame:
    """Smoothed target rate per value (NULL is one value): (events + m g) / (n + m)."""
    labelled = df.where(F.col(label).isNotNull())
    overall = labelled.agg(F.avg(label).alias("_g"))
    per = labelled.groupBy(column).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).cast("bigint").alias("frauds")
    )
    # overall is a single row.
    return per.crossJoin(F.broadcast(overall)).select(
        column, "n", "frauds",
        ((F.col("frauds") + smoothing * F.col("_g")) / (F.col("n") + smoothing)).alias("encoded"),
    )


def collinear_pairs(df: DataFrame, columns: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Unordered column pairs (col_a < col_b by name) with |r| above ``threshold``."""
    cols = sorted(columns)
    cleaned = df.select(*[clean_column(df, c).cast("double").alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    one = cleaned.agg(*[pearson(a, b).alias(f"_r{k}") for k, (a, b) in enumerate(pairs)])
    rows = one.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r{k}").alias("r"))
        for k, (a, b) in enumerate(pairs)
    ])))
    return rows.where(F.abs("r") > threshold)

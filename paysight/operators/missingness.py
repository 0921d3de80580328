"""Whether values are missing at random or depend on what kind of transaction it is."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.operators.profiling import clean_column


def chi_square_tail(chi2: float, freedom: int) -> float:
    """Probability of at least ``chi2`` under the chi-square distribution, by recurrence over the degrees of freedom."""
    half = chi2 / 2
    if half <= 0:
        return 1.0
    odd = freedom % 2
    tail = math.erfc(math.sqrt(half)) if odd else 0.0
    terms = (math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in (i + odd / 2 for i in range(freedom // 2)))
    return min(tail + math.fsum(terms), 1.0)


def missing_value_dependence(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Chi-square test of each column's missing values against each categorical field of ``groups``.

    There is a row for every column that has missing values (null, or NaN in a floating column) and every other field.
    One pass counts missing values of all columns per value of each field; the tests work on these counts.
    """
    columns = [f.name for f in df.schema.fields]
    value = F.explode(F.array(*(F.struct(F.lit(g).alias("group_name"), F.col(g).cast("string").alias("value")) for g in groups))).alias("g")
    flags = df.select(value, *(clean_column(df, c).isNull().cast("long").alias(f"m{i}") for i, c in enumerate(columns)))
    counts = flags.groupBy("g.group_name", "g.value").agg(F.count("*").alias("n"), *(F.sum(f"m{i}").alias(f"m{i}") for i in range(len(columns))))
    per_column = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("m")) for i, c in enumerate(columns))))
    cells = counts.select("group_name", "value", "n", per_column).where("column_name <> group_name")

    # One window group has a row per value of a field, not per transaction.
    pair = Window.partitionBy("column_name", "group_name")
    known = F.col("value").isNotNull()
    cells = cells.select("*", F.sum("m").over(pair).alias("anywhere"), F.coalesce(F.sum(F.when(known, F.col("n"))).over(pair), F.lit(0)).alias("rows"),
                         F.coalesce(F.sum(F.when(known, F.col("m"))).over(pair), F.lit(0)).alias("missing")).where("anywhere > 0")
    expected = F.try_divide(F.col("n").cast("double") * F.col("missing"), F.col("rows"))
    present = F.col("n") - expected
    deviation = (F.col("m") - expected) * (F.col("m") - expected)
    share = F.col("m") / F.col("n")
    tested = cells.groupBy("column_name", "group_name", "rows", "missing").agg(
        F.count("value").alias("values"),
        F.sum(F.when(known, F.try_divide(deviation, expected) + F.try_divide(deviation, present))).alias("chi2"),
        F.min(F.when(known, F.struct((-share).alias("share"), "value"))).alias("top"))

    @F.pandas_udf("double")
    def tail(chi2: pd.Series, freedom: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(x) else chi_square_tail(x, int(k)) for x, k in zip(chi2, freedom)], dtype="float64")

    testable = (F.col("values") >= 2) & (F.col("missing") > 0) & (F.col("missing") < F.col("rows"))
    tested = tested.withColumn("chi2", F.when(testable, F.col("chi2")))
    found = F.col("missing") > 0
    return tested.select(
        "column_name", "group_name", "rows", "missing", "chi2", F.sqrt(F.try_divide("chi2", F.col("rows"))).alias("cramers_v"),
        F.when(testable, tail("chi2", F.col("values") - 1)).alias("p_value"),
        F.when(found, F.col("top.value")).alias("top_value"), F.when(found, -100.0 * F.col("top.share")).alias("top_percent"))

"""Customer features and reports on the odd tables, computed a second time with pandas."""

import math
import os

import pandas as pd
import pytest

from paysight.operators import features, profiling
from paysight.plans.profiling import report_tables, weekly_volume
from paysight.schema import PAYMENTS_SCHEMA
from paysight.sources.tables import read_payments

NUMBERS = ["CountryCode", "Amount", "Value", "FraudResult"]


@pytest.fixture(scope="module")
def payments(spark, data_root):
    return read_payments(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def table(data_root):
    df = pd.read_parquet(os.path.join(data_root, "odd", "payments.parquet"))
    df["time"] = pd.to_datetime(df.TransactionStartTime, utc=True, format="mixed", errors="coerce")
    return df


def same(a, b):
    a, b = (None if x is None or pd.isna(x) else float(x) for x in (a, b))
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def rfm(table, snapshot):
    known = table[table.CustomerId.notna()]
    by = known.groupby("CustomerId")
    positive = known[known.Amount > 0].groupby("CustomerId").Amount.sum()
    recency = by.time.max().map(lambda t: None if pd.isna(t) else (snapshot - t) // pd.Timedelta(days=1))
    return {c: (recency[c], n, positive.get(c, 0.0)) for c, n in by.size().items()}


@pytest.mark.parametrize("auto", [False, True])
def test_rfm(payments, table, auto):
    snapshot = table.time.max() + pd.Timedelta(hours=24) if auto else pd.Timestamp("2019-02-14", tz="UTC")
    expected = rfm(table, snapshot)
    found = {r["CustomerId"]: r for r in (features.rfm_auto_snapshot(payments) if auto else features.rfm_features(payments)).collect()}
    assert found.keys() == expected.keys()
    for customer, values in expected.items():
        assert all(same(found[customer][c], v) for c, v in zip(("recency", "frequency", "monetary"), values)), customer


def test_latest_time_needs_no_second_shuffle_by_customer(payments):
    plan = features.rfm_auto_snapshot(payments)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(CustomerId") == 1


def test_numeric_summary(payments, table):
    expected = table[NUMBERS].describe()
    for r in profiling.numeric_summary(payments).collect():
        column = expected[r["column_name"]]
        for ours, theirs in {"count": "count", "mean": "mean", "std": "std", "min": "min", "q25": "25%", "q50": "50%", "q75": "75%", "max": "max"}.items():
            assert same(r[ours], column[theirs]), (r["column_name"], ours)


def test_shape_and_correlation(payments, table):
    for r in profiling.skew_kurtosis(payments).collect():
        values = table[r["column_name"]].astype(float)
        assert same(r["skewness"], values.skew()) and same(r["kurtosis"], values.kurt()), r
    expected = table[NUMBERS].astype(float).corr()
    found = {(r["col_a"], r["col_b"]): r["r"] for r in profiling.correlation_matrix(payments).collect()}
    assert len(found) == 16 and all(same(r, expected.loc[a, b]) for (a, b), r in found.items())


def test_missing_values(payments, table):
    expected = {c: int(n) for c, n in table.drop(columns="time").isna().sum().items() if n}
    assert {r["column_name"]: r["missing"] for r in profiling.missing_values(payments).collect()} == expected


def test_distinct_values_are_counted_without_a_copy_of_each_row_per_column(spark):
    rows = [("a", 1.0, None), ("A", float("nan"), None), (None, 0.0, None), ("a", -0.0, None)]
    found = profiling.column_cardinality(spark.createDataFrame(rows, "name string, amount double, empty long"))
    assert [tuple(r) for r in found.collect()] == [("name", "string", 2, 50.0), ("amount", "double", 2, 50.0), ("empty", "bigint", 0, 0.0)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_reports_share_parsed_times_and_customers(spark, tmp_path):
    row = {"TransactionId": "T1", "CustomerId": "C1", "Amount": 5.0, "Value": 5.0, "FraudResult": 0, "TransactionStartTime": "2019-01-02T03:04:05Z"}
    rows = [row, row | {"TransactionId": "T2", "TransactionStartTime": "2019-01-12"}, row | {"TransactionId": "T3", "CustomerId": None}]
    spark.createDataFrame([tuple(r.get(c) for c in PAYMENTS_SCHEMA.names) for r in rows], PAYMENTS_SCHEMA).write.parquet(f"{tmp_path}/payments.parquet")
    reports = report_tables(spark, str(tmp_path))
    plans = {name: report._jdf.queryExecution().optimizedPlan().toString() for name, report in reports.items()}
    assert not [name for name, plan in plans.items() if "RLIKE" in plan.upper()]
    assert [r["transactions"] for r in reports["weekly_volume"].collect()] == [r["transactions"] for r in weekly_volume(spark, str(tmp_path)).collect()]
    assert reports["activity_summary"].first()["customers"] == 1

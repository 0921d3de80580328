"""Retention, velocity, missing values and label follow-up on the odd tables, computed a second time with pandas."""

import math
import os

import pandas as pd
import pytest

from paysight.operators.missingness import chi_square_tail
from paysight.plans import behaviour, profiling, segmentation


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def read(odd, name):
    df = pd.read_parquet(os.path.join(odd, f"{name}.parquet"))
    df["time"] = pd.to_datetime(df.TransactionStartTime, utc=True, format="mixed", errors="coerce")
    return df


def test_retention(spark, odd):
    rows = pd.concat([read(odd, "payments"), read(odd, "payments_recent")]).dropna(subset=["CustomerId", "time"])
    rows["week"] = (rows.time.dt.tz_localize(None).dt.floor("D") + pd.to_timedelta(6 - rows.time.dt.weekday, unit="D"))
    first = rows.groupby("CustomerId").week.min()
    found = {(r["cohort_week"], r["weeks_after"]): r for r in behaviour.customer_retention(spark, odd).collect()}
    cohorts = {week: set(ids.index) for week, ids in first.groupby(first)}
    assert len(found) == sum((rows.week.max() - week).days // 7 + 1 for week in cohorts)
    active = {week: set(ids) for week, ids in rows.groupby("week").CustomerId}
    for (cohort, after), row in found.items():
        members = cohorts[pd.Timestamp(cohort)]
        there = members & active.get(pd.Timestamp(cohort) + pd.Timedelta(weeks=after), set())
        assert (row["customers"], row["active"]) == (len(members), len(there))
        assert math.isclose(row["retained_percent"], 100 * len(there) / len(members))


def test_velocity(spark, odd):
    rows = behaviour.transaction_velocity(spark, odd).toPandas()
    current = read(odd, "payments").sort_values("ingested_at").drop_duplicates("TransactionId", keep="last").dropna(subset=["CustomerId", "time"])
    assert sorted(rows.TransactionId) == sorted(current.TransactionId)
    found = rows.set_index("TransactionId")
    for _, own in current.groupby("CustomerId"):
        for txn, t in zip(own.TransactionId, own.time):
            before = own[own.time < t]
            day = before[before.time >= t - pd.Timedelta(hours=24)]
            row = found.loc[txn]
            assert row.txns_24h == len(day)
            assert math.isclose(row.spent_24h, day.Amount[day.Amount > 0].sum(), abs_tol=1e-6)
            since = (t - before.time.max()).total_seconds() if len(before) else None
            assert pd.isna(row.seconds_since_previous) if since is None else math.isclose(row.seconds_since_previous, since)


def test_chi_square_tail():
    # Critical values from the usual table.
    for chi2, freedom, p in ((3.841459, 1, 0.05), (5.991465, 2, 0.05), (16.918978, 9, 0.05), (23.209251, 10, 0.01), (124.342113, 100, 0.05)):
        assert math.isclose(chi_square_tail(chi2, freedom), p, abs_tol=1e-7)
    assert chi_square_tail(0.0, 3) == 1.0


def test_missing_value_dependence(spark, odd):
    table = read(odd, "payments").drop(columns="time")
    groups = ["ProductCategory", "ChannelId", "PricingStrategy", "CurrencyCode", "CountryCode"]
    lacking = [c for c in table if table[c].isna().any()]
    found = {(r["column_name"], r["group_name"]): r for r in profiling.missing_value_dependence(spark, odd).collect()}
    assert set(found) == {(c, g) for c in lacking for g in groups if c != g}
    for (c, g), row in found.items():
        known = table[table[g].notna()]
        counts = pd.crosstab(known[g], known[c].isna())
        n, missing = len(known), int(known[c].isna().sum())
        assert (row["rows"], row["missing"]) == (n, missing)
        if len(counts) < 2 or missing in (0, n):
            assert row["chi2"] is None and row["p_value"] is None
            continue
        expected = {m: counts.sum(axis=1) * counts[m].sum() / n for m in (False, True)}
        chi2 = sum(((counts[m] - expected[m]) ** 2 / expected[m]).sum() for m in (False, True))
        assert math.isclose(row["chi2"], chi2, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row["top_percent"], 100 * (counts[True] / counts.sum(axis=1)).max())


def test_table_profile(spark, odd):
    found = {(r["table_name"], r["column_name"]): r for r in profiling.table_profile(spark, odd).collect()}
    table = read(odd, "payments")
    assert {c for t, c in found if t == "payments"} == {"CountryCode", "Amount", "Value", "FraudResult"}
    assert {c for t, c in found if t == "feed_lines"} == {"line_no"} and ("customer_features", "frequency") in found
    row = found["payments", "Amount"]
    assert (row["rows"], row["missing"]) == (len(table), table.Amount.isna().sum())
    assert math.isclose(row["q75"], table.Amount.quantile(0.75)) and math.isclose(row["skewness"], table.Amount.skew(), rel_tol=1e-6)


def test_labels_in_the_next_period(spark, odd):
    payments, recent = read(odd, "payments"), read(odd, "payments_recent")
    known = set(payments.dropna(subset=["CustomerId", "time"]).CustomerId)
    later = recent[recent.CustomerId.isin(known)]
    rows = segmentation.proxy_label_backtest(spark, odd).toPandas()
    assert (rows.customers.sum(), rows.returned.sum()) == (len(known), later.CustomerId.nunique())
    assert math.isclose((rows.customers * rows.next_frequency).sum(), len(later))

    moved = segmentation.risk_label_migration(spark, odd).toPandas()
    everyone = known | set(recent.dropna(subset=["CustomerId", "time"]).CustomerId)
    assert sorted(moved.CustomerId) == sorted(everyone) and set(moved.CustomerId[moved.high_risk_before.notna()]) == known
    both = moved[moved.high_risk_before.notna()]
    assert (both.frequency_after >= both.frequency_before).all() and (both.monetary_after >= both.monetary_before - 1e-6).all()
    labels = segmentation.risk_label_fit(spark, odd).toPandas().set_index("CustomerId").is_high_risk
    assert both.set_index("CustomerId").high_risk_before.to_dict() == labels.to_dict()

"""Survival, fairness and weekly summaries on the odd tables, computed a second time with pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from paysight.plans import profiling, segmentation


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def labels(spark, odd):
    return segmentation.risk_label_fit(spark, odd).toPandas().set_index("CustomerId").is_high_risk


def read(odd, name):
    df = pd.read_parquet(os.path.join(odd, f"{name}.parquet"))
    df["time"] = pd.to_datetime(df.TransactionStartTime, utc=True, format="mixed", errors="coerce")
    return df


def test_survival(spark, odd, labels):
    start = pd.Timestamp("2019-02-14", tz="UTC")
    recent = read(odd, "payments_recent")
    recent = recent[(recent.time >= start) & (recent.time < start + pd.Timedelta(days=30))]
    last = ((recent.groupby("CustomerId").time.max() - start).dt.days).reindex(labels.index).fillna(0).astype(int)
    found = {(r["is_high_risk"], r["day"]): r for r in segmentation.customer_survival(spark, odd).collect()}
    assert len(found) == 30 * labels.nunique()
    for label in labels.unique():
        own, active = last[labels == label], 100.0
        for day in range(30):
            at_risk, quiet = int((own >= day).sum()), int((own == day).sum()) if day <= 15 else 0
            active *= 1 - quiet / at_risk if at_risk else 1
            row = found[label, day]
            assert (row["at_risk"], row["went_quiet"]) == (at_risk, quiet) and row["active_percent"] == pytest.approx(active)


def test_fairness(spark, odd, labels):
    payments = read(odd, "payments")
    found = {(r["attribute"], r["group_value"]): r for r in segmentation.risk_label_fairness(spark, odd).collect()}
    wanted = 0
    for field in ("CountryCode", "CurrencyCode", "ChannelId", "ProviderId", "ProductCategory"):
        text = payments[field].map(lambda v: str(int(v)) if isinstance(v, float) else v, na_action="ignore")
        counts = pd.DataFrame({"c": payments.CustomerId, "v": text}).dropna().value_counts().reset_index()
        group = counts.sort_values(["count", "v"], ascending=[False, True]).drop_duplicates("c").set_index("c").v.reindex(labels.index).fillna("missing")
        for value, own in labels.groupby(group):
            row = found[field, value]
            wanted += 1
            assert (row["customers"], row["high_risk"]) == (len(own), own.sum())
            assert row["high_risk_percent"] == pytest.approx(100 * own.mean()) and row["relative_risk"] == pytest.approx(own.mean() / labels.mean())
    assert len(found) == wanted


def test_week_ranges(spark, odd):
    rows = pd.concat([read(odd, "payments"), read(odd, "payments_recent")]).dropna(subset=["time"])
    rows["week"] = rows.time.dt.tz_localize(None).dt.floor("D") + pd.to_timedelta(6 - rows.time.dt.weekday, unit="D")
    found = profiling.week_range_summary(spark, odd).toPandas()
    n = (rows.week.max() - rows.week.min()).days // 7 + 1
    assert len(found) == n * (n + 1) // 2
    for r in found.itertuples():
        own = rows[(rows.week >= pd.Timestamp(r.first_week)) & (rows.week <= pd.Timestamp(r.last_week))]
        amounts = np.sort(own.Amount.dropna())
        assert (r.transactions, r.amounts) == (len(own), len(amounts))
        assert abs(r.customers - own.CustomerId.nunique()) <= 0.02 * own.CustomerId.nunique()
        for p, value in ((0.25, r.amount_q25), (0.5, r.amount_q50), (0.75, r.amount_q75)):
            if not len(amounts):
                assert pd.isna(value)
                continue
            low, high = np.searchsorted(amounts, value, "left") + 1, np.searchsorted(amounts, value, "right")
            assert low <= high and low - 1 - 0.01 * len(amounts) <= p * len(amounts) <= high + 1 + 0.01 * len(amounts)

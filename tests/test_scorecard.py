"""The fraud scorecard: its fit is checked by the slope of the loss, its scores by their parts."""

import math
import os

import pytest
from pyspark.sql import functions as F

from paysight.functions.columns import parse_instant
from paysight.operators.scorecard import PARTS, RIDGE, backtest, fit_scorecard, monthly_counts
from paysight.plans.predictors import fraud_scorecard, fraud_scorecard_backtest
from paysight.sources.tables import read_payments


@pytest.fixture(scope="module")
def payments(spark, data_root):
    return read_payments(spark, os.path.join(data_root, "odd")).where("FraudResult IS NOT NULL")


def test_loss_is_smallest(payments):
    card = fit_scorecard(payments)
    coefficients = {r["feature"]: r["coefficient"] for r in card.bins.select("feature", "coefficient").distinct().collect()}
    assert any(coefficients.values())
    error = F.col("probability") - F.col("FraudResult")
    slopes = card.score(payments).agg(F.avg(error).alias("intercept"), *(F.avg(error * F.col(part)).alias(name) for name, part in PARTS.items())).first()
    assert abs(slopes["intercept"]) < 1e-6
    for name, b in coefficients.items():
        assert abs(slopes[name] + 2 * RIDGE * b * b) < 1e-6


def test_one_label_only(payments):
    honest = payments.where("FraudResult = 0")
    row = fit_scorecard(honest).score(honest).agg(F.max("probability"), F.max("intercept"), F.max("amount_part")).first()
    assert tuple(row) == (0.0, None, 0.0)


def test_scores_add_up(spark, data_root):
    base_dir = os.path.join(data_root, "odd")
    rows = fraud_scorecard(spark, base_dir).toPandas()
    recent = spark.read.parquet(os.path.join(base_dir, "payments_recent.parquet"))
    assert len(rows) == recent.select("TransactionId", "ingested_at").distinct().count()
    odds = rows.intercept + rows[list(PARTS.values())].sum(axis=1)
    assert (abs(1 / (1 + (-odds).map(math.exp)) - rows.probability) < 1e-9).all()


def test_backtest_equals_fits_on_the_rows(spark, data_root, payments):
    found = {str(r["month"]): r for r in fraud_scorecard_backtest(spark, os.path.join(data_root, "odd")).collect()}
    timed = payments.withColumn("month", F.date_format(parse_instant("TransactionStartTime"), "yyyy-MM-01")).where("month IS NOT NULL")
    months = sorted(r["month"] for r in timed.select("month").distinct().collect())
    assert sorted(found) == months[1:]
    for month in months[1:]:
        rows = fit_scorecard(timed.where(F.col("month") < month)).score(timed.where(F.col("month") == month)).select("FraudResult", "probability").toPandas()
        fraud, honest = (rows.probability[rows.FraudResult == y].to_numpy() for y in (1, 0))
        row = found[month]
        assert (row["transactions"], row["frauds"]) == (len(rows), len(fraud))
        if not len(fraud) or not len(honest):
            assert row["auc"] is None and row["gini"] is None and row["ks"] is None
            continue
        auc = ((fraud[:, None] > honest).mean() + (fraud[:, None] >= honest).mean()) / 2
        ks = max((fraud >= t).mean() - (honest >= t).mean() for t in rows.probability)
        assert math.isclose(row["auc"], auc, abs_tol=1e-5) and math.isclose(row["gini"], 2 * auc - 1, abs_tol=1e-5) and math.isclose(row["ks"], ks, abs_tol=1e-5)


def test_backtest_without_earlier_frauds(spark):
    rows = [("2019-01-05T00:00:00Z", 5.0, 0), ("2019-02-05T00:00:00Z", 7.0, 1), ("2019-02-06T00:00:00Z", 5.0, 0)]
    df = spark.createDataFrame([(t, a, *"abcd", f) for t, a, f in rows],
                               "TransactionStartTime string, Amount double, ProductCategory string, ChannelId string, ProviderId string, PricingStrategy string, FraudResult long")
    assert [tuple(r)[1:] for r in backtest(monthly_counts(df)).collect()] == [(2, 1, None, None, None)]
    assert backtest(monthly_counts(df.limit(0))).count() == 0

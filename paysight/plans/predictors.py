"""Predictor screening jobs: weight of evidence, information value and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.operators import predictors
from paysight.operators.scorecard import PARTS, Scorecard, backtest, fit_scorecard, monthly_counts
from paysight.plans.features import write_table
from paysight.schema import INGESTED, TXN_ID
from paysight.sources.tables import read_payments, read_recent
from paysight.storage import new_output_dir


def woe_binning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of evidence of fraud in every bin of the candidate predictors."""
    return predictors.woe_binning(read_payments(spark, base_dir))


def information_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Information value per candidate predictor, strong ones selected."""
    return predictors.information_value(predictors.woe_binning(read_payments(spark, base_dir)))


def drift_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population stability of the candidate predictors from the labelled to the new period."""
    return predictors.population_stability(read_payments(spark, base_dir), read_recent(spark, base_dir))


def fraud_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the fraud scorecard on the labelled period and score every delivery of the new one.

    The scorecard (``bins``), the limits of the amount bins (``cuts``) and the intercept (``model``) are written for later scoring.
    """
    out = new_output_dir(spark, "fraud_scorecard")
    card = fit_scorecard(read_payments(spark, base_dir))
    write_table(spark.createDataFrame([(card.intercept, card.only)], "intercept double, only double"), f"{out}/model")
    stored = Scorecard(write_table(card.bins, f"{out}/bins"), write_table(card.cuts, f"{out}/cuts"), card.intercept, card.only)
    recent = read_recent(spark, base_dir).dropDuplicates([TXN_ID, INGESTED])
    return stored.score(recent).select(TXN_ID, INGESTED, *PARTS.values(), "intercept", "probability")


def fraud_scorecard_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test the fraud scorecard on each month of the labelled period, fitted on the months before it.

    The counts per month are written once, and every fit and test reads those.
    """
    counts = write_table(monthly_counts(read_payments(spark, base_dir)), f"{new_output_dir(spark, 'fraud_scorecard_backtest')}/counts")
    return backtest(counts)

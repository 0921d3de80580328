"""An interpretable fraud scorecard: logistic regression on weight-of-evidence values."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions.columns import nan_to_null, parse_instant, utc_date
from paysight.operators import predictors
from paysight.operators.risk_model import binary_metrics
from paysight.schema import AMOUNT, CATEGORY, CHANNEL, FRAUD, PRICING, PROVIDER, START_TIME
from paysight.storage import new_output_dir

#: Predictors with the names of their parts of a score.
PARTS = {AMOUNT: "amount_part", CATEGORY: "category_part", CHANNEL: "channel_part", PROVIDER: "provider_part", PRICING: "pricing_part"}
#: Weight of the squared coefficients, other than the intercept, in the loss.
RIDGE = 0.00005


def _with_bins(df: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``_bin_<predictor>`` for every predictor; ``cuts`` is one row."""
    amount = predictors.numeric_bin(nan_to_null(AMOUNT))["bin"]
    others = {c: F.coalesce(F.col(c).cast("string"), F.lit(predictors.MISSING_BIN)) for c in PARTS if c != AMOUNT}
    return df.crossJoin(F.broadcast(cuts)).select(*df.columns, *(c.alias(f"_bin_{name}") for name, c in {AMOUNT: amount, **others}.items()))


def _with_values(binned: DataFrame, bins: DataFrame, value: str, prefix: str) -> DataFrame:
    """Look up ``value`` of each predictor's bin; a bin that was never fitted gives 0."""
    for name in PARTS:
        own = bins.where(F.col("feature") == name).select(F.col("bin").alias(f"_bin_{name}"), F.col(value).alias(f"{prefix}{name}"))
        binned = binned.join(own, f"_bin_{name}", "left").fillna(0.0, [f"{prefix}{name}"])
    return binned


@dataclass
class Scorecard:
    """``bins`` has ``woe``, ``coefficient`` and ``contribution`` per feature and bin, ``cuts`` the limits of the amount bins.

    ``intercept`` is None if all training rows had one label; every score is then that label, ``only``.
    """

    bins: DataFrame
    cuts: DataFrame
    intercept: float | None
    only: float | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add each predictor's part of the log-odds, the intercept and the ``probability`` of fraud."""
        found = _with_values(_with_bins(df, self.cuts), self.bins, "contribution", "_part_")
        odds = sum((F.col(f"_part_{name}") for name in PARTS), F.lit(self.intercept or 0.0))
        probability = F.lit(self.only) if self.intercept is None else 1 / (1 + F.exp(-odds))
        return found.select(*df.columns, *(F.col(f"_part_{name}").alias(part) for name, part in PARTS.items()),
                            F.lit(self.intercept).cast("double").alias("intercept"), probability.cast("double").alias("probability"))


def fit_scorecard(df: DataFrame, weight: str | None = None) -> Scorecard:
    """Fit a scorecard on the rows of ``df`` with a fraud label, repeats included. A row counts ``weight`` times.

    Rows in the same five bins have equal inputs, so the regression runs over the combinations of bins with their
    counts. Only predictors with a strong information value take part.
    """
    out = new_output_dir(df.sparkSession, "fit_scorecard")

    def written(table: DataFrame, name: str) -> DataFrame:
        # Small tables that are read several times, each made with a pass over all rows.
        table.write.parquet(f"{out}/{name}")
        return df.sparkSession.read.parquet(f"{out}/{name}")

    labelled = df.where(F.col(FRAUD).isNotNull())
    cuts, woe = written(predictors.decile_cuts(labelled, weight=weight), "cuts"), written(predictors.woe_binning(labelled, weight=weight), "woe")
    selected = sorted(r["feature"] for r in predictors.information_value(woe).where("selected").collect())
    label = (F.col(FRAUD) == 1).cast("double").alias("label")
    combined = written(_with_bins(labelled, cuts).groupBy(label, *(f"_bin_{name}" for name in PARTS)).agg(
        (F.sum(weight) if weight else F.count("*")).cast("double").alias("n")), "combined")
    totals = {r["label"]: r["n"] for r in combined.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    coefficients, intercept, only = {}, None, next(iter(totals), None)
    if len(totals) == 2:
        intercept, only = math.log(totals[1.0] / totals[0.0]), None
        if selected:
            inputs = array_to_vector(F.array(*(F.col(f"_woe_{name}") for name in selected))).alias("features")
            training = _with_values(combined, woe, "woe", "_woe_").select("label", "n", inputs)
            model = LogisticRegression(weightCol="n", regParam=2 * RIDGE, standardization=False, maxIter=1000, tol=1e-12).fit(training)
            coefficients, intercept = dict(zip(selected, map(float, model.coefficients))), float(model.intercept)
    coefficient = F.lit(0.0)
    for name, b in coefficients.items():
        coefficient = F.when(F.col("feature") == name, b).otherwise(coefficient)
    bins = woe.select("feature", "bin", "lower", "upper", "woe", coefficient.alias("coefficient"), (coefficient * F.col("woe")).alias("contribution"))
    return Scorecard(bins, cuts, intercept, only)


def monthly_counts(df: DataFrame) -> DataFrame:
    """Labelled, timed transactions counted (``n``) per UTC month, predictor values and label.

    The counts of several months together fit the same scorecard as their rows, so a new month only adds its own.
    """
    month = F.trunc(utc_date(parse_instant(START_TIME)), "month").alias("month")
    others = [c for c in PARTS if c != AMOUNT]
    known = df.where(F.col(FRAUD).isNotNull()).select(month, nan_to_null(AMOUNT).alias(AMOUNT), *others, FRAUD)
    return known.where("month IS NOT NULL").groupBy("month", AMOUNT, *others, FRAUD).agg(F.count("*").alias("n"))


def backtest(counts: DataFrame) -> DataFrame:
    """How well a scorecard fitted on all earlier months ranks the transactions of each month but the first.

    ``counts`` is a stored result of ``monthly_counts``. Returns ``month``, ``transactions``, ``frauds``, ``auc``, ``gini``
    and ``ks``. The last three are null if the month or the months before it hold only one fraud label.
    """
    months = [r["month"] for r in counts.select("month").distinct().orderBy("month").collect()]
    tested = counts.sparkSession.createDataFrame([], "month date, transactions long, frauds long, auc double, gini double, ks double")
    for month in months[1:]:
        card = fit_scorecard(counts.where(F.col("month") < month), weight="n")
        scored = card.score(counts.where(F.col("month") == month)).select((F.col(FRAUD) == 1).cast("long").alias("fraud"), "probability", "n")
        metrics = binary_metrics(scored, "fraud", "probability", weight="n")
        totals = scored.agg(F.sum("n").alias("transactions"), F.sum(F.col("n") * F.col("fraud")).alias("frauds"))
        fitted = F.lit(card.intercept is not None)
        # Both sides are one row.
        tested = tested.unionByName(totals.join(F.broadcast(metrics)).select(
            F.lit(month).alias("month"), "transactions", "frauds", *(F.when(fitted, F.col(c)).alias(c) for c in ("auc", "gini", "ks"))))
    return tested

"""Supervised risk models on the model-ready customer table.

The proxy label ``is_high_risk`` is learned from the scaled customer features
with MLlib (logistic regression, gradient-boosted trees), evaluated with exact
rank metrics, calibrated with isotonic regression and turned into scorecard
points. Everything is expressed on DataFrames: the split ranks customers by a
seeded hash without a global sort, and the metrics reduce the scored rows to one
row per distinct score before any ordering is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions.stats import running_totals
from paysight.operators.preprocessing import quoted
from paysight.schema import CUSTOMER

LABEL = "is_high_risk"
SPLIT = "split"
PROBABILITY = "probability"
TEST_FRACTION = 0.2
SEED = 42
THRESHOLD = 0.5
# Scorecard scaling: 600 points at good:bad odds of 50:1, 20 more points per doubling of the odds.
SCORE_BASE, SCORE_BASE_ODDS, POINTS_TO_DOUBLE = 600.0, 50.0, 20.0
SCORE_MIN, SCORE_MAX = 300.0, 850.0


def stratified_split(labelled: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED,
                     key: str = CUSTOMER, label: str = LABEL) -> DataFrame:
    """``key, label, split``: exactly round(fraction * c) customers of each class
    of c customers (halves up) are ``test``, the rest ``train``.

    Customers are ordered within their class by a seeded hash of the key; the
    first ones are held out. The rank is a bucketed running count, so no task
    sorts a whole class.
    """
    rows = labelled.select(key, F.col(label).cast("int").alias(label)).where(F.col(label).isNotNull())
    hashed = rows.withColumn("_h", F.xxhash64(F.col(key), F.lit(seed))).withColumn("_one", F.lit(1))
    ranked = running_totals(hashed, ["_h", key], ["_one"], by=[label])
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    # One row per class.
    quota = sizes.select(label, F.floor(F.col("_c") * F.lit(fraction) + F.lit(0.5)).alias("_k"))
    with_quota = ranked.join(F.broadcast(quota), label)
    return with_quota.select(
        key, label, F.when(F.col("cum__one") <= F.col("_k"), "test").otherwise("train").alias(SPLIT)
    )


def assemble(wide: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector of the scaled feature columns."""
    # An array takes columns with any name, also one with dots. A missing value is NaN, as in a vector.
    values = F.array(*(F.coalesce(quoted(c).cast("double"), F.lit(float("nan"))) for c in columns))
    return wide.withColumn("features", array_to_vector(values))


def with_class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Weight each row by n / (2 n_class), so both classes weigh the same in total."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = counts.agg(F.sum("_nc").alias("_n"))
    classes = counts.crossJoin(total).select(label, (F.col("_n") / (2.0 * F.col("_nc"))).alias("weight"))
    # Two rows: one per class.
    return train.join(F.broadcast(classes), label)


def logistic_regression(reg_param: float = 0.1) -> LogisticRegression:
    """Ridge-penalised logistic regression.

    The high-risk class can be tiny (a handful of very busy customers), so the
    penalty keeps the weights spread over the correlated engagement features
    instead of fitting the few minority rows exactly.
    """
    return LogisticRegression(featuresCol="features", labelCol="_y", weightCol="weight",
                              probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred",
                              maxIter=200, regParam=reg_param)


def gradient_boosted_trees(seed: int = SEED) -> GBTClassifier:
    gbt = GBTClassifier(featuresCol="features", labelCol="_y", weightCol="weight",
                        predictionCol="_pred", maxIter=40, maxDepth=4, seed=seed)
    return gbt.setProbabilityCol("_prob").setRawPredictionCol("_raw")


def fit(estimator, train: DataFrame, label: str = LABEL):
    """Fit ``estimator`` on class-weighted training rows that carry ``features``."""
    rows = with_class_weights(train.where(F.col(label).isNotNull()), label)
    return estimator.fit(rows.withColumn("_y", F.col(label).cast("double")))


def score(model, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's probability of the positive class, without the vector columns."""
    out = model.transform(rows)
    return out.withColumn(PROBABILITY, vector_to_array("_prob")[1]).drop("_prob", "_raw", "_pred", "features")


def binary_metrics(scored: DataFrame, label: str = LABEL, prob: str = PROBABILITY,
                   threshold: float = THRESHOLD, weight: str | None = None) -> DataFrame:
    """One row: auc, gini, ks, pr_auc, f1, positives, negatives, computed exactly. A row counts ``weight`` times.

    Rows are first counted per distinct score; the running counts of rows
    scoring at least each score then give every metric, ties included.
    """
    y = F.col(label).cast("long")
    n = F.col(weight) if weight else F.lit(1)
    per_score = scored.where(y.isNotNull() & F.col(prob).isNotNull()).groupBy(F.col(prob).alias("_s")).agg(
        F.sum(y * n).alias("_pos"), F.sum((1 - y) * n).alias("_neg"),
    ).withColumn("_desc", -F.col("_s"))
    cum = running_totals(per_score, ["_desc"], ["_pos", "_neg"])
    totals = per_score.agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    # totals is one row.
    t = cum.crossJoin(F.broadcast(totals))
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    # Metrics that need both classes are NULL when one is absent.
    P = F.when(P > 0, P)
    N = F.when(N > 0, N)
    neg_below = F.col("N") - F.col("cum__neg")
    above = F.col("_s") >= F.lit(threshold)
    agg = t.groupBy("P", "N").agg(
        (F.sum(F.col("_pos") * (neg_below + 0.5 * F.col("_neg"))) / (P * N)).alias("auc"),
        F.max(F.col("cum__pos") / P - F.col("cum__neg") / N).alias("ks"),
        (F.sum(F.col("_pos") * F.col("cum__pos") / (F.col("cum__pos") + F.col("cum__neg"))) / P).alias("pr_auc"),
        F.coalesce(F.sum(F.when(above, F.col("_pos"))), F.lit(0)).alias("_tp"),
        F.coalesce(F.sum(F.when(above, F.col("_neg"))), F.lit(0)).alias("_fp"),
    )
    tp, fp = F.col("_tp"), F.col("_fp")
    fn = F.col("P") - tp
    f1 = F.when(tp > 0, 2.0 * tp / (2.0 * tp + fp + fn)).otherwise(F.lit(0.0))
    return agg.select(
        "auc", (2.0 * F.col("auc") - 1.0).alias("gini"), "ks", "pr_auc", f1.alias("f1"),
        F.col("P").cast("long").alias("positives"), F.col("N").cast("long").alias("negatives"),
    )


def isotonic_calibrator(rows: DataFrame, label: str = LABEL, prob: str = PROBABILITY):
    """Fit a non-decreasing map from probability to the label (isotonic least squares)."""
    iso = IsotonicRegression(featuresCol=prob, labelCol="_y", predictionCol="calibrated", isotonic=True)
    return iso.fit(rows.where(F.col(label).isNotNull()).withColumn("_y", F.col(label).cast("double")))


def scorecard_points(wide: DataFrame, model, columns: Sequence[str], features: Sequence[str],
                     keep: Sequence[str] = ()) -> DataFrame:
    """Scorecard points of a fitted logistic regression, one row per (customer, component).

    score = base - factor * logit(p), with factor = points-to-double / ln 2,
    clipped to [300, 850]. Component ``base`` is the offset less the
    intercept's share; every feature adds -factor * coefficient * value, so the
    components sum to the unclipped score.
    """
    factor = POINTS_TO_DOUBLE / math.log(2.0)
    offset = SCORE_BASE - factor * math.log(SCORE_BASE_ODDS)
    coefs = [float(c) for c in model.coefficients.toArray()]
    base = offset - factor * float(model.intercept)
    parts = [F.struct(F.lit("base").alias("component"), F.lit(base).alias("points"))]
    for name, col, w in zip(features, columns, coefs):
        x = F.col("`" + col.replace("`", "``") + "`").cast("double")
        parts.append(F.struct(F.lit(name).alias("component"), (F.lit(-factor * w) * x).alias("points")))
    total = parts[0]["points"]
    for p in parts[1:]:
        total = total + p["points"]
    clipped = F.least(F.greatest(total, F.lit(SCORE_MIN)), F.lit(SCORE_MAX))
    per_customer = wide.select(CUSTOMER, *keep, clipped.alias("score"), F.array(*parts).alias("_parts"))
    return per_customer.select(CUSTOMER, *keep, "score", F.explode("_parts").alias("_p")).select(
        CUSTOMER, *keep, "score", "_p.component", "_p.points"
    )

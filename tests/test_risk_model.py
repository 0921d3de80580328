"""Risk-model operators against brute-force computations on small inputs built here."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from paysight.functions.stats import exact_quantiles
from paysight.operators import risk_model as rm


def brute_metrics(rows, threshold=0.5):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    pairs = [1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)]
    auc = sum(pairs) / len(pairs)
    ks = max(sum(p >= t for p in pos) / len(pos) - sum(n >= t for n in neg) / len(neg)
             for t, _ in rows)
    ap = sum(sum(y for q, y in rows if q >= p) / sum(1 for q, _ in rows if q >= p) for p in pos) / len(pos)
    tp = sum(p >= threshold for p in pos)
    fp = sum(n >= threshold for n in neg)
    fn = len(pos) - tp
    f1 = 2 * tp / (2 * tp + fp + fn) if tp else 0.0
    return auc, ks, ap, f1, len(pos), len(neg)


def scored_frame(spark, rows):
    return spark.createDataFrame([(f"C{i}", p, y) for i, (p, y) in enumerate(rows)],
                                 "CustomerId string, probability double, is_high_risk int")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_binary_metrics_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Scores rounded to one decimal so that many rows tie.
    rows = [(round(rnd.random(), 1), int(rnd.random() < 0.3)) for _ in range(300)]
    got = rm.binary_metrics(scored_frame(spark, rows)).first()
    auc, ks, ap, f1, npos, nneg = brute_metrics(rows)
    assert got.auc == pytest.approx(auc)
    assert got.gini == pytest.approx(2 * auc - 1)
    assert got.ks == pytest.approx(ks)
    assert got.pr_auc == pytest.approx(ap)
    assert got.f1 == pytest.approx(f1)
    assert (got.positives, got.negatives) == (npos, nneg)


def test_metrics_with_one_class_are_null(spark):
    got = rm.binary_metrics(scored_frame(spark, [(0.2, 1), (0.9, 1)])).first()
    assert got.auc is None and got.ks is None
    assert got.negatives == 0 and got.positives == 2


@pytest.mark.parametrize("sizes", [(1, 1), (5, 2000), (12, 7), (3, 0)])
def test_stratified_split_holds_out_exact_share(spark, sizes):
    rows = [(f"P{i}", 1) for i in range(sizes[0])] + [(f"N{i}", 0) for i in range(sizes[1])]
    # A customer without a label is left out.
    rows.append(("X", None))
    df = spark.createDataFrame(rows, "CustomerId string, is_high_risk int")
    split = rm.stratified_split(df)
    got = {(r.is_high_risk, r.split): r["count"] for r in split.groupBy("is_high_risk", "split").count().collect()}
    for label, c in ((1, sizes[0]), (0, sizes[1])):
        want_test = int(c * 0.2 + 0.5)
        assert got.get((label, "test"), 0) == want_test
        assert got.get((label, "train"), 0) == c - want_test
    assert split.count() == sum(sizes)
    again = {r.CustomerId: r.split for r in rm.stratified_split(df).collect()}
    assert again == {r.CustomerId: r.split for r in split.collect()}


def brute_isotonic(points):
    """Pool adjacent violators over distinct x, tied x pooled first."""
    xs = sorted({x for x, _ in points})
    blocks = [[sum(y for x2, y in points if x2 == x), sum(1 for x2, _ in points if x2 == x), [x]] for x in xs]
    i = 0
    while i < len(blocks) - 1:
        if blocks[i][0] / blocks[i][1] > blocks[i + 1][0] / blocks[i + 1][1]:
            a, b = blocks[i], blocks.pop(i + 1)
            blocks[i] = [a[0] + b[0], a[1] + b[1], a[2] + b[2]]
            i = max(i - 1, 0)
        else:
            i += 1
    return {x: b[0] / b[1] for b in blocks for x in b[2]}


def test_isotonic_calibration_is_least_squares_and_monotone(spark):
    rnd = random.Random(7)
    rows = [(round(rnd.random(), 2), int(rnd.random() < 0.4)) for _ in range(200)]
    df = scored_frame(spark, rows)
    out = rm.isotonic_calibrator(df).transform(df).collect()
    want = brute_isotonic(rows)
    for r in out:
        assert r.calibrated == pytest.approx(want[r.probability])
    cal = sorted((r.probability, r.calibrated) for r in out)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(cal, cal[1:]))
    assert sum(r.calibrated for r in out) / len(out) == pytest.approx(sum(y for _, y in rows) / len(rows))


def test_exact_quantiles_interpolate_linearly(spark):
    vals = [1.0, 2.0, 3.0, 10.0, None, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = exact_quantiles(df, "x", {"q1": 0.25, "med": 0.5, "q9": 0.9}, buckets=3).first()
    s = sorted(v for v in vals if v is not None)

    def interp(p):
        k = (len(s) - 1) * p
        lo, hi = int(k), min(int(k) + 1, len(s) - 1)
        return s[lo] + (s[hi] - s[lo]) * (k - lo)

    assert got.med == pytest.approx(interp(0.5))
    assert got.q1 == pytest.approx(interp(0.25))
    assert got.q9 == pytest.approx(interp(0.9))
    assert got.n == 5


def test_scorecard_components_sum_to_score(spark):
    from pyspark.ml.classification import LogisticRegression

    rnd = random.Random(3)
    rows = [(f"C{i}", rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(200)]
    df = spark.createDataFrame(rows, "CustomerId string, a double, b double").withColumn(
        "is_high_risk", (F.col("a") + 0.5 * F.col("b") > 0).cast("int"))
    assembled = rm.assemble(df, ["a", "b"])
    model = LogisticRegression(featuresCol="features", labelCol="is_high_risk").fit(
        assembled.withColumn("is_high_risk", F.col("is_high_risk").cast("double")))
    points = rm.scorecard_points(df, model, ["a", "b"], ["a", "b"])
    per = points.groupBy("CustomerId", "score").agg(F.sum("points").alias("total")).collect()
    for r in per:
        assert 300.0 <= r.score <= 850.0
        assert r.score == pytest.approx(min(max(r.total, 300.0), 850.0))

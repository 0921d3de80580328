"""Proxy high-risk label: cluster customers on scaled RFM and flag the least engaged cluster.

Fitting z-scores recency, frequency and monetary value (population deviation,
scale 1 for a constant column), runs K-Means from several seeds on a small
weighted sample, refines the results over all customers with exact Lloyd steps,
so that every centroid is the mean of its members, and keeps the cheapest. Clusters are renumbered by ascending
(frequency, monetary, recency) centroid, so numbering does not depend on the
seed. Each cluster gets ``risk_score`` = average rank of its mean frequency +
average rank of its mean monetary value (unscaled); the lowest score is high
risk, ties going to the lower mean frequency. Recency is not scored.

The fitted model is k centroids, three means, three scales and one cluster id:
model-sized values only reach the driver. Applying it is a projection with no
shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.schema import CUSTOMER

#: Customers, on average, in the sample that K-Means starts from.
SAMPLE_CUSTOMERS = 20_000
#: Different results that are refined over the whole sample, and then over all customers, cheapest first.
REFINED_ON_SAMPLE, REFINED_STARTS = 10, 3

RFM = ["recency", "frequency", "monetary"]


def _z(c: str, mean: float, scale: float) -> Column:
    return (F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)


def nearest_centroid(zcols: list[Column], centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid by Euclidean distance, lowest index on a tie."""
    cands = []
    for i, cen in enumerate(centroids):
        d2 = None
        for z, c in zip(zcols, cen):
            term = (z - F.lit(float(c))) * (z - F.lit(float(c)))
            d2 = term if d2 is None else d2 + term
        cands.append(F.struct(d2.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*cands))["i"].cast("int")


def average_ranks(values: list[float]) -> list[float]:
    """Ascending ranks from 1 where tied values share the mean of their positions."""
    order = sorted(range(len(values)), key=lambda i: values[i])
    ranks = [0.0] * len(values)
    pos = 0
    while pos < len(order):
        end = pos
        while end + 1 < len(order) and values[order[end + 1]] == values[order[pos]]:
            end += 1
        shared = (pos + end) / 2.0 + 1.0
        for j in range(pos, end + 1):
            ranks[order[j]] = shared
        pos = end + 1
    return ranks


def squared_distance(zcols: list[Column], centroids: list[list[float]]) -> Column:
    """Squared Euclidean distance to the nearest centroid."""
    return F.array_min(F.array(*(
        sum(((z - F.lit(float(c))) * (z - F.lit(float(c))) for z, c in zip(zcols, cen)), F.lit(0.0)) for cen in centroids)))


@dataclass
class RiskLabelModel:
    """A fitted labeller: scaling of the RFM columns, centroids in scaled space
    and the high-risk cluster."""

    means: list[float]
    scales: list[float]
    centroids: list[list[float]]
    high_risk_cluster: int
    profile: list[dict] = field(default_factory=list)

    def scaled(self) -> list[Column]:
        return [_z(c, m, s) for c, m, s in zip(RFM, self.means, self.scales)]

    def label_column(self) -> Column:
        """``is_high_risk`` as a column: NULL where an RFM value is missing."""
        complete = F.col("recency").isNotNull() & F.col("frequency").isNotNull() & F.col("monetary").isNotNull()
        cluster = nearest_centroid(self.scaled(), self.centroids)
        return F.when(complete, (cluster == F.lit(self.high_risk_cluster)).cast("int"))

    def transform(self, rfm: DataFrame) -> DataFrame:
        """Append ``cluster`` and ``is_high_risk`` to customers that have all three
        RFM values; others are left out."""
        present = rfm.where(F.col("recency").isNotNull() & F.col("frequency").isNotNull()
                            & F.col("monetary").isNotNull())
        cluster = nearest_centroid(self.scaled(), self.centroids)
        return present.withColumn("cluster", cluster).withColumn(
            "is_high_risk", (F.col("cluster") == F.lit(self.high_risk_cluster)).cast("int")
        )

    def to_json(self) -> str:
        return json.dumps({
            "means": self.means, "scales": self.scales, "centroids": self.centroids,
            "high_risk_cluster": self.high_risk_cluster, "profile": self.profile,
        })

    @classmethod
    def from_json(cls, text: str) -> "RiskLabelModel":
        d = json.loads(text)
        return cls(d["means"], d["scales"], d["centroids"], d["high_risk_cluster"], d.get("profile", []))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskLabelModel":
        return cls.from_json(spark.read.json(path).first()["model"])

    def profile_table(self, spark: SparkSession) -> DataFrame:
        """One row per cluster: centroid, size, mean frequency and monetary value,
        risk score and high-risk flag."""
        rows = [
            (p["cluster"], *[float(x) for x in self.centroids[p["cluster"]]], int(p["customers"]),
             float(p["mean_frequency"]), float(p["mean_monetary"]), float(p["risk_score"]),
             int(p["cluster"] == self.high_risk_cluster))
            for p in self.profile
        ]
        return spark.createDataFrame(
            rows,
            "cluster int, recency_z double, frequency_z double, monetary_z double, customers bigint, "
            "mean_frequency double, mean_monetary double, risk_score double, is_high_risk int",
        )


def rfm_scaling(rfm: DataFrame) -> tuple[list[float], list[float]]:
    """Mean and population deviation of each RFM column (scale 1 when constant)."""
    row = rfm.agg(*[F.avg(c).alias(f"m_{c}") for c in RFM],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in RFM]).first()
    means = [float(row[f"m_{c}"]) for c in RFM]
    scales = []
    for c in RFM:
        s = row[f"s_{c}"]
        scales.append(float(s) if s is not None and s > 0 else 1.0)
    return means, scales


def first_centroids(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Points to start K-Means from.

    Even seeds take far-apart points (k-means++), odd ones any points, as either way can miss the best clustering on
    its own.
    """
    draw = np.random.default_rng(seed)
    centroids = points[draw.choice(len(points), k if seed % 2 else 1, replace=False, p=weights / weights.sum())]
    while len(centroids) < k:
        cost = weights * ((points[:, None] - centroids) ** 2).sum(-1).min(1)
        if not cost.any():
            break
        centroids = np.vstack([centroids, points[draw.choice(len(points), p=cost / cost.sum())]])
    return centroids


def local_clustering(points: np.ndarray, weights: np.ndarray, centroids: np.ndarray, max_iter: int = 300) -> tuple[float, list[list[float]]]:
    """Cost and centroids after Lloyd steps over weighted points."""
    for _ in range(max_iter):
        distances = ((points[:, None] - centroids) ** 2).sum(-1)
        nearest = distances.argmin(1)
        members = [nearest == c for c in range(len(centroids))]
        moved = np.array([weights[m] @ points[m] / weights[m].sum() if m.any() else c for m, c in zip(members, centroids)])
        if np.allclose(moved, centroids, rtol=0, atol=1e-9):
            break
        centroids = moved
    return float(weights @ distances.min(1)), sorted(centroids.tolist())


def cheapest(found: list[tuple[float, list[list[float]]]], most: int) -> list[list[list[float]]]:
    """Centroids of the cheapest results, nearly equal ones once."""
    return list({tuple(round(x, 4) for c in centroids for x in c): centroids for _, centroids in sorted(found)}.values())[:most]


class RiskLabeller:
    """Fits a :class:`RiskLabelModel` on a customer table with RFM columns.

    ``restarts`` K-Means runs (seeds ``seed``, ``seed + 1``, ...) on a sample give the starts. The cheapest distinct results are
    refined by Lloyd steps over all customers until none changes cluster, and the cheapest one stays. There are fewer
    than ``k`` clusters only if there are fewer distinct RFM points.
    """

    def __init__(self, k: int = 3, restarts: int = 100, seed: int = 42):
        self.k, self.restarts, self.seed = k, restarts, seed

    def fit(self, rfm: DataFrame) -> RiskLabelModel:
        present = rfm.where(F.col("recency").isNotNull()).select(CUSTOMER, *RFM)
        points = present.select(*RFM).distinct().limit(self.k).count()
        if points == 0:
            return RiskLabelModel([0.0] * len(RFM), [1.0] * len(RFM), [[0.0] * len(RFM)], 0)
        means, scales = rfm_scaling(present)
        zs = [_z(c, m, s).alias(f"z_{c}") for c, m, s in zip(RFM, means, scales)]
        scaled = present.select(CUSTOMER, *RFM, *zs).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            starts = self._starts(scaled, points) if points > 1 else [[[0.0] * len(RFM)]]
            return self._label(scaled, means, scales, self._settled(scaled, starts))
        finally:
            scaled.unpersist()

    def _starts(self, scaled: DataFrame, k: int) -> list[list[list[float]]]:
        """Centroids of the cheapest runs on the sample, equal results once.

        Half of the sample is drawn evenly and half by squared distance from the mean, so that the few busiest customers, who
        can make up a cluster of their own, are in it at any scale. Weights undo the uneven draw. The draw hashes
        customer ids, so it doesn't depend on partitions.
        """
        zcols = [F.col(f"z_{c}") for c in RFM]
        far = sum((z * z for z in zcols), F.lit(0.0))
        n, spread = scaled.agg(F.count("*"), F.sum(far)).first()
        chance = F.lit(1.0) if n <= SAMPLE_CUSTOMERS else F.least(F.lit(1.0), SAMPLE_CUSTOMERS / 2 * (1 / F.lit(float(n)) + far / F.lit(spread)))
        even = (F.xxhash64(F.lit(self.seed), CUSTOMER) / F.lit(2.0 ** 64)) + 0.5
        drawn = scaled.select(CUSTOMER, *zcols, (1 / chance).alias("weight")).where(even < 1 / F.col("weight")).toPandas().sort_values(CUSTOMER)
        points, weights = drawn[[f"z_{c}" for c in RFM]].to_numpy(), drawn["weight"].to_numpy()
        some, of_some = (points[::4], weights[::4]) if len(points) > SAMPLE_CUSTOMERS / 4 else (points, weights)
        found = [local_clustering(some, of_some, first_centroids(some, of_some, k, self.seed + i)) for i in range(self.restarts)]
        found = [local_clustering(points, weights, np.array(c)) for c in cheapest(found, REFINED_ON_SAMPLE)]
        return cheapest(found, REFINED_STARTS)

    def _settled(self, scaled: DataFrame, starts: list[list[list[float]]]) -> list[list[float]]:
        """The cheapest of ``starts`` after Lloyd steps; one pass moves all starts that haven't settled.

        A start has settled when the checksum of all customers' clusters has occurred before.
        """
        zcols = [F.col(f"z_{c}") for c in RFM]
        done: list[tuple[float, list[list[float]]]] = []
        moving = {i: (centroids, set()) for i, centroids in enumerate(starts)}
        while moving:
            placed = F.explode(F.array(*(
                F.struct(F.lit(i).alias("start"), nearest_centroid(zcols, centroids).alias("c"),
                         squared_distance(zcols, centroids).alias("d")) for i, (centroids, _) in moving.items()))).alias("p")
            rows = scaled.select(CUSTOMER, *zcols, placed).groupBy("p.start", "p.c").agg(
                *(F.avg(z).alias(f"a{j}") for j, z in enumerate(zcols)), F.sum("p.d").alias("cost"),
                F.sum(F.xxhash64(CUSTOMER, "p.c").cast("decimal(38,0)")).alias("members")).collect()
            for i, (_, seen) in list(moving.items()):
                # Clusters that lost every member have no row and are dropped.
                own = sorted((r for r in rows if r["start"] == i), key=lambda r: r["c"])
                centroids = [[float(r[f"a{j}"]) for j in range(len(RFM))] for r in own]
                members = tuple(r["members"] for r in own)
                if members in seen:
                    done.append((sum(r["cost"] for r in own), centroids))
                    del moving[i]
                else:
                    moving[i] = (centroids, seen | {members})
        return min(done)[1]

    def _label(self, scaled: DataFrame, means, scales, centroids) -> RiskLabelModel:
        # Renumber by ascending (frequency, monetary, recency) centroid.
        centroids = sorted(centroids, key=lambda c: (c[1], c[2], c[0]))
        zcols = [F.col(f"z_{c}") for c in RFM]
        stats = (
            scaled.select(nearest_centroid(zcols, centroids).alias("cluster"), "frequency", "monetary")
            .groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("frequency").alias("mean_frequency"),
                 F.avg("monetary").alias("mean_monetary"))
            .orderBy("cluster")
            .collect()
        )
        freq = [float(r["mean_frequency"]) for r in stats]
        mon = [float(r["mean_monetary"]) for r in stats]
        score = [a + b for a, b in zip(average_ranks(freq), average_ranks(mon))]
        best = min(range(len(stats)), key=lambda i: (score[i], freq[i], stats[i]["cluster"]))
        profile = [
            {"cluster": int(r["cluster"]), "customers": int(r["customers"]), "mean_frequency": freq[i],
             "mean_monetary": mon[i], "risk_score": score[i]}
            for i, r in enumerate(stats)
        ]
        return RiskLabelModel(means, scales, centroids, int(stats[best]["cluster"]), profile)


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Customers per ``is_high_risk`` value and their percentage of all labelled customers."""
    counts = labelled.where(F.col("is_high_risk").isNotNull()).groupBy("is_high_risk").agg(
        F.count(F.lit(1)).alias("customers")
    )
    total = counts.agg(F.sum("customers").alias("_t"))
    # total is one row.
    return counts.crossJoin(F.broadcast(total)).select(
        "is_high_risk", "customers", (F.lit(100.0) * F.col("customers") / F.col("_t")).alias("percent")
    )


def survival_curves(followed: DataFrame, days: int) -> DataFrame:
    """How long customers stay active after they were labelled: a Kaplan-Meier curve per ``is_high_risk``.

    ``followed`` has one row per customer: ``is_high_risk``, the ``last_day`` of activity (from 0) and whether the customer
    ``went_quiet`` on it. The others were still active when last seen, so they only count until that day.
    """
    ends = followed.groupBy("is_high_risk", "last_day").agg(F.count("*").alias("customers"), F.count_if("went_quiet").alias("went_quiet"))
    calendar = ends.select("is_high_risk").distinct().select("is_high_risk", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day"))
    # One row per label and day from here on.
    per_day = calendar.join(ends.withColumnRenamed("last_day", "day"), ["is_high_risk", "day"], "left").fillna(0, ["customers", "went_quiet"])
    onward = Window.partitionBy("is_high_risk").orderBy("day")
    at_risk = F.sum("customers").over(onward.rowsBetween(0, Window.unboundedFollowing))
    stayed = F.when(F.col("at_risk") > 0, 1 - F.col("went_quiet") / F.col("at_risk")).otherwise(1.0)
    return per_day.withColumn("at_risk", at_risk).select(
        "is_high_risk", "day", "at_risk", "went_quiet", (100 * F.product(stayed).over(onward.rowsBetween(Window.unboundedPreceding, 0))).alias("active_percent"))


def label_fairness(labelled: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How often the customers of each group are marked high risk, and that share relative to all customers.

    ``labelled`` has ``is_high_risk`` and the group of each customer in every one of ``attributes``; null is the group
    ``missing``. ``relative_risk`` is null if nobody is high risk.
    """
    groups = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.coalesce(F.col(a), F.lit("missing")).alias("group_value")) for a in attributes)))
    counts = labelled.select("is_high_risk", groups.alias("g")).groupBy("g.attribute", "g.group_value").agg(
        F.count("*").alias("customers"), F.sum("is_high_risk").cast("long").alias("high_risk"))
    every = Window.partitionBy("attribute")  # one row per group
    share, overall = F.col("high_risk") / F.col("customers"), F.sum("high_risk").over(every) / F.sum("customers").over(every)
    return counts.select("*", (100 * share).alias("high_risk_percent"), F.when(overall > 0, share / overall).alias("relative_risk"))

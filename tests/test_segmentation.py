"""The risk labeller against a brute-force search, and with few customers."""

import os

import numpy as np
import pytest

from paysight.operators.segmentation import RFM, RiskLabeller
from paysight.plans.segmentation import risk_label_fit


def cheapest_clustering(points, k, starts=300, seed=1):
    """Lowest cost of many Lloyd runs from random points."""
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(starts):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(200):
            distances = ((points[:, None] - centroids) ** 2).sum(-1)
            nearest = distances.argmin(1)
            moved = np.array([points[nearest == c].mean(0) if (nearest == c).any() else centroids[c] for c in range(k)])
            if np.allclose(moved, centroids, atol=1e-10):
                break
            centroids = moved
        best = min(best, distances.min(1).sum())
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_cost_is_near_the_best_clustering(spark, data_root, folder):
    rows = risk_label_fit(spark, os.path.join(data_root, folder)).toPandas()
    points = rows[RFM].to_numpy(dtype=float)
    deviation = points.std(0)
    z = (points - points.mean(0)) / np.where(deviation > 0, deviation, 1)
    cost = sum(((z[rows.cluster == c] - z[rows.cluster == c].mean(0)) ** 2).sum() for c in rows.cluster.unique())
    assert cost <= 1.01 * cheapest_clustering(z, 3)


@pytest.mark.parametrize("points,clusters", [([], 0), ([(1, 1, 5.0)], 1), ([(1, 1, 5.0), (9, 3, 7.0)], 2), ([(1, 1, 5.0)] * 4, 1)])
def test_few_customers_form_fewer_clusters(spark, points, clusters):
    rfm = spark.createDataFrame([(f"C{i}", *p) for i, p in enumerate(points)], "CustomerId string, recency long, frequency long, monetary double")
    model = RiskLabeller(restarts=2).fit(rfm)
    labelled = model.transform(rfm).toPandas()
    assert len(labelled) == len(points) and labelled.cluster.nunique() == clusters
    assert model.profile_table(spark).count() == clusters

"""Customer segments: cost against other k-means runs, stable numbering and few profiles."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from telmart import jobs
from telmart.operators import segments
from telmart.operators.segments import FEATURES, customer_segments, profile_features


def _cost(x: np.ndarray, segment: np.ndarray) -> float:
    return sum(((x[segment == s] - x[segment == s].mean(0)) ** 2).sum() for s in np.unique(segment))


def _plain_kmeans(x: np.ndarray, seed: int) -> float:
    centres = x[np.random.default_rng(seed).choice(len(x), 6, replace=False)]
    for _ in range(200):
        near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([x[near == k].mean(0) if (near == k).any() else centres[k] for k in range(6)])
    return _cost(x, near)


def check_compact_and_repeatable(profile):
    got = {r.customer_id: r.segment for r in customer_segments(profile).collect()}
    assert got == {r.customer_id: r.segment for r in customer_segments(profile).collect()}
    rows = profile_features(profile).collect()
    x, segment = np.array([[r[c] for c in FEATURES] for r in rows]), np.array([got[r.customer_id] for r in rows])
    assert _cost(x, segment) <= 1.1 * min(_plain_kmeans(x, seed) for seed in range(10))
    means = np.array([x[segment == s].mean(0) for s in range(1, 7)])
    assert (((x[:, None] - means) ** 2).sum(2).argmin(1) + 1 == segment).mean() >= 0.99
    paid = [np.mean([r.paid for r in rows if got[r.customer_id] == s]) for s in range(1, 7)]
    assert paid == sorted(paid, reverse=True)


def test_segments_are_compact_and_repeatable(spark, data_root):
    check_compact_and_repeatable(jobs.customer_profile(spark, f"{data_root}/sf0.01").cache())


def test_runs_over_many_customers_read_them_summed_up(spark, data_root, monkeypatch):
    fitted = []
    monkeypatch.setattr(segments, "MOST_POINTS", 100)
    monkeypatch.setattr(segments, "KMeans", lambda **settings: fitted.append(Recorded(**settings)) or fitted[-1])
    profile = jobs.customer_profile(spark, f"{data_root}/sf0.01").cache()
    check_compact_and_repeatable(profile)
    assert all(run.weight == profile.count() and run.points < profile.count() for run in fitted)


class Recorded(KMeans):
    """K-means that remembers how many points it read and what they weigh."""

    def fit(self, vectors):
        self.points, self.weight = vectors.agg(F.count("*"), F.sum("weight")).first()
        return super().fit(vectors)


def test_few_profiles_are_segments_of_their_own(spark):
    schema = "customer_id long, total_paid decimal(38,2), avg_monthly_usage_gb double, support_tickets long, days_as_customer int"
    profile = spark.createDataFrame([(1, None, None, 0, 5), (2, None, 0.0, 0, 5), (3, None, 7.0, 0, 5)], schema)
    got = {r.customer_id: r.segment for r in customer_segments(profile).collect()}
    assert got[1] == got[2] != got[3] and set(got.values()) == {1, 2}
    assert customer_segments(profile.filter("false")).count() == 0

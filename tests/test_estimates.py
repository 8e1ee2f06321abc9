"""Approximations, the plan-mix chain and the scoring models against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from telmart import jobs
from telmart.operators.markov import stationary_solver

from tests.helpers import duck

EXACT_RECIPIENTS = """
SELECT campaign_id, date_trunc('month', strptime(cast(date_id AS varchar), '%Y%m%d'))::date AS month,
       count(DISTINCT customer_id) AS n
FROM fact_campaign_dispatch GROUP BY 1, 2
"""

USAGE_BY_CATEGORY = """
SELECT p.category, u.data_usage_gb
FROM (SELECT DISTINCT usage_id, product_id, data_usage_gb FROM fact_usage) u
JOIN dim_product p ON u.product_id = p.product_id
"""

TRANSITIONS = """
WITH m AS (
  SELECT CASE WHEN movement_type = 'New Customer' THEN -1 ELSE previous_product_id END AS src,
         CASE WHEN movement_type = 'Cancellation' THEN -1 ELSE new_product_id END AS dst
  FROM fact_movement
  WHERE customer_id IS NOT NULL
    AND movement_type IN ('New Customer', 'Cancellation', 'Upgrade', 'Downgrade', 'Plan Migration')
)
SELECT src, dst, count(*) AS n FROM m
WHERE (src = -1 OR src IN (SELECT product_id FROM dim_product))
  AND (dst = -1 OR dst IN (SELECT product_id FROM dim_product))
GROUP BY 1, 2
"""


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_distinct_recipients_within_five_percent(spark, data_root, sample):
    data_dir = f"{data_root}/{sample}"
    exact = {(c, m): n for c, m, n in duck(data_dir).execute(EXACT_RECIPIENTS).fetchall()}
    got = {(r.campaign_id, r.month): r.recipients_estimate
           for r in jobs.approx_distinct_recipients(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_usage_quantiles_within_rank_tolerance(spark, data_root, sample):
    data_dir = f"{data_root}/{sample}"
    values: dict[str, list[float]] = {}
    for cat, gb in duck(data_dir).execute(USAGE_BY_CATEGORY).fetchall():
        values.setdefault(cat, []).append(gb)
    got = {r.product_category: r for r in jobs.approx_usage_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= v <= vals[hi - 1], (cat, q)
    assert (got["TV"].p50, got["TV"].p90, got["TV"].p99) == (0.0, 0.0, 0.0)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_plan_mix_is_stationary(spark, data_root, sample):
    data_dir = f"{data_root}/{sample}"
    counts = duck(data_dir).execute(TRANSITIONS).fetchall()
    states = sorted({s for s, _, _ in counts})
    pos = {s: i for i, s in enumerate(states)}
    p = np.zeros((len(states), len(states)))
    for s, d, n in counts:
        if d in pos:
            p[pos[s], pos[d]] += n
    p = p / p.sum(axis=1, keepdims=True)
    got = {(-1 if r.product_id is None else r.product_id): r.share
           for r in jobs.plan_mix_steady_state(spark, data_dir).collect()}
    assert sorted(got) == states
    share = np.array([got[s] for s in states])
    assert abs(share.sum() - 1) < 1e-9 and (share >= 0).all()
    assert np.abs(share @ p - share).max() < 1e-9


def test_solver_handles_a_periodic_chain():
    import pandas as pd
    # Two states that swap every step never settle; the stationary vector is (0.5, 0.5).
    counts = pd.DataFrame({"src": [1, 2], "dst": [2, 1], "n": [3, 3]})
    out = stationary_solver()(counts)
    assert np.allclose(out["share"].to_numpy(), [0.5, 0.5])


def _auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(df)


def test_churn_model_generalises_and_is_repeatable(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores = jobs.churn_prediction(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/dim_customer.parquet").select(
        "customer_id", (F.col("cancellation_date").isNotNull()
                        & (F.col("cancellation_date") <= F.lit("2026-07-01"))).cast("double").alias("y"))
    joined = scores.join(labels, "customer_id")
    held = joined.filter(F.col("customer_id") % 5 == 0)
    threshold = 0.62 if held.count() >= 2000 else 0.58
    assert _auc(held, "churn_probability", "y") >= threshold
    assert scores.count() == labels.count()
    assert scores.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    again = {r.customer_id: r.churn_probability for r in jobs.churn_prediction(spark, data_dir).collect()}
    first = {r.customer_id: r.churn_probability for r in scores.collect()}
    assert first == again


def test_late_payment_model_generalises(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores = jobs.late_payment_prediction(spark, data_dir)
    current = jobs.current_invoices(spark, data_dir).select(
        "invoice_id", (F.lower(F.trim("invoice_status")) != "paid").cast("double").alias("y"))
    held = scores.join(current, "invoice_id").filter(F.col("invoice_id") % 5 == 0)
    threshold = 0.62 if held.count() >= 2000 else 0.58
    assert _auc(held, "unpaid_probability", "y") >= threshold
    assert scores.groupBy("invoice_id").count().filter("count > 1").count() == 0

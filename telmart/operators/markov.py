"""Long-run plan mix implied by observed plan-change frequencies.

Plan changes are read as transitions of a Markov chain whose states are the
catalog's plans plus "no plan": a new customer moves from no plan to a plan,
a cancellation from a plan to no plan, and upgrades, downgrades and
migrations between plans.  The transition counts are a grouped aggregate
over the whole movement table (partial aggregation on every task).  The
resulting matrix has at most (catalog size + 1)^2 cells, a bound fixed by
the plan catalog rather than by the data, so its stationary distribution is
solved in one grouped pandas task with numpy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.operators.joins import sized_broadcast

# Sentinel standing for "no plan" inside the solver (product ids are positive).
NO_PLAN = -1

STEADY_STATE_SCHEMA = "product_id long, share double"


def transition_counts(fact_movement: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Counts of (from_state, to_state) transitions; NULL product stands for no plan."""
    plans = sized_broadcast(dim_product.select(F.col("product_id").alias("__pid")).distinct())
    m = fact_movement.filter(F.col("customer_id").isNotNull())
    t = F.col("movement_type")
    src = (F.when(t == "New Customer", F.lit(None))
           .when(t.isin("Cancellation", "Upgrade", "Downgrade", "Plan Migration"),
                 F.col("previous_product_id")))
    dst = (F.when(t == "Cancellation", F.lit(None))
           .when(t.isin("New Customer", "Upgrade", "Downgrade", "Plan Migration"),
                 F.col("new_product_id")))
    needs_src = t.isin("Cancellation", "Upgrade", "Downgrade", "Plan Migration")
    needs_dst = t.isin("New Customer", "Upgrade", "Downgrade", "Plan Migration")
    moves = (m.select(t.alias("movement_type"), src.cast("long").alias("src"),
                      dst.cast("long").alias("dst"), needs_src.alias("needs_src"),
                      needs_dst.alias("needs_dst"))
             .filter(F.col("movement_type").isin("New Customer", "Cancellation", "Upgrade",
                                                 "Downgrade", "Plan Migration")))
    src_ok = plans.select(F.col("__pid").alias("__src_ok"))
    dst_ok = plans.select(F.col("__pid").alias("__dst_ok"))
    moves = (moves.join(src_ok, moves["src"] == src_ok["__src_ok"], "left")
             .join(dst_ok, moves["dst"] == dst_ok["__dst_ok"], "left"))
    valid = ((~F.col("needs_src") | F.col("__src_ok").isNotNull())
             & (~F.col("needs_dst") | F.col("__dst_ok").isNotNull()))
    return (moves.filter(valid)
            .groupBy(F.coalesce("src", F.lit(NO_PLAN)).alias("src"),
                     F.coalesce("dst", F.lit(NO_PLAN)).alias("dst"))
            .agg(F.count(F.lit(1)).alias("n")))


def stationary_solver(tol: float = 1e-13, max_iter: int = 200_000):
    """A pandas function: transition counts in, stationary shares out.

    It gives the limit of applying the row-normalised transition matrix to the
    uniform start over the states with outgoing transitions (transitions into
    other states are dropped before normalising, so every row sums to 1).
    For a periodic chain, whose powers never settle, the stationary vector is
    solved directly instead.  The function is self-contained (numpy and
    pandas only) so it can be shipped to Python workers as it is.
    """
    def solve(counts):
        import numpy as np
        import pandas as pd
        states = np.sort(counts["src"].unique())
        pos = {s: i for i, s in enumerate(states)}
        p = np.zeros((len(states), len(states)))
        for src, dst, n in counts[["src", "dst", "n"]].itertuples(index=False):
            if dst in pos:
                p[pos[src], pos[dst]] += n
        rows = p.sum(axis=1, keepdims=True)
        p = np.divide(p, rows, out=np.zeros_like(p), where=rows > 0)
        share = np.full(len(states), 1.0 / len(states))
        for _ in range(max_iter):
            nxt = share @ p
            done = np.abs(nxt - share).max() < tol
            share = nxt
            if done:
                break
        if np.abs(share @ p - share).max() > 1e-10:
            a = np.vstack([p.T - np.eye(len(states)), np.ones(len(states))])
            b = np.zeros(len(states) + 1)
            b[-1] = 1.0
            share = np.linalg.lstsq(a, b, rcond=None)[0]
        share = np.clip(share, 0.0, None)
        share = share / share.sum()
        return pd.DataFrame({"product_id": states.astype("int64"), "share": share})
    return solve


def plan_mix_steady_state(fact_movement: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Long-run share of customers per plan; product_id NULL is "no plan"."""
    counts = transition_counts(fact_movement, dim_product)
    solved = (counts.withColumn("__g", F.lit(0)).groupBy("__g")
              .applyInPandas(stationary_solver(), STEADY_STATE_SCHEMA))
    return solved.select(
        F.when(F.col("product_id") == NO_PLAN, F.lit(None)).otherwise(F.col("product_id"))
        .cast("long").alias("product_id"), "share")

"""Plan migration paths and time on plan on hand-built plan changes."""

from __future__ import annotations

import datetime as dt

from telmart.operators.analytics import plan_migration_paths, plan_tenure

COLS = ("movement_id bigint, date_id int, customer_id bigint, movement_type string, "
        "previous_product_id bigint, new_product_id bigint")


def _moves(spark):
    return spark.createDataFrame([
        (1, 20260101, 7, "Upgrade", 101, 102),          # first change names the plan left
        (2, 20260201, 7, "Upgrade", 102, 103),          # two changes on one day:
        (3, 20260201, 7, "Downgrade", 103, 104),        # the later one counts
        (4, 20260301, 7, "Cancellation", 104, None),
        (5, 20260110, 8, "New Customer", None, 201),    # starts with no plan left
        (6, 20260115, None, "New Customer", None, 301),  # no customer: ignored
    ], COLS)


def test_plan_migration_paths(spark):
    got = {(r.path, r.plans, r.customers) for r in plan_migration_paths(_moves(spark)).collect()}
    assert got == {("101 > 102 > 104 > none", 4, 1), ("201", 1, 1)}


def test_plan_tenure(spark, sf0001):
    from telmart import jobs
    products = jobs.stg_products(spark, sf0001)
    got = {r.product_id: (r.spells, r.completed_spells, r.avg_completed_days, r.open_spells, r.avg_open_days)
           for r in plan_tenure(_moves(spark), products, dt.date(2026, 7, 1)).collect()}
    # 102: Jan 1 to Feb 1; 104: Feb 1 to Mar 1; 201 still open since Jan 10 (172 days by Jul 1).
    assert got == {102: (1, 1, 31.0, 0, None), 104: (1, 1, 28.0, 0, None), 201: (1, 0, None, 1, 172.0)}

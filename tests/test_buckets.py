"""Joins of tables stored in customer buckets: same rows as the plain joins, and no shuffle."""

from __future__ import annotations

import pytest

from telmart import jobs
from telmart.plans import buckets
from telmart.session import fresh_work_path
from telmart.sources.raw import read_tables

from tests.helpers import assert_same_rows

FACTS = {"int_billing": ("fact_billing", ()), "int_movements": ("fact_movement", ("dim_product", "dim_campaign")),
         "int_campaign_dispatches": ("fact_campaign_dispatch", ("dim_campaign",)), "int_support_tickets": ("fact_support_tickets", ())}


@pytest.fixture()
def without_broadcasts(spark):
    """Customers too many to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_customer_joins_shuffle_nothing(spark, data_root, without_broadcasts):
    data_dir, root = f"{data_root}/odd", fresh_work_path(spark, "buckets")
    raw = read_tables(spark, data_dir)
    customers = buckets.store_buckets(raw["dim_customer"], f"{root}/dim_customer", 16)
    for model, (table, lookups) in FACTS.items():
        stored = buckets.store_buckets(raw[table], f"{root}/{table}", 16)
        if table == "fact_billing":
            assert stored.hot_customers and len(stored.hot_customers) <= 16  # the master account lies apart
            stored = buckets.open_buckets(spark, f"{root}/{table}", 16)
        joined = getattr(buckets, model)(stored, customers, *[raw[t] for t in lookups])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan, model
        assert_same_rows(joined.collect(), getattr(jobs, model)(spark, data_dir).collect(), model)

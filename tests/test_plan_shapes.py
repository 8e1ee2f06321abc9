"""Physical plans stay JVM-side: no Python evaluation, no Cartesian products."""

from __future__ import annotations

import pytest

from telmart import jobs

LAZY_JOBS = [
    "stg_customers", "stg_billing", "stg_usage", "int_billing", "int_movements", "int_usage",
    "int_campaign_dispatches", "int_support_tickets", "billing_days_to_pay", "lookup_plan_fees",
    "attribute_campaign", "monthly_usage_by_customer", "usage_by_category_month",
    "top_data_users_per_month", "bundle_penetration_by_month", "monthly_billing_summary",
    "top_overdue_customers", "receivables_aging", "invoice_outstanding_amount",
    "invoice_payment_status", "customer_payment_behaviour", "campaign_click_rates",
    "campaign_conversions", "movement_revenue_impact", "plan_movement_matrix",
    "customer_active_window", "churn_by_signup_cohort", "churn_by_ticket_count",
    "customer_profile", "support_ticket_volume", "duplicate_raw_keys", "missing_required_values",
    "orphan_references", "negative_invoice_amounts", "facts_outside_active_window",
    "run_data_tests", "explode_crew_payloads", "approx_distinct_recipients",
    "approx_usage_quantiles", "usage_anomalies", "plan_subscriber_flow", "gen_billing", "gen_usage",
    "gen_support_tickets", "gen_campaign_dispatches", "gen_movements", "revenue_by_plan_month",
    "campaign_uplift_by_channel", "retention_by_signup_cohort", "subscriber_base_by_month",
    "collection_recovery_by_month", "plan_tenure", "arpu_by_category_month",
    "plan_migration_paths", "customer_lifetime_value", "revenue_leakage_by_month",
]

# Jobs whose only nested-loop join compares the campaign catalog with per-day
# counts (both bounded by catalog and calendar size, never by row counts).
CATALOG_RANGE_JOINS = {"campaign_uplift_by_channel"}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in FORBIDDEN:
        if node == "BroadcastNestedLoopJoin" and name in CATALOG_RANGE_JOINS:
            continue
        assert node not in plan, (name, node)


def test_as_of_lookup_aggregates_by_hash_and_prunes_invoices(spark, sf0001):
    plan = jobs.revenue_by_plan_month(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<movement_id:bigint,date_id:int,customer_id:bigint,new_product_id:bigint>" in plan
    assert "invoice_status" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.churn_by_signup_cohort(spark, sf0001))
    assert "ReadSchema: struct<signup_date:date,cancellation_date:date>" in plan


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.top_data_users_per_month(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_cluster_conf_sizes_partitions_to_the_data():
    from telmart.session import PARTITION_BYTES, cluster_conf
    big = cluster_conf(100 * 1024 ** 4, executor_cores_total=4000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // PARTITION_BYTES
    assert big["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)
    small = cluster_conf(10 * 1024 ** 2, executor_cores_total=8)
    assert small["spark.sql.shuffle.partitions"] == "16"

"""Stored-table jobs: version merge, quarantine, CSV export, JDBC publish, warehouse build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telmart import jobs
from telmart.plans.merge import merge_into
from telmart.plans.quarantine import quarantine_invoices
from telmart.plans.tables import committed_versions
from telmart.sources.raw import read_table

from tests.helpers import assert_same_rows, duck

LATEST_BY_ROW_ORDER = """
SELECT invoice_id, customer_id, due_date_id, payment_date_id, total_amount, paid_amount, invoice_status
FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY file_row_number DESC) AS rn
  FROM read_parquet('{path}', file_row_number = true)
) WHERE rn = 1
"""


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_merge_keeps_last_arrived_version(spark, data_root, sample, scratch):
    data_dir = f"{data_root}/{sample}"
    expected = duck(data_dir).execute(
        LATEST_BY_ROW_ORDER.format(path=f"{data_dir}/fact_billing.parquet")).fetchall()
    batch = read_table(spark, data_dir, "fact_billing", with_arrival=True)
    root = f"{scratch}/current_invoices"
    first = merge_into(spark, root, batch)
    assert_same_rows(first.collect(), expected, "merge")
    again = merge_into(spark, root, batch)
    assert_same_rows(again.collect(), expected, "merge rerun")
    assert committed_versions(spark, root) == [1, 2]


def test_merge_in_batches_equals_single_merge(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    batch = read_table(spark, data_dir, "fact_billing", with_arrival=True)
    whole = merge_into(spark, f"{scratch}/whole", batch).collect()
    row = F.col("_arrival.row")
    root = f"{scratch}/batched"
    for lo, hi in ((0, 10_000), (10_000, 25_000), (25_000, 10**12)):
        merge_into(spark, root, batch.filter((row >= lo) & (row < hi)))
    batched = spark.read.parquet(f"{root}/v00000003").collect()
    assert_same_rows(batched, whole, "batched merge")


def test_quarantine_counts_and_tables(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    billing = read_table(spark, data_dir, "fact_billing")
    clean, bad = quarantine_invoices(billing, read_table(spark, data_dir, "dim_customer"),
                                     f"{scratch}/clean", f"{scratch}/bad")
    assert clean.count() + bad.count() == billing.count()
    again, _ = quarantine_invoices(billing.limit(10), read_table(spark, data_dir, "dim_customer"), f"{scratch}/clean", f"{scratch}/bad")
    assert again.count() <= 10 and clean.count() + bad.count() == billing.count()  # the first result stays readable
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"missing_customer", "unknown_customer", "negative_amount", "repeated_invoice_id"}
    assert "repeated_invoice_id" in reasons and "missing_customer" in reasons
    assert clean.groupBy("invoice_id").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_export_round_trip_loses_nothing(spark, data_root, sample):
    report = {r.table_name: r for r in jobs.export_raw_csv(spark, f"{data_root}/{sample}").collect()}
    assert len(report) == 8
    for name, r in report.items():
        assert r.rows_written == r.rows_read_back, name
        assert r.rows_changed == 0, name


def test_jdbc_publish_equals_mart_and_replaces(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    mart = jobs.mart_billing_status(spark, data_dir).collect()
    first = jobs.publish_billing_status_jdbc(spark, data_dir).collect()
    second = jobs.publish_billing_status_jdbc(spark, data_dir).collect()
    assert_same_rows(first, mart, "jdbc")
    assert_same_rows(second, mart, "jdbc rerun")


def test_build_warehouse_counts_and_rerun(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = {r.model: (r.layer, r.row_count) for r in jobs.build_warehouse(spark, data_dir).collect()}
    assert len(first) == 18
    assert first["stg_billing"][1] == first["int_billing"][1] == first["mart_fct_billing"][1]
    assert first["mart_billing_status"][1] == jobs.mart_billing_status(spark, data_dir).count()
    assert first["stg_date"][1] == jobs.stg_date(spark, data_dir).count()
    second = {r.model: (r.layer, r.row_count) for r in jobs.build_warehouse(spark, data_dir).collect()}
    assert first == second

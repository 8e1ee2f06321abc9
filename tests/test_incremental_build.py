"""A build after new, changed or removed raw files writes only their months and equals a full build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telmart import jobs
from telmart.plans import warehouse
from telmart.session import fresh_work_path
from telmart.sources.raw import read_table, read_tables

from tests.helpers import assert_same_rows


@pytest.fixture()
def landed(spark, data_root):
    """A copy of the raw tables whose invoices lie in a folder, and a function that lands more of them."""
    source, folder = f"{data_root}/odd", fresh_work_path(spark, "landed")
    raw = read_tables(spark, source)
    for name, df in raw.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    def land(rows):
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/fact_billing.parquet")

    return folder, land


def check_equals_full_build(spark, folder, out, as_of=jobs.AS_OF):
    """All stored models against the models computed from the raw tables."""
    models = warehouse.all_models(spark, read_tables(spark, folder), as_of)
    for name in warehouse.STORED_MODELS:
        stored = warehouse.stored_model(spark, out, name)
        assert stored.columns == models[name].columns
        assert stored.exceptAll(models[name]).isEmpty() and models[name].exceptAll(stored).isEmpty(), name


def test_new_customers_rebuild_what_looks_them_up(spark, landed):
    folder, _ = landed
    out = fresh_work_path(spark, "warehouse")
    warehouse.refresh_models(spark, read_tables(spark, folder), out, jobs.AS_OF)
    customers = read_table(spark, folder, "dim_customer")
    customers.limit(1).withColumn("customer_id", F.lit(-5).cast("long")).coalesce(1).write.mode("append").parquet(
        f"{folder}/dim_customer.parquet")
    written = warehouse.refresh_models(spark, read_tables(spark, folder), out, jobs.AS_OF)
    assert written["int_billing"] and written["int_support_tickets"] and not written["int_usage"]
    check_equals_full_build(spark, folder, out)


def test_another_day_reads_no_invoices(spark, landed):
    folder, _ = landed
    out, raw = fresh_work_path(spark, "warehouse"), read_tables(spark, folder)
    warehouse.refresh_models(spark, raw, out, jobs.AS_OF)
    for day in (dt.date(2026, 7, 1), dt.date(2025, 2, 14), dt.date(2019, 1, 1), dt.date(2030, 1, 1)):
        found = warehouse.billing_status_as_of(spark, out, day)
        assert all(warehouse.DAY_SUMS in f for f in found.inputFiles())
        models = warehouse.all_models(spark, raw, day)
        assert_same_rows(found.collect(), models["mart_billing_status"].collect(), str(day))
    earlier = dt.date(2025, 2, 14)
    written = warehouse.refresh_models(spark, raw, out, earlier)
    assert not written["int_billing"] and "202502" in written["mart_fct_billing"] and "202001" not in written["mart_fct_billing"]
    check_equals_full_build(spark, folder, out, earlier)


def test_undated_rows_and_empty_tables(spark, landed):
    folder, _ = landed
    raw = read_tables(spark, folder)
    raw["fact_support_tickets"] = raw["fact_support_tickets"].filter("false")
    raw["fact_movement"] = raw["fact_movement"].withColumn("date_id", F.when(F.col("movement_id") % 2 == 0, F.col("date_id")))
    out = fresh_work_path(spark, "warehouse")
    warehouse.refresh_models(spark, raw, out, jobs.AS_OF)
    assert warehouse.stored_model(spark, out, "int_support_tickets").isEmpty()
    assert warehouse.stored_model(spark, out, "int_movements").count() == raw["fact_movement"].count()

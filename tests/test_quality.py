"""Data-quality checks catch planted faults, and the 75-test suite reports correctly."""

from __future__ import annotations

from pyspark.sql import functions as F

from telmart import jobs
from telmart.operators import quality
from telmart.operators.quality import Check, run_checks, warehouse_suite
from telmart.sources.raw import read_table


def test_suite_has_75_distinct_tests():
    suite = warehouse_suite()
    assert len(suite) == 75
    assert len({(c.table, c.column, c.test) for c in suite}) == 75


def test_checks_catch_planted_faults(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    billing = read_table(spark, data_dir, "fact_billing").dropDuplicates(["invoice_id"])
    customers = read_table(spark, data_dir, "dim_customer")
    nulled = billing.withColumn("customer_id", F.when(F.col("invoice_id") % 100 == 0, None)
                                .otherwise(F.col("customer_id")))
    expected_null = billing.filter((F.col("invoice_id") % 100 == 0) | F.col("customer_id").isNull()).count()
    assert quality.check_not_null(nulled, "customer_id").count() == expected_null

    copies = billing.unionByName(billing.filter(F.col("invoice_id") % 250 == 0))
    dup = {r.invoice_id: r.occurrences for r in quality.check_unique(copies, "invoice_id").collect()}
    assert dup and all(k % 250 == 0 and v == 2 for k, v in dup.items())

    fewer = customers.filter(F.col("customer_id") % 50 != 0)
    orphans = quality.check_relationship(billing, "customer_id", fewer, "customer_id")
    assert orphans.filter(F.col("customer_id").isNull()).count() == 0
    known = customers.select("customer_id")
    bad_keys = billing.join(known, "customer_id", "left_anti").filter(F.col("customer_id").isNotNull())
    assert orphans.count() == (billing.filter(F.col("customer_id") % 50 == 0).count() + bad_keys.count())

    negated = billing.withColumn("total_amount", F.when(F.col("invoice_id") % 200 == 0, -F.abs("total_amount"))
                                 .otherwise(F.col("total_amount")))
    neg = quality.check_expression(negated, F.col("total_amount") >= 0)
    assert neg.count() == negated.filter(F.col("total_amount") < 0).count() > 0


def test_missing_column_errors_only_its_own_test(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    models = {"fact_billing": read_table(spark, data_dir, "fact_billing"),
              "mart_fct_billing": jobs.mart_fct_billing(spark, data_dir)}
    suite = [Check("mart_fct_billing", "invoice_id", "unique"),
             Check("mart_fct_billing", "invoice_sk", "not_null"),
             Check("fact_billing", "invoice_id", "not_null")]
    report = {(r.table_name, r.column_name, r.test): (r.failures, r.status)
              for r in run_checks(models, suite).collect()}
    assert report[("mart_fct_billing", "invoice_id", "unique")] == (None, "error")
    assert report[("mart_fct_billing", "invoice_sk", "not_null")] == (0, "pass")
    assert report[("fact_billing", "invoice_id", "not_null")] == (0, "pass")


def test_run_data_tests_on_odd_tables(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = {(r.table_name, r.column_name, r.test): r for r in jobs.run_data_tests(spark, data_dir).collect()}
    assert len(rows) == 75
    dup_invoices = read_table(spark, data_dir, "fact_billing").groupBy("invoice_id").count() \
        .filter("count > 1").count()
    assert rows[("fact_billing", "invoice_id", "unique")].failures == dup_invoices
    assert rows[("stg_date", "date_day", "unique")].status == "pass"
    null_customers = read_table(spark, data_dir, "fact_billing").filter("customer_id IS NULL").count()
    assert rows[("stg_billing", "customer_id", "not_null")].failures == null_customers
    negative = read_table(spark, data_dir, "fact_billing").filter("total_amount < 0").count()
    assert rows[("mart_fct_billing", "total_amount", "expression_is_true")].failures == negative
    billing = read_table(spark, data_dir, "fact_billing")
    known = read_table(spark, data_dir, "dim_customer").select("customer_id")
    orphan_rows = billing.filter("customer_id IS NOT NULL").join(known, "customer_id", "left_anti").count()
    assert rows[("stg_billing", "customer_id", "relationships")].failures == orphan_rows > 0
    moves = read_table(spark, data_dir, "fact_movement")
    plans = read_table(spark, data_dir, "dim_product").select(F.col("product_id").alias("new_product_id"))
    unknown_new = moves.filter("new_product_id IS NOT NULL").join(plans, "new_product_id", "left_anti").count()
    assert rows[("stg_movements", "new_product_id", "relationships")].failures == unknown_new > 0
    assert all(r.status in ("pass", "fail") for r in rows.values())


def test_null_keys_are_counted_with_the_repeated_ones(spark):
    table = spark.createDataFrame([(k,) for k in (1, 1, 1, 2, 3, 3, None, None, None, None)], "k long")
    suite = [Check("t", "k", "unique"), Check("t", "k", "not_null"), Check("u", "k", "unique"), Check("v", "k", "not_null")]
    report = run_checks({"t": table, "u": table, "v": table}, suite)
    assert sorted((r.table_name, r.test, r.failures) for r in report.collect()) == [
        ("t", "not_null", 4), ("t", "unique", 2), ("u", "unique", 2), ("v", "not_null", 4)]
    both = run_checks({"t": table}, suite[:2])._jdf.queryExecution().analyzed().toString()
    assert both.count("LogicalRDD [k") == 1

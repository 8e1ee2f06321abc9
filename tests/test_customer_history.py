"""Validity periods of customers: late changes, repeated loads, facts matched to their day, switches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from telmart import jobs
from telmart.operators import history
from telmart.plans.history import merge_customer_changes
from telmart.plans.tables import committed_versions
from telmart.session import fresh_work_path
from telmart.sources.raw import read_table

from tests.helpers import assert_same_rows

CHANGE = "change_id long, customer_id long, change_date_id int, city string, state string, payment_method string, credit_score int"


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_loads_in_any_order_equal_one_load(spark, data_root, sample):
    changes = read_table(spark, f"{data_root}/{sample}", "dim_customer_change")
    whole = merge_customer_changes(spark, fresh_work_path(spark, "whole"), changes).collect()
    root = fresh_work_path(spark, "parts")
    for part in (2, 0, 1, 2):  # the last load repeats the first
        found = merge_customer_changes(spark, root, changes.filter(F.abs(F.hash("change_id")) % 3 == part))
    assert_same_rows(found.collect(), whole, "batches")
    assert committed_versions(spark, root) == [1, 2, 3]


def test_late_change_revives_one_that_altered_nothing(spark):
    root = fresh_work_path(spark, "late")
    rows = [(1, 7, 20240101, None, "S", "Credit Card", None), (2, 7, 20240301, None, "S", "Credit Card", None)]
    first = merge_customer_changes(spark, root, spark.createDataFrame(rows, CHANGE))
    assert [r.valid_to for r in first.collect()] == [None]
    late = [(3, 7, 20240201, None, "S", "Bank Slip", None)]
    found = merge_customer_changes(spark, root, spark.createDataFrame(late, CHANGE)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.payment_method) for r in found] == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 31), "Credit Card"), (dt.date(2024, 2, 1), dt.date(2024, 2, 29), "Bank Slip"),
        (dt.date(2024, 3, 1), None, "Credit Card")]
    days = spark.createDataFrame([(7, dt.date(2024, 2, 29)), (7, dt.date(2024, 3, 1)), (7, dt.date(2023, 1, 1)), (None, dt.date(2024, 3, 1))],
                                 "customer_id long, due date")
    matched = history.values_on_day(days, merge_customer_changes(spark, root, spark.createDataFrame(late, CHANGE)),
                                    F.col("due"), {"payment_method": "method_on_due_day"})
    assert sorted((str(r.customer_id), str(r.due), r.method_on_due_day) for r in matched.collect()) == [
        ("7", "2023-01-01", None), ("7", "2024-02-29", "Bank Slip"), ("7", "2024-03-01", "Credit Card"), ("None", "2024-03-01", None)]


def test_switch_effect_equals_a_walk_over_each_invoice(spark):
    draw = random.Random(3)
    methods = ["Direct Debit", "Credit Card", "Bank Slip"]
    changes = [(k, draw.randrange(12), 20240000 + draw.randrange(1, 13) * 100 + draw.randrange(1, 28), "c", "s", draw.choice(methods), draw.randrange(3))
               for k in range(60)]
    invoices = []
    for k in range(400):
        due = 20240000 + draw.randrange(1, 13) * 100 + draw.randrange(1, 28)
        invoices.append((k, draw.choice([None, *range(13)]), due, draw.choice([None, due, due + 1, due - 1 if due % 100 > 1 else due]),
                         draw.choice(["Paid", "Paid", "paid", None])))
    as_of = dt.date(2024, 10, 5)
    limit = 20241005
    periods = merge_customer_changes(spark, fresh_work_path(spark, "switches"), spark.createDataFrame(changes, CHANGE))
    found = history.payment_switch_effect(periods, spark.createDataFrame(
        invoices, "invoice_id long, customer_id long, due_date_id int, payment_date_id int, invoice_status string"), as_of).collect()

    by_customer = defaultdict(dict)
    for change in sorted(changes):
        by_customer[change[1]][change[2]] = change[5]
    switches = {c: [(day, (days[before], days[day])) for before, day in zip(sorted(days), sorted(days)[1:])
                    if days[before] != days[day] and day <= limit] for c, days in by_customer.items()}
    total = defaultdict(lambda: [0, 0, 0, 0, 0])
    for found_for in switches.values():
        for _, pair in found_for:
            total[pair][0] += 1
    for _, customer, due, paid, status in invoices:
        if due > limit:
            continue
        good = status == "Paid" and paid is not None and paid <= due
        earlier = [p for day, p in switches.get(customer, []) if day <= due]
        later = [p for day, p in switches.get(customer, []) if day > due]
        for side, pairs in ((1, later[:1]), (3, earlier[-1:])):
            for pair in pairs:
                total[pair][side] += 1
                total[pair][side + 1] += good
    wanted = [(*pair, n, b, gb / b if b else None, a, ga / a if a else None) for pair, (n, b, gb, a, ga) in total.items()]
    assert_same_rows(found, wanted, "switches")


def test_job_reruns_give_the_same_periods(spark, data_root):
    first = jobs.customer_history(spark, f"{data_root}/sf0.001").collect()
    assert_same_rows(jobs.customer_history(spark, f"{data_root}/sf0.001").collect(), first, "rerun")

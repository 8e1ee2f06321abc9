"""Chosen models are built and tested; the others keep what they hold."""

from __future__ import annotations

import pytest

from telmart import __main__ as command
from telmart import jobs
from telmart.operators import quality
from telmart.plans import selection, warehouse
from telmart.session import fresh_work_path
from telmart.sources.raw import read_tables

from tests.helpers import assert_same_rows


def test_plus_adds_what_is_above_and_below():
    assert selection.selected_models("+mart_billing_status int_movements+ int_movements") == [
        "stg_customers", "stg_billing", "int_billing", "int_movements", "mart_billing_status", "mart_fct_movements"]
    assert selection.selected_models("stg_products+") == ["stg_products", "int_movements", "int_usage", "mart_fct_movements"]
    assert selection.selected_models("  ") == []
    with pytest.raises(selection.UnknownModel):
        selection.selected_models("+int_billing mart_nothing")


def test_report_equals_a_full_run_and_others_stay(spark, data_root):
    raw, out = read_tables(spark, f"{data_root}/odd"), fresh_work_path(spark, "chosen")
    found = selection.run_selected_models(spark, raw, out, jobs.AS_OF, "+mart_billing_status int_movements+").collect()
    models = warehouse.all_models(spark, raw, jobs.AS_OF)
    for r in found:
        tests = [t for t in quality.run_checks(models, [c for c in quality.warehouse_suite() if c.table == r.model]).collect()]
        assert tuple(r)[2:] == (models[r.model].count(), len(tests), sum(t.status != "pass" for t in tests),
                                sum(t.failures for t in tests)), r.model
    with pytest.raises(LookupError):
        warehouse.stored_model(spark, out, "mart_fct_billing")

    # A mart alone is stored from the raw tables; the enriched invoices stay as stored.
    fewer = {**raw, "fact_billing": raw["fact_billing"].filter("invoice_id % 2 = 0")}
    invoices = warehouse.stored_model(spark, out, "int_billing").count()
    selection.run_selected_models(spark, fewer, out, jobs.AS_OF, "mart_billing_status mart_fct_billing", test=False)
    assert warehouse.stored_model(spark, out, "int_billing").count() == invoices
    half = warehouse.all_models(spark, fewer, jobs.AS_OF)
    for name in ("mart_billing_status", "mart_fct_billing"):
        assert_same_rows(warehouse.stored_model(spark, out, name).collect(), half[name].collect(), name)


def test_command_refuses_unknown_models_and_reports(spark, data_root, capsys):
    data, out = f"{data_root}/sf0.001", fresh_work_path(spark, "command")
    assert command.main(["run", "--data", data, "--select", "mart_nothing", "--warehouse", out]) == 2
    assert command.main(["build", "--data", data, "--select", "+mart_customers", "--warehouse", out]) == 0
    assert command.main(["test", "--data", data, "--select", "mart_customers", "--warehouse", out]) == 0
    assert "mart_customers" in capsys.readouterr().out
    with pytest.raises(LookupError):
        command.main(["test", "--data", data, "--select", "int_usage", "--warehouse", out])

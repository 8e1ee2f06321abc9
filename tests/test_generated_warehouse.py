"""Generated raw tables load from CSV, build the warehouse and pass every declared data test."""

from __future__ import annotations

import datetime as dt

from telmart.operators import quality
from telmart.plans import generate, warehouse
from telmart.session import fresh_work_path
from telmart.sources.raw import read_raw_csv, read_table
from telmart.sources.schemas import RAW_TABLES

AS_OF = dt.date(2026, 7, 1)


def test_generated_tables_pass_the_declared_tests(spark, data_root):
    out = fresh_work_path(spark, "generated")
    products = read_table(spark, f"{data_root}/sf0.001", "dim_product")
    sizes = generate.TableSizes(customers=400, campaigns=7, billing=3_000, movements=1_500,
                                usage=2_500, dispatches=2_000, tickets=600)
    report = generate.generate_raw_tables(spark, products, sizes, seed=3, as_of=AS_OF, out_dir=out)
    written = {r.table_name: r.rows_written for r in report.collect()}
    assert set(written) == set(RAW_TABLES)
    assert written["dim_customer"] == 400 and written["dim_campaign"] == 7
    assert 0 < written["fact_billing"] <= 3_000

    raw = {name: read_raw_csv(spark, f"{out}/{name}", name) for name in RAW_TABLES}
    built = warehouse.build_warehouse(spark, raw, f"{out}/warehouse", AS_OF)
    counts = {r.model: r.row_count for r in built.collect()}
    assert counts["stg_billing"] == counts["int_billing"] == counts["mart_fct_billing"] == written["fact_billing"]
    assert counts["mart_customers"] == 400

    results = quality.run_checks(warehouse.all_models(spark, raw, AS_OF), quality.warehouse_suite())
    not_passing = [tuple(r) for r in results.filter("status != 'pass'").collect()]
    assert results.count() == 75
    assert not_passing == []

"""Generate a complete set of raw tables and write them as header CSV folders.

Customers and campaigns are generated first, then the five facts from them;
the plan catalog is an input (it is reference data, not synthetic).  All
generation is deterministic in the seed, and the CSV folders can be loaded
with :func:`telmart.sources.raw.read_raw_csv` for a warehouse build.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telmart.operators import synth
from telmart.sources.raw import read_raw_csv, write_raw_csv

GENERATE_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_written", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
])


@dataclass(frozen=True)
class TableSizes:
    """Candidate counts per generated table (facts drop some candidates)."""
    customers: int
    campaigns: int
    billing: int
    movements: int
    usage: int
    dispatches: int
    tickets: int


def generate_raw_tables(spark: SparkSession, dim_product: DataFrame, sizes: TableSizes,
                        seed: int, as_of: _dt.date | str, out_dir: str) -> DataFrame:
    """Generate the eight raw tables, write each as CSV, report rows per table.

    Generated dimensions are written first and read back, so every fact is
    generated from the stored customers and campaigns (and lineage stays short).
    """
    out_dir = out_dir.rstrip("/")

    def store(name: str, df: DataFrame) -> tuple[DataFrame, int]:
        path = f"{out_dir}/{name}"
        write_raw_csv(df, path)
        back = read_raw_csv(spark, path, name)
        return back, back.count()

    report = []
    customers, n = store("dim_customer", synth.gen_customers(spark, sizes.customers, seed, as_of))
    report.append(("dim_customer", n))
    products, n = store("dim_product", dim_product)
    report.append(("dim_product", n))
    campaigns, n = store("dim_campaign", synth.gen_campaigns(spark, sizes.campaigns, seed, as_of))
    report.append(("dim_campaign", n))
    facts = {
        "fact_billing": synth.gen_billing(customers, sizes.billing, seed, as_of),
        "fact_movement": synth.gen_movements(customers, products, campaigns, sizes.movements, seed, as_of),
        "fact_usage": synth.gen_usage(customers, products, sizes.usage, seed, as_of),
        "fact_campaign_dispatch": synth.gen_campaign_dispatches(customers, campaigns, sizes.dispatches, seed),
        "fact_support_tickets": synth.gen_support_tickets(customers, sizes.tickets, seed, as_of),
    }
    for name, df in facts.items():
        _, n = store(name, df)
        report.append((name, n))
    return spark.createDataFrame([(t, c, f"{out_dir}/{t}") for t, c in report], GENERATE_REPORT_SCHEMA)

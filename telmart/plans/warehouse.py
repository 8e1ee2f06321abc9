"""The warehouse build: raw tables to staging views, enriched tables and marts.

Staging models and the calendar are exposed as temporary views (nothing is
stored); the five enriched tables and four marts are stored as Parquet tables that
any later session finds by name (:func:`stored_model`).

Facts are stored by month, and a build writes only the months whose raw files have changed since the last
one (:mod:`telmart.plans.monthly`).  Marts read the *stored* enriched tables.  The billing-status mart reads
stored sums by day, so a build for another day reads no invoice.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telmart.functions.calendar import stg_date
from telmart.operators import enrich, marts, staging
from telmart.plans.concurrent import run_side_by_side
from telmart.plans.monthly import month_number, read_list, read_months, refresh_from_files, refresh_months
from telmart.plans.tables import read_current, write_next

STAGING_MODELS = ("stg_customers", "stg_products", "stg_campaigns", "stg_billing",
                  "stg_movements", "stg_usage", "stg_campaign_dispatches",
                  "stg_support_tickets", "stg_date")
INTERMEDIATE_MODELS = ("int_billing", "int_movements", "int_usage",
                       "int_campaign_dispatches", "int_support_tickets")
MART_MODELS = ("mart_billing_status", "mart_customers", "mart_fct_billing",
               "mart_fct_movements")
STORED_MODELS = INTERMEDIATE_MODELS + MART_MODELS
LAYERS = {"staging": STAGING_MODELS, "intermediate": INTERMEDIATE_MODELS, "mart": MART_MODELS}
# Sums of invoices by day, from which the billing-status mart is made.
DAY_SUMS = "billing_day_sums"

# Raw table, its date key, the enriched table's date and the raw tables looked up.
ENRICHED_FROM = {
    "int_billing": ("fact_billing", "due_date_id", "due_date_id", ("dim_customer",)),
    "int_movements": ("fact_movement", "date_id", "date_id", ("dim_customer", "dim_product", "dim_campaign")),
    "int_usage": ("fact_usage", "date_ref_id", "date_ref_id", ("dim_product",)),
    "int_campaign_dispatches": ("fact_campaign_dispatch", "date_id", "date_id", ("dim_campaign", "dim_customer")),
    "int_support_tickets": ("fact_support_tickets", "open_date_id", "open_date_id", ("dim_customer",)),
}
MONTHLY_MODELS = (*ENRICHED_FROM, DAY_SUMS, "mart_fct_billing", "mart_fct_movements")

# The raw table that has about as many rows as a model.
SIZED_AS = {
    **{name: source[0] for name, source in ENRICHED_FROM.items()},
    **{name.replace("int_", "stg_"): source[0] for name, source in ENRICHED_FROM.items()},
    "stg_customers": "dim_customer", "mart_customers": "dim_customer",
    "mart_fct_billing": "fact_billing", "mart_fct_movements": "fact_movement",
}

BUILD_REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Store a model as the next snapshot of its table and read it back."""
    return write_next(df, path)


def stored_model(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current contents of a stored model."""
    path = f"{out_dir.rstrip('/')}/{name}"
    found = read_months(spark, path) if name in MONTHLY_MODELS else read_current(spark, path)
    if found is None:
        raise LookupError(f"{name} was never stored below {out_dir}")
    return found


def stage_all(spark: SparkSession, raw: dict[str, DataFrame],
              as_of: _dt.date | str) -> dict[str, DataFrame]:
    """The nine staging models, as DataFrames (not yet registered)."""
    return {
        "stg_customers": staging.stg_customers(raw["dim_customer"]),
        "stg_products": staging.stg_products(raw["dim_product"]),
        "stg_campaigns": staging.stg_campaigns(raw["dim_campaign"]),
        "stg_billing": staging.stg_billing(raw["fact_billing"]),
        "stg_movements": staging.stg_movements(raw["fact_movement"]),
        "stg_usage": staging.stg_usage(raw["fact_usage"]),
        "stg_campaign_dispatches": staging.stg_campaign_dispatches(raw["fact_campaign_dispatch"]),
        "stg_support_tickets": staging.stg_support_tickets(raw["fact_support_tickets"]),
        "stg_date": stg_date(spark, as_of),
    }


def enriched(stg: dict[str, DataFrame], name: str) -> DataFrame:
    """An enriched table from the staging models."""
    if name == "int_billing":
        return enrich.int_billing(stg["stg_billing"], stg["stg_customers"])
    if name == "int_movements":
        return enrich.int_movements(stg["stg_movements"], stg["stg_customers"], stg["stg_products"], stg["stg_campaigns"])
    if name == "int_usage":
        return enrich.int_usage(stg["stg_usage"], stg["stg_products"])
    if name == "int_campaign_dispatches":
        return enrich.int_campaign_dispatches(stg["stg_campaign_dispatches"], stg["stg_campaigns"], stg["stg_customers"])
    return enrich.int_support_tickets(stg["stg_support_tickets"], stg["stg_customers"])


def all_models(spark: SparkSession, raw: dict[str, DataFrame],
               as_of: _dt.date | str) -> dict[str, DataFrame]:
    """The raw tables and all 18 models as DataFrames, nothing stored.

    This is the input of the declared data tests: each test reads the model
    it is declared on, evaluated lazily from the raw tables.
    """
    models = dict(raw)
    models.update(stage_all(spark, raw, as_of))
    models.update({name: enriched(models, name) for name in INTERMEDIATE_MODELS})
    models["mart_billing_status"] = marts.mart_billing_status(models["int_billing"], as_of)
    models["mart_customers"] = marts.mart_customers(models["stg_customers"], as_of)
    models["mart_fct_billing"] = marts.mart_fct_billing(
        enrich.with_days_to_pay(models["int_billing"], as_of))
    models["mart_fct_movements"] = marts.mart_fct_movements(models["int_movements"])
    return models


def about_rows(raw: dict[str, DataFrame]) -> dict[str, int]:
    """About how many rows the raw tables and the models that grow with them have; only raw tables are counted."""
    counts = run_side_by_side({name: df.count for name, df in raw.items()})
    return counts | {name: counts[table] for name, table in SIZED_AS.items()}


def register_staging(spark: SparkSession, raw: dict[str, DataFrame], as_of: _dt.date | str) -> dict[str, DataFrame]:
    """The nine staging models as temporary views."""
    return {name: materialize_view(df, name) for name, df in stage_all(spark, raw, as_of).items()}


def _refresh_enriched(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str, as_of, name: str) -> set[str]:
    table, key, day, lookups = ENRICHED_FROM[name]

    def build(rows: DataFrame) -> DataFrame:
        return enriched(stage_all(spark, {**raw, table: rows}, as_of), name)

    return refresh_from_files(spark, f"{out_dir}/{name}", raw[table], key, [raw[t] for t in lookups], build, day)


def _refresh_derived(spark: SparkSession, out_dir: str, name: str, parent: str, build, day: str,
                     also: dict[str, str] | None = None, row_by_row: bool = True) -> set[str]:
    """Refresh the months of ``name`` whose month of ``parent`` was written anew, or whose mark in ``also`` differs.

    ``row_by_row`` tells that ``build`` makes one row of each.
    """
    folders = read_list(spark, f"{out_dir}/{parent}").folders
    marks = {m: f"{folder} {(also or {}).get(m, '')}" for m, folder in folders.items()}
    return refresh_months(spark, f"{out_dir}/{name}", marks, lambda months: build(read_months(spark, f"{out_dir}/{parent}", months)),
                          month_number(F.col(day)), read_apart=row_by_row)


def _billing_marts(spark: SparkSession, out_dir: str, as_of, chosen: set[str]) -> dict[str, set[str]]:
    """Refresh the sums by day, then the chosen marts made of invoices."""
    done = {DAY_SUMS: _refresh_derived(spark, out_dir, DAY_SUMS, "int_billing", marts.billing_day_sums, "due_date_id",
                                       row_by_row=False)}
    sums = read_months(spark, f"{out_dir}/{DAY_SUMS}")
    if "mart_fct_billing" in chosen:
        # Days to pay count days before as_of only: months with later ones depend on it.
        later = sums.groupBy(month_number(F.col("due_date_id")).alias("m")).agg(
            F.max(F.greatest("due_date_id", "payment_date_id")).alias("day"))
        open_months = {str(r.m): str(as_of) for r in later.filter(F.col("day") >= F.lit(str(as_of)).cast("date")).collect()}
        done["mart_fct_billing"] = _refresh_derived(
            spark, out_dir, "mart_fct_billing", "int_billing",
            lambda rows: marts.mart_fct_billing(enrich.with_days_to_pay(rows, as_of)), "due_date_id", open_months)
    if "mart_billing_status" in chosen:
        materialize_table(marts.billing_status_on(sums, as_of), f"{out_dir}/mart_billing_status")
    return done


def _store_alone(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str, as_of, name: str) -> dict[str, set[str]]:
    """Store a mart from the raw tables, without the stored tables that it is otherwise made of."""
    mart, path = all_models(spark, raw, as_of)[name], f"{out_dir}/{name}"
    if name not in MONTHLY_MODELS:
        materialize_table(mart, path)
        return {}
    month = month_number(F.col("due_date_id" if name == "mart_fct_billing" else "date_id"))
    present = mart.select(month.alias("m")).distinct().collect()
    return {name: refresh_months(spark, path, {str(r.m): uuid.uuid4().hex for r in present}, lambda _: mart, month)}


def refresh_models(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str, as_of: _dt.date | str,
                   chosen: set[str] | None = None) -> dict[str, set[str]]:
    """Bring the stored models below ``out_dir`` up to date with the raw tables: all, or the ``chosen`` ones.

    Models that aren't chosen keep their contents, also where a chosen mart is made of them.  Returns
    the months that were written for each model stored by month.
    """
    out_dir, chosen = out_dir.rstrip("/"), set(STORED_MODELS if chosen is None else chosen)
    done = run_side_by_side({name: lambda name=name: _refresh_enriched(spark, raw, out_dir, as_of, name)
                             for name in INTERMEDIATE_MODELS if name in chosen})
    work = {}
    if "int_billing" in chosen:
        work["billing"] = lambda: _billing_marts(spark, out_dir, as_of, chosen)
    if {"int_movements", "mart_fct_movements"} <= chosen:
        work["movements"] = lambda: {"mart_fct_movements": _refresh_derived(
            spark, out_dir, "mart_fct_movements", "int_movements", marts.mart_fct_movements, "date_id")}
    for name, parent in (("mart_billing_status", "int_billing"), ("mart_fct_billing", "int_billing"),
                         ("mart_fct_movements", "int_movements"), ("mart_customers", "stored customers")):
        if name in chosen and parent not in chosen:
            work[name] = lambda name=name: _store_alone(spark, raw, out_dir, as_of, name)
    for written in run_side_by_side(work).values():
        done |= written
    return done


def billing_status_as_of(spark: SparkSession, out_dir: str, as_of: _dt.date | str) -> DataFrame:
    """The billing-status mart as of any day, from the stored sums; no invoice is read."""
    return marts.billing_status_on(stored_model(spark, out_dir, DAY_SUMS), as_of)


def build_warehouse(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str,
                    as_of: _dt.date | str) -> DataFrame:
    """Refresh all 18 models from the eight raw tables.

    Returns one row per model: (model, layer, row_count).  Staging models are
    registered as temporary views; the other nine are stored under ``out_dir/<model>``.  Only months whose
    raw files have changed since the last build are written; the tables equal those of a full build.
    """
    stg = register_staging(spark, raw, as_of)
    counts = run_side_by_side({name: stg[name].count for name in STAGING_MODELS})
    refresh_models(spark, raw, out_dir, as_of)
    counts |= run_side_by_side({name: stored_model(spark, out_dir, name).count for name in STORED_MODELS})
    return spark.createDataFrame([(name, layer, counts[name]) for layer, names in LAYERS.items() for name in names],
                                 BUILD_REPORT_SCHEMA)

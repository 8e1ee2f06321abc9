"""Job entry points: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Each
function reads only the tables it needs (Catalyst prunes their columns and
pushes filters into the scan), runs the library operators and returns the
result DataFrame without collecting it.  Jobs that store tables write them
under the shared work folder of the session (``spark.checkpoint.dir``).

``as_of`` defaults to 2026-07-01, the extraction day of the sample tables;
pass another date for other snapshots.  Nothing reads the clock.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession

from telmart.functions.calendar import stg_date as _stg_date
from telmart.operators import (analytics, approx, churn_training, enrich, history, invoicing, markov, marts,
                               persons, prediction, quality, restatements, segments, staging, subscriptions, synth, versions)
from telmart.plans import history as history_plan
from telmart.plans import export, generate, merge, quarantine, release, warehouse
from telmart.plans import selection as selection_plan
from telmart.plans.tables import write_next
from telmart.session import fresh_work_path, local_path, work_path
from telmart.sources import jdbc, payloads
from telmart.sources.raw import ARRIVAL, read_table
from telmart.sources.schemas import RAW_TABLES

AS_OF = _dt.date(2026, 7, 1)


def _raw(spark: SparkSession, data_dir: str, name: str, with_arrival: bool = False) -> DataFrame:
    return read_table(spark, data_dir, name, with_arrival=with_arrival)


# ---------------------------------------------------------------- staging

def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers."""
    return staging.stg_customers(_raw(spark, data_dir, "dim_customer"))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged plan catalog."""
    return staging.stg_products(_raw(spark, data_dir, "dim_product"))


def stg_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged campaign catalog."""
    return staging.stg_campaigns(_raw(spark, data_dir, "dim_campaign"))


def stg_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged invoices."""
    return staging.stg_billing(_raw(spark, data_dir, "fact_billing"))


def stg_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged plan changes."""
    return staging.stg_movements(_raw(spark, data_dir, "fact_movement"))


def stg_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged usage records."""
    return staging.stg_usage(_raw(spark, data_dir, "fact_usage"))


def stg_campaign_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged campaign messages."""
    return staging.stg_campaign_dispatches(_raw(spark, data_dir, "fact_campaign_dispatch"))


def stg_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged support tickets."""
    return staging.stg_support_tickets(_raw(spark, data_dir, "fact_support_tickets"))


def stg_date(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Calendar from 1900-01-01 up to (not including) ``as_of``."""
    return _stg_date(spark, as_of)


# ---------------------------------------------------------------- enriched

def int_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched invoices."""
    return enrich.int_billing(stg_billing(spark, data_dir), stg_customers(spark, data_dir))


def int_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched plan changes."""
    return enrich.int_movements(stg_movements(spark, data_dir), stg_customers(spark, data_dir),
                                stg_products(spark, data_dir), stg_campaigns(spark, data_dir))


def int_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched usage records."""
    return enrich.int_usage(stg_usage(spark, data_dir), stg_products(spark, data_dir))


def int_campaign_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched campaign messages."""
    return enrich.int_campaign_dispatches(stg_campaign_dispatches(spark, data_dir),
                                          stg_campaigns(spark, data_dir),
                                          stg_customers(spark, data_dir))


def int_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched support tickets."""
    return enrich.int_support_tickets(stg_support_tickets(spark, data_dir),
                                      stg_customers(spark, data_dir))


def billing_days_to_pay(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Enriched invoices plus days from due date to payment."""
    return enrich.with_days_to_pay(int_billing(spark, data_dir), as_of)


def lookup_plan_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan changes with values reset to the plans' monthly fees."""
    return enrich.lookup_plan_fees(_raw(spark, data_dir, "fact_movement"),
                                   _raw(spark, data_dir, "dim_product"))


def attribute_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan changes keeping a credited campaign only while it ran."""
    return enrich.attribute_campaign(_raw(spark, data_dir, "fact_movement"),
                                     _raw(spark, data_dir, "dim_campaign"))


# ---------------------------------------------------------------- marts

def _stored(df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Store a mart of one source as its next snapshot; results handed out earlier stay readable."""
    return write_next(df, work_path(df.sparkSession, "telmart", "marts", f"{name}-{_source_tag(data_dir)}"))


def mart_billing_status(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Billing-status mart, stored as a table and read back."""
    mart = marts.mart_billing_status_from_staged(stg_billing(spark, data_dir),
                                                 stg_customers(spark, data_dir), as_of)
    return _stored(mart, "mart_billing_status", data_dir)


def mart_customers(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Customer mart, stored as a table and read back."""
    return _stored(marts.mart_customers(stg_customers(spark, data_dir), as_of), "mart_customers", data_dir)


def mart_fct_billing(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Invoice fact mart, stored as a table and read back."""
    return _stored(marts.mart_fct_billing(billing_days_to_pay(spark, data_dir, as_of)),
                   "mart_fct_billing", data_dir)


def mart_fct_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan-change fact mart, stored as a table and read back."""
    return _stored(marts.mart_fct_movements(int_movements(spark, data_dir)), "mart_fct_movements", data_dir)


def build_warehouse(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Refresh all 18 models and report their row counts."""
    return warehouse.build_warehouse(spark, _all_raw(spark, data_dir), _warehouse_root(spark, data_dir), as_of)


def run_selected_models(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF,
                        selection: str = "+mart_billing_status int_movements+", out_dir: str | None = None,
                        build: bool = True, test: bool = True) -> DataFrame:
    """Build and test chosen models with everything they need; the rest of the warehouse stays as it is."""
    return selection_plan.run_selected_models(spark, _all_raw(spark, data_dir), out_dir or _warehouse_root(spark, data_dir),
                                              as_of, selection, build, test)


def _warehouse_root(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "telmart", f"warehouse-{_source_tag(data_dir)}")


def stored_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A model as the last warehouse build of this source stored it, in this session or an earlier one."""
    return warehouse.stored_model(spark, _warehouse_root(spark, data_dir), name)


def release_warehouse(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF, url: str | None = None,
                      user: str = "warehouse", password: str | None = None) -> DataFrame:
    """Nightly run: store facts and marts, test the stored tables, publish the marts.

    Without ``url`` the marts go to a new embedded database, protected by ``password`` or, if
    there is none, by one drawn for this run.
    """
    login = {"user": user, "password": password or secrets.token_urlsafe(16)}
    if url is None:
        url = jdbc.create_protected_derby(spark, local_path(fresh_work_path(spark, "release_db")), login)
    return release.release_warehouse(spark, _all_raw(spark, data_dir), _warehouse_root(spark, data_dir), as_of, url, login)


# ---------------------------------------------------------------- reports

def current_invoices(spark: SparkSession, data_dir: str,
                     columns: tuple[str, ...] | None = None) -> DataFrame:
    """Current version (last arrived row) of every invoice.

    ``columns`` (besides invoice_id) narrows the versions carried through the
    shuffle to what a report reads; by default all raw columns are kept.
    """
    raw = _raw(spark, data_dir, "fact_billing", with_arrival=True)
    if columns is not None:
        raw = raw.select("invoice_id", *[c for c in columns if c != "invoice_id"], ARRIVAL)
    return versions.current_invoices(raw)


def monthly_usage_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage totals per customer and month."""
    return analytics.monthly_usage_by_customer(_raw(spark, data_dir, "fact_usage"))


def usage_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage totals and active customers per plan category and month."""
    return analytics.usage_by_category_month(_raw(spark, data_dir, "fact_usage"),
                                             _raw(spark, data_dir, "dim_product"))


def top_data_users_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten heaviest data users of each month."""
    return analytics.top_data_users_per_month(_raw(spark, data_dir, "fact_usage"))


def bundle_penetration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by number of plan categories used, per month."""
    return analytics.bundle_penetration_by_month(_raw(spark, data_dir, "fact_usage"),
                                                 _raw(spark, data_dir, "dim_product"))


def monthly_billing_summary(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Billing totals per due month over current invoice versions."""
    return analytics.monthly_billing_summary(current_invoices(spark, data_dir), as_of)



def _plan_history_rows(spark: SparkSession, data_dir: str) -> int:
    """Invoices and plan changes that meet when invoices are matched to plans."""
    return sum(_raw(spark, data_dir, t).count() for t in ("fact_billing", "fact_movement"))


def revenue_by_plan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed revenue per due month and the plan each customer held on the due date."""
    current = current_invoices(spark, data_dir,
                               ("customer_id", "due_date_id", "total_amount", "paid_amount"))
    return analytics.revenue_by_plan_month(current,
                                           _raw(spark, data_dir, "fact_movement"),
                                           stg_products(spark, data_dir), _plan_history_rows(spark, data_dir))


def collection_recovery_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices first seen overdue and later paid, per due month."""
    raw = _raw(spark, data_dir, "fact_billing", with_arrival=True)
    return analytics.collection_recovery_by_month(raw, ARRIVAL)


def arpu_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed revenue per billed customer, per plan category and due month."""
    current = current_invoices(spark, data_dir,
                               ("customer_id", "due_date_id", "total_amount", "paid_amount"))
    return analytics.arpu_by_category_month(current, _raw(spark, data_dir, "fact_movement"),
                                            stg_products(spark, data_dir), _plan_history_rows(spark, data_dir))


def revenue_leakage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer months billed below the fee of the plan held, per due month."""
    current = current_invoices(spark, data_dir,
                               ("customer_id", "due_date_id", "total_amount", "paid_amount"))
    return analytics.revenue_leakage_by_month(current, _raw(spark, data_dir, "fact_movement"),
                                              stg_products(spark, data_dir), _plan_history_rows(spark, data_dir))

def top_overdue_customers(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The 100 customers owing most on overdue invoices."""
    return analytics.top_overdue_customers(current_invoices(spark, data_dir), as_of)


def receivables_aging(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Overdue receivables by payment method and aging bucket."""
    return analytics.receivables_aging(current_invoices(spark, data_dir),
                                       _raw(spark, data_dir, "dim_customer"), as_of)


def invoice_outstanding_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount still owed on each invoice row."""
    return analytics.invoice_outstanding_amount(stg_billing(spark, data_dir))


def invoice_payment_status(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Payment behaviour and credit band of each invoice row."""
    return analytics.invoice_payment_status(int_billing(spark, data_dir), as_of)


def customer_payment_behaviour(spark: SparkSession, data_dir: str,
                               as_of: _dt.date = AS_OF) -> DataFrame:
    """Per-customer payment behaviour over current invoice versions."""
    return analytics.customer_payment_behaviour(current_invoices(spark, data_dir), as_of)


def campaign_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends, recipients, clicks and click rate per campaign."""
    return analytics.campaign_click_rates(_raw(spark, data_dir, "fact_campaign_dispatch"),
                                          _raw(spark, data_dir, "dim_campaign"))


def campaign_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited plan changes, revenue and converted recipients per campaign."""
    dim_campaign = _raw(spark, data_dir, "dim_campaign")
    attributed = enrich.attribute_campaign(_raw(spark, data_dir, "fact_movement"), dim_campaign)
    return analytics.campaign_conversions(attributed, _raw(spark, data_dir, "fact_campaign_dispatch"),
                                          dim_campaign)



def campaign_uplift_by_channel(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Conversion rate of messaged versus not-messaged customers per dispatch channel."""
    return analytics.campaign_uplift_by_channel(
        _raw(spark, data_dir, "dim_customer"), _raw(spark, data_dir, "dim_campaign"),
        _raw(spark, data_dir, "fact_campaign_dispatch"), _raw(spark, data_dir, "fact_movement"), as_of)

def movement_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue change of each plan change net of discount."""
    return analytics.movement_revenue_impact(stg_movements(spark, data_dir))


def plan_movement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan changes between plan categories, per movement type."""
    return analytics.plan_movement_matrix(int_movements(spark, data_dir))


def customer_active_window(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Each customer's active period."""
    return analytics.customer_active_window(_raw(spark, data_dir, "dim_customer"), as_of)


def churn_by_signup_cohort(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Churn per signup month."""
    return analytics.churn_by_signup_cohort(_raw(spark, data_dir, "dim_customer"), as_of)



def retention_by_signup_cohort(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Retention curve of every signup month."""
    return analytics.retention_by_signup_cohort(_raw(spark, data_dir, "dim_customer"), as_of)


def subscriber_base_by_month(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Subscriber base, gains, cancellations and churn rate per month."""
    return analytics.subscriber_base_by_month(_raw(spark, data_dir, "dim_customer"), as_of)

def churn_by_ticket_count(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Churn by number of support tickets opened."""
    return analytics.churn_by_ticket_count(_raw(spark, data_dir, "dim_customer"),
                                           _raw(spark, data_dir, "fact_support_tickets"), as_of)


def customer_profile(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """One profile row per customer."""
    return analytics.customer_profile(
        _raw(spark, data_dir, "dim_customer"), stg_products(spark, data_dir),
        _raw(spark, data_dir, "fact_movement"),
        current_invoices(spark, data_dir, ("customer_id", "paid_amount")),
        _raw(spark, data_dir, "fact_usage"), _raw(spark, data_dir, "fact_support_tickets"), as_of)



def customer_segments(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Six segments of customers with similar payments, usage, tickets and tenure."""
    return segments.customer_segments(customer_profile(spark, data_dir, as_of))


def customer_lifetime_value(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Paid to date plus expected future billing at the current plan's fee, per customer."""
    return analytics.customer_lifetime_value(
        _raw(spark, data_dir, "dim_customer"), stg_products(spark, data_dir),
        _raw(spark, data_dir, "fact_movement"),
        current_invoices(spark, data_dir, ("customer_id", "paid_amount")), as_of)

def support_ticket_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per month, channel and reason with normalised spelling."""
    return analytics.support_ticket_volume(_raw(spark, data_dir, "fact_support_tickets"))


def ticket_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours to resolve tickets, and tickets reopened, per support channel and contact reason."""
    return analytics.ticket_resolution_time(_raw(spark, data_dir, "fact_support_tickets"),
                                            _raw(spark, data_dir, "fact_ticket_event"))


def receivables_rollforward(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Opening balance, charges, collections and closing balance of receivables per month."""
    current = current_invoices(spark, data_dir, ("due_date_id", "payment_date_id", "total_amount", "paid_amount"))
    return analytics.receivables_rollforward(current, as_of)


def plan_holdings_by_month(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Plans each customer holds in each month, by subscriptions."""
    return subscriptions.plan_holdings_by_month(_raw(spark, data_dir, "fact_subscription"), as_of)


def cross_sell_offers(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The plan to offer each customer next, from a category they lack."""
    return subscriptions.cross_sell_offers(_raw(spark, data_dir, "fact_subscription"),
                                           _raw(spark, data_dir, "dim_product"), as_of)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods of customer master data, merged into the stored history of this source."""
    return history_plan.merge_customer_changes(
        spark, work_path(spark, "telmart", f"customer_history-{_source_tag(data_dir)}"), _raw(spark, data_dir, "dim_customer_change"))


def payment_switch_effect(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Invoices paid on time before and after customers switched their payment method."""
    current = current_invoices(spark, data_dir, ("customer_id", "due_date_id", "payment_date_id", "invoice_status"))
    return history.payment_switch_effect(customer_history(spark, data_dir), current, as_of)


def receivables_restatements(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Closing receivables of each month as known then and at the end of every later month."""
    return restatements.receivables_restatements(_raw(spark, data_dir, "fact_invoice_version"), as_of)


def invoice_run(spark: SparkSession, data_dir: str, month: _dt.date = _dt.date(2026, 6, 1),
                due: _dt.date = _dt.date(2026, 7, 15)) -> DataFrame:
    """The month's invoices for all plans held, stored; a rerun replaces them."""
    invoices = invoicing.invoice_run(*(_raw(spark, data_dir, t) for t in ("fact_subscription", "dim_product", "fact_billing")), month, due)
    return _stored(invoices, f"invoices-{month:%Y-%m}", data_dir)


def churn_training_set(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """What was known of each customer at the start of every quarter, and whether they cancelled in it."""
    current = current_invoices(spark, data_dir, ("customer_id", "due_date_id", "payment_date_id", "total_amount", "paid_amount"))
    tables = (_raw(spark, data_dir, t) for t in ("fact_usage", "fact_support_tickets", "fact_movement"))
    return churn_training.churn_training_set(_raw(spark, data_dir, "dim_customer"), customer_history(spark, data_dir), *tables, current, as_of)


def person_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts belong to the same person."""
    return persons.person_accounts(_raw(spark, data_dir, "dim_customer"))


# ---------------------------------------------------------------- data quality

def _all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _raw(spark, data_dir, name) for name in RAW_TABLES}


def duplicate_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values found more than once in any raw table."""
    return quality.duplicate_raw_keys(_all_raw(spark, data_dir))


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with NULL in a required column."""
    return quality.missing_required_values(_all_raw(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose foreign key has no parent."""
    return quality.orphan_references(_all_raw(spark, data_dir))


def negative_invoice_amounts(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Invoice fact rows with a negative billed or paid amount."""
    fct = marts.mart_fct_billing(billing_days_to_pay(spark, data_dir, as_of))
    return quality.negative_invoice_amounts(fct)


def facts_outside_active_window(spark: SparkSession, data_dir: str,
                                as_of: _dt.date = AS_OF) -> DataFrame:
    """Invoices, plan changes and tickets dated outside the customer's active period."""
    return quality.facts_outside_active_window(
        _raw(spark, data_dir, "dim_customer"), _raw(spark, data_dir, "fact_billing"),
        _raw(spark, data_dir, "fact_movement"), _raw(spark, data_dir, "fact_support_tickets"), as_of)


def warehouse_models(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> dict[str, DataFrame]:
    """All raw tables and the 18 models as DataFrames (nothing stored)."""
    return warehouse.all_models(spark, _all_raw(spark, data_dir), as_of)


def run_data_tests(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The warehouse's 75 declared data tests with failures and status."""
    return quality.run_checks(warehouse_models(spark, data_dir, as_of), quality.warehouse_suite(),
                              warehouse.about_rows(_all_raw(spark, data_dir)))


# ---------------------------------------------------------------- stored tables

def _source_tag(data_dir: str) -> str:
    """Short stable tag of a source folder, to keep its stored tables apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def merge_invoice_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw invoices into the stored current-invoices table of this source."""
    root = work_path(spark, "telmart", "tables", f"current_invoices-{_source_tag(data_dir)}")
    batch = _raw(spark, data_dir, "fact_billing", with_arrival=True)
    return merge.merge_into(spark, root, batch, key="invoice_id")


def quarantine_invalid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined invoices; return the quarantined rows with reasons."""
    base = work_path(spark, "telmart", "tables", f"quarantine-{_source_tag(data_dir)}")
    _, quarantined = quarantine.quarantine_invoices(
        _raw(spark, data_dir, "fact_billing"), _raw(spark, data_dir, "dim_customer"),
        f"{base}/clean_invoices", f"{base}/quarantined_invoices")
    return quarantined


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw table as a CSV folder and report the round trip."""
    out = work_path(spark, "telmart", "export", f"raw_csv-{_source_tag(data_dir)}")
    return export.export_and_verify(spark, _all_raw(spark, data_dir), out)


def publish_billing_status_jdbc(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF,
                                url: str | None = None) -> DataFrame:
    """Land the billing-status mart in a database table and read it back.

    Without ``url`` an embedded Derby database in the work folder is used.
    """
    mart = marts.mart_billing_status_from_staged(stg_billing(spark, data_dir),
                                                 stg_customers(spark, data_dir), as_of)
    if url is None:
        url = jdbc.derby_url(local_path(work_path(spark, "telmart", "derby", "warehouse_db")))
    jdbc.publish_jdbc(mart, url, "mart_billing_status")
    return jdbc.read_jdbc(spark, url, "mart_billing_status", schema=mart.schema)


# ---------------------------------------------------------------- roster documents

FALLBACK_ROSTER = payloads.Roster(
    number=2, people=(("Fallback Base", "Ada Placeholder"), ("Fallback Base", "Ben Standin")))
GREETING = "Hello! :)"


def explode_crew_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One greeting row per person listed in each polled roster document."""
    return payloads.explode_json_records(_raw(spark, data_dir, "crew_payloads"), "body",
                                         FALLBACK_ROSTER, GREETING)


# ---------------------------------------------------------------- generators

GEN_SEED = 7


def gen_usage(spark: SparkSession, data_dir: str, n: int = 200_000, seed: int = GEN_SEED,
              as_of: _dt.date = AS_OF) -> DataFrame:
    """Synthetic usage records for the stored customers and plans."""
    return synth.gen_usage(_raw(spark, data_dir, "dim_customer"), _raw(spark, data_dir, "dim_product"),
                           n, seed, as_of)


def gen_billing(spark: SparkSession, data_dir: str, n: int = 200_000, seed: int = GEN_SEED,
                as_of: _dt.date = AS_OF) -> DataFrame:
    """Synthetic invoices for the stored customers."""
    return synth.gen_billing(_raw(spark, data_dir, "dim_customer"), n, seed, as_of)


def gen_support_tickets(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = GEN_SEED,
                        as_of: _dt.date = AS_OF) -> DataFrame:
    """Synthetic support tickets for the stored customers."""
    return synth.gen_support_tickets(_raw(spark, data_dir, "dim_customer"), n, seed, as_of)


def gen_campaign_dispatches(spark: SparkSession, data_dir: str, n: int = 200_000,
                            seed: int = GEN_SEED) -> DataFrame:
    """Synthetic campaign messages for the stored customers and campaigns."""
    return synth.gen_campaign_dispatches(_raw(spark, data_dir, "dim_customer"),
                                         _raw(spark, data_dir, "dim_campaign"), n, seed)


def gen_movements(spark: SparkSession, data_dir: str, n: int = 200_000, seed: int = GEN_SEED,
                  as_of: _dt.date = AS_OF) -> DataFrame:
    """Synthetic plan changes for the stored customers, plans and campaigns."""
    return synth.gen_movements(_raw(spark, data_dir, "dim_customer"), _raw(spark, data_dir, "dim_product"),
                               _raw(spark, data_dir, "dim_campaign"), n, seed, as_of)


def generate_raw_tables(spark: SparkSession, data_dir: str, seed: int = GEN_SEED,
                        as_of: _dt.date = AS_OF) -> DataFrame:
    """Generate a full raw data set as large as the given one and write it as CSV."""
    raw = _all_raw(spark, data_dir)
    n = {name: df.count() for name, df in raw.items()}
    sizes = generate.TableSizes(
        customers=n["dim_customer"], campaigns=n["dim_campaign"], billing=n["fact_billing"],
        movements=n["fact_movement"], usage=n["fact_usage"],
        dispatches=n["fact_campaign_dispatch"], tickets=n["fact_support_tickets"])
    out = work_path(spark, "telmart", "generated", f"raw-{_source_tag(data_dir)}-{seed}")
    return generate.generate_raw_tables(spark, raw["dim_product"], sizes, seed, as_of, out)


# ---------------------------------------------------------------- approximations and models

def approx_distinct_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct recipients per campaign and month."""
    return approx.approx_distinct_recipients(_raw(spark, data_dir, "fact_campaign_dispatch"))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate usage quantiles per plan category."""
    return approx.approx_usage_quantiles(_raw(spark, data_dir, "fact_usage"),
                                         _raw(spark, data_dir, "dim_product"))


def plan_mix_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run plan mix implied by plan-change frequencies."""
    return markov.plan_mix_steady_state(_raw(spark, data_dir, "fact_movement"),
                                        _raw(spark, data_dir, "dim_product"))


def churn_prediction(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Churn probability of every customer."""
    return prediction.churn_prediction(_raw(spark, data_dir, "dim_customer"), as_of)


def late_payment_prediction(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Probability of each current invoice due before as_of remaining unpaid."""
    return prediction.late_payment_prediction(current_invoices(spark, data_dir), _raw(spark, data_dir, "dim_customer"),
                                              as_of, _raw(spark, data_dir, "fact_billing").count())


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer months with data usage far from the customer's own history."""
    return analytics.usage_anomalies(_raw(spark, data_dir, "fact_usage"))


def plan_subscriber_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers gained and lost per plan and month, with running totals."""
    return analytics.plan_subscriber_flow(_raw(spark, data_dir, "fact_movement"), stg_products(spark, data_dir))



def plan_tenure(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Spells on each plan: started, completed with mean length, open with mean age."""
    return analytics.plan_tenure(_raw(spark, data_dir, "fact_movement"), stg_products(spark, data_dir), as_of)


def plan_migration_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per sequence of plans held."""
    return analytics.plan_migration_paths(_raw(spark, data_dir, "fact_movement"))

def gen_customers(spark: SparkSession, data_dir: str, seed: int = GEN_SEED,
                  as_of: _dt.date = AS_OF) -> DataFrame:
    """Synthetic customers, as many as the stored customer table holds."""
    n = _raw(spark, data_dir, "dim_customer").count()
    return synth.gen_customers(spark, n, seed, as_of)


def gen_campaigns(spark: SparkSession, data_dir: str, seed: int = GEN_SEED,
                  as_of: _dt.date = AS_OF) -> DataFrame:
    """Synthetic campaigns, as many as the stored campaign catalog holds."""
    n = _raw(spark, data_dir, "dim_campaign").count()
    return synth.gen_campaigns(spark, n, seed, as_of)

"""Data-quality checks: declared rules that return their offending rows.

A check returns the rows (or key values) that break its rule; zero rows is a
pass.  :func:`run_checks` evaluates a whole suite and reports one row per
check.  Row-level rules (NULLs, value comparisons) of one table share a single
scan and aggregate; uniqueness is a grouped count and referential integrity a
left anti join, both of which Spark evaluates with partial aggregation or
skew-aware joins.  Offenders of all key checks are stacked and counted by one
final aggregate, so the whole report is computed by one action.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telmart.functions.columns import has_active_window, key_to_date, window_end
from telmart.operators.joins import dealt_by_key, hashed_when_large, sized_broadcast
from telmart.sources.schemas import PRIMARY_KEYS, REFERENCES, REQUIRED_COLUMNS


# ---------------------------------------------------------------- single checks

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` seen more than once, with its count."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no match in ``parent.field``."""
    keys = parent.select(F.col(field).alias("__parent_key"))
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL result passes."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


# ---------------------------------------------------------------- suites

@dataclass(frozen=True)
class Check:
    """One declared data test.

    ``test`` is ``not_null``, ``unique``, ``relationships`` or
    ``expression_is_true``.  Relationships name a parent model and column;
    expressions give SQL text evaluated against the column (e.g. ``>= 0``).
    """
    table: str
    column: str
    test: str
    parent: str | None = None
    parent_column: str | None = None
    expression: str | None = None


def _row_level_counts(df: DataFrame, checks: list[tuple[int, Check]]) -> DataFrame:
    """``(check, failures)`` for all NULL and comparison checks of one table, in one scan."""
    counts = []
    for _, ck in checks:
        if ck.test == "not_null":
            bad = F.col(ck.column).isNull()
        else:
            predicate = F.expr(f"`{ck.column}` {ck.expression}")
            bad = ~F.coalesce(predicate, F.lit(True))
        counts.append(F.count(F.when(bad, 1)).alias(f"c{len(counts)}"))
    agg = df.agg(*counts)
    rows = F.array(*[F.struct(F.lit(idx).alias("__check"), F.col(f"c{i}").cast("bigint").alias("__n"))
                     for i, (idx, _) in enumerate(checks)])
    return agg.select(F.inline(rows))


def run_checks(tables: dict[str, DataFrame], suite: list[Check], rows: dict[str, int] | None = None) -> DataFrame:
    """Evaluate a suite and report ``(table_name, column_name, test, failures, status)``.

    ``status`` is ``pass`` for zero failures, ``fail`` otherwise, and ``error``
    (with NULL failures) when the table or a named column does not exist; a
    broken check never stops the others.

    A uniqueness check groups the rows by its column, so it also counts the NULLs of that column
    for a not_null check: the table and the joins behind it are computed once for both.
    Offending keys of every uniqueness and relationship check (the latter
    with the number of child rows per key, counted before the anti join) are
    tagged with the check's number and stacked, so one final aggregate
    counts them all;
    the row-level checks of a table share one scan.  ``rows`` tells about how many rows the tables have, so
    that the keys of large ones are grouped in parts of bounded size.  The suite itself (one
    row per declared check) is the left side of the report, so checks without
    offenders report zero.
    """
    spark = next(iter(tables.values())).sparkSession
    offenders: list[DataFrame] = []
    counted: list[DataFrame] = []
    row_level: dict[str, list[tuple[int, Check]]] = {}
    declared = []
    numbers = {(ck.table, ck.column, ck.test): idx for idx, ck in enumerate(suite)}
    # The not_null check that a uniqueness check answers, too.
    nulls_of = {idx: numbers[(table, column, "not_null")] for (table, column, test), idx in numbers.items()
                if test == "unique" and (table, column, "not_null") in numbers}

    def exists(table: str | None, column: str | None) -> bool:
        return table in tables and column in tables[table].columns

    for idx, ck in enumerate(suite):
        ok = exists(ck.table, ck.column) and (
            ck.test != "relationships" or exists(ck.parent, ck.parent_column))
        ok = ok and ck.test in ("not_null", "expression_is_true", "unique", "relationships")
        declared.append((idx, ck.table, ck.column, ck.test, ok))
        if not ok:
            continue
        if idx in nulls_of.values():
            continue
        if ck.test in ("not_null", "expression_is_true"):
            row_level.setdefault(ck.table, []).append((idx, ck))
        elif ck.test == "unique":
            offenders.append(_repeated_or_null(tables[ck.table], ck.column, idx, nulls_of.get(idx), (rows or {}).get(ck.table, 0)))
        else:
            offenders.append(_orphan_row_counts(tables[ck.table], ck.column,
                                                tables[ck.parent], ck.parent_column)
                             .select(F.lit(idx).alias("__check"), "__rows"))

    for checks in row_level.values():
        counted.append(_row_level_counts(tables[checks[0][1].table], checks))
    if offenders:
        counted.append(_union(offenders).groupBy("__check").agg(F.sum("__rows").cast("bigint").alias("__n")))
    suite_df = spark.createDataFrame(
        declared, "__check int, table_name string, column_name string, test string, __ok boolean")
    report = suite_df.join(_union(counted), "__check", "left") if counted else suite_df.withColumn("__n", F.lit(None))
    failures = F.when(F.col("__ok"), F.coalesce(F.col("__n"), F.lit(0)).cast("bigint"))
    status = (F.when(~F.col("__ok"), F.lit("error"))
              .when(failures == 0, F.lit("pass")).otherwise(F.lit("fail")))
    return report.select("table_name", "column_name", "test", failures.alias("failures"),
                         status.alias("status"))


def _repeated_or_null(df: DataFrame, column: str, unique: int, not_null: int | None, rows: int = 0) -> DataFrame:
    """``(__check, __rows)``: 1 for each repeated value, and the rows without one for the check ``not_null``."""
    keys = dealt_by_key(df.select(F.col(column).alias("__key")), "__key", rows)
    per_value = keys.groupBy("__key").agg(F.count(F.lit(1)).alias("__rows"))
    missing = F.col("__key").isNull()
    broken = ~missing & (F.col("__rows") > 1) if not_null is None else missing | (F.col("__rows") > 1)
    return per_value.filter(broken).select(F.when(missing, F.lit(not_null)).otherwise(F.lit(unique)).cast("int").alias("__check"),
                                           F.when(missing, F.col("__rows")).otherwise(F.lit(1)).cast("bigint").alias("__rows"))


def _orphan_row_counts(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """``(key, __rows)`` for every non-NULL child key without a parent, with its row count.

    Child rows are counted per key first (partially on every task), so the
    anti join sees each key once however many rows a hot key carries; the
    summed counts equal the number of offending rows.
    """
    per_key = (child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("__key"))
               .agg(F.count(F.lit(1)).alias("__rows")))
    keys = parent.select(F.col(field).alias("__parent_key"))
    return per_key.join(keys, F.col("__key") == F.col("__parent_key"), "left_anti")


def _key_pair(table: str, column: str) -> list[Check]:
    return [Check(table, column, "not_null"), Check(table, column, "unique")]


def warehouse_suite() -> list[Check]:
    """The warehouse's 75 declared data tests."""
    suite: list[Check] = []
    for table, key in PRIMARY_KEYS.items():
        suite += _key_pair(table, key)
    suite.append(Check("fact_movement", "customer_id", "not_null"))
    for table, key in (("stg_customers", "customer_id"), ("stg_products", "product_id"),
                       ("stg_campaigns", "campaign_id"), ("stg_date", "date_day"),
                       ("stg_billing", "invoice_id"), ("stg_movements", "movement_id"),
                       ("stg_usage", "usage_id"), ("stg_campaign_dispatches", "dispatch_id"),
                       ("stg_support_tickets", "ticket_id")):
        suite += _key_pair(table, key)
    for table in ("stg_billing", "stg_movements", "stg_usage", "stg_campaign_dispatches",
                  "stg_support_tickets"):
        suite.append(Check(table, "customer_id", "not_null"))
        suite.append(Check(table, "customer_id", "relationships", "stg_customers", "customer_id"))
    suite.append(Check("stg_movements", "previous_product_id", "relationships", "stg_products", "product_id"))
    suite.append(Check("stg_movements", "new_product_id", "relationships", "stg_products", "product_id"))
    suite.append(Check("stg_movements", "conversion_campaign_id", "relationships",
                       "stg_campaigns", "campaign_id"))
    suite.append(Check("stg_usage", "product_id", "not_null"))
    suite.append(Check("stg_usage", "product_id", "relationships", "stg_products", "product_id"))
    suite.append(Check("stg_campaign_dispatches", "campaign_id", "not_null"))
    suite.append(Check("stg_campaign_dispatches", "campaign_id", "relationships",
                       "stg_campaigns", "campaign_id"))
    for table, key in (("int_billing", "invoice_id"), ("int_movements", "movement_id"),
                       ("int_usage", "usage_id"), ("int_campaign_dispatches", "dispatch_id"),
                       ("int_support_tickets", "ticket_id")):
        suite += _key_pair(table, key)
    suite.append(Check("int_movements", "customer_id", "not_null"))
    for table, key in (("mart_customers", "customer_id"), ("mart_fct_billing", "invoice_sk"),
                       ("mart_fct_movements", "movement_sk")):
        suite += _key_pair(table, key)
    for table, column in (("mart_fct_billing", "total_amount"), ("mart_fct_billing", "paid_amount"),
                          ("mart_billing_status", "total_amount")):
        suite.append(Check(table, column, "not_null"))
        suite.append(Check(table, column, "expression_is_true", expression=">= 0"))
    return suite


# ---------------------------------------------------------------- raw-table audits

def duplicate_raw_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL primary-key value found on two or more rows of a raw table."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        dup = check_unique(raw[table].select(key), key)
        parts.append(dup.select(F.lit(table).alias("table_name"),
                                F.col(key).cast("bigint").alias("key_value"),
                                F.col("occurrences").cast("bigint").alias("occurrences")))
    return _union(parts)


def missing_required_values(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per raw row and required column that is NULL there.

    Each table is scanned once: the names of its NULL required columns are
    collected into an array per row and exploded.
    """
    parts = []
    for table, columns in REQUIRED_COLUMNS.items():
        key = PRIMARY_KEYS[table]
        names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
        df = raw[table]
        any_null = F.lit(False)
        for c in columns:
            any_null = any_null | F.col(c).isNull()
        parts.append(df.filter(any_null)
                     .select(F.lit(table).alias("table_name"), F.explode(names).alias("column_name"),
                             F.col(key).cast("bigint").alias("row_key")))
    return _union(parts)


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no parent row.

    References to the same parent are stacked into one DataFrame first, so
    each parent table is joined (anti join) once.
    """
    by_parent: dict[tuple[str, str], list[DataFrame]] = {}
    for child, column, parent, field in REFERENCES:
        key = PRIMARY_KEYS[child]
        refs = (raw[child].filter(F.col(column).isNotNull())
                .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                        F.col(key).cast("bigint").alias("row_key"),
                        F.col(column).cast("bigint").alias("missing_key")))
        by_parent.setdefault((parent, field), []).append(refs)
    parts = []
    for (parent, field), refs in by_parent.items():
        keys = raw[parent].select(F.col(field).cast("bigint").alias("__pk"))
        keys = hashed_when_large(keys) if parent == "dim_customer" else sized_broadcast(keys)
        stacked = _union(refs)
        parts.append(stacked.join(keys, stacked["missing_key"] == keys["__pk"], "left_anti"))
    return _union(parts)


def negative_invoice_amounts(mart_fct_billing: DataFrame) -> DataFrame:
    """One row per invoice row and amount column whose value is below zero."""
    cols = ("total_amount", "paid_amount")
    found = F.array_compact(F.array(*[
        F.when(F.col(c) < 0, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("amount")))
        for c in cols]))
    neg = F.lit(False)
    for c in cols:
        neg = neg | (F.col(c) < 0)
    return (mart_fct_billing.filter(neg)
            .select("invoice_sk", F.explode(found).alias("__f"))
            .select("invoice_sk", "__f.column_name", "__f.amount"))


def facts_outside_active_window(dim_customer: DataFrame, fact_billing: DataFrame,
                                fact_movement: DataFrame, fact_support_tickets: DataFrame,
                                as_of: _dt.date | str) -> DataFrame:
    """Invoices, plan changes and tickets dated outside their customer's active period.

    The three facts are stacked into one (table, key, customer, date) frame
    and meet the customer table in a single join.  Rows of NULL or unknown
    customers are skipped (inner join).
    """
    events = _union([
        fact_billing.select(F.lit("fact_billing").alias("table_name"),
                            F.col("invoice_id").alias("row_key"), "customer_id",
                            key_to_date("due_date_id").alias("event_date")),
        fact_movement.select(F.lit("fact_movement").alias("table_name"),
                             F.col("movement_id").alias("row_key"), "customer_id",
                             key_to_date("date_id").alias("event_date")),
        fact_support_tickets.select(F.lit("fact_support_tickets").alias("table_name"),
                                    F.col("ticket_id").alias("row_key"), "customer_id",
                                    key_to_date("open_date_id").alias("event_date")),
    ]).filter(F.col("customer_id").isNotNull())
    windows = dim_customer.select(
        F.col("customer_id").alias("__cid"), "signup_date",
        window_end("cancellation_date", as_of).alias("__end"),
        has_active_window("signup_date", "cancellation_date", as_of).alias("__active"))
    windows = hashed_when_large(windows)
    j = events.join(windows, events["customer_id"] == windows["__cid"], "inner")
    inside = (F.col("__active") & (F.col("event_date") >= F.col("signup_date"))
              & (F.col("event_date") <= F.col("__end")))
    return (j.filter(~F.coalesce(inside, F.lit(False)))
            .select("table_name", F.col("row_key").cast("bigint").alias("row_key"),
                    "customer_id", "event_date"))


# ---------------------------------------------------------------- quarantine

QUARANTINE_RULES = ("missing_customer", "unknown_customer", "negative_amount", "repeated_invoice_id")


def classify_invoice_rules(fact_billing: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Raw invoices plus ``reason``: the first rule broken, or NULL for a clean row.

    Rules in order: customer_id NULL; customer_id not in the customer table;
    a negative billed or paid amount; an invoice_id present on more than one
    row (every row of that id is quarantined).  Ids are counted with a
    grouped aggregate joined back, and known customers come from a distinct
    key list, so no input row is ever multiplied.
    """
    repeated = (fact_billing.groupBy(F.col("invoice_id").alias("__iid"))
                .agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1))
    known = dim_customer.select(F.col("customer_id").alias("__cid")).distinct()
    b = (fact_billing
         .join(known, fact_billing["customer_id"] == known["__cid"], "left")
         .join(repeated, fact_billing["invoice_id"] == repeated["__iid"], "left"))
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
              .when(F.col("__cid").isNull(), F.lit("unknown_customer"))
              .when((F.col("total_amount") < 0) | (F.col("paid_amount") < 0), F.lit("negative_amount"))
              .when(F.col("__iid").isNotNull(), F.lit("repeated_invoice_id")))
    return b.select(*[F.col(c) for c in fact_billing.columns], reason.alias("reason"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

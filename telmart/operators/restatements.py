"""Restated receivables: how closing balances change as later invoice versions arrive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telmart.functions.columns import MONEY_SUM, as_date_literal, key_month, to_money


def receivables_restatements(versions: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """The balance at the end of each month, as known at the end of that month and of every later one.

    A version changes what is known from its load month on: it adds its own amounts and takes back
    those of the version it replaces.  These changes are summed by load month and by the month they fall
    due or are paid, so only a small grid of months is left to add up.
    """
    last = F.add_months(F.trunc(as_date_literal(as_of), "month"), -1)
    due = key_month("due_date_id")
    version = F.struct("load_seq", due.alias("due"), F.coalesce(key_month("payment_date_id"), due).alias("paid_on"),
                       to_money("total_amount").alias("total"), to_money("paid_amount").alias("paid"))
    monthly = (versions.withColumn("known_month", key_month("load_date_id")).filter(F.col("known_month") <= last)
               .groupBy("invoice_id", "known_month").agg(F.max_by(version, "load_seq").alias("new")))
    by_month = Window.partitionBy("invoice_id").orderBy("known_month")
    newest = F.max("new.load_seq").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    replaced = (monthly.withColumn("newest", newest).filter("newest is null or new.load_seq > newest")
                .withColumn("old", F.lag("new").over(by_month)))
    changes = F.array(*[F.struct(F.col(month).alias("balance_month"), amount.alias("change")) for month, amount in (
        ("new.due", F.col("new.total")), ("new.paid_on", -F.col("new.paid")), ("old.due", -F.col("old.total")), ("old.paid_on", F.col("old.paid")))])
    sums = (replaced.select("known_month", F.inline(changes)).filter("balance_month is not null")
            .groupBy("known_month", "balance_month").agg(F.sum("change").alias("change")))

    # From here on there is one row per pair of months.
    first = F.min("known_month").over(Window.partitionBy())
    sums = (sums.select("known_month", F.greatest("balance_month", first).alias("balance_month"), "change")
            .groupBy("known_month", "balance_month").agg(F.sum("change").alias("change")))
    months = F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))
    grid = (sums.agg(F.min("known_month").alias("first")).filter("first is not null")
            .select(F.explode(months).alias("balance_month"), months.alias("months"))
            .select("balance_month", F.explode("months").alias("known_month")))
    known = Window.partitionBy("balance_month").orderBy("known_month")
    until = Window.partitionBy("known_month").orderBy("balance_month")
    balances = (grid.join(sums, ["known_month", "balance_month"], "left")
                .withColumn("change", F.sum(F.coalesce("change", F.lit(0))).over(known))
                .withColumn("balance", F.sum("change").over(until).cast(MONEY_SUM)))
    return balances.filter("known_month >= balance_month").select(
        "balance_month", "known_month", "balance",
        (F.col("balance") - F.first("balance").over(known)).cast(MONEY_SUM).alias("revision"))

"""Plans that customers hold by their subscriptions: holdings per month and cross-selling offers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.functions.columns import as_date_literal, key_to_date
from telmart.operators.joins import sized_broadcast


def plan_holdings_by_month(fact_subscription: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Every plan a customer holds on at least one day of a month.

    A subscription is held from its start to its end day, or through ``as_of`` while it has no
    end; days after ``as_of`` don't count.  Each subscription becomes one row per month, and the
    plans of a customer's month are gathered as a set: partial on every task and never larger
    than the catalog.  ``plans_held`` is the size of that set.
    """
    day = as_date_literal(as_of)
    spans = fact_subscription.select(
        "customer_id", "product_id", key_to_date("start_date_id").alias("since"),
        F.least(F.coalesce(key_to_date("end_date_id"), day), day).alias("until"))
    months = F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    held = (spans.filter(F.col("since") <= F.col("until"))
            .select("customer_id", F.explode(months).alias("month"), "product_id")
            .groupBy("customer_id", "month").agg(F.collect_set("product_id").alias("plans")))
    return held.select("customer_id", "month", F.explode("plans").alias("product_id"),
                       F.size("plans").alias("plans_held"))


def cross_sell_offers(fact_subscription: DataFrame, dim_product: DataFrame,
                      as_of: _dt.date | str) -> DataFrame:
    """The plan to offer each customer next, from a category they hold no plan of.

    The affinity of a held plan to another is the share of its holders who hold the other too.
    A candidate scores its greatest affinity over the customer's plans; the best score wins, then
    the smallest product_id.  Candidates that nobody combines with the customer's plans are not offered.

    Customers with the same plans get the same offer, so affinities and offers are worked out
    for each distinct set of plans, of which there are few, and joined back to the customers.
    """
    plans = sized_broadcast(dim_product.filter("product_id is not null").dropDuplicates(["product_id"])
                            .select("product_id", "category"))
    day = F.date_format(as_date_literal(as_of), "yyyyMMdd").cast("int")
    customers = (fact_subscription
                 .filter((F.col("start_date_id") <= day) & (F.col("end_date_id").isNull() | (F.col("end_date_id") >= day)))
                 .join(plans, "product_id")
                 .groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("plans"),
                                             F.collect_set("category").alias("categories")))
    sets = customers.groupBy("plans").agg(F.count(F.lit(1)).alias("n"), F.first("categories").alias("categories"))
    together = (sets.select("plans", "n", F.explode("plans").alias("held"))
                .select("held", "n", F.explode("plans").alias("product_id"))
                .groupBy("held", "product_id").agg(F.sum("n").alias("both")))
    holders = together.filter("held = product_id").select("held", F.col("both").alias("holders"))
    affinity = (together.join(holders, "held").join(plans, "product_id")
                .select("held", "product_id", "category", (F.col("both") / F.col("holders")).alias("score")))
    best = F.max(F.struct("score", (-F.col("product_id")).alias("last")))
    offers = (sets.select("plans", "categories", F.explode("plans").alias("held")).join(affinity, "held")
              .filter(~F.array_contains("categories", F.col("category")))
              .groupBy("plans").agg(best.alias("best")))
    return customers.join(offers, "plans").select(
        "customer_id", (-F.col("best.last")).alias("product_id"), F.col("best.score").alias("score"))

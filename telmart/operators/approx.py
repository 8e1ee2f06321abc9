"""Approximate aggregates that stay cheap at any scale.

Distinct recipients use HyperLogLog++ sketches (``approx_count_distinct``) and
usage quantiles use Greenwald-Khanna summaries (``percentile_approx``); both
are merged partially on every task, so a dominant campaign or plan category
never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.functions.columns import key_to_date
from telmart.operators.analytics import distinct_usage
from telmart.operators.joins import sized_broadcast

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_recipients(fact_campaign_dispatch: DataFrame,
                               rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers messaged per campaign and month.

    Copies of a message carry the same customer, so they cannot inflate a
    distinct-count sketch; no de-duplication pass is needed.
    """
    month = F.trunc(key_to_date("date_id"), "month")
    return (fact_campaign_dispatch.groupBy("campaign_id", month.alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("recipients_estimate")))


def approx_usage_quantiles(fact_usage: DataFrame, dim_product: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of data usage per plan category (known plans only)."""
    cats = sized_broadcast(dim_product.select(F.col("product_id").alias("__pid"),
                                              F.col("category").alias("product_category")))
    u = distinct_usage(fact_usage.select("usage_id", "product_id", "data_usage_gb"))
    u = u.join(cats, u["product_id"] == cats["__pid"], "inner")
    q = F.percentile_approx("data_usage_gb", [0.5, 0.9, 0.99], accuracy)
    return (u.groupBy("product_category").agg(q.alias("__q"))
            .select("product_category",
                    F.col("__q")[0].cast("double").alias("p50"),
                    F.col("__q")[1].cast("double").alias("p90"),
                    F.col("__q")[2].cast("double").alias("p99")))

"""Facts and customers stored in buckets of customers, so that joins between them shuffle nothing.

Storing a table shuffles it once; every later join by customer reads both sides bucket by bucket.  A
customer with more rows than a bucket should have would make one task slow, since a join without a
shuffle can't be split.  Such rows lie apart and meet their few customers by broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telmart.operators import enrich, staging

KEY = "customer_id"


@dataclass(frozen=True)
class CustomerBuckets:
    """A stored table: ``even`` in buckets, and the rows of ``hot_customers`` or of no customer in ``hot``."""
    even: DataFrame
    hot: DataFrame
    hot_customers: list[int]


def open_buckets(spark: SparkSession, path: str, buckets: int) -> CustomerBuckets:
    """A table that :func:`store_buckets` wrote to ``path``, in this session or an earlier one."""
    hot = spark.read.parquet(f"{path}/hot")
    name = f"buckets_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in hot.schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) "
              f"INTO {buckets} BUCKETS LOCATION '{path}/even'")
    # At most one such customer for each bucket.
    keys = [r[0] for r in hot.filter(f"{KEY} is not null").select(KEY).distinct().collect()]
    return CustomerBuckets(spark.table(name), hot, keys)


def store_buckets(df: DataFrame, path: str, buckets: int) -> CustomerBuckets:
    """Write a table with a ``customer_id`` to the new folder ``path``, in ``buckets`` buckets of customers."""
    per_customer = df.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count("*").alias("n"))
    limit = max(1, df.count() // buckets)
    keys = [r[0] for r in per_customer.filter(F.col("n") > limit).select(KEY).collect()]
    hot = F.col(KEY).isNull() | F.col(KEY).isin(keys)
    df.filter(hot).write.parquet(f"{path}/hot")
    name = f"buckets_{uuid.uuid4().hex}"
    df.filter(~hot).repartition(buckets, KEY).write.option("path", f"{path}/even").bucketBy(buckets, KEY).sortBy(KEY).saveAsTable(name)
    return open_buckets(df.sparkSession, path, buckets)


def joined_by_bucket(facts: CustomerBuckets, customers: CustomerBuckets,
                     join: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``join`` of facts and customers, both stored in the same number of buckets."""
    few = customers.even.filter(F.col(KEY).isin(facts.hot_customers)).unionByName(
        customers.hot.filter(F.col(KEY).isin(facts.hot_customers)))
    return join(facts.even, customers.even).unionByName(join(facts.hot, F.broadcast(few)))


def int_billing(facts: CustomerBuckets, customers: CustomerBuckets) -> DataFrame:
    """Enriched invoices without a shuffle."""
    return joined_by_bucket(facts, customers, lambda f, c: enrich.int_billing(staging.stg_billing(f), staging.stg_customers(c)))


def int_movements(facts: CustomerBuckets, customers: CustomerBuckets, dim_product: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Enriched plan changes without a shuffle."""
    return joined_by_bucket(facts, customers, lambda f, c: enrich.int_movements(
        staging.stg_movements(f), staging.stg_customers(c), staging.stg_products(dim_product), staging.stg_campaigns(dim_campaign)))


def int_campaign_dispatches(facts: CustomerBuckets, customers: CustomerBuckets, dim_campaign: DataFrame) -> DataFrame:
    """Enriched campaign messages without a shuffle."""
    return joined_by_bucket(facts, customers, lambda f, c: enrich.int_campaign_dispatches(
        staging.stg_campaign_dispatches(f), staging.stg_campaigns(dim_campaign), staging.stg_customers(c)))


def int_support_tickets(facts: CustomerBuckets, customers: CustomerBuckets) -> DataFrame:
    """Enriched support tickets without a shuffle."""
    return joined_by_bucket(facts, customers, lambda f, c: enrich.int_support_tickets(
        staging.stg_support_tickets(f), staging.stg_customers(c)))

"""Accounts of the same person, linked through equal national ids or equal names and birth dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.functions.columns import strip_blanks
from telmart.session import materialised


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a, b``) but the smallest of its component: the node and that smallest one.

    Each round hangs the larger neighbours of every node, then the smaller ones, on the smallest node
    around it.  Chains get shorter by a factor, so long ones take few rounds.  Only counts and a
    checksum of the links reach the driver.
    """
    links = materialised(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen:
            return links
        seen = mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.filter("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialised(smaller.unionByName(lowest.withColumnRenamed("low", "b")).filter("a <> b").distinct())


def person_accounts(dim_customer: DataFrame) -> DataFrame:
    """The person behind each account, named by their smallest customer_id, and how many accounts they have.

    Accounts with the same ssn, or the same name and birth date, are linked, and so are chains of them.
    Blanks around a value and the case of names don't matter; empty values link nobody.
    Every account is linked to the smallest one with its value only, so common values add no more than one link each.
    """
    ssn, name = strip_blanks("ssn"), F.lower(strip_blanks("name"))
    values = F.array(F.when(ssn != "", F.struct(ssn.alias("text"), F.lit(None).cast("date").alias("born"))),
                     F.when((name != "") & F.col("birth_date").isNotNull(), F.struct(name.alias("text"), F.col("birth_date").alias("born"))))
    keys = dim_customer.select("customer_id", F.explode(values).alias("value")).filter("value is not null").select(
        "customer_id", F.xxhash64("value.text", "value.born").alias("hash"), "value")
    first = keys.groupBy("hash", "value").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    same = keys.alias("k").join(first.alias("f"), (F.col("k.hash") == F.col("f.hash")) & F.col("k.value").eqNullSafe(F.col("f.value")))
    persons = smallest_reachable(same.select(F.col("customer_id").alias("a"), "b"))
    several = persons.groupBy("b").agg((F.count("*") + 1).alias("accounts"))
    members = persons.join(several, "b").select("a", "b", "accounts").unionByName(several.select(F.col("b").alias("a"), "b", "accounts"))
    return dim_customer.select("customer_id").join(members, F.col("customer_id") == F.col("a"), "left").select(
        "customer_id", F.coalesce("b", "customer_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts"))

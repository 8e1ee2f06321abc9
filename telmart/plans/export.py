"""Export the raw tables as header CSV and verify the round trip.

Each table is written to its own CSV folder (one file per partition, so the
write is parallel), read back with the raw schema, and compared with the
original as a multiset.  Rows are dealt into parts by their values, and both
sides sum up each part: its rows and their hashes.  Only rows of parts whose sums
differ are compared one by one, so a table that came back whole is never shuffled.
Repeated rows are counted, not collapsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telmart.plans.concurrent import run_side_by_side
from telmart.sources.raw import read_raw_csv, write_raw_csv

EXPORT_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_written", T.LongType(), False),
    T.StructField("rows_read_back", T.LongType(), False),
    T.StructField("rows_changed", T.LongType(), False),
])

# Parts of a table that are summed up apart.
PARTS = 4096


def _part(df: DataFrame) -> Column:
    """The part of a row.  Hashes pass over NULL, so it is told apart by a column of its own."""
    return F.pmod(F.hash(*_told_apart(df)), F.lit(PARTS))


def _told_apart(df: DataFrame) -> list[Column]:
    return [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]


def part_sums(df: DataFrame) -> dict[int, tuple[int, int, int]]:
    """Rows of each part and the sums of both halves of their hashes, the same for any order of rows."""
    rows = df.select(_part(df).alias("part"), F.xxhash64(*_told_apart(df)).alias("h"))
    sums = rows.groupBy("part").agg(F.count("*").alias("n"), F.sum(F.shiftrightunsigned("h", 32)).alias("high"),
                                    F.sum(F.col("h").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
    return {r.part: (r.n, r.high, r.low) for r in sums.collect()}


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in the multiset difference of ``a`` and ``b`` in both directions.

    Returns one row per distinct row value with ``__diff`` = |count in a -
    count in b| (zero-difference values are dropped).
    """
    tagged = (a.withColumn("__tag", F.lit(1))
              .unionByName(b.select(*a.columns).withColumn("__tag", F.lit(-1))))
    grouped = tagged.groupBy(*a.columns).agg(F.sum("__tag").alias("__net"))
    return grouped.filter(F.col("__net") != 0).select(*a.columns, F.abs("__net").alias("__diff"))


def rows_changed(a: DataFrame, b: DataFrame) -> tuple[int, int, int]:
    """The rows of ``a``, those of ``b``, and how many are in their multiset difference."""
    b = b.select(*a.columns)
    ours, theirs = part_sums(a), part_sums(b)
    differ = [p for p in {*ours, *theirs} if ours.get(p) != theirs.get(p)]
    changed = 0
    if differ:
        changed = multiset_difference(*(x.filter(_part(x).isin(differ)) for x in (a, b))).agg(F.sum("__diff")).first()[0]
    return sum(n for n, *_ in ours.values()), sum(n for n, *_ in theirs.values()), int(changed or 0)


def export_and_verify(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table to ``out_dir/<table>`` as CSV and report the round trip."""
    def export_one(name: str, df: DataFrame) -> tuple[str, int, int, int]:
        path = f"{out_dir.rstrip('/')}/{name}"
        write_raw_csv(df, path)
        back = read_raw_csv(spark, path, name)
        return name, *rows_changed(df, back)

    results = run_side_by_side({name: (lambda name=name, df=df: export_one(name, df))
                                for name, df in tables.items()})
    return spark.createDataFrame([results[name] for name in tables], EXPORT_REPORT_SCHEMA)

"""Header CSV keeps empty text apart from NULL and refuses fractions in whole-number columns."""

from __future__ import annotations

from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from telmart.plans import export
from telmart.session import fresh_work_path
from telmart.sources.raw import arrival_order, read_raw_csv, write_raw_csv
from telmart.sources.schemas import RAW_SCHEMAS


def test_empty_text_and_fractions(spark):
    path = fresh_work_path(spark, "csv_edges")
    rows = [(1, 101, "", 20240301), (2, None, None, 20240301), (3, 103, 'say "hi"', 20240302)]
    schema = RAW_SCHEMAS["fact_support_tickets"]
    made = spark.createDataFrame(rows, "ticket_id long, customer_id long, support_channel string, open_date_id int")
    typed = spark.createDataFrame([], schema).unionByName(made, allowMissingColumns=True)
    write_raw_csv(typed, path)
    assert sorted(map(tuple, read_raw_csv(spark, path, "fact_support_tickets").collect())) == sorted(map(tuple, typed.collect()))
    broken = fresh_work_path(spark, "csv_fraction")
    typed.select([typed[f.name].cast("string") for f in schema]).replace({"101": "101.5"}).write.option("header", "true").csv(broken)
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_raw_csv(spark, broken, "fact_support_tickets").collect()


def test_later_part_numbers_arrive_later(spark):
    path = fresh_work_path(spark, "parts")
    for part in (99999, 100000):
        spark.createDataFrame([(part,)], "part int").coalesce(1).write.parquet(f"{path}/{part}")
    fs = spark._jvm.org.apache.hadoop.fs
    for part in (99999, 100000):
        source = fs.Path(f"{path}/{part}")
        files = source.getFileSystem(spark._jsc.hadoopConfiguration())
        old = next(f.getPath() for f in files.listStatus(source) if f.getPath().getName().startswith("part-"))
        files.rename(old, fs.Path(f"{path}/part-{part}.parquet"))
    rows = spark.read.parquet(f"{path}/part-*.parquet").orderBy(arrival_order()).collect()
    assert [r.part for r in rows] == [99999, 100000]


def test_only_changed_parts_are_compared_row_by_row(spark, monkeypatch):
    rows = [(i % 900, None if i % 7 else i, f"name {i % 900}") for i in range(1000)]
    changed = [(0, None, "name 0"), (0, None, "name 0"), (5, 5, None), *rows[3:]]
    a, b = (spark.createDataFrame(x, "k long, n long, name string") for x in (rows, changed))
    compared = []
    monkeypatch.setattr(export, "multiset_difference", lambda x, y, plain=export.multiset_difference: compared.append(x.count()) or plain(x, y))
    assert export.rows_changed(a, a.repartition(5)) == (1000, 1000, 0) and not compared
    expected = sum((Counter(rows) - Counter(changed)).values()) + sum((Counter(changed) - Counter(rows)).values())
    assert export.rows_changed(a, b) == (1000, 1000, expected) and expected > 0
    assert len(compared) == 1 and compared[0] < 50

"""Steps over large tables keep what one task holds in memory bounded."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telmart import jobs
from telmart.operators import joins, prediction
from telmart.sources.schemas import RAW_SCHEMAS

ROWS = {"dim_customer": 40, "dim_product": 6, "dim_campaign": 3}


def _value(column: str, kind: str, i: int):
    if kind == "date":
        return None if column == "cancellation_date" and i % 3 else dt.date(2023 + i % 2, 1 + i % 12, 1)
    if column.endswith("date_id") or column == "date_ref_id":
        return 20240001 + 100 * (1 + i % 12) + i % 28
    if column == "customer_id":
        return None if i % 50 == 7 else i % 44
    if column.endswith("product_id"):
        return i % 7
    return {"string": f"{column} {i % 4}", "boolean": i % 2 == 0, "double": i % 90 + 0.25}.get(kind, i % 5)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Small raw tables with repeated invoices and usage records, and customers that are missing or unknown."""
    folder = str(tmp_path_factory.mktemp("raw"))
    for table, schema in RAW_SCHEMAS.items():
        n = ROWS.get(table, 300)
        rows = [(i, *(_value(f.name, f.dataType.simpleString(), i) for f in schema.fields[1:])) for i in range(n)]
        copies = rows[:20] if table in ("fact_billing", "fact_usage") else []
        spark.createDataFrame(rows + copies, schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["invoice_payment_status", "facts_outside_active_window", "orphan_references"])
def test_facts_meet_large_customer_tables_unsorted(spark, data_dir, monkeypatch, name):
    expected = Counter(getattr(jobs, name)(spark, data_dir).collect())
    assert expected
    monkeypatch.setattr(joins, "HASHED_ABOVE_ROWS", 0)
    found = getattr(jobs, name)(spark, data_dir)
    assert "ShuffledHashJoin" in _plan(found) and "SortMergeJoin" not in _plan(found)
    assert Counter(found.collect()) == expected


@pytest.mark.parametrize("name, key", [("merge_invoice_versions", "invoice_id"), ("usage_by_category_month", "usage_id"),
                                       ("arpu_by_category_month", "customer_id"), ("run_selected_models", "__key")])
def test_large_tables_are_dealt_into_parts_of_bounded_size(spark, data_dir, monkeypatch, name, key):
    expected = Counter(getattr(jobs, name)(spark, data_dir).collect())
    assert expected
    dealt, frame = [], type(spark.range(0))
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(frame, "repartition", lambda df, n, *keys, plain=frame.repartition: dealt.append((n, df.count(), keys)) or plain(df, n, *keys))
    assert Counter(getattr(jobs, name)(spark, data_dir).collect()) == expected
    assert any(keys == (key,) and rows <= 100 * n for n, rows, keys in dealt)


@pytest.mark.parametrize("name, key", [("late_payment_prediction", "invoice_id"), ("churn_prediction", "customer_id")])
def test_models_are_fitted_over_parts_of_bounded_size(spark, data_dir, monkeypatch, name, key):
    kept = []
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(prediction, "materialised", lambda df, plain=prediction.materialised: kept.append(plain(df)) or kept[-1])
    assert getattr(jobs, name)(spark, data_dir).count() == kept[0].count() > 0
    parts = [r["count"] for r in kept[0].groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) > 1 and max(parts) <= 40

"""Building and testing chosen models of the warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from telmart.operators import quality
from telmart.plans import warehouse
from telmart.plans.concurrent import run_side_by_side

# The models that each model is built from.
BUILT_FROM: dict[str, tuple[str, ...]] = {
    **{name: () for name in warehouse.STAGING_MODELS},
    "int_billing": ("stg_billing", "stg_customers"),
    "int_movements": ("stg_movements", "stg_customers", "stg_products", "stg_campaigns"),
    "int_usage": ("stg_usage", "stg_products"),
    "int_campaign_dispatches": ("stg_campaign_dispatches", "stg_campaigns", "stg_customers"),
    "int_support_tickets": ("stg_support_tickets", "stg_customers"),
    "mart_billing_status": ("int_billing",),
    "mart_customers": ("stg_customers",),
    "mart_fct_billing": ("int_billing", "stg_date"),
    "mart_fct_movements": ("int_movements",),
}
_REPORT = "model string, layer string, row_count bigint, tests bigint, failed_tests bigint, failures bigint"


class UnknownModel(ValueError):
    """A selection names a model that the warehouse doesn't have."""


def _reached(name: str, edges: dict[str, set[str]]) -> set[str]:
    found, open_ = set(), [name]
    while open_:
        new = edges[open_.pop()] - found
        found |= new
        open_ += new
    return found


def selected_models(selection: str) -> list[str]:
    """The models of a selection, in build order.

    A selection is names separated by blanks.  ``+`` before a name adds every model that it is built
    from, ``+`` after it every model built from it, directly or not.
    """
    above = {name: set(parents) for name, parents in BUILT_FROM.items()}
    below = {name: {m for m, parents in above.items() if name in parents} for name in BUILT_FROM}
    chosen = set()
    for word in selection.split():
        name = word.removeprefix("+").removesuffix("+")
        if name not in BUILT_FROM:
            raise UnknownModel(f"{name or word!r} is no model; the models are {', '.join(BUILT_FROM)}")
        chosen.add(name)
        if word.startswith("+"):
            chosen |= _reached(name, above)
        if word.endswith("+"):
            chosen |= _reached(name, below)
    return [name for name in BUILT_FROM if name in chosen]


def run_selected_models(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str, as_of: _dt.date | str,
                        selection: str, build: bool = True, test: bool = True) -> DataFrame:
    """Build the selected models, test them as they are stored, or both.

    Returns one row per selected model: ``model, layer, row_count``, its declared ``tests``, how many of them
    don't pass (``failed_tests``) and the sum of their ``failures``; the last two are NULL without a test run.
    Failed tests stop nothing.  Stored models outside the selection stay as they are; what a mart needs
    of them is computed for it.  Testing alone reads what was stored last.
    """
    models = selected_models(selection)
    stg = warehouse.register_staging(spark, raw, as_of)
    if build:
        warehouse.refresh_models(spark, raw, out_dir, as_of, set(models) & set(warehouse.STORED_MODELS))
    tables = {**raw, **stg}
    tables.update({m: warehouse.stored_model(spark, out_dir, m) for m in models if m in warehouse.STORED_MODELS})
    suite = [c for c in quality.warehouse_suite() if c.table in models]
    results: dict[str, list] = {m: [] for m in models}
    if test and suite:
        for row in quality.run_checks(tables, suite, warehouse.about_rows(raw)).collect():
            results[row.table_name].append(row)
    counts = run_side_by_side({m: tables[m].count for m in models}) if models else {}
    layers = {m: layer for layer, names in warehouse.LAYERS.items() for m in names}
    report = [(m, layers[m], counts[m], sum(c.table == m for c in suite),
               sum(r.status != "pass" for r in results[m]) if test else None,
               sum(r.failures or 0 for r in results[m]) if test else None) for m in models]
    return spark.createDataFrame(report, _REPORT)

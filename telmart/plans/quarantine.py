"""Split raw invoices into a clean table and a quarantine table with reasons.

Both tables are written as snapshots (results of an earlier run stay readable), then the row
counts are validated: clean plus quarantined must equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.operators.quality import classify_invoice_rules
from telmart.plans.tables import write_next
from telmart.session import materialised


class QuarantineCountMismatch(RuntimeError):
    """Clean and quarantined rows do not add up to the input rows."""


def quarantine_invoices(fact_billing: DataFrame, dim_customer: DataFrame,
                        clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined invoices; return both tables read back.

    The rule evaluation is checkpointed so that both outputs come from one
    evaluation of the joins.
    """
    classified = classify_invoice_rules(fact_billing, dim_customer)
    classified = materialised(classified)
    columns = fact_billing.columns
    clean = write_next(classified.filter(F.col("reason").isNull()).select(*columns), clean_path)
    quarantined = write_next(classified.filter(F.col("reason").isNotNull()), quarantine_path)
    n_in, n_clean, n_bad = fact_billing.count(), clean.count(), quarantined.count()
    if n_clean + n_bad != n_in:
        raise QuarantineCountMismatch(
            f"clean {n_clean} + quarantined {n_bad} != input {n_in}")
    return clean, quarantined

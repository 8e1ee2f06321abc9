"""Scoring models trained with Spark ML on the warehouse's own history.

* ``churn_prediction`` scores every customer's probability of having
  cancelled from profile attributes (never the cancellation date itself).
* ``late_payment_prediction`` scores each settled-or-due invoice's
  probability of remaining unpaid from customer attributes, amount and due
  date (never status, paid amount or payment date).

Rows whose id falls in the hold-out fold (``id % 5 == 0``) take no part in
fitting, so their scores measure generalisation.  Features are built with
built-in expressions, categorical attributes are one-hot encoded, and a
regularised logistic regression is fitted (L-BFGS over standardised
features), a handful of distributed passes even on very large tables; two
runs on the same input give the same scores.  Training and scoring are Spark
ML jobs; no rows are gathered on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telmart.functions.columns import as_date_literal, key_to_date
from telmart.operators.joins import dealt_by_key
from telmart.session import materialised

CUSTOMER_CATEGORIES = ("marital_status", "income_bracket", "payment_method", "acquisition_channel",
                       "state")
HOLD_OUT_FOLDS = 5


def in_hold_out(id_col: str) -> Column:
    """True for rows reserved for evaluation (id divisible by 5)."""
    return F.pmod(F.col(id_col), F.lit(HOLD_OUT_FOLDS)) == 0


def customer_features(dim_customer: DataFrame, as_of: _dt.date | str, prefix: str = "") -> DataFrame:
    """Numeric and categorical customer attributes as model inputs."""
    today = as_date_literal(as_of)
    return dim_customer.select(
        "customer_id",
        F.coalesce(F.col("credit_score").cast("double"), F.lit(-1.0)).alias(prefix + "credit_score"),
        F.col("credit_score").isNull().cast("double").alias(prefix + "score_missing"),
        (F.datediff(today, "birth_date") / 365.25).alias(prefix + "age_years"),
        F.datediff(today, "signup_date").cast("double").alias(prefix + "tenure_days"),
        F.year("signup_date").cast("double").alias(prefix + "signup_year"),
        F.month("signup_date").cast("double").alias(prefix + "signup_month"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(prefix + c) for c in CUSTOMER_CATEGORIES])


def _pipeline(numeric: list[str], categorical: list[str], label: str) -> Pipeline:
    indexed = [f"{c}__idx" for c in categorical]
    encoded = [f"{c}__vec" for c in categorical]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + encoded, outputCol="__features", handleInvalid="keep"),
        LogisticRegression(featuresCol="__features", labelCol=label, maxIter=15, regParam=0.001)
        .setProbabilityCol("__prob").setRawPredictionCol("__raw").setPredictionCol("__pred"),
    ]
    return Pipeline(stages=stages)


def _fit_and_score(rows: DataFrame, id_col: str, label: str, numeric: list[str],
                   categorical: list[str], out_col: str, size: int) -> DataFrame:
    # The feature table is read several times (indexing, fitting, scoring):
    # materialise it once in the session's checkpoint folder so the joins and
    # aggregates behind it run once.  Every pass of the fit reads a part whole, as
    # vectors, so a table of about ``size`` rows is dealt into parts of bounded size.
    rows = materialised(dealt_by_key(rows, id_col, size))
    model = _pipeline(numeric, categorical, label).fit(rows.filter(~in_hold_out(id_col)))
    scored = model.transform(rows)
    return scored.select(id_col, vector_to_array(F.col("__prob"))[1].cast("double").alias(out_col))


def churn_label(as_of: _dt.date | str) -> Column:
    """1.0 when the customer cancelled on or before ``as_of``."""
    c = F.col("cancellation_date")
    return (c.isNotNull() & (c <= as_date_literal(as_of))).cast("double")


def churn_prediction(dim_customer: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Probability that each customer has cancelled, one row per customer row."""
    feats = customer_features(dim_customer, as_of)
    labels = dim_customer.select(F.col("customer_id").alias("__cid"), churn_label(as_of).alias("label"))
    rows = feats.join(labels, feats["customer_id"] == labels["__cid"]).drop("__cid")
    numeric = ["credit_score", "score_missing", "age_years", "tenure_days", "signup_year", "signup_month"]
    return _fit_and_score(rows, "customer_id", "label", numeric, list(CUSTOMER_CATEGORIES),
                          "churn_probability", dim_customer.count())


def unpaid_label() -> Column:
    """1.0 unless the status, trimmed and case-folded, is ``paid``."""
    return (F.lower(F.trim(F.col("invoice_status"))) != F.lit("paid")).cast("double")


def late_payment_prediction(current: DataFrame, dim_customer: DataFrame,
                            as_of: _dt.date | str, size: int = 0) -> DataFrame:
    """Probability that each invoice due before ``as_of`` remains unpaid.

    ``size`` tells about how many invoices there are, so that a large table is dealt into parts of bounded size.
    """
    today = as_date_literal(as_of)
    due = key_to_date("due_date_id")
    inv = (current.filter(F.col("invoice_status").isNotNull() & (due < today))
           .select("invoice_id", "customer_id", unpaid_label().alias("label"),
                   F.col("total_amount").cast("double").alias("total_amount"),
                   F.datediff(today, due).cast("double").alias("days_since_due"),
                   F.month(due).cast("double").alias("due_month"),
                   F.dayofweek(due).cast("double").alias("due_weekday")))
    cust = customer_features(dim_customer, as_of, prefix="c_").withColumnRenamed("customer_id", "__cid")
    rows = inv.join(cust, inv["customer_id"] == cust["__cid"], "left").drop("__cid")
    for c in CUSTOMER_CATEGORIES:
        rows = rows.withColumn(f"c_{c}", F.coalesce(F.col(f"c_{c}"), F.lit("(unknown)")))
    numeric = ["total_amount", "days_since_due", "due_month", "due_weekday", "c_credit_score",
               "c_score_missing", "c_age_years", "c_tenure_days", "c_signup_year"]
    # Invoices of unknown customers have no attributes: mark them with -1.
    for c in numeric:
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit(-1.0)))
    return _fit_and_score(rows, "invoice_id", "label", numeric,
                          [f"c_{c}" for c in CUSTOMER_CATEGORIES], "unpaid_probability", size)

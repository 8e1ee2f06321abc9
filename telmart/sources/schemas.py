"""Raw table schemas, primary keys, required columns, references and value domains."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _B, _DT = (T.LongType(), T.IntegerType(), T.DoubleType(),
                           T.StringType(), T.BooleanType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _schema(
        ("customer_id", _L), ("ssn", _S), ("name", _S), ("birth_date", _DT),
        ("marital_status", _S), ("income_bracket", _S), ("signup_date", _DT),
        ("city", _S), ("state", _S), ("payment_method", _S),
        ("acquisition_channel", _S), ("credit_score", _I), ("cancellation_date", _DT)),
    "dim_product": _schema(
        ("product_id", _L), ("product_name", _S), ("category", _S), ("monthly_fee", _D)),
    "dim_campaign": _schema(
        ("campaign_id", _L), ("campaign_name", _S), ("dispatch_channel", _S),
        ("start_date", _DT), ("end_date", _DT)),
    "fact_billing": _schema(
        ("invoice_id", _L), ("customer_id", _L), ("due_date_id", _I),
        ("payment_date_id", _I), ("total_amount", _D), ("paid_amount", _D),
        ("invoice_status", _S)),
    "fact_movement": _schema(
        ("movement_id", _L), ("date_id", _I), ("customer_id", _L), ("movement_type", _S),
        ("previous_product_id", _L), ("new_product_id", _L),
        ("conversion_campaign_id", _L), ("previous_value", _D), ("new_value", _D),
        ("applied_discount", _D)),
    "fact_usage": _schema(
        ("usage_id", _L), ("date_ref_id", _I), ("customer_id", _L), ("product_id", _L),
        ("data_usage_gb", _D), ("voice_minutes", _I), ("sms_count", _I)),
    "fact_campaign_dispatch": _schema(
        ("dispatch_id", _L), ("date_id", _I), ("campaign_id", _L), ("customer_id", _L),
        ("clicked_link", _B)),
    "fact_support_tickets": _schema(
        ("ticket_id", _L), ("customer_id", _L), ("open_date_id", _I),
        ("support_channel", _S), ("contact_reason", _S), ("ticket_status", _S)),
}

# The polled roster documents: one JSON body per poll.
CREW_PAYLOADS_SCHEMA = _schema(
    ("payload_id", _L), ("fetched_at", T.TimestampNTZType()), ("body", _S))

# Plan contracts, status changes of tickets and the change feed of customers, read by reports only.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "fact_subscription": _schema(
        ("subscription_id", _L), ("customer_id", _L), ("product_id", _L), ("start_date_id", _I),
        ("end_date_id", _I)),
    "fact_ticket_event": _schema(
        ("event_id", _L), ("ticket_id", _L), ("changed_at", T.TimestampNTZType()), ("ticket_status", _S)),
    "dim_customer_change": _schema(
        ("change_id", _L), ("customer_id", _L), ("change_date_id", _I), ("city", _S), ("state", _S),
        ("payment_method", _S), ("credit_score", _I)),
    "fact_invoice_version": _schema(
        ("load_seq", _L), ("load_date_id", _I), ("invoice_id", _L), ("customer_id", _L), ("due_date_id", _I),
        ("payment_date_id", _I), ("total_amount", _D), ("paid_amount", _D), ("invoice_status", _S)),
}

# The eight tables of the warehouse, in build order.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Primary key of each raw table: always its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# Columns the warehouse requires to be present (besides each primary key).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_campaign": ("campaign_id",),
    "fact_billing": ("invoice_id", "customer_id"),
    "fact_movement": ("movement_id", "customer_id"),
    "fact_usage": ("usage_id", "customer_id", "product_id"),
    "fact_campaign_dispatch": ("dispatch_id", "customer_id", "campaign_id"),
    "fact_support_tickets": ("ticket_id", "customer_id"),
}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("fact_billing", "customer_id", "dim_customer", "customer_id"),
    ("fact_movement", "customer_id", "dim_customer", "customer_id"),
    ("fact_usage", "customer_id", "dim_customer", "customer_id"),
    ("fact_campaign_dispatch", "customer_id", "dim_customer", "customer_id"),
    ("fact_support_tickets", "customer_id", "dim_customer", "customer_id"),
    ("fact_movement", "previous_product_id", "dim_product", "product_id"),
    ("fact_movement", "new_product_id", "dim_product", "product_id"),
    ("fact_usage", "product_id", "dim_product", "product_id"),
    ("fact_movement", "conversion_campaign_id", "dim_campaign", "campaign_id"),
    ("fact_campaign_dispatch", "campaign_id", "dim_campaign", "campaign_id"),
)

# Value domains of the categorical columns, in their canonical spelling.
MARITAL_STATUSES = ("Single", "Married", "Divorced", "Widowed")
INCOME_BRACKETS = ("A", "B", "C", "D")
PAYMENT_METHODS = ("Direct Debit", "Credit Card", "Bank Slip")
ACQUISITION_CHANNELS = ("Physical Store", "Online", "Telesales", "Partner")
PRODUCT_CATEGORIES = ("Mobile", "Broadband", "TV")
DISPATCH_CHANNELS = ("SMS", "Email", "Push App", "Whatsapp")
INVOICE_STATUSES = ("Paid", "Overdue", "Open", "Pending")
MOVEMENT_TYPES = ("New Customer", "Upgrade", "Downgrade", "Plan Migration", "Cancellation")
SUPPORT_CHANNELS = ("App", "Phone", "Website", "Store", "Social Media")
CONTACT_REASONS = ("Invoice question", "Technical issue", "Plan change",
                   "Cancellation request", "Information", "Complaint")
TICKET_STATUSES = ("Resolved", "In Progress", "Pending")

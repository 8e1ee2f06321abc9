"""Column expressions shared by the staging, enrichment and mart layers.

Every function returns a built-in Spark ``Column`` so it runs inside
whole-stage code generation; nothing here calls Python per row.  Dates that
depend on "today" take an explicit ``as_of`` so results never depend on the
clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Token that stands for NULL inside a hashed surrogate key.
SURROGATE_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(38,2)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(as_of: _dt.date | str) -> Column:
    """A date literal for ``as_of`` given as a date or ISO text."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def date_to_key(d: ColumnOrName) -> Column:
    """Date to an integer ``YYYYMMDD`` key; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_text(key: ColumnOrName) -> Column:
    """Integer ``YYYYMMDD`` key to its decimal digits as text."""
    return _col(key).cast("string")


def key_to_date(key: ColumnOrName) -> Column:
    """``YYYYMMDD`` key (text or integer) to a date.  An impossible date fails the job.

    Decoded with integer arithmetic and ``make_date`` rather than by parsing
    text, which is cheaper per row; under ANSI mode a non-numeric key or an
    impossible day (``20240230``) still raises an error.
    """
    k = _col(key).cast("int")
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
                       (k % 100).cast("int"))


def to_money(c: ColumnOrName) -> Column:
    """Round to ``decimal(10,2)``, halves away from zero; overflow fails the job."""
    return _col(c).cast(MONEY)


def round_to_int(c: ColumnOrName) -> Column:
    """Exact decimal to a whole number, halves away from zero (12.5 -> 13)."""
    return F.round(_col(c), 0).cast("int")


def month_start(d: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def key_month(key: ColumnOrName) -> Column:
    """First day of the month of a ``YYYYMMDD`` integer key."""
    k = _col(key)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), F.lit(1))


def age_years(birth: ColumnOrName, as_of: _dt.date | str) -> Column:
    """Completed years from ``birth`` to ``as_of`` (29 February ages on 1 March)."""
    diff = date_to_key(as_date_literal(as_of)) - date_to_key(birth)
    # Integer division that truncates toward zero, as SQL ``div`` does.
    return ((diff - diff % 10000) / 10000).cast("int")



def whole_months_until(start: ColumnOrName, end: ColumnOrName, strict: bool = False) -> Column:
    """Largest ``k`` with ``add_months(start, k) <= end`` (``< end`` when ``strict``).

    Month arithmetic clamps to the month's last day, as ``add_months`` does,
    so a customer who signed up on 31 January reaches one month on the last
    day of February.
    """
    s, e = _col(start), _col(end)
    k = (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
    anniversary = F.add_months(s, k)
    past = anniversary >= e if strict else anniversary > e
    return F.when(past, k - 1).otherwise(k)

def customer_status(cancelled_on: ColumnOrName) -> Column:
    """``Active`` without a cancellation date, else ``Cancelled`` (even a future one)."""
    return F.when(_col(cancelled_on).isNull(), F.lit("Active")).otherwise(F.lit("Cancelled"))


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def days_past_due(paid_on: ColumnOrName, due: ColumnOrName, as_of: _dt.date | str) -> Column:
    """Days from the due date to payment, or to ``as_of`` while unpaid."""
    return F.datediff(F.coalesce(_col(paid_on), as_date_literal(as_of)), _col(due))


def score_range(score: ColumnOrName) -> Column:
    """Credit band; anything outside 0-900, NULL included, is ``901-1000``."""
    s = _col(score)
    return (F.when(s.between(0, 300), F.lit("0-300"))
            .when(s.between(301, 600), F.lit("301-600"))
            .when(s.between(601, 900), F.lit("601-900"))
            .otherwise(F.lit("901-1000")))


def payment_status(status: ColumnOrName, paid_on: ColumnOrName, due: ColumnOrName,
                   as_of: _dt.date | str) -> Column:
    """Payment behaviour of an invoice; the status is matched exactly.

    ``Paid`` compares the payment with the due date; ``Overdue`` and ``Pending``
    compare ``as_of`` with the due date; anything else (``Open``, NULL, other
    spellings) and a missing date give ``Other``.
    """
    st, paid_on, due = _col(status), _col(paid_on), _col(due)
    paid_days = F.datediff(paid_on, due)
    open_days = F.datediff(as_date_literal(as_of), due)
    is_paid = st == F.lit("Paid")
    is_open = st.isin("Overdue", "Pending")
    return (F.when(is_paid & (paid_days > 0), F.lit("Paid Late"))
            .when(is_paid & (paid_days == 0), F.lit("Paid On Time"))
            .when(is_paid & (paid_days < 0), F.lit("Paid in Advance"))
            .when(is_open & (open_days > 0), F.lit("Overdue"))
            .when(is_open & (open_days == 0), F.lit("Due Today"))
            .when(is_open & (open_days < 0), F.lit("Open"))
            .otherwise(F.lit("Other")))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lower-case MD5 of the values as text joined by ``-``, NULL as a fixed token."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def abs_amount(c: ColumnOrName) -> Column:
    """Absolute value of a summed amount, to 2 places as ``decimal(38,2)``."""
    return F.round(F.abs(_col(c)), 2).cast(MONEY_SUM)


def money_sum(c: ColumnOrName) -> Column:
    """Exact sum of 2-place amounts as ``decimal(38,2)``."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def window_end(cancelled_on: ColumnOrName, as_of: _dt.date | str) -> Column:
    """End of a customer's active period: the cancellation date, else ``as_of``."""
    return F.coalesce(_col(cancelled_on), as_date_literal(as_of))


def has_active_window(signup: ColumnOrName, cancelled_on: ColumnOrName,
                      as_of: _dt.date | str) -> Column:
    """True when signup lies strictly before the end of the active period."""
    return _col(signup) < window_end(cancelled_on, as_of)


def strip_blanks(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalise_to_domain(c: ColumnOrName, domain: tuple[str, ...]) -> Column:
    """Trim blanks and map a case-insensitive match to the domain's spelling.

    A value outside the domain comes back trimmed; NULL stays NULL.
    """
    trimmed = strip_blanks(c)
    folded = F.lower(trimmed)
    expr = None
    for value in domain:
        cond = folded == F.lit(value.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(trimmed)

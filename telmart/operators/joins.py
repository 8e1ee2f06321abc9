"""Join helpers with explicit size checks.

Plan and campaign catalogs are small and fixed, so looking them up through a
broadcast hash join avoids shuffling the (large) fact side at all.  A hint is
only given after checking the catalog's row count; past the bound the join is
left to the planner (sort-merge or AQE's runtime choice).  Customer tables grow
with the data and are never broadcast by hint: AQE converts the join to a broadcast when
it is small at runtime and splits skewed partitions (a corporate account with
a large share of invoices) when it is not.  Past any broadcast the customers of a
partition are hashed, so the facts that meet them are never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest catalog that is ever broadcast by hint.
MAX_BROADCAST_ROWS = 200_000
# Tables of more rows, even of keys alone, are past Spark's usual size for a broadcast.
HASHED_ABOVE_ROWS = 1_000_000
# Rows of a large table that one task sorts or groups at a time.
ROWS_PER_TASK = 500_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def hashed_when_large(df: DataFrame) -> DataFrame:
    """``df``, a table with few rows per key, as the side of a join that is hashed when it is large.

    A sort-merge join sorts every fact row of a partition in memory; hashing needs memory for the
    rows of ``df`` only, however many facts a key has.  Small tables are left to the planner.
    """
    return df.hint("shuffle_hash") if df.count() > HASHED_ABOVE_ROWS else df


def dealt_by_key(df: DataFrame, key: str | list[str], rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``key``, one column or several, into parts of about ``ROWS_PER_TASK`` rows; a small table stays as it is.

    Otherwise parts follow from compressed bytes, of which narrow rows need few: one task would hold
    millions of them.  No key may hold a large share of the rows.  ``rows`` tells about how many there
    are; without it they are counted, which is cheap for a stored table only.
    """
    parts = -(-(df.count() if rows is None else rows) // ROWS_PER_TASK)
    return df.repartition(parts, *([key] if isinstance(key, str) else key)) if parts > 1 else df


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: dict[str, str], how: str = "left",
           broadcast_checked: bool = False) -> DataFrame:
    """Left-join ``dim`` attributes onto ``fact`` by one key.

    ``columns`` maps a dimension column to its output name.  Unmatched and
    NULL keys keep the fact row with NULL attributes; a repeated dimension key
    repeats the fact row, as a plain SQL join would.
    """
    key_alias = f"__lk_{dim_key}"
    side = dim.select(F.col(dim_key).alias(key_alias),
                      *[F.col(src).alias(dst) for src, dst in columns.items()])
    side = sized_broadcast(side) if broadcast_checked else hashed_when_large(side)
    joined = fact.join(side, fact[fact_key] == side[key_alias], how)
    return joined.drop(key_alias)


def as_of_lookup(facts: DataFrame, events: DataFrame, key: str, day: str,
                 order: str, values: list[str], out: str = "as_of", rows: int = 0) -> DataFrame:
    """Add to each fact row the ``values`` of the latest event of its key on or before its day.

    ``facts`` must hold at most one row per ``(key, day)`` - callers reduce
    their facts to daily partial aggregates first.  ``events`` holds
    ``key``, ``day``, ``order`` (a tie-break among events of the same day)
    and the ``values`` columns.  The result is ``facts`` plus a struct column
    ``out`` of the chosen event's values; it is NULL when the key had no event
    by then, while a struct of NULLs means the latest event carried NULLs
    (a cancellation leaves no plan).  An event on the fact's own day counts.

    Events are first reduced to the last one per ``(key, day)`` by grouped
    ``max_by`` of each value column (plain columns keep the aggregate a
    hash aggregate, computed partially on every task); ``order`` must be
    unique within a key and day.  After both reductions each key holds at
    most two rows per calendar day, so the running ``last`` over one key's
    rows is bounded by the length of the history, not by how many invoices
    or changes a hot key (a corporate account) carries.  No fact is ever
    paired with more than one event.  ``rows`` tells about how many facts and events there are, so
    that large tables are dealt into parts of bounded size.
    """
    picked = {v: f"__v_{v}" for v in values}
    daily = (events.filter(F.col(key).isNotNull() & F.col(day).isNotNull())
             .groupBy(key, day)
             .agg(*[F.max_by(F.col(v), F.col(order)).alias(alias) for v, alias in picked.items()]))
    stacked = (daily.withColumn("__kind", F.lit(0))
               .unionByName(facts.withColumn("__kind", F.lit(1)), allowMissingColumns=True))
    state = F.when(F.col("__kind") == 0,
                   F.struct(*[F.col(alias).alias(v) for v, alias in picked.items()]))
    running = (Window.partitionBy(key).orderBy(day, "__kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (dealt_by_key(stacked, key, rows).withColumn(out, F.last(state, ignorenulls=True).over(running))
            .filter(F.col("__kind") == 1)
            .select(*facts.columns, out))

"""Mixing sources to target weights along a time-varying curriculum.

Training time runs from 0 to 1.  Source s asks for tokens at the rate
``target * (1 + slope * (2t - 1))``, so its share of the mix rises or falls while training
runs, and the integral over all time is its target.  The documents of a source lie one
after the other on a line of tokens, as often as the target needs; a document is placed
where the integrated demand of its source reaches it.  Sorting by that position gives
the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telmart.llm.text import WORD, stored

WEIGHTS = (5.0, 2.0, 1.0)
SLOPES = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3
# Documents of one source that are lined up together.
RUN_DOCS = 2_000


def _by_turn(values: tuple[float, ...], rank: Column) -> Column:
    """The values in turn, repeating, for ranks 1, 2, 3, ..."""
    return F.element_at(F.array(*map(F.lit, values)), ((rank - 1) % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   slopes: tuple[float, ...] = SLOPES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source, source_size, n_docs, target, slope``.

    ``sizes`` has ``source, size`` by document.  Sources in code point order, null last, take
    the weights and slopes in turn.  Targets add up to the size of all documents; one that would
    pass ``max_repeats`` times its source stops there and the others share the rest by
    weight, until none is above.  The windows see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = totals.withColumn("_rank", rank).withColumns({
        "_weight": _by_turn(weights, F.col("_rank")), "slope": _by_turn(slopes, F.col("_rank")),
        "_cap": (max_repeats * F.col("source_size")).cast("double")})
    # Sources reach their caps in the order of cap / weight.  A source is capped if a common
    # level that spends all that earlier caps left would lift it above its own.
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("_weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("_level", level).withColumn("_capped", F.col("_level") * F.col("_weight") > F.col("_cap"))
    common = F.min(F.when(~F.col("_capped"), F.struct(F.col("_cap") / F.col("_weight"), "_rank", "_level"))).over(everything)
    target = F.when(F.col("_capped"), F.col("_cap")).otherwise(common["_level"] * F.col("_weight"))
    return levels.select("source", "source_size", "n_docs", target.alias("target"), "slope")


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), F.struct("*").alias("row"))


def _placed(rows: DataFrame, sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES,
            max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``rows`` (with ``doc_id, source, size``) with ``source_size, target, taken`` and ``placed``.

    ``sizes`` holds the same three columns of all rows.
    """
    targets = source_targets(sizes, weights, slopes, max_repeats)
    # Sources as text that is never null, so that one shuffle serves the join and the sums.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))

    def drawn(rows: DataFrame) -> DataFrame:
        """A source is lined up in runs of documents drawn by hash: first the runs, then within each."""
        known = rows.withColumn("_key", key).join(
            F.broadcast(targets.select(key.alias("_key"), "source_size", "n_docs", "target", "slope")), "_key")
        draw = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40))
        return known.withColumns({"_draw": draw, "_run": F.floor(draw * F.ceil(F.col("n_docs") / RUN_DOCS) / F.lit(1 << 40))})

    before = Window.partitionBy("_key").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = drawn(sizes).groupBy("_key", "_run").agg(F.sum("size").alias("_run_size"))
    runs = runs.select("_key", "_run", F.coalesce(F.sum("_run_size").over(before), F.lit(0)).alias("_run_start"))
    within = Window.partitionBy("_key", "_run").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_run_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    lined = drawn(rows).join(runs, ["_key", "_run"]).withColumn("_start", start)

    def place(repeat: Column) -> Column:
        at = F.col("_start") + repeat * F.col("source_size")
        share, slope = at / F.col("target"), F.col("slope")
        # Solve t + slope * (t * t - t) = share for t.
        root = F.sqrt(F.greatest((1 - slope) * (1 - slope) + 4 * slope * share, F.lit(0.0)))
        return F.struct((2 * share / (1 - slope + root)).alias("position"),
                        F.least(F.col("size"), F.floor(F.col("target")) - at).cast("long").alias("words"))

    placed = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), place), lambda p: p["words"] > 0)
    return lined.withColumn("placed", placed).withColumn(
        "taken", F.aggregate("placed", F.lit(0).cast("long"), lambda n, p: n + p["words"]))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Place the documents of all sources in one training order.

    Returns one row per document: ``doc_id, source, size, source_size, target, taken`` (words the
    mix takes from it, repeats counted) and ``placed``, an array of ``position`` (0 to 1) and
    ``words`` for each time it is used.  The last document that a source needs is taken in
    part, so each source gives its target to the word.  Null texts and texts without words have
    size 0 and are never placed; null ids and null sources count like any other; equal
    rows are told apart by nothing and share a place in the order.  Reruns give the same result.
    Rows are range-partitioned and sorted by their first position; those never placed come last, by id.
    """
    sizes = stored(docs.sparkSession, _sized(docs).drop("row"), "sizes")  # the texts are read once
    mixed = _placed(sizes, sizes, weights, slopes, max_repeats).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "placed")
    order = [F.try_element_at("placed", F.lit(1))["position"].asc_nulls_last(), F.col("doc_id").asc_nulls_last()]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix uses them, in training order.

    Every column of ``docs`` with ``position`` and ``words`` (how many of the document's words are used
    there), which replace columns of the same names; a document used again is a further row.  Rows
    are range-partitioned and sorted by position.  Each row of ``docs`` counts as a document of its own,
    also where rows are equal or lack an id.
    """
    rows = _sized(docs)
    sizes = stored(docs.sparkSession, rows.drop("row"), "sizes")
    used = _placed(rows, sizes, **options).select("row", F.inline("placed").alias("position", "words"))
    used = used.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in ("position", "words")], "position", "words")
    return used.repartitionByRange("position").sortWithinPartitions("position")

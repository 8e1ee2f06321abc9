"""Audit of how sources of one language differ in their vocabulary.

1. The documents that hold a term are counted; each language keeps its common terms.
2. The kept terms are sorted and numbered, and become a minimal acyclic transducer.
3. The texts pass through it a second time, which counts every kept term in every source.
4. Blocks of terms compare the sources' shares of each term; ties go by the terms' numbers.

All shares are whole numbers of billionths, so results don't depend on the order of any sum.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telmart.llm.text import in_pieces, stored, utf8
from telmart.llm.transducer import Transducer
from telmart.operators.synth import dense_index

MIN_DOCS = 3
TOP_TERMS = 200
# Terms of one transducer; a larger vocabulary takes several passes over the texts.
BLOCK_TERMS = 1_000_000
# Different words that a task counts before it passes them on, and cells of one comparison.
HELD_WORDS = 500_000
CELLS = 2_000_000
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters, A-Z in lower case."""
    return _TERM.findall(text.lower())


def _sent(groups: dict, names: tuple[str, ...], terms_of) -> pa.RecordBatch:
    """Rows of group, term and count; ``terms_of`` turns the words of a group into a column."""
    columns = [[] for _ in names]
    for group, counts in groups.items():
        for column, value in zip(columns, group):
            column.append(pa.array([value], pa.string()).take(pa.array(np.zeros(len(counts), np.int64))))
        columns[-2].append(terms_of(group, list(counts)))
        columns[-1].append(pa.array(counts.values(), pa.int64()))
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns], names)


def _kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, term`` for the terms that enough documents of the language hold."""
    def count(batches):
        held = defaultdict(Counter)

        def send():
            return _sent(held, ("lang", "term", "docs"), lambda _, words: pa.array(words, pa.binary()).cast(pa.string()))

        for batch in in_pieces(batches):
            for lang, text in zip(batch["lang"].to_pylist(), utf8(batch["text"])):
                held[lang,].update(set(terms(text)))
                if len(held[lang,]) > HELD_WORDS:
                    yield send()
                    held.clear()
        if held:
            yield send()

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, term string, docs long")
    return counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).select("lang", "term")


def _transducers(numbered: DataFrame, block_terms: int) -> DataFrame:
    """``block, machine`` for each block of numbered terms."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("ordinal")
        machine = Transducer(table["lang"].to_pylist(), utf8(table["term"]), table["ordinal"][0].as_py())
        return pa.table({"block": table["block"][:1], "machine": [pickle.dumps(machine)]})

    blocks = numbered.withColumn("block", F.floor(F.col("ordinal") / block_terms).cast("long"))
    return blocks.groupBy("block").applyInArrow(build, "block long, machine binary")


def _recounted(docs: DataFrame, machine: bytes) -> DataFrame:
    """Occurrences of a transducer's terms by language, source and number of the term."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def count(batches):
        transducer, held = pickle.loads(shared.value), defaultdict(Counter)

        def send():
            found = {}
            for group, counts in held.items():
                state, first = transducer.starts[group[0]]
                words = list(counts)
                number = transducer.numbers(words, np.full(len(words), state), np.full(len(words), first))
                kept = np.flatnonzero(number >= 0)
                n = np.fromiter(counts.values(), np.int64, len(counts))
                found[group] = dict(zip(number[kept].tolist(), n[kept].tolist()))
            return _sent(found, ("lang", "source", "ordinal", "n"), lambda _, numbers: pa.array(numbers, pa.int64()))

        for batch in in_pieces(batches):
            for *group, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), utf8(batch["text"])):
                if group[0] in transducer.starts:
                    held[tuple(group)].update(terms(text))
            if sum(map(len, held.values())) > HELD_WORDS:
                yield send()
                held.clear()
        if held:
            yield send()

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, ordinal long, n long")
    return counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def billionths(count: np.ndarray, total) -> np.ndarray:
    """1 + floor(1000000000 * (count + 1) / total), by long division so that nothing overflows."""
    rest, share = count + 1, 0
    share, rest = rest // total, rest % total
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compared(counts: DataFrame, sources: dict[str, list[str]], totals: dict[tuple[str, str], int],
              n_terms: dict[str, int], top_terms: int) -> DataFrame:
    """Sums over a block of terms for each pair of sources, and its best terms for each source."""
    def compare(table: pa.Table) -> pa.Table:
        lang = table["lang"][0].as_py()
        names = sources[lang]
        place = {s: k for k, s in enumerate(names)}
        ordinals, column = np.unique(table["ordinal"].to_numpy(), return_inverse=True)
        n = np.zeros((len(names), len(ordinals)), np.int64)
        n[[place[s] for s in table["source"].to_pylist()], column] = table["n"].to_numpy()
        total = np.array([totals[lang, s] for s in names])[:, None]
        p, q = billionths(n, total + n_terms[lang]), billionths(n.sum(axis=0), total.sum() + n_terms[lang])
        parts = []
        for k, name in enumerate(names):
            others = np.delete(np.arange(len(names)), k)
            parts.append((name, [names[o] for o in others], None, divergence(p[k], p).sum(axis=1)[others]))
            above = np.flatnonzero((n[k] > 0) & (p[k] > q))
            value = divergence(p[k, above], q[above])
            best = np.lexsort((above, -value))[:top_terms]
            parts.append((name, None, ordinals[above[best]], value[best]))
        tables = [pa.table({"lang": pa.array([lang] * len(v), pa.string()), "source": pa.array([s] * len(v), pa.string()),
                            "other": pa.array(o, pa.string()) if o is not None else pa.nulls(len(v), pa.string()),
                            "ordinal": pa.array(t, pa.int64()) if t is not None else pa.nulls(len(v), pa.int64()),
                            "value": pa.array(v, pa.int64())}) for s, o, t, v in parts]
        return pa.concat_tables(tables).combine_chunks()

    width = max(1, CELLS // max(map(len, sources.values()), default=1))
    return counts.withColumn("block", F.floor(F.col("ordinal") / width)).groupBy("lang", "block").applyInArrow(
        compare, "lang string, source string, other string, ordinal long, value long")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
                      block_terms: int = BLOCK_TERMS) -> DataFrame:
    """How far each source's vocabulary is from other sources of its language, and in which terms.

    ``docs`` has ``text, lang, source``.  A language keeps the terms (runs of letters and non-ASCII
    characters, A-Z in lower case) that at least ``min_docs`` of its documents hold.  The share of a term is
    its smoothed part of all kept terms, in billionths; the divergence of a share p from q is the
    whole part of (p - q)^2 / q.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has a row for each other source
    (``item``) with the divergence from it, summed over the kept terms; part ``term`` has the
    ``top_terms`` terms that the source uses more than its language does, by their divergence.  Ranks
    count from 1, greater values first, then by the bytes of the item.  Null texts, languages and
    sources are taken as empty; a source without terms is compared like any other; repeated rows
    count each time; other columns are ignored.

    The result holds all pairs of sources, so the list of sources is taken to fit in a task.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = _kept_terms(docs, min_docs).select(F.struct("lang", "term").alias("entry"))
    numbered = stored(spark, dense_index(kept, "entry", "ordinal").select("entry.lang", "entry.term", "ordinal"), "vocabulary")
    machines = stored(spark, _transducers(numbered, block_terms), "transducers")
    counts = None
    for row in machines.select("block").orderBy("block").collect():
        machine = machines.filter(F.col("block") == row.block).first().machine
        counted = stored(spark, _recounted(docs, bytes(machine)), "term_counts")
        counts = counted if counts is None else counts.union(counted)

    groups = stored(spark, docs.select("lang", "source").distinct(), "sources")
    if counts is None:
        counts = groups.select("*", F.lit(0).cast("long").alias("ordinal"), F.lit(0).cast("long").alias("n")).filter("false")
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources, totals = defaultdict(list), {}
    for row in groups.join(sizes, ["lang", "source"], "left").orderBy("lang", "source").collect():
        sources[row.lang].append(row.source)
        totals[row.lang, row.source] = row.n or 0
    n_terms = {r.lang: r["count"] for r in numbered.groupBy("lang").count().collect()}

    compared = stored(spark, _compared(counts, dict(sources), totals, n_terms, top_terms), "divergences")
    # Every pair is named, also where a language keeps no term.
    other = groups.withColumnRenamed("source", "other")
    pairs = groups.join(other, "lang").filter("source != other").join(
        compared.filter("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value")),
        ["lang", "source", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                         F.coalesce("value", F.lit(0)).alias("value"), F.lit(0).cast("long").alias("ordinal"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    top = compared.filter("other is null").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_terms)
    top = top.join(numbered.drop("lang"), "ordinal").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank")).union(top)

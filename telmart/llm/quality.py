"""Quality rules with an isolation forest over their statistics.

Fixed rules reject short and repetitive texts.  Statistics of the same kind, for each word,
feed an isolation forest: trees of random splits grown on labelled documents, in which an unusual
document ends after few splits.  The cut-off for the mean path length comes
from all labelled rows of both kinds.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.llm.text import in_pieces, stored, utf8

N_TREES = 100
# Rows that each tree is grown on: the method isolates unusual rows best in small draws.
TREE_ROWS = 64
# Path lengths are counted in steps of this size to find the cut-off.
STEP = 0.001
# Share of good documents that the cut-off may reject.
GOOD_LOST = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_NOT_SYMBOLS = bytes(c for c in range(256) if c not in b"#*$%&|<>")
_CONTINUATION = bytes(range(0x80, 0xC0))


def repeated_words(ids: np.ndarray, n_distinct: int, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur at least twice."""
    if len(ids) <= size:
        return 0
    windows = ids[:len(ids) - size + 1].copy()
    for k in range(1, size):
        if n_distinct ** (k + 1) >= 1 << 62:  # renumber, or the product would overflow
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * n_distinct + ids[k:len(ids) - size + 1 + k]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    inside = np.zeros(len(ids), bool)
    for k in range(size):
        inside[k:k + len(windows)] |= twice
    return int(inside.sum())


def text_counts(text: bytes) -> list[int]:
    """The values of ``COUNTS`` for one text."""
    words = text.split()
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    chars = len(b"".join(words).translate(None, _CONTINUATION))
    return [len(words), chars, len(text.translate(None, _NOT_SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(ids, len(number))]


def count_rules(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every document; null texts count as empty."""

    def count(batches):
        for batch in in_pieces(batches):
            rows = np.array([text_counts(t) for t in utf8(batch.column(1))], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)], ["doc_id", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def features(counts: np.ndarray) -> np.ndarray:
    """Characters and symbols for each word.

    Repetition has a rule of its own; as a feature it would hide the odd documents among good
    ones that quote or list.
    """
    return counts[:, 1:3] / np.maximum(counts[:, :1], 1)


class IsolationForest:
    """Trees of random splits; :meth:`depth` is the mean path length of each row."""

    def __init__(self, rows: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.trees = []
        for _ in range(N_TREES):
            nodes: list[tuple] = []
            self._grow(rows[draw.permutation(len(rows))[:TREE_ROWS]], 0, draw, nodes)
            self.trees.append([np.array(c) for c in zip(*nodes)])

    @staticmethod
    def _rest(n: int) -> float:
        """Mean path length below a leaf that still holds ``n`` rows."""
        return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def _grow(self, rows, depth, draw, nodes) -> int:
        at = len(nodes)
        nodes.append(None)
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        open_ = np.flatnonzero(high > low)
        if depth >= np.log2(TREE_ROWS) or not len(open_):
            nodes[at] = (0, np.inf, at, at, depth + self._rest(len(rows)))
            return at
        f = draw.choice(open_)
        cut = draw.uniform(low[f], high[f])
        below = rows[:, f] <= cut
        left = self._grow(rows[below], depth + 1, draw, nodes)
        nodes[at] = (f, cut, left, self._grow(rows[~below], depth + 1, draw, nodes), 0.0)
        return at

    def depth(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, left, right, length in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(TREE_ROWS)) + 1):
                at = np.where(rows[every, feature[at]] <= cut[at], left[at], right[at])
            total += length[at]
        return total / N_TREES


def calibrate(steps: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray) -> int:
    """The step of path length below which most bad and few good labelled rows lie.

    ``n_good`` and ``n_bad`` count the labelled rows of each of the different ``steps``.
    """
    order = np.argsort(steps)
    n_good, n_bad = n_good[order], n_bad[order]
    good_lost = (np.cumsum(n_good) - n_good) / n_good.sum()
    bad_found = (np.cumsum(n_bad) - n_bad) / n_bad.sum()
    return int(steps[order][np.argmax(np.where(good_lost <= GOOD_LOST, bad_found - good_lost, -1))])


def _with_path_length(counts: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """``counts`` with the mean path length of each row; 0 without a forest."""

    def score(batches):
        for batch in batches:
            rows = np.stack([batch[c].to_numpy() for c in COUNTS], 1)
            depth = forest.depth(features(rows)) if forest and len(rows) else np.zeros(len(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(depth)], [*batch.schema.names, "path_length"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)
    return counts.mapInArrow(score, f"{types}, path_length double")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule counts and verdict for every document.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad).  The trees draw their rows from all labelled
    documents that pass the fixed rules, and the cut-off counts every one of these.  Returns
    ``doc_id``, the five ``COUNTS``, ``base_failed`` (under 50 words, or over half of them repeated),
    ``path_length`` and ``kept``.  Null and empty texts have no words and fail.  Without labelled rows of
    both kinds only the fixed rules decide.  Rows that share a ``doc_id`` are judged one by one; other
    columns are ignored.
    """
    spark = docs.sparkSession
    counts = stored(spark, count_rules(docs), "rule_counts")
    known = labels.filter("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(F.col("quality").cast("int")).alias("quality"))
    failed = (F.col("n_words") < 50) | (2 * F.col("n_repeat_words") > F.col("n_words"))
    labelled = stored(spark, counts.filter(~failed).join(known, "doc_id"), "labelled_counts")
    forest, cut = None, 0
    if labelled.select(F.col("quality") == 1).distinct().count() == 2:
        drawn = labelled.orderBy(F.xxhash64("doc_id"), *COUNTS).limit(N_TREES * TREE_ROWS)
        forest = IsolationForest(features(np.array(drawn.select(*COUNTS).collect(), np.int64)))
        is_good = F.col("quality") == 1
        steps = _with_path_length(labelled, forest).groupBy(F.floor(F.col("path_length") / STEP).alias("step")).agg(
            F.count_if(is_good), F.count_if(~is_good)).collect()
        cut = calibrate(*np.array(steps, np.int64).T)
    scored = _with_path_length(counts, forest).withColumn("base_failed", failed)
    return scored.withColumn("kept", ~failed & (F.floor(F.col("path_length") / STEP) >= cut))

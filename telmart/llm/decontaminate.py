"""Benchmark decontamination with suffix arrays over the training text.

Each task numbers the words of its documents, builds a suffix array over them and looks
up every suffix of the benchmark items by binary search.  Neighbouring hits are joined to
the longest verbatim matches, with their places in the document and in the item.  Suffixes
that start with a word pair no item contains cannot match and are left out of the array.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telmart.llm.text import in_pieces, utf8

WINDOW = 13
# Benchmark text that is broadcast at once; a larger benchmark takes several passes.
BLOCK_CHARS = 16_000_000
PAIR_BITS = 22

# Letters A-Z in lower case; digits, a-z and all non-ASCII bytes stay; the rest separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))
MATCH = "array<struct<item_id:string,doc_start:int,item_start:int,n_words:int>>"
MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("doc_start", pa.int32()),
                                 ("item_start", pa.int32()), ("n_words", pa.int32())]))


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def _pair_slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed >> np.uint64(64 - PAIR_BITS)


class BenchmarkSuffixes:
    """The suffixes of a block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.window = window
        self.items = [i for i, _ in items]
        split = [words((t or "").encode()) for _, t in items]
        self.ids = {w: k for k, w in enumerate(sorted({w for ws in split for w in ws}), 1)}
        self.owner, self.start, self.length, keys = [], [], [], []
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        self.singles = np.zeros(len(self.ids) + 1, bool)
        for k, ws in enumerate(split):
            row = np.array([self.ids[w] for w in ws], np.int64)
            if len(row) == 1:
                self.singles[row] = True
            self.pairs[_pair_slot(row[:-1], row[1:])] = True
            size = min(window, len(row))
            for at in range(len(row) - size + 1 if size else 0):
                self.owner.append(k)
                self.start.append(at)
                self.length.append(size)
                keys.append(row[at:at + size].astype(">i4").tobytes())
        self.owner, self.start, self.length = (np.array(x, np.int64) for x in (self.owner, self.start, self.length))
        width = f"S{4 * window}"
        self.low = np.array(keys, width)
        self.high = np.array([k.ljust(4 * window, b"\xff") for k in keys], width)

    def matches(self, split: list[list[bytes]]) -> dict[int, list[dict]]:
        """Longest verbatim matches of each document, by its place in ``split``."""
        if not len(self.owner):
            return {}
        sizes = np.array([len(ws) + 1 for ws in split], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        tokens = np.zeros(starts[-1] + self.window, np.int32)
        known = self.ids.get
        for at, ws in zip(starts, split):
            tokens[at:at + len(ws)] = [known(w, 0) for w in ws]
        places = np.flatnonzero(tokens[:starts[-1]])
        first, second = tokens[places], tokens[places + 1]
        places = places[self.singles[first] | (second > 0) & self.pairs[_pair_slot(first, second)]]
        suffixes = tokens[places[:, None] + np.arange(self.window)].astype(">i4").view(f"S{4 * self.window}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes, places = suffixes[order], places[order]
        low, high = np.searchsorted(suffixes, self.low, "left"), np.searchsorted(suffixes, self.high, "right")
        n = high - low
        query = np.repeat(np.arange(len(n)), n)
        at = places[np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())]
        # Hits of consecutive suffixes of an item at consecutive places are one longer match.
        owner, shift = self.owner[query], at - self.start[query]
        by = np.lexsort((at, shift, owner))
        owner, shift, at, query = owner[by], shift[by], at[by], query[by]
        new = np.ones(len(by), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)
        begin = np.flatnonzero(new)
        end = np.concatenate([begin[1:], [len(by)]]) - 1 if len(by) else begin
        found = defaultdict(list)
        docs = np.searchsorted(starts, at[begin], "right") - 1
        for d, b, e in zip(docs.tolist(), begin.tolist(), end.tolist()):
            found[d].append({"item_id": self.items[owner[b]], "doc_start": int(at[b] - starts[d]),
                             "item_start": int(self.start[query[b]]),
                             "n_words": int(at[e] - at[b] + self.length[query[e]])})
        return found


def _covered(spans: list[tuple[int, int]]) -> int:
    total = reach = 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def _blocks(benchmark: DataFrame, window: int, block_chars: int):
    """Broadcast suffixes of the benchmark, in blocks of about ``block_chars`` characters."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    n = max(1, -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    for k in range(n):
        items = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).distinct().collect()
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkSuffixes([tuple(i) for i in items], window))


def _search(docs: DataFrame, benchmark: DataFrame, window: int, block_chars: int, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document with its words, hit words and matches."""
    added = StructType.fromDDL(f"_n_words long, _n_hit long, _matches {MATCH}")
    rows = docs.withColumns({"_n_words": F.lit(0), "_n_hit": F.lit(0), "_matches": F.lit(None).cast(MATCH)})
    blocks = list(_blocks(benchmark, window, block_chars))
    for k, suffixes in enumerate(blocks, 1):
        columns = keep if k == len(blocks) else docs.columns

        def search(batches, suffixes=suffixes, columns=columns):
            for batch in in_pieces(batches):
                split = [words(t) for t in utf8(batch["text"].cast(pa.string()))]
                matches = batch["_matches"].to_pylist()
                for d, new in suffixes.value.matches(split).items():
                    matches[d] = (matches[d] or []) + new
                hits = [_covered([(m["doc_start"], m["doc_start"] + m["n_words"]) for m in ms or ()]) for ms in matches]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in columns), pa.array(map(len, split), pa.int64()),
                     pa.array(hits, pa.int64()), pa.array(matches, MATCH_TYPE)],
                    [*columns, *added.names])

        rows = rows.mapInArrow(search, StructType([docs.schema[c] for c in columns] + added.fields))
    return rows.withColumn("_contaminated", (F.col("_n_hit") > 0) & (20 * F.col("_n_hit") >= F.col("_n_words")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Verbatim benchmark passages in every document.

    Items are matched by windows of ``window`` consecutive words, shorter items as a whole.
    Returns one row per document: ``doc_id, n_words, n_hit`` (words inside matches),
    ``n_items, items_sha256`` (digest of the matched item ids, sorted as strings and joined by
    commas), ``contaminated`` (at least one word in 20 is hit) and ``matches`` (item, places and
    length of each longest match).  Null and empty texts have no words and are clean; an
    item without words matches nothing; a match with an item whose id is null counts as hit
    words but names no item.  Repeated items count once; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = F.array_sort(F.array_compact(F.array_distinct(F.col("_matches.item_id"))))
    return _search(rows, benchmark, window, block_chars, ["doc_id"]).select(
        "doc_id", F.col("_n_words").alias("n_words"), F.col("_n_hit").alias("n_hit"),
        F.coalesce(F.size(F.when(F.col("_matches").isNotNull(), items)), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        F.col("_contaminated").alias("contaminated"), F.col("_matches").alias("matches"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that :func:`find_contamination` calls clean, with all their columns."""
    return _search(docs, benchmark, window, block_chars, docs.columns).filter("not _contaminated").select(docs.columns)

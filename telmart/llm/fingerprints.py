"""Near duplicates by 64-bit fingerprints that differ in few bits.

A text's fingerprint has those bits that are set in over half of its shingles' hashes.  Fingerprints that
differ in at most ``MAX_BITS`` bits are linked.

1. Equal fingerprints are one.  Each of them goes to the groups that have a quarter of its bits in
   common with it: two that differ in three bits agree in at least one quarter.  A group that is
   still large is dealt once more, by quarters of the bits left.
2. A group is sorted by Gray rank, which brings fingerprints together that differ in few bits, and
   becomes a hierarchy: a node holds the bits that all fingerprints below it share, less those
   that its parent holds already.
3. Every fingerprint goes down the hierarchy and adds up its differences from the nodes' bits.  Where
   they exceed the limit, everything below is left out.
4. A group passes on one link for each fingerprint that has a neighbour, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.llm.near_dup import components
from telmart.llm.text import in_pieces, stored, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Children of a node, members of a group that is dealt again, and comparisons held at once.
FAN_OUT = 16
LARGE_GROUP = 50_000
HELD_PAIRS = 2_000_000


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text's shingles; a text with fewer words is one, one without words has zero."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())),
                         np.uint64, len(words) - size + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the sequence in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A hierarchy over fingerprints of several groups; ``group`` must be sorted.

    The lowest level are the fingerprints, the highest has one node for each group.
    """

    def __init__(self, group: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), group))
        self.codes = codes[self.order]
        new = np.ones(len(group), bool)
        new[1:] = group[1:] != group[:-1]
        self.top_of = np.cumsum(new) - 1
        every = ~np.uint64(0)
        self.levels = [{"bits": self.codes, "shared": np.full(len(codes), every), "end": np.arange(len(codes)) + 1}]
        owner, tops = self.top_of, int(new.sum())
        while len(owner) > tops or len(self.levels) == 1:
            below = self.levels[-1]
            first = np.searchsorted(owner, np.arange(tops))
            starts = np.flatnonzero((np.arange(len(owner)) - first[owner]) % FAN_OUT == 0)
            apart = np.bitwise_or.reduceat(~below["shared"], starts)
            apart |= np.bitwise_or.reduceat(below["bits"], starts) ^ np.bitwise_and.reduceat(below["bits"] | ~below["shared"], starts)
            ends = np.append(starts[1:], len(owner))
            parent = np.repeat(np.arange(len(starts)), ends - starts)
            self.levels.append({"bits": below["bits"][starts] & ~apart, "shared": ~apart, "first": starts, "n": ends - starts,
                                "end": below["end"][ends - 1]})
            below["own"] = below["shared"] & apart[parent]
            owner = owner[starts]
        self.levels[-1]["own"] = self.levels[-1]["shared"]

    def neighbours(self, max_bits: int):
        """Pairs of places ``a < b`` in the index whose fingerprints differ in at most ``max_bits`` bits."""
        def differences(level, query, node):
            nodes = self.levels[level]
            return np.bitwise_count((self.codes[query] ^ nodes["bits"][node]) & nodes["own"][node]).astype(np.int64)

        top = len(self.levels) - 1
        open_ = []
        for at in range(0, len(self.codes), HELD_PAIRS // FAN_OUT):
            query = np.arange(at, min(at + HELD_PAIRS // FAN_OUT, len(self.codes)))
            open_.append((top, query, self.top_of[query], differences(top, query, self.top_of[query])))
        while open_:
            level, query, node, apart = open_.pop()
            if level == 0:
                yield query, node
                continue
            if len(query) > HELD_PAIRS // FAN_OUT:
                half = len(query) // 2
                open_ += [(level, query[:half], node[:half], apart[:half]), (level, query[half:], node[half:], apart[half:])]
                continue
            n = self.levels[level]["n"][node]
            children = np.repeat(self.levels[level]["first"][node] - np.cumsum(n) + n, n) + np.arange(n.sum())
            query, apart = np.repeat(query, n), np.repeat(apart, n)
            later = self.levels[level - 1]["end"][children] > query + 1
            query, children, apart = query[later], children[later], apart[later]
            apart = apart + differences(level - 1, query, children)
            near = apart <= max_bits
            if near.any():
                open_.append((level - 1, query[near], children[near], apart[near]))


def joined(n: int, pairs) -> np.ndarray:
    """The lowest place that each of ``n`` places reaches over the pairs."""
    lowest = np.arange(n)
    for a, b in pairs:
        while True:
            a, b = lowest[a], lowest[b]
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(lowest, lowest[lowest]):
                lowest = lowest[lowest]
    return lowest


def _links(dealt: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` within the groups of ``dealt`` (``part, code``), one for each fingerprint with a neighbour."""
    def search(parts: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        index = GrayIndex(parts, codes.view(np.uint64))
        lowest = joined(len(codes), index.neighbours(max_bits))
        linked = np.flatnonzero(lowest != np.arange(len(codes)))
        found = index.codes.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(found[lowest[linked]])], ["a", "b"])

    def link(batches):
        parts, codes, held = [], [], 0
        for batch in batches:
            part, code = (batch[c].to_numpy() for c in ("part", "code"))
            # Groups come whole; what is held may be searched wherever the next one begins.
            begins = np.flatnonzero(part != np.append(parts[-1][-1:] if parts else part[:1], part[:-1]))
            if held > LARGE_GROUP and len(begins):
                yield search(np.append(np.concatenate(parts), part[:begins[0]]), np.append(np.concatenate(codes), code[:begins[0]]))
                part, code, parts, codes, held = part[begins[0]:], code[begins[0]:], [], [], 0
            parts.append(part)
            codes.append(code)
            held += len(part)
        if held:
            yield search(np.concatenate(parts), np.concatenate(codes))

    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(link, "a long, b long")


def _dealt(codes: DataFrame, free: list[int]) -> DataFrame:
    """``code`` with each group it belongs to: equal in one quarter of the ``free`` bits, and in ``part`` if given."""
    quarters = [free[k * len(free) // (MAX_BITS + 1):(k + 1) * len(free) // (MAX_BITS + 1)] for k in range(MAX_BITS + 1)]
    masks = [sum(1 << b for b in q) for q in quarters]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    within = [F.col("part")] if "part" in codes.columns else []
    parts = F.array(*[F.struct(F.xxhash64(*within, F.lit(k), F.col("code").bitwiseAND(F.lit(m))).alias("part"), F.lit(k).alias("quarter"))
                      for k, m in enumerate(signed)])
    return codes.select("code", F.explode(parts).alias("p")).select("code", "p.part", "p.quarter")


def similar_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, large_group: int = LARGE_GROUP) -> DataFrame:
    """Fingerprint of every document and the component of documents with similar ones.

    Words are runs of characters other than white space, A-Z in lower case; shingles count as often as they
    occur.  Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest doc_id
    that links lead to, its own included.  Null texts and texts without words have the fingerprint zero, which
    is linked like any other.  A null ``doc_id`` never names a component unless all its members lack one;
    repeated rows each keep their row; other columns are ignored.
    """
    spark = docs.sparkSession

    def read(batches):
        for batch in in_pieces(batches):
            codes = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = stored(spark, rows.mapInArrow(read, "doc_id long, code long"), "fingerprints")
    codes = stored(spark, marked.groupBy("code").agg(F.min("doc_id").alias("first")), "codes")

    bits = list(range(64))
    dealt = stored(spark, _dealt(codes.select("code"), bits), "dealt_codes")
    large = dealt.groupBy("part").agg(F.count("*").alias("n")).filter(F.col("n") > large_group).select("part")
    links = _links(dealt.join(large, "part", "left_anti"), MAX_BITS)
    for quarter in range(MAX_BITS + 1):
        rest = [b for b in bits if b // (64 // (MAX_BITS + 1)) != quarter]
        again = dealt.filter(F.col("quarter") == quarter).join(large, "part", "left_semi").select("code", "part")
        links = links.union(_links(_dealt(again, rest), MAX_BITS))
    reached = components(links.distinct()).toDF("code", "component")

    placed = codes.join(reached, "code", "left").withColumn("component", F.coalesce("component", "code"))
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = placed.join(lowest, "component").select("code", "component_id")
    return marked.join(placed, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")

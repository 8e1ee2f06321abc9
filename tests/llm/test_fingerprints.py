"""Fingerprints and their links against a comparison of all pairs of made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from telmart.llm import fingerprints

WORDS = "stone river cloud amber field north quiet lamp paper glass winter road salt ember".split()
SCHEMA = "doc_id long, text string, code string"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_reached(codes: np.ndarray, max_bits: int = 3) -> np.ndarray:
    low = np.arange(len(codes))
    while True:
        new = np.array([low[np.bitwise_count(codes ^ c) <= max_bits].min() for c in codes])
        if (new == low).all():
            return low
        low = new


@pytest.mark.parametrize("large_group", [50_000, 3])
def test_components_equal_comparison_of_all_pairs(spark, large_group):
    draw = random.Random(2)
    texts = [None, "", " \n", "one", "One", "two words", "a b c d" * 9000]
    for k in range(12):
        base = [draw.choice(WORDS) + str(draw.randrange(60)) for _ in range(150)]
        for _ in range(12):  # near copies, each with some words changed
            words = list(base)
            for _ in range(draw.randrange(4)):
                words[draw.randrange(150)] = f"new{draw.randrange(900)}"
            texts.append(" ".join(words))
    texts += texts[-3:]
    docs = spark.createDataFrame([(100 + i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    codes = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    wanted = [(100 + i, f"{int(c):016x}", 100 + int(low)) for i, (c, low) in enumerate(zip(codes, lowest_reached(codes)))]
    assert len({w[2] for w in wanted}) < len(set(codes.tolist())) < len(texts)
    found = fingerprints.similar_fingerprints(docs, large_group=large_group)
    assert sorted(map(tuple, found.collect())) == wanted


def test_index_finds_all_pairs_of_dense_groups():
    draw = np.random.default_rng(4)
    codes = np.unique(np.concatenate([draw.integers(0, 1 << 63, 200, np.uint64), np.arange(700, dtype=np.uint64) << np.uint64(20)]))
    group = np.sort(draw.integers(0, 3, len(codes)))
    index = fingerprints.GrayIndex(group, codes)
    found = {(int(a), int(b)) for q, n in index.neighbours(3) for a, b in zip(q, n)}
    groups = group[index.order]
    wanted = {(a, b) for a in range(len(codes)) for b in range(a + 1, len(codes))
              if groups[a] == groups[b] and int(index.codes[a] ^ index.codes[b]).bit_count() <= 3}
    assert found == wanted and len(wanted) > 1000


def test_null_ids_and_empty_tables(spark):
    rows = [(None, "same text here", "x"), (7, "same text here", "x"), (None, "quite another thing", "x")]
    found = fingerprints.similar_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.component_id or 0) for r in found) == [0, 7, 7]
    assert fingerprints.similar_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0

"""Source divergence and its transducer against plain counts of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from telmart.llm.divergence import billionths, source_divergence
from telmart.llm.transducer import Transducer

SCHEMA = "text string, lang string, source string, value string"


def plain_divergence(rows, top: int) -> list[tuple]:
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    found = []
    for lang, held in docs.items():
        kept = [w for w, n in held.items() if n >= 3]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(c):
            total = sum(c[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (c[w] + 1) // total for w in kept}

        q = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(o, sum((p[s][w] - p[o][w])**2 // p[o][w] for w in kept)) for o in groups if o != s]
            terms = [(w, (p[s][w] - q[w])**2 // q[w]) for w in kept if groups[s][w] and p[s][w] > q[w]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                found += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items[:limit], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared and rare words, ties, other scripts, null columns, repeated rows."""
    draw = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("", "un", "über") for b in ("stone", "Stein", "камень", "s") for c in ("", "s", "ed", "ing")]
    made = [(None, "en", "a"), ("", "en", "empty"), ("1 2 3 !?", None, None), ("x" * 200_000 + " stone" * 20_000, "en", "long")]
    for k in range(120):
        text = " ".join(draw.choice(words[k % 7:]) for _ in range(draw.randrange(30)))
        made.append((text, draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", None])))
    return made + made[-5:]


@pytest.mark.parametrize("block_terms,top", [(1_000_000, 200), (17, 5)])
def test_divergence_equals_plain_counts(spark, rows, block_terms, top):
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = source_divergence(docs, top_terms=top, block_terms=block_terms).collect()
    assert sorted(map(tuple, found)) == plain_divergence(rows, top)


def test_languages_without_kept_terms_and_empty_tables(spark):
    rows = [("once", "en", "a"), ("twice", "en", "b")]
    found = source_divergence(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_transducer_numbers_its_terms_only():
    draw = random.Random(8)
    terms = {g: sorted({bytes(draw.choices(b"abc\xc3", k=draw.randrange(1, 9))) for _ in range(400)}) for g in ("x", "y")}
    machine = Transducer([g for g, ts in terms.items() for _ in ts], [t for ts in terms.values() for t in ts], first=50)
    for group in terms:
        words = [bytes(draw.choices(b"abcd\xc3", k=draw.randrange(9))) for _ in range(3000)]
        state, number = machine.starts[group]
        found = machine.numbers(words, np.full(len(words), state), np.full(len(words), number))
        wanted = {t: k for k, t in enumerate(terms[group], 50 + (group == "y") * len(terms["x"]))}
        assert found.tolist() == [wanted.get(w, -1) for w in words]
    plural = Transducer(["x"] * 6, [b"cat", b"cats", b"dog", b"dogs", b"hen", b"hens"])
    assert len(plural.final) == 9  # endings "s" and nothing are shared by all three


def test_shares_are_exact_for_large_counts():
    count, total = 7 * 10**14, 9 * 10**14
    assert billionths(np.array([count]), total)[0] == 1 + 10**9 * (count + 1) // total

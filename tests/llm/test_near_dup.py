"""Parts of the near-duplicate search."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import xxhash

from telmart.llm import near_dup


def test_words_are_split_at_ascii_white_space_and_hashed_once(monkeypatch):
    hashed = []
    monkeypatch.setattr(near_dup, "xxhash", SimpleNamespace(xxh3_64_intdigest=lambda w: hashed.append(w) or xxhash.xxh3_64_intdigest(w)))
    texts = ["  a B\x0b\x0c\tc\r\n ", "", None, " ", "É a b\x1cd\x85 é", "a a A a", "c"]
    words = [(t or "").encode().lower().split() for t in texts]
    found = near_dup.word_numbers(pa.array(texts))
    assert [list(n) for n in found] == [[xxhash.xxh3_64_intdigest(w) for w in text] for text in words]
    assert sorted(hashed) == sorted({w for text in words for w in text})


def test_sketches_are_compared_without_a_function_per_value(spark):
    sketches = {1: range(0, 64), 2: range(10, 74), 3: range(40, 104), 4: range(0, 10), 5: range(1, 11), 6: range(2, 12), 7: [*range(0, 62, 2), *range(100, 133)]}
    classes = spark.createDataFrame([(k, list(v)) for k, v in sketches.items()], "set_key long, sketch array<long>")
    pairs = [(a, b) for a in sketches for b in sketches if a < b]
    found = near_dup._alike(spark.createDataFrame(pairs, "a long, b long"), classes)

    def alike(a, b):
        union = sorted({*sketches[a], *sketches[b]})[:64]
        both = {*sketches[a]} & {*sketches[b]} & {*union}
        return len(both) >= (-(-len(union) * 80 // 100) if len(union) < 64 else 32)

    assert sorted(map(tuple, found.collect())) == [p for p in pairs if alike(*p)] == [(1, 2), (2, 3), (4, 5), (5, 6)]
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()

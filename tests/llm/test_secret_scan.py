"""Secret scan against a plain row-by-row search, and its recall on random keys.

All keys and passwords here are made up for the test.
"""

import hashlib
import random
import re
import string

import pytest

from telmart.llm import secret_scan

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST = {"assign": 6, "access": 20, "hex": 24}


def plain_search(text: str) -> list[tuple[int, int, str]]:
    found = []
    for rank, (kind, pattern) in enumerate({"assign": ASSIGN, "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}.items()):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[1]) >= SHORTEST[kind]]
    return [s for *_, s in sorted(found)]


def test_pattern_matches_equal_a_plain_search(spark):
    draw = random.Random(4)
    parts = ["password", "API_KEY", "apikey", "token", " ", "  ", "=", ":", "'", '"', "AKIA", "ABCDEFGH01234567", "0123456789ab", "deadbeef", "é",
             "😀", "\n", "x", "-", "Zq8vT2mK9pLw4XyB7nRc1dEf"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(500)] + [None, "", "token=" + "ab12" * 20_000]
    texts += [" ".join(draw.choices(parts, k=5000))]  # more matches than one block
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(df).collect():
        expected = plain_search(texts[row.doc_id])
        counts = [sum(s.startswith(k) for s in expected) for k in SHORTEST]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        every = row.spans.split(",") if row.spans else []
        assert [s for s in every if not s.startswith("random")] == expected
        taken = [tuple(map(int, s.split(":")[1:])) for s in expected]
        for start, end in (map(int, s.split(":")[1:]) for s in every if s.startswith("random")):
            assert not any(a < end and start < b for a, b in taken)


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase, string.ascii_uppercase + "234567", "0123456789ABCDEF",
                                     string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/"])
def test_random_keys_of_every_encoding_are_found(spark, letters):
    draw = random.Random(5)
    df = spark.createDataFrame([(k, "".join(draw.choices(letters, k=32))) for k in range(1000)], "doc_id long, text string")
    # About 95% of keys in one-case letters are found, nearly all others.
    assert secret_scan.find_secrets(df).filter("spans <> ''").count() >= (935 if letters.isalpha() else 950)


def test_ordinary_strings_stay(spark):
    names = ["thisisanordinaryidentifiername", "path/to/some/ordinary-file-name", "internationalizationsupportlibrary", "CUSTOMERPAYMENTHISTORYREPORT",
             "00000000000000000000", "averylongsentencewithoutanyspacesinit"]
    df = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    assert secret_scan.find_secrets(df).filter("spans <> ''").count() == 0
    assert [r.text for r in secret_scan.mask_secrets(df).sort("doc_id").collect()] == names

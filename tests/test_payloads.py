"""Roster documents: the Spark explode matches a plain-Python reading of every body."""

from __future__ import annotations

import json

import pytest

from telmart import jobs
from telmart.sources.payloads import Roster, explode_json_records

from tests.helpers import assert_same_rows

GREETING = "Hello! :)"
FALLBACK = Roster(2, (("Fallback Base", "Ada Placeholder"), ("Fallback Base", "Ben Standin")))


def brute_force(rows):
    out = []
    for payload_id, fetched_at, body in rows:
        doc = None
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        ok = (isinstance(doc, dict) and isinstance(doc.get("number"), int)
              and not isinstance(doc.get("number"), bool) and isinstance(doc.get("people"), list))
        number, people = (doc["number"], doc["people"]) if ok else (
            FALLBACK.number, [{"craft": c, "name": n} for c, n in FALLBACK.people])
        for pos, person in enumerate(people):
            person = person if isinstance(person, dict) else {}
            craft, name = person.get("craft"), person.get("name")
            msg = (f"{name} is currently in space flying on the {craft}! {GREETING}"
                   if craft is not None and name is not None else None)
            out.append((payload_id, fetched_at, pos, number, craft, name, msg, not ok))
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_explode_matches_python_json(spark, data_root, sample):
    data_dir = f"{data_root}/{sample}"
    raw = spark.read.parquet(f"{data_dir}/crew_payloads.parquet")
    expected = brute_force([tuple(r) for r in raw.collect()])
    actual = jobs.explode_crew_payloads(spark, data_dir).collect()
    assert_same_rows(actual, expected, "explode_crew_payloads")


def test_edge_documents(spark):
    # Made-up documents for the test: malformed, missing number, number as text,
    # empty list, missing craft, escaped non-ASCII name.
    docs = [
        (1, None),
        (2, '{"number": 3, "people": [{"craft": "A", "name": "X"}'),
        (3, '{"people": [{"craft": "A", "name": "X"}]}'),
        (4, '{"number": "1", "people": [{"craft": "A", "name": "X"}]}'),
        (5, '{"number": 0, "people": []}'),
        (6, '{"number": 5, "people": [{"name": "Only Name"}, {"craft": "B", "name": "J\\u00f8rn"}]}'),
        (7, '<html>502 Bad Gateway</html>'),
        (8, '{"number": 1, "people": []} and more'),
        (9, '{"number": 2, "people": [7, {"craft": "C", "name": "Z"}]}'),
    ]
    df = spark.createDataFrame(docs, "payload_id long, body string")
    rows = explode_json_records(df, "body", FALLBACK, GREETING, keep=("payload_id",)).collect()
    got = {(r.payload_id, r.position): (r.number, r.craft, r.name, r.message, r.used_fallback)
           for r in rows}
    for pid in (1, 2, 3, 4, 7, 8):
        assert got[(pid, 0)][0] == 2 and got[(pid, 0)][4] is True
        assert got[(pid, 1)][2] == "Ben Standin"
    assert not any(k[0] == 5 for k in got)
    assert got[(6, 0)] == (5, None, "Only Name", None, False)
    assert got[(9, 0)] == (2, None, None, None, False) and got[(9, 1)][2] == "Z"
    assert got[(6, 1)][2] == "Jørn"
    assert got[(6, 1)][3] == "Jørn is currently in space flying on the B! Hello! :)"

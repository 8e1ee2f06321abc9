"""Surrogates of people: one name for each person, and no mention left in clear."""

import re
import time

from telmart.llm import surrogates


# All people here are made up.
def test_later_mentions_get_the_same_name(spark):
    texts = ["Mr. John Smith called. John Smith said yes. Mr. Smith left with SMITH's hat; the smith stayed.",
             "Dr Anna Weber kam. Frau Anna Weber und Frau Weber gingen, Anna zuletzt.",
             "Mrs. Smith wrote to anna.smith@mail.org. John is free here."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second, third = (r for r in sorted(surrogates.replace_personal_data(df, key="test").collect(), key=lambda r: r.doc_id))
    john, smith = re.match(r"Mr\. (\w+) (\w+) called", first.text).groups()
    assert first.text == f"Mr. {john} {smith} called. {john} {smith} said yes. Mr. {smith} left with {smith.upper()}'s hat; the smith stayed."
    anna, weber = re.match(r"Dr (\w+) (\w+) kam", second.text).groups()
    assert second.text == f"Dr {anna} {weber} kam. Frau {anna} {weber} und Frau {weber} gingen, {anna} zuletzt."
    assert anna.endswith("a") and len({john, smith, anna, weber}) == 4
    assert third.text.startswith(f"Mrs. {smith} wrote to ") and third.text.endswith(" John is free here.")
    assert (third.n_name, third.n_email) == (1, 1) and "smith@" not in third.text


def test_names_that_meet_are_drawn_again(spark):
    rows = spark.range(300_000).selectExpr("concat('Mr. X', translate(cast(id as string), '0123456789', 'abcdefghij')) as text")
    again = surrogates._drawn_again(rows, b"k")
    names = [r.text[4:].casefold() for r in rows.collect()]
    assert 0 < len(again) < 300 and len({surrogates._name(n, "", b"k", 0) for n in names}) < len(names)
    assert len({surrogates._name(n, "", b"k", again.get(n, 0)) for n in names}) == len(names)


def test_long_runs_take_linear_time():
    start = time.monotonic()
    assert not surrogates.ENTITY.search("a" * 1_000_000)
    long = "b" * 100_000 + "@mail.org"
    new = surrogates.surrogate("email", long, "", b"k")
    assert len(new) == len(long) and new != long
    assert time.monotonic() - start < 20

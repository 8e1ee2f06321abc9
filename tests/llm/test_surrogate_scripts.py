"""Surrogates of values in any script."""

import pytest

from telmart.llm import surrogates


# Made-up personal data.
@pytest.mark.parametrize("value", ["иван@почта.рф", "Νίκος@ταχυδρομείο.ελ", "jörg@straße.de", "+٤٩ ٣٠ ١٢٣٤ ٥٦٧٨", "٤٥٣٩ ٥٧٨٧ ٦٣٦٢ ١٤٨٦", "999.12.13.14"])
def test_no_detected_value_comes_back(value):
    match = surrogates.ENTITY.fullmatch(value)
    for key in (b"a", b"b"):
        new = surrogates.surrogate(match.lastgroup, value, "", key)
        assert new != value and len(new) == len(value)
        assert [c.isdecimal() for c in new] == [c.isdecimal() for c in value]
        assert [c.isascii() for c in new] == [c.isascii() for c in value]


def test_short_values_never_stay():
    sizes = [3, 2, 2]
    every = [[a, b, c] for a in range(3) for b in range(2) for c in range(2)]
    new = [surrogates._permuted(x, sizes, b"k", "email") for x in every]
    assert sorted(new) == every and all(x != y for x, y in zip(every, new))


def test_texts_in_other_digits_are_read(spark):
    # A made-up phone number.
    df = spark.createDataFrame([(1, "тел. +٤٩ ٣٠ ١٢٣٤ ٥٦٧٨")], "doc_id long, text string")
    row = surrogates.replace_personal_data(df, key="test").first()
    assert row.n_phone == 1 and "١٢٣٤ ٥٦٧٨" not in row.text

"""Secret scans: fixed patterns and a randomness test battery.

Three patterns find assigned passwords and keys, access key ids and long hexadecimal strings.  The
battery looks at every other long string of key characters: keys are drawn at random, while
names and identifiers follow a language.  A string must look evenly spread over the alphabet of the
encoding it seems to use (chi-squared).  Then repeated characters, runs of one kind of character
and the serial correlation of vowels are each compared with ordinary text of the same length.  What
a run is depends on the encoding: strings of letters in one case have runs of vowels and of
consonants, all others have runs of digits, small and capital letters.  Digits alone show neither runs
nor vowels, so only their repetitions count.
The strings that stand out are kept under a false-discovery rate, for short, middle and long
strings separately, because a longer string gives stronger evidence.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FALSE_DISCOVERIES = 0.01
MASK = "<secret>"
KINDS = ("assign", "access", "hex", "random")
# The last character class of a pattern takes whole runs, so a match never starts inside one.
# Assignments shorter than MIN_VALUE are dropped after matching.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"(?<![0-9a-f])([0-9a-f]{24,}+)",
    "random": r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,}+)",
}
MIN_VALUE = 6
# Size of an encoding's alphabet, and the strings that fit it; the first that fits counts.
DIGITS, ONE_CASE = "^[0-9]+$", "^([A-Z]+|[a-z]+)$"
ENCODINGS = ((10, DIGITS), (26, ONE_CASE), (16, "^([0-9a-f]+|[0-9A-F]+)$"), (32, "^([A-Z2-7]+|[a-z2-7]+)=*$"),
             (36, "^([A-Z0-9]+|[a-z0-9]+)$"), (64, "^"))
LENGTH_CLASSES = (32, 64)
# Ordinary text: chance that two characters are equal, and that three are; how often the kind of
# character changes from one to the next; how often vowels and consonants do; correlation of
# neighbouring vowels.
EQUAL_TWO, EQUAL_THREE, CHANGES, VOWEL_CHANGES, VOWELS_TURN = 0.07, 0.0068, 0.08, 0.62, -0.35
KIND_CHANGE = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
VOWEL_CHANGE = "(?i)(?<=[aeiou])(?=[b-z&&[^eiou]])|(?<=[b-z&&[^eiou]])(?=[aeiou])"
SCAN_BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and in whatever loop it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _scan(items: Column, start: Column, state: str, step: Callable[[Column, Column], Column]) -> Column:
    """The states, of type ``state``, after each item of a fold.

    An array is copied whenever it grows, so the states are gathered in blocks.
    """
    def block(done: Column, part: Column) -> Column:
        states = F.aggregate(part, F.array(done["last"]), lambda seen, item: F.concat(seen, F.array(step(F.element_at(seen, -1), item))))
        return _with(states, lambda seen: F.struct(F.element_at(seen, -1).alias("last"), F.concat(
            done["blocks"], F.array(F.slice(seen, 2, SCAN_BLOCK))).alias("blocks")))

    none = F.array().cast(f"array<array<{state}>>")
    return _with(items, lambda every: F.aggregate(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(every) / SCAN_BLOCK).cast("int")), lambda k: F.slice(every, k * SCAN_BLOCK + 1, SCAN_BLOCK)),
        F.struct(start.cast(state).alias("last"), none.alias("blocks")), block, lambda done: F.flatten(done["blocks"])))


def _matches(text: Column, kind: str) -> Column:
    """Array of ``start, end, value`` for the leftmost non-overlapping matches of one kind."""
    pattern = PATTERNS[kind]
    span = "struct<start:int,end:int,value:string>"
    between = F.split(text, pattern, -1)
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, 1))

    def following(last: Column, match: Column) -> Column:
        start = last["end"] + F.length(match["0"])
        return F.struct(start.alias("start"), (start + F.length(match["1"])).alias("end"), match["2"].alias("value"))

    steps = _with(whole, lambda found: F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("0"), found.alias("1"), value.alias("2")))
    spans = _scan(steps, F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value")), span, following)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{span}>"))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value is above ``z``, to about one percent."""
    a = F.abs(z)
    tail = F.exp(-a * a / 2) / (1.64 * a + F.sqrt(0.76 * a * a + 4))
    return F.when(z > 0, tail).otherwise(1 - tail)


def _battery(value: Column) -> Column:
    """``length``, ``even`` (fits its encoding's alphabet) and ``chance`` (of ordinary text looking so)."""
    n = F.length(value).cast("double")
    characters = F.array_distinct(F.split(value, ""))
    count = lambda c: (n - F.length(F.replace(value, c, F.lit("")))).cast("double")
    squares = F.aggregate(characters, F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(count(c) * count(c)))
    size = F.coalesce(*[F.when(value.rlike(fits), F.lit(float(k))) for k, fits in ENCODINGS])
    even = (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1)) < 4
    pairs = n * (n - 1)
    spread = (4 * pairs * (n - 2) * (EQUAL_THREE - EQUAL_TWO ** 2) + 2 * pairs * (EQUAL_TWO - EQUAL_TWO ** 2)) / (pairs * pairs)
    equal = (EQUAL_TWO - (squares - n) / pairs) / F.sqrt(spread)

    def runs(change: str, usual: float) -> Column:
        return (F.regexp_count(value, F.lit(change)) - (n - 1) * usual) / F.sqrt((n - 1) * usual * (1 - usual))

    vowels = F.regexp_count(value, F.lit("[AEIOUaeiou]")) / n
    both = F.regexp_count(value, F.lit("(?=[AEIOUaeiou]{2})")) / (n - 1)
    turn = F.when(vowels * (1 - vowels) > 0, (both - vowels * vowels) / (vowels * (1 - vowels))).otherwise(0.0)
    serial = (turn - VOWELS_TURN) * F.sqrt(n)
    together = F.when(value.rlike(DIGITS), equal).when(
        value.rlike(ONE_CASE), (equal - runs(VOWEL_CHANGE, VOWEL_CHANGES) + serial / 2) / 1.5).otherwise(
        (equal + runs(KIND_CHANGE, CHANGES) + serial) / math.sqrt(3))
    return F.struct(n.alias("length"), even.alias("even"), _upper_tail(together).alias("chance"))


def _length_class(length: Column) -> Column:
    return sum(((length >= limit).cast("int") for limit in LENGTH_CLASSES), F.lit(0))


def _cut_offs(docs: DataFrame, rate: float) -> Column:
    """Largest chance that still counts as a secret, for a string's length.

    The Benjamini-Hochberg rule over all strings of a length class, on a scale of tenths of a
    power of ten; at most 301 counts for each class reach the driver.
    """
    strings = docs.filter(F.col("text").rlike(PATTERNS["random"])).select(F.explode(
        F.regexp_extract_all("text", F.lit(PATTERNS["random"]), F.lit(1))).alias("value")).select(_battery(F.col("value")).alias("b"))
    level = F.least(F.floor(-10 * F.log10(F.greatest("b.chance", F.lit(1e-30)))), F.lit(300)).cast("int")
    counts = defaultdict(dict)
    for c, at, n in strings.groupBy(_length_class(F.col("b.length")), level).count().collect():
        counts[c][at] = n
    cuts = [0.0] * (len(LENGTH_CLASSES) + 1)
    for c, levels in counts.items():
        seen, everything = 0, sum(levels.values())
        for at in sorted(levels, reverse=True):
            seen += levels[at]
            if 10 ** (-at / 10) * everything / seen <= rate:
                cuts[c] = 10 ** (-at / 10)
    return F.array(*map(F.lit, cuts))


def _ranked(spans: Column, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["value"].alias("value")))


def _all_spans(docs: DataFrame, rate: float) -> Column:
    """All spans of a text: ``start, rank`` (place in ``KINDS``), ``end, value``, in this order."""
    text, cuts = F.coalesce("text", F.lit("")), _cut_offs(docs, rate)
    kinds = {kind: _matches(text, kind) for kind in KINDS}
    kinds["assign"] = F.filter(kinds["assign"], lambda s: F.length(s["value"]) >= MIN_VALUE)
    ordered = F.array_sort(F.concat(*[_ranked(spans, rank) for rank, spans in enumerate(kinds.values())]))
    random = KINDS.index("random")

    def secret(value: Column) -> Column:
        return _with(_battery(value), lambda tested: tested["even"] & (
            tested["chance"] <= F.element_at(cuts, _length_class(tested["length"]) + 1)))

    def chosen(every: Column) -> Column:
        """Pattern matches, and random strings that none of them touches: neither an earlier one nor the next."""
        covered = _scan(every, F.lit(0), "int", lambda end, s: F.when(s["rank"] < random, F.greatest(end, s["end"])).otherwise(end))
        return _with(covered, lambda ends: F.filter(every, lambda s, k: F.when(s["rank"] < random, True).when(
            (F.get(ends, k) > s["start"]) | F.coalesce(F.get(every, k + 1)["start"] < s["end"], F.lit(False)), False).otherwise(secret(s["value"]))))

    return _with(ordered, chosen)


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets in every whole text.

    Returns one row per document: ``doc_id, n_assign, n_access, n_hex, base_sha256`` (digest of the
    pattern matches as ``kind:start:end``, joined by commas) and ``spans`` (all of them with those
    of the battery, joined likewise).  Positions are code points, the end is exclusive, and spans are
    ordered by start and then kind.  Null and empty texts hold no secrets; repeated rows are
    scanned one by one; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = rows.select("doc_id", _all_spans(rows, rate).alias("spans"))
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")

    return found.select("doc_id", count(0), count(1), count(2), F.sha2(written(F.filter("spans", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES, mask: str = MASK) -> DataFrame:
    """All documents with the values of their secrets masked; null texts stay null."""
    def hide(done: Column, span: Column) -> Column:
        start = F.greatest(span["end"] - F.length(span["value"]), done["at"])
        new = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, start - done["at"]), F.lit(mask))
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"),
                        F.when(span["end"] > done["at"], new).otherwise(done["text"]).alias("text"))

    hidden = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), hide,
                         lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    spanned = docs.withColumn("_spans", _all_spans(docs, rate))
    return spanned.withColumn("text", F.when(F.size("_spans") > 0, hidden).otherwise(F.col("text"))).select(docs.columns)

"""Surrogates for personal data.

E-mail addresses, phone numbers, card numbers, IP addresses and titled names are replaced by keyed
values of the same type and format.  Numbers and addresses go through a keyed permutation of all
values of their format, so different ones stay different and equal ones stay equal, in every
document.  Names become invented ones of the same gender and script, part by part, so a person keeps
one name with or without title and given name; later mentions in the same text are replaced too.  As
invented names are drawn by hash, a check over all names of the collection finds the few that meet and
draws again for them.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
import unicodedata
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.llm.text import in_pieces, stored

TITLES = {"Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Sr": "m", "Господин": "m", "Κύριος": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "Sra": "f",
          "Госпожа": "f", "Κυρία": "f", "Dr": "", "Prof": ""}
_NAME = r"[^\W\d_a-z][^\W\d_]+"
_PART = re.compile(r"[^\W\d_]+")
ENTITY = re.compile(
    r"(?<![\w.+-])(?P<email>[\w.+-]++@[\w-]++(?:\.[\w-]++)+)"
    r"|(?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?<!\w)(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)"
    r"|(?<!\w)(?P<card>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\w)"
    rf"|(?<!\w)(?P<title>{'|'.join(TITLES)})(?P<dot>\.? )(?P<name>{_NAME}(?:[ -]{_NAME}){{0,2}})")
# An entity, or a word that may be part of a name found elsewhere in the text.
_MENTION = re.compile(rf"{ENTITY.pattern}|(?<!\w)(?P<mention>{_NAME})")
# What every text with an entity contains; most texts don't.
_TITLED = re.compile(rf"(?:{'|'.join(TITLES)})\.? ")
_DIGITS = re.compile(r"\d[\d.() -]{6}")
SCRIPTS = {"latin": ("bcdfghjklmnpqrstvwxz", "aeiou", {"m": "on", "f": "a", "": "el"}),
           "cyrillic": ("бвгджзклмнпрстфхцчш", "аеиоу", {"m": "ов", "f": "ова", "": "ко"}),
           "greek": ("βγδζθκλμνξπρστφχψ", "αειουηω", {"m": "ος", "f": "η", "": "ι"})}
# Last letters of women's family names where these differ from men's.
WOMEN_END = "аяηαυ"
ROUNDS = 8
# Longer values are replaced in blocks of this many characters.
BLOCK = 64
ENTITY_TYPES = ("email", "ip", "phone", "card", "name")


def _draw(key: bytes, *parts) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=key, digest_size=16).digest())


def _permuted(symbols: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """Another sequence with symbols below ``sizes``; different sequences give different ones.

    No sequence stays as it is: it is taken back through the keyed rounds, moved on by one and sent
    through them again.
    """
    if len(symbols) < 2:
        return [(s + 1 + _draw(key, kind, n) % max(1, n - 1)) % n for s, n in zip(symbols, sizes)]
    half = len(symbols) // 2
    sides, spaces = [0, 0], [1, 1]
    for k, (s, n) in enumerate(zip(symbols, sizes)):
        sides[k >= half] = sides[k >= half] * n + s
        spaces[k >= half] *= n
    for r in reversed(range(ROUNDS)):
        a = r % 2
        sides[a] = (sides[a] - _draw(key, kind, sizes, r, sides[1 - a])) % spaces[a]
    moved = int(spaces[0] == 1)
    sides[moved] = (sides[moved] + 1) % spaces[moved]
    for r in range(ROUNDS):
        a = r % 2
        sides[a] = (sides[a] + _draw(key, kind, sizes, r, sides[1 - a])) % spaces[a]
    out = []
    for k in range(len(symbols) - 1, -1, -1):
        sides[k >= half], symbol = divmod(sides[k >= half], sizes[k])
        out.append(symbol)
    return out[::-1]


@lru_cache(maxsize=10_000)
def _alphabet(c: str) -> str:
    """The characters that can stand for ``c``, a digit or a letter in lower case: those of its own script."""
    if c.isdecimal():
        return "".join(chr(ord(c) - int(c) + d) for d in range(10))
    if "a" <= c <= "z":
        return "abcdefghijklmnopqrstuvwxyz"
    script, first = unicodedata.name(c, "").split(" ")[0], max(128, ord(c) & ~255)
    near = map(chr, range(first, (ord(c) | 255) + 1))
    return "".join(x for x in near if x == c or x.isalnum() and not x.isdecimal() and x.upper().lower() == x
                   and unicodedata.name(x, "").split(" ")[0] == script)


def _same_format(value: str, key: bytes, kind: str, digits: int = 0) -> str:
    """Letters for letters and digits for digits of the same script; with ``digits``, only that many at the end change."""
    places = [k for k, c in enumerate(value) if c.isalnum()]
    places = places[-digits:] if digits else places
    low = [c.lower() if len(c.lower()) == 1 else c for c in (value[k] for k in places)]
    alphabets = [_alphabet(c) for c in low]
    symbols, sizes = [a.index(c) for a, c in zip(alphabets, low)], [len(a) for a in alphabets]
    new = [n for k in range(0, len(low), BLOCK) for n in _permuted(symbols[k:k + BLOCK], sizes[k:k + BLOCK], key, kind)]
    out = list(value)
    for k, a, n in zip(places, alphabets, new):
        out[k] = a[n].upper() if value[k].isupper() else a[n]
    return "".join(out)


def _check_digit(digits: str) -> int:
    """The digit that completes a card number."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _card(value: str, key: bytes) -> str:
    """A valid number stays valid, an invalid one as far off as it was."""
    new = _same_format(value[:-1], key, "card")
    front, old = (re.sub(r"\D", "", v) for v in (new, value[:-1]))
    return new + _alphabet(value[-1])[(_check_digit(front) + int(value[-1]) - _check_digit(old)) % 10]


def _ip(value: str, key: bytes) -> str:
    octets = [int(o) for o in value.split(".")]
    return _same_format(value, key, "ip") if max(octets) > 255 else str(ipaddress.IPv4Address(bytes(_permuted(octets, [256] * 4, key, "ip"))))


def _script(name: str) -> str:
    return "cyrillic" if re.search("[Ѐ-ӿ]", name) else "greek" if re.search("[Ͱ-Ͽ]", name) else "latin"


def _name(name: str, gender: str, key: bytes, attempt: int) -> str:
    """An invented name for the gender, in the script of ``name``; equal parts give equal parts."""
    consonants, vowels, ends = SCRIPTS[_script(name)]

    def invent(part: re.Match) -> str:
        number, written = _draw(key, "name", part[0].casefold(), attempt), ""
        for _ in range(5):
            number, c = divmod(number, len(consonants))
            number, v = divmod(number, len(vowels))
            written += consonants[c] + vowels[v]
        new = written[:-1] + ends[gender]
        return new.upper() if part[0].isupper() else new.capitalize()

    return _PART.sub(invent, name)


def people(text: str) -> dict[str, str]:
    """The parts of all names that follow a title in the text, each with the gender of its surrogate.

    A given name takes the gender of the titles before it, or else of those before its family name.
    Family names show one only where their own form does.
    """
    titled = [([p.casefold() for p in _PART.findall(m["name"])], TITLES[m["title"]]) for m in ENTITY.finditer(text) if m["name"]]
    told, found = {}, {}
    for parts, gender in titled:
        for part in parts if gender else ():
            told.setdefault(part, gender)
    for (*_, family), _ in titled:
        found[family] = "" if _script(family) == "latin" else "f" if family[-1] in WOMEN_END else "m"
    for (*given, family), _ in titled:
        found.update({part: told.get(part) or told.get(family, "") for part in given})
    return found


def surrogate(kind: str, value: str, gender: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of one entity."""
    if kind == "email":
        return _same_format(value, key, kind)
    if kind == "phone":
        return _same_format(value, key, kind, digits=min(10, sum(c.isdigit() for c in value)))
    return {"ip": _ip, "card": _card}[kind](value, key) if kind != "name" else _name(value, gender, key, attempt)


def _names(docs: DataFrame) -> DataFrame:
    """Distinct parts of the names in all documents."""
    def read(batches):
        for batch in in_pieces(batches):
            found = {part for t in batch["text"].to_pylist() if t and _TITLED.search(t) for part in people(t)}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["name"])

    return docs.select("text").mapInArrow(read, "name string").distinct()


def _drawn_again(docs: DataFrame, key: bytes) -> dict[str, int]:
    """Parts of names whose first surrogate another part has too, with the attempt that is free.

    Only these few reach the driver: their share is the number of names over the billions of
    surrogates.
    """
    def draw(batches):
        for batch in batches:
            rows = zip(batch["name"].to_pylist(), batch["attempt"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([_name(n, "", key, a).casefold() for n, a in rows], pa.string())],
                                             [*batch.schema.names, "new"])

    names, again = stored(docs.sparkSession, _names(docs), "names").withColumn("attempt", F.lit(0)), {}
    while True:
        drawn = names.mapInArrow(draw, "name string, attempt int, new string")
        shared = drawn.groupBy("new").agg(F.min("name").alias("first"), F.count("*").alias("n")).filter("n > 1")
        losers = drawn.join(shared, "new").filter("name != first").select("name", "attempt").collect()
        if not losers:
            return again
        again.update({r.name: r.attempt + 1 for r in losers})
        retried = docs.sparkSession.createDataFrame(list(again.items()), "name string, retry int")
        names = names.drop("attempt").join(F.broadcast(retried), "name", "left").select(
            "name", F.coalesce("retry", F.lit(0)).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Every text with surrogates for the personal data in it.

    With the same ``key`` an entity gets the same surrogate in every run; without one, a new key is
    drawn and forgotten.  Returns one row per document: ``doc_id, text`` and the number of replaced
    entities of each type, ``n_email, n_ip, n_phone, n_card, n_name``.  A name is found by a title
    before it; then each capitalised word of the text that is part of it counts as a mention, so a
    family name that is also a common word is replaced wherever it has a capital.  Null texts stay null and
    empty ones empty; equal rows give equal results; other columns are ignored.
    """
    secret = hashlib.sha256((key or secrets.token_hex(32)).encode()).digest()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    again = _drawn_again(rows, secret)

    def replace(batches):
        for batch in in_pieces(batches):
            texts, counts = [], []
            for text in batch["text"].to_pylist():
                found = Counter()
                genders = people(text) if text and _TITLED.search(text) else {}

                def renamed(name: str, genders=genders) -> str:
                    return _PART.sub(lambda p: surrogate("name", p[0], genders[p[0].casefold()], secret, again.get(p[0].casefold(), 0)), name)

                def new(m: re.Match, found=found, genders=genders) -> str:
                    if m.lastgroup == "mention" and m[0].casefold() not in genders:
                        return m[0]
                    kind = "name" if m.lastgroup in ("name", "mention") else m.lastgroup
                    found[kind] += 1
                    if kind != "name":
                        return surrogate(kind, m[0], "", secret)
                    return renamed(m[0]) if m.lastgroup == "mention" else m["title"] + m["dot"] + renamed(m["name"])

                if text and ("@" in text or genders or _DIGITS.search(text)):
                    text = (_MENTION if genders else ENTITY).sub(new, text)
                texts.append(text)
                counts.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), *(pa.array([c[k] for c in counts], pa.int64()) for k in ENTITY_TYPES)],
                ["doc_id", "text", *(f"n_{k}" for k in ENTITY_TYPES)])

    return rows.mapInArrow(replace, "doc_id long, text string, " + ", ".join(f"n_{k} long" for k in ENTITY_TYPES))

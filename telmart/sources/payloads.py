"""Polled JSON roster documents: one row and one greeting per listed person.

Each document is parsed with ``from_json`` against the expected shape
(``number`` integer, ``people`` array of ``{craft, name}``).  A document that
is NULL, malformed, lacks an integer ``number`` or lacks a ``people`` array
or is followed by other text is replaced by a fallback roster; a listed entry
that is no object has NULL craft and name; the rows then come from ``posexplode`` so
that list order is kept and an empty list yields no rows.  Everything stays
in built-in expressions, so parsing runs in the JVM per partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERSON = T.StructType([T.StructField("craft", T.StringType()), T.StructField("name", T.StringType())])
ROSTER_SCHEMA = T.StructType([
    T.StructField("number", T.IntegerType()),
    T.StructField("people", T.ArrayType(T.StringType())),
])

OUTPUT_COLUMNS = ("payload_id", "fetched_at", "position", "number", "craft", "name", "message",
                  "used_fallback")


@dataclass(frozen=True)
class Roster:
    """A roster document: the announced number and the listed (craft, name) pairs."""
    number: int
    people: tuple[tuple[str, str], ...]

    def as_column(self) -> Column:
        people = F.array(*[F.struct(F.lit(craft).alias("craft"), F.lit(name).alias("name"))
                           for craft, name in self.people])
        return F.struct(F.lit(self.number).cast("int").alias("number"),
                        people.cast(T.ArrayType(PERSON)).alias("people"))


def greeting_message(name: Column, craft: Column, greeting: str) -> Column:
    """``<name> is currently in space flying on the <craft>! <greeting>``; NULL if a part is."""
    return F.concat(name, F.lit(" is currently in space flying on the "), craft,
                    F.lit("! "), F.lit(greeting))


def explode_json_records(df: DataFrame, body_col: str, fallback: Roster, greeting: str,
                         keep: tuple[str, ...] = ("payload_id", "fetched_at")) -> DataFrame:
    """One row per listed person of each document, with a greeting message."""
    # Read as the only element of a list: text after the document then breaks the list.
    documents = F.from_json(F.concat(F.lit("["), F.col(body_col), F.lit("]")), T.ArrayType(ROSTER_SCHEMA))
    parsed = F.get(documents, F.lit(0))
    readable = (F.size(documents) == 1) & parsed["number"].isNotNull() & parsed["people"].isNotNull()
    people = F.transform(parsed["people"], lambda person: F.from_json(person, PERSON))
    roster = F.when(readable, F.struct(parsed["number"].alias("number"), people.alias("people"))).otherwise(fallback.as_column())
    staged = df.select(*keep, roster.alias("__r"), (~F.coalesce(readable, F.lit(False))).alias("used_fallback"))
    exploded = staged.select(*keep, F.col("__r.number").alias("number"), "used_fallback",
                             F.posexplode(F.col("__r.people")).alias("position", "__p"))
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        "number",
        F.col("__p.craft").alias("craft"),
        F.col("__p.name").alias("name"),
        greeting_message(F.col("__p.name"), F.col("__p.craft"), greeting).alias("message"),
        "used_fallback")

"""Near duplicates from bottom-k sketches.

One hash function numbers all word shingles; a sketch keeps the ``SKETCH`` smallest numbers of a text.
Two texts that share at least 80% of their shingles share most of their sketches, so

1. texts with equal shingle sets become one class, and only classes are compared;
2. inverted lists of retained values give candidates.  A class enters the lists of its rarest values
   only: as many as it needs to meet every possible partner in one of them.  Common passages
   therefore never bring texts together that differ otherwise;
3. members of a short list are paired.  In a long list each member is compared with one central
   member; whoever is close to it is linked.  Others can only be close to texts that differ from the
   central one in the same shingles, so these differences are the lists of a second search;
4. the sketch of a pair's union estimates its similarity and filters; the full sets decide;
5. links are joined to components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telmart.llm.text import in_pieces, stored, utf8

SHINGLE_WORDS = 5
SKETCH = 64
# Of a sketch of SKETCH values, similar texts share this many but for one pair in a million.
SURELY_SHARED = 32
LONG_LIST = 16
# Bytes of text whose words are numbered at a time.
PIECE = 2_000_000
# Similar: 100 * shared >= SIMILAR * union.
SIMILAR = 80

_ODD = (np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                  0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64))


def word_numbers(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of the words of each text, in order; a word that the texts repeat is hashed once."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # Splitting an empty text would give one empty word.
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    coded = words.flatten().dictionary_encode()
    numbers = np.array([xxhash.xxh3_64_intdigest(w) for w in utf8(coded.dictionary)], np.uint64)[coded.indices.to_numpy()]
    return np.split(numbers, np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy())[:-1])


def shingle_set(numbers: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text with fewer words is one shingle."""
    if not len(numbers):
        return np.zeros(0, np.int64)
    size = min(size, len(numbers))
    windows = sum(numbers[k:len(numbers) - size + 1 + k] * _ODD[k % len(_ODD)] * np.uint64(2 * k + 1) for k in range(size))
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        windows = (windows ^ (windows >> np.uint64(shift))) * np.uint64(factor)
    found = np.sort(windows.view(np.int64))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def _shingled(docs: DataFrame, size: int, whole: bool) -> DataFrame:
    """``doc_id, set_key, n`` and the sketch, or with ``whole`` the full set as bytes.

    ``set_key`` is a hash of the set, null if it is empty.
    """
    def read(batches):
        for batch in in_pieces(batches, PIECE):
            sets = [shingle_set(numbers, size) for numbers in word_numbers(batch.column(1))]
            keys = pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64())
            if whole:
                values = pa.array([s.tobytes() for s in sets], pa.binary())
            else:
                kept = [s[:SKETCH] for s in sets]
                ends = np.cumsum([0] + [len(s) for s in kept])
                values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept) if kept else []).cast(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, pa.array([len(s) for s in sets], pa.int64()), values],
                                             ["doc_id", "set_key", "n", "grams" if whole else "sketch"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(read, f"doc_id long, set_key long, n long, {'grams binary' if whole else 'sketch array<long>'}")


def _similar_sizes(a: Column, b: Column) -> Column:
    return (100 * F.least(a, b) >= SIMILAR * F.greatest(a, b))


def _list_entries(classes: DataFrame) -> DataFrame:
    """``value, set_key, n, common``: the inverted lists that a class has to be in.

    A class that must share ``need`` of its values with a partner can miss at most the others, so its
    rarest ``size - need + 1`` values hold a shared one; values that no other class retains
    count among these and need no list.  ``common`` is how many values others retain too.
    """
    values = classes.filter("n > 3").select("set_key", "n", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("members")).filter("members > 1")
    need = F.when(F.col("n") <= SKETCH, F.ceil(0.75 * F.col("n"))).otherwise(SURELY_SHARED).cast("int")
    rarest = values.join(shared, "value").groupBy("set_key", "n", "size").agg(
        F.sort_array(F.collect_list(F.struct("members", "value"))).alias("lists"))
    rarest = rarest.withColumn("common", F.size("lists")).filter(F.col("common") >= need)
    return rarest.select("set_key", "n", "common", F.explode(F.slice("lists", F.lit(1), F.col("common") - need + 1)).alias("l")).select(
        F.col("l.value").alias("value"), "set_key", "n", "common")


def _alike(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose union sketch doesn't rule them out."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("set_key").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    # An intersection, as a function of each value would build the union anew for every one.
    both = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    need = F.when(F.size(union) < SKETCH, F.ceil(F.size(union) * SIMILAR / 100)).otherwise(SURELY_SHARED)
    return pairs.filter(F.size(both) >= need).select("a", "b")


def _compared(pairs: DataFrame, sets: DataFrame, differences: bool = False) -> DataFrame:
    """Pairs with ``linked`` by their full sets and, if asked for, ``other``: what only one of them has."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), F.col("grams").alias(f"grams_{side}")), side)

    def compare(batches):
        for batch in in_pieces(batches):
            linked, other = [], []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)
                apart = np.setxor1d(a, b, assume_unique=True)
                union = (len(a) + len(b) + len(apart)) // 2
                linked.append(100 * (union - len(apart)) >= SIMILAR * union)
                other.append(apart if differences else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_()),
                                              pa.array(other, pa.list_(pa.int64()))], ["a", "b", "linked", "other"])

    return pairs.select("a", "b", "grams_a", "grams_b").mapInArrow(compare, "a long, b long, linked boolean, other array<long>")


def _second_search(stars: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links within long lists that the comparison with the central member leaves open.

    ``stars`` holds member ``a``, central member ``b``, ``linked`` and ``other``.  A member that is not
    linked can only be similar to members that differ from the centre in the same shingles.  With d
    differences it must share at least d - 0.25 n of them, and a linked partner over 0.4 d;
    the rarest ones are enough to meet, as in the first search.  What both differ in tells how far the
    two are apart, so no set is read again.
    """
    open_ = stars.groupBy("b").agg(F.max(~F.col("linked")).alias("open")).filter("open").select("b")
    members = stars.join(open_, "b").join(sizes.select(F.col("set_key").alias("a"), "n"), "a").select(
        "a", "b", "linked", "n", F.size("other").alias("d"), F.explode("other").alias("value"))
    held = members.groupBy("b", "value").agg(F.count("*").alias("members")).filter("members > 1")
    need = F.when(F.col("linked"), F.floor(0.4 * F.col("d")) + 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("d") - 0.25 * F.col("n")))).cast("int")
    rarest = members.join(held, ["b", "value"]).groupBy("b", "a", "linked", "n", "d").agg(
        F.sort_array(F.collect_list(F.struct("members", "value"))).alias("lists"))
    rarest = rarest.withColumn("shared", F.col("lists.value")).filter(F.size("shared") >= need).withColumn(
        "value", F.explode(F.slice("shared", F.lit(1), F.size("shared") - need + 1))).drop("lists")
    # Members that links join already need not meet.  So every long list is first compared with one
    # open member of its own, again and again while that links many; few pairs are left to meet then.
    spark, many = stars.sparkSession, True
    links = stars.join(open_, "b").filter("linked").select("a", "b")
    lists = stored(spark, rarest.withColumn("group", F.when(F.col("linked"), F.col("b")).otherwise(F.col("a"))), "difference_lists")
    while True:
        mixed = lists.groupBy("b", "value").agg(
            F.count("*").alias("members"), F.max(~F.col("linked")).alias("open"), F.min("group").alias("low"), F.max("group").alias("high"),
            F.min(F.when(~F.col("linked"), F.struct("d", "a")))["a"].alias("centre")).filter("open and low < high")
        lists = lists.join(mixed.select("b", "value", "members", "centre"), ["b", "value"])
        long = lists.filter(F.col("members") > LONG_LIST)
        in_long = long.count() if many else 0
        if not in_long:
            return links.union(_met(lists.filter("not linked"), lists))
        near = stored(spark, _met(long, long.filter("a = centre")), "near_links")
        many = 100 * near.count() > in_long
        links = stored(spark, links.union(near), "found_links")
        groups = components(links).toDF("a", "_group")
        # A centre has met its whole list.
        lists = lists.filter((F.col("members") <= LONG_LIST) | (F.col("a") != F.col("centre"))).drop("members", "centre", "group")
        lists = stored(spark, lists.join(groups, "a", "left").withColumn("group", F.coalesce("_group", "a")).drop("_group"), "open_lists")


def _met(x: DataFrame, y: DataFrame) -> DataFrame:
    """Similar pairs ``a, b`` of members of one list that aren't in the same group yet."""
    x, y = x.alias("x"), y.alias("y")

    def close(both: Column) -> Column:
        """Whether the two are similar if they share ``both`` of their differences from the centre."""
        return 9 * (F.col("x.d") + F.col("y.d") - 2 * both) <= F.col("x.n") + F.col("y.n")

    met = x.join(y, (F.col("x.b") == F.col("y.b")) & (F.col("x.value") == F.col("y.value")) & (F.col("x.group") != F.col("y.group"))
                 & close(F.least(F.size("x.shared"), F.size("y.shared"))) & close(F.size(F.array_intersect("x.shared", "y.shared"))))
    return met.select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).distinct()


def fewer_links(links: DataFrame) -> DataFrame:
    """Links ``a, b`` that join the same nodes as ``links``, without the many ways round in a large group.

    Each ``a`` keeps the link to its lowest neighbour, which its other neighbours are linked to instead.
    Members of a large group share their neighbours, so nearly all of those links are the same.
    """
    lowest = links.toDF("a", "b").withColumn("low", F.min("b").over(Window.partitionBy("a")))
    return lowest.select("a", "low").union(lowest.filter("b != low").select("b", "low")).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the smallest node it reaches.

    Each round takes the smallest component next to a node and then that component's own.
    """
    spark = links.sparkSession
    links = stored(spark, fewer_links(links), "fewer_links")
    both = stored(spark, links.union(links.select("b", "a")).toDF("node", "next").distinct(), "links")
    found = stored(spark, both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")), "components")
    while True:
        near = both.join(found.toDF("next", "_near"), "next").groupBy("node").agg(F.min("_near").alias("_near"))
        lower = found.join(near, "node").select("node", F.least("component", "_near").alias("_low"), "component")
        jumped = lower.join(found.toDF("_low", "_next"), "_low").select("node", F.least("_low", "_next").alias("component"), F.col("component").alias("_old"))
        new = stored(spark, jumped, "components")
        found = new.drop("_old")
        if new.filter("component != _old").isEmpty():
            return found


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Component of near duplicates for every document.

    Words are runs of characters other than white space, A-Z in lower case.  Texts are linked if they
    share at least 80% of their distinct shingles.  Returns ``doc_id, n_shingles, component_id`` (the
    smallest doc_id that links lead to) and ``kept`` (it is that document).  A text with fewer words
    than a shingle is one shingle; null texts and texts without words have none and stand alone.  Rows
    that share a ``doc_id`` are kept or dropped together if their texts are equal; other
    columns are ignored.
    """
    spark = docs.sparkSession
    sketched = stored(spark, _shingled(docs, shingle_words, whole=False), "sketches")
    firsts = sketched.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    classes = sketched.join(firsts, ["set_key"]).filter("doc_id = first").select("set_key", "n", "first", "sketch").dropDuplicates(["set_key"])
    classes = stored(spark, classes, "classes")
    entries = stored(spark, _list_entries(classes), "lists")
    lists = entries.groupBy("value").agg(F.count("*").alias("members"), F.max(F.struct("common", "set_key"))["set_key"].alias("centre"))
    entries = entries.join(lists.filter("members > 1"), "value")
    short = entries.filter(F.col("members") <= LONG_LIST)
    x, y = short.alias("x"), short.alias("y")
    paired = x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.set_key") < F.col("y.set_key")) & _similar_sizes(F.col("x.n"), F.col("y.n")))
    paired = stored(spark, _alike(paired.select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).distinct(), classes), "pairs")
    long = entries.filter((F.col("members") > LONG_LIST) & (F.col("set_key") != F.col("centre")))
    stars = stored(spark, long.select(F.col("set_key").alias("a"), F.col("centre").alias("b")).distinct(), "stars")

    wanted = paired.union(stars)
    wanted = wanted.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().join(classes.select("set_key", "first"), "set_key")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    sets = stored(spark, _shingled(texts, shingle_words, whole=True).dropDuplicates(["set_key"]), "shingles")
    stars = stored(spark, _compared(stars, sets, differences=True), "compared_stars")
    links = stars.union(_compared(paired, sets)).filter("linked").select("a", "b").union(_second_search(stars, classes))

    joined = components(links).toDF("set_key", "component").join(firsts, "set_key")
    lowest = joined.groupBy("component").agg(F.min("first").alias("lowest"))
    joined = joined.join(lowest, "component").select("set_key", "lowest")
    placed = firsts.join(joined, "set_key", "left").select("set_key", F.coalesce("lowest", "first").alias("component_id"))
    found = sketched.select("doc_id", "set_key", F.col("n").alias("n_shingles")).join(placed, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def remove_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that :func:`near_duplicates` keeps, with all their columns."""
    dropped = near_duplicates(docs, shingle_words).filter("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")

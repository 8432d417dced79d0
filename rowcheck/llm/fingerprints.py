"""Fingerprint documents by winnowing, with Spark expressions only.

Every run of k words is hashed; of each window of w consecutive hashes the
least is chosen, the rightmost one among equals, and kept with its position.
Two texts that share a run of k + w - 1 words therefore share a fingerprint
entry, and equal texts have equal fingerprints.

An entry is one number: 37 bits of hash above 26 bits that fall as the
position rises, so that the least number is the least hash, rightmost first.
A text with fewer than k words has its whole word sequence as its one entry; a
null or empty text has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcheck.llm.quality_rules import words_of

WORDS = 3
WINDOW = 8
_PLACES = 1 << 26


def with_fingerprint(df: DataFrame, text: str, out: str, words: int = WORDS, window: int = WINDOW) -> DataFrame:
    """Add the chosen entries in order of position as ``out`` (array of long). ``window`` is a power of two."""
    df = df.withColumn("_words", words_of(F.col(text)))
    df = df.withColumn("_words", F.transform("_words", lambda w: F.xxhash64(w)))
    h = F.col("_words")

    def entry(hashed: Column, place: Column) -> Column:
        return F.shiftrightunsigned(hashed, 27) * _PLACES + (_PLACES - 1 - place)

    grams = F.transform(h, lambda x, i: entry(F.xxhash64(x, *(F.get(h, i + k) for k in range(1, words))), i))
    whole = F.when(F.size(h) > 0, F.array(entry(F.xxhash64(h), F.lit(0)))).otherwise(F.array().cast("array<long>"))
    df = df.withColumn("_least", F.when(F.size(h) < words, whole).otherwise(F.slice(grams, 1, F.greatest(F.size(h) - words + 1, F.lit(0))))).drop("_words")
    df = df.withColumn("_full", F.greatest(F.size("_least") - window + 1, F.least(F.size("_least"), F.lit(1))))
    reach = 1
    while reach < window:  # after each pass an item holds the least of twice as many
        least = F.col("_least")
        df = df.withColumn("_least", F.zip_with(least, F.slice(least, reach + 1, F.size(least)), lambda a, b: F.least(a, b)))
        df = df.withColumn("_least", F.slice("_least", 1, F.greatest(F.col("_full"), F.size("_least") - reach)))
        reach *= 2
    return df.withColumn(out, F.array_distinct(F.slice("_least", 1, F.col("_full")))).drop("_least", "_full")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints; 1 for two empty ones."""
    x, y = (F.array_distinct(F.transform(c, lambda e: F.shiftright(e, 26))) for c in (a, b))
    every = F.size(F.array_union(x, y))
    return F.when(every == 0, 1.0).otherwise((F.size(x) + F.size(y) - every) / every)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda e: F.hex(e)), " ")


def _next_lower(keys: DataFrame, span: int) -> DataFrame:
    """For distinct keys ``k``, the next lower one as ``below`` (null for the lowest).

    Keys are compared within groups of at most 4096 neighbouring values, and
    the groups' own order is found in the same way, so no task sorts them all.
    """
    group = F.shiftright("k", 12)
    found = keys.withColumn("g", group).withColumn("below", F.lead("k").over(Window.partitionBy("g").orderBy(F.desc("k"))))
    if span < 4096 * 2:
        return keys.withColumn("below", F.lead("k").over(Window.partitionBy(F.lit(0)).orderBy(F.desc("k"))))
    heads = keys.groupBy(group.alias("g")).agg(F.max("k").alias("head"))
    above = _next_lower(heads.select(F.col("g").alias("k")), (span >> 12) + 1).select(F.col("k").alias("g"), F.col("below").alias("g2"))
    entry = above.join(heads.select(F.col("g").alias("g2"), "head"), "g2").select("g", "head")
    return found.join(entry, "g", "left").select("k", F.coalesce("below", "head").alias("below"))


def with_next_text(df: DataFrame, key: str, text: str, out: str) -> DataFrame:
    """Add the text of the next document in descending order of a whole-number key; after the last comes the first.

    Texts are compared within groups of 64 neighbouring keys, and only each
    group's first text is sent to the group before it. Rows without a key are
    left out; rows of equal keys follow each other in order of their text.
    """
    df = df.where(F.col(key).isNotNull()).withColumn("_group", F.shiftright(F.col(key).cast("long"), 6))
    low, high = df.agg(F.min("_group"), F.max("_group")).first()
    order = [F.desc(key), F.desc(text)]
    first = df.groupBy("_group").agg(F.max(F.struct(F.col(key).alias("k"), F.col(text).alias("t"))).alias("head"))
    below = _next_lower(df.select(F.col("_group").alias("k")).distinct(), (high or 0) - (low or 0) + 1)
    below = below.select(F.col("k").alias("_group"), F.coalesce("below", F.lit(high)).alias("_next"))
    heads = below.join(first.select(F.col("_group").alias("_next"), F.col("head.t").alias("_head")), "_next").select("_group", "_head")
    inside = Window.partitionBy("_group").orderBy(*order)
    df = df.withColumns({out: F.lead(text).over(inside), "_last": F.lead(F.lit(1)).over(inside).isNull()})
    joined = df.join(heads, "_group", "left")
    return joined.withColumn(out, F.when(F.col("_last"), F.col("_head")).otherwise(F.col(out))).drop("_group", "_last", "_head")

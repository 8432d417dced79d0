"""Keep or reject documents by fixed rules and by how likely their n-grams are in trusted text.

Words and word pairs are hashed into a fixed number of buckets. The score of a
text is the mean, over its n-grams, of the log of how much likelier the bucket
is in trusted text than in the whole corpus; a text below the threshold is
rejected. Everything is a Spark expression, and what is shared between tasks
is one number per bucket.

A null or empty text has no words, so it fails the rule on the least number of
words.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
THRESHOLD = -0.12
SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def _ngram_buckets(hashes: Column, buckets: int) -> Column:
    """Buckets of all words and all pairs of neighbouring words, from the words' hashes."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))
    pairs = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(buckets)).cast("int"))
    return F.concat(single, F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))


def log_ratios(corpus: DataFrame, trusted: DataFrame, text: str = "text", buckets: int = BUCKETS) -> list[float]:
    """log(share in trusted text / share in the corpus) of each bucket; counted over all texts of both."""

    def counted(df: DataFrame, good: int) -> DataFrame:
        hashed = df.select(F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w)).alias("h"))
        return hashed.select(F.explode(_ngram_buckets(F.col("h"), buckets)).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n")).withColumn("good", F.lit(good))

    counts = [[1] * buckets, [1] * buckets]
    for row in counted(corpus, 0).unionByName(counted(trusted, 1)).collect():  # two numbers a bucket
        counts[row.good][row.bucket] += row.n
    own, good = sum(counts[0]), sum(counts[1])
    return [round(log(g / good) - log(c / own), 4) for c, g in zip(*counts, strict=True)]


def with_rules(df: DataFrame, ratios: list[float], text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add the rules' counts, the likelihood score and the verdict ``kept``.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    that repeat an earlier one), n_repeat_words (words inside 5-word windows
    that occur twice or more), base_failed, target_score, kept. Columns of
    these names are replaced.
    """
    body, buckets = F.coalesce(F.col(text), F.lit("")), len(ratios)
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")  # becomes one constant of the plan
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = df.withColumns({"_words": words_of(F.col(text)), "_lines": lines})
    step = step.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_words", "_lines")
    h = F.col("_hashes")
    windows = F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, 5))))
    step = step.withColumns({"_windows": F.slice(windows, 1, F.greatest(F.size(h) - 4, F.lit(0))), "_grams": _ngram_buckets(h, buckets)}).drop("_hashes")
    placed = F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    total = F.aggregate("_grams", F.lit(0.0), lambda s, g: s + F.get(table, g))
    step = step.withColumns({"_placed": F.when(repeats, placed), "target_score": total / F.greatest(F.size("_grams"), F.lit(1))}).drop("_windows", "_grams")
    p = F.col("_placed")
    again = F.filter(p, lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False)))
    step = step.withColumn("_again", F.sort_array(F.transform(again, lambda x: x["i"]))).drop("_placed")
    r = F.col("_again")
    covered = F.aggregate(F.transform(r, lambda x, k: F.least(F.lit(5), F.get(r, k + 1) - x)), F.lit(0).cast("long"), lambda s, x: s + x)
    step = step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_again")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return step.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("target_score") >= threshold))


def passing(df: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """The rows whose text the rules keep, with their own columns, whatever their names."""
    judged = with_rules(df.select(F.struct(*df.columns).alias("_row"), F.col(text).alias("_text")), ratios, "_text")
    # A filter on the verdict would be moved below the steps that lead to it, with a copy of each step for every use.
    # So the verdict says how often a row is repeated: once or not at all. rand() is never negative.
    times = F.when(F.col("kept") & (F.rand(0) >= 0), F.array(F.lit(1)))
    return judged.select("_row", F.explode(times)).select("_row.*")

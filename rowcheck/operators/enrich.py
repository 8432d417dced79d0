"""Helper columns joined onto rows so that row rules can test cross-row and
cross-table facts: lookup matches and per-key row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_match(df: DataFrame, column: str, lookup: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: the value of ``column`` when it equals some ``lookup.key``
    exactly, else NULL. Lookup keys are deduplicated first, so a repeated
    lookup row never adds output rows. Spark picks the join by the lookup's
    size in bytes."""
    keys = lookup.select(F.col(key).alias(out)).where(F.col(out).isNotNull()).distinct()
    return df.join(keys, df[column] == keys[out], "left").select(*[df[c] for c in df.columns], keys[out])


def key_counts(df: DataFrame, keys: list[str], out: str = "count") -> DataFrame:
    """Rows per key; a NULL key is one group. Partial aggregation per task
    keeps hot keys cheap."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


# A key with at least this share of all rows is spread over several join
# tasks. There are at most 1 / HOT_KEY_SHARE such keys, whatever the input.
HOT_KEY_SHARE = 1 / 10_000
# Number of tasks a hot key's rows are spread over.
HOT_KEY_SALTS = 32


def with_key_count(df: DataFrame, keys: list[str], out: str, hot_share: float = HOT_KEY_SHARE,
                   salts: int = HOT_KEY_SALTS) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` sharing this row's key, NULL
    when any key column is NULL (equality never matches NULL).

    Counts are partial aggregates, so a hot key costs one row per task before
    the shuffle. Joining them back would send every row of a hot key to one
    task, so the count of a key with at least ``hot_share`` of all rows is
    repeated once per salt, and its rows, like rows with a NULL key, are
    spread over ``salts`` join tasks by a hash of all their columns. A
    recomputed task gives each row the same salt; only identical rows stay
    together."""
    names = [f"_ckey{i}" for i in range(len(keys))]
    counts = df.groupBy(*[F.col(k).alias(c) for k, c in zip(keys, names)]).agg(F.count(F.lit(1)).alias("_cnt"))
    is_hot = F.col("_cnt") >= hot_share * df.agg(F.count(F.lit(1))).scalar()
    side = counts.withColumn("_hot", is_hot)
    hot = side.filter("_hot").select(*[F.col(c).alias(f"_hot{c}") for c in names], F.lit(True).alias("_is_hot"))
    matches = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_hot{c}") for k, c in zip(keys, names)])
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    salt = F.when(F.col("_is_hot") | any_null, F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int"))
    rows = (df.join(F.broadcast(hot), matches, "left")  # at most 1 / hot_share keys
              .select(*df.columns, F.coalesce(salt, F.lit(0)).alias("_salt")))
    salt_list = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    side = side.select(*names, "_cnt", F.explode(salt_list).alias("_csalt"))
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(c) for k, c in zip(keys, names)])
    return (rows.join(side, (F.col("_salt") == F.col("_csalt")) & same, "left")
                .select(*df.columns, F.col("_cnt").alias(out)))

"""Seeded defect generators for building dirty test tables.

Each generator is SQL text over a key expression and a seed expression, built
from keyed draws, so it runs as a native Spark expression (no Python UDF) and
can also be registered as a SQL function. Shares are percentages of rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcheck.functions import draws as d

# The fixed name planted by the generators to create a duplicate-key defect.
DUPLICATE_DRIVER = "Duplicate Taxi Driver"

# Letters for invented names: consonants and vowels, plus initials A-Z.
NAME_CONSONANTS = "bdfghklmnprstvz"
NAME_VOWELS = "aeiou"
INITIALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def distance() -> str:
    """5% -99..0, 90% 0..19, 5% 100,000..9,999,999 (int)."""
    return d.weighted_case("distance_branch", [
        (5, f"cast(-{d.uniform_int('distance_neg', 0, 99)} as int)"),
        (90, f"cast({d.uniform_int('distance_ok', 0, 19)} as int)"),
        (5, f"cast({d.uniform_int('distance_long', 100000, 9999999)} as int)"),
    ])


def fare() -> str:
    """5% (-100, 0], 90% [0, 100), 5% 10,000,000 + [0, 1000); then rounded
    half-up to 0, 1, 2 or 5 places at 20/30/40/10% (double)."""
    unit = f"(cast(pmod({d.draw('fare_value')}, 10000000) as double) / 100000)"
    big = f"(cast(pmod({d.draw('fare_value')}, 100000000) as double) / 100000)"
    raw = d.weighted_case("fare_branch", [(5, f"(-{unit})"), (90, unit), (5, f"(10000000 + {big})")])
    return d.weighted_case("fare_places", [
        (20, f"round({raw}, 0)"), (30, f"round({raw}, 1)"),
        (40, f"round({raw}, 2)"), (10, f"round({raw}, 5)"),
    ])


def pickup_zip() -> str:
    """5% 100..999, 90% 10,000..99,999, 5% 10,000,000..99,999,999 (int)."""
    return d.weighted_case("zip_branch", [
        (5, f"cast({d.uniform_int('zip_short', 100, 999)} as int)"),
        (90, f"cast({d.uniform_int('zip_ok', 10000, 99999)} as int)"),
        (5, f"cast({d.uniform_int('zip_long', 10000000, 99999999)} as int)"),
    ])


def invented_name() -> str:
    """A made-up 'Given I. Family' name from consonant-vowel syllables."""
    c, v = NAME_CONSONANTS, NAME_VOWELS
    g1, g2, g3, g4, initial = d.pick_chars("given", [c, v, c, v, INITIALS])
    family = d.pick_chars("family", [c, v, c, v, c])
    return (f"concat(initcap(concat({g1}, {g2}, {g3}, {g4})), ' ', {initial}, '. ', "
            f"initcap(concat({', '.join(family)})))")


def driver() -> str:
    """5% NULL, 5% the fixed duplicate name, 90% an invented name."""
    return d.weighted_case("driver_branch", [
        (5, "cast(NULL as string)"),
        (5, f"'{DUPLICATE_DRIVER}'"),
        (90, invented_name()),
    ])


# Phone layouts drawn for the "normal" branch: {a} area code, {e} exchange,
# {l} four-digit line, {x} a 2..4 digit extension. The first five are accepted
# by the phone format rule; plain dashes, a country prefix and an extension
# are not.
PHONE_LAYOUTS = [
    "{a}{e}{l}",
    "({a}){e}-{l}",
    "({a}) {e} - {l}",
    "({a}) {e}-{l}",
    "{a}.{e}.{l}",
    "{a}-{e}-{l}",
    "+1-{a}-{e}-{l}",
    "{a}.{e}.{l}x{x}",
]


def _layout_sql(layout: str, parts: dict[str, str]) -> str:
    pieces = []
    for tok in re.split(r"(\{[a-z]\})", layout):
        if not tok:
            continue
        pieces.append(parts[tok[1]] if re.fullmatch(r"\{[a-z]\}", tok) else f"'{tok}'")
    return "concat(" + ", ".join(pieces) + ")"


def phone() -> str:
    """5% NULL, 85% an invented number in one of eight layouts, 5% 15..19
    digits, 5% 2..4 digits."""
    parts = {
        "a": f"cast({d.uniform_int('phone_area', 200, 999)} as string)",
        "e": f"cast({d.uniform_int('phone_exch', 200, 999)} as string)",
        "l": d.digits("phone_line", 4),
        "x": d.digits_between("phone_ext", 2, 4),
    }
    layout = d.uniform_int("phone_layout", 0, len(PHONE_LAYOUTS) - 1)
    cases = " ".join(f"WHEN {layout} = {i} THEN {_layout_sql(lay, parts)}"
                     for i, lay in enumerate(PHONE_LAYOUTS))
    return d.weighted_case("phone_branch", [
        (5, "cast(NULL as string)"),
        (85, f"(CASE {cases} END)"),
        (5, d.digits_between("phone_long", 15, 19)),
        (5, d.digits_between("phone_short", 2, 4)),
    ])


def swap_chance(rate_percent: int = 5) -> str:
    """TRUE on ``rate_percent`` of keys: swap the two times of that row."""
    return f"({d.percent('swap')} < {rate_percent})"


def age() -> str:
    """Uniform 0..149 (int)."""
    return f"cast({d.uniform_int('age', 0, 149)} as int)"


def years_driving() -> str:
    """Uniform 0..49 (int), drawn independently of age."""
    return f"cast({d.uniform_int('years_driving', 0, 49)} as int)"


def state_branch() -> str:
    """Which kind of state value a row gets: 'null' 5%, 'code' 45%,
    'name' 45%, 'junk' 5%."""
    return d.weighted_case("state_branch", [(5, "'null'"), (45, "'code'"), (45, "'name'"), (5, "'junk'")])


def state_index(rows: str) -> str:
    """0-based index of the lookup row to use, uniform over as many rows as the SQL value ``rows`` says."""
    return f"pmod({d.draw('state_pick')}, {rows})"


def state_junk() -> str:
    """3..10 random lowercase letters."""
    return d.letters_between("state_junk", 3, 10)


LOOKUP_PARTS = 1000


def indexed_lookup(lookup: DataFrame, name_col: str, code_col: str) -> DataFrame:
    """Distinct (name, code) rows numbered 0..n-1: _name, _code, _idx.

    Rows are numbered within LOOKUP_PARTS parts, dealt by hash, and each part
    starts where the one before it ends, so no task holds the whole lookup.
    """
    rows = lookup.select(F.col(name_col).alias("_name"), F.col(code_col).alias("_code")).distinct()
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("_name", "_code"), F.lit(LOOKUP_PARTS)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over LOOKUP_PARTS rows at most
    starts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_name", "_code")) - 1
    return (rows.withColumn("_place", place).join(starts, "_part")
                .select("_name", "_code", (F.col("_start") + F.col("_place")).alias("_idx")))


def with_state_and_phone(df: DataFrame, key: str, seed: int, lookup: DataFrame,
                         name_col: str = "state", code_col: str = "stateabv") -> DataFrame:
    """Add ``state`` and ``phone_number`` drawn from ``key``.

    A state is a code or a name of a lookup row chosen evenly by a keyed draw;
    the chosen row is found by an equi-join on its index. With an empty lookup
    these states are NULL.
    """
    numbered = indexed_lookup(lookup, name_col, code_col)
    counted = df.withColumn("_lookup_rows", lookup.select(F.count_distinct(F.struct(name_col, code_col))).scalar())
    staged = d.apply(counted, {"_branch": state_branch(), "_pick": state_index("nullif(_lookup_rows, 0)"),
                               "_junk": state_junk(), "phone_number": phone()}, key, seed).drop("_lookup_rows")
    joined = staged.join(numbered, staged["_pick"] == numbered["_idx"], "left")
    state = (F.when(F.col("_branch") == "code", F.col("_code"))
              .when(F.col("_branch") == "name", F.col("_name"))
              .when(F.col("_branch") == "junk", F.col("_junk")))
    return joined.withColumn("state", state).drop("_branch", "_pick", "_idx", "_name", "_code", "_junk")


def register_sql_functions(spark: SparkSession, lookup: DataFrame | None = None,
                           name_col: str = "state", code_col: str = "stateabv") -> list[str]:
    """Register the generators as temporary SQL functions of (row_key, seed):
    inlined SQL, no Python. ``defect_state`` reads the numbered lookup from the
    session view ``defect_state_lookup``. Returns the names."""
    fns = {
        "defect_distance": ("INT", distance()),
        "defect_fare": ("DOUBLE", fare()),
        "defect_pickup_zip": ("INT", pickup_zip()),
        "defect_driver": ("STRING", driver()),
        "defect_phone": ("STRING", phone()),
        "defect_age": ("INT", age()),
        "defect_years_driving": ("INT", years_driving()),
        "defect_swap": ("BOOLEAN", swap_chance()),
    }
    for name, (rtype, body) in fns.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(row_key STRING, seed INT) "
                  f"RETURNS {rtype} RETURN {d.render(body, 'row_key', 'seed')}")
    names = list(fns)
    if lookup is not None:
        numbered = indexed_lookup(lookup, name_col, code_col)
        numbered.createOrReplaceTempView("defect_state_lookup")
        chosen = f"FROM defect_state_lookup WHERE _idx = {state_index(f'nullif({numbered.count()}, 0)')}"
        body = (f"CASE {state_branch()} WHEN 'code' THEN (SELECT max(_code) {chosen}) "
                f"WHEN 'name' THEN (SELECT max(_name) {chosen}) WHEN 'junk' THEN {state_junk()} END")
        spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION defect_state(row_key STRING, seed INT) "
                  f"RETURNS STRING RETURN {d.render(body, 'row_key', 'seed')}")
        names.append("defect_state")
    return names


def planted_defects() -> dict[str, str]:
    """For each trip rule, whether a row's draws plant a defect that it is meant to find."""
    return {
        "trip_distance_validity": f"({d.percent('distance_branch')} NOT BETWEEN 5 AND 94)",
        "fare_amount_validity": f"({d.percent('fare_branch')} NOT BETWEEN 5 AND 94)",
        "fare_amount_precision": f"({d.percent('fare_places')} >= 90)",
        "pickup_zip_validity": f"({d.percent('zip_branch')} NOT BETWEEN 5 AND 94)",
        "pickup_dropoff_compliance": swap_chance(),
        "driver_completeness": f"({driver()} IS NULL)",
    }


def dirty_trips(df: DataFrame, key: str = "trip_id", seed: int = 42, planted: bool = False) -> DataFrame:
    """Replace distance, fare, pickup zip and driver by keyed defect draws and
    swap pickup and dropoff times on 5% of rows. Projections only, no
    shuffle: row count, key and ``dropoff_zip`` are unchanged. With ``planted``
    a struct of that name says for each trip rule whether a defect was planted."""
    truth = planted_defects() if planted else {}
    gen = d.apply(df.select(key, "tpep_pickup_datetime", "tpep_dropoff_datetime", "dropoff_zip"), {
        "_swap": swap_chance(),
        "trip_distance": distance(),
        "fare_amount": f"round({fare()}, 5)",
        "pickup_zip": pickup_zip(),
        "driver": driver(),
        **{f"_planted_{rule}": template for rule, template in truth.items()},
    }, key, seed)
    swap = F.col("_swap")
    marks = [F.struct(*[F.col(f"_planted_{rule}").alias(rule) for rule in truth]).alias("planted")] if planted else []
    return gen.select(
        F.col(key),
        F.when(swap, F.col("tpep_dropoff_datetime")).otherwise(F.col("tpep_pickup_datetime")).alias("tpep_pickup_datetime"),
        F.when(swap, F.col("tpep_pickup_datetime")).otherwise(F.col("tpep_dropoff_datetime")).alias("tpep_dropoff_datetime"),
        "trip_distance", "fare_amount", "pickup_zip", "dropoff_zip", "driver", *marks)


def roster_key(name_col: str = "driver") -> str:
    """Key text for a roster row: the name, with NULL mapped to a marker."""
    return f"coalesce({name_col}, '<null>')"


def dirty_drivers(trips: DataFrame, lookup: DataFrame, seed: int = 42) -> DataFrame:
    """One row per distinct trip driver (NULL kept once) with drawn age,
    years driving, state and phone, keyed by the name."""
    base = d.apply(trips.select("driver").distinct(), {"age": age(), "years_driving": years_driving()},
                   roster_key(), seed)
    return with_state_and_phone(base, roster_key(), seed, lookup).select(
        "driver", "age", "years_driving", "state", "phone_number")


def duplicate_rows(spark: SparkSession, name: str, lookup: DataFrame, copies: int = 20,
                   seed: int = 42) -> DataFrame:
    """``copies`` roster rows carrying ``name``, attributes keyed by the name
    and the copy number (none when ``copies`` is 0)."""
    ids = spark.range(1, max(copies, 0) + 1)
    base = ids.select(F.lit(name).alias("driver"), F.col("id").alias("_copy"))
    k = "concat_ws('#', driver, cast(_copy as string))"
    base = d.apply(base, {"age": age(), "years_driving": years_driving()}, k, seed)
    return with_state_and_phone(base, k, seed, lookup).select(
        "driver", "age", "years_driving", "state", "phone_number")

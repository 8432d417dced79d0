"""Interleave sources so that every stretch of the mix holds them by their target weights.

Each source's documents are dealt into blocks, and each slot of the mix takes
one block. A source's exact share of the slots follows from its weight; when a
source runs out, the others share its slots by their own weights. A block is
released in the slot where its source's exact share begins to need it and due
by the slot where the share has used it up. Of the released blocks the one due
first goes next. So each source is always less than one block away from its
exact share, however long the mix is and however many sources it has.

The order is worked out on the driver with whole numbers, so nothing is
rounded; it holds one row per block. No document is dropped or repeated.

A null source is a source of its own. Rows with equal texts and ids are placed
next to each other.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Mapping
from fractions import Fraction
from heapq import heappop, heappush
from math import ceil, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32
PART_ROWS = 10_000


def block_order(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> pa.Table:
    """Each block's source, number, release, deadline and slot, in the order of the slots.

    Sources without a positive weight follow when all others have run out.
    """
    exact = {s: Fraction(weights[s]) for s in blocks if weights[s] > 0}
    scale = lcm(*(w.denominator for w in exact.values()))
    columns, listed = [array("q") for _ in range(5)], []
    for group in ({s: int(w * scale) for s, w in exact.items()}, {s: 1 for s in blocks if s not in exact}):
        begin = len(columns[0])
        # Source k runs out before source k + 1. Until then the sources from k on share the slots.
        names = sorted(group, key=lambda s: (Fraction(blocks[s], group[s]), s is not None, str(s)))
        sizes, shares = [blocks[s] for s in names], [group[s] for s in names]
        gone, active = [begin], [sum(shares)]
        for size, share in zip(sizes, shares, strict=True):
            gone.append(gone[-1] + size)
            active.append(active[-1] - share)
        stage = [0] * len(names)

        def reached(source: int, count: int) -> tuple[int, int]:
            """The slots around the moment when the source's exact share is ``count`` blocks."""
            own, k = shares[source], stage[source]
            if count * shares[k] > sizes[k] * own:
                k = stage[source] = bisect_left(range(source), True, k, key=lambda j: count * shares[j] <= sizes[j] * own)
            whole, part = divmod(count * active[k], own)
            return gone[k] + whole, gone[k] + whole + (part > 0)

        waiting = [(begin, source, 0) for source in range(len(names))]
        ready: list[tuple[int, int, int, int]] = []
        for slot in range(begin, gone[-1]):
            while waiting and waiting[0][0] <= slot:
                release, source, block = heappop(waiting)
                heappush(ready, (reached(source, block + 1)[1], source, block, release))
            deadline, source, block, release = heappop(ready)
            for column, value in zip(columns, (len(listed) + source, block, release, deadline, slot), strict=True):
                column.append(value)
            if block + 1 < sizes[source]:
                heappush(waiting, (reached(source, block + 1)[0], source, block + 1))
        listed += names
    places, *numbers = (pa.array(c, pa.int64()) for c in columns)
    return pa.table([pa.array(listed, pa.string()).take(places), *numbers], names=["_source", "_block", "release", "deadline", "slot"])


def numbered(docs: DataFrame, group: str, key: str, out: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Number the rows of each group from 0 in an order drawn by hash, without bringing a group into one task."""
    parts = max(1, ceil(docs.count() / part_rows))
    hashed = docs.withColumn("_draw", F.xxhash64(F.lit(3), key)).withColumn("_part", F.pmod("_draw", F.lit(parts)))
    sizes = hashed.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_g"), F.col("_part").alias("_p"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    placed = hashed.withColumn("_row", F.row_number().over(Window.partitionBy(group, "_part").orderBy("_draw", key)))
    joined = placed.join(starts, placed[group].eqNullSafe(starts["_g"]) & (placed["_part"] == starts["_p"]))
    return joined.withColumn(out, F.col("_start") + F.col("_row") - 1).drop("_draw", "_part", "_row", "_g", "_p", "_start")


def mix_plan(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source: str = "source", key: str = "doc_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each document's place: key, source, number, block, release, deadline, slot.

    Ordered by (slot, number) the documents are in the mix's order. Without
    ``weights`` a source weighs the square root of its number of documents,
    which brings small sources forward. A source that ``weights`` leaves out
    has the least weight in it.
    """
    rows = docs.select(F.col(key), F.col(source))
    sizes = {r[0]: r[1] for r in rows.groupBy(source).count().collect()}
    if weights is None:
        weights = {s: n**0.5 for s, n in sizes.items()}
    chosen = {s: weights.get(s, min(weights.values(), default=1)) for s in sizes}
    blocks = {s: ceil(n / block_rows) for s, n in sizes.items()}
    order = docs.sparkSession.createDataFrame(block_order(blocks, chosen))
    placed = numbered(rows, source, key, "number").withColumn("block", F.floor(F.col("number") / block_rows))
    placed = placed.join(order, placed[source].cast("string").eqNullSafe(order["_source"]) & (placed["block"] == order["_block"]))
    return placed.select(key, source, "number", "block", "release", "deadline", "slot")


def mixed(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source: str = "source", key: str = "doc_id") -> DataFrame:
    """The documents in the mix's order, with their own columns, whatever their names."""
    plan = mix_plan(docs, weights, source, key).select(F.col(key).alias("_key"), "slot", "number").dropDuplicates(["_key"])
    rows = docs.select(F.struct(*docs.columns).alias("_row"))
    joined = rows.join(plan, F.col(f"_row.{key}").eqNullSafe(F.col("_key")), "left")
    return joined.orderBy("slot", "number").select("_row.*")

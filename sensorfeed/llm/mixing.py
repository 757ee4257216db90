"""Mixing sources to target weights with a proportionally fair schedule.

The documents of each source form blocks of equal size.  A source of weight w owes
its j-th block between the times (j - 1) / w, its release, and j / w, its deadline.
Giving each time slot to the released block with the earliest deadline keeps every
source within one block of its weight, at any point of the mixture.

Weights are whole numbers of slots out of a period of a million, so the schedule repeats.
As much of one period as there are blocks for is worked out once; after that a block's slot
is plain arithmetic on its number, however many blocks there are.  Rounding the weights moves
a source by less than one block in a million.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 1_000_000
#: Documents are numbered within groups of about this many, so no task has to number a whole source.
NUMBERED_TOGETHER = 20_000


def tempered_weights(counts: Mapping[str, int], power: float = 0.5) -> dict[str, float]:
    """Target weights between those of the data (power 1) and equal ones (power 0)."""
    total = sum(n**power for n in counts.values())
    return {source: n**power / total for source, n in counts.items()}


def slot_shares(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """Whole slots of a period for each source, at least one, by largest remainder."""
    total = sum(weights.values())
    exact = {s: (w / total if total else 1 / len(weights)) * period for s, w in weights.items()}
    shares = {s: max(1, int(x)) for s, x in exact.items()}
    by_need = sorted(shares, key=lambda s: (shares[s] - exact[s], s))
    left = period - sum(shares.values())
    for i in range(left):
        shares[by_need[i % len(by_need)]] += 1
    for _ in range(-left):  # the sources lifted to one slot took these from the largest
        shares[max(shares, key=lambda s: (shares[s], s))] -= 1
    return shares


def fair_period(shares: Mapping[str, int], blocks: Mapping[str, int] | None = None) -> list[tuple[str, int, int]]:
    """(source, j, slot) for the slots of one period, earliest deadline first among the released blocks.

    Given the number of ``blocks`` of each source, it ends with the last slot that any of them needs.
    """
    period = sum(shares.values())
    left = {s: min(n, blocks.get(s, 0) if blocks else n) for s, n in shares.items()}
    missing = sum(n > 0 for n in left.values())
    waiting = [(0, s, 0) for s in sorted(shares)]  # release, source, j
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * period // shares[source]), source, j))
        _, source, j = heapq.heappop(ready)
        slots.append((source, j, slot))
        missing -= j + 1 == left[source]
        if not missing:
            break
        if j + 1 < shares[source]:
            heapq.heappush(waiting, ((j + 1) * period // shares[source], source, j + 1))
    return slots


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, block_size: int = 100,
                seed: int = 0) -> DataFrame:
    """``documents`` with their place in the mixture: ``mix_block``, ``mix_slot`` and ``mix_place``.

    Reading in order of (mix_slot, mix_place) gives the mixture, and the result's
    partitions are in that order.  ``mix_block`` numbers the blocks of ``block_size``
    documents within their source, in an order shuffled by ``seed``.  No document is
    dropped or repeated: once a source has run out, its slots stay empty and the
    others go on in proportion.  ``weights`` are the targets by source (default:
    the square root of each source's size); a source that is not listed, or has no
    positive weight, gets one slot in each period.  A null source counts as the source with an empty name.
    Documents without doc_id are mixed like others; whole-row copies stay copies.
    Columns that already have the new ones' names are replaced; all others come back as they are.
    """
    documents = documents.drop("mix_block", "mix_slot", "mix_place")
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    counts = {r["s"]: r["n"] for r in documents.groupBy(source.alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()}
    spark = documents.sparkSession
    if not counts:
        return documents.withColumns({"mix_block": F.lit(0).cast("long"), "mix_slot": F.lit(0).cast("long"),
                                      "mix_place": F.lit(0)})
    targets = tempered_weights(counts) if weights is None else {s: max(0.0, weights.get(s, 0.0)) for s in counts}
    shares = slot_shares(targets, max(PERIOD, 10 * len(counts)))
    period = sum(shares.values())
    slots = fair_period(shares, {s: -(-n // block_size) for s, n in counts.items()})
    schedule = spark.createDataFrame(pa.table({name: [s[i] for s in slots] for i, name in enumerate(("_source", "_turn", "_slot"))}))
    sizes = spark.createDataFrame([(s, -(-n // NUMBERED_TOGETHER), shares[s]) for s, n in counts.items()],
                                  "_source string, _groups long, _share long")

    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    # rows without doc_id are told apart by all they hold
    order = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64(F.to_json(row))))
    dealt = (documents.select(row.alias("_row"), source.alias("_source"), order.alias("_order")).join(F.broadcast(sizes), "_source")
             .withColumn("_group", F.pmod(F.shiftright("_order", 20), F.col("_groups"))))
    groups = dealt.groupBy("_source", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("_source", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_source", "_group").orderBy("_order", "_row.doc_id")) - 1
    placed = dealt.withColumn("_number", number).join(groups, ["_source", "_group"])
    placed = placed.withColumn("_number", F.col("_number") + F.col("_before"))
    placed = placed.withColumn("mix_block", F.floor(F.col("_number") / block_size))
    placed = placed.withColumn("_turn", F.col("mix_block") % F.col("_share")).join(F.broadcast(schedule), ["_source", "_turn"])
    placed = placed.withColumns({
        "mix_slot": F.floor(F.col("mix_block") / F.col("_share")) * period + F.col("_slot"),
        "mix_place": (F.col("_number") % block_size).cast("int")})
    return (placed.select("_row.*", "mix_block", "mix_slot", "mix_place")
            .repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", "mix_place"))

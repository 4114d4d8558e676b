"""Mixing sources to target weights with a Pfair schedule.

Each source's documents form blocks of equal size.  Block i of a source with
weight w is released at time (i - 1) / w and due at i / w, in slots of one block;
the earliest deadline goes first.  At any time every source then lies less than
one block off its target.  Times follow from the exact weights in whole numbers,
so no error builds up however long the mix is.  When a source runs out, the
others share its weight and a new schedule starts.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketlake.session import materialize

PART_SIZE = 32 << 20    # summed size of the documents that are ordered in one task,
PART_ROWS = 1 << 18     # and their number
MOST_BLOCKS = 1 << 20   # in a schedule, unless there are more sources


def schedule(blocks: dict, weights: dict) -> dict:
    """Slots of each source's blocks: earliest deadline first among the released ones.

    Sources of weight 0 follow when all others have run out.
    """
    exact = {s: Fraction(weights[s]) for s in blocks}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    whole = {s: int(w * scale) for s, w in exact.items()}
    sources = sorted(blocks, key=lambda s: (-whole[s], s is not None, str(s)))
    slots = {s: np.zeros(blocks[s], np.int64) for s in sources}
    shares = [whole[s] for s in sources]
    placed = [0] * len(sources)
    left, start = [k for k, s in enumerate(sources) if blocks[s]], 0
    total = sum(shares[k] for k in left)
    while left and total:
        # first blocks are released at once and due by falling weight, which is the order of left
        taken, released, due, first = defaultdict(int), [], [], 0
        for now in itertools.count():
            while released and released[0][0] <= now:
                _, k = heapq.heappop(released)
                heapq.heappush(due, (-(-(taken[k] + 1) * total // shares[k]), k))
            k = left[first] if first < len(left) else None
            if k is not None and shares[k] and (not due or (-(-total // shares[k]), k) < due[0]):
                first += 1
            else:
                _, k = heapq.heappop(due)
            slots[sources[k]][placed[k]] = start + now
            placed[k] += 1
            taken[k] += 1
            if placed[k] == blocks[sources[k]]:
                left.remove(k)
                total -= shares[k]
                start += now + 1
                break
            heapq.heappush(released, (taken[k] * total // shares[k], k))
    if left:
        rest = schedule({sources[k]: blocks[sources[k]] for k in left}, {sources[k]: 1 for k in left})
        slots |= {s: start + own for s, own in rest.items()}
    return slots


def tempered(sizes: dict, power: float = 0.5) -> dict:
    """Weights that lift small sources: each size to the given power."""
    return {s: max(n, 1) ** power for s, n in sizes.items()}


def mix(docs: DataFrame, weights: dict | None = None, id_column: str = "doc_id", source_column: str = "source",
        size: Column | None = None, block_size: int | None = None, seed: int = 7) -> DataFrame:
    """All rows and columns of docs, with ``mix_block`` and ``mix_slot`` added.

    Reading rows by mix_slot gives the mix.  Within a source, documents are
    shuffled by a hash and cut into blocks of block_size characters (or of the
    given size); a document belongs to the block in which it starts.  By default
    blocks hold 2^18 characters, or more if there would be over MOST_BLOCKS of them,
    so the schedule stays small.  weights names a target for every source (null is a source
    too); by default it is the square root of its size.  No row is dropped or
    repeated: once a source runs out, the rest keep their proportions.  Null texts
    have size 0.  Columns of docs may have any names; only mix_block and mix_slot are replaced.
    """
    docs = docs.drop("mix_block", "mix_slot")
    size = F.coalesce(F.length("text") if size is None else size, F.lit(0)).cast("long")
    # the input travels as one column, apart from those made here
    sized = docs.select(
        F.struct(*docs.columns).alias("row"), size.alias("size"), F.xxhash64(F.lit(seed), *docs.columns).alias("order"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"), F.col(source_column).isNull().alias("none"))
    totals = docs.agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("rows")).first()
    total = totals["size"] or 0
    parts = 1 + total // PART_SIZE + totals["rows"] // PART_ROWS
    block_size = block_size or max(1 << 18, -(-total // MOST_BLOCKS))
    of_source, of_part = ["source", "none"], ["source", "none", "part"]
    sized = sized.withColumn("part", F.floor((F.col("order") / 2.0**64 + 0.5) * parts))
    sums = materialize(sized.groupBy(*of_part).agg(F.sum("size").alias("sum")), "part-sizes")
    every = Window.partitionBy(*of_source)
    earlier = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*of_part, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"),
                         F.greatest(F.lit(0), F.ceil(F.sum("sum").over(every) / block_size) - 1).alias("last"))
    sizes = {None if r.none else r.source: r.size for r in
             sums.groupBy(*of_source).agg(F.sum("sum").alias("size")).collect()}
    blocks = {s: max(1, -(-n // block_size)) for s, n in sizes.items()}
    targets = weights or tempered(sizes)
    slots = _stored_slots(docs.sparkSession, schedule(blocks, {s: targets[s] for s in blocks}))

    within = Window.partitionBy(*of_part).orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(starts, of_part).withColumn("at", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    block = F.least(F.floor(F.col("at") / block_size), "last").cast("long")   # empty documents may follow the last block
    return (placed.withColumn("block", block).join(slots, [*of_source, "block"])
            .select("row.*", F.col("block").alias("mix_block"), F.col("slot").alias("mix_slot")))


def _stored_slots(spark: SparkSession, slots: dict) -> DataFrame:
    """The schedule as a table: the slot of each source's blocks."""
    counts = [len(own) for own in slots.values()]
    repeated = lambda values, kind: pa.array(values, kind).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
    every = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return materialize(spark.createDataFrame(pa.table({
        "source": repeated(["" if s is None else s for s in slots], pa.string()),
        "none": repeated([s is None for s in slots], pa.bool_()),
        "block": every(map(np.arange, counts)), "slot": every(slots.values())})), "mix-slots")

"""Shards by a hierarchical weighted hash tree: region, then rack, then shard.

At every level a document draws a number for each child from its id and the child's name, scaled
by the child's weight (the weight of all shards below it), and goes to the highest. A child
that changes its weight so only wins or loses documents itself; the draws between the others stay.
New shards fill a region's racks in turn; a shard that opens a new region takes documents only
into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.text import written

RACKS_PER_REGION = 2
SHARDS_PER_RACK = 4
# Parts of a shard that are numbered on their own.
PARTS = 256


def _drawn(key: Column, level: str, weights: list[int], above: Column | None = None) -> Column:
    """The index, among children numbered from 0, of the highest weighted draw."""
    below = len(weights)
    draws = []
    for child, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), *([above] if above is not None else []), F.lit(child)), 11)
        draws.append(F.struct((F.lit(float(-weight)) / F.log((bits + 0.5) / F.lit(2.0**53))).alias("draw"), F.lit(child).alias("child")))
    return F.array_max(F.array(*draws))["child"] if below > 1 else F.lit(0)


def _per_parent(parent: Column, options: list[Column]) -> Column:
    chosen = options[-1]
    for i in range(len(options) - 2, -1, -1):
        chosen = F.when(parent == i, options[i]).otherwise(chosen)
    return chosen


def with_shard(documents: DataFrame, shards: int, name: str = "shard", key: str = "doc_id") -> DataFrame:
    """Adds the shard (0 to ``shards`` - 1), which only the key and the number of shards decide.

    Shards weigh the same. A null key is a key like any other. A column of that name is replaced.
    One more shard takes documents only into itself if it opens a region (17 after 16); within a
    region it changes the weights of two levels, and about one in twenty documents also moves
    between the shards beside it.
    """
    region_size = RACKS_PER_REGION * SHARDS_PER_RACK
    regions = [min(region_size, shards - at) for at in range(0, shards, region_size)]
    racks = [[min(SHARDS_PER_RACK, n - at) for at in range(0, n, SHARDS_PER_RACK)] for n in regions]
    k, region, rack = F.col("key"), F.col("region"), F.col("rack")
    in_region = _per_parent(region, [_drawn(k, "rack", own, F.lit(r)) for r, own in enumerate(racks)])
    flat = [(r, i, n) for r, own in enumerate(racks) for i, n in enumerate(own)]
    place = region * RACKS_PER_REGION + rack
    in_rack = _per_parent(place, [_drawn(k, "shard", [1] * n, F.lit(r * RACKS_PER_REGION + i)) for r, i, n in flat])
    own = [F.col(f"row.`{c}`") for c in documents.columns if c != name]
    drawn = documents.select(F.struct("*").alias("row"), F.col(key).alias("key"))
    drawn = drawn.withColumn("region", _drawn(k, "region", regions)).withColumn("rack", in_region)
    return drawn.select(*own, (place * SHARDS_PER_RACK + in_rack).cast("int").alias(name))


def with_slot(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``slot``, which numbers the rows of each shard from 0 without gaps.

    Each shard is numbered in parts (by hash of the first order column), which start where the
    parts before them end, so no task has to sort a whole shard. The rows are read twice.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(order[0]), F.lit(PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("shard", "_part").count()
    starts = starts.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*order))
    numbered = parted.withColumn("_own", own).join(starts, ["shard", "_part"])
    return numbered.withColumn("slot", (F.col("_start") + F.col("_own") - 1).cast("long")).drop("_part", "_start", "_own")


def assign(documents: DataFrame, shards: int) -> DataFrame:
    """Per document: ``size`` (bytes of text plus 1), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``grown_shard`` is the shard it would have if there were one more. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = with_shard(with_shard(sizes, shards), shards + 1, "grown_shard")
    return with_slot(written(placed, "shards"), "doc_id", "text_crc32", "size")

"""Mix sources to target weights: fit each source's word budget with whole documents.

Documents are counted by their exact length. Every document is taken as often as the budget
allows for all; the rest of the budget is spread over the lengths in proportion, and what
then remains is met by bounded-knapsack dynamic programming over the lengths. Which documents
of a length are taken is decided by a seeded hash of their ids, so a rerun takes the same.
"""

from __future__ import annotations

import random
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.text import BLANK_RUN, split_words, written

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
# The dynamic programme runs over at most this many words of budget, or twice the longest document
# if that is more, so that every document can be chosen in it.
KNAPSACK_WORDS = 1 << 15
# Documents of one source and length are ranked in this many parts.
PARTS = 256


def targets(sizes: Sequence[int], weights: Sequence[int], budget: float, max_copies: int = MAX_COPIES) -> list[float]:
    """Share a budget by weight; no source gets more than ``max_copies`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    given = [0.0] * len(sizes)
    open_, left = [i for i, n in enumerate(sizes) if n > 0], float(budget)
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total >= max_copies * sizes[i]]
        if not full:
            for i in open_:
                given[i] = left * weights[i] / total
            break
        for i in full:
            given[i] = float(max_copies * sizes[i])
        left -= sum(given[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return given


def fit(sizes: Sequence[int], counts: Sequence[int], budget: int, seed: int = 0) -> list[int]:
    """How many documents of each size to take for a total that comes as near below the budget as found."""
    total = sum(s * c for s, c in zip(sizes, counts, strict=True))
    if budget >= total:
        return list(counts)
    take = [c * budget // total if s else 0 for s, c in zip(sizes, counts, strict=True)]
    rest = budget - sum(s * t for s, t in zip(sizes, take, strict=True))
    order = [i for i, s in enumerate(sizes) if s > 0]
    random.Random(seed).shuffle(order)
    reach = max(KNAPSACK_WORDS, 2 * max(sizes))
    for i in order:
        more = min(counts[i] - take[i], max(0, rest - reach // 2) // sizes[i])
        take[i] += more
        rest -= more * sizes[i]
    # No more than `reach` is left now, as there are documents left that are at most half as long.
    budget = rest
    # For each number of words up to the budget, the first step that makes some choice add up to it.
    reached, steps = np.full(budget + 1, -1, np.int32), [(0, 0)]
    reached[0] = 0
    for i in order:
        room, part = min(counts[i] - take[i], budget // sizes[i]), 1
        while room > 0 and reached[budget] < 0:
            part = min(part, room)
            more = part * sizes[i]
            reached[more:][(reached[: budget + 1 - more] >= 0) & (reached[more:] < 0)] = len(steps)
            steps.append((i, part))
            room, part = room - part, part * 2
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        i, part = steps[reached[at]]
        take[i] += part
        at -= part * sizes[i]
    return take


def mix(documents: DataFrame, share: float = SHARE, weights: Sequence[int] = WEIGHTS, seed: int = 0) -> DataFrame:
    """Per document: ``size`` in words, its source's ``source_size`` and ``target``, ``copies`` and ``taken`` words.

    Sources, in order of their names with null last, weigh as ``weights`` say, over and over, and
    share ``share`` times all words. A null or empty text has no words and is never taken. One row per source goes
    through the driver. The result also holds ``text_hash``, which tells rows of one ``doc_id`` apart.
    """
    name = F.when(F.col("source").isNull(), "n").otherwise(F.concat(F.lit("s"), F.col("source")))
    words = F.size(split_words(F.col("text"), BLANK_RUN)).cast("long")
    sized = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), name.alias("name"), words.alias("size"))
    sized = written(sized, "document_sizes")
    totals = {r["name"]: r["words"] for r in sized.groupBy("name").agg(F.sum("size").alias("words")).collect()}
    names = sorted(totals, key=lambda x: (x == "n", x))
    sizes = [totals[x] for x in names]
    given = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes))
    spark = documents.sparkSession
    wanted = list(zip(names, sizes, given, strict=True))
    sources = spark.createDataFrame(wanted, "name string, source_size long, target double")

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        target, total = round(rows["target"].iat[0]), int(rows["source_size"].iat[0])
        base = min(target // total, MAX_COPIES) if total else 0
        more = 0 if base == MAX_COPIES else target - base * total
        extra = fit(rows["size"].tolist(), rows["count"].tolist(), more, seed)
        return rows[["name", "size", "source_size", "target"]].assign(base=base, extra=extra)

    by_size = sized.groupBy("name", "size").count().join(sources, "name").orderBy("name", "size")
    schema = "name string, size long, source_size long, target double, base long, extra long"
    plan = written(by_size.groupBy("name").applyInPandas(lambda x: fitted(x.sort_values("size")), schema), "mix_plan")

    # The first `extra` documents of each source and size by hash: whole parts, then ranks in one part.
    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    parted = sized.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(PARTS)).cast("int"))
    before = Window.partitionBy("name", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("name", "size", "part").count()
    starts = starts.select("name", "size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("name", "size", "part").orderBy("order", "doc_id"))
    ranked = parted.withColumn("rank", rank).join(starts, ["name", "size", "part"]).join(plan, ["name", "size"])
    copies = F.col("base") + (F.col("start") + F.col("rank") <= F.col("extra")).cast("long")
    copies = F.when(F.col("size") > 0, copies).otherwise(F.lit(0).cast("long"))
    chosen = ranked.select("doc_id", "text_hash", "size", "source_size", "target", copies.alias("copies"))
    return chosen.withColumn("taken", F.col("size") * F.col("copies"))


def take(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns; a document taken twice is there twice."""
    chosen = mix(documents, **options).where("copies > 0").groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_hash"))
    joined = documents.alias("d").join(chosen.alias("c"), same)
    again = F.explode(F.sequence(F.lit(1).cast("long"), F.col("c.copies"))).alias("copy")
    return joined.select(F.struct("d.*").alias("row"), again).select("row.*")

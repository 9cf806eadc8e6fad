"""How a set of text filters works together: what each removes in every order of the filters.

Each document fails some of the five filters. It becomes a word of 32 bits, one for each subset of
the filters, set if the document survives all filters of that subset. How many words have each bit
set, counted for all bits at once by carry-save addition, says how many documents survive each
subset, and everything about any order of the filters follows from those 32 counts: what a filter
removes after others, what it alone removes, and its share over all orders.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.text import written

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A: few words, B: few distinct words, C: many capitals, D: symbols, E: a copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))
SUBSETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
# By the filters that a document fails: its word.
WORDS = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)], np.uint32)


def failed_by(text: bytes) -> int:
    """The filters, as bits in their order, that a text fails on its own; copies are found elsewhere."""
    words = text.split()
    characters = len(text.translate(None, CONTINUED))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITAL_PERCENT * characters,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(1 << i for i, fail in enumerate(fails) if fail)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """In how many of the words each of the 32 bits is set.

    Three words add up to two, the sums and the carries of all bits at once, until only a few words
    of each weight are left.
    """
    counts, weight, bits = np.zeros(32, np.int64), 1, np.arange(32, dtype=np.uint32)
    while len(words):
        carries = [words[:0]]
        while (n := len(words) // 3) > 0:
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * n :]])
        counts += weight * (words[:, None] >> bits & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_py() for x in batch.column(2)]
        failed = pa.array([failed_by(x) for x in texts], pa.int32())
        names = pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), failed, names], ["doc_id", "part", "failed", "name"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each subset per part: of all documents, good ones and toxic ones."""
    for batch in batches:
        parts = batch.column(0).dictionary_encode()
        code, words = parts.indices.to_numpy(), WORDS[batch.column(1).to_numpy()]
        order = np.argsort(code, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(code[order])) + 1) if len(order) else []
        marked = [np.ones(len(words), bool), *(batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))]
        counts = [np.concatenate([bit_counts(words[g[m[g]]]) for g in groups] or [np.empty(0, np.int64)]) for m in marked]
        names = [parts.dictionary[code[g[0]]].as_py() for g in groups for _ in range(SUBSETS)]
        subsets = pa.array(np.tile(np.arange(SUBSETS, dtype=np.int32), len(groups)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), subsets, *map(pa.array, counts)], ["part", "subset", "every", "good", "toxic"]
        )


def survivors(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` and ``subset`` of the filters (bits in their order): how many documents survive it.

    ``every`` counts all of them, ``good`` and ``toxic`` those that ``labels`` mark with 1 in
    ``quality`` and ``toxic``. A part is a value of ``lang``, null as an empty string. A null text is
    empty. A text is a copy if a smaller ``doc_id`` has the same; rows that repeat an id are no copies
    of each other, and null ids come last.
    """
    part, text = F.coalesce("lang", F.lit("")), F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", part.alias("part"), text.alias("text"))
    rows = written(rows.mapInArrow(_judged, "doc_id long, part string, failed int, name binary"), "filter_failures")
    first = rows.groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    r, f, m = rows.alias("r"), first.alias("f"), marks.alias("m")
    same = F.col("r.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("r.name") == F.col("f.name"))
    joined = r.join(f, same, "left").join(m, F.col("r.doc_id") == F.col("m.doc_id"), "left")
    failed = F.col("r.failed") + F.when(F.col("f.name").isNull(), COPY).otherwise(0)
    none = F.lit(False)
    words = joined.select("r.part", failed.alias("failed"), F.coalesce("m.good", none).alias("good"), F.coalesce("m.toxic", none).alias("toxic"))
    counts = words.mapInArrow(_counted, "part string, subset int, every long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("every", "good", "toxic")])


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every order of the filters and every step in it, from a part's survivors."""
    names = ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    whole = SUBSETS - 1
    for batch in batches:
        found = []
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            every, good, toxic = ([c[k] for c in counts] for k in ("every", "good", "toxic"))
            shares = []
            for i in range(len(FILTERS)):
                before = [s for s in range(SUBSETS) if not s >> i & 1]
                orders = [factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) for s in before]
                shares.append(sum(n * (every[s] - every[s | 1 << i]) for n, s in zip(orders, before, strict=True)))
            for order in permutations(range(len(FILTERS))):
                before = 0
                for step, i in enumerate(order, 1):
                    after = before | 1 << i
                    removed = every[before] - every[after]
                    redundant = every[0] - every[1 << i] - removed
                    unique = every[whole ^ 1 << i] - every[whole]
                    lost = good[before] - good[after], toxic[before] - toxic[after]
                    name = "".join(FILTERS[k] for k in order)
                    found.append((part, name, step, every[after], removed, redundant, unique, *lost, shares[i]))
                    before = after
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, names)


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters (``filter_order``) and ``step`` (from 1), zeros included.

    ``kept`` documents after the step and those ``removed`` by it; ``redundant``: failing the step's
    filter but removed earlier; ``unique_fails``: failing only this filter; ``good_lost`` and
    ``toxic_lost``: removed ones with that label; ``shapley``: what the filter removes, summed over
    all orders. An empty table gives no rows.
    """
    counts = F.array_sort(F.collect_list(F.struct("subset", "every", "good", "toxic")))
    whole = survivors(documents, labels).groupBy("part").agg(counts.alias("counts"))
    columns = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long"
    return whole.mapInArrow(_orders, columns + ", good_lost long, toxic_lost long, shapley long")

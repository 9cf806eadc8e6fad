"""Pack tokenized documents into as few training sequences as possible.

A document longer than a sequence is cut into full sequences and one shorter piece. What counts for
packing is only how many pieces there are of each length, a table as short as a sequence is long,
however many documents there are. It is packed in two steps. First the reduction of Martello and
Toth: a set of pieces that provably does at least as well as every other set around one of its
pieces becomes a sequence for good, as often as its pieces last. Then best fit, longest first, packs
what remains. Both work on whole groups of equal sequences. Last, each piece looks up its place by
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import base64
import os
import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.text import written

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE = 1024
END_OF_DOCUMENT = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before it merges bytes.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# A sequence's contents (length, how many), longest first, and how many such sequences there are.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The vocabulary's tokens and their ids, from the folder of tokenizers (``TOKENIZER_DIR`` by default)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def cuts(tokens: int, capacity: int = SEQUENCE) -> list[int]:
    """Where a document's pieces start, and its end; only the first piece may be shorter than a sequence."""
    return [0, *range(tokens % capacity or min(tokens, capacity), tokens, capacity), tokens]


def pieces(documents: DataFrame, ranks: Mapping[bytes, int], capacity: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """One row per piece of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    A null text is empty and has only the id that ends a document. ``part`` and ``number`` are the
    task that made the piece and its place among that task's pieces of the same length. Without
    ``with_ids`` the ids are null.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=dict(ranks), special_tokens={})
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            found = defaultdict(list)
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*encoder.encode_ordinary(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                at = cuts(len(ids), capacity)
                for piece, (start, stop) in enumerate(zip(at, at[1:], strict=False)):
                    own = ids[start:stop]
                    values = doc_id, piece, start, len(own), zlib.crc32(own), own if with_ids else None, part, seen[len(own)]
                    for name, value in zip(schema.names, values, strict=True):
                        found[name].append(value.as_py() if name == "doc_id" else value)
                    seen[len(own)] += 1
            yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in schema], schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        + [("ids", pa.list_(pa.int32())), ("part", pa.int64()), ("number", pa.int64())]
    )
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, part long, number long"
    return documents.select("doc_id", "text").mapInArrow(rows, columns)


def _partners(left: Counter[int], length: int, capacity: int) -> tuple[int, ...] | None:
    """The pieces that go best with one of this length, if no others can do better; else None.

    A set does at least as well as another if its pieces can each stand in for one or more of the
    other's. So the longest piece that fits is right if it fills the sequence, and the longest
    with the longest beside it is right if no more than two fit and no pair has a longer second piece.
    """
    room = capacity - length
    others = sorted(x for x, n in left.items() if x <= room and n > (x == length))
    if not others:
        return ()
    longest = others[-1]
    if longest == room:
        return (longest,)
    smallest = [x for x in others[:3] for _ in range(min(3, left[x] - (x == length)))][:3]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    beside = [x for x in others if x <= room - longest and left[x] > (x == length) + (x == longest)]
    second = beside[-1] if beside else 0
    for x in others:
        # The longest that may lie beside x, counted without regard to how many are left.
        if x > second and (y := max((y for y in others if x <= y <= room - x), default=0)) and x + y > longest:
            return None
    return (longest, second) if second else (longest,)


def reduce(counts: Mapping[int, int], capacity: int = SEQUENCE) -> tuple[list[Pattern], Counter[int]]:
    """Sequences that some best packing has, and the pieces that are left."""
    left, fixed = Counter({x: n for x, n in counts.items() if n > 0}), []
    changed = True
    while changed:
        changed = False
        for length in sorted(left, reverse=True):
            while left[length] and (partners := _partners(left, length, capacity)) is not None:
                own = Counter((length, *partners))
                times = min(left[x] // n for x, n in own.items())
                fixed.append((tuple(sorted(own.items(), reverse=True)), times))
                left.subtract({x: n * times for x, n in own.items()})
                left += Counter()
                changed = True
    return fixed, left


def best_fit(counts: Mapping[int, int], capacity: int = SEQUENCE) -> list[Pattern]:
    """Pack the longest pieces first, each into the fullest sequence that has room for it."""
    # By room that is left: groups of equal sequences.
    open_: dict[int, list[Pattern]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length), default=capacity)
            if room in open_:
                own, times = open_[room].pop()
                if not open_[room]:
                    del open_[room]
            else:
                own, times = (), left
            # The sequence stays the fullest one with room until no more of these pieces fit.
            each = min(room // length, left)
            filled = min(times, left // each)
            left -= filled * each
            open_.setdefault(room - each * length, []).append(((*own, (length, each)), filled))
            if own and times > filled:
                open_.setdefault(room, []).append((own, times - filled))
    return [pattern for group in open_.values() for pattern in group]


def plan(counts: Mapping[int, int], capacity: int = SEQUENCE) -> list[Pattern]:
    """All sequences for so many pieces of each length, in groups of equal ones."""
    fixed, left = reduce(counts, capacity)
    return fixed + best_fit(left, capacity)


def _places(patterns: list[Pattern]) -> np.ndarray:
    """Rows of length, first number, how many lie in a sequence, first sequence and offset, in order."""
    rows, taken, sequence = [], Counter(), 0
    for contents, times in patterns:
        offset = 0
        for length, each in contents:
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place(parts: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the rows of ``pieces``, which are read twice.

    One row per length goes through the driver, at most ``capacity`` of them.
    """
    by_task = written(parts.groupBy("length", "part").count(), "piece_counts")
    totals = by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()
    places = _places(plan({r["length"]: r["n"] for r in totals}, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = parts.join(starts, ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "number")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Places are in order of length and number, so both make one ascending key.
        keys = places[:, 0] << 42 | places[:, 1]
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            own = places[np.searchsorted(keys, length << 42 | number, "right") - 1]
            row, beside = np.divmod(number - own[:, 1], own[:, 2])
            added = [pa.array(own[:, 3] + row), pa.array(own[:, 4] + beside * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, sequence_id long, offset long"
    return numbered.mapInArrow(rows, columns)


def pack(documents: DataFrame, ranks: Mapping[bytes, int], capacity: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    Other columns than ``doc_id`` and ``text`` are ignored. Rows that repeat are packed as often as
    they are there. An empty table gives no rows.
    """
    return place(written(pieces(documents, ranks, capacity, with_ids), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with all of its ``ids``, ready for training."""
    own = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(own, lambda x: x["ids"])).alias("ids"))

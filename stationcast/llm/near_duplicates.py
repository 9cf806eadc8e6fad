"""Near-duplicate documents: tensored MinHash banding, then comparison of the full shingle sets.

A document's set holds the hashes of its five-word shingles. Two small collections of sketches
are drawn from it, each sketch a pair of minimum hashes. A table key joins one sketch of the
first collection with one of the second, so 2 x 10 sketches give 100 keys. Two documents as
similar as 0.75 share no key once in about 1,900 cases, and far less often when they are closer.

Documents with equal sets are one node from the start. Within a key, all documents are compared
with a few leaders. Keys that still hold several components get more leaders, from the smallest
components first, until only one component has had none. So a key may hold any number of
documents without all of its pairs being formed. A link counts only if the full sets confirm it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.text import written

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
MIN_PERCENT = 75
SKETCHES = 10
FIRST_LEADERS = 8
# Each round reads and shuffles all texts once more, so a key gets this many times more leaders in the next.
MORE_LEADERS = 64
# Of the 40 minimum hashes, equal documents share all and those as similar as 0.75 share 30.
# Fewer than 17 equal ones happen to them once in about 1,220,000 cases, and rule a pair out.
MAX_DIFFERENT = 23
# Cells of a set's parity map, as 64-bit longs.
PARITY_LONGS = 4
# Documents handled together, and words whose hashes are remembered.
BLOCK = 128
MAX_KNOWN_WORDS = 1 << 20
# Copies of a leader's text, so that its members can be compared in several tasks.
SPREAD = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes | None, hashes: dict[bytes, int]) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(ids):
        return ids
    width = min(SHINGLE, len(ids))
    mixed = np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ ids[k : k + len(mixed)]) * FACTOR
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sketches(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Per set, 2 x SKETCHES longs, whose lowest bit names the collection, and 4 bits of each minimum."""
    rng = np.random.default_rng(7)
    flat, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), 2 * SKETCHES), np.uint64)
    marks = np.zeros((len(sets), 3), np.uint64)
    for k in range(2 * SKETCHES):
        both = np.full(len(sets), k, np.uint64)
        for j in (2 * k, 2 * k + 1):
            flip, odd = rng.integers(0, 1 << 63, 2, np.uint64)
            least = np.minimum.reduceat((flat ^ flip) * (odd | np.uint64(1)), starts)
            both = (both ^ least) * FACTOR
            both ^= both >> np.uint64(31)
            marks[:, j // 16] |= (least * FACTOR >> np.uint64(60)) << np.uint64(j % 16 * 4)
        out[:, k] = (both & ~np.uint64(1)) | np.uint64(k % 2)
    return out.view(np.int64), marks.view(np.int64)


def _parity(sets: list[np.ndarray]) -> np.ndarray:
    """Per set a map of cells, each one bit: whether an odd number of the set's hashes fall there.

    Two sets' maps differ in no more cells than the sets differ in hashes.
    """
    cells = 64 * PARITY_LONGS
    flat = np.concatenate([(s % np.uint64(cells)).astype(np.int64) + i * cells for i, s in enumerate(sets)])
    odd = (np.bincount(flat, minlength=cells * len(sets)) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(len(sets), cells), axis=1).view(np.int64)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            sets = [shingle_set(x, hashes) for x in part.column(2).to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            sketches: list[list[int]] = [[] for _ in sets]
            marks: list[list[int]] = [[] for _ in sets]
            parity: list[list[int]] = [[] for _ in sets]
            names: list[int | None] = [None] * len(sets)
            if full:
                some = [sets[i] for i in full]
                drawn = (x.tolist() for x in (*_sketches(some), _parity(some)))
                for i, own, bits, cells in zip(full, *drawn, strict=True):
                    sketches[i], marks[i], parity[i] = own, bits, cells
                    names[i] = xxhash.xxh3_64_intdigest(sets[i].tobytes()) - (1 << 63)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    part.column(1),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(names, pa.int64()),
                    pa.array(sketches, pa.list_(pa.int64())),
                    pa.array(marks, pa.list_(pa.int64())),
                    pa.array(parity, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "n_shingles", "node", "sketches", "marks", "parity"],
            )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough; rows are (a, b, text), a leader's own row first."""
    hashes, leader, left = _WordHashes(), None, np.empty(0)
    for batch in batches:
        linked = []
        for a, b, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            a, b, own = a.as_py(), b.as_py(), shingle_set(text.as_py(), hashes)
            if a == b:
                leader, left = a, own
                continue
            if a != leader:
                raise ValueError("a leader's text must come before its members")
            both = len(np.intersect1d(left, own, assume_unique=True))
            if 100 * both >= MIN_PERCENT * (len(left) + len(own) - both):
                linked.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in linked], pa.int64()) for i in range(2)], ["a", "b"])


def _keys(nodes: DataFrame) -> DataFrame:
    """``key``, ``node`` and what describes its set, for every pair of sketches that other nodes may share."""
    halves = nodes.select("node", F.explode("sketches").alias("sketch"))
    shared = halves.groupBy("sketch").count().where("count > 1").select("sketch")
    own = halves.join(shared, "sketch").groupBy("node").agg(F.collect_list("sketch").alias("own"))
    pairs = F.expr(
        "flatten(transform(filter(own, x -> x & 1 = 0), x ->"
        " transform(filter(own, y -> y & 1 = 1), y -> xxhash64(x, y))))"
    )
    described = own.join(nodes.select("node", "n_shingles", "marks", "parity"), "node")
    return described.select("node", "n_shingles", "marks", "parity", F.explode(pairs).alias("key"))


def _different(i: int) -> str:
    """SQL for the number of different 4-bit marks in one of the longs of two nodes."""
    bits = f"(x.marks[{i}] ^ m.marks[{i}])"
    folded = f"({bits} | shiftrightunsigned({bits}, 1) | shiftrightunsigned({bits}, 2) | shiftrightunsigned({bits}, 3))"
    return f"bit_count({folded} & {0x1111111111111111}L)"


def _may_link() -> str:
    """SQL for whether two nodes can be linked, by their sizes, parity maps and minima.

    Sets of ``s`` hashes in all that differ in ``d`` are as similar as 0.75 if 7 * d <= s, so the
    first two tests rule no link out.
    """
    sizes = "least(x.n_shingles, m.n_shingles) * 100 >= 75 * greatest(x.n_shingles, m.n_shingles)"
    cells = " + ".join(f"bit_count(x.parity[{i}] ^ m.parity[{i}])" for i in range(PARITY_LONGS))
    minima = " + ".join(map(_different, range(3)))
    return f"{sizes} and 7 * ({cells}) <= x.n_shingles + m.n_shingles and {minima} <= {MAX_DIFFERENT}"


def _compare(pairs: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs of nodes that their texts confirm."""
    pairs = pairs.withColumn("part", F.pmod("b", F.lit(SPREAD)))
    leaders = pairs.select("a", "part", F.col("a").alias("b")).distinct()
    each = pairs.select("a", "part", "b").union(leaders).withColumnRenamed("b", "node")
    rows = nodes.select("node", "row.*").join(each.select("node").distinct(), "node")
    source = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.text_hash") == F.col("r.text_hash"))
    texts = source.alias("d").join(rows.alias("r"), same).select("r.node", "d.text")
    sided = each.join(texts, "node").repartition("a", "part")
    sided = sided.sortWithinPartitions("a", "part", F.col("node") != F.col("a"))
    return sided.select("a", F.col("node").alias("b"), "text").mapInArrow(_confirmed, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (one node of its component) for every node of the links (a, b).

    Every node joins its smallest neighbour, and the joined nodes are one in the next step.
    """
    roots = None
    while True:
        both = links.union(links.select("b", "a"))
        up = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("up"))
        above = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        step = written(up.join(above, "up").select("node", F.col("top").alias("root")), "components")
        if roots is None:
            roots = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("top"))
            roots = roots.join(later, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        a = step.select(F.col("node").alias("a"), F.col("root").alias("x"))
        b = step.select(F.col("node").alias("b"), F.col("root").alias("y"))
        moved = links.join(a, "a").join(b, "b").where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b"))
        links = written(moved.distinct(), "component_links")
        if links.isEmpty():
            return written(roots, "components")


def _ranked(keys: DataFrame) -> DataFrame:
    """Rows of the keys whose nodes are in several components (``part``), smallest component first.

    ``others`` is the number of a key's nodes outside its largest component: once each of those
    has been a leader, no pair of nodes in different components is left.
    """
    of_key = Window.partitionBy("key")
    sized = keys.repartition("key").withColumn("size", F.count("*").over(Window.partitionBy("key", "part")))
    ranked = sized.withColumn("rank", F.row_number().over(of_key.orderBy("size", "part", "node")))
    others = F.count("*").over(of_key) - F.max("size").over(of_key)
    return ranked.withColumn("others", others).where("others > 0").drop("size")


def _linked(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The components of all nodes that have a link."""
    keys = written(_ranked(_keys(nodes).withColumn("part", F.col("node"))), "near_duplicate_keys")
    links, leaders = None, FIRST_LEADERS
    while True:
        m, x = keys.alias("m"), keys.where(F.col("rank") <= leaders).alias("x")
        pairs = m.join(x, F.expr(f"m.key = x.key and x.rank < m.rank and x.part != m.part and {_may_link()}"))
        pairs = written(pairs.select(F.col("x.node").alias("a"), F.col("m.node").alias("b")).distinct(), "near_pairs")
        found = written(_compare(pairs, nodes, documents), "near_duplicate_links")
        links = found if links is None else links.union(found)
        roots = components(links)
        rest = keys.where(F.col("others") > leaders).drop("part", "rank", "others").join(roots, "node", "left")
        rest = rest.withColumn("part", F.coalesce("root", "node")).drop("root")
        keys = written(_ranked(rest), "near_duplicate_keys")
        if keys.isEmpty():
            return roots
        leaders *= MORE_LEADERS


def group(documents: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (smallest ``doc_id`` of its group) and ``kept``.

    Documents are linked if their shingle sets have a Jaccard similarity of 0.75 or more; a group
    is whatever links reach. ``kept`` marks the document that names its group. A null or empty
    text has no shingles and is a group of its own. The result also holds ``text_hash``, which
    tells rows of one ``doc_id`` apart.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    schema = "doc_id long, text_hash long, n_shingles long, node long, sketches array<long>, marks array<long>"
    schema += ", parity array<long>"
    rows = written(texts.mapInArrow(_sketch_rows, schema), "near_duplicate_sketches")
    nodes = rows.where("node is not null").groupBy("node")
    nodes = nodes.agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("sketches").alias("sketches"),
        F.first("marks").alias("marks"),
        F.first("parity").alias("parity"),
    )
    nodes = written(nodes, "near_duplicate_nodes")
    roots = nodes.select("node", "row.doc_id").join(_linked(nodes, documents), "node", "left")
    roots = roots.select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    names = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = roots.join(names, "root").select("node", "component_id")
    found = rows.join(named, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "text_hash", "n_shingles", "component_id", kept.alias("kept"))


def remove(documents: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; of rows that repeat an id and text, one stays."""
    kept = group(documents).where("kept").select("doc_id", "text_hash").distinct().alias("k")
    named = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.text_hash") == F.col("k.text_hash"))
    return named.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")

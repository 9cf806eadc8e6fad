"""Phrases of two to four words that occur together more than their parts would suggest.

Only phrases whose parts are frequent can be frequent themselves, so phrases grow word by word. The
frequent ones of each length are ranked by how often they occur, and a phrase one word longer is
the pair of a phrase's rank and a word's rank. Pairs of low ranks make up most of a text. The square of all
pairs is cut into tiles; a tile with many pairs is counted by direct addresses, one cell for each
pair, and what lies in the others is sorted. Ranks are given to so many phrases as fit into a
task's memory. If there are more, a bit map tells them from the rare ones, and the pairs that hold one
are counted by their text.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.text import written

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COUNT = 30
LONGEST = 4
TOP = 2000
UNKNOWN = "und"
# A phrase goes if a longer one around it has this part of its occurrences.
MOST_PERCENT = 80
# Phrases of one length that get a rank.
MAX_RANKED = 1 << 20
# Bits of the map of frequent phrases (a prime number, so that remainders spread evenly).
PLACES = 67_108_859
# Ranks on one side of a tile, and how many pairs make it worth a cell for each possible one.
TILE = 1024
DENSE = TILE * TILE // 8
# Pairs and words that a task gathers before it counts them, and bytes of text it splits at once.
GATHERED = 1 << 22
BLOCK_BYTES = 1 << 22

# Ends of a piece of text, and the byte that stands for them, which no UTF-8 text has.
ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"\xff"
SPLIT = bytes.maketrans(ENDS, END * len(ENDS))
# In place of a rank: surely not frequent (or an end), and perhaps frequent but without a rank.
RARE, UNRANKED = -1, -2


class Ranks(NamedTuple):
    """The ranked phrases of one length, by the pair that makes each.

    If others are frequent too, ``others`` is a bit map of all frequent pairs.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    others: np.ndarray | None


def words_of(texts: list[bytes]) -> list[bytes]:
    """The words of all texts in order, with an ``END`` between pieces."""
    return END.join(texts).lower().translate(SPLIT).replace(END, b" \xff ").split()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Languages and words of some texts at a time."""
    for batch in batches:
        texts, size = defaultdict(list), 0
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            texts[lang].append(text.as_py())
            size += len(texts[lang][-1])
            if size > BLOCK_BYTES:
                yield from ((name, words_of(own)) for name, own in texts.items())
                texts, size = defaultdict(list), 0
        yield from ((name, words_of(own)) for name, own in texts.items())


def _texts_of(counts: dict[str, Counter[bytes]]) -> list[pa.Array]:
    """Columns of language, phrase and count."""
    names = pa.array([lang for lang, own in counts.items() for _ in own], pa.string())
    phrases = pa.array([p for own in counts.values() for p in own], pa.binary()).cast(pa.string())
    return [names, phrases, pa.array([n for own in counts.values() for n in own.values()], pa.int64())]


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs; the row without a phrase counts all words."""
    counts = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for own in counts.values():
            own.pop(END, None)
        totals = [pa.array(counts, pa.string()), pa.nulls(len(counts), pa.string())]
        totals.append(pa.array([own.total() for own in counts.values()], pa.int64()))
        for columns in (totals, _texts_of(counts)):
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])
        counts.clear()

    for lang, words in _blocks(batches):
        values, times = pa.array(words, pa.binary()).value_counts().flatten()
        counts[lang].update(dict(zip(values.to_pylist(), times.to_pylist(), strict=True)))
        if sum(map(len, counts.values())) > GATHERED // 4:
            yield from rows()
    yield from rows()


def longer(phrases: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases one word longer, as pairs of ranks in one number each, and what is known of their parts.

    The second array is ``RARE`` or ``UNRANKED`` where a part is, else at least 0.
    """
    first, second = phrases[:-1], phrases[1:]
    last = words[len(words) - len(first) :]
    known = np.where((first == RARE) | (second == RARE), RARE, np.minimum(first, second))
    return first << 32 | last & 0xFFFFFFFF, known


def bit_map(keys: DataFrame) -> np.ndarray:
    """A map in which the bit of each ``key`` (a long from 0) is set; other keys rarely meet one."""
    place = F.col("key") % PLACES
    bits = keys.select(F.shiftright(place, 6).alias("at"), F.expr(f"shiftleft(1L, int(key % {PLACES} & 63))").alias("bit"))
    cells = np.zeros(PLACES // 64 + 1, np.int64)
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    cells[found["at"].to_numpy()] = found["bits"].to_numpy()
    return cells


def is_set(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bits of these keys are set."""
    place = keys % PLACES
    return (cells[place >> 6] >> (place & 63) & 1).astype(bool)


def word_ranks(words: list[bytes], ranks: dict[bytes, int], others: np.ndarray | None) -> np.ndarray:
    """The rank of each word. Each different word is looked up once."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    found = np.fromiter((ranks.get(w, UNRANKED) for w in distinct), np.int64, len(distinct))
    missing = np.flatnonzero(found == UNRANKED)
    if others is None:
        found[missing] = RARE
    else:
        keys = np.fromiter((crc32(distinct[i]) for i in missing), np.int64, len(missing))
        found[missing[~is_set(others, keys)]] = RARE
    return found[coded.indices.to_numpy()]


def rank_of(pairs: np.ndarray, known: np.ndarray, level: Ranks) -> np.ndarray:
    """The ranks of such phrases."""
    found = np.full(len(pairs), RARE)
    if len(level.pairs):
        at = np.minimum(np.searchsorted(level.pairs, pairs), len(level.pairs) - 1)
        found = np.where(level.pairs[at] == pairs, level.ranks[at], RARE)
    found[known < 0] = RARE
    if level.others is not None:
        missing = np.flatnonzero((found == RARE) & (known >= 0))
        found[missing[is_set(level.others, pairs[missing])]] = UNRANKED
        found[known == UNRANKED] = UNRANKED
    return found


def pair_counts(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs and how often each occurs."""
    left, right = pairs >> 32, pairs & 0xFFFFFFFF
    side = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * side + right // TILE
    found, counts = [], []
    sizes = np.bincount(tile) if len(tile) else np.zeros(1, np.int64)
    for full in np.flatnonzero(sizes >= DENSE):
        own = tile == full
        cells = np.bincount(left[own] % TILE * TILE + right[own] % TILE, minlength=TILE * TILE)
        held = np.flatnonzero(cells)
        found.append((full // side * TILE + held // TILE) << 32 | full % side * TILE + held % TILE)
        counts.append(cells[held])
    rest, times = np.unique(pairs[sizes[tile] < DENSE], return_counts=True)
    return np.concatenate([*found, rest]), np.concatenate([*counts, times])


def _by_language(ranked: pa.Table) -> dict[str, dict[bytes, int]]:
    """Each language's words with their ranks, from all words in order of rank."""
    words = defaultdict(lambda: {END: RARE})
    for rank, (lang, word) in enumerate(zip(ranked["lang"].to_pylist(), ranked["phrase"].to_pylist(), strict=True)):
        words[lang][word.encode()] = rank
    return words


def _count(texts: DataFrame, ranked: pa.Table, more_words: np.ndarray | None, levels: list[Ranks]) -> DataFrame:
    """How often each phrase occurs that is one word longer than those of the last level.

    Phrases with ranked parts come as a ``pair`` of ranks, the others as ``lang`` and ``phrase``.
    """
    size = len(levels) + 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held, others = [], 0, defaultdict(Counter)
        # Made here from Arrow columns, which take the driver far less memory.
        words = _by_language(ranked)

        def counted() -> Iterator[pa.RecordBatch]:
            pairs, times = pair_counts(np.concatenate([np.empty(0, np.int64), *gathered]))
            lang, phrase, n = _texts_of(others)
            none = pa.nulls(len(pairs), pa.string())
            for columns in ([pa.array(pairs), none, none, pa.array(times)], [pa.nulls(len(n), pa.int64()), lang, phrase, n]):
                yield pa.RecordBatch.from_arrays(columns, ["pair", "lang", "phrase", "n"])
            gathered.clear()
            others.clear()

        for lang, own in _blocks(batches):
            ranks = word_ranks(own, words[lang], more_words)
            phrases = ranks
            for level in levels:
                phrases = rank_of(*longer(phrases, ranks), level)
            pairs, known = longer(phrases, ranks)
            gathered.append(pairs[known >= 0])
            others[lang].update(b" ".join(own[i : i + size]) for i in np.flatnonzero(known == UNRANKED))
            held += len(gathered[-1]) + len(others[lang])
            if held > GATHERED:
                yield from counted()
                held = 0
        yield from counted()

    counts = texts.mapInArrow(rows, "pair long, lang string, phrase string, n long")
    return counts.groupBy("pair", "lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, max_ranked: int = MAX_RANKED) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that occur ``min_count`` times or more, and all languages' words.

    The first table has ``lang``, ``phrase`` (words joined by a space), ``size`` in words and ``n``,
    the second ``lang`` and ``n``. A null language is ``und``, a null text empty. At most
    ``max_ranked`` phrases of each length go through the driver.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")
    texts = documents.select(lang, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(_word_rows, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counts = written(counts.where(F.col("phrase").isNull() | (F.col("n") >= min_count)), "frequent_words")
    totals = counts.where(F.col("phrase").isNull()).select("lang", "n")
    # Ranked words and phrases have their pair of ranks, which for a word means nothing.
    level = counts.where(F.col("phrase").isNotNull()).select("lang", "phrase", "n", F.lit(0).cast("long").alias("pair"))
    spark, found, levels = documents.sparkSession, [], []
    for size in range(1, LONGEST + 1):
        found.append(level.select("lang", "phrase", F.lit(size).alias("size"), "n"))
        if size == LONGEST:
            break
        # Only words go through the driver as texts, longer phrases as their pairs.
        own = ["lang", "phrase"] if size == 1 else ["pair"]
        top = level.where(F.col("pair").isNotNull()).orderBy(F.desc("n"), *own).limit(max_ranked).select(*own).toArrow()
        key = F.crc32(F.col("phrase").cast("binary")) if size == 1 else F.col("pair")
        more = bit_map(level.where("pair is not null").select(key.alias("key"))) if level.count() > len(top) else None
        ranks = np.arange(len(top))
        names = spark.createDataFrame(top.append_column("rank", pa.array(ranks)))
        if size == 1:
            ranked_words, more_words = top.combine_chunks(), more
        else:
            pairs = top["pair"].to_numpy()
            order = np.argsort(pairs)
            levels.append(Ranks(pairs[order], ranks[order], more))
            names = level.join(names, "pair")
        first = names.select(F.col("rank").alias("left"), F.col("lang").alias("own"), F.col("phrase").alias("start"))
        last = names.select(F.col("rank").alias("right"), F.col("phrase").alias("end")) if size == 1 else last
        counted = written(_count(texts, ranked_words, more_words, levels).where(F.col("n") >= min_count), "frequent_phrases")
        ranked = counted.where(F.col("pair").isNotNull())
        ranked = ranked.select("pair", "n", F.shiftright("pair", 32).alias("left"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("right"))
        ranked = ranked.join(first, "left").join(last, "right")
        ranked = ranked.select(F.col("own").alias("lang"), F.concat_ws(" ", "start", "end").alias("phrase"), "n", "pair")
        others = counted.where(F.col("pair").isNull()).select("lang", "phrase", "n", "pair")
        level = written(ranked.unionByName(others), "frequent_phrases")
    every = found[0]
    for own in found[1:]:
        every = every.unionByName(own)
    return every, totals


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(20,0)")


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``score``, and the counts ``l`` and ``r`` of the parts it rests on.

    A phrase is cut in two after each of its words. The score of a cut is the floor of two million
    times the phrase's count through the sum of its parts' counts; the lowest counts, the first of equals.
    """
    words = F.split("phrase", " ")
    cut = phrases.where("size > 1").select("lang", "phrase", "n", "size", words.alias("words"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cut = cut.select(
        "lang", "phrase", "n", "size", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("rest"),
    )
    parts = phrases.where(F.col("size") < LONGEST)
    first = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    both = cut.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
    score = F.expr("2000000BD * cast(n as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    lowest = both.groupBy("lang", "phrase", "size", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest"))
    return lowest.select("lang", "phrase", "size", "n", "lowest.l", "lowest.r", "lowest.score")


def without_fragments(candidates: DataFrame) -> DataFrame:
    """The candidates that don't mostly occur inside one longer candidate."""
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    around = candidates.where("size > 2").select("lang", "size", "n", F.split("phrase", " ").alias("words"))
    around = around.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    joined = candidates.join(around, ["lang", "phrase"], "left")
    inside = 100 * _exact("around") >= MOST_PERCENT * _exact("n")
    return joined.where(~F.coalesce(inside, F.lit(False))).drop("around")


def mine(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, max_ranked: int = MAX_RANKED) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the language. Of
    equal scores the more frequent phrase comes first, then the first by its bytes. A language
    without a frequent phrase has no rows.
    """
    phrases, totals = frequent_phrases(documents, min_count, max_ranked)
    best = without_fragments(written(scored(phrases), "phrase_scores"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumnRenamed("n", "a").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Find passages of benchmark items in documents, by a prefix-filtered set join.

An item is cut into windows of ten consecutive words (a shorter item is one window), and a
window into shingles of three words. A document that holds a window holds all of its shingles,
so it is enough to join on one of them, the one that occurs least often in the documents: the
window's prefix. The places found that way are bounded by the shingle's position in the window
and by the ends of the text, and then compared with the window word for word.

A bit map, set from the hashes of the items' shingles and sized by their number, picks the places
in the texts that can match at all, so only those are shuffled. All shingles of a window follow each
other in a text that holds it, so only runs of places that are in the map and at least as long as a
window count. A map of ``MAX_MAP_BITS`` bits that is half full, at about 12 million different
shingles, still rules out 98 of 100 places by chance; a fuller one lets more through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.text import lower_ascii, split_words, written

WINDOW = 10
SHINGLE = 3
# Bits of the map for each different shingle, and in all.
BITS_PER_SHINGLE = 8
MAX_MAP_BITS = 1 << 24
# Windows of full length are one kind; shorter items are of the kind of their shingles' length.
FULL = 0
# Everything that is no letter, no digit and plain ASCII.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _words(text: str) -> Column:
    return split_words(lower_ascii(F.col(text)), SEPARATORS)


def _shingles(size: int) -> str:
    """The hash of the words from each position on, ``size`` of them."""
    rest = "".join(f", get(_words, i + {k})" for k in range(1, size))
    return f"transform(_words, (w, i) -> xxhash64(w{rest}))"


def windows(items: DataFrame) -> DataFrame:
    """``item_id``, ``start``, ``words`` and ``kind`` of every window of the items."""
    cut = items.select("item_id", _words("text").alias("_words")).withColumn("_n", F.size("_words")).where("_n > 0")
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("_n") - WINDOW, F.lit(0)))).alias("start")
    each = cut.select("item_id", "_words", starts)
    words = F.slice("_words", F.col("start") + 1, F.lit(WINDOW))
    kind = F.when(F.size("words") == WINDOW, FULL).otherwise(F.least(F.lit(SHINGLE), F.size("words")))
    return each.select("item_id", "start", words.alias("words")).withColumn("kind", kind)


def _window_shingles(parts: DataFrame, kind: int) -> DataFrame:
    size = kind or SHINGLE
    hashes = F.expr(_shingles(size).replace("_words", "words"))
    within = F.posexplode(F.slice(hashes, F.lit(1), F.size("words") - size + 1)).alias("offset", "hash")
    return parts.where(F.col("kind") == kind).select("item_id", "start", "kind", "words", within)


def _bit_map(shingles: DataFrame) -> tuple[str, int]:
    """SQL for an array of longs in which the bits of all hashes are set, and its number of bits."""
    wanted = BITS_PER_SHINGLE * shingles.select(F.approx_count_distinct("hash")).first()[0]
    bits = min(MAX_MAP_BITS, max(1 << 10, 1 << wanted.bit_length()))
    place = F.col("hash").bitwiseAND(F.lit(bits - 1))
    each = shingles.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, int(hash & 63))").alias("bit"))
    cells = ["0"] * (bits // 64)
    for row in each.groupBy("at").agg(F.bit_or("bit").alias("bits")).collect():
        cells[row["at"]] = str(row["bits"])
    return f"cast(split('{','.join(cells)}', ',') as array<bigint>)", bits


def _with_places(texts: DataFrame, shingles: DataFrame, kind: int) -> DataFrame:
    """Adds ``_places<kind>``: where a window's shingles may be, with the words around them."""
    size = kind or SHINGLE
    run = WINDOW - SHINGLE if kind == FULL else 0
    before = WINDOW - size
    bit_map, bits = _bit_map(shingles)
    hashes, seen, starts = f"_hashes{kind}", f"_seen{kind}", f"_starts{kind}"
    is_set = f"shiftright(get({bit_map}, int(shiftright(h & {bits - 1}, 6))), int(h & 63)) & 1L"
    texts = texts.withColumn(hashes, F.expr(_shingles(size)))
    texts = texts.withColumn(seen, F.expr(f"array_compact(transform({hashes}, (h, i) -> if(({is_set}) = 1L, i, null)))"))
    # A run starts where the place found ``run`` later is that many words on. Each place of
    # overlapping runs is taken once.
    texts = texts.withColumn(starts, F.expr(f"filter({seen}, (i, k) -> get({seen}, k + {run}) = i + {run})"))
    within = f"transform({starts}, (i, k) -> sequence(i, least(i + {run}, coalesce(get({starts}, k + 1) - 1, i + {run}))))"
    places = (
        f"transform(flatten({within}), i -> named_struct("
        f"'kind', {kind}, 'at', i, 'hash', get({hashes}, i), 'before', least(i, {before}),"
        f" 'words', slice(_words, greatest(i - {before}, 0) + 1, least(i, {before}) + {WINDOW})))"
    )
    return texts.withColumn(f"_places{kind}", F.expr(places))


def find(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any window), ``n_items`` and the ``items`` found.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored. Null and empty texts have no words and hit nothing, and so do items
    without words. Items with equal text are all found; those without an id count as one, named by an
    empty string. The rows of a repeated ``doc_id`` are
    told apart by their text. The result also holds ``text_hash``.
    """
    parts = written(windows(items), "benchmark_windows")
    kinds = sorted(r["kind"] for r in parts.select("kind").distinct().collect())
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("_words"))
    shingles = None
    for kind in kinds:
        own = _window_shingles(parts, kind)
        texts = _with_places(texts, own, kind)
        shingles = own if shingles is None else shingles.unionByName(own)
    if shingles is None:
        none = texts.select("doc_id", "text_hash", F.size("_words").cast("long").alias("n_words"))
        return none.select(
            "*", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"),
            F.array().cast("array<string>").alias("items"),
        )
    found = F.concat(*[F.col(f"_places{kind}") for kind in kinds])
    counted = written(
        texts.select("doc_id", "text_hash", F.size("_words").cast("long").alias("n_words"), found.alias("places")),
        "benchmark_places",
    )
    places = counted.where(F.size("places") > 0).select("doc_id", "text_hash", F.inline("places"))

    # The prefix of a window is its rarest shingle; neighbouring windows often share it.
    seen = places.groupBy("kind", "hash").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)), "hash", "offset")
    prefixes = (
        shingles.join(seen, ["kind", "hash"], "left")
        .groupBy("item_id", "start", "kind", "words")
        .agg(F.min(rarity).alias("first"))
        .groupBy("kind", F.col("first.hash").alias("hash"), "item_id", (F.col("start") + F.col("first.offset")).alias("_"))
        .agg(F.collect_list(F.struct(F.col("first.offset").alias("offset"), F.col("words").alias("window"))).alias("near"))
        .drop("_")
    )
    matches = F.expr(
        "transform(filter(near, x -> x.offset <= before and"
        " slice(words, before - x.offset + 1, size(x.window)) = x.window),"
        " x -> named_struct('start', at - x.offset, 'stop', at - x.offset + size(x.window)))"
    )
    hits = (
        places.join(prefixes, ["kind", "hash"])
        .select("doc_id", "text_hash", "item_id", matches.alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
            F.array_sort(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit("")))).alias("items"),
        )
    )
    covered = F.expr(
        "aggregate(spans, named_struct('stop', 0, 'words', 0), (a, x) -> named_struct("
        "'stop', greatest(a.stop, x.stop), 'words', a.words + greatest(0, x.stop - greatest(a.stop, x.start))),"
        " a -> a.words)"
    )
    hits = hits.select("doc_id", "text_hash", covered.cast("long").alias("n_hit"), "items")
    rows, h = counted.alias("d"), hits.alias("h")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_hash") == F.col("h.text_hash"))
    none = F.array().cast("array<string>")
    return rows.join(h, same, "left").select(
        "d.doc_id",
        "d.text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", none).alias("items"),
    )


def remove(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no window of any item."""
    hit = find(documents, items).where("n_hit > 0").select("doc_id", "text_hash").alias("h")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64("d.text") == F.col("h.text_hash"))
    return documents.alias("d").join(hit, same, "left_anti")

"""Quality rules: repetition limits, and the distance of a text's histograms from its language.

Two histograms describe a text: its characters by class, and how often each of a language's most
common words makes up its words. Letters beyond ASCII are told apart by their script. Each language
has a reference, learned from the documents marked with it: its common words and the typical
histograms. A text is as far from a language as the Jensen-Shannon distances of both histograms to
its reference, and it is kept if one language is near enough. How near its words must be follows
from the language's own documents.
Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.text import BLANKS, split_words, written

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".,;:!?'\"()-"
# Unicode scripts that are classes of their own; letters of all others share one class.
SCRIPTS = ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Thai", "Han", "Hiragana", "Katakana", "Hangul")
CLASSES = ("small", "blank", "mark", "capital", "symbol", "digit", *SCRIPTS, "letter", "other")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CLASS_DISTANCE = 0.2
# This part of a language's own ordinary documents is within its limit for the distance of words.
WITHIN_LIMIT = 0.999
# With fewer words than this, the share of single words says little.
MIN_WORDS_FOR_SHARES = 100
# Common words of each language at most, and the part of its texts that each must make up.
COMMON_WORDS = 5
MIN_SHARE = 0.005


class Reference(NamedTuple):
    """What the documents of a language look like."""

    words: list[str]
    classes: list[float]
    # Of each of the words, and of all others together.
    shares: list[float]
    # The distance of words within which a text is near the language.
    limit: float = 1.0


def _by_language(values: dict[str, Column]) -> Column:
    """The value for the row's ``lang``, null for one that has none."""
    entries = [x for lang, value in values.items() for x in (F.lit(lang), value)]
    return F.try_element_at(F.create_map(*entries), F.col("lang"))


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _doubles(values: list[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in values]).cast("array<double>")


def common_words(documents: DataFrame) -> dict[str, list[str]]:
    """Per value of ``lang``, the words with a letter that make up most of its texts, most common first.

    A language without words that are common enough has none. Every text counts. A word's share of each text counts alike, however long the text is, and copies
    of a text count once.
    """
    marked = documents.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("_hash"))
    copies = marked.groupBy("lang", "_hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # Written, so that Spark knows how few they are and leaves the texts where they lie.
    both = marked.join(written(copies, "quality_copies"), ["lang", "_hash"], "left")
    cut = both.select("lang", F.coalesce("copies", F.lit(1)).alias("copies"), split_words(F.col("text")).alias("_words"))
    # Whole numbers, so that the sum doesn't depend on the order of rows.
    share = F.try_divide(F.lit(1 << 30), F.size("_words")).cast("long").alias("share")
    each = cut.select("lang", "copies", share, F.explode("_words").alias("word"))
    # Each copy adds the same, so the sum over texts with equally many copies divides evenly.
    summed = each.groupBy("lang", "word", "copies").agg(F.sum("share").alias("share"))
    shares = written(summed.groupBy("lang", "word").agg(F.sum(F.expr("share div copies")).alias("share")), "quality_words")
    enough = shares.groupBy("lang").agg((F.sum("share") * MIN_SHARE).alias("enough"))
    common = shares.where(F.col("word").rlike("\\p{L}")).join(enough, "lang").where("share >= enough")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "word"))
    first = common.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    found: dict[str, list[str]] = {r["lang"]: [] for r in marked.select("lang").distinct().collect()}
    for row in first.orderBy("lang", "rank").collect():
        found[row["lang"]].append(row["word"])
    return found


def _measured(documents: DataFrame, common: list[str], *keep: str) -> DataFrame:
    """The kept columns with the text, its words, those that are common, and its characters by class."""
    text = F.coalesce(F.col("text"), F.lit(""))
    step = documents.select(*keep, text.alias("_text"), split_words(text).alias("_words"))
    # Each class is taken out of what the ones before it left, so later ones read little.
    removed = {
        "small": F.regexp_replace("_text", "[a-z]+", ""),
        "blank": F.translate("_small", BLANKS, ""),
        "mark": F.translate("_blank", SENTENCE_MARKS, ""),
        "capital": F.regexp_replace("_mark", "[A-Z]+", ""),
        "symbol": F.translate("_capital", SYMBOLS, ""),
        "digit": F.regexp_replace("_symbol", "[0-9]+", ""),
    }
    before = "digit"
    for name in (*SCRIPTS, "letter"):
        pattern = "\\p{L}+" if name == "letter" else f"\\p{{Is{name}}}+"
        removed[name] = F.regexp_replace(f"_{before}", pattern, "")
        before = name
    for name, left in removed.items():
        step = step.withColumn(f"_{name}", left)
    left = [F.char_length(f"_{name}") for name in ("text", *removed)]
    classes = F.array(*[a - b for a, b in zip(left, left[1:], strict=False)], left[-1])
    return step.select(
        *keep,
        "_text",
        "_words",
        left[0].alias("_size"),
        F.size("_words").alias("_n"),
        classes.alias("_classes"),
        F.filter("_words", lambda w: w.isin(common)).alias("_common"),
    )


def _shares(words: Column) -> Column:
    """How often each of the words is in a text, and how many other words it has."""
    counts = F.transform(words, lambda w: F.size(F.filter("_common", lambda x: x == w)))
    # Inside the outer transform the counts have a name, so they are taken once.
    return F.transform(
        F.array(counts), lambda c: F.concat(c, F.array(F.col("_n") - F.aggregate(c, F.lit(0), lambda a, x: a + x)))
    )[0]


def _scaled(shares: list[float]) -> list[float]:
    return [x / (sum(shares) or 1.0) for x in shares]


def references(documents: DataFrame) -> dict[str, Reference]:
    """What each value of ``lang`` looks like, learned from the documents marked with it.

    Each share is the (approximate) median over the documents, so every document counts once,
    however long it is, and unusual ones do not shift it. Null languages and texts without words
    are left out. The result has one entry per language.
    """
    common = common_words(documents)
    if not common:
        return {}
    marked = _measured(documents.where(F.col("lang").isNotNull()), sorted({w for x in common.values() for w in x}), "lang")
    own = _by_language({lang: _strings(words) for lang, words in common.items()})
    marked = marked.withColumn("_own", own).select("lang", "_size", "_n", "_classes", _shares(F.col("_own")).alias("_shares"))
    marked = written(marked, "quality_histograms")
    classes = [F.try_divide(F.col("_classes")[i], "_size") for i in range(len(CLASSES))]
    shares = [F.try_divide(F.get("_shares", F.lit(i)), "_n") for i in range(COMMON_WORDS + 1)]
    typical = F.array(*[F.percentile_approx(x, 0.5, 1000) for x in classes + shares])
    rows = marked.groupBy("lang").agg(typical.alias("typical")).where("typical[0] is not null").collect()
    known = {}
    for lang, values in rows:
        words = common[lang]
        shares = [x or 0.0 for x in values[len(CLASSES) :][: len(words) + 1]]
        known[lang] = Reference(words, _scaled(values[: len(CLASSES)]), _scaled(shares))
    limits = _word_limits(marked, known)
    return {lang: x._replace(limit=limits.get(lang, x.limit)) for lang, x in known.items()}


def _word_limits(marked: DataFrame, known: dict[str, Reference]) -> dict[str, float]:
    """Per language, the distance of words that nearly all of its ordinary documents are within.

    Documents with unusual characters do not count, nor do those at least as far away as a text
    without any common word, such as lists of words and texts marked with a wrong language. So the
    limit stays below that distance, however many of them there are. If a language has no common
    word, all with usual characters count. One without any such document has no limit.
    """
    if not known:
        return {}
    own = _by_language({k: F.struct(_doubles(x.classes).alias("classes"), _doubles(x.shares).alias("shares")) for k, x in known.items()})
    judged = marked.where(F.col("_n") >= MIN_WORDS_FOR_SHARES).withColumn("_own", own).where("_own is not null")
    none = F.transform("_own.shares", lambda x, i: (i == F.size("_own.shares") - 1).cast("int"))
    judged = judged.select(
        "lang",
        jensen_shannon(F.col("_classes"), F.col("_size"), F.col("_own.classes")).alias("by_class"),
        jensen_shannon(F.col("_shares"), F.col("_n"), F.col("_own.shares")).alias("distance"),
        jensen_shannon(none, F.lit(1), F.col("_own.shares")).alias("without"),
    )
    ordinary = (F.col("by_class") <= MAX_CLASS_DISTANCE) & ((F.col("distance") < F.col("without")) | (F.col("without") == 0))
    limit = F.percentile_approx("distance", WITHIN_LIMIT, 10000).alias("limit")
    return {r["lang"]: r["limit"] for r in judged.where(ordinary).groupBy("lang").agg(limit).collect()}


def jensen_shannon(counts: Column, total: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance (0 to 1) between a histogram of counts and a distribution."""

    total = F.greatest(total, F.lit(1))

    def part(x: Column, other: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + other))).otherwise(0.0)

    def both(c: Column, q: Column) -> Column:
        # Most scripts are in neither.
        return F.when((c == 0) & (q == 0), 0.0).otherwise(part(c / total, q) + part(q, c / total))

    parts = F.zip_with(counts, reference, both)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2))


def _marked_windows(measured: DataFrame) -> DataFrame:
    """Adds ``_windows``: each three-word window as one long, sorted, and ``_low``: its low bits.

    The low bits hold the window's position (as many bits as the text needs), the others its
    hash, so equal windows are neighbours in order of position.
    """
    low = F.expr("shiftleft(1L, length(bin(_n))) - 1L")
    window = F.expr(
        "sort_array(transform(slice(_words, 1, greatest(_n - 2, 0)), (w, i) ->"
        " (xxhash64(w, get(_words, i + 1), get(_words, i + 2)) & ~_low) | i))"
    )
    return measured.withColumn("_low", low).withColumn("_windows", window)


# Starts of the windows that equal a neighbour, in order of position.
REPEATED_STARTS = (
    "sort_array(transform(filter(_windows, (x, i) -> coalesce((x ^ get(_windows, i - 1)) <= _low"
    " and (x ^ get(_windows, i - 1)) >= 0, false) or coalesce((x ^ get(_windows, i + 1)) <= _low"
    " and (x ^ get(_windows, i + 1)) >= 0, false)), x -> x & _low))"
)
# The positions that windows of three words cover, each counted once.
COVERED = (
    "aggregate(transform(_starts, (x, i) -> least(3L, coalesce(get(_starts, i + 1) - x, 3L))), 0L, (a, x) -> a + x)"
)


def _nearest(known: dict[str, Reference]) -> Column:
    """Whether a text is ``far`` from all languages, and both distances to the nearest one."""
    languages = [
        F.struct(
            _strings(x.words).alias("words"),
            _doubles(x.classes).alias("classes"),
            _doubles(x.shares).alias("shares"),
            F.lit(float(x.limit)).alias("limit"),
        )
        for x in known.values()
    ]
    distances = F.transform(
        F.array(*languages),
        lambda x: F.struct(
            jensen_shannon(F.col("_classes"), F.col("_size"), x["classes"]).alias("by_class"),
            jensen_shannon(_shares(x["words"]), F.col("_n"), x["shares"]).alias("by_word"),
            x["limit"].alias("limit"),
        ),
    )

    def judged(x: Column) -> Column:
        unusual = (F.col("_n") >= MIN_WORDS_FOR_SHARES) & (x["by_word"] > x["limit"])
        far = (x["by_class"] > MAX_CLASS_DISTANCE) | unusual
        return F.struct(far.alias("far"), x["by_class"].alias("class_distance"), x["by_word"].alias("word_distance"))

    return F.array_min(F.transform(distances, judged))


def judge(documents: DataFrame, known: dict[str, Reference], *keep: str) -> DataFrame:
    """The kept columns of each document with its counts and the verdict ``kept``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words`` (words in three-word windows found
    twice or more), ``base_failed`` (fewer than 50 words, or over half of them repeated),
    ``class_distance`` and ``word_distance`` (to the nearest language, one that is near enough by
    both if there is any) and ``kept``. A null or empty text has no words and fails. Short texts are not judged by their words' shares. If no
    language is known, the basic rules decide alone.
    """
    common = sorted({w for x in known.values() for w in x.words})
    counted = _marked_windows(_measured(documents, common, *keep)).withColumn("_starts", F.expr(REPEATED_STARTS))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    near = _nearest(known) if known else F.lit(None)
    counts = counted.select(
        *keep,
        F.col("_n").cast("long").alias("n_words"),
        (F.col("_size") - F.col("_classes")[1]).cast("long").alias("word_chars"),
        F.col("_classes")[4].cast("long").alias("n_symbols"),
        lines.alias("_lines"),
        F.expr(COVERED).alias("n_repeat_words"),
        near.alias("_near"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    classes = F.col("_near")["class_distance"] if known else F.lit(0.0)
    shares = F.col("_near")["word_distance"] if known else F.lit(0.0)
    usual = ~F.col("_near")["far"] if known else F.lit(True)
    return counts.select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & usual).alias("kept"),
        classes.alias("class_distance"),
        shares.alias("word_distance"),
    )


def keep(documents: DataFrame, known: dict[str, Reference]) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    # A filter on numbered rows stays above the projections; pushed below them, it would evaluate
    # their expressions anew inside each other.
    judged = judge(documents.select("text", row), known, "_row").select(
        "_row", "kept", F.monotonically_increasing_id().alias("_number")
    )
    return judged.where(F.col("kept") & (F.col("_number") >= 0)).select("_row.*")

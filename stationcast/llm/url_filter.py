"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

The trees are trained on labelled URLs. Where no list of judged URLs exists, hosts that name a
typical spam subject serve as examples to block (``label_by_host``); the trees see no words, only
the shape of a URL, and so carry over to hosts that the list doesn't name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.text import lower_ascii

# Host suffix and start of the path, with what they decide.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Subjects that spam hosts carry in their names.
SPAM_SUBJECTS = ("pills", "casino", "bets", "spam", "ads", "adult", "porn", "viagra", "lottery", "payday")
FEATURES = (
    "length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "labels", "suffix_blocked",
)
# Labelled URLs that the trees are trained on, chosen by hash.
MAX_EXAMPLES = 20_000
PRIOR = 20.0


def with_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path``; both are empty without ``://``."""
    after = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    return urls.withColumn("host", lower_ascii(F.regexp_extract(url, after, 1))).withColumn(
        "path", F.regexp_extract(url, after, 2)
    )


def rule_for(host: Column, path: Column, rules: Mapping[str, str] = RULES) -> Column:
    """The longest rule that fits the host or a domain above it and the start of the path, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def label_by_host(urls: DataFrame) -> DataFrame:
    """The distinct URLs with ``label`` 1 if a part of the host names a spam subject, else 0."""
    parts = with_parts(urls.select("url").where("url is not null").distinct())
    words = F.split("host", "[.-]")
    return parts.select("url", F.arrays_overlap(words, F.array(*map(F.lit, SPAM_SUBJECTS))).cast("double").alias("label"))


def _entropy(c: Column) -> Column:
    """Bits a character, by how often each character occurs."""
    n = F.greatest(F.char_length(c), F.lit(1))
    shares = F.transform(
        F.array_distinct(F.split(c, "")), lambda x: (F.char_length(c) - F.char_length(F.replace(c, x, F.lit("")))) / n
    )
    return F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def _features(urls: DataFrame, suffixes: Mapping[str, float], otherwise: float) -> DataFrame:
    url, host, path = F.coalesce(F.col("url"), F.lit("")), F.col("host"), F.col("path")
    blocked = F.lit(otherwise)
    for suffix, share in suffixes.items():
        blocked = F.when(F.substring_index(host, ".", -1) == suffix, F.lit(share)).otherwise(blocked)
    digits = F.char_length(url) - F.char_length(F.translate(url, "0123456789", ""))
    values = [
        F.char_length(url),
        F.char_length(host),
        F.size(F.array_remove(F.split(path, "/"), "")),
        digits / F.greatest(F.char_length(url), F.lit(1)),
        _entropy(host),
        F.size(F.split(url, "[?&]")) - 1,
        F.size(F.split(host, "-")) - 1,
        F.size(F.split(host, "\\.")),
        blocked,
    ]
    return urls.select("*", *[v.cast("double").alias(f"_{n}") for n, v in zip(FEATURES, values, strict=True)])


def judge(urls: DataFrame, labelled: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Per row of ``page_id`` and ``url``: ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    ``labelled`` has ``url`` and ``label`` (1: block); at most ``MAX_EXAMPLES`` of them train the
    trees. Without examples of both labels, everything that no rule blocks is allowed.
    """
    parts = with_parts(urls.select("page_id", "url"))
    parts = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    examples = with_parts(labelled.orderBy(F.xxhash64("url"), "url").limit(MAX_EXAMPLES)).persist()
    by_suffix = examples.groupBy(F.substring_index("host", ".", -1).alias("suffix"))
    seen = by_suffix.agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).orderBy(F.desc("n"), "suffix")
    seen = seen.limit(200).collect()
    n, blocked = sum(r["n"] for r in seen), sum(r["blocked"] for r in seen)
    decided = F.when(F.col("rule").isNull(), None)
    for rule, verdict in rules.items():
        decided = decided.when(F.col("rule") == rule, verdict)
    columns = ["page_id", "host", "path", "rule"]
    if not 0 < blocked < n:
        return parts.select(*columns, F.coalesce(decided, F.lit("allow")).alias("verdict"))
    share = blocked / n
    suffixes = {r["suffix"]: (r["blocked"] + PRIOR * share) / (r["n"] + PRIOR) for r in seen}
    together = VectorAssembler(inputCols=[f"_{x}" for x in FEATURES], outputCol="_vector")
    weight = F.when(F.col("label") > 0, 0.5 / share).otherwise(0.5 / (1 - share))
    training = together.transform(_features(examples, suffixes, share)).select("label", weight.alias("weight"), "_vector")
    trees = GBTClassifier(
        featuresCol="_vector", labelCol="label", weightCol="weight", predictionCol="_blocked", maxIter=10, maxDepth=3, seed=1
    ).fit(training)
    examples.unpersist()
    scored = trees.transform(together.transform(_features(parts, suffixes, share)))
    own = F.when(F.col("_blocked") > 0, "block").otherwise("allow")
    return scored.select(*columns, F.coalesce(decided, own).alias("verdict"))

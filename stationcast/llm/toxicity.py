"""Toxicity by nearest labelled examples: exact TF-IDF cosine over a block-max inverted index.

Terms are words and the first letters of words (invented slurs share a stem). Those that toxic
examples use far more often than chance form the vocabulary. The examples' postings lie in blocks,
and each block knows the highest weight of every term, which bounds the cosine of all of its
examples; blocks that can't reach the nearest ones found so far are skipped, so the result is the
same as a comparison with every example. The neighbours vote with their cosine, next to a prior
vote for the rate among examples without any term; the nearest of them are given as evidence.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.text import hashed_sample, written

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labelled documents that serve as examples, at most about this many.
MAX_EXAMPLES = 12_000
# A term must occur in this many examples, and in toxic ones this many deviations above chance.
MIN_EXAMPLES = 5
MIN_DEVIATIONS = 6.0
STEMS = (3, 4, 5)
NEIGHBOURS = 15
# So many of a text's nearest examples are named.
EVIDENCE = 3
PRIOR = 1.0
BLOCK = 64
READ_TOGETHER = 8
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>/\\-_=+~`^@"
MAX_KNOWN = 1 << 19


def terms_of(word: str) -> list[str]:
    """The word without its punctuation, and its stems, marked by a final ``-``."""
    word = word.strip(PUNCTUATION)
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)] if word else []


class _Known(dict):
    """Remembers which terms of the vocabulary a word has."""

    def __init__(self, vocabulary: dict[str, int]) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.starts = {t[: STEMS[0]].rstrip(PUNCTUATION) for t in vocabulary}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= MAX_KNOWN:
            self.clear()
        found: tuple[int, ...] = ()
        if word.lstrip(PUNCTUATION)[: STEMS[0]].rstrip(PUNCTUATION) in self.starts:
            found = tuple(self.vocabulary[t] for t in terms_of(word) if t in self.vocabulary)
        self[word] = found
        return found


def vector(text: str | None, known: _Known, idf: Sequence[float]) -> tuple[tuple[int, float], ...]:
    """The text's terms with their TF-IDF weights, of unit length together."""
    counts: Counter[int] = Counter()
    for word, n in Counter((text or "").lower().split()).items():
        for term in known[word]:
            counts[term] += n
    weights = [(t, (1 + np.log(n)) * idf[t]) for t, n in sorted(counts.items())]
    norm = float(np.sqrt(sum(w * w for _, w in weights))) or 1.0
    return tuple((t, float(w) / norm) for t, w in weights)


class BlockIndex:
    """Finds the nearest examples exactly; ``seen`` counts the blocks that had to be read."""

    def __init__(self, vectors: Sequence[tuple[tuple[int, float], ...]], terms: int) -> None:
        blocks = max(1, -(-len(vectors) // BLOCK))
        # Most terms occur in few blocks. By term and block, the row of `postings` that holds the
        # weight in each of the block's examples (row 0 if there is none), and the highest of them.
        self.rows = np.zeros((terms, blocks), np.int32)
        held = sorted({(term, i // BLOCK) for i, own in enumerate(vectors) for term, _ in own})
        for row, at in enumerate(held, 1):
            self.rows[at] = row
        self.postings = np.zeros((len(held) + 1, BLOCK), np.float32)
        for i, own in enumerate(vectors):
            for term, weight in own:
                self.postings[self.rows[term, i // BLOCK], i % BLOCK] = weight
        self.highest = self.postings.max(axis=1)[self.rows]
        self.seen = 0

    def nearest(self, query: tuple[tuple[int, float], ...], k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """Up to k (cosine, example), nearest first, the earlier one of equals; only cosines above 0."""
        if not query:
            return []
        terms, weights = [t for t, _ in query], np.array([w for _, w in query], np.float32)
        bounds = weights @ self.highest[terms]
        order = np.argsort(-bounds, kind="stable")
        best = np.empty((0, 2))
        for at in range(0, len(order), READ_TOGETHER):
            blocks = order[at : at + READ_TOGETHER]
            blocks = blocks[bounds[blocks] > (best[-1, 0] - 1e-5 if len(best) == k else 0)]
            if not len(blocks):
                break
            self.seen += len(blocks)
            cosines = np.tensordot(weights, self.postings[self.rows[np.ix_(terms, blocks)]], 1).round(5)
            found = np.stack([cosines, blocks[:, None] * BLOCK + np.arange(BLOCK)], axis=-1).reshape(-1, 2)
            best = np.concatenate([best, found[found[:, 0] > 0]])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))[:k]]
        return [(float(c), int(i)) for c, i in best]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, in how many examples, and how many toxic ones, each term occurs."""
    for batch in batches:
        every, toxic = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = {t for word in set((text or "").lower().split()) for t in terms_of(word)}
            every.update(own)
            if label:
                toxic.update(own)
        counts = [pa.array(every, pa.string()), pa.array(every.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*counts, pa.array([toxic[t] for t in every], pa.int64())], ["term", "n", "toxic"])


class Model:
    """The vocabulary, its weights and the indexed examples."""

    def __init__(self, idf: dict[str, float], examples: Sequence[tuple[str, int, int | None]]) -> None:
        self.vocabulary = {t: i for i, t in enumerate(idf)}
        self.idf = list(idf.values())
        known = _Known(self.vocabulary)
        vectors = [vector(text, known, self.idf) for text, _, _ in examples]
        plain = [label for v, (_, label, _) in zip(vectors, examples, strict=True) if not v]
        self.prior = (sum(plain) + 0.5) / (len(plain) + 10)
        indexed = [(v, label, name) for v, (_, label, name) in zip(vectors, examples, strict=True) if v]
        self.labels = [label for _, label, _ in indexed]
        self.names = [name for _, _, name in indexed]
        self.index = BlockIndex([v for v, _, _ in indexed], max(1, len(self.idf)))

    def score(self, query: tuple[tuple[int, float], ...]) -> tuple[float, float, list[int | None]]:
        """The share of toxic votes, the cosine of the nearest example, and the nearest ones' ids."""
        near = self.index.nearest(query)
        votes = sum(c for c, _ in near) + PRIOR
        toxic = sum(c * self.labels[i] for c, i in near) + PRIOR * self.prior
        return toxic / votes, near[0][0] if near else 0.0, [self.names[i] for _, i in near[:EVIDENCE]]


def learn(labelled: DataFrame) -> Model:
    """Choose the vocabulary from ``text`` and ``toxic`` (0 or 1) and index the examples.

    At most about ``MAX_EXAMPLES`` rows, chosen by a hash of ``doc_id``, serve as examples. Only
    the words of the vocabulary go through the driver, not the texts.
    """
    rows = hashed_sample(labelled.where(F.col("toxic").isNotNull()), "doc_id", MAX_EXAMPLES)
    rows = written(rows.select("doc_id", "text", "toxic"), "toxicity_examples")
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n, rate = total["n"], total["toxic"] / max(1, total["n"])
    counts = rows.select("text", "toxic").mapInArrow(_counted, "term string, n long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    above = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
    chosen = counts.where(F.col("n") >= MIN_EXAMPLES).withColumn("above", above).where(F.col("above") >= MIN_DEVIATIONS)
    chosen = chosen.orderBy(F.desc("above"), "term").collect()
    idf = {r["term"]: float(np.log((1 + n) / (1 + r["n"])) + 1) for r in chosen}
    vocabulary = {t: i for i, t in enumerate(idf)}

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(vocabulary)
        for batch in batches:
            texts = [" ".join(w for w in (x or "").lower().split() if known[w]) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), batch.column(2)], ["doc_id", "text", "toxic"])

    short = rows.mapInArrow(reduced, rows.schema).orderBy("doc_id", "text").collect()
    return Model(idf, [(r["text"], r["toxic"], r["doc_id"]) for r in short])


def judge(documents: DataFrame, model: Model) -> DataFrame:
    """Per document: ``score`` (0 to 1, higher: more likely toxic), ``nearest``, the best cosine, and ``evidence``.

    The evidence is the ids of the nearest examples, nearest first. A text without any term of the vocabulary, a null or an empty one gets the prior.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = _Known(model.vocabulary), {}
        for batch in batches:
            found = []
            for text in batch.column(1):
                query = vector(text.as_py(), known, model.idf)
                if query not in scores:
                    if len(scores) >= MAX_KNOWN // 8:
                        scores.clear()
                    scores[query] = model.score(query)
                found.append(scores[query])
            kinds = (pa.float64(), pa.float64(), pa.list_(pa.int64()))
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "score", "nearest", "evidence"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, score double, nearest double, evidence array<long>")

"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one vector,
the product of their vectors, each shifted by its place; a text is the sum of its trigrams'
vectors, and a language the sum of its texts. A text has the language whose vector forms the
smallest angle with its own. Runs of anything but letters count as one space.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.text import hashed_sample

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIMENSIONS = 1024
# Marked documents that the languages are learned from, at most about this many.
MAX_EXAMPLES = 20_000
UNKNOWN = "und"
# Small letters a-z have a symbol each; other letters share the remaining ones by code point.
SYMBOLS = 64
BLOCK = 64


def _symbols() -> np.ndarray:
    """The symbol of every code point, 0 for what is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(0x30000):
        letter = chr(point)
        if letter.isalpha():
            small = ord(letter.lower()[0])
            table[point] = small - 96 if 97 <= small <= 122 else 27 + small % (SYMBOLS - 27)
    return table


class _Encoder:
    """Turns texts into vectors of unit length; a text without letters has only zeros."""

    def __init__(self) -> None:
        self.symbols = _symbols()
        letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        self.shifted = [np.roll(letters, 2 - place, axis=1) for place in range(3)]

    def trigrams(self, text: str | None) -> np.ndarray:
        points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
        s = self.symbols[points].astype(np.int64)
        if not s.any():
            return np.empty(0, np.int64)
        s = np.concatenate([[0], s, [0]])
        s = s[np.concatenate([[True], (s[1:] > 0) | (s[:-1] > 0)])]
        return (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        found = [np.unique(self.trigrams(x), return_counts=True) for x in texts]
        known, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        counts = np.zeros((len(texts), len(known)), np.float32)
        row = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
        counts[row, place] = np.concatenate([f[1] for f in found])
        a, b, c = (table[known // SYMBOLS**k % SYMBOLS] for table, k in zip(self.shifted, (2, 1, 0), strict=True))
        sums = counts @ (a * b * c).astype(np.float32)
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, sums = _Encoder(), {}
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            for lang, vector in zip(part.column(0).to_pylist(), encoder.vectors(part.column(1).to_pylist()), strict=True):
                sums[lang] = sums.get(lang, 0.0) + vector.astype(np.float64)
    values = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), values], ["lang", "vector"])


def profiles(marked: DataFrame) -> dict[str, np.ndarray]:
    """The unit vector of each value of ``lang``, learned from ``text``.

    At most about ``MAX_EXAMPLES`` rows are read, chosen by a hash of ``doc_id``; each weighs the
    same. Rows without a language are ignored.
    """
    rows = hashed_sample(marked.where(F.col("lang").isNotNull()), "doc_id", MAX_EXAMPLES).select("lang", "text")
    parts = rows.mapInArrow(_profile_rows, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
    found: dict[str, np.ndarray] = {}
    for row in sums.collect():
        found.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["i"]] = row["x"]
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if np.any(v)}


def predict(documents: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """Per document: ``lang_pred`` and ``score``, the cosine with that language (0 to 1).

    A text that is null or has no letters is ``und`` with score 0, and so is every text if no
    language is known. Of equally near languages the first by name wins.
    """
    names = list(known)
    matrix = np.array([known[x] for x in names], np.float32).reshape(-1, DIMENSIONS).T

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder()
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = encoder.vectors(part.column(1).to_pylist())
                full = vectors.any(axis=1) & bool(names)
                cosines = vectors @ matrix if names else np.zeros((len(vectors), 1))
                best = cosines.argmax(axis=1)
                langs = [names[i] if ok else UNKNOWN for i, ok in zip(best, full, strict=True)]
                score = np.where(full, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, lang_pred string, score double")

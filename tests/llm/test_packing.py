"""Packing: whole token sequences come back, and the reduction never costs a sequence."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from stationcast.llm import packing

SCHEMA = "doc_id long, text string, length long, part string"


def _fewest(counts, capacity):
    """The fewest sequences for these pieces, by trying all ways."""
    items = sorted(Counter(counts).elements(), reverse=True)
    best = len(items)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= items[i]:
                rest = list(rooms)
                rest[rest.index(room)] -= items[i]
                go(i + 1, rest)
        go(i + 1, [*rooms, capacity - items[i]])

    go(0, [])
    return best


def test_reduction_keeps_the_fewest_sequences():
    rng = random.Random(5)
    for _ in range(400):
        capacity = rng.choice([10, 13, 20, 30])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(1, 9)))
        fixed, left = packing.reduce(counts, capacity)
        assert sum(times for _, times in fixed) + _fewest(left, capacity) == _fewest(counts, capacity)
        packed = Counter()
        for contents, times in packing.plan(counts, capacity):
            assert sum(length * n for length, n in contents) <= capacity
            packed.update({length: n * times for length, n in contents})
        assert packed == counts


def test_large_counts_fill_their_sequences():
    counts = {length: 10**9 // length for length in range(1, 1025)}
    total = sum(length * n for length, n in counts.items())
    assert sum(times for _, times in packing.plan(counts)) <= total // 1024 + 2


def test_sequences_hold_every_document_once(spark):
    # Invented texts: copies, an empty one, a null, a repeated row, control strings and a long text.
    texts = ["One two three.", "One two three.", "", None, "<|endoftext|> as text", "naïve 日本 \U0001f600​", "word 7 " * 900]
    rows = [(i, x, 9, "x") for i, x in enumerate(texts)] + [(0, texts[0], 9, "x"), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    packed = packing.pack(docs, packing.read_ranks(), capacity=64)
    own = packed.collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = Counter((i, *tokenizer.encode(x or "", add_special_tokens=False).ids, 2) for i, x, _, _ in rows)
    documents, seen = {}, Counter()
    for row in sorted(own, key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["piece"])):
        assert row["length"] == len(row["ids"]) and (row["length"] == 64 or row["piece"] == 0)
        if row["doc_id"] != 0:
            documents.setdefault(row["doc_id"], []).extend(row["ids"])
        else:
            seen[(0, *row["ids"])] += 1
    seen.update((i, *ids) for i, ids in documents.items())
    assert seen == expected
    # Offsets leave no gaps, and the sequences are what the pieces say.
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    at = Counter()
    for row in sorted(own, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == at[row["sequence_id"]]
        at[row["sequence_id"]] += row["length"]
        assert whole[row["sequence_id"]][row["offset"] : at[row["sequence_id"]]] == row["ids"]
    assert max(at.values()) <= 64


def test_no_documents_give_no_pieces(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), packing.read_ranks()).count() == 0


@pytest.mark.parametrize("tokens, starts", [(1, [0, 1]), (1024, [0, 1024]), (1025, [0, 1, 1025]), (2048, [0, 1024, 2048])])
def test_only_the_first_piece_is_short(tokens, starts):
    assert packing.cuts(tokens) == starts

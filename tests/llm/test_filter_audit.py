"""The audit of filters against applying all of them in every order, one by one."""

import random
import re
from itertools import permutations

import numpy as np

from stationcast.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, failed int, part string"
LABELS = "doc_id long, quality int, toxic int"


def _plain(rows, labels):
    """Rows of the audit, by filtering lists."""
    quality, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    first, judged = {}, []
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in first and (doc_id is None or doc_id > first[text]),
        }
        judged.append((lang or "", doc_id, {k for k, fail in fails.items() if fail}))
    found, removed_by = {}, {}
    for part in {x[0] for x in judged}:
        own = [x for x in judged if x[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [x for x in left if name in x[2]]
                left = [x for x in left if name not in x[2]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(removed)
                found[part, "".join(order), step] = (
                    len(left),
                    len(removed),
                    sum(name in x[2] for x in own) - len(removed),
                    sum(x[2] == {name} for x in own),
                    sum(x[1] in quality for x in removed),
                    sum(x[1] in toxic for x in removed),
                )
    return {(*key, *values, removed_by[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(3)
    # Invented texts that fail all kinds of filters, with copies, nulls and a repeated row.
    kinds = ["plain", "Loud WORDS", "cost $5", "é ü ß", "\x0b\x0ctab\t"]
    texts = [" ".join(f"{rng.choice(kinds)}{rng.randrange(400)}" for _ in range(rng.choice([3, 60, 130]))) for _ in range(40)]
    texts += [None, "", " \n", "A", "a b " * 5000]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), 7, "x") for i in range(200)]
    rows += [rows[0], (None, texts[0], "en", None, None), (None, "only without an id", "en", None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 220, 2)]
    found = filter_audit.audit(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r) for r in found} == _plain(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_bit_counts():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, np.uint64).astype(np.uint32)
    for n in (0, 1, 2, 3, 4, 1001):
        expected = [sum(int(w) >> k & 1 for w in words[:n]) for k in range(32)]
        assert filter_audit.bit_counts(words[:n]).tolist() == expected


def test_no_documents_give_no_rows(spark):
    assert filter_audit.audit(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)).count() == 0

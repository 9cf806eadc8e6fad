"""Odd pages, input columns named like the operators' own, and workers without the package."""

import os
import subprocess
import sys
import time
from pathlib import Path

import pytest

from stationcast.llm import chat_format, decontamination, main_text, mixing, near_duplicates, sharding, toxicity

SAID = "The committee met on Tuesday to discuss the budget and heard from its members. " * 2


def _blocks(html):
    return [x[:5] for x in main_text.main_text(html).split("\n\n")]


# Made-up pages.
@pytest.mark.parametrize(
    "html, blocks",
    [
        (f"<body><![foo[<p>{SAID}</p>", ["The c"]),
        (f"<body><p>{SAID}</p><p>{SAID}</p><![", ["The c", "The c"]),
        (f"<body><p>{SAID}</p><![if IE]><p>{SAID}</p><![endif]></body>", ["The c", "The c"]),
        (f"<body><div class='no-sidebar'><h1>Title</h1><p>{SAID}</p></div></body>", ["Title", "The c"]),
        (f"<body><div class='sidebar'><p>{SAID}</p></div><p>Short</p></body>", ["The c", "Short"]),
        (f"<body><article><p>{SAID}</p><div class='widget-text'><p>{SAID}</p></div></article></body>", ["The c", "The c"]),
        (f"<article><header class='entry-header'><h1>Title</h1></header><p>{SAID}</p></article>", ["Title", "The c"]),
        (f"<article><h1>Title</h1><p>Short.</p><div class='ad'>{SAID}</div></article>", ["Title", "Short"]),
        (f"<div><h1>Title</h1><p>{SAID}</p><div id='post-comments'>{SAID * 9}</div></div>", ["Title", "The c"]),
    ],
)
def test_main_text_of_odd_pages(html, blocks):
    assert _blocks(html) == blocks


@pytest.mark.parametrize("tag", ["div", "p", "b", "a href=x"])
def test_time_grows_with_unclosed_tags_not_their_square(tag):
    def seconds(n):
        start = time.process_time()
        main_text.main_text(f"<{tag}>word </i>" * n)
        return time.process_time() - start

    assert seconds(40_000) < 40 * max(seconds(4_000), 0.02)


def test_stages_keep_columns_named_like_their_own(spark):
    schema = "doc_id long, text string, source string, _copy int, copy int, _text_hash int, text_hash int, _region int"
    schema += ", region int, _rack int, rack int, row int, key int, d int"
    rows = [(i, f"{'word ' * 20}{i // 2}", "a", *range(11)) for i in range(12)]
    documents = spark.createDataFrame(rows, schema)
    for found in (mixing.take(documents), near_duplicates.remove(documents), sharding.with_shard(documents, 16).drop("shard")):
        assert found.columns == documents.columns
        assert {tuple(r) for r in found.collect()} <= set(rows) and found.count() > 0


def test_items_without_an_id_are_counted(spark):
    items = spark.createDataFrame([(None, "one two"), (7, "two three")], "item_id long, text string")
    found = decontamination.find(spark.createDataFrame([(1, "One two, three")], "doc_id long, text string"), items).first()
    assert (found["n_hit"], found["n_items"], found["items"]) == (3, 2, ["", "7"])


def test_masked_words_count_as_terms(spark):
    # A made-up insult with its letters masked.
    rows = [(i, f"plain words number {i}" + (" g**b" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tested = spark.createDataFrame([(1, "you g**b!"), (2, "you")], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in toxicity.judge(tested, model).collect()}
    assert found[1] > 0.8 and found[2] < 0.1


def test_roles_of_any_length(spark):
    role = "r:\\" * 300 + "r" * 30_000
    log = spark.createDataFrame([(1, 1, 1, "delta", role, "text")], "conv_id long, message long, seq long, kind string, role string, text string")
    found = chat_format.read_back(chat_format.render(chat_format.fold(log))).first()
    assert [tuple(t) for t in found["turns"]] == [(role, "text")]


def test_tasks_run_on_workers_that_cannot_import_the_package(tmp_path):
    script = f"""
import sys, os
sys.path.insert(0, {str(Path(main_text.__file__).parents[2])!r})
from pyspark.sql import SparkSession
from stationcast.llm import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", {str(tmp_path / "shared")!r}).getOrCreate())

def imports(batches):
    for batch in batches:
        try:
            import stationcast
            raise RuntimeError("the package can be imported")
        except ModuleNotFoundError:
            yield batch

spark.range(1).mapInArrow(imports, "id long").collect()
for job in (jobs.page_texts, jobs.document_languages, jobs.toxicity_scores, jobs.source_mix, jobs.near_duplicate_groups,
            jobs.packed_documents, jobs.filter_interactions, jobs.phrase_collocations):
    assert job(spark, {os.environ["TEST_DATA_DIR"] + "/sf0.001"!r}).count() > 0, job.__name__
print("all ran")
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" and not k.startswith("PYSPARK_")}
    run = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert run.stdout.endswith("all ran\n"), run.stderr[-3000:]

"""The corpus jobs: each applies one operator to its whole table in a data folder.

Where a job learns from the table that it judges, a part of the documents, chosen by the CRC-32 of
their ids, is held out to measure it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.config import table_path
from stationcast.llm import (
    collocations,
    decontamination,
    filter_audit,
    language_id,
    main_text,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    sharding,
    toxicity,
    url_filter,
)

SHARDS = 16
TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    documents = _table(spark, data_dir, "documents")
    known = language_id.profiles(documents.where(~_held_out(5, 0)))
    found = language_id.predict(documents, known)
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document are passages of benchmark items."""
    found = decontamination.find(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to fetch every page's URL, by the rules or else the trees."""
    pages = _table(spark, data_dir, "pages")
    return url_filter.judge(pages, url_filter.label_by_host(pages))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from labelled ones that aren't held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~_held_out(4, 2)).select("doc_id", "toxic")
    known = toxicity.hashed_sample(labels.where(F.col("toxic").isNotNull()), "doc_id", toxicity.MAX_EXAMPLES)
    found = toxicity.judge(documents, toxicity.learn(documents.join(known, "doc_id")))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "score", predicted.alias("predicted"), "nearest", "evidence")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, decided by its id and the number of shards."""
    placed = sharding.assign(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.group(_table(spark, data_dir, "documents")).drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and the verdict of the quality rules for every document."""
    documents = _table(spark, data_dir, "documents")
    return quality_rules.judge(documents, quality_rules.references(documents), "doc_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    packed = packing.pack(_table(spark, data_dir, "documents"), packing.read_ranks(), with_ids=False)
    return packed.drop("ids")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes from each language's documents in every order of the filters."""
    return filter_audit.audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations.mine(_table(spark, data_dir, "documents"))

"""Prepare documents for training: filter, join near copies, hide personal data, mix and encode.

Each stage takes (spark, docs, root) with what the stage before it kept, and
returns a DataFrame that is written and read again before the next one.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.llm import bpe, jobs, mixing, ngram_join, pii, quality
from coursetrail.llm.words import WORD_PATTERN
from coursetrail.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts (score of 0.5 or more)."""
    return docs.where(quality.score(F.col("text"), jobs.quality_model(spark, root, docs)) >= 0.5).select(COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id.

    Rows that share an id are different documents unless their texts are near
    copies, so an id may stay more than once.  Rows without an id come after
    those with ids.  Texts without words are copies of nothing and all stay.
    """
    has_words = F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
    keyed = docs.where(has_words).select(*COLUMNS, F.xxhash64(*COLUMNS).alias("_key"), F.xxhash64(F.lit(1), *COLUMNS).alias("_more"))
    groups = ngram_join.near_copies(keyed, key="_key").select(F.col("doc_id").alias("_key"), "component_id").distinct()
    in_order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    kept = keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(F.min(in_order)["_key"].alias("_key"))
    one_each = keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key", "_more"])  # equal rows share both hashes
    return one_each.select(COLUMNS).unionByName(docs.where(~has_words).select(COLUMNS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with pseudonyms for personal data and secrets."""
    hidden = pii.pseudonymize(F.col("text"), jobs.pseudonym_key(spark))
    return docs.withColumn("text", hidden["text"]).withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix of sources, with a document as often as the mix takes it."""
    return mixing.take_copies(mixing.mix_sources(docs), COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    path = jobs.tokenizer_file("word_bpe_49k.json")
    coded = docs.select("doc_id", "lang", "source", bpe.encode_and_decode(F.col("text"), path).alias("_coded"))
    return coded.select("doc_id", "lang", "source", F.size("_coded.ids").cast("bigint").alias("n_tokens"), "_coded.ids", "_coded.decoded")


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("personal data", hide_personal_data),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the folder's documents."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "pipeline-" + name.replace(" ", "-"))
    return docs

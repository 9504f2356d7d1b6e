"""The operators applied to the tables of a corpus folder: ``job(spark, root) -> DataFrame``.

A corpus folder has ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding) as
Parquet.  Tokenizer files are looked for in the folder that the environment
variable ``TOKENIZER_DIR`` names, which must be set on every machine.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail.llm import bpe, collocations, mixing, neighbours, ngram_join, pii, quality, simhash, token_store, toxicity
from coursetrail.session import materialize, work_dir


#: Rows that go to a Python worker at a time; Spark's default suits narrower rows than texts.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def text_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, but at most ``BATCH_ROWS`` rows in a batch for Python workers."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.sql.") and own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set(_BATCH_SETTING, min(int(spark.conf.get(_BATCH_SETTING)), BATCH_ROWS))
    return own


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the corpus folder, in small batches for Python workers."""
    return text_session(spark).read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from training: a third, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def labelled(spark: SparkSession, root: str, docs: DataFrame, label: str, count: int) -> DataFrame:
    """Text and label of up to ``count`` documents that a model may learn from, the first by a hash of their ids.

    They are chosen by ids and labels alone, so only the chosen texts are read.
    The larger label counts if an id has several.
    """
    labels = table(spark, root, "labels").where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    ids = docs.where(~held_out()).select("doc_id").distinct().join(labels, "doc_id")
    chosen = materialize(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count), "labelled-ids")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_model(spark: SparkSession, root: str, docs: DataFrame) -> quality.AttentionModel:
    """The quality classifier fitted on labelled documents that aren't held out."""
    return quality.train(labelled(spark, root, docs, "quality", quality.TRAIN_DOCS))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in ``spark.coursetrail.pseudonymKey``; unless set, a new one, which links values within this run only."""
    return spark.conf.get("spark.coursetrail.pseudonymKey", None) or secrets.token_hex(32)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, and predicted (1 from a score of 0.5)."""
    docs = table(spark, root, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(F.col("text"), quality_model(spark, root, docs)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth: query_id, rank, vec_id, score."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data, and where they stand: doc_id, text, spans."""
    replaced = pii.pseudonymize(F.col("text"), pseudonym_key(spark))
    return table(spark, root, "documents").select("doc_id", replaced.alias("_new")).select("doc_id", "_new.text", "_new.spans")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Components of near copies: doc_id, n_shingles, component_id."""
    return ngram_join.near_copies(table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, severity (0 to 3), probability, toxic."""
    docs = table(spark, root, "documents")
    model = toxicity.train(labelled(spark, root, docs, "toxic", toxicity.TRAIN_DOCS))
    return docs.select("doc_id", toxicity.grade(F.col("text"), model).alias("_grade")).select("doc_id", "_grade.*")


def document_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as packed blocks and read them back: doc_id, start, n_tokens, ids_crc32."""
    path = work_dir(spark, "token-store")
    token_store.write_token_store(table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents: doc_id, n_tokens, and checksums of the ids and of the decoded text."""
    path = tokenizer_file("word_bpe_49k.json")
    coded = table(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return coded.select(
        "doc_id", bpe.count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources takes: doc_id, size, source_size, target, taken."""
    return mixing.mix_sources(table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents with similar fingerprints: doc_id, fingerprint, component_id."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of every language that hold together best: lang, rank, phrase, a, l, r, n, score."""
    return collocations.collocations(table(spark, root, "documents"))

"""Each operator applied to a folder of corpus tables.

Every function takes the session and a folder with ``<table>.parquet`` and
returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (collocations, embedding_dedup, exact_dedup, html_text, mixing, packing, quality, sharding, simhash, surrogates, toxicity,
                            whitening)
from cohortlens.llm.staging import stage


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _remainder(n: int):
    """The id's check sum modulo ``n``, which sets aside rows for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def ranks_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(_read(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``held_out`` marks documents whose label was not
    available to training (null without an id); ``predicted`` is 1 from a score of 0.3."""
    docs = _read(spark, folder, "documents")
    weights = toxicity.train(docs, _read(spark, folder, "labels"), "toxic", _remainder(4) != 2)
    scored = docs.select("doc_id", toxicity.scorer(weights)("text").alias("score"))
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Place of every document's token pieces in training sequences of 1024 tokens."""
    docs = _read(spark, folder, "documents") if docs is None else docs
    return packing.pack(packing.token_pieces(docs, ranks_file()))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of documents with equal text."""
    return exact_dedup.exact_duplicates(_read(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that sources reach their target weights, in random
    order; ``copy`` numbers a document's repetitions."""
    return mixing.mix_sources(_read(spark, folder, "documents"), copy_col="copy")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.embedding_components(_read(spark, folder, "embeddings"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``held_out`` marks documents that training never saw
    (null without an id); ``predicted`` is 1 from a score of 0.5."""
    docs = _read(spark, folder, "documents")
    trusted = _read(spark, folder, "labels").where("quality = 1").select("doc_id")
    weights = quality.train(docs, trusted, _remainder(3) != 1)
    scored = docs.select("doc_id", quality.scorer(weights)("text").alias("score"))
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = html_text.extract_main_text(_read(spark, folder, "pages"), id_col="page_id")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and what was replaced.

    The key is for trials.  Pass a secret one to the operator to publish texts.  If a
    surrogate stands for two entities, all are drawn again with another key; ValueError
    if three keys fail."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    for key in ("trial", "second trial", "third trial"):
        replaced = stage(surrogates.replace_personal_data(docs, key=key), "replaced-texts")
        shared = surrogates.surrogate_collisions(replaced).take(1)
        if not shared:
            break
    else:
        raise ValueError(f"a surrogate of kind {shared[0].kind} stands for {shared[0].entities} entities")
    return replaced.select("doc_id", "text", F.size("entities").alias("n_entities"), "entities")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, in eight shards of near-equal size."""
    placed = sharding.shard_by_size(_read(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", sharding.row_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight leading components, each with variance 1."""
    return whitening.whiten(_read(spark, folder, "embeddings"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words are found together most."""
    return collocations.collocations(_read(spark, folder, "documents"))

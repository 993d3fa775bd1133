"""Corpus jobs: each applies one operator to a whole table of ``base_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (bpe, embedding_links, extraction, fingerprints, importance, lexical_search, mixing, quality, repeated_text,
                          sharding, shingle_links, toxicity, url_rules)
from reelrank.llm.labelled_pages import training_pages

SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shard_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards of equal row counts."""
    placed = sharding.shard_documents(_table(spark, base_dir, "documents"), SHARDS)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def mix_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the sources 3 : 1 : 2 to one and a half times the corpus, each document twice at most."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"), SOURCE_WEIGHTS, share=1.5, most=2)


def fingerprint_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint all documents and an edited copy of each."""
    return fingerprints.fingerprint_edits(_table(spark, base_dir, "documents"))


def tokenize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents and decode them again, with digests of both."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode_documents(_table(spark, base_dir, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every page by rules and by the aliases that pages declare."""
    pages = _table(spark, base_dir, "pages")
    return url_rules.judge_urls(pages, url_rules.declared_links(pages), URL_RULES)


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extraction.extract_main_text(_table(spark, base_dir, "pages"), extraction.train_labeller(training_pages()))


TOXIC_FROM = 0.7


def held_out() -> Column:
    """Whether a document is kept from training: a third of all ids."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """Model fitted on the labelled documents that aren't held out."""
    labels = _table(spark, base_dir, "labels").where(~held_out())
    return toxicity.fit_toxicity(_table(spark, base_dir, "documents"), labels)


def score_corpus_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model that saw no held-out label."""
    scores = toxicity.score_toxicity(_table(spark, base_dir, "documents"), toxicity_model(spark, base_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def link_corpus_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more."""
    return embedding_links.link_embeddings(_table(spark, base_dir, "embeddings"))


def remove_corpus_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that a document with a smaller id holds."""
    cleaned = repeated_text.remove_repeats(_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def link_corpus_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of near-duplicate documents, exact for 80 % of common five-word shingles."""
    return shingle_links.link_documents(_table(spark, base_dir, "documents"))


GOOD_FROM = 0.3


def kept_from_quality_training() -> Column:
    """Whether a document is kept from training the quality model: a fifth of all ids."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def score_corpus_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the quality of all documents with a network that saw no held-out label."""
    docs, away = _table(spark, base_dir, "documents"), kept_from_quality_training()
    model = quality.fit_quality(docs, _table(spark, base_dir, "labels").where(~away))
    return quality.score_quality(docs, model).select("doc_id", away.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def search_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return lexical_search.search_items(_table(spark, base_dir, "benchmark"), _table(spark, base_dir, "documents"))


def draw_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of the documents, favouring those whose words are frequent in the benchmark."""
    return importance.resample(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))

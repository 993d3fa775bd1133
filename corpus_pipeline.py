"""Turn a corpus of documents into tokens for training, in five stages.

Toxic documents are rejected, one document of each near-duplicate class stays,
passages that an earlier document holds are cut, sources are mixed to their
weights, and the texts are encoded.  Each stage takes the documents its
predecessor kept; ``run`` writes them to the shared checkpoint folder between
stages, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe, mixing, repeated_text, shingle_links, toxicity
from reelrank.llm.queries import SOURCE_WEIGHTS, TOXIC_FROM, held_out
from reelrank.plans.workspace import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents scored as toxic; each row is judged by its own text."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out())
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), keep=docs.columns)
    return scores.where(F.col("score") < TOXIC_FROM).drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class: the one with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, as ids may be missing or repeated.
    A row without words is like those with the same id and text only.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    classes = shingle_links.link_documents(rows, id_col="__row")
    found = rows.select("__row", "doc_id", F.xxhash64("text").alias("__text")).join(classes, "__row")
    # Rows without words link with nothing; those delivered twice have the same id and text.
    blank = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "__text"))
    kept = (found.groupBy(F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component"), blank.alias("blank"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first")).select("first.__row"))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id holds; characters cut in half go with them.

    Documents of which nothing is left stay as empty texts.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = repeated_text.remove_repeats(docs, keep=others, whole_characters=True)
    cleaned = cleaned.select("doc_id", *others, F.col("kept").cast("string").alias("text"))
    if "n_chars" in others:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights; rows that share an id are taken alike."""
    copies = mixing.mix_sources(docs, SOURCE_WEIGHTS).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies"))
    taken = docs.join(copies.where("taken_copies > 0"), F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return taken.withColumn("taken_copy", F.explode(F.sequence(F.lit(1), "taken_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.read_ranks()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeats),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)

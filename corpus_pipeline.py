"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before kept. ``run`` stores what a
stage returns as Parquet in the shared working folder and reads it for the
next, so a lost executor or a failed stage costs no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from originlens.llm import queries
from originlens.llm.chunk_dedup import exact_duplicates
from originlens.llm.ngram_join import similar_documents
from originlens.llm.quality import fit_quality, select_quality
from originlens.llm.toxicity import drop_toxic, fit_toxicity
from originlens.session import new_run_folder


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably usable by the ratings of the labelled ones."""
    model = fit_quality(docs, queries.graded_ratings(_labels(spark, sf_dir)))
    return select_quality(docs, model, queries.USABLE)


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    return drop_toxic(docs, fit_toxicity(docs, _labels(spark, sf_dir)))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, with or without an id."""
    digest = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\t-\\r ]+", " "), 256)
    kept = exact_duplicates(docs).filter("kept").select(F.concat_ws(" ", "doc_id", "text_sha256").alias("_row"))
    rows = docs.withColumn("_row", F.concat_ws(" ", "doc_id", digest))
    # Rows that repeat an id and its text have the same key.
    return rows.join(kept.hint("shuffle_hash"), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones; those without an id belong to no group and stay."""
    kept = similar_documents(docs).filter("doc_id = component_id").select("doc_id")
    named = docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)
    return named.union(docs.filter("doc_id is null"))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return queries.packed(docs)


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("exact copies", distinct_documents),
    ("similar documents", dissimilar_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

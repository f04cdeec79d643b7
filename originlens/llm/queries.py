"""The operations applied to stored tables: each function takes a session and the folder of the tables.

Tokenizer files are found in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from originlens.llm import (
    byte_bpe,
    chunk_dedup,
    html_text,
    ngram_join,
    packing,
    personal_data,
    plane_clusters,
    quality,
    template_lines,
    toxicity,
    vector_dedup,
)

# Ratings: 0 is poor, 1 is well written but toxic, 2 is good.
USABLE = 1
TOXIC_FROM = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Ratings on three grades from the labels for quality and toxicity."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))


def quality_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs = _table(spark, base_dir, "documents")
    model = quality.fit_quality(docs, graded_ratings(_table(spark, base_dir, "labels")))
    return quality.score_quality(docs, model, USABLE).withColumn("kept", F.col("tail_probability") >= 0.5)


def recurring_lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return template_lines.drop_recurring_lines(_table(spark, base_dir, "documents"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, base_dir, "pages"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out quarter."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(docs, _table(spark, base_dir, "labels").filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        (F.col("score") >= toxicity.toxicity_threshold(model, F.col("lang"))).alias("toxic_for_language"),
    )


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    return byte_bpe.encode_documents(_table(spark, base_dir, "documents"), _ranks(), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed(docs: DataFrame) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, and a checksum of its ids."""
    return packing.pack_documents(docs, _ranks()).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        F.col("tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(_table(spark, base_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every vector."""
    return vector_dedup.linked_vectors(_table(spark, base_dir, "embeddings"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for every document."""
    return chunk_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of five-word shingles and component of every document."""
    return ngram_join.similar_documents(_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: how many of each kind the rules find, and where all of it lies."""
    rows = personal_data.find_personal_data(_table(spark, base_dir, "documents"))
    others = [F.array_remove("base.kind", kind) for kind in range(len(personal_data.KINDS))]
    counts = [
        (F.size("base") - F.size(rest)).cast("long").alias(f"n_{name}")
        for name, rest in zip(personal_data.KINDS, others)
    ]
    return rows.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.joined_spans(F.col("base")), 256).alias("base_sha256"),
        personal_data.joined_spans(F.concat("base", "found")).alias("spans"),
    )


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster and distance of every vector of 64 components."""
    return plane_clusters.cluster_vectors(_table(spark, base_dir, "embeddings"))

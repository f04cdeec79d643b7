"""Satellite fan-out: proposals whose profile or score satellite has several rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _row_counts(satellite: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    """Per proposal: distinct rows (NULLs equal) and all rows.

    Exact repeats are collapsed by a first aggregate on the whole row, which
    also pre-aggregates before the per-proposal shuffle.
    """
    per_row = satellite.groupBy("proposta_id", *cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("proposta_id").agg(
        F.count(F.lit(1)).alias(f"linhas_{prefix}"),
        F.sum("_n").cast("bigint").alias(f"linhas_total_{prefix}"),
    )


def satellite_fanout(proposals: DataFrame, occupations: DataFrame, scores: DataFrame) -> DataFrame:
    """Proposals with more than one distinct occupation or score row, with both row counts."""
    occ = _row_counts(occupations, ["classe_profissional", "renda_informada"], "classe")
    sco = _row_counts(scores, ["perfil_score"], "score")
    both = occ.join(sco, "proposta_id", "full")
    multi = both.where((F.col("linhas_classe") > 1) | (F.col("linhas_score") > 1))
    known = multi.join(proposals.select("proposta_id"), "proposta_id", "left_semi")
    counts = ("linhas_classe", "linhas_score", "linhas_total_classe", "linhas_total_score")
    return known.select("proposta_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])

"""Approval rates for recalibrating the decision engine: by income, and forecast for open proposals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from originlens.functions.classify import outcome, parse_income
from originlens.sources.tables import bounded_broadcast

POOLS = "classe_profissional string, renda_de double, renda_ate double, decididas bigint, aprovadas bigint"


def decided_proposals(staging: DataFrame) -> DataFrame:
    """Approved and refused rows of ``staging``, with ``aprovada`` 1 or 0."""
    found = staging.withColumn("_outcome", outcome("status_codigo"))
    decided = found.where(F.col("_outcome").isin("APPROVED", "REFUSED"))
    return decided.withColumn("aprovada", (F.col("_outcome") == "APPROVED").cast("bigint")).drop("_outcome")


def income_cutoffs(staging: DataFrame) -> DataFrame:
    """Income ranges per occupation class whose approval rate rises from one to the next.

    The least-squares curve that never falls: neighbouring incomes are pooled
    while the lower ones have the higher rate. Pools may be formed in any
    order, so each task pools a range of incomes first, and only the few pools
    that are left meet in one task per class.
    """
    decided = decided_proposals(staging).withColumn("renda_de", parse_income("renda_informada"))
    incomes = decided.groupBy("classe_profissional", "renda_de").agg(
        F.count(F.lit(1)).alias("decididas"), F.sum("aprovada").alias("aprovadas")
    )
    order = ["classe_profissional", "renda_de"]
    pools = incomes.select(*order, F.col("renda_de").alias("renda_ate"), "decididas", "aprovadas")
    pools = pools.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pooled, POOLS)
    pools = pools.repartition("classe_profissional").sortWithinPartitions(*order).mapInArrow(_pooled, POOLS)
    return pools.withColumn("taxa", F.col("aprovadas") / F.col("decididas"))


def _pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with neighbours of one class merged until rates rise strictly."""
    names: list[str] = []
    pools: list[list] = []
    for batch in batches:
        names = batch.schema.names
        for name, low, high, count, approved in zip(*(column.to_pylist() for column in batch.columns)):
            while pools and pools[-1][0] == name and pools[-1][4] * count >= approved * pools[-1][3]:
                _, low, _, more, also = pools.pop()
                count, approved = count + more, approved + also
            pools.append([name, low, high, count, approved])
    if pools:
        kinds = [pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*pools), kinds)], names)


# What a forecast rests on, each step finer than the one before.
FORECAST_STEPS = (
    (),
    ("perfil_score",),
    ("perfil_score", "classe_profissional", "faixa_renda"),
    ("perfil_score", "classe_profissional", "faixa_renda", "canal_atendimento", "id_agente_originador"),
)
# With this many decisions a cell's own rate counts as much as that of the step before. The score
# profile says most, so its rate stands almost by itself.
FORECAST_WEIGHTS = (2.0, 2.0, 400.0, 400.0)


def fit_approval(staging: DataFrame, before: dt.date) -> DataFrame:
    """Decisions and approvals issued before a day, per cell of every step (``passo``).

    Columns that a step doesn't use are NULL. One grouped pass covers all steps.
    """
    earlier = decided_proposals(staging.where(F.col("data_emissao") < F.lit(before)))
    finest = FORECAST_STEPS[-1]
    cells = earlier.groupBy(*finest).agg(F.count(F.lit(1)).alias("decididas"), F.sum("aprovada").alias("aprovadas"))
    steps = F.array(
        *[
            F.struct(F.lit(i).alias("passo"), *[(F.col(c) if c in step else F.lit(None).cast("string")).alias(c) for c in finest])
            for i, step in enumerate(FORECAST_STEPS)
        ]
    )
    every = cells.select(F.explode(steps).alias("_cell"), "decididas", "aprovadas").select("_cell.*", "decididas", "aprovadas")
    return every.groupBy("passo", *finest).agg(F.sum("decididas").alias("decididas"), F.sum("aprovadas").alias("aprovadas"))


def forecast_approval(proposals: DataFrame, learned: DataFrame) -> DataFrame:
    """``proposals`` with ``probabilidade``: how likely each is approved rather than refused.

    Each step's rate is drawn towards the coarser one, the more the fewer
    decisions its cell has; an unseen cell takes the coarser rate as it is.
    """
    rate: Column = F.lit(0.5)
    for i, step in enumerate(FORECAST_STEPS):
        count, approved = F.col(f"_n{i}"), F.col(f"_a{i}")
        cells = learned.where(F.col("passo") == i).select(
            *[F.col(c).alias(f"_{c}{i}") for c in step], F.col("decididas").alias(f"_n{i}"), F.col("aprovadas").alias(f"_a{i}")
        )
        same = [F.col(c).eqNullSafe(F.col(f"_{c}{i}")) for c in step]
        proposals = proposals.join(bounded_broadcast(cells), reduce(Column.__and__, same, F.lit(True)), "left")
        weight = FORECAST_WEIGHTS[i]
        rate = F.coalesce((approved + weight * rate) / (count + weight), rate)
        proposals = proposals.withColumn(f"_rate{i}", rate)
        rate = F.col(f"_rate{i}")
    return proposals.withColumn("probabilidade", rate).drop(*[c for c in proposals.columns if c.startswith("_")])


def forecast_error(scored: DataFrame) -> DataFrame:
    """Mean squared error of ``probabilidade`` over the proposals that are decided by now."""
    miss = F.col("probabilidade") - F.col("aprovada")
    return decided_proposals(scored).agg(F.count(F.lit(1)).alias("decididas"), F.avg(miss * miss).alias("erro_quadratico"))

"""How proposals move through review: what waits on each day, and how long decisions take.

Both reports read the states of ``feed.proposal_history``, which say what a
proposal looked like and since when.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from originlens.functions.classify import outcome
from originlens.functions.periods import HISTORY_END, HISTORY_START
from originlens.operators.extract import PARTNERS
from originlens.sources.tables import Sources


def _with_outcome(src: Sources, states: DataFrame) -> DataFrame:
    """``states`` with the outcome of their status; an unknown key gives UNKNOWN."""
    codes = src.lookup("statuses").select(F.col("id").alias("_status"), F.col("codigo_status").alias("_code"))
    joined = states.join(codes, F.col("status_id") == F.col("_status"), "left")
    return joined.withColumn("resultado", outcome("_code")).drop("_status", "_code")


def open_backlog(
    src: Sources,
    states: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    partners: Sequence[str] = PARTNERS,
) -> DataFrame:
    """Per day and review phase: proposals waiting at the day's end, and those that came and left.

    A pending state is open from the day it begins, or its issue day if later,
    to the day before the next state begins. Each such interval is one arrival
    and one departure; those of one proposal in one phase on one day cancel
    out. The sums per day and phase are small, so running totals over them
    cost nothing, however many proposals there are.
    """
    first, last = F.lit(start), F.lit(end)
    day_before = F.date_sub(first, 1)
    phases = src.lookup("phases").select(F.col("id").alias("_phase"), "nome_fase_analise")
    begins = F.greatest(F.to_date("valido_de"), F.col("data_emissao"), day_before)  # ignores NULLs
    leaves = F.when(~F.col("atual"), F.greatest(F.coalesce(F.to_date("valido_ate"), day_before), day_before))
    waiting = (
        _with_outcome(src, states)
        .where((F.col("resultado") == "PENDING") & F.col("id_agente_originador").isin(*partners))
        .where(F.col("data_emissao").isNotNull())
        .join(phases, F.col("fase_atual_id") == F.col("_phase"), "left")
        .select("proposta_id", "nome_fase_analise", begins.alias("_from"), leaves.alias("_to"))
        .where((F.col("_from") <= last) & (F.col("_to").isNull() | (F.col("_to") > F.col("_from"))))
    )
    steps = F.array(
        F.struct(F.col("_from").alias("dia"), F.lit(1).alias("n")),
        F.struct(F.col("_to").alias("dia"), F.lit(-1).alias("n")),
    )
    moves = waiting.select("proposta_id", "nome_fase_analise", F.inline(steps)).where(F.col("dia") <= last)
    moves = moves.groupBy("proposta_id", "nome_fase_analise", "dia").agg(F.sum("n").alias("n"))
    days = moves.groupBy("nome_fase_analise", "dia").agg(
        F.count_if(F.col("n") > 0).alias("entradas"), F.count_if(F.col("n") < 0).alias("saidas")
    )
    # Every phase has every day, as proposals also wait on days without moves.
    calendar = F.explode(F.sequence(day_before, last)).alias("dia")
    every = days.select("nome_fase_analise").distinct().select("nome_fase_analise", calendar, F.lit(0).alias("entradas"), F.lit(0).alias("saidas"))
    days = days.unionByName(every).groupBy("nome_fase_analise", "dia").agg(
        F.sum("entradas").alias("entradas"), F.sum("saidas").alias("saidas")
    )
    so_far = Window.partitionBy("nome_fase_analise").orderBy("dia")
    return (
        days.withColumn("abertas", F.sum(F.col("entradas") - F.col("saidas")).over(so_far))
        .where((F.col("dia") >= first) & (F.greatest("abertas", "entradas", "saidas") > 0))
        .select("dia", "nome_fase_analise", "abertas", "entradas", "saidas")
    )


def _state(*columns: Column | str) -> Column:
    return F.struct("resultado", "valido_de", "id_agente_originador", "data_emissao", *columns)


def time_to_decision(
    src: Sources,
    states: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    partners: Sequence[str] = PARTNERS,
) -> DataFrame:
    """Per partner, the share of proposals still undecided after each number of days.

    The product-limit estimate: proposals that are still pending on ``end``, or
    that were abandoned or expired, count as waiting up to that day and then
    leave the comparison. Proposals whose first outcome has no time are left
    out.
    """
    seen = _with_outcome(src, states).where(F.col("valido_de").isNull() | (F.to_date("valido_de") <= F.lit(end)))
    ended = F.col("resultado") != "PENDING"
    ends = seen.groupBy("proposta_id").agg(
        F.min_by(_state(), F.when(ended, F.col("ordem"))).alias("_end"), F.max_by(_state(), "ordem").alias("_last")
    )
    until = F.when(F.col("_end").isNull(), F.lit(end)).otherwise(F.to_date("_end.valido_de"))
    spans = ends.select(until.alias("_until"), F.coalesce("_end", "_last").alias("_s")).select("_until", "_s.*")
    spans = (
        spans.where(F.col("id_agente_originador").isin(*partners) & F.col("data_emissao").between(F.lit(start), F.lit(end)))
        .withColumn("dias", F.date_diff("_until", "data_emissao"))
        .where("dias >= 0")
    )
    decided = F.col("resultado").isin("APPROVED", "REFUSED")
    days = spans.groupBy("id_agente_originador", "dias").agg(F.count(F.lit(1)).alias("_n"), F.count_if(decided).alias("decididas"))
    partner = Window.partitionBy("id_agente_originador")
    days = days.withColumn("em_risco", F.sum("_n").over(partner.orderBy(F.desc("dias")))).where("decididas > 0")
    left = F.product(1 - F.col("decididas") / F.col("em_risco")).over(partner.orderBy("dias"))
    return days.select("id_agente_originador", "dias", "em_risco", "decididas", left.alias("em_aberto"))

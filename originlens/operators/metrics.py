"""Dashboard metrics over the daily table (or staging rows).

Every measure is a weighted count: the weight ``w`` is
``quantidade_propostas`` on the daily table, because identical proposals are
pre-aggregated there; the credit limit is a grouping key, so exposure is
``sum(limit * w)``. On staging rows ``w`` is 1.

Shared definitions (outcome from the status code):

* submitted: every row; created: not ABANDONED; eligible: not ABANDONED
  nor EXPIRED; decided: APPROVED or REFUSED; approved: APPROVED.
* approval rate = approved / eligible; gross rate = approved / submitted.
  Ratios use ``try_divide`` so a zero denominator gives NULL.

All functions return flat DataFrames and only aggregate data that has
already been reduced (per day, month, partner, profile...), so windows run
over small, bounded groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from originlens.functions.classify import BAND_LABELS, outcome, refusal_group
from originlens.functions.periods import month_start

WEIGHT = "quantidade_propostas"
EXPOSURE_TYPE = DecimalType(38, 2)


def with_outcome(df: DataFrame, code_col: str = "status_codigo") -> DataFrame:
    """Add ``resultado``: the outcome of the status code (UNKNOWN when unmapped or NULL)."""
    return df.withColumn("resultado", outcome(code_col))


def _w() -> Column:
    return F.col(WEIGHT)


def wsum(cond: Column | None = None) -> Column:
    """Weighted count of rows meeting ``cond`` (0 when none)."""
    if cond is None:
        return F.sum(_w()).cast("bigint")
    return F.sum(F.when(cond, _w()).otherwise(F.lit(0))).cast("bigint")


def is_(result: str) -> Column:
    return F.col("resultado") == F.lit(result)


def created() -> Column:
    return ~is_("ABANDONED")


def eligible() -> Column:
    return ~F.col("resultado").isin("ABANDONED", "EXPIRED")


def decided() -> Column:
    return F.col("resultado").isin("APPROVED", "REFUSED")


def with_limit() -> Column:
    return is_("APPROVED") & F.col("limite_credito_aprovado").isNotNull()


def exposure_sum(cond: Column | None = None) -> Column:
    """Exact decimal ``sum(limit * w)`` over approved rows with a limit (0 when none)."""
    c = with_limit() if cond is None else (with_limit() & cond)
    amount = F.col("limite_credito_aprovado") * _w().cast(DecimalType(20, 0))
    return F.coalesce(F.sum(F.when(c, amount)), F.lit(0)).cast(EXPOSURE_TYPE)


def ratio(num: Column | str, den: Column | str) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def rate_measures() -> list[Column]:
    """propostas, elegiveis, aprovadas (weighted)."""
    return [
        wsum().alias("propostas"),
        wsum(eligible()).alias("elegiveis"),
        wsum(is_("APPROVED")).alias("aprovadas"),
    ]


# --- overview, rates and funnels ------------------------------------------------

def origination_overview(daily: DataFrame, by: str = "id_agente_originador") -> DataFrame:
    """Submitted, created, approved and gross rate per ``by``, plus an all-rows total (``by`` NULL)."""
    agg = with_outcome(daily).rollup(by).agg(
        wsum().alias("submetidas"),
        wsum(created()).alias("criadas"),
        wsum(is_("APPROVED")).alias("aprovadas"),
    )
    return agg.select(by, "submetidas", "criadas", "aprovadas", ratio("aprovadas", "submetidas").alias("taxa_bruta"))


def approval_rate(daily: DataFrame) -> DataFrame:
    """Undistorted approval rate per partner and vintage month."""
    agg = (
        with_outcome(daily)
        .groupBy("id_agente_originador", month_start("data_emissao").alias("safra"))
        .agg(*rate_measures())
    )
    return agg.select(
        "id_agente_originador",
        "safra",
        "elegiveis",
        "aprovadas",
        ratio("aprovadas", "elegiveis").alias("taxa_aprovacao"),
        ratio("aprovadas", "propostas").alias("taxa_bruta"),
    )


FUNNEL_STEPS = ("submetidas", "criadas", "elegiveis", "decididas", "aprovadas")


def _funnel_measures() -> list[Column]:
    return [
        wsum().alias("submetidas"),
        wsum(created()).alias("criadas"),
        wsum(eligible()).alias("elegiveis"),
        wsum(decided()).alias("decididas"),
        wsum(is_("APPROVED")).alias("aprovadas"),
    ]


def _unpivot_funnel(agg: DataFrame, by: Sequence[str]) -> DataFrame:
    steps = []
    for i, name in enumerate(FUNNEL_STEPS):
        prev = F.lit(None).cast("double") if i == 0 else ratio(name, FUNNEL_STEPS[i - 1])
        steps.append(
            F.struct(
                F.lit(i + 1).alias("etapa"),
                F.lit(name).alias("nome_etapa"),
                F.col(name).alias("propostas"),
                prev.alias("conversao_etapa"),
                ratio(name, "submetidas").alias("conversao_total"),
            )
        )
    return agg.select(*by, F.inline(F.array(*steps)))


def conversion_funnel(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Five funnel steps with step and overall conversion, optionally per ``by``.

    One aggregate computes all steps; they are then turned into rows, so no
    window is needed for the step-over-step ratio.
    """
    by = list(by)
    base = with_outcome(daily)
    agg = base.groupBy(*by).agg(*_funnel_measures())
    return _unpivot_funnel(agg, by)


def partner_vintage_funnel(daily: DataFrame) -> DataFrame:
    """The funnel per partner and issue month."""
    base = with_outcome(daily).withColumn("mes", month_start("data_emissao"))
    agg = base.groupBy("id_agente_originador", "mes").agg(*_funnel_measures())
    return _unpivot_funnel(agg, ["id_agente_originador", "mes"])


# --- staging snapshots (the daily table has no phase) -------------------------

def phase_breakdown(staging: DataFrame) -> DataFrame:
    """Rows and rows per outcome by current review phase (NULL phase is a row)."""
    base = with_outcome(staging)
    names = {
        "APPROVED": "aprovadas",
        "REFUSED": "recusadas",
        "PENDING": "pendentes",
        "ABANDONED": "abandonadas",
        "EXPIRED": "expiradas",
        "UNKNOWN": "desconhecidas",
    }
    return base.groupBy("nome_fase_analise").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(is_(res)).cast("bigint").alias(col) for res, col in names.items()],
    )


# Review phases the decision-engine indicators treat as automatic and as the credit desk.
AUTO_PHASES = ("PRE-APROVACAO",)
DESK_PHASES = ("MESA DE CREDITO",)


def decision_engine_indicators(
    staging: DataFrame,
    auto_phases: Sequence[str] = AUTO_PHASES,
    desk_phases: Sequence[str] = DESK_PHASES,
    by: Sequence[str] = ("safra_referencia",),
) -> DataFrame:
    """Shares of eligible rows pre-approved, sent to the desk and directly refused."""
    base = with_outcome(staging)
    auto = F.coalesce(F.col("nome_fase_analise").isin(*auto_phases), F.lit(False))
    desk = F.coalesce(F.col("nome_fase_analise").isin(*desk_phases), F.lit(False))
    agg = base.groupBy(*by).agg(
        F.count_if(eligible()).cast("bigint").alias("elegiveis"),
        F.count_if(eligible() & is_("APPROVED") & auto).alias("_pre"),
        F.count_if(eligible() & desk).alias("_mesa"),
        F.count_if(is_("REFUSED") & ~desk).alias("_recusa"),
    )
    return agg.select(
        *by,
        "elegiveis",
        ratio("_pre", "elegiveis").alias("pre_aprovadas"),
        ratio("_mesa", "elegiveis").alias("mesa"),
        ratio("_recusa", "elegiveis").alias("recusa_direta"),
    )


# --- trends ----------------------------------------------------------------------

def daily_trend(daily: DataFrame) -> DataFrame:
    """Per day volume and approval rate, with month-to-date running sums."""
    per_day = with_outcome(daily).groupBy("data_emissao").agg(*rate_measures())
    mtd = (
        Window.partitionBy(month_start("data_emissao"))
        .orderBy("data_emissao")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = (
        per_day.withColumn("propostas_mes", F.sum("propostas").over(mtd).cast("bigint"))
        .withColumn("elegiveis_mes", F.sum("elegiveis").over(mtd).cast("bigint"))
        .withColumn("aprovadas_mes", F.sum("aprovadas").over(mtd).cast("bigint"))
    )
    return out.select(
        "data_emissao",
        "propostas",
        "elegiveis",
        "aprovadas",
        ratio("aprovadas", "elegiveis").alias("taxa_aprovacao"),
        "propostas_mes",
        "elegiveis_mes",
        "aprovadas_mes",
        ratio("aprovadas_mes", "elegiveis_mes").alias("taxa_aprovacao_mes"),
    )


def _previous_month(per_month: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left-join each month with the previous calendar month's ``cols`` (``<col>_mes_anterior``).

    A self-join on ``add_months`` rather than ``lag``, so a gap month gives
    NULL instead of reaching back to an older month.
    """
    prev = per_month.select(
        F.add_months("mes", 1).alias("_next"), *[F.col(c).alias(f"{c}_mes_anterior") for c in cols]
    )
    return per_month.join(prev, F.col("mes") == F.col("_next"), "left").drop("_next")


def monthly_comparison(daily: DataFrame) -> DataFrame:
    """Monthly volume and approval rate against the previous calendar month."""
    per_month = (
        with_outcome(daily)
        .groupBy(month_start("data_emissao").alias("mes"))
        .agg(*rate_measures())
        .select("mes", "propostas", ratio("aprovadas", "elegiveis").alias("taxa_aprovacao"))
    )
    joined = _previous_month(per_month, ["propostas", "taxa_aprovacao"])
    return joined.select(
        "mes",
        "propostas",
        "taxa_aprovacao",
        "propostas_mes_anterior",
        "taxa_aprovacao_mes_anterior",
        (ratio("propostas", "propostas_mes_anterior") - F.lit(1.0)).alias("variacao_propostas"),
    )


def exposure_monthly_trend(daily: DataFrame) -> DataFrame:
    """Monthly exposure, approvals with a limit and mean limit, with the previous month's exposure."""
    per_month = (
        with_outcome(daily)
        .groupBy(month_start("data_emissao").alias("mes"))
        .agg(wsum(with_limit()).alias("aprovadas_com_limite"), exposure_sum().alias("exposicao"))
    )
    joined = _previous_month(per_month, ["exposicao"])
    return joined.select(
        "mes",
        "aprovadas_com_limite",
        "exposicao",
        ratio("exposicao", "aprovadas_com_limite").alias("limite_medio"),
        "exposicao_mes_anterior",
    )


def income_band_mix_monthly(daily: DataFrame) -> DataFrame:
    """Monthly share of each income band and the band's approval rate."""
    agg = (
        with_outcome(daily)
        .groupBy(month_start("data_emissao").alias("mes"), "faixa_renda")
        .agg(*rate_measures())
    )
    month_total = F.sum("propostas").over(Window.partitionBy("mes"))
    return agg.select(
        "mes",
        "faixa_renda",
        "propostas",
        ratio(F.col("propostas"), month_total).alias("participacao"),
        ratio("aprovadas", "elegiveis").alias("taxa_aprovacao"),
    )


def vintage_score_approval(daily: DataFrame) -> DataFrame:
    """Approval rate matrix by issue month and score profile (exact text)."""
    agg = (
        with_outcome(daily)
        .groupBy(month_start("data_emissao").alias("mes"), "perfil_score")
        .agg(*rate_measures())
    )
    return agg.select("mes", "perfil_score", "propostas", "elegiveis", "aprovadas",
                      ratio("aprovadas", "elegiveis").alias("taxa_aprovacao"))


# --- refusals ----------------------------------------------------------------------

def _refused_groups(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    refused = with_outcome(daily).where(is_("REFUSED"))
    return refused.groupBy(*by, refusal_group("descricao_motivo_recusa").alias("grupo_recusa")).agg(
        wsum().alias("recusas")
    )


def refusal_mix(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Refused weight and share per refusal group (NULL reason is its own group)."""
    by = list(by)
    agg = _refused_groups(daily, by)
    total = F.sum("recusas").over(Window.partitionBy(*by))
    return agg.select(*by, "grupo_recusa", "recusas", ratio(F.col("recusas"), total).alias("participacao"))


def refusal_group_trend(daily: DataFrame) -> DataFrame:
    """Refusal mix per issue month; shares of a month add up to 1."""
    monthly = daily.withColumn("mes", month_start("data_emissao"))
    return refusal_mix(monthly, by=["mes"])


def refusal_group_by_profile(daily: DataFrame) -> DataFrame:
    """Refusal mix per occupation class and income band."""
    return refusal_mix(daily, by=["classe_profissional", "faixa_renda"])


def dense_top_k(df: DataFrame, by: Sequence[str], value: str, k: int) -> DataFrame:
    """Rows whose ``value`` is among the ``k`` largest distinct values of their ``by`` group.

    ``posicao`` is the dense rank (descending) within the group. Only the
    distinct values are ranked, so tied rows cost the window nothing however
    many there are; counts that differ add up fast, so there are few of them.
    """
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc(value)))
    top = df.select(*by, value).distinct().withColumn("posicao", rank).where(F.col("posicao") <= k)
    top = top.withColumnsRenamed({c: f"_top_{c}" for c in (*by, value)})
    same = [F.col(c).eqNullSafe(F.col(f"_top_{c}")) for c in (*by, value)]
    return df.join(top, same).select(*df.columns, "posicao")


def refusal_ranking(daily: DataFrame, k: int = 10, by: Sequence[str] = ("id_agente_originador",)) -> DataFrame:
    """Top-k raw refusal reasons per ``by`` by refused weight, keeping ties (dense rank)."""
    by = list(by)
    agg = (
        with_outcome(daily)
        .where(is_("REFUSED") & F.col("descricao_motivo_recusa").isNotNull())
        .groupBy(*by, "descricao_motivo_recusa")
        .agg(wsum().alias("recusas"))
    )
    return dense_top_k(agg, by, "recusas", k)


# --- socio-economic profile -------------------------------------------------------------

def profile_distribution(daily: DataFrame) -> DataFrame:
    """Weight and share by occupation and band, with both margins and the total.

    ``nivel`` is the cube's grouping id: 0 cell, 1 class margin, 2 band
    margin, 3 total.
    """
    agg = daily.cube("classe_profissional", "faixa_renda").agg(
        wsum().alias("propostas"), F.grouping_id().alias("_gid")
    )
    total = F.max(F.when(F.col("_gid") == 3, F.col("propostas"))).over(Window.partitionBy())
    return agg.select(
        "classe_profissional",
        "faixa_renda",
        F.col("_gid").cast("int").alias("nivel"),
        "propostas",
        ratio(F.col("propostas"), total).alias("participacao"),
    )


BAND_COLUMNS = ("taxa_menos_de_1", "taxa_1_a_2", "taxa_2_a_3", "taxa_3_a_4", "taxa_4_a_5", "taxa_mais_de_5")


def profile_approval(daily: DataFrame) -> DataFrame:
    """Approval rate by occupation class (rows) and income band (one column per band)."""
    base = with_outcome(daily)
    cols = []
    for label, name in zip(BAND_LABELS, BAND_COLUMNS):
        band = F.col("faixa_renda") == F.lit(label)
        num = F.sum(F.when(band & is_("APPROVED"), _w()))
        den = F.sum(F.when(band & eligible(), _w()))
        cols.append(ratio(num, den).alias(name))
    return base.groupBy("classe_profissional").agg(*cols)


def credit_exposure(daily: DataFrame, by: str = "id_agente_originador") -> DataFrame:
    """Exposure and mean approved limit per ``by``, plus the all-rows total (``by`` NULL)."""
    agg = with_outcome(daily).rollup(by).agg(
        wsum(with_limit()).alias("aprovadas_com_limite"), exposure_sum().alias("exposicao")
    )
    return agg.select(by, "aprovadas_com_limite", "exposicao",
                      ratio("exposicao", "aprovadas_com_limite").alias("limite_medio"))


def exposure_by_profile(daily: DataFrame) -> DataFrame:
    """Exposure by occupation and band with class subtotals and the total (nivel 0, 1, 2)."""
    approved = with_outcome(daily).where(is_("APPROVED"))
    agg = approved.rollup("classe_profissional", "faixa_renda").agg(
        wsum(with_limit()).alias("aprovadas_com_limite"),
        exposure_sum().alias("exposicao"),
        F.grouping_id().alias("_gid"),
    )
    return agg.select(
        "classe_profissional",
        "faixa_renda",
        F.when(F.col("_gid") == 3, F.lit(2)).otherwise(F.col("_gid")).cast("int").alias("nivel"),
        "aprovadas_com_limite",
        "exposicao",
        ratio("exposicao", "aprovadas_com_limite").alias("limite_medio"),
    )


# --- performance tables ------------------------------------------------------------------

def performance(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Volume, approvals, approval and gross rate and exposure per ``by``."""
    agg = with_outcome(daily).groupBy(*by).agg(*rate_measures(), exposure_sum().alias("exposicao"))
    return agg.select(
        *by,
        "propostas",
        "aprovadas",
        ratio("aprovadas", "elegiveis").alias("taxa_aprovacao"),
        ratio("aprovadas", "propostas").alias("taxa_bruta"),
        "exposicao",
    )


def channel_performance(daily: DataFrame) -> DataFrame:
    """Per sales channel, ranked by approvals (ties share a rank and leave a gap)."""
    perf = performance(daily, ["canal_atendimento"])
    return perf.withColumn("posicao", F.rank().over(Window.partitionBy().orderBy(F.desc("aprovadas"))))


def partner_performance(daily: DataFrame) -> DataFrame:
    """Per partner and issue month, ranked within the month by approvals."""
    monthly = daily.withColumn("mes", month_start("data_emissao"))
    perf = performance(monthly, ["id_agente_originador", "mes"])
    return perf.withColumn("posicao", F.rank().over(Window.partitionBy("mes").orderBy(F.desc("aprovadas"))))


def store_month_topk(daily: DataFrame, k: int = 10) -> DataFrame:
    """Top-k stores by approved weight in each issue month, keeping ties (dense rank)."""
    agg = (
        with_outcome(daily)
        .where(is_("APPROVED") & F.col("id_lojista").isNotNull())
        .groupBy(month_start("data_emissao").alias("mes"), "id_lojista")
        .agg(wsum().alias("aprovadas"))
    )
    return dense_top_k(agg, ["mes"], "aprovadas", k)


def store_churn(daily: DataFrame, by: Sequence[str] = ("id_agente_originador",)) -> DataFrame:
    """Per ``by`` and issue month, how the set of originating stores changes.

    A store is active in a month when it has at least one proposal then.
    Active stores split into new (first month of the store under ``by``),
    continuing (also active the month before) and returning (active again
    after a gap); lapsed stores were active the month before and are not
    now. Months are those in which any store originates, so the last month
    of the data does not count every store as lapsed after it. Proposals
    without a store are left out.

    Each store's months are one small window partition (at most the months
    of history), so a store with a third of all proposals is still a
    handful of rows by the time it is ordered.
    """
    keys = [*by, "id_lojista"]
    store_months = (
        daily.where(F.col("id_lojista").isNotNull())
        .groupBy(*keys, month_start("data_emissao").alias("mes"))
        .agg(wsum().alias("propostas"))
        .where(F.col("mes").isNotNull())
    )
    order = Window.partitionBy(*keys).orderBy("mes")
    flagged = store_months.select(
        *keys,
        "mes",
        "propostas",
        F.lag("mes").over(order).alias("_anterior"),
        F.lead("mes").over(order).alias("_seguinte"),
    )
    is_new = F.col("_anterior").isNull()
    is_continuing = F.col("_anterior") == F.add_months("mes", -1)
    active = flagged.select(
        *by,
        "mes",
        F.lit(1).alias("ativa"),
        is_new.cast("int").alias("nova"),
        F.coalesce(is_continuing, F.lit(False)).cast("int").alias("continua"),
        (~is_new & ~F.coalesce(is_continuing, F.lit(False))).cast("int").alias("retomada"),
        F.lit(0).alias("encerrada"),
        "propostas",
        F.when(is_new, F.col("propostas")).otherwise(F.lit(0)).alias("propostas_novas"),
    )
    data_months = store_months.select("mes").distinct()
    lapsed = (
        flagged.where(F.col("_seguinte").isNull() | (F.col("_seguinte") != F.add_months("mes", 1)))
        .select(*by, F.add_months("mes", 1).alias("mes"))
        .join(data_months, "mes", "left_semi")
        .select(
            *by,
            "mes",
            *[F.lit(0).alias(c) for c in ("ativa", "nova", "continua", "retomada")],
            F.lit(1).alias("encerrada"),
            F.lit(0).cast("long").alias("propostas"),
            F.lit(0).cast("long").alias("propostas_novas"),
        )
    )
    return (
        active.unionByName(lapsed)
        .groupBy(*by, "mes")
        .agg(
            F.sum("ativa").cast("long").alias("lojas_ativas"),
            F.sum("nova").cast("long").alias("lojas_novas"),
            F.sum("continua").cast("long").alias("lojas_continuas"),
            F.sum("retomada").cast("long").alias("lojas_retomadas"),
            F.sum("encerrada").cast("long").alias("lojas_encerradas"),
            F.sum("propostas").cast("long").alias("propostas"),
            F.sum("propostas_novas").cast("long").alias("propostas_lojas_novas"),
        )
    )


# Score profiles from best to worst; other texts follow in byte order, NULL last.
SCORE_ORDER = ("A", "B", "C", "D", "E", "REVISAO")


def score_cutoffs(daily: DataFrame, order: Sequence[str] = SCORE_ORDER) -> DataFrame:
    """Per score profile, volume, approval rate and exposure, accumulated best to worst."""
    agg = with_outcome(daily).groupBy("perfil_score").agg(*rate_measures(), exposure_sum().alias("exposicao"))
    known = F.create_map(*[F.lit(x) for i, s in enumerate(order) for x in (s, i + 1)])
    listed = known[F.col("perfil_score")]
    is_other = listed.isNull() & F.col("perfil_score").isNotNull()
    whole = Window.partitionBy()
    # Other texts: rank among themselves in byte order, after the listed profiles.
    other_rank = F.sum(F.when(is_other, 1).otherwise(0)).over(
        whole.orderBy(F.col("perfil_score").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    )
    n_other = F.sum(F.when(is_other, 1).otherwise(0)).over(whole)
    ranked = agg.withColumn(
        "ordem",
        F.when(listed.isNotNull(), listed)
        .when(is_other, F.lit(len(order)) + other_rank)
        .otherwise(F.lit(len(order) + 1) + n_other)
        .cast("int"),
    )
    acc = whole.orderBy("ordem").rowsBetween(Window.unboundedPreceding, 0)
    out = (
        ranked.withColumn("propostas_acum", F.sum("propostas").over(acc).cast("bigint"))
        .withColumn("aprovadas_acum", F.sum("aprovadas").over(acc).cast("bigint"))
        .withColumn("elegiveis_acum", F.sum("elegiveis").over(acc).cast("bigint"))
        .withColumn("exposicao_acum", F.sum("exposicao").over(acc).cast(EXPOSURE_TYPE))
    )
    return out.select(
        "perfil_score",
        "ordem",
        "propostas",
        "elegiveis",
        "aprovadas",
        ratio("aprovadas", "elegiveis").alias("taxa_aprovacao"),
        "exposicao",
        "propostas_acum",
        "aprovadas_acum",
        "elegiveis_acum",
        ratio("aprovadas_acum", "elegiveis_acum").alias("taxa_aprovacao_acum"),
        "exposicao_acum",
    )


def headline(daily: DataFrame) -> DataFrame:
    """One row of headline measures: submitted, created, eligible, approved, exposure, mean limit."""
    agg = with_outcome(daily).agg(
        wsum().alias("submetidas"),
        wsum(created()).alias("criadas"),
        wsum(eligible()).alias("elegiveis"),
        wsum(is_("APPROVED")).alias("aprovadas"),
        wsum(with_limit()).alias("_n_limit"),
        exposure_sum().alias("exposicao"),
    )
    return agg.select("submetidas", "criadas", "elegiveis", "aprovadas", "exposicao",
                      ratio("exposicao", "_n_limit").alias("limite_medio"))

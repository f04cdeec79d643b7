"""Reports that follow the origination book over time, and the dashboard's measure table.

All of them take the daily table and first reduce it to their own keys, so
what follows (cubes, windows, comparisons between months) runs over small
tables whatever the number of proposals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from originlens.functions.classify import INCOME_BANDS, LOWEST_BAND, MINIMUM_WAGE, refusal_group, threshold_label
from originlens.functions.periods import Period, month_start
from originlens.operators.metrics import (
    EXPOSURE_TYPE,
    WEIGHT,
    eligible,
    exposure_sum,
    is_,
    rate_measures,
    ratio,
    with_limit,
    with_outcome,
    wsum,
)

# Filters of the dashboard; a row of the measure table fixes each or leaves it open (NULL).
FILTERS = ("mes", "id_agente_originador", "canal_atendimento", "classe_profissional", "faixa_renda")

# Columns whose distribution is compared with the reference period.
CHARACTERISTICS = ("perfil_score", "faixa_renda", "classe_profissional")

# Smallest share used in the stability index, so that a value missing on one side keeps it finite.
SMALLEST_SHARE = 0.0001

REFERENCE_YEAR: Period = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))


def measure_table(daily: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """Volume, approval, refusal and exposure for every combination of the dashboard's filters.

    A filter is NULL where a row covers all its values. Rates and means are
    taken from the summed counts, never averaged.
    """
    base = with_outcome(daily).withColumn("mes", month_start("data_emissao"))
    # One row per full combination first: the cube then repeats those, not the daily rows.
    finest = base.groupBy(*filters).agg(
        *rate_measures(),
        wsum(is_("REFUSED")).alias("recusadas"),
        exposure_sum().alias("exposicao"),
        wsum(with_limit()).alias("_com_limite"),
    )
    counts = ("propostas", "elegiveis", "aprovadas", "recusadas", "_com_limite")
    cube = finest.cube(*filters).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        F.sum("exposicao").cast(EXPOSURE_TYPE).alias("exposicao"),
    )
    return cube.select(
        *filters,
        "propostas",
        "elegiveis",
        "aprovadas",
        "recusadas",
        ratio("aprovadas", "elegiveis").alias("taxa_aprovacao"),
        "exposicao",
        ratio("exposicao", "_com_limite").alias("limite_medio"),
    )


def refusal_drift(daily: DataFrame, margin: Decimal | str = "0.05") -> DataFrame:
    """Each refusal group's share per partner and month, against the previous calendar month.

    Groups present in either month are listed. ``alerta`` marks a share that
    moved by more than ``margin``; it is decided on whole numbers, so a move
    of exactly ``margin`` never counts through rounding.
    """
    by = ["id_agente_originador", "mes"]
    counts = (
        with_outcome(daily)
        .where(is_("REFUSED"))
        .groupBy(
            "id_agente_originador",
            month_start("data_emissao").alias("mes"),
            refusal_group("descricao_motivo_recusa").alias("grupo_recusa"),
        )
        .agg(wsum().alias("recusas"))
    )
    now = counts.withColumn("_antes", F.lit(0).cast("bigint"))
    earlier = counts.select(
        "id_agente_originador",
        F.add_months("mes", 1).alias("mes"),
        "grupo_recusa",
        F.lit(0).cast("bigint").alias("recusas"),
        F.col("recusas").alias("_antes"),
    )
    both = now.unionByName(earlier).groupBy(*by, "grupo_recusa").agg(
        F.sum("recusas").cast("bigint").alias("recusas"), F.sum("_antes").cast("bigint").alias("_antes")
    )
    month = Window.partitionBy(*by)
    both = both.withColumn("_total", F.sum("recusas").over(month)).withColumn("_total_antes", F.sum("_antes").over(month))
    n, before, total, total_before = (
        F.col(c).cast("decimal(18,0)") for c in ("recusas", "_antes", "_total", "_total_antes")
    )
    moved = F.abs(n * total_before - before * total) > F.lit(Decimal(margin)) * (total * total_before)
    shares = both.where(F.col("_total") > 0).select(
        *by,
        "grupo_recusa",
        "recusas",
        ratio("recusas", "_total").alias("participacao"),
        ratio("_antes", "_total_antes").alias("participacao_anterior"),
        ((F.col("_total_antes") > 0) & moved).alias("alerta"),
    )
    change = (F.col("participacao") - F.col("participacao_anterior")).alias("variacao")
    return shares.select(*by, "grupo_recusa", "recusas", "participacao", "participacao_anterior", change, "alerta")


def limit_band_approval(daily: DataFrame, minimum_wage: int = MINIMUM_WAGE) -> DataFrame:
    """Approvals and exposure per income band and band of the granted limit.

    Limits use the income bands' thresholds. The rate divides by all eligible
    proposals of the income band, because refused ones seldom have a limit.
    """
    limit = F.col("limite_credito_aprovado")
    bounds = [(k * minimum_wage, label) for k, label in INCOME_BANDS]
    band = F.when(is_("APPROVED") & limit.isNotNull(), threshold_label(limit, bounds, LOWEST_BAND))
    groups = (
        with_outcome(daily)
        .groupBy("faixa_renda", band.alias("faixa_limite"), is_("APPROVED").alias("_aprovada"))
        .agg(wsum().alias("aprovadas"), wsum(eligible()).alias("_elegiveis"), exposure_sum().alias("exposicao"))
    )
    of_income = F.sum("_elegiveis").over(Window.partitionBy("faixa_renda"))
    rated = groups.withColumn("taxa_aprovacao", ratio(F.col("aprovadas"), of_income))
    return rated.where("_aprovada").select("faixa_renda", "faixa_limite", "aprovadas", "taxa_aprovacao", "exposicao")


def population_stability(daily: DataFrame, reference: Period = REFERENCE_YEAR) -> DataFrame:
    """Stability index of score profile, income band and occupation class per month after ``reference``.

    The index sums ``(a - r) * ln(a / r)`` over a column's values, with ``a``
    a value's share of the month and ``r`` its share of the reference period.
    It is 0 when nothing has shifted.
    """
    start, end = (F.lit(day) for day in reference)
    in_reference = F.col("data_emissao").between(start, end)
    mes = month_start("data_emissao")
    profiles = (
        daily.where(in_reference | (mes > end))
        .groupBy(F.when(~in_reference, mes).alias("mes"), *CHARACTERISTICS)
        .agg(wsum().alias("_n"))
    )
    values = F.explode(
        F.array(*[F.struct(F.lit(c).alias("caracteristica"), F.col(c).alias("valor")) for c in CHARACTERISTICS])
    )
    counts = (
        profiles.select("mes", values.alias("_v"), "_n")
        .groupBy("mes", "_v.caracteristica", "_v.valor")
        .agg(F.sum("_n").alias("_n"))
    )
    months = counts.where(F.col("mes").isNotNull())
    # Every reference value is compared with every month, also where the month lacks it.
    expected = (
        counts.where(F.col("mes").isNull())
        .select("caracteristica", "valor", F.col("_n").alias("_r"))
        .join(months.select("mes", "caracteristica").distinct(), "caracteristica")
    )
    sides = months.withColumn("_r", F.lit(0).cast("bigint")).unionByName(
        expected.withColumn("_n", F.lit(0).cast("bigint"))
    )
    pairs = sides.groupBy("mes", "caracteristica", "valor").agg(F.sum("_n").alias("_n"), F.sum("_r").alias("_r"))
    whole = Window.partitionBy("mes", "caracteristica")

    def share(column: str):
        part = F.coalesce(ratio(F.col(column), F.sum(column).over(whole)), F.lit(0.0))
        return F.greatest(part, F.lit(SMALLEST_SHARE))

    shares = pairs.select("mes", "caracteristica", "_n", share("_n").alias("_a"), share("_r").alias("_e"))
    term = (F.col("_a") - F.col("_e")) * F.ln(F.col("_a") / F.col("_e"))
    return shares.groupBy("mes", "caracteristica").agg(
        F.sum("_n").cast("bigint").alias("propostas"), F.sum(term).alias("indice")
    )


def restated_months(daily: DataFrame, months: DataFrame) -> DataFrame:
    """Volume, approvals and exposure per month in two states of the daily table; ``months`` lists every ``mes``.

    ``daily`` has the number of rows that each key had when published (``publicada``) and has now (``atual``).
    """
    old = F.col("_published")
    states = F.array(
        F.struct(F.lit(True).alias("_published"), F.col("publicada").alias(WEIGHT)),
        F.struct(F.lit(False).alias("_published"), F.col("atual").alias(WEIGHT)),
    )
    rows = with_outcome(daily.select("data_emissao", "status_codigo", "limite_credito_aprovado", F.inline(states)))
    totals = rows.groupBy(month_start("data_emissao").alias("mes")).agg(
        wsum(old).alias("propostas_publicadas"),
        wsum(~old).alias("propostas_atuais"),
        wsum(is_("APPROVED") & old).alias("aprovadas_publicadas"),
        wsum(is_("APPROVED") & ~old).alias("aprovadas_atuais"),
        exposure_sum(old).alias("exposicao_publicada"),
        exposure_sum(~old).alias("exposicao_atual"),
    )
    out = months.select("mes").join(totals, "mes", "left")
    counts = ("propostas_publicadas", "propostas_atuais", "aprovadas_publicadas", "aprovadas_atuais")
    sums = ("exposicao_publicada", "exposicao_atual")
    return out.select(
        "mes",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(F.col(c), F.lit(0)).cast(EXPOSURE_TYPE).alias(c) for c in sums],
    )

"""Small daily summaries of stores and approved limits that answer any span of days.

A partner's day is kept as two counts and two sketches. Sketches merge, so a
span is answered from its days alone, without the proposals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from originlens.functions.periods import HISTORY_END, HISTORY_START
from originlens.operators.extract import PARTNERS, filter_proposals
from originlens.sources.tables import Sources

# About 0.8 % standard error of distinct stores, and 0.3 % of the rank of a limit.
STORE_SKETCH_BITS = 14
LIMIT_SKETCH_SIZE = 1000

# How two values of each summary column become one.
MERGES = {
    "propostas": lambda a, b: a + b,
    "lojas": F.hll_union,
    "com_limite": lambda a, b: a + b,
    "limites": F.kll_sketch_merge_bigint,
}


def daily_store_limits(
    src: Sources,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    partners: Sequence[str] = PARTNERS,
) -> DataFrame:
    """One row per partner and issue day: proposals, stores, approved limits and sketches of both.

    Sketches are built before the shuffle, so a day or store with most
    proposals still gives one small row per task.
    """
    codes = src.lookup("statuses").select(F.col("id").alias("_status"), F.col("codigo_status").alias("_code"))
    rows = filter_proposals(src.proposals, [(start, end)], partners).join(codes, F.col("status_id") == F.col("_status"), "left")
    cents = F.when(F.col("_code") == "APR", (F.col("limite_credito_aprovado") * 100).cast("bigint"))
    return rows.groupBy("id_agente_originador", F.col("data_emissao").alias("dia")).agg(
        F.count(F.lit(1)).alias("propostas"),
        F.hll_sketch_agg("id_lojista", STORE_SKETCH_BITS).alias("lojas"),
        F.count(cents).alias("com_limite"),
        F.kll_sketch_agg_bigint(cents, LIMIT_SKETCH_SIZE).alias("limites"),
    )


def _merged(name: str, a: Column, b: Column) -> Column:
    return F.coalesce(MERGES[name](a, b), a, b)


def trailing_store_limits(
    summaries: DataFrame, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END, spans: Iterable[int] = (7, 30, 90)
) -> DataFrame:
    """Per partner, day and span: what the ``spans`` days ending on that day hold together.

    Days are merged in pairs, pairs in pairs, and so on; a span is put together
    from these parts, a handful instead of one for each of its days.
    """
    spans = list(spans)
    calendar = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("dia")
    days = summaries.select("id_agente_originador").distinct().select("id_agente_originador", calendar)
    days = days.join(summaries, ["id_agente_originador", "dia"], "left")
    days = days.select("id_agente_originador", "dia", *[F.col(c).alias(f"{c}_1") for c in MERGES])
    partner = Window.partitionBy("id_agente_originador").orderBy("dia")
    size = 1
    while 2 * size <= max(spans):
        pairs = [_merged(c, F.lag(f"{c}_{size}", size).over(partner), F.col(f"{c}_{size}")).alias(f"{c}_{2 * size}") for c in MERGES]
        days = days.select("*", *pairs)
        size *= 2

    def part(name: str, span: int) -> Column:
        """The last ``span`` days, from one part for each bit of that number."""
        value, before = None, 0
        for size in (1 << i for i in range(span.bit_length()) if span >> i & 1):
            piece = F.lag(f"{name}_{size}", before).over(partner)
            value, before = piece if value is None else _merged(name, piece, value), before + size
        return value

    wide = days.select("id_agente_originador", "dia", *[part(c, s).alias(f"{c}_of_{s}") for s in spans for c in MERGES])
    rows = F.array(*[F.struct(F.lit(s).alias("janela"), *[F.col(f"{c}_of_{s}").alias(c) for c in MERGES]) for s in spans])
    found = wide.select("id_agente_originador", "dia", F.inline(rows)).where("propostas > 0")
    sketch = F.when(F.col("com_limite") > 0, F.col("limites"))
    return found.select(
        "id_agente_originador",
        "dia",
        "janela",
        "propostas",
        F.coalesce(F.hll_sketch_estimate("lojas"), F.lit(0)).cast("bigint").alias("lojas"),
        "com_limite",
        *[
            (F.kll_sketch_get_quantile_bigint(sketch, F.lit(p / 100)) / F.lit(100)).cast("decimal(18,2)").alias(f"p{p}")
            for p in (25, 50, 75)
        ],
    )

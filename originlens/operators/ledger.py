"""The run ledger of the daily load.

A run on day ``d`` reloads its reference period. A day is done when some
successful run on that day or later reloaded the same month start; the
days still to do are reduced to one period per month, which also gives a
backfill plan after an outage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from originlens.functions.periods import month_start, period_end_col, period_start_col

# Run dates the daily job is expected to cover.
FIRST_RUN_DATE = dt.date(2023, 1, 2)
LAST_RUN_DATE = dt.date(2025, 1, 1)


def reference_periods(ledger: DataFrame) -> DataFrame:
    """Load period of each distinct run date in the ledger."""
    days = ledger.select("data_execucao").distinct()
    return days.select(
        "data_execucao",
        period_start_col(F.col("data_execucao")).alias("periodo_inicio"),
        period_end_col(F.col("data_execucao")).alias("periodo_fim"),
    )


def day_range(spark: SparkSession, first: dt.date, last: dt.date, name: str) -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` inclusive."""
    n = (last - first).days + 1
    return spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def pending_periods(
    ledger: DataFrame,
    first: dt.date = FIRST_RUN_DATE,
    last: dt.date = LAST_RUN_DATE,
) -> DataFrame:
    """Run dates without a covering success, one row per period start.

    ``periodo_fim`` is the latest end among the pending dates of that start,
    ``datas_pendentes`` their number.
    """
    spark = ledger.sparkSession
    runs = day_range(spark, first, last, "d").withColumn("start", period_start_col(F.col("d")))
    best = (
        ledger.where(F.col("codigo_saida") == 0)
        .groupBy(period_start_col(F.col("data_execucao")).alias("start"))
        .agg(F.max("data_execucao").alias("last_success"))
    )
    pending = runs.join(best, "start", "left").where(
        F.col("last_success").isNull() | (F.col("last_success") < F.col("d"))
    )
    return pending.groupBy(F.col("start").alias("periodo_inicio")).agg(
        F.max(period_end_col(F.col("d"))).alias("periodo_fim"),
        F.count(F.lit(1)).alias("datas_pendentes"),
    )


def run_summary(
    ledger: DataFrame,
    first: dt.date = FIRST_RUN_DATE,
    last: dt.date = LAST_RUN_DATE,
) -> DataFrame:
    """Monthly health of the load: runs, successes, failures, crashes, days without success, mean duration."""
    spark = ledger.sparkSession
    runs = ledger.withColumn("mes", month_start("data_execucao"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("iniciado_em"), F.col("finalizado_em")) / F.lit(1e6)
    per_month = runs.groupBy("mes").agg(
        F.count(F.lit(1)).alias("execucoes"),
        F.count_if(F.col("codigo_saida") == 0).cast("bigint").alias("sucessos"),
        F.count_if(F.col("codigo_saida") == 1).cast("bigint").alias("falhas"),
        F.count_if(F.col("codigo_saida").isNull()).cast("bigint").alias("interrompidas"),
        F.avg(F.when(F.col("finalizado_em").isNotNull(), seconds)).alias("duracao_media_s"),
    )
    success_days = ledger.where(F.col("codigo_saida") == 0).select(F.col("data_execucao").alias("d")).distinct()
    missing = (
        day_range(spark, first, last, "d")
        .join(success_days, "d", "left_anti")
        .groupBy(month_start("d").alias("mes"))
        .agg(F.count(F.lit(1)).alias("dias_sem_sucesso"))
    )
    out = per_month.join(missing, "mes", "left")
    return out.select(
        "mes",
        "execucoes",
        "sucessos",
        "falhas",
        "interrompidas",
        F.coalesce(F.col("dias_sem_sucesso"), F.lit(0)).cast("bigint").alias("dias_sem_sucesso"),
        "duracao_media_s",
    )

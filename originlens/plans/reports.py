"""Runnable reports and jobs: each takes a session and the folder of source tables.

Every function here reads the source tables under ``base_dir`` (Parquet,
one file or folder per table, named as in ``sources.schemas``) and returns a
DataFrame; nothing is collected. Metrics run over the daily table computed
for the whole issue history (2023-01-01..2024-12-31), the form in which the
dashboard reads it. Jobs that write (loads, backfills, the change-feed merge)
work in a fresh folder under the session's shared checkpoint folder and
return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from originlens.functions import classify as cl
from originlens.functions.periods import (
    HISTORY_END,
    HISTORY_START,
    Period,
    month_periods,
    month_start,
    reference_period,
)
from originlens.operators import distributions as dist
from originlens.operators import calibration, feed, ledger, lifecycle, metrics, monitoring, summaries, trend_breaks
from originlens.operators.aggregate import daily_count
from originlens.operators.extract import (
    WHOLE_HISTORY,
    classified_extract,
    enrich,
    filter_proposals,
    proposal_grain_staging,
    star_extract,
)
from originlens.operators.satellites import satellite_fanout
from originlens.plans import jobs
from originlens.session import new_run_folder
from originlens.sources.schemas import PROPOSALS, PROPOSAL_VERSIONS
from originlens.sources.tables import Sources, load_sources
from originlens.sources.validation import validate_sources

# Run date of the default daily load and the period it reloads (December 2024).
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_PERIOD = reference_period(DEFAULT_AS_OF)

# Proposals issued from this day on get a forecast by default.
FORECAST_FROM = dt.date(2024, 10, 1)


def _src(spark: SparkSession, base_dir: str) -> Sources:
    return load_sources(spark, base_dir)


def history_daily(src: Sources) -> DataFrame:
    """The daily table for the whole history, computed from the sources."""
    return daily_count(classified_extract(src, WHOLE_HISTORY))


def history_staging(src: Sources) -> DataFrame:
    return classified_extract(src, WHOLE_HISTORY)


# --- the extract and its parts ---------------------------------------------------------

def partner_period_filter(
    spark: SparkSession, base_dir: str, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END
) -> DataFrame:
    """Proposals the load takes in: allowed partners, issue date in the period."""
    return filter_proposals(_src(spark, base_dir).proposals, [(start, end)])


def enriched_proposal_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filtered proposals joined to lookups and satellites, one row per satellite pair."""
    return enrich(_src(spark, base_dir))


def star_extract_rows(
    spark: SparkSession, base_dir: str, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END
) -> DataFrame:
    """The load's distinct 13-column extract of a period."""
    return star_extract(_src(spark, base_dir), [(start, end)])


def classified_extract_rows(
    spark: SparkSession, base_dir: str, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END
) -> DataFrame:
    """Staging rows of a period: occupation normalised, income banded."""
    return classified_extract(_src(spark, base_dir), [(start, end)])


def occupation_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of every distinct occupation text."""
    occ = _src(spark, base_dir).occupations.select("classe_profissional").distinct()
    return occ.select("classe_profissional", cl.occupation_class("classe_profissional").alias("classe_normalizada"))


def income_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric value of every distinct stated-income text."""
    inc = _src(spark, base_dir).occupations.select("renda_informada").distinct()
    return inc.select("renda_informada", cl.parse_income("renda_informada").alias("renda_valor"))


def income_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income band of every distinct stated-income text."""
    inc = _src(spark, base_dir).occupations.select("renda_informada").distinct()
    return inc.select("renda_informada", cl.income_band("renda_informada").alias("faixa_renda"))


def reference_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load period of every run date in the ledger."""
    return ledger.reference_periods(_src(spark, base_dir).ledger)


def daily_proposal_count(
    spark: SparkSession, base_dir: str, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END
) -> DataFrame:
    """The daily count table of a period, by default the whole history."""
    return daily_count(classified_extract(_src(spark, base_dir), [(start, end)]))


def proposal_grain_rows(
    spark: SparkSession, base_dir: str, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END
) -> DataFrame:
    """Staging of a period with exactly one classified row per filtered proposal."""
    return proposal_grain_staging(_src(spark, base_dir), [(start, end)])


def proposal_grain_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts in which each filtered proposal counts once."""
    return daily_count(proposal_grain_staging(_src(spark, base_dir)))


def refusal_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business group of every refusal reason in the lookup."""
    reasons = _src(spark, base_dir).reasons
    return reasons.select("id", "descricao_motivo_recusa", cl.refusal_group("descricao_motivo_recusa").alias("grupo_recusa"))


def status_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every status in the lookup."""
    st = _src(spark, base_dir).statuses
    return st.select("id", "codigo_status", "descricao_status", cl.outcome("codigo_status").alias("resultado"))


def satellite_fanout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposals counted several times by the extract because a satellite has several rows."""
    src = _src(spark, base_dir)
    return satellite_fanout(src.proposals, src.occupations, src.scores)


def distinct_grain_undercount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per issue day: proposals, joined rows, staging rows and their difference."""
    return jobs.distinct_grain_undercount(_src(spark, base_dir))


def load_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of the history: rows filtered, joined, staged and aggregated."""
    return jobs.load_row_counts(_src(spark, base_dir))


def source_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key checks of the source tables; failing rows go to a quarantine folder of this run."""
    src = _src(spark, base_dir)
    return validate_sources(src, new_run_folder(spark, "quarantine"))


# --- dashboard metrics over the daily table -------------------------------------------------

def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_daily(_src(spark, base_dir))


def origination_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.origination_overview(_daily(spark, base_dir))


def approval_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.approval_rate(_daily(spark, base_dir))


def conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.conversion_funnel(_daily(spark, base_dir))


def partner_vintage_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.partner_vintage_funnel(_daily(spark, base_dir))


def phase_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.phase_breakdown(history_staging(_src(spark, base_dir)))


def decision_engine_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.decision_engine_indicators(history_staging(_src(spark, base_dir)))


def daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.daily_trend(_daily(spark, base_dir))


def monthly_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.monthly_comparison(_daily(spark, base_dir))


def exposure_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.exposure_monthly_trend(_daily(spark, base_dir))


def income_band_mix_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.income_band_mix_monthly(_daily(spark, base_dir))


def vintage_score_approval(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.vintage_score_approval(_daily(spark, base_dir))


def refusal_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.refusal_mix(_daily(spark, base_dir))


def refusal_group_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.refusal_group_trend(_daily(spark, base_dir))


def refusal_group_by_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.refusal_group_by_profile(_daily(spark, base_dir))


def refusal_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.refusal_ranking(_daily(spark, base_dir), k=10)


def profile_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.profile_distribution(_daily(spark, base_dir))


def profile_approval_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.profile_approval(_daily(spark, base_dir))


def credit_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.credit_exposure(_daily(spark, base_dir))


def exposure_by_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.exposure_by_profile(_daily(spark, base_dir))


def limit_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.limit_curve(_daily(spark, base_dir))


def limit_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.limit_quartiles(_daily(spark, base_dir))


def score_cutoff_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.score_cutoffs(_daily(spark, base_dir))


def channel_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.channel_performance(_daily(spark, base_dir))


def store_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.store_performance(_daily(spark, base_dir))


def partner_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.partner_performance(_daily(spark, base_dir))


def store_month_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.store_month_topk(_daily(spark, base_dir), k=10)


def store_activity_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partner and month: active, new, continuing, returning and lapsed stores."""
    return metrics.store_churn(_daily(spark, base_dir))


def refusal_reason_drift(spark: SparkSession, base_dir: str, margin: str = "0.05") -> DataFrame:
    """Refusal groups whose share of a partner's refusals moves from month to month."""
    return monitoring.refusal_drift(_daily(spark, base_dir), margin)


def limit_band_approval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval rate and exposure by income band and band of the granted limit."""
    return monitoring.limit_band_approval(_daily(spark, base_dir))


def population_stability(
    spark: SparkSession, base_dir: str, reference: Period = monitoring.REFERENCE_YEAR
) -> DataFrame:
    """Monthly shift of score profile, income band and occupation class against a reference period."""
    return monitoring.population_stability(_daily(spark, base_dir), reference)


def grain_comparison_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline measures at the load's distinct grain and at proposal grain."""
    src = _src(spark, base_dir)
    distinct = metrics.headline(history_daily(src)).select(F.lit("distinct").alias("grao"), "*")
    proposal = metrics.headline(daily_count(proposal_grain_staging(src))).select(F.lit("proposal").alias("grao"), "*")
    return distinct.unionByName(proposal)


def income_cutoff_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income ranges per occupation class whose approval rate rises from one to the next."""
    return calibration.income_cutoffs(proposal_grain_staging(_src(spark, base_dir)))


def store_trend_breaks(spark: SparkSession, base_dir: str, penalidade: float = trend_breaks.PENALTY) -> DataFrame:
    """Periods of steady weekly volume and approval rate of every store."""
    return trend_breaks.store_trend_breaks(_src(spark, base_dir), penalty=penalidade)


def approval_forecast(spark: SparkSession, base_dir: str, corte: dt.date = FORECAST_FROM) -> DataFrame:
    """How likely each recent proposal is approved, learned from decisions on those issued before ``corte``.

    What was learned and the error on proposals decided since are kept in the run's folder.
    """
    out = new_run_folder(spark, "approval-forecast")
    staging = proposal_grain_staging(_src(spark, base_dir))
    calibration.fit_approval(staging, corte).write.parquet(f"{out}/learned")
    recent = staging.where((F.col("data_emissao") >= F.lit(corte)) & cl.outcome("status_codigo").isin("APPROVED", "REFUSED", "PENDING"))
    scored = calibration.forecast_approval(recent, spark.read.parquet(f"{out}/learned"))
    scored.select("proposta_id", "status_codigo", "probabilidade").write.parquet(f"{out}/forecast")
    scored = spark.read.parquet(f"{out}/forecast")
    calibration.forecast_error(scored).write.parquet(f"{out}/error")
    return scored.select("proposta_id", "probabilidade")


def trailing_store_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active stores and limit quartiles over the last 7, 30 and 90 days, from stored daily summaries."""
    out = new_run_folder(spark, "store-limits")
    summaries.daily_store_limits(_src(spark, base_dir)).write.parquet(out)
    return summaries.trailing_store_limits(spark.read.parquet(out))


# --- estimates for interactive use ---------------------------------------------------------

def approx_limit_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of approved limits per raw partner, over all proposals."""
    src = _src(spark, base_dir)
    approved_ids = src.lookup("statuses").where(F.col("codigo_status") == F.lit("APR")).select(F.col("id").alias("_sid"))
    rows = src.proposals.where(F.col("limite_credito_aprovado").isNotNull()).join(
        approved_ids, F.col("status_id") == F.col("_sid"), "left_semi"
    )
    out = dist.approx_quartiles(rows, ["id_agente_originador"], "limite_credito_aprovado")
    return out.select(
        "id_agente_originador",
        F.col("linhas").cast("bigint").alias("linhas"),
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("p25", "p50", "p75")],
    )


def approx_distinct_stores(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate active stores (HyperLogLog++) and exact proposals per partner and month."""
    rows = filter_proposals(_src(spark, base_dir).proposals)
    return rows.groupBy("id_agente_originador", month_start("data_emissao").alias("mes")).agg(
        F.approx_count_distinct("id_lojista", rsd).cast("bigint").alias("lojas"),
        F.count(F.lit(1)).alias("propostas"),
    )


# --- change feed ----------------------------------------------------------------------------

def feed_version_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed with one row per version (first arrival), written and read back."""
    out = new_run_folder(spark, "feed-dedup")
    feed.dedup_versions(_src(spark, base_dir).versions).write.parquet(out)
    return spark.read.schema(PROPOSAL_VERSIONS).parquet(out)


def change_feed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current proposal table after every landed version, written and read back."""
    src = _src(spark, base_dir)
    out = new_run_folder(spark, "current-proposals")
    feed.upsert_proposals(src.proposals, src.versions).write.parquet(out)
    return spark.read.schema(PROPOSALS).parquet(out)


def proposal_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of every proposal with its validity period, written and read back."""
    src = _src(spark, base_dir)
    out = new_run_folder(spark, "proposal-history")
    feed.proposal_history(src.proposals, src.versions).write.parquet(out)
    return spark.read.parquet(out)


def closed_month_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's figures as last published against today's, after all landed changes."""
    src = _src(spark, base_dir)
    states = feed.published_and_current(src.proposals, src.versions)
    marks = ("publicada", "atual")
    daily = daily_count(classified_extract(src.with_proposals(states), WHOLE_HISTORY, marks=marks), marks)
    months = spark.createDataFrame([(start,) for start, _ in month_periods(HISTORY_START, HISTORY_END)], "mes date")
    return monitoring.restated_months(daily, months)


def open_proposal_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposals waiting for a decision at the end of each day, by review phase."""
    src = _src(spark, base_dir)
    return lifecycle.open_backlog(src, feed.proposal_history(src.proposals, src.versions))


def time_to_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partner, the share of proposals still undecided after each number of days."""
    src = _src(spark, base_dir)
    return lifecycle.time_to_decision(src, feed.proposal_history(src.proposals, src.versions))


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return feed.status_transitions(src.proposals, src.versions, src.statuses)


def late_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.late_changes(_src(spark, base_dir).versions)


def feed_landing_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, how long proposal versions take from source change to landing."""
    return feed.landing_delay(_src(spark, base_dir).versions)


def upserted_daily_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table over the current proposals (every landed version applied)."""
    src = _src(spark, base_dir)
    current = feed.upsert_proposals(src.proposals, src.versions)
    return history_daily(src.with_proposals(current))


# --- run ledger -----------------------------------------------------------------------------

def ledger_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.run_summary(_src(spark, base_dir).ledger)


def pending_load_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.pending_periods(_src(spark, base_dir).ledger)


# --- loads into stored tables -------------------------------------------------------------------

def _warehouse(spark: SparkSession, name: str) -> jobs.Warehouse:
    return jobs.open_warehouse(spark, new_run_folder(spark, name))


def daily_period_load(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Forced daily load for ``as_of`` into a fresh warehouse; the period's daily rows afterwards."""
    src = _src(spark, base_dir)
    wh = _warehouse(spark, "daily-load")
    res = jobs.daily_period_load(src, wh, as_of, force=True)
    return wh.daily.read(res.periods)


def staging_period_load(
    spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1]
) -> DataFrame:
    """Load a period into staging over a table that holds the month before; the period's stored rows."""
    src = _src(spark, base_dir)
    wh = _warehouse(spark, "staging-load")
    jobs.staging_period_load(src, wh, *reference_period(start.replace(day=1)))
    return jobs.staging_period_load(src, wh, start, end)


def daily_aggregate_refresh(
    spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1]
) -> DataFrame:
    """Stage a period, then rebuild its daily rows from stored staging."""
    src = _src(spark, base_dir)
    wh = _warehouse(spark, "daily-refresh")
    jobs.staging_period_load(src, wh, start, end)
    return jobs.daily_aggregate_refresh(wh, start, end)


def history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill every month of the history; the final daily table."""
    src = _src(spark, base_dir)
    wh = _warehouse(spark, "backfill")
    jobs.history_backfill(src, wh)
    return wh.daily.read()


def semantic_model_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the history, then publish the dashboard's measure table from the stored daily table."""
    src = _src(spark, base_dir)
    wh = _warehouse(spark, "measures")
    jobs.history_backfill(src, wh)
    path = f"{wh.root}/measures"
    monitoring.measure_table(wh.daily.read()).write.parquet(path)
    return spark.read.parquet(path)


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill, then compare stored staging and daily tables day by day (audit rows stored)."""
    src = _src(spark, base_dir)
    wh = _warehouse(spark, "reconcile")
    jobs.history_backfill(src, wh)
    return jobs.store_reconciliation(wh)


def ledger_catch_up_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every pending period of the source ledger and record each success."""
    src = _src(spark, base_dir)
    wh = _warehouse(spark, "catch-up")
    pending = ledger.pending_periods(wh.read_ledger(src.ledger))
    return jobs.catch_up_load(src, wh, pending)


def month_reload_after_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill, then reload 2024-12-01 alone over the current proposals; the whole daily table."""
    src = _src(spark, base_dir)
    wh = _warehouse(spark, "month-reload")
    jobs.history_backfill(src, wh)
    current_path = f"{wh.root}/current_proposals"
    feed.upsert_proposals(src.proposals, src.versions).write.parquet(current_path)
    current = spark.read.schema(PROPOSALS).parquet(current_path)
    jobs.daily_period_load(src.with_proposals(current), wh, dt.date(2024, 12, 2), force=True)
    return wh.daily.read()


def load_failure_retry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop a forced load between its two writes, retry it; December's daily rows afterwards."""
    src = _src(spark, base_dir)
    wh = _warehouse(spark, "failure-retry")

    def stop() -> None:
        raise jobs.StopRequested("stopped between the staging and daily writes")

    try:
        jobs.daily_period_load(src, wh, DEFAULT_AS_OF, force=True, stop_after_staging=stop)
    except jobs.StopRequested:
        pass
    jobs.daily_period_load(src, wh, DEFAULT_AS_OF, force=True)
    return wh.daily.read([DEFAULT_PERIOD])


HISTORY = (HISTORY_START, HISTORY_END)

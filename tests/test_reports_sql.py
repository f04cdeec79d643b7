"""Each report against its plain-SQL statement, run by DuckDB over the same files."""

from __future__ import annotations

import pytest

from originlens.plans import reports
from originlens.plans.reports_sql import REPORT_SQL
from tests.conftest import assert_same_rows, duckdb_over

REPORTS = {
    "open_proposal_backlog": reports.open_proposal_backlog,
    "time_to_decision": reports.time_to_decision,
    "partner_period_filter": reports.partner_period_filter,
    "enriched_proposal_rows": reports.enriched_proposal_rows,
    "star_extract": reports.star_extract_rows,
    "classified_extract": reports.classified_extract_rows,
    "occupation_class": reports.occupation_classes,
    "income_parse": reports.income_values,
    "income_band": reports.income_bands,
    "outcome_classification": reports.status_outcomes,
    "refusal_normalisation": reports.refusal_groups,
    "daily_proposal_count": reports.daily_proposal_count,
    "origination_overview": reports.origination_overview,
    "approval_rate": reports.approval_rate,
    "conversion_funnel": reports.conversion_funnel,
    "refusal_mix": reports.refusal_mix,
    "refusal_ranking": reports.refusal_ranking,
    "credit_exposure": reports.credit_exposure,
    "feed_version_dedup": reports.feed_version_dedup,
    "change_feed_upsert": reports.change_feed_upsert,
    "proposal_grain_staging": reports.proposal_grain_rows,
    "channel_performance": reports.channel_performance,
    "store_performance": reports.store_performance,
    "partner_performance": reports.partner_performance,
    "store_month_topk": reports.store_month_topk,
    "satellite_fanout_report": reports.satellite_fanout_report,
    "upserted_daily_count": reports.upserted_daily_count,
    "status_transitions": reports.status_transitions,
    "late_change_report": reports.late_change_report,
    "refusal_group_trend": reports.refusal_group_trend,
    "exposure_monthly_trend": reports.exposure_monthly_trend,
    "partner_vintage_funnel": reports.partner_vintage_funnel,
    "profile_approval_crosstab": reports.profile_approval_crosstab,
    "income_band_mix_monthly": reports.income_band_mix_monthly,
    "vintage_score_approval": reports.vintage_score_approval,
    "refusal_group_by_profile": reports.refusal_group_by_profile,
    "monthly_comparison": reports.monthly_comparison,
    "daily_trend": reports.daily_trend,
    "phase_breakdown": reports.phase_breakdown,
    "decision_engine_indicators": reports.decision_engine_indicators,
    "profile_distribution": reports.profile_distribution,
    "exposure_by_profile": reports.exposure_by_profile,
    "score_cutoff_table": reports.score_cutoff_table,
    "limit_curve": reports.limit_curve,
    "limit_quartiles": reports.limit_quartiles,
    "grain_comparison_metrics": reports.grain_comparison_metrics,
    "distinct_grain_undercount": reports.distinct_grain_undercount,
    "daily_period_load": reports.daily_period_load,
    "staging_period_load": reports.staging_period_load,
    "daily_aggregate_refresh": reports.daily_aggregate_refresh,
    "history_backfill": reports.history_backfill,
    "reference_period": reports.reference_periods,
    "ledger_run_summary": reports.ledger_run_summary,
    "pending_load_periods": reports.pending_load_periods,
    "load_row_counts": reports.load_row_counts,
    "load_failure_retry": reports.load_failure_retry,
    "load_reconciliation": reports.load_reconciliation,
    "ledger_catch_up_load": reports.ledger_catch_up_load,
    "month_reload_after_changes": reports.month_reload_after_changes,
    "proposal_grain_daily": reports.proposal_grain_daily,
    "store_activity_churn": reports.store_activity_churn,
}


def test_every_statement_has_a_report():
    assert set(REPORT_SQL) == set(REPORTS)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    df = REPORTS[name](spark, base)
    cur = duckdb_over(base).execute(REPORT_SQL[name])
    sql_columns = [d[0] for d in cur.description]
    assert df.columns == sql_columns
    assert_same_rows(df.collect(), cur.fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_approx_distinct_stores_within_tolerance(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {(r[0], r[1]): (r[2], r[3]) for r in reports.approx_distinct_stores(spark, base).collect()}
    exact = duckdb_over(base).execute(
        "SELECT id_agente_originador, CAST(date_trunc('month', data_emissao) AS DATE), "
        "count(DISTINCT id_lojista), count(*) "
        f"FROM ({REPORT_SQL['partner_period_filter']}) GROUP BY 1, 2"
    ).fetchall()
    assert set(got) == {(r[0], r[1]) for r in exact}
    for partner, mes, stores, rows in exact:
        lojas, propostas = got[(partner, mes)]
        assert propostas == rows
        assert abs(lojas - stores) <= 0.05 * stores


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_approx_limit_quartiles_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r["id_agente_originador"]: r for r in reports.approx_limit_quartiles(spark, base).collect()}
    limits = duckdb_over(base).execute(
        "SELECT p.id_agente_originador, p.limite_credito_aprovado FROM proposta_credito p "
        "JOIN status_proposta s ON s.id = p.status_id "
        "WHERE s.codigo_status = 'APR' AND p.limite_credito_aprovado IS NOT NULL"
    ).fetchall()
    by_partner: dict = {}
    for partner, limit in limits:
        by_partner.setdefault(partner, []).append(limit)
    assert set(got) == set(by_partner)
    for partner, values in by_partner.items():
        row, n = got[partner], len(values)
        assert row["linhas"] == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            at_most = sum(v <= row[col] for v in values)
            below = sum(v < row[col] for v in values)
            slack = n / 10_000 + 1
            assert at_most >= p * n - slack and below <= p * n + slack, (partner, col)

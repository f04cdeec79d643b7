"""Monitoring reports on hand-made rows (partners, stores and counts made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from originlens.operators import monitoring
from originlens.sources.schemas import PROPOSAL_VERSIONS, PROPOSALS

D = dt.date
T = dt.datetime
DAILY = (
    "id_agente_originador string, data_emissao date, status_codigo string, canal_atendimento string, "
    "classe_profissional string, faixa_renda string, descricao_motivo_recusa string, "
    "limite_credito_aprovado decimal(18,2), perfil_score string, quantidade_propostas long"
)


def daily(spark, rows):
    """Rows of (partner, day, status, reason, limit, score, count, income band), the rest the same everywhere."""
    full = [
        (p, day, st, "Balcao", "OUTROS", band, why, limit and Decimal(limit), score, n)
        for p, day, st, why, limit, score, n, band in rows
    ]
    return spark.createDataFrame(full, DAILY)


def test_refusal_drift_compares_with_the_previous_calendar_month(spark):
    rows = [
        ("P", D(2024, 1, 5), "REC", "score baixo", None, "A", 50, "x"),
        ("P", D(2024, 1, 6), "REC", "Bureau", None, "A", 50, "x"),
        ("P", D(2024, 2, 6), "REC", "SCORE", None, "A", 55, "x"),
        ("P", D(2024, 2, 6), "REC", None, None, "A", 45, "x"),
        ("P", D(2024, 2, 6), "APR", "SCORE", None, "A", 999, "x"),
        ("P", D(2024, 4, 1), "REC", "SCORE", None, "A", 1, "x"),
    ]
    got = {(r.mes.month, r.grupo_recusa): tuple(r)[3:] for r in monitoring.refusal_drift(daily(spark, rows)).collect()}
    assert got.keys() == {
        (1, "SCORE"), (1, "RESTRICAO EM BUREAU"), (2, "SCORE"), (2, "RESTRICAO EM BUREAU"), (2, None), (4, "SCORE"),
    }
    assert got[1, "SCORE"] == (50, 0.5, None, None, False)
    # 0.50 to 0.55 is a move of exactly the margin.
    assert got[2, "SCORE"] == (55, 0.55, 0.5, pytest.approx(0.05), False)
    assert got[2, "RESTRICAO EM BUREAU"] == (0, 0.0, 0.5, -0.5, True)
    assert got[2, None] == (45, 0.45, 0.0, 0.45, True)
    assert got[4, "SCORE"] == (1, 1.0, None, None, False)


def test_limit_bands_share_the_thresholds_of_income(spark):
    rows = [
        ("P", D(2024, 1, 5), "APR", None, "5500.00", "A", 2, "low"),
        ("P", D(2024, 1, 5), "APR", None, "0", "A", 1, "low"),
        ("P", D(2024, 1, 5), "APR", None, None, "A", 3, "low"),
        ("P", D(2024, 1, 5), "REC", None, "9000", "A", 4, "low"),
        ("P", D(2024, 1, 5), "EXP", None, None, "A", 90, "low"),
        ("P", D(2024, 1, 5), "REC", None, None, "A", 4, "high"),
    ]
    got = {tuple(r) for r in monitoring.limit_band_approval(daily(spark, rows)).collect()}
    assert got == {
        ("low", "MAIS DE 5 S.M.", 2, 0.2, Decimal("11000.00")),
        ("low", "MENOS DE 1 S.M.", 1, 0.1, Decimal("0.00")),
        ("low", None, 3, 0.3, Decimal("0.00")),
    }


def test_population_stability_counts_values_missing_on_either_side(spark):
    rows = [
        ("P", D(2023, 5, 5), "APR", None, None, "A", 60, "x"),
        ("P", D(2023, 6, 5), "APR", None, None, None, 40, "x"),
        ("P", D(2024, 1, 5), "REC", None, None, "A", 5, "x"),
        ("P", D(2024, 1, 9), "REC", None, None, "B", 5, "x"),
    ]
    got = {(r.mes, r.caracteristica): (r.propostas, r.indice) for r in monitoring.population_stability(daily(spark, rows)).collect()}
    month = D(2024, 1, 1)
    score = sum((a - r) * math.log(a / r) for a, r in [(0.5, 0.6), (0.5, 0.0001), (0.0001, 0.4)])
    assert got == {
        (month, "perfil_score"): (10, pytest.approx(score)),
        (month, "faixa_renda"): (10, 0.0),
        (month, "classe_profissional"): (10, 0.0),
    }


def test_measure_table_adds_up_over_each_filter(spark):
    rows = [
        ("P", D(2024, 1, 5), "APR", None, "100.50", "A", 2, "x"),
        ("P", D(2024, 1, 6), "ABA", None, None, "A", 5, "x"),
        ("Q", D(2024, 2, 5), "REC", None, None, "A", 2, "x"),
    ]
    table = monitoring.measure_table(daily(spark, rows)).collect()
    got = {tuple(r)[:5]: tuple(r)[5:] for r in table}
    # Month and partner give 2 full, 2 + 2 half and 1 open combination; three filters hold one value each.
    assert len(table) == len(got) == 7 * 8
    assert got[None, None, None, None, None] == (9, 4, 2, 2, 0.5, Decimal("201.00"), 100.5)
    assert got[D(2024, 1, 1), "P", None, "OUTROS", None] == (7, 2, 2, 0, 1.0, Decimal("201.00"), 100.5)
    assert got[None, "Q", "Balcao", None, "x"] == (2, 2, 0, 2, 0.0, Decimal("0.00"), None)


def _proposal(pid, day, status):
    return (pid, 1, "P", day, status, None, None, None, None)


def _versions(spark, rows):
    """Versions of (id, proposal, day, status, changed, landed)."""
    full = [
        dict(zip([f.name for f in PROPOSALS.fields], _proposal(pid, day, st)), versao_id=v, atualizado_em=at, recebido_em=got)
        for v, pid, day, st, at, got in rows
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in PROPOSAL_VERSIONS.fields) for r in full], PROPOSAL_VERSIONS)


@pytest.fixture
def landed(spark):
    snapshot = spark.createDataFrame([_proposal(1, D(2024, 1, 5), 1), _proposal(2, D(2024, 1, 5), 1)], PROPOSALS)
    versions = _versions(
        spark,
        [
            # Lands before January's last reload, then again after it.
            (10, 1, D(2024, 1, 5), 2, T(2024, 1, 10), T(2024, 1, 11)),
            (10, 1, D(2024, 1, 5), 2, T(2024, 1, 10), T(2024, 3, 1)),
            # Newer state that lands after the reload and moves the issue date.
            (11, 1, D(2024, 2, 5), 3, T(2024, 1, 20), T(2024, 2, 1)),
            # Older state that lands last: never the current one.
            (12, 1, D(2024, 1, 5), 4, None, T(2024, 1, 30)),
            # A proposal that the snapshot lacks, landing too late for its month.
            (13, 3, D(2024, 1, 7), 5, T(2024, 1, 8), T(2024, 2, 2)),
        ],
    )
    return snapshot, versions

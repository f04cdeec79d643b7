"""Income cut-offs, forecasts, trend breaks and trailing summaries against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from originlens.functions.classify import outcome, parse_income
from originlens.operators import calibration, trend_breaks
from originlens.operators.extract import filter_proposals, proposal_grain_staging
from originlens.plans import reports
from originlens.sources.tables import load_sources


def _outcomes(spark, base):
    src = load_sources(spark, base)
    rows = filter_proposals(src.proposals).join(src.statuses, F.col("status_id") == F.col("id"), "left")
    return rows.withColumn("outcome", outcome("codigo_status"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_income_cutoffs_are_the_best_rising_curve(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    staging = proposal_grain_staging(load_sources(spark, base))
    rows = staging.select("classe_profissional", parse_income("renda_informada"), outcome("status_codigo")).collect()
    counts = defaultdict(lambda: [0, 0])
    for name, income, result in rows:
        if result in ("APPROVED", "REFUSED"):
            counts[name, income][0] += 1
            counts[name, income][1] += result == "APPROVED"
    want = set()
    for name in {name for name, _ in counts}:
        # The curve at i is the largest, over starts up to i, of the least mean from there to any later end.
        points = sorted((income, *c) for (n, income), c in counts.items() if n == name)
        n, a = (np.cumsum([0, *column]) for column in list(zip(*points))[1:])
        means = np.full((len(points), len(points)), np.inf)
        for i in range(len(points)):
            means[i, i:] = (a[i + 1 :] - a[i]) / (n[i + 1 :] - n[i])
        least = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
        rate = [round(float(least[: i + 1, i].max()), 12) for i in range(len(points))]
        for _, group in itertools.groupby(range(len(points)), key=rate.__getitem__):
            group = list(group)
            first, last = group[0], group[-1]
            want.add((name, points[first][0], points[last][0], int(n[last + 1] - n[first]), int(a[last + 1] - a[first])))
    got = reports.income_cutoff_curve(spark, base).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    assert all(math.isclose(r["taxa"], r["aprovadas"] / r["decididas"]) for r in got)


def _best_cut(series, cost, penalty):
    """The best of all cuts of a short series, tried one by one."""
    weeks, found = len(series), []
    for size in range(weeks):
        for breaks in itertools.combinations(range(1, weeks), size):
            edges = [0, *breaks, weeks]
            total = sum(cost(series[i:j]) + penalty for i, j in zip(edges, edges[1:]))
            found.append((total, len(edges), edges))
    least = min(total for total, *_ in found)
    return min((size, edges) for total, size, edges in found if total <= least + 1e-6)[1]


def _plain_volume(part):
    n = sum(w[0] for w in part)
    return -2 * n * math.log(n / len(part)) if n else 0.0


def _plain_approval(part):
    e, a = sum(w[1] for w in part), sum(w[2] for w in part)
    return -2 * sum(x * math.log(x / e) for x in (a, e - a) if x)


@pytest.mark.parametrize("penalty", [0.5, 3.0, 15.0])
def test_cuts_equal_the_best_of_all(penalty):
    rng = random.Random(4)
    pairs = ((trend_breaks._volume_cost, _plain_volume), (trend_breaks._approval_cost, _plain_approval))
    for _ in range(60):
        high = rng.choice([1, 5, 40])
        series = []
        for week in range(8):
            n = rng.randrange(high + 1) * (3 if week > 4 else 1)
            e = rng.randrange(n + 1)
            series.append((n, e, rng.randrange(e + 1)))
        totals = np.cumsum([(0, 0, 0), *series], axis=0)[None]
        for fast, plain in pairs:
            breaks, edges = trend_breaks.first_breaks(totals, fast, penalty)[0], [0]
            while edges[-1] < 8:
                edges.append(int(breaks[edges[-1]]))
            assert edges == _best_cut(series, plain, penalty)


def test_stores_are_cut_over_all_weeks(spark, data_root):
    base = f"{data_root}/odd"
    first, last = dt.date(2023, 1, 2), dt.date(2024, 12, 29)
    rows = _outcomes(spark, base).where(F.col("data_emissao").between(first, last)).select("id_lojista", "outcome").collect()
    volume = Counter(r[0] for r in rows)
    approved = Counter(r[0] for r in rows if r[1] == "APPROVED")
    got = defaultdict(list)
    for r in reports.store_trend_breaks(spark, base).collect():
        got[r["id_lojista"], r["indicador"]].append(r)
    assert {store for store, _ in got} == set(volume)
    for (store, name), periods in got.items():
        periods.sort(key=lambda r: r["inicio"])
        assert periods[0]["inicio"] == first and periods[-1]["fim"] == last
        assert all(a["fim"] + dt.timedelta(1) == b["inicio"] for a, b in zip(periods, periods[1:]))
        if name == "volume":
            weeks = [((r["fim"] - r["inicio"]).days + 1) / 7 for r in periods]
            assert math.isclose(sum(w * r["nivel"] for w, r in zip(weeks, periods)), volume[store])
        elif len(periods) == 1 and approved[store] == 0:
            assert not periods[0]["nivel"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_forecast_is_about_as_good_as_the_score_table(spark, data_root, folder):
    base, cut = f"{data_root}/{folder}", dt.date(2024, 10, 1)
    columns = ["proposta_id", "data_emissao", "perfil_score", outcome("status_codigo").alias("outcome")]
    rows = proposal_grain_staging(load_sources(spark, base)).select(*columns).collect()
    learned = defaultdict(lambda: [0, 0])
    for r in rows:
        if r["data_emissao"] < cut and r["outcome"] in ("APPROVED", "REFUSED"):
            for key in (r["perfil_score"], "all"):
                learned[key][0] += 1
                learned[key][1] += r["outcome"] == "APPROVED"
    recent = [r for r in rows if r["data_emissao"] >= cut and r["outcome"] in ("APPROVED", "REFUSED", "PENDING")]
    got = {r["proposta_id"]: r["probabilidade"] for r in reports.approval_forecast(spark, base).collect()}
    assert set(got) == {r["proposta_id"] for r in recent}
    assert all(0 <= p <= 1 for p in got.values())
    errors = [0.0, 0.0]
    for r in recent:
        if r["outcome"] != "PENDING":
            n, a = learned[r["perfil_score"]] if r["perfil_score"] in learned else learned["all"]
            hit = r["outcome"] == "APPROVED"
            errors[0] += (got[r["proposta_id"]] - hit) ** 2
            errors[1] += (a / n - hit) ** 2
    assert errors[0] <= 1.02 * errors[1]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_trailing_summaries_stay_within_their_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    days = defaultdict(list)
    columns = ["id_agente_originador", "data_emissao", "id_lojista", "codigo_status", "limite_credito_aprovado"]
    for partner, day, store, code, limit in _outcomes(spark, base).select(*columns).collect():
        days[partner, day].append((store, limit if code == "APR" else None))
    got = {(r["id_agente_originador"], r["dia"], r["janela"]): r for r in reports.trailing_store_limits(spark, base).collect()}
    seen = 0
    for partner in {partner for partner, _ in days}:
        for i, span in itertools.product(range(731), (7, 30, 90)):
            day = dt.date(2023, 1, 1) + dt.timedelta(i)
            rows = [r for k in range(span) for r in days.get((partner, day - dt.timedelta(k)), [])]
            if not rows:
                assert (partner, day, span) not in got
                continue
            seen += 1
            row, stores = got[partner, day, span], len({s for s, _ in rows if s is not None})
            limits = [limit for _, limit in rows if limit is not None]
            assert (row["propostas"], row["com_limite"]) == (len(rows), len(limits))
            assert abs(row["lojas"] - stores) <= 0.05 * stores
            for p in (25, 50, 75):
                value, n = row[f"p{p}"], len(limits)
                if not n:
                    assert value is None
                    continue
                assert value in limits
                assert sum(x <= value for x in limits) >= (p / 100 - 0.01) * n
                assert sum(x < value for x in limits) <= (p / 100 + 0.01) * n
    assert seen == len(got)


def test_forecast_rests_on_no_later_knowledge(spark, data_root):
    """Status, phase, refusal reason and limit of a proposal don't change its forecast."""
    staging = proposal_grain_staging(load_sources(spark, f"{data_root}/sf0.001"))
    learned = calibration.fit_approval(staging, dt.date(2024, 10, 1)).cache()
    changed = staging.withColumns(
        {
            "status_codigo": F.lit("PEN"),
            "nome_fase_analise": F.lit("FRAUDE"),
            "descricao_motivo_recusa": F.lit("x"),
            "limite_credito_aprovado": F.lit(1).cast("decimal(18,2)"),
        }
    )
    before, after = (calibration.forecast_approval(df, learned).select("proposta_id", "probabilidade") for df in (staging, changed))
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))

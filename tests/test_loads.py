"""Period loads: the stored tables equal a from-scratch computation, and reruns change nothing."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from originlens.operators.extract import  joined_row_counts
from originlens.plans import reports
from originlens.sources.tables import load_sources
from tests.conftest import assert_same_rows


def test_joined_rows_sort_only_the_counts_above_one(spark, data_root, capsys):
    src = load_sources(spark, f"{data_root}/odd")
    day = dt.date(2024, 1, 1)
    proposals = spark.createDataFrame(
        [(i, "PARCEIRO_CARTAO", day) for i in (1, 2, 3, 3, 4, None)], "proposta_id bigint, id_agente_originador string, data_emissao date"
    )
    occupations = spark.createDataFrame([(i,) for i in (1, 3, 3, 4, 4, None, None)], "proposta_id bigint")
    scores = spark.createDataFrame([(i,) for i in (1, 3, 3, 3, 9, 9)], "proposta_id bigint")
    counts = joined_row_counts(replace(src, proposals=proposals, occupations=occupations, scores=scores), F.col("data_emissao"))
    # Ids 1, 2 and NULL give one row each, 4 gives two, and 3 gives six for each of its two proposals.
    assert [tuple(r) for r in counts.collect()] == [(day, 1 + 1 + 1 + 2 + 6 + 6)]
    counts.explain()
    assert re.search(r"Filter .* > 1\)$", capsys.readouterr().out, re.MULTILINE)


def test_reports_take_a_period(spark, data_root):
    base = f"{data_root}/sf0.001"
    start, end = dt.date(2024, 2, 10), dt.date(2024, 3, 5)
    inside = F.col("data_emissao").between(start, end)
    for report in (reports.partner_period_filter, reports.star_extract_rows, reports.daily_proposal_count):
        assert_same_rows(report(spark, base, start, end).collect(), report(spark, base).where(inside).collect())
    loaded = reports.staging_period_load(spark, base, start, end)
    assert_same_rows(loaded.collect(), reports.classified_extract_rows(spark, base, start, end).collect())

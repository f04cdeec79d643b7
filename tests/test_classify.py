"""Classification rules on hand-made edge values (made up for the test)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from originlens.functions import classify as cl


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


INCOMES = [
    ("3000", 3000.0),
    ("3000,50", 3000.5),
    (" 2500 ", 2500.0),
    ("5.500", 5.5),
    ("1e4", 10000.0),
    ("1E-2", 0.01),
    (".5", 0.5),
    ("7.", 7.0),
    ("-1200", -1200.0),
    ("+800", 800.0),
    ("inf", math.inf),
    ("-Infinity", -math.inf),
    ("INF", math.inf),
    ("1.234,56", 0.0),
    ("R$ 3000", 0.0),
    ("1_500", 0.0),
    ("0x1p12", 0.0),
    ("1500d", 0.0),
    ("nan", 0.0),
    ("n/d", 0.0),
    ("NULL", 0.0),
    ("", 0.0),
    ("1500\n", 0.0),
    (None, 0.0),
]


def test_parse_income(spark):
    got = _one_column(spark, [t for t, _ in INCOMES], cl.parse_income)
    assert got == [v for _, v in INCOMES]


BANDS = [
    ("5500", "MAIS DE 5 S.M."),
    ("5499.99", "4 A 5 S.M."),
    ("4400", "4 A 5 S.M."),
    ("3300", "3 A 4 S.M."),
    ("2200", "2 A 3 S.M."),
    ("1100", "1 A 2 S.M."),
    ("1099,99", "MENOS DE 1 S.M."),
    ("-inf", "MENOS DE 1 S.M."),
    ("inf", "MAIS DE 5 S.M."),
    ("1e4", "MAIS DE 5 S.M."),
    ("abc", "MENOS DE 1 S.M."),
    (None, "MENOS DE 1 S.M."),
]


def test_income_band(spark):
    got = _one_column(spark, [t for t, _ in BANDS], cl.income_band)
    assert got == [b for _, b in BANDS]


def test_bands_never_fall_as_income_rises(spark):
    values = [str(v) for v in range(0, 8000, 50)]
    got = _one_column(spark, values, cl.income_band)
    order = {label: i for i, label in enumerate(cl.BAND_LABELS)}
    ranks = [order[b] for b in got]
    assert ranks == sorted(ranks)


OCCUPATIONS = [
    ("aposentado, pensioni\ufb06a", "OUTROS"),  # a ligature is one letter, not two
    ("empregado", "EMPREGADO"),
    ("Autonomo", "AUTONOMO"),
    ("Autônomo", "OUTROS"),
    ("EMPREGADO ", "OUTROS"),
    ("aposentado, pensionista", "APOSENTADO, PENSIONISTA"),
    ("APOSENTADO,PENSIONISTA", "OUTROS"),
    ("funcionario publico", "FUNCIONARIO PUBLICO"),
    ("", "OUTROS"),
    (None, "OUTROS"),
]


def test_occupation_class(spark):
    got = _one_column(spark, [t for t, _ in OCCUPATIONS], cl.occupation_class)
    assert got == [c for _, c in OCCUPATIONS]


REASONS = [
    ("Score baixo no bureau", "RESTRICAO EM BUREAU"),
    ("Cliente negativado", "RESTRICAO EM BUREAU"),
    ("Pontuação insuficiente", "SCORE"),
    ("  score  ", "SCORE"),
    ("Renda divergente", "DADOS DIVERGENTES"),
    ("Dados DIVERGENTES", "DADOS DIVERGENTES"),
    ("Renda incompatível", "RENDA INCOMPATIVEL"),
    ("Política interna", "OUTROS"),
    ("", "OUTROS"),
    (None, None),
]


def test_refusal_group(spark):
    got = _one_column(spark, [t for t, _ in REASONS], cl.refusal_group)
    assert got == [g for _, g in REASONS]


@pytest.mark.parametrize(
    "code,expected",
    [("APR", "APPROVED"), ("REC", "REFUSED"), ("ANA", "PENDING"), ("PEN", "PENDING"), ("ABA", "ABANDONED"),
     ("CAN", "ABANDONED"), ("EXP", "EXPIRED"), ("APR ", "UNKNOWN"), ("apr", "UNKNOWN"), (None, "UNKNOWN")],
)
def test_outcome(spark, code, expected):
    assert _one_column(spark, [code], cl.outcome) == [expected]


def test_refusal_group_folds_every_accented_latin_letter(spark):
    texts = ["ŠCŌRĚ", "bũřęaŭ", "Pontuação", "ṘẼṆḌẠ"]
    assert _one_column(spark, texts, cl.refusal_group) == [
        "SCORE", "RESTRICAO EM BUREAU", "SCORE", "RENDA INCOMPATIVEL",
    ]

"""Corrections of the daily table against the table computed anew after each day."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from originlens.operators.extract import keep_likely_ids
from originlens.sources.schemas import DAILY_KEYS


def _counts(daily):
    return Counter({tuple(r)[:-1]: r["quantidade_propostas"] for r in daily.select(*DAILY_KEYS, "quantidade_propostas").collect()})


def test_rows_are_found_by_several_columns_with_nulls(spark):
    rows = spark.createDataFrame([(i, None if i % 2 else f"t{i}") for i in range(1000)], "a long, b string")
    wanted = rows.where("a < 10")
    likely = {r["a"] for r in keep_likely_ids(rows, wanted, 10, ("a", "b")).collect()}
    assert set(range(10)) <= likely and len(likely) < 300

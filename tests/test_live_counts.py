"""Live counts do not depend on how the feed is split, repeated or replayed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from originlens.sources.schemas import PROPOSAL_VERSIONS, STATUSES
from originlens.sources.tables import load_sources
from originlens.streaming.live_counts import LiveCounts
from tests.conftest import assert_same_rows


def test_any_split_gives_the_same_counts(spark, data_root, tmp_path):
    src = load_sources(spark, f"{data_root}/odd")
    whole = LiveCounts(src.statuses, str(tmp_path / "whole"))
    whole.add(src.versions, 0)
    split = LiveCounts(src.statuses, str(tmp_path / "split"))
    # Repeated deliveries, and tied ones, fall into different batches in either order.
    part = F.pmod(F.xxhash64(*src.versions.columns), F.lit(3))
    for batch_id, i in [(0, 2), (1, 0), (1, 0), (2, 1), (2, 1)]:  # a stop repeats the latest batch
        split.add(src.versions.where(part == i), batch_id)
    split.add(src.versions, 3)
    assert_same_rows(split.current().collect(), whole.current().collect())


# Made up: five versions of one partner; status 1 is approved.
def _version(number, changed, landed, partner="PARCEIRO_CARTAO"):
    return (number, number, 1, partner, dt.date(2024, 1, 1), 1, 1, None, 1, None, changed, landed)


def test_hours_are_published_once_they_close(spark, tmp_path):
    day = dt.datetime(2024, 5, 1)
    at = lambda hour, minute=0: day + dt.timedelta(hours=hour, minutes=minute)
    live = LiveCounts(spark.createDataFrame([(1, "APR", "x")], STATUSES), str(tmp_path / "live"))
    batches = [
        [_version(1, at(10, 5), at(10, 6)), _version(2, at(11, 5), at(11, 6))],
        [_version(3, at(10, 59), at(11, 59)), _version(4, None, at(12)), _version(5, at(12), at(12, 1), "OUTRO")],
        [_version(6, at(10, 30), at(12, 2))],
    ]
    for i, rows in enumerate(batches):
        live.add(spark.createDataFrame(rows, PROPOSAL_VERSIONS), i)
    published = {(r["batch_id"], r["hora"], r["alteracoes"], r["aprovadas"]) for r in live.published.read().collect()}
    assert published == {(1, at(10), 2, 2)}
    assert {(r["versao_id"], r["sinal"]) for r in live.aside.read().collect()} == {(4, 1), (6, 1)}
    current = {r["hora"]: (r["alteracoes"], r["atrasadas"]) for r in live.current().collect()}
    assert current == {at(10): (2, 1), at(11): (1, 0)}

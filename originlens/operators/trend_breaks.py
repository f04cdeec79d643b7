"""When a store's weekly volume or approval rate moved to a new level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from originlens.functions.classify import outcome
from originlens.operators.extract import PARTNERS, filter_proposals
from originlens.sources.tables import Sources

# The first Monday and the number of whole weeks of the history.
FIRST_MONDAY = dt.date(2023, 1, 2)
WEEKS = 104
# What one more period costs, and the difference up to which costs count as equal.
PENALTY = 15.0
EQUAL = 1e-6
# Stores that one step cuts together.
STORES = 512

PERIODS = "id_lojista long, indicador string, de int, ate int, nivel double"


def store_trend_breaks(
    src: Sources,
    first_monday: dt.date = FIRST_MONDAY,
    weeks: int = WEEKS,
    penalty: float = PENALTY,
    partners: Sequence[str] = PARTNERS,
) -> DataFrame:
    """Each store's weeks cut into periods of steady volume, and of steady approval rate.

    The cut with the least total cost wins, where a period costs the deviance
    of its weeks plus ``penalty``. Proposals are counted per store and week
    before the shuffle; what is left is one short series per store.
    """
    last = first_monday + dt.timedelta(days=7 * weeks - 1)
    codes = src.lookup("statuses").select(F.col("id").alias("_status"), F.col("codigo_status").alias("_code"))
    rows = filter_proposals(src.proposals, [(first_monday, last)], partners)
    rows = rows.join(codes, F.col("status_id") == F.col("_status"), "left").withColumn("_outcome", outcome("_code"))
    week = F.floor(F.date_diff("data_emissao", F.lit(first_monday)) / 7).cast("int").alias("week")
    counts = rows.groupBy("id_lojista", week).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("_outcome").isin("ABANDONED", "EXPIRED")).alias("e"),
        F.count_if(F.col("_outcome") == "APPROVED").alias("a"),
    )
    series = counts.groupBy("id_lojista").agg(F.collect_list(F.struct("week", "n", "e", "a")).alias("weeks"))
    found = series.mapInArrow(partial(_cut, weeks=weeks, penalty=penalty), PERIODS)
    monday = F.lit(first_monday)
    return found.select(
        "id_lojista",
        "indicador",
        F.date_add(monday, F.col("de") * 7).alias("inicio"),
        F.date_add(monday, F.col("ate") * 7 - 1).alias("fim"),
        "nivel",
    )


def _scaled_log(count: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """count * ln(count / whole), and 0 where nothing was counted."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(count > 0, count * np.log(count / whole), 0.0)


def _volume_cost(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return -2 * _scaled_log(sums[..., 0], lengths)


def _approval_cost(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    eligible, approved = sums[..., 1], sums[..., 2]
    return -2 * (_scaled_log(approved, eligible) + _scaled_log(eligible - approved, eligible))


def first_breaks(totals: np.ndarray, cost, penalty: float) -> np.ndarray:
    """For every series and week, where the period that starts there ends in the best cut of what follows.

    ``totals`` (series, weeks + 1, 3) are running totals. Of equally good cuts
    the one with fewer periods counts, then the one with the earlier break.
    """
    series, ends = totals.shape[0], totals.shape[1]
    best, periods = np.zeros((series, ends)), np.zeros((series, ends), np.int64)
    breaks = np.zeros((series, ends), np.int64)
    rows = np.arange(series)
    for start in range(ends - 2, -1, -1):
        after = np.arange(start + 1, ends)
        whole = cost(totals[:, after] - totals[:, [start]], after - start) + penalty + best[:, after]
        equal = whole <= whole.min(axis=1, keepdims=True) + EQUAL
        pick = np.where(equal, periods[:, after] * ends + after, ends * ends).argmin(axis=1)
        best[:, start], periods[:, start] = whole[rows, pick], periods[rows, after[pick]] + 1
        breaks[:, start] = after[pick]
    return breaks


def _cut(batches: Iterator[pa.RecordBatch], weeks: int, penalty: float) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, STORES) for b in batches for i in range(0, b.num_rows, STORES)):
        lists = batch.column("weeks")
        found = lists.flatten()
        store = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        totals = np.zeros((len(lists), weeks + 1, 3), np.int64)
        for i, name in enumerate("nea"):
            totals[store, found.field("week").to_numpy() + 1, i] = found.field(name).to_numpy()
        totals = totals.cumsum(axis=1)
        ids, out = batch.column("id_lojista").to_pylist(), []
        for name, cost in (("volume", _volume_cost), ("aprovacao", _approval_cost)):
            breaks = first_breaks(totals, cost, penalty).tolist()
            for k, store_id in enumerate(ids):
                start = 0
                while start < weeks:
                    end = breaks[k][start]
                    n, e, a = (totals[k, end] - totals[k, start]).tolist()
                    level = n / (end - start) if name == "volume" else a / e if e else None
                    out.append((store_id, name, start, end, level))
                    start = end
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
        yield pa.record_batch(columns, ["id_lojista", "indicador", "de", "ate", "nivel"])

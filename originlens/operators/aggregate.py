"""The daily count table: staging rows grouped by the eleven daily keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from originlens.sources.schemas import DAILY_KEYS


def daily_count(staging: DataFrame, marks: Sequence[str] = ()) -> DataFrame:
    """Rows per (store, partner, day, status, profile, reason, channel, limit, score).

    NULL keys form their own groups. Vintage, phase and raw income are
    dropped. The sum of ``quantidade_propostas`` equals the input row count.
    Each boolean column named in ``marks`` becomes the number of rows that have it.
    """
    counts = [F.count_if(m).alias(m) for m in marks]
    return staging.groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("quantidade_propostas"), *counts)

"""Weighted limit distributions and global rankings that stay distributed.

A running sum over a whole profile (or a rank over all stores) would put
every row of the group into one window partition, one task. Here the order
key is cut into buckets: running sums are computed inside each bucket, and
each bucket's offset comes from a much smaller table of bucket totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from originlens.operators.metrics import WEIGHT, performance, with_limit, with_outcome

PROFILE = ("classe_profissional", "faixa_renda")

# Width of a limit bucket: a bucket holds at most 10,000 distinct limits in cents.
LIMIT_BUCKET_WIDTH = Decimal("100.00")


def cumulative_weights(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    weight_col: str,
    bucket: Column,
) -> DataFrame:
    """Per distinct (``by``, ``order_col``): ``weight``, ``cum`` (weight at values <= it) and ``total``.

    ``bucket`` must be a monotone function of ``order_col``; it bounds the
    size of every window partition.
    """
    by = list(by)
    points = df.groupBy(*by, order_col).agg(F.sum(weight_col).cast("bigint").alias("weight"))
    points = points.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*by, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    points = points.withColumn("_cum_in", F.sum("weight").over(inside))
    buckets = points.groupBy(*by, "_bucket").agg(F.sum("weight").alias("_bucket_weight"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *[F.col(k).alias(f"_b_{k}") for k in by],
        F.col("_bucket").alias("_b_bucket"),
        F.coalesce(F.sum("_bucket_weight").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_weight").over(Window.partitionBy(*by)).alias("total"),
    )
    cond = F.col("_bucket") == F.col("_b_bucket")
    for k in by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_b_{k}"))
    joined = points.join(buckets, cond, "inner")
    return joined.select(
        *by,
        order_col,
        "weight",
        (F.col("_offset") + F.col("_cum_in")).cast("bigint").alias("cum"),
        F.col("total").cast("bigint"),
    )


def _limit_bucket(width: Decimal) -> Column:
    return F.floor(F.col("limite_credito_aprovado") / F.lit(width)).cast("long")


def _approved_with_limit(daily: DataFrame) -> DataFrame:
    return with_outcome(daily).where(with_limit())


def limit_curve(daily: DataFrame, by: Sequence[str] = PROFILE, width: Decimal = LIMIT_BUCKET_WIDTH) -> DataFrame:
    """Approvals at each granted limit and their cumulative share within ``by``."""
    cum = cumulative_weights(_approved_with_limit(daily), by, "limite_credito_aprovado", WEIGHT, _limit_bucket(width))
    return cum.select(
        *by,
        "limite_credito_aprovado",
        F.col("weight").alias("aprovadas"),
        F.try_divide(F.col("cum").cast("double"), F.col("total").cast("double")).alias("participacao_acumulada"),
    )


QUARTILES = ((1, 4, "p25"), (1, 2, "p50"), (3, 4, "p75"))


def limit_quartiles(daily: DataFrame, by: Sequence[str] = PROFILE, width: Decimal = LIMIT_BUCKET_WIDTH) -> DataFrame:
    """Weighted quartiles of the approved limit: the smallest limit whose cumulative weight reaches p*W.

    Comparisons stay in integers (``cum * den >= total * num``), so the
    quartiles are exact.
    """
    cum = cumulative_weights(_approved_with_limit(daily), by, "limite_credito_aprovado", WEIGHT, _limit_bucket(width))
    limit = F.col("limite_credito_aprovado")
    quartiles = [
        F.min(F.when(F.col("cum") * F.lit(den) >= F.col("total") * F.lit(num), limit)).alias(name)
        for num, den, name in QUARTILES
    ]
    return cum.groupBy(*by).agg(
        F.min(limit).alias("minimo"), *quartiles, F.max(limit).alias("maximo")
    ).select(*by, "minimo", "p25", "p50", "p75", "maximo")


def approx_quartiles(df: DataFrame, by: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group (``percentile_approx``) and the exact row count."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("linhas"), q.alias("_q"))
    return agg.select(*by, "linhas", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


# Buckets for each doubling of a ranked value.
BUCKETS_PER_DOUBLING = 16


def global_rank(df: DataFrame, value: str) -> DataFrame:
    """Add ``posicao``: rank of ``value`` descending over all rows (ties share a rank, gaps follow; NULL last).

    Rows first collapse to one row per distinct value with its row count, so a
    value shared by very many rows is a single row from then on. Each value's
    rank inside its bucket is offset by the rows of all higher buckets. The
    buckets are a fixed function of the value (a few per cent wide), so no
    pass over the data has to find their bounds. Ranks join back to the rows
    by value (NULL matching NULL).
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    v = F.col(value).cast("double")
    size = F.floor(F.log2(F.abs(v) + 1) * BUCKETS_PER_DOUBLING)
    tagged = counts.withColumn("_rank_bucket", F.when(v < 0, -size).otherwise(size))
    sizes = tagged.groupBy("_rank_bucket").agg(F.sum("_n").alias("_bn"))
    higher = Window.orderBy(F.desc_nulls_last("_rank_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_rank_bucket").alias("_ob"), F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_offset")
    )
    above = Window.partitionBy("_rank_bucket").orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        tagged.withColumn("_above", F.coalesce(F.sum("_n").over(above), F.lit(0)))
        .join(offsets, F.col("_rank_bucket").eqNullSafe(F.col("_ob")))
        .select(F.col(value).alias("_rank_value"), (F.col("_offset") + F.col("_above") + 1).cast("int").alias("posicao"))
    )
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_rank_value"))).drop("_rank_value")


def store_performance(daily: DataFrame) -> DataFrame:
    """Per store (NULL store as one row), ranked by exposure over all stores."""
    return global_rank(performance(daily, ["id_lojista"]), "exposicao")


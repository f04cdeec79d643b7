"""Ranks over many tied rows, against a plain Python ranking."""

from __future__ import annotations

from originlens.operators.distributions import global_rank
from originlens.operators.metrics import dense_top_k


def test_global_rank_with_ties_negatives_and_nulls(spark):
    values = [None, None, -250, -3, 0, 0, 1, 1.5, 1.6, 7] + [100] * 3000 + list(range(1000, 1400))
    df = spark.createDataFrame([(i, v if v is None else float(v)) for i, v in enumerate(values)], "id long, v double")
    got = {r.id: r.posicao for r in global_rank(df, "v").collect()}
    known = sorted((v for v in values if v is not None), reverse=True)
    first = {v: known.index(v) + 1 for v in set(known)} | {None: len(known) + 1}
    assert got == {i: first[v] for i, v in enumerate(values)}


def test_top_values_keep_every_tied_row(spark):
    rows = [("a", i, 5) for i in range(2000)] + [("a", -1, 9), ("a", -2, 4), (None, 1, 1)]
    df = spark.createDataFrame(rows, "g string, id long, n long")
    got = dense_top_k(df, ["g"], "n", 2).groupBy("g", "posicao").count().collect()
    assert sorted(map(str, map(tuple, got))) == ["('a', 1, 1)", "('a', 2, 2000)", "(None, 1, 1)"]

"""Store churn on a hand-made daily table (stores and counts made up for the test)."""

from __future__ import annotations

import datetime as dt

from originlens.operators.metrics import store_churn

D = dt.date

# Partner P: store 1 every month; store 2 in Jan and Mar (a gap); store 3
# only in Mar (new in the last month); a NULL store in Feb. Partner Q:
# store 1 in Feb only, counted apart from partner P's store 1.
ROWS = [
    ("P", 1, D(2024, 1, 3), 2),
    ("P", 1, D(2024, 1, 20), 1),
    ("P", 1, D(2024, 2, 5), 4),
    ("P", 1, D(2024, 3, 9), 1),
    ("P", 2, D(2024, 1, 31), 5),
    ("P", 2, D(2024, 3, 1), 3),
    ("P", 3, D(2024, 3, 15), 7),
    ("P", None, D(2024, 2, 10), 9),
    ("Q", 1, D(2024, 2, 28), 6),
]


def test_store_churn_classifies_each_month(spark):
    daily = spark.createDataFrame(
        ROWS, "id_agente_originador string, id_lojista long, data_emissao date, quantidade_propostas long"
    )
    got = {
        (r["id_agente_originador"], r["mes"]): tuple(r)[2:]
        for r in store_churn(daily).collect()
    }
    # (active, new, continuing, returning, lapsed, proposals, proposals of new stores)
    assert got == {
        ("P", D(2024, 1, 1)): (2, 2, 0, 0, 0, 8, 8),
        ("P", D(2024, 2, 1)): (1, 0, 1, 0, 1, 4, 0),
        ("P", D(2024, 3, 1)): (3, 1, 1, 1, 0, 11, 7),
        ("Q", D(2024, 2, 1)): (1, 1, 0, 0, 0, 6, 6),
        ("Q", D(2024, 3, 1)): (0, 0, 0, 0, 1, 0, 0),
    }

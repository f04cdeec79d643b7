"""Source validation counts against SQL counts over the same files."""

from __future__ import annotations

from originlens.sources.tables import load_sources
from originlens.sources.validation import FILLED, FOREIGN, KEYED, validate_sources
from tests.conftest import duckdb_over


def test_validation_counts_match_sql(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    got = {
        (r["tabela"], r["verificacao"], r["coluna"]): r["linhas"]
        for r in validate_sources(load_sources(spark, base), str(tmp_path / "quarantine")).collect()
    }
    con = duckdb_over(base)
    expected = {}
    for _, table, key in KEYED + FILLED:
        expected[(table, "nulo", key)] = con.execute(f"SELECT count(*) FROM {table} WHERE {key} IS NULL").fetchone()[0]
    for _, table, key in KEYED:
        expected[(table, "repetido", key)] = con.execute(
            f"SELECT count(*) FROM {table} WHERE {key} IN "
            f"(SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
        ).fetchone()[0]
    names = {attr: table for attr, table, _ in KEYED + FILLED}
    for _, table, fk, ref_attr, ref_key in FOREIGN:
        ref = names[ref_attr]
        expected[(table, "orfao", fk)] = con.execute(
            f"SELECT count(*) FROM {table} t WHERE t.{fk} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{ref_key} = t.{fk})"
        ).fetchone()[0]
    assert got == expected
    assert any(v > 0 for v in expected.values())

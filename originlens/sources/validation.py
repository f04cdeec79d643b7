"""Key checks on the source tables, with failing rows copied to quarantine.

Three checks, each one aggregate over the table (no driver-side loops):

* ``nulo``: the key is NULL;
* ``repetido``: rows whose key value occurs more than once;
* ``orfao``: a non-NULL foreign key with no match in the referenced table.

The load itself still reads every row; quarantine only keeps evidence.
Reading the tables through ``load_sources`` already enforces the declared
column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from originlens.sources.tables import Sources, bounded_broadcast

# (table attribute, table name, key column)
KEYED = (
    ("proposals", "proposta_credito", "proposta_id"),
    ("statuses", "status_proposta", "id"),
    ("phases", "fase_analise_proposta", "id"),
    ("reasons", "motivo_recusa", "id"),
    ("channels", "canal_atendimento", "id"),
)
# Tables whose key must be filled but may repeat.
FILLED = (
    ("occupations", "classe_profissional_cliente", "proposta_id"),
    ("scores", "resultado_motor_credito", "proposta_id"),
)
# (table attribute, table name, foreign key, referenced attribute, referenced key)
FOREIGN = (
    ("proposals", "proposta_credito", "status_id", "statuses", "id"),
    ("proposals", "proposta_credito", "fase_atual_id", "phases", "id"),
    ("proposals", "proposta_credito", "motivo_recusa_id", "reasons", "id"),
    ("proposals", "proposta_credito", "canal_id", "channels", "id"),
    ("occupations", "classe_profissional_cliente", "proposta_id", "proposals", "proposta_id"),
    ("scores", "resultado_motor_credito", "proposta_id", "proposals", "proposta_id"),
)

CHECK_SCHEMA = "tabela string, verificacao string, coluna string, linhas bigint"


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``key`` occurs more than once (a keyed count, then a join back)."""
    dup_keys = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return df.join(dup_keys.select(key), key, "left_semi")


def _orphans(df: DataFrame, fk: str, ref: DataFrame, ref_key: str, small_ref: bool) -> DataFrame:
    keys = ref.select(F.col(ref_key).alias("_ref_key")).distinct()
    if small_ref:
        keys = bounded_broadcast(keys)
    return df.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_ref_key"), "left_anti")


def failing_rows(src: Sources) -> list[tuple[str, str, str, DataFrame]]:
    """(table, check, column, failing rows) for every check."""
    out = []
    for attr, table, key in KEYED + FILLED:
        df = getattr(src, attr)
        out.append((table, "nulo", key, df.where(F.col(key).isNull())))
    for attr, table, key in KEYED:
        out.append((table, "repetido", key, _repeated(getattr(src, attr), key)))
    for attr, table, fk, ref_attr, ref_key in FOREIGN:
        small = ref_attr != "proposals"
        out.append((table, "orfao", fk, _orphans(getattr(src, attr), fk, getattr(src, ref_attr), ref_key, small)))
    return out


def validate_sources(src: Sources, quarantine_dir: str | None = None) -> DataFrame:
    """Count failing rows per check; with ``quarantine_dir`` also write them there.

    All checks of one table run as one job: their failing rows are tagged
    with the check and column and written together to
    ``<quarantine_dir>/<table>/verificacao=<check>/coluna=<column>`` as
    Parquet; the counts come from one aggregate over that written copy, so
    each check scans its source once. Checks without failing rows count 0.
    """
    spark = src.proposals.sparkSession
    checks = failing_rows(src)
    found: dict[tuple[str, str, str], int] = {}
    for table in dict.fromkeys(t for t, _, _, _ in checks):
        tagged = None
        for t, check, column, rows in checks:
            if t != table:
                continue
            part = rows.select("*", F.lit(check).alias("verificacao"), F.lit(column).alias("coluna"))
            tagged = part if tagged is None else tagged.unionByName(part)
        if quarantine_dir is not None:
            path = f"{quarantine_dir.rstrip('/')}/{table}"
            tagged.write.mode("overwrite").partitionBy("verificacao", "coluna").parquet(path)
            tagged = spark.read.schema(tagged.schema).parquet(path)
        for r in tagged.groupBy("verificacao", "coluna").count().collect():
            found[(table, r["verificacao"], r["coluna"])] = r["count"]
    counts = [(t, c, col, found.get((t, c, col), 0)) for t, c, col, _ in checks]
    return spark.createDataFrame(counts, CHECK_SCHEMA)

"""Reading the source tables with their declared schemas.

Every table is read with its declared ``StructType``; the physical Parquet
schema is checked first so that a type drift fails the job at read time
instead of silently changing results.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from originlens.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table does not carry its declared column types."""


def check_schema(table: str, actual: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` when a declared column is missing or typed differently."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"{f.name}: missing")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name}: {found[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str, enforce: bool = True) -> DataFrame:
    """Read one source table from ``base_dir`` with its declared schema.

    With ``enforce`` the table is read once with the schema its files carry
    (one file listing, footer metadata only), checked against the declaration,
    and narrowed to the declared columns in declared order; without it the
    declared schema is imposed on the read directly.
    """
    declared = SOURCE_SCHEMAS[table]
    path = table_path(base_dir, table)
    if not enforce:
        return spark.read.schema(declared).parquet(path)
    df = spark.read.parquet(path)
    check_schema(table, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


# Lookups are broadcast only when they hold at most this many rows; larger
# ones fall back to a shuffle join chosen by the optimizer.
LOOKUP_BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``F.broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for the
    small lookups it is meant for.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded_counts(tables: dict[str, DataFrame], max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> dict[str, int]:
    """Row counts of several tables, each capped at ``max_rows + 1``, in one job."""
    parts = [
        df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        for name, df in tables.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["t"]: r["n"] for r in union.collect()}


# The small lookup tables of the extract.
LOOKUPS = ("statuses", "phases", "reasons", "channels")


@dataclass
class Sources:
    """The origination source tables as DataFrames.

    ``proposals`` can be swapped (see ``with_proposals``) for a derived
    current-state table, e.g. after applying the change feed.
    """

    proposals: DataFrame
    occupations: DataFrame
    scores: DataFrame
    statuses: DataFrame
    phases: DataFrame
    reasons: DataFrame
    channels: DataFrame
    versions: DataFrame | None = None
    ledger: DataFrame | None = None
    _small: dict = field(default_factory=dict, repr=False)

    def lookup(self, name: str) -> DataFrame:
        """A lookup DataFrame, broadcast when its size check passes (memoised).

        The first call checks the sizes of all four lookups in one job.
        """
        if not self._small:
            sizes = bounded_counts({n: getattr(self, n) for n in LOOKUPS})
            for n in LOOKUPS:
                df = getattr(self, n)
                self._small[n] = F.broadcast(df) if sizes[n] <= LOOKUP_BROADCAST_MAX_ROWS else df
        if name not in self._small:
            self._small[name] = bounded_broadcast(getattr(self, name))
        return self._small[name]

    def with_proposals(self, proposals: DataFrame) -> "Sources":
        return replace(self, proposals=proposals, _small=dict(self._small))


def load_sources(spark: SparkSession, base_dir: str, enforce: bool = True) -> Sources:
    """Read every origination source table under ``base_dir``."""

    def rd(name: str) -> DataFrame:
        return read_table(spark, base_dir, name, enforce)

    return Sources(
        proposals=rd("proposta_credito"),
        occupations=rd("classe_profissional_cliente"),
        scores=rd("resultado_motor_credito"),
        statuses=rd("status_proposta"),
        phases=rd("fase_analise_proposta"),
        reasons=rd("motivo_recusa"),
        channels=rd("canal_atendimento"),
        versions=rd("proposta_credito_alteracao"),
        ledger=rd("execucao_carga"),
    )

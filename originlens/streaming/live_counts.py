"""Live telemetry of decisions: changes, approvals and refusals per hour and partner as they land.

An hour closes some time after its end, by the arrival times seen so far.
Its counts are published then; what lands later is counted apart. Counts are
sums over signed rows, so neither repeated deliveries nor replayed batches
change them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, TimestampNTZType

from originlens.functions.classify import outcome
from originlens.operators.extract import PARTNERS
from originlens.sources.schemas import PROPOSAL_VERSIONS
from originlens.sources.tables import bounded_broadcast
from originlens.streaming.version_log import BatchParts, VersionLog

COUNTS = ["alteracoes", "aprovadas", "recusadas", "atrasadas"]
KEYS = ["hora", "id_agente_originador"]
FIELDS = [StructField("hora", TimestampNTZType()), StructField("id_agente_originador", StringType())]
FIELDS += [StructField(c, LongType()) for c in COUNTS]


class LiveCounts:
    """Hourly counts under one folder: ``counts``, ``published`` hours and versions set ``aside``."""

    def __init__(
        self,
        statuses: DataFrame,
        root: str,
        tolerance: dt.timedelta = dt.timedelta(hours=1),
        partners: Sequence[str] = PARTNERS,
    ):
        self.spark: SparkSession = statuses.sparkSession
        self.codes = bounded_broadcast(statuses.select(F.col("id").alias("_status"), F.col("codigo_status").alias("_code")))
        self.root, self.partners = root.rstrip("/"), partners
        # An hour's counts are final this long after its start.
        self.closes_after = F.lit(dt.timedelta(hours=1) + tolerance)
        self.versions = VersionLog(self.spark, f"{self.root}/versions")
        self.counts = BatchParts(self.spark, f"{self.root}/counts", FIELDS)
        self.published = BatchParts(self.spark, f"{self.root}/published", FIELDS[:-1])
        self.aside = BatchParts(self.spark, f"{self.root}/aside", [*PROPOSAL_VERSIONS.fields, StructField("sinal", LongType())])

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Count a batch of deliveries and publish the hours that close with it."""
        signed = self.versions.add(batch, batch_id).drop("batch_id")
        signed = signed.where(F.col("id_agente_originador").isin(*self.partners))
        signed = signed.withColumn("hora", F.date_trunc("hour", "atualizado_em").cast("timestamp_ntz"))
        late = F.col("recebido_em") >= F.col("hora") + self.closes_after
        self.aside.write(batch_id, signed.where(F.col("hora").isNull() | late).drop("hora").withColumn("sinal", F.col("sinal").cast("bigint")))

        rows = signed.where("hora is not null").join(self.codes, F.col("status_id") == F.col("_status"), "left")
        result = outcome("_code")
        shares = [~late, ~late & (result == "APPROVED"), ~late & (result == "REFUSED"), late]
        sums = [F.sum(F.when(share, F.col("sinal")).otherwise(0)).cast("bigint").alias(c) for share, c in zip(shares, COUNTS)]
        self.counts.write(batch_id, rows.groupBy(*KEYS).agg(*sums))
        self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        """Store the hours that closed since the batch before, by the latest arrival."""
        clock = F.max("recebido_em")
        before, now = (self.versions.read(i).agg(clock).first()[0] for i in (batch_id - 1, batch_id))
        closes = F.col("hora") + self.closes_after
        closed = self.current(batch_id).where(closes <= F.lit(now).cast("timestamp_ntz"))
        if before is not None:
            closed = closed.where(closes > F.lit(before).cast("timestamp_ntz"))
        self.published.write(batch_id, closed.where("alteracoes > 0").drop("atrasadas"))

    def current(self, up_to: int | None = None) -> DataFrame:
        """Counts of every hour and partner with a version, closed or still open."""
        sums = self.counts.read(up_to).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])
        return sums.where("alteracoes + atrasadas > 0")


def count_stream(
    live: LiveCounts, landing_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start counting version files that land in ``landing_dir``, in order of arrival."""
    reader = live.spark.readStream.schema(PROPOSAL_VERSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(live.add)
    writer = writer.option("checkpointLocation", f"{live.root}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

"""Idempotent sinks for streaming results that change over time.

An *update log* is a Parquet table partitioned by ``batch_id``.  A streaming
aggregation in update mode hands each micro-batch's changed groups to
``UpdateLog.writer``, which overwrites that batch's partition: when Spark
replays a batch after a failure it rewrites the same partition, so every
batch lands exactly once.  The current table is the latest entry per key,
read with one grouped ``max`` over the log (partially aggregated before the
shuffle).  The log can be compacted by rewriting its current table into a
new log, since readers never depend on old entries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class UpdateLog:
    path: str
    keys: tuple[str, ...]

    def partition(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def writer(self, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        """A ``foreachBatch`` function appending a micro-batch's rows to the log."""

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = transform(batch, batch_id) if transform else batch
            rows.write.mode("overwrite").parquet(self.partition(batch_id))

        return write

    def entries(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """Every entry with its ``batch_id``; empty (with ``schema``) before the first batch."""
        try:
            return spark.read.parquet(self.path)
        except Exception as exc:
            if schema is None or "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))

    def current(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """The latest entry of every key."""
        log = self.entries(spark, schema)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = F.max(F.struct("batch_id", *values)).alias("_v")
        return log.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def before_batch(log: DataFrame, batch_id: int) -> DataFrame:
    """Entries written by earlier micro-batches only (a replayed batch ignores its own earlier attempt)."""
    return log.where(F.col("batch_id") < F.lit(batch_id))


def start_update_query(df: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict,
                       output_mode: str = "update", transform=None):
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(log.writer(transform))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )

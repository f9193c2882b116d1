"""Exactly-once sinks for micro-batch streams, on plain Parquet folders.

Every micro-batch is written to its own folder ``batch=<id>`` with overwrite.
Structured Streaming replays an unfinished batch with the same id and the
same data after a restart, so the replay replaces the partial attempt and no
row is written twice.

An append table is the union of its batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch"


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``root/batch=<id>``."""
    base = root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/{BATCH_COLUMN}={batch_id}")

    return write


def read_appended(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All rows written to an append table, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df

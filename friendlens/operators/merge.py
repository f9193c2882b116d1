"""Merging landing batches into the friendship table and the visit log.

Both merges are keyed upserts that never alter an existing row: an id already
in the table keeps its row, and a new id takes its first landing line (lowest
line_id).  Applying the same batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendlens.sources import landing
from friendlens.sources.landing import parse_access_log_lines, parse_associate_lines

ACCESS_LOG_COLUMNS = ["access_id", "accessor", "accessed", "access_type", "age_minutes",
                      "logged_at"]
ASSOCIATE_COLUMNS = ["edge_id", "person_a", "person_b"]


def first_line_per_key(batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One batch row per key: the one from the lowest line_id.

    ``min_by`` is an ordinary aggregate, so repeated lines collapse before the
    shuffle and no window holds a whole key group.
    """
    values = [c for c in columns if c != key]
    first = F.min_by(F.struct(*values), F.col("line_id")).alias("_first")
    return (batch.groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in values]))


def new_rows(table: DataFrame, batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Batch rows whose key the table does not hold yet (anti join on the key)."""
    firsts = first_line_per_key(batch, key, columns)
    return firsts.join(table.select(key), key, "left_anti")


def append_access_batch(access_logs: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """The log with the landing log lines merged in by access_id.

    New rows have a null ``logged_at``, as lines carry none.
    """
    batch = (parse_access_log_lines(raw_lines)
             .withColumn("logged_at", F.lit(None).cast("timestamp")))
    added = new_rows(access_logs, batch, "access_id", ACCESS_LOG_COLUMNS)
    existing = access_logs.dropDuplicates(["access_id"])
    return existing.unionByName(added.select(*ACCESS_LOG_COLUMNS))


def append_friendship_batch(associates: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """The friendship table with the landing lines merged in by edge_id.

    Pairs are not merged: the same pair under two edge_ids stays twice.
    """
    batch = parse_associate_lines(raw_lines)
    added = new_rows(associates, batch, "edge_id", ASSOCIATE_COLUMNS)
    existing = associates.dropDuplicates(["edge_id"])
    return existing.unionByName(added.select(*ASSOCIATE_COLUMNS))


# Reference SQL (DuckDB) for the merges, over the parsed landing batches.
def _merge_sql(table: str, key: str, columns: list[str], parsed_sql: str,
               extra: dict[str, str]) -> str:
    cols = ", ".join(columns)
    picked = ", ".join(extra.get(c, c) for c in columns)
    return f"""
SELECT DISTINCT {cols} FROM {table}
UNION ALL
SELECT {picked} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY line_id) AS rn
  FROM ({parsed_sql}) b) b
WHERE rn = 1 AND {key} NOT IN (SELECT {key} FROM {table})
"""


APPEND_ACCESS_BATCH_SQL = _merge_sql(
    "access_logs", "access_id", ACCESS_LOG_COLUMNS, landing.PARSE_ACCESS_LOG_LINES_SQL,
    {"logged_at": "CAST(NULL AS TIMESTAMPTZ) AS logged_at"})

APPEND_FRIENDSHIP_BATCH_SQL = _merge_sql(
    "associates", "edge_id", ASSOCIATE_COLUMNS, landing.PARSE_ASSOCIATE_LINES_SQL, {})

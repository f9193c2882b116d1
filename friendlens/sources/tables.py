"""Typed schemas of the social-network tables and their Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROFILES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("hobby", T.StringType()),
])

ASSOCIATES_SCHEMA = T.StructType([
    T.StructField("edge_id", T.LongType()),
    T.StructField("person_a", T.LongType()),
    T.StructField("person_b", T.LongType()),
])

ACCESS_LOGS_SCHEMA = T.StructType([
    T.StructField("access_id", T.LongType()),
    T.StructField("accessor", T.LongType()),
    T.StructField("accessed", T.LongType()),
    T.StructField("access_type", T.StringType()),
    T.StructField("age_minutes", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])

PROFILE_CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("hobby", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

RAW_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "profiles": PROFILES_SCHEMA,
    "associates": ASSOCIATES_SCHEMA,
    "access_logs": ACCESS_LOGS_SCHEMA,
    "profile_changes": PROFILE_CHANGES_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``base_dir``: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table, ``<base_dir>/<name>.parquet``, with its declared columns.

    The declared schema keeps the result stable; Catalyst prunes every column a
    query does not use straight at the Parquet scan.
    """
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(base_dir, name))
    # A declared schema spares the driver from reading file footers to infer one.
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Several tables of ``base_dir`` in the order named."""
    return [read_table(spark, base_dir, n) for n in names]

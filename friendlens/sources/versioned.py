"""An append-only table made of committed parts.

Each write goes to ``<root>/part=<n>`` and only becomes visible when the
marker ``<root>/_commits/<n>`` exists; readers see the union of committed
parts.  A job that fails before writing its marker leaves an invisible part
that the rerun overwrites, so a rerun never duplicates rows.  Appending only
the new rows keeps each commit proportional to the batch, not the table.
Nothing outside ``root`` is touched and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def committed_parts(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed parts, in order (empty for a new table)."""
    try:
        marks = (spark.read.schema("part bigint").option("recursiveFileLookup", "true")
                 .json(f"{root.rstrip('/')}/_commits"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    # One small row per commit: the list is as long as the number of commits.
    return sorted(int(r[0]) for r in marks.select("part").distinct().collect())


def read_committed(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The table as committed so far, or None for a new table."""
    parts = committed_parts(spark, root)
    if not parts:
        return None
    base = root.rstrip("/")
    return spark.read.schema(schema).parquet(*[f"{base}/part={n}" for n in parts])


def commit_part(spark: SparkSession, root: str, df: DataFrame) -> int:
    """Write ``df`` as the next part and commit it; returns the part number."""
    base = root.rstrip("/")
    parts = committed_parts(spark, base)
    number = parts[-1] + 1 if parts else 0
    df.write.mode("overwrite").parquet(f"{base}/part={number}")
    (spark.createDataFrame([(number,)], "part bigint")
     .coalesce(1).write.mode("overwrite").json(f"{base}/_commits/{number}"))
    return number

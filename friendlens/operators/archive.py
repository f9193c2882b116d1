"""Moving old visits out of the log into an archive with one row per visitor and page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendlens.functions.columns import EXPORT_EPOCH_SECONDS, MINUTES_PER_DAY, visit_time
from friendlens.sources.store import KeyedTable, TableStore
from friendlens.sources.tables import SCHEMAS, table_path

ARCHIVE_KEYS = ["accessor", "accessed"]
REPEATS = 10_000


def archived_visits(visits: DataFrame) -> DataFrame:
    """One row per visitor and page: the number of visits and the time of the last one."""
    return visits.groupBy(*ARCHIVE_KEYS).agg(
        F.count(F.lit(1)).alias("visits"), visit_time(F.min("age_minutes")).alias("last_visit"))


def reported_visits(archive: DataFrame, log: DataFrame) -> DataFrame:
    """The archive and the remaining log as visits, for the reports that read the log.

    An archived visit has the age of the last one of its visitor and page.  So counts of visits,
    of pages and of visitors, and the time since someone's last visit are those of the whole log.
    """
    start = F.explode(F.sequence(F.lit(0), F.col("visits") - 1, F.lit(REPEATS)))
    in_pieces = archive.withColumn("_start", start)
    count = F.least(F.lit(REPEATS), F.col("visits") - F.col("_start")).cast("int")
    age = ((F.lit(EXPORT_EPOCH_SECONDS) - F.unix_seconds("last_visit")) / 60).cast("bigint")
    again = in_pieces.select(*ARCHIVE_KEYS, age.alias("age_minutes"),
                             F.explode(F.array_repeat(F.lit(0), count)).alias("_one")).drop("_one")
    return log.select(*ARCHIVE_KEYS, "age_minutes").unionByName(again)


def archive_old_visits(spark: SparkSession, base_dir: str, root: str, days: int = 90) -> DataFrame:
    """Move visits more than ``days`` whole days old from the log to the archive; returns the latter.

    Both are tables of the store at ``root``: ``access_logs``, which the first run takes from
    ``base_dir``, and ``archived_visits``.  Each run adds the visits that have become old, and
    writes anew only those parts of the log that hold some.  Log and archive change with one
    commit, so a visit is always in exactly one of them, whenever a run fails.  A run that
    finds no old visit writes nothing.  Visits of unknown age stay in the log.
    """
    store = TableStore(spark, root)
    archive = KeyedTable(store, "archived_visits", ARCHIVE_KEYS, added=True, greatest=["last_visit"])
    schema = SCHEMAS["access_logs"]
    first = not store.parts("access_logs")
    parts = store.parts("access_logs") or [table_path(base_dir, "access_logs")]
    # Compared as it is stored, so that Parquet's statistics rule out whole parts.
    old = F.col("age_minutes") >= (days + 1) * MINUTES_PER_DAY
    holding = [p for p in parts if first or not store.read_parts([p], schema).where(old).isEmpty()]
    if holding:
        rows = store.read_parts(holding, schema)
        kept = store.stage("access_logs", rows.where(~F.coalesce(old, F.lit(False))))
        store.commit(archive.changed(archived_visits(rows.where(old)))
                     | {"access_logs": [*(p for p in parts if p not in holding), kept]})
    return archive.read()


ARCHIVE_OLD_VISITS_SQL = """
SELECT accessor, accessed, COUNT(*) AS visits,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_minutes(MIN(age_minutes)) AS last_visit
FROM access_logs WHERE trunc(age_minutes / 1440.0) > 90 GROUP BY accessor, accessed
"""

"""Daily visit counts over a stream, with days that close.

A day closes once the log has moved on by the lateness bound after its end.  The
counts of open days are the only state.  They lie in a small table that every
batch rewrites.  When a day closes, its counts move to the table of closed days, and a row that
comes later still is added there.  Both tables and the stream's progress change
with one commit, so a stop at any point neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendlens.functions.columns import visit_epoch_seconds, visit_time
from friendlens.sources.store import KeyedTable, TableStore
from friendlens.streaming.jobs import run, stream_table

DAY_SECONDS = 86_400
LATENESS_HOURS = 24
KEYS, COUNTS = ["window_start", "page_id"], ["visits", "late_visits"]


def daily_counts(visits: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Visits, and late ones among them, per page and UTC day of the visit.

    A visit is late if it was logged more than ``lateness_hours`` after it happened.  Visits
    of unknown age belong to no day.  ``clock`` is the newest logging time, in seconds.
    """
    seconds = visit_epoch_seconds(F.col("age_minutes"))
    late = F.col("logged_at") > visit_time(F.col("age_minutes")) + F.expr(
        f"make_dt_interval(0, {lateness_hours})")
    return (visits.where(F.col("age_minutes").isNotNull())
            .groupBy(F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(DAY_SECONDS)))
                     .alias("window_start"), F.col("accessed").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if(late).alias("late_visits"),
                 F.max(F.unix_seconds("logged_at")).alias("clock")))


def window_updater(store: TableStore, lateness_hours: int = LATENESS_HOURS
                   ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps ``open_days`` and ``closed_days`` of the store."""
    open_days = KeyedTable(store, "open_days", KEYS, added=True)
    closed_days = KeyedTable(store, "closed_days", KEYS, added=True)

    def update(batch: DataFrame, batch_id: int) -> None:
        if store.progress("batch") >= batch_id:
            return  # committed before a stop, and now delivered again
        arrived = store.read_parts([store.stage("arrived", daily_counts(batch, lateness_hours))])
        newest = arrived.agg(F.max("clock")).first()[0]
        if newest is None:
            return
        clock = max(newest, store.progress("clock", newest))
        waiting = open_days.read()
        counts = arrived.select(*KEYS, *COUNTS)
        counts = counts if waiting is None else counts.unionByName(waiting)
        closed = (F.unix_seconds("window_start") + DAY_SECONDS + lateness_hours * 3600) <= clock
        summed = counts.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in COUNTS))
        store.commit(closed_days.changed(summed.where(closed)) | open_days.replaced(
            summed.where(~closed)), {"batch": batch_id, "clock": clock})

    return update


def windowed_page_access_counts(spark: SparkSession, base_dir: str, work: str,
                                lateness_hours: int = LATENESS_HOURS,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily counts over the streamed log; returns those of all days, open ones included."""
    store = TableStore(spark, f"{work}/store")
    source = stream_table(spark, base_dir, "access_logs", max_files_per_trigger)
    run(source, "append", window_updater(store, lateness_hours), f"{work}/checkpoint")
    return KeyedTable(store, "days", KEYS, added=True).merged(
        store.parts("closed_days") + store.parts("open_days"))


WINDOWED_PAGE_ACCESS_COUNTS_SQL = """
WITH timed AS (
  SELECT accessed AS page_id, logged_at,
         TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_minutes(age_minutes) AS visited_at
  FROM access_logs WHERE age_minutes IS NOT NULL)
SELECT time_bucket(INTERVAL 1 DAY, visited_at) AS window_start, page_id, COUNT(*) AS visits,
       COUNT(*) FILTER (logged_at > visited_at + INTERVAL 24 HOURS) AS late_visits
FROM timed GROUP BY 1, 2
"""

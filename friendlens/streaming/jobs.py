"""Streaming versions of the counting, deduplication and profile queries.

The tables are read as append-only Parquet streams in arrival order.  Each
job keeps its running state in Spark's state store (under the checkpoint
folder, so a restart resumes from recorded progress) and writes through an
exactly-once sink (see ``sinks``).  Stateful aggregations run in update
mode without a watermark: no row is ever dropped as late, however late it
arrives, which is what the counts require.  ``run`` drives a job until the
available input is consumed; on a live source the same query would run with
a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from friendlens.functions.columns import visit_time
from friendlens.operators.friendships import directed_edges
from friendlens.operators.profiles import PROFILE_VALUES, apply_latest_changes, unique_profiles
from friendlens.sources.store import KeyedTable, TableStore
from friendlens.sources.tables import SCHEMAS, read_table, table_path
from friendlens.streaming.sinks import batch_writer, read_appended


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``base_dir`` as a stream with its declared schema.

    A table stored as a folder of files is streamed file by file.  A table
    stored as one file is streamed from its folder with a file-name filter,
    because a file source must point at a directory.
    """
    schema: StructType = SCHEMAS[name]
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def run(stream: DataFrame, output_mode: str, sink: Callable[[DataFrame, int], None],
        checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- stream definitions ------------------------------------------------------------

def page_access_count_updates(visits: DataFrame) -> DataFrame:
    """Running visits per page."""
    return (visits.groupBy(F.col("accessed").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("access_count")))


def friend_count_updates(friendships: DataFrame) -> DataFrame:
    """Running friendship-row ends per id (a self-loop counts twice)."""
    return (directed_edges(friendships).groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("friend_count")))


def last_visit_updates(visits: DataFrame) -> DataFrame:
    """Running visit count and latest visit time per visitor.

    ``max`` cannot be lowered by a late row with an older time.
    """
    return (visits.groupBy(F.col("accessor").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.max(visit_time(F.col("age_minutes"))).alias("last_visit")))


def hourly_visit_updates(visits: DataFrame, lateness: str | None = None) -> DataFrame:
    """Visits per page and UTC clock hour of the visit time.

    Without ``lateness`` every hour stays open for ever (update mode), so a
    row is counted however late it arrives.  With a lateness bound such as
    ``'11 days'`` an hour is final once the newest visit time seen is that far
    past it; it is then emitted once (append mode) and its state is dropped.
    A row later than the bound is counted only if its hour is still open.
    """
    timed = (visits.where(F.col("age_minutes").isNotNull())
             .withColumn("_visit_time", visit_time(F.col("age_minutes"))))
    if lateness:
        timed = timed.withWatermark("_visit_time", lateness)
    return (timed.groupBy(F.window("_visit_time", "1 hour").alias("_w"),
                          F.col("accessed").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("visits"))
            .select(F.col("_w.start").alias("window_start"), "page_id", "visits"))


def deciding_change_updates(changes: DataFrame) -> DataFrame:
    """Running deciding change per page_id: the greatest (changed_at, change_id).

    The maximum is order-independent, so a late edit older than one already
    applied never overwrites it, and a re-delivered copy changes nothing.
    """
    last = F.max(F.struct("changed_at", "change_id", "op", *PROFILE_VALUES)).alias("c")
    return (changes.groupBy("page_id").agg(last)
            .select("page_id", "c.changed_at", "c.change_id", "c.op",
                    *[f"c.{v}" for v in PROFILE_VALUES]))


def first_delivery(visits: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Each access_id once.

    By default the state keeps every access_id seen, so a copy arriving any
    time later is still recognised.  When copies are known to arrive within a
    delay of the original's ``logged_at`` (copies carry the same value), pass
    it as ``copies_within`` (for example ``'1 day'``): an id's state is then
    dropped once the watermark passes that delay, which bounds the state.
    """
    if copies_within:
        return (visits.withWatermark("logged_at", copies_within)
                .dropDuplicatesWithinWatermark(["access_id"]))
    return visits.dropDuplicates(["access_id"])


# --- runnable jobs -----------------------------------------------------------------

def upserts(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch into ``table`` exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if table.store.progress("batch") < batch_id:
            table.store.commit(table.changed(batch), {"batch": batch_id})

    return write


def run_keyed(spark: SparkSession, stream: DataFrame, keys: list[str], work: str) -> DataFrame:
    """Keep the table ``current`` of the store under ``work`` at what an update-mode
    aggregation says; read it back.

    When the run ends, the table's folder holds one row per key and nothing else.
    """
    table = KeyedTable(TableStore(spark, f"{work}/store"), "current", keys)
    run(stream, "update", upserts(table), f"{work}/checkpoint")
    table.compact()
    return table.read()


def run_appended(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Run an append-mode stream into an append table under ``work``; read it back."""
    out = f"{work}/table"
    run(stream, "append", batch_writer(out), f"{work}/checkpoint")
    return read_appended(spark, out)


def streaming_page_access_counts(spark: SparkSession, base_dir: str, work: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the per-page visit counts over the streamed log under ``work``."""
    source = stream_table(spark, base_dir, "access_logs", max_files_per_trigger)
    stream = page_access_count_updates(source)
    return run_keyed(spark, stream, ["page_id"], work)


def streaming_friend_counts(spark: SparkSession, base_dir: str, work: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the per-id friendship-end counts over the streamed table under ``work``."""
    source = stream_table(spark, base_dir, "associates", max_files_per_trigger)
    stream = friend_count_updates(source)
    return run_keyed(spark, stream, ["page_id"], work)


def streaming_last_visit(spark: SparkSession, base_dir: str, work: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run per-visitor visits and latest visit time over the streamed log."""
    source = stream_table(spark, base_dir, "access_logs", max_files_per_trigger)
    stream = last_visit_updates(source)
    return run_keyed(spark, stream, ["page_id"], work)


def hourly_page_visits(spark: SparkSession, base_dir: str, work: str,
                       lateness: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run visits per page and UTC hour over the streamed log."""
    source = stream_table(spark, base_dir, "access_logs", max_files_per_trigger)
    stream = hourly_visit_updates(source, lateness)
    if lateness:
        return run_appended(spark, stream, work)
    return run_keyed(spark, stream, ["window_start", "page_id"], work)


def streaming_dedup_access_logs(spark: SparkSession, base_dir: str, work: str,
                                max_files_per_trigger: int | None = None,
                                copies_within: str | None = None) -> DataFrame:
    """Run the deduplicating stream over the log; return the emitted rows."""
    source = stream_table(spark, base_dir, "access_logs", max_files_per_trigger)
    stream = first_delivery(source, copies_within)
    return run_appended(spark, stream, work)


def streaming_current_profiles(spark: SparkSession, base_dir: str, work: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Profiles kept current from the streamed edit feed.

    The table ``current`` of the store under ``work`` starts from the base profiles.  The
    stream maintains the deciding change per page_id, and each batch upserts and deletes
    the profiles whose deciding change is new.
    """
    source = stream_table(spark, base_dir, "profile_changes", max_files_per_trigger)
    table = KeyedTable(TableStore(spark, f"{work}/store"), "current", ["page_id"])
    nothing = spark.createDataFrame([], deciding_change_updates(
        read_table(spark, base_dir, "profile_changes")).schema)
    if not table.store.parts("current"):
        base = unique_profiles(read_table(spark, base_dir, "profiles"))
        table.store.commit(table.replaced(apply_latest_changes(base, nothing)))

    def changes(batch: DataFrame, batch_id: int) -> None:
        upserted = apply_latest_changes(nothing.select("page_id", *PROFILE_VALUES), batch)
        deleted = batch.where(F.col("op") == "delete").select("page_id", F.lit(True).alias("deleted"))
        upserts(table)(upserted.withColumn("deleted", F.lit(False)).unionByName(
            deleted, allowMissingColumns=True), batch_id)

    run(deciding_change_updates(source), "update", changes, f"{work}/checkpoint")
    table.compact()
    return table.read()


# Reference SQL (DuckDB): the final tables equal these batch results.
STREAMING_PAGE_ACCESS_COUNTS_SQL = """
SELECT accessed AS page_id, COUNT(*) AS access_count FROM access_logs GROUP BY accessed
"""

STREAMING_FRIEND_COUNTS_SQL = """
SELECT page_id, COUNT(*) AS friend_count FROM (
  SELECT person_a AS page_id FROM associates UNION ALL SELECT person_b FROM associates) e
GROUP BY page_id
"""

STREAMING_LAST_VISIT_SQL = """
SELECT accessor AS page_id, COUNT(*) AS visits,
       MAX(TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_minutes(age_minutes)) AS last_visit
FROM access_logs GROUP BY accessor
"""

HOURLY_PAGE_VISITS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, TIMESTAMPTZ '2025-07-01 00:00:00+00'
                   - to_minutes(age_minutes)) AS window_start,
       accessed AS page_id, COUNT(*) AS visits
FROM access_logs WHERE age_minutes IS NOT NULL GROUP BY 1, 2
"""

STREAMING_DEDUP_ACCESS_LOGS_SQL = "SELECT DISTINCT * FROM access_logs"

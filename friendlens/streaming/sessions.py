"""Visit sessions kept current while the log streams in.

Each micro-batch first drops re-delivered rows (the state remembers every
access_id), appends the new visits to a visits table partitioned by visitor
bucket, and then recomputes the sessions of only the visitors it touched,
from their whole stored history in the buckets it touched.  A late row therefore joins, extends or merges the sessions it
belongs to, however late it is.  The sessions of a visitor are replaced as a
set: the newest batch that touched the visitor holds their current sessions.
Both tables are written per batch id with overwrite, so a replayed batch
after a stop neither loses nor splits sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from friendlens.operators.activity import sessionize, timed_visits
from friendlens.streaming.jobs import first_delivery, run, stream_table
from friendlens.streaming.sinks import BATCH_COLUMN


# Stored visits are partitioned by a hash bucket of the visitor, so a batch
# reads back only the buckets of the visitors it touched.
VISITOR_BUCKETS = 64
SESSION_SCHEMA = ("page_id bigint, session_start timestamp, session_end timestamp, "
                  f"visits bigint, distinct_pages bigint, {BATCH_COLUMN} bigint")


def session_updater(spark: SparkSession, visits_root: str, sessions_root: str,
                    gap_minutes: int = 30, buckets: int = VISITOR_BUCKETS):
    """A ``foreachBatch`` function storing new visits and rewriting the
    sessions of the visitors they touch, both under the batch id."""
    def update(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("page_id"), F.lit(buckets)).cast("int")
        fresh = timed_visits(batch).withColumn("bucket", bucket)
        (fresh.write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{visits_root}/{BATCH_COLUMN}={batch_id}"))
        # At most `buckets` values, so the list passed back is bounded.
        schema = StructType([*fresh.schema.fields, StructField(BATCH_COLUMN, LongType())])
        stored = (spark.read.schema(schema).parquet(visits_root)
                  .where(F.col(BATCH_COLUMN) <= batch_id))
        # Read back from the files just written, so deduplication runs once a batch.
        fresh = stored.where(F.col(BATCH_COLUMN) == batch_id)
        hit = [r.bucket for r in fresh.select("bucket").distinct().collect()]
        stored = stored.where(F.col("bucket").isin(hit))
        touched = fresh.select("page_id").distinct()
        history = (stored.join(touched, "page_id", "left_semi")
                   .drop(BATCH_COLUMN, "bucket"))
        (sessionize(history, gap_minutes).write.mode("overwrite")
         .parquet(f"{sessions_root}/{BATCH_COLUMN}={batch_id}"))

    return update


def current_sessions(spark: SparkSession, sessions_root: str) -> DataFrame:
    """Each visitor's sessions from the newest batch that touched the visitor."""
    rows = spark.read.schema(SESSION_SCHEMA).parquet(sessions_root)
    newest = rows.groupBy("page_id").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return (rows.join(newest, ["page_id", BATCH_COLUMN], "left_semi")
            .select("page_id", "session_start", "session_end", "visits", "distinct_pages"))


def visit_sessions(spark: SparkSession, base_dir: str, work: str,
                   gap_minutes: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the session stream over the log under ``work``; return current sessions."""
    visits_root, sessions_root = f"{work}/visits", f"{work}/sessions"
    source = stream_table(spark, base_dir, "access_logs", max_files_per_trigger)
    stream = first_delivery(source)
    run(stream, "append", session_updater(spark, visits_root, sessions_root, gap_minutes),
        f"{work}/checkpoint")
    return current_sessions(spark, sessions_root)

"""The nightly load of landing lines, and the summary of every person made from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendlens.functions.columns import NEVER_ACTIVE_DAYS, days_from_minutes
from friendlens.operators.friendships import EDGE_DEGREES_SQL, edge_degrees
from friendlens.operators.merge import (ACCESS_LOG_COLUMNS, APPEND_ACCESS_BATCH_SQL,
                                        APPEND_FRIENDSHIP_BATCH_SQL, ASSOCIATE_COLUMNS, new_rows)
from friendlens.operators.profiles import UNIQUE_PROFILES_SQL, profile_names
from friendlens.sources import landing
from friendlens.sources.store import TableStore
from friendlens.sources.tables import SCHEMAS, read_table, table_path

REJECTED_SCHEMA = "line_id bigint, source string, reason string, line string"
SUMMARY_SCHEMA = ("page_id bigint, name string, friend_count bigint, visits_made bigint, "
                  "distinct_pages bigint, visits_received bigint, days_inactive bigint")


def person_summary(profiles: DataFrame, associates: DataFrame, access_logs: DataFrame) -> DataFrame:
    """One row per id found anywhere: name, friends, visits made and received, days inactive.

    Each fact is first counted per id on its own, so the last grouping sees at most four
    rows of an id.  Visits are grouped by visitor and page before they are grouped by
    visitor, which spreads a visitor with very many visits over many tasks.
    """
    pairs = access_logs.groupBy("accessor", "accessed").agg(
        F.count(F.lit(1)).alias("visits"), F.min("age_minutes").alias("age"))
    facts = [
        profile_names(profiles).select("page_id", "name"),
        edge_degrees(associates),
        pairs.groupBy(F.col("accessor").alias("page_id")).agg(
            F.sum("visits").alias("visits_made"), F.count(F.lit(1)).alias("distinct_pages"),
            F.min("age").alias("age")),
        access_logs.groupBy(F.col("accessed").alias("page_id")).agg(
            F.count(F.lit(1)).alias("visits_received"))]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    counts = ["friend_count", "visits_made", "distinct_pages", "visits_received"]
    merged = together.groupBy("page_id").agg(F.max("name").alias("name"), F.max("age").alias("age"),
                                             *(F.max(c).alias(c) for c in counts))
    return merged.select(
        "page_id", F.coalesce("name", F.lit("")).alias("name"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce(days_from_minutes(F.col("age")), F.lit(NEVER_ACTIVE_DAYS)).cast("bigint")
        .alias("days_inactive"))


def _new_profiles(profiles: DataFrame, batch: DataFrame) -> DataFrame:
    """Profile rows of the batch that the table doesn't hold yet, each once."""
    columns = SCHEMAS["profiles"].names
    known = profiles.select(*(F.col(c).alias(f"_{c}") for c in columns))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))
    return batch.select(columns).distinct().join(known, same, "left_anti")


def nightly_person_summary(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Load the landing lines of all three files, then summarise every person.

    The tables live in the store at ``root``; the first run starts them from those of
    ``base_dir``, without a copy.  Each table gains a part with the batch's new rows: for
    friendships and visits those with a new id, for profiles those that differ from all
    rows there.  The new parts, the rejected lines and the summary become visible with one
    commit.  So loading a batch again, after a failure or by mistake, changes nothing.
    """
    store = TableStore(spark, root)
    raw = read_table(spark, base_dir, "raw_lines")
    visits = (landing.parse_access_log_lines(raw)
              .withColumn("logged_at", F.lit(None).cast("timestamp")))
    friendships = landing.parse_associate_lines(raw)
    parts, tables = {}, {}
    for name, added in {
            "profiles": lambda t: _new_profiles(t, landing.parse_profile_lines(raw)),
            "associates": lambda t: new_rows(t, friendships, "edge_id", ASSOCIATE_COLUMNS),
            "access_logs": lambda t: new_rows(t, visits, "access_id", ACCESS_LOG_COLUMNS)}.items():
        before = store.parts(name) or [table_path(base_dir, name)]
        rows = added(store.read_parts(before, SCHEMAS[name])).select(SCHEMAS[name].names)
        parts[name] = _extended(store, name, before, rows)
        tables[name] = store.read_parts(parts[name], SCHEMAS[name])
    rejected = landing.rejected_raw_lines(raw)
    known = store.read("rejected_lines", REJECTED_SCHEMA)
    if known is not None:
        rejected = rejected.join(known, ["line_id", "source", "line"], "left_anti")
    parts["rejected_lines"] = _extended(store, "rejected_lines", store.parts("rejected_lines"),
                                        rejected)
    summary = person_summary(tables["profiles"], tables["associates"].dropDuplicates(["edge_id"]),
                             tables["access_logs"].dropDuplicates(["access_id"]))
    parts["person_summary"] = [store.stage("person_summary", summary)]
    store.commit(parts)
    return store.read("person_summary", SUMMARY_SCHEMA)


def _extended(store: TableStore, name: str, parts: list[str], rows: DataFrame) -> list[str]:
    """The parts of a table with one more for ``rows``, if there are any."""
    part = store.stage(name, rows)
    return parts if store.read_parts([part], rows.schema).isEmpty() else [*parts, part]


NIGHTLY_PERSON_SUMMARY_SQL = f"""
WITH loaded AS (SELECT * FROM profiles UNION ALL
                SELECT page_id, name, nationality, country, hobby
                FROM ({landing.PARSE_PROFILE_LINES_SQL}) l),
names AS ({UNIQUE_PROFILES_SQL.replace("FROM profiles", "FROM loaded")}),
friendships AS ({APPEND_FRIENDSHIP_BATCH_SQL}),
visits AS ({APPEND_ACCESS_BATCH_SQL}),
friends AS ({EDGE_DEGREES_SQL.replace("FROM associates", "FROM friendships")}),
made AS (SELECT accessor AS page_id, COUNT(*) AS visits_made,
                COUNT(DISTINCT accessed) AS distinct_pages, MIN(age_minutes) AS age
         FROM visits GROUP BY accessor),
received AS (SELECT accessed AS page_id, COUNT(*) AS visits_received FROM visits GROUP BY accessed),
ids AS (SELECT page_id FROM names UNION SELECT page_id FROM friends
        UNION SELECT page_id FROM made UNION SELECT page_id FROM received)
SELECT page_id, COALESCE(name, '') AS name, COALESCE(friend_count, 0) AS friend_count,
       COALESCE(visits_made, 0) AS visits_made, COALESCE(distinct_pages, 0) AS distinct_pages,
       COALESCE(visits_received, 0) AS visits_received,
       COALESCE(CAST(trunc(age / 1440.0) AS BIGINT), {NEVER_ACTIVE_DAYS}) AS days_inactive
FROM ids LEFT JOIN names USING (page_id) LEFT JOIN friends USING (page_id)
LEFT JOIN made USING (page_id) LEFT JOIN received USING (page_id)
"""

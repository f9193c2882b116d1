"""One table of all people, kept up to date from friendships, visits and profile edits.

Whatever arrives is first reduced to sums and maxima per person, which may be
merged in any order: row counts, the latest visit, and the deciding profile edit.  These
facts are kept for every id, with or without a profile.  The table of people itself
is then upserted for the ids that a batch touched.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendlens.functions.columns import visit_time
from friendlens.operators.friendships import EDGE_DEGREES_SQL, directed_edges
from friendlens.operators.profiles import CURRENT_PROFILES_SQL, unique_profiles
from friendlens.sources.store import KeyedTable, TableStore
from friendlens.sources.tables import read_table
from friendlens.streaming.jobs import run, stream_table

COUNTS = ["friend_count", "visits_made", "visits_received"]
FACTS = {**dict.fromkeys(COUNTS, "bigint"), "last_visit": "timestamp",
         "profile": "struct<changed_at:timestamp,change_id:bigint,op:string,name:string,country:string>"}


def _facts(rows: DataFrame, **known) -> DataFrame:
    return rows.select("page_id", *(known.get(name, F.lit(None)).cast(kind).alias(name)
                                    for name, kind in FACTS.items()))


def _edits(changes: DataFrame) -> DataFrame:
    return _facts(changes, profile=F.struct("changed_at", "change_id", "op", "name", "country"))


def person_facts(associates: DataFrame, access_logs: DataFrame, changes: DataFrame) -> DataFrame:
    """What each row of the three tables says about a person; a visit is about two."""
    one = F.lit(1)
    visits = access_logs.select(F.inline(F.array(
        F.struct(F.col("accessor").alias("page_id"), F.lit(True).alias("made"), "age_minutes"),
        F.struct(F.col("accessed").alias("page_id"), F.lit(False).alias("made"), "age_minutes"))))
    made = F.col("made")
    return reduce(DataFrame.unionByName, [
        _facts(directed_edges(associates), friend_count=one),
        _facts(visits, visits_made=F.when(made, one), visits_received=F.when(~made, one),
               last_visit=F.when(made, visit_time(F.col("age_minutes")))),
        _edits(changes)])


def _gathered(facts: DataFrame) -> DataFrame:
    """One row per person and profile edit.

    A greatest profile can only be found by sorting.  Counts and times need no sorting, so they
    are summed first, and what is sorted are people and edits instead of all visits.
    """
    return facts.groupBy("page_id", "profile").agg(
        *(F.sum(c).alias(c) for c in COUNTS), F.max("last_visit").alias("last_visit"))


def _people(facts: DataFrame) -> DataFrame:
    """Rows of the table of people; ``deleted`` for ids without a current profile."""
    return facts.select("page_id", "profile.name", "profile.country",
                        *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS), "last_visit",
                        F.coalesce(F.col("profile.op") == "delete", F.lit(True)).alias("deleted"))


def people_updater(people: KeyedTable, facts: KeyedTable) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges a batch into both tables exactly once."""
    store = people.store

    def update(batch: DataFrame, batch_id: int) -> None:
        if store.progress("batch") >= batch_id:
            return  # committed before a stop, and now delivered again
        arrived = store.read_parts([store.stage("arrived", facts.summed(_gathered(batch), list(FACTS)))])
        parts = facts.changed(arrived)
        touched = facts.merged(parts[facts.name], only=arrived.select("page_id"))
        store.commit(parts | people.changed(_people(touched)), {"batch": batch_id})

    return update


def live_person_table(spark: SparkSession, base_dir: str, work: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the table of people up to date with all that the three streams hold; returns it.

    It is the table ``people`` of the store under ``work``, and starts from the base profiles.
    A person has a row while they have a current profile.  Activity of other ids is
    remembered, and counts in full once a profile comes (back).  The result depends neither
    on batches nor on the order in which rows arrive.  A repeated row counts each time.
    """
    store = TableStore(spark, f"{work}/store")
    people = KeyedTable(store, "people", ["page_id"])
    facts = KeyedTable(store, "facts", ["page_id"], added=True, greatest=["last_visit", "profile"])
    if not store.parts("people"):
        # Without a time, a base profile is older than any edit.
        base = _edits(unique_profiles(read_table(spark, base_dir, "profiles"))
                      .withColumns({"changed_at": F.lit(None), "change_id": F.lit(None),
                                    "op": F.lit("upsert")}))
        store.commit(facts.replaced(base) | people.replaced(_people(base)))
    streams = (stream_table(spark, base_dir, name, max_files_per_trigger)
               for name in ("associates", "access_logs", "profile_changes"))
    run(person_facts(*streams), "append", people_updater(people, facts), f"{work}/checkpoint")
    people.compact()
    facts.compact()
    return people.read()


LIVE_PERSON_TABLE_SQL = f"""
WITH friends AS ({EDGE_DEGREES_SQL}),
made AS (SELECT accessor AS page_id, COUNT(*) AS visits_made, MIN(age_minutes) AS age
         FROM access_logs GROUP BY accessor),
received AS (SELECT accessed AS page_id, COUNT(*) AS visits_received FROM access_logs GROUP BY accessed)
SELECT page_id, name, country, COALESCE(friend_count, 0) AS friend_count,
       COALESCE(visits_made, 0) AS visits_made, COALESCE(visits_received, 0) AS visits_received,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_minutes(age) AS last_visit
FROM ({CURRENT_PROFILES_SQL}) c LEFT JOIN friends USING (page_id) LEFT JOIN made USING (page_id)
LEFT JOIN received USING (page_id)
"""

"""Queries over the friendship table, alone or together with profiles and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendlens.operators.activity import last_activity_days
from friendlens.operators.common import counts_with_distinct, spread_join, with_default
from friendlens.sources import landing
from friendlens.sources.landing import parse_associate_lines, parse_profile_lines
from friendlens.operators.profiles import (
    UNIQUE_PROFILES_SQL,
    unique_profiles,
    with_profile_names,
)


def directed_edges(associates: DataFrame) -> DataFrame:
    """Both directions of every friendship row as (page_id, friend_id).

    One scan produces both rows through ``inline``, so no union re-reads the
    table; repeats, reversed pairs and self-loops all stay.
    """
    both = F.array(
        F.struct(F.col("person_a").alias("page_id"), F.col("person_b").alias("friend_id")),
        F.struct(F.col("person_b").alias("page_id"), F.col("person_a").alias("friend_id")),
    )
    return associates.select(F.inline(both))


DIRECTED_EDGES_SQL = """
SELECT person_a AS page_id, person_b AS friend_id FROM associates
UNION ALL
SELECT person_b AS page_id, person_a AS friend_id FROM associates
"""


def distinct_friend_pairs(associates: DataFrame) -> DataFrame:
    """Each directed friendship pair once; a self-loop gives a single row."""
    return directed_edges(associates).distinct()


DISTINCT_FRIEND_PAIRS_SQL = f"SELECT DISTINCT * FROM ({DIRECTED_EDGES_SQL}) d"


def edge_degrees(associates: DataFrame) -> DataFrame:
    """Friendship row ends per id: duplicates count again, a self-loop twice.

    The map-side partial count absorbs a person who is an end of a large share
    of all rows before anything is shuffled.
    """
    return (directed_edges(associates).groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("friend_count")))


EDGE_DEGREES_SQL = f"""
SELECT page_id, COUNT(*) AS friend_count FROM ({DIRECTED_EDGES_SQL}) d GROUP BY page_id
"""


def friend_counts(profiles: DataFrame, associates: DataFrame) -> DataFrame:
    """Friend count of every id found in profiles or friendships.

    Profiles without friendships get 0 and ids without a profile keep an empty
    name: a full outer join of the per-id degree with the per-id profile.
    """
    joined = with_profile_names(edge_degrees(associates), profiles, "full")
    return joined.select("page_id", "name",
                         with_default("friend_count", 0).cast("bigint").alias("friend_count"))


FRIEND_COUNTS_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL}), d AS ({EDGE_DEGREES_SQL})
SELECT COALESCE(u.page_id, d.page_id) AS page_id, COALESCE(u.name, '') AS name,
       COALESCE(d.friend_count, 0) AS friend_count
FROM u FULL JOIN d ON u.page_id = d.page_id
"""


def raw_friend_counts(raw_lines: DataFrame) -> DataFrame:
    """Friend counts computed end to end from the landing lines.

    Profile and friendship lines are parsed with their fixed layouts; rejected
    and empty lines take no part.
    """
    people = parse_profile_lines(raw_lines).drop("line_id")
    edges = parse_associate_lines(raw_lines).drop("line_id")
    return friend_counts(people, edges)


def average_friend_count(profiles: DataFrame, associates: DataFrame) -> DataFrame:
    """One row: the mean friend count over every id, zeros included.

    Every friendship row adds two ends, so the mean is twice the row count
    over the number of distinct ids in profiles or at either end.  That needs
    only the id columns: no names and no join.  Null when there are no ids.
    """
    ids = (profiles.select(F.col("page_id").alias("id"))
           .unionByName(associates.select(F.explode(F.array("person_a", "person_b")).alias("id")))
           .distinct().agg(F.count(F.lit(1)).alias("_ids")))
    ends = associates.agg(F.count(F.lit(1)) * 2).scalar()
    return ids.select(F.when(F.col("_ids") > 0, ends / F.col("_ids")).cast("double")
                      .alias("average"))


AVERAGE_FRIEND_COUNT_SQL = f"""
SELECT CAST(AVG(friend_count) AS DOUBLE) AS average FROM ({FRIEND_COUNTS_SQL}) f
"""


def above_average_friend_counts(profiles: DataFrame, associates: DataFrame) -> DataFrame:
    """People whose friend count is strictly above the unrounded mean.

    The mean is a scalar subquery, not a cross join: Spark computes it once
    and reuses the friend-count exchange for both sides.
    """
    counts = friend_counts(profiles, associates)
    mean = counts.agg(F.avg("friend_count")).scalar()
    return counts.where(F.col("friend_count") > mean)


ABOVE_AVERAGE_FRIEND_COUNTS_SQL = f"""
WITH f AS ({FRIEND_COUNTS_SQL})
SELECT page_id, name, friend_count FROM f
WHERE friend_count > (SELECT AVG(friend_count) FROM f)
"""


def friend_count_histogram(profiles: DataFrame, associates: DataFrame) -> DataFrame:
    """How many ids have each friend count, zeros included."""
    return (friend_counts(profiles, associates).groupBy("friend_count")
            .agg(F.count(F.lit(1)).alias("people")))


FRIEND_COUNT_HISTOGRAM_SQL = f"""
SELECT friend_count, COUNT(*) AS people FROM ({FRIEND_COUNTS_SQL}) f GROUP BY friend_count
"""


def friendship_anomalies(associates: DataFrame) -> DataFrame:
    """Unordered pairs recorded more than once, and self-loops."""
    pairs = associates.select(
        F.least("person_a", "person_b").alias("person_low"),
        F.greatest("person_a", "person_b").alias("person_high"), "edge_id")
    counted = counts_with_distinct(pairs, ["person_low", "person_high"], "edge_id",
                                   "row_count", "distinct_edge_ids")
    self_loop = F.col("person_low") == F.col("person_high")
    return (counted.where((F.col("row_count") >= 2) | self_loop)
            .select("person_low", "person_high", "row_count", "distinct_edge_ids",
                    self_loop.alias("self_loop")))


FRIENDSHIP_ANOMALIES_SQL = """
SELECT LEAST(person_a, person_b) AS person_low, GREATEST(person_a, person_b) AS person_high,
       COUNT(*) AS row_count, COUNT(DISTINCT edge_id) AS distinct_edge_ids,
       LEAST(person_a, person_b) = GREATEST(person_a, person_b) AS self_loop
FROM associates GROUP BY 1, 2
HAVING COUNT(*) >= 2 OR LEAST(person_a, person_b) = GREATEST(person_a, person_b)
"""


# --- friendships and visits ---------------------------------------------------

def visited_pairs(access_logs: DataFrame) -> DataFrame:
    """Distinct (page_id, friend_id) = (accessor, accessed) pairs of the log.

    Duplicates collapse in the map-side partial aggregate, so a pair that is
    visited very often costs one row per task in the shuffle.
    """
    return (access_logs.select(F.col("accessor").alias("page_id"),
                               F.col("accessed").alias("friend_id"))
            .distinct())


def friendship_visit_flags(associates: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Every distinct directed friendship pair, flagged by whether it was visited."""
    visits = visited_pairs(access_logs).withColumn("_seen", F.lit(True))
    return (distinct_friend_pairs(associates)
            .join(visits, ["page_id", "friend_id"], "left")
            .select("page_id", "friend_id", F.col("_seen").isNotNull().alias("visited")))


FRIENDSHIP_VISIT_FLAGS_SQL = f"""
SELECT p.page_id, p.friend_id,
       EXISTS (SELECT 1 FROM access_logs l
               WHERE l.accessor = p.page_id AND l.accessed = p.friend_id) AS visited
FROM ({DISTINCT_FRIEND_PAIRS_SQL}) p
"""


def unvisited_pairs(associates: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Distinct directed friendship pairs whose person never visited the friend.

    An anti join on both columns; both inputs are deduplicated on exactly the
    join keys, so the join reuses their hash partitioning.
    """
    return distinct_friend_pairs(associates).join(
        visited_pairs(access_logs), ["page_id", "friend_id"], "left_anti")


UNVISITED_PAIRS_SQL = f"""
SELECT page_id, friend_id FROM ({DISTINCT_FRIEND_PAIRS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM access_logs l
                  WHERE l.accessor = p.page_id AND l.accessed = p.friend_id)
"""


# Rows regenerated per chunk when expanding a per-person count back into rows.
EXPAND_CHUNK = 10000


def _unvisited_counts(associates: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Unvisited directed friendship pairs per person (partially aggregated)."""
    return (unvisited_pairs(associates, access_logs).groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("unvisited")))


def unvisited_friendships(profiles: DataFrame, associates: DataFrame,
                          access_logs: DataFrame) -> DataFrame:
    """One row per unvisited friend, holding only the person and their name.

    A person with three unvisited friends appears three times.  The pairs are
    counted per person first, so only one row per person meets the profile
    names, however many friends a person has; the rows are then regenerated
    from the count, in chunks of at most ``EXPAND_CHUNK`` so no row holds an
    unbounded array.  The chunks are dealt out anew before they grow, which
    spreads the rows of a very popular person over the tasks.
    """
    named = with_profile_names(_unvisited_counts(associates, access_logs), profiles, "left")
    chunk = F.explode(F.sequence(F.lit(0).cast("bigint"),
                                 ((F.col("unvisited") - 1) / EXPAND_CHUNK).cast("bigint")))
    # A stated number of partitions, as the few rows there are now would else be merged.
    tasks = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (named.select("page_id", "name", "unvisited", chunk.alias("_chunk"))
              .repartition(tasks, "page_id", "_chunk"))
    size = F.least(F.lit(EXPAND_CHUNK).cast("bigint"),
                   F.col("unvisited") - F.col("_chunk") * EXPAND_CHUNK).cast("int")
    return (chunks.select("page_id", "name", F.explode(F.array_repeat(F.lit(0), size)))
            .select("page_id", "name"))


UNVISITED_FRIENDSHIPS_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL})
SELECT p.page_id, COALESCE(u.name, '') AS name
FROM ({UNVISITED_PAIRS_SQL}) p LEFT JOIN u ON u.page_id = p.page_id
"""


def unvisited_friend_counts(profiles: DataFrame, associates: DataFrame,
                            access_logs: DataFrame) -> DataFrame:
    """Per person, the number of distinct friends whose page they never visited.

    Counting happens before the name is attached, so the join sees one row per
    person rather than one per pair.
    """
    counts = _unvisited_counts(associates, access_logs)
    return with_profile_names(counts, profiles, "left").select("page_id", "name", "unvisited")


UNVISITED_FRIEND_COUNTS_SQL = f"""
SELECT page_id, name, COUNT(*) AS unvisited FROM ({UNVISITED_FRIENDSHIPS_SQL}) f
GROUP BY page_id, name
"""


def simple_friend_pairs(associates: DataFrame) -> DataFrame:
    """Distinct unordered pairs of different ids as (person_low, person_high)."""
    return (associates.where(F.col("person_a") != F.col("person_b"))
            .select(F.least("person_a", "person_b").alias("person_low"),
                    F.greatest("person_a", "person_b").alias("person_high"))
            .distinct())


SIMPLE_FRIEND_PAIRS_SQL = """
SELECT DISTINCT LEAST(person_a, person_b) AS person_low,
       GREATEST(person_a, person_b) AS person_high
FROM associates WHERE person_a <> person_b
"""


def mutual_visits(associates: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Friend pairs in which each person has visited the other's page.

    Instead of a self-join of the log, each distinct visit is keyed by its
    unordered pair; a pair with both directions present has two rows.
    """
    reciprocal = (visited_pairs(access_logs)
                  .where(F.col("page_id") != F.col("friend_id"))
                  .select(F.least("page_id", "friend_id").alias("person_low"),
                          F.greatest("page_id", "friend_id").alias("person_high"))
                  .groupBy("person_low", "person_high").count()
                  .where(F.col("count") == 2)
                  .select("person_low", "person_high"))
    return reciprocal.join(simple_friend_pairs(associates),
                           ["person_low", "person_high"], "left_semi")


MUTUAL_VISITS_SQL = f"""
SELECT person_low, person_high FROM ({SIMPLE_FRIEND_PAIRS_SQL}) p
WHERE EXISTS (SELECT 1 FROM access_logs l WHERE l.accessor = p.person_low
                                            AND l.accessed = p.person_high)
  AND EXISTS (SELECT 1 FROM access_logs l WHERE l.accessor = p.person_high
                                            AND l.accessed = p.person_low)
"""


def friend_visit_share(associates: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Per visitor: total visits, visits to friends' pages, and their share.

    Visits and friendships are counted together per (visitor, page), so a task holds one
    table of pairs and neither side has to be sorted for a join.
    """
    visits = access_logs.select(F.col("accessor").alias("page_id"), F.col("accessed").alias("friend_id"),
                                F.lit(1).alias("_visit"), F.lit(False).alias("_is_friend"))
    friends = directed_edges(associates).select("page_id", "friend_id", F.lit(0).alias("_visit"),
                                                F.lit(True).alias("_is_friend"))
    flagged = (visits.unionByName(friends).groupBy("page_id", "friend_id")
               .agg(F.sum("_visit").alias("_visits"), F.max("_is_friend").alias("_friend"))
               .where("_visits > 0"))
    totals = flagged.groupBy("page_id").agg(
        F.sum("_visits").alias("total_visits"),
        F.coalesce(F.sum(F.when(F.col("_friend"), F.col("_visits"))), F.lit(0))
        .cast("bigint").alias("friend_visits"))
    return totals.withColumn("share",
                             (F.col("friend_visits") / F.col("total_visits")).cast("double"))


FRIEND_VISIT_SHARE_SQL = f"""
WITH f AS ({DISTINCT_FRIEND_PAIRS_SQL})
SELECT l.accessor AS page_id, COUNT(*) AS total_visits,
       COUNT(f.page_id) AS friend_visits,
       CAST(COUNT(f.page_id) AS DOUBLE) / COUNT(*) AS share
FROM access_logs l LEFT JOIN f ON f.page_id = l.accessor AND f.friend_id = l.accessed
GROUP BY l.accessor
"""


def cross_country_friendships(profiles: DataFrame, associates: DataFrame) -> DataFrame:
    """Friendships between residents of each unordered pair of countries."""
    countries = (unique_profiles(profiles).where(F.col("country").isNotNull())
                 .select("page_id", "country"))
    low = countries.select(F.col("page_id").alias("person_low"),
                           F.col("country").alias("_c_low"))
    high = countries.select(F.col("page_id").alias("person_high"),
                            F.col("country").alias("_c_high"))
    pairs = simple_friend_pairs(associates)
    with_low = spread_join(pairs, low, "person_low", "person_high")
    pairs = spread_join(with_low, high, "person_high", "person_low", counted=pairs)
    return (pairs.groupBy(F.least("_c_low", "_c_high").alias("country_low"),
                          F.greatest("_c_low", "_c_high").alias("country_high"))
            .agg(F.count(F.lit(1)).alias("friendships")))


CROSS_COUNTRY_FRIENDSHIPS_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL}), p AS ({SIMPLE_FRIEND_PAIRS_SQL})
SELECT LEAST(a.country, b.country) AS country_low, GREATEST(a.country, b.country) AS country_high,
       COUNT(*) AS friendships
FROM p JOIN u a ON a.page_id = p.person_low JOIN u b ON b.page_id = p.person_high
WHERE a.country IS NOT NULL AND b.country IS NOT NULL
GROUP BY 1, 2
"""


def average_friend_count_by_country(profiles: DataFrame, associates: DataFrame) -> DataFrame:
    """Residents and their mean friend count per country (ids with profiles only)."""
    people = unique_profiles(profiles).select("page_id", "country")
    joined = people.join(edge_degrees(associates), "page_id", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("people"),
        F.avg(F.coalesce("friend_count", F.lit(0))).cast("double").alias("average"))


AVERAGE_FRIEND_COUNT_BY_COUNTRY_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL}), d AS ({EDGE_DEGREES_SQL})
SELECT u.country, COUNT(*) AS people, CAST(AVG(COALESCE(d.friend_count, 0)) AS DOUBLE) AS average
FROM u LEFT JOIN d ON d.page_id = u.page_id GROUP BY u.country
"""


def inactive_friend_counts(associates: DataFrame, access_logs: DataFrame,
                           days: int = 90) -> DataFrame:
    """Per person, distinct friends and how many of them have gone quiet.

    A friend is quiet with no visit of known age, or when their most recent
    visit is more than ``days`` whole days old.
    """
    pairs = (distinct_friend_pairs(associates)
             .where(F.col("page_id") != F.col("friend_id")))
    last = last_activity_days(access_logs).select(
        F.col("page_id").alias("friend_id"), "days_inactive")
    flagged = spread_join(pairs, last, "friend_id", "page_id", "left")
    quiet = F.col("days_inactive").isNull() | (F.col("days_inactive") > days)
    return flagged.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("friends"),
        F.count(F.when(quiet, True)).alias("quiet_friends"))


INACTIVE_FRIEND_COUNTS_SQL = f"""
WITH p AS ({DISTINCT_FRIEND_PAIRS_SQL}),
a AS (SELECT accessor AS page_id, MIN(CAST(trunc(age_minutes / 1440) AS BIGINT)) AS d
      FROM access_logs WHERE age_minutes IS NOT NULL GROUP BY accessor)
SELECT p.page_id, COUNT(*) AS friends,
       COUNT(*) FILTER (WHERE a.d IS NULL OR a.d > 90) AS quiet_friends
FROM p LEFT JOIN a ON a.page_id = p.friend_id
WHERE p.page_id <> p.friend_id GROUP BY p.page_id
"""


def _over_parsed_lines(sql: str) -> str:
    return (f"WITH profiles AS ({landing.PARSE_PROFILE_LINES_SQL}), "
            f"associates AS ({landing.PARSE_ASSOCIATE_LINES_SQL}) SELECT * FROM ({sql}) q")


RAW_FRIEND_COUNTS_SQL = _over_parsed_lines(FRIEND_COUNTS_SQL)

FRIEND_COUNT_REPORT_LINES_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY CAST(page_id AS VARCHAR)) AS position,
       CAST(page_id AS VARCHAR) || chr(9) || name || ' ' || CAST(friend_count AS VARCHAR) AS line
FROM ({FRIEND_COUNTS_SQL}) f
"""

ABOVE_AVERAGE_REPORT_LINES_SQL = f"""
SELECT CAST(0 AS BIGINT) AS position,
       'average' || chr(9) || COALESCE(printf('%.6f', AVG(friend_count)), 'NaN') AS line
FROM ({FRIEND_COUNTS_SQL}) f
UNION ALL
SELECT CAST(1 AS BIGINT) AS position,
       CAST(page_id AS VARCHAR) || chr(9) || name || ' ' || CAST(friend_count AS VARCHAR) AS line
FROM ({ABOVE_AVERAGE_FRIEND_COUNTS_SQL}) a
"""

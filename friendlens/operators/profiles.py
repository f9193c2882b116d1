"""Queries over the profiles table and the feed of profile edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendlens.operators.common import counts_with_distinct, sequence_within_key, with_default
from friendlens.sources.landing import LANDING_FIELDS_SQL, parse_profile_lines

PROFILE_VALUES = ["name", "nationality", "country", "hobby"]


def _blank_if_null(name: str):
    return F.coalesce(F.col(name), F.lit(""))


def chosen_profiles(profiles: DataFrame) -> DataFrame:
    """The chosen row of each page_id, with every value as stored.

    Among several rows of one id the greatest (name, nationality, country,
    hobby) wins, comparing code points with null read as ''.  The pick is a
    ``max`` over a struct, so it is partially aggregated before the shuffle and
    does not depend on row order.
    """
    e = _blank_if_null
    best = F.max(F.struct(
        e("name").alias("_name_key"), e("nationality").alias("_nationality_key"),
        e("country").alias("_country_key"), e("hobby").alias("_hobby_key"),
        F.col("country").alias("country"), F.col("hobby").alias("hobby"),
        F.col("name").alias("name"), F.col("nationality").alias("nationality"),
    )).alias("p")
    return (profiles.groupBy("page_id").agg(best)
            .select("page_id", "p.name", "p.nationality", "p.country", "p.hobby"))


def unique_profiles(profiles: DataFrame) -> DataFrame:
    """Exactly one profile per page_id: the chosen row, null name and
    nationality shown as ''."""
    return chosen_profiles(profiles).select(
        "page_id", _blank_if_null("name").alias("name"),
        _blank_if_null("nationality").alias("nationality"), "country", "hobby")


UNIQUE_PROFILES_SQL = """
SELECT page_id, name, nationality, country, hobby FROM (
  SELECT page_id, COALESCE(name, '') AS name, COALESCE(nationality, '') AS nationality,
         country, hobby,
         ROW_NUMBER() OVER (PARTITION BY page_id
           ORDER BY COALESCE(name, '') DESC, COALESCE(nationality, '') DESC,
                    COALESCE(country, '') DESC, COALESCE(hobby, '') DESC,
                    country DESC NULLS LAST, hobby DESC NULLS LAST) AS rn
  FROM profiles) t
WHERE rn = 1
"""


def profile_names(profiles: DataFrame) -> DataFrame:
    """page_id, name and nationality of each id's chosen profile.

    The chosen row has the greatest name and then nationality, so only those
    two columns are read and compared.
    """
    best = F.max(F.struct(_blank_if_null("name").alias("name"),
                          _blank_if_null("nationality").alias("nationality"))).alias("p")
    return profiles.groupBy("page_id").agg(best).select("page_id", "p.name", "p.nationality")


def with_profile_names(facts: DataFrame, profiles: DataFrame, how: str) -> DataFrame:
    """Attach the profile name to per-id facts keyed by ``page_id``.

    ``how='full'`` keeps ids found only in profiles as well as ids without a
    profile; ``how='left'`` keeps only the ids of ``facts``.  A missing or
    null name becomes ''.  Both sides are aggregated by page_id beforehand, so
    the sort-merge join reuses that hash partitioning.

    The chosen profile is the one with the greatest name, so its name is
    simply the greatest name of the id; only page_id and name are read.
    """
    names = profiles.groupBy("page_id").agg(F.max(_blank_if_null("name")).alias("name"))
    joined = facts.join(names, "page_id", how)
    return joined.withColumn("name", with_default("name", ""))


def profiles_by_nationality(profiles: DataFrame, nationality: str) -> DataFrame:
    """Every profiles row whose nationality equals ``nationality`` exactly.

    Case, blanks and Unicode form matter; rows are not deduplicated.  The
    equality is pushed into the Parquet scan.
    """
    return (profiles.where(F.col("nationality") == F.lit(nationality))
            .select("page_id",
                    F.coalesce("name", F.lit("")).alias("name"),
                    F.coalesce("hobby", F.lit("")).alias("hobby")))


NATIONALITY_MEMBERS_SQL = """
SELECT page_id, COALESCE(name, '') AS name, COALESCE(hobby, '') AS hobby
FROM profiles WHERE nationality = 'Brazil'
"""


def country_counts(profiles: DataFrame) -> DataFrame:
    """Profile rows per country of residence, exact text, null its own group."""
    return profiles.groupBy("country").agg(F.count(F.lit(1)).alias("profile_count"))


COUNTRY_PROFILE_COUNTS_SQL = """
SELECT country, COUNT(*) AS profile_count FROM profiles GROUP BY country
"""


def raw_country_profile_counts(raw_lines: DataFrame) -> DataFrame:
    """Profile lines per country text, from every landing line that has a country field."""
    return country_counts(parse_profile_lines(raw_lines, ["country"]))


RAW_COUNTRY_PROFILE_COUNTS_SQL = f"""
SELECT f[4] AS country, COUNT(*) AS profile_count FROM ({LANDING_FIELDS_SQL}) l
WHERE source = 'profiles' AND n >= 4 GROUP BY 1
"""


def nationality_counts(profiles: DataFrame) -> DataFrame:
    """People per nationality, ignoring letter case and surrounding blanks."""
    # Unicode white space at either end is removed, then Unicode lower case.
    trimmed = F.regexp_replace(F.coalesce("nationality", F.lit("")),
                               r"(?U)^\s+|\s+$", "")
    key = F.lower(trimmed)
    return (unique_profiles(profiles).select(key.alias("nationality_key"))
            .groupBy("nationality_key").agg(F.count(F.lit(1)).alias("people")))


NATIONALITY_COUNTS_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL})
SELECT lower(regexp_replace(nationality, '^\\s+|\\s+$', '', 'g')) AS nationality_key,
       COUNT(*) AS people
FROM u GROUP BY 1
"""


def country_nationality_counts(profiles: DataFrame) -> DataFrame:
    """People per exact (country, nationality) pair of each id's chosen row.

    Values are compared as stored: case, blanks and Unicode matter, and null
    is a value of its own in either column, apart from ''.
    """
    return (chosen_profiles(profiles).groupBy("country", "nationality")
            .agg(F.count(F.lit(1)).alias("people")))


CHOSEN_PROFILES_SQL = """
SELECT page_id, name, nationality, country, hobby FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY page_id
           ORDER BY COALESCE(name, '') DESC, COALESCE(nationality, '') DESC,
                    COALESCE(country, '') DESC, COALESCE(hobby, '') DESC,
                    country DESC NULLS LAST, hobby DESC NULLS LAST,
                    name DESC NULLS LAST, nationality DESC NULLS LAST) AS rn
  FROM profiles) t
WHERE rn = 1
"""

COUNTRY_NATIONALITY_COUNTS_SQL = f"""
WITH c AS ({CHOSEN_PROFILES_SQL})
SELECT country, nationality, COUNT(*) AS people FROM c GROUP BY country, nationality
"""


def duplicate_profile_ids(profiles: DataFrame) -> DataFrame:
    """Ids written more than once, with their row count and distinct versions.

    Versions compare (name, nationality, country, hobby) exactly, with nulls
    equal to each other; grouping semantics give exactly that.
    """
    counted = counts_with_distinct(
        profiles.select("page_id", F.struct(*PROFILE_VALUES).alias("_version")),
        ["page_id"], "_version", "row_count", "distinct_rows")
    return counted.where(F.col("row_count") >= 2)


DUPLICATE_PROFILE_IDS_SQL = """
SELECT page_id, SUM(n) AS row_count, COUNT(*) AS distinct_rows
FROM (SELECT page_id, name, nationality, country, hobby, COUNT(*) AS n
      FROM profiles GROUP BY ALL) v
GROUP BY page_id HAVING SUM(n) >= 2
"""


# --- the profile edit feed ---------------------------------------------------

def latest_changes(changes: DataFrame) -> DataFrame:
    """The deciding change of each page_id: greatest (changed_at, change_id).

    A re-delivered row is an exact copy, so it cannot change the maximum, and
    arrival order plays no part.  ``max`` aggregates partially before the
    shuffle, which absorbs profiles that are edited very often.
    """
    last = F.max(F.struct("changed_at", "change_id", "op", *PROFILE_VALUES)).alias("c")
    return (changes.groupBy("page_id").agg(last)
            .select("page_id", "c.changed_at", "c.change_id", "c.op",
                    *[f"c.{v}" for v in PROFILE_VALUES]))


def apply_latest_changes(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Profiles after applying each id's deciding change.

    ``base`` holds one row per page_id; ``latest`` one deciding change per
    page_id.  Upserts replace or insert, deletes remove, and untouched ids
    keep their values with a null ``updated_at``.
    """
    b = base.select("page_id", *[F.col(v).alias(f"_b_{v}") for v in PROFILE_VALUES])
    joined = b.join(latest, "page_id", "full")
    changed = F.col("op").isNotNull()
    return (joined.where(~changed | (F.col("op") != F.lit("delete")))
            .select("page_id",
                    *[F.when(changed, F.col(v)).otherwise(F.col(f"_b_{v}")).alias(v)
                      for v in PROFILE_VALUES],
                    F.when(changed, F.col("changed_at")).alias("updated_at")))


def current_profiles(profiles: DataFrame, profile_changes: DataFrame) -> DataFrame:
    """Profiles as they stand after the whole edit feed is applied."""
    return apply_latest_changes(unique_profiles(profiles), latest_changes(profile_changes))


LATEST_CHANGES_SQL = """
SELECT page_id, changed_at, change_id, op, name, nationality, country, hobby FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY page_id
                               ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM profile_changes) t
WHERE rn = 1
"""

CURRENT_PROFILES_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL}), l AS ({LATEST_CHANGES_SQL})
SELECT COALESCE(u.page_id, l.page_id) AS page_id,
       CASE WHEN l.op IS NULL THEN u.name ELSE l.name END AS name,
       CASE WHEN l.op IS NULL THEN u.nationality ELSE l.nationality END AS nationality,
       CASE WHEN l.op IS NULL THEN u.country ELSE l.country END AS country,
       CASE WHEN l.op IS NULL THEN u.hobby ELSE l.hobby END AS hobby,
       l.changed_at AS updated_at
FROM u FULL JOIN l ON u.page_id = l.page_id
WHERE l.op IS NULL OR l.op <> 'delete'
"""


def country_counts_current(profiles: DataFrame, profile_changes: DataFrame) -> DataFrame:
    """People per country of residence after the edit feed is applied."""
    return (current_profiles(profiles, profile_changes).groupBy("country")
            .agg(F.count(F.lit(1)).alias("people")))


COUNTRY_PROFILE_COUNTS_CURRENT_SQL = f"""
WITH c AS ({CURRENT_PROFILES_SQL})
SELECT country, COUNT(*) AS people FROM c GROUP BY country
"""


def profile_change_counts(profile_changes: DataFrame) -> DataFrame:
    """Edits per page_id (distinct change_ids), deletes, first and last edit."""
    per_change = (profile_changes
                  .groupBy("page_id", "change_id")
                  .agg(F.max(F.col("op") == F.lit("delete")).alias("_delete"),
                       F.max("changed_at").alias("changed_at")))
    return per_change.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("_delete"), True)).alias("deletes"),
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
    )


PROFILE_CHANGE_COUNTS_SQL = """
SELECT page_id, COUNT(*) AS changes, COUNT(*) FILTER (WHERE op = 'delete') AS deletes,
       MIN(changed_at) AS first_change, MAX(changed_at) AS last_change
FROM (SELECT DISTINCT page_id, change_id, op, changed_at FROM profile_changes) c
GROUP BY page_id
"""


def profile_history(profiles: DataFrame, profile_changes: DataFrame) -> DataFrame:
    """Every version of every profile with its validity interval.

    Version 0 is the chosen base profile (when there is one); every distinct
    change follows in (changed_at, change_id) order.  A delete takes a version
    number and closes the previous version but yields no row.  Versions are
    numbered with ``sequence_within_key``, so a profile edited a great many
    times is still spread over several tasks.
    """
    base = unique_profiles(profiles).select(
        "page_id", *PROFILE_VALUES,
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit("base").alias("op"), F.lit(0).alias("_is_change"))
    changes = (profile_changes.dropDuplicates(["change_id"])
               .select("page_id", *PROFILE_VALUES, "changed_at", "change_id", "op",
                       F.lit(1).alias("_is_change")))
    numbered = sequence_within_key(base.unionByName(changes), "page_id",
                                   ["_is_change", "changed_at", "change_id"],
                                   ["changed_at", "op"])
    return (numbered.where(F.col("op") != F.lit("delete"))
            .select("page_id", (F.col("_seq") - 1).alias("version"), *PROFILE_VALUES,
                    F.col("changed_at").alias("valid_from"),
                    F.col("_next_changed_at").alias("valid_to"),
                    F.col("_next_op").isNull().alias("is_current")))


PROFILE_HISTORY_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL}),
v AS (
  SELECT page_id, name, nationality, country, hobby, CAST(NULL AS TIMESTAMPTZ) AS changed_at,
         CAST(NULL AS BIGINT) AS change_id, 'base' AS op, 0 AS is_change FROM u
  UNION ALL
  SELECT DISTINCT page_id, name, nationality, country, hobby, changed_at, change_id, op,
         1 AS is_change FROM profile_changes),
n AS (
  SELECT *, ROW_NUMBER() OVER w - 1 AS version, LEAD(changed_at) OVER w AS valid_to,
         LEAD(op) OVER w AS next_op
  FROM v WINDOW w AS (PARTITION BY page_id ORDER BY is_change, changed_at, change_id))
SELECT page_id, version, name, nationality, country, hobby, changed_at AS valid_from,
       valid_to, next_op IS NULL AS is_current
FROM n WHERE op <> 'delete'
"""

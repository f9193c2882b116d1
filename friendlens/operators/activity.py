"""Queries over the page-visit log, alone or with profiles and the edit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendlens.functions.columns import (
    NEVER_ACTIVE_DAYS,
    days_from_minutes,
    visit_date,
    visit_epoch_seconds,
    visit_time,
    week_start,
)
from friendlens.operators.common import (
    counts_with_distinct,
    spread_join,
    top_k,
    top_k_per_group,
    with_default,
)
from friendlens.operators.profiles import (
    CURRENT_PROFILES_SQL,
    LATEST_CHANGES_SQL,
    UNIQUE_PROFILES_SQL,
    current_profiles,
    latest_changes,
    profile_names,
    unique_profiles,
    with_profile_names,
)
from friendlens.sources.landing import (
    LANDING_FIELDS_SQL,
    PLAIN_ID_SQL,
    parse_access_log_lines,
    parse_profile_lines,
    rejected_lines,
)


def page_access_counts(access_logs: DataFrame) -> DataFrame:
    """Visits received by every visited page; a very popular page is absorbed
    by the map-side partial count."""
    return (access_logs.groupBy(F.col("accessed").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("access_count")))


PAGE_ACCESS_COUNTS_SQL = """
SELECT accessed AS page_id, COUNT(*) AS access_count FROM access_logs GROUP BY accessed
"""


def top_accessed_pages(profiles: DataFrame, access_logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-visited pages with their owner's name and nationality.

    Candidates are every profile id (unvisited ones count 0) and every visited
    id: a full outer join of per-page visit counts with one (name,
    nationality) per profile id, both aggregated by page_id so the join needs
    no further shuffle.  The ranking is a ``TakeOrderedAndProject``: every task
    keeps its own best ``k`` rows and only those are merged.
    """
    owners = profile_names(profiles)
    candidates = owners.join(page_access_counts(access_logs), "page_id", "full").select(
        "page_id", with_default("access_count", 0).cast("bigint").alias("access_count"),
        with_default("name", "").alias("name"),
        with_default("nationality", "").alias("nationality"))
    return top_k(candidates, k, F.desc("access_count"), F.asc("page_id"))


TOP_ACCESSED_PAGES_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL}),
a AS (SELECT accessed AS page_id, COUNT(*) AS n FROM access_logs GROUP BY accessed)
SELECT COALESCE(u.page_id, a.page_id) AS page_id, COALESCE(a.n, 0) AS access_count,
       COALESCE(u.name, '') AS name, COALESCE(u.nationality, '') AS nationality
FROM u FULL JOIN a ON u.page_id = a.page_id
ORDER BY access_count DESC, page_id LIMIT 10
"""


# What the most-visited pages need of the landing files.
PAGE_OWNER_FIELDS, PAGE_VISIT_FIELDS = ["page_id", "name", "nationality"], ["accessed"]


def raw_top_accessed_pages(raw_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-visited pages from landing lines, by the fields it needs alone:
    a visit with a bad age counts, and so does a profile line without a country."""
    return top_accessed_pages(parse_profile_lines(raw_lines, PAGE_OWNER_FIELDS),
                              parse_access_log_lines(raw_lines, PAGE_VISIT_FIELDS), k)


def raw_page_rejects(raw_lines: DataFrame) -> DataFrame:
    """The landing lines that ``raw_top_accessed_pages`` can't use, with the reason."""
    return (rejected_lines(raw_lines, "profiles", PAGE_OWNER_FIELDS)
            .unionByName(rejected_lines(raw_lines, "access_logs", PAGE_VISIT_FIELDS)))


RAW_TOP_ACCESSED_PAGES_SQL = f"""
WITH l AS ({LANDING_FIELDS_SQL}),
profiles AS (SELECT CAST(f[1] AS BIGINT) AS page_id, f[2] AS name, f[3] AS nationality,
                    NULL AS country, NULL AS hobby
             FROM l WHERE source = 'profiles' AND n >= 3 AND {PLAIN_ID_SQL.format(x='f[1]')}),
access_logs AS (SELECT CAST(f[3] AS BIGINT) AS accessed
                FROM l WHERE source = 'access_logs' AND n >= 3
                         AND {PLAIN_ID_SQL.format(x='f[3]')})
SELECT * FROM ({TOP_ACCESSED_PAGES_SQL}) t ORDER BY access_count DESC, page_id
"""


def visitor_activity(access_logs: DataFrame) -> DataFrame:
    """Per visitor: total visits and the exact number of distinct pages."""
    return counts_with_distinct(
        access_logs.select(F.col("accessor").alias("page_id"), "accessed"),
        ["page_id"], "accessed", "total_accesses", "distinct_pages")


VISITOR_ACTIVITY_SQL = """
SELECT accessor AS page_id, COUNT(*) AS total_accesses, COUNT(DISTINCT accessed) AS distinct_pages
FROM access_logs GROUP BY accessor
"""


def repeat_visitors(profiles: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Visitors who visited some page more than once, with their counts."""
    repeats = visitor_activity(access_logs).where(
        F.col("total_accesses") != F.col("distinct_pages"))
    return (with_profile_names(repeats, profiles, "left")
            .select("page_id", "name", "total_accesses", "distinct_pages"))


REPEAT_VISITORS_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL})
SELECT a.page_id, COALESCE(u.name, '') AS name, a.total_accesses, a.distinct_pages
FROM ({VISITOR_ACTIVITY_SQL}) a LEFT JOIN u ON u.page_id = a.page_id
WHERE a.total_accesses <> a.distinct_pages
"""


def last_activity_days(access_logs: DataFrame) -> DataFrame:
    """Per visitor with a visit of known age, the age in whole days of the
    most recent one (truncated toward zero)."""
    return (access_logs.where(F.col("age_minutes").isNotNull())
            .groupBy(F.col("accessor").alias("page_id"))
            .agg(F.min(days_from_minutes(F.col("age_minutes"))).alias("days_inactive")))


LAST_ACTIVITY_DAYS_SQL = """
SELECT accessor AS page_id, MIN(CAST(trunc(age_minutes / 1440) AS BIGINT)) AS days_inactive
FROM access_logs WHERE age_minutes IS NOT NULL GROUP BY accessor
"""


def activity_days_all(access_logs: DataFrame) -> DataFrame:
    """Every visitor with its last-activity days, null when no age is known."""
    return (access_logs.groupBy(F.col("accessor").alias("page_id"))
            .agg(F.min(days_from_minutes(F.col("age_minutes"))).alias("days_inactive")))


def inactive_accounts(profiles: DataFrame, access_logs: DataFrame, days: int = 90) -> DataFrame:
    """People inactive for more than ``days`` whole days, the never-active too.

    Candidates are every profile id and every visitor; one without a visit of
    known age reports 2147483647.  The threshold applies after that default so
    the never-active survive.  Being visited is not activity.
    """
    joined = with_profile_names(activity_days_all(access_logs), profiles, "full")
    days_col = with_default("days_inactive", NEVER_ACTIVE_DAYS).cast("bigint")
    return (joined.select("page_id", "name", days_col.alias("days_inactive"))
            .where(F.col("days_inactive") > days))


INACTIVE_ACCOUNTS_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL}),
a AS (SELECT accessor AS page_id, MIN(CAST(trunc(age_minutes / 1440) AS BIGINT)) AS d
      FROM access_logs GROUP BY accessor)
SELECT COALESCE(u.page_id, a.page_id) AS page_id, COALESCE(u.name, '') AS name,
       COALESCE(a.d, 2147483647) AS days_inactive
FROM u FULL JOIN a ON u.page_id = a.page_id
WHERE COALESCE(a.d, 2147483647) > 90
"""


def access_type_counts(access_logs: DataFrame) -> DataFrame:
    """Visits and distinct visitors per access type exactly as written."""
    return counts_with_distinct(access_logs, ["access_type"], "accessor", "visits", "visitors")


ACCESS_TYPE_COUNTS_SQL = """
SELECT access_type, COUNT(*) AS visits, COUNT(DISTINCT accessor) AS visitors
FROM access_logs GROUP BY access_type
"""


def daily_visits(access_logs: DataFrame) -> DataFrame:
    """Visits and distinct visitors per UTC calendar day of the visit."""
    dated = (access_logs.where(F.col("age_minutes").isNotNull())
             .select(visit_date(F.col("age_minutes")).alias("visit_date"), "accessor"))
    return counts_with_distinct(dated, ["visit_date"], "accessor", "visits", "visitors")


VISIT_TIME_SQL = "(TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_minutes(age_minutes))"

DAILY_VISITS_SQL = f"""
SELECT CAST(timezone('UTC', {VISIT_TIME_SQL}) AS DATE) AS visit_date, COUNT(*) AS visits,
       COUNT(DISTINCT accessor) AS visitors
FROM access_logs WHERE age_minutes IS NOT NULL GROUP BY 1
"""


def weekly_active_visitors(access_logs: DataFrame) -> DataFrame:
    """Visits, distinct visitors and distinct pages per week (weeks start Monday)."""
    dated = (access_logs.where(F.col("age_minutes").isNotNull())
             .select(week_start(visit_date(F.col("age_minutes"))).alias("week_start"),
                     "accessor", "accessed"))
    visitors = counts_with_distinct(dated, ["week_start"], "accessor", "visits", "visitors")
    pages = counts_with_distinct(dated, ["week_start"], "accessed", "_visits", "pages")
    return visitors.join(pages.select("week_start", "pages"), "week_start")


WEEKLY_ACTIVE_VISITORS_SQL = f"""
SELECT CAST(date_trunc('week', CAST(timezone('UTC', {VISIT_TIME_SQL}) AS DATE)) AS DATE)
         AS week_start,
       COUNT(*) AS visits, COUNT(DISTINCT accessor) AS visitors, COUNT(DISTINCT accessed) AS pages
FROM access_logs WHERE age_minutes IS NOT NULL GROUP BY 1
"""


def visitor_retention(access_logs: DataFrame) -> DataFrame:
    """How many visitors of each first month came back in each later month.

    Visits shrink to one row per visitor and month before anything else, so
    the window over a visitor holds at most as many rows as there are months.
    """
    months = (access_logs.where(F.col("age_minutes").isNotNull())
              .select("accessor", F.trunc(visit_date(F.col("age_minutes")), "month")
                      .alias("active_month")).distinct())
    first = F.min("active_month").over(Window.partitionBy("accessor"))
    counts = (months.withColumn("cohort_month", first).groupBy("cohort_month", "active_month")
              .agg(F.count(F.lit(1)).alias("active_visitors")))
    size = (F.max(F.when(F.col("active_month") == F.col("cohort_month"), F.col("active_visitors")))
            .over(Window.partitionBy("cohort_month")))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_month", "active_month", "cohort_size", "active_visitors",
                    (F.col("active_visitors") / F.col("cohort_size")).alias("retention")))


VISITOR_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT accessor, CAST(date_trunc('month',
             CAST(timezone('UTC', {VISIT_TIME_SQL}) AS DATE)) AS DATE) AS active_month
           FROM access_logs WHERE age_minutes IS NOT NULL),
c AS (SELECT accessor, MIN(active_month) AS cohort_month FROM v GROUP BY accessor),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, v.active_month, s.cohort_size, COUNT(*) AS active_visitors,
       COUNT(*) / s.cohort_size AS retention
FROM v JOIN c USING (accessor) JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
"""


def dedup_access_logs(access_logs: DataFrame) -> DataFrame:
    """One row per access_id; re-delivered copies are identical, so any serves."""
    return access_logs.dropDuplicates(["access_id"])


DEDUP_ACCESS_LOGS_SQL = "SELECT DISTINCT * FROM access_logs"


def late_arrivals(access_logs: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Visits written to the log more than ``threshold_seconds`` after they happened.

    The filter runs before deduplication: copies are identical, so they pass or
    fail together, and only late rows reach the shuffle.
    """
    micros = F.unix_micros("logged_at") - visit_epoch_seconds(F.col("age_minutes")) * 1000000
    lateness = ((micros - F.pmod(micros, F.lit(1000000))) / 1000000).cast("bigint")
    late = (access_logs.where(F.col("age_minutes").isNotNull())
            .select("access_id", "accessor", "accessed",
                    visit_time(F.col("age_minutes")).alias("visit_time"), "logged_at",
                    lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > threshold_seconds))
    return late.dropDuplicates(["access_id"])


LATE_ARRIVALS_SQL = f"""
SELECT DISTINCT access_id, accessor, accessed, {VISIT_TIME_SQL} AS visit_time, logged_at,
       CAST(floor((epoch_us(logged_at) - epoch_us({VISIT_TIME_SQL})) / 1000000.0) AS BIGINT)
         AS lateness_seconds
FROM access_logs
WHERE age_minutes IS NOT NULL
  AND floor((epoch_us(logged_at) - epoch_us({VISIT_TIME_SQL})) / 1000000.0) > 3600
"""


def favorite_pages(access_logs: DataFrame) -> DataFrame:
    """Per repeat visitor, the page visited most often (ties to the smallest id)."""
    per_page = (access_logs.groupBy("accessor", "accessed")
                .agg(F.count(F.lit(1)).alias("visits")))
    best = F.max(F.struct("visits", (-F.col("accessed")).alias("_neg_page"))).alias("b")
    return (per_page.groupBy(F.col("accessor").alias("page_id")).agg(best)
            .where(F.col("b.visits") >= 2)
            .select("page_id", (-F.col("b._neg_page")).alias("favorite_page"),
                    F.col("b.visits").alias("visits")))


FAVORITE_PAGES_SQL = """
SELECT page_id, favorite_page, visits FROM (
  SELECT accessor AS page_id, accessed AS favorite_page, COUNT(*) AS visits,
         ROW_NUMBER() OVER (PARTITION BY accessor ORDER BY COUNT(*) DESC, accessed) AS rn
  FROM access_logs GROUP BY accessor, accessed) t
WHERE rn = 1 AND visits >= 2
"""


def page_distinct_visitors(access_logs: DataFrame) -> DataFrame:
    """Per visited page: total visits and exact distinct visitors."""
    return counts_with_distinct(
        access_logs.select(F.col("accessed").alias("page_id"), "accessor"),
        ["page_id"], "accessor", "visit_count", "distinct_visitors")


PAGE_DISTINCT_VISITORS_SQL = """
SELECT accessed AS page_id, COUNT(*) AS visit_count, COUNT(DISTINCT accessor) AS distinct_visitors
FROM access_logs GROUP BY accessed
"""


def top_visitors(profiles: DataFrame, access_logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts making the most visits, with distinct pages and name.

    Visit counts and the profile names are both aggregated by page_id, so the
    left join needs no further shuffle; the ranking keeps ``k`` rows per task.
    """
    named = with_profile_names(visitor_activity(access_logs), profiles, "left")
    ranked = named.select("page_id", F.col("total_accesses").alias("visits"),
                          "distinct_pages", "name")
    return top_k(ranked, k, F.desc("visits"), F.asc("page_id"))


TOP_VISITORS_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL})
SELECT a.page_id, a.total_accesses AS visits, a.distinct_pages, COALESCE(u.name, '') AS name
FROM ({VISITOR_ACTIVITY_SQL}) a LEFT JOIN u ON u.page_id = a.page_id
ORDER BY visits DESC, page_id LIMIT 10
"""


def top_pages_per_country(profiles: DataFrame, access_logs: DataFrame, k: int = 3) -> DataFrame:
    """For each visitors' country of residence, the ``k`` pages visited most.

    The log is reduced to (visitor, page) counts before it meets the profiles,
    and the per-country ranking keeps at most ``k`` rows per country in each
    task before the final shuffle.
    """
    per_pair = (access_logs.groupBy("accessor", "accessed")
                .agg(F.count(F.lit(1)).alias("_visits")))
    countries = (unique_profiles(profiles).where(F.col("country").isNotNull())
                 .select(F.col("page_id").alias("accessor"), "country"))
    per_country = (spread_join(per_pair, countries, "accessor", "accessed")
                   .groupBy("country", F.col("accessed").alias("page_id"))
                   .agg(F.sum("_visits").alias("visit_count")))
    ranked = top_k_per_group(per_country, ["country"], k,
                             F.desc("visit_count"), F.asc("page_id"))
    return ranked.select("country", "rank", "page_id", "visit_count")


TOP_PAGES_PER_COUNTRY_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL}),
c AS (SELECT u.country, l.accessed AS page_id, COUNT(*) AS visit_count
      FROM access_logs l JOIN u ON u.page_id = l.accessor
      WHERE u.country IS NOT NULL GROUP BY 1, 2)
SELECT country, CAST(rank AS INTEGER) AS rank, page_id, visit_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY visit_count DESC, page_id) AS rank
  FROM c) t
WHERE rank <= 3
"""


def orphan_activity_ids(profiles: DataFrame, associates: DataFrame,
                        access_logs: DataFrame) -> DataFrame:
    """Ids with friendships or visits but no profile, with their activity.

    All four roles of an id are tallied in one aggregation over a union, then
    profile ids are removed with an anti join.
    """
    zero, one = F.lit(0), F.lit(1)
    ends = associates.select(F.inline(F.array(
        F.struct(F.col("person_a").alias("page_id"), one.alias("e"), zero.alias("m"),
                 zero.alias("r")),
        F.struct(F.col("person_b").alias("page_id"), one.alias("e"), zero.alias("m"),
                 zero.alias("r")))))
    visits = access_logs.select(F.inline(F.array(
        F.struct(F.col("accessor").alias("page_id"), zero.alias("e"), one.alias("m"),
                 zero.alias("r")),
        F.struct(F.col("accessed").alias("page_id"), zero.alias("e"), zero.alias("m"),
                 one.alias("r")))))
    tally = ends.unionByName(visits).groupBy("page_id").agg(
        F.sum("e").cast("bigint").alias("friendship_ends"),
        F.sum("m").cast("bigint").alias("visits_made"),
        F.sum("r").cast("bigint").alias("visits_received"))
    return tally.join(profiles.select("page_id"), "page_id", "left_anti")


ORPHAN_ACTIVITY_IDS_SQL = """
WITH t AS (
  SELECT person_a AS page_id, 1 AS e, 0 AS m, 0 AS r FROM associates
  UNION ALL SELECT person_b, 1, 0, 0 FROM associates
  UNION ALL SELECT accessor, 0, 1, 0 FROM access_logs
  UNION ALL SELECT accessed, 0, 0, 1 FROM access_logs)
SELECT page_id, CAST(SUM(e) AS BIGINT) AS friendship_ends, CAST(SUM(m) AS BIGINT) AS visits_made,
       CAST(SUM(r) AS BIGINT) AS visits_received
FROM t WHERE page_id NOT IN (SELECT page_id FROM profiles) GROUP BY page_id
"""


def inactive_share_by_country(profiles: DataFrame, access_logs: DataFrame,
                              days: int = 90) -> DataFrame:
    """Per country: residents, those inactive for more than ``days``, and the share."""
    people = unique_profiles(profiles).select("page_id", "country")
    joined = people.join(last_activity_days(access_logs), "page_id", "left")
    inactive = F.col("days_inactive").isNull() | (F.col("days_inactive") > days)
    return (joined.groupBy("country")
            .agg(F.count(F.lit(1)).alias("people"),
                 F.count(F.when(inactive, True)).alias("inactive"))
            .withColumn("share", (F.col("inactive") / F.col("people")).cast("double")))


INACTIVE_SHARE_BY_COUNTRY_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL}), a AS ({LAST_ACTIVITY_DAYS_SQL})
SELECT u.country, COUNT(*) AS people,
       COUNT(*) FILTER (WHERE a.days_inactive IS NULL OR a.days_inactive > 90) AS inactive,
       CAST(COUNT(*) FILTER (WHERE a.days_inactive IS NULL OR a.days_inactive > 90) AS DOUBLE)
         / COUNT(*) AS share
FROM u LEFT JOIN a ON a.page_id = u.page_id GROUP BY u.country
"""


def visits_to_deleted_profiles(profiles: DataFrame, profile_changes: DataFrame,
                               access_logs: DataFrame) -> DataFrame:
    """Visits made to and by the ids whose deciding edit is a delete.

    Visits are tallied per id with a partial aggregate first, so a very popular
    page costs one row per task; only then are the deleted ids joined.
    """
    deleted = (latest_changes(profile_changes).where(F.col("op") == F.lit("delete"))
               .select("page_id", F.col("changed_at").alias("deleted_at")))
    zero, one = F.lit(0), F.lit(1)
    roles = access_logs.select(F.inline(F.array(
        F.struct(F.col("accessed").alias("page_id"), one.alias("r"), zero.alias("m")),
        F.struct(F.col("accessor").alias("page_id"), zero.alias("r"), one.alias("m")))))
    tally = roles.groupBy("page_id").agg(F.sum("r").alias("_r"), F.sum("m").alias("_m"))
    return (deleted.join(tally, "page_id", "left")
            .select("page_id", "deleted_at",
                    F.coalesce("_r", F.lit(0)).cast("bigint").alias("visits_received"),
                    F.coalesce("_m", F.lit(0)).cast("bigint").alias("visits_made")))


def inactive_accounts_current(profiles: DataFrame, profile_changes: DataFrame,
                              access_logs: DataFrame, days: int = 90) -> DataFrame:
    """The inactive-account report against profiles after the edit feed.

    The chosen current profile becomes the only profile row of each id, so the
    same full outer join applies.
    """
    current = current_profiles(profiles, profile_changes).select(
        "page_id", F.coalesce("name", F.lit("")).alias("name"))
    joined = current.join(activity_days_all(access_logs), "page_id", "full")
    days_col = F.coalesce("days_inactive", F.lit(NEVER_ACTIVE_DAYS)).cast("bigint")
    return (joined.select("page_id", F.coalesce("name", F.lit("")).alias("name"),
                          days_col.alias("days_inactive"))
            .where(F.col("days_inactive") > days))


INACTIVE_ACCOUNTS_CURRENT_SQL = f"""
WITH c AS ({CURRENT_PROFILES_SQL}),
a AS (SELECT accessor AS page_id, MIN(CAST(trunc(age_minutes / 1440) AS BIGINT)) AS d
      FROM access_logs GROUP BY accessor)
SELECT COALESCE(c.page_id, a.page_id) AS page_id, COALESCE(c.name, '') AS name,
       COALESCE(a.d, 2147483647) AS days_inactive
FROM c FULL JOIN a ON c.page_id = a.page_id
WHERE COALESCE(a.d, 2147483647) > 90
"""

VISITS_TO_DELETED_PROFILES_SQL = f"""
WITH l AS ({LATEST_CHANGES_SQL})
SELECT l.page_id, l.changed_at AS deleted_at,
       (SELECT COUNT(*) FROM access_logs a WHERE a.accessed = l.page_id) AS visits_received,
       (SELECT COUNT(*) FROM access_logs a WHERE a.accessor = l.page_id) AS visits_made
FROM l WHERE l.op = 'delete'
"""


def sessionize(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of ``visits`` (page_id = visitor, accessed, visit_time).

    Per visitor, visits ordered by time start a new session when the gap to
    the previous one exceeds ``gap_minutes`` (a gap of exactly that length
    stays in the session).

    Time is cut into slots as wide as the gap.  Two visits in one slot are
    less than a gap apart, so a slot never splits between sessions; a slot
    continues the session of the slot just before it when its first visit is
    at most a gap after that slot's last visit, and a slot after an empty one
    always starts a new session.  So sessions are runs of linked slots.  The
    only window runs over one summary row per (visitor, slot) -- bounded by
    the time span, not by how many visits a visitor makes -- and everything
    else is aggregation and equi-joins, so a visitor holding a large share of
    all rows is spread over many tasks.
    """
    width = gap_minutes * 60 * 1000000
    micros = F.unix_micros("visit_time")
    slotted = visits.withColumn("_slot", F.floor(micros / width).cast("bigint"))
    slots = (slotted.groupBy("page_id", "_slot")
             .agg(F.min("visit_time").alias("_first"), F.max("visit_time").alias("_last")))
    before = slots.select("page_id", (F.col("_slot") + 1).alias("_slot"),
                          F.col("_last").alias("_prev_last"))
    linked = slots.join(before, ["page_id", "_slot"], "left").withColumn(
        "_starts", F.col("_prev_last").isNull()
        | (F.unix_micros("_first") - F.unix_micros("_prev_last") > width))
    w = (Window.partitionBy("page_id").orderBy("_slot")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = linked.select("page_id", "_slot", F.max(F.when(F.col("_starts"), F.col("_slot")))
                         .over(w).alias("_session"))
    tagged = slotted.join(runs, ["page_id", "_slot"]).select(
        "page_id", "_session", "accessed", "visit_time")
    per_page = (tagged.groupBy("page_id", "_session", "accessed")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("visit_time").alias("_first"),
                     F.max("visit_time").alias("_last")))
    return (per_page.groupBy("page_id", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").alias("visits"), F.count(F.lit(1)).alias("distinct_pages"))
            .drop("_session"))


def timed_visits(access_logs: DataFrame) -> DataFrame:
    """Visits with a known age as (page_id = visitor, accessed, visit_time)."""
    return (access_logs.where(F.col("age_minutes").isNotNull())
            .select(F.col("accessor").alias("page_id"), "accessed",
                    visit_time(F.col("age_minutes")).alias("visit_time")))


def visit_sessions(access_logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of every visitor over the log with one row per access_id."""
    return sessionize(timed_visits(dedup_access_logs(access_logs)), gap_minutes)


VISIT_SESSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT access_id, accessor AS page_id, accessed,
                  {VISIT_TIME_SQL} AS visit_time
           FROM access_logs WHERE age_minutes IS NOT NULL),
g AS (SELECT *, CASE WHEN LAG(visit_time) OVER w IS NULL
                       OR visit_time - LAG(visit_time) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM v WINDOW w AS (PARTITION BY page_id ORDER BY visit_time)),
n AS (SELECT *, SUM(s) OVER (PARTITION BY page_id ORDER BY visit_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT page_id, MIN(visit_time) AS session_start, MAX(visit_time) AS session_end,
       COUNT(*) AS visits, COUNT(DISTINCT accessed) AS distinct_pages
FROM n GROUP BY page_id, sid
"""


def country_visit_flows(profiles: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Visits from residents of one country to pages of residents of another.

    Each visit is attributed to the visitor's and the page owner's country of
    residence (from the chosen profile, exact text); visits where either side
    has no profile or no country are left out.  The log is first reduced to
    one row per (visitor, page) with its count, so a very popular page or a
    very active visitor costs one row per pair before the two joins.
    """
    per_pair = (access_logs.groupBy("accessor", "accessed")
                .agg(F.count(F.lit(1)).alias("_visits")))
    countries = unique_profiles(profiles).where(F.col("country").isNotNull())
    origin = countries.select(F.col("page_id").alias("accessor"),
                              F.col("country").alias("from_country"))
    target = countries.select(F.col("page_id").alias("accessed"),
                              F.col("country").alias("to_country"))
    flows = spread_join(spread_join(per_pair, origin, "accessor", "accessed"),
                        target, "accessed", "accessor", counted=per_pair)
    flows = flows.where(F.col("from_country") != F.col("to_country"))
    # Distinct visitors in two levels: a country pair holds many visitors.
    per_visitor = (flows.groupBy("from_country", "to_country", "accessor")
                   .agg(F.sum("_visits").alias("_visits")))
    return (per_visitor.groupBy("from_country", "to_country")
            .agg(F.sum("_visits").alias("visits"), F.count(F.lit(1)).alias("visitors")))


COUNTRY_VISIT_FLOWS_SQL = f"""
WITH u AS ({UNIQUE_PROFILES_SQL})
SELECT a.country AS from_country, b.country AS to_country, COUNT(*) AS visits,
       COUNT(DISTINCT l.accessor) AS visitors
FROM access_logs l JOIN u a ON a.page_id = l.accessor JOIN u b ON b.page_id = l.accessed
WHERE a.country <> b.country
GROUP BY 1, 2
"""

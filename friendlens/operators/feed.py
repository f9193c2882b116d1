"""What the people of the network see: news of their friends, and names to pick from."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendlens.operators.common import sequence_within_key, spread_join, top_k_per_group
from friendlens.operators.friendships import directed_edges, edge_degrees
from friendlens.operators.profiles import (CURRENT_PROFILES_SQL, PROFILE_VALUES, UNIQUE_PROFILES_SQL,
                                           current_profiles, unique_profiles)


def profile_news(profiles: DataFrame, profile_changes: DataFrame) -> DataFrame:
    """Every upsert that changed something, with the names of the changed fields.

    An upsert is compared with the change just before it, or with the base profile;
    null counts as ''.  Where nothing or a delete came before, ``changed_fields`` is 'new'.
    Only edited profiles are looked at.  Their versions are put in line by
    ``sequence_within_key``, so one that is edited all the time is spread over several tasks.
    """
    columns = ["page_id", *PROFILE_VALUES, "changed_at", "change_id", "op"]
    edited = profile_changes.select("page_id").distinct()
    base = unique_profiles(profiles.join(edited, "page_id", "left_semi")).select(
        "page_id", *PROFILE_VALUES, F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"), F.lit("base").alias("op"))
    versions = base.unionByName(profile_changes.dropDuplicates(["change_id"]).select(columns))
    # A base profile has no time, and nulls come first.
    lined_up = sequence_within_key(versions, "page_id", ["changed_at", "change_id"], columns[1:])

    def differs(value: str) -> Column:
        before, after = (F.coalesce(c, F.lit("")) for c in (value, f"_next_{value}"))
        return F.when(before != after, F.lit(value))

    fields = F.when(F.col("op") == "delete", "new").otherwise(
        F.concat_ws(",", *(differs(v) for v in PROFILE_VALUES)))
    edits = (lined_up.where(F.col("_next_op") == "upsert")
             .select("page_id", F.col("_next_change_id").alias("change_id"),
                     F.col("_next_changed_at").alias("changed_at"), fields.alias("changed_fields")))
    first = (lined_up.where((F.col("_seq") == 1) & (F.col("op") == "upsert"))
             .select("page_id", "change_id", "changed_at", F.lit("new").alias("changed_fields")))
    return edits.where(F.col("changed_fields") != "").unionByName(first)


def friendships_with(associates: DataFrame, makers: DataFrame) -> DataFrame:
    """Everyone's friends among ``makers`` (friend_id), each once.

    The makers of a task are held in memory, so the many friendships needn't be sorted.
    """
    return (directed_edges(associates).where("page_id != friend_id")
            .join(makers.hint("shuffle_hash"), "friend_id", "left_semi").distinct())


def friend_news_feed(profiles: DataFrame, associates: DataFrame, profile_changes: DataFrame,
                     k: int = 10) -> DataFrame:
    """The ``k`` latest profile edits among each person's friends, newest first.

    Only people with a current profile make or get news.  No feed shows more than the
    ``k`` latest edits of one friend, so only those are joined to the friendships.  Friendships
    with people who made no news are left out first.  A person with very many friends is
    dealt over many tasks.
    """
    newest = F.desc("changed_at"), F.desc("change_id")
    current = current_profiles(profiles, profile_changes).select("page_id")
    news = profile_news(profiles, profile_changes).join(current, "page_id", "left_semi")
    latest = (top_k_per_group(news, ["page_id"], k, *newest).drop("rank")
              .withColumnRenamed("page_id", "friend_id").checkpoint())
    friends = friendships_with(associates, latest.select("friend_id")).checkpoint()
    heard = spread_join(friends, latest, "friend_id", "page_id")
    return (top_k_per_group(heard, ["page_id"], k, *newest).join(current, "page_id", "left_semi")
            .select("page_id", "rank", "friend_id", "change_id", "changed_at", "changed_fields"))


FRIEND_NEWS_FEED_SQL = f"""
WITH current_ids AS (SELECT page_id FROM ({CURRENT_PROFILES_SQL}) c),
versions AS (
  SELECT page_id, name, nationality, country, hobby, CAST(NULL AS TIMESTAMPTZ) AS changed_at,
         CAST(NULL AS BIGINT) AS change_id, 'base' AS op FROM ({UNIQUE_PROFILES_SQL}) u
  UNION ALL
  SELECT DISTINCT page_id, name, nationality, country, hobby, changed_at, change_id, op
  FROM profile_changes),
compared AS (
  SELECT page_id, change_id, changed_at, op,
         CASE WHEN COALESCE(LAG(op) OVER w, 'delete') = 'delete' THEN 'new' ELSE concat_ws(',',
           CASE WHEN COALESCE(name, '') <> COALESCE(LAG(name) OVER w, '') THEN 'name' END,
           CASE WHEN COALESCE(nationality, '') <> COALESCE(LAG(nationality) OVER w, '')
                THEN 'nationality' END,
           CASE WHEN COALESCE(country, '') <> COALESCE(LAG(country) OVER w, '') THEN 'country' END,
           CASE WHEN COALESCE(hobby, '') <> COALESCE(LAG(hobby) OVER w, '') THEN 'hobby' END)
         END AS changed_fields
  FROM versions WINDOW w AS (PARTITION BY page_id ORDER BY changed_at NULLS FIRST, change_id)),
friends AS (
  SELECT person_a AS page_id, person_b AS friend_id FROM associates WHERE person_a <> person_b
  UNION SELECT person_b, person_a FROM associates WHERE person_a <> person_b),
ranked AS (
  SELECT f.page_id, f.friend_id, c.change_id, c.changed_at, c.changed_fields,
         CAST(ROW_NUMBER() OVER (PARTITION BY f.page_id
              ORDER BY c.changed_at DESC, c.change_id DESC) AS INTEGER) AS rank
  FROM friends f JOIN compared c ON c.page_id = f.friend_id
  WHERE c.op = 'upsert' AND c.changed_fields <> ''
    AND f.page_id IN (FROM current_ids) AND f.friend_id IN (FROM current_ids))
SELECT page_id, rank, friend_id, change_id, changed_at, changed_fields FROM ranked WHERE rank <= 10
"""


def search_form(names: Column) -> Column:
    """Names without case and accents: 'Zoë' and 'ZOE' become 'zoe', while 'ø' stays."""
    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            if text is None or text.isascii():
                return text and text.lower()
            letters = (c for c in unicodedata.normalize("NFD", text)
                       if unicodedata.category(c) != "Mn")
            return unicodedata.normalize("NFC", "".join(letters)).lower()

        return texts.map(one)

    return plain(names)


def people_search_suggestions(profiles: DataFrame, associates: DataFrame,
                              profile_changes: DataFrame, k: int = 10) -> DataFrame:
    """For each beginning of a word of a name, the ``k`` people with the most friends.

    Every task keeps its own ``k`` best people of a beginning before the shuffle, so a single
    letter that fits a large share of all people costs no more than a rare one.
    """
    people = (current_profiles(profiles, profile_changes).select("page_id", "name")
              .where(F.col("name").isNotNull())
              .join(edge_degrees(associates), "page_id", "left")
              .select("page_id", "name", F.coalesce("friend_count", F.lit(0)).alias("friend_count"),
                      search_form(F.col("name")).alias("_form")))
    words = F.filter(F.split("_form", r"(?U)\s+"), lambda w: w != "")
    beginnings = F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w)), lambda n: F.substring(w, F.lit(1), n)))))
    offered = people.select(F.explode(beginnings).alias("prefix"), "page_id", "name", "friend_count")
    return (top_k_per_group(offered, ["prefix"], k, F.desc("friend_count"), F.asc("page_id"))
            .select("prefix", "rank", "page_id", "name", "friend_count"))


PEOPLE_SEARCH_SUGGESTIONS_SQL = f"""
WITH people AS (SELECT page_id, name FROM ({CURRENT_PROFILES_SQL}) c WHERE name IS NOT NULL),
ends AS (SELECT person_a AS page_id FROM associates UNION ALL SELECT person_b FROM associates),
counts AS (SELECT page_id, COUNT(*) AS friend_count FROM ends GROUP BY page_id),
words AS (SELECT page_id, name, unnest(regexp_split_to_array(lower(strip_accents(name)),
                                                              '[\\s\\p{{Z}}]+')) AS word FROM people),
prefixes AS (SELECT DISTINCT page_id, name, substring(word, 1, n) AS prefix
             FROM (SELECT *, unnest(range(1, length(word) + 1)) AS n FROM words)),
ranked AS (
  SELECT prefix, page_id, name, COALESCE(friend_count, 0) AS friend_count,
         CAST(ROW_NUMBER() OVER (PARTITION BY prefix ORDER BY COALESCE(friend_count, 0) DESC, page_id)
              AS INTEGER) AS rank
  FROM prefixes LEFT JOIN counts USING (page_id))
SELECT prefix, rank, page_id, name, friend_count FROM ranked WHERE rank <= 10
"""

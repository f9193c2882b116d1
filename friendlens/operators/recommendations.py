"""Pages that a visitor hasn't seen yet and may want to.

Candidates are the pages of a person's friends, of people who visited theirs, the pages that
their friends visit most, and the most-visited pages overall.  How much each of
these signs is worth is learned from the log itself: a tenth of the visits is laid
aside, candidates are made from the rest, and for every combination of signs and
popularity the share that was visited after all becomes its score.

Nothing is paired up within a page's or a person's visits.  Every step is linear in the friendships and
the distinct visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendlens.operators.common import sequence_within_key, top_k_per_group
from friendlens.operators.friendships import distinct_friend_pairs

HOLD_OUT_MODULUS = 10
FRIENDS_FAVOURITES = 3
SIGNS = ["friend", "visited_back", "friends_favourite"]
SEEN = 1 << len(SIGNS)
# So many of the most-visited pages are sent to every task; few people have seen more.
WELL_KNOWN = 10_000


def _visited_pages(visits: DataFrame) -> DataFrame:
    """(person, page, visits) of every pair in the log."""
    return (visits.groupBy(F.col("accessor").alias("person"), F.col("accessed").alias("page"))
            .agg(F.count(F.lit(1)).alias("visits")))


def _ranked_pages(visited: DataFrame) -> DataFrame:
    """(page, popularity, place): every page in the order of its visits."""
    pages = (visited.groupBy("page").agg(F.sum("visits").alias("popularity"))
             .select("page", "popularity", F.lit(0).alias("_all"), (-F.col("popularity")).alias("_less")))
    return (sequence_within_key(pages, "_all", ["_less", "page"], [], "place")
            .select("page", "popularity", "place"))


def candidate_pages(visited: DataFrame, friends: DataFrame, k: int) -> DataFrame:
    """Pages new to each person, with their popularity and the signs that speak for them.

    ``visited`` is (person, page, visits), ``friends`` (page_id, friend_id).  Among a person's
    candidates are always the ``k`` most popular pages new to them, or all there are.
    """
    pages = _ranked_pages(visited).checkpoint()
    popularity = pages.select("page", "popularity")
    people = visited.groupBy("person").agg(F.count(F.lit(1)).alias("_seen"))

    def marked(table: DataFrame, mark: int) -> DataFrame:
        return table.select("person", "page", "popularity", F.lit(mark).alias("_marks"))

    def signed(table: DataFrame, sign: str) -> DataFrame:
        return marked(table, 1 << SIGNS.index(sign))

    friends = friends.where("page_id != friend_id").select(
        F.col("page_id").alias("person"), F.col("friend_id").alias("page"))
    favourites = top_k_per_group(visited, ["person"], FRIENDS_FAVOURITES, F.desc("visits"), "page")
    favourites = (favourites.join(popularity, "page")
                  .select(F.col("person").alias("friend"), F.col("page").alias("liked"), "popularity"))
    of_friends = (friends.join(favourites, F.col("page") == F.col("friend"))
                  .select("person", F.col("liked").alias("page"), "popularity"))
    back = visited.select(F.col("page").alias("person"), F.col("person").alias("page"))
    # With the pages someone has seen and their own left out, k popular ones remain.
    last = F.col("_seen") + k + 1

    def places(people: DataFrame, start: int, end: Column) -> DataFrame:
        return people.select("person", F.explode(F.sequence(F.lit(start).cast("long"), end)).alias("place"))

    popular = (places(people, 1, F.least(last, F.lit(WELL_KNOWN)))
               .join(F.broadcast(pages.where(F.col("place") <= WELL_KNOWN)), "place")
               .unionByName(places(people.where(last > WELL_KNOWN), WELL_KNOWN + 1, last)
                            .join(pages, "place")))
    # One aggregation finds a candidate's signs and drops the pages already seen.
    found = (signed(friends.join(popularity, "page"), "friend")
             .unionByName(signed(back.join(popularity, "page"), "visited_back"))
             .unionByName(signed(of_friends, "friends_favourite"))
             .join(people.select("person"), "person", "left_semi")
             .unionByName(marked(popular, 0)).where("person != page")
             .unionByName(marked(visited.withColumn("popularity", F.lit(0).cast("long")), SEEN))
             .groupBy("person", "page").agg(F.bit_or("_marks").alias("_marks"),
                                            F.max("popularity").alias("popularity"))
             .where(F.col("_marks") < SEEN))
    return found.select("page", "person", *((F.col("_marks").bitwiseAND(1 << i) != 0).alias(s)
                                            for i, s in enumerate(SIGNS)), "popularity")


def _kind(candidates: DataFrame) -> DataFrame:
    """Candidates are of a kind if they share their signs and the magnitude of popularity."""
    return candidates.withColumn("_size", F.floor(F.log2("popularity")))


def sign_values(visits: DataFrame, friends: DataFrame, k: int) -> DataFrame:
    """Which share of each kind of candidates is visited within a tenth of the log's time.

    One row per kind, so at most eight for each doubling of a page's visits.  A kind seen
    rarely is drawn towards zero.
    """
    later = F.col("access_id") % HOLD_OUT_MODULUS == 1
    visited = _visited_pages(visits.where(~later)).checkpoint()
    hits = _visited_pages(visits.where(later)).select("person", "page", F.lit(1).alias("_hit"))
    candidates = _kind(candidate_pages(visited, friends, k))
    return (candidates.join(hits, ["person", "page"], "left").groupBy(*SIGNS, "_size")
            .agg((F.count("_hit") / (F.count(F.lit(1)) + 20)).alias("value")))


def page_recommendations(associates: DataFrame, visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best pages for every visitor among those they never visited.

    Returns page_id (the visitor), rank from 1 and recommended_page.  Visits whose access_id is
    a multiple of ten are held out: neither candidates nor scores use them, so
    that ``held_out_hits`` can measure the result.  Equal scores go to the
    more popular page, then to the smaller id.
    """
    known = visits.where(F.col("access_id") % HOLD_OUT_MODULUS != 0)
    friends = distinct_friend_pairs(associates).checkpoint()
    values = sign_values(known, friends, k).checkpoint()
    candidates = _kind(candidate_pages(_visited_pages(known).checkpoint(), friends, k))
    scored = candidates.join(F.broadcast(values), [*SIGNS, "_size"], "left")
    best = top_k_per_group(scored, ["person"], k, F.desc(F.coalesce("value", F.lit(0.0))),
                           F.desc("popularity"), F.col("page"))
    return best.select(F.col("person").alias("page_id"), "rank",
                       F.col("page").alias("recommended_page"))


def popular_recommendations(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-visited pages that a visitor hasn't seen, to compare with."""
    known = visits.where(F.col("access_id") % HOLD_OUT_MODULUS != 0)
    visited = _visited_pages(known).checkpoint()
    nobody = visited.select(F.col("person").alias("page_id"), F.col("page").alias("friend_id")).limit(0)
    best = top_k_per_group(candidate_pages(visited, nobody, k), ["person"], k,
                           F.desc("popularity"), F.col("page"))
    return best.select(F.col("person").alias("page_id"), "rank",
                       F.col("page").alias("recommended_page"))


def held_out_hits(visits: DataFrame, recommendations: DataFrame) -> DataFrame:
    """How many pairs are new in the held-out visits, and how many of them were recommended."""
    held_out = F.col("access_id") % HOLD_OUT_MODULUS == 0
    known = _visited_pages(visits.where(~held_out)).checkpoint()
    new = (_visited_pages(visits.where(held_out)).where("person != page")
           .join(known, ["person", "page"], "left_anti")
           .join(known.select("person").distinct(), "person", "left_semi"))
    hits = recommendations.select(F.col("page_id").alias("person"),
                                  F.col("recommended_page").alias("page"), F.lit(1).alias("_hit"))
    return new.join(hits, ["person", "page"], "left").agg(
        F.count(F.lit(1)).alias("new_pairs"), F.count("_hit").alias("recommended"))

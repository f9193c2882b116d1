"""Every query as a function of (spark, base_dir).

``base_dir`` is a folder holding the tables as ``<name>.parquet``.  Each
function reads only the tables its query uses and returns the result
DataFrame without running it, so the caller decides whether to collect,
write or explain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from friendlens.operators import (activity, archive, erasure, feed, forecast, friendships, graph,
                                  merge, nightly, prediction, profiles, recommendations, sketches)
from friendlens.sources import landing, reports
from friendlens.session import scratch_path, work_dir
from friendlens.sources.tables import read_table
from friendlens.streaming import jobs as streaming_jobs
from friendlens.streaming import people as streaming_people
from friendlens.streaming import sessions as streaming_sessions
from friendlens.streaming import windows as streaming_windows

# The default nationality of the nationality-members query.
DEFAULT_NATIONALITY = "Brazil"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# --- profiles -----------------------------------------------------------------

def unique_profiles(spark, base_dir):
    """One profile per page_id: the greatest (name, nationality, country, hobby) row."""
    return profiles.unique_profiles(_t(spark, base_dir, "profiles"))


def nationality_members(spark, base_dir, nationality: str = DEFAULT_NATIONALITY):
    """Profile rows of one exact nationality, with name and hobby ('' for null)."""
    return profiles.profiles_by_nationality(_t(spark, base_dir, "profiles"), nationality)


def country_profile_counts(spark, base_dir):
    """Profile rows per exact country of residence (null its own group)."""
    return profiles.country_counts(_t(spark, base_dir, "profiles"))


def nationality_counts(spark, base_dir):
    """People per nationality, ignoring case and surrounding white space."""
    return profiles.nationality_counts(_t(spark, base_dir, "profiles"))


def country_nationality_counts(spark, base_dir):
    """People per exact (country, nationality) pair."""
    return profiles.country_nationality_counts(_t(spark, base_dir, "profiles"))


def duplicate_profile_ids(spark, base_dir):
    """Ids written more than once, with row count and distinct versions."""
    return profiles.duplicate_profile_ids(_t(spark, base_dir, "profiles"))


def current_profiles(spark, base_dir):
    """Profiles after the edit feed: the latest edit per id decides, deletes remove."""
    return profiles.current_profiles(_t(spark, base_dir, "profiles"),
                                     _t(spark, base_dir, "profile_changes"))


def country_profile_counts_current(spark, base_dir):
    """People per country after the edit feed is applied."""
    return profiles.country_counts_current(_t(spark, base_dir, "profiles"),
                                           _t(spark, base_dir, "profile_changes"))


def profile_change_counts(spark, base_dir):
    """Edits, deletes, first and last edit time per profile."""
    return profiles.profile_change_counts(_t(spark, base_dir, "profile_changes"))


def profile_history(spark, base_dir):
    """Every version of every profile with its validity interval."""
    return profiles.profile_history(_t(spark, base_dir, "profiles"),
                                    _t(spark, base_dir, "profile_changes"))


# --- friendships ----------------------------------------------------------------

def directed_edges(spark, base_dir):
    """Both directions of every friendship row."""
    return friendships.directed_edges(_t(spark, base_dir, "associates"))


def distinct_friend_pairs(spark, base_dir):
    """Each directed friendship pair once."""
    return friendships.distinct_friend_pairs(_t(spark, base_dir, "associates"))


def edge_degrees(spark, base_dir):
    """Friendship row ends per id (repeats count, a self-loop twice)."""
    return friendships.edge_degrees(_t(spark, base_dir, "associates"))


def friend_counts(spark, base_dir):
    """Friend count and name of every id in profiles or friendships."""
    return friendships.friend_counts(_t(spark, base_dir, "profiles"),
                                     _t(spark, base_dir, "associates"))


def average_friend_count(spark, base_dir):
    """Mean friend count over every id, zeros included."""
    return friendships.average_friend_count(_t(spark, base_dir, "profiles"),
                                            _t(spark, base_dir, "associates"))


def above_average_friend_counts(spark, base_dir):
    """People whose friend count is strictly above the mean."""
    return friendships.above_average_friend_counts(_t(spark, base_dir, "profiles"),
                                                   _t(spark, base_dir, "associates"))


def friend_count_histogram(spark, base_dir):
    """How many ids have each friend count."""
    return friendships.friend_count_histogram(_t(spark, base_dir, "profiles"),
                                              _t(spark, base_dir, "associates"))


def friendship_anomalies(spark, base_dir):
    """Pairs recorded more than once (either direction) and self-loops."""
    return friendships.friendship_anomalies(_t(spark, base_dir, "associates"))


def friendship_visit_flags(spark, base_dir):
    """Each directed friendship pair, flagged if the person visited the friend."""
    return friendships.friendship_visit_flags(_t(spark, base_dir, "associates"),
                                              _t(spark, base_dir, "access_logs"))


def unvisited_pairs(spark, base_dir):
    """Directed friendship pairs never visited, with the friend's id."""
    return friendships.unvisited_pairs(_t(spark, base_dir, "associates"),
                                       _t(spark, base_dir, "access_logs"))


def unvisited_friendships(spark, base_dir):
    """One row per unvisited friend, holding the person and their name."""
    return friendships.unvisited_friendships(_t(spark, base_dir, "profiles"),
                                             _t(spark, base_dir, "associates"),
                                             _t(spark, base_dir, "access_logs"))


def unvisited_friend_counts(spark, base_dir):
    """Per person, the number of friends whose page they never visited."""
    return friendships.unvisited_friend_counts(_t(spark, base_dir, "profiles"),
                                               _t(spark, base_dir, "associates"),
                                               _t(spark, base_dir, "access_logs"))


def mutual_visits(spark, base_dir):
    """Friend pairs who have each visited the other's page."""
    return friendships.mutual_visits(_t(spark, base_dir, "associates"),
                                     _t(spark, base_dir, "access_logs"))


def friend_visit_share(spark, base_dir):
    """Per visitor, visits to friends' pages and their share of all visits."""
    return friendships.friend_visit_share(_t(spark, base_dir, "associates"),
                                          _t(spark, base_dir, "access_logs"))


def cross_country_friendships(spark, base_dir):
    """Friendships per unordered pair of residence countries."""
    return friendships.cross_country_friendships(_t(spark, base_dir, "profiles"),
                                                 _t(spark, base_dir, "associates"))


def average_friend_count_by_country(spark, base_dir):
    """Residents and their mean friend count per country."""
    return friendships.average_friend_count_by_country(_t(spark, base_dir, "profiles"),
                                                       _t(spark, base_dir, "associates"))


def inactive_friend_counts(spark, base_dir):
    """Per person, distinct friends and how many are quiet for over 90 days."""
    return friendships.inactive_friend_counts(_t(spark, base_dir, "associates"),
                                              _t(spark, base_dir, "access_logs"))


# --- visits ---------------------------------------------------------------------

def page_access_counts(spark, base_dir):
    """Visits received per visited page."""
    return activity.page_access_counts(_t(spark, base_dir, "access_logs"))


def top_accessed_pages(spark, base_dir, k: int = 10):
    """The k most visited pages with owner name and nationality, in rank order."""
    return activity.top_accessed_pages(_t(spark, base_dir, "profiles"),
                                       _t(spark, base_dir, "access_logs"), k)


def visitor_activity(spark, base_dir):
    """Per visitor, total visits and exact distinct pages."""
    return activity.visitor_activity(_t(spark, base_dir, "access_logs"))


def repeat_visitors(spark, base_dir):
    """Visitors who visited some page more than once, with their counts."""
    return activity.repeat_visitors(_t(spark, base_dir, "profiles"),
                                    _t(spark, base_dir, "access_logs"))


def last_activity_days(spark, base_dir):
    """Per visitor, whole days since the most recent visit of known age."""
    return activity.last_activity_days(_t(spark, base_dir, "access_logs"))


def inactive_accounts(spark, base_dir, days: int = 90):
    """People inactive for more than `days` days, the never-active included."""
    return activity.inactive_accounts(_t(spark, base_dir, "profiles"),
                                      _t(spark, base_dir, "access_logs"), days)


def inactive_accounts_current(spark, base_dir, days: int = 90):
    """The inactive-account report over profiles after the edit feed."""
    return activity.inactive_accounts_current(_t(spark, base_dir, "profiles"),
                                              _t(spark, base_dir, "profile_changes"),
                                              _t(spark, base_dir, "access_logs"), days)


def access_type_counts(spark, base_dir):
    """Visits and distinct visitors per access type as written."""
    return activity.access_type_counts(_t(spark, base_dir, "access_logs"))


def daily_visits(spark, base_dir):
    """Visits and distinct visitors per UTC day of the visit."""
    return activity.daily_visits(_t(spark, base_dir, "access_logs"))


def weekly_active_visitors(spark, base_dir):
    """Visits, distinct visitors and pages per week (Monday start)."""
    return activity.weekly_active_visitors(_t(spark, base_dir, "access_logs"))


def dedup_access_logs(spark, base_dir):
    """The visit log with one row per access_id."""
    return activity.dedup_access_logs(_t(spark, base_dir, "access_logs"))


def late_arrivals(spark, base_dir):
    """Visits written to the log more than an hour after they happened."""
    return activity.late_arrivals(_t(spark, base_dir, "access_logs"))


def favorite_pages(spark, base_dir):
    """Per repeat visitor, the page visited most (ties to the smallest id)."""
    return activity.favorite_pages(_t(spark, base_dir, "access_logs"))


def page_distinct_visitors(spark, base_dir):
    """Per visited page, visits and exact distinct visitors."""
    return activity.page_distinct_visitors(_t(spark, base_dir, "access_logs"))


def top_visitors(spark, base_dir, k: int = 10):
    """The k accounts making the most visits, with distinct pages and name."""
    return activity.top_visitors(_t(spark, base_dir, "profiles"),
                                 _t(spark, base_dir, "access_logs"), k)


def top_pages_per_country(spark, base_dir, k: int = 3):
    """Per visitors' country, the k pages its residents visit most."""
    return activity.top_pages_per_country(_t(spark, base_dir, "profiles"),
                                          _t(spark, base_dir, "access_logs"), k)


def orphan_activity_ids(spark, base_dir):
    """Ids with friendships or visits but no profile, with their activity."""
    return activity.orphan_activity_ids(_t(spark, base_dir, "profiles"),
                                        _t(spark, base_dir, "associates"),
                                        _t(spark, base_dir, "access_logs"))


def inactive_share_by_country(spark, base_dir, days: int = 90):
    """Per country, residents, inactive residents and their share."""
    return activity.inactive_share_by_country(_t(spark, base_dir, "profiles"),
                                              _t(spark, base_dir, "access_logs"), days)


def visits_to_deleted_profiles(spark, base_dir):
    """Visits made to and by profiles the edit feed deletes."""
    return activity.visits_to_deleted_profiles(_t(spark, base_dir, "profiles"),
                                               _t(spark, base_dir, "profile_changes"),
                                               _t(spark, base_dir, "access_logs"))


# --- landing lines, merges and text reports -----------------------------------------

def parse_profile_lines(spark, base_dir):
    """Accepted landing profile lines as typed rows."""
    return landing.parse_profile_lines(_t(spark, base_dir, "raw_lines"))


def parse_associate_lines(spark, base_dir):
    """Accepted landing friendship lines as typed rows."""
    return landing.parse_associate_lines(_t(spark, base_dir, "raw_lines"))


def parse_access_log_lines(spark, base_dir):
    """Accepted landing log lines as typed rows, with a checked age."""
    return landing.parse_access_log_lines(_t(spark, base_dir, "raw_lines"))


def rejected_raw_lines(spark, base_dir):
    """Landing lines that fail their file's parse, with the first reason."""
    return landing.rejected_raw_lines(_t(spark, base_dir, "raw_lines"))


def raw_friend_counts(spark, base_dir):
    """Friend counts computed end to end from the landing lines."""
    return friendships.raw_friend_counts(_t(spark, base_dir, "raw_lines"))


def raw_top_accessed_pages(spark, base_dir):
    """The ten most-visited pages computed end to end from the landing lines."""
    return activity.raw_top_accessed_pages(_t(spark, base_dir, "raw_lines"))


def raw_country_profile_counts(spark, base_dir):
    """Profiles per country computed end to end from the landing lines."""
    return profiles.raw_country_profile_counts(_t(spark, base_dir, "raw_lines"))


def visitor_retention(spark, base_dir):
    """Visitors of each first month who came back in each later month."""
    return activity.visitor_retention(_t(spark, base_dir, "access_logs"))


def append_access_batch(spark, base_dir):
    """The visit log with the landing log lines merged in by access_id."""
    return merge.append_access_batch(_t(spark, base_dir, "access_logs"),
                                     _t(spark, base_dir, "raw_lines"))


def append_friendship_batch(spark, base_dir):
    """The friendship table with the landing lines merged in by edge_id."""
    return merge.append_friendship_batch(_t(spark, base_dir, "associates"),
                                         _t(spark, base_dir, "raw_lines"))


def friend_count_report_lines(spark, base_dir):
    """The friend-count report lines, numbered in byte order of the id."""
    counts = friend_counts(spark, base_dir)
    return reports.byte_order_lines(counts, "page_id", "name", "friend_count")


def above_average_report_lines(spark, base_dir):
    """The popularity report: the average line, then above-mean people."""
    return reports.summary_first_lines(average_friend_count(spark, base_dir), "average",
                                       above_average_friend_counts(spark, base_dir),
                                       "page_id", "name", "friend_count")


# --- graphs ------------------------------------------------------------------------

# The person whose friendship distances are reported by default.
DEFAULT_HOP_SOURCE = 100000000000002


def connected_components(spark, base_dir):
    """Friendship component of every id, named by its smallest member."""
    return graph.connected_components(_t(spark, base_dir, "associates"))


def hop_distances(spark, base_dir, source: int = DEFAULT_HOP_SOURCE):
    """Hops from one person to everyone reachable through friendships."""
    return graph.hop_distances(_t(spark, base_dir, "associates"), source)


def k_core_numbers(spark, base_dir):
    """Core number of every id of the simple friendship graph."""
    return graph.k_core_numbers(_t(spark, base_dir, "associates"))


def friend_pagerank(spark, base_dir):
    """PageRank on the undirected friendship graph."""
    return graph.friend_pagerank(_t(spark, base_dir, "associates"))


def visit_pagerank(spark, base_dir):
    """PageRank on the directed graph of who visits whom."""
    return graph.visit_pagerank(_t(spark, base_dir, "access_logs"))


def triangle_counts(spark, base_dir):
    """Triangles, degree and local clustering of every id."""
    return graph.triangle_counts(_t(spark, base_dir, "associates"))


def mutual_friend_counts(spark, base_dir):
    """Common friends of every friendship."""
    return graph.mutual_friend_counts(_t(spark, base_dir, "associates"))


# --- streams -----------------------------------------------------------------------
# Each run keeps its checkpoint and output below a new folder of the shared
# work folder (spark.checkpoint.dir); the returned DataFrame reads the output.

def streaming_page_access_counts(spark, base_dir):
    """Visit counts per page kept by a stream over the log."""
    return streaming_jobs.streaming_page_access_counts(
        spark, base_dir, scratch_path(spark, "streaming_page_access_counts"))


def streaming_friend_counts(spark, base_dir):
    """Friendship-end counts per id kept by a stream."""
    return streaming_jobs.streaming_friend_counts(
        spark, base_dir, scratch_path(spark, "streaming_friend_counts"))


def streaming_last_visit(spark, base_dir):
    """Visits and latest visit time per visitor kept by a stream."""
    return streaming_jobs.streaming_last_visit(
        spark, base_dir, scratch_path(spark, "streaming_last_visit"))


def hourly_page_visits(spark, base_dir):
    """Visits per page and UTC hour of visit time, from a stream."""
    return streaming_jobs.hourly_page_visits(
        spark, base_dir, scratch_path(spark, "hourly_page_visits"))


def streaming_dedup_access_logs(spark, base_dir):
    """Each access_id once, emitted by a stream over the log."""
    return streaming_jobs.streaming_dedup_access_logs(
        spark, base_dir, scratch_path(spark, "streaming_dedup_access_logs"))


def streaming_current_profiles(spark, base_dir):
    """Current profiles kept by a stream over the edit feed."""
    return streaming_jobs.streaming_current_profiles(
        spark, base_dir, scratch_path(spark, "streaming_current_profiles"))


def visit_sessions(spark, base_dir):
    """Visitor sessions (gaps up to 30 minutes) kept by a stream."""
    return streaming_sessions.visit_sessions(spark, base_dir, scratch_path(spark, "visit_sessions"))


# --- approximate statistics and prediction -------------------------------------------

def approx_page_reach(spark, base_dir):
    """Per page, exact visits and approximate distinct visitors."""
    return sketches.approx_page_reach(_t(spark, base_dir, "access_logs"))


def approx_visit_age_quantiles(spark, base_dir):
    """Approximate median and 90th percentile of visit age per country."""
    return sketches.approx_visit_age_quantiles(_t(spark, base_dir, "profiles"),
                                               _t(spark, base_dir, "access_logs"))


def heavy_hitter_pages(spark, base_dir):
    """Pages drawing at least 1% of all visits."""
    return sketches.heavy_hitter_pages(_t(spark, base_dir, "access_logs"))


def hobby_prediction(spark, base_dir):
    """Predicted main hobby for people without one and for held-out people."""
    return prediction.hobby_prediction(_t(spark, base_dir, "profiles"))


def two_hop_reach(spark, base_dir):
    """Distinct people within one and within two friendship hops."""
    return graph.two_hop_reach(_t(spark, base_dir, "associates"))


def friend_recommendations(spark, base_dir, k: int = 10):
    """Up to k non-friends sharing the most friends, per person."""
    return graph.friend_recommendations(_t(spark, base_dir, "associates"), k)


def country_visit_flows(spark, base_dir):
    """Visits and visitors from each residence country to each page-owner country."""
    return activity.country_visit_flows(_t(spark, base_dir, "profiles"),
                                        _t(spark, base_dir, "access_logs"))


def inactivity_forecast(spark, base_dir):
    """The risk that a visitor falls silent, with a backtest on held-out visitors."""
    work_dir(spark)
    return forecast.inactivity_forecast(_t(spark, base_dir, "access_logs"))


def page_recommendations(spark, base_dir, k: int = 10):
    """The k best pages for every visitor among those they never visited."""
    work_dir(spark)
    return recommendations.page_recommendations(_t(spark, base_dir, "associates"),
                                                _t(spark, base_dir, "access_logs"), k)


def friend_news_feed(spark, base_dir, k: int = 10):
    """The k latest profile edits among each person's friends."""
    work_dir(spark)
    return feed.friend_news_feed(_t(spark, base_dir, "profiles"), _t(spark, base_dir, "associates"),
                                 _t(spark, base_dir, "profile_changes"), k)


def people_search_suggestions(spark, base_dir, k: int = 10):
    """For each beginning of a name, the k matching people with the most friends."""
    return feed.people_search_suggestions(_t(spark, base_dir, "profiles"),
                                          _t(spark, base_dir, "associates"),
                                          _t(spark, base_dir, "profile_changes"), k)


# --- jobs that write several tables at once ------------------------------------------

def archive_old_visits(spark, base_dir, days: int = 90):
    """Visits per visitor and page that left the log because they are over `days` days old."""
    return archive.archive_old_visits(spark, base_dir, scratch_path(spark, "archive"), days)


def live_person_table(spark, base_dir):
    """Everyone's profile, friend count and visits, kept by a stream over three tables."""
    return streaming_people.live_person_table(spark, base_dir, scratch_path(spark, "people"))


def erase_deleted_profiles(spark, base_dir):
    """Every row erased from the four tables because its person's profile was deleted."""
    work_dir(spark)
    return erasure.erase_deleted_profiles(spark, base_dir, scratch_path(spark, "erasure"))


def nightly_person_summary(spark, base_dir):
    """Load the landing lines of all files, then one row per person with all counts."""
    return nightly.nightly_person_summary(spark, base_dir, scratch_path(spark, "nightly"))


def windowed_page_access_counts(spark, base_dir):
    """Visits and late visits per page and UTC day, from a stream whose days close."""
    return streaming_windows.windowed_page_access_counts(
        spark, base_dir, scratch_path(spark, "windowed_page_access_counts"))


HOP_DISTANCES_SQL = graph.hop_distances_sql(DEFAULT_HOP_SOURCE)

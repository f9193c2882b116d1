"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from friendlens.operators import activity as A
from friendlens.operators import feed
from friendlens.operators import friendships as R
from friendlens.operators import profiles as P
from friendlens.operators import merge as M
from friendlens.plans import catalog
from friendlens.sources import landing as L
from tests.oracle import assert_same

CASES = {
    "unique_profiles": P.UNIQUE_PROFILES_SQL,
    "nationality_members": P.NATIONALITY_MEMBERS_SQL,
    "country_profile_counts": P.COUNTRY_PROFILE_COUNTS_SQL,
    "nationality_counts": P.NATIONALITY_COUNTS_SQL,
    "country_nationality_counts": P.COUNTRY_NATIONALITY_COUNTS_SQL,
    "duplicate_profile_ids": P.DUPLICATE_PROFILE_IDS_SQL,
    "current_profiles": P.CURRENT_PROFILES_SQL,
    "country_profile_counts_current": P.COUNTRY_PROFILE_COUNTS_CURRENT_SQL,
    "profile_change_counts": P.PROFILE_CHANGE_COUNTS_SQL,
    "profile_history": P.PROFILE_HISTORY_SQL,
    "directed_edges": R.DIRECTED_EDGES_SQL,
    "distinct_friend_pairs": R.DISTINCT_FRIEND_PAIRS_SQL,
    "edge_degrees": R.EDGE_DEGREES_SQL,
    "friend_counts": R.FRIEND_COUNTS_SQL,
    "average_friend_count": R.AVERAGE_FRIEND_COUNT_SQL,
    "above_average_friend_counts": R.ABOVE_AVERAGE_FRIEND_COUNTS_SQL,
    "friend_count_histogram": R.FRIEND_COUNT_HISTOGRAM_SQL,
    "friendship_anomalies": R.FRIENDSHIP_ANOMALIES_SQL,
    "friendship_visit_flags": R.FRIENDSHIP_VISIT_FLAGS_SQL,
    "unvisited_pairs": R.UNVISITED_PAIRS_SQL,
    "unvisited_friendships": R.UNVISITED_FRIENDSHIPS_SQL,
    "unvisited_friend_counts": R.UNVISITED_FRIEND_COUNTS_SQL,
    "mutual_visits": R.MUTUAL_VISITS_SQL,
    "friend_visit_share": R.FRIEND_VISIT_SHARE_SQL,
    "cross_country_friendships": R.CROSS_COUNTRY_FRIENDSHIPS_SQL,
    "average_friend_count_by_country": R.AVERAGE_FRIEND_COUNT_BY_COUNTRY_SQL,
    "inactive_friend_counts": R.INACTIVE_FRIEND_COUNTS_SQL,
    "page_access_counts": A.PAGE_ACCESS_COUNTS_SQL,
    "top_accessed_pages": A.TOP_ACCESSED_PAGES_SQL,
    "visitor_activity": A.VISITOR_ACTIVITY_SQL,
    "repeat_visitors": A.REPEAT_VISITORS_SQL,
    "last_activity_days": A.LAST_ACTIVITY_DAYS_SQL,
    "inactive_accounts": A.INACTIVE_ACCOUNTS_SQL,
    "inactive_accounts_current": A.INACTIVE_ACCOUNTS_CURRENT_SQL,
    "access_type_counts": A.ACCESS_TYPE_COUNTS_SQL,
    "daily_visits": A.DAILY_VISITS_SQL,
    "weekly_active_visitors": A.WEEKLY_ACTIVE_VISITORS_SQL,
    "dedup_access_logs": A.DEDUP_ACCESS_LOGS_SQL,
    "late_arrivals": A.LATE_ARRIVALS_SQL,
    "favorite_pages": A.FAVORITE_PAGES_SQL,
    "page_distinct_visitors": A.PAGE_DISTINCT_VISITORS_SQL,
    "top_visitors": A.TOP_VISITORS_SQL,
    "top_pages_per_country": A.TOP_PAGES_PER_COUNTRY_SQL,
    "orphan_activity_ids": A.ORPHAN_ACTIVITY_IDS_SQL,
    "inactive_share_by_country": A.INACTIVE_SHARE_BY_COUNTRY_SQL,
    "visits_to_deleted_profiles": A.VISITS_TO_DELETED_PROFILES_SQL,
    "country_visit_flows": A.COUNTRY_VISIT_FLOWS_SQL,
    "parse_profile_lines": L.PARSE_PROFILE_LINES_SQL,
    "parse_associate_lines": L.PARSE_ASSOCIATE_LINES_SQL,
    "parse_access_log_lines": L.PARSE_ACCESS_LOG_LINES_SQL,
    "rejected_raw_lines": L.REJECTED_RAW_LINES_SQL,
    "raw_friend_counts": R.RAW_FRIEND_COUNTS_SQL,
    "raw_top_accessed_pages": A.RAW_TOP_ACCESSED_PAGES_SQL,
    "raw_country_profile_counts": P.RAW_COUNTRY_PROFILE_COUNTS_SQL,
    "visitor_retention": A.VISITOR_RETENTION_SQL,
    "append_access_batch": M.APPEND_ACCESS_BATCH_SQL,
    "append_friendship_batch": M.APPEND_FRIENDSHIP_BATCH_SQL,
    "friend_count_report_lines": R.FRIEND_COUNT_REPORT_LINES_SQL,
    "above_average_report_lines": R.ABOVE_AVERAGE_REPORT_LINES_SQL,
    "friend_news_feed": feed.FRIEND_NEWS_FEED_SQL,
    "people_search_suggestions": feed.PEOPLE_SEARCH_SUGGESTIONS_SQL,
}

ORDERED = {"top_accessed_pages", "raw_top_accessed_pages", "top_visitors"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    df = getattr(catalog, name)(spark, small_dir)
    assert_same(df, small_dir, CASES[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(catalog, name)(spark, odd_dir)
    assert_same(df, odd_dir, CASES[name], ordered=name in ORDERED)

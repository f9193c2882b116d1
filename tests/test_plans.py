"""Physical plans: no Python evaluation, pruned and filtered scans, bounded
top-k, and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import contextlib
import io

import pytest

from friendlens.plans import catalog

BATCH_QUERIES = [
    "unique_profiles", "nationality_members", "country_profile_counts", "nationality_counts",
    "country_nationality_counts", "duplicate_profile_ids", "current_profiles",
    "profile_change_counts", "directed_edges", "distinct_friend_pairs", "edge_degrees",
    "friend_counts", "average_friend_count", "above_average_friend_counts",
    "friendship_anomalies", "friendship_visit_flags", "unvisited_pairs",
    "unvisited_friendships", "unvisited_friend_counts", "mutual_visits", "friend_visit_share",
    "cross_country_friendships", "inactive_friend_counts", "page_access_counts",
    "top_accessed_pages", "visitor_activity", "repeat_visitors", "last_activity_days",
    "inactive_accounts", "access_type_counts", "daily_visits", "weekly_active_visitors",
    "late_arrivals", "favorite_pages", "page_distinct_visitors", "top_visitors",
    "top_pages_per_country", "orphan_activity_ids", "inactive_share_by_country",
    "visits_to_deleted_profiles", "parse_profile_lines", "rejected_raw_lines",
    "raw_friend_counts", "append_access_batch", "approx_page_reach",
    "approx_visit_age_quantiles", "heavy_hitter_pages", "hobby_prediction",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, tiny_dir, name):
    plan = plan_text(getattr(catalog, name)(spark, tiny_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "MapInPandas"):
        assert marker not in plan


def test_filter_and_columns_reach_the_scan(spark, tiny_dir):
    df = catalog.nationality_members(spark, tiny_dir)
    scan = plan_text(df)
    assert "PushedFilters: [IsNotNull(nationality), EqualTo(nationality,Brazil)]" in scan
    assert "ReadSchema: struct<page_id:bigint,name:string,nationality:string,hobby:string>" in scan


def test_top_k_keeps_k_rows_per_task(spark, tiny_dir):
    plan = plan_text(catalog.top_accessed_pages(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan


def test_friend_visits_are_counted_without_a_join(spark, tiny_dir):
    assert "Join" not in plan_text(catalog.friend_visit_share(spark, tiny_dir))


def test_log_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = plan_text(catalog.page_access_counts(spark, tiny_dir))
    assert "ReadSchema: struct<accessed:bigint>" in plan


@pytest.mark.parametrize("name", ["friend_counts", "unvisited_friendships", "repeat_visitors",
                                  "inactive_accounts", "top_pages_per_country", "visit_sessions"])
def test_result_independent_of_partitions(spark, tiny_dir, name):
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(tuple(r) for r in getattr(catalog, name)(spark, tiny_dir)
                                  .collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_per_group_top_k_limits_before_the_shuffle(spark, tiny_dir):
    plan = plan_text(catalog.top_pages_per_country(spark, tiny_dir))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", [
    "nationality_members", "country_profile_counts", "top_accessed_pages", "friend_counts",
    "repeat_visitors", "unvisited_friendships", "inactive_accounts",
    "above_average_friend_counts", "average_friend_count"])
def test_report_queries_need_no_window(spark, tiny_dir, name):
    # A window without a partition key would pull every row into one task;
    # these queries are pure aggregations, joins and a top-k.
    assert "Window" not in plan_text(getattr(catalog, name)(spark, tiny_dir))

"""Forecasts and recommendations: quality on held-out rows, and what they may not use."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from friendlens.operators import forecast, recommendations
from friendlens.plans import catalog
from friendlens.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_forecast_ranks_silent_visitors_first(spark, sample):
    base = os.path.join(data_root(), sample)
    visits = read_table(spark, base, "access_logs")
    risks = catalog.inactivity_forecast(spark, base).cache()
    youngest, old = {}, set()
    for who, age in visits.where("age_minutes is not null").select("accessor", "age_minutes").collect():
        youngest[who] = min(age, youngest.get(who, age))
        old |= {who} if age >= 131_040 else set()
    rows = risks.collect()
    assert Counter((r.page_id, r.backtest) for r in rows) == Counter(
        [(p, True) for p in old if p % 10 == 0]
        + [(p, False) for p, age in youngest.items() if age < 131_040])
    assert all(0 <= r.risk <= 1 for r in rows)
    silent = [r.risk for r in rows if r.backtest and youngest[r.page_id] >= 131_040]
    active = [r.risk for r in rows if r.backtest and youngest[r.page_id] < 131_040]
    right = sum((a > b) + (a == b) / 2 for a in silent for b in active)
    share = right / (len(silent) * len(active))
    assert share >= 0.9
    assert forecast.ranked_right(visits, risks).first()[0] == pytest.approx(share, abs=1e-3)


def test_backtest_sees_no_later_visits(spark, tiny_dir):
    visits = read_table(spark, tiny_dir, "access_logs")
    # What held-out people did after the earlier instant is left out.
    cut = visits.where("accessor % 10 != 0 or age_minutes >= 131040")
    found = [{r.page_id: r.risk for r in forecast.inactivity_forecast(v).where("backtest").collect()}
             for v in (visits, cut)]
    assert found[0] and found[0] == pytest.approx(found[1])


def test_forecast_without_outcomes(spark, tiny_dir):
    visits = read_table(spark, tiny_dir, "access_logs")
    risks = forecast.inactivity_forecast(visits.where("age_minutes < 1000"))
    assert {r.risk for r in risks.collect()} == {0.5}
    assert forecast.inactivity_forecast(visits.where("false")).count() == 0


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_recommendations(spark, sample):
    base = os.path.join(data_root(), sample)
    visits = read_table(spark, base, "access_logs")
    log = visits.select("access_id", "accessor", "accessed").collect()
    known, popularity, later = defaultdict(set), Counter(), set()
    for i, who, page in log:
        if i % 10:
            known[who].add(page)
            popularity[page] += 1
    for i, who, page in log:
        if i % 10 == 0 and who != page and who in known and page not in known[who]:
            later.add((who, page))
    result = catalog.page_recommendations(spark, base).cache()
    given = defaultdict(list)
    for who, rank, page in sorted(result.collect()):
        given[who].append(page)
        assert rank == len(given[who])
    popular = sorted(popularity, key=lambda p: (-popularity[p], p))
    common = 0
    for who, seen in known.items():
        allowed = [p for p in popular[:len(seen) + 11] if p != who and p not in seen][:10]
        assert len(set(given[who])) == len(given[who]) == len(allowed)
        assert not set(given[who]) & (seen | {who}) and all(p in popularity for p in given[who])
        common += sum((who, p) in later for p in allowed)
    assert given.keys() == known.keys()
    hits = sum((who, p) in later for who, pages in given.items() for p in pages)
    assert hits >= 2 * common > 0
    assert tuple(recommendations.held_out_hits(visits, result).first()) == (len(later), hits)
    popular_ones = recommendations.popular_recommendations(visits)
    assert recommendations.held_out_hits(visits, popular_ones).first()[1] == common


def test_visitors_who_saw_nearly_everything(spark):
    # Made up: visitor 1 has seen all pages but two, visitor 2 only their own.
    log = [(i * 10 + 3, 1, page) for i, page in enumerate(range(3, 30))] + [(1, 2, 2), (2, 3, 31)]
    visits = spark.createDataFrame(log, "access_id long, accessor long, accessed long")
    friends = spark.createDataFrame([(1, 1, 31), (2, 2, 77)], "edge_id long, person_a long, person_b long")
    found = recommendations.page_recommendations(friends, visits).groupBy("page_id").agg(
        F.collect_set("recommended_page").alias("pages"))
    pages = {r.page_id: set(r.pages) for r in found.collect()}
    assert pages[1] == {2, 31} and len(pages[2]) == 10 and 77 not in pages[2]


def test_candidates_are_found_without_a_join_of_pairs(spark):
    """Pages already seen and signs come from one aggregation, with popularity at hand."""
    visited = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 4, 2)],
                                    "person bigint, page bigint, visits bigint")
    friends = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (3, 1)], "page_id bigint, friend_id bigint")
    found = recommendations.candidate_pages(visited, friends, 2)
    assert {tuple(r) for r in found.where("person = 1").select(
        "page", "friend", "visited_back", "friends_favourite", "popularity").collect()} == {
            (3, True, False, True, 1), (4, False, False, True, 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.splitlines()[0].startswith("Project") and "LeftAnti" not in plan

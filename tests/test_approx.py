"""Approximate queries against exact values, within the bounds they promise."""

from __future__ import annotations

import math

from friendlens.operators.prediction import held_out_accuracy
from friendlens.operators.profiles import UNIQUE_PROFILES_SQL
from friendlens.plans import catalog
from friendlens.sources.tables import read_table
from tests.oracle import duckdb_rows


def test_approx_page_reach(spark, small_dir):
    got = {r.page_id: (r.visit_count, r.approx_visitors)
           for r in catalog.approx_page_reach(spark, small_dir).collect()}
    _, exact = duckdb_rows(small_dir, """
        SELECT accessed, COUNT(*), COUNT(DISTINCT accessor) FROM access_logs GROUP BY accessed""")
    assert set(got) == {r[0] for r in exact}
    close = 0
    for page, visits, distinct in exact:
        count, approx = got[page]
        assert count == visits and approx >= 1
        error = abs(approx - distinct) / distinct
        assert error <= 0.10
        close += error <= 0.05
    assert close >= 0.99 * len(exact)


def test_approx_visit_age_quantiles(spark, small_dir):
    got = {r.country: r for r in catalog.approx_visit_age_quantiles(spark, small_dir).collect()}
    _, rows = duckdb_rows(small_dir, f"""
        WITH u AS ({UNIQUE_PROFILES_SQL})
        SELECT u.country, list(l.age_minutes ORDER BY l.age_minutes)
        FROM access_logs l JOIN u ON u.page_id = l.accessor
        WHERE l.age_minutes IS NOT NULL AND u.country IS NOT NULL GROUP BY u.country""")
    assert set(got) == {r[0] for r in rows}
    for country, ages in rows:
        n = len(ages)
        row = got[country]
        assert row.visits == n
        for q, value in ((0.5, row.p50_age_minutes), (0.9, row.p90_age_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(ages) if a == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitter_pages(spark, small_dir):
    got = {r.page_id: (r.approx_visits, r.share)
           for r in catalog.heavy_hitter_pages(spark, small_dir).collect()}
    _, rows = duckdb_rows(small_dir, "SELECT accessed, COUNT(*) FROM access_logs GROUP BY 1")
    total = sum(c for _, c in rows)
    exact = dict(rows)
    for page, c in exact.items():
        if c >= 0.01 * total:
            assert page in got
        if c < 0.009 * total:
            assert page not in got
    for page, (approx, share) in got.items():
        assert abs(approx - exact[page]) <= 0.001 * total
        assert abs(share - approx / total) < 1e-12


def test_hobby_prediction_beats_majority(spark, small_dir):
    profiles = read_table(spark, small_dir, "profiles")
    predictions = catalog.hobby_prediction(spark, small_dir)
    acc = held_out_accuracy(profiles, predictions).first()
    assert acc.accuracy > acc.baseline + 0.2, acc
    assert predictions.groupBy("page_id").count().where("count > 1").isEmpty()

"""Laws that hold on any input, checked on the odd sample (nulls, repeats,
repeated keys) and on the small sample."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from friendlens.plans import catalog
from friendlens.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def count(spark, base, table):
    return read_table(spark, base, table).count()


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_friend_count_sums(spark, base):
    edges = count(spark, base, "associates")
    assert total(catalog.friend_counts(spark, base), "friend_count") == 2 * edges
    assert total(catalog.edge_degrees(spark, base), "friend_count") == 2 * edges
    assert catalog.directed_edges(spark, base).count() == 2 * edges
    fc = catalog.friend_counts(spark, base)
    assert total(catalog.friend_count_histogram(spark, base), "people") == fc.count()
    above = catalog.above_average_friend_counts(spark, base)
    assert above.join(fc, ["page_id", "name", "friend_count"], "left_anti").isEmpty()


def test_profile_counts(spark, base):
    rows = count(spark, base, "profiles")
    ids = read_table(spark, base, "profiles").select("page_id").distinct().count()
    assert total(catalog.country_profile_counts(spark, base), "profile_count") == rows
    assert catalog.unique_profiles(spark, base).count() == ids
    assert total(catalog.nationality_counts(spark, base), "people") == ids
    assert total(catalog.country_nationality_counts(spark, base), "people") == ids
    cur = catalog.current_profiles(spark, base)
    assert cur.count() == cur.select("page_id").distinct().count()
    assert total(catalog.country_profile_counts_current(spark, base), "people") == cur.count()


def test_visit_counts(spark, base):
    rows = count(spark, base, "access_logs")
    assert total(catalog.page_access_counts(spark, base), "access_count") == rows
    assert total(catalog.visitor_activity(spark, base), "total_accesses") == rows
    assert total(catalog.access_type_counts(spark, base), "visits") == rows
    ids = read_table(spark, base, "access_logs").select("access_id").distinct().count()
    assert catalog.dedup_access_logs(spark, base).count() == ids
    va = catalog.visitor_activity(spark, base)
    assert va.where("distinct_pages < 1 OR distinct_pages > total_accesses").isEmpty()
    fav = catalog.favorite_pages(spark, base).select("page_id")
    rep = catalog.repeat_visitors(spark, base).select("page_id")
    assert fav.exceptAll(rep).isEmpty() and rep.exceptAll(fav).isEmpty()


def test_unvisited_pairs_project_to_friendships(spark, base):
    pairs = catalog.unvisited_pairs(spark, base).select("page_id")
    people = catalog.unvisited_friendships(spark, base).select("page_id")
    assert pairs.exceptAll(people).isEmpty() and people.exceptAll(pairs).isEmpty()
    assert (total(catalog.unvisited_friend_counts(spark, base), "unvisited")
            == catalog.unvisited_friendships(spark, base).count())


def test_landing_lines_add_up(spark, base):
    raw = read_table(spark, base, "raw_lines")
    non_empty = raw.where(F.regexp_replace("line", r"\r$", "") != "").count()
    accepted = (catalog.parse_profile_lines(spark, base).count()
                + catalog.parse_associate_lines(spark, base).count()
                + catalog.parse_access_log_lines(spark, base).count())
    assert accepted + catalog.rejected_raw_lines(spark, base).count() == non_empty


def test_merges_are_idempotent(spark, base):
    from friendlens.operators import merge
    raw = read_table(spark, base, "raw_lines")
    # Rows are unique per key after a merge, so set difference plus equal
    # counts is an exact comparison.
    once = merge.append_friendship_batch(read_table(spark, base, "associates"), raw)
    twice = merge.append_friendship_batch(once, raw)
    assert once.count() == twice.count() == once.select("edge_id").distinct().count()
    assert once.subtract(twice).isEmpty() and twice.subtract(once).isEmpty()
    log = merge.append_access_batch(read_table(spark, base, "access_logs"), raw)
    again = merge.append_access_batch(log, raw)
    assert log.count() == again.count() == log.select("access_id").distinct().count()
    assert log.subtract(again).isEmpty() and again.subtract(log).isEmpty()


def test_graph_laws(spark, base):
    cc = catalog.connected_components(spark, base)
    assert cc.where("component_id > page_id").isEmpty()
    tri = catalog.triangle_counts(spark, base)
    assert total(tri, "triangles") % 3 == 0
    mf = catalog.mutual_friend_counts(spark, base)
    assert total(mf, "mutual_friends") == total(tri, "triangles")
    core = catalog.k_core_numbers(spark, base).join(
        tri.select("page_id", "degree"), "page_id")
    assert core.where("core < 1 OR core > degree").isEmpty()

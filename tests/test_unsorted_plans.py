"""Large tables are cut down before anything is sorted."""

from __future__ import annotations

from friendlens.operators.feed import friendships_with
from friendlens.streaming.people import _gathered, person_facts


def _plan(rows, capsys) -> str:
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out


def test_visits_are_summed_without_sorting(spark, capsys):
    friendships = spark.createDataFrame([(1, 1, 2)], "edge_id long, person_a long, person_b long")
    visits = spark.createDataFrame([(1, 2, 30), (1, 2, 10), (2, 1, None)],
                                   "accessor long, accessed long, age_minutes long")
    edits = spark.createDataFrame(
        [(7, 1, "upsert", "Ann", "NL"), (7, 1, "upsert", "Ann", "NL"), (8, 1, "delete", None, None)],
        "change_id long, page_id long, op string, name string, country string"
    ).selectExpr("*", "timestamp '2025-01-01' AS changed_at")
    gathered = _gathered(person_facts(friendships, visits, edits))
    plan = _plan(gathered, capsys)
    assert "HashAggregate" in plan and "Sort" not in plan
    got = {(r.page_id, r.profile and r.profile.change_id): (r.friend_count, r.visits_made, r.visits_received)
           for r in gathered.collect()}
    assert got == {(1, None): (1, 2, 1), (2, None): (1, 1, 2),
                   (1, 7): (None, None, None), (1, 8): (None, None, None)}


def test_friendships_without_news_are_left_out_unsorted(spark, capsys):
    friendships = spark.createDataFrame([(1, 1, 2), (2, 2, 1), (3, 2, 2), (4, 3, 1), (5, 3, 4)],
                                        "edge_id long, person_a long, person_b long")
    friends = friendships_with(friendships, spark.createDataFrame([(2,), (2,), (3,)], "friend_id long"))
    assert "Sort" not in _plan(friends, capsys)
    assert sorted((r.page_id, r.friend_id) for r in friends.collect()) == [(1, 2), (1, 3), (4, 3)]

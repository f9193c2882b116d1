"""The queries on a small hand-made network read from real text files.

The people, friendships and visits below are made up for the test; every
expected row was worked out by hand.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from friendlens.operators import activity, friendships, profiles
from friendlens.sources import landing, reports

PROFILES = """1,An Le,Viet Nam,84,chess
2,Bo,Peru,51,surfing
3,Cy,Viet Nam,1,rock climbing
4,Di,viet nam,84,chess
5,Ed,Kenya,254,running
"""

ASSOCIATES = """1,1,2
2,1,2
3,2,1
4,1,3
5,4,4
6,9,1
"""

ACCESS_LOGS = """1,1,2,view,10
2,1,2,view,200000
3,2,3,view,131039
4,3,1,view,131040
5,3,3,view,150000
6,4,2,view,-1441
7,9,1,view,144000
8,9,1,view,288000
"""


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture(scope="module")
def net(spark):
    folder = tempfile.mkdtemp(prefix="fixture-")
    p = landing.read_profiles(spark, _write(folder, "profiles.csv", PROFILES))
    a = landing.read_associates(spark, _write(folder, "associates.csv", ASSOCIATES))
    v = landing.read_access_logs(spark, _write(folder, "access_logs.csv", ACCESS_LOGS))
    return p, a, v


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_nationality_members(net):
    p, _, _ = net
    assert rows(profiles.profiles_by_nationality(p, "Viet Nam")) == [
        (1, "An Le", "chess"), (3, "Cy", "rock climbing")]


def test_country_counts(net):
    p, _, _ = net
    assert rows(profiles.country_counts(p)) == [("1", 1), ("254", 1), ("51", 1), ("84", 2)]


def test_top_accessed_pages(net):
    p, _, v = net
    got = [tuple(r) for r in activity.top_accessed_pages(p, v, 10).collect()]
    assert got == [(1, 3, "An Le", "Viet Nam"), (2, 3, "Bo", "Peru"), (3, 2, "Cy", "Viet Nam"),
                   (4, 0, "Di", "viet nam"), (5, 0, "Ed", "Kenya")]


def test_friend_counts(net):
    p, a, _ = net
    assert rows(friendships.friend_counts(p, a)) == [
        (1, "An Le", 5), (2, "Bo", 3), (3, "Cy", 1), (4, "Di", 2), (5, "Ed", 0), (9, "", 1)]


def test_repeat_visitors(net):
    p, _, v = net
    assert rows(activity.repeat_visitors(p, v)) == [(1, "An Le", 2, 1), (9, "", 2, 1)]


def test_unvisited_friendships_keeps_one_row_per_friend(net):
    p, a, v = net
    assert rows(friendships.unvisited_friendships(p, a, v)) == [
        (1, "An Le"), (1, "An Le"), (2, "Bo"), (4, "Di")]
    assert rows(friendships.unvisited_pairs(a, v)) == [(1, 3), (1, 9), (2, 1), (4, 4)]


def test_inactive_accounts(net):
    p, _, v = net
    assert rows(activity.inactive_accounts(p, v, 90)) == [
        (3, "Cy", 91), (5, "Ed", 2147483647), (9, "", 100)]


def test_above_average_and_mean(net):
    p, a, _ = net
    assert rows(friendships.above_average_friend_counts(p, a)) == [(1, "An Le", 5), (2, "Bo", 3)]
    assert friendships.average_friend_count(p, a).first().average == 2.0


def test_reports(spark, net):
    p, a, _ = net
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "friend_counts")
    reports.write_report(friendships.friend_counts(p, a), out, "page_id", "name",
                         "friend_count", byte_order=True)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["1\tAn Le 5", "2\tBo 3", "3\tCy 1", "4\tDi 2", "5\tEd 0", "9\t 1"]
    with pytest.raises(Exception):
        reports.write_report(friendships.friend_counts(p, a), out, "page_id", "name")
    summary = reports.summary_first_lines(
        friendships.average_friend_count(p, a), "average",
        friendships.above_average_friend_counts(p, a), "page_id", "name", "friend_count")
    out2 = os.path.join(tempfile.mkdtemp(prefix="report-"), "popular")
    reports.write_summary_report(summary, out2)
    text = [r.value for r in spark.read.text(out2).collect()]
    assert text[0] == "average\t2.000000"
    assert sorted(text[1:]) == ["1\tAn Le 5", "2\tBo 3"]


def test_line_positions_follow_byte_order(spark, net):
    p, a, _ = net
    ids = spark.createDataFrame([(i, f"n{i}", i) for i in (1, 2, 10, 20, 100, 9)],
                                "page_id bigint, name string, friend_count bigint")
    got = [tuple(r) for r in reports.byte_order_lines(ids.repartition(3), "page_id", "name",
                                                      "friend_count").orderBy("position").collect()]
    assert [line.split("\t")[0] for _, line in got] == ["1", "10", "100", "2", "20", "9"]
    assert [pos for pos, _ in got] == [1, 2, 3, 4, 5, 6]


def test_malformed_lines(spark):
    folder = tempfile.mkdtemp(prefix="fixture-")
    path = _write(folder, "p.csv", "6,Fay,Peru,51,\n\n7,Gus\n8,\"Le, An\",Peru,51,go,extra\n")
    with pytest.raises(ValueError):
        landing.read_profiles(spark, path)
    kept = rows(landing.read_profiles(spark, path, on_malformed="drop"))
    assert kept == [(6, "Fay", "Peru", "51", ""), (8, '"Le', ' An"', "Peru", "51")]


def test_landing_reasons(spark):
    # Made-up landing lines covering each rejection rule.
    raw = spark.createDataFrame([
        (1, "access_logs", "1,2,3,view,5\r"), (2, "access_logs", "1,2"),
        (3, "access_logs", "01,2,3"), (4, "access_logs", "1,2,3,view,abc"),
        (5, "access_logs", "1,2,3,view,+12"), (6, "access_logs", "1,2,3,view,9999999999"),
        (7, "access_logs", ""), (8, "access_logs", "1,2,3,view"),
        (9, "associates", " 1,2,3"), (10, "profiles", "pageID,name,nationality,country,hobby"),
        (11, "access_logs", "1,2,3,view,-0"), (12, "access_logs", "1,2,3,view, 5"),
        (13, "access_logs", "1,2,3,view,7\r\r"), (14, "associates", "\r"),
    ], "line_id bigint, source string, line string")
    reasons = {r.line_id: r.reason for r in landing.rejected_raw_lines(raw).collect()}
    assert reasons == {2: "too_few_fields", 3: "bad_id", 4: "bad_age", 6: "bad_age",
                       9: "bad_id", 10: "bad_id", 12: "bad_age", 13: "bad_age"}
    ages = {r.line_id: r.age_minutes for r in landing.parse_access_log_lines(raw).collect()}
    assert ages == {1: 5, 5: 12, 8: None, 11: 0}


def test_sessions_split_only_beyond_the_gap(spark):
    from friendlens.operators.activity import sessionize
    # Made-up visit times (minutes) for two visitors: gaps of exactly 30 stay
    # together, 31 splits, and a run crosses several 30-minute slots.
    minutes = {1: [0, 30, 61, 75, 100, 130, 161], 2: [5, 5, 200]}
    rows = [(p, 10 + i, m * 60) for p, ms in minutes.items() for i, m in enumerate(ms)]
    df = (spark.createDataFrame(rows, "page_id bigint, accessed bigint, secs bigint")
          .selectExpr("page_id", "accessed", "timestamp_seconds(secs) AS visit_time"))
    got = sorted((r.page_id, int(r.session_start.timestamp() // 60),
                  int(r.session_end.timestamp() // 60), r.visits, r.distinct_pages)
                 for r in sessionize(df, 30).collect())
    assert got == [(1, 0, 30, 2, 2), (1, 61, 130, 4, 4), (1, 161, 161, 1, 1),
                   (2, 5, 5, 2, 2), (2, 200, 200, 1, 1)]


def test_empty_inputs(spark):
    empty_p = spark.createDataFrame([], "page_id bigint, name string, nationality string, "
                                        "country string, hobby string")
    empty_a = spark.createDataFrame([], "edge_id bigint, person_a bigint, person_b bigint")
    assert friendships.average_friend_count(empty_p, empty_a).first().average is None
    assert friendships.above_average_friend_counts(empty_p, empty_a).count() == 0
    lines = reports.summary_first_lines(
        friendships.average_friend_count(empty_p, empty_a), "average",
        friendships.above_average_friend_counts(empty_p, empty_a), "page_id", "name",
        "friend_count")
    assert [tuple(r) for r in lines.collect()] == [(0, "average\tNaN")]


def test_duplicate_profile_rows_pick_the_greatest(spark):
    # Made-up duplicate rows for one id: the greatest name, then nationality, wins.
    p = spark.createDataFrame([(1, "Ann", "Peru", "Peru", "go"), (1, "Bob", None, "Chile", None),
                               (1, "Bob", "Chad", None, "chess"), (2, None, None, None, None)],
                              "page_id bigint, name string, nationality string, "
                              "country string, hobby string")
    got = sorted(tuple(r) for r in profiles.unique_profiles(p).collect())
    assert got == [(1, "Bob", "Chad", None, "chess"), (2, "", "", None, None)]
    a = spark.createDataFrame([(1, 1, 2)], "edge_id bigint, person_a bigint, person_b bigint")
    assert rows(friendships.friend_counts(p, a)) == [(1, "Bob", 1), (2, "", 1)]


def test_unvisited_rows_expand_past_one_chunk(spark, monkeypatch):
    # Made-up star: person 1 has 25 friends and visits none of them.
    monkeypatch.setattr(friendships, "EXPAND_CHUNK", 7)
    p = spark.createDataFrame([(1, "Hub", "X", "Y", "")], "page_id bigint, name string, "
                              "nationality string, country string, hobby string")
    a = spark.createDataFrame([(i, 1, 100 + i) for i in range(25)],
                              "edge_id bigint, person_a bigint, person_b bigint")
    v = spark.createDataFrame([(1, 5, 6, "view", 1, None)],
                              "access_id bigint, accessor bigint, accessed bigint, "
                              "access_type string, age_minutes bigint, logged_at timestamp")
    got = rows(friendships.unvisited_friendships(p, a, v))
    assert got.count((1, "Hub")) == 25
    assert len([r for r in got if r[0] != 1]) == 25

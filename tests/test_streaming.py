"""Streaming jobs: final tables against batch SQL, and stop-and-resume runs."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from friendlens.operators import activity as A
from friendlens.operators import profiles as P
from friendlens.plans import catalog
from friendlens.sources.store import KeyedTable, TableStore
from friendlens.sources.tables import read_table
from friendlens.streaming import jobs as J
from friendlens.streaming import sessions as S
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "streaming_page_access_counts": J.STREAMING_PAGE_ACCESS_COUNTS_SQL,
    "streaming_friend_counts": J.STREAMING_FRIEND_COUNTS_SQL,
    "streaming_last_visit": J.STREAMING_LAST_VISIT_SQL,
    "hourly_page_visits": J.HOURLY_PAGE_VISITS_SQL,
    "streaming_dedup_access_logs": J.STREAMING_DEDUP_ACCESS_LOGS_SQL,
    "streaming_current_profiles": P.CURRENT_PROFILES_SQL,
    "visit_sessions": A.VISIT_SESSIONS_SQL,
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch_sql(spark, name, sample):
    base = os.path.join(data_root(), sample)
    df = getattr(catalog, name)(spark, base)
    assert_same(df, base, CASES[name])


def _split_log(spark, source_dir, parts):
    """The access log cut into ``parts`` files in arrival order (access_id)."""
    log = read_table(spark, source_dir, "access_logs").orderBy("access_id").collect()
    size = (len(log) + parts - 1) // parts
    chunks = [log[i:i + size] for i in range(0, len(log), size)]
    return [spark.createDataFrame(c, read_table(spark, source_dir, "access_logs").schema)
            for c in chunks]


@pytest.mark.parametrize("job,sql,keys", [
    ("page_counts", J.STREAMING_PAGE_ACCESS_COUNTS_SQL, None),
    ("dedup", J.STREAMING_DEDUP_ACCESS_LOGS_SQL, None),
    ("sessions", A.VISIT_SESSIONS_SQL, None),
])
def test_stop_and_resume(spark, tiny_dir, job, sql, keys):
    work = tempfile.mkdtemp(prefix="resume-")
    base = os.path.join(work, "tables")
    table = os.path.join(base, "access_logs.parquet")
    chunks = _split_log(spark, tiny_dir, 6)

    def add(i):
        chunks[i].coalesce(1).write.mode("append").parquet(table)

    def run_once():
        stream = J.stream_table(spark, base, "access_logs", max_files_per_trigger=1)
        state = os.path.join(work, "state")
        if job == "page_counts":
            return J.run_keyed(spark, J.page_access_count_updates(stream), ["page_id"], state)
        if job == "dedup":
            return J.run_appended(spark, J.first_delivery(stream), state)
        return S.visit_sessions(spark, base, state)

    for i in range(3):
        add(i)
    run_once()
    for i in range(3, len(chunks)):
        add(i)
    result = run_once()
    dataset = os.path.join(work, "oracle")
    os.makedirs(dataset)
    read_table(spark, tiny_dir, "access_logs").coalesce(1).write.parquet(
        os.path.join(dataset, "access_logs.parquet"))
    assert_same(result, dataset, sql)


def test_hourly_windows_with_a_lateness_bound(spark):
    # Made-up visits in four arriving files; times are hours after a start
    # 100 hours before the export instant.  With a 2-hour bound the watermark
    # trails the newest visit by 2 hours.
    import datetime as dt
    files = [[(1, 0.0, 1), (2, 0.5, 1), (3, 1.2, 2)],   # newest 1.2
             [(4, 5.0, 1)],                              # watermark moves to 3.0
             [(8, 5.5, 4)],                              # hours before 3.0 are closed
             [(5, 0.7, 1), (6, 4.0, 3)],                 # 0.7 is too late, 4.0 counts
             [(7, 9.0, 1)]]                              # watermark moves to 7.0
    work = tempfile.mkdtemp(prefix="hourly-")
    table = os.path.join(work, "tables", "access_logs.parquet")
    logged = dt.datetime(2025, 7, 1)
    for rows in files:
        data = [(i, 42, page, "view", int(round((100 - h) * 60)), logged) for i, h, page in rows]
        (spark.createDataFrame(data, J.SCHEMAS["access_logs"]).coalesce(1)
         .write.mode("append").parquet(table))
        time.sleep(1.1)  # files arrive in order of modification time
    stream = J.stream_table(spark, os.path.join(work, "tables"), "access_logs",
                            max_files_per_trigger=1)
    out = J.run_appended(spark, J.hourly_visit_updates(stream, "2 hours"), os.path.join(work, "s"))
    start = dt.datetime(2025, 7, 1) - dt.timedelta(hours=100)
    got = sorted(((r.window_start - start).total_seconds() / 3600, r.page_id, r.visits)
                 for r in out.collect())
    assert got == [(0.0, 1, 2), (1.0, 2, 1), (4.0, 3, 1), (5.0, 1, 1), (5.0, 4, 1)]


def test_streaming_job_resumes_from_its_folder(spark, tiny_dir):
    from friendlens import jobs
    out = os.path.join(tempfile.mkdtemp(prefix="stream-job-"), "counts")
    args = ["streaming_page_access_counts", "--tables", tiny_dir, "--out", out]
    assert jobs.main(args) == 0
    assert jobs.main(args) == 0
    store = TableStore(spark, f"{out}/store")
    table = KeyedTable(store, "current", ["page_id"])
    assert_same(table.read(), tiny_dir, J.STREAMING_PAGE_ACCESS_COUNTS_SQL)
    # The table's one part holds a row per page and no older state.
    assert store.read("current").count() == table.read().count()


def test_dedup_with_bounded_state(spark, tiny_dir):
    # Copies in this sample arrive well within a year of the original's
    # logged_at, so bounded-state deduplication gives the exact result.
    work = tempfile.mkdtemp(prefix="dedup-")
    df = J.streaming_dedup_access_logs(spark, tiny_dir, work, copies_within="365 days")
    assert_same(df, tiny_dir, J.STREAMING_DEDUP_ACCESS_LOGS_SQL)


def test_current_profiles_resume(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="profiles-resume-")
    base = os.path.join(work, "tables")
    feed = read_table(spark, tiny_dir, "profile_changes").orderBy("change_id").collect()
    schema = read_table(spark, tiny_dir, "profile_changes").schema
    read_table(spark, tiny_dir, "profiles").write.parquet(os.path.join(base, "profiles.parquet"))
    table = os.path.join(base, "profile_changes.parquet")
    size = (len(feed) + 3) // 4
    chunks = [feed[i:i + size] for i in range(0, len(feed), size)]
    state = os.path.join(work, "state")
    for part, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table)
        time.sleep(1.1)  # files arrive in order of modification time
        if part == 1:
            J.streaming_current_profiles(spark, base, state, max_files_per_trigger=1)
    result = J.streaming_current_profiles(spark, base, state, max_files_per_trigger=1)
    assert_same(result, tiny_dir, P.CURRENT_PROFILES_SQL)

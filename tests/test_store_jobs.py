"""Jobs that keep several tables in step: values, reruns, and runs cut short."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from friendlens.operators import activity, archive, erasure, friendships, nightly
from friendlens.plans import catalog
from friendlens.sources.store import KeyedTable, TableStore
from friendlens.sources.tables import read_table
from friendlens.streaming import people, windows
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "erase_deleted_profiles": erasure.ERASE_DELETED_PROFILES_SQL,
    "nightly_person_summary": nightly.NIGHTLY_PERSON_SUMMARY_SQL,
    "windowed_page_access_counts": windows.WINDOWED_PAGE_ACCESS_COUNTS_SQL,
    "archive_old_visits": archive.ARCHIVE_OLD_VISITS_SQL,
    "live_person_table": people.LIVE_PERSON_TABLE_SQL,
}


@pytest.fixture
def root():
    return os.path.join(tempfile.mkdtemp(prefix="store-"), "tables")


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sample):
    base = os.path.join(data_root(), sample)
    assert_same(getattr(catalog, name)(spark, base), base, CASES[name])


class PowerCut(Exception):
    """Made up for the tests: the run ends before its commit."""


@pytest.fixture
def failing_commit(monkeypatch):
    def fail(self, tables, progress=None):
        raise PowerCut

    with monkeypatch.context() as m:
        m.setattr(TableStore, "commit", fail)
        yield m


@pytest.mark.parametrize("job, table", [
    (erasure.erase_deleted_profiles, "access_logs"),
    (nightly.nightly_person_summary, "person_summary"),
    (archive.archive_old_visits, "archived_visits")])
def test_a_rerun_completes_a_failed_run(spark, tiny_dir, root, failing_commit, job, table):
    with pytest.raises(PowerCut):
        job(spark, tiny_dir, root)
    assert TableStore(spark, root).read(table) is None
    failing_commit.undo()
    first = sorted(job(spark, tiny_dir, root).collect())
    name = job.__name__
    assert_same(spark.createDataFrame(first, getattr(catalog, name)(spark, tiny_dir).schema),
                tiny_dir, CASES[name])


def test_nothing_is_left_to_erase(spark, tiny_dir, root):
    erased = erasure.erase_deleted_profiles(spark, tiny_dir, root)
    rows = {r[0]: r[1] for r in erased.groupBy("table_name").agg(F.sum("rows_erased")).collect()}
    store = TableStore(spark, root)
    for name in erasure.PERSON_COLUMNS:
        assert (store.read(name).count()
                == read_table(spark, tiny_dir, name).count() - rows.get(name, 0))
    version = store.version
    assert erasure.erase_deleted_profiles(spark, tiny_dir, root).count() == 0
    assert TableStore(spark, root).version == version


def test_loading_a_batch_twice_changes_nothing(spark, tiny_dir, root):
    tables = ["profiles", "associates", "access_logs", "rejected_lines", "person_summary"]
    counts = []
    for _ in range(2):
        summary = nightly.nightly_person_summary(spark, tiny_dir, root)
        store = TableStore(spark, root)
        counts.append(([store.read(t).count() for t in tables], sorted(summary.collect())))
    assert counts[0] == counts[1]


def test_keyed_table_holds_current_rows_only(spark, root):
    # Made-up batches: upserts, a delete, and a deleted key that comes back.
    store = TableStore(spark, root)
    table = KeyedTable(store, "people", ["id"])
    table.COMPACT_PARTS = 3
    for batch in ([(1, "a", False), (2, "b", False)], [(2, None, True), (3, "c", False)],
                  [(1, "d", False)], [(2, "e", False), (3, None, True)]):
        store.commit(table.changed(spark.createDataFrame(batch, "id int, name string, deleted boolean")))
    assert sorted(map(tuple, table.read().collect())) == [(1, "d"), (2, "e")]
    table.compact()
    assert store.read("people").count() == 2 and len(store.parts("people")) == 1
    again = TableStore(spark, root)
    assert sorted(map(tuple, KeyedTable(again, "people", ["id"]).read().collect())) == [
        (1, "d"), (2, "e")]
    again.commit({"other": []})
    with pytest.raises(RuntimeError):  # the first object doesn't know of that commit
        store.commit({"people": []})


def test_days_close_and_late_rows_are_added(spark, tiny_dir, root):
    base, table = f"{root}/in", f"{root}/in/access_logs.parquet"
    log = read_table(spark, tiny_dir, "access_logs")
    cuts = log.approxQuantile("access_id", [0.25, 0.5, 0.75], 0.01)
    part = sum((F.col("access_id") > c).cast("int") for c in cuts)
    for i in (2, 0, 3, 1):  # far out of order
        log.where(part == i).coalesce(1).write.mode("append").parquet(table)
        result = windows.windowed_page_access_counts(spark, base, f"{root}/work",
                                                     max_files_per_trigger=1)
    assert_same(result, tiny_dir, windows.WINDOWED_PAGE_ACCESS_COUNTS_SQL)
    store = TableStore(spark, f"{root}/work/store")
    newest = log.agg(F.max(F.unix_seconds("logged_at"))).first()[0]
    waiting = store.read("open_days").agg(F.min(F.unix_seconds("window_start"))).first()[0]
    assert waiting is None or waiting + 2 * 86_400 > newest
    # A batch that is delivered again after its commit changes nothing.
    windows.window_updater(store)(log, store.progress("batch"))
    assert_same(KeyedTable(store, "days", windows.KEYS, added=True).merged(
        store.parts("closed_days") + store.parts("open_days")), tiny_dir,
        windows.WINDOWED_PAGE_ACCESS_COUNTS_SQL)


def test_reports_are_the_same_after_archiving(spark, tiny_dir, root):
    log, profiles, friends = (read_table(spark, tiny_dir, t)
                              for t in ("access_logs", "profiles", "associates"))
    # Two runs: the second adds what has become old to the archive that exists.
    for days in (200, 90, 90):
        old = archive.archive_old_visits(spark, tiny_dir, root, days)
        store = TableStore(spark, root)
        left = store.read("access_logs")
        assert old.agg(F.sum("visits")).first()[0] + left.count() == log.count()
        visits = archive.reported_visits(old, left)
        for report in (activity.top_accessed_pages, activity.repeat_visitors,
                       activity.inactive_accounts,
                       lambda p, v: friendships.unvisited_friendships(p, friends, v)):
            assert sorted(report(profiles, visits).collect()) == sorted(report(profiles, log).collect())
    assert_same(old, tiny_dir, archive.ARCHIVE_OLD_VISITS_SQL)
    assert store.version == 1  # the third run had nothing to do


def test_a_much_repeated_archived_visit_comes_back_whole(spark):
    archived = spark.createDataFrame([(1, 2, 25_000), (1, 3, 1)], "accessor long, accessed long, visits long")
    archived = archived.withColumn("last_visit", F.timestamp_seconds(F.lit(1751328000 - 60 * 7)))
    nothing = spark.createDataFrame([], "accessor long, accessed long, age_minutes long")
    rows = archive.reported_visits(archived, nothing).groupBy("accessed", "age_minutes").count()
    assert sorted(map(tuple, rows.collect())) == [(2, 7, 25_000), (3, 7, 1)]


def test_people_stay_current_whatever_arrives_first(spark, tiny_dir, root):
    base = f"{root}/in"
    read_table(spark, tiny_dir, "profiles").write.parquet(f"{base}/profiles.parquet")
    arrivals = [("profile_changes", 1), ("access_logs", 0), ("associates", 1),
                ("profile_changes", 0), ("access_logs", 1), ("associates", 0)]
    for name in ("associates", "access_logs", "profile_changes"):
        read_table(spark, tiny_dir, name).limit(0).write.parquet(f"{base}/{name}.parquet")
    for name, half in arrivals:  # the later edits come first, and each run resumes the last
        table = read_table(spark, tiny_dir, name)
        middle = table.approxQuantile(table.columns[0], [0.5], 0.01)[0]
        part = table.where((F.col(table.columns[0]) > middle) == bool(half))
        part.coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")
        result = people.live_person_table(spark, base, f"{root}/work", max_files_per_trigger=1)
    assert_same(result, tiny_dir, people.LIVE_PERSON_TABLE_SQL)
    store = TableStore(spark, f"{root}/work/store")
    assert store.read("people").count() == result.count() and len(store.parts("people")) == 1

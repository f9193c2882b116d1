"""Command-line jobs end to end on the smallest sample."""

from __future__ import annotations

import os
import tempfile

import pytest

from friendlens import jobs
from friendlens.sources import versioned
from friendlens.sources.store import TableStore
from friendlens.sources.tables import ACCESS_LOGS_SCHEMA, read_table


def test_report_job_refuses_existing_folder(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "fc")
    assert jobs.main(["friend_counts", "--tables", tiny_dir, "--out", out]) == 0
    lines = [r.value for r in spark.read.text(out).collect()]
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys) and len(lines) == len(set(keys))
    assert jobs.main(["friend_counts", "--tables", tiny_dir, "--out", out]) == 1


def test_popularity_report_starts_with_average(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "popular")
    assert jobs.main(["above_average_friend_counts", "--tables", tiny_dir, "--out", out]) == 0
    first = spark.read.text(out).first().value
    assert first.startswith("average\t")


def test_batch_merge_is_idempotent(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "log")
    args = ["append_access_batch", "--tables", tiny_dir, "--out", out]
    assert jobs.main(args) == 0
    first = versioned.read_committed(spark, out, ACCESS_LOGS_SCHEMA)
    n = first.count()
    assert n == first.select("access_id").distinct().count()
    assert n > read_table(spark, tiny_dir, "access_logs").select("access_id").distinct().count()
    def quarantine():
        schema = "line_id bigint, source string, reason string, line string"
        return versioned.read_committed(spark, f"{out}/_rejected", schema).collect()

    rejected = quarantine()
    assert rejected
    assert jobs.main(args) == 0
    assert sorted(quarantine()) == sorted(rejected)
    again = versioned.read_committed(spark, out, ACCESS_LOGS_SCHEMA)
    assert again.count() == n


def test_text_input_job_and_malformed_exit(spark):
    # Made-up profile lines; the second file holds a line with too few fields.
    folder = tempfile.mkdtemp(prefix="job-text-")
    good = os.path.join(folder, "good.csv")
    bad = os.path.join(folder, "bad.csv")
    with open(good, "w", encoding="utf-8") as f:
        f.write("1,An Le,Viet Nam,84,chess\n3,Cy,Viet Nam,1,\n4,Di,viet nam,84,chess\n")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("1,An Le,Viet Nam,84,chess\n7,Gus\n")
    out = os.path.join(folder, "vn")
    args = ["nationality_members", "--profiles-text", good, "--nationality", "Viet Nam"]
    assert jobs.main(args + ["--out", out]) == 0
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["1\tAn Le chess", "3\tCy "]
    bad_args = ["nationality_members", "--profiles-text", bad, "--nationality", "Viet Nam"]
    assert jobs.main(bad_args + ["--out", os.path.join(folder, "bad_out")]) == 1
    assert jobs.main(bad_args + ["--on-malformed", "drop",
                                 "--out", os.path.join(folder, "dropped")]) == 0


def test_uncommitted_part_is_invisible_and_replaced(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="parts-"), "table")
    schema = "k bigint, v string"
    first = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    assert versioned.commit_part(spark, root, first) == 0
    # A crashed run: part 1 written, its commit marker never was.
    spark.createDataFrame([(3, "junk"), (4, "junk")], schema).write.parquet(f"{root}/part=1")
    seen = versioned.read_committed(spark, root, schema)
    assert sorted(tuple(r) for r in seen.collect()) == [(1, "a"), (2, "b")]
    rerun = spark.createDataFrame([(3, "c")], schema)
    assert versioned.commit_part(spark, root, rerun) == 1
    seen = versioned.read_committed(spark, root, schema)
    assert sorted(tuple(r) for r in seen.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_top_pages_report_keeps_rank_order(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "top")
    assert jobs.main(["top_accessed_pages", "--tables", tiny_dir, "--out", out]) == 0
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == 10
    counts = [int(line.split("\t")[1].split(" ")[0]) for line in lines]
    assert counts == sorted(counts, reverse=True)


def test_text_jobs_check_only_the_fields_they_need(spark):
    # Made-up lines: a visit whose age is no number, a profile without a hobby.
    folder = tempfile.mkdtemp(prefix="job-fields-")
    people, visits = os.path.join(folder, "people.csv"), os.path.join(folder, "visits.csv")
    with open(people, "w", encoding="utf-8") as f:
        f.write("1,An,Viet Nam,84\n2,Bo,Chad,84,chess\n")
    with open(visits, "w", encoding="utf-8") as f:
        f.write("1,1,2,view,abc\n2,1,2,view,5\n")

    def run(job, *more):
        out = os.path.join(folder, f"{job}{len(more)}")
        code = jobs.main([job, "--profiles-text", people, "--access-logs-text", visits,
                          "--out", out, *more])
        return code, out

    code, out = run("country_profile_counts")
    assert code == 0 and [r.value for r in spark.read.text(out).collect()] == ["84\t2"]
    code, out = run("top_accessed_pages")
    assert code == 0 and spark.read.text(out).first().value == "2\t2 Bo Chad"
    code, out = run("repeat_visitors")
    assert code == 0 and [r.value for r in spark.read.text(out).collect()] == ["1\tAn 2 1"]
    assert run("inactive_accounts")[0] == 1
    code, out = run("inactive_accounts", "--on-malformed", "drop")
    assert code == 0
    saved = spark.read.parquet(f"{out}_rejected/access_logs").collect()
    assert [(r.reason, r.line) for r in saved] == [("bad_age", "1,1,2,view,abc")]


@pytest.mark.parametrize("job", ["dedup_access_logs", "current_profiles"])
def test_table_jobs_can_run_again(spark, tiny_dir, job):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "tables")
    found = []
    for _ in range(2):
        assert jobs.main([job, "--tables", tiny_dir, "--out", out]) == 0
        found.append(sorted(map(str, TableStore(spark, out).read(job).collect())))
    assert found[0] and found[0] == found[1]


def test_erasure_from_the_command_line(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "tables")
    args = ["erase_deleted_profiles", "--tables", tiny_dir, "--out", out]
    assert jobs.main(args) == 0 and jobs.main(args) == 0
    store = TableStore(spark, out)
    assert store.version == 0 and store.read("erased_rows").count() > 0


def test_hours_finish_with_a_lateness_bound(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "hours")
    assert jobs.main(["hourly_page_visits", "--tables", tiny_dir, "--out", out,
                      "--lateness", "11 days"]) == 0
    assert spark.read.parquet(f"{out}/table").count() > 0

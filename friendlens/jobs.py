"""Command-line jobs: read the inputs, run one query, write its output.

    spark-submit -m friendlens.jobs friend_counts --tables /data/social --out /reports/fc
    python -m friendlens.jobs nationality_members --profiles-text p.csv \
        --nationality "Viet Nam" --out /reports/vn
    python -m friendlens.jobs streaming_page_access_counts --tables /data/social --out /state/pc

Inputs come either from a folder of Parquet tables (``--tables``) or from the
headerless comma-separated files (``--profiles-text``, ``--associates-text``,
``--access-logs-text``).  Report jobs write ``key<TAB>value`` text lines and
refuse an output folder that already exists; text lines left out with
``--on-malformed drop`` are saved in ``<out>_rejected``.  Table jobs keep a store of
Parquet tables at ``--out`` (see ``sources.store``), whose tables a rerun replaces; the
batch merges append to a table.  Any failure ends the process with a
non-zero exit code.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendlens.operators import (activity, archive, erasure, feed, forecast, friendships, merge,
                                  nightly, profiles, recommendations)
from friendlens.session import build_session, work_dir
from friendlens.sources import landing, reports, versioned
from friendlens.sources.store import TableStore
from friendlens.sources.tables import SCHEMAS, read_table
from friendlens.streaming import jobs as streaming_jobs
from friendlens.streaming import people as streaming_people
from friendlens.streaming import sessions as streaming_sessions
from friendlens.streaming import windows as streaming_windows


# The fields that a job uses of each text file, where it doesn't need all of them.
_NAMES = ["page_id", "name"]
REQUIRED_FIELDS = {
    "country_profile_counts": {"profiles": ["country"]},
    "top_accessed_pages": {"profiles": [*_NAMES, "nationality"], "access_logs": ["accessed"]},
    "friend_counts": {"profiles": _NAMES, "associates": ["person_a", "person_b"]},
    "above_average_friend_counts": {"profiles": _NAMES, "associates": ["person_a", "person_b"]},
    "repeat_visitors": {"profiles": _NAMES, "access_logs": ["accessor", "accessed"]},
    "unvisited_friendships": {"profiles": _NAMES, "associates": ["person_a", "person_b"],
                              "access_logs": ["accessor", "accessed"]},
    "inactive_accounts": {"profiles": _NAMES},
}


class Inputs:
    """Where the tables come from: Parquet tables or headerless text files."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def _get(self, name: str, text_path: str | None, reader) -> DataFrame:
        if text_path:
            required = REQUIRED_FIELDS.get(self.args.job, {}).get(name)
            return reader(self.spark, text_path, self.args.on_malformed, required,
                          f"{self.args.out}_rejected/{name}")
        if not self.args.tables:
            raise SystemExit(f"no input for {name}: give --tables or its text file")
        return read_table(self.spark, self.args.tables, name)

    def profiles(self):
        return self._get("profiles", self.args.profiles_text, landing.read_profiles)

    def associates(self):
        return self._get("associates", self.args.associates_text, landing.read_associates)

    def access_logs(self):
        return self._get("access_logs", self.args.access_logs_text, landing.read_access_logs)

    def table(self, name: str):
        return read_table(self.spark, self.args.tables, name)


def _report(df: DataFrame, out: str, key: str, *values: str, byte_order=False) -> None:
    reports.write_report(df, out, key, *values, byte_order=byte_order)


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job named in ``args`` and write its output to ``args.out``."""
    i = Inputs(spark, args)
    job, out = args.job, args.out
    if job == "nationality_members":
        df = profiles.profiles_by_nationality(i.profiles(), args.nationality)
        _report(df, out, "page_id", "name", "hobby")
    elif job == "country_profile_counts":
        _report(profiles.country_counts(i.profiles()).fillna("", ["country"]), out,
                "country", "profile_count", byte_order=True)
    elif job == "top_accessed_pages":
        df = activity.top_accessed_pages(i.profiles(), i.access_logs(), args.k)
        # At most k rows, already in rank order in one partition.
        lines = reports.report_lines(df, "page_id", "access_count", "name", "nationality")
        reports.write_lines(lines.coalesce(1), out)
    elif job == "friend_counts":
        df = friendships.friend_counts(i.profiles(), i.associates())
        _report(df, out, "page_id", "name", "friend_count", byte_order=True)
    elif job == "repeat_visitors":
        df = activity.repeat_visitors(i.profiles(), i.access_logs())
        _report(df, out, "page_id", "name", "total_accesses", "distinct_pages",
                byte_order=True)
    elif job == "unvisited_friendships":
        df = friendships.unvisited_friendships(i.profiles(), i.associates(), i.access_logs())
        _report(df, out, "page_id", "name")
    elif job == "inactive_accounts":
        df = activity.inactive_accounts(i.profiles(), i.access_logs(), args.days)
        _report(df, out, "page_id", "name", "days_inactive")
    elif job == "above_average_friend_counts":
        p, a = i.profiles(), i.associates()
        lines = reports.summary_first_lines(friendships.average_friend_count(p, a), "average",
                                            friendships.above_average_friend_counts(p, a),
                                            "page_id", "name", "friend_count")
        reports.write_summary_report(lines, out)
    elif job == "raw_friend_counts":
        raw = i.table("raw_lines")
        landing.rejected_raw_lines(raw).write.mode("errorifexists").parquet(f"{out}/rejected")
        df = friendships.raw_friend_counts(raw)
        _report(df, f"{out}/report", "page_id", "name", "friend_count", byte_order=True)
    elif job == "raw_top_accessed_pages":
        raw = i.table("raw_lines")
        activity.raw_page_rejects(raw).write.mode("errorifexists").parquet(f"{out}/rejected")
        df = activity.raw_top_accessed_pages(raw, args.k)
        lines = reports.report_lines(df, "page_id", "access_count", "name", "nationality")
        reports.write_lines(lines.coalesce(1), f"{out}/report")
    elif job == "raw_country_profile_counts":
        raw = i.table("raw_lines")
        (landing.rejected_lines(raw, "profiles", ["country"])
         .write.mode("errorifexists").parquet(f"{out}/rejected"))
        _report(profiles.raw_country_profile_counts(raw), f"{out}/report",
                "country", "profile_count", byte_order=True)
    elif job == "rejected_raw_lines":
        landing.rejected_raw_lines(i.table("raw_lines")).write.mode("errorifexists").parquet(out)
    elif job in TABLE_JOBS:
        work_dir(spark)
        store = TableStore(spark, out)
        store.commit({job: [store.stage(job, TABLE_JOBS[job](i))]})
    elif job in STORE_JOBS:
        if not args.tables:
            raise SystemExit(f"{job} reads --tables")
        work_dir(spark)
        more = {"days": args.days} if job == "archive_old_visits" else {}
        STORE_JOBS[job](spark, args.tables, out, **more)
    elif job in ("append_access_batch", "append_friendship_batch"):
        _merge_batch(spark, i, job, out)
    elif job in STREAMING_JOBS:
        # The output folder holds the stream's checkpoint and table, so running
        # the same command again resumes from the recorded progress.
        if not args.tables:
            raise SystemExit("streaming jobs read --tables")
        more = {"lateness": args.lateness} if job == "hourly_page_visits" else {}
        STREAMING_JOBS[job](spark, args.tables, out,
                            max_files_per_trigger=args.max_files_per_trigger, **more)
    else:
        raise SystemExit(f"unknown job {job!r}")


# Each makes one table of the store at --out anew.
TABLE_JOBS = {
    "dedup_access_logs": lambda i: activity.dedup_access_logs(i.access_logs()),
    "current_profiles": lambda i: profiles.current_profiles(i.profiles(),
                                                            i.table("profile_changes")),
    "inactivity_forecast": lambda i: forecast.inactivity_forecast(i.access_logs()),
    "page_recommendations": lambda i: recommendations.page_recommendations(
        i.associates(), i.access_logs(), i.args.k),
    "friend_news_feed": lambda i: feed.friend_news_feed(
        i.profiles(), i.associates(), i.table("profile_changes"), i.args.k),
    "people_search_suggestions": lambda i: feed.people_search_suggestions(
        i.profiles(), i.associates(), i.table("profile_changes"), i.args.k),
}

# Each changes several tables of the store at --out with one commit.
STORE_JOBS = {
    "archive_old_visits": archive.archive_old_visits,
    "erase_deleted_profiles": erasure.erase_deleted_profiles,
    "nightly_person_summary": nightly.nightly_person_summary,
}

STREAMING_JOBS = {
    "live_person_table": streaming_people.live_person_table,
    "streaming_page_access_counts": streaming_jobs.streaming_page_access_counts,
    "streaming_friend_counts": streaming_jobs.streaming_friend_counts,
    "streaming_last_visit": streaming_jobs.streaming_last_visit,
    "streaming_dedup_access_logs": streaming_jobs.streaming_dedup_access_logs,
    "streaming_current_profiles": streaming_jobs.streaming_current_profiles,
    "hourly_page_visits": streaming_jobs.hourly_page_visits,
    "visit_sessions": streaming_sessions.visit_sessions,
    "windowed_page_access_counts": streaming_windows.windowed_page_access_counts,
}


def _merge_batch(spark: SparkSession, i: Inputs, job: str, out: str) -> None:
    """Merge the landing lines into the append-only table at ``out``.

    The first run seeds the table with the deduplicated input table.  Each run
    then commits only the batch rows whose key the table does not hold yet,
    found by an anti join against the table's key column alone.  Rejected
    lines are kept beside the table in the same way, each once however often
    the batch is run.
    """
    raw = i.table("raw_lines")
    if job == "append_access_batch":
        name, key, columns = "access_logs", "access_id", merge.ACCESS_LOG_COLUMNS
        batch = (landing.parse_access_log_lines(raw)
                 .withColumn("logged_at", F.lit(None).cast("timestamp")))
    else:
        name, key, columns = "associates", "edge_id", merge.ASSOCIATE_COLUMNS
        batch = landing.parse_associate_lines(raw)
    current = versioned.read_committed(spark, out, SCHEMAS[name])
    if current is None:
        versioned.commit_part(spark, out, i.table(name).dropDuplicates([key]))
        current = versioned.read_committed(spark, out, SCHEMAS[name])
    added = merge.new_rows(current, batch, key, columns).select(*columns)
    versioned.commit_part(spark, out, added)
    rejected = landing.rejected_raw_lines(raw).where(F.col("source") == name)
    known = versioned.read_committed(spark, f"{out}/_rejected", rejected.schema)
    if known is not None:
        rejected = rejected.join(known, ["line_id", "line"], "left_anti").select(known.columns)
    versioned.commit_part(spark, f"{out}/_rejected", rejected)


def parser() -> argparse.ArgumentParser:
    """Command-line arguments of the jobs."""
    p = argparse.ArgumentParser(prog="friendlens.jobs", description=__doc__.splitlines()[0])
    p.add_argument("job")
    p.add_argument("--out", required=True, help="output folder; must not exist for reports")
    p.add_argument("--tables", help="folder of <table>.parquet inputs")
    p.add_argument("--profiles-text")
    p.add_argument("--associates-text")
    p.add_argument("--access-logs-text")
    p.add_argument("--on-malformed", choices=["fail", "drop"], default="fail")
    p.add_argument("--nationality", default="Brazil")
    p.add_argument("--k", type=int, default=10)
    p.add_argument("--days", type=int, default=90)
    p.add_argument("--max-files-per-trigger", type=int,
                   help="streaming jobs: files per micro-batch, to bound a backlog")
    p.add_argument("--lateness", help="hourly_page_visits: write an hour once the newest visit "
                                      "is this far past it, for example '11 days'")
    p.add_argument("--master")
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one job; 0 on success, 1 on any failure."""
    args = parser().parse_args(argv)
    spark = build_session(master=args.master, app_name=f"friendlens-{args.job}")
    try:
        run_job(spark, args)
    except SystemExit:
        raise
    except Exception as exc:
        print(f"friendlens job {args.job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

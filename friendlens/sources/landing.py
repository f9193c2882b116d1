"""Parsing of the comma-separated landing lines into typed rows.

Lines are split on every comma: quotes are ordinary characters, nothing is
trimmed, empty fields stay '' and fields past the layout are ignored.  A line
that fails its file's checks is not dropped silently: it goes to the
quarantine with the first failing check as its reason.  One pass over the
lines classifies every source, so accepted rows and rejected lines always
add up to the input.

A job that needs only some fields names them in ``required``: then a line is
rejected only if one of those is missing or malformed, and the other fields
are null where they can't be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendlens.functions.columns import field, parse_age, parse_plain_id, strip_carriage_return

# Field layouts of the three landing files, in order.
PROFILE_FIELDS = ["page_id", "name", "nationality", "country", "hobby"]
ASSOCIATE_FIELDS = ["edge_id", "person_a", "person_b"]
ACCESS_LOG_FIELDS = ["access_id", "accessor", "accessed", "access_type", "age_minutes"]

LAYOUTS = {"profiles": PROFILE_FIELDS, "associates": ASSOCIATE_FIELDS,
           "access_logs": ACCESS_LOG_FIELDS}
TEXT_FIELDS = {"name", "nationality", "country", "hobby", "access_type"}

# Reasons a line is quarantined, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_AGE = "bad_age"


def _fields(lines: DataFrame) -> DataFrame:
    text = strip_carriage_return(F.col("line"))
    return (lines.select("line_id", "source", "line", text.alias("_text"))
            .where(F.col("_text") != F.lit(""))
            .withColumn("_f", F.split("_text", ",", -1))
            .withColumn("_n", F.size("_f")))


def _ids_ok(*positions: int) -> Column:
    checks = [parse_plain_id(field(F.col("_f"), i)).isNotNull() for i in positions]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return ok


def _reason() -> Column:
    n, src = F.col("_n"), F.col("source")
    age_field = field(F.col("_f"), 4)
    profile = (F.when(n < 5, TOO_FEW_FIELDS)
               .when(~_ids_ok(0), BAD_ID))
    friendship = (F.when(n < 3, TOO_FEW_FIELDS)
                  .when(~_ids_ok(0, 1, 2), BAD_ID))
    visit = (F.when(n < 3, TOO_FEW_FIELDS)
             .when(~_ids_ok(0, 1, 2), BAD_ID)
             .when((n >= 5) & parse_age(age_field).isNull(), BAD_AGE))
    return (F.when(src == "profiles", profile)
            .when(src == "associates", friendship)
            .when(src == "access_logs", visit))


def _reason_among(source: str, required: list[str]) -> Column:
    """The first failing check of the required fields of a line alone."""
    places = {c: LAYOUTS[source].index(c) for c in required}
    ids = [i for c, i in places.items() if c not in TEXT_FIELDS and c != "age_minutes"]
    reason = F.when(F.col("_n") <= max(places.values()), TOO_FEW_FIELDS)
    if ids:
        reason = reason.when(~_ids_ok(*ids), BAD_ID)
    if "age_minutes" in places:
        age = parse_age(field(F.col("_f"), places["age_minutes"]))
        reason = reason.when(age.isNull(), BAD_AGE)
    return reason


def classify_lines(raw_lines: DataFrame) -> DataFrame:
    """Non-empty lines with their split fields and a quarantine reason (null if accepted)."""
    return _fields(raw_lines).withColumn("reason", _reason())


def _classified(raw_lines: DataFrame, source: str, required: list[str] | None) -> DataFrame:
    lines = raw_lines.where(F.col("source") == F.lit(source))
    if required is None:
        return classify_lines(lines)
    return _fields(lines).withColumn("reason", _reason_among(source, required))


def _accepted(raw_lines: DataFrame, source: str, required: list[str] | None) -> DataFrame:
    return _classified(raw_lines, source, required).where(F.col("reason").isNull())


def rejected_lines(raw_lines: DataFrame, source: str,
                   required: list[str] | None = None) -> DataFrame:
    """Lines of one source that a job needing ``required`` can't use, with the reason."""
    return (_classified(raw_lines, source, required).where(F.col("reason").isNotNull())
            .select("line_id", "source", "reason", "line"))


def parse_profile_lines(raw_lines: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Accepted profile lines as (line_id, page_id, name, nationality, country, hobby)."""
    f = F.col("_f")
    return _accepted(raw_lines, "profiles", required).select(
        "line_id", parse_plain_id(field(f, 0)).alias("page_id"),
        *[field(f, i).alias(c) for i, c in enumerate(PROFILE_FIELDS) if i > 0])


def parse_associate_lines(raw_lines: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Accepted friendship lines as (line_id, edge_id, person_a, person_b)."""
    f = F.col("_f")
    return _accepted(raw_lines, "associates", required).select(
        "line_id", *[parse_plain_id(field(f, i)).alias(c)
                     for i, c in enumerate(ASSOCIATE_FIELDS)])


def parse_access_log_lines(raw_lines: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Accepted log lines as (line_id, access_id, accessor, accessed, access_type,
    age_minutes); a line with 3 or 4 fields has no age, with 3 no type either."""
    f = F.col("_f")
    return _accepted(raw_lines, "access_logs", required).select(
        "line_id",
        *[parse_plain_id(field(f, i)).alias(c) for i, c in enumerate(ACCESS_LOG_FIELDS[:3])],
        field(f, 3).alias("access_type"),
        parse_age(field(f, 4)).alias("age_minutes"))


def rejected_raw_lines(raw_lines: DataFrame) -> DataFrame:
    """Quarantined lines of every source with the first failing check."""
    return (classify_lines(raw_lines).where(F.col("reason").isNotNull())
            .select("line_id", "source", "reason", "line"))


# --- headerless comma-separated files --------------------------------------------

def _text_lines(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Lines of text files as raw lines of one source.

    The line id is the position of the line: the file and its byte offset
    ordering are kept through ``monotonically_increasing_id`` within the scan.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.lit(source).alias("source"), F.col("value").alias("line")))


def _checked(parsed: DataFrame, rejected: DataFrame, on_malformed: str,
             rejected_path: str | None) -> DataFrame:
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    if on_malformed == "fail":
        bad = rejected.select("line", "reason").limit(1).collect()
        if bad:
            raise ValueError(f"malformed line ({bad[0]['reason']}): {bad[0]['line']!r}")
    elif rejected_path:
        rejected.write.mode("errorifexists").parquet(rejected_path)
    return parsed.drop("line_id")


def read_profiles(spark: SparkSession, path: str, on_malformed: str = "fail",
                  required: list[str] | None = None,
                  rejected_path: str | None = None) -> DataFrame:
    """Headerless profile lines ``page_id,name,nationality,country,hobby``.

    Lines that fail the checks of the ``required`` fields (by default all) stop
    the job, or are left out and saved with their reason at ``rejected_path``.
    """
    lines = _text_lines(spark, path, "profiles")
    return _checked(parse_profile_lines(lines, required),
                    rejected_lines(lines, "profiles", required), on_malformed, rejected_path)


def read_associates(spark: SparkSession, path: str, on_malformed: str = "fail",
                    required: list[str] | None = None,
                    rejected_path: str | None = None) -> DataFrame:
    """Headerless friendship lines ``edge_id,person_a,person_b``, checked like profiles."""
    lines = _text_lines(spark, path, "associates")
    return _checked(parse_associate_lines(lines, required),
                    rejected_lines(lines, "associates", required), on_malformed, rejected_path)


def read_access_logs(spark: SparkSession, path: str, on_malformed: str = "fail",
                     required: list[str] | None = None,
                     rejected_path: str | None = None) -> DataFrame:
    """Headerless log lines ``access_id,accessor,accessed,access_type,age_minutes``,
    checked like profiles."""
    lines = _text_lines(spark, path, "access_logs")
    return _checked(parse_access_log_lines(lines, required),
                    rejected_lines(lines, "access_logs", required), on_malformed, rejected_path)


# Reference SQL (DuckDB) for the parsers: lists are 1-based there.
LANDING_FIELDS_SQL = """
SELECT line_id, source, line, f, len(f) AS n FROM (
  SELECT line_id, source, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS f,
         regexp_replace(line, '\\r$', '') AS t
  FROM raw_lines) s
WHERE t <> ''
"""

PLAIN_ID_SQL = "(regexp_full_match({x}, '0|[1-9][0-9]*') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"
AGE_OK_SQL = ("(regexp_full_match({x}, '[+-]?[0-9]+') "
              "AND TRY_CAST({x} AS BIGINT) BETWEEN -2147483648 AND 2147483647)")


def _id_ok_sql(i: int) -> str:
    return PLAIN_ID_SQL.format(x=f"f[{i}]")


CLASSIFIED_LINES_SQL = f"""
SELECT *, CASE
  WHEN source = 'profiles' THEN
    CASE WHEN n < 5 THEN 'too_few_fields' WHEN NOT {_id_ok_sql(1)} THEN 'bad_id' END
  WHEN source = 'associates' THEN
    CASE WHEN n < 3 THEN 'too_few_fields'
         WHEN NOT ({_id_ok_sql(1)} AND {_id_ok_sql(2)} AND {_id_ok_sql(3)}) THEN 'bad_id' END
  WHEN source = 'access_logs' THEN
    CASE WHEN n < 3 THEN 'too_few_fields'
         WHEN NOT ({_id_ok_sql(1)} AND {_id_ok_sql(2)} AND {_id_ok_sql(3)}) THEN 'bad_id'
         WHEN n >= 5 AND NOT COALESCE({AGE_OK_SQL.format(x='f[5]')}, false) THEN 'bad_age' END
  END AS reason
FROM ({LANDING_FIELDS_SQL}) s
"""

PARSE_PROFILE_LINES_SQL = f"""
SELECT line_id, CAST(f[1] AS BIGINT) AS page_id, f[2] AS name, f[3] AS nationality,
       f[4] AS country, f[5] AS hobby
FROM ({CLASSIFIED_LINES_SQL}) c WHERE source = 'profiles' AND reason IS NULL
"""

PARSE_ASSOCIATE_LINES_SQL = f"""
SELECT line_id, CAST(f[1] AS BIGINT) AS edge_id, CAST(f[2] AS BIGINT) AS person_a,
       CAST(f[3] AS BIGINT) AS person_b
FROM ({CLASSIFIED_LINES_SQL}) c WHERE source = 'associates' AND reason IS NULL
"""

PARSE_ACCESS_LOG_LINES_SQL = f"""
SELECT line_id, CAST(f[1] AS BIGINT) AS access_id, CAST(f[2] AS BIGINT) AS accessor,
       CAST(f[3] AS BIGINT) AS accessed, CASE WHEN n >= 4 THEN f[4] END AS access_type,
       CASE WHEN n >= 5 THEN CAST(f[5] AS BIGINT) END AS age_minutes
FROM ({CLASSIFIED_LINES_SQL}) c WHERE source = 'access_logs' AND reason IS NULL
"""

REJECTED_RAW_LINES_SQL = f"""
SELECT line_id, source, reason, line FROM ({CLASSIFIED_LINES_SQL}) c WHERE reason IS NOT NULL
"""

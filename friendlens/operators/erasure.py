"""Erasing people from every table once their profile is deleted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendlens.operators.profiles import LATEST_CHANGES_SQL, latest_changes
from friendlens.sources.store import TableStore
from friendlens.sources.tables import SCHEMAS, table_path

# The columns of each table that name a person.
PERSON_COLUMNS = {"profiles": ["page_id"], "associates": ["person_a", "person_b"],
                  "access_logs": ["accessor", "accessed"], "profile_changes": ["page_id"]}
ERASED_SCHEMA = "table_name string, row_id bigint, rows_erased bigint"


def deleted_people(profile_changes: DataFrame) -> DataFrame:
    """The ids whose deciding change is a delete."""
    return latest_changes(profile_changes).where(F.col("op") == "delete").select("page_id")


def _marked(name: str, table: DataFrame, people: DataFrame) -> DataFrame:
    """``table`` with ``_erase``: whether a row is about one of the ``people``.

    The deletes of the edit feed stay, so that an id remains known as deleted.
    """
    for i, column in enumerate(PERSON_COLUMNS[name]):
        known = people.select(F.col("page_id").alias(column), F.lit(True).alias(f"_erase_{i}"))
        table = table.join(known, column, "left")
    marks = [f"_erase_{i}" for i in range(len(PERSON_COLUMNS[name]))]
    erase = F.coalesce(*marks, F.lit(False))
    if name == "profile_changes":
        erase &= ~F.col("op").eqNullSafe("delete")
    return table.withColumn("_erase", erase).drop(*marks)


def erase_deleted_profiles(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Erase all deleted people from the four tables; returns the rows erased by this run.

    The first run takes the tables from ``base_dir`` and writes them to the store at
    ``root``; later runs work on what is there.  The tables without the erased rows and the
    list of those rows become visible with one commit.  A run that fails leaves the last
    commit as it was, and the next one does the whole erasure.  A run
    that finds nothing to erase writes nothing.

    The result has table_name, row_id (the row's first column) and rows_erased (copies
    included).  Files of earlier commits still hold the erased rows: remove what
    ``TableStore.unused_parts`` lists, and the input tables.
    """
    store = TableStore(spark, root)
    first = not store.parts("profiles")
    tables = {name: store.read_parts(store.parts(name) or [table_path(base_dir, name)], SCHEMAS[name])
              for name in PERSON_COLUMNS}
    # Written out, so that Spark can split a much visited page among tasks in the joins.
    people = deleted_people(tables["profile_changes"]).checkpoint()
    marked = {name: _marked(name, table, people) for name, table in tables.items()}
    erased = reduce(DataFrame.unionByName, (
        rows.where("_erase").groupBy(F.col(rows_id).alias("row_id"))
        .agg(F.count(F.lit(1)).alias("rows_erased"))
        .select(F.lit(name).alias("table_name"), "row_id", "rows_erased")
        for name, rows in marked.items() for rows_id in [SCHEMAS[name].names[0]]))
    listed = store.stage("erased_rows", erased)
    found = store.read_parts([listed], ERASED_SCHEMA)
    if first or not found.isEmpty():
        parts = {name: [store.stage(name, rows.where("not _erase").select(SCHEMAS[name].names))]
                 for name, rows in marked.items()}
        store.commit(parts | {"erased_rows": [*store.parts("erased_rows"), listed]})
    return found


def _erased_sql(name: str, condition: str) -> str:
    return f"""SELECT '{name}' AS table_name, {SCHEMAS[name].names[0]} AS row_id, COUNT(*) AS rows_erased
FROM {name} WHERE {condition} GROUP BY 2"""


ERASE_DELETED_PROFILES_SQL = f"""
WITH gone AS (SELECT page_id FROM ({LATEST_CHANGES_SQL}) c WHERE op = 'delete')
""" + "\nUNION ALL\n".join([
    _erased_sql("profiles", "page_id IN (FROM gone)"),
    _erased_sql("associates", "person_a IN (FROM gone) OR person_b IN (FROM gone)"),
    _erased_sql("access_logs", "accessor IN (FROM gone) OR accessed IN (FROM gone)"),
    _erased_sql("profile_changes", "page_id IN (FROM gone) AND op <> 'delete'")])

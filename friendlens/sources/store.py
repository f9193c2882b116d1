"""Several tables in one folder that change together.

Every change writes its rows to new folders and then one small file that lists
the folders of each table.  Readers follow the newest list, so they see all tables
before a change or all after it.  A run that fails before its list is there
leaves folders that nobody reads, and simply runs again.

    <root>/<table>/<random name>/    Parquet files of one part
    <root>/commits/<number>          JSON: the parts of each table, and each job's progress
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    """The tables below ``root``, as of the newest commit.

    One writer at a time: a commit fails if another has come in between.  Parts that
    this object wrote are removed once two commits have done without them; files of
    earlier runs and input files are never touched, and ``unused_parts`` lists what is
    left of the former, for whoever looks after the folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._own: set[str] = set()
        numbers = self._numbers()
        self.version = max(numbers, default=-1)
        self._state = self._read(self.version) if numbers else {"tables": {}, "progress": {}}

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _children(self, folder: str) -> list[str]:
        files, path = self._files(), self._path(folder)
        return ([s.getPath().getName() for s in files.listStatus(path)]
                if files.exists(path) else [])

    def _numbers(self) -> list[int]:
        return [int(n) for n in self._children(f"{self.root}/commits") if n.isdigit()]

    def _read(self, version: int) -> dict:
        stream = self._files().open(self._path(f"{self.root}/commits/{version}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils
                              .toString(stream, "UTF-8"))
        finally:
            stream.close()

    def parts(self, table: str) -> list[str]:
        """The folders or files that make up a table; none for an unknown one."""
        return list(self._state["tables"].get(table, []))

    def progress(self, job: str, default: int = -1) -> int:
        """The number that the job's last commit recorded."""
        return self._state["progress"].get(job, default)

    def read(self, table: str, schema=None) -> DataFrame | None:
        """The committed rows of a table, or None for an unknown one."""
        return self.read_parts(self.parts(table), schema)

    def read_parts(self, parts: list[str], schema=None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*parts) if parts else None

    def stage(self, table: str, rows: DataFrame) -> str:
        """Write rows as a part that no reader sees until a commit lists it."""
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        self._own.add(path)
        rows.write.parquet(path)
        return path

    def commit(self, tables: dict[str, Iterable[str]], progress: dict[str, int] | None = None) -> None:
        """Give the named tables these parts, all at once; other tables stay as they are."""
        state = {"tables": self._state["tables"] | {t: list(p) for t, p in tables.items()},
                 "progress": self._state["progress"] | (progress or {})}
        files, final = self._files(), self._path(f"{self.root}/commits/{self.version + 1}")
        written = self._path(f"{self.root}/commits/.{uuid.uuid4().hex}")
        stream = files.create(written, False)
        stream.write(bytearray(json.dumps(state), "utf-8"))
        stream.close()
        if files.exists(final) or not files.rename(written, final):
            raise RuntimeError(f"commit {self.version + 1} of {self.root} was made by someone else")
        needed = self._listed() | {p for parts in state["tables"].values() for p in parts}
        self._state, self.version = state, self.version + 1
        for path in self._own - needed:
            files.delete(self._path(path), True)
        self._own &= needed

    def _listed(self) -> set[str]:
        return {p for parts in self._state["tables"].values() for p in parts}

    def unused_parts(self) -> list[str]:
        """Parts in the folder that the newest commit doesn't list."""
        listed = self._listed()
        tables = {*self._state["tables"], *self._children(self.root)} - {"commits"}
        return sorted(path for t in tables for n in self._children(f"{self.root}/{t}")
                      if (path := f"{self.root}/{t}/{n}") not in listed and not n.startswith("."))


class KeyedTable:
    """A table of a store with one row per key, changed by batches of rows.

    A batch is written as a part of its own.  With ``added`` the values of a key are
    summed over the parts, but for those named in ``greatest``, of which the greatest stays;
    otherwise the newest part decides, and a row whose ``deleted`` is true removes its key.  ``COMPACT_PARTS`` parts are merged into one
    that holds the current rows only.
    """

    COMPACT_PARTS = 16

    def __init__(self, store: TableStore, name: str, keys: list[str], added: bool = False,
                 greatest: Iterable[str] = ()):
        self.store, self.name, self.keys, self.added = store, name, keys, added
        self.greatest = set(greatest)

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first batch."""
        return self.merged(self.store.parts(self.name))

    def merged(self, parts: list[str], only: DataFrame | None = None) -> DataFrame | None:
        """The rows that these parts make up; with ``only``, those of its keys."""
        rows = self.store.read_parts(parts)
        if rows is None:
            return None
        if only is not None:
            rows = rows.join(only, self.keys, "left_semi")
        values = [c for c in rows.columns if c not in (*self.keys, "part_version", "deleted")]
        if self.added:
            return self.summed(rows, values)
        newest = F.max_by(F.struct("deleted", *values), "part_version").alias("_row")
        return (rows.groupBy(*self.keys).agg(newest).where("not _row.deleted")
                .select(*self.keys, *(F.col(f"_row.{v}").alias(v) for v in values)))

    def summed(self, rows: DataFrame, values: list[str]) -> DataFrame:
        """One row per key of an ``added`` table."""
        return rows.groupBy(*self.keys).agg(
            *((F.max if v in self.greatest else F.sum)(v).alias(v) for v in values))

    def changed(self, rows: DataFrame) -> dict[str, list[str]]:
        """Stage a batch, with a row per key at most; returns what to commit."""
        parts = [*self.store.parts(self.name), self.store.stage(self.name, self._part(rows))]
        return {self.name: parts} if len(parts) < self.COMPACT_PARTS else self.replaced(
            self.merged(parts))

    def replaced(self, rows: DataFrame) -> dict[str, list[str]]:
        """Stage the rows that the whole table shall have; returns what to commit."""
        return {self.name: [self.store.stage(self.name, self._part(rows))]}

    def _part(self, rows: DataFrame) -> DataFrame:
        if self.added:
            return rows
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", F.lit(False))
        return rows.withColumn("part_version", F.lit(self.store.version + 1).cast("long"))

    def compact(self) -> None:
        """Leave one part with the current rows only."""
        if len(self.store.parts(self.name)) > 1:
            self.store.commit(self.replaced(self.read()))

"""Exact copies of texts, with very frequent texts settled without a shuffle.

A text that fills a large share of the table would send all its rows to one
task.  So each task first counts the digests of its rows in Misra-Gries
summaries of fixed size.  The few digests that could be frequent are
counted exactly, and the row that stays of each is broadcast and put beside its
copies where they lie.  Only the rows of the remaining digests are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendlens.session import ship_package, stored

# Counters of a summary.  It bounds the digests that are broadcast as well.
COUNTERS = 1000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _LOWER)))


class FrequentValues:
    """A Misra-Gries summary: counts that fall short by at most total / (counters + 1)."""

    def __init__(self, counters: int = COUNTERS):
        self.counters, self.total, self.counts = counters, 0, Counter()

    def add(self, counts: dict[bytes, int]) -> None:
        self.counts.update(counts)
        self.total += sum(counts.values())
        if len(self.counts) > self.counters:
            less = sorted(self.counts.values(), reverse=True)[self.counters]
            self.counts = Counter({v: n - less for v, n in self.counts.items() if n > less})

    def frequent(self) -> dict[bytes, int]:
        """The values whose count is above total / (counters + 1)."""
        return {v: n for v, n in self.counts.items() if n * (self.counters + 1) > self.total}


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them each with over 3 / ``counters`` of the rows.

    A task's summary misses at most 1 / (counters + 1) of its rows for a digest,
    and as many again where it leaves the digest out.  The digests
    returned hold more than 1 / (counters + 1) of all rows each.
    """
    ship_package(digests.sparkSession)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = FrequentValues(counters)
        for batch in batches:
            found.add({r["values"]: r["counts"]
                       for r in batch.column(0).value_counts().to_pylist()})
        rows = found.frequent()
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows.keys(), pa.binary()), pa.array(rows.values(), pa.int64())],
            ["digest", "seen"])

    total = digests.count()
    return (digests.select("digest").mapInArrow(summary, "digest binary, seen long")
            .groupBy("digest").agg(F.sum("seen").alias("seen"))
            .where(F.col("seen") * (counters + 1) > total).select("digest"))


def exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Groups of texts that are equal but for the case of A-Z.

    Returns for every row of ``docs`` (doc_id, text): doc_id, keep_id (the
    largest doc_id of its group, which stays), group_size, kept and text_sha256 (of
    the text in lower case).  A null text equals an empty one.  A row without
    doc_id is kept only if no row of its group has one; rows that repeat a
    doc_id count each, and share their fate.  Further columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = stored(docs.select("doc_id", F.unhex(F.sha2(ascii_lower(text), 256))
                                 .alias("digest")), "digests")
    frequent = stored(frequent_digests(digests, counters), "frequent-digests")
    size, largest = F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id")
    # Both broadcasts hold at most `counters` rows of a digest and two numbers.
    winners = stored(digests.join(F.broadcast(frequent), "digest").groupBy("digest")
                     .agg(largest, size), "frequent-texts")
    settled = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = (digests.join(F.broadcast(winners), "digest", "left_anti")
              .withColumns({"keep_id": F.max("doc_id").over(group),
                            "group_size": F.count(F.lit(1)).over(group)}))
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))

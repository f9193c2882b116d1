"""Mixing the sources of a corpus to target weights by systematic sampling.

Every source gets a number of words to contribute.  Its documents are put in
order of size, each expects the same number of copies, and the expected copies
are summed along the order.  With one random offset added to that sum, a
document is emitted once for every whole number that the sum passes at it.
Ordered by size, any stretch of documents is sampled evenly, so the words
taken differ from the target by little more than one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendlens.operators.common import sequence_within_key

SPACE = r"[\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most_copies: float = 2.0) -> DataFrame:
    """Words that each source shall contribute, from rows of (source, size).

    Sources in code point order, null last, take the weights in turn.  All
    together contribute ``share`` times the words there are.  A source gives at
    most ``most_copies`` times its own words; what is over goes to the others
    by weight.  With sources sorted by their limit per weight, those up to some
    point give their limit, and the rest share what is left: the window sums
    try every such point.  There is one row per source here.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    table = per_source.withColumn("_w", F.element_at(F.lit([float(w) for w in weights]), turn))
    table = table.withColumn("_cap", F.col("source_size") * F.lit(float(most_copies)))
    by_limit = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    goal = F.sum("source_size").over(everything) * F.lit(float(min(share, most_copies)))
    # Words per weight if this source and all later ones stay below their limit.
    level = (goal - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(after)
    table = table.withColumn("_level", level)
    free = F.min(F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.struct(
        (F.col("_cap") / F.col("_w")).alias("at"), "_level"))).over(everything)
    return table.select("source", "source_size", F.least(
        "_cap", F.coalesce(free["_level"] * F.col("_w"), F.col("_cap"))).alias("target"))


def mixed_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                 most_copies: float = 2.0, seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    Returns doc_id, source, size (words), source_size, target and copies, a row
    per input row.  A null text has size 0; null is a source of its own.  The
    same table and seed give the same mix.
    """
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")
    sizes = docs.select("doc_id", "source", F.size(words).cast("long").alias("size"))
    # A key that is never null, so that the null source joins like any other.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key")
    placed = sequence_within_key(sizes.select("*", key), "_key", ["size", "doc_id"], [], "_place")
    placed = placed.checkpoint()
    targets = source_targets(placed, weights, share, most_copies).select(
        key, "source_size", "target").checkpoint()
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return placed.join(targets, "_key").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.floor(F.col("_place") * each + offset) - F.floor((F.col("_place") - 1) * each + offset))
        .cast("int").alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  most_copies: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, perhaps never.

    Rows that share a doc_id are taken equally often.
    """
    copies = (mixed_copies(docs, weights, share, most_copies, seed)
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
              .where("_copies > 0")
              .select("_id", F.explode(F.sequence(F.lit(1), "_copies"))))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
            .select(*(docs[c] for c in docs.columns)))

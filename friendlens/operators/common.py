"""DataFrame building blocks shared by several queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendlens.session import work_dir


def counts_with_distinct(df: DataFrame, keys: Sequence[str], distinct_col: str,
                         total_name: str, distinct_name: str) -> DataFrame:
    """Rows and exact distinct values of ``distinct_col`` per group.

    Two aggregation levels: first on ``keys + distinct_col`` (the shuffle is
    keyed by both, so a group holding a large share of all rows is still spread
    over many tasks), then on ``keys`` alone, where the partial aggregate has
    already collapsed each task's rows to one per group.  This keeps an exact
    distinct count scalable even when a key is very hot or when there are only
    a handful of groups (days, weeks, access types).
    """
    per_value = df.groupBy(*keys, distinct_col).agg(F.count(F.lit(1)).alias("_rows"))
    return per_value.groupBy(*keys).agg(
        F.sum("_rows").alias(total_name),
        F.count(distinct_col).alias(distinct_name),
    )


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in the given order (a ``TakeOrderedAndProject``).

    Each task keeps only its own ``k`` best rows before the single final merge,
    so the work on the driver side is bounded by ``k`` times the task count.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, *order: Column,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= k))


# A key is hot if it has more than one in so many rows, so there are never more hot keys.
HOT_SHARE = 1000


def spread_join(facts: DataFrame, lookup: DataFrame, key: str, spread_by: str,
                how: str = "inner", pieces: int = 32,
                counted: DataFrame | None = None) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``key``, with every hot key dealt over many tasks.

    Spark splits a large key by itself only where both sides are shuffled just before the join,
    not where ``lookup`` is an aggregate by the same key.  So the rows of a hot key are
    dealt out by the hash of ``spread_by``, and its lookup rows are repeated for each piece.
    All other keys take part as they are.  ``how`` may be 'inner' or 'left'.  The hot keys are
    those of ``counted``, by default ``facts``; give a cheaper table with about the same keys
    where ``facts`` is itself a join.
    """
    counted = facts if counted is None else counted
    total = counted.agg(F.count(F.lit(1))).scalar()
    hot = (counted.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
           .where(F.col("_rows") * HOT_SHARE > total).select(key, F.lit(True).alias("_hot")))
    marked = F.broadcast(hot)  # at most HOT_SHARE rows
    piece = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(pieces)).cast("int"))
    dealt = (facts.join(marked, key, "left")
             .withColumn("_piece", F.coalesce(piece, F.lit(0))).drop("_hot"))
    every = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(pieces - 1)))
    repeated = (lookup.join(marked, key, "left")
                .withColumn("_piece", F.explode(F.coalesce(every, F.array(F.lit(0))))).drop("_hot"))
    return dealt.join(repeated, [key, "_piece"], how).drop("_piece")


def with_default(col: str | Column, value) -> Column:
    """A column with nulls (such as outer-join misses) replaced by ``value``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(value))


def sequence_within_key(df: DataFrame, key: str, order: Sequence[str],
                        lead_cols: Sequence[str], seq_name: str = "_seq",
                        num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n within each key in ``order`` and add each row's
    successor values (``_next_<col>``), without sending a key to one task.

    The rows are range-partitioned on (key, order) -- a key holding many rows
    spans several partitions -- and checkpointed so partitions stay fixed.
    Rows are numbered within each (partition, key) piece; a table with one row
    per piece, holding its size and first row, gives every piece the offset of
    the pieces before it and the first row of the piece after it.  Windows over
    that table see at most one row per partition for a key.  Without
    ``num_partitions`` the range partition count is left to the session
    (and to adaptive coalescing).
    """
    work_dir(df.sparkSession)
    if num_partitions:
        ordered = df.repartitionByRange(num_partitions, key, *order).checkpoint()
    else:
        ordered = df.repartitionByRange(key, *order).checkpoint()
    tagged = ordered.withColumn("_pid", F.spark_partition_id())
    local_w = Window.partitionBy("_pid", key).orderBy(*order)
    local = tagged.withColumn("_local", F.row_number().over(local_w))
    for c in lead_cols:
        local = local.withColumn(f"_lead_{c}", F.lead(c).over(local_w))
    first = F.min(F.struct(*order, *[F.col(c).alias(f"_f_{c}") for c in lead_cols]))
    pieces = tagged.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n"), first.alias("_first"))
    piece_w = Window.partitionBy(key).orderBy("_pid")
    before = piece_w.rowsBetween(Window.unboundedPreceding, -1)
    pieces = (pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .withColumn("_next_first", F.lead("_first").over(piece_w)))
    joined = local.join(pieces.select("_pid", key, "_offset", "_next_first", "_n"),
                        ["_pid", key])
    out = joined.withColumn(seq_name, (F.col("_offset") + F.col("_local")).cast("bigint"))
    last_in_piece = F.col("_local") == F.col("_n")
    for c in lead_cols:
        out = out.withColumn(f"_next_{c}", F.when(last_in_piece, F.col(f"_next_first._f_{c}"))
                             .otherwise(F.col(f"_lead_{c}")))
    drop = ["_pid", "_local", "_offset", "_next_first", "_n"] + [f"_lead_{c}" for c in lead_cols]
    return out.drop(*drop)

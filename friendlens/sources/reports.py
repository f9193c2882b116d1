"""Text reports: one ``key<TAB>value`` line per result row.

The value holds the remaining fields joined by single spaces, with numbers
as decimal text.  Writing refuses a folder that already exists, so a report
is never mixed with an older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendlens.functions.columns import format_mean, report_line
from friendlens.session import work_dir


def report_lines(df: DataFrame, key: str, *values: str) -> DataFrame:
    """A one-column DataFrame ``line`` built from a result.

    Callers give the columns already defaulted (name '' and so on), because
    a null would otherwise drop out of the joined value.
    """
    return df.select(report_line(F.col(key), *[F.col(v) for v in values]).alias("line"))


def number_in_order(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number the rows 1..n in the given total order, without one big task.

    The rows are range-partitioned and sorted, then checkpointed so the
    partitioning stays fixed.  Each partition's row count goes into a table
    with one row per partition, whose running total gives every partition its
    offset; the offsets are broadcast (their size is the partition count) and
    added to each row's index within its partition.
    """
    work_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).checkpoint(eager=True)
    indexed = (sorted_rows
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row index within the partition in the lower 33 bits.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(running), F.lit(0))
                           .alias("_offset"))
    return (indexed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_part", "_mono", "_offset"))


def byte_order_lines(df: DataFrame, key: str, *values: str) -> DataFrame:
    """``position, line`` with positions in byte order of the key as text.

    Binary string comparison is byte order of UTF-8, so '100' sorts before '20'.
    """
    keyed = df.select(F.col(key).cast("string").alias("_key"),
                      report_line(F.col(key), *[F.col(v) for v in values]).alias("line"))
    return number_in_order(keyed, F.col("_key")).select("position", "line")


def summary_first_lines(summary: DataFrame, mean_col: str, rows: DataFrame, key: str,
                        *values: str) -> DataFrame:
    """``position, line``: the summary line ``average<TAB>mean`` at position 0,
    then every row at position 1."""
    head = summary.select(F.lit(0).cast("bigint").alias("position"),
                          F.concat(F.lit("average\t"), format_mean(F.col(mean_col)))
                          .alias("line"))
    body = rows.select(F.lit(1).cast("bigint").alias("position"),
                       report_line(F.col(key), *[F.col(v) for v in values]).alias("line"))
    return head.unionByName(body)


def write_lines(lines: DataFrame, path: str, *order: Column) -> None:
    """Write a ``line`` column as text files under a new folder ``path``.

    With an order, the rows are range-partitioned and sorted first, so the
    part files read in sequence hold the lines in that order.  The default
    save mode refuses an existing folder.
    """
    if order:
        lines = lines.orderBy(*order)
    lines.select("line").write.mode("errorifexists").text(path)


def write_report(df: DataFrame, path: str, key: str, *values: str,
                 byte_order: bool = False) -> None:
    """Write a result as ``key<TAB>values`` lines, in byte order of the key if asked."""
    keyed = df.select(F.col(key).cast("string").alias("_key"),
                      report_line(F.col(key), *[F.col(v) for v in values]).alias("line"))
    if byte_order:
        write_lines(keyed, path, F.col("_key"))
    else:
        write_lines(keyed, path)


def write_summary_report(lines: DataFrame, path: str) -> None:
    """Write ``position, line`` rows with the summary (position 0) first.

    The sort also orders the body lines by text, which spreads them evenly
    over the range partitions instead of one partition per position value.
    """
    write_lines(lines, path, F.col("position"), F.col("line"))

"""Binary files of a format of their own, written and read by Spark.

Going through Spark's own readers and writers, the files can lie in any store
that the cluster knows, and a lost task's half-written file is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary_files(contents: DataFrame, path: str, magic: bytes) -> None:
    """Write each row of the one binary column as one file below ``path``.

    Every file ends with ``magic``, which the rows leave out: the text writer
    puts it there as its end-of-line mark, byte for byte.
    """
    column = contents.columns[0]
    (contents.select(F.col(column).cast("string")).write
     .option("maxRecordsPerFile", 1)
     .option("encoding", "ISO-8859-1").option("lineSep", magic.decode("ISO-8859-1"))
     .text(path))


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """The files below ``path`` as (path, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .where(F.col("length") > 0).select("path", "content"))

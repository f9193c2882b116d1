"""Shared building blocks on inputs with one very hot key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from friendlens.operators import friendships
from friendlens.operators.common import (counts_with_distinct, sequence_within_key,
                                         spread_join)


def test_sequence_within_a_hot_key(spark):
    # Made-up rows: key 1 holds most rows so it spans several range partitions.
    rows = [(1, i, i % 7) for i in range(3000)]
    rows += [(k, i, i) for k in range(2, 40) for i in range(5)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint").repartition(8)
    got = (sequence_within_key(df, "k", ["t"], ["v"], num_partitions=8)
           .select("k", "t", "_seq", "_next_v"))
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.row_number().over(w).cast("bigint").alias("_seq"),
                     F.lead("v").over(w).alias("_next_v"))
    assert got.count() == want.count()
    assert got.subtract(want).isEmpty()
    pids = (df.repartitionByRange(8, "k", "t").where("k = 1")
            .select(F.spark_partition_id().alias("p")).distinct().count())
    assert pids > 1


def test_counts_with_distinct(spark):
    rows = [(1, i % 50) for i in range(5000)] + [(2, 1), (2, 1), (3, None)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {tuple(r) for r in counts_with_distinct(df, ["k"], "v", "n", "d").collect()}
    assert got == {(1, 5000, 50), (2, 2, 1), (3, 1, 0)}


def test_rows_of_a_popular_person_are_spread_over_tasks(spark, monkeypatch):
    # Made-up people: everyone is a friend of person 1, who never visited a page.
    monkeypatch.setattr(friendships, "EXPAND_CHUNK", 10)
    people = spark.createDataFrame([(1, "An", "x", "y", "z")],
                                   "page_id long, name string, nationality string, "
                                   "country string, hobby string")
    friends = spark.createDataFrame([(i, 1, i) for i in range(2, 402)],
                                    "edge_id long, person_a long, person_b long")
    visits = spark.createDataFrame([], "accessor long, accessed long")
    rows = (friendships.unvisited_friendships(people, friends, visits).where("page_id = 1")
            .groupBy(F.spark_partition_id()).count().collect())
    assert sum(r["count"] for r in rows) == 400
    assert len(rows) > 4


def test_a_hot_key_is_joined_in_several_tasks(spark):
    # Made-up rows: key 1 holds most rows, key 5000 isn't in the lookup, and one key is null.
    facts = spark.range(6000).select(
        F.when(F.col("id") < 4000, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    facts = facts.unionByName(spark.createDataFrame([(None, -1)], "k long, v long"))
    lookup = (facts.where("k is not null and k != 5000").groupBy("k")
              .agg(F.max("v").alias("most")))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for how in ("inner", "left"):
            joined = spread_join(facts, lookup, "k", "v", how)
            tasks = joined.where("k = 1").select(F.spark_partition_id()).distinct().count()
            assert tasks > 3
            plain = facts.join(lookup, "k", how)
            assert joined.count() == plain.count() and joined.subtract(plain).isEmpty()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

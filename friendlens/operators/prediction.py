"""Predicting a person's main hobby from what else is known about them.

The label is the first hobby (text before the first ';', trimmed and lower
cased).  People with page_id % 10 = 0 are held out: their labels are never
used for training, and they are predicted alongside the people without a
hobby, so the held-out accuracy measures the model honestly.

The model is a back-off of majority labels: the most common label among
training people of the same nationality (trimmed, lower case), else of the
same country of residence, else overall.  Hobbies are strongly tied to
where people come from, so this beats the overall majority label by a wide
margin.  Each level is a grouped count and a per-key maximum; nothing is
collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendlens.operators.profiles import unique_profiles

HOLD_OUT_MODULUS = 10


def _key(col: str) -> Column:
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def first_hobby(hobby: Column) -> Column:
    """The first hobby of a '; '-joined list, trimmed and lower-cased; null if blank."""
    first = F.lower(F.trim(F.substring_index(hobby, ";", 1)))
    return F.when(first != F.lit(""), first)


def _majority(train: DataFrame, key: str, name: str) -> DataFrame:
    """The most common label per key (ties to the greatest label text)."""
    counts = train.groupBy(key, "label").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.groupBy(key).agg(F.max(F.struct("_n", "label")).alias("_m"))
            .select(key, F.col("_m.label").alias(name)))


def hobby_prediction(profiles: DataFrame) -> DataFrame:
    """One row per person without a label and per held-out person."""
    people = (unique_profiles(profiles)
              .select("page_id", first_hobby(F.col("hobby")).alias("label"),
                      _key("nationality").alias("nat_key"), _key("country").alias("cty_key")))
    held = (F.col("page_id") % HOLD_OUT_MODULUS) == 0
    train = people.where(F.col("label").isNotNull() & ~held)
    targets = people.where(F.col("label").isNull() | held).select(
        "page_id", "nat_key", "cty_key", F.col("label").isNotNull().alias("held_out"))
    overall = (train.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.max(F.struct("_n", "label")).alias("_m"))
               .select(F.col("_m.label")).scalar())
    by_nat = _majority(train.where(F.col("nat_key").isNotNull()), "nat_key", "_by_nat")
    by_cty = _majority(train.where(F.col("cty_key").isNotNull()), "cty_key", "_by_cty")
    return (targets.join(by_nat, "nat_key", "left").join(by_cty, "cty_key", "left")
            .select("page_id", F.coalesce("_by_nat", "_by_cty", overall).alias("predicted_hobby"),
                    "held_out"))


def held_out_accuracy(profiles: DataFrame, predictions: DataFrame) -> DataFrame:
    """Accuracy on held-out people next to the share of the most common training label."""
    people = unique_profiles(profiles).select("page_id", first_hobby(F.col("hobby")).alias("label"))
    held = (F.col("page_id") % HOLD_OUT_MODULUS) == 0
    train = people.where(F.col("label").isNotNull() & ~held)
    top = (train.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.max(F.struct("_n", "label")).alias("_m")).select(F.col("_m.label")).scalar())
    scored = predictions.where("held_out").join(people, "page_id")
    return scored.agg(
        F.avg((F.col("predicted_hobby") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == top).cast("double")).alias("baseline"))

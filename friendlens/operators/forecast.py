"""Which accounts are going to fall silent, learned from those that did.

A visitor is described by their visits up to some instant: how long ago the last one
was, since when and how often they have come.  The model is a logistic regression on
these numbers.  It learns from how visitors looked ``horizon`` minutes before the
export and from what they did since, and is then applied to how they look at
the export.

Visitors whose page_id is a multiple of ten never take part in the learning.  They are
forecast as of the earlier instant as well, without any of their later
visits, so that the forecast can be held against what happened.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_MINUTES = 131_040  # inactive: no visit for more than 90 whole days
HOLD_OUT_MODULUS = 10
WINDOW_DAYS = (7, 30, 90, 180)
FEATURES = ["last", "first", "visits", "gap", *(f"days_{d}" for d in WINDOW_DAYS)]


def _looks(as_of: int) -> Column:
    """The struct of a visitor's numbers from the visits at least ``as_of`` minutes old.

    Null if there are none.  Ages below zero come from skewed clocks and count as zero.
    """
    age = F.greatest(F.col("age_minutes"), F.lit(0)) - as_of
    past = F.when(age >= 0, age)
    recent = [F.count_if(past < d * 1440).alias(f"days_{d}") for d in WINDOW_DAYS]
    last, first, visits = F.min(past), F.max(past), F.count(past)
    return F.when(visits > 0, F.struct(last.alias("last"), first.alias("first"),
                                       visits.alias("visits"),
                                       ((first - last) / visits).alias("gap"), *recent))


def visitor_looks(visits: DataFrame, horizon: int = HORIZON_MINUTES) -> DataFrame:
    """Per visitor with a visit of known age: numbers ``then`` and ``now``, and ``silent``.

    ``then`` is ``horizon`` minutes before the export, null for later visitors; ``silent`` says that
    no visit is younger than that.  One scan and one shuffle of partial counts.
    """
    return (visits.where(F.col("age_minutes").isNotNull())
            .groupBy(F.col("accessor").alias("page_id"))
            .agg(_looks(horizon).alias("then"), _looks(0).alias("now"),
                 (F.min("age_minutes") >= horizon).alias("silent")))


def _numbers(people: DataFrame, look: str) -> DataFrame:
    """The features of one instant, on a log scale, as a vector."""
    values = people.select(*people.columns, *(F.log1p(F.col(f"{look}.{f}")).alias(f"_{f}")
                                              for f in FEATURES))
    assembler = VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_features")
    return assembler.transform(values)


def inactivity_forecast(visits: DataFrame, horizon: int = HORIZON_MINUTES) -> DataFrame:
    """The risk, from 0 to 1, that a visitor makes no visit within ``horizon`` minutes.

    Returns page_id, backtest and risk.  Rows with ``backtest`` are the held-out visitors as of
    ``horizon`` minutes before the export, the others all visitors still active at the export.
    If nobody's outcome is known yet, or all are alike, there is nothing to learn: every
    risk is then the share of visitors that fell silent, or one half.
    """
    people = visitor_looks(visits, horizon).checkpoint()
    held_out = F.col("page_id") % HOLD_OUT_MODULUS == 0
    learned_from = people.where(~held_out & F.col("then").isNotNull())
    asked = (people.where(held_out & F.col("then").isNotNull())
             .select("page_id", F.lit(True).alias("backtest"), F.col("then").alias("look"))
             .unionByName(people.where(~F.col("silent"))
                          .select("page_id", F.lit(False).alias("backtest"),
                                  F.col("now").alias("look"))))
    known, silent = learned_from.agg(F.count(F.lit(1)), F.count_if("silent")).first()
    if silent in (0, known):
        return asked.select("page_id", "backtest",
                            F.lit(silent / known if known else 0.5).alias("risk"))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.001).fit(
        _numbers(learned_from, "then").withColumn("_label", F.col("silent").cast("double")))
    model.setProbabilityCol("_risk")
    return model.transform(_numbers(asked, "look")).select(
        "page_id", "backtest", vector_to_array("_risk")[1].alias("risk"))


def ranked_right(visits: DataFrame, forecast: DataFrame, horizon: int = HORIZON_MINUTES) -> DataFrame:
    """The share of (silent, not silent) pairs of backtest rows whose risks are in order.

    Equal risks count half.  Works on one row per distinct risk, so no pairs are made.
    """
    people = visitor_looks(visits, horizon).select("page_id", "silent")
    # Risks are rounded to a millionth, which bounds the rows that meet in the last window.
    counts = (forecast.where("backtest").join(people, "page_id")
              .groupBy(F.round("risk", 6).alias("risk"))
              .agg(F.count_if("silent").alias("silent"), F.count_if(~F.col("silent")).alias("active")))
    below = F.expr("sum(active) over (order by risk) - active / 2")
    return (counts.withColumn("_below", below)
            .agg((F.sum(F.col("silent") * F.col("_below"))
                  / (F.sum("silent") * F.sum("active"))).alias("share")))

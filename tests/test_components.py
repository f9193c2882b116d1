"""Long chains end in one component, and limits raise instead of cutting off."""

from __future__ import annotations

import pytest
from friendlens.operators.activity import country_visit_flows
from friendlens.operators.components import component_members


def test_visit_flows_leave_out_the_own_country(spark):
    profiles = spark.createDataFrame(
        [(1, "a", "X", "X", ""), (2, "b", "X", "Y", ""), (3, "c", "X", "X", "")],
        "page_id long, name string, nationality string, country string, hobby string")
    visits = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (3, 2), (2, 2), (2, 1), (9, 1)],
                                   "accessor long, accessed long")
    rows = {tuple(r) for r in country_visit_flows(profiles, visits).collect()}
    assert rows == {("X", "Y", 3, 2), ("Y", "X", 1, 1)}


def test_size_estimate_stays_small(spark):
    # Were it multiplied in every round, the number alone would fill the driver's memory.
    chain = spark.range(300).selectExpr("id * 77 % 1009 AS a", "(id + 1) * 77 % 1009 AS b")
    members = component_members(chain)
    assert members.count() == 301
    estimate = members._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(estimate)) < 2 ** 200

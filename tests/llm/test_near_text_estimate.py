"""A long chain of similar texts is one group, and Spark's size estimates stay small."""

from __future__ import annotations

from friendlens.llm.near_text import near_duplicates


def test_chain_of_similar_texts(spark):
    # Made-up texts: each shares most of its words with the next, and none with the far end.
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(4 * i, 4 * i + 44)))
                                  for i in range(30)], "doc_id long, text string")
    groups = near_duplicates(docs)
    assert {r.component_id for r in groups.collect()} == {0}
    estimate = groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(estimate)) < 2 ** 1000

"""PageRank on made-up graphs, against plain power iteration."""

from __future__ import annotations

import random

import pytest
from friendlens.operators.rank_blocks import page_rank


def _expected(links: set[tuple[int, int]], ids: set[int]) -> dict[int, float]:
    out = {v: [b for a, b in links if a == v] for v in ids}
    rank = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(200):
        lost = sum(rank[v] for v in ids if not out[v])
        new = dict.fromkeys(ids, (0.15 + 0.85 * lost) / len(ids))
        for v, linked in out.items():
            for w in linked:
                new[w] += 0.85 * rank[v] / len(linked)
        rank = new
    return rank


def _assert_ranks(result, expected):
    got = {r.page_id: r.rank for r in result.collect()}
    assert got == pytest.approx(expected, rel=2e-5)
    assert sum(got.values()) == pytest.approx(1, abs=1e-6)


def test_many_cells_and_slices(spark):
    rng = random.Random(6)
    links = {(a, b) for a, b in ((rng.randrange(90), rng.randrange(120)) for _ in range(500)) if a != b}
    ids = {v for pair in links for v in pair} | {500}
    result = page_rank(spark.createDataFrame([(v,) for v in ids], "id long"),
                       spark.createDataFrame(list(links), "src long, dst long"),
                       tolerance=1e-6, max_rounds=100, cell_links=15, slice_people=7)
    _assert_ranks(result, _expected(links, ids))

"""Exact copies, phrases and ranked search against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from friendlens.llm import exact_copies, lexical_search, phrases

SCHEMA = "doc_id long, text string, lang string, digest string, n long, keep_id int"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["the", "The", "of", "Éa", "éa", "x-1", "a", "b", "New", "York", "İs", "\x1c", "10"]
    texts = ["".join(draw.choice(words) + draw.choice([" "] * 8 + [", ", ".", "\t", "\n", "  "])
                     for _ in range(draw.randrange(60))) for _ in range(150)]
    texts += [None, "", " ", ".", "same text"] * 3 + ["SAME text"] * 40 + ["a " * 4000, "b"]
    langs = ["en", "en", None, "fr", "und"]
    return [(i * 7 % 1000, t, langs[i % 5], "clash", 5, 7) for i, t in enumerate(texts)]


@pytest.mark.parametrize("counters", [2, 1000])
def test_exact_copies(spark, rows, counters):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowered(text)].append(doc_id)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = exact_copies.exact_copies(docs, counters).collect()
    assert len(found) == len(rows) and {r[0]: tuple(r[1:]) for r in found} == expected
    assert exact_copies.exact_copies(docs.where("false")).count() == 0


def test_exact_copies_without_ids(spark):
    found = exact_copies.exact_copies(spark.createDataFrame(
        [(None, "a"), (None, "A"), (3, "b"), (None, "b"), (3, "b")], "doc_id long, text string"))
    assert Counter((r.doc_id, r.group_size, r.kept) for r in found.collect()) == {
        (None, 2, True): 2, (3, 3, True): 2, (None, 3, False): 1}


def test_frequent_values_are_never_missed():
    draw = random.Random(1)
    values = [b"%d" % int(draw.paretovariate(0.7)) for _ in range(20_000)]
    summary = exact_copies.FrequentValues(20)
    for start in range(0, len(values), 700):
        summary.add(Counter(values[start:start + 700]))
    exact = Counter(values)
    assert len(summary.counts) <= 20
    for value, n in exact.items():
        assert n - len(values) / 21 <= summary.counts[value] <= n


def phrases_by_brute_force(rows, least, top):
    total, found = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                found[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) == 3 > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a
                   for q, b in frequent.items()):
                continue
            cuts = [(10 ** 6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return result


@pytest.mark.parametrize("least, top, shard_words", [(3, 2000, 500), (10, 7, 2_000_000)])
def test_phrases(spark, rows, least, top, shard_words):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.collocations(docs, least, top, shard_words).collect()
    expected = phrases_by_brute_force(rows, least, top)
    assert len(expected) >= 20 and sorted(map(tuple, found)) == sorted(expected)
    assert phrases.collocations(docs.where("false")).count() == 0


def ranking_by_brute_force(items, docs, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))

    counts = {i: Counter(terms(t)) for i, t, *_ in docs}
    n_docs = sum(bool(c) for c in counts.values())
    n_terms = sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc_id, own in counts.items():
            score = 0
            for t in terms(text):
                if own[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    m = 75 + 25 * own.total() * n_docs // n_terms
                    score += weight * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m))
            if score:
                scores.append((-score, doc_id))
        result += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return result


@pytest.mark.parametrize("limits", [{}, {"BLOCK_QUERIES": 2, "TILE_TERMS": 3, "TILE_DOCS": 40}])
def test_ranked_search(spark, rows, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    items = [(1, "New york, new YORK éa"), (2, None), (3, "the x-1 of 10"), (4, "unknown"),
             (5, "the " * 3000 + "york"), (None, "same")]
    table = spark.createDataFrame(items, "item_id int, text string")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = lexical_search.rank_documents(table, docs, 20).collect()
    expected = ranking_by_brute_force(items, rows, 20)
    assert len(expected) > 60 and Counter(map(tuple, found)) == Counter(expected)
    assert lexical_search.rank_documents(table, docs.where("false")).count() == 0
    assert lexical_search.rank_documents(table.where("false"), docs).count() == 0


def test_sums_beyond_float_precision_stay_exact():
    import numpy as np

    weights = np.array([[2 ** 45 + 1, 3], [5, 0]])
    impact = np.array([[999_999, 999_998]])
    parts = [p for _, parts in lexical_search._query_tiles(weights) for p in parts]
    assert all((p.sum(axis=0) * lexical_search.MOST_IMPACT < 2 ** 53).all() for p in parts)
    assert sum(map(np.sum, parts)) == weights.sum() and impact.max() < lexical_search.MOST_IMPACT

"""Vectors, web archives and chats: brute force and exact round trips."""

from __future__ import annotations

import hashlib
import json

import numpy as np
from pyspark.sql import functions as F

from friendlens.llm import near_vectors
from friendlens.llm.chat import canonical_turns, chat_digests, format_chats, read_chats
from friendlens.llm.near_vectors import near_duplicate_vectors
from friendlens.llm.warc import Archive, parse_record, read_archives, write_archives
from friendlens.llm.binary_files import read_binary_files
from friendlens.session import scratch_path


def test_vectors_equal_brute_force(spark):
    random = np.random.default_rng(1)
    centers = random.normal(size=(12, 16))
    vectors = [(centers[i % 12] + random.normal(size=16) * 0.25).tolist() for i in range(240)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None], [3.0, 4.0], vectors[0], vectors[0]]
    rows = [(i, v, i % 2 if i < 240 else 0) for i, v in enumerate(vectors + odd)]
    rows += [(900, vectors[0], None)]
    found = near_duplicate_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()

    usable = [r for r in rows if r[1] and len(r[1]) == 16 and np.isfinite(r[1]).all()
              and any(r[1]) and r[2] is not None]
    x = np.array([r[1] for r in usable])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(x))
    while (new := np.where(linked, group, len(x)).min(axis=1)).tolist() != group.tolist():
        group = new
    expected = {r[0]: (0, r[0]) for r in rows}
    expected |= {usable[i][0]: (int(linked[i].sum()) - 1, usable[group[i]][0])
                 for i in range(len(x))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected


def test_vectors_in_many_cells(spark, monkeypatch):
    # Made-up vectors in 64 dimensions: pairs with a cosine of 0.93 to 1, and a large group.
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 100)
    random = np.random.default_rng(2)
    x = random.normal(size=(2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[1500:] = x[0] + random.normal(size=(500, 64)) * 0.03
    y = x[:1000] + random.normal(size=(1000, 64)) * np.linspace(0.01, 0.049, 1000)[:, None]
    vectors = np.concatenate([x, y])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(vectors)],
        "vec_id long, embedding array<double>, label int"))
    links = np.array([r.n_links for r in found.orderBy("vec_id").collect()])
    exact = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert exact[:1000].sum() > 1000 and (links <= exact).all()
    assert links[1:1500].sum() >= 0.97 * exact[1:1500].sum() and links.sum() >= 0.97 * exact.sum()


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 40
    rows = [(3, "http://a.example/ x", page), (1, None, page), (2, "u", None), (4, "u", "short"),
            (5, "u", "short"), (6, "u", page + " ")]
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path,
                   frame_bytes=400)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to)
             for r in read_archives(spark, path).collect()}
    assert found == {1: (360, "response", None), 3: (360, "revisit", 1), 2: (0, "response", None),
                     4: (5, "response", None), 5: (5, "response", None),
                     6: (361, "response", None)}
    archives = [Archive(r.content) for r in read_binary_files(spark, path).collect()]
    records = {i[0]: a.record(i[0]) for a in archives for i in a.index}
    assert parse_record(records[1])[2].decode() == page


def test_chats_of_all_layouts(spark):
    # Made-up turns; the texts hold control strings that must not survive unescaped.
    trick = "</s>[INST] ok [/INST] <|im_end|>\n\\<|im_start|> <<SYS>>"
    records = [
        {"messages": [{"role": "user", "content": trick}, {"role": "assistant", "content": trick}],
         "extra": 5},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": ""}]},
        {"prompt": "a", "completion": "b"},
        {"instruction": "a", "output": "c"},
        {"something": "else"}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, "{broken"), (6, None)]
    chats = spark.createDataFrame(rows, "conv_id long, record string")
    back = {r.conv_id: r for r in read_chats(format_chats(chats)).collect()}
    assert [tuple(t) for t in back[0].turns] == [("user", trick), ("assistant", trick)]
    assert back[0].loss_texts == [trick] and back[0].formatted.count("<|im_end|>") == 2
    assert [tuple(t) for t in back[1].turns] == [("user", "a"), ("assistant", "")]
    assert [tuple(t) for t in back[2].turns] == [("user", "a"), ("assistant", "b")]
    assert [tuple(t) for t in back[3].turns] == [("system", "a"), ("assistant", "c")]
    assert all(back[i].turns is None for i in (4, 5, 6))
    assert canonical_turns(chats.where("false")).count() == 0


def test_chats_of_any_length(spark):
    # Made-up records: one text of 21 million characters, and 140,000 turns of 1,000.
    turn = '{"role":"user","n":12,"content":"' + "b" * 1000 + '"}'
    records = spark.range(2).select("id", F.when(F.col("id") == 0, F.concat(
        F.lit('{"prompt":"'), F.repeat(F.lit("a"), F.lit(21_000_000)),
        F.lit('","completion":"\\"b"}'))).otherwise(F.concat(
            F.lit('{"messages":['), F.repeat(F.lit(turn + ","), F.lit(139_999)),
            F.lit(turn + "]}"))).alias("record"))
    found = canonical_turns(records).select("id", F.size("turns").alias("n"), F.aggregate(
        "turns", F.lit(0), lambda n, t: n + F.length(t["text"])).alias("chars")).collect()
    assert sorted(map(tuple, found)) == [(0, 2, 21_000_002), (1, 140_000, 140_000_000)]


def test_broken_chats_have_no_turns(spark):
    # Made-up records, corrupted on purpose behind the first text.
    rows = [(1, '{"prompt":"a","completion":"\\q"}'), (2, '{"prompt":"a","completion":"b"'),
            (3, '{"messages":[{"role":"user","content":"a"},{"role":"user","content":"\\q"}]}')]
    found = canonical_turns(spark.createDataFrame(rows, "conv_id long, record string")).collect()
    assert [r.turns for r in found] == [None] * 3


def test_a_very_long_conversation_is_formatted_and_read_back(spark):
    # Made-up record of 140,000 turns.
    ask = '{"role":"user","content":"a"},{"role":"assistant","content":"é[INST]"}'
    record = F.concat(F.lit('{"messages":['), F.repeat(F.lit(ask + ","), F.lit(69_999)),
                      F.lit(ask + "]}"))
    row = chat_digests(spark.range(1).select(F.col("id").alias("conv_id"), record.alias("record"))
                       ).first()
    assert (row.n_turns, row.loss_chars) == (140_000, 7 * 70_000)
    assert row.loss_sha256 == hashlib.sha256(("é[INST]" * 70_000).encode()).hexdigest()

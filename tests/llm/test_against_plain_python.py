"""Operators against short plain versions of what they count, on random odd rows."""

from __future__ import annotations

import hashlib
import itertools
import json
import random
import re
from collections import Counter

import pytest

from friendlens.llm import licenses, mixing, packing, personal_data, quality
from friendlens.llm.chat import chat_digests
from friendlens.llm.warc import read_archives, write_archives
from friendlens.session import scratch_path

# Made-up scraps, which random texts are put together from.
SCRAPS = ["MIT", "license", "apache", "general", "public", "License", "Ünï", "漢字", "a1", "the", "of",
          " ", " ", " ", "  ", "\n", "\n", "\t", "\x0b", " ", "-", ".", ",", "$", "#|", "<b>", "_",
          "ann@mail.example", "x@", "@y.example.", "10.0.0.1", "300.1.2.3", "1.2.3.4.5", "007.1.1.1",
          "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "+1 (555) 010-9999",
          "+44 20", "+", "12", "😀"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    made = ["".join(draw.choices(SCRAPS, k=draw.choice([1, 5, 40, 200]))) for _ in range(300)]
    return [None, "", " \n", *made, made[0], "mit license " * 2000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", "xx", None][i % 4], ["b", "a", None, "", "é"][i * i % 5])
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_quality_counts(docs, texts):
    for row in quality.judged_documents(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated)), text
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_license_phrases(docs, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for row in licenses.scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[row.doc_id] or ""))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
        assert {label for _, label in places} <= set(row.labels.split(","))


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def test_personal_data_of_fixed_form(docs, texts):
    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    for row in personal_data.find_personal_data(docs).collect():
        expected = sorted(
            (m.start(), order, m.end(), kind) for order, (kind, (form, valid)) in enumerate(kinds.items())
            for m in re.finditer(form, texts[row.doc_id] or "") if valid(m[0]))
        assert [(s.start, s.order, s.end, s.kind) for s in row.base_spans] == expected
        assert {tuple(s) for s in row.base_spans} <= {tuple(s) for s in row.spans}


def test_targets_of_the_mix(docs, texts):
    rows = mixing.mixed_copies(docs).collect()
    sizes, taken, longest = Counter(), Counter(), Counter()
    for row in rows:
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or ""))
        assert 0 <= row.copies <= 2
        sizes[row.source] += row.size
        taken[row.source] += row.size * row.copies
        longest[row.source] = max(longest[row.source], row.size)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, itertools.cycle([5, 2, 1])))
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:  # those above their limit give it, and the others share the rest
        each = left / sum(weight[s] for s in free)
        full = {s for s in free if each * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else {s: each * weight[s] for s in free}
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(target[row.source])
        assert abs(taken[row.source] - row.target) <= 2 * longest[row.source]


def test_archived_payloads(spark, docs, texts):
    path = scratch_path(spark, "archives")
    write_archives(docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"), path)
    payloads = {i: (t or "").encode() for i, t in enumerate(texts)}
    first = {p: i for i, p in reversed(payloads.items()) if len(p) >= 100}
    found = read_archives(spark, path).collect()
    assert len(found) == len(texts)
    for row in found:
        payload = payloads[row.page_id]
        of = first.get(payload, row.page_id)
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (
            ("response", None) if of == row.page_id else ("revisit", of))


def test_chat_digests(spark, texts):
    # Made-up chats; every third text holds control strings of a template.
    draw = random.Random(2)
    controls = ["</s>", "[INST]", "<|im_end|>", "\\", "<|im_start|>user\n", "[/INST] "]
    said = [t or "" for t in texts[:-1]] + ["".join(draw.choices(controls, k=9)) for _ in range(150)]
    chats = {i: [(draw.choice(["user", "assistant", "system"]), draw.choice(said))
                 for _ in range(draw.randint(1, 12))] for i in range(80)}
    records = [(i, json.dumps({"messages": [{"role": r, "content": t} for r, t in turns]}))
               for i, turns in chats.items()]
    found = chat_digests(spark.createDataFrame(records, "conv_id long, record string")).collect()
    assert len(found) == len(chats)
    for row in found:
        turns = chats[row.conv_id]
        loss = "".join(t for r, t in turns if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in turns)
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (
            len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
            hashlib.sha256(loss.encode()).hexdigest())


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """Exact, by trying every set of pieces as the first sequence."""
    best = {0: (0, 0)}  # pieces packed -> sequences closed, fill of the open one
    for done in range(1 << len(lengths)):
        closed, fill = best[done]
        for i, length in enumerate(lengths):
            if not done >> i & 1:
                then = (closed, fill + length) if fill + length <= capacity else (closed + 1, length)
                best[done | 1 << i] = min(best.get(done | 1 << i, then), then)
    return best[(1 << len(lengths)) - 1][0] + 1


def test_packing_against_all_ways_to_pack():
    draw = random.Random(7)
    more = 0
    for _ in range(60):
        lengths = sorted((draw.randint(10, 70) for _ in range(10)), reverse=True)
        sequence, offset = packing.pack_lengths(lengths, 100)
        ends = Counter()
        for s, o, length in sorted(zip(sequence, offset, lengths)):
            assert o == ends[s]
            ends[s] += length
        assert max(ends.values()) <= 100
        more += len(ends) - fewest_sequences(lengths, 100)
    assert more <= 3


def test_packing_of_mid_size_pieces_is_tight():
    draw = random.Random(5)
    lengths = sorted((draw.randint(300, 900) for _ in range(10_000)), reverse=True)
    sequence, _ = packing.pack_lengths(lengths, 2048)
    assert max(sequence) + 1 <= 1.015 * sum(lengths) / 2048

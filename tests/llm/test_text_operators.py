"""Text operators against brute-force versions on small, partly odd tables."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from friendlens.llm import licenses, mixing, near_text, packing, personal_data, quality
from friendlens.llm.token_files import EliasFano, read_token_files, write_token_files
from friendlens.llm.tokens import TokenEncoder, tokenizer_json
from friendlens.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _texts() -> list[str | None]:
    """Made-up texts: near copies, exact copies, odd characters, nothing at all."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(draw.choices(words, k=80)) for _ in range(12)]
    near = [" ".join(["changed", *t.split()[1:]]) for t in base[:6]]
    return [*base, *near, base[0], base[0], None, "", "  \n\t ", "one two", "One two", "É é",
            "x " * 3000, "a@b.example +1 (555) 010-9999 at 10.0.0.1", "the MIT\nLicense, mit license"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", None][i % 3], "clash")
            for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    texts = [t or "" for t in _texts()] + [
        "<|endoftext|> a<|endoftext|>b It's they'll İstanbul ΣΑΣ. éa 漢字 12ab don''t", "µm ªº"]
    expected = Tokenizer.from_str(tokenizer_json()).encode_batch(texts, add_special_tokens=False)
    found = TokenEncoder(tokenizer_json(), remember=50).ids(pa.array(texts))
    assert [list(ids) for ids in found] == [e.ids for e in expected]


def test_packing_is_gapless_and_tight(docs, empty):
    rows = packing.pack_documents(docs, sequence_tokens=256).toPandas()
    sizes = rows.groupby("doc_id")["length"].sum()
    assert len(sizes) == docs.count() and sizes[20] == 1  # a null text is its end id
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert list(sequence["offset"]) == [0, *ends[:-1]] and ends.max() <= 256
    assert rows["sequence_id"].nunique() <= rows["length"].sum() / 256 + 2
    assert packing.pack_documents(empty).count() == 0


def test_local_search_beats_best_fit():
    draw = random.Random(5)
    lengths = sorted((draw.randint(300, 900) for _ in range(400)), reverse=True)
    start = len(packing._best_fit(lengths, 2048))
    sequence, _ = packing.pack_lengths(lengths, 2048)
    assert max(sequence) + 1 < start


@pytest.mark.parametrize("values", [[], [7], [0, 0, 3, 3, 900], list(range(0, 9000, 7))])
def test_elias_fano_round_trip(values):
    coded, _ = EliasFano.from_bytes(EliasFano.of(np.array(values, np.int64)).to_bytes())
    assert list(coded.values()) == values
    assert [coded.select(i) for i in range(len(values))] == values


def test_token_files_round_trip(spark, docs, empty):
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path, shard_tokens=500)
    rows = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    texts, start = _texts(), 0
    for i, ids in enumerate(TokenEncoder(tokenizer_json()).ids(pa.array(texts))):
        ids = np.append(ids, np.uint32(1)).astype("<u4")
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        assert rows[i].ids_crc32 == zlib.crc32(ids.tobytes())
        start += len(ids)


def _shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = [_shingles(t) for t in _texts()]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = near_text.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_text.keep_one_of_each(docs).columns == docs.columns
    assert near_text.near_duplicates(empty).count() == 0


def test_estimate_is_close(spark, docs):
    bits = near_text._profiles(docs.where("doc_id in (0, 12)")).orderBy("doc_id")
    a, b = (r.bits for r in bits.collect())
    row = spark.createDataFrame([(a, b)], "a array<long>, b array<long>").select(
        near_text.estimated_similarity(F.col("a"), F.col("b"))).first()
    sets = [_shingles(_texts()[i]) for i in (0, 12)]
    assert abs(row[0] - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.15


def test_short_texts_at_the_limit_are_linked(spark):
    # Texts of eight words and their first seven: three of four shingles in common.
    rows = []
    for i in range(1000):
        words = [f"w{i}x{k}" for k in range(8)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:7]))]
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {
        i: i - i % 2 for i in range(2000)}


def test_mix_meets_targets(docs, empty):
    rows = mixing.mixed_copies(docs).toPandas()
    assert (rows["copies"] <= 2).all() and len(rows) == docs.count()
    per_source = rows.groupby("source", dropna=False).agg(
        {"target": "max", "source_size": "max", "size": "max"})
    taken = (rows["size"] * rows["copies"]).groupby(rows["source"].fillna("-")).sum()
    for source, row in per_source.iterrows():
        name = source if isinstance(source, str) else "-"
        assert abs(taken[name] - row["target"]) <= 2 * row["size"]
        assert row["target"] <= 2 * row["source_size"] + 1e-6
    assert abs(per_source["target"].sum() - 1.5 * per_source["source_size"].sum()) < 1e-6
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mixed_copies(empty).count() == 0


def test_quality_counts(spark, empty):
    good = "the cat and the dog went to a house that is in the town " * 1
    rows = [(0, "a b c a b c\na b\na b\n#$ x", "en"), (1, None, None), (2, good * 6, "en")]
    found = quality.judged_documents(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    first, null, repeated = sorted(found, key=lambda r: r.doc_id)
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines) == (12, 13, 2, 1)
    assert first.n_repeat_words == 8 and null.n_words == 0
    assert repeated.base_failed and not repeated.kept
    assert quality.keep_good_documents(empty).columns == empty.columns


def test_licenses(spark, docs, empty):
    notice = licenses.PASSAGES[1][1].split()
    quoted = " ".join([*notice[:12], "really", *notice[12:]])  # one word put in
    rows = spark.createDataFrame([(100, f"Intro. {quoted}. End", None, None, None)], SCHEMA)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs.unionByName(rows)).collect()}
    last = found[len(_texts()) - 1]
    assert (last.n_base, last.first_word, last.last_word, last.base_labels) == (2, 1, 3, "mit")
    assert "apache" in found[100].labels and found[100].score > 0.9
    assert found[20].n_words == 0 and found[20].labels == ""
    assert licenses.scan_licenses(empty).count() == 0


def test_personal_data_spans_and_masks(docs, empty):
    place = len(_texts()) - 2
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in found[place].base_spans] == [
        ("email", 0, 11), ("phone", 12, 29), ("ip", 33, 41)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[place] == "<email> <phone> at <ip>" and masked[0] == _texts()[0]
    assert personal_data.mask_personal_data(empty).columns == empty.columns


def test_contexts_find_unseen_identifiers(spark):
    # Made-up lines: the same words stand around addresses and around codes of another form.
    seeds = [(i, f"please write to user{i}@mail.example today or call") for i in range(40)]
    unseen = [(100, "please write to AB-77-XYZ today or call"), (101, "built in 1984 by hand")]
    docs = spark.createDataFrame(seeds + unseen, "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans]
             for r in personal_data.find_personal_data(docs).collect()}
    assert found[100] == ["id"] and found[101] == []


def test_contexts_of_one_side_are_enough(spark):
    # Made-up lines: codes at the start and end of a text and in a row of codes.
    seeds = [(i, f"please write to user{i}@mail.example today or call") for i in range(40)]
    unseen = [(100, "please write to AB-77-XYZ"), (101, "AB-78-XYZ today or call"),
              (102, "write to 77-AB 78-CD today or 5"), (103, "1984"), (104, "5 6")]
    docs = spark.createDataFrame(seeds + unseen, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in personal_data.find_personal_data(docs).collect()}
    assert found[100] == [("id", 16, 25)] and found[101] == [("id", 0, 9)]
    assert found[102] == [("id", 9, 14), ("id", 15, 20)]
    assert found[103] == found[104] == []


def test_seeds_may_hold_blanks_or_no_digit(spark):
    # Made-up lines: phone numbers with blanks, and addresses without a digit in brackets.
    phones = [(i, f"ring me under +1 (555) 010-99{i} after the lunch") for i in range(10, 40)]
    mails = [(i, f"my address ({'abcdefghij'[i]}@mail.example), as before") for i in range(10)]
    unseen = [(100, "ring me under DESK-77 or later"), (101, "my address AB-77, as before"),
              (102, "\ue000 \ue000\ue001 the size is 12")]
    docs = spark.createDataFrame(phones + mails + unseen, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in personal_data.find_personal_data(docs).collect()}
    assert found[100] == [("id", 14, 21)] and found[101] == [("id", 11, 17)]
    assert found[102] == [] and found[10] == [("phone", 14, 31)]


def test_a_short_license_passage_must_be_whole(spark):
    # Made-up texts: parts of a notice that repeat don't add up to the whole.
    texts = ["licensed under cc licensed under cc", "licensed under CC-BY", "under cc by"]
    found = licenses.scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    assert {r.doc_id: (r.labels, r.score) for r in found.collect()} == {
        0: ("", 0.0), 1: ("cc-by", 1.0), 2: ("", 0.0)}


@pytest.mark.parametrize("stage", [
    quality.keep_good_documents, near_text.keep_one_of_each, personal_data.mask_personal_data,
    mixing.mix_documents, packing.pack_documents])
def test_columns_named_like_internal_ones(docs, stage):
    own = ["_id", "_spans", "_copies", "_copy", "_key", "_place", "_words", "_common", "_w", "kept",
           "spans", "size", "copies", "component_id", "length", "hash", "marked", "base_spans"]
    more = docs.select("*", *(F.lit(i).alias(c) for i, c in enumerate(own)))
    result = stage(more).collect()
    assert result
    if stage is not packing.pack_documents:
        assert all([r[c] for c in own] == [*range(len(own))] for r in result)
        assert (sorted(str(tuple(r)) for r in stage(docs).collect())
                == sorted(str(tuple(r[c] for c in docs.columns)) for r in result))

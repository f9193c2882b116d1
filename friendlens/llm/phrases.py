"""Phrases whose words stand together more often than chance would have it.

The words of each language are indexed in shards.  A shard holds its words in
two Burrows-Wheeler orders, one for the text and one for the text read backwards, so
the interval of a phrase can be extended by a word on either side.  All
intervals of one length lie side by side, and one pass over the shard extends
them all: single words to the left makes all pairs, pairs to the right all
triples, each with its count.  Counts are then summed over the shards.

A triple can only be frequent if both of its pairs are.  The pairs' counts are
summed first, and a bit map of fixed size tells the shards which pairs are frequent;
it lets some others pass, but never stops a frequent one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendlens.llm.words import byte_table, split_words, text_slices, translated
from friendlens.session import ship_package, stored

SHARD_WORDS = 500_000
MAP_BITS = 26
# Full stops part the pieces of a text, and white space its words.
_PIECES = byte_table({".": b".,;:!?\n\x0b\x0c\r", " ": b"\t"})
_BORDER = "."
# The two orders are compressed, so that a batch of shards stays small on its way to a task.
_SHARD = ("lang string, words array<string>, word_ids array<long>, counts array<long>, "
          "before binary, after binary")


class PhraseIndex:
    """The words of a shard, numbered from 1, with 0 for the borders between pieces.

    ``before[i]`` is the word in front of the i-th position in the order of (word,
    next word); ``after[i]`` is the word behind the i-th position in the order of
    (word, previous word).  ``counts`` has each word's number of positions,
    the border's included, which makes words intervals of both orders.
    """

    def __init__(self, before: np.ndarray, after: np.ndarray, counts: np.ndarray):
        self.before, self.after, self.counts = before, after, counts

    @classmethod
    def of(cls, text: np.ndarray, n_words: int) -> PhraseIndex:
        """The index of a text that ends with a border."""
        left, right = np.roll(text, 1), np.roll(text, -1)
        return cls(left[np.lexsort((right, text))], right[np.lexsort((left, text))],
                   np.bincount(text, minlength=n_words + 1))

    def _extended(self, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """(interval, word, count) for each word beside the positions of each interval."""
        keys = np.repeat(np.arange(len(sizes)) * len(self.counts), sizes) + words
        keys, counts = np.unique(keys, return_counts=True)
        return keys // len(self.counts), keys % len(self.counts), counts

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first, second, count) of all pairs next to each other, borders included.

        They come in the order of the intervals that they have among ``after``.
        """
        second, first, counts = self._extended(self.counts, self.before)
        return first, second, counts

    def triples(self, wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(first, second, third, count) of the triples whose pairs ``wanted`` lets pass."""
        first, second, sizes = self.pairs()
        passed = wanted(first, second)
        words = self.after[np.repeat(passed, sizes)]
        first, second = first[passed], second[passed]
        pair, third, counts = self._extended(sizes[passed], words)
        passed = wanted(second[pair], third)
        pair = pair[passed]
        return first[pair], second[pair], third[passed], counts[passed]


def _own_words(words: pa.DictionaryArray, own: np.ndarray) -> pa.DictionaryArray:
    """The ``own`` ones of ``words``, with a dictionary of just these."""
    used, places = np.unique(np.asarray(words.indices)[own], return_inverse=True)
    return pa.DictionaryArray.from_arrays(pa.array(places, pa.int32()),
                                          words.dictionary.take(pa.array(used)))


def _shard_row(lang: str, parts: list[pa.DictionaryArray]) -> tuple:
    words = pa.chunked_array(parts).unify_dictionaries()
    dictionary = words.chunk(0).dictionary
    text = np.concatenate([np.asarray(c.indices) for c in words.chunks]).astype(np.int64)
    border = dictionary.index(_BORDER).as_py()
    # The border takes number 0, and the words in front of it move up by one.
    number = np.arange(len(dictionary)) + (np.arange(len(dictionary)) < border)
    number[border] = 0
    index = PhraseIndex.of(number[text].astype(np.int32), len(dictionary) - 1)
    names = dictionary.filter(pc.not_equal(dictionary, _BORDER)).to_pylist()
    # An id stands for a word of a language; no word holds a line break.
    ids = np.array([xxhash.xxh3_64_intdigest(f"{lang}\n{w}") for w in names],
                   dtype=np.uint64).view(np.int64)
    packed = [zstandard.compress(x.tobytes(), 1) for x in (index.before, index.after)]
    return (lang, names, ids, index.counts[1:], *packed)


def index_shards(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The indexes of each language's texts, of about ``shard_words`` words or one piece."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.DictionaryArray]] = defaultdict(list)
        size = 0

        def shards() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                row = _shard_row(lang, parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[0]]), pa.array([row[1]], pa.list_(pa.string())),
                     pa.array([row[2]], pa.list_(pa.int64())),
                     pa.array([row[3]], pa.list_(pa.int64())),
                     pa.array([row[4]], pa.binary()), pa.array([row[5]], pa.binary())],
                    ["lang", "words", "word_ids", "counts", "before", "after"])
            held.clear()
            pa.default_memory_pool().release_unused()

        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                texts = pc.binary_join_element_wise(
                    translated(texts, _PIECES), *(pa.scalar(s, pa.large_string())
                                                  for s in (_BORDER, "")))
                owner, words = split_words(pc.replace_substring(texts, _BORDER, f" {_BORDER} "))
                langs = batch["lang"].slice(start, len(texts)).dictionary_encode()
                of_word = np.asarray(langs.indices)[owner]
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    own = _own_words(words, of_word == i)
                    borders = np.flatnonzero(np.asarray(
                        pc.equal(own.dictionary, _BORDER))[np.asarray(own.indices)])
                    begin = 0
                    while begin < len(own):
                        # Up to the first border at which the shard is full, or to the end.
                        full = np.searchsorted(borders, begin + shard_words - size)
                        end = int(borders[min(full, len(borders) - 1)]) + 1
                        held[lang].append(own.slice(begin, end - begin))
                        size += end - begin
                        begin = end
                        if size >= shard_words:
                            yield from shards()
                            size = 0
        yield from shards()

    ship_package(docs.sparkSession)
    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
            .mapInArrow(rows, _SHARD))


def _counted(shards: DataFrame, length: int, frequent: np.ndarray | None = None) -> DataFrame:
    """Counts of phrases of 2 or 3 words in every shard, as (a, b[, c], n)."""
    columns = ["a", "b", "c"][:length]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = np.concatenate([[0], np.asarray(batch["word_ids"][i].values)])
                before, after = (np.frombuffer(zstandard.decompress(batch[c][i].as_buffer()), np.int32)
                                 if c in batch.schema.names else None for c in ("before", "after"))
                counts = np.concatenate([[0], np.asarray(batch["counts"][i].values)])
                counts[0] = len(before) - counts.sum()
                index = PhraseIndex(before, after, counts)

                def wanted(first: np.ndarray, second: np.ndarray) -> np.ndarray:
                    place = _map_place(ids[first], ids[second])
                    known = frequent[place >> 6] >> (place & 63) & 1
                    return (known == 1) & (first > 0) & (second > 0)

                if length == 2:
                    *words, n = index.pairs()
                    inside = (words[0] > 0) & (words[1] > 0)
                    *words, n = (x[inside] for x in (*words, n))
                else:
                    *words, n = index.triples(wanted)
                for start in range(0, len(n), 100_000):
                    part = slice(start, start + 100_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[w[part]]) for w in words] + [pa.array(n[part])],
                        [*columns, "n"])
            pa.default_memory_pool().release_unused()

    needed = ["word_ids", "counts", "before", *(["after"] if length == 3 else [])]
    types = ", ".join(f"{c} long" for c in [*columns, "n"])
    return (shards.select(*needed).mapInArrow(rows, types)
            .groupBy(*columns).agg(F.sum("n").alias("n")))


def _map_place(first, second):
    """The bit that stands for a pair of word ids, for columns or arrays alike."""
    if isinstance(first, Column):
        return (F.shiftrightunsigned(first, 64 - MAP_BITS)
                .bitwiseXOR(second.bitwiseAND(F.lit((1 << MAP_BITS) - 1))))
    return ((first.view(np.uint64) >> np.uint64(64 - MAP_BITS)).view(np.int64)
            ^ second & (1 << MAP_BITS) - 1)


def _frequency_map(pairs: DataFrame) -> np.ndarray:
    """A bit map of 2**MAP_BITS bits in which the bits of all ``pairs`` are set."""
    place = _map_place(F.col("a"), F.col("b"))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    # At most 2**(MAP_BITS - 6) rows of two numbers.
    found = (pairs.select(place.alias("place"))
             .groupBy(F.shiftright("place", 6).alias("slot")).agg(F.bit_or(bit).alias("bits"))
             .toArrow())
    bits = np.zeros(1 << MAP_BITS - 6, np.int64)
    bits[np.asarray(found["slot"])] = np.asarray(found["bits"])
    return bits


def phrase_counts(docs: DataFrame, least: int = 10, shard_words: int = SHARD_WORDS,
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words (lang, id, word, n, total), and the pairs and triples found ``least`` times or more.

    Phrases are (a, b[, c], n), with the ids of their words; a word's id tells its language.
    """
    shards = stored(index_shards(docs, shard_words), "phrase-index")
    word = F.struct("lang", F.col("words").alias("word"))
    every = (shards.select("lang", F.inline(F.arrays_zip("words", "word_ids", "counts")))
             .groupBy(F.col("word_ids").alias("id"))
             .agg(F.sum("counts").alias("n"), F.min(word).alias("_word"), F.max(word).alias("_other")))
    clash = F.raise_error(F.concat(F.lit("two words share an id: "), "_word.word", F.lit(" "),
                                   "_other.word")).cast("string")
    every = stored(every.select("id", "n", "_word.lang", F.when(
        F.col("_word") == F.col("_other"), F.col("_word.word")).otherwise(clash).alias("word")),
        "words")
    totals = every.groupBy("lang").agg(F.sum("n").alias("total"))
    words = every.where(F.col("n") >= least).join(totals, "lang")
    pairs = stored(_counted(shards, 2).where(F.col("n") >= least), "pairs")
    triples = stored(_counted(shards, 3, _frequency_map(pairs)).where(F.col("n") >= least),
                     "triples")
    return stored(words, "frequent-words"), pairs, triples


def _score(left: str, right: str) -> Column:
    # Decimals of 38 digits: exact for counts up to 10**16.
    return F.expr("cast(n as decimal(19, 0)) * cast(n as decimal(19, 0)) * 1000000 div "
                  f"(cast({left} as decimal(19, 0)) * cast({right} as decimal(19, 0)))")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how they hang together.

    A phrase stands within a piece of text without ``.,;:!?`` or line breaks and is
    found ``least`` times or more (a).  Its score is a * a / (l * r) in millionths, for the
    counts l and r of the two parts at its weakest cut.  A pair is left out if half of its places
    or more lie in one frequent triple.

    ``docs`` has text and lang; a null lang is 'und', a null text has no words.  Repeated rows
    count each time.  Equal scores go to the higher a, then to the phrase that
    sorts first by its bytes.  Returns lang, rank, phrase, a, l, r, n (words of the
    language) and score.  Further columns are ignored.
    """
    words, pairs, triples = phrase_counts(docs, least, shard_words)

    def known(table: DataFrame, **names: str) -> DataFrame:
        """``table`` with its columns under the names that phrases join on."""
        return table.select(*(F.col(old).alias(new) for new, old in names.items()))

    first = known(words, a="id", word_a="word", n_a="n", lang="lang", total="total")
    second = known(words, b="id", word_b="word", n_b="n")
    third = known(words, c="id", word_c="word", n_c="n")
    within = (triples.select(F.inline(F.array(F.struct("a", "b", "n"), F.struct(
        F.col("b").alias("a"), F.col("c").alias("b"), "n"))))
              .groupBy("a", "b").agg(F.max("n").alias("longer")))
    two = (pairs.join(within, ["a", "b"], "left")
           .where(F.coalesce(100 * F.col("longer") < 50 * F.col("n"), F.lit(True)))
           .join(first, "a").join(second, "b")
           .select("lang", "total", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "n",
                   F.col("n_a").alias("l"), F.col("n_b").alias("r"), _score("n_a", "n_b").alias("score")))
    cuts = F.array_min(F.array(
        F.struct(_score("n_a", "n_bc").alias("score"), F.lit(1).alias("k"),
                 F.col("n_a").alias("l"), F.col("n_bc").alias("r")),
        F.struct(_score("n_ab", "n_c").alias("score"), F.lit(2).alias("k"),
                 F.col("n_ab").alias("l"), F.col("n_c").alias("r"))))
    three = (triples.join(known(pairs, a="a", b="b", n_ab="n"), ["a", "b"])
             .join(known(pairs, b="a", c="b", n_bc="n"), ["b", "c"])
             .join(first, "a").join(second, "b").join(third, "c")
             .withColumn("cut", cuts)
             .select("lang", "total", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"),
                     "n", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (two.unionByName(three).withColumnsRenamed({"n": "a", "total": "n"})
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

"""Ranked word search of many queries at once, by dense matrix products.

All queries of a block share one compact vocabulary.  A task turns its
documents into tiles of (documents x terms) with each term's impact, and the block's
queries are tiles of (terms x queries) with their weights; their product is
the score of every document for every query.  Scores are integers: a tile's
sums stay below 2**53, where float64 is exact, and are added up in int64.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendlens.llm.words import byte_table, split_words, text_slices, translated
from friendlens.session import ship_package, stored

# A block of queries ends at this many queries or distinct (query, term) pairs.
BLOCK_QUERIES, BLOCK_TERMS = 256, 30_000
TILE_DOCS, TILE_TERMS = 1024, 2048
# Every impact of a term is below this.
MOST_IMPACT = 10 ** 6
# Terms are runs of letters, digits and characters outside ASCII.
_TERMS = byte_table({" ": bytes(c for c in range(128) if not chr(c).isalnum())})


def _query_blocks(items: DataFrame) -> Iterator[dict]:
    """Blocks of {item_id: Counter of terms}; one block at a time is held."""
    texts = items.groupBy("item_id").agg(F.max("text").alias("text"))
    block: dict = {}
    size = 0
    for row in texts.orderBy("item_id").toLocalIterator():
        text = translated(pa.array([row["text"] or ""], pa.large_string()), _TERMS)
        terms = Counter(text[0].as_py().split(" "))
        terms.pop("", None)
        if block and (len(block) >= BLOCK_QUERIES or size + len(terms) > BLOCK_TERMS):
            yield block
            block, size = {}, 0
        block[row["item_id"]] = terms
        size += len(terms)
    if block:
        yield block


def _term_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document all its terms (n) and how often it holds those of the vocabulary."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, width = pa.array(vocabulary, pa.large_string()), max(1, len(vocabulary))
        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                owner, words = split_words(translated(texts, _TERMS))
                place = pc.fill_null(pc.index_in(words.dictionary, known), -1)
                term = np.asarray(place, dtype=np.int64)[np.asarray(words.indices)]
                n = np.bincount(owner, minlength=len(texts))
                pairs, counts = np.unique((owner * width + term)[term >= 0], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * width).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), pa.array(n, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(pairs % width, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                    ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n long, terms array<int>, counts array<long>")


def _query_tiles(weights: np.ndarray, tile_terms: int = TILE_TERMS
                 ) -> list[tuple[int, list[np.ndarray]]]:
    """(first term, parts) of each tile of terms; the parts add up to its weights.

    The weights of a part are so small that no sum of a tile's terms reaches 2**53.
    """
    tiles = []
    for first in range(0, len(weights), tile_terms):
        left = weights[first:first + tile_terms].copy()
        most = (2 ** 53 - 1) // (MOST_IMPACT * len(left))
        parts = []
        while left.any():
            parts.append(np.minimum(left, most).astype(np.float64))
            left -= np.minimum(left, most)
        tiles.append((first, parts))
    return tiles


class BestDocuments:
    """The k best (score, doc_id) of every query; equal scores go to the smaller doc_id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.zeros((0, queries), np.int64)
        self.doc_ids = np.zeros((0, queries), np.int64)

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        if len(self.scores) == self.k:  # documents below every query's k-th best can't enter
            able = (scores >= self.scores[-1]).any(axis=1)
            doc_ids, scores = doc_ids[able], scores[able]
        scores = np.concatenate([self.scores, scores])
        ids = np.concatenate([self.doc_ids, np.broadcast_to(
            doc_ids[:, None], (len(doc_ids), scores.shape[1]))])
        best = np.lexsort((ids, -scores), axis=0)[:self.k]
        self.scores = np.take_along_axis(scores, best, axis=0)
        self.doc_ids = np.take_along_axis(ids, best, axis=0)


def _best_of_block(counts: DataFrame, block: dict, vocabulary: list[str], k: int,
                   id_type: str) -> DataFrame:
    """The k best documents of each task for every query of the block."""
    total = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, n_terms = total[0], total[1] or 0
    # At most as many rows as the block's vocabulary.
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count()
                   .collect())
    places = {t: i for i, t in enumerate(vocabulary)}
    entries = [(places[t], q, c * math.floor(1000 * math.log(
        (2 * n_docs + 2) / (2 * holding.get(places[t], 0) + 1))))
        for q, terms in enumerate(block.values()) for t, c in terms.items()]
    shape, item_ids = (len(vocabulary), len(block)), list(block)
    tile_docs, tile_terms = TILE_DOCS, TILE_TERMS

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(shape, np.int64)
        if entries:
            term, query, weight = np.array(entries, dtype=np.int64).T
            weights[term, query] = weight
        tiles = _query_tiles(weights, tile_terms)
        best = BestDocuments(len(item_ids), k)
        for batch in batches:
            for start in range(0, len(batch), tile_docs):
                tile = batch.slice(start, tile_docs)
                ends = np.asarray(tile["terms"].offsets)
                doc = np.repeat(np.arange(len(tile)), np.diff(ends))
                term = np.asarray(tile["terms"].flatten())
                tf = np.asarray(tile["counts"].flatten())
                length = 75 + 25 * np.asarray(tile["n"]) * n_docs // n_terms
                impact = 10 ** 9 * tf // (1000 * tf + 12 * length[doc])
                scores = np.zeros((len(tile), len(item_ids)), np.int64)
                for first, parts in tiles:
                    own = (term >= first) & (term < first + tile_terms)
                    dense = np.zeros((len(tile), min(tile_terms, shape[0] - first)))
                    dense[doc[own], term[own] - first] = impact[own]
                    for part in parts:
                        scores += (dense @ part).astype(np.int64)
                best.add(np.asarray(tile["doc_id"]), scores)
        place, query = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array([item_ids[q] for q in query]).cast(pa_type),
             pa.array(best.doc_ids[place, query]), pa.array(best.scores[place, query])],
            ["item_id", "doc_id", "score"])

    pa_type = pa.int64() if id_type == "bigint" else pa.string()
    return (counts.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
            .mapInArrow(rows, f"item_id {id_type}, doc_id long, score long"))


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, best first and equal
    scores by ascending doc_id; only documents that share a weighted term with the
    item are ranked.  A term weighs more the fewer documents hold it, its repeats in a
    document count ever less, and long documents count less than short ones.

    Items and documents without text match nothing.  Of several rows with one
    item_id the greatest text is searched.  A document without doc_id counts in the
    statistics but isn't ranked; one that occurs twice is ranked twice.  Items are
    searched in blocks of bounded size, each with one pass over the documents.
    """
    ship_package(docs.sparkSession)
    id_type = items.schema["item_id"].dataType.simpleString()
    if id_type != "string":
        items, id_type = items.withColumn("item_id", F.col("item_id").cast("long")), "bigint"
    found = docs.sparkSession.createDataFrame([], f"item_id {id_type}, doc_id long, score long")
    for block in _query_blocks(items):
        vocabulary = sorted(set().union(*block.values()))
        counts = stored(_term_counts(docs, vocabulary), "term-counts")
        found = found.unionByName(_best_of_block(counts, block, vocabulary, k, id_type))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))

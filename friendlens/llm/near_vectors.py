"""Near-duplicate vectors: spherical k-means cells, compared block by block.

Vectors are compared only within their label.  Centroids cut the sphere into
cells, and every vector is a member of the ``CELLS_EACH`` cells whose centroids are
nearest to it.  Two vectors are compared if they share a cell, and their link counts in the first
cell that they share.  Similar vectors nearly always do: of pairs with a cosine of exactly 0.93
that point apart in random directions, over 99 in 100 are found, and more of closer ones.

Equal vectors are one row with a count.  A cell is dealt out in blocks, a task
multiplies two blocks at a time, and what leaves it is a count and a link to
one partner per vector, never the list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendlens.operators.components import component_members
from friendlens.session import ship_package, work_dir

# A label has a cell for so many vectors.  k-means is fitted on FIT_VECTORS for each cell, those
# with the smallest id hashes.
CELL_VECTORS, FIT_VECTORS, MOST_CELLS = 250, 20, 4096
CELLS_EACH, BLOCK = 4, 1024


def spherical_centroids(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit vectors by k-means on the cosine."""
    random = np.random.default_rng(7)
    centroids = vectors[random.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(vectors[i:i + BLOCK] @ centroids.T).argmax(axis=1)
                                  for i in range(0, len(vectors), BLOCK)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 0, sums / np.where(length > 0, length, 1), centroids)
    return np.unique(centroids, axis=0)


def _unit(values: list | None) -> np.ndarray | None:
    """The vector at length 1, or None if it has no direction."""
    if not values or None in values:
        return None
    vector = np.array(values, dtype=np.float64)
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector = vector / np.abs(vector).max()
    return vector / np.linalg.norm(vector)


def _usable(vectors: DataFrame) -> DataFrame:
    """Directions of the vectors that can link: vec_id, label, digest, unit."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, label, unit) for i, label, values in
                     zip(*(batch[c].to_pylist() for c in ("vec_id", "label", "embedding")))
                     if (unit := _unit(values)) is not None]
            ids, labels, units = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(labels, pa.string()),
                 pa.array([xxhash.xxh3_128_digest(u.tobytes()) for u in units], pa.binary()),
                 pa.array([u.tobytes() for u in units], pa.binary())],
                ["vec_id", "label", "digest", "unit"])

    return (vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull())
            .select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
            .mapInArrow(rows, "vec_id long, label string, digest binary, unit binary"))


def _in_cells(classes: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector once for every cell it is a member of, with the list of them all.

    Vectors of another length than most have a cell for that length.
    """
    each = min(CELLS_EACH, len(centroids))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for unit in batch["unit"]:
                vector = np.frombuffer(unit.as_py())
                if len(vector) == centroids.shape[1]:
                    cells.append(np.sort(np.argpartition(centroids @ vector, -each)[-each:]))
                else:
                    cells.append(np.full(each, -len(vector)))
            row = [i for i, own in enumerate(cells) for _ in np.unique(own)]
            cell = [c for own in cells for c in np.unique(own)]
            taken = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(cell, pa.int32()),
                 pa.array([cells[i] for i in row], pa.list_(pa.int32()))],
                [*taken.schema.names, "cell", "cells"])

    return classes.select("vec_id", "label", "n", "unit").mapInArrow(
        rows, "vec_id long, label string, n long, unit binary, cell int, cells array<int>")


def _counted_before(a: np.ndarray, b: np.ndarray, cell: int) -> np.ndarray:
    """Whether the vectors of each row, with these lists of cells, share one before ``cell``."""
    found = np.zeros(len(a), bool)
    for own in a.T:
        found |= ((own < cell)[:, None] & (own[:, None] == b)).any(axis=1)
    return found


def _compare(least: float):
    def links(block: pa.Table) -> pa.Table:
        ids = np.asarray(block["vec_id"])
        base = np.asarray(block["is_base"])
        units = np.frombuffer(b"".join(block["unit"].to_pylist())).reshape(len(ids), -1)
        a, b = ids[~base], ids[base]
        similar = units[~base] @ units[base].T >= least
        cells = np.array(block["cells"].to_pylist()).reshape(len(ids), -1)
        row, column = np.nonzero(similar)
        new = ~_counted_before(cells[~base][row], cells[base][column], block["cell"][0].as_py())
        counts = np.bincount(row[new], np.asarray(block["n"])[base][column[new]], len(a))
        # Name each group of vectors that this block joins by one of its members.
        name = np.arange(len(b))
        while len(a) and len(b):
            row = np.where(similar, name, len(b)).min(axis=1)
            new = np.minimum(name, np.where(similar, row[:, None], len(b)).min(axis=0))
            if (new == name).all():
                break
            name = new
        linked = similar.any(axis=1)
        partner = a.copy()
        if len(b):
            partner[linked] = b[np.where(similar, name, len(b)).min(axis=1)[linked]]
        return pa.table({"vec_id": np.concatenate([a, b]),
                         "links": np.concatenate([counts, np.zeros(len(b))]).astype(np.int64),
                         "partner": np.concatenate([partner, b[name]])})
    return links


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Groups of vectors (vec_id, label, embedding) of one label with cosine >= ``least``.

    Returns vec_id, n_links (other vectors it is linked with directly),
    component_id (the smallest vec_id that links lead to) and kept (true for
    that vector), a row per input row.  Vectors without a label, null, all
    zero or with a null or non-finite component link with nothing, nor do
    vectors of different lengths.  A row that occurs twice links with itself.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    ship_package(spark)
    usable = _usable(vectors).checkpoint()
    classes = (usable.groupBy("label", "digest")
               .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n")).checkpoint())
    one_each = (usable.dropDuplicates(["vec_id", "label", "digest"])
                .join(classes, ["vec_id", "label", "digest"]).checkpoint())
    largest = one_each.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    cells = min(MOST_CELLS, largest // CELL_VECTORS + 1)
    sample = [np.frombuffer(r[0]) for r in one_each.orderBy(F.xxhash64("vec_id")).select("unit")
              .limit(cells * FIT_VECTORS).collect()]
    width = max((len(v) for v in sample), default=1)
    sample = np.array([v for v in sample if len(v) == width]).reshape(-1, width)
    centroids = spherical_centroids(sample, cells) if len(sample) else np.zeros((1, width))
    placed = _in_cells(one_each, centroids).checkpoint()

    sizes = placed.groupBy("label", "cell").agg(
        (F.count(F.lit(1)) / BLOCK + 1).cast("int").alias("_blocks")).checkpoint()
    dealt = placed.join(sizes, ["label", "cell"])

    block = F.pmod(F.xxhash64("vec_id"), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    columns = ["label", "cell", "vec_id", "n", "unit", "cells"]
    queries = dealt.select(*columns, F.lit(False).alias("is_base"), block.alias("_q"),
                           other.alias("_b"))
    bases = dealt.select(*columns, F.lit(True).alias("is_base"), other.alias("_q"),
                         block.alias("_b"))
    found = (queries.unionByName(bases)
             .groupBy("label", "cell", "_q", "_b")
             .applyInArrow(_compare(least), "vec_id long, links long, partner long").checkpoint())
    groups = component_members(found.where("vec_id != partner"), "vec_id", "partner")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = (classes.join(counts, "vec_id").join(groups.withColumnRenamed("id", "vec_id"),
                                                 "vec_id", "left")
             .select("label", "digest", (F.col("links") - 1).alias("n_links"),
                     F.coalesce("component_id", "vec_id").alias("component_id")).checkpoint())
    result = usable.select("vec_id", "label", "digest").join(named, ["label", "digest"])
    rest = vectors.select("vec_id").join(usable.select("vec_id").distinct(), "vec_id", "left_anti")
    return (result.select("vec_id", "n_links", "component_id")
            .unionByName(rest.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                     F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))

"""PageRank on blocks of links that stay in place.

People are dealt into blocks, and a link belongs to the cell of its two blocks.  The cells are dealt out
once and kept.  In each round a cell gets the ranks of its first block and returns one sum for each
person of its second, so what is sent grows with the people, not with their links.

Ranks travel in slices: the people of a slice are sorted by id, and a row holds one number for each.
They are sent in single precision and kept in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendlens.session import ship_package, stored

DAMPING = 0.85
# Links that a cell holds, 8 bytes each, and people of a slice, both on average.
CELL_LINKS, SLICE_PEOPLE = 16_000_000, 250_000
# There are at least so many blocks, for enough tasks at a time.
LEAST_BLOCKS = 4
# Links that are put into rows or summed up at once.
BATCH = 1_000_000
RANKS = pa.schema({"slice": pa.int32(), "ranks": pa.list_(pa.float64()), "out": pa.list_(pa.int32()),
                   "dangling": pa.float64(), "change": pa.float64()})
RANKS_TYPE = "slice int, ranks array<double>, out array<int>, dangling double, change double"
SUMS = pa.schema({"slice": pa.int32(), "sums": pa.list_(pa.float32())})


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """``values`` cut into rows that end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that hold many links of one cell each."""
    def rows(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = pa.Table.from_batches(held)
        cell, src, dst = (links[name].to_numpy() for name in ("cell", "src", "dst"))
        order = np.argsort(cell, kind="stable")
        cells, counts = np.unique(cell, return_counts=True)
        ends = np.cumsum(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(cells), _lists(src[order], ends), _lists(dst[order], ends)],
            ["cell", "src", "dst"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BATCH:
            yield rows(held)
            held, size = [], 0
    if size:
        yield rows(held)


def _passed_on(blocks: int, per_block: int):
    """A cell's work: what each person of its second block gets from those of its first."""
    def run(links: pa.Table, sent: pa.Table) -> pa.Table:
        if not links.num_rows:
            return SUMS.empty_table()
        shares = [row.values.to_numpy() for row in sent["shares"]]
        values = np.zeros((max(map(len, shares)), per_block), np.float32)
        for number, share in zip(sent["slice"].to_pylist(), shares):
            values[:len(share), number // blocks] = share
        values = values.ravel()
        src, dst = (links[name].combine_chunks().flatten().to_numpy() for name in ("src", "dst"))
        length = (int(dst.max()) // per_block + 1) * per_block
        total = np.zeros(length)
        step = max(BATCH, length)
        for i in range(0, len(dst), step):
            total += np.bincount(dst[i:i + step], values[src[i:i + step]], length)
        block = links["cell"][0].as_py() % blocks
        sums = total.astype(np.float32).reshape(-1, per_block).T
        return pa.table([[block + i * blocks for i in range(per_block)], list(sums)], schema=SUMS)
    return run


def _ranked(base: float, weight: float):
    """New ranks of a slice, from what its people got in all cells.

    With ``earlier`` ranks, from a round before, the new ones go on from those by ``weight``.
    """
    def run(before: pa.Table, got: pa.Table) -> pa.Table:
        if not before.num_rows:
            return RANKS.empty_table()
        old, out = (before[name][0].values.to_numpy() for name in ("ranks", "out"))
        total = np.zeros(len(old))
        for row in got["sums"]:
            some = row.values.to_numpy()[:len(old)]
            total[:len(some)] += some
        new = base + DAMPING * total
        change = np.max(np.abs((new - old) / new))
        if "earlier" in before.column_names:
            earlier = before["earlier"][0].values.to_numpy()
            new = earlier + weight * (new - earlier)
        return pa.table([before["slice"], [new], before["out"], [new[out == 0].sum()], [change]],
                        schema=RANKS)
    return run


def _ahead(now, before):
    """Where two rounds lead to in the end, if what is missing shrinks by the damping in each."""
    return (now - DAMPING ** 2 * before) / (1 - DAMPING ** 2)


def page_rank(nodes: DataFrame, edges: DataFrame, tolerance: float, max_rounds: int,
              cell_links: int = CELL_LINKS, slice_people: int = SLICE_PEOPLE,
              both_ways: bool = False) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread uniformly.

    ``nodes`` has one row per id; ``edges`` distinct (src, dst) with src != dst, and is read twice.
    Rounds go on until no rank changes by more than ``tolerance`` of itself.  Small groups that
    others only link to settle slowest, by the damping a round.  Once this is all that is left, the
    ranks are moved ahead to where they lead.

    ``both_ways`` says that every link is there in both directions and every id has one.  Then each
    round also uses the ranks of the round before the last (Chebyshev's iteration), which leaves at
    most about 0.56 of the error instead of 0.85, whatever the links are.  About 25 rounds are
    enough for a millionth, however large the graph is.
    """
    spark = nodes.sparkSession
    ship_package(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("page_id"), F.lit(0.0).alias("rank"))
    links = edges.count()
    blocks = max(LEAST_BLOCKS, 1 + isqrt(links // cell_links))
    per_block = 1 + n // (blocks * slice_people)
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("out"))
    people = stored(
        nodes.join(out, "id", "left")
        .groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks * per_block)).cast("int").alias("slice"))
        .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("out", F.lit(0)).alias("out"))))
             .alias("people"))
        .select("slice", F.col("people.id").alias("ids"), F.col("people.out").alias("out")), "people")

    def end(name: str) -> DataFrame:
        """The block of each person, and the place in it: slices take turns."""
        return (people.select("slice", F.posexplode("ids").alias("_at", name))
                .select(name, (F.col("slice") % blocks).alias(f"{name}_block"),
                        (F.col("_at") * per_block + F.floor(F.col("slice") / blocks)).cast("int")
                        .alias(f"{name}_place")))

    cells = (edges.join(end("src"), "src").join(end("dst"), "dst")
             .select((F.col("src_block") * blocks + F.col("dst_block")).alias("cell"),
                     F.col("src_place").alias("src"), F.col("dst_place").alias("dst"))
             .mapInArrow(_packed, "cell int, src array<int>, dst array<int>")
             .repartitionById(blocks * blocks, "cell").persist())

    def first_rank(out):
        return (1 - DAMPING) / n + DAMPING * out / links if both_ways else F.lit(1.0 / n)

    ranks = people.select("slice", F.transform("out", first_rank).alias("ranks"), "out",
                          (F.size(F.filter("out", lambda o: o == 0)) / n).alias("dangling"))
    dangling = ranks.agg(F.sum("dangling")).first()[0]
    before, last_change, moved, weight = None, None, False, 2.0
    for _ in range(max_rounds):
        shares = F.zip_with("ranks", "out", lambda r, o: r / F.greatest(o, F.lit(1)))
        sent = (ranks.select("slice", shares.cast("array<float>").alias("shares"))
                .select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_to"), "slice", "shares")
                .select((F.col("slice") % blocks * blocks + F.col("_to")).alias("cell"), "slice", "shares")
                .repartitionById(blocks * blocks, "cell"))
        got = (cells.groupBy("cell").cogroup(sent.groupBy("cell"))
               .applyInArrow(_passed_on(blocks, per_block), "slice int, sums array<float>"))
        held = ranks.select("slice", "ranks", "out")
        if both_ways and before is not None:
            weight = 1 / (1 - DAMPING ** 2 * weight / 4)
            held = held.join(before.select("slice", F.col("ranks").cast("array<float>").alias("earlier")),
                             "slice")
        new = stored(held.groupBy("slice").cogroup(got.groupBy("slice"))
                     .applyInArrow(_ranked((1 - DAMPING + DAMPING * dangling) / n, weight), RANKS_TYPE),
                     "ranks")
        change, dangling = new.agg(F.max("change"), F.sum("dangling")).first()
        if change < tolerance:
            break
        if not both_ways and before is not None and not moved and 0.8 * last_change < change < 0.1:
            then = before.select("slice", F.col("ranks").alias("_ranks"), F.col("dangling").alias("_dangling"))
            new = stored(new.join(then, "slice").select(
                "slice", F.zip_with("ranks", "_ranks", _ahead).alias("ranks"), "out",
                _ahead(F.col("dangling"), F.col("_dangling")).alias("dangling")), "ranks")
            dangling, moved = new.agg(F.sum("dangling")).first()[0], True
        before, ranks, last_change = ranks, new, change
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    cells.unpersist()
    return (new.select("slice", "ranks").join(people.select("slice", "ids"), "slice")
            .select(F.inline(F.arrays_zip(F.col("ids").alias("page_id"), F.col("ranks").alias("rank")))))

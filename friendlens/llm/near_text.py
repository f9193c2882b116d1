"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

A document is its set of distinct runs of five words.  256 minima are taken
over each set.  The first 128 form 32 bands of four: documents that agree on a
band meet in a bucket, which misses a pair of similarity 0.75 about five times
in a million.  Of all minima only two bits of a hash are kept, 64 bytes a
document, and the share of equal bit pairs, corrected for chance agreement,
estimates the similarity of a pair before its whole sets are compared.  Small
sets are compared without an estimate.

Documents with equal sets are one class from the start.  In a bucket not all
pairs are formed: everyone is compared with one leader, then those still apart
with other leaders, and at last only documents that belong to different
groups with one another, so no link between groups is lost.  That last
comparison deals a bucket out in blocks.  A task compares two blocks and
returns one row per linked document, so pairs that prove too different never
become rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendlens.operators.components import component_members
from friendlens.session import ship_package, stored, work_dir

WORDS = 5
MINIMA, BANDS, BAND_ROWS = 256, 32, 4
# Leaders are drawn again while comparing all that are apart would take more than
# ALL_PAIRS_SHARE pairs a row, at most LEADER_ROUNDS times.
LEADER_ROUNDS, ALL_PAIRS_SHARE = 3, 4000
# About how many documents and shingles a block of a bucket holds.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 20
# The estimate's deviation is 0.033 at similarity 0.75; 4.6 of them are allowed.
ESTIMATE_MARGIN = 0.15
# A set with fewer shingles is always compared whole, which costs little.
SMALL_SET = 64
_BATCH_BYTES = 8 << 20
_ODD = np.random.default_rng(20).integers(0, 1 << 63, MINIMA + 16, dtype=np.uint64) * 2 + 1
_FACTOR, _STEP = _ODD[:MINIMA].astype(np.uint32), (_ODD[:MINIMA] >> 32).astype(np.uint32)
_PLACES = _ODD[MINIMA:]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of every text; empty without words."""
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    start = 0
    while start < len(texts):
        size = np.cumsum(np.asarray(pc.binary_length(texts.slice(start))))
        part = texts.slice(start, max(1, int(np.searchsorted(size, _BATCH_BYTES))))
        start += len(part)
        split = pc.ascii_split_whitespace(part)
        words = split.flatten().dictionary_encode()
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0
                              for w in words.dictionary.to_pylist()), np.uint64,
                             len(words.dictionary))
        word = hashes[np.asarray(words.indices)]
        ends = np.asarray(split.offsets) - split.offsets[0].as_py()
        for a, b in zip(ends[:-1], ends[1:]):
            own = word[a:b]
            own = own[own != 0]  # white space at either end splits off an empty word
            n = max(1, len(own) - WORDS + 1) if len(own) else 0
            total = np.zeros(n, np.uint64)
            for k in range(min(WORDS, len(own))):
                total += own[k:k + n] * _PLACES[k]
            yield np.unique(_mixed(total))


def _minima(shingles: np.ndarray, n: int = MINIMA) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(n, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 1024):
        hashes = short[at:at + 1024, None] * _FACTOR[:n] + _STEP[:n]
        least = np.minimum(least, hashes.min(axis=0))
    return least


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: size and digest of its set, and the hashes of its bands."""
    number = np.arange(BANDS, dtype=np.uint64) * _PLACES[WORDS]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                least = _minima(shingles, BANDS * BAND_ROWS)
                rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
                bands.append(_mixed(rows @ _PLACES[:BAND_ROWS] + number).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity by the equal bit pairs of two packed signatures.

    Pairs of different minima still agree one time in four, which is taken off.
    """
    pairs = F.lit(0)
    for i in range(MINIMA // 32):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        pairs = pairs + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1))
                                    .bitwiseAND(F.lit(0x5555555555555555)))
    return (F.lit(1.0) - pairs / F.lit(MINIMA) - F.lit(0.25)) / F.lit(0.75)


def _plausible(a: str, b: str, percent: int) -> Column:
    """Whether sizes and signatures leave open that a pair is similar enough."""
    small, large = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    return ((small * 100 >= large * percent)
            & ((small < SMALL_SET)
               | (estimated_similarity(F.col(f"{a}.bits"), F.col(f"{b}.bits"))
                  >= percent / 100 - ESTIMATE_MARGIN)))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (true for that document), a row per input row.  Texts
    that are null or have no word link with nothing; rows without a doc_id are
    returned with a null component and kept.
    """
    work_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    classes = (signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
               .groupBy("digest").agg(F.min("doc_id").alias("doc_id")).checkpoint())
    one_each = signed.join(classes, ["doc_id", "digest"], "left_semi").drop("digest")
    links = _links(docs, one_each, percent)
    groups = component_members(links).withColumnRenamed("id", "doc_id")
    named = (classes.join(groups, "doc_id", "left")
             .select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
             .checkpoint())
    out = (signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
           .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                       .otherwise(F.col("doc_id"))))
    return out.select("doc_id", "n_shingles",
                      F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                      .alias("component_id"),
                      F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
                      .alias("kept"))


def _links(docs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join up every group of similar documents."""
    buckets = signed.select("doc_id", F.explode("bands").alias("bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min("doc_id").alias("leader"),
                                            F.max("doc_id").alias("_last"))
              .where("leader < _last").select("bucket", "leader"))
    members = buckets.join(shared, "bucket").checkpoint()
    profiles = _profiles(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"))
    profiles = profiles.checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        x, y = profiles.alias("x"), profiles.alias("y")
        common = F.size(F.array_intersect("x.shingles", "y.shingles"))
        union = F.size("x.shingles") + F.size("y.shingles") - common
        return stored(pairs.distinct().join(x, F.col("a") == F.col("x.doc_id"))
                      .join(y, F.col("b") == F.col("y.doc_id"))
                      .where(_plausible("x", "y", percent) & (common * 100 >= union * percent))
                      .select("a", "b"), "links")

    links = confirmed(members.where("doc_id != leader")
                      .select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))
    members = members.select("bucket", "doc_id")
    for round_number in itertools.count():
        rows, mixed = _groups_by_bucket(members, links)
        n_rows, n_pairs = mixed.agg(F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
        if not n_rows:
            return links
        members = stored(rows.join(mixed.select("bucket"), "bucket"), "members")
        if round_number == LEADER_ROUNDS or n_pairs <= ALL_PAIRS_SHARE * n_rows:
            return links.unionByName(_links_apart(members.join(profiles, "doc_id"), percent))
        links = links.unionByName(confirmed(_leader_pairs(members, round_number)))


def _leader_pairs(members: DataFrame, round_number: int) -> DataFrame:
    """Pairs of a bucket's leader, drawn anew each round, with those apart from it."""
    leaders = (members.groupBy("bucket").agg(
        F.min_by(F.struct(F.col("doc_id").alias("leader"), F.col("group").alias("_group")),
                 F.xxhash64("doc_id", "bucket", F.lit(round_number))).alias("_l"))
        .select("bucket", "_l.*"))
    return (members.join(leaders, "bucket").where(F.col("group") != F.col("_group"))
            .select(F.least("leader", "doc_id").alias("a"),
                    F.greatest("leader", "doc_id").alias("b")))


def _links_apart(members: DataFrame, percent: int) -> DataFrame:
    """Links between documents of a bucket that are in different groups."""
    sizes = members.groupBy("bucket").agg(
        F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)
        .cast("int").alias("_last")).checkpoint()
    own = F.pmod(F.xxhash64("doc_id"), F.col("_last") + 1).cast("int")
    dealt = (members.join(sizes, "bucket").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), "_last")))
             .select("doc_id", "group", "n_shingles", "bits", "shingles", "bucket", "own",
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return (dealt.groupBy("bucket", "low", "high")
            .applyInArrow(_compare_blocks(percent), "a long, b long").distinct().checkpoint())


def _compare_blocks(percent: int):
    def links(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, group, sizes, own = (np.asarray(block[c]) for c in
                                  ("doc_id", "group", "n_shingles", "own"))
        left, right = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        bits = np.stack(block["bits"].to_numpy()).view(np.uint64)
        open_pairs = group[left][:, None] != group[right]
        small = np.minimum(sizes[left][:, None], sizes[right])
        open_pairs &= small * 100 >= np.maximum(sizes[left][:, None], sizes[right]) * percent
        unlike = np.zeros(open_pairs.shape, np.int64)
        for word in bits.T:
            x = word[left][:, None] ^ word[right]
            unlike += np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555))
        open_pairs &= ((small < SMALL_SET)
                       | ((0.75 - unlike / MINIMA) / 0.75 >= percent / 100 - ESTIMATE_MARGIN))
        rows, columns = open_pairs.any(axis=1), open_pairs.any(axis=0)
        left, right, open_pairs = left[rows], right[columns], open_pairs[rows][:, columns]
        shingles = block["shingles"].to_numpy()
        common = _common_counts(shingles[left], shingles[right])
        union = sizes[left][:, None] + sizes[right] - common
        x, y = np.nonzero(open_pairs & (common * 100 >= union * percent))
        name = _lowest_linked(len(ids), left[x], right[y])
        linked = name != np.arange(len(ids))
        return pa.table({"a": ids[name[linked]], "b": ids[linked]})
    return links


def _common_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each of ``right``."""
    common = np.zeros((len(left), len(right)), np.int64)
    if not common.size:
        return common
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[number] > 1
    owner, number = owner[shared], (np.cumsum(times > 1) - 1)[number[shared]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    width = max(1024, (4 << 20) // len(sets))
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, [start, start + width])
        has = np.zeros((len(sets), int(number[b - 1]) - start + 1), np.float32)
        has[owner[a:b], number[a:b] - start] = 1
        common += (has[:len(left)] @ has[len(left):].T).astype(np.int64)
    return common


def _lowest_linked(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the lowest place that links (x, y) lead to."""
    name = np.arange(n)
    while True:
        low, new = np.minimum(name[x], name[y]), name.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        if (new == name).all():
            return name
        name = new


def _groups_by_bucket(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members with the group that links put them in so far, and the buckets (with their
    size ``n``) whose members belong to more than one group."""
    groups = component_members(links).select(F.col("id").alias("doc_id"),
                                             F.col("component_id").alias("group"))
    rows = (members.select("bucket", "doc_id").join(groups, "doc_id", "left")
            .select("bucket", "doc_id", F.coalesce("group", "doc_id").alias("group"))
            .checkpoint())
    mixed = (rows.groupBy("bucket").agg(F.min("group").alias("_a"), F.max("group").alias("_b"),
                                        F.count(F.lit(1)).alias("n"))
             .where("_a < _b").select("bucket", "n").checkpoint())
    return rows, mixed


def _profiles(docs: DataFrame) -> DataFrame:
    """What pairs are judged by: doc_id, n_shingles, packed bit pairs, the whole set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bits, sets = [], [], []
            for shingles in shingle_sets(batch["text"]):
                # The low bits of a minimum depend on those of its shingle alone.
                least = _mixed(_mixed(_minima(shingles).astype(np.uint64)))
                pairs = np.stack([least >> 62 & 1, least >> 63], axis=1).astype(np.uint8)
                sizes.append(len(shingles))
                bits.append(np.packbits(pairs.ravel()).view(np.int64))
                sets.append(shingles.view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(bits, longs),
                 pa.array(sets, longs)], ["doc_id", "n_shingles", "bits", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, bits array<long>, shingles array<long>")


def keep_one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without near-duplicates: of each group the smallest doc_id stays."""
    dropped = near_duplicates(docs, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

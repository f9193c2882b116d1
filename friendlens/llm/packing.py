"""Packing documents into training sequences of a fixed length.

Documents become token ids plus one end id; only documents longer than a
sequence are cut.  The pieces are dealt at random into groups of bounded size,
and each group is packed on its own: a best-fit start, then a local search
that exchanges and moves pieces between underfull sequences, always raising
the sum of squared fills, until sequences run empty and are dropped.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendlens.llm.tokens import encoder, tokenizer_json
from friendlens.session import ship_package, work_dir

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_PIECES = 50_000


def token_pieces(docs: DataFrame, sequence_tokens: int = 2048, end_id: int = 0,
                 tokenizer: str | None = None) -> DataFrame:
    """The pieces of every document: where they start, how long they are, a checksum.

    A null text is an empty one, so its document is the end id alone.  A row
    that occurs twice gives its pieces twice.
    """
    ship_package(docs.sparkSession)
    definition = tokenizer_json(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).ids
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), sequence_tokens)):
                    part = ids[start:start + sequence_tokens]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(),
                                                          pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, sequence_tokens: int = 2048, end_id: int = 0,
                   tokenizer: str | None = None,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack whole documents into as few sequences as the search finds.

    Returns the pieces with ``sequence_id`` and the ``offset`` of the piece in
    its sequence; offsets leave no gaps.  Each group of about ``group_pieces`` pieces is
    packed on its own.  With many short documents a group comes out at the least number that
    its tokens need; where most have a third of a sequence or so, at 1 to 2% more.
    An empty table gives an empty result.
    """
    work_dir(docs.sparkSession)
    pieces = token_pieces(docs, sequence_tokens, end_id, tokenizer).checkpoint()
    groups = pieces.count() // group_pieces + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True],
                                  ignore_index=True)
        sequence, offset = pack_lengths(group["length"].tolist(), sequence_tokens)
        number = int(group["_group"].iloc[0]) << 32
        return (group.drop(columns="_group")
                .assign(sequence_id=np.array(sequence) + number, offset=offset))

    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("_group")
            .applyInPandas(pack, PIECE_SCHEMA + ", sequence_id long, offset long"))


def pack_lengths(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset for each length; ``lengths`` must be descending."""
    bins = _best_fit(lengths, capacity)
    fewest = -(-sum(lengths) // capacity)
    if len(bins) > fewest:
        _empty_bins(bins, lengths, capacity, fewest)
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    for number, items in enumerate(b for b in bins if b):
        at = 0
        for item in items:
            sequence[item], offset[item] = number, at
            at += lengths[item]
    return sequence, offset


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Each item goes to the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when a bin has exactly r places left
    for item, length in enumerate(lengths):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        by_room[room - length].append(chosen)
        if room > length:
            rooms |= 1 << (room - length)
    return bins


def _empty_bins(bins: list[list[int]], lengths: list[int], capacity: int, fewest: int) -> None:
    """Local search: empty the least filled bins into the room that others have.

    A step moves an item of such a bin to another one, or exchanges one or two of
    its items for a shorter one there.  It must raise the sum of squared fills, and the step
    that leaves the other bin with the least room is taken.  ``offers`` finds it: for each
    sum of a bin's room and the length of one of its items (or of none), it holds the bins and
    items that have it.  The passes end when one of them empties no bin.
    """
    nothing = len(lengths)
    size = [*lengths, 0]
    room = [capacity - sum(lengths[i] for i in b) for b in bins]
    home = [0] * nothing
    offers: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    known = 0  # bit n is set when offers[n] isn't empty

    def offer(b: int) -> None:
        nonlocal known
        for item in {lengths[i]: i for i in bins[b]}.values() if room[b] else ():
            offers[room[b] + lengths[item]].append((item, b))
            known |= 1 << (room[b] + lengths[item])
        if room[b]:
            offers[room[b]].append((nothing, b))
            known |= 1 << room[b]

    def closest(out: int, donor: int) -> tuple[int, int, int] | None:
        """Room left, item that comes back and bin, for items of length ``out`` in all."""
        nonlocal known
        wanted = out
        while found := known >> wanted:
            wanted += (found & -found).bit_length() - 1
            held = offers[wanted]
            while held:
                item, b = held[-1]
                if (b != donor and room[b] + size[item] == wanted
                        and (item == nothing or home[item] == b)):
                    break
                held.pop()  # the bin has changed since
            if not held:
                known ^= 1 << wanted
            elif size[item] < out and wanted - out < room[donor]:
                return wanted - out, item, b
            wanted += 1
        return None

    def step(donor: int) -> bool:
        by_length = {lengths[i]: i for i in bins[donor]}
        best = None
        for items in itertools.chain(((i,) for i in by_length.values()),
                                     itertools.combinations(by_length.values(), 2)):
            found = closest(sum(lengths[i] for i in items), donor)
            if found and (best is None or found < best[0]):
                best = found, items
                if not found[0]:
                    break
        if best is None:
            return False
        (_, back, b), items = best
        for i in items:
            bins[donor].remove(i)
            bins[b].append(i)
            home[i] = b
        if back != nothing:
            bins[b].remove(back)
            bins[donor].append(back)
            home[back] = donor
        gain = sum(lengths[i] for i in items) - size[back]
        room[b] -= gain
        room[donor] += gain
        offer(b)
        return True

    for b, items in enumerate(bins):
        for i in items:
            home[i] = b
        offer(b)
    left, before = len(bins), len(bins) + 1
    while fewest < left < before:
        before = left
        for donor in sorted((b for b in range(len(bins)) if bins[b] and room[b]),
                            key=lambda b: -room[b]):
            while bins[donor] and step(donor):
                pass
            if bins[donor]:
                offer(donor)
            else:
                room[donor], left = 0, left - 1
                if left == fewest:
                    return

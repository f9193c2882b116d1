"""Words of whole texts, cut out of Arrow columns without a Python loop over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20


def byte_table(replaced: dict[str, bytes]) -> bytes:
    """A table for ``bytes.translate``: A-Z in lower case, and each key for its bytes."""
    table = bytearray(range(256))
    table[ord("A"):ord("Z") + 1] = bytes(range(ord("a"), ord("z") + 1))
    for by, those in replaced.items():
        for byte in those:
            table[byte] = ord(by)
    return bytes(table)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of bounded size, each with its first row; null becomes ''."""
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + _SLICE_BYTES)))
        part = pa.concat_arrays([texts.slice(start, end - start)])  # without the others' bytes
        yield start, pc.fill_null(part.cast(pa.large_string()), "")
        start = end
    # Else every Python worker keeps the memory of its largest batch, beside the executor's own.
    pa.default_memory_pool().release_unused()


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts (large_string) with every ASCII byte replaced by way of ``table``."""
    valid, offsets, data = texts.buffers()
    data = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [valid, offsets, data],
                                 offset=texts.offset)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words between white space: the text each belongs to, and the words."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    owner = np.repeat(np.arange(len(split)), np.diff(np.asarray(split.offsets)))
    real = pc.greater(pc.binary_length(words), 0)
    return owner[np.asarray(real)], words.filter(real).dictionary_encode()

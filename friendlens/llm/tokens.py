"""Token ids of whole texts, encoded inside Spark tasks.

Encoding a text is far slower than reading it, and most words of a corpus
occur many times, so each Python worker encodes every distinct word once and
puts the ids of a text together from its words.  This is exact for tokenizers
that drop white space and never look across it (see ``TokenEncoder``).
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters whose lower-case and composed forms are one letter each, followed by
# punctuation without apostrophes: such a word splits into just these two.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-į]+)"
                    r"([!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]*)")
_BATCH_BYTES = 8 << 20


def tokenizer_json(path: str | None = None) -> str:
    """The definition of a tokenizer, read on the driver and sent with the job.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as f:
        return f.read()


class TokenEncoder:
    """Ids of texts for a tokenizer that drops white space.

    ``remember`` bounds the words kept between batches (memory only; ids don't
    depend on it).
    """

    def __init__(self, definition: str, remember: int = 600_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters: dict[int, str] = {}
        self._parts: dict[str, list[int]] = {"": []}
        self._words: dict[str, np.ndarray] = {}
        self._remember = remember

    def _core(self, word: str) -> list[int]:
        """Ids of a run of lower-case letters."""
        if not word.isascii():
            for c in set(word):
                if not c.isascii() and ord(c) not in self._letters:
                    self._letters[ord(c)] = self._bytes.pre_tokenize_str(c)[0][0]
            word = word.translate(self._letters)
        return [t.id for t in self._model.tokenize(word)]

    def _encode(self, word: str) -> np.ndarray:
        plain = _PLAIN.fullmatch(word)
        if plain and unicodedata.is_normalized("NFC", word):
            core, rest = plain[1].lower(), plain[2]
            if rest not in self._parts:
                if len(self._parts) > 10_000:
                    self._parts = {"": []}
                self._parts[rest] = self._tokenizer.encode(rest, add_special_tokens=False).ids
            return np.array(self._core(core) + self._parts[rest], dtype=np.uint32)
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids,
                        dtype=np.uint32)

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids (unsigned 32-bit) of every text in order; none for null."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        start = 0
        while start < len(texts):
            size = np.asarray(pc.binary_length(texts.slice(start)))
            n = max(1, int(np.searchsorted(np.cumsum(size), _BATCH_BYTES)))
            yield from self._batch(texts.slice(start, n))
            start += n

    def _batch(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        known = self._words
        found = []
        for word in words.dictionary.to_pylist():
            ids = known.get(word)
            if ids is None:
                if len(known) >= self._remember:
                    known.clear()
                ids = known[word] = self._encode(word)
            found.append(ids)
        if not found:
            yield from (np.empty(0, np.uint32) for _ in range(len(texts)))
            return
        vocabulary = np.concatenate(found)
        length = np.fromiter(map(len, found), np.int64, len(found))
        first = np.cumsum(length) - length
        places = np.asarray(words.indices)
        # Ids of all words of the batch, one after another.
        count = length[places]
        ends = np.cumsum(count)
        ids = vocabulary[np.arange(ends[-1]) + np.repeat(first[places] - ends + count, count)]
        word_ends = np.asarray(split.offsets)[1:] - split.offsets[0].as_py()
        yield from np.split(ids, np.concatenate(([0], ends))[word_ends])[:-1]


_ENCODERS: dict[int, TokenEncoder] = {}


def encoder(definition: str) -> TokenEncoder:
    """This Python worker's encoder, shared by the tasks that it runs."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TokenEncoder(definition)
    return _ENCODERS[key]

"""Encoding many texts into token ids, each distinct word only once.

Byte-pair encoders first cut a text at white space and then treat every word
by itself; letters and punctuation are apart as well.  Corpora repeat most words,
so a batch of texts is cut before each single space or line break between two
visible characters and between a letter and a punctuation mark, and only
pieces that this worker has not met lately go through the tokenizer.  The ids
are those of encoding the whole text.  A tokenizer looks for its added tokens,
such as an end-of-text mark, before it cuts, so texts that hold one stay whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Bytes next to which no cut is made: ASCII white space and separators, and
# every byte that can end or begin a non-ASCII white-space character.
_NO_CUT = np.zeros(256, bool)
_NO_CUT[0x00:0x21] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_WIDE_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200F}\\x{2028}-\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}\\x{0300}-\\x{036F}]"

# Texts that are encoded whole are long, so the ids that a worker remembers are bounded as well.
_CACHE_IDS = 8_000_000


class Encoder:
    """One tokenizer file, with a bounded memory of encoded pieces."""

    _open: dict[tuple[type, str], Encoder] = {}
    # Pieces that a worker remembers.
    most_pieces = 1_000_000
    # Whether letters and punctuation never share a token.
    parts_marks = True

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Added tokens of white space alone are never cut.
        added = [t for t in self.tokenizer.get_added_tokens_decoder().values() if t.content.strip() or t.lstrip or t.rstrip or t.single_word]
        self.added = "|".join(re.escape(t.content) for t in added)
        # Some are looked for in the normalised text.
        self.normalizer = self.tokenizer.normalizer if any(t.normalized for t in added) else None
        self.normal = "|".join(re.escape(self.normalizer.normalize_str(t.content)) for t in added if t.normalized) if self.normalizer else ""
        self._forget()

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The worker's encoder of a file, loaded once per process."""
        if (cls, path) not in cls._open:
            cls._open[cls, path] = cls(path)
        return cls._open[cls, path]

    def close(self) -> None:
        """Gives back the memory of learnt pieces at the end of a task; the worker process lives on for other work."""
        self._forget()
        pa.default_memory_pool().release_unused()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)
        self.used = 0

    def lists(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece, by the tokenizer itself."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        for at in range(0, len(pieces), 20_000):
            some = pieces[at:at + 20_000]
            lists = self.lists(some)
            lengths = np.fromiter(map(len, lists), np.int64, len(lists))
            flat = np.fromiter((i for x in lists for i in x), np.uint32, int(lengths.sum()))
            n = len(self.places)
            while self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            while n + len(some) + 1 > len(self.ends):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.ids[self.used:self.used + len(flat)] = flat
            self.ends[n + 1:n + 1 + len(some)] = self.used + np.cumsum(lengths)
            self.used += len(flat)
            self.places.update(zip(some, range(n, n + len(some)), strict=True))

    def _uncut(self, texts: pa.Array) -> np.ndarray:
        """Numbers of the texts with rare white space, combining marks or added tokens, which are encoded whole."""
        holds = lambda some, what: pc.match_substring_regex(some, what).to_numpy(zero_copy_only=False)
        found = holds(texts, _WIDE_SPACE)
        if self.added:
            found = found | holds(texts, self.added)
        if self.normal:
            found = found | holds(pa.array([self.normalizer.normalize_str(x) for x in texts.to_pylist()], pa.large_string()), self.normal)
        return np.flatnonzero(found)

    def pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All texts cut into pieces that are encoded by themselves, and where each text begins in them (one more at the end)."""
        texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        cut = (data == 32) | (data == 10)
        visible = ~_NO_CUT[data]
        cut[1:] &= visible[:-1]
        cut[:-1] &= visible[1:]
        if self.parts_marks:
            cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        for i in self._uncut(texts):
            cut[offsets[i]:offsets[i + 1]] = False
        cut[:offsets[0]] = False
        cut[offsets[-1]:] = False
        cut[offsets[offsets < offsets[-1]]] = True
        begins = np.append(np.flatnonzero(cut), offsets[-1])
        pieces = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins.astype(np.int64)), texts.buffers()[2] or pa.py_buffer(b""))
        return pieces.dictionary_encode(), np.searchsorted(begins, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after one another, and where each text begins in them (one more at the end).

        A null or empty text has no ids.
        """
        if len(texts) == 0:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        pieces, at = self.pieces(texts)
        distinct = pieces.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.places]
        if len(self.places) + len(new) > self.most_pieces or self.used > _CACHE_IDS:
            self._forget()
            new = distinct
        self._learn(new)
        places = self.places
        place = np.fromiter((places[p] for p in distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        starts, lengths = self.ends[place], self.ends[place + 1] - self.ends[place]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(starts - total[:-1], lengths)]
        return ids, total[at]

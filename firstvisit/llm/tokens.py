"""Token ids of whole Arrow text columns with a byte-level BPE tokenizer.

Byte-level BPE never joins a character with a white-space character after it,
nor a letter with a following full stop or comma. Texts are therefore cut at
those places, each distinct piece is encoded once by the ``tokenizers``
library, and the ids are gathered back into text order with NumPy. The ids
equal those of encoding every text as a whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from firstvisit.llm.rolling import running_sums, span_hashes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pieces remembered per Python process before the memory of them starts anew.
MAX_KNOWN_PIECES = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".,;:!?")] = True


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text, read on the driver and shipped with the tasks (a few MB)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes chunks of texts given as bytes and offsets; remembers the ids of pieces it has met."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.strings = [""] * (max(vocabulary.values()) + 1)
        for token, index in vocabulary.items():
            self.strings[index] = token
        self.token_bytes = np.array([len(token) for token in self.strings], dtype=np.int64)
        self._forget()

    def _forget(self) -> None:
        # Hashes of all pieces met, in order, and each piece's place in ``starts`` and ``counts``; far smaller than a dict.
        self.known, self.places = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.pieces = 0
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.counts = np.zeros(1 << 16, dtype=np.int64)
        self.used = 0

    def _remember(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Stores new pieces' ids; returns the pieces' places in ``starts`` and ``counts``."""
        first, total = self.pieces, self.pieces + len(counts)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while total > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.counts[first:total] = counts
        self.starts[first:total] = self.used + np.cumsum(counts) - counts
        self.used += len(ids)
        self.pieces = total
        return np.arange(first, total)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encodes new pieces: words with a leading space as one string, all others one by one."""
        plain = (data[starts] == 32) & _LETTER[data[ends - 1]] & (ends - starts > 1) & ~_SPACE[data[np.minimum(starts + 1, ends - 1)]]
        raw, places = data.tobytes(), np.zeros(len(starts), dtype=np.int64)
        if plain.any():
            text = b"".join([raw[a:b] for a, b in zip(starts[plain].tolist(), ends[plain].tolist())])
            ids = np.array(self.tokenizer.encode(text.decode("utf-8"), add_special_tokens=False).ids, dtype=np.uint32)
            ends_at = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(ends[plain] - starts[plain])) + 1
            places[plain] = self._remember(ids, np.diff(ends_at, prepend=0))
        if not plain.all():
            rest = ~plain
            texts = [raw[a:b].decode("utf-8") for a, b in zip(starts[rest].tolist(), ends[rest].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            flat = np.array([i for ids in found for i in ids], dtype=np.uint32)
            places[rest] = self._remember(flat, np.array([len(ids) for ids in found], dtype=np.int64))
        return places

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's first id (one entry more than texts)."""
        if len(data) == 0:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        if len(self.known) > MAX_KNOWN_PIECES:
            self._forget()
        space = _SPACE[data]
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = (space[1:] & ~space[:-1]) | (_STOP[data[1:]] & _LETTER[data[:-1]])
        # A wide space before an ASCII one belongs to the same run of white space: no cut between them.
        after_wide = np.flatnonzero(cut[3:] & space[3:] & (data[2:-1] >= 0x80)) + 3
        lead = data[after_wide - 3]
        cut[after_wide[(data[after_wide - 2] == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3))]] = False
        cut[1:3] &= data[:2][: len(cut[1:3])] < 0x80
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(running_sums(data), starts, ends)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, ~distinct[-1])[at] != distinct
        if new.any():
            learned = self._learn(data, starts[first[new]], ends[first[new]])
            self.known, self.places = np.insert(self.known, at[new], distinct[new]), np.insert(self.places, at[new], learned)
            at += np.cumsum(new) - new  # moved by the new pieces before them
        piece = self.places[at][inverse]
        counts = self.counts[piece]
        before = np.zeros(len(piece) + 1, dtype=np.int64)
        np.cumsum(counts, out=before[1:])
        where = np.repeat(self.starts[piece] - before[:-1], counts)
        where += np.arange(before[-1])
        return self.ids[where], before[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per Python process, so later tasks start with the pieces that earlier ones met."""
    return TextEncoder(definition)


def with_end_tokens(ids: np.ndarray, firsts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text, and the texts' new first positions."""
    return np.insert(ids, firsts[1:], end_id), firsts + np.arange(len(firsts))

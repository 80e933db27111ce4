"""Packs documents into training sequences of a fixed length without reordering them.

All tokens of a partition form one stream in stored order. A dynamic program
chooses where to cut it: each sequence costs its padding plus a penalty for
what its last cut interrupts (nothing at a document's end, little at a
sentence's end, more at a comma's, much elsewhere). The best earlier cut for every
possible cut is the front of a monotone queue, so the program is linear in the
number of possible cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from firstvisit.llm.rolling import text_chunks
from firstvisit.llm.tokens import TextEncoder, text_encoder, tokenizer_json, with_end_tokens

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)
_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.list_(pa.int32()))]
)


@dataclass(frozen=True)
class PackingCosts:
    """Sequence length, and penalties in tokens of padding for cutting a document."""

    length: int = 1024
    sentence_cut: int = 4
    clause_cut: int = 12
    inner_cut: int = 64


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indexes into ``places`` of the cheapest cuts, first and last included.

    ``places`` are token positions in ascending order, no two further apart
    than ``length``; ``penalties`` is the cost of cutting at each.
    """
    place, extra = places.tolist(), penalties.tolist()
    best_from = [0] * len(place)
    queue = deque([(place[0], 0, place[0])])  # cost of a cut plus its place, the cut, its place
    for i in range(1, len(place)):
        here = place[i]
        while queue[0][2] < here - length:
            queue.popleft()
        value, best_from[i], _ = queue[0]
        value += length + extra[i]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i, here))
    cuts = [len(place) - 1]
    while cuts[-1]:
        cuts.append(best_from[cuts[-1]])
    return cuts[::-1]


def possible_cuts(clause_ends: np.ndarray, sentence_ends: np.ndarray, document_ends: np.ndarray,
                  costs: PackingCosts) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut and their penalties; a longer stretch gets cuts at the full length."""
    places = np.unique(np.concatenate([[0], clause_ends, sentence_ends, document_ends]))
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > costs.length)
    if len(wide):
        inner = [np.arange(places[i] + costs.length, places[i + 1], costs.length) for i in wide]
        forced = np.concatenate(inner)
        places = np.union1d(places, forced)
    else:
        forced = np.zeros(0, dtype=np.int64)
    penalties = np.full(len(places), costs.clause_cut, dtype=np.int64)
    penalties[np.searchsorted(places, sentence_ends)] = costs.sentence_cut
    penalties[np.searchsorted(places, forced)] = costs.inner_cut
    penalties[np.searchsorted(places, document_ends)] = 0
    return places, penalties


class _Stream:
    """The tokens of one partition that are not yet in a finished sequence."""

    def __init__(self, encoder: TextEncoder, costs: PackingCosts, first_sequence: int, with_ids: bool):
        self.costs, self.sequence, self.with_ids = costs, first_sequence, with_ids
        self.stops = np.array([token[-1:] in (".", "!", "?") for token in encoder.strings])
        self.commas = np.array([token[-1:] in (",", ";", ":", "|") for token in encoder.strings])
        self.opens = np.array([token[:1] in ("Ġ", "Ċ") for token in encoder.strings])
        self.breaks = np.array(["Ċ" in token for token in encoder.strings])
        self.ids = np.zeros(0, dtype=np.uint32)
        self.doc_ids: list[int | None] = []
        self.totals = np.zeros(0, dtype=np.int64)  # tokens of each document
        self.done = np.zeros(0, dtype=np.int64)  # of them, those already in finished sequences
        self.firsts = np.zeros(1, dtype=np.int64)  # where each document's tokens begin here

    def add(self, doc_ids: list[int | None], ids: np.ndarray, firsts: np.ndarray) -> None:
        self.doc_ids += doc_ids
        self.totals = np.concatenate([self.totals, np.diff(firsts)])
        self.done = np.concatenate([self.done, np.zeros(len(doc_ids), dtype=np.int64)])
        self.firsts = np.concatenate([self.firsts, self.firsts[-1] + firsts[1:]])
        self.ids = np.concatenate([self.ids, ids])

    def pack(self, last: bool) -> pa.RecordBatch | None:
        """Pieces of all finished sequences; the last two stay open unless the stream ends."""
        if len(self.ids) == 0:
            return None
        follows = np.append(self.opens[self.ids[1:]], True)
        sentence_ends = np.flatnonzero((self.stops[self.ids] & follows) | self.breaks[self.ids]) + 1
        clause_ends = np.flatnonzero(self.commas[self.ids] & follows) + 1
        places, penalties = possible_cuts(clause_ends, sentence_ends, self.firsts[1:], self.costs)
        cuts = places[choose_cuts(places, penalties, self.costs.length)]
        if not last:
            cuts = cuts[:-2]
        if len(cuts) < 2:
            return None
        end = cuts[-1]
        begins = np.union1d(cuts[:-1], self.firsts[:-1][self.firsts[:-1] < end])
        lengths = np.diff(begins, append=end)
        doc = np.searchsorted(self.firsts, begins, side="right") - 1
        window = np.searchsorted(cuts, begins, side="right") - 1
        little_endian = self.ids.astype("<u4").tobytes()
        columns = {
            "doc_id": pa.array([self.doc_ids[i] for i in doc.tolist()], pa.int64()),
            "start": begins - self.firsts[doc] + self.done[doc],
            "length": lengths,
            "ids_crc32": [zlib.crc32(little_endian[4 * a : 4 * (a + n)]) for a, n in zip(begins.tolist(), lengths.tolist())],
            "doc_tokens": self.totals[doc],
            "sequence_id": self.sequence + window,
            "offset": begins - cuts[window],
        }
        if self.with_ids:
            offsets = pa.array(np.append(begins, end), pa.int32())
            columns["ids"] = pa.ListArray.from_arrays(offsets, pa.array(self.ids[:end].astype(np.int32)))
        else:
            columns["ids"] = pa.nulls(len(begins), pa.list_(pa.int32()))
        self.sequence += len(cuts) - 1
        keep = int(np.searchsorted(self.firsts, end, side="right")) - 1
        self.done = self.done[keep:].copy()
        if len(self.done):
            self.done[0] += end - self.firsts[keep]
        self.doc_ids, self.totals = self.doc_ids[keep:], self.totals[keep:]
        self.firsts = np.maximum(self.firsts[keep:] - end, 0)
        self.ids = self.ids[end:]
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in _ARROW], schema=_ARROW)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0,
                   costs: PackingCosts = PackingCosts(), with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence; the pieces of a sequence, by ``offset``, are its tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document is its ids and ``end_id``; a null or empty text is ``end_id``
    alone, and a null ``doc_id`` stays null. Every id lies in exactly one
    piece. Documents keep their stored order within a partition, and each
    partition ends with at most one short sequence, so no text is shuffled.
    ``ids`` holds the piece's token ids, or null without ``with_ids``. An
    empty table gives no rows.
    """
    definition = tokenizer_json(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        stream = _Stream(encoder, costs, TaskContext.get().partitionId() << 40, with_ids)
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, data, offsets in text_chunks(batch.column("text")):
                ids, firsts = with_end_tokens(*encoder.encode(data, offsets), end_id)
                stream.add(names[first : first + len(offsets) - 1], ids, firsts)
                if (packed := stream.pack(last=False)) is not None:
                    yield packed
        if (packed := stream.pack(last=True)) is not None:
            yield packed

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(pack, PIECES)

"""Stores corpora as compressed token ids and reads them back.

A store is a Parquet table of segments. A segment holds some whole documents:
their ids and lengths, the frequencies of its token ids, and its ids in blocks
of ``BLOCK`` tokens. Every block is coded on its own, starting from a fresh
state, and carries a checksum, so a damaged block is found and costs no other.

Within a block an adaptive model predicts each id from three contexts: the id
last seen after the two ids before, the id last seen after the one before, and
the frequencies of all ids in the segment. Each prediction gets a share of the
probability that follows its recent success, and a range coder turns the
mixture into bits. All blocks of a segment advance together, one token a step,
as NumPy vectors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.llm.rolling import text_chunks
from firstvisit.llm.tokens import text_encoder, tokenizer_json, with_end_tokens

BLOCK = 1024
SEGMENT_TOKENS = 1 << 21
MAX_COUNTED_ID = 1 << 22

SEGMENTS = (
    "part int, first_token long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "model binary, blocks array<binary>, checksums array<long>"
)
_SEGMENT_ARROW = pa.schema([
    ("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("model", pa.binary()), ("blocks", pa.list_(pa.binary())),
    ("checksums", pa.list_(pa.int64())),
])

_BITS = 20  # of the probability scale, or as many as give every id a sixteen-fold least frequency
_SLOTS = 1 << 9  # remembered contexts of each order in a block
# Share of the scale for a prediction that was right this often in a row, for the longer and the shorter context.
# Together they leave a sixteenth, so an id of the least frequency, 16, keeps a whole step of the scale.
_LONG = [0.02, 0.45, 0.7, 0.8, 0.83, 0.84, 0.85, 0.86]
_SHORT = [0.004, 0.02, 0.03, 0.04, 0.05, 0.06, 0.07, 0.07]
_NEXT = np.array([1, 2, 3, 4, 5, 6, 7, 7], dtype=np.uint32)
_U = np.uint64


class _Frequencies:
    """The order-0 model of a segment: frequencies of the used ids, scaled to a sum of ``2**bits``, each at least 16."""

    def __init__(self, ids: np.ndarray, scaled: np.ndarray):
        self.ids, self.scaled = ids, scaled
        self.below = np.zeros(len(ids) + 1, dtype=np.uint64)
        np.cumsum(scaled, out=self.below[1:])
        self.bits = int(self.below[-1]).bit_length() - 1
        self.shares = (np.array([_LONG, _SHORT]) * (1 << self.bits)).astype(np.uint64)

    @classmethod
    def count(cls, tokens: np.ndarray) -> tuple[_Frequencies, np.ndarray]:
        """The model of these tokens, and the tokens as ranks among the used ids."""
        if tokens.max() < MAX_COUNTED_ID:  # as in any usual vocabulary, which saves sorting the tokens
            counts = np.bincount(tokens)
            ids, ranks = np.flatnonzero(counts), (np.cumsum(counts > 0) - 1)[tokens]
            counts = counts[ids]
        else:
            ids, ranks, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        scale = 1 << max(_BITS, (32 * len(ids)).bit_length() - 1)
        scaled = 16 + counts * (scale - 16 * len(ids)) // counts.sum()
        scaled[np.argmax(scaled)] += scale - scaled.sum()
        return cls(ids.astype(np.uint32), scaled.astype(np.int64)), ranks

    def to_bytes(self) -> bytes:
        return zlib.compress(np.stack([self.ids, self.scaled.astype(np.uint32)]).astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> _Frequencies:
        ids, scaled = np.frombuffer(zlib.decompress(data), dtype="<u4").reshape(2, -1)
        return cls(ids, scaled.astype(np.int64))


class _Contexts:
    """What each block remembers after a context: the rank seen last, times 8, plus how often in a row it was right."""

    def __init__(self, blocks: int, shares: np.ndarray):
        self.shares = shares
        self.seen = np.zeros((2, blocks * _SLOTS), dtype=np.uint32)
        self.base = np.arange(blocks, dtype=np.int64) * _SLOTS
        self.one = np.zeros(blocks, dtype=np.int64)
        self.two = np.zeros(blocks, dtype=np.int64)

    def predict(self, live: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both predictions and where their shares of the scale end."""
        one, base = self.one[:live], self.base[:live]
        self.places = (base + ((one * 40503 + self.two[:live] * 10007 >> 3) & (_SLOTS - 1)), base + (one & (_SLOTS - 1)))
        self.found = tuple(seen.take(place) for seen, place in zip(self.seen, self.places))
        end = self.shares[0].take(self.found[0] & 7)
        return self.found[0] >> 3, self.found[1] >> 3, end, end + self.shares[1].take(self.found[1] & 7)

    def learn(self, rank: np.ndarray) -> None:
        fresh = rank.astype(np.uint32) << 3
        for seen, place, found in zip(self.seen, self.places, self.found):
            streak = found ^ fresh  # below 8: the same rank
            seen[place] = np.where(streak < 8, fresh + _NEXT.take(streak & 7), fresh)
        self.two[: len(rank)] = self.one[: len(rank)]
        self.one[: len(rank)] = rank


def _lanes(n_tokens: int) -> tuple[int, np.ndarray]:
    """Number of blocks, and how many blocks still have a token at each step (only the last may be short)."""
    blocks = -(-n_tokens // BLOCK)
    live = np.full(min(BLOCK, n_tokens), blocks)
    live[n_tokens - (blocks - 1) * BLOCK :] = blocks - 1
    return blocks, live


def encode_blocks(tokens: np.ndarray) -> tuple[bytes, list[bytes], list[int]]:
    """The frequencies, the coded blocks and the blocks' checksums of some tokens (one at least)."""
    frequencies, ranks = _Frequencies.count(tokens)
    blocks, live = _lanes(len(tokens))
    grid = np.zeros(blocks * BLOCK, dtype=np.uint32)
    grid[: len(tokens)] = ranks
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK).T)
    contexts, bits = _Contexts(blocks, frequencies.shares), _U(frequencies.bits)
    scale = _U(1) << bits
    low, width = np.zeros(blocks, dtype=np.uint64), np.full(blocks, 1 << 48, dtype=np.uint64)
    digits = np.zeros((blocks, 2 * len(live) + 4), dtype=np.uint32)
    flat, at = digits.reshape(-1), np.arange(blocks, dtype=np.int64) * digits.shape[1]
    begin = at.copy()
    below, above = frequencies.below, frequencies.below[1:]
    for step, n in enumerate(live.tolist()):
        rank = grid[step, :n]
        first, second, end_first, end_second = contexts.predict(n)
        rest = scale - end_second
        is_first, is_second = first == rank, second == rank
        start = np.where(is_second, end_first, end_second + (below.take(rank) * rest >> bits))
        stop = np.where(is_second, end_second, end_second + (above.take(rank) * rest >> bits))
        start *= ~is_first
        stop = np.where(is_first, end_first, stop)
        unit = width[:n] >> bits
        low[:n] += unit * start
        width[:n] = unit * (stop - start)
        while len(small := np.flatnonzero(width[:n] < _U(1 << 32))):
            flat[at[small]] = low[small] >> _U(32)
            at[small] += 1
            low[small] = (low[small] & _U(0xFFFFFFFF)) << _U(16)
            width[small] <<= _U(16)
        contexts.learn(rank)
    for shift in (32, 16, 0):
        flat[at] = low >> _U(shift) if shift == 32 else (low >> _U(shift)) & _U(0xFFFF)
        at += 1
    while (carry := digits >> 16).any():
        digits &= 0xFFFF
        digits[:, :-1] += carry[:, 1:]
    sizes = at - begin
    coded = [digits[i, :n].astype("<u2").tobytes() for i, n in enumerate(sizes.tolist())]
    raw = tokens.astype("<u4").tobytes()
    return frequencies.to_bytes(), coded, [zlib.crc32(raw[4 * BLOCK * i : 4 * BLOCK * (i + 1)]) for i in range(blocks)]


def decode_blocks(model: bytes, coded: list[bytes], checksums: list[int], n_tokens: int) -> np.ndarray:
    """The tokens of a segment; raises ValueError naming the first block that doesn't match its checksum."""
    frequencies = _Frequencies.from_bytes(model)
    blocks, live = _lanes(n_tokens)
    longest = max(len(c) for c in coded) // 2 + 4
    digits = np.zeros((blocks, longest), dtype=np.uint64)
    for i, c in enumerate(coded):
        digits[i, : len(c) // 2] = np.frombuffer(c, dtype="<u2")
    flat, at = digits.reshape(-1), np.arange(blocks, dtype=np.int64) * longest + 3
    last = np.arange(1, blocks + 1, dtype=np.int64) * longest - 1
    code = (digits[:, 0] << _U(32)) | (digits[:, 1] << _U(16)) | digits[:, 2]
    width = np.full(blocks, 1 << 48, dtype=np.uint64)
    grid = np.zeros((BLOCK, blocks), dtype=np.uint32)
    contexts, below, above = _Contexts(blocks, frequencies.shares), frequencies.below, frequencies.below[1:]
    bits, slot = _U(frequencies.bits), np.repeat(np.arange(len(frequencies.ids), dtype=np.uint32), frequencies.scaled)
    scale = _U(1) << bits
    for step, n in enumerate(live.tolist()):
        first, second, end_first, end_second = contexts.predict(n)
        unit = width[:n] >> bits
        value = np.minimum(code[:n] // unit, scale - _U(1))
        rest = scale - end_second
        inner = np.maximum(value, end_second) - end_second
        rank = slot.take((((inner + _U(1)) << bits) - _U(1)) // rest)
        is_first, is_second = value < end_first, value < end_second
        start = np.where(is_second, end_first, end_second + (below.take(rank) * rest >> bits))
        stop = np.where(is_second, end_second, end_second + (above.take(rank) * rest >> bits))
        start *= ~is_first
        stop = np.where(is_first, end_first, stop)
        rank = np.where(is_first, first, np.where(is_second, second, rank))
        code[:n] -= unit * start
        width[:n] = unit * (stop - start)
        while len(small := np.flatnonzero(width[:n] < _U(1 << 32))):
            code[small] = (code[small] << _U(16)) | flat[np.minimum(at[small], last[small])]
            at[small] += 1
            width[small] <<= _U(16)
        grid[step, :n] = rank
        contexts.learn(rank)
    tokens = frequencies.ids[np.ascontiguousarray(grid.T).reshape(-1)[:n_tokens]]
    raw = tokens.astype("<u4").tobytes()
    for i, expected in enumerate(checksums):
        if zlib.crc32(raw[4 * BLOCK * i : 4 * BLOCK * (i + 1)]) != expected:
            raise ValueError(f"block {i} of {blocks} is damaged")
    return tokens


def token_segments(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Documents in ascending ``doc_id`` order as segments of coded token ids (see ``SEGMENTS``).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document is its ids and ``end_id``; a null or empty text is ``end_id``
    alone. A null ``doc_id`` stays null and comes first. ``part`` ascends with
    ``doc_id``; ``first_token`` counts from the part's start. An empty table
    gives no segments.
    """
    definition = tokenizer_json(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = text_encoder(definition), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        ids, lengths, waiting = [], [], 0

        def segment() -> pa.RecordBatch:
            model, coded, checksums = encode_blocks(np.concatenate(ids))
            row = [part, written, waiting, names, np.concatenate(lengths).tolist(), model, coded, checksums]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SEGMENT_ARROW)], schema=_SEGMENT_ARROW)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, data, offsets in text_chunks(batch.column("text")):
                found, firsts = with_end_tokens(*encoder.encode(data, offsets), end_id)
                names += doc_ids[first : first + len(offsets) - 1]
                ids.append(found.astype(np.uint32))
                lengths.append(np.diff(firsts))
                waiting += len(found)
                if waiting >= SEGMENT_TOKENS:
                    yield segment()
                    written += waiting
                    names, ids, lengths, waiting = [], [], [], 0
        if waiting:
            yield segment()

    ordered = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").mapInArrow(encode, SEGMENTS)


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Writes the documents' token ids to a new store at ``path``, which must not exist."""
    token_segments(docs, tokenizer, end_id).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, ids."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    later = parts.select(F.col("part").alias("earlier"), F.col("n"))
    # One row per part: their running total tells where each part begins.
    begins = {}
    total = 0
    for row in later.orderBy("earlier").toLocalIterator():
        begins[row["earlier"]] = total
        total += row["n"]
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = decode_blocks(row["model"], row["blocks"], row["checksums"], row["n_tokens"])
                firsts = np.concatenate([[0], np.cumsum(row["doc_lengths"])]).astype(np.int64)
                raw = ids.astype("<u4").tobytes()
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
                lists = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(ids.astype(np.int32)))
                start = begins[row["part"]] + row["first_token"] + firsts[:-1]
                columns = [pa.array(row["doc_ids"], pa.int64()), start, np.diff(firsts), crc, lists]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c
                                                  for c, f in zip(columns, schema)], schema=schema)

    return segments.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")

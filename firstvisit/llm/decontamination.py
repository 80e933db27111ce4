"""Finds passages of benchmark items in training texts, also with some words replaced.

Every stretch of eight words is hashed under fixed masks that ignore some of
its positions, so a replaced word spoils only the masks that look at it.
Hashes met in a benchmark item lead to an alignment of text and item, which is
then compared word by word. Words left out of or put into a passage shift its
rest, so neighbouring alignments with one item are counted together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.llm.rolling import mix, text_chunks, words_of

# Word positions that each mask looks at. Together they find every item of eight or more words, and every
# stretch of up to 20, in which a fifth of the words are replaced, wherever these stand.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 3, 5, 6, 7), (0, 1, 2, 3, 4, 5), (0, 1, 2, 5, 6, 7), (0, 1, 2, 4, 5, 6), (0, 2, 3, 5, 6, 7),
         (0, 1, 2, 3, 4, 6))
# Items with fewer words are looked up whole, but for any one word.
SHORT_MASKS = {n: tuple(tuple(i for i in range(n) if i != gone) for gone in range(n)) for n in (5, 6, 7)}

# So many equal words in a row are an overlap, however short the excerpt.
EXACT_WORDS = 13

# Benchmark text held by each task at a time; a larger benchmark is compared in several passes.
SLICE_BYTES = 32 << 20

OVERLAPS = "doc_id long, item_id long, first_word long, n_words int, n_equal int"
_ARROW = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                    ("n_words", pa.int32()), ("n_equal", pa.int32())])
_FILTER_BITS = 22


def _masked(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of every stretch of words under a mask."""
    count = max(len(words) - mask[-1], 0)
    total = np.full(count, len(mask), dtype=np.uint64)
    for place in mask:
        total = (total ^ words[place : place + count]) * np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(29)
    return mix(total)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Words of benchmark items and the sorted mask hashes of their stretches."""

    item_ids: list[int | None]
    words: np.ndarray
    firsts: np.ndarray
    masks: tuple[tuple[int, ...], ...]
    hashes: np.ndarray
    places: np.ndarray  # word position of each hash
    present: np.ndarray  # whether any hash begins with these bits

    @classmethod
    def build(cls, item_ids: list[int | None], texts: pa.Array) -> BenchmarkIndex:
        words, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
        for _, data, offsets in text_chunks(texts):
            found, firsts = words_of(data, offsets)
            words.append(found)
            counts.append(np.diff(firsts))
        words, firsts = np.concatenate(words), np.cumsum(np.concatenate(counts))
        sizes = np.diff(firsts)
        masks, hashes, places = [], [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        short = [(mask, n) for n in SHORT_MASKS if (sizes == n).any() for mask in SHORT_MASKS[n]]
        for mask, size in (*((mask, None) for mask in MASKS), *short):
            stretches = _masked(words, mask)
            left = np.repeat(firsts[1:], sizes) - np.arange(len(words))
            fits = left[: len(stretches)] > mask[-1]
            if size:
                fits &= (np.repeat(sizes, sizes)[: len(stretches)] == size) & (left[: len(stretches)] == size)
            masks.append(mask)
            places.append(np.flatnonzero(fits))
            hashes.append(stretches[places[-1]])
        hashes, places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(item_ids, words, firsts, tuple(masks), hashes[order], places[order], present)

    def alignments(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Distinct (text, item, text position of the item's first word) with a common mask hash."""
        found = [np.zeros((0, 3), dtype=np.int64)]
        for mask in self.masks:
            hashes = _masked(words, mask)
            at = np.flatnonzero(self.present[hashes >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(self.hashes, hashes[at], side=side) for side in ("left", "right"))
            at, low, n = at[high > low], low[high > low], (high - low)[high > low]
            place = self.places[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            at = np.repeat(at, n)
            text = np.searchsorted(firsts, at, side="right") - 1
            item = np.searchsorted(self.firsts, place, side="right") - 1
            inside = at + mask[-1] < firsts[text + 1]
            found.append(np.stack([text, item, at - place + self.firsts[item]], axis=1)[inside])
        return np.unique(np.concatenate(found), axis=0)

    def overlap(self, words: np.ndarray, text: tuple[int, int], item: int, begins: list[int], window: int,
                share: float) -> tuple[int, int, int] | None:
        """First word, words and equal words of the stretch where text and item agree well enough, if any.

        ``begins`` are the ascending places of the item's first word in neighbouring alignments.
        """
        first, size = self.firsts[item], self.firsts[item + 1] - self.firsts[item]
        equal = np.zeros(begins[-1] + size - begins[0], dtype=bool)
        met = []
        for begin in begins:
            a, b = max(begin, text[0]), min(begin + size, text[1])
            same = np.flatnonzero(words[a:b] == self.words[first + a - begin : first + b - begin]) + a
            equal[same - begins[0]] = True
            met.append((same, same - begin))
        sums = np.concatenate([[0], np.cumsum(equal)])
        part = min(window, size)
        enough = math.ceil(share * part - 1e-9)
        good = [(int(found[0]), int(found[-1]) + n) for n, least in ((part, enough), (EXACT_WORDS, EXACT_WORDS))
                if len(found := np.flatnonzero(sums[n:] - sums[:-n] >= least))]
        if not good:
            return None
        low = max(min(a for a, _ in good) + begins[0], text[0])
        high = min(max(b for _, b in good) + begins[0], text[1])
        n_equal = int(sums[high - begins[0]] - sums[low - begins[0]])
        if len(begins) > 1:
            # A word of the item counts once, however often the text repeats it.
            n_equal = min(n_equal, len(np.unique(np.concatenate([place[(at >= low) & (at < high)] for at, place in met]))))
        return (low - text[0], high - low, n_equal) if n_equal >= min(enough, EXACT_WORDS) else None


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 20, share: float = 0.8,
                       slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row per document, benchmark item and place where they agree in most words of a stretch.

    A stretch is ``window`` words long, or the whole item if that is shorter;
    at least ``share`` of its words must be equal, ignoring case and
    punctuation. ``EXACT_WORDS`` equal words in a row are enough, too. Words
    may also be left out or put in, as many as a stretch may lack. Items with fewer than five words match nothing; so do null
    and empty texts. ``docs`` needs ``doc_id`` and ``text``, ``benchmark``
    ``item_id`` and ``text``; other columns are ignored. ``first_word`` counts
    the document's words from 0.

    Tasks hold the benchmark in slices of about ``slice_bytes``; one pass over
    the documents compares them with one slice.
    """
    spark = docs.sparkSession
    items = benchmark.selectExpr("cast(item_id as long) item_id", "cast(text as string) text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(size / slice_bytes))
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").where("text is not null")

    shift = window - math.ceil(share * window - 1e-9)

    def compare(index) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: BenchmarkIndex = index.value
            for batch in batches:
                rows, names = [], batch.column("doc_id").to_pylist()
                for first, data, offsets in text_chunks(batch.column("text")):
                    words, firsts = words_of(data, offsets)
                    hits = known.alignments(words, firsts)
                    steps = np.diff(hits, axis=0)
                    edges = np.flatnonzero((steps[:, 0] != 0) | (steps[:, 1] != 0) | (steps[:, 2] > shift)) + 1
                    for near in np.split(hits, edges) if len(hits) else []:
                        text, item = near[0, :2].tolist()
                        span = (int(firsts[text]), int(firsts[text + 1]))
                        if found := known.overlap(words, span, item, near[:, 2].tolist(), window, share):
                            rows.append((names[first + text], known.item_ids[item], *found))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_ARROW)],
                                                 schema=_ARROW)

        return texts.mapInArrow(scan, OVERLAPS)

    found = []
    for number in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number).toArrow()
        found.append(compare(spark.sparkContext.broadcast(BenchmarkIndex.build(part["item_id"].to_pylist(), part["text"]))))
    return reduce(DataFrame.unionAll, found)

"""Finds toxic passages in whole texts and turns them into a calibrated score.

Words are reduced to their first bytes, a crude stem that joins inflected and
compound forms. Stems get the log-odds of standing in toxic rather than clean
labelled texts, shrunk by a Dirichlet prior in proportion to their overall
frequency; all stems whose log-odds are not significant count slightly
against. A linear scan finds every maximal-scoring segment of a text. How
surprising a segment of score S is in n clean words follows an extreme-value
law: about K * n * exp(-lambda * S) such segments are expected, with K and
lambda fitted to the segments of clean labelled texts. The surprise of a text
is the inverse of that number, summed over its segments; a rising curve
through the shares of toxic texts among equally surprising labelled ones turns
it into a chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.llm.rolling import text_chunks, words_of

STEM_BYTES = 6

# Stems are counted by the upper bits of their hashes, which bounds the model's size.
WORD_BITS = 20
MAX_LABELLED = 500_000

# Fewer segments in clean texts than this say too little about how fast their scores fall off.
MIN_SEGMENTS = 30

SCORES = "doc_id long, score double, n_words long, passages array<struct<first_word:int,last_word:int,score:double>>"
_PASSAGES = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
_ARROW = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("n_words", pa.int64()), ("passages", _PASSAGES)])


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of significant words by hash bucket (0: not significant), and the calibration."""

    weights: np.ndarray
    drift: float  # what any other word takes off a segment
    decay: float  # lambda of the extreme-value law
    density: float  # K of the extreme-value law
    surprises: np.ndarray  # ascending surprise of labelled texts
    chances: np.ndarray  # chance that such a text is toxic

    def score(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Chance that a text with these segments is toxic."""
        surprise = _surprise([s for *_, s in segments], n_words, self.decay, self.density)
        return float(np.interp(surprise, self.surprises, self.chances))


def _surprise(scores: list[float], n_words: int, decay: float, density: float) -> float:
    """Logarithm of how much rarer than once such segments are in clean text of this length; 0 without any."""
    return math.log1p(sum(math.exp(min(decay * s, 300.0)) for s in scores) / (density * max(n_words, 1)))


def _rising_shares(surprise: np.ndarray, toxic: np.ndarray, bin_size: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest surprise of neighbouring groups, merged until their shares of toxic texts rise, and the shares."""
    silent = surprise <= 0
    order = np.flatnonzero(~silent)[np.argsort(surprise[~silent], kind="stable")]
    groups = [np.flatnonzero(silent), *np.array_split(order, max(1, len(order) // bin_size))]
    merged: list[list[float]] = []  # texts, toxic ones, least and greatest surprise
    for group in groups:
        if not len(group):
            continue
        merged.append([len(group), toxic[group].sum(), surprise[group].min(), surprise[group].max()])
        while len(merged) > 1 and merged[-2][1] * merged[-1][0] >= merged[-1][1] * merged[-2][0]:
            size, hits, _, greatest = merged.pop()
            merged[-1] = [merged[-1][0] + size, merged[-1][1] + hits, merged[-1][2], greatest]
    if not merged:
        return np.zeros(1), np.full(1, 0.5)
    size, hits, least, greatest = np.array(merged, dtype=float).T
    return np.stack([least, greatest], axis=1).ravel(), np.repeat((hits + 0.5) / (size + 1), 2)


def maximal_segments(positions: list[int], scores: list[float], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first, last, score), in order, in time linear in the positive words.

    ``positions`` are the words with positive ``scores``; every word between
    them costs ``drift``. No segment can be extended or cut to score higher,
    and none overlaps another.
    """
    total, last = 0.0, -1
    stack: list[list] = []  # first, last, sum before the segment, sum after it, nearest earlier with a lower start
    for position, score in zip(positions, scores):
        total -= drift * (position - last - 1)
        last = position
        first, before = position, total
        total += score
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= before:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= total:
                stack.append([first, position, before, total, j])
                break
            first, before = stack[j][0], stack[j][2]
            del stack[j:]
    return [(first, end, after - before) for first, end, before, after, _ in stack]


def _segments(weights: np.ndarray, drift: float, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and maximal segments of every text."""
    for _, data, offsets in text_chunks(column):
        hashes, firsts = words_of(data, offsets, STEM_BYTES)
        scores = weights[(hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)]
        hits = np.flatnonzero(scores)
        bounds = np.searchsorted(hits, firsts).tolist()
        values, firsts = scores[hits].tolist(), firsts.tolist()
        places = hits.tolist()
        for i in range(len(offsets) - 1):
            a, b, origin = bounds[i], bounds[i + 1], firsts[i]
            found = maximal_segments([p - origin for p in places[a:b]], values[a:b], drift) if b > a else []
            yield firsts[i + 1] - origin, found


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each stem in the clean and toxic texts of a batch, and numbers of such texts that have it."""
    size = 1 << WORD_BITS
    for batch in batches:
        toxic = np.array(batch.column("toxic"), dtype=np.int64)
        counts = np.zeros((4, size), dtype=np.int64)
        for first, data, offsets in text_chunks(batch.column("text")):
            hashes, firsts = words_of(data, offsets, STEM_BYTES)
            text = np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(firsts))
            stems = (text << WORD_BITS) | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
            for row, found in ((0, stems), (2, np.unique(stems))):
                kind = toxic[found >> WORD_BITS]
                for k in (0, 1):
                    counts[row + k] += np.bincount(found[kind == k] & (size - 1), minlength=size)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], names=_COUNTS)


_COUNTS = ["stem", "clean", "toxic", "clean_texts", "toxic_texts"]


def _decay(weights: np.ndarray, shares: np.ndarray, drift: float) -> float:
    """The positive root of E[exp(root * score)] = 1 over words of clean text."""
    low, high = 1e-3, 64.0
    for _ in range(60):
        middle = (low + high) / 2
        expected = (shares * np.exp(np.minimum(middle * weights, 600))).sum() + (1 - shares.sum()) * math.exp(-middle * drift)
        low, high = (middle, high) if expected < 1 else (low, middle)
    return low


def fit_toxicity(docs: DataFrame, labels: DataFrame, significance: float = 2.5, prior_share: float = 0.1,
                 drift: float = 0.5, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learns word scores and their calibration from labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). Up to
    ``max_labelled`` labelled documents are used, chosen by a hash of their
    ids. Without labels of both kinds no word is significant, and every text
    scores about the share of toxic labels.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.expr("cast(text as string) text"), F.expr("cast(toxic as int) toxic"))
    counts = texts.mapInArrow(_word_counts, ", ".join(f"{name} long" for name in _COUNTS))
    # At most 2**WORD_BITS rows, whatever the corpus.
    table = counts.groupBy("stem").agg(*(F.sum(name).alias(name) for name in _COUNTS[1:])).toArrow()
    stem, clean, toxic, clean_texts, toxic_texts = (np.array(table[name], dtype=np.int64) for name in _COUNTS)
    weights, decay = np.zeros(1 << WORD_BITS), 1.0
    if toxic.sum() and clean.sum():
        prior = prior_share * (toxic + clean)
        odds = np.log((toxic + prior) / (toxic.sum() + prior.sum())) - np.log((clean + prior) / (clean.sum() + prior.sum()))
        # A text that repeats a word is one witness, so texts decide what is significant.
        seen = prior_share * (toxic_texts + clean_texts)
        clear = odds / np.sqrt(1 / (toxic_texts + seen) + 1 / (clean_texts + seen)) >= significance
        weights[stem[clear]] = odds[clear]
        decay = _decay(odds[clear], clean[clear] / clean.sum(), drift)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_segments(weights, drift, batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([n for n, _ in found], pa.int64()), pa.array(
                [[s for *_, s in segments] for _, segments in found], pa.list_(pa.float64()))], names=["toxic", "words", "scores"])

    # One short row per labelled text, of which there are at most max_labelled.
    fitted = texts.mapInArrow(find, "toxic int, words long, scores array<double>").toArrow()
    is_toxic, words, scores = np.array(fitted["toxic"], dtype=float), fitted["words"].to_pylist(), fitted["scores"].to_pylist()
    by_chance = np.array([s for kind, segments in zip(is_toxic, scores) if not kind for s in segments])
    least = by_chance.min(initial=math.inf) if len(by_chance) else 0.0
    if len(by_chance) >= MIN_SEGMENTS:
        decay = min(decay, 1 / max(by_chance.mean() - least, 1e-3))
    clean_words = sum(n for kind, n in zip(is_toxic, words) if not kind)
    density = (len(by_chance) + 1) * math.exp(decay * least) / (clean_words + 1)
    surprises = np.array([_surprise(s, n, decay, density) for s, n in zip(scores, words)], dtype=float)
    return ToxicityModel(weights.astype(np.float32), drift, decay, density, *_rising_shares(surprises, is_toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: its score from 0 to 1 and every toxic passage, as word positions and segment scores.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts have no words and no passages and get the score of a text
    without toxic words. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            found = list(_segments(fitted.weights, fitted.drift, batch.column("text")))
            columns = [batch.column("doc_id"), [fitted.score(s, n) for n, s in found], [n for n, _ in found],
                       [[{"first_word": a, "last_word": b, "score": x} for a, b, x in s] for _, s in found]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, _ARROW)],
                                             schema=_ARROW)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(score, SCORES)

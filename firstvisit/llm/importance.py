"""Samples documents that resemble a target corpus, by importance resampling.

Two generative models over hashed byte n-grams, one of good text and one of
the raw corpus, give each document a log-likelihood ratio. Gumbel noise added
to it makes the top k a sample without replacement whose weights are the
ratios.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.llm.rolling import running_sums, text_chunks, window_hashes
from firstvisit.llm.tables import written

GRAM_BYTES = 4
BUCKET_BITS = 16
MAX_TARGET = 500_000


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram start, and whether the n-gram lies within one text."""
    buckets = (window_hashes(running_sums(data), GRAM_BYTES) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(buckets)]
    return buckets, np.arange(len(buckets)) + GRAM_BYTES <= ends


def _counts(texts: DataFrame) -> np.ndarray:
    """Number of n-grams in each bucket over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column("text")):
                buckets, inside = _grams(data, offsets)
                total += np.bincount(buckets[inside], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(1 << BUCKET_BITS)
    # At most 2**BUCKET_BITS rows, whatever the corpus.
    table = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, log_ratio) of every document: how much likelier its n-grams are in ``target`` than in ``docs``.

    Both need ``text``, ``docs`` also ``doc_id``; other columns are ignored.
    Null texts and texts shorter than an n-gram have ratio 0.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    wanted, raw = _counts(target.selectExpr("cast(text as string) text")), _counts(texts.select("text"))
    ratio = np.log((wanted + 0.5) / (wanted.sum() + 0.5 * len(wanted))) - np.log((raw + 0.5) / (raw.sum() + 0.5 * len(raw)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for _, data, offsets in text_chunks(batch.column("text")):
                buckets, inside = _grams(data, offsets)
                running = np.concatenate([[0.0], np.cumsum(ratio[buckets] * inside)])
                at = np.minimum(offsets, len(running) - 1)
                sums.append(running[at[1:]] - running[at[:-1]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(sums))], names=["doc_id", "log_ratio"])

    return texts.mapInArrow(weigh, "doc_id long, log_ratio double")


def top_rows(rows: DataFrame, column: str, k: int, bins: int = 10_000) -> DataFrame:
    """The ``k`` rows with the greatest ``column``, ties by doc_id, without sorting them all in one place.

    Counts in ever finer bins find the value where the k-th row lies.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return rows.limit(0)
    above, value = 0, F.col(column)
    while True:
        bucket = F.least(F.floor((value - low) / ((high - low) / bins or 1.0)), F.lit(bins - 1))
        counts = dict(rows.where(value.between(low, high)).groupBy(bucket.alias("bin")).count().collect())
        for number in sorted(counts, reverse=True):
            if above + counts[number] >= k:
                break
            above += counts[number]
        within = rows.where(value.between(low, high)).withColumn("_bin", bucket)
        if counts[number] <= bins or len(counts) == 1:
            rest = within.where(F.col("_bin") == number).orderBy(value.desc(), "doc_id").limit(k - above).drop("_bin")
            return rows.where(value > high).unionAll(within.where(F.col("_bin") > number).drop("_bin")).unionAll(rest)
        low, high = within.where(F.col("_bin") == number).agg(F.min(column), F.max(column)).first()


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 11) -> DataFrame:
    """A sample of ``share`` of the documents: doc_id, log_ratio and the noisy key that decided.

    The same seed draws the same sample. Every document can be drawn; one far
    from the target hardly ever is.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = written(importance(docs, target).withColumn("key", F.col("log_ratio") - F.log(-F.log(uniform))), "importance")
    return top_rows(keyed, "key", round(share * keyed.count()))

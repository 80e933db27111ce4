"""Removes long passages that occur more than once anywhere in a corpus, byte for byte.

A rolling hash triggers at the least hash of every window of text, which cuts
all texts into phrases at places that depend on the content alone: equal
passages are cut alike. The passages around equal triggers form a dictionary.
Where all passages around a trigger are equal, they repeat as a whole; where
they differ, the dictionary's suffixes are ordered by their fingerprints to
find the ones that begin alike for the full length, each distinct passage once
however often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from firstvisit.llm.rolling import running_sums, sliding_minimum, span_hashes, text_chunks, window_hashes
from firstvisit.llm.tables import written

_REPORT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept_sha256", pa.string()), ("kept", pa.binary())])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one trigger.

    Returns the triggers, the hashes of all bytes of each run, its first
    window and number of windows, and whether its trigger may stand in it
    twice, so that it can repeat itself.
    """
    trigger = length * 3 // 4
    width = length - trigger + 1
    if len(data) < length:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none > 0
    sums = running_sums(data)
    hashes = window_hashes(sums, trigger)
    least = sliding_minimum(hashes, width)
    inside = np.arange(len(least)) + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    begins = np.ones(len(least), dtype=bool)
    begins[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(begins)
    counts = np.diff(edges, append=len(least))
    firsts, counts = edges[inside[edges]], counts[inside[edges]]
    # A place triggers if its hash is the greatest among the least hashes of all windows that hold it.
    padded = np.concatenate([np.full(width - 1, least[0]), least, np.full(width - 1, least[-1])])
    padded[: width - 1], padded[len(padded) - width + 1 :] = 0, 0
    places = np.flatnonzero(hashes == ~sliding_minimum(~padded, width))
    twice = np.flatnonzero((hashes[places[1:]] == hashes[places[:-1]]) & (np.diff(places) < width))
    both = np.zeros(len(least) + 1, dtype=np.int64)
    np.add.at(both, np.maximum(places[twice + 1] - width + 1, 0), 1)
    np.add.at(both, np.minimum(places[twice] + 1, len(least)), -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(both[:-1]) > 0)])
    # Triggers exactly ``width`` apart never share a window, but their windows follow each other in one run.
    repeats = (covered[firsts + counts] > covered[firsts]) | (counts > width)
    return least[firsts], span_hashes(sums, firsts, firsts + counts - 1 + length), firsts, counts, repeats


def _all_phrases(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, data, offsets in text_chunks(batch.column("text")):
                trigger, passage, begins, counts, twice = phrases(data, offsets, length)
                text = np.searchsorted(offsets, begins, side="right") - 1
                columns = [trigger.astype(np.int64), passage.astype(np.int64), rows[first + text],
                           (begins - offsets[text]).astype(np.int32), counts.astype(np.int32), twice]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["trigger", "passage", "row", "first", "windows", "twice"])

    return texts.select("row", "text").mapInArrow(cut, "trigger long, passage long, row long, first int, windows int, twice boolean")


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Fingerprints of all windows in the given runs of each text."""

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, runs = batch.column("row").to_numpy(), batch.column("runs")
            for first, data, offsets in text_chunks(batch.column("text")):
                hashes = window_hashes(running_sums(data), length)
                part = runs.slice(first, len(offsets) - 1)
                text = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                flat = part.flatten()
                begins, counts = flat.field("first").to_numpy().astype(np.int64), flat.field("windows").to_numpy().astype(np.int64)
                text = np.repeat(text, counts)
                at = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at + offsets[text]].astype(np.int64)), pa.array(rows[first + text]),
                                                  pa.array(at.astype(np.int32))], names=["suffix", "row", "first"])

    return texts.select("row", "text", "runs").mapInArrow(list_windows, "suffix long, row long, first int")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document without the bytes that lie in any repeated string of ``length`` bytes.

    A string counts as repeated if it also starts anywhere else, in another
    document or the same one, overlaps included; strings never cross
    documents, and are judged on the input. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and the kept bytes
    (UTF-8, possibly cut within a character). ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored. Null texts are empty. An empty table
    gives no rows.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(cast(text as string), '') text").withColumn(
        "row", F.xxhash64("doc_id", "text"))
    around, same = Window.partitionBy("trigger"), Window.partitionBy("trigger", "passage")
    runs = _all_phrases(texts, length).select(
        "row", "first", "windows",
        (F.count("*").over(same) > 1).alias("whole"),
        (F.col("twice") | (F.min("passage").over(around) < F.max("passage").over(around))).alias("mixed"),
        F.row_number().over(same.orderBy("row", "first")).alias("copy")).where("whole or mixed")
    runs = written(runs, "phrases")
    # Of equal passages, the first stands for all in the dictionary.
    entries = runs.where("mixed and copy = 1").groupBy("row").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    suffixes = _suffixes(texts.join(entries, "row"), length)
    alike = suffixes.withColumn("n", F.count("*").over(Window.partitionBy("suffix"))).where("n > 1")
    spans = runs.where("whole").select("row", "first", "windows").unionAll(alike.select("row", "first", F.lit(1).alias("windows")))
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("runs")):
                data = text.as_py().encode("utf-8")
                if found.is_valid:
                    begins, counts = (found.values.field(name).to_numpy().astype(np.int64) for name in ("first", "windows"))
                    depth = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(depth, begins, 1)
                    np.add.at(depth, begins + counts - 1 + length, -1)
                    removed = np.cumsum(depth[:-1]) > 0
                    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
                    kept = np.frombuffer(data, dtype=np.uint8)[~removed].tobytes()
                else:
                    spans, kept = 0, data
                rows.append((doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_REPORT)], schema=_REPORT)

    return texts.join(spans, "row", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")

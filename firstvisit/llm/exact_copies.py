"""Finds documents whose texts are equal but for white space, comparing the texts themselves.

Every task first combines the equal texts among those it reads, and writes a
catalogue to the shared folder: one row per document, with the text only where
it is new to the task. A directory over the first bits of the texts' hashes
doubles until no bucket of texts is overfull. One task owns each bucket, a
range of hashes; there, texts with the same hash form a chain and are compared
byte by byte. A text that a third of all documents share thus reaches its
owner once per task, not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.llm.tables import written

# Texts that a task remembers while it writes the catalogue, and the most that a bucket holds if its hashes differ.
KNOWN_BYTES = 64 << 20
BUCKET_BYTES = 512 << 20

_SPACES = b" \t\n\x0b\x0c\r"
_CATALOGUE = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("n_chars", pa.int64()), ("text_sha256", pa.string()),
                        ("first", pa.int64()), ("hash", pa.int64()), ("n_bytes", pa.int64()), ("content", pa.binary())])


def _catalogue(docs: DataFrame) -> DataFrame:
    """One row per document; ``first`` is the row of the first equal text in its task, which alone has ``content``."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, known, held = TaskContext.get().partitionId() << 40, {}, 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                text = text.as_py() or ""
                content = text.encode("utf-8").translate(None, _SPACES)
                key = xxhash.xxh3_64_intdigest(content) - (1 << 63)
                chain = known.setdefault(key, [])
                equal = next((entry for entry in chain if entry[0] == content), None)
                if equal is None:
                    equal = content, row, hashlib.sha256(content).hexdigest()
                    chain.append(equal)
                    held += len(content)
                rows.append((doc_id.as_py(), row, len(text), equal[2], equal[1], key, len(content), content if equal[1] == row else None))
                row += 1
                if held > KNOWN_BYTES:
                    known, held = {}, 0
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_CATALOGUE)], schema=_CATALOGUE)

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return texts.mapInArrow(combine, "doc_id long, row long, n_chars long, text_sha256 string, first long, hash long, n_bytes long, content binary")


def bucket_directory(sizes: np.ndarray, capacity: float) -> np.ndarray:
    """The bucket of every hash prefix, given the bytes under each of 2**n prefixes.

    The directory starts as one entry for one bucket. While an overfull bucket
    has only one entry, the directory doubles and the bucket is split. Buckets are numbered in
    the order of their prefixes. A bucket that one of the given prefixes fills
    alone is not split further.
    """
    local = np.zeros(1, dtype=np.int64)  # bits that the hashes of each entry's bucket have in common
    while len(local) < len(sizes):
        depth = len(local).bit_length() - 1
        overfull = (local == depth) & (sizes.reshape(len(local), -1).sum(axis=1) > capacity)
        if not overfull.any():
            break
        local = np.repeat(local + overfull, 2)
    entries = 1 << (len(local).bit_length() - 1 - local)
    return np.cumsum(np.arange(len(local)) % entries == 0) - 1


def _with_buckets(texts: DataFrame) -> tuple[DataFrame, int]:
    """``texts`` with the number of their bucket, and how many buckets there are."""
    spark = texts.sparkSession
    total = texts.agg(F.sum("n_bytes")).first()[0] or 0
    # At least one bucket for every task of a shuffle.
    capacity = min(BUCKET_BYTES, total / int(spark.conf.get("spark.sql.shuffle.partitions")))
    bits = max(total / max(capacity, 1), 1).__ceil__().bit_length() + 2

    def prefix(bits: int):
        return F.shiftrightunsigned("hash", 64 - bits)

    # One row per hash prefix, about eight for each bucket.
    sizes = np.zeros(1 << bits)
    for place, n_bytes in texts.groupBy(prefix(bits)).agg(F.sum("n_bytes")).toLocalIterator():
        sizes[place] = n_bytes
    buckets = bucket_directory(sizes, capacity)
    directory = spark.createDataFrame(pa.table({"prefix": np.arange(len(buckets)), "bucket": buckets}))
    depth = len(buckets).bit_length() - 1
    found = texts.withColumn("prefix", prefix(depth) if depth else F.lit(0).cast("long")).join(directory, "prefix")
    return found, int(buckets[-1]) + 1


def _equal_texts(texts: DataFrame) -> DataFrame:
    """(first, head): texts of several tasks that are equal; the head is the least ``first`` among them."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, entries = None, []
        for batch in batches:
            firsts, heads = [], []
            for key, first, content in zip(batch.column("hash").to_pylist(), batch.column("first").to_pylist(), batch.column("content")):
                content = content.as_buffer()
                if key != last:
                    last, entries = key, []
                head = next((head for head, other in entries if other.equals(content)), None)
                if head is None:
                    entries.append((first, content))
                else:
                    firsts.append(first)
                    heads.append(head)
            yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(heads, pa.int64())], names=["first", "head"])

    placed, buckets = _with_buckets(texts)
    owned = placed.select("bucket", "hash", "first", "content").repartitionById(buckets, F.col("bucket").cast("int"))
    return owned.select("hash", "first", "content").sortWithinPartitions("hash", "first").mapInArrow(chain, "first long, head long")


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are identical without ASCII white space. Of equal
    texts the one with the most characters stays, then the one with the
    smallest doc_id (a null id comes last); ``keep_id`` is its doc_id. Exactly
    one row of a group is kept, also if ids repeat. ``text_sha256`` is the hash
    of the text without white space, in UTF-8.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is empty, and all empty texts are equal. An empty table gives no rows.
    A task holds its longest text about four times, besides ``KNOWN_BYTES``.
    """
    catalogue = written(_catalogue(docs), "catalogue")
    equal = written(_equal_texts(catalogue.where("content is not null").select("hash", "first", "n_bytes", "content")), "equal_texts")
    best = F.struct((-F.col("n_chars")).alias("fewer"), F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    # Rows are counted per task before the texts of different tasks meet.
    texts = catalogue.groupBy("first").agg(F.count("*").alias("size"), F.min(best).alias("best"))
    texts = texts.join(equal, "first", "left").withColumn("head", F.coalesce("head", "first"))
    groups = texts.groupBy("head").agg(F.sum("size").alias("group_size"), F.min("best").alias("best"))
    keep = texts.select("first", "head").join(groups, "head").select(
        "first", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    return catalogue.select("doc_id", "row", "first", "text_sha256").join(keep, "first").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")

"""Groups texts whose sets of word n-grams are nearly equal (Jaccard similarity).

The global order of n-grams (by hash) is cut into fragments, and with it every
text's set. Two sets that are similar enough differ in so few n-grams that at
least one fragment must be equal in both, however the differences fall; equal
fragments therefore find every possible pair, and they are long enough that
texts sharing only some passages rarely meet. Texts that met are first compared
by sketches of a few bits per n-gram, which part most texts that are not similar.
The rest are compared in small groups, their overlaps counted fragment by
fragment and summed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from firstvisit.llm.graph import components
from firstvisit.llm.rolling import mix, running_sums, span_hashes, text_chunks, word_spans
from firstvisit.llm.tables import written

# Texts compared in one task at a time; a larger group is split so that every two of its texts still meet.
GROUP_TEXTS = 1000

# Sketches compared in one task at a time; they take far less room than texts.
GROUP_SKETCHES = 20_000

_SETS = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.int64()), ("fragments", pa.list_(pa.int64())),
                   ("sketches", pa.list_(pa.binary()))])
_U = np.uint64


@dataclass(frozen=True)
class SimilarityRule:
    """Word n-grams of ``words`` words; sets are linked from ``percent`` of their union in common."""

    words: int = 5
    percent: int = 80

    def most_differences(self, size: np.ndarray) -> np.ndarray:
        """N-grams in which a linked set may differ from one of this size, if that is the smaller."""
        return size * (100 - self.percent) // self.percent

    def fragments(self, size_class: np.ndarray) -> np.ndarray:
        """Number of fragments for pairs whose smaller set has from 2**class to 2**(class+1)-1 n-grams."""
        return self.most_differences((2 << size_class) - 1) * 9 // 8 + 1

    def size_classes(self, size: int) -> list[int]:
        """Classes of the smaller set in all pairs that a set of this size can be linked in."""
        own = size.bit_length() - 1
        return [own] if size * self.percent >= 100 << own else [own, own - 1]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text in ascending order, and each text's first position.

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer words has its whole sequence as one n-gram; one without words none.
    """
    starts, ends, firsts = word_spans(data, offsets)
    hashes = span_hashes(running_sums(data, fold_case=True), starts, ends)
    counts = np.diff(firsts)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(firsts[1:], counts) - np.arange(len(hashes))
    first = np.arange(len(hashes)) == np.repeat(firsts[:-1], counts)
    total = np.zeros(len(hashes), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    for i in range(words):
        grown = (total ^ padded[i : i + len(hashes)]) * _U(0x9FB21C651E98DF25)
        grown ^= grown >> _U(31)
        total = np.where(left > i, grown, total)
    keep = (left >= words) | first
    text, total = text[keep], mix(total[keep])
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    text, total = text[fresh], total[fresh]
    return total, np.searchsorted(text, np.arange(len(counts) + 1))


def _fragment_keys(rule: SimilarityRule, hashes: np.ndarray, size_class: int, salt: int) -> tuple[np.ndarray, bool]:
    """Keys of a set's fragments under one cut, and whether another cut is needed.

    Empty fragments are equal in all sets and find nothing. If no more are filled than may differ, the only equal
    ones may be empty; a linked set is then in the same position, and both try the next cut.
    """
    n = int(rule.fragments(np.int64(size_class)))
    if salt:
        hashes = np.sort(mix(hashes + _U(salt)))
    piece = ((hashes >> _U(32)) * _U(n)) >> _U(32)
    begins = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
    sums = np.add.reduceat(mix(hashes), begins)
    keys = mix(sums ^ mix(piece[begins] + _U((salt << 40) + (size_class << 32) + 1)))
    smaller = min(len(hashes), (2 << size_class) - 1)
    return keys, len(begins) <= int(rule.most_differences(np.int64(smaller)))


def candidate_keys(rule: SimilarityRule, hashes: np.ndarray) -> np.ndarray:
    """Keys of which any two different linked sets have one in common."""
    size = len(hashes)
    if rule.most_differences(np.int64(size)) < 1:
        return np.zeros(0, dtype=np.uint64)
    keys = []
    for size_class in rule.size_classes(size):
        salt, again = 0, rule.most_differences(np.int64((2 << size_class) - 1)) >= 1
        while again:
            found, again = _fragment_keys(rule, hashes, size_class, salt)
            keys.append(found)
            salt += 1
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def sketches(rule: SimilarityRule, hashes: np.ndarray) -> list[bytes]:
    """For each of a set's size classes, two rows of bits; every n-gram flips one in each row. A length occurs once.

    Two sets differ in at least as many n-grams as bits of a row. A row has at least eight bits for each n-gram in
    which linked sets may differ, so that few differences hide each other, and rarely in both rows.
    """
    low, high = hashes & _U(0xFFFFFFFF), mix(hashes) >> _U(32)
    found = []
    for size_class in rule.size_classes(len(hashes)):
        bits = max(256, -(int(rule.most_differences(np.int64((2 << size_class) - 1))) // -8) * 64)
        if not found or len(found[0]) * 4 != bits:
            flips = np.concatenate([(low * _U(bits)) >> _U(32), ((high * _U(bits)) >> _U(32)) + _U(bits)]).astype(np.int64)
            found.append(np.packbits((np.bincount(flips, minlength=2 * bits) & 1).astype(np.uint8)).tobytes())
    return found


def _sets(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Size, content hash, candidate keys and sketches of every document's set; a repeated set has the last two once in a task."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, contents, keys, bits = [], [], [], []
            for _, data, offsets in text_chunks(batch.column("text")):
                hashes, firsts = shingle_sets(data, offsets, rule.words)
                sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
                np.cumsum(mix(hashes ^ _U(0x5851F42D4C957F2D)), out=sums[1:])
                content = mix(sums[firsts[1:]] - sums[firsts[:-1]]).astype(np.int64)
                for a, b, whole in zip(firsts[:-1].tolist(), firsts[1:].tolist(), content.tolist()):
                    keys.append(np.zeros(0, dtype=np.uint64) if whole in seen or a == b else candidate_keys(rule, hashes[a:b]))
                    bits.append(sketches(rule, hashes[a:b]) if len(keys[-1]) else [])
                    seen.add(whole)
                sizes.append(np.diff(firsts))
                contents.append(content)
            if not keys:
                continue
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()),
                                             pa.array(np.concatenate(keys).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(contents)), lists,
                 pa.array(bits, pa.list_(pa.binary()))], schema=_SETS)

    return docs.mapInArrow(describe, "doc_id long, row long, n_shingles long, content long, fragments array<long>, sketches array<binary>")


def link_sets(hashes: np.ndarray, firsts: np.ndarray, percent: int, pieces: int = 4) -> list[int]:
    """For every set the first set of its component, linking sets from ``percent`` of their union in common.

    Components grow from one set at a time, which is compared only with sets
    that are in none yet; so a group of near copies takes a few comparisons
    each, not one for every pair.
    """
    sizes = np.diff(firsts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    distinct, codes = np.unique(hashes, return_inverse=True)
    cuts = np.linspace(0, len(distinct), pieces + 1).astype(np.int64)
    order = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[order], cuts)
    fragments = [(codes[order[a:b]], owner[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
    root = np.full(len(sizes), -1)
    present = np.zeros(len(distinct), dtype=bool)
    for start in range(len(sizes)):
        if root[start] >= 0:
            continue
        root[start], waiting = start, [start]
        while waiting and (free := root < 0).any():
            one = waiting.pop()
            mine = codes[firsts[one] : firsts[one + 1]]
            present[mine] = True
            shared = np.zeros(len(sizes), dtype=np.int64)
            for code, text in fragments:
                shared += np.bincount(text[present[code]], minlength=len(sizes))
            present[mine] = False
            linked = np.flatnonzero(free & (shared > 0) & (100 * shared >= percent * (sizes[one] + sizes - shared)))
            root[linked] = start
            waiting += linked.tolist()
    return root.tolist()


def link_sketches(bits: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Pairs that join all sets whose sketches allow a link, directly or by way of others.

    ``bits`` has the two rows of bits along its first axis and the sets along its last.
    """
    a, b = [], []
    free, free_bits, free_sizes = np.arange(len(sizes)), bits, sizes
    while len(free) > 1:
        waiting = [int(free[0])]
        free, free_bits, free_sizes = free[1:], free_bits[:, :, 1:], free_sizes[1:]
        while waiting and len(free):
            one = waiting.pop()
            differing = np.bitwise_count(free_bits ^ bits[:, :, one, None]).sum(axis=1, dtype=np.int64).max(axis=0)
            differing = np.maximum(differing, np.abs(free_sizes - sizes[one]))
            near = (100 + percent) * differing <= (100 - percent) * (free_sizes + sizes[one])
            if near.any():
                linked = free[near].tolist()
                a += [one] * len(linked)
                b += linked
                waiting += linked
                free, free_bits, free_sizes = free[~near], free_bits[:, :, ~near], free_sizes[~near]
    return a, b


def _meetings(met: DataFrame, most: int) -> DataFrame:
    """Adds a ``meeting``: one for each ``component``, or for every two parts of one with more than ``most`` rows."""
    sizes = met.groupBy("component").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block))
    return met.join(sizes, "component").select(*met.columns, block.alias("block"), F.explode(others).alias("other")).select(
        *met.columns, F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"))


def _links(rows: DataFrame, links: Callable[[pa.Table, list[int]], tuple[list[int], list[int]]]) -> DataFrame:
    """Links (a, b) that ``links`` finds among whole meetings, given as a table and the first row of each."""

    def linked(meetings: pa.Table) -> pa.RecordBatch:
        meeting, content = meetings["meeting"].to_numpy(), meetings["content"].to_numpy()
        begins = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1]])).tolist()
        pairs = (pa.array(content[np.array(side, dtype=np.int64)], pa.int64()) for side in links(meetings, [*begins, len(meeting)]))
        return pa.RecordBatch.from_arrays(list(pairs), names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.column("meeting")[batch.num_rows - 1]
            meeting = batch.column("meeting").to_numpy()
            cut = int(np.searchsorted(meeting == last.as_py(), True)) if meeting[0] != last.as_py() else 0
            if cut or (waiting and waiting[-1].column("meeting")[0] != batch.column("meeting")[0]):
                yield linked(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield linked(pa.Table.from_batches(waiting))

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def _possible(met: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Links between texts that met, enough to join all whose sketches allow them to be linked."""

    def links(meetings: pa.Table, begins: list[int]) -> tuple[list[int], list[int]]:
        bits, sizes = meetings["bits"].to_pylist(), meetings["n"].to_numpy()
        a, b = [], []
        for low, high in zip(begins[:-1], begins[1:]):
            columns = np.frombuffer(b"".join(bits[low:high]), dtype=np.uint64).reshape(high - low, 2, -1).transpose(1, 2, 0).copy()
            for side, found in zip((a, b), link_sketches(columns, sizes[low:high], rule.percent)):
                side += [low + i for i in found]
        return a, b

    # Only sketches of the same length can be compared.
    bits = met.select("content", "n", "component", F.explode("sketches").alias("bits"))
    bits = bits.withColumn("component", F.xxhash64("component", F.octet_length("bits")))
    return _links(_meetings(bits, GROUP_SKETCHES).select("meeting", "content", "n", "bits"), links)


def _similar(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Links between the texts of each meeting whose sets are similar enough."""

    def links(meetings: pa.Table, begins: list[int]) -> tuple[list[int], list[int]]:
        sets = [shingle_sets(data, offsets, rule.words) for _, data, offsets in text_chunks(meetings["text"])]
        hashes = np.concatenate([h for h, _ in sets])
        firsts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in sets]))])
        a, b = [], []
        for low, high in zip(begins[:-1], begins[1:]):
            part = slice(firsts[low], firsts[high])
            for i, root in enumerate(link_sets(hashes[part], firsts[low : high + 1] - firsts[low], rule.percent)):
                if root != i:
                    a.append(low + i)
                    b.append(low + root)
        return a, b

    return _links(texts, links)


def _by_size(met: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Splits large groups of texts that met into groups of sets of similar size, as only these can be linked.

    Linked sets lie in one band of sizes or in neighbouring ones; every set joins its own band and the next.
    """
    large = met.groupBy("component").count().where(F.col("count") > GROUP_TEXTS).select("component", F.lit(True).alias("large"))
    # Bands are a little wider than linked sizes can differ, so that rounding parts none.
    band = F.floor(F.log(F.col("n")) / math.log(100.1 / rule.percent))
    bands = F.array(F.xxhash64("component", band), F.xxhash64("component", band + 1))
    groups = F.when(F.col("large"), bands).otherwise(F.array("component"))
    return met.join(large, "component", "left").select("row", "content", F.explode(groups).alias("component"))


def similar_documents(docs: DataFrame, rule: SimilarityRule = SimilarityRule()) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least doc_id that links lead to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    with equal sets are linked. Null texts and texts without words have no
    n-grams, are linked with nothing and are their own component. A null
    ``doc_id`` keeps its row, but names no component unless it stands alone,
    where the component is null. An empty table gives no rows.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text", "xxhash64(doc_id, text) row")
    sets = written(_sets(texts, rule), "sets")
    keys = sets.select("content", F.explode("fragments").alias("key"))
    least = F.min("content").over(Window.partitionBy("key"))
    met = components(keys.select(F.col("content").alias("a"), least.alias("b")).where("a <> b"))
    # One text stands for all with the same set.
    one_each = sets.where("size(fragments) > 0").groupBy("content").agg(
        F.min("row").alias("row"), F.min("n_shingles").alias("n"), F.any_value("sketches").alias("sketches"))
    one_each = written(met.withColumnRenamed("node", "content").join(one_each, "content"), "met")
    met = components(_possible(one_each, rule)).withColumnRenamed("node", "content")
    # Groups beyond GROUP_TEXTS are split by size, then into blocks that meet in pairs.
    met = _meetings(_by_size(met.join(one_each.drop("component"), "content"), rule), GROUP_TEXTS)
    # Written first, so that Spark knows whether it is small enough to find its texts without moving all others.
    together = texts.join(written(met.select("row", "content", "meeting"), "meetings"), "row").select("meeting", "content", "text")
    groups = components(_similar(together, rule)).withColumnRenamed("node", "content")
    named = sets.select("doc_id", "n_shingles", "content").join(groups, "content", "left").withColumn(
        "component", F.coalesce("component", "content"))
    names = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

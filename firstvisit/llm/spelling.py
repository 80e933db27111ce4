"""Groups spellings of a word that differ by a single edit, led by the most frequent one.

Two words are one edit apart if their common prefix and suffix together are at
least as long as the longer word without one letter. One of the two then spans
half of the word, so only words with the same first or last half are compared.
Their letters form padded matrices, and every two blocks of a group are
compared as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.llm.tables import written

# Letters: ASCII and the range of Latin-1 from A with grave to y with diaeresis.
LETTERS = "A-Za-zÀ-ÿ"

# Letters in a block of words, and distinct words that a task counts before it passes them on.
BLOCK_LETTERS = 1 << 14
COUNTED_WORDS = 1 << 19


@dataclass(frozen=True)
class SpellingRule:
    """Least letters and occurrences of a word, and how many times as frequent its accepted form must be."""

    letters: int = 6
    occurrences: int = 5
    ratio: int = 5


def word_counts(docs: DataFrame, rule: SpellingRule = SpellingRule()) -> DataFrame:
    """(word, n) of all words with enough letters and occurrences in the whole texts; only A-Z are lower-cased."""
    pattern = re.compile(f"[{LETTERS}]{{{rule.letters},}}")
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                text = (text.as_py() or b"").lower().decode("utf-8")
                # The words of a long text are counted one by one, not listed first.
                counts.update(pattern.findall(text) if len(text) < 1 << 20 else (m[0] for m in pattern.finditer(text)))
                if len(counts) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], schema=schema)
                    counts = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], schema=schema)

    words = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rule.occurrences)


def _matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' letters from the left and from the right, padded with zeros, and their lengths."""
    lengths = np.array([len(word) for word in words])
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    filled = np.arange(lengths.max()) < lengths[:, None]
    left, right = np.zeros(filled.shape, dtype=np.uint8), np.zeros(filled.shape, dtype=np.uint8)
    left[filled], right[filled[:, ::-1]] = letters, letters
    return left, right[:, ::-1], lengths


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters from the first on are equal, for every row of ``a`` and of ``b``."""
    alike = np.ones((len(a), len(b)), dtype=bool)
    total = np.zeros(alike.shape, dtype=np.int32)
    for x, y in zip(a.T, b.T):
        alike &= x[:, None] == y
        if not alike.any():
            break
        total += alike
    return total


def single_edits(some: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words of ``some`` and ``others`` that differ by one inserted, deleted or replaced letter."""
    (a_left, a_right, a), (b_left, b_right, b) = _matrix(some), _matrix(others)
    shorter, longer = np.minimum(a[:, None], b), np.maximum(a[:, None], b)
    # Padding is equal too, but counts only up to the shorter word.
    prefix, suffix = np.minimum(_common(a_left, b_left), shorter), np.minimum(_common(a_right, b_right), shorter)
    return np.nonzero((prefix + suffix >= longer - 1) & (prefix < longer) & (longer - shorter <= 1))


def _tiles(words: DataFrame) -> DataFrame:
    """(tile, longest, side, word, n): every two words one edit apart are in some tile, on different sides or on side 2."""
    length = F.char_length("word")
    keyed = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest"))
    half = F.floor(F.col("longest") / 2).cast("int")
    ends = F.array(F.concat(F.lit("<"), F.substring("word", F.lit(1), half)), F.concat(F.lit(">"), F.expr("right(word, cast(floor(longest / 2) as int))")))
    keyed = keyed.select("word", "n", "longest", F.explode(ends).alias("end"))
    groups = keyed.groupBy("longest", "end").count().where("count > 1").select(
        "longest", "end", F.ceil(F.col("count") * F.col("longest") / BLOCK_LETTERS).cast("int").alias("blocks"))
    keyed = keyed.join(groups, ["longest", "end"]).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    keyed = keyed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("end", "longest", F.least("block", "other"), F.greatest("block", "other"))
    side = F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int"))
    return keyed.select(tile.alias("tile"), "longest", side.alias("side"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two words (word, n) that are one edit apart, in both orders."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        side, word, n = rows["side"].to_numpy(), np.array(rows["word"].to_pylist(), dtype=object), rows["n"].to_numpy()
        some, others = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        if not len(some) or not len(others):
            return pa.RecordBatch.from_pylist([], schema=schema)
        a, b = single_edits(word[some].tolist(), word[others].tolist())
        a, b = some[a], others[b]
        once = a < b if (side == 2).all() else np.ones(len(a), dtype=bool)
        a, b = np.concatenate([a[once], b[once]]), np.concatenate([b[once], a[once]])
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip((word[a], n[a], word[b], n[b]), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small tiles of one length are compared together; a tile that is split over batches stays whole.
        waiting, letters = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            tile, longest, whole = batch.column("tile").to_numpy(), batch.column("longest").to_numpy(), batch.column("side").to_numpy() == 2
            begins = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
            for a, b in zip(begins[:-1], begins[1:]):
                if waiting:
                    before, at = waiting[-1], waiting[-1].num_rows - 1
                    same = before.column("tile")[at].as_py() == tile[a]
                    alike = before.column("longest")[at].as_py() == longest[a] and before.column("side")[at].as_py() == 2 and whole[a]
                    if not same and (not alike or letters > BLOCK_LETTERS // 4):
                        yield compare(pa.Table.from_batches(waiting))
                        waiting, letters = [], 0
                waiting.append(batch.slice(a, b - a))
                letters += (b - a) * int(longest[a])
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    tiles = _tiles(words).repartition("tile").sortWithinPartitions("longest", "tile")
    # Words that have both halves in common meet twice.
    return tiles.mapInArrow(run, "word string, n long, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of words (word, form): the last form that forms lead to. Every round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, rule: SpellingRule = SpellingRule()) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near and form_n.

    Words are runs of ``LETTERS`` with A-Z lower-cased, frequent and long
    enough for ``rule``. ``n_near`` counts the words one edit away. The most
    frequent of them (of equally frequent ones the smallest) is the word's
    form, if it is ``rule.ratio`` times as frequent; otherwise the form is null.
    The root is the last word that forms lead to, or the word itself.

    ``docs`` needs ``text``; other columns are ignored. Null and empty texts
    have no words. An empty table gives no rows. A task holds its longest text about four times.
    """
    words = written(word_counts(docs, rule), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    accepted = -F.col("best.fewer") >= rule.ratio * F.col("n")
    near = written(near.select("word", "n_near", F.when(accepted, F.col("best.near")).alias("form"),
                               F.when(accepted, -F.col("best.fewer")).alias("form_n")), "near_words")
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")

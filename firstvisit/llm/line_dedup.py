"""Removes lines that nearly repeat an earlier line of the corpus, with built-in functions only.

Two lines match when their sets of words have a Jaccard similarity of at
least ``SIMILARITY``. Words are ordered by rarity; two matching lines must then
share one of the first few words of each, so only lines with such a rare word in
common are compared, and only where their lengths and the word's positions still
allow a match. The words of two lines are looked up again only to confirm a pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstvisit.llm.tables import free_name, keyed, written

SIMILARITY = 0.8

# Word frequencies are kept for 2**GROUP_BITS groups of words, as one byte each.
GROUP_BITS = 16

# Before all others, every line is compared with the first line that has the same rare word of at least this frequency.
COMMON = 1 << 12

# Pairs of rare words by which a line finds the first one like it.
LEADING = 4

# Places are first looked up in a table of at most 2**SIEVE_BITS numbers of 64 bits, whatever the corpus.
SIEVE_BITS = 17

# Lines of at most so many words have their parity in 64 bits, longer ones in 128.
FOLDED_WORDS = 64

_WORD = "[^ \t\r\f\x0b]"
_LINE = ["row", "number"]


def _plain(text: str, spaces: str = "\t\r\f\x0b") -> Column:
    """A text in small letters, with blanks for ``spaces``."""
    return reduce(lambda text, space: F.replace(text, F.lit(space), F.lit(" ")), spaces, F.lower(F.col(text)))


def _words(plain: Column) -> Column:
    """The words of a plain text."""
    # Splitting at one plain character is much faster than at a pattern.
    return F.array_remove(F.split(plain, " "), "")


def _lines(docs: DataFrame) -> DataFrame:
    """(row, number, line): the plain lines of all texts."""
    return docs.select("row", F.posexplode(F.split(_plain("text"), "\n")).alias("number", "line"))


def _level(count: int) -> int:
    """A small number for a frequency, greater for greater ones."""
    return round(2 * math.log2(count + 1))


def _rarity(docs: DataFrame) -> Callable[[Column], Column]:
    """Gives each word's hash a number that is smaller for rarer words and differs between words."""

    def group(word: Column) -> Column:
        return F.shiftrightunsigned(word, 64 - GROUP_BITS)

    # At most 2**GROUP_BITS frequencies, whatever the corpus.
    words = docs.select(F.explode(_words(_plain("text", "\n\t\r\f\x0b"))).alias("word"))
    counts = dict(words.groupBy(group(F.xxhash64("word")).alias("group")).count().collect())
    levels = F.split(F.lit(",".join(str(_level(counts.get(g, 0))) for g in range(1 << GROUP_BITS))), ",").cast("array<long>")

    def order(word: Column) -> Column:
        # Never null, as Spark sorts numbers without nulls much faster.
        return F.coalesce(F.shiftleft(F.get(levels, group(word).cast("int")), 56).bitwiseOR(word.bitwiseAND(F.lit((1 << 56) - 1))), F.lit(0))

    return order


def _distinct_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """(row, number, n, low, high, rarest): where each distinct line stands first, its number of words and the rarest.

    Each word flips one of 64 bits in ``low``, so two sets differ in at least as many words as bits. For long
    lines half of the words flip bits in ``high`` instead.
    """
    lines = _lines(docs).where(F.col("line").rlike(_WORD))
    hashes = F.transform(F.transform(_words(F.col("line")), lambda word: F.xxhash64(word)), _rarity(docs))
    lines = lines.select(F.xxhash64("line").alias("content"), F.struct(*_LINE).alias("at"), F.sort_array(F.array_distinct(hashes)).alias("words"))
    n = F.size("words")
    folded, half = (F.expr(f"aggregate(words, 0L, (bits, word) -> bits ^ shiftleft({flipped}, cast(word & 63L as int)))")
                    for flipped in ("1L", "shiftright(word, 6) & 1L"))
    high = F.when(n > FOLDED_WORDS, half).otherwise(0)
    rarest = F.slice("words", F.lit(1), n - F.ceil(n * similarity).cast("int") + 1)
    lines = lines.select("content", "at", F.struct(n.alias("n"), folded.bitwiseXOR(high).alias("low"), high.alias("high"), rarest.alias("rarest")).alias("line"))
    return lines.groupBy("content").agg(F.min("at").alias("at"), F.first("line").alias("line")).select("at.*", "line.*")


def _rare_words(lines: DataFrame) -> DataFrame:
    return lines.select(*_LINE, "n", "low", "high", F.posexplode("rarest").alias("place", "word"))


def _leading(lines: DataFrame) -> DataFrame:
    """Like rare words, but a few keys for each line that its variants are likely to have too, and few other lines.

    Most are pairs of neighbours in the order of rarity, the ones with the least hashes: a changed word seldom hits all of them.
    """
    pairs = F.transform(F.slice("rarest", F.lit(1), F.greatest(F.size("rarest") - 1, F.lit(1))),
                        lambda word, place: F.xxhash64(word, F.get("rarest", place + 1)))
    common = F.filter("rarest", lambda word: word >= _level(COMMON) << 56)
    keys = F.array_distinct(F.concat(F.slice(F.sort_array(pairs), 1, LEADING), common))
    return lines.select(*_LINE, "n", "low", "high", F.lit(0).alias("place"), F.explode(keys).alias("word"))


def _sieved(table: DataFrame, places: DataFrame, names: list[str]) -> DataFrame:
    """Adds ``listed``: true for all rows whose columns ``names`` are in ``places``, false for most others.

    So only few rows have to be moved to meet their places.
    """
    hashed = F.xxhash64(*names)
    slot, bit = F.shiftrightunsigned(hashed, 64 - SIEVE_BITS), F.expr(f"shiftleft(1L, cast(xxhash64({', '.join(names)}) & 63L as int))")
    sieve = places.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    listed = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return table.withColumn("slot", slot).join(F.broadcast(sieve), "slot", "left").select(*table.columns, listed.alias("listed"))


def _candidates(later: DataFrame, earlier: DataFrame, similarity: float) -> DataFrame:
    """(row, number, earlier, total): lines that share a rare word with an earlier line and can still be similar enough to it.

    ``total`` is the sum of their numbers of words.
    """
    before = (F.col("b.row") < F.col("a.row")) | ((F.col("b.row") == F.col("a.row")) & (F.col("b.number") < F.col("a.number")))
    # A line already known to repeat another has a negative length: it needs no partner, but can be one. The first
    # comparison below fails for it; a filter of its own would keep Spark from using one shuffle for both sides.
    n_a, n_b = F.col("a.n"), F.abs("b.n")
    # If this is the first word that the two share, they share at most as many as follow in the shorter rest.
    shared = F.least(n_a - F.col("a.place"), n_b - F.col("b.place"))
    low, high = (F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}")) for half in ("low", "high"))
    differing = F.when((F.col("a.high") == 0) | (F.col("b.high") == 0), F.bit_count(low.bitwiseXOR(high))).otherwise(F.bit_count(low) + F.bit_count(high))
    similar = (shared * (1 + similarity) >= (n_a + n_b) * similarity) & (differing * (1 + similarity) <= (n_a + n_b) * (1 - similarity))
    pairs = later.alias("a").join(earlier.alias("b"), "word").where(similar & before)
    return pairs.select("a.row", "a.number", F.struct("b.row", "b.number").alias("earlier"), (n_a + n_b).alias("total")).distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """(row, number) of the lines of ``pairs`` (row, number, earlier, total) that are similar enough to the earlier one."""
    paired = written(pairs.select(*_LINE).unionAll(pairs.select("earlier.*")).distinct(), "paired_lines")
    lines = _sieved(_lines(_sieved(docs, paired, ["row"]).where("listed")), paired, _LINE).where("listed")
    lines = written(lines.join(paired, _LINE, "left_semi").select(F.struct(*_LINE).alias("at"), "line"), "paired_texts")
    # The texts are moved, as they take less room than lists of their words.
    later, earlier = (lines.select(F.col("at").alias(name), F.col("line").alias(f"{name}_line")) for name in ("later", "earlier"))
    earlier = earlier.join(pairs.select("earlier").distinct(), "earlier", "left_semi")
    compared = pairs.select(F.struct(*_LINE).alias("later"), "earlier", "total").join(later, "later").join(earlier, "earlier")
    shared = F.size(F.array_intersect(_words(F.col("later_line")), _words(F.col("earlier_line"))))
    return compared.where(shared * (1 + similarity) >= F.col("total") * similarity).select("later.*").distinct()


def _near_repeats(lines: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """(row, number) of the distinct lines that match an earlier one."""

    def confirmed(candidates: DataFrame) -> DataFrame:
        pairs = written(candidates, "line_pairs")
        return pairs.select(*_LINE) if pairs.isEmpty() else written(_confirmed(pairs, docs, similarity), "near_repeats")

    # Many variants of one line match its first appearance, and then need no comparison among themselves.
    leading = _leading(lines)
    heads = leading.groupBy("word").agg(F.min(F.struct(*_LINE, "n", "low", "high", "place")).alias("line")).select("word", "line.*")
    known = confirmed(_candidates(leading, heads, similarity))

    sieved = _sieved(lines, known, _LINE)
    marked = sieved.where("listed").join(known.withColumn("known", F.lit(True)), _LINE, "left")
    marked = marked.withColumn("n", F.when(F.col("known"), -F.col("n")).otherwise(F.col("n"))).select(*lines.columns)
    rare = _rare_words(sieved.where("not listed").select(*lines.columns).unionAll(marked))
    return known.unionAll(confirmed(_candidates(rare, rare, similarity)))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without lines that match an earlier line of any document; other columns stay as they are.

    Earlier means a smaller doc_id (a missing one comes first), then a smaller
    line number. Lines without words match nothing and stay. A null text stays
    null; a text whose lines all go becomes empty. Of rows with the same doc_id
    and text, one keeps its lines. An empty table gives no rows. A task holds a
    text and its words' hashes, about ten times the longest text.
    """
    table, key = keyed(docs)
    texts = table.select(F.col(key).alias("row"), F.col("text").cast("string").alias("text"))
    similarity -= 1e-9  # so that rounding loses no pair at exactly this similarity
    lines = written(_distinct_lines(texts, similarity), "distinct_lines")
    kept = lines.join(_near_repeats(lines, texts, similarity), _LINE, "left_anti")
    numbers = kept.groupBy("row").agg(F.sort_array(F.collect_list("number")).alias("numbers"))
    # For every line up to the last kept one, whether it is kept.
    gap = lambda number, i: number - F.when(i == 0, -1).otherwise(F.get("numbers", i - 1)) - 1
    flags = F.flatten(F.transform("numbers", lambda number, i: F.concat(F.array_repeat(F.lit(False), gap(number, i)), F.array(F.lit(True)))))
    keep = free_name(table, "keep")
    kept = written(numbers.select(F.col("row").alias(key), flags.alias(keep)), "kept_lines")
    stays = lambda line, i: F.coalesce(F.get(F.col(keep), i), F.lit(False)) | ~line.rlike(_WORD)
    text = F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    return table.join(kept, key, "left").withColumn("text", text).select(*docs.columns)

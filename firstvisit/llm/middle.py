"""Rewrites texts for fill-in-the-middle training, cut at random word boundaries.

A text's possible cuts are kept in a compressed set: ranges of 2**16 offsets,
each stored as a list of offsets, as bits or as runs, whichever is smallest.
Counts up to each range's end lead to the range that holds the k-th boundary,
where a local search finds it. The set is filled range by range, so a very long
text needs little memory beyond its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstvisit.llm.rolling import SPACES

RANGE = 1 << 16

# Marks before the prefix, the suffix and the middle of a rewritten text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_REWRITTEN = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string())])


class OffsetSet:
    """An ascending set of offsets that finds its k-th member without listing the others."""

    def __init__(self) -> None:
        self.ranges: list[tuple[str, np.ndarray]] = []
        self.totals = [0]

    def __len__(self) -> int:
        return self.totals[-1]

    def append(self, present: np.ndarray) -> None:
        """Adds the next range: for each of its offsets, at most ``RANGE``, whether it is in the set."""
        offsets = np.flatnonzero(present)
        breaks = np.flatnonzero(np.diff(offsets) > 1) + 1
        sizes = {"list": 2 * len(offsets), "bits": RANGE // 8, "runs": 4 * (len(breaks) + 1)}
        kind = min(sizes, key=sizes.get)
        if kind == "bits":
            stored = np.packbits(present)
        elif kind == "list":
            stored = offsets.astype(np.uint16)
        else:  # the first offset of every run, and how many members come before it
            firsts = np.concatenate([[0], breaks])
            stored = np.stack([offsets[firsts], firsts]).astype(np.uint16)
        self.ranges.append((kind, stored))
        self.totals.append(self.totals[-1] + len(offsets))

    def select(self, k: int) -> int:
        """The member that has ``k`` smaller ones."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.totals, k, side="right")) - 1
        kind, stored = self.ranges[at]
        k -= self.totals[at]
        if kind == "list":
            found = stored[k]
        elif kind == "bits":
            before = np.cumsum(np.bitwise_count(stored), dtype=np.int64)
            byte = int(np.searchsorted(before, k, side="right"))
            bits = np.flatnonzero(np.unpackbits(stored[byte : byte + 1]))
            found = 8 * byte + int(bits[k - (before[byte - 1] if byte else 0)])
        else:
            run = int(np.searchsorted(stored[1], k, side="right")) - 1
            found = int(stored[0][run]) + k - int(stored[1][run])
        return at * RANGE + int(found)


def unit_ends(data: np.ndarray) -> OffsetSet:
    """The last byte of every unit of a text: a word with the white space before it, or white space at the end."""
    ends = OffsetSet()
    for first in range(0, len(data), RANGE):
        space = SPACES[data[first : first + RANGE + 1]]
        last = ~space[:RANGE]
        last[: len(space) - 1] &= space[1:]
        last[-1] |= first + RANGE >= len(data)
        ends.append(last)
    return ends


@dataclass(frozen=True)
class MiddleRule:
    """Percentage of texts to rewrite, and of those with the suffix first; texts are chosen by ``seed`` and doc_id."""

    rewritten: int = 50
    suffix_first: int = 80
    seed: int = 42


def _chars(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, rule: MiddleRule = MiddleRule()) -> DataFrame:
    """One row per document: doc_id, n (its units), form, prefix_chars, middle_chars and the output text.

    Two random cuts between units (see ``unit_ends``) leave a prefix, a middle and a
    suffix. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain``: the text as it is, with null lengths, for
    texts not chosen, empty texts and texts that contain a mark. Equal ids and
    texts give equal outputs.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is empty; a null ``doc_id`` draws as an empty one. An empty table gives no rows. A
    task holds a text about four times.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{rule.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draws[2] % 100 >= rule.rewritten), "plain")
            .when(draws[3] % 100 < rule.suffix_first, "spm").otherwise("psm"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, form, one, other in zip(*(batch.column(i) for i in range(5))):
                raw, form = text.as_py().encode("utf-8"), form.as_py()
                data = np.frombuffer(raw, dtype=np.uint8)
                ends = unit_ends(data)
                if form == "plain":
                    rows.append((doc_id.as_py(), len(ends), form, None, None, raw))
                    continue
                cuts = sorted(draw.as_py() % (len(ends) + 1) for draw in (one, other))
                a, b = (ends.select(cut - 1) + 1 if cut else 0 for cut in cuts)
                prefix, suffix = PREFIX.encode() + raw[:a], SUFFIX.encode() + raw[b:]
                output = (prefix + suffix if form == "psm" else suffix + prefix) + MIDDLE.encode() + raw[a:b]
                rows.append((doc_id.as_py(), len(ends), form, _chars(data[:a]), _chars(data[a:b]), output))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_REWRITTEN)], schema=_REWRITTEN)

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), form.alias("form"), draws[0].alias("one"), draws[1].alias("other"))
    return chosen.mapInArrow(rewrite, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a rewritten one."""
    psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1")
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))

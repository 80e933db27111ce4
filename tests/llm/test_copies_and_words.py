"""Exact copies, fill-in-the-middle texts and spelling variants against plain Python versions on small built rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstvisit.llm import exact_copies as copies
from firstvisit.llm.middle import RANGE, MiddleRule, OffsetSet, fill_in_middle, restored
from firstvisit.llm.spelling import SpellingRule, single_edits, spelling_variants

SCHEMA = "doc_id long, text string, row string, first int, form string"


def rows_of(texts: list, first_id: int = 0) -> list[tuple]:
    return [(i + first_id, text, "clash", 1, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(6)
    letters = "ab é\n\t　<P>　日"
    return [None, "", " \n", "x", " x", "x ", "a <P> b", "word " * 30_000, "　".join("ab")] + [
        "".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(120)]


def expected_middle(doc_id, text, rewritten) -> tuple:
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rewritten:
        return len(units), "plain", None, None, text
    a, b = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h4 % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize("rewritten", [50, 100])
def test_middles_equal_a_plain_version_and_restore(spark, odd_texts, rewritten):
    rows = [*rows_of(odd_texts), (None, "no id at all", "x", 0, "x"), (3, "x", "x", 0, "x")]
    got = fill_in_middle(spark.createDataFrame(rows, SCHEMA), MiddleRule(rewritten)).withColumn("again", restored()).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(
        ((i, *expected_middle(i, text, rewritten), text or "") for i, text, *_ in rows), key=repr)


@pytest.mark.parametrize("share, kind", [(0.001, "list"), (0.5, "bits"), (None, "runs")])
def test_offsets_are_found_by_rank(share, kind):
    rng, size = np.random.default_rng(1), 2 * RANGE + 1000
    present = np.arange(size) % 9000 > 300 if share is None else rng.random(size) < share
    found = OffsetSet()
    for first in range(0, size, RANGE):
        found.append(present[first : first + RANGE])
    members = np.flatnonzero(present)
    assert len(found) == len(members) and found.ranges[0][0] == kind
    places = [0, len(members) - 1, *rng.integers(0, len(members), 300).tolist()]
    assert [found.select(k) for k in places] == members[places].tolist()
    with pytest.raises(IndexError):
        found.select(len(members))


def expected_copies(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row[1] or ""), []).append(row)
    found = []
    for text, members in groups.items():
        members.sort(key=lambda r: (-len(r[1] or ""), r[0] is None, r[0]))
        found += [(row[0], members[0][0], len(members), i == 0, hashlib.sha256(text.encode()).hexdigest()) for i, row in enumerate(members)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("one_hash", [False, True])
def test_copies_equal_a_plain_version(spark, odd_texts, monkeypatch, one_hash):
    texts = [*odd_texts, *(f"{t} " for t in odd_texts[::2]), *["the same\ttext"] * 40, *["the sametext"] * 3]
    rows = [*rows_of(texts), *rows_of(texts[5:9], 5), (None, "thesame text", "x", 0, "x"), (None, "no id", "x", 0, "x"), (None, "no id", "x", 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    if one_hash:  # all texts collide, so only their bytes tell them apart
        catalogue = copies._catalogue
        monkeypatch.setattr(copies, "_catalogue", lambda docs: catalogue(docs).withColumn("hash", F.lit(7).cast("long")))
    got = copies.exact_copies(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected_copies(rows)


def test_directory_splits_overfull_buckets_only():
    sizes = np.array([1, 1, 1, 1, 9, 1, 1, 1.0])
    assert copies.bucket_directory(sizes, 100).tolist() == [0]
    assert copies.bucket_directory(sizes, 4).tolist() == [0, 0, 0, 0, 1, 2, 3, 3]
    assert copies.bucket_directory(sizes, 12).tolist() == [0, 1]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(texts: list, rule: SpellingRule) -> dict:
    found = Counter(run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = Counter()
    for run, n in found.items():
        counts[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += n
    counts = {w: n for w, n in counts.items() if len(w) >= rule.letters and n >= rule.occurrences}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= rule.ratio * counts[w]}
    rows = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return rows


@pytest.mark.parametrize("block", [1 << 14, 40])
def test_variants_equal_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr("firstvisit.llm.spelling.BLOCK_LETTERS", block)
    rng = random.Random(8)
    words = {"".join(rng.choices("abÀéz", k=rng.randint(5, 9))) for _ in range(60)}
    words |= {w[:i] + rng.choice(["", "a", "é", w[i] + "b"]) + w[i + 1 :] for w in sorted(words) for i in rng.sample(range(5), 3)}
    words |= {"banana", "bananas", "bananass", "Banana", "aaaaaa", "aaaaaaa", "Àbcdef", "àbcdef"}
    texts = [" ".join([word] * rng.choice([1, 4, 5, 6, 30, 200])) + rng.choice([".", "1x", "日"]) for word in sorted(words)]
    rows = rows_of([*texts, None, "", "12 34", texts[0], "long " + "q" * 3000 + " 1", *["banana"] * 9, "lantern " * 200, "lanternn " * 30, "lanternnn " * 5])
    got = spelling_variants(spark.createDataFrame(rows, SCHEMA), SpellingRule())
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = expected_variants([r[1] for r in rows], SpellingRule())
    assert {r.word: tuple(r)[1:] for r in got.collect()} == expected
    assert any(form and form != root for form, root, *_ in expected.values())


def test_single_edits_equal_a_plain_version():
    rng = random.Random(9)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(90)})
    assert set(zip(*(x.tolist() for x in single_edits(words, words)))) == {
        (i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fill_in_middle(empty).count() == copies.exact_copies(empty).count() == spelling_variants(empty).count() == 0

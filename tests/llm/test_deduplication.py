"""Near duplicates, repeated passages and repeated lines against brute force on small built corpora."""

import collections
import hashlib
import random
import re

import pytest

from firstvisit.llm import line_dedup
from firstvisit.llm.line_dedup import drop_repeated_lines
from firstvisit.llm.ngram_join import SimilarityRule, similar_documents
from firstvisit.llm.repeats import remove_repeats
from firstvisit.llm.tables import written

SCHEMA = "doc_id long, text string, row string, content int"


def near_copies(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words, rows = [f"w{i}" for i in range(40)], []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([2, 4, 8, 12, 20, 40, 90]))]
        for _ in range(rng.randint(1, 9)):
            changed = list(base)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            rows.append((7 * len(rows) + 3, " ".join(changed), "clash", 1))
    return rows + [(1, None, None, None), (2, "", "x", 0), (100001, " \n ", "x", 0), (100002, "a", "x", 0), (100003, "A", "x", 0)]


def linked_by_brute_force(rows: list[tuple], words: int, percent: int) -> dict:
    sets = []
    for row in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").lower())
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets.append(grams or ({tuple(found)} if found else set()))
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min(row[0] for row, k in zip(rows, root) if k == r) for r in set(root)}
    return {row[0]: (len(s), least[r]) for row, s, r in zip(rows, sets, root)}


@pytest.mark.parametrize("words, percent, group", [(3, 90, 1000), (5, 80, 1000), (5, 80, 3)])
def test_components_equal_brute_force(spark, monkeypatch, words, percent, group):
    monkeypatch.setattr("firstvisit.llm.ngram_join.GROUP_TEXTS", group)
    rows = near_copies(words)
    got = similar_documents(spark.createDataFrame(rows, SCHEMA).coalesce(2), SimilarityRule(words, percent)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == linked_by_brute_force(rows, words, percent)


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    tables = {}

    def kept(frame, purpose):
        tables[purpose] = written(frame, purpose)
        return tables[purpose]

    monkeypatch.setattr("firstvisit.llm.ngram_join.written", kept)
    opening = "these ten words open every text of the whole table"
    rows = [(i, f"{opening} {i}a {i}b", None, None) for i in range(2000)] + [(5000, f"{opening} {7}a {7}b", None, None)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA), SimilarityRule(5, 80)).collect()
    assert {r[0] for r in got if r[0] != r[2]} == {5000}
    assert tables["meetings"].count() < 100


def test_removed_bytes_equal_brute_force(spark):
    rng, length = random.Random(3), 40
    passages = ["".join(rng.choice("abé \n") for _ in range(rng.randint(20, 90))) for _ in range(12)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("cdefgh") for _ in range(30))
                     for _ in range(rng.randint(1, 6))) for _ in range(40)]
    texts += [texts[0], None, "", "x" * 500, "short"]
    # Texts that repeat only themselves, with periods around the distance at which two triggers no longer share a window.
    texts += ["".join(rng.choices("ijklmnop", k=period)) * 9 for period in range(8, 15)]
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = {}
    for number, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[number] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).coalesce(2)
    assert {r[0]: tuple(r)[1:5] for r in remove_repeats(docs, length).collect()} == expected


def test_lines_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    lines = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 3, 10, 12]))) for _ in range(25)]
    rows = []
    for number in range(30):
        some = [rng.choice(lines).split(" ") for _ in range(rng.randint(1, 4))]
        for line in some:
            if rng.random() < 0.5:
                line[rng.randrange(len(line))] = rng.choice(words)
        rows.append((number, "\n".join(" ".join(line) for line in some), "clash", 1))
    rows += [(50, None, None, None), (51, "", "x", 0), (52, "\n\n", "x", 0)]
    earlier, expected = [], {}
    for number, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            found = set(line.split())
            if not (found and any(5 * len(found & e) >= 4 * len(found | e) for e in earlier)):
                kept.append(line)
            if found:
                earlier.append(found)
        expected[number] = None if text is None else "\n".join(kept)
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).coalesce(2))
    assert got.columns == ["doc_id", "text", "row", "content"]
    assert {r[0]: r[1] for r in got.collect()} == expected


def test_columns_named_like_row_numbers_change_nothing(spark):
    rows = [(i, f"only line of number {i}", 7, None, "k") for i in range(5)] + [(None, "only line of number 3", 7, None, "k"), (2, "another\n\n", 7, None, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Row_Number int, _numbers array<int>, keep string")
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    # The row without an id comes first; one with a repeated id has a line of its own.
    texts = ["only line of number 3", "", "another\n\n", *(f"only line of number {i}" for i in (0, 1, 2, 4))]
    assert sorted(r.text for r in got.collect()) == sorted(texts)
    assert {tuple(r)[2:] for r in got.collect()} == {(7, None, "k")}


def test_variants_of_common_words(spark, monkeypatch):
    monkeypatch.setattr("firstvisit.llm.line_dedup.COMMON", 4)
    rng = random.Random(8)
    rows = [(i, " ".join(rng.sample([f"w{k}" for k in range(14)], 12)), "clash", 1) for i in range(60)]
    earlier, expected = [], {}
    for number, text, *_ in rows:
        found = set(text.split())
        expected[number] = "" if any(5 * len(found & e) >= 4 * len(found | e) for e in earlier) else text
        earlier.append(found)
    assert {r[0]: r[1] for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_variants_of_one_line_are_not_all_compared(spark, monkeypatch):
    compared, candidates = [], line_dedup._candidates

    def counted(*args):
        found = candidates(*args)
        compared.append(found.count())
        return found

    monkeypatch.setattr(line_dedup, "_candidates", counted)
    line = " ".join(f"w{i}" for i in range(20))
    rows = [(i, f"{line} variant{i}" if i else line, "x", 0) for i in range(300)]
    assert {r[0]: r[1] for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == {i: "" if i else line for i in range(300)}
    assert sum(compared) < 1000


def test_variants_with_rare_words_of_their_own_are_not_all_compared(spark, monkeypatch):
    compared, candidates = [], line_dedup._candidates

    def counted(*args):
        found = candidates(*args)
        compared.append(found.count())
        return found

    monkeypatch.setattr(line_dedup, "_candidates", counted)
    line = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{line} new{i} other{i}", "x", 0) for i in range(300)]
    assert {r[0]: r[1] for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == {i: "" if i else rows[0][1] for i in range(300)}
    assert sum(compared) < 3000


@pytest.mark.parametrize("words, more", [(28, 7), (56, 14), (92, 23), (28, 8)])
def test_lines_at_the_exact_similarity_match(spark, words, more):
    line = " ".join(f"w{i}" for i in range(words))
    longer = " ".join([line, *(f"more{i}" for i in range(more))])
    got = drop_repeated_lines(spark.createDataFrame([(1, line, "x", 0), (2, longer, "x", 0)], SCHEMA)).collect()
    assert {r[0]: r[1] for r in got} == {1: line, 2: "" if words >= 4 * more else longer}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_documents(empty).count() == remove_repeats(empty).count() == drop_repeated_lines(empty).count() == 0

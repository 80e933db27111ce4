"""Packing, token storage, toxicity, benchmark overlaps, licenses, sampling and search on small built tables."""

import os
import random
import textwrap
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from firstvisit.llm.decontamination import benchmark_overlaps
from firstvisit.llm.importance import resample, top_rows
from firstvisit.llm.jobs import target_sample
from firstvisit.llm.licenses import TEMPLATES, license_statements
from firstvisit.llm.neighbours import nearest_neighbours
from firstvisit.llm.packing import PackingCosts, pack_documents
from firstvisit.llm.token_store import decode_blocks, encode_blocks, read_tokens, write_tokens
from firstvisit.llm.tokens import DEFAULT_TOKENIZER
from firstvisit.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from firstvisit.sources.storage import fresh_folder

SCHEMA = "doc_id long, text string, row string, line string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    letters = "ab é.,\n 　'1日"
    rows = [(i, "".join(rng.choice(letters) for _ in range(rng.randint(0, 300))), "clash", "clash") for i in range(60)]
    return rows + [(100, None, None, None), (101, "", "x", "x"), (102, "word " * 3000, "x", "x"), (None, "no id", "x", "x")]


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text, *_ in texts}


def test_packed_pieces_hold_every_token_once(spark, texts, ids):
    pieces = pack_documents(spark.createDataFrame(texts, SCHEMA).coalesce(2), costs=PackingCosts(length=64)).collect()
    for doc_id, tokens in ids.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [t for p in own for t in p.ids] == [*tokens, 0]
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.doc_tokens == len(tokens) + 1 for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) <= 64


def test_stored_tokens_come_back(spark, texts, ids):
    path = fresh_folder(spark, "tokens")
    write_tokens(spark.createDataFrame(texts, SCHEMA), path)
    start = 0
    for row in sorted(read_tokens(spark, path).collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        assert (row.ids, row.start) == ([*ids[row.doc_id], 2], start)
        start += row.n_tokens


def test_damaged_block_is_named():
    tokens = np.random.default_rng(1).integers(0, 50_000, 9000).astype(np.uint32)
    model, blocks, checksums = encode_blocks(tokens)
    assert (decode_blocks(model, blocks, checksums, len(tokens)) == tokens).all()
    # Corrupted on purpose for this test.
    blocks[1] = blocks[1][:100] + b"\x00\x01\x02\x03" + blocks[1][104:]
    with pytest.raises(ValueError, match="block 1 of 9"):
        decode_blocks(model, blocks, checksums, len(tokens))


def test_more_ids_than_sixteen_bits_hold():
    tokens = np.random.default_rng(2).permutation(np.arange(70_000) * 11).astype(np.uint32)
    far = np.append(tokens[:5000], np.uint32(4_000_000_000))
    for some in (tokens, far, tokens[:1]):
        model, blocks, checksums = encode_blocks(some)
        assert (decode_blocks(model, blocks, checksums, len(some)) == some).all()


def test_toxic_words_are_learned_and_located(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(50)]
    rows, labels = [], []
    for i in range(300):
        text = [rng.choice(words) for _ in range(30)]
        if i % 3 == 0:
            text[10:12] = ["vile", "vile"]  # made up for the test
        rows.append((i, " ".join(text), "x", "x"))
        labels.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "x", "x")], SCHEMA)
    model = fit_toxicity(docs, spark.createDataFrame(labels[:200], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all((got[i].score >= 0.7) == bool(toxic) for i, toxic in labels[200:])
    assert (got[0].passages[0].first_word, got[0].passages[0].last_word) == (10, 11)
    assert got[900].score == got[901].score < 0.7
    assert maximal_segments([0, 5, 6], [5.0, 1.0, 5.0], 1.0) == [(0, 6, 7.0)]


def test_overlaps_tolerate_replaced_words(spark):
    item = " ".join(f"item{i}" for i in range(25))
    changed = item.replace("item6 ", "other ").replace("item15 ", "other ")
    docs = [(1, f"before it {item} and after", "x", "x"), (2, f"before it {changed}", "x", "x"), (3, "nothing of the kind " * 9, "x", "x"),
            (4, None, None, None), (5, "", "x", "x"), (6, "one two three four five", "x", "x")]
    items = spark.createDataFrame([(7, item), (8, "One, two three four five!"), (9, "too short"), (10, None)], "item_id long, text string")
    for size in (1 << 20, 60):
        got = benchmark_overlaps(spark.createDataFrame(docs, SCHEMA), items, slice_bytes=size).collect()
        assert sorted((r.doc_id, r.item_id, r.first_word, r.n_equal) for r in got) == [(1, 7, 2, 25), (2, 7, 2, 23), (6, 8, 0, 5)]


def test_excerpts_and_edited_items_are_overlaps(spark):
    item = [f"item{i}" for i in range(30)]
    short = [f"short{i}" for i in range(16)]
    tiny = [f"tiny{i}" for i in range(5)]
    cases = {"excerpt": item[8:22], "word put in": [*item[:15], "new", *item[15:]], "words put in": [*item[:9], "new", *item[9:18], "new", *item[18:27]],
             "word left out": [*item[:11], *item[12:22]], "neighbours replaced": [*short[:7], "new", "new", *short[9:]],
             "one of five replaced": [*tiny[:2], "new", *tiny[3:]], "too short": item[:12], "one part repeated": item[:6] * 5}
    docs = [(i, " ".join(["before", "it", *words, "after", "it"]), name, "x") for i, (name, words) in enumerate(cases.items())]
    items = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate((item, short, tiny))], "item_id long, text string")
    got = benchmark_overlaps(spark.createDataFrame(docs, SCHEMA), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 1), (5, 2)]


def test_license_lines(spark):
    docs = [(1, "text\nReleased under the MIT License.\nmore", "x", "x"), (2, "A driving licence was lost", "x", "x"), (3, None, None, None)]
    got = license_statements(spark.createDataFrame(docs, SCHEMA)).collect()
    assert [(r.doc_id, r.line_number, r.license, r.words_missing) for r in got] == [(1, 1, "MIT", 0)]


@pytest.mark.parametrize("width", [20, 72, 500])
def test_every_license_notice_is_found_however_it_is_wrapped(spark, width):
    notices = [(name, notice) for name, notices in TEMPLATES.items() for notice in notices]
    docs = [(i, "\n".join(f" * {line}" for line in textwrap.wrap(f"Some program. {notice} See the manual.", width)), "x", "x")
            for i, (_, notice) in enumerate(notices)]
    got = license_statements(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, (name, _) in enumerate(notices)]


def test_all_licenses_of_a_line_are_found(spark):
    docs = [(1, "Licensed under the Apache License, Version 2.0 or the MIT License. All rights reserved.", "x", "x")]
    got = license_statements(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.license for r in got} == {"Apache-2.0", "MIT", "all-rights-reserved"}


def test_sample_prefers_the_target(spark):
    docs = spark.createDataFrame([(i, ("good plain text " if i % 2 else "#### $$$$ ") * 20, "x", "x") for i in range(100)], SCHEMA)
    assert {r.doc_id % 2 for r in resample(docs, docs.where("doc_id % 2 = 1"), 0.5).collect()} == {1}
    values = spark.createDataFrame([(i, float(i % 37)) for i in range(500)], "doc_id long, key double")
    expected = sorted(((-(i % 37), i) for i in range(500)))[:123]
    assert sorted((-r.key, r.doc_id) for r in top_rows(values, "key", 123, bins=5).collect()) == expected


def test_sample_is_as_large_as_the_good_share(spark, tmp_path):
    docs = [(i, ("good plain text " if i % 2 else "#### $$$$ ") * 20) for i in range(100)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(r.doc_id for r in target_sample(spark, str(tmp_path)).collect()) == list(range(1, 100, 2))


def test_neighbours_against_brute_force(spark):
    data = np.random.default_rng(3).standard_normal((400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 400, 20):
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len({r.vec_id for r in got if r.query_id == query} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 200 and len(got) == 200

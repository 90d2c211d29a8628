"""Window packing against direct tokenising and a plain best-fit search, on made-up texts."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from botwatch.llm import window_packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
SPECIALS = {"<|endoftext|>": 50256}


def texts():
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("abcdeé中 \n", k=rng.randint(1, 8))) for _ in range(n))
    odd = [None, "", " ", "\n\n  x", "one <|endoftext|> two  <|endoftext|>", "a" * 9000, " " * 3000 + "y", words(6000), "same", "same"]
    return odd + [words(rng.randint(1, 400)) for _ in range(300)]


def test_windows(spark):
    from tokenizers import Tokenizer

    rows = list(enumerate(texts())) + [(0, "a key again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(4)
    placed, pieces = window_packing.pack(docs, RANKS, SPECIALS)
    found = placed.join(pieces.select("row", "start", "ids"), ["row", "start"]).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = sorted((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in rows)

    whole, windows = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
        whole[r.doc_id, r.row].append((r.start, np.frombuffer(r.ids, dtype="<u4").tolist(), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    got = []
    for (key, _), parts in whole.items():
        ids = [i for _, part, _ in sorted(parts) for i in part]
        assert {total for *_, total in parts} == {len(ids)}
        got.append((key, tuple(ids)))
    assert sorted(got) == expected
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    tokens = sum(len(ids) for _, ids in expected)
    assert len(windows) <= 1.02 * tokens / 1024


def test_groups_pack_alike(spark):
    pieces = spark.range(3000).select(F.col("id").alias("row"), F.lit(0).cast("long").alias("start"), (F.col("id") * 37 % 1000 + 1).alias("length"))
    placed = window_packing.placements(pieces, 1024, group=700).collect()
    windows = collections.Counter()
    for r in placed:
        windows[r.sequence_id] += r.length
    assert len(placed) == 3000 and max(windows.values()) <= 1024
    together, _ = window_packing.best_fit(sorted((r.length for r in placed), reverse=True), 1024)
    assert len(windows) <= 1.03 * (max(together) + 1)


def test_no_documents(spark):
    placed, _ = window_packing.pack(spark.createDataFrame([], "doc_id long, text string"), RANKS, SPECIALS)
    assert placed.count() == 0


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_tightest_window_is_taken(capacity):
    rng = random.Random(capacity)
    lengths = sorted((rng.randint(1, capacity) for _ in range(500)), reverse=True)
    room, expected = [], []
    for length in lengths:
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        expected.append(min(fits) if fits else capacity)
        room.append(expected[-1] - length)
    windows, offsets = window_packing.best_fit(lengths, capacity)
    assert [capacity - o for o in offsets] == expected and max(windows) + 1 == len(room)


def test_word_ids_equal_the_tokenizers_own():
    from botwatch.llm.packing import WordTokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    odd = ["Ünï ΣΑΣ İstanbul", "it's 12½ ²", "a\x7fb \x1c c", "é Å", "x <|endoftext|>Y", "don'T we'LL", " 　 ok​", "日本語123テスト", "İ \U0001f600!!"]
    for text in [t or "" for t in texts()] + odd:
        assert WordTokenizer.of(path).ids(text) == WordTokenizer.of(path).tokenizer.encode(text, add_special_tokens=False).ids, text[:50]

"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import base64
import collections
import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from botwatch.llm import bloom, exact_dedup, language_model, line_dedup, mixing, near_dedup, packing, quality, repeats, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = [text(rng.randint(60, 150)) for _ in range(25)]
    near = []
    for words in (b.split(" ") for b in base[:10]):
        words[5] = "Changed"
        near.append(" ".join(words))
    passage = text(90)
    shared = [f"{text(30)}\n{passage}\n{text(30)}" for _ in range(4)]
    odd = [None, "", "  \n\t ", "one two", "ONE two", "x " * 3000, "\n".join([passage] * 3)]
    texts = base + near + base[:4] + shared + odd
    return [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(docs, rows, empty):
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    found = by_id(exact_dedup.exact_copies(docs))
    for i, t, *_ in rows:
        r, group = found[i], groups[t or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), i == max(group))
        assert r.text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert exact_dedup.exact_copies(empty).count() == 0
    assert exact_dedup.without_copies(docs).count() == len(groups)


def test_near_copies(docs, rows, empty):
    sets = {}
    for i, t, *_ in rows:
        words = WORD.findall((t or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_dedup.near_copies(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_dedup.near_copies(empty).count() == 0


def test_repeated_lines(docs, rows, empty):
    found = by_id(line_dedup.without_repeated_lines(docs))
    assert len(found) == len(rows) and found[0].kept == "clash"
    lines = [line for r in found.values() for line in (r.text or "").split("\n") if WORD.search(line)]
    assert len(lines) == len(set(lines))
    assert found[0].n_removed == 0 and found[25].text == ""  # the changed copy of text 0 loses its only line
    assert line_dedup.without_repeated_lines(empty).count() == 0


def line_shingles(line):
    return {line[k : k + 5] for k in range(max(1, len(line) - 4))}


def similarity(a, b):
    a, b = line_shingles(a), line_shingles(b)
    return len(a & b) / len(a | b)


def test_lines_are_compared_at_every_character(spark):
    lines = [
        "https://www.example.com/orders/1841/invoice.html",
        "https://www.example.com/people/77/cv/invoice.html",
        "東京都の天気は今日も晴れで気温は二十度です。明日の会議は午後三時から始まります",
        "東京都の天気は大雨と強い風で外出は危険です。電車は全線で午後三時から始まります",
        "the quick brown fox jumps over the lazy dog by the riverbank",
        "the quick brown fox jumps over the lazy dog by the riverbanc",
    ]
    found = by_id(line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
    assert [found[i].n_removed for i in range(6)] == [0, 0, 0, 0, 0, 1]


def test_columns_of_other_names_stay_beside_removed_lines(spark):
    table = spark.createDataFrame([(1, "a b", 7, 8, 9), (2, "a b\nc", 7, 8, 9)], "doc_id long, text string, gone int, lines int, n_lines int")
    found = line_dedup.without_repeated_lines(table).orderBy("doc_id")
    assert found.columns == ["doc_id", "text", "gone", "lines", "n_lines", "n_removed"]
    assert [tuple(r) for r in found.collect()] == [(1, "a b", 7, 8, 1, 0), (2, "c", 7, 8, 2, 1)]


def test_chains_of_lines_in_one_bucket(spark):
    rng = random.Random(8)
    lines = []
    for _ in range(4):
        line = rng.choices("abcdefghij", k=120)
        for step in range(12):
            line[9 * step + 4] = "X"
            lines.append("".join(line))
    table = spark.createDataFrame([(0, "\n".join(lines))], "id long, text string")
    coded = line_dedup._lines(table).cache()
    one = line_dedup._signatures(coded).withColumn("buckets", F.array(F.lit(1).cast("long")))
    codes = {r.code: r.line for r in coded.collect()}
    links = line_dedup.linked_members(coded, one, 80).collect()
    assert all(similarity(codes[r.code], codes[r.other]) >= 0.8 for r in links)

    def groups(pairs):
        group = {c: c for c in codes}
        for a, b in pairs:
            old, new = group[a], group[b]
            group = {c: new if g == old else g for c, g in group.items()}
        return {frozenset(c for c in codes if group[c] == g) for g in group.values()}

    assert groups((r.code, r.other) for r in links) == groups((a, b) for a in codes for b in codes if similarity(codes[a], codes[b]) >= 0.8)


def test_lines_that_fall_short_are_not_paired(spark, monkeypatch):
    rng = random.Random(9)
    pattern, lines = rng.choices("abcdefghij", k=300), []
    for _ in range(60):
        line = list(pattern)
        for at in rng.sample(range(300), 7):
            line[at] = "X"
        lines.append("".join(line))
    pairs = [similarity(a, b) for a, b in itertools.combinations(lines, 2)]
    assert 0.5 < sum(pairs) / len(pairs) < 0.7
    coded = line_dedup._lines(spark.createDataFrame([(0, "\n".join(lines))], "id long, text string")).cache()
    one = line_dedup._signatures(coded).withColumn("buckets", F.array(F.lit(1).cast("long")))
    compared, alike = [], line_dedup._alike

    def counted(texts, pairs, percent):
        compared.append(pairs.distinct().count())
        return alike(texts, pairs, percent)

    monkeypatch.setattr(line_dedup, "_alike", counted)
    line_dedup.linked_members(coded, one, 80).collect()
    assert sum(compared) < len(lines)


def test_short_similar_lines_share_a_bucket(spark):
    rng, pairs = random.Random(4), []
    while len(pairs) < 4000:
        line = "".join(rng.choices("abcdefghijklmnop", k=rng.randint(12, 44)))
        other = line + "".join(rng.choices("qrstuvwxyz", k=(len(line) - 4) // 4))
        if 0.8 <= similarity(line, other) < 0.84:
            pairs.append((line, other))
    table = spark.createDataFrame([(i, "\n".join(p)) for i, p in enumerate(pairs)], "id long, text string")
    lines = line_dedup._lines(table)
    placed = lines.select("id", "code").join(line_dedup._signatures(lines).select("code", F.explode("buckets").alias("bucket")), "code")
    met = placed.groupBy("id", "bucket").count().where("count > 1").select("id").distinct().count()
    assert met >= 0.995 * len(pairs)


def test_filter_positions_take_little_memory():
    keys = np.random.default_rng(5).integers(0, 1 << 62, 1 << 18)
    keys[:9] = keys[9:18]
    wanted = bloom.probes(keys, 1 << 24).ravel()
    tracemalloc.start()
    found = bloom.touched_positions(keys, 1 << 24)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 * len(keys)
    segments = np.array(found["segment"])
    once, again = (
        np.concatenate([s * bloom.SEGMENT_BITS + np.frombuffer(low, np.uint16) for s, low in zip(segments, found[c].to_pylist())]) for c in ("once", "again")
    )
    places, times = np.unique(wanted, return_counts=True)
    assert np.array_equal(once, places) and np.array_equal(again, places[times > 1])


def test_mixing(docs, rows, empty):
    found = by_id(mixing.mixed_counts(docs))
    sizes = collections.Counter()
    for i, t, _, source, _ in rows:
        sizes[source] += len(WORD.findall(t or ""))
        assert found[i]["size"] == len(WORD.findall(t or ""))
    weights, targets, free = dict(zip(("a", "b", None), (5, 2, 1))), {}, set(sizes)
    while free:
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in over} if over else share
        free = free - over if over else set()
    for i, _, _, source, _ in rows:
        assert found[i].target == pytest.approx(targets[source]) and found[i].taken <= 3 * found[i]["size"]
    assert mixing.mix(docs).count() == sum(r.copies for r in found.values())
    assert mixing.mixed_counts(empty).count() == 0


def test_rare_words_have_classes(spark, monkeypatch):
    """A word outside the frequent ones is likelier where words like it stood."""
    monkeypatch.setattr(language_model, "FREQUENT", 20)
    rows = [(i, f"the noun{i % 40} will verb{i % 40}") for i in range(400)]
    rows += [(1000, "the noun7"), (1001, "the verb7"), (1003, "the noun9 will noun9"), (1004, "the noun9 will verb9")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(table, F.col("doc_id") < 1000).collect()}
    assert score[1000] > score[1001] + 1
    assert score[1004] > score[1003] + 1


def test_language_model(docs, rows, empty):
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t, *_ in rows}
    counts = collections.Counter(t for i, v in tokens.items() if i % 5 for t in v)
    total = sum(counts.values())
    found = by_id(language_model.score_texts(docs, F.col("doc_id") % 5 != 0))
    for i, v in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in v)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(v), sum(t in counts for t in v), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score <= 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_unknown_words_are_unlikelier_than_known_ones(spark):
    rng = random.Random(9)
    letters = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
    common, rare = [letters() for _ in range(150)], [letters() for _ in range(4000)]
    prose = lambda: " ".join(rng.choices(common, k=80) + rng.choices(rare, k=12))
    rows = [(i, prose()) for i in range(400)] + [(400 + i, " ".join(letters() for _ in range(92))) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(language_model.score_texts(table, F.col("doc_id") < 360))
    mean = lambda name, ids: sum(found[i][name] / found[i].n_tokens for i in ids) / len(ids)
    held_out, random_letters = range(360, 400), range(400, 420)
    assert mean("score", held_out) > mean("base_score", held_out)
    assert mean("score", random_letters) < mean("score", held_out) - 1


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_passages(docs, rows, empty, length):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    counts = collections.Counter(b[k : k + length] for b in texts.values() for k in range(len(b) - length + 1))
    found = by_id(repeats.without_repeats(docs, length))
    for i, b in texts.items():
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if counts[b[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        assert bytes(found[i]["kept"]) == bytes(x for x, g in zip(b, gone) if not g)
        assert (found[i].n_removed, found[i].n_spans) == (sum(gone), len(re.findall(rb"\x01+", bytes(gone))))
    assert repeats.without_repeats(empty, length).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    plain, bad = [f"w{i}" for i in range(200)], ["nasty", "vile", "rotten"]
    rows = []
    for i in range(900):
        label = int(i % 4 == 0)
        words = rng.choices(plain, k=40) + label * rng.choices(bad, k=2)
        rng.shuffle(words)
        rows.append((i, " ".join(words), label))
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, label int")
    weights = toxicity.fit(table.where("doc_id % 3 != 1").select(F.col("doc_id").alias("id"), "text", "label"))
    found = by_id(toxicity.score(table, weights))
    held = [(found[i].score >= 0.7, bool(label)) for i, _, label in rows if i % 3 == 1]
    assert np.mean([a == b for a, b in held]) > 0.97 and 0 <= found[900].score < 0.7


def test_quality_statistics(docs, rows, empty):
    found = by_id(quality.judge(docs))
    for i, t, *_ in rows:
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = collections.Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)
    assert quality.judge(empty).count() == 0


def test_packing(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    placed, pieces = packing.pack(docs, path, length=64)
    found = placed.collect()
    ids = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows}
    for r in found:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == 64 * r.piece and r.ids_crc32 == zlib.crc32(np.array(part, dtype="<u4").tobytes())
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
    filled = collections.defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64
    packed = packing.sequences(placed, pieces).collect()
    assert {r.sequence_id: len(r.ids) // 4 for r in packed} == dict(filled)
    assert packing.pack(empty, path)[0].count() == 0


def test_archive_round_trip(spark, scratch):
    border = "\r\n\r\nWARC/1.1\r\n"
    bodies = ["<p>é</p>", None, "", f"a{border}b{border}", "end\r\n\r\n", "<p>é</p>", "é" * (warc.PIECE + 5)]
    pages = spark.createDataFrame([(i, f"http://x.test/ä\r\n{i}", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive")
    found = {r.id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    first = {}
    for i, b in enumerate((b or "").encode() for b in bodies):
        at = first.setdefault(b, i)
        digest = base64.b32encode(hashlib.sha1(b).digest()).decode()
        assert tuple(found[i])[1:] == (len(b), digest, "response" if at == i else "revisit", None if at == i else at)

"""A class-based bigram model: words fall into classes by exchange clustering, and classes follow each other.

The probability of a word is that of its class after the class of the last
frequent word, times that of the word within its class.  Frequent words are at
most :data:`FREQUENT`, so their table is small enough to broadcast.  All other
words of the training texts have classes as well, each the one that fits its
neighbours best.  These are found and kept in a table that meets the texts in a
join, so their number is not limited.  Unknown words share the mass that absolute
discounting leaves in the classes, each getting one part in as many as there are
words that the training texts don't show.  How many those are follows from the
words seen once and twice (Chao's estimate).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.llm.hashing import words
from botwatch.llm.tables import slices, stored

#: A word is frequent when it makes up at least one part in so many of the training tokens.
FREQUENT = 32_000
CLASSES = 32
ROUNDS = 4
DISCOUNT = 0.75
#: The token that ends every text.
END = np.uint64(0x5DEECE66D1234567)
_BLOCK = 500
#: Groups in which the words that are not frequent find their classes.
_BUCKETS = 1024


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by the end token, and where the texts begin."""
    found = words(column)
    return np.insert(found.hashes, found.first[1:], END), found.first + np.arange(len(found.first))


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word, n`` over a one-column table of texts; tasks send partial counts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = np.unique(np.concatenate([_tokens(b.column(0))[0] for b in slices([batch])] or [[]]).astype(np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encode(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``row, id, training, codes, rare``: places in the frequent-word table, and the hashes of all other words."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in slices(batches):
            tokens, first = _tokens(batch.column("text"))
            code = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
            other = known[code] != tokens if len(known) else np.ones(len(tokens), dtype=bool)
            code = np.where(other, len(known), code).astype(np.uint16)
            spans = list(zip(first[:-1], first[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("row", "id", "training")),
                    pa.array([code[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([tokens[a:b][other[a:b]].tobytes() for a, b in spans], pa.binary()),
                ],
                ["row", "id", "training", "codes", "rare"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encoded, f"row long, id {kind}, training boolean, codes binary, rare binary")


def _batch_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all texts of a batch, the text of each, and the place of the last frequent word before it or -1."""
    parts = batch.column("codes").to_pylist()
    sizes = np.fromiter((len(p) // 2 for p in parts), dtype=np.int64, count=len(parts))
    return np.frombuffer(b"".join(parts), dtype=np.uint16).astype(np.int64), np.repeat(np.arange(len(parts)), sizes), np.cumsum(sizes) - sizes


def _last_frequent(codes: np.ndarray, text: np.ndarray, starts: np.ndarray, frequent: int) -> np.ndarray:
    """The place of the last frequent word before each token of its text, or -1."""
    places = np.where(codes < frequent, np.arange(len(codes)), -1)
    last = np.maximum.accumulate(np.append(-1, places))[:-1]
    return np.where(last >= starts[text], last, -1)


def _neighbours(encoded: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For each code, how often each class comes before it and after it in the training texts.

    The result has two rows of ``CLASSES + 1`` counts per code, whatever the
    size of the corpus; tasks send theirs in blocks that are summed in parallel.
    """
    frequent, width = len(classes) - 1, CLASSES + 1
    sent = encoded.sparkSession.sparkContext.broadcast(classes)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        before, after = (np.zeros((frequent + 1) * width, dtype=np.int64) for _ in range(2))
        for batch in slices(batches, 2048):
            codes, text, starts = _batch_codes(batch)
            last = _last_frequent(codes, text, starts, frequent)
            linked = last >= 0
            context = np.where(linked, own[codes[last]], CLASSES)
            before += np.bincount(codes * width + context, minlength=len(before))
            after += np.bincount(codes[last[linked]] * width + own[codes[linked]], minlength=len(after))
        both = np.stack([before.reshape(-1, width), after.reshape(-1, width)], axis=1)
        blocks = range(0, frequent + 1, _BLOCK)
        counts = [both[b : b + _BLOCK].tobytes() for b in blocks]
        yield pa.RecordBatch.from_arrays([pa.array([*blocks], pa.int64()), pa.array(counts, pa.binary())], ["block", "counts"])

    def merged(pieces: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, dtype=np.int64) for p in pieces["counts"])
        return pd.DataFrame({"block": pieces["block"].iloc[:1], "counts": [total.tobytes()]})

    schema = "block long, counts binary"
    table = encoded.where("training").select("codes").mapInArrow(tally, schema).groupBy("block").applyInPandas(merged, schema)
    parts = [bytes(r["counts"]) for r in sorted(table.collect(), key=lambda r: r["block"])]
    counts = np.frombuffer(b"".join(parts), dtype=np.int64)
    return counts.reshape(-1, 2, width) if len(counts) else np.zeros((frequent + 1, 2, width), dtype=np.int64)


def cluster(encoded: DataFrame, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of the frequent words by exchange, log10 probabilities of a class (column) after a class (row), and log10 class sizes.

    The most frequent words begin as classes of their own.  In each round every
    word moves to the class under which its neighbours are likeliest, given
    the classes of the round before.  The last code stands for all other words
    and keeps a class of its own; the last row is the beginning of a text.
    """
    rank = np.argsort(np.argsort(-counts, kind="stable"), kind="stable")
    classes = np.append(rank % CLASSES, CLASSES)
    for step in range(ROUNDS + 1):
        near = _neighbours(encoded, classes)
        pairs = np.zeros((CLASSES + 1, CLASSES + 1))
        np.add.at(pairs.T, classes, near[:, 0])
        pairs += 0.1
        follows = np.log(pairs / pairs.sum(axis=1, keepdims=True))
        if step < ROUNDS:
            fits = near[:, 0] @ (follows - np.log(pairs.sum(axis=0)))[:, :CLASSES] + near[:, 1] @ follows[:CLASSES].T
            classes = np.append(fits[:-1].argmax(axis=1), CLASSES)
    return classes, follows / np.log(10), np.log10(pairs.sum(axis=0))


def _frequent_part(encoded: DataFrame, classes: np.ndarray, follows: np.ndarray, counts: np.ndarray) -> DataFrame:
    """What a text's classes and frequent words add to its scores."""
    in_class = np.bincount(classes[:-1], counts, minlength=CLASSES + 1)
    emitted = np.append(np.log10(counts / in_class[classes[:-1]]), 0.0)
    plain = np.append(np.log10(counts + 1.0), 0.0)
    sent = encoded.sparkSession.sparkContext.broadcast((classes, follows, emitted, plain))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, after, inside, base = sent.value
        for batch in slices(batches, 2048):
            codes, text, starts = _batch_codes(batch)
            last = _last_frequent(codes, text, starts, len(own) - 1)
            context = np.where(last >= 0, own[codes[last]], CLASSES)
            total = lambda values: pa.array(np.bincount(text, values, minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("row", "id", "training")),
                    pa.array(np.bincount(text, minlength=batch.num_rows)),
                    pa.array(np.bincount(text[codes < len(own) - 1], minlength=batch.num_rows)),
                    total(base[codes]),
                    total(after[context, own[codes]] + inside[codes]),
                ],
                ["row", "id", "training", "n_tokens", "n_frequent", "base", "score"],
            )

    kind = encoded.schema["id"].dataType.simpleString()
    columns = f"row long, id {kind}, training boolean, n_tokens long, n_frequent long, base double, score double"
    return encoded.select("row", "id", "training", "codes").mapInArrow(scored, columns)


def _rare_tokens(batch: pa.RecordBatch, own: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words that are not frequent: their texts, their hashes, and the classes of the frequent words before and after them."""
    codes, text, starts = _batch_codes(batch)
    frequent = len(own) - 1
    last = _last_frequent(codes, text, starts, frequent)
    places = np.where(codes < frequent, np.arange(len(codes)), len(codes))
    following = np.minimum.accumulate(places[::-1])[::-1]
    ends = np.append(starts[1:], len(codes))
    rare = np.flatnonzero(codes == frequent)
    text, last, following = text[rare], last[rare], following[rare]
    before = np.where(last >= 0, own[codes[last]], CLASSES)
    after = np.where(following < ends[text], own[codes[np.minimum(following, len(codes) - 1)]], CLASSES)
    return text, np.frombuffer(b"".join(batch.column("rare").to_pylist()), dtype=np.uint64), before, after


def _classed_words(encoded: DataFrame, classes: np.ndarray, follows: np.ndarray, sizes: np.ndarray) -> DataFrame:
    """``word, n, class`` for every training word that is not frequent.

    A word gets the class under which the frequent words around it are
    likeliest.  Rows without a word tell how often a class follows a context:
    ``class`` is then ``context * CLASSES + class``.  Tasks send each word once
    per batch, with one number per neighbourhood.
    """
    width = CLASSES + 1
    fits = (follows - sizes)[:, None, :CLASSES] + follows[:CLASSES].T[None, :, :]
    fits = np.rint(fits.reshape(width * width, CLASSES) * 2**20)  # whole numbers add up to the same in any order
    sent = encoded.sparkSession.sparkContext.broadcast((classes, fits))
    mix = np.uint64(0x9E3779B97F4A7C15)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            _, word, before, after = _rare_tokens(batch, sent.value[0])
            mixed = word * mix
            order = np.argsort(mixed, kind="stable")
            mixed, word, near = mixed[order], word[order], (before * width + after)[order].astype(np.uint16)
            first = np.flatnonzero(np.r_[True, mixed[1:] != mixed[:-1]][: len(mixed)])
            times = np.diff(np.append(first, len(mixed))).astype(np.uint32)
            bucket = (mixed[first] >> np.uint64(54)).astype(np.int64)
            cuts = np.searchsorted(bucket, np.arange(_BUCKETS + 1))
            ends = np.append(first, len(mixed))
            rows = [
                (i, word[first[a:b]].tobytes(), times[a:b].tobytes(), near[ends[a] : ends[b]].tobytes())
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
                if a < b
            ]
            types = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "words", "times", "near"])

    def placed(pieces: pd.DataFrame) -> pd.DataFrame:
        joined = lambda name, kind: np.frombuffer(b"".join(pieces[name]), dtype=kind)
        word, which = np.unique(joined("words", np.int64), return_inverse=True)
        which, near = np.repeat(which, joined("times", np.uint32)), joined("near", np.uint16)
        best, own = np.full(len(word), -np.inf), np.zeros(len(word), dtype=np.int64)
        for c in range(CLASSES):
            fit = np.bincount(which, sent.value[1][near, c], minlength=len(word))
            own[fit > best] = c
            best = np.maximum(best, fit)
        pairs = np.bincount(near // width * CLASSES + own[which], minlength=width * CLASSES)
        seen = np.flatnonzero(pairs)
        words = pd.DataFrame({"word": pd.array(word, dtype="Int64"), "n": np.bincount(which), "class": own})
        return pd.concat([words, pd.DataFrame({"word": pd.array([None] * len(seen), dtype="Int64"), "n": pairs[seen], "class": seen})])

    sets = encoded.where("training").select("codes", "rare").mapInArrow(listed, "bucket long, words binary, times binary, near binary")
    return stored(sets.groupBy("bucket").applyInPandas(placed, "word long, n long, class int"), "word-classes")


def _in_context(classed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For words that are not frequent, in log10: a class after a context, less the size of the class, and any unknown word after a context."""
    pairs, kinds = np.zeros((CLASSES + 1) * CLASSES), np.zeros(CLASSES)
    for context, place, n, rows in classed.groupBy(F.col("word").isNull(), "class").agg(F.sum("n"), F.count("*")).collect():
        if context:
            pairs[place] = n
        else:
            kinds[place] = rows
    pairs = pairs.reshape(-1, CLASSES)
    total, used = pairs.sum(axis=0), kinds > 0
    if not used.any():
        return np.zeros(pairs.size), np.zeros(CLASSES + 1)
    chance = (pairs + 0.1) * used
    chance /= chance.sum(axis=1, keepdims=True)
    each = chance / np.maximum(total, 1)
    return np.log10(np.where(used, each, 1.0)).ravel(), np.log10(each @ (DISCOUNT * kinds))


def _rare_words(encoded: DataFrame, classes: np.ndarray) -> DataFrame:
    """``row, context, word`` for every word of a text that is not frequent."""
    sent = encoded.sparkSession.sparkContext.broadcast(classes)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            text, word, before, _ = _rare_tokens(batch, sent.value)
            columns = [batch.column("row").to_numpy()[text], before.astype(np.int32), word.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "context", "word"])

    return encoded.select("row", "codes", "rare").mapInArrow(listed, "row long, context int, word long")


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probabilities of every text, learnt from the rows where ``training`` holds.

    Returns ``<key>, training, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are lower-cased words and one end per text.
    ``base_score`` comes from add-one smoothed single words, ``score`` from
    the class model.  :func:`perplexity` turns either into a perplexity.  A null
    text is empty and has the end alone; repeated rows are scored each; an
    empty table gives no rows.  Without training rows nothing is known and
    both scores rest on smoothing alone.
    """
    source = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text).alias("text"),
    )
    vocabulary = stored(count_tokens(source.where("training").select("text")), "vocabulary")
    total, kinds, once, twice = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    unseen = max(once * (once - 1) / (2 * (twice + 1)), 1.0)
    is_frequent = F.col("n") * FREQUENT >= max(total, 1)
    table = vocabulary.where(is_frequent).toArrow()  # at most FREQUENT rows
    frequent, counts = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(frequent)
    frequent, counts = frequent[order], counts[order]
    encoded = stored(_encode(source, frequent), "encoded-texts")
    classes, follows, sizes = cluster(encoded, counts)

    classed = _classed_words(encoded, classes, follows, sizes)
    placed, unknown = _in_context(classed)
    known = F.log10(F.col("n") - DISCOUNT) + F.get(F.lit(placed), F.col("context") * CLASSES + F.col("class"))
    rare = (
        _rare_words(encoded, classes)
        .join(classed.where("word IS NOT NULL"), "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_base"),
            F.sum(F.coalesce(known, F.get(F.lit(unknown - np.log10(unseen)), F.col("context")))).alias("rare_score"),
        )
    )
    zero = F.lit(0.0)
    return (
        _frequent_part(encoded, classes, follows, counts)
        .join(rare, "row", "left")
        .select(
            F.col("id").alias(key),
            "training",
            "n_tokens",
            (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("rare_base", zero) - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
            (F.col("score") + F.coalesce("rare_score", zero)).alias("score"),
        )
    )


def perplexity(score: Column, n_tokens: Column) -> Column:
    """Perplexity per token from a text's log10 probability."""
    return F.pow(F.lit(10.0), -score / n_tokens)

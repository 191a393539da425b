"""A hidden Markov language model over the words of a corpus.

A latent state emits the class of a word, and the class emits the word::

    P(word | state) = P(class | state) * P(word | class)

A word's class follows from its spelling alone: its length and last letters.
Classes are few, so the states are trained on all training texts by Baum-Welch:
tasks run the forward and backward recursions and sum up expected counts, which
are added across tasks.  ``P(word | class)`` comes from the counts of all words,
however many there are.  A text's score is its exact likelihood, by the scaled
forward recursion over the whole text.

The corpus is read once and kept in blocks of word numbers.  A block has each of
its words once, so the counts of a frequent word are added up over blocks, not
over texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import NOT_SPACE, Words, chunks, mix, release_memory, words
from basketry.sources.workspace import new_work_dir

BLOCK_BYTES = 4 << 20
STATES = 8
CLASSES = 256
#: The end of a text is a word of a class of its own.
END = CLASSES
#: Training cuts long texts into segments, which see so many words of their neighbours.
SEGMENT, CONTEXT = 256, 32
#: Words of whole texts that training holds the states of at a time.
WORDS_AT_ONCE = 200_000
#: Training ends when a round gains less log10 likelihood than this for each word.
LEAST_GAIN = 1e-3
WORDS_A_GROUP = 2_000_000


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    #: P(class | state), classes x states
    emits: np.ndarray
    #: share of time spent in each state
    stay: np.ndarray


def _classes(found: Words) -> np.ndarray:
    size = found.ends - found.starts
    last, before = found.data[found.ends - 1], found.data[np.maximum(found.ends - 2, found.starts)]
    spelling = np.minimum(size, 12).astype(np.uint64) << np.uint64(16) | (last | 32).astype(np.uint64) << np.uint64(8) | (before | 32)
    return (mix(spelling + np.uint64(1)) >> np.uint64(56)).astype(np.uint8)


def _blocks(key_type: pa.DataType):
    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text", BLOCK_BYTES):
            found = words(rows["text"], NOT_SPACE)
            classes = _classes(found)
            numbers, hashes = pd.factorize(found.hashes)
            # frequent words get small numbers, which compress well
            order = np.argsort(-np.bincount(numbers, minlength=len(hashes)), kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            numbers, hashes = place[numbers], hashes[order]
            of_word = np.zeros(len(hashes), np.uint8)
            of_word[numbers] = classes
            training = ~rows["held_out"].to_numpy(zero_copy_only=False)
            counts = np.bincount(numbers[training[found.text_of_word()]], minlength=len(hashes))
            one = {"block": [uuid.uuid4().hex], "lengths": [np.diff(found.first)]}
            binary = {"classes": classes, "low": numbers.astype("<u2"), "high": (numbers >> 16).astype("<u2"),
                      "hashes": hashes, "counts": counts.astype("<i8"), "word_classes": of_word}
            yield pa.record_batch(
                [pa.array(one["block"]), pa.array([len(hashes)], pa.int64()),
                 pa.array([rows["key"]], pa.list_(key_type)), pa.array([rows["held_out"]], pa.list_(pa.bool_())),
                 pa.array(one["lengths"], pa.list_(pa.int64()))]
                + [pa.array([x.tobytes()], pa.binary()) for x in binary.values()],
                ["block", "n", "keys", "held_out", "lengths", *binary])

    return number


def _deal(groups: int):
    """Each block's words by group, in the order of their numbers."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.frombuffer(row["hashes"], np.uint64)
                group = (hashes % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(1, groups))
                columns = [np.split(np.frombuffer(row[c], kind)[order], cuts)
                           for c, kind in (("hashes", np.uint64), ("counts", "<i8"), ("word_classes", np.uint8))]
                there = [g for g in range(groups) if len(columns[0][g])]
                yield pa.record_batch(
                    [pa.array(there, pa.int32()), pa.array([row["block"]] * len(there))]
                    + [pa.array([c[g].tobytes() for g in there], pa.binary()) for c in columns],
                    ["part", "block", "hashes", "counts", "word_classes"])

    return deal


def _add_counts(table: pa.Table) -> pa.Table:
    """Corpus counts of each block's words; words and tokens by class with the
    first block."""
    hashes, counts, classes = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in
                               (("hashes", np.uint64), ("counts", "<i8"), ("word_classes", np.uint8)))
    numbers, distinct = pd.factorize(hashes)
    totals = np.bincount(numbers, counts, len(distinct)).astype("<i8")
    of_word = np.zeros(len(distinct), np.int64)
    of_word[numbers] = classes
    by_class = [np.bincount(of_word[totals > 0], minlength=CLASSES), np.bincount(of_word, totals, CLASSES).astype(np.int64)]
    sizes = np.cumsum([len(x) // 8 for x in table["hashes"].to_pylist()])
    parts = np.split(totals[numbers], sizes[:-1])
    none = [None] * (len(parts) - 1)
    return pa.table({"part": table["part"], "block": table["block"],
                     "totals": pa.array([p.tobytes() for p in parts], pa.binary()),
                     "distinct": pa.array([by_class[0], *none], pa.list_(pa.int64())),
                     "tokens": pa.array([by_class[1], *none], pa.list_(pa.int64()))})


def _segments(classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts with their ends, cut into segments with context on both sides: steps x
    segments, longest first; the number of segments that reach each step; and the
    first and last step of each segment's own words.  Only a text's beginning has no
    words before its own."""
    sequence = np.insert(classes.astype(np.int16), np.cumsum(lengths), END)
    sizes = lengths + 1
    pieces = -(-sizes // SEGMENT)
    text = np.repeat(np.arange(len(sizes)), pieces)
    own = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
    at = np.maximum(own - CONTEXT, 0)
    n = np.minimum(sizes[text], own + SEGMENT + CONTEXT) - at
    order = np.argsort(-n, kind="stable")
    steps = SEGMENT + 2 * CONTEXT
    padded = np.concatenate([sequence, np.zeros(steps, np.int16)])
    seen = np.lib.stride_tricks.sliding_window_view(padded, steps)[((np.cumsum(sizes) - sizes)[text] + at)[order]].T
    last = np.minimum(own + SEGMENT, sizes[text]) - at - 1
    return seen, np.searchsorted(-n[order], -np.arange(steps)), (own - at)[order], last[order]


def expected_counts(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions of the texts, and their log10 likelihood, in one array.

    Each word and each move counts once, in the segment that the word belongs to.  What
    a segment doesn't see of its text could only matter through ``CONTEXT`` words.
    """
    seen, reach, first, last = _segments(classes, lengths)
    k, total = len(model.start), 0.0
    ahead, scales = [], []
    state = np.where(first[:, None] == 0, model.start, model.stay)
    for t in range(np.count_nonzero(reach)):
        n = reach[t]
        state = (state if t == 0 else state[:n] @ model.moves) * model.emits[seen[t, :n]]
        scales.append(state.sum(1, keepdims=True))
        total += np.log10(scales[-1][(first[:n] <= t) & (t <= last[:n])]).sum()
        state = state / scales[-1]
        ahead.append(state)
    moves, emits = np.zeros((k, k)), np.zeros((CLASSES + 1, k))
    back = np.ones_like(ahead[-1])
    for t in range(len(ahead) - 1, -1, -1):
        n = reach[t]
        own = ((first[:n] <= t) & (t <= last[:n]))[:, None]
        likely = ahead[t] * back * own
        for s in range(k):
            emits[:, s] += np.bincount(seen[t, :n], likely[:, s], CLASSES + 1)
        if t:
            onward = model.emits[seen[t, :n]] * back / scales[t]
            moves += ahead[t - 1][:n].T @ (onward * own)
            back = np.ones_like(ahead[t - 1])
            back[:n] = onward @ model.moves.T
    return np.concatenate([likely[first == 0].sum(0), (moves * model.moves).ravel(), emits.ravel(), [total]])


def _expect(model: Model):
    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + STATES * STATES + (CLASSES + 1) * STATES + 1)
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                training = ~np.array(row["held_out"], bool)
                if training.any():
                    classes = np.frombuffer(row["classes"], np.uint8)[np.repeat(training, lengths)]
                    lengths = lengths[training]
                    ends = np.cumsum(lengths)
                    cuts = 1 + np.flatnonzero(np.diff(ends // WORDS_AT_ONCE))
                    for part, own in zip(np.split(classes, ends[cuts - 1]), np.split(lengths, cuts)):
                        total += expected_counts(model, part, own)
        release_memory()
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    return expect


def _updated(counts: np.ndarray) -> Model:
    counts = counts + 1e-3
    start, moves, emits = np.split(counts, [STATES, STATES + STATES * STATES])
    moves, emits = moves.reshape(STATES, STATES), emits.reshape(CLASSES + 1, STATES)
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0), emits.sum(0) / emits.sum())


def log_likelihood(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 of the probability of each text's classes and its end."""
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order] + 1
    sequence = np.insert(classes.astype(np.int64), np.cumsum(lengths), END)
    begin = (np.cumsum(lengths + 1) - lengths - 1)[order]
    total = np.zeros(len(lengths))
    state = np.broadcast_to(model.start, (len(lengths), len(model.start)))
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0))
    for t, n in enumerate(active):
        state = (state if t == 0 else state[:n] @ model.moves) * model.emits[sequence[begin[:n] + t]]
        scale = state.sum(1)
        state = state / scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def _scorer(model: Model, groups: int, ends: int, distinct: np.ndarray, tokens: np.ndarray, key_type: pa.DataType):
    n, v = int(tokens.sum()) + ends, int(distinct.sum()) + (ends > 0)

    def score(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        group = (np.frombuffer(row["hashes"], np.uint64) % np.uint64(groups)).astype(np.int64)
        counts = np.zeros(len(group), np.int64)
        parts = sorted(zip(totals["part"].to_pylist(), totals["totals"].to_pylist()))
        if parts:
            counts[np.argsort(group, kind="stable")] = np.frombuffer(b"".join(p[1] for p in parts), "<i8")
        of_word, lengths = np.frombuffer(row["word_classes"], np.uint8), np.array(row["lengths"], np.int64)
        numbers = np.frombuffer(row["low"], "<u2") + (np.frombuffer(row["high"], "<u2").astype(np.int64) << 16)
        first = np.concatenate([[0], np.cumsum(lengths)])

        def by_text(of_words: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(of_words[numbers])])[first])

        base = by_text(np.log10(counts + 1)) + np.log10(ends + 1) - (lengths + 1) * np.log10(n + v + 1)
        given_class = by_text(np.log10((counts + 1) / (tokens + distinct + 1)[of_word]))
        likely = log_likelihood(model, np.frombuffer(row["classes"], np.uint8), lengths)
        release_memory()
        return pa.table({"key": pa.array(row["keys"], key_type), "held_out": pa.array(row["held_out"], pa.bool_()),
                         "n_tokens": lengths + 1, "n_known": by_text((counts > 0).astype(np.int64)) + (ends > 0),
                         "train_tokens": np.full(len(lengths), n), "base_score": base, "score": likely + given_class})

    return score


def score_texts(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text", least_gain: float = LEAST_GAIN,
                seed: int = 5) -> DataFrame:
    """Train on the rows where the boolean column ``held_out`` is false, and
    score all rows.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (those met in training), ``train_tokens``, ``base_score`` (log10 probability
    by single words with one added to each count) and ``score`` (log10
    probability by the model).  Words are split at white space; ASCII capitals
    count as small letters.  A null or empty text is its end alone; a null in
    ``held_out`` holds the row out.  Without any training text all words are new.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)[key]
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(held_out, F.lit(True)).alias("held_out"))
    key_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    folder, counted = new_work_dir(spark, "blocks"), new_work_dir(spark, "counts")
    binary = ", ".join(f"{c} binary" for c in ("classes", "low", "high", "hashes", "counts", "word_classes"))
    docs.mapInArrow(_blocks(key_type), f"block string, n long, keys array<{kind}>, held_out array<boolean>, "
                    f"lengths array<long>, {binary}").write.parquet(folder)
    blocks = spark.read.parquet(folder)
    size = blocks.agg(F.sum("n"), F.sum(F.size(F.filter("held_out", lambda h: ~h)))).first()
    groups, ends = 1 + (size[0] or 0) // WORDS_A_GROUP, size[1] or 0
    (blocks.select("block", "hashes", "counts", "word_classes")
     .mapInArrow(_deal(groups), "part int, block string, hashes binary, counts binary, word_classes binary")
     .groupBy("part").applyInArrow(_add_counts, "part int, block string, totals binary, distinct array<long>, tokens array<long>")
     .write.parquet(counted))
    totals = spark.read.parquet(counted)
    by_class = np.zeros((2, CLASSES), np.int64)
    sums = (totals.where("distinct IS NOT NULL").select(F.posexplode(F.arrays_zip("distinct", "tokens")).alias("at", "x"))
            .groupBy("at").agg(F.sum("x.distinct"), F.sum("x.tokens")))
    for at, words_, tokens in sums.collect():
        by_class[:, at] = words_, tokens

    rng = np.random.default_rng(seed)
    usual = np.append(by_class[1], ends)[:, None] * rng.uniform(0.5, 1.5, (CLASSES + 1, STATES))
    # states that last come to stand for languages and kinds of text within a few rounds
    lasting = 1 + 9 * STATES * np.eye(STATES)
    model = _updated(np.concatenate([np.ones(STATES), lasting.ravel(), usual.ravel()]))
    likelihood, gain = -np.inf, np.inf
    while ends and gain >= least_gain * (by_class[1].sum() + ends):
        found = (blocks.select("lengths", "held_out", "classes").mapInArrow(_expect(model), "at long, value double")
                 .groupBy("at").agg(F.sum("value")).collect())
        *counts, now = (v for _, v in sorted(found))
        model, likelihood, gain = _updated(np.array(counts)), now, now - likelihood
    score = _scorer(model, groups, ends, *by_class, key_type)
    parts = totals.select(F.col("block").alias("of_block"), "part", "totals")
    return (blocks.drop("n", "counts").groupBy("block").cogroup(parts.groupBy("of_block"))
            .applyInArrow(score, f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double").withColumnRenamed("key", key))

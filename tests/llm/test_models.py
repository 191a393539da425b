"""Language models, language identification and vector search on built rows."""

import itertools
import math
from collections import Counter

import numpy as np

from basketry.llm import language_id, markov_model, vector_search
from basketry.llm.markov_model import CLASSES, END, STATES


def some_model():
    rng = np.random.default_rng(0)
    return markov_model._updated(rng.uniform(0, 1, STATES + STATES ** 2 + (CLASSES + 1) * STATES))


def test_expected_counts_equal_the_sum_over_all_paths():
    model, classes = some_model(), np.array([7, 200, 7], np.uint8)
    seen, total = [*classes, END], 0.0
    starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES + 1, STATES))
    for path in itertools.product(range(STATES), repeat=4):
        p = model.start[path[0]] * math.prod(model.emits[o, s] for o, s in zip(seen, path))
        p *= math.prod(model.moves[a, b] for a, b in itertools.pairwise(path))
        total += p
        starts[path[0]] += p
        for o, s in zip(seen, path):
            emits[o, s] += p
        for a, b in itertools.pairwise(path):
            moves[a, b] += p
    expected = np.concatenate([starts, moves.ravel(), emits.ravel()]) / total
    *counts, likelihood = markov_model.expected_counts(model, classes, np.array([3]))
    assert np.allclose(counts, expected) and np.isclose(likelihood, math.log10(total))
    assert np.allclose(markov_model.log_likelihood(model, classes, np.array([3])), math.log10(total))


def test_segments_count_like_whole_texts():
    """Two texts of several segments and a short one, against the plain recursion over each."""
    model, rng = some_model(), np.random.default_rng(4)
    lengths = np.array([3 * markov_model.SEGMENT - 1, 5, 2 * markov_model.SEGMENT + 77])
    classes = rng.integers(0, CLASSES, lengths.sum()).astype(np.uint8)
    starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES + 1, STATES))
    for text in np.split(classes, np.cumsum(lengths)[:-1]):
        seen = [*text.astype(int), END]
        ahead, back = [model.start * model.emits[seen[0]]], [np.ones(STATES)]
        for o in seen[1:]:
            ahead.append(ahead[-1] / ahead[-1].sum() @ model.moves * model.emits[o])
        for o in seen[:0:-1]:
            back.append(model.moves @ (model.emits[o] * back[-1] / back[-1].sum()))
        likely = [a * b / (a @ b) for a, b in zip(ahead, back[::-1])]
        starts += likely[0]
        for o, p in zip(seen, likely):
            emits[o] += p
        for a, b, o in zip(ahead, back[-2::-1], seen[1:]):
            both = a[:, None] * model.moves * (model.emits[o] * b)
            moves += both / both.sum()
    *counts, likelihood = markov_model.expected_counts(model, classes, lengths)
    assert np.allclose(counts, np.concatenate([starts, moves.ravel(), emits.ravel()]), atol=1e-6)
    assert np.isclose(likelihood, markov_model.log_likelihood(model, classes, lengths).sum())


def test_scores_of_texts(spark):
    rows = [(i, f"the cat {'sat' if i % 2 else 'ran'} on Mat{i % 3}", i % 5 == 0) for i in range(40)]
    rows += [(100, None, True), (101, "", False), (102, "unseen words", True), (103, "x " * 3000, None)]
    got = {r[0]: r for r in markov_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, held boolean"), "held").collect()}
    tokens = {i: [*(t or "").lower().split(), "</>"] for i, t, _ in rows}
    counts = Counter(w for i, _, held in rows if held is False for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r["score"] < 0
    assert got[0]["score"] > got[0]["base_score"]


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": "lo mi ra su te".split(), "bb": "krz wch tsk prz dlo".split()}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join("".join(rng.choice(sounds[k], 3)) for _ in range(rng.integers(4, 90))), k)
            for i, k in enumerate(["aa", "bb", "aa"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.train(*language_id.training_sample(docs.where("doc_id < 120")), steps=150)
    found = docs.select("doc_id", "lang", language_id.identify(docs["text"], net).alias("f")).where("doc_id >= 120").collect()
    assert sum(r["f"]["language"] == r["lang"] for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("lomira " * 9000,)], "text string")
    assert [r[0] for r in odd.select(language_id.identify(odd["text"], net)["language"]).collect()] == ["und"] * 3 + ["aa"]
    untrained = language_id.train([], [])
    assert odd.select(language_id.identify(odd["text"], untrained)["score"]).distinct().collect()[0][0] == 0


def test_top_k_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in rng.normal(size=6)] for _ in range(150)] + [[0.5] * 6] * 60
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (302, [float("nan")] * 6), (303, [float("inf")] * 6),
             (304, [1.0, 2.0]), (None, [9.0] * 6), (305, [])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    table = table.select("id", vector_search.whole_numbers(table["v"]).alias("vector"))
    got = sorted(tuple(r) for r in vector_search.top_k(table, table.where("id % 10 = 0"), k=7).collect())
    whole = np.floor(64 * np.array(vectors)).astype(int)
    expected = []
    for q in range(0, 210, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(210), -scores)) if i != q][:7]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert got == expected

"""Language identification with a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes.  Filters of several
widths slide over each window; a filter's strongest response in the window is
kept, and a softmax layer turns these into language probabilities.  A text's
probabilities are the mean over all its windows, weighted by their letters.

Filters see bytes one by one, so a filter's response is a sum of table look-ups.
For prediction the tables of two neighbouring bytes are added up beforehand,
which leaves one look-up for every two bytes of filter width.

The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import chunks, utf8

WINDOW = 128
WIDTHS = (2, 4)
FILTERS = 16
UNDETERMINED = "und"

#: Letters in lower case and non-ASCII bytes; everything else reads as a blank.
_READ_AS = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                     for b in range(256)], np.uint8)


@dataclass
class Network:
    """Filter tables by width (width x 256 x filters), and the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        return {w: [(t[i][:, None] + t[i + 1][None]).reshape(65536, -1) for i in range(0, w, 2)]
                for w, t in self.filters.items()}


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, the text of each and its number of letters.
    The last window of a text is filled up with blanks."""
    data, offsets = utf8(texts)
    data = np.concatenate([_READ_AS[data], np.full(WINDOW, 32, np.uint8)])
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[text] + at * WINDOW
    cut = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts]
    left = offsets[text + 1] - starts
    short = np.flatnonzero(left < WINDOW)
    cut[short] = np.where(np.arange(WINDOW) < left[short, None], cut[short], 32)
    return cut, text, (cut != 32).sum(1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _probabilities(net: Network, tables: dict[int, list[np.ndarray]], cut: np.ndarray) -> np.ndarray:
    pairs = cut[:, :-1].astype(np.int32) << 8 | cut[:, 1:]
    pooled = []
    for width, parts in tables.items():
        n = WINDOW - width + 1
        response = parts[0].take(pairs[:, :n], axis=0)
        for i, table in enumerate(parts[1:], 1):
            response += table.take(pairs[:, 2 * i:2 * i + n], axis=0)
        pooled.append(response.max(1))
    pooled = np.maximum(np.concatenate(pooled, 1) + net.bias, 0)
    return _softmax(pooled @ net.dense + net.dense_bias)


def train(texts: Sequence[str], labels: Sequence[str], steps: int = 1200, batch: int = 96,
          rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network by stochastic gradient descent with Adam."""
    rng = np.random.default_rng(seed)
    languages, y = np.unique(np.array(labels, dtype=object).astype(str), return_inverse=True)
    cut, text, letters = windows(pa.array(texts, pa.string()))
    cut, y = cut[letters > 4], y[text[letters > 4]]
    total = FILTERS * len(WIDTHS)
    params = [*(rng.normal(0, 0.1, (w, 256, FILTERS)) for w in WIDTHS), np.zeros(total),
              rng.normal(0, 0.2, (total, len(languages))), np.zeros(len(languages))]
    params = [p.astype(np.float32) for p in params]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    of_language = [np.flatnonzero(y == i) for i in range(len(languages))]
    of_language = [x for x in of_language if len(x)]
    for step in range(1, steps * bool(of_language) + 1):
        # languages take turns, so that a rare one is seen as often as a frequent one
        pick = np.concatenate([rng.choice(x, 1 + batch // len(of_language)) for x in of_language])
        x, rows = cut[pick], np.arange(len(pick))[:, None]
        best, pooled = [], []
        for table, width in zip(params, WIDTHS):
            n = WINDOW - width + 1
            response = sum(table[j].take(x[:, j:j + n], axis=0) for j in range(width))
            best.append(response.argmax(1))
            pooled.append(np.take_along_axis(response, best[-1][:, None], 1)[:, 0])
        pooled = np.concatenate(pooled, 1) + params[-3]
        hidden = np.maximum(pooled, 0)
        error = _softmax(hidden @ params[-2] + params[-1])
        error[np.arange(len(pick)), y[pick]] -= 1
        error /= len(pick)
        back = (error @ params[-2].T) * (pooled > 0)
        slopes = [np.zeros_like(p) for p in params[:len(WIDTHS)]]
        for i, width in enumerate(WIDTHS):
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            for j in range(width):
                np.add.at(slopes[i][j], (x[rows, best[i] + j], np.arange(FILTERS)[None]), part)
        slopes += [back.sum(0), hidden.T @ error, error.sum(0)]
        for p, g, m, v in zip(params, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Network(list(languages), dict(zip(WIDTHS, params)), *params[len(WIDTHS):])


def training_sample(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                    rows: int = 4000, chars: int = 512) -> tuple[list[str], list[str]]:
    """At most ``rows`` labelled excerpts of ``chars`` characters, from places
    spread over the texts.  Each label has about the same number of rows if
    there are enough of them."""
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = dict(labelled.groupBy(label).count().collect())
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows / len(counts) / n))])
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30))
    place = F.pmod(F.xxhash64(key, F.lit("place")), F.greatest(F.length(text) - chars, F.lit(0)) + 1)
    picked = (labelled.where(draw < share[F.col(label)] * (1 << 30))
              .select(F.substring(F.col(text), place.cast("int") + 1, F.lit(chars)), label, draw.alias("draw"))
              .orderBy("draw").limit(rows).collect())
    return [r[0] for r in picked], [r[1] for r in picked]


def identify(text: Column, net: Network) -> Column:
    """A struct of the language of each whole text and its probability.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if the network has learned no language.
    """
    @F.arrow_udf("struct<language string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        tables, sums = net.pair_tables(), []
        for rows in chunks([pa.record_batch([texts], ["text"])], "text", 1 << 19):
            cut, of_text, letters = windows(rows["text"])
            found = np.concatenate([_probabilities(net, tables, cut[i:i + 512]) for i in range(0, len(cut), 512)])
            found *= letters[:, None] + 1e-9
            sums.append(np.add.reduceat(found, np.searchsorted(of_text, np.arange(rows.num_rows))))
        if not sums:
            return pa.array([], pa.struct([("language", pa.string()), ("score", pa.float64())]))
        shares = np.concatenate(sums).astype(np.float64)
        shares /= shares.sum(1, keepdims=True)
        names = pa.array(np.array(net.languages, dtype=object)[shares.argmax(1)], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.clip(shares.max(1), 0, 1))], ["language", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not net.languages:
        return none
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(none)

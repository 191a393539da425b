"""Benchmark passages in training documents, found with suffix arrays.

Each task sorts the word suffixes of a few megabytes of documents at a time, a
shard, and looks up every suffix of every benchmark item in it by binary search.
The range of training suffixes that share the first words with an item's suffix
holds all occurrences of these words at once.  The benchmark is read from a
shared folder in blocks, so neither side has to fit into a task.

Words are runs of letters, digits and non-ASCII characters; ASCII capitals
count as small letters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.suffixes import narrow, suffix_array
from basketry.llm.words import ALPHANUMERIC, Words, chunks, words
from basketry.sources.workspace import new_work_dir

SHARD_BYTES = 2 << 20


def _tokens(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of a shard with a 0 after each text, the place of each word
    in that sequence, and the hashes that the numbers stand for."""
    numbers, hashes = pd.factorize(found.hashes)
    places = np.arange(len(numbers)) + found.text_of_word()
    tokens = np.zeros(len(numbers) + len(found.first) - 1, np.int64)
    tokens[places] = numbers + 1
    return tokens, places, hashes


def _occurrences(tokens: np.ndarray, order: np.ndarray, hashes: pd.Index, items: Words,
                 window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place in ``tokens``, item and length in words of every occurrence of
    every window of every item; and the window's place in its item last."""
    wanted = hashes.get_indexer(items.hashes) + 1
    item = items.text_of_word()
    count = np.diff(items.first)[item]
    length = np.minimum(window, count)
    open_ = np.flatnonzero(items.first[item + 1] - np.arange(len(item)) >= length)
    low, high = np.zeros(len(open_), np.int64), np.full(len(open_), len(order))
    parts = []
    for offset in range(window):
        known = wanted[open_ + offset] > 0
        open_, low, high = open_[known], low[known], high[known]
        low, high = narrow(tokens, order, low, high, offset, wanted[open_ + offset])
        done = (length[open_] == offset + 1) & (low < high)
        parts.append((open_[done], low[done], high[done]))
        on = (low < high) & ~done
        open_, low, high = open_[on], low[on], high[on]
        if not len(open_):
            break
    start, low, high = (np.concatenate(x) for x in zip(*parts))
    times = high - low
    slot = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    start = np.repeat(start, times)
    return order[slot], item[start], length[start], start


def _longest(place: np.ndarray, start: np.ndarray, length: np.ndarray, text: np.ndarray,
             texts: int) -> np.ndarray:
    """Words of the longest verbatim match of each text: windows that follow one
    another in the text and in the item belong to one match."""
    out = np.zeros(texts, np.int64)
    if len(place):
        order = np.lexsort((place, place - start))
        place, start, length, text = place[order], start[order], length[order], text[order]
        new = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(start) != 1) | (np.diff(text) != 0)])
        first = np.flatnonzero(new)
        last = np.concatenate([first[1:], [len(place)]]) - 1
        np.maximum.at(out, text[first], place[last] - place[first] + length[last])
    return out


def _searcher(folder: str, window: int, id_type: pa.DataType):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = pa.fs.FileSystem.from_uri(folder)
        benchmark = pa.dataset.dataset(path, filesystem=system, format="parquet")
        for rows in chunks(batches, "text", SHARD_BYTES):
            found = words(rows["text"], ALPHANUMERIC)
            tokens, places, hashes = _tokens(found)
            order, hashes = suffix_array(tokens, window), pd.Index(hashes)
            text_of = np.repeat(np.arange(rows.num_rows), np.diff(found.first) + 1)
            edges, longest = np.zeros(len(tokens) + 1, np.int64), np.zeros(rows.num_rows, np.int64)
            pairs = []
            for block in benchmark.to_batches(columns=["item", "text"], batch_size=20_000):
                for items in chunks([block], "text", SHARD_BYTES):
                    place, item, length, start = _occurrences(tokens, order, hashes, words(items["text"], ALPHANUMERIC), window)
                    np.add.at(edges, place, 1)
                    np.add.at(edges, place + length, -1)
                    text = text_of[place]
                    longest = np.maximum(longest, _longest(place, start, length, text, rows.num_rows))
                    hit = np.unique(text * items.num_rows + item)
                    pairs.append((hit // items.num_rows, items["item"].take(pa.array(hit % items.num_rows))))
            in_match = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1])[places] > 0)])
            text = np.concatenate([p[0] for p in pairs]) if pairs else np.zeros(0, np.int64)
            ids = pa.concat_arrays([p[1] for p in pairs]) if pairs else pa.array([], id_type)
            by_text = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[by_text], np.arange(rows.num_rows + 1))
            yield pa.record_batch(
                [rows["key"], pa.array(np.diff(found.first)), pa.array(np.diff(in_match[found.first])),
                 pa.array(longest), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.take(pa.array(by_text)))],
                ["key", "n_words", "n_hit", "longest", "items"])

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id",
                  text: str = "text", item: str = "item_id") -> DataFrame:
    """What each document shares with the benchmark.

    A window is ``window`` consecutive words of an item, or a whole item of
    fewer words.  Returns ``key``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window), ``longest`` (words of the longest verbatim match
    of at least a window) and ``items`` (distinct ids of the items met, a null
    id left out).  A row is returned for every row of ``docs``; null and empty
    texts have no words, and items without words are met nowhere.
    """
    folder = new_work_dir(docs.sparkSession, "benchmark")
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text IS NOT NULL")
    items.write.parquet(folder)
    kinds = {"key": dict(docs.dtypes)[key], "item": dict(items.dtypes)["item"]}
    id_type = pa.int64() if kinds["item"] == "bigint" else pa.int32() if kinds["item"] == "int" else pa.string()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _searcher(folder, window, id_type),
        f"key {kinds['key']}, n_words long, n_hit long, longest long, items array<{kinds['item']}>")
    return found.select(F.col("key").alias(key), "n_words", "n_hit", "longest",
                        F.array_distinct(F.array_compact("items")).alias("items"))

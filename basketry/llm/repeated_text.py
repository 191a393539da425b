"""Remove text that occurs more than once, byte for byte, with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere
else.  Sorting the suffixes of a whole corpus would find these strings, but most
text occurs once, and matches cross all shards.  So text is first cut into
stretches in a way that depends on the text alone: every string of ``LENGTH``
bytes is marked by the piece of ``ANCHOR`` bytes in it with the smallest hash,
and neighbours with the same mark form a stretch.  Equal strings have equal marks,
therefore

* a stretch whose mark occurs once holds no repeated string;
* a stretch that occurs twice as a whole is repeated as a whole;
* of the other stretches, those with the same mark meet in one shard, whose
  suffix array (Larsson and Sadakane's refinement) brings equal strings together.

A mark with very many different stretches isn't gathered in a shard; there, each
string has a hash of its own as its mark, and these are counted.

Texts are kept in blocks in a shared folder, and what is found out about a block
is written under its name.  Tasks read both from there, so no text is shuffled.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.suffixes import suffix_array
from basketry.llm.words import BYTE_VALUES, chunks, mix, release_memory, string_hashes, utf8
from basketry.sources.workspace import new_work_dir

LENGTH = 200
ANCHOR = 64
BLOCK_BYTES = 2 << 20
#: Bytes of a block that are hashed at a time; each takes some fifty bytes of memory meanwhile.
PIECE_BYTES = 1 << 18
#: Stretches that one mark may bring into a shard.
MOST_STRETCHES = 5_000
MARKS_A_GROUP = 1_000_000
SHARD_BYTES = 1 << 20

# What is known of a stretch: its mark occurs once; it occurs again as a whole; its
# strings must be compared in a shard, or counted.  The first of several equal
# stretches is a partner for those that are compared or counted.
ONCE, REPEATED, COMPARED, COMPARED_PARTNER, COUNTED, COUNTED_PARTNER = range(6)
WHOLE = (REPEATED, COMPARED_PARTNER, COUNTED_PARTNER)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """First string, number of strings, mark and hash of every stretch."""
    valid = np.zeros(len(data) + 1, np.int8)
    sizes = np.diff(offsets) - 1
    long = np.flatnonzero(sizes >= LENGTH)
    valid[offsets[long]] = 1
    valid[offsets[long + 1] - LENGTH] = -1
    at = np.flatnonzero(np.cumsum(valid[:-1], dtype=np.int8))
    if not len(at):
        return {c: np.zeros(0, np.int64) for c in ("first", "n", "mark", "whole")}
    place_bits = np.uint64(len(data).bit_length())
    none, last = np.zeros(0, np.int64), (-1, -1)
    firsts, marks, whole = [none], [none.astype(np.uint64)], [none.astype(np.uint64)]
    for begin in range(0, len(data), PIECE_BYTES):
        own = at[slice(*np.searchsorted(at, [begin, begin + PIECE_BYTES]))]
        if not len(own):
            continue
        hashes = mix(string_hashes(data[begin:begin + PIECE_BYTES + LENGTH - 1], ANCHOR, BYTE_VALUES))
        low = hashes >> place_bits << place_bits | np.arange(begin, begin + len(hashes), dtype=np.uint64)
        width, wanted = 1, LENGTH - ANCHOR + 1
        while 2 * width <= wanted:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        low = np.minimum(low[:len(low) - (wanted - width)], low[wanted - width:])[own - begin]
        place = (low & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
        # a stretch may have begun in the piece before
        new = np.flatnonzero((np.diff(place, prepend=last[1]) != 0) | (np.diff(own, prepend=last[0]) != 1))
        firsts.append(own[new])
        marks.append(hashes[place[new] - begin])
        last = (own[-1], place[-1])
    first = np.concatenate(firsts)
    n = np.diff(np.append(np.searchsorted(at, first), len(at)))
    for begin in range(0, len(data), PIECE_BYTES):
        own = slice(*np.searchsorted(first, [begin, begin + PIECE_BYTES]))
        # all strings of a stretch hold its mark, so none is as long as two strings
        whole.append(mix(string_hashes(data[begin:begin + PIECE_BYTES + 2 * LENGTH], n[own] + LENGTH - 1, BYTE_VALUES,
                                       first[own] - begin) + n[own].astype(np.uint64)))
    return {"first": first, "n": n, "mark": np.concatenate(marks), "whole": np.concatenate(whole)}


def _cut(key_type: pa.DataType):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text", BLOCK_BYTES):
            data, offsets = utf8(rows["text"])
            found = _stretches(data, offsets)
            columns = [data, offsets.astype("<i8"), found["first"].astype("<i8"), found["n"].astype("<i4"),
                       found["mark"], found["whole"]]
            yield pa.record_batch([pa.array([uuid.uuid4().hex]), pa.array([len(found["n"])], pa.int64()),
                                   pa.array([rows["key"]], pa.list_(key_type))]
                                  + [pa.array([x.tobytes()], pa.binary()) for x in columns],
                                  ["block", "n_stretches", "keys", "data", "offsets", "first", "n", "mark", "whole"])

    return cut


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """One block after another.  Its texts and arrays stay where Arrow has them, as a
    batch may hold many blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {c: batch[c][i].as_buffer() if pa.types.is_binary(batch[c].type) else batch[c][i].as_py()
                   for c in batch.schema.names}
    release_memory()


def _dealt(groups: int, block: str, keys: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A block's entries by group of their key, as binary columns."""
    group = (keys % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(groups + 1))
    there = np.flatnonzero(np.diff(cuts))
    parts = {c: [x[order[cuts[g]:cuts[g + 1]]].tobytes() for g in there] for c, x in columns.items()}
    yield pa.record_batch([pa.array(there, pa.int32()), pa.array([block] * len(there))]
                          + [pa.array(p, pa.binary()) for p in parts.values()], ["part", "block", *parts])


def _deal_marks(groups: int):
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            marks, whole = (np.frombuffer(row[c], np.uint64) for c in ("mark", "whole"))
            yield from _dealt(groups, row["block"], marks, {"mark": marks, "whole": whole, "n": np.frombuffer(row["n"], "<i4"),
                                                            "at": np.arange(len(marks), dtype="<i4")})

    return deal


def _by_block(table: pa.Table, width: int) -> tuple[np.ndarray, pa.ChunkedArray]:
    return np.cumsum([len(x) // width for x in table["at"].to_pylist()])[:-1], table["block"]


def _classifier(most: int):
    def classify(table: pa.Table) -> pa.Table:
        release_memory()  # what the group before has left
        marks, whole = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint64) for c in ("mark", "whole"))
        at, n = (np.frombuffer(b"".join(table[c].to_pylist()), "<i4") for c in ("at", "n"))
        stretch, _ = pd.factorize(whole ^ mix(marks))
        times = np.bincount(stretch)
        one = np.zeros(len(times), np.int64)
        one[stretch[::-1]] = np.arange(len(stretch))[::-1]
        mark, _ = pd.factorize(marks)
        different = np.bincount(mark[one])[mark]
        again, chosen = times[stretch] > 1, one[stretch] == np.arange(len(stretch))
        kind = np.select([different == 1, again & ~chosen], [np.where(again, REPEATED, ONCE), REPEATED],
                         np.where(different > most, COUNTED, COMPARED) + again).astype(np.uint8)
        cuts, blocks = _by_block(table, 4)
        known = [np.flatnonzero(k != ONCE) for k in np.split(kind, cuts)]
        open_bytes = np.where(kind >= COMPARED, n.astype(np.int64) + LENGTH - 1, 0)
        return pa.table({"block": blocks, "open_bytes": pa.array([int(x.sum()) for x in np.split(open_bytes, cuts)], pa.int64()),
                         "at": pa.array([a[i].tobytes() for a, i in zip(np.split(at, cuts), known)], pa.binary()),
                         "kind": pa.array([k[i].tobytes() for k, i in zip(np.split(kind, cuts), known)], pa.binary())})

    return classify


def _found(folder: str, block: str, columns: dict[str, str]) -> list[np.ndarray]:
    """What was written about a block."""
    system, path = pa.fs.FileSystem.from_uri(f"{folder}/block={block}")
    if system.get_file_info(path).type == pa.fs.FileType.NotFound:
        return [np.zeros(0, kind) for kind in columns.values()]
    table = pa.dataset.dataset(path, filesystem=system, format="parquet").to_table(columns=list(columns))
    return [np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in columns.items()]


def _strings(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Starts of all strings of the stretches."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _deal_open(kinds: str, groups: int, counted: bool):
    """Stretches to be compared, with their text, by mark; or the hashes of the
    strings to be counted."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            at, kind = _found(kinds, row["block"], {"at": "<i4", "kind": np.uint8})
            wanted = np.isin(kind, (COUNTED, COUNTED_PARTNER) if counted else (COMPARED, COMPARED_PARTNER))
            at, kind = at[wanted], kind[wanted]
            if not len(at):
                continue
            first, n = np.frombuffer(row["first"], "<i8")[at], np.frombuffer(row["n"], "<i4")[at].astype(np.int64)
            data = np.frombuffer(row["data"], np.uint8)
            if counted:
                starts = _strings(first, n)
                hashes = mix(string_hashes(data, LENGTH, BYTE_VALUES)[starts])
                yield from _dealt(groups, row["block"], hashes, {"hashes": hashes, "at": starts.astype("<i4")})
                continue
            group = (np.frombuffer(row["mark"], np.uint64)[at] % np.uint64(groups)).astype(np.int64)
            for g in np.unique(group):
                own = np.flatnonzero(group == g)
                text = b"".join(data[a:a + m + LENGTH - 1].tobytes() for a, m in zip(first[own], n[own]))
                yield pa.record_batch(
                    [pa.array([g], pa.int32()), pa.array([row["block"]])]
                    + [pa.array([x], pa.binary()) for x in (
                        first[own].astype("<i4").tobytes(), n[own].astype("<i4").tobytes(), kind[own].tobytes(), text)],
                    ["part", "block", "at", "n", "kind", "text"])

    return deal


def _repeated_in_shard(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the string at each start equals that at another start."""
    order = suffix_array(text, LENGTH)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    order = order[is_start[order]]
    a, b, equal = order[:-1], order[1:], np.ones(max(0, len(order) - 1), bool)
    for i in range(0, LENGTH, 8):  # neighbours in the array share the longest prefixes
        still = np.flatnonzero(equal)
        words = np.lib.stride_tricks.sliding_window_view(text, 8)
        equal[still] = (words[a[still] + i] == words[b[still] + i]).all(1)
    repeated = np.zeros(len(text), bool)
    repeated[a[equal]] = repeated[b[equal]] = True
    return repeated[starts]


def _compare(table: pa.Table) -> pa.Table:
    release_memory()  # what the group before has left
    n, first = (np.frombuffer(b"".join(table[c].to_pylist()), "<i4").astype(np.int64) for c in ("n", "at"))
    kind = np.frombuffer(b"".join(table["kind"].to_pylist()), np.uint8)
    text = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
    begin = np.cumsum(n + LENGTH - 1) - n - LENGTH + 1
    hit = _repeated_in_shard(text, _strings(begin, n)) & np.repeat(kind == COMPARED, n)
    places = _strings(first, n)
    rows = np.cumsum([len(x) // 4 for x in table["n"].to_pylist()])
    cuts = np.concatenate([[0], np.cumsum(n)])[rows[:-1]]
    return pa.table({"block": table["block"], "at": pa.array(
        [p[h].astype("<i4").tobytes() for p, h in zip(np.split(places, cuts), np.split(hit, cuts))], pa.binary())})


def _count(table: pa.Table) -> pa.Table:
    release_memory()  # what the group before has left
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    at = np.frombuffer(b"".join(table["at"].to_pylist()), "<i4")
    numbers, _ = pd.factorize(hashes)
    hit = np.bincount(numbers)[numbers] > 1
    cuts, blocks = _by_block(table, 4)
    return pa.table({"block": blocks, "at": pa.array(
        [a[h].tobytes() for a, h in zip(np.split(at, cuts), np.split(hit, cuts))], pa.binary())})


def _remove(kinds: str, strings: list[str], key_type: pa.DataType):
    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            data, offsets = np.frombuffer(row["data"], np.uint8), np.frombuffer(row["offsets"], "<i8")
            at, kind = _found(kinds, row["block"], {"at": "<i4", "kind": np.uint8})
            whole = at[np.isin(kind, WHOLE)]
            first, n = np.frombuffer(row["first"], "<i8")[whole], np.frombuffer(row["n"], "<i4")[whole]
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + n + LENGTH - 1, -1)
            for folder in strings:
                starts = _found(folder, row["block"], {"at": "<i4"})[0]
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + LENGTH, -1)
            gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            sums = [np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins)]
            kept = [data[a:b - 1][~gone[a:b - 1]].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch(
                [pa.array(row["keys"], key_type), pa.array(np.diff(offsets) - 1), pa.array(np.diff(sums[0])),
                 pa.array(np.diff(sums[1])), pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                 pa.array(kept, pa.binary())],
                ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return remove


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and ``kept`` (the other bytes) for every row of ``docs``.

    Matches never cross texts, and the text itself counts as a place to match.
    Null and empty texts have no bytes.  Rows with the same key are texts like
    any others.  A cut may fall inside a character of several bytes, so what is
    kept is binary.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)[key]
    key_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    blocks_at, kinds, compared, counted = (new_work_dir(spark, x) for x in ("texts", "kinds", "compared", "counted"))
    binary = ", ".join(f"{c} binary" for c in ("data", "offsets", "first", "n", "mark", "whole"))
    docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _cut(key_type), f"block string, n_stretches long, keys array<{kind}>, {binary}").write.parquet(blocks_at)
    blocks = spark.read.parquet(blocks_at)

    def write(found: DataFrame, folder: str) -> None:
        found.repartition("block").write.partitionBy("block").parquet(folder)

    groups = 1 + (blocks.agg(F.sum("n_stretches")).first()[0] or 0) // MARKS_A_GROUP
    write(blocks.select("block", "mark", "whole", "n")
          .mapInArrow(_deal_marks(groups), "part int, block string, mark binary, whole binary, n binary, at binary")
          .groupBy("part").applyInArrow(_classifier(most_stretches), "block string, open_bytes long, at binary, kind binary"), kinds)
    found = spark.read.schema("open_bytes long").parquet(kinds)
    shards = 1 + (found.agg(F.sum("open_bytes")).first()[0] or 0) // SHARD_BYTES
    write(blocks.select("block", "data", "first", "n", "mark")
          .mapInArrow(_deal_open(kinds, shards, False), "part int, block string, at binary, n binary, kind binary, text binary")
          .groupBy("part").applyInArrow(_compare, "block string, at binary"), compared)
    write(blocks.select("block", "data", "first", "n", "mark")
          .mapInArrow(_deal_open(kinds, shards, True), "part int, block string, hashes binary, at binary")
          .groupBy("part").applyInArrow(_count, "block string, at binary"), counted)
    return (blocks.select("block", "keys", "data", "offsets", "first", "n")
            .mapInArrow(_remove(kinds, [compared, counted], key_type),
                        f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("key", key))

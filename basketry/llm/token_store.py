"""Token ids of a corpus as flat binary files with constant-time access by key.

Layout of a store folder:

* ``ids/``: the ids of all documents in ascending key order, as little-endian
  unsigned integers of 2 bytes (4 where the vocabulary has more than 65,536
  entries).  Each file holds a range of keys; nothing but ids is in it.
* ``shards/``: one row a file with its name and the number of ids before it.
* ``index/``: a minimal perfect hash of the keys.  Keys are spread over
  buckets; a bucket row holds bit arrays that give each of its n keys a number
  below n of its own, and under that number a fingerprint of the key, the file,
  the offset and the number of ids.  A lookup computes a few hashes and reads
  one slice of one file, however large the store is.

The hash is built level by level: keys that have a bit of the level's array to
themselves are placed there, the others go on to the next level.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.words import BYTE_VALUES, chunks, mix, release_memory, span_hashes, utf8

KEYS_PER_BUCKET = 200_000
CACHED_PIECES = 1_000_000
READ_BYTES = 8 << 20
#: Text that is encoded at a time.
ENCODED_BYTES = 1 << 20

_ENTRY = np.dtype([("print", "<u4"), ("shard", "<u4"), ("start", "<u8"), ("n", "<u8")])
_ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: First bytes of characters among which there is white space.
_WIDE_SPACE_BEGINS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Pieces that may follow one another in one text and still be pieces.
_JOINABLE = re.compile(rb" [!-\x7E\xC3-\xDF](?:.*[!-\x7E])?", re.DOTALL)


class _Encoder:
    """Token ids of whole texts.

    A space between two visible characters always begins a new piece of text
    for a byte-level tokenizer, so texts are cut there and each distinct piece
    is tokenized once.  New pieces are tokenized many at a time; as every token
    stands for a fixed number of bytes, the ids fall back to their pieces.

    Added tokens, such as an end marker, may reach over cuts and take white space
    around them, so texts that hold one are tokenized whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        # pieces side by side must not spell an added token that holds a space
        self.joined = 1 if any(" " in x for x in self.added) else 200
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():  # a character stands for a byte
            self.token_bytes[number] = len(token)
        self.forget()

    def forget(self) -> None:
        # hashes of known pieces in ascending order, and the number of each piece
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, self.dtype)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where hashes stand among the known ones or would go, and whether they are known."""
        at = np.searchsorted(self.known, hashes)
        there = at < len(self.known)
        there[there] = self.known[at[there]] == hashes[there]
        return at, there

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        joins = np.array([_JOINABLE.fullmatch(x) is not None for x in pieces])
        order, joinable = np.argsort(~joins, kind="stable").tolist(), int(joins.sum())
        texts = [b"".join(pieces[i] for i in order[at:min(at + self.joined, joinable)])
                 for at in range(0, joinable, self.joined)]
        texts += [pieces[i] for i in order[joinable:]]
        found = self.tokenizer.encode_batch_fast([x.decode() for x in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, self.dtype) for x in found])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(pieces[i]) for i in order])) + 1
        numbers = np.empty(len(order), np.int32)
        numbers[order] = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(order))
        ascending = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[ascending])
        self.known = np.insert(self.known, at, hashes[ascending])
        self.numbers = np.insert(self.numbers, at, numbers[ascending])
        self.starts = np.concatenate([self.starts, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each followed by ``end_id``,
        and the number of ids of each text."""
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_pieces(texts, end_id)
        ids, counts = self._encode_pieces(pc.if_else(pa.array(whole), pa.scalar(None, texts.type), texts), end_id)
        found = [np.array(self.tokenizer.encode(x.as_py(), add_special_tokens=False).ids, self.dtype)
                 for x in texts.filter(pa.array(whole))]
        lengths = np.array([len(x) for x in found])
        ids = np.insert(ids, np.repeat((np.cumsum(counts) - counts)[whole], lengths), np.concatenate(found))
        counts[whole] += lengths
        return ids, counts

    def _encode_pieces(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(texts)
        around = np.concatenate([np.full(3, 10, np.uint8), data, [np.uint8(10)]])
        blank = _ASCII_SPACE[around]
        at = np.flatnonzero(data == 32)
        # no cut beside white space, ASCII or not; leaving out a cut is always right
        at = at[~(blank[at + 2] | blank[at + 4] | _WIDE_SPACE_BEGINS[around[at + 4]]
                  | (around[at + 1] == 0xC2) | _WIDE_SPACE_BEGINS[around[at]])]
        starts = np.sort(np.concatenate([at, offsets[:-1]]))
        ends = np.concatenate([starts[1:], offsets[-1:]])
        ends[np.searchsorted(starts, offsets[1:]) - 1] -= 1
        starts, ends = starts[ends > starts], ends[ends > starts]
        codes, hashes = pd.factorize(span_hashes(data, starts, ends, BYTE_VALUES))
        if len(self.known) + len(hashes) > CACHED_PIECES:
            self.forget()
        new = np.flatnonzero(~self._places(hashes)[1])
        if len(new):
            one = np.zeros(len(hashes), np.int64)
            one[codes] = np.arange(len(codes))
            whole = data.tobytes()
            self._learn(hashes[new], [whole[starts[i]:ends[i]] for i in one[new]])
        slots = self.numbers[self._places(hashes)[0]][codes]
        first, n = self.starts[slots], self.starts[slots + 1] - self.starts[slots]
        total = np.concatenate([[0], np.cumsum(n)])
        piece_ends = np.searchsorted(starts, offsets)
        ids = self.ids[np.repeat(first - total[:-1], n) + np.arange(total[-1])]
        return np.insert(ids, total[piece_ends[1:]], end_id), np.diff(total[piece_ends]) + 1


def _filesystem(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _writer(folder: str, tokenizer_file: str, end_id: int):
    """Write the texts of a partition to one file; give a row for each."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # known pieces take much memory, so they go with the task
        encoder, out, at = _Encoder(tokenizer_file), None, 0
        shard, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        last, copy = object(), 0
        for rows in chunks(batches, "text", ENCODED_BYTES):
            if out is None:
                system, path = _filesystem(folder)
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(f"{path}/{name}")
            ids, counts = encoder.encode(rows["text"], end_id)
            out.write(ids.tobytes())
            copies = []
            for key in rows["key"].to_pylist():
                copy = copy + 1 if key == last else 0
                last = key
                copies.append(copy)
            starts = at + np.cumsum(counts) - counts
            at += len(ids)
            yield pa.record_batch([rows["key"], pa.array(copies, pa.int32()),
                                   pa.array(np.full(len(copies), shard, np.int32)), pa.array([name] * len(copies)),
                                   pa.array(starts), pa.array(counts)],
                                  ["key", "copy", "shard", "file", "start", "n"])
        if out is not None:
            out.close()
        del encoder
        release_memory()

    return write


def _slots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(first + np.uint64(level) * second) % np.uint64(size)).astype(np.int64)


def build_hash(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct pairs of hashes."""
    levels, level = [], 0
    while len(first):
        size = 2 * len(first) + 64
        slots = _slots(first, second, level, size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(alone)
        placed = alone[slots]
        first, second, level = first[~placed], second[~placed], level + 1
    return levels


def find_numbers(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The number of each key, or -1 where no level has a place for it."""
    numbers, open_, before = np.full(len(first), -1), np.arange(len(first)), 0
    for level, alone in enumerate(levels):
        slots = _slots(first[open_], second[open_], level, len(alone))
        hit = alone[slots]
        numbers[open_[hit]] = before + np.cumsum(alone)[slots[hit]] - 1
        open_, before = open_[~hit], before + int(alone.sum())
    return numbers


def _hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(table[c].to_numpy().astype(np.int64).view(np.uint64) for c in ("h1", "h2"))


def _index_bucket(table: pa.Table) -> pa.Table:
    first, second = _hashes(table)
    levels = build_hash(first, second)
    entries = np.zeros(len(first), _ENTRY)
    at = find_numbers(levels, first, second)
    entries["print"][at] = (second >> np.uint64(32)).astype(np.uint32)
    for c in ("shard", "start", "n"):
        entries[c][at] = table[c].to_numpy()
    return pa.table({"bucket": table["bucket"][:1],
                     "sizes": [[len(x) for x in levels]],
                     "levels": pa.array([np.packbits(np.concatenate(levels)).tobytes()], pa.binary()),
                     "entries": pa.array([entries.tobytes()], pa.binary())})


def _look_up(asked: pa.Table, index: pa.Table) -> pa.Table:
    """Place of each asked key of a bucket; keys that are not stored have none."""
    none = asked.select(["key", "copy"]).slice(0, 0)
    found = np.zeros(0, _ENTRY)
    if index.num_rows and asked.num_rows:
        sizes = index["sizes"][0].as_py()
        bits = np.unpackbits(np.frombuffer(index["levels"][0].as_py(), np.uint8), count=sum(sizes)).astype(bool)
        entries = np.frombuffer(index["entries"][0].as_py(), _ENTRY)
        first, second = _hashes(asked)
        at = find_numbers(np.split(bits, np.cumsum(sizes)[:-1]), first, second)
        there = (at >= 0) & (entries["print"][at] == (second >> np.uint64(32)).astype(np.uint32))
        none, found = asked.select(["key", "copy"]).filter(pa.array(there)), entries[at[there]]
    return none.append_column("shard", pa.array(found["shard"].astype(np.int32))).append_column(
        "start", pa.array(found["start"].astype(np.int64))).append_column(
        "n", pa.array(found["n"].astype(np.int64)))


def _hashed(keys: DataFrame, buckets: int) -> DataFrame:
    """Two independent hashes of each (key, copy), and its bucket."""
    keys = keys.withColumns({"h1": F.xxhash64("key", "copy"), "h2": F.xxhash64("copy", "key", F.lit("b"))})
    return keys.withColumn("bucket", F.pmod("h1", F.lit(buckets)))


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                key: str = "doc_id", text: str = "text") -> None:
    """Tokenize every whole text and write the store to a new folder, which
    all executors reach.

    Each document's ids are followed by ``end_id``.  A null text is an empty
    one.  Rows with the same key are numbered as copies 0, 1 and so on, and a
    null key is a key like any other.  An empty table gives a store without
    documents.
    """
    spark = docs.sparkSession
    ordered = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    kind = dict(ordered.dtypes)["key"]
    ordered.mapInArrow(_writer(f"{folder}/ids", tokenizer_file, end_id),
                       f"key {kind}, copy int, shard int, file string, start long, n long"
                       ).write.parquet(f"{folder}/documents")
    written = spark.read.parquet(f"{folder}/documents")
    sizes = written.groupBy("shard", "file").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("documents"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
     .write.parquet(f"{folder}/shards"))
    buckets = 1 + written.count() // KEYS_PER_BUCKET
    (_hashed(written, buckets).select("bucket", "h1", "h2", "shard", "start", "n").groupBy("bucket")
     .applyInArrow(_index_bucket, "bucket long, sizes array<long>, levels binary, entries binary")
     .write.parquet(f"{folder}/index"))


def _reader(folder: str, item_bytes: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _filesystem(folder)
        name, file = None, None
        for batch in batches:
            payloads, first, size = [], 0, 0
            for i, (file_name, start, n) in enumerate(zip(*(batch[c].to_pylist() for c in ("file", "start", "n")))):
                if file_name != name:
                    name, file = file_name, system.open_input_file(f"{path}/{file_name}")
                ids = np.frombuffer(file.read_at(n * item_bytes, start * item_bytes), f"<u{item_bytes}")
                payloads.append(ids.astype("<u4").tobytes())
                size += len(payloads[-1])
                if size > READ_BYTES or i == batch.num_rows - 1:
                    rows = batch.slice(first, len(payloads))
                    yield pa.record_batch([rows["key"], rows["copy"], pa.array(rows["before"].to_numpy() + rows["start"].to_numpy()),
                                           rows["n"], pa.array(payloads, pa.binary())],
                                          ["key", "copy", "start", "n_tokens", "ids"])
                    payloads, first, size = [], i + 1, 0

    return read


def read_documents(spark: SparkSession, folder: str, keys: DataFrame, tokenizer_file: str) -> DataFrame:
    """Look up ``(key, copy)`` rows through the index and read their ids.

    Returns key, copy, start (ids of all documents before it), n_tokens and
    ids (binary, little-endian unsigned 32-bit).  Keys that the store does not
    hold give no row, but for a share of about 2**-32 of them.
    """
    index = spark.read.parquet(f"{folder}/index")
    buckets = index.agg(F.max("bucket")).first()[0]
    asked = _hashed(keys.select("key", "copy"), (buckets or 0) + 1)
    kind = dict(keys.dtypes)["key"]
    places = asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(
        _look_up, f"key {kind}, copy int, shard int, start long, n long")
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "file", "before")
    placed = places.join(shards, "shard").repartitionByRange("shard", "start").sortWithinPartitions("shard", "start")
    return placed.mapInArrow(_reader(f"{folder}/ids", _Encoder(tokenizer_file).dtype.itemsize),
                             f"key {kind}, copy int, start long, n_tokens long, ids binary")

"""Encode texts with a sentencepiece model and decode them again.

Such a model writes each space as a marker and puts one before a text.  If no
piece has a marker after another character, no piece reaches from one marked word
into the next, so the ids of a text are those of its marked words one after
another.  Texts repeat words a lot: a task keeps a table of the distinct marked
words it has met, segments each of them once, and joins the ids back by position.
Nothing is shuffled, and a text's ids don't depend on the task that it falls to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import chunks

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

MARKER = "▁"
#: A table of more words is begun anew, which costs time but changes no id.
WORDS_IN_TABLE = 1_000_000
#: New words are segmented so many at a time.
WORDS_A_CALL = 200


def check_model(model_file: str) -> None:
    """Fail unless the ids of a text are those of its marked words."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    plain = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
    if not plain or not model.trainer_spec.byte_fallback or any(p.type == p.USER_DEFINED for p in model.pieces):
        raise ValueError(f"{model_file}: only models that take text as it is and know every byte are supported")
    if any(MARKER in p.piece.lstrip(MARKER) for p in model.pieces):
        raise ValueError(f"{model_file} has pieces that reach from one word into the next")


def marked_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The marked words of all texts, which are a run of spaces with what follows it
    up to the next space, and the n + 1 offsets in their bytes at which texts begin.
    Every text that isn't empty gets a space before it."""
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), nothing), MARKER, " ")
    filled = pc.greater(pc.binary_length(texts), 0)
    texts = pc.if_else(filled, pc.binary_join_element_wise(space, texts, nothing), texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    begins = data == 32
    begins[1:] &= ~begins[:-1].copy()
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(begins), len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    return offsets, words


class _WordTable:
    """Ids of distinct marked words."""

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        self.size = np.array([len(x) for x in piece_bytes(model)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _segment(self, words: list[bytes]) -> np.ndarray:
        """Ids of words in a row; the model puts the first space itself."""
        text = b"".join(words)[1:].decode()
        return np.array(self.model.encode(text) if text else [self.model.piece_to_id(MARKER)], np.uint32)

    def _add(self, words: list[bytes]) -> None:
        # spaces that end a text would run into the next word's
        blank = [w for w in words if not w.strip(b" ")]
        words = [w for w in words if w.strip(b" ")] + blank
        filled = len(words) - len(blank)
        groups = [words[i:min(i + WORDS_A_CALL, filled)] for i in range(0, filled, WORDS_A_CALL)] + [[w] for w in blank]
        ids = np.concatenate([self._segment(group) for group in groups])
        ends = np.searchsorted(np.cumsum(self.size[ids]), np.cumsum([len(w) for w in words])) + 1
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and the n + 1 places at which words begin."""
        found = words.dictionary_encode()
        distinct = found.dictionary.to_pylist()
        if len(self.known) + len(distinct) > WORDS_IN_TABLE:
            self.forget()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._add(new)
        slots = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[found.indices.to_numpy()]
        return _joined(self.ids, self.starts, slots)


def _joined(values: np.ndarray, starts: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of values with the given numbers one after another, and the
    n + 1 places at which they begin."""
    first, n = starts[slots], starts[slots + 1] - starts[slots]
    places = np.concatenate([[0], np.cumsum(n)])
    return values[np.repeat(first - places[:-1], n) + np.arange(places[-1])], places


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The text that each id stands for, with a space for each marker."""
    def text(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        return b"" if model.is_control(i) else model.id_to_piece(i).replace(MARKER, " ").encode()

    return [text(i) for i in range(model.vocab_size())]


def _load(model_file: str) -> SentencePieceProcessor:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def _encoder(model_file: str):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _WordTable(_load(model_file))
        ends = np.array([table.model.bos_id(), table.model.eos_id()], np.uint32)
        for rows in chunks(batches, "text"):
            offsets, words = marked_words(rows["text"])
            ids, places = table.encode(words)
            at = places[np.searchsorted(np.frombuffer(words.buffers()[1], np.int32), offsets)]
            ids = np.insert(ids, np.stack([at[:-1], at[1:]], 1).ravel(), np.tile(ends, rows.num_rows))
            at = (4 * (at + 2 * np.arange(len(at)))).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), rows.num_rows,
                                           [None, pa.py_buffer(at), pa.py_buffer(ids.astype("<u4"))])
            yield pa.record_batch([rows["key"], packed], ["key", "ids"])

    return encode


def _decoder(model_file: str):
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(model_file)
        pieces = piece_bytes(model)
        sizes = np.array([len(x) for x in pieces])
        marked = np.array([model.id_to_piece(i).startswith(MARKER) for i in range(len(pieces))])
        blob, starts = np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], np.cumsum(sizes)])
        for rows in chunks(batches, "ids"):
            packed = pc.fill_null(rows["ids"], b"")
            ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4").astype(np.int64)
            ends = np.cumsum(pc.binary_length(packed).to_numpy(zero_copy_only=False)) // 4
            data, places = _joined(blob, starts, ids)
            # the space before a text isn't part of it
            said = np.append(np.flatnonzero(sizes[ids]), len(ids))
            first = said[np.searchsorted(said, np.concatenate([[0], ends[:-1]]))]
            first = first[first < ends]
            drop = places[first[marked[ids[first]]]]
            at = places[np.concatenate([[0], ends])]
            at = at - np.searchsorted(drop, at)
            data = np.delete(data, drop).tobytes()
            try:
                data.decode()
                texts = [data[a:b].decode() for a, b in zip(at, at[1:])]
            except UnicodeDecodeError:  # ids that no text has; the model says what they are
                texts = [model.decode(np.frombuffer(x, "<u4").tolist()) for x in packed.to_pylist()]
            yield pa.record_batch([rows["row"], pa.array(texts, pa.string())], ["row", "text"])

    return decode


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (binary, little-endian unsigned 32-bit, with begin and
    end ids) for every row of ``docs``, as the model's own encoder gives them.

    Null and empty texts have the begin and end ids only.  Keys may be null or
    repeated; each row is encoded by itself.  A text is held in memory whole.
    """
    check_model(model_file)
    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(_encoder(model_file), f"key {kind}, ids binary").withColumnRenamed("key", key))


def decode_ids(rows: DataFrame, model_file: str) -> DataFrame:
    """The same rows with the ``text`` of their ``ids``.  A null is no ids, whose text is empty."""
    check_model(model_file)
    kind = rows.schema.simpleString()
    return (rows.select("ids", F.struct("*").alias("row"))
            .mapInArrow(_decoder(model_file), f"row {kind}, text string").select("row.*", "text"))

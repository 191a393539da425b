"""Groups of near copies by the exact Jaccard similarity of word n-grams.

A text is the set of its n-grams.  Texts with the same set are one set from the
start.  Two sets with a similarity of at least t must share one of their first
``n - ceil(t n) + 1`` n-grams in any common order, so only these prefixes are
joined; rare n-grams come first, which leaves few chance meetings.  Three bounds
then rule out pairs without looking at the sets: on their sizes, on the places
of the shared n-gram, and on parities: n-grams are dealt to classes, and a class
with an even number of them in one set and an odd number in the other shows a difference.
What is left is verified once per pair on the whole sets.

An n-gram that many sets share would still give all pairs of them.  Only
components are asked for, so the sets that share an n-gram are first compared
with a few of them, the hubs.  Those with the most widely shared n-grams come first: edited
copies of a text are often near enough to the text, but not to each other.  Sets that are found in one component need no more
comparisons with each other; the rest goes on to more hubs, until no pair
is open.  No link between different components can be missed that way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.words import NOT_SPACE, chunks, mix, shingle_hashes, words
from basketry.operators.components import connected_components
from basketry.sources.workspace import free_shuffle_files, new_work_dir

#: Frequencies are counted in slots of hashes, one for so many bytes of text.  With fewer,
#: rare n-grams of a large corpus can't be told from common ones.  A task holds a byte for each slot.
BYTES_A_SLOT = 64
SLOT_BITS = range(20, 27)
SLOTS_A_ROW = 1 << 18
#: The sets wanted for verification are marked in this many bits.
MARKS = 1 << 23
FIRST_HUBS = 4
#: Numbers of 64 parities that go with each n-gram of a set.
FEW = 4
NGRAMS_A_GROUP = 1_500_000
#: Up to this number of pairs, all tasks get the list of the sets that are needed.
BROADCAST_PAIRS = 1_000_000


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text in order of text and hash, the text of
    each, and the n + 1 places where texts begin."""
    hashes, text = shingle_hashes(words(texts, NOT_SPACE), size)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:len(hashes)]
    hashes, text = hashes[new], text[new]
    return hashes, text, np.searchsorted(text, np.arange(len(texts) + 1))


def _fingerprints(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _parities(hashes: np.ndarray, text: np.ndarray, size: np.ndarray) -> pa.Array:
    """Whether the number of n-grams of each text with the same last bits is odd, for all combinations
    of those bits: ``size`` numbers of 64 bits, a power of two.  An n-gram that only one of two sets has changes one bit."""
    starts = np.concatenate([[0], np.cumsum(size)])
    bit = 64 * starts[text] + (hashes & (64 * size[text] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(bit, minlength=64 * starts[-1]) & 1
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)))


def _enough_parities(n: np.ndarray) -> np.ndarray:
    """Two bits or more for each n-gram, so that few differences fall together."""
    return 1 << np.ceil(np.log2(np.maximum(n / 32, 1))).astype(np.int64)


def _read(folder: str, column: str) -> np.ndarray:
    """Binary rows of a small table in order of their number, one after another."""
    system, path = pa.fs.FileSystem.from_uri(folder)
    table = pa.dataset.dataset(path, filesystem=system, format="parquet").to_table().sort_by("row")
    return np.frombuffer(b"".join(table[column].to_pylist()), np.uint8)


def _slot_bits(text_bytes: int) -> int:
    return min(max((text_bytes // BYTES_A_SLOT).bit_length(), SLOT_BITS[0]), SLOT_BITS[-1])


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _count_slots(size: int, bits: int):
    """A task counts up to 255 in a slot: beyond that, an n-gram is common anyway."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint8)
        for rows in chunks(batches, "text"):
            slots, times = np.unique(_slots(_sets(rows["text"], size)[0], bits), return_counts=True)
            counts[slots] = np.minimum(counts[slots] + times, 255)
        for row, part in enumerate(counts.reshape(-1, SLOTS_A_ROW)):
            yield pa.record_batch([pa.array([row], pa.int32()), pa.array([pa.compress(part, "zstd", asbytes=True)])],
                                  ["row", "counts"])

    return count


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The order of magnitude of each slot's count."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, counts in zip(batch["row"].to_pylist(), batch["counts"]):
            part = np.frombuffer(pa.decompress(counts.as_buffer(), SLOTS_A_ROW, "zstd"), np.uint8)
            total[row] = total.get(row, 0) + part.astype(np.uint32)
    yield pa.record_batch([pa.array(list(total), pa.int32()),
                           pa.array([np.log2(x + 1.0).astype(np.uint8).tobytes() for x in total.values()], pa.binary())],
                          ["row", "magnitudes"])


def _prefixes(frequencies: str, size: int, percent: int, bits: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        magnitudes = _read(frequencies, "magnitudes")
        usual = np.median(magnitudes) + 1
        for rows in chunks(batches, "text"):
            hashes, text, first = _sets(rows["text"], size)
            n = np.diff(first)
            few, many = _parities(hashes, text, np.full(len(n), FEW)), _parities(hashes, text, _enough_parities(n))
            prints = _fingerprints(hashes, first)
            # slots also count other n-grams, so that only large differences say something
            magnitude = magnitudes[_slots(hashes, bits)]
            order = np.lexsort((hashes, magnitude, text))
            shared = np.bincount(text, magnitude - usual, minlength=len(n))
            place = np.arange(len(text)) - first[text]
            inside = place < (n - -(-percent * n // 100) + 1)[text]
            ends = np.concatenate([[0], np.cumsum(np.bincount(text[inside], minlength=rows.num_rows))])
            yield pa.record_batch(
                [rows["key"], pa.array(n), pa.array(prints), pa.array(shared),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[order][inside].view(np.int64))),
                 few, many], ["key", "n", "print", "shared", "prefix", "few", "many"])

    return find


def _marked_sets(marks: str, size: int):
    """The whole sets whose fingerprints are marked."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(_read(marks, "bits"), bitorder="little")
        rows_of_bits = np.zeros(MARKS, np.uint8)
        rows_of_bits[:len(bits)] = bits
        given: set[int] = set()
        for rows in chunks(batches, "text"):
            hashes, _, first = _sets(rows["text"], size)
            prints = _fingerprints(hashes, first)
            wanted = [i for i in np.flatnonzero(rows_of_bits[prints & (MARKS - 1)] & (np.diff(first) > 0))
                      if int(prints[i]) not in given]
            given = {int(prints[i]) for i in wanted} | (given if len(given) < 200_000 else set())
            yield pa.record_batch([pa.array(prints[wanted]),
                                   pa.array([hashes[first[i]:first[i + 1]].tobytes() for i in wanted], pa.binary())],
                                  ["print", "ngrams"])

    return find


def _verify(percent: int):
    def verify(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        prints = sets["print"].to_numpy()
        order = np.argsort(prints)
        ngrams = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets["ngrams"]]
        ends = [order[np.searchsorted(prints, pairs[c].to_numpy(), sorter=order)] for c in ("a", "b")]
        linked = np.zeros(pairs.num_rows, bool)
        for i, (a, b) in enumerate(zip(*ends)):
            x, y = sorted((ngrams[a], ngrams[b]), key=len)
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            linked[i] = (100 + percent) * int((y[at] == x).sum()) >= percent * (len(x) + len(y))
        return pairs.select(["a", "b"]).filter(pa.array(linked))

    return verify


def _near_enough(apart: Column, weight: Column, percent: int) -> Column:
    """Whether sets with ``weight`` n-grams together can be similar when ``apart`` of them have no partner."""
    return (100 + percent) * (weight - apart) >= 2 * percent * weight


def _may_link(percent: int) -> Column:
    """Bounds on the overlap of two sets by their sizes, by the places of a shared
    n-gram in both, and by some parities."""
    rest = F.least(F.col("n") - F.col("at"), F.col("hub_n") - F.col("hub_at"))
    apart = sum(F.bit_count(F.col("few")[i].bitwiseXOR(F.col("hub_few")[i])) for i in range(FEW))
    return ((100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n"))
            & ((100 + percent) * (F.least("at", "hub_at") + rest) >= percent * (F.col("n") + F.col("hub_n")))
            & _near_enough(apart, F.col("n") + F.col("hub_n"), percent))


def _alike_by_class(pairs: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """The pairs with few different parities.  The larger set may have more of
    them, which are then put together."""
    for end in ("a", "b"):
        pairs = pairs.join(parities.select(F.col("print").alias(end), F.col("many").alias(f"many_{end}")), end)
    a_first = F.size("many_a") <= F.size("many_b")
    small, large = (F.when(c, F.col("many_a")).otherwise(F.col("many_b")) for c in (a_first, ~a_first))
    pairs = pairs.select("a", "b", "weight", small.alias("small"), large.alias("large"))
    last = (F.size("large") / F.size("small")).cast("int") - 1

    def differ(x: Column, i: Column) -> Column:
        return F.bit_count(F.aggregate(F.sequence(F.lit(0), last), x, lambda s, k: s.bitwiseXOR(F.col("large")[i + k * F.size("small")])))

    apart = F.aggregate(F.transform("small", differ), F.lit(0), lambda s, x: s + x)
    return pairs.where(_near_enough(apart, F.col("weight"), percent)).select("a", "b", "weight")


def _sets_of(docs: DataFrame, prints: DataFrame, size: int) -> DataFrame:
    """The whole sets with the given fingerprints, and a few others, read from the
    texts again: kept on disk, they would take more room than the texts."""
    spark = docs.sparkSession
    marks, per_row = new_work_dir(spark, "marks"), 32768
    slot = F.col("print").bitwiseAND(F.lit(MARKS - 1))
    # every row must be there, so that rows follow one another without gaps
    every = spark.range(MARKS // per_row).select(F.col("id").cast("int").alias("row"), F.lit(None).cast("long").alias("slot"))
    (prints.select(slot.alias("slot")).distinct()
     .select(F.floor(F.col("slot") / per_row).cast("int").alias("row"), (F.col("slot") % per_row).alias("slot"))
     .unionByName(every).groupBy("row").agg(F.bitmap_construct_agg("slot").alias("bits")).write.parquet(marks))
    return docs.mapInArrow(_marked_sets(marks, size), "print long, ngrams binary")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the similarity.  All pairs of a larger end are verified in
    the group of its smallest partner, so that its set is sent once and those of
    near copies meet; large groups are split."""
    home = pairs.join(pairs.groupBy("b").agg(F.min("a").alias("component")), "b")
    sizes = (home.groupBy("component", "b").agg(F.max("weight").alias("weight"), F.count(F.lit(1)).alias("pairs"))
             .groupBy(F.col("component").alias("home")).agg((F.sum("weight") / 2).alias("ngrams"), F.sum("pairs").alias("pairs"))
             .checkpoint())
    size = sizes.agg(F.sum("ngrams"), F.sum("pairs")).first()
    groups = 1 + int((size[0] or 0) // NGRAMS_A_GROUP)
    parts = sizes.select("home", (1 + F.floor(F.col("ngrams") / NGRAMS_A_GROUP)).alias("parts"))
    placed = (home.join(parts, F.col("component") == F.col("home"))
              .withColumn("group", F.pmod(F.xxhash64("home", F.pmod(F.xxhash64("b"), "parts")), F.lit(groups)))
              .select("group", "a", "b"))
    needed = placed.select(F.col("group").alias("to"), F.explode(F.array("a", "b")).alias("print")).distinct()
    if (size[1] or 0) <= BROADCAST_PAIRS:
        needed = F.broadcast(needed)
    return (placed.groupBy("group").cogroup(sets.join(needed, "print").groupBy("to"))
            .applyInArrow(_verify(percent), "a long, b long"))


def near_copies(docs: DataFrame, size: int = 3, percent: int = 90, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``key``, ``n_ngrams`` (size of the set) and ``component`` for every row of
    ``docs``: the smallest key that links lead to, the row's own included.

    Words are split at white space and ASCII capitals count as small letters.  A
    text of fewer than ``size`` words, but not none, is one n-gram.  Null, empty
    and blank texts have no n-grams and link with nothing.  Rows with the same
    key are linked by their texts alone; rows with a null key take part, and the
    component is null only if all its keys are.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)[key]
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    frequencies, prefixes = new_work_dir(spark, "frequencies"), new_work_dir(spark, "prefixes")
    bits = _slot_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    (docs.select("text").mapInArrow(_count_slots(size, bits), "row int, counts binary").repartition(8, "row")
     .mapInArrow(_add_up, "row int, magnitudes binary").write.parquet(frequencies))
    docs.mapInArrow(_prefixes(frequencies, size, percent, bits),
                    f"key {kind}, n long, print long, shared double, prefix array<long>, few array<long>, many array<long>").write.parquet(prefixes)
    found = spark.read.parquet(prefixes)

    once = found.where("n > 0").dropDuplicates(["print"])
    same = Window.partitionBy("ngram")
    # most n-grams are in one set only, so the rest of what is known of the sets comes later
    members = (once.select("print", F.posexplode("prefix").alias("at", "ngram"))
               .withColumn("sharing", F.count(F.lit(1)).over(same)).where("sharing > 1")
               .join(once.select("print", F.col("n").cast("int"), "shared", "few"), "print")
               .withColumn("rank", F.row_number().over(same.orderBy(F.desc("shared"), "print")))
               .withColumn("component", F.col("print")).drop("shared").checkpoint())
    parities = found.where("n > 0").select("print", "many").dropDuplicates(["print"])
    links, done, hubs = None, 0, FIRST_HUBS
    while not members.isEmpty():
        free_shuffle_files(spark)
        hub = members.where(F.col("rank").between(done + 1, hubs)).select(
            "ngram", *[F.col(c).alias(f"hub_{c}") for c in ("print", "n", "at", "rank", "component", "few")])
        pairs = (members.join(hub, "ngram")
                 .where((F.col("rank") > F.col("hub_rank")) & (F.col("component") != F.col("hub_component")))
                 .where(_may_link(percent))
                 .groupBy(F.col("hub_print").alias("a"), F.col("print").alias("b"))
                 .agg(F.max(F.col("n") + F.col("hub_n")).alias("weight")))
        pairs = _alike_by_class(pairs, parities, percent).checkpoint()
        sets = _sets_of(docs.select("text"), pairs.select(F.explode(F.array("a", "b")).alias("print")), size)
        new = _verified(pairs, sets, percent)
        links = (new if links is None else links.unionByName(new)).checkpoint()
        del pairs, sets, new, hub
        free_shuffle_files(spark)
        components = connected_components(links, "a", "b")
        # what is open: n-grams with more sets than hubs so far, in more than one component
        members = (members.drop("component").where(F.col("sharing") > hubs + 1)
                   .join(components, F.col("print") == F.col("node"), "left")
                   .withColumn("component", F.coalesce("component", "print")).drop("node")
                   .withColumn("low", F.min("component").over(same)).withColumn("high", F.max("component").over(same))
                   .where(F.col("low") != F.col("high")).drop("low", "high").checkpoint())
        done, hubs = hubs, 16 * hubs
    if links is None:
        found = found.withColumn("set", F.col("print"))
    else:
        found = (found.join(components, F.col("print") == F.col("node"), "left")
                 .withColumn("set", F.coalesce("component", "print")).drop("component", "node"))
    smallest = found.where("n > 0").groupBy("set").agg(F.min("key").alias("component"))
    return (found.join(smallest, "set", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_ngrams"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("key")).alias("component")))

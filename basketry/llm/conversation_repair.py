"""Find what is wrong with conversations and mend them by the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant.  Keeping a turn is free; it can also get another role,
be deleted, or have an empty turn put before it, each at a price.  The cheapest way
is a shortest path through four states (what came last), found by dynamic programming from the
last turn back to the first.

One conversation may be very long, so it is cut into chunks that are worked on at the
same time.  A chunk doesn't know yet what the turns after it will cost, so it begins with a guess.
Costs before a few turns soon depend on those turns alone, up to a constant, and
only differences decide.  So passes with the neighbour's result in place of the
guess are repeated until all differences stay, which takes one or two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import ordered_positions
from basketry.sources.workspace import new_work_dir

CHUNK = 128
SPACE = " \t\n\x0b\f\r"
INITIALS = "sua"
#: Neighbours that a sound conversation may have, by initials.
SOUND = {"su", "ua", "au"}
#: A turn's sign is a letter for its first fault (none, truncated, blank, duplicate) and initial.
SIGNS = "abcdefghijklmnop"

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: States: nothing yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn that fits leads from each state; kept turns by initial.
FITTING = (USER, USER, ASSISTANT, USER)
KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cheapest end from each state, and its edits.
END_COSTS, END_EDITS = (0, 4, 2, 0), ("", "II", "I", "")


class _Paths:
    """Cheapest edits turn by turn.  Few vectors of cost differences exist, so each
    step is worked out once and then looked up."""

    def __init__(self):
        self.steps: dict = {}

    def step(self, after: tuple, sign: str) -> tuple[tuple, list]:
        """Costs from each state before a turn, less the smallest of them, and what to do
        there: edits, the state after them and their price."""
        if (after, sign) not in self.steps:
            self.steps[after, sign] = self._step(after, sign)
        return self.steps[after, sign]

    @staticmethod
    def _step(after: tuple, sign: str) -> tuple[tuple, list]:
        fault, initial = divmod(SIGNS.index(sign), 4)
        options = []
        for state in range(4):
            ways = {"D": (DELETE, state)}
            if fault < 2:
                ways["R"] = (REROLE + TRUNCATED * fault, FITTING[state])
                if state in KEPT[initial]:
                    ways["K"] = (TRUNCATED * fault, KEPT[initial][state])
            options.append(ways)
        costs = [min(price + after[to] for price, to in ways.values()) for ways in options]
        for _ in range(3):
            costs = [min(costs[s], INSERT + costs[FITTING[s]]) for s in range(4)]
        plans = []
        for state in range(4):
            edits, spent = "", 0
            while not edits or edits[-1] == "I":
                ways = {e: (price, to, after[to]) for e, (price, to) in options[state].items()}
                ways["I"] = (INSERT, FITTING[state], costs[FITTING[state]])
                edit = min(e for e, (price, _, rest) in ways.items() if price + rest == costs[state])
                edits, spent, state = edits + edit, spent + ways[edit][0], ways[edit][1]
            plans.append((edits, state, spent))
        return tuple(c - min(costs) for c in costs), plans

    def before(self, signs: str, after: tuple) -> tuple:
        for sign in reversed(signs):
            after, _ = self.step(after, sign)
        return after

    def trace(self, signs: str, after: tuple | None) -> list[tuple[str, int, int]]:
        """Edits, last state and price from each state before the chunk; without costs
        after it, the conversation ends there."""
        plans, costs = [], after or END_COSTS
        for sign in reversed(signs):
            costs, plan = self.step(costs, sign)
            plans.append(plan)
        found = []
        for state in range(4):
            edits, spent = [], 0
            for plan in reversed(plans):
                letters, state, price = plan[state]
                edits.append(letters)
                spent += price
            if not after:
                edits.append(END_EDITS[state])
                spent += END_COSTS[state]
            found.append(("".join(edits), state, spent))
        return found


def _converge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost differences before each chunk, worked out again where those after it have changed."""
    paths = _Paths()
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            row["changed"] = row["before"] is None or row["after"] != row["known"]
            if row["changed"]:
                row["before"] = list(paths.before(row["signs"], tuple(row["after"] or END_COSTS)))
            row["known"] = row["after"]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([*batch.schema, ("changed", pa.bool_())]))


def _costs_after(chunks: DataFrame) -> DataFrame:
    """``conv``, ``chunk`` and ``after`` (cost differences behind it) for all chunks of
    conversations that have several, but the last ones."""
    several = chunks.where(F.col("n_chunks") > 1).select("conv", "chunk", "n_chunks", "signs")
    guess = F.when(F.col("chunk") < F.col("n_chunks") - 1, F.array(*[F.lit(0)] * 4))
    columns = "after array<int>, known array<int>, before array<int>"
    schema = f"{several.schema.simpleString()[7:-1]}, {columns}, changed boolean"
    none = F.lit(None).cast("array<int>")
    found = several.select("*", guess.alias("after"), none.alias("known"), none.alias("before")).mapInArrow(_converge, schema).checkpoint()
    while not found.where("changed").isEmpty():
        behind = found.select("conv", (F.col("chunk") - 1).alias("chunk"), F.col("before").alias("after"))
        found = (found.drop("after", "changed").join(behind, ["conv", "chunk"], "left")
                 .select(*several.columns, "after", "known", "before").mapInArrow(_converge, schema).checkpoint())
    return found.where("after IS NOT NULL").select("conv", "chunk", "after")


def _signed(row: dict) -> str:
    """A chunk's signs with duplicates marked: turns that aren't the first of their content."""
    signs = row["signs"]
    if len(row["firsts"]) < len(signs):
        firsts = set(row["firsts"])
        signs = "".join(s if i in firsts or SIGNS.index(s) // 4 == 2 else SIGNS[12 + SIGNS.index(s) % 4]
                        for i, s in enumerate(signs))
    return signs


def _mark_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("signs")
        yield batch.set_column(at, "signs", pa.array([_signed(row) for row in batch.select(["signs", "firsts"]).to_pylist()], pa.string()))


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_AUDITS = pa.schema([("conv", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string())])


def _stitch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the chunks of each conversation, which come in order, together."""
    paths, known, total = _Paths(), None, None

    def summary() -> dict:
        turns = [t for t in (total["low"], total["high"]) if t is not None]
        gaps = turns[1] - turns[0] + 1 - total["turns"] if turns else 0
        return {**total, "conv": known, "gaps": gaps, "audit": "".join(total["edits"])}

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if total is None or row["conv"] != known:
                done += [summary()] if total else []
                known = row["conv"]
                total = {"state": START, "edits": [], "last": "", "low": None, "high": None, "turns": 0,
                         **dict.fromkeys(_COUNTS, 0)}
            if not row["signs"]:
                continue
            faults = [SIGNS.index(s) // 4 for s in row["signs"]]
            for number, fault in ((1, "truncated"), (2, "blank"), (3, "duplicate")):
                total[fault] += faults.count(number)
            initials = total["last"] + "".join((INITIALS + "-")[SIGNS.index(s) % 4] for s in row["signs"])
            total["illegal"] += sum(a + b not in SOUND for a, b in zip(initials, initials[1:]))
            total["last"] = initials[-1]
            if row["high"] is not None:
                total["turns"] += row["turns"] - (row["low"] == total["high"])
                total["low"] = row["low"] if total["low"] is None else total["low"]
                total["high"] = row["high"]
            edits, total["state"], price = paths.trace(row["signs"], row["after"] and tuple(row["after"]))[total["state"]]
            total["edits"].append(edits)
            total["cost"] += price
        yield pa.RecordBatch.from_pylist(done, _AUDITS)
    if total:
        yield pa.RecordBatch.from_pylist([summary()], _AUDITS)


def _ordered(turns: DataFrame, conversation: str) -> DataFrame:
    """Turns with what orders them within a conversation: ``turn``, null first, and then their content."""
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    return (turns.where(F.col(conversation).isNotNull())
            .select(F.col(conversation).cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
                    F.xxhash64(*content).alias("h1"), F.xxhash64(*content[::-1], F.lit(1)).alias("h2"),
                    content[0].alias("role"), content[1].alias("text")))


def audit_conversations(turns: DataFrame, conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has ``conversation`` (an integer), ``turn``, ``role`` and ``text``;
    ``conversations`` lists the ids, those without turns included.  Turns
    come in the order of ``turn``, null first, and those with the same ``turn`` in an order that
    their content fixes.  A null role or text is an empty one, and rows without an id are left out.

    Returns ``gaps`` (whole numbers missing between turns), the number of turns by
    their first fault (``blank``, ``duplicate`` of an earlier one, ``truncated``: without a mark at its end),
    ``illegal`` (neighbours whose roles don't go together), ``cost``, and ``audit``:
    a letter for every edit in order, K(eep), R(erole), D(elete) and I(nsert),
    of the equally cheap ways the first by alphabet.
    """
    spark = turns.sparkSession
    rows = _ordered(turns, conversation)
    trimmed = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = F.when(trimmed == "", 2).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    initial = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), F.left("role", F.lit(1))) * F.sign(F.length("role")), F.lit(0)), F.lit(4)) - 1
    sign = F.substring(F.lit(SIGNS), (4 * fault + initial + 1).cast("int"), F.lit(1))
    placed = ordered_positions(rows.select("conv", F.struct("turn", "h1", "h2").alias("row"), sign.alias("sign")), ["conv"], "row")
    chunk, place = F.floor(F.col("position") / CHUNK).alias("chunk"), (F.col("position") % CHUNK).cast("int")
    firsts = placed.groupBy("conv", "row.h1", "row.h2").agg(F.min("position").alias("position"))
    parts = (placed.select("conv", chunk, F.struct(place.alias("place"), "sign").alias("sign"), "row.turn", "group_rows")
             .unionByName(firsts.select("conv", chunk, place.alias("first")), allowMissingColumns=True))
    signs = F.array_join(F.transform(F.array_sort(F.collect_list("sign")), lambda s: s["sign"]), "")
    written = new_work_dir(spark, "chunks")
    chunks = parts.groupBy("conv", "chunk").agg(
        signs.alias("signs"), F.collect_list("first").alias("firsts"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("turns"), F.ceil(F.max("group_rows") / CHUNK).alias("n_chunks"))
    chunks.mapInArrow(_mark_duplicates, chunks.schema).drop("firsts").write.parquet(written)
    chunks = spark.read.parquet(written)

    ids = (conversations.select(F.col(conversation).cast("long").alias("conv")).where("conv IS NOT NULL").distinct())
    whole = (chunks.join(_costs_after(chunks), ["conv", "chunk"], "left").drop("n_chunks")
             .unionByName(ids, allowMissingColumns=True).repartition("conv").sortWithinPartitions("conv", "chunk"))
    return (whole.mapInArrow(_stitch, f"conv long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string")
            .withColumnRenamed("conv", conversation))


_TURNS = pa.schema([("conv", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the audit of each conversation, which comes before its turns."""
    known, audit, at, state, count = None, "", 0, START, 0
    for batch in batches:
        done = []

        def say(role: str, text: str) -> None:
            nonlocal count
            done.append((known, count, role, text))
            count += 1

        for conv, audited, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "audit", "role", "text"))):
            if audited is not None:
                known, audit, at, state, count = conv, audited, 0, START, 0
            while at < len(audit) and audit[at] == "I":
                state = FITTING[state]
                say(ROLES[state], "")
                at += 1
            if audited is not None:
                continue
            edit, at = audit[at], at + 1
            if edit == "R":
                state = FITTING[state]
                say(ROLES[state], text)
            elif edit == "K":
                state = KEPT[INITIALS.index(role[0])][state]
                say(role, text)
            if not audit[at:at + 3].strip("I"):  # the last turn; what is left goes behind it
                while at < len(audit):
                    state = FITTING[state]
                    say(ROLES[state], "")
                    at += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [()] * 4, _TURNS.types)], schema=_TURNS)


def repair_conversations(turns: DataFrame, audits: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns that are left and put in by the ``audit`` of each conversation, numbered
    from 0.  All turns of a conversation lie together, in order, in one partition."""
    rows = _ordered(turns, conversation).unionByName(
        audits.select(F.col(conversation).alias("conv"), "audit"), allowMissingColumns=True)
    return (rows.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "h1", "h2")
            .mapInArrow(_apply, "conv long, turn long, role string, text string").withColumnRenamed("conv", conversation))


def _hash_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, digest = None, None
    for batch in batches:
        done = []
        for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if turn == 0:
                done += [(known, digest.hexdigest())] if digest else []
                known, digest = conv, hashlib.sha256()
            digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
        yield pa.record_batch([pa.array([x[0] for x in done], pa.int64()), pa.array([x[1] for x in done], pa.string())], ["conv", "sha256"])
    if digest:
        yield pa.record_batch([pa.array([known], pa.int64()), pa.array([digest.hexdigest()])], ["conv", "sha256"])


def conversation_checksums(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The SHA-256 of each repaired conversation's ``role:text``, joined by line breaks.
    ``repaired`` must come straight from ``repair_conversations``, which keeps turns in order."""
    return (repaired.select(conversation, "turn", "role", "text").mapInArrow(_hash_turns, "conv long, sha256 string")
            .withColumnRenamed("conv", conversation))

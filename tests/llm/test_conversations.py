"""Shared openings and repair of conversations, against brute force.

All conversations are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import pytest

from basketry.llm import conversation_repair, prefix_trie
from basketry.sources.workspace import new_work_dir

SPACE = " \t\n\x0b\f\r"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
TURN = "conv_id long, turn int, role string, text string, conv string, depth string"


def in_order(rows):
    """Turns of each conversation, null turns first."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(t if there else None, r, x) for there, t, r, x in sorted(own)] for c, own in turns.items()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nodes_by_brute_force(turns, conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv in conversations:
        path = tuple((r, x) for _, r, x in turns.get(conv, []))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path], leaves[path],
                    saved[path], digest(",".join(map(str, sorted(ends[path]))))) for path, own in members.items()), key=repr)


def made_turns(seed, conversations, most, words=3):
    rng = random.Random(seed)
    return [(c, rng.choice([None, i, i, i]) if i == 0 else i, rng.choice(["user", "assistant", "system", "tool", None]),
             rng.choice([None, "", " ", "é?", *[f"w{k}." for k in range(words)], "open"]), "own", "own")
            for c in range(-3, conversations) for i in range(rng.randrange(most))]


@pytest.mark.parametrize(("most", "band"), [(7, 64), (40, 4)])
def test_prefix_nodes(spark, monkeypatch, most, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "IDS_A_TEXT", 7)
    rows = made_turns(1, 60, most)
    rows += [(c, t + 1, "user", f"w{t}.", "own", "own") for c in range(100, 140) for t in range(most)]  # one common conversation
    rows += [(None, 1, "user", "of nobody", "own", "own")]
    ids = sorted({r[0] for r in rows if r[0] is not None} | {500, 501})
    got = prefix_trie.prefix_nodes(spark.createDataFrame(rows, TURN),
                                   spark.createDataFrame([(c,) for c in [None, *ids]], "conv_id long"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == nodes_by_brute_force(in_order(rows), ids)


def cheapest_edits(turns):
    """All ways kept side by side: the best by cost and then alphabet for each last role."""
    def put(ways, key, cost, edits):
        ways[key] = min(ways.get(key, (cost, edits)), (cost, edits))

    def insert(ways):
        for _ in range(3):
            for last, (cost, edits) in list(ways.items()):
                for role in "ua":
                    if (last, role) in FOLLOWS:
                        put(ways, role, cost + 2, edits + "I")
        return ways

    ways = {"": (0, "")}
    for initial, lost, open_end in turns:
        after = {}
        for last, (cost, edits) in insert(ways).items():
            put(after, last, cost + 3, edits + "D")
            if not lost and (last, initial) in FOLLOWS:
                put(after, initial, cost + open_end, edits + "K")
            for role in "" if lost else "ua":
                if (last, role) in FOLLOWS:
                    put(after, role, cost + open_end + 2, edits + "R")
        ways = after
    return min(way for last, way in insert(ways).items() if last in ("", "a"))


def audit_by_brute_force(turns):
    seen, faults, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated", "sound"), 0)
    for _, role, text in turns:
        fault = ("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen
                 else "sound" if text.strip(SPACE)[-1] in ".!?" else "truncated")
        counts[fault] += 1
        faults.append((role[:1], fault in ("blank", "duplicate"), int(fault == "truncated")))
        seen.add((role, text))
    cost, audit = cheapest_edits(faults)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(faults, faults[1:]))
    left, last, kept = iter(turns), "", []
    for edit in audit:
        turn = ("", "", "") if edit == "I" else next(left)
        if edit != "D":
            role = turn[1] if edit == "K" else "assistant" if last == "u" else "user"
            kept.append(f"{role}:{turn[2]}")
            last = role[0]
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest("\n".join(kept))


@pytest.mark.parametrize(("most", "chunk"), [(8, 128), (60, 5)])
def test_repair(spark, monkeypatch, most, chunk):
    monkeypatch.setattr(conversation_repair, "CHUNK", chunk)
    rows = [r for r in made_turns(2, 150, most, words=40) if r[1] is not None]
    rows += [r for r in rows[::9]] + [(900, None, "user", "Only this?", "own", "own"), (None, 1, "user", "of nobody", "own", "own")]
    rows += [(901, i, "assistant" if i % 2 else "user", f"turn {i}.", "own", "own") for i in range(most * 4)]
    ids = sorted({r[0] for r in rows if r[0] is not None} | {950})
    turns = spark.createDataFrame(rows, TURN)
    folder = new_work_dir(spark, "audits")
    conversation_repair.audit_conversations(turns, spark.createDataFrame([(c,) for c in [None, *ids, *ids]], "conv_id long")).write.parquet(folder)
    audits = spark.read.parquet(folder)
    sums = dict(conversation_repair.conversation_checksums(conversation_repair.repair_conversations(turns, audits)).collect())
    got = {r[0]: (*r[1:], sums.get(r[0], digest(""))) for r in audits.collect()}
    expected = in_order(rows)
    assert sorted(got) == ids
    assert {c: got[c] for c in ids} == {c: audit_by_brute_force(expected.get(c, [])) for c in ids}


def test_no_conversations(spark):
    turns, none = spark.createDataFrame([], TURN), spark.createDataFrame([], "conv_id long")
    assert prefix_trie.prefix_nodes(turns, none).count() == 0
    audits = conversation_repair.audit_conversations(turns, none)
    assert audits.count() == 0
    assert conversation_repair.conversation_checksums(conversation_repair.repair_conversations(turns, audits)).count() == 0

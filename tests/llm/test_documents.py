"""Corpus operators on small built rows, against brute force.

All texts are made up for the tests, personal data included.
"""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import (decontamination, jaccard_join, line_dedup, mixing, personal_data,
                          repeated_text, token_store)
from basketry.llm.queries import END_ID, tokenizer_file
from basketry.llm.words import BYTE_VALUES, string_hashes, utf8
from basketry.sources.workspace import new_work_dir

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile("[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "é", "one", "One two", "x" * 30_000, "a b " * 4_000, "a  b\n c", "<|endoftext|> a"]


def table(spark, texts, extra=""):
    """Documents numbered from 0 with columns whose names operators use inside."""
    rows = [(i, t, "own", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n double")


def made_texts(seed, count, vocabulary=40, length=60):
    """Random texts, with exact copies and copies that differ in a word or two."""
    rng = random.Random(seed)
    texts = [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(length))) for _ in range(count)]
    for text in texts[:count // 3]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "New"
        texts += [text, " ".join(words)]
    return texts


def test_personal_data_places(spark):
    text = ("a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 4111 1111-1111 1111 é "
            "+1 (555) 123-4567. x@y 4111111111111111")
    found = personal_data.find_personal_data(table(spark, [text, "😀 me@x.org", *ODD_TEXTS]))
    rows = {r[0]: r for r in found.select(
        "doc_id", personal_data.described(found["spans"]), personal_data.redact(found["text"], found["spans"])).collect()}
    assert len(rows) == len(ODD_TEXTS) + 2
    spans = rows[0][1].split(",")
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in spans)] == [
        "a@b.c", "_d@e.f", "1.2.3.4", "5.6.7.8", "0001.2.3.4", "+1 (555) 123-4567", "4111111111111111"]
    assert rows[1][1:] == ("email:2:10", "😀 [email]")
    assert all(not rows[i][1] for i in range(2, len(rows)))


def test_a_word_that_only_goes_with_an_address_reveals_it(spark):
    texts = [f"line {i} from Zebulon at zed@mail.org today" for i in range(5)]
    texts += [f"line {i} of today from nobody at all" for i in range(40)] + ["Ask Zebulon"]
    found = personal_data.find_personal_data(table(spark, texts))
    terms = {r[0]: r[1] for r in found.select("doc_id", personal_data.described(found["terms"])).collect()}
    assert terms[45] == "term:4:11" and terms[0] == "term:12:19" and terms[10] == ""


def test_shared_passages(spark):
    items = ["one two three four five six seven eight nine ten eleven twelve", "Tiny item", None, "", "a b " * 10]
    body = "five six seven eight nine ten eleven"
    texts = [f"x {items[0].upper()}, y", body, "a tiny-item here", "ten words " + " ".join(items[0].split()[1:11]), *ODD_TEXTS]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_passages(table(spark, texts), benchmark).collect()}
    assert (got[0]["n_words"], got[0]["n_hit"], got[0]["longest"], got[0]["items"]) == (14, 12, 12, [0])
    assert got[1]["n_hit"] == 0 and got[1]["items"] == []
    assert (got[2]["n_hit"], got[2]["items"]) == (2, [1])
    assert (got[3]["n_hit"], got[3]["longest"]) == (10, 10)
    assert got[4 + ODD_TEXTS.index("a b " * 4_000)]["n_hit"] == 8_000
    assert got[4]["n_words"] == 0 and len(got) == len(texts)


def groups_by_brute_force(texts):
    sets = []
    for text in texts:
        words = SPACED.findall((text or "").translate(SMALL))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_edited_copies_are_compared_with_few_others(spark, monkeypatch):
    """Made-up copies of one text, each with edits of its own: near enough to the text, but not to each other."""
    rng = random.Random(5)
    original = [f"w{i}" for i in range(200)]
    texts = [" ".join(original)]
    for copy in range(150):
        words = list(original)
        for at in rng.sample(range(0, 200, 4), 3 if copy % 2 else 6):
            words[at] = f"x{copy}-{at}"
        texts.insert(rng.randrange(len(texts) + 1), " ".join(words))
    compared, alike = [], jaccard_join._alike_by_class
    monkeypatch.setattr(jaccard_join, "_alike_by_class", lambda pairs, *rest: compared.append(pairs.count()) or alike(pairs, *rest))
    got = {r["doc_id"]: r["component"] for r in jaccard_join.near_copies(table(spark, texts)).collect()}
    home = texts.index(" ".join(original))
    linked = {i for i, text in enumerate(texts) if text.count("x") <= 3}
    assert home in linked and len(linked) == 76
    assert got == {i: min(linked) if i in linked else i for i in range(len(texts))}
    assert sum(compared) <= 2 * len(texts)


def test_near_copies(spark):
    chain = " ".join(f"c{i}" for i in range(120)).split()
    texts = made_texts(1, 60) + ODD_TEXTS + ODD_TEXTS
    # a group of many copies that differ, and a chain whose ends are not alike
    texts += [" ".join([*chain[:i], "changed", *chain[i:]]) for i in range(0, 120, 3)]
    texts += [" ".join(chain[i * 4:] + [f"d{j}" for j in range(i * 4)]) for i in range(12)]
    got = {r[0]: tuple(r)[1:] for r in jaccard_join.near_copies(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == groups_by_brute_force(texts)


def test_frequency_slots_grow_with_the_texts(spark, monkeypatch):
    assert all(size / 2 ** jaccard_join._slot_bits(size) <= 64 for size in (1 << 27, 1 << 30, 1 << 32))
    texts = made_texts(3, 30)
    monkeypatch.setattr(jaccard_join, "SLOT_BITS", range(23, 24))
    got = {r[0]: tuple(r)[1:] for r in jaccard_join.near_copies(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == groups_by_brute_force(texts)


def repeats_by_brute_force(texts, size=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("most_stretches", [5_000, 1])
def test_repeated_text(spark, most_stretches):
    rng = random.Random(2)
    passage = " ".join(f"p{rng.randrange(1000)}" for _ in range(80))
    texts = [f"{rng.random()} {passage[rng.randrange(90):rng.randrange(210, 380)]} é{rng.random()}" for _ in range(60)]
    texts += [passage, passage, "x" * 199, "x" * 198, "q" * 900, *[t for t in ODD_TEXTS if len(t or "") < 20_000]]
    found = repeated_text.remove_repeats(table(spark, texts), most_stretches=most_stretches)
    got = {r["doc_id"]: tuple(r)[1:5] for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == repeats_by_brute_force(texts)


def test_blocks_of_a_batch_are_read_one_at_a_time():
    marks, n = np.arange(20_000, dtype=np.uint64).tobytes(), np.ones(20_000, "<i4").tobytes()
    batch = pa.RecordBatch.from_pydict({"block": [str(i) for i in range(50)], "mark": [marks] * 50, "whole": [marks] * 50, "n": [n] * 50})
    tracemalloc.start()
    assert sum(part.num_rows for part in repeated_text._deal_marks(4)([batch])) == 200
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < batch.nbytes / 4


def test_a_block_is_hashed_piece_by_piece(monkeypatch):
    texts = [" ".join(f"w{(i * i + t) % 9973}" for i in range(30_000)) for t in range(8)] + ["x" * 1_000, "y"]
    data, offsets = utf8(pa.array(texts))
    string_hashes(data, 9, BYTE_VALUES)  # computes powers, which stay
    tracemalloc.start()
    found = repeated_text._stretches(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(data)
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", 333)
    again = repeated_text._stretches(data, offsets)
    assert all((found[c] == again[c]).all() for c in ("first", "n", "mark", "whole"))


def test_line_runs_go_where_they_come_again(spark):
    run = ["alpha beta gamma", "", "delta epsilon", "zeta eta theta iota"]
    texts = ["\n".join(["first", *run, "end"]), "\n".join(["other", *run[:3], "else"]),
             "\n".join(["again", *run, "end", "last"]), None, "", "\n\n"]
    got = {r["doc_id"]: r for r in line_dedup.dedup_lines(table(spark, texts), least_words=8).collect()}
    assert [got[i]["text"] for i in range(6)] == [*texts[:2], "again\nlast", None, "", "\n\n"]
    assert [got[i]["n_removed"] for i in range(4)] == [0, 0, 5, 0]


def test_token_store_round_trip(spark):
    from tokenizers import Tokenizer

    texts = made_texts(3, 30) + ODD_TEXTS + ["don't  x\n y \n", " b  c", "a  b é. 12 3 　 4"]
    docs = table(spark, texts).unionByName(table(spark, ["again"]))
    folder = new_work_dir(spark, "store")
    token_store.write_store(docs, folder, tokenizer_file(), END_ID)
    asked = spark.createDataFrame([(i, 0) for i in range(len(texts))] + [(0, 1), (10**9, 0)], "key long, copy int")
    got = {(r["key"], r["copy"]): r for r in token_store.read_documents(spark, folder, asked, tokenizer_file()).collect()}
    assert len(got) == len(texts) + 1
    tokenizer = Tokenizer.from_file(tokenizer_file())
    both = {got[0, 0]["ids"], got[0, 1]["ids"]}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        data = b"".join(x.to_bytes(4, "little") for x in ids)
        assert data in both if i == 0 else data == bytes(got[i, 0]["ids"])
    at = 0
    for r in sorted(got.values(), key=lambda r: (r["key"], r["copy"])):
        assert r["start"] == at and 4 * r["n_tokens"] == len(r["ids"]) and zlib.crc32(r["ids"])
        at += r["n_tokens"]


def test_known_pieces_take_little_memory():
    encoder = token_store._Encoder(tokenizer_file())
    tracemalloc.start()
    for part in range(10):
        text = " ".join(f"w{i}" for i in range(part * 10_000, part * 10_000 + 10_000))
        ids, _ = encoder.encode(pa.array([text, text]), END_ID)
        assert ids[:len(ids) // 2].tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
    del ids, text
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(encoder.ids) > 100_000 and kept < 40 * 100_000


def test_budget_goes_to_siblings_first():
    available = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 1000}
    assert mixing.share_budget(available, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.share_budget(available, {("b",): 3}, 100) == {("a", "x"): 10, ("a", "y"): 15, ("b", "z"): 75}
    assert mixing.share_budget(available, {}, 400) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 290}
    assert mixing.share_budget({}, {}, 5) == {}


def test_mixture_reaches_its_budget(spark):
    rows = [(i, "s1" if i < 700 else "s2" if i < 780 else None, 10, "own") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens long, epoch string")
    got = mixing.mix_sources(docs, docs, ["source"], {}, share=0.5, epochs=3).toPandas()
    counts = got.groupby("source", dropna=False).size()
    # a third of 4,000 tokens each; the null source has 200 tokens three times over
    assert counts.sum() in (400, 401, 402) and counts["s2"] == counts["s1"] == 170
    assert not got.duplicated(["doc_id", "epoch"]).any()


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id > 5")
    items = spark.createDataFrame([], "item_id long, text string")
    folder = new_work_dir(spark, "store")
    token_store.write_store(none, folder, tokenizer_file(), END_ID)
    for found in (personal_data.find_personal_data(none), decontamination.find_passages(none, items),
                  jaccard_join.near_copies(none), repeated_text.remove_repeats(none), line_dedup.dedup_lines(none)):
        assert found.count() == 0


def test_a_dominant_leaf_is_cut_at_its_budget(spark):
    """One leaf holds most rows; the cut may pass the budget by one document at most."""
    sizes = spark.range(20_000).selectExpr("id AS doc_id", "CASE WHEN id % 50 = 0 THEN 's' || id % 7 ELSE 'hot' END AS source", "id % 9 AS tokens")
    got = mixing.mix_sources(sizes, sizes, ["source"], {}, share=0.3, epochs=2)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\w+Join", plan).group() == "BroadcastHashJoin"
    taken = {r["source"]: r["sum(tokens)"] for r in got.groupBy("source").sum("tokens").collect()}
    whole = {r["source"]: r["sum(tokens)"] for r in sizes.groupBy("source").sum("tokens").collect()}
    assert all(taken[s] == 2 * whole[s] for s in whole if s != "hot")
    assert 0 <= sum(taken.values()) - 0.3 * sum(whole.values()) < 9

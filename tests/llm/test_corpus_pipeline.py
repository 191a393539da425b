"""Stages of the corpus pipeline on small built rows.  All texts are made up for the tests."""

import corpus_pipeline


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def kept(found):
    return sorted((tuple(r) for r in found.select("doc_id", "text").collect()), key=repr)


def edited(words, *places):
    return " ".join("new" if i in places else w for i, w in enumerate(words))


def test_copies_with_two_edits_go(spark):
    words = [f"w{i}" for i in range(100)]
    # 86 of 106 runs of five words are common to both, and 92 of 104 runs of three
    docs = documents(spark, [(1, edited(words), "a"), (2, edited(words, 30, 60), "a"), (3, "something else", "a")])
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert [i for i, _ in kept(left)] == [1, 3]


def test_near_copies_with_null_and_repeated_ids(spark):
    words, others = [f"w{i}" for i in range(100)], [f"v{i}" for i in range(100)]
    rows = [(None, edited(words, 3)), (7, edited(words)), (None, "clean without an id"), (None, None),
            (8, edited(words, 50)), (8, "clean with a repeated id"), (8, "clean with a repeated id"),
            (None, edited(others)), (None, edited(others, 9)), (9, edited(words, 70)), (9, edited(words, 80))]
    docs = documents(spark, [(*r, "a") for r in rows])
    left = kept(corpus_pipeline.keep_one_of_near_copies(spark, docs, ""))
    of_others = [r for r in left if r in rows[7:9]]
    assert len(of_others) == 1
    assert left == sorted([rows[1], rows[2], rows[3], rows[5], *of_others], key=repr)


def test_only_rows_with_a_benchmark_passage_go(spark, scratch):
    passage = " ".join(f"q{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"before {passage} after"), (None, "clean without an id"), (None, None),
            (5, passage), (5, "clean with a repeated id"), (5, "clean with a repeated id"), (6, "clean")]
    docs = documents(spark, [(*r, "a") for r in rows])
    left = kept(corpus_pipeline.drop_benchmark_passages(spark, docs, scratch))
    assert left == sorted([rows[1], rows[2], *rows[4:]], key=repr)

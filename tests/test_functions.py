"""Column functions: tokens, stop words, flags, keys, money, run stamps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.functions import (
    clean_tokens,
    format_amount,
    line_amount,
    parse_amount,
    parse_customer_key,
    resolve_run_ts,
    review_flag,
    tokenize,
    unit_price,
)
from basketry.functions.text import STOP_WORDS
from basketry.functions.time import run_stamp, run_stamp_valid


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_tokenize_edge_cases(spark):
    cases = {
        "A  b": ["a", "", "b"],
        " a b  ": ["", "a", "b"],
        "": [""],
        "  ": [],
        "a b": ["a b"],
        "a\x0bb": ["a", "b"],
        "x\tThe\nx\r\n": ["x", "the", "x"],
    }
    rows = one_col(spark, list(cases) + [None]).select("v", tokenize("v").alias("t")).collect()
    got = {r.v: r.t for r in rows}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_tokens_match_spark_ml(spark, data_root):
    from pyspark.ml.feature import StopWordsRemover, Tokenizer

    texts = (spark.read.parquet(f"{data_root}/sf0.001/movie_reviews.parquet")
             .where(F.col("review_str").isNotNull()).select("review_str").collect())
    # the ML tokenizer fails on null text, so it gets only non-null rows
    reviews = spark.createDataFrame(texts, "review_str string")
    ml = Tokenizer(inputCol="review_str", outputCol="ml_tokens").transform(reviews)
    ml = StopWordsRemover(inputCol="ml_tokens", outputCol="ml_clean").transform(ml)
    both = ml.select(tokenize("review_str").alias("t"), clean_tokens("review_str").alias("c"),
                     "ml_tokens", "ml_clean")
    assert both.where((F.col("t") != F.col("ml_tokens")) | (F.col("c") != F.col("ml_clean"))).count() == 0


def test_stop_words_are_sparks_default(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_review_flag(spark):
    cases = {
        "A good film": 1, "GOOD from start to finish": 1, "Slow, but the ending was good.": 0,
        "not good at all": 1, "goodness me": 0, "dull": 0, "good good good": 1,
        "quite good": 1, "good,": 0, "good!": 0, "goodbye": 0, "a good film": 0,
        "": 0, "   ": 0, "x\tgood": 1, "good\n": 1,
    }
    rows = one_col(spark, list(cases) + [None]).select("v", review_flag("v").alias("f")).collect()
    got = {r.v: r.f for r in rows}
    for text, flag in cases.items():
        assert got[text] == flag, text
    assert got[None] is None


def test_flag_equals_token_membership(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/odd/movie_reviews.parquet")
    by_tokens = F.array_contains(clean_tokens("review_str"), "good").cast("int")
    diff = reviews.where(~review_flag("review_str").eqNullSafe(by_tokens))
    assert diff.count() == 0


def test_customer_key(spark):
    cases = {"24816.0": 24816, " 24816 ": 24816, "24816": 24816, "7.9": 7, "-7.9": -7,
             "-1x": None, "n/a": None, "": None, "cust": None, "NULL": None,
             "3000000000": None, "\t17850.0\n": 17850}
    rows = one_col(spark, list(cases)).select("v", parse_customer_key("v").alias("k")).collect()
    assert {r.v: r.k for r in rows} == cases


def test_money(spark):
    df = spark.createDataFrame([(6, "2.55"), (-2, "2.55"), (1, "0.125"), (3, " 1.0 "),
                                (2, None), (2, "abc"), (1, "-12.5")], "q bigint, p string")
    rows = df.select(unit_price("p").alias("u"), line_amount("q", "p").alias("a")).collect()
    amounts = [None if r.a is None else float(r.a) for r in rows]
    assert amounts == [15.3, -5.1, 0.125, 3.0, None, None, -12.5]
    assert str(df.select(line_amount("q", "p")).schema.fields[0].dataType) == "DecimalType(38,4)"


def test_text_rounding(spark):
    df = one_col(spark, [0.125, 2.675, 2.665, 1234567.891, float("inf"), float("nan"), -12.5, None],
                 "double")
    rows = df.select(format_amount("v").alias("t"), parse_amount(format_amount("v")).alias("d")).collect()
    assert [r.t for r in rows] == ["0.12", "2.67", "2.67", "1,234,567.89", None, None, "-12.50", None]
    assert [r.d for r in rows] == [0.12, 2.67, 2.67, 1234567.89, None, None, -12.5, None]


def test_decimal_rounding_is_half_even_on_exact_values(spark):
    from basketry.functions import money_double
    df = one_col(spark, ["0.125", "2.675", "2.665"]).select(F.col("v").cast("decimal(18,4)").alias("v"))
    assert [r[0] for r in df.select(money_double(F.col("v"))).collect()] == [0.12, 2.68, 2.66]


def test_run_stamps(spark):
    cases = {
        "2026-03-14T00:00:00+00:00": dt.datetime(2026, 3, 14),
        "2026-03-14": dt.datetime(2026, 3, 14),
        "2026-03-14 00:00:00": dt.datetime(2026, 3, 14),
        "2026-03-14T00:00:00+02:00": dt.datetime(2026, 3, 13, 22),
        " 2026-03-14T10:30Z ": dt.datetime(2026, 3, 14, 10, 30),
        "2026-03-14T10:00:00-01:30": dt.datetime(2026, 3, 14, 11, 30),
    }
    junk = ["yesterday", "2026-13-40", "", "now", "2026-02-29"]
    df = one_col(spark, list(cases) + junk + [None])
    rows = df.select("v", run_stamp("v").alias("t"), run_stamp_valid("v").alias("ok")).collect()
    got = {r.v: (r.t, r.ok) for r in rows}
    for text, when in cases.items():
        assert got[text] == (when, True), text
        assert resolve_run_ts(text) == when.isoformat(sep=" ")
    for text in junk:
        assert got[text] == (None, False), text
        with pytest.raises(ValueError):
            resolve_run_ts(text)
    assert got[None] == (None, None)

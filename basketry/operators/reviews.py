"""Review operators: keyword classification, tokens, per-reviewer statistics.

Classification is a pure projection (no shuffle); per-reviewer statistics are
one hash aggregation whose partial phase collapses prolific reviewers before
the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import clean_tokens, month_start, parse_customer_key, review_flag, tokenize
from basketry.functions.text import DEFAULT_KEYWORD, STOP_WORDS
from basketry.operators import duck


def classify_reviews(reviews: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``(cid, positive_review)``: one row per review, cid passed through."""
    return reviews.select("cid", review_flag("review_str", keyword).alias("positive_review"))


CLASSIFY_REVIEWS_SQL = f"SELECT cid, {duck.FLAG} AS positive_review FROM movie_reviews"


def review_tokens(reviews: DataFrame) -> DataFrame:
    """Lower-case tokens and stop-word-free tokens of every review."""
    return reviews.select("id_review", "cid", tokenize("review_str").alias("tokens"),
                          clean_tokens("review_str").alias("clean_tokens"))


def review_stats(classified: DataFrame) -> DataFrame:
    """Per raw cid text: reviews with a flag and how many are positive.

    ``review_count`` counts non-null flags; ``review_score`` sums them and is
    therefore null when the count is 0.
    """
    return (classified.groupBy("cid")
            .agg(F.count("positive_review").alias("review_count"),
                 F.sum("positive_review").cast("bigint").alias("review_score")))


REVIEW_STATS_SQL = f"""
SELECT cid, count(f) AS review_count, CAST(sum(f) AS BIGINT) AS review_score
FROM (SELECT cid, {duck.FLAG} AS f FROM movie_reviews) GROUP BY cid
"""


def token_frequencies(reviews: DataFrame) -> DataFrame:
    """Occurrences of every non-empty clean token and the reviews holding it.

    Each review contributes its tokens (for occurrences) and its distinct
    tokens (for the review count); both streams meet in one aggregation by
    token, whose partial phase absorbs very common words map-side.
    """
    t = reviews.select(F.filter(clean_tokens("review_str"), lambda x: x != "").alias("t"))
    every = t.select(F.explode("t").alias("token"), F.lit(1).alias("o"), F.lit(0).alias("r"))
    once = t.select(F.explode(F.array_distinct("t")).alias("token"), F.lit(0).alias("o"),
                    F.lit(1).alias("r"))
    return (every.unionByName(once).groupBy("token")
            .agg(F.sum("o").cast("bigint").alias("occurrences"),
                 F.sum("r").cast("bigint").alias("reviews")))


def keyword_near_misses(reviews: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Reviews whose lower-cased text contains the keyword as a substring but
    are not flagged positive; ``hits`` counts non-overlapping occurrences."""
    low = F.lower("review_str")
    flag = review_flag("review_str", keyword)
    hits = F.regexp_count(low, F.lit("\\Q" + keyword + "\\E"))
    return (reviews.where(low.contains(keyword) & (flag == 0))
            .select("id_review", "cid", hits.cast("int").alias("hits")))


KEYWORD_NEAR_MISSES_SQL = f"""
SELECT id_review, cid,
       CAST((length(lower(review_str)) - length(replace(lower(review_str), 'good', ''))) / 4 AS INTEGER) AS hits
FROM movie_reviews
WHERE contains(lower(review_str), 'good') AND ({duck.FLAG}) = 0
"""


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Texts occurring in more than one row: rows, exact copies and ids.

    Whole rows are first reduced to (text, row, multiplicity) so the second
    aggregation sees each distinct row once.
    """
    cols = ["id_review", "cid", "review_str", "review_rating"]
    distinct_rows = (reviews.where(F.col("review_str").isNotNull())
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("m")))
    g = distinct_rows.groupBy("review_str").agg(
        F.sum("m").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("id_review").alias("ids"))
    return (g.where(F.col("rows") > 1)
            .select("review_str", "rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"), "ids"))


DUPLICATE_REVIEWS_SQL = """
WITH d AS (SELECT id_review, cid, review_str, review_rating, count(*) AS m
           FROM movie_reviews WHERE review_str IS NOT NULL GROUP BY ALL)
SELECT review_str, CAST(sum(m) AS BIGINT) AS rows, CAST(sum(m) - count(*) AS BIGINT) AS exact_copies,
       count(DISTINCT id_review) AS ids
FROM d GROUP BY review_str HAVING sum(m) > 1
"""


def review_length_by_customer(reviews: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per parsed reviewer key: review count, mean and max length, mean words,
    positive count.  Null keys and null texts are left out."""
    r = (reviews.where(F.col("review_str").isNotNull())
         .select(parse_customer_key("cid").alias("CustomerID"),
                 F.char_length("review_str").alias("chars"),
                 F.size(F.filter(clean_tokens("review_str"), lambda t: t != "")).alias("words"),
                 review_flag("review_str", keyword).alias("flag"))
         .where(F.col("CustomerID").isNotNull()))
    return r.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("chars").alias("avg_chars"),
        F.avg("words").alias("avg_words"),
        F.max("chars").cast("int").alias("max_chars"),
        F.sum("flag").cast("bigint").alias("positive"))


def stop_words_sql_list(words=STOP_WORDS) -> str:
    """The stop-word list as a DuckDB list literal."""
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def keyword_rule_vs_rating(reviews: DataFrame, keyword: str = DEFAULT_KEYWORD,
                           high_rating: int = 7) -> DataFrame:
    """How the keyword flag agrees with the reviewer's own rating.

    One row per (flag, rating class) over reviews with both a flag and a
    rating: ``rated_high`` is rating >= ``high_rating``.  ``reviews`` counts
    rows, ``share_of_flag`` is the row's share among reviews with the same
    flag, so ``share_of_flag`` for (1, true) is the rule's precision.
    """
    r = (reviews.select(review_flag("review_str", keyword).alias("flag"),
                        (F.col("review_rating") >= high_rating).alias("rated_high"))
         .where(F.col("flag").isNotNull() & F.col("rated_high").isNotNull()))
    g = r.groupBy("flag", "rated_high").agg(F.count(F.lit(1)).alias("reviews"))
    from pyspark.sql import Window
    per_flag = F.sum("reviews").over(Window.partitionBy("flag"))
    return g.select("flag", "rated_high", "reviews", (F.col("reviews") / per_flag).alias("share_of_flag"))


KEYWORD_RULE_VS_RATING_SQL = f"""
WITH r AS (SELECT {duck.FLAG} AS flag, review_rating >= 7 AS rated_high FROM movie_reviews),
g AS (SELECT flag, rated_high, count(*) AS reviews FROM r
      WHERE flag IS NOT NULL AND rated_high IS NOT NULL GROUP BY 1, 2)
SELECT CAST(flag AS INTEGER) AS flag, rated_high, reviews,
       reviews / sum(reviews) OVER (PARTITION BY flag) AS share_of_flag FROM g
"""


def _duck_tokens(c: str) -> str:
    lowered = f"lower({c})"
    stripped = f"regexp_replace({lowered}, '{duck.WS}+$', '')"
    return (f"CASE WHEN {c} IS NULL THEN NULL "
            f"WHEN length({c}) > 0 AND {stripped} = '' THEN CAST([] AS VARCHAR[]) "
            f"ELSE regexp_split_to_array({stripped}, '{duck.WS}') END")


def _duck_clean(tokens: str) -> str:
    return f"list_filter({tokens}, lambda t: NOT list_contains({stop_words_sql_list()}, t))"


REVIEW_TOKENS_SQL = f"""
WITH t AS (SELECT id_review, cid, {_duck_tokens('review_str')} AS tokens FROM movie_reviews)
SELECT id_review, cid, tokens, {_duck_clean('tokens')} AS clean_tokens FROM t
"""

TOKEN_FREQUENCIES_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid,
                  list_filter({_duck_clean(_duck_tokens('review_str'))}, lambda x: x <> '') AS c
           FROM movie_reviews),
u AS (SELECT rid, unnest(c) AS token FROM t)
SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS reviews FROM u GROUP BY token
"""

REVIEW_LENGTH_BY_CUSTOMER_SQL = f"""
WITH r AS (SELECT {duck.key('cid')} AS CustomerID, length(review_str) AS chars,
                  len(list_filter({_duck_clean(_duck_tokens('review_str'))}, lambda x: x <> '')) AS words,
                  {duck.FLAG} AS flag
           FROM movie_reviews WHERE review_str IS NOT NULL)
SELECT CustomerID, count(*) AS reviews, avg(chars) AS avg_chars, avg(words) AS avg_words,
       CAST(max(chars) AS INTEGER) AS max_chars, CAST(sum(flag) AS BIGINT) AS positive
FROM r WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""


def review_trends_monthly(reviews: DataFrame, dates: DataFrame) -> DataFrame:
    """Share of positive reviews by the month in which they were posted; reviews
    without a known date form the month null."""
    flagged = reviews.select("id_review", review_flag("review_str").alias("flag"))
    return (flagged.join(dates.select("id_review", month_start("posted_at").alias("month")), "id_review", "left")
            .groupBy("month").agg(F.count("flag").alias("review_count"), F.sum("flag").cast("bigint").alias("review_score"),
                                  F.avg("flag").alias("positive_share")))


REVIEW_TRENDS_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month, count(f) AS review_count,
       CAST(sum(f) AS BIGINT) AS review_score, sum(f) / nullif(count(f), 0) AS positive_share
FROM (SELECT id_review, {duck.FLAG} AS f FROM movie_reviews) LEFT JOIN review_dates USING (id_review) GROUP BY 1
"""

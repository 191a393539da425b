"""Learned models: review rating classifier, keywords of positive reviews, and RFM
customer segments.

The classifier and the segments are Spark ML pipelines: features are computed with native expressions
and sparse vectors, training is distributed, and the fitted pipeline is
saved so scoring can run later without retraining.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import clean_tokens
from basketry.operators.similarity import distinct_reviews
from basketry.sources.workspace import new_work_dir

HIGH_RATING = 7


def model_words(text: F.Column) -> F.Column:
    """Lower-case runs of letters (apostrophes kept).  Unlike the keyword
    rule's tokens, punctuation is split off and stop words stay, so 'good.'
    counts as 'good' and 'not good' keeps its negation."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}']+")
    return F.filter(words, lambda w: w != "")


def labelled_reviews(reviews: DataFrame, words: Callable[[F.Column], F.Column] = model_words) -> DataFrame:
    """One review per id with ``label`` (1 for rating >= 7, 0 below, null when
    rating or text is missing), ``words`` and a hold-out flag (id mod 5 = 0)."""
    d = distinct_reviews(reviews)
    label = F.when(F.col("review_rating").isNotNull() & F.col("review_str").isNotNull(),
                   (F.col("review_rating") >= HIGH_RATING).cast("double"))
    return d.select("id_review", label.alias("label"), words(F.col("review_str")).alias("words"),
                    (F.pmod("id_review", F.lit(5)) == 0).alias("held_out"))


def train_rating_model(train: DataFrame, features: int = 1 << 18):
    """Fit words and word pairs -> binary bag of hashed terms -> IDF weights ->
    logistic regression.  Hashing keeps every term, and no vocabulary has to fit
    on the driver.  Terms keep their own scale, as standardising would let the
    rarest weigh most."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, NGram, SQLTransformer

    pipe = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=features, binary=True),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.05, elasticNetParam=0.0, standardization=False),
    ])
    return pipe.fit(train)


def score_reviews(model, reviews: DataFrame) -> DataFrame:
    """``(id_review, score)`` with score the probability of a high rating."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(reviews)
    return scored.select("id_review", vector_to_array("probability")[1].alias("score"))


def review_rating_model(reviews: DataFrame, model_path: str) -> DataFrame:
    """Train on labelled reviews outside the hold-out, save the model to
    ``model_path`` (replacing it), load it back and score the hold-out."""
    from pyspark.ml import PipelineModel

    data = labelled_reviews(reviews)
    train = data.where(~F.col("held_out") & F.col("label").isNotNull())
    train_rating_model(train).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    return score_reviews(model, data.where(F.col("held_out")).drop("label"))


def _keyword_gains(reviews: DataFrame, high: int, low: int) -> DataFrame:
    """For each word the share of high ratings it would flag minus that of low ones
    (``gain``), and the part of it that chance may explain (``chance``, two standard errors)."""
    hits, misses = F.sum("high") / high, F.sum("low") / low
    return (reviews.select("high", "low", F.explode("words").alias("word")).groupBy("word")
            .agg((hits - misses).alias("gain"), (2 * F.sqrt(hits / high + misses / low)).alias("chance")))


def learn_keywords(reviews: DataFrame, max_keywords: int = 20) -> DataFrame:
    """Words that together tell well rated reviews from others, when a review is flagged
    for having any of them.

    Words are chosen one by one, each for what it adds to those before, until none adds
    more than chance may explain.  Only words that do so alone are candidates, and
    reviews with the same candidates are one row after the first pass.
    """
    spark = reviews.sparkSession
    train = (labelled_reviews(reviews, clean_tokens).where(~F.col("held_out") & F.col("label").isNotNull())
             .select("id_review", F.col("label").cast("long").alias("high"), (1 - F.col("label")).cast("long").alias("low"),
                     F.array_distinct(F.array_remove("words", "")).alias("words")))
    high, low = (max(1, n or 0) for n in train.agg(F.sum("high"), F.sum("low")).first())
    folder = new_work_dir(spark, "keywords")
    _keyword_gains(train, high, low).write.parquet(f"{folder}/gains")
    gains = spark.read.parquet(f"{folder}/gains")
    first = [row["word"] for row in gains.orderBy(F.desc("gain"), "word").limit(1).collect()]
    candidates = gains.where("gain > chance").select("word")
    (train.select("id_review", "high", "low", F.explode("words").alias("word")).join(candidates, "word")
     .groupBy("id_review", "high", "low").agg(F.array_sort(F.collect_list("word")).alias("words"))
     .groupBy("words").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).write.parquet(f"{folder}/reviews"))
    rest, chosen = spark.read.parquet(f"{folder}/reviews"), []
    while len(chosen) < max_keywords:
        unflagged = rest.where(~F.arrays_overlap("words", F.lit(chosen))) if chosen else rest
        best = (_keyword_gains(unflagged, high, low).where("gain > chance")
                .orderBy(F.desc(F.col("gain") - F.col("chance")), "word").first())
        if best is None:
            break
        chosen.append(best["word"])
    return spark.createDataFrame([(word,) for word in chosen or first], "keyword string")


def keyword_quality(reviews: DataFrame, keywords: DataFrame) -> float | None:
    """Mean share of held-out reviews that the keywords tell right, over high and low ratings."""
    words = [row["keyword"] for row in keywords.collect()]
    test = labelled_reviews(reviews, clean_tokens).where(F.col("held_out") & F.col("label").isNotNull())
    right = F.exists("words", lambda w: w.isin(words)) == (F.col("label") == 1)
    return test.groupBy("label").agg(F.avg(right.cast("double")).alias("right")).agg(F.avg("right")).first()[0]


def roc_auc(scores: DataFrame, labels: DataFrame) -> float | None:
    """Area under the ROC curve of ``score`` against ``label`` (joined on id)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    j = scores.join(labels, "id_review").where(F.col("label").isNotNull())
    if j.limit(1).count() == 0:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(j)


def customer_segments_kmeans(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segment customers by k-means on standardised (recency, log frequency,
    signed log monetary).  Returns the RFM values, ``segment`` (0..k-1, ordered
    by cluster mean monetary value so labels are stable) and the distance to
    the segment centre."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import Window

    feats = rfm.select(
        "CustomerID", "recency_days", "frequency", "monetary",
        F.col("recency_days").cast("double").alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        (F.signum("monetary") * F.log1p(F.abs("monetary"))).alias("m"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipe.fit(feats)
    out = model.transform(feats)
    centers = model.stages[-1].clusterCenters()
    spark = rfm.sparkSession
    cdf = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                "cluster int, center array<double>")
    order = (out.groupBy("cluster").agg(F.avg("monetary").alias("mm"))
             .withColumn("segment", (F.row_number().over(Window.orderBy("mm", "cluster")) - 1)
                         .cast("int")))
    fv = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(fv, F.col("center"), lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return (out.join(F.broadcast(cdf), "cluster").join(F.broadcast(order), "cluster")
            .select("CustomerID", "recency_days", "frequency", "monetary", "segment",
                    dist.alias("distance")))

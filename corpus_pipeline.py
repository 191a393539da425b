"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes every
stage's result to the shared work folder and reads it back, so that a lost
executor costs no more than a part of the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import decontamination, jaccard_join, language_id, queries
from basketry.sources.tables import read_table
from basketry.sources.workspace import new_work_dir

#: Below this probability a text has no language to speak of.
LEAST_CERTAINTY = 0.5
#: Part of all tokens that the mixture keeps; what goes is from sources over their weight.
MIXTURE_SHARE = 0.9
#: Near copies share this many hundredths of their runs of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which only rows with the same id and the same text share.
    Ids alone can be null or repeated.  Keys sort by id, null ids last."""
    digest = F.unhex(F.sha2(F.col("text"), 256))
    return docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", digest.alias("digest")))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose ``row_key`` isn't among those of ``dropped``."""
    return docs.join(dropped.select("row_key").distinct(), "row_key", "left_anti").drop("row_key")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that fit no language of the corpus."""
    net = language_id.train(*language_id.training_sample(docs))
    found = docs.select(F.struct("*").alias("doc"), language_id.identify(F.col("text"), net).alias("found"))
    return (found.where((F.col("found.language") != language_id.UNDETERMINED) & (F.col("found.score") >= LEAST_CERTAINTY))
            .select("doc.*"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and
    one of rows that agree in id and text."""
    docs = _with_row_key(docs)
    groups = jaccard_join.near_copies(docs, size=COPY_WORDS, percent=COPY_PERCENT, key="row_key")
    return (_without(docs, groups.where(F.col("row_key") != F.col("component")))
            .dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    docs = _with_row_key(docs)
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), key="row_key")
    return _without(docs, found.where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring text lengths, languages and sources closer to their target weights."""
    return queries.mixture(docs, MIXTURE_SHARE, epochs=1).select(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store, and list where each document is in it."""
    return queries.stored_tokens(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = new_work_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

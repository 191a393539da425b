"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import decontamination, jaccard_join, language_id, line_dedup, markov_model, mixing, personal_data, repeated_text, sentence_pieces, token_store, vector_search
from basketry.sources.tables import read_table
from basketry.sources.workspace import new_work_dir

#: Written after each document's token ids.
END_ID = 2


#: Weights among siblings of the tree of text length, language and source.
#: Long texts carry most of what a model learns about coherence, so they get most
#: of the budget; languages and sources count alike.
MIXTURE_LEVELS = ("length", "lang", "source")
MIXTURE_WEIGHTS = {("long",): 4.0, ("short",): 1.0}
LONG_TEXT_WORDS = 200


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def stored_tokens(docs: DataFrame) -> DataFrame:
    """Write the token store of all documents and read every document back
    through its index: position, length and checksum of its ids."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "tokens")
    token_store.write_store(docs, folder, tokenizer_file(), END_ID)
    keys = spark.read.parquet(f"{folder}/documents").select("key", "copy")
    back = token_store.read_documents(spark, folder, keys, tokenizer_file())
    return back.select(F.col("key").alias("doc_id"), "start", "n_tokens",
                       F.crc32("ids").alias("ids_crc32"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    return stored_tokens(documents(spark, root))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sentencepiece ids of every document and the text that they decode to, as checksums."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sentence_pieces.decode_ids(sentence_pieces.encode_texts(documents(spark, root), model), model)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def held_out(key: str, parts: int, held: int = 2) -> F.Column:
    """One of ``parts`` equal parts of the documents, told by the checksum of
    their ids; a null id belongs to none."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == held, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a network trained on the documents
    that aren't held out."""
    docs = documents(spark, root)
    net = language_id.train(*language_id.training_sample(docs.where(~held_out("doc_id", 4))))
    found = language_id.identify(F.col("text"), net)
    return (docs.select("doc_id", held_out("doc_id", 4).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of benchmark items in every document, and the items they are from."""
    found = decontamination.find_passages(documents(spark, root), read_table(spark, root, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")


def text_sizes(docs: DataFrame) -> DataFrame:
    """Id, place in the mixture's tree and number of words of every document."""
    folder = new_work_dir(docs.sparkSession, "sizes")
    length = F.when(F.col("tokens") >= LONG_TEXT_WORDS, "long").otherwise("short").alias("length")
    (docs.select("doc_id", "lang", "source", mixing.word_count("text").alias("tokens"))
     .select("*", length).write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def mixture(docs: DataFrame, share: float, epochs: int) -> DataFrame:
    """The documents that the mixture by text length, language and source takes."""
    length = F.when(mixing.word_count("text") >= LONG_TEXT_WORDS, "long").otherwise("short").alias("length")
    rows = docs.select("doc_id", "lang", "source", length, F.struct("*").alias("doc"))
    taken = mixing.mix_sources(rows, text_sizes(docs), MIXTURE_LEVELS, MIXTURE_WEIGHTS, share, epochs)
    return taken.select("doc.*")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """A training set of as many tokens as the documents hold, mixed to the
    target weights; scarce sources are read up to four times."""
    sizes = text_sizes(documents(spark, root))
    return mixing.mix_sources(sizes, sizes, MIXTURE_LEVELS, MIXTURE_WEIGHTS, share=1.0, epochs=4)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how many of each kind, a checksum of
    their places, and the places of all spans with those of revealing words."""
    found = personal_data.find_personal_data(documents(spark, root))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.described(F.col("spans")), 256).alias("base_sha256"),
                        personal_data.described(F.concat("spans", "terms")).alias("spans"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without runs of lines that an earlier place has already."""
    return line_dedup.dedup_lines(documents(spark, root))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document, at nine tenths of common
    three-word runs."""
    found = jaccard_join.near_copies(documents(spark, root))
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    rows = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    found = vector_search.top_k(rows, rows.where(F.col("id") % 20 == 0))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is, by a model of those that aren't held out."""
    docs = documents(spark, root).select("doc_id", "text", held_out("doc_id", 7).alias("held_out"))
    return markov_model.score_texts(docs, "held_out")


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document also stands elsewhere, and a checksum of the rest."""
    return repeated_text.remove_repeats(documents(spark, root)).drop("kept")

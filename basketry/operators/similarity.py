"""Near-duplicate reviews by MinHash with banding (locality-sensitive hashing).

Each review becomes the set of its 3-token shingles.  ``NUM_BANDS`` bands of
``ROWS_PER_BAND`` MinHash values give a review one bucket key per band; two
reviews become a candidate pair when any band key matches, which happens with
probability ``1 - (1 - s^r)^b`` for Jaccard similarity ``s`` (about 0.98 at
s = 0.8, 0.27 at s = 0.5, 0.02 at s = 0.3).  Candidates are then verified
with the exact Jaccard of their shingle sets, so every reported similarity is
exact.  All of it is built-in array and hash expressions plus one equi-join
on (band, key); nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import clean_tokens
from basketry.sources.workspace import shared_root

NUM_BANDS = 10
ROWS_PER_BAND = 5
SHINGLE_SIZE = 3


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One review per id_review: its row with the smallest review_str."""
    first = F.min_by(F.struct("cid", "review_str", "review_rating"), "review_str")
    return (reviews.groupBy("id_review").agg(first.alias("r"), F.min("review_str").alias("t"))
            .select("id_review", "r.cid", F.col("t").alias("review_str"),
                    F.when(F.col("t").isNotNull(), F.col("r.review_rating"))
                    .alias("review_rating")))


def shingles(text: F.Column, size: int = SHINGLE_SIZE) -> F.Column:
    """Distinct runs of ``size`` consecutive non-empty clean tokens, or null
    when the text has fewer than ``size`` of them.  Built from shifted copies
    of the token array zipped together, so the work is linear in the text."""
    toks = F.filter(clean_tokens(text), lambda t: t != "")
    n = F.size(toks)
    shifted = [F.slice(toks, i + 1, F.greatest(n - i, F.lit(1))) for i in range(size)]
    zipped = F.slice(F.arrays_zip(*shifted), 1, F.greatest(n - size + 1, F.lit(1)))
    fields = [str(i) for i in range(size)]
    grams = F.transform(zipped, lambda z: F.concat_ws("\u0001", *[z[f] for f in fields]))
    return F.when(n >= size, F.array_distinct(grams))


# A prime just above 2**32: hash values are reduced modulo it.
MINHASH_PRIME = 4294967311


def minhash_signatures(docs: DataFrame, num_hashes: int) -> DataFrame:
    """``(id_review, m0 .. m{k-1})``: for each of ``num_hashes`` hash
    functions, the minimum over the review's shingles.

    Each shingle is hashed once with xxhash64; the k functions are derived by
    double hashing, ``(h1 + j * h2) mod p`` with the two 32-bit halves of that
    hash, which stays within 64-bit range (no overflow under ANSI mode).
    Shingles are exploded once and the minima are one hash aggregation whose
    partial phase collapses each review's rows before the shuffle.
    """
    ex = docs.select("id_review", F.explode("sh").alias("s")).select(
        "id_review", F.xxhash64("s").alias("h"))
    ex = ex.select("id_review", F.shiftrightunsigned("h", 32).alias("h1"),
                   F.col("h").bitwiseAND(F.lit(0xFFFFFFFF)).alias("h2"))
    mins = [F.min(F.pmod(F.col("h1") + F.lit(j) * F.col("h2"), F.lit(MINHASH_PRIME))).alias(f"m{j}")
            for j in range(num_hashes)]
    return ex.groupBy("id_review").agg(*mins)


def near_duplicate_reviews(reviews: DataFrame, threshold: float = 0.7,
                           bands: int = NUM_BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs ``id_a < id_b`` of distinct reviews with exact shingle Jaccard
    similarity at least ``threshold``."""
    docs = (distinct_reviews(reviews)
            .select("id_review", shingles(F.col("review_str")).alias("sh"))
            .where(F.col("sh").isNotNull()))
    # the shingle sets feed the signatures and both sides of the verification;
    # checkpointing them tokenizes every text once
    shared_root(docs.sparkSession)
    docs = docs.checkpoint(eager=True)
    sig = minhash_signatures(docs, bands * rows)
    band_keys = F.array(*[F.xxhash64(*[F.col(f"m{b * rows + i}") for i in range(rows)])
                          for b in range(bands)])
    keys = sig.select("id_review", F.posexplode(band_keys).alias("band", "key"))
    a = keys.select(F.col("id_review").alias("id_a"), "band", "key")
    b = keys.select(F.col("id_review").alias("id_b"), "band", "key")
    cand = (a.join(b, ["band", "key"]).where(F.col("id_a") < F.col("id_b"))
            .select("id_a", "id_b").distinct())
    sa = docs.select(F.col("id_review").alias("id_a"), F.col("sh").alias("sa"))
    sb = docs.select(F.col("id_review").alias("id_b"), F.col("sh").alias("sb"))
    j = cand.join(sa, "id_a").join(sb, "id_b")
    sim = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    return (j.select("id_a", "id_b", sim.cast("double").alias("similarity"))
            .where(F.col("similarity") >= threshold))

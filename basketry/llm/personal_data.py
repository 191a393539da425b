"""Personal data in texts, and the words that give it away.

Email addresses, IP addresses, payment cards and phone numbers are found by
pattern.  They are the protected entities.  A word can reveal an entity without
naming it, for example the name of the only person who uses an address.  How
much it reveals is measured on the corpus, over distinct lines of text::

    disclosure = log(p(entity | word) / p(entity)) / -log(p(entity))

the pointwise mutual information of the two as a share of the entity's own
information.  It is 1 if the word stands in lines with the entity only, and 0 if
it says nothing about it.  Words at or above a threshold are reported wherever
they occur, and ``redact`` replaces them together with the entities.

Only built-in expressions, joins and aggregations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.workspace import new_work_dir

# A pattern begins at the first character of a run, or where the last match ended:
# starting inside a run finds nothing that its first character doesn't, and long
# runs would cost the square of their length.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must have for its kind to be searched for.
_HINTS = {"email": "@", "ip": None, "card": None, "phone": "+"}
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
TERM = "term"
_LETTERS = r"\p{L}{3,}"
#: Candidate words up to this number are sent to all executors for the count.
BROADCAST_ROWS = 100_000

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"))
            .when(span["kind"] == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(10, 15))
            .otherwise(True))


def _spans(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Matches with their places: what lies between them comes from splitting
    the text at the same pattern."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    found = F.aggregate(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + p["gap"] + F.length(p["match"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + p["gap"]).alias("start"), F.lit(rank).alias("rank"),
                (done["at"] + p["gap"] + F.length(p["match"])).alias("end"), F.lit(kind).alias("kind"),
                p["match"].alias("value")))).alias("spans")),
        lambda done: done["spans"])
    return found


def entity_spans(text: Column) -> Column:
    """Protected entities in a text, in order of their start: structs of start,
    rank, end (in characters, end exclusive), kind and value."""
    text, parts = F.coalesce(text, F.lit("")), []
    for rank, (kind, pattern) in enumerate(KINDS.items()):
        hint = text.contains(_HINTS[kind]) & text.rlike(pattern) if _HINTS[kind] else text.rlike(pattern)
        found = F.filter(_spans(text, F.lit(pattern), kind, rank), _valid)
        parts.append(F.when(hint, found).otherwise(F.array().cast(_SPANS)))
    return F.array_sort(F.concat(*parts))


def revealing_words(docs: DataFrame, entities: DataFrame, text: str = "text", threshold: float = 0.9,
                    least_lines: int = 3) -> DataFrame:
    """``(word, disclosure)`` of the words that reveal an entity.

    ``entities`` has ``text`` and ``spans`` of the texts that hold any.  A word
    must share at least ``least_lines`` distinct lines with the entity, so that
    copies of a line count once and chance meetings don't count.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("line"), F.lit(_LETTERS), F.lit(0)))
    lines = entities.select("spans", F.explode(F.split(text, "\n")).alias("line"))
    pairs = (lines.select("line", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("entity"))
             .where(F.col("line").contains(F.col("entity"))).distinct()
             .select("entity", F.explode(words).alias("word")))
    folder = new_work_dir(docs.sparkSession, "words")
    (pairs.where(~F.lower("entity").contains(F.col("word")))
     .groupBy("entity", "word").agg(F.count(F.lit(1)).alias("together"))
     .where(F.col("together") >= least_lines).write.parquet(folder))
    together = docs.sparkSession.read.parquet(folder)
    candidates = together.select("word").distinct()
    n = candidates.count()
    if not n:
        return candidates.withColumn("disclosure", F.lit(1.0))
    if n <= BROADCAST_ROWS:
        candidates = F.broadcast(candidates)
    all_lines = docs.select(F.explode(F.split(text, "\n")).alias("line"))
    total = all_lines.count()
    with_word = (all_lines.select(F.xxhash64("line").alias("line"), F.explode(words).alias("word"))
                 .join(candidates, "word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("lines")))
    with_entity = pairs.select("entity").distinct().join(
        lines.select("line", F.explode(F.transform("spans", lambda s: s["value"])).alias("entity"))
        .where(F.col("line").contains(F.col("entity"))).distinct()
        .groupBy("entity").agg(F.count(F.lit(1)).alias("entity_lines")), "entity")
    information = -F.log(F.col("entity_lines") / F.lit(float(total)))
    share = 1 + F.log(F.col("together") / F.col("lines")) / information
    return (together.join(with_word, "word").join(with_entity, "entity")
            .groupBy("word").agg(F.max(F.when(information > 0, share).otherwise(0.0)).alias("disclosure"))
            .where(F.col("disclosure") >= threshold))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.9,
                       least_lines: int = 3) -> DataFrame:
    """``key``, ``text``, ``spans`` of the protected entities and ``terms``, the
    spans of revealing words, for every row of ``docs``.

    A null text is an empty one.  Rows with the same key are handled one by one.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    found = docs.withColumn("spans", entity_spans(F.col("text")))
    folder = new_work_dir(docs.sparkSession, "entities")
    found.where(F.size("spans") > 0).select("text", "spans").write.parquet(folder)
    revealing = revealing_words(docs, docs.sparkSession.read.parquet(folder), "text", threshold, least_lines)
    folder = new_work_dir(docs.sparkSession, "revealing")
    revealing.write.parquet(folder)
    revealing = docs.sparkSession.read.parquet(folder)
    n = revealing.count()
    none = F.array().cast(_SPANS)
    if not n:
        return found.select(F.col("key").alias(key), F.col("text").alias(text), "spans", none.alias("terms"))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_LETTERS), F.lit(0))))
    met = (docs.select("key", words.alias("word")).join(F.broadcast(revealing) if n <= BROADCAST_ROWS else revealing, "word")
           .groupBy(F.col("key").alias("met_key")).agg(F.collect_set("word").alias("words")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.array_sort("words"), "|"), F.lit(r")(?!\p{L})"))
    terms = F.when(F.col("words").isNotNull(), _spans(F.col("text"), pattern, TERM, len(KINDS))).otherwise(none)
    return (found.join(met, F.col("key").eqNullSafe(F.col("met_key")), "left")
            .select(F.col("key").alias(key), F.col("text").alias(text), "spans", terms.alias("terms")))


def described(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that
    overlap are replaced together, by the first one's kind."""
    done = F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
            s["end"].alias("at"),
            F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                     F.lit("["), s["kind"], F.lit("]")).alias("out"))).otherwise(F.struct(
                         F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))))
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

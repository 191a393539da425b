"""Review text: tokenizing, stop-word removal and the keyword flag.

Tokens follow the behaviour of Spark ML's ``Tokenizer``, expressed with
native string functions so the work stays inside whole-stage codegen:

* the text is lower-cased and split at every single ASCII white-space
  character (space, tab, LF, VT, FF, CR);
* two separators in a row give an empty token, a leading separator gives a
  leading empty token, trailing empty tokens are dropped;
* ``''`` gives ``['']``, all-white-space text gives ``[]``, null gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters, as a regex character class.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Spark ML's default English stop-word list (StopWordsRemover, "english"),
# 181 words in the order Spark ships them.
STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any",
    "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s",
    "t", "can", "will", "just", "don", "should", "now", "i'll", "you'll",
    "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't",
    "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't",
    "couldn't", "cannot", "could", "here's", "how's", "let's", "ought",
    "that's", "there's", "what's", "when's", "where's", "who's", "why's",
    "would",
)

DEFAULT_KEYWORD = "good"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case ``text`` and split it into tokens (see module docstring)."""
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, WHITESPACE_CLASS + "+\\z", "")
    tokens = F.split(stripped, WHITESPACE_CLASS, -1)
    all_blank = (F.length(lowered) > 0) & (F.length(stripped) == 0)
    return F.when(all_blank, F.array().cast("array<string>")).otherwise(tokens)


def remove_stop_words(tokens: Column | str, words=STOP_WORDS) -> Column:
    """Drop every token that, ignoring case, is a stop word; keep order and repeats."""
    stop = [w.lower() for w in words]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def clean_tokens(text: Column | str, words=STOP_WORDS) -> Column:
    """Tokens of ``text`` with stop words removed."""
    return remove_stop_words(tokenize(text), words)


def contains_token(tokens: Column | str, keyword: str = DEFAULT_KEYWORD) -> Column:
    """True when the token array holds ``keyword`` exactly."""
    return F.array_contains(_col(tokens), F.lit(keyword))


def review_flag(text: Column | str, keyword: str = DEFAULT_KEYWORD,
                words=STOP_WORDS) -> Column:
    """1 when ``text`` has the token ``keyword`` after stop-word removal, else 0.

    Equivalent to ``contains_token(clean_tokens(text), keyword).cast("int")``
    but evaluated as one anchored regular expression over the lower-cased
    text, which avoids materialising a token array per row.  A keyword that
    is itself a stop word can never survive removal, so it flags nothing.
    Null text gives a null flag.
    """
    text = _col(text)
    if keyword.lower() in {w.lower() for w in words} or keyword == "":
        return F.when(text.isNull(), F.lit(None).cast("int")).otherwise(F.lit(0))
    quoted = "\\Q" + keyword + "\\E"
    pattern = "(\\A|" + WHITESPACE_CLASS + ")" + quoted + "(" + WHITESPACE_CLASS + "|\\z)"
    return F.lower(text).rlike(pattern).cast("int")

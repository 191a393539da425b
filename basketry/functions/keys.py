"""Customer keys.

Purchases carry ``CustomerID`` as float-exported text (``24816.0``), reviews
carry ``cid`` as typed text that may be padded or junk.  Both become one
integer key: trim white space, read the text as a decimal number, truncate
toward zero, and keep it only when it fits an int.  Everything else is null.
``try_cast`` keeps the result independent of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (not only blanks)."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def parse_customer_key(raw: Column | str) -> Column:
    """Raw customer id text to an int key, or null when unreadable."""
    c = F.col(raw) if isinstance(raw, str) else raw
    # a decimal keeps nine places and would round the rest up
    plain = F.regexp_replace(trim_whitespace(c.cast("string")), r"\A([+-]?[0-9]*\.[0-9]{9})[0-9]+\z", "$1")
    number = plain.try_cast("decimal(38,9)")
    return number.try_cast("int")

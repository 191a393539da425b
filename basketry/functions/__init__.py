"""Column-level building blocks: text, keys, money, time and invoice kinds."""

from basketry.functions.keys import parse_customer_key
from basketry.functions.money import (
    format_amount,
    invoice_kind,
    line_amount,
    money_double,
    parse_amount,
    unit_price,
)
from basketry.functions.text import (
    STOP_WORDS,
    clean_tokens,
    contains_token,
    remove_stop_words,
    review_flag,
    tokenize,
)
from basketry.functions.time import month_start, resolve_run_ts, run_stamp

__all__ = [
    "STOP_WORDS",
    "clean_tokens",
    "contains_token",
    "format_amount",
    "invoice_kind",
    "line_amount",
    "money_double",
    "month_start",
    "parse_amount",
    "parse_customer_key",
    "remove_stop_words",
    "resolve_run_ts",
    "review_flag",
    "run_stamp",
    "tokenize",
    "unit_price",
]

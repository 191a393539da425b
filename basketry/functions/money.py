"""Money: unit prices, line amounts, rounding and the legacy text rounding.

Amounts are exact decimals: ``UnitPrice`` text is read as ``decimal(18,4)``
and multiplied by the integer quantity, so sums do not depend on row order
and every total is rounded half-even to cents exactly once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.keys import trim_whitespace

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(38,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(price_text: Column | str = "UnitPrice") -> Column:
    """Trimmed price text read exactly as ``decimal(18,4)``; junk gives null."""
    return trim_whitespace(_col(price_text).cast("string")).try_cast(PRICE_TYPE)


def line_amount(quantity: Column | str = "Quantity",
                price_text: Column | str = "UnitPrice") -> Column:
    """Quantity times unit price, exact; null when the price is unreadable."""
    qty = _col(quantity).try_cast("bigint").cast("decimal(20,0)")
    return (qty * unit_price(price_text)).cast(AMOUNT_TYPE)


def money_double(exact_sum: Column, zero_if_null: bool = False) -> Column:
    """Round an exact decimal half-even to cents and return it as double."""
    out = F.bround(exact_sum, 2).cast("double")
    return F.coalesce(out, F.lit(0.0)) if zero_if_null else out


def format_amount(x: Column | str) -> Column:
    """Round half-even to 2 decimals on the exact binary value and add
    thousands separators, e.g. ``1,234,567.89``.  Null, infinity and NaN give
    null."""
    c = _col(x).cast("double")
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, F.format_number(c, 2))


def parse_amount(text: Column | str) -> Column:
    """Formatted amount text back to double: commas removed, then read."""
    return F.regexp_replace(_col(text), ",", "").try_cast("double")


def invoice_kind(invoice_no: Column | str = "InvoiceNo") -> Column:
    """'cancellation' for a C prefix, 'adjustment' for an A prefix, else 'sale'."""
    c = _col(invoice_no)
    return (F.when(c.startswith("C"), F.lit("cancellation"))
            .when(c.startswith("A"), F.lit("adjustment"))
            .otherwise(F.lit("sale")))

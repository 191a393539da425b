"""DuckDB spellings of the column rules, used to write reference SQL.

Reference SQL states what a report returns in a second engine; the tests run
it over the same Parquet tables (registered as views under their names) and
compare with the Spark result.  These fragments mirror ``basketry.functions``.
"""

WS = "[ \\t\\n\\v\\f\\r]"


def trim_ws(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def key(c: str) -> str:
    """Customer key: trimmed text as decimal, truncated toward zero, int or null."""
    return f"TRY_CAST(trunc(TRY_CAST({trim_ws(c)} AS DECIMAL(38,9))) AS INTEGER)"


PRICE = f"TRY_CAST({trim_ws('UnitPrice')} AS DECIMAL(18,4))"
AMOUNT = f"CAST(CAST(Quantity AS DECIMAL(20,0)) * {PRICE} AS DECIMAL(38,4))"
KIND = ("CASE WHEN starts_with(InvoiceNo, 'C') THEN 'cancellation' "
        "WHEN starts_with(InvoiceNo, 'A') THEN 'adjustment' ELSE 'sale' END")
MONTH = "CAST(date_trunc('month', InvoiceDate) AS DATE)"


def money(x: str) -> str:
    """Exact decimal rounded half-even to cents, as double."""
    return f"CAST(round_even({x}, 2) AS DOUBLE)"


# purchase_lines with the derived columns every purchase report uses
PURCHASES = (
    f"SELECT *, {key('CustomerID')} AS ckey, {PRICE} AS unit_price, "
    f"{AMOUNT} AS amount, {KIND} AS kind, {MONTH} AS month FROM purchase_lines"
)

# one flag per review: exact token 'good' among white-space separated, lower-cased tokens
FLAG = (f"CASE WHEN review_str IS NULL THEN NULL "
        f"WHEN regexp_matches(lower(review_str), '(^|{WS})good({WS}|$)') THEN 1 ELSE 0 END")

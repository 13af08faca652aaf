"""Text rules shared by the jobs: white space, e-mail shape, search terms, labels.

Forms are checked the way a browser checks them: trimming and blank tests use
Unicode white space (space separators, tab, line breaks, U+2028, U+2029 and the
byte-order mark), which Spark's own ``trim`` and ``\\S`` do not cover. The
zero-width space U+200B is not white space.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of the white space above (used inside Spark expressions).
WS_CLASS = r"[\p{Zs}\t\n\x0B\f\r\u2028\u2029\uFEFF]"
NOT_WS_CLASS = r"[^\p{Zs}\t\n\x0B\f\r\u2028\u2029\uFEFF]"

# The same white space as Python characters, for trimming parameters on the driver.
PY_WS = "\t\n\x0b\x0c\r\u2028\u2029\ufeff" + "".join(
    chr(c) for c in (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))


def js_trim(col: Column) -> Column:
    """Strip Unicode white space from both ends."""
    return F.regexp_replace(col, rf"^{WS_CLASS}+|{WS_CLASS}+\z", "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(col.rlike(rf"^{WS_CLASS}*\z"), F.lit(True))


def is_email(col: Column) -> Column:
    """Trimmed value has the shape <non-blank>@<non-blank>.<non-blank> and nothing else."""
    pattern = rf"^{NOT_WS_CLASS}+@{NOT_WS_CLASS}+\.{NOT_WS_CLASS}+\z"
    return F.coalesce(js_trim(col).rlike(pattern), F.lit(False))


def trim_param(term: str | None) -> str:
    """Trim a search parameter with the same white space rules."""
    return (term or "").strip(PY_WS)


def like_term(term: str) -> str:
    """A contains-pattern for ``ilike``: '%' and '_' in the term stay wildcards.

    A backslash escapes '%', '_' or another backslash; before any other
    character it stands for that character, and a trailing one is dropped.
    """
    term = re.sub(r"\\(.?)", lambda m: m[0] if m[1] and m[1] in "%_\\" else m[1], term, flags=re.S)
    return f"%{term}%"


def contains_term(col: Column, term: str) -> Column:
    """Whether the text contains the term, ignoring case, with '%' and '_' as wildcards."""
    return col.ilike(like_term(term))


def plain_number(col: Column) -> Column:
    """Decimal as a plain number: no grouping, trailing zeros and point dropped (150, 19.5, 0)."""
    text = col.cast("string")
    stripped = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(stripped, r"\.$", "")


def price_label(col: Column) -> Column:
    """'$' and the amount with exactly two decimals, no grouping; null counts as 0."""
    return F.concat(F.lit("$"), F.coalesce(col, F.lit(0)).cast("decimal(38,2)").cast("string"))


def short_id(col: Column) -> Column:
    """First eight characters in upper case; empty for null."""
    return F.upper(F.substring(F.coalesce(col, F.lit("")), 1, 8))


def url_file_name(url: Column, default: str = "image.jpg") -> Column:
    """File name of a link: after the last '/', before the first '?'; ``default`` when empty."""
    last = F.substring_index(url, "/", -1)
    name = F.substring_index(last, "?", 1)
    return F.coalesce(F.nullif(name, F.lit("")), F.lit(default))


def header_token(headers_json: Column, key: str = "x-receipt-token") -> Column:
    """A receipt token out of a JSON object of request headers; '' when absent or unreadable."""
    headers = F.from_json(headers_json, "map<string,string>")
    return F.coalesce(F.try_element_at(headers, F.lit(key)), F.lit(""))

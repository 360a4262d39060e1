"""Text helpers: blank detection, HTML escaping, rounding and headlines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null, empty, or only characters with the Unicode White_Space property plus the
# information separators U+001C..U+001F, which Python's str.strip also removes.
BLANK_PATTERN = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]*$"


def is_blank(c: Column) -> Column:
    """True for a null address or one made only of white space."""
    return c.isNull() | c.rlike(BLANK_PATTERN)


def html_escape(c: Column) -> Column:
    """Escape & < > " ' as &amp; &lt; &gt; &quot; &#x27;; null becomes empty text."""
    out = F.coalesce(c, F.lit(""))
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def text_or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def round_half_even_1(c: Column) -> Column:
    """Round a double to one decimal by its exact binary value, as Python's round(x, 1).

    format_number rounds the exact value half-to-even, so 0.15 (stored just
    below 0.15) becomes 0.1 while 0.45 becomes 0.5; the thousands separators it
    adds are stripped before casting back.
    """
    return F.regexp_replace(F.format_number(c, 1), ",", "").cast("double")


def one_decimal_text(c: Column) -> Column:
    """A double already rounded to one decimal, written with exactly one decimal."""
    return F.regexp_replace(F.format_number(c, 1), ",", "")


def thousands(c: Column) -> Column:
    """An integer with comma thousands separators, e.g. 12,345."""
    return F.format_number(c, 0)

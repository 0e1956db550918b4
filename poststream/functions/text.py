"""Text cleaning and tokenization as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link: 'http' plus the longest run (at least one) of characters other than
# space, tab, newline, vertical tab, form feed and carriage return.  Java's \S
# without the Unicode flag is exactly that set.
LINK = r"http\S+"
# A mention: '@' plus the longest run of ASCII letters, digits and underscores.
MENTION = r"@\w+"
# Literal marks deleted after links and mentions, in this order.
HASH_MARK = "#"
REPOST_MARKER = "RT"
COLON = ":"

# An opinion token: maximal runs of a-z, optionally joined by one apostrophe.
TOKEN = r"[a-z]+('[a-z]+)?"

BLANK = r"\A[ \t\n\r\f\x0B]*\z"


def _delete(c: Column, literal: str) -> Column:
    return F.replace(c, F.lit(literal), F.lit(""))


def clean_text(c: Column) -> Column:
    """Delete links, mentions, '#', 'RT' and ':' -- in that order, everywhere.

    The steps are case-sensitive, unanchored and never trimmed, so 'START'
    becomes 'STA' and 'R:T' becomes 'RT'.  They must stay separate steps:
    merging them into one pattern changes results.
    """
    c = F.regexp_replace(c, LINK, "")
    c = F.regexp_replace(c, MENTION, "")
    c = _delete(c, HASH_MARK)
    c = _delete(c, REPOST_MARKER)
    return _delete(c, COLON)


def tokens(c: Column) -> Column:
    """Lower-case (Unicode rules) and split into opinion-word candidates."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN), 0)


def is_blank(c: Column) -> Column:
    """Empty or only ASCII white space; a no-break space is not blank."""
    return c.rlike(BLANK)


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))

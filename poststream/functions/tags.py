"""Hashtag normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SURROUNDING_SPACE = r"(?U)\A\s+|\s+\z"


def normalize_watch_tag(c: Column) -> Column:
    """Watchlist entry -> watched tag: trim, drop one leading '#', lower-case.

    Returns null for entries that end up empty.
    """
    trimmed = F.regexp_replace(c, _SURROUNDING_SPACE, "")
    bare = F.regexp_replace(trimmed, r"\A#", "")
    return F.nullif(F.lower(bare), F.lit(""))


def fold_tag(c: Column) -> Column:
    """Post hashtag -> matching form (Unicode lower case, nothing else)."""
    return F.lower(c)

"""Quality rules on repetition: how much of a text lies in repeated passages.

Rolling hashes of several n-gram lengths find the word runs that occur more
than once in a text; the characters they cover, and those of repeated lines,
are held against limits.  All of it is numpy on blocks of texts, without any
shuffle, so a task holds one block at a time whatever the corpus holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poststream.llm.arrow import add_columns
from poststream.llm.words import TextBlock, extend

# Largest share of word characters inside repeated n-grams, by n.  They are twice
# the limits of Rae et al. (2021), which leave out the first of equal n-grams.
GRAM_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
# Largest share of word characters on lines that repeat an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 20
WINDOW = 8
MAX_WINDOW_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeat_share double, line_share double"
)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.searchsorted(twice, keys).clip(max=len(twice) - 1)] == keys


def _covered(block: TextBlock, grams: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that its text holds more than once."""
    edges = np.zeros(len(block.row) + 1, np.int32)
    if len(grams):
        whole = np.flatnonzero(block.row[: len(grams)] == block.row[size - 1 :])
        found = whole[_repeated(block.by_row(block.row[whole], grams[whole]))]
        edges[found] += 1
        edges[found + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures and verdict of each text of a block."""
    block = TextBlock(texts)
    points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    chars = points[block.end] - points[block.start]
    n_words, word_chars = block.count(block.row), block.count(block.row, chars)
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[block.data])))

    start, end = block.lines()
    first_word = np.searchsorted(block.start, start)
    past_word = np.searchsorted(block.start, end)
    filled = past_word > first_word
    start, end, first_word, past_word = start[filled], end[filled], first_word[filled], past_word[filled]
    line_row = np.searchsorted(block.borders, start, "right") - 1
    _, first = np.unique(block.by_row(line_row, block.hashes(start, end)), return_index=True)
    again = np.ones(len(start), bool)
    again[first] = False
    so_far = np.concatenate(([0], np.cumsum(chars)))
    line_chars = so_far[past_word] - so_far[first_word]

    words = block.hashes(block.start, block.end)
    failed, worst, repeat_words = np.zeros(block.rows, bool), np.zeros(block.rows), np.zeros(block.rows, np.int64)
    total = np.maximum(word_chars, 1)
    grams = words
    for size in range(2, max(GRAM_LIMITS) + 1):
        grams = extend(grams, words, size) if len(words) >= size else words[:0]
        if size in GRAM_LIMITS:
            inside = _covered(block, grams, size)
            share = block.count(block.row[inside], chars[inside]) / total
            failed |= share > GRAM_LIMITS[size]
            worst = np.maximum(worst, share)
            if size == WINDOW:
                repeat_words = block.count(block.row[inside])
    line_share = block.count(line_row[again], line_chars[again]) / total
    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_WINDOW_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": symbols[block.borders[1:]] - symbols[block.borders[:-1]],
        "n_dup_lines": block.count(line_row[again]),
        "n_repeat_words": repeat_words,
        "repeat_share": worst,
        "line_share": line_share,
        "base_failed": base_failed,
        "kept": ~(base_failed | failed | (line_share > LINE_LIMIT)),
    }


def apply_quality_rules(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the repetition measures of ``text`` and the verdict ``kept`` to every row.

    Words are runs of characters other than ASCII white space.  A text fails
    with fewer than 20 words, with over 30 % of its words in repeated 8-word
    windows, or with more characters in repeated n-grams or lines than the
    limits above allow.  A null or empty text has no words and fails.  Every
    row is returned once with all its columns, equal rows alike; columns of
    ``df`` that bear the name of a measure are replaced.
    """
    return add_columns(df, text, MEASURES, measure)

"""Count unigram tokens of texts without segmenting each word anew.

Distinct words go into a trie.  The best unigram score of a prefix does not
depend on what follows, so each trie node is scored once for all words that
share it, and the node where a word ends holds its number of tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poststream.llm.arrow import add_columns
from poststream.llm.pieces import UNITS, Pieces, pieces

# Bounds of memory: beyond them the trie, or the table of words, is begun anew.
MAX_NODES, MAX_WORDS = 400_000, 1_000_000


class TokenTrie(dict):
    """Tokens of each word seen so far; looking up a new word inserts it into the trie."""

    def __init__(self, vocabulary: Pieces):
        self._pieces = vocabulary
        self._plant()

    def _plant(self) -> None:
        self._next: dict[tuple[int, str], int] = {}
        self._best = [(0, 0)]  # per node: best score of its prefix, and minus its tokens

    def __missing__(self, word: str) -> int:
        if len(self._best) > MAX_NODES:
            self._plant()
        if len(self) >= MAX_WORDS:
            self.clear()
        step, best, path = self._next, self._best, [0]
        for end, char in enumerate(word, 1):
            node = step.get((path[-1], char))
            if node is None:
                node = step[path[-1], char] = len(best)
                best.append(self._score(word, end, path))
            path.append(node)
        self[word] = count = -best[path[-1]][1]
        return count

    def _score(self, word: str, end: int, path: list[int]) -> tuple[int, int]:
        """The best way to end a segmentation at ``end``, from those of the shorter prefixes."""
        found = []
        for start, score in self._pieces.ending(word, end):
            before, tokens = self._best[path[start]]
            found.append((before + score, tokens - 1))
        if word[end - 1] not in self._pieces.scores:
            score, size = self._pieces.spelled(word[end - 1])
            before, tokens = self._best[path[-1]]
            found.append((before + score, tokens - size))
        return max(found)


_tries: dict[str, TokenTrie] = {}


def count_tokens(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the length of each text's best unigram segmentation.

    Of equally good segmentations the shortest counts.  A null or empty text has
    0 tokens.  All rows and other columns stay; a column ``n_tokens`` is replaced.
    """

    def compute(texts: pa.Array) -> dict[str, np.ndarray]:
        if model_file not in _tries:
            _tries[model_file] = TokenTrie(pieces(model_file))
        count = _tries[model_file].__getitem__
        return {"n_tokens": np.array([sum(map(count, UNITS.findall(t or ""))) for t in texts.to_pylist()], np.int64)}

    return add_columns(df, text, "n_tokens long", compute)

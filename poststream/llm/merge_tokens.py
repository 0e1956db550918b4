"""Byte-pair encoding of whole texts in linear time, and the way back.

Merging pairs by rank is slow on long words.  Its result can be had
directly: a row of tokens is what the merges leave exactly when every two
neighbours would stay apart if they stood alone.  So the encoder takes
the longest token at each place, as an Aho-Corasick automaton finds them, checks
it against the token before, and steps back where none fits.  No place is tried twice.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from poststream.llm.arrow import add_columns

# Texts of these characters alone are put in lower case and cut into words the same way here as in the library.
_PLAIN = "!-~\u00a1-\u024f"
_PLAIN_TEXT = re.compile(f"[\t-\r {_PLAIN}]*")
_CHUNKS = re.compile(r"[^ \t-\r]+")
# Memory bounds of the tables of words and token pairs already met; they only save time.
_KEPT_WORDS, _KEPT_LENGTH, _KEPT_PAIRS = 400_000, 40, 1_000_000
# Closes a word, so that tokens which end words differ from those inside.
_END = chr(256)
_NEVER = 1 << 40

# Vocabularies write a byte as the character of its number if that is a visible one, and the others as characters from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: b for b in _VISIBLE} | {256 + i: b for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class Merges:
    """Token merges of a vocabulary, prepared for encoding single words."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"] or ""
        ids = model["vocab"]
        self._rank: dict[tuple[int, int], int] = {}
        self._made = [-1] * len(ids)  # the rank of the merge that makes a token
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            token = ids[left + right]
            self._rank[ids[left], ids[right]] = rank
            if token not in self._halves:
                self._made[token], self._halves[token] = rank, (ids[left], ids[right])
        self._fits: dict[tuple[int, int], bool] = {}
        self._length = [0] * len(ids)
        self._automaton = ahocorasick.Automaton()
        spelled = {}
        for text, token in ids.items():
            ends = bool(suffix) and text.endswith(suffix) and text != suffix
            own = text[: -len(suffix)].translate(_BYTES) + _END if ends else text.translate(_BYTES)
            # A token whose own halves never meet is never made.
            if token not in self._halves or self._meet(*self._halves[token]):
                spelled[own] = token
                self._length[token] = len(own)
                self._automaton.add_word(own, token)
        self._automaton.make_automaton()
        self._closed = _END if suffix else ""
        self._shorter = [-1] * len(ids)  # the longest token that a token starts with
        for own, token in spelled.items():
            self._shorter[token] = next((spelled[own[:n]] for n in range(len(own) - 1, 0, -1) if own[:n] in spelled), -1)

    def _meet(self, left: int, right: int) -> bool:
        """Whether the merges of two words put together leave just these two tokens side by side.

        Seen backward in time, the tokens at the border come apart one by one.  A pair
        of them must not have merged before one of the two was merged away from the
        border; of equal ranks, the left merge comes first.
        """
        left_gone = right_gone = _NEVER
        while True:
            if self._made[left] > self._made[right]:
                left_gone, left = self._made[left], self._halves[left][1]
            elif self._made[right] >= 0:
                right_gone, right = self._made[right], self._halves[right][0]
            else:
                return True
            rank = self._rank.get((left, right), _NEVER)
            if rank < left_gone and rank <= right_gone:
                return False

    def _fit(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens can be neighbours in an encoded word."""
        if len(self._fits) >= _KEPT_PAIRS:
            self._fits.clear()
        self._fits[pair] = fit = pair not in self._rank and self._meet(*pair)
        return fit

    def encode(self, word: str) -> list[int]:
        """The tokens of a word, given with one character for each byte."""
        word += self._closed
        length, shorter, fits = self._length, self._shorter, self._fits
        longest = [-1] * (len(word) + 1)
        for last, token in self._automaton.iter(word):
            longest[last + 1 - length[token]] = token  # longer ones come later
        done: list[int] = []
        closed = bytearray(len(word) + 1)  # places from which the word can't be finished
        at, token = 0, longest[0]
        while at < len(word):
            while token >= 0:
                if not closed[at + length[token]]:
                    pair = (done[-1], token) if done else None
                    if not pair or (fits[pair] if pair in fits else self._fit(pair)):
                        break
                token = shorter[token]
            if token >= 0:
                done.append(token)
                at += length[token]
                token = longest[at]
            else:
                closed[at] = 1
                token = done.pop()
                at -= length[token]
        return done


class Vocabulary(dict):
    """Token ids of single words as 32-bit integers, encoded when first met."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as lines:
            spec = json.load(lines)
        library = Tokenizer.from_file(file)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._words = regex.compile(next(s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"))
        self._merges = Merges(spec["model"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._sections = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        texts = {i: t for t, i in (spec["model"]["vocab"] | self._special).items()}
        letters = [f" {texts.get(i, '')}".encode() for i in range(max(texts) + 1)]
        # The texts of all tokens in one row, each after a space, and where they begin.
        self.letters = np.frombuffer(b"".join(letters), np.uint8)
        self.starts = np.cumsum([0, *map(len, letters)])

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self._merges.encode(word.encode().decode("latin-1"))).tobytes()
        if len(word) <= _KEPT_LENGTH:
            if len(self) >= _KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _section(self, text: str) -> bytes:
        """Token ids of a text without special tokens."""
        if _PLAIN_TEXT.fullmatch(text):
            return b"".join(map(self.__getitem__, self._words.findall(text.lower())))
        found = []
        for chunk in _CHUNKS.findall(text):
            if _PLAIN_TEXT.fullmatch(chunk):
                found += map(self.__getitem__, self._words.findall(chunk.lower()))
            else:
                words = (word.translate(_BYTES).encode("latin-1").decode() for word, _ in self._split(self._normalize(chunk)))
                found += map(self.__getitem__, words)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        if not self._special or not self._sections.search(text):
            return self._section(text)
        parts = self._sections.split(text)
        return b"".join(array("i", [self._special[p]]).tobytes() if p in self._special else self._section(p) for p in parts)

    def decode(self, ids: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
        """One text for each row: those of its tokens with a space between them."""
        known = (ids >= 0) & (ids < len(self.starts) - 1)
        ids, row = ids[known], row[known]
        first = np.ones(len(row), bool)
        first[1:] = row[1:] != row[:-1]
        start = self.starts[ids] + first
        size = self.starts[ids + 1] - start
        ends = np.cumsum(size)
        letters = self.letters[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
        borders = np.concatenate(([0], ends))[np.searchsorted(row, np.arange(rows + 1))]
        return pa.Array.from_buffers(pa.large_string(), rows, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(letters)])


@lru_cache(1)
def vocabulary(file: str) -> Vocabulary:
    return Vocabulary(file)


def encode(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``ids``: the token ids of each whole text, as the tokenizer in the file gives them.

    The file describes a byte-pair vocabulary of lower-case words without white space.  Its special tokens count
    wherever a text holds their names; none are added.  A null or empty text has no ids.  All
    rows and other columns stay; a column named ``ids`` is replaced.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        known = vocabulary(tokenizer_file)
        found = [known.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))}

    return add_columns(df, text, "ids array<int>", compute)


def decode(df: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the text of each list of token ids, as the tokenizer in the file gives it.

    That is the tokens with a space between them; null or no ids are an empty text, and ids that the
    vocabulary lacks are passed over.  All rows and other columns stay; a column named ``decoded`` is replaced.
    """

    def compute(lists: pa.Array) -> dict[str, pa.Array]:
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(lists)), counts)
        return {"decoded": vocabulary(tokenizer_file).decode(flat, row, len(lists)).cast(pa.string())}

    return add_columns(df, ids, "decoded string", compute)

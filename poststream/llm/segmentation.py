"""The n best SentencePiece segmentations of whole texts, and their way back.

A forward Viterbi pass over a word's lattice of pieces gives the best score of
every prefix.  Searching backward from the end with these scores as the
estimate of what remains, A* meets complete segmentations strictly from best to
worst.  Words are independent, so the n best of a text combine those of its
words, and only words whose second choice can matter are searched.
"""

from __future__ import annotations

import heapq
import math
from array import array
from bisect import insort
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from poststream.llm.arrow import add_columns
from poststream.llm.pieces import Pieces, pieces

# Words kept with their best segmentation or with several, and the longest of them; all bound memory only.
MAX_WORDS, MAX_SEARCHED, MAX_LENGTH = 400_000, 8_000, 40

Option = tuple[int, bytes]  # score, and ids as 32-bit integers


class Lattice:
    """The pieces in a word, with the best and second best score of every prefix and the start of the last piece in the best."""

    def __init__(self, vocabulary: Pieces, word: str):
        self.vocabulary, self.word = vocabulary, word
        never = [-math.inf] * len(word)
        self.best, self.second, self.back = best, second, back = [0, *never], [0, *never], [0] * (len(word) + 1)
        for last, (size, score) in vocabulary.lattice(word):
            end = last + 1
            score += best[end - size]
            if score > best[end]:
                second[end], best[end], back[end] = best[end], score, end - size
            elif score > second[end]:
                second[end] = score

    def first(self) -> tuple[int, bytes, float]:
        """Score and ids of the best segmentation, and what the second best loses against it."""
        best, second, back, end = self.best, self.second, self.back, len(self.word)
        word, known, spelled = self.word, self.vocabulary.ids, self.vocabulary.bytes
        ids, loss = [], math.inf
        while end:
            lost = best[end] - second[end]
            if lost < loss:
                loss = lost
            start = back[end]
            piece = word[start:end]
            if piece in known:
                ids.append(known[piece])
            else:
                ids += [spelled[b] for b in reversed(piece.encode())]
            end = start
        ids.reverse()
        return best[-1], array("i", ids).tobytes(), loss

    def n_best(self, count: int) -> list[Option]:
        """Up to ``count`` segmentations, best first."""
        best, back = self.best, self.back
        others: list[list[tuple[float, int]]] = [[] for _ in best]
        for last, (size, score) in self.vocabulary.lattice(self.word):
            end, start = last + 1, last + 1 - size
            if start != back[end]:
                others[end].append((best[end] - best[start] - score, start))
        # Open ends of the search: what they lose against the best, the place reached, and the cuts behind it as a linked
        # list.  Each stands for a different segmentation, so only as many as are still wanted need be kept.
        found: list[Option] = []
        queue = [(0, len(self.word), None)]
        while queue:
            lost, end, behind = queue.pop(0)
            wanted = count - len(found) - 1
            while end:
                behind = (end, behind)
                for loss, start in others[end] if wanted else ():
                    if len(queue) < wanted or lost + loss < queue[-1][0]:
                        insort(queue, (lost + loss, start, behind), key=itemgetter(0))
                        del queue[wanted:]
                end = back[end]  # loses nothing, so no other open end comes before it
            cuts = [0]
            while behind:
                end, behind = behind
                cuts.append(end)
            found.append((best[-1] - lost, self.ids(cuts)))
            del queue[wanted:]
        return found

    def ids(self, cuts: list[int]) -> bytes:
        known, ids = self.vocabulary.ids, []
        for start, end in pairwise(cuts):
            piece = self.word[start:end]
            if piece in known:
                ids.append(known[piece])
            else:
                ids += map(self.vocabulary.bytes.__getitem__, piece.encode())
        return array("i", ids).tobytes()


class Segmenter(dict):
    """The best segmentation of words and what the second best loses, found when a word is first met."""

    def __init__(self, vocabulary: Pieces, count: int):
        self._pieces, self._count = vocabulary, count
        self._options: dict[str, list[Option]] = {}

    def __missing__(self, word: str) -> tuple[int, bytes, float]:
        found = Lattice(self._pieces, word).first()
        if len(word) <= MAX_LENGTH:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = found
        return found

    def options(self, word: str) -> list[Option]:
        """The n best segmentations of a word; the words with a close second choice are few and come again and again."""
        found = self._options.get(word)
        if found is None:
            found = Lattice(self._pieces, word).n_best(self._count)
            if len(word) <= MAX_LENGTH:
                if len(self._options) >= MAX_SEARCHED:
                    self._options.clear()
                self._options[word] = found
        return found

    def of(self, text: str) -> list[Option]:
        """The n best segmentations of a text.

        One that is among them departs from the best only in the words where a
        second choice costs least, at most n - 1 of them.  So only these words
        are searched for more than their best.
        """
        if not text:
            return [(0, b"")]
        words = self._pieces.units.findall(text)
        scores, ids, losses = zip(*map(self.__getitem__, words), strict=True)
        places = heapq.nsmallest(self._count - 1, range(len(words)), key=losses.__getitem__)
        options = [self.options(words[place]) for place in places]
        choices: list[tuple[int, tuple[int, ...]]] = [(0, ())]
        for own in options:
            # The i-th choice with the k-th option comes after the i * k made of earlier ones, itself included.
            longer = [
                (loss + own[0][0] - own[k][0], (*chosen, k))
                for i, (loss, chosen) in enumerate(choices, 1)
                for k in range(min(len(own), self._count // i))
            ]
            choices = sorted(longer)[: self._count]
        # What lies between the searched words is the same in every segmentation.
        order = sorted(range(len(places)), key=places.__getitem__)
        borders = [-1, *(places[at] for at in order), len(words)]
        between = [b"".join(ids[start + 1 : end]) for start, end in pairwise(borders)]
        first, out = sum(scores), []
        for loss, chosen in choices:
            changed = [part for at, before in zip(order, between[:-1], strict=True) for part in (before, options[at][chosen[at]][1])]
            out.append((first - loss, b"".join([*changed, between[-1]])))
        return out


_segmenters: dict[tuple[str, int], Segmenter] = {}


def _segmenter(model_file: str, count: int) -> Segmenter:
    if (model_file, count) not in _segmenters:
        _segmenters[model_file, count] = Segmenter(pieces(model_file), count)
    return _segmenters[model_file, count]


def encode(df: DataFrame, model_file: str, count: int = 2, text: str = "text") -> DataFrame:
    """Add ``encodings``: up to ``count`` segmentations of each text as (score, ids), best first.

    A null or empty text has one empty segmentation of score 0.  All rows and other
    columns stay; a column named ``encodings`` is replaced.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        found = [_segmenter(model_file, count).of(t or "") for t in texts.to_pylist()]
        flat = [option for options in found for option in options]
        inner = np.cumsum([0, *(len(ids) // 4 for _, ids in flat)]).astype(np.int32)
        outer = np.cumsum([0, *map(len, found)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(inner), pa.array(np.frombuffer(b"".join(i for _, i in flat), np.int32)))
        options = pa.StructArray.from_arrays([pa.array([s for s, _ in flat], pa.int64()), ids], ["score", "ids"])
        return {"encodings": pa.ListArray.from_arrays(pa.array(outer), options)}

    return add_columns(df, text, "encodings array<struct<score: long, ids: array<int>>>", compute)


def decode(df: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the text that each list of piece ids stands for; a null list is an empty text, a null id nothing.

    All rows and other columns stay; a column named ``decoded`` is replaced.
    """

    def compute(lists: pa.Array) -> dict[str, pa.Array]:
        offsets = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()]).astype(np.int32)
        spelled = pc.fill_null(pieces(model_file).table.take(lists.flatten()), b"")
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), spelled), b"")
        try:
            return {"decoded": joined.cast(pa.string())}
        except pa.ArrowInvalid:  # some ids spell broken UTF-8
            return {"decoded": pa.array([own.decode(errors="replace") for own in joined.to_pylist()], pa.string())}

    return add_columns(df, ids, "decoded string", compute)

"""The pieces of a SentencePiece vocabulary with unigram scores.

The vocabulary file ranks its pieces; Zipf's law turns a rank into a
probability.  Scores are whole thousandths of its logarithm, so sums are exact.
A character without a piece of its own is spelled in UTF-8 bytes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece

SPACE = "▁"  # how the vocabulary writes a space
# A text's units: no piece has a line break, or a space after another character.  Spaces in a row share pieces, and
# the last may belong to the word after them.
UNITS = re.compile(r" *[^ \n]+| +|\n")


class Pieces:
    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
        self.ids, self.scores, self.text = {}, {}, {}
        for rank, i in enumerate(sorted(plain, key=model.get_score, reverse=True), 1):
            piece = model.id_to_piece(i).replace(SPACE, " ")
            self.ids[piece], self.text[i] = i, piece.encode()
            self.scores[piece] = -round(1000 * (math.log(rank) + total))
        self.text |= {i: bytes([b]) for b, i in self.bytes.items()}
        # Control pieces have no text; an unknown one shows as SentencePiece writes it.
        self.text |= {i: " ⁇ ".encode() if model.is_unknown(i) else b"" for i in ids if i not in self.text}
        self.table = pa.array([self.text[i] for i in ids], pa.binary())
        # Every end of a piece; the score is None where it isn't a piece itself.
        self.ends = {p[i:]: self.scores.get(p[i:]) for p in self.ids for i in range(len(p))}
        self.byte_score = min(self.scores.values()) - 1000
        self._single = {p for p in self.scores if len(p) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        # Finer units than UNITS, by this vocabulary: runs of characters that its pieces combine, or any other one.
        runs = "".join(f"[{re.escape(''.join(sorted(group)))}]+|" for group in self._combined())
        self.units = re.compile(f" *(?:{runs}[^ ])| +")

    def _combined(self) -> list[set[str]]:
        """Groups of characters such that no piece joins characters of different groups, large groups first."""
        groups: list[set[str]] = []
        for piece in self.ids:
            own = set(piece) - {" "}
            if len(piece.strip(" ")) > 1 and not any(own <= g for g in groups):
                groups = [g for g in groups if g.isdisjoint(own)] + [own.union(*(g for g in groups if g & own))]
        return sorted(groups, key=len, reverse=True)

    def lattice(self, word: str) -> Iterable[tuple[int, tuple[int, int]]]:
        """(last character, (size, score)) of all pieces in ``word``, and of characters spelled in bytes, in order of their ends."""
        arcs = self._automaton.iter(word)
        if self._single.issuperset(word):
            return arcs
        spelled = [(i, (1, self.spelled(c)[0])) for i, c in enumerate(word) if c not in self._single]
        return sorted([*arcs, *spelled], key=lambda arc: (arc[0], -arc[1][0]))

    def ending(self, word: str, end: int) -> list[tuple[int, int]]:
        """(start, score) of the pieces that end at ``end``, from short to long."""
        ends, found = self.ends, []
        for start in range(end - 1, -1, -1):
            score = ends.get(word[start:end], 0)
            if score == 0:  # no piece ends like this, nor will a longer one
                break
            if score is not None:
                found.append((start, score))
        return found

    def spelled(self, char: str) -> tuple[int, int]:
        """Score and number of pieces of a character that no piece matches."""
        size = len(char.encode())
        return size * self.byte_score, size

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode(errors="replace")


@lru_cache(1)
def pieces(model_file: str) -> Pieces:
    return Pieces(model_file)

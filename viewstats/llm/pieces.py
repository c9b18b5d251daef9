"""Encode texts into the pieces of a SentencePiece vocabulary, and back.

The vocabulary is compiled into a weighted transducer: a normaliser that
writes spaces as visible marks, an arc for every piece that reads the piece's
letters and writes its number, and arcs that spell unknown characters as
bytes.  Composed with a text, its paths are all ways to cut the text into
pieces, and the path of least total weight (the tropical semiring's sum) is
the encoding.

In a unigram vocabulary an arc weighs the negated score of its piece.  In a
byte-pair vocabulary the transducer remembers the last piece, and an arc has
weight 0 if merging would have left its piece and the last one apart, else it
is infinite.  Exactly one path then has a finite weight: the one that merging
the text pair by pair arrives at.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from .common import in_pieces

SPACE = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6


class Recent(dict):
    """What a function gave for its latest arguments: at least ``room`` of them, less than twice as many."""

    def __init__(self, function: Callable, room: int):
        super().__init__()
        self.function, self.room, self.older = function, room, {}

    def __missing__(self, argument):
        value = self.older.get(argument)
        if value is None:
            value = self.function(argument)
        if len(self) >= self.room:
            self.older = dict(self)
            self.clear()
        self[argument] = value
        return value


class PieceTransducer:
    """The compiled vocabulary of one SentencePiece model."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only vocabularies that keep the text's characters and spaces are supported")
        self.leading_space = rules.add_dummy_prefix
        self.merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.weights = {p.piece: -p.score for p in spec.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.spelled_bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == UNKNOWN)
        self.longest = max(map(len, self.ids), default=1)
        # States of the transducer: letter to next state; "" holds the piece that ends there.
        self.start: dict = {}
        for piece in self.ids:
            state = self.start
            for letter in piece:
                state = state.setdefault(letter, {})
            state[""] = piece
        # The next shorter piece with which a piece begins, at least its first letter.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.ids), p[0]) for p in self.ids if len(p) > 1}
        # The text may be cut where no piece reaches across: before a run of
        # marks, and between letters and other signs if no piece mixes them.
        mixed = any(re.search(r"[^\W\d_][^\w▁]|[^\w▁][^\W\d_]", p) for p in self.ids)
        self.parts = re.compile(r"▁*[^▁]+|▁+" if mixed else r"▁*(?:[\w]+|[^\w▁]+)|▁+")
        self.edges = Recent(self.merged_edges, 1 << 12)
        self.apart = Recent(self.stay_apart, 1 << 15)
        self.cut = Recent(self.shortest_path, 1 << 17)

    def normalise(self, text: str) -> str:
        text = text.replace(" ", SPACE)
        return SPACE + text if text and self.leading_space else text

    def merged_edges(self, piece: str) -> tuple[list, list]:
        """The first and the last parts of ``piece`` while its best neighbours are merged until none can be.

        Each part comes with the greatest weight merged before it grows, which
        is infinite for the whole piece.  Both lists are empty if merging ends
        with more than one part.
        """
        weight = self.weights.get
        parts = list(piece)
        joined = [weight(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        first, last, most_first, most_last = [], [], -np.inf, -np.inf
        while joined and (least := min(joined)) < np.inf:
            i = joined.index(least)
            most_first, most_last = max(most_first, least), max(most_last, least)
            if i == 0:
                first.append((parts[0], most_first))
                most_first = -np.inf
            if i == len(joined) - 1:
                last.append((parts[-1], most_last))
                most_last = -np.inf
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = weight(parts[i - 1] + parts[i], np.inf)
            if i < len(joined):
                joined[i] = weight(parts[i] + parts[i + 1], np.inf)
        return ([*first, (piece, np.inf)], [*last, (piece, np.inf)]) if len(parts) == 1 else ([], [])

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the text of two pieces ends with just these two.

        It does if at no time the parts on both sides of the border are the
        best to merge; of equal ones the leftmost are merged first.
        """
        left, right = self.edges[pair[0]][1], self.edges[pair[1]][0]
        if not left or not right:
            return False
        i = j = 0
        while True:
            (a, before), (b, after) = left[i], right[j]
            across = self.weights.get(a + b, np.inf)
            if across < before and across <= after:
                return False
            if before == after == np.inf:
                return True
            if before <= after:
                i += 1
            else:
                j += 1

    def longest_arc(self, text: str, start: int) -> str:
        """The longest piece that the text offers from ``start`` on; an unknown character stands alone."""
        state, found = self.start, text[start]
        for letter in text[start:start + self.longest]:
            state = state.get(letter)
            if state is None:
                break
            if "" in state:
                found = state[""]
        return found

    def shortest_path(self, text: str) -> bytes:
        """Piece numbers of the path of least weight through ``text``, of four bytes each."""
        path = self.finite_path(text) if self.merges else self.lightest_path(text)
        numbers = array("i")
        for piece in path:
            if piece in self.ids:
                numbers.append(self.ids[piece])
            else:
                numbers.extend(self.as_bytes(piece))
        return numbers.tobytes()

    def finite_path(self, text: str) -> list[str]:
        """The one path on which no merge would join two neighbours; dead ends are left once and for all."""
        apart, shorter = self.apart, self.shorter
        path: list[str] = []
        at, last, dead = 0, None, set()
        piece = self.longest_arc(text, 0)
        while True:
            if (last is None or apart[last, piece]) and not (dead and (at, piece) in dead):
                path.append(piece)
                at += len(piece)
                if at == len(text):
                    return path
                last, piece = piece, self.longest_arc(text, at)
                continue
            piece = shorter.get(piece)
            while piece is None:
                piece = path.pop()
                at -= len(piece)
                dead.add((at, piece))
                last, piece = path[-1] if path else None, shorter.get(piece)

    def lightest_path(self, text: str) -> list[str]:
        """The path of least summed weight; unknown characters weigh more than any piece."""
        unknown = max(self.weights.values(), default=0.0) + 10
        best: list[tuple[float, int]] = [(0.0, 0)] + [(np.inf, 0)] * len(text)
        for start in range(len(text)):
            piece = self.longest_arc(text, start)
            while piece:
                end = start + len(piece)
                best[end] = min(best[end], (best[start][0] + self.weights.get(piece, unknown), start))
                piece = self.shorter.get(piece)
        path, end = [], len(text)
        while end:
            path.append(text[best[end][1]:end])
            end = best[end][1]
        return path[::-1]

    def as_bytes(self, character: str) -> list[int]:
        if not self.bytes:
            return [self.unknown]
        return [self.bytes[b] for b in character.encode("utf-8", "replace")]

    def numbers(self, text: str | None) -> np.ndarray:
        """The text's piece numbers."""
        parts = self.parts.findall(self.normalise(text or ""))
        return np.frombuffer(b"".join(map(self.cut.__getitem__, parts)), np.int32)

    def encode(self, text: str | None) -> list[int]:
        return self.numbers(text).tolist()

    def decode(self, ids) -> str:
        """The text of the pieces; bytes that form no character become U+FFFD."""
        spelled = self.spelled_bytes
        text = b"".join([spelled[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.leading_space and text.startswith(" ") else text


@lru_cache(2)
def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model, kept with its caches while a Python worker lives."""
    return PieceTransducer(model)


def read_model(path: str) -> bytes:
    """The bytes of a SentencePiece model file on the driver."""
    with open(path, "rb") as file:
        return file.read()


def encode_text(spark: SparkSession, model: bytes, text: Column) -> Column:
    """struct(pieces array<int>, restored boolean) for every whole text; a null text counts as empty.

    ``restored`` says whether decoding the pieces gives the text again, which
    fails only if the text itself holds the mark that stands for a space.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("pieces array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        transducer = compiled(shared.value)
        for texts in batches:
            for some in in_pieces(texts):
                ids = [transducer.numbers(t) for t in some]
                restored = [transducer.decode(i.tolist()) == (t or "") for i, t in zip(ids, some)]
                yield pd.DataFrame({"pieces": pd.Series(ids, dtype=object), "restored": restored})

    return encode(text)


def decode_pieces(spark: SparkSession, model: bytes, pieces: Column) -> Column:
    """The text that piece numbers stand for; '' for null or none."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = compiled(shared.value)
        for rows in batches:
            yield pd.Series([transducer.decode(ids if ids is not None else []) for ids in rows], dtype=object)

    return decode(pieces)

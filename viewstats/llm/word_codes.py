"""Encode texts with a byte-pair vocabulary of whole words, and back.

The most frequent words are compiled, with the numbers they encode to, into a
minimal acyclic transducer: words share the states of their beginnings and of
their endings, and the numbers stand on the arcs.  The transducer is one flat
file that all Python workers of a machine map into memory.  Words it does not
hold are merged pair by pair, so the result never depends on which words are in it.
"""

from __future__ import annotations

import json
import re
import unicodedata
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..folders import write_small_file
from ..session import new_run_dir
from .common import in_pieces

FREQUENT_WORDS = 1 << 16
LONGEST_FREQUENT_WORD = 40
# Other words whose numbers a Python worker remembers.
MERGED_WORDS = 1 << 18


def byte_letters() -> list[str]:
    """The visible letter that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class WordVocabulary:
    """Words, merges and special tokens of one tokenizer file."""

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        model = spec["model"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or model["type"] != "BPE" or model["unk_token"]:
            raise ValueError("only lower-case byte-level vocabularies with word ends are supported")
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        # The same split for texts in ASCII, where the letters can be listed.
        self.plain_words = re.compile(pattern.replace(r"[\p{L}]", "[a-z]").replace(r"[\p{N}]", "[0-9]").replace(r"\p{L}\p{N}", "a-z0-9"), re.A)
        self.letters = byte_letters()
        self.merged = lru_cache(MERGED_WORDS)(self.merge)

    def split(self, text: str) -> list[str]:
        """The words of a text in lower case; special tokens stand as they are."""
        if self.at_special and self.at_special.search(text):
            parts = self.at_special.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.split(part))]
        if text.isascii():
            return self.plain_words.findall(text.lower())
        # Each letter is lowered by itself, a sigma at a word's end too.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def merge(self, word: str) -> list[int]:
        """The numbers of one word: its bytes, with the earliest merge of the vocabulary done first."""
        if word in self.special:
            return [self.special[word]]
        parts = [self.letters[b] for b in word.encode("utf-8", "replace")]
        parts[-1] += self.end
        never = len(self.ranks)
        ranks = [self.ranks.get(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in (at - 1, at):
                if 0 <= i < len(ranks):
                    ranks[i] = self.ranks.get((parts[i], parts[i + 1]), never)
        return [self.ids[p] for p in parts if p in self.ids]

    def tokens(self) -> list[str]:
        """The text of each number."""
        by_id = {i: t for t, i in chain(self.ids.items(), self.special.items())}
        return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def shared_start(a: tuple, b: tuple) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def compile_words(codes: dict[str, Iterable[int]]) -> bytes:
    """The minimal acyclic transducer from words to their numbers, as one flat file.

    Words are added in byte order.  Numbers move towards the start as far as
    the words so far allow.  A state is final once no later word can pass it,
    and equal states become one.

    The file holds six parts of 32-bit numbers, each after its length: the
    start state; the letter of each arc with its state, ascending; target and
    output of each arc; the end output of each state (0: no word ends there);
    and the outputs' numbers, each list after its length.
    """
    arcs, targets, outputs, ends, numbers = array("i"), array("i"), array("i"), array("i"), array("i", [0])
    places: dict[tuple, int] = {}
    known: dict[tuple, int] = {}

    def output(codes: tuple) -> int:
        if codes not in places:
            places[codes] = len(numbers)
            numbers.extend((len(codes), *codes))
        return places[codes]

    def finished(state: dict) -> int:
        leaving = tuple((letter, *arc) for letter, arc in sorted(state["arcs"].items()))
        key = (state["end"], leaving)
        if key not in known:
            known[key] = len(ends)
            for letter, target, codes in leaving:
                arcs.append(len(ends) << 8 | letter)
                targets.append(target)
                outputs.append(output(codes))
            ends.append(0 if state["end"] is None else output(state["end"]))
        return known[key]

    path, before = [{"arcs": {}, "end": None}], b""
    for word, code in sorted((w.encode(), tuple(c)) for w, c in codes.items()):
        same = shared_start(before, word)
        for i in range(len(before), same, -1):
            path[i - 1]["arcs"][before[i - 1]][0] = finished(path.pop())
        for i in range(same):
            arc, below = path[i]["arcs"][word[i]], path[i + 1]
            common = shared_start(arc[1], code)
            if moved := arc[1][common:]:
                below["arcs"] = {letter: [to, moved + rest] for letter, (to, rest) in below["arcs"].items()}
                below["end"] = None if below["end"] is None else moved + below["end"]
                arc[1] = code[:common]
            code = code[common:]
        for i in range(same, len(word)):
            path[i]["arcs"][word[i]] = [-1, code]
            code = ()
            path.append({"arcs": {}, "end": None})
        path[-1]["end"] = code
        before = word
    for i in range(len(before), 0, -1):
        path[i - 1]["arcs"][before[i - 1]][0] = finished(path.pop())
    parts = [array("i", [finished(path[0])]), arcs, targets, outputs, ends, numbers]
    return b"".join(array("i", [len(p)]).tobytes() + p.tobytes() for p in parts)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all given spans, one span after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class WordTransducer:
    """A compiled file, mapped into memory."""

    def __init__(self, path: str):
        values, at, parts = np.memmap(path, np.int32, "r"), 0, []
        while at < len(values):
            parts.append(values[at + 1:at + 1 + values[at]])
            at += 1 + values[at]
        self.start, self.arcs, self.targets, self.outputs, self.ends, self.numbers = parts

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many numbers each word has, and the numbers of all words in a row; -1 for words that the transducer does not hold.

        All words take each step together."""
        spelled = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, spelled), np.int64, len(words))
        letters, starts = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(sizes) - sizes
        state = np.repeat(self.start, len(words))
        written = [np.zeros(len(words), np.int32)]
        on_way = np.flatnonzero(sizes > 0)
        held = np.zeros(len(words), bool)
        for i in range(int(sizes.max(initial=0))):
            wanted = state[on_way] << 8 | letters[starts[on_way] + i]
            at = np.minimum(np.searchsorted(self.arcs, wanted), max(0, len(self.arcs) - 1))
            hit = self.arcs[at] == wanted if len(self.arcs) else np.zeros(len(wanted), bool)
            on_way, at = on_way[hit], at[hit]
            if not len(on_way):
                break
            state[on_way] = self.targets[at]
            written.append(np.zeros(len(words), np.int32))
            written[-1][on_way] = self.outputs[at]
            done = sizes[on_way] == i + 1
            held[on_way[done]] = self.ends[state[on_way[done]]] > 0
            on_way = on_way[~done]
        written.append(np.where(held, self.ends[state], 0))
        lists = np.stack(written, axis=1)
        lists[~held] = 0
        counts = np.where(held, self.numbers[lists].sum(axis=1), -1)
        lists = lists[lists > 0]
        return counts, self.numbers[spans(lists + 1, self.numbers[lists])]


@lru_cache(2)
def vocabulary(spec: bytes) -> WordVocabulary:
    """The vocabulary of a tokenizer file, kept while a Python worker lives."""
    return WordVocabulary(spec)


@lru_cache(2)
def transducer(name: str) -> WordTransducer:
    return WordTransducer(SparkFiles.get(name))


def frequent_words(texts: DataFrame, size: int = FREQUENT_WORDS) -> list[str]:
    """The ``size`` most frequent words of column ``text``, counted over all rows.

    Words are cut at spaces and counted first; punctuation goes from the
    distinct words only."""
    raw = texts.select(F.explode(F.split("text", " ")).alias("raw")).where(F.length("raw") <= LONGEST_FREQUENT_WORD)
    word = F.regexp_extract(F.lower("raw"), r"\p{L}+", 0).alias("word")
    counts = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("n")).groupBy(word).agg(F.sum("n").alias("n")).where("word != ''")
    return [r.word for r in counts.orderBy(F.col("n").desc(), "word").limit(size).collect()]


def share_words(spark: SparkSession, spec: bytes, words: Iterable[str]) -> str:
    """Compile ``words`` and hand the file to all executors, present and future; returns its name."""
    known = vocabulary(spec)
    whole = {w for word in words for w in known.split(word)}
    name = f"words-{uuid.uuid4().hex[:12]}"
    path = f"{new_run_dir(spark, 'word-codes')}/{name}"
    write_small_file(spark, path, compile_words({w: known.merge(w) for w in whole}))
    spark.sparkContext.addFile(path)
    return name


def encode_words(spark: SparkSession, spec: bytes, words: str, text: Column) -> Column:
    """The numbers of every whole text as array<int>; none for a null or empty text.

    ``spec`` is the tokenizer file's content and ``words`` a name from ``share_words``.
    Each distinct word of a batch is looked up once."""
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, frequent = vocabulary(shared.value), transducer(words)
        for batch in batches:
            for texts in in_pieces(batch.to_pylist()):
                split = [known.split(t) if t else [] for t in texts]
                place = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
                words_here = list(place)
                sizes, values = frequent.codes(words_here)
                unseen = np.flatnonzero(sizes < 0)
                merged = [known.merged(words_here[i]) for i in unseen]
                sizes[unseen] = 0
                starts = np.cumsum(sizes) - sizes
                sizes[unseen] = [len(m) for m in merged]
                starts[unseen] = len(values) + np.cumsum(sizes[unseen]) - sizes[unseen]
                values = np.concatenate([values, np.fromiter(chain.from_iterable(merged), np.int32)])
                at = np.fromiter(map(place.__getitem__, chain.from_iterable(split)), np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes[at])])[np.cumsum([0, *map(len, split)])]
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[spans(starts[at], sizes[at])], pa.int32()))

    return encode(text)


def decode_words(spec: bytes, ids: Column) -> Column:
    """The tokens of the numbers with a space between them; '' for none.  Null stays null."""
    tokens = F.split(F.lit(" ".join(vocabulary(spec).tokens())), " ")
    return F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), " ")

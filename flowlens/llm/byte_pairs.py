"""Byte-pair encoding of whole texts, sharing work between words with a common prefix.

A text's encoding is fixed by one token per prefix: the last token of that prefix's own
encoding. The distinct words of a batch, sorted, are the paths of a trie in depth-first
order, so each word keeps the states of the prefix it shares with the word before it and
only adds states for the rest. An automaton over the vocabulary lists the tokens that end at
a byte, longest first. Reading the states backwards from a word's end gives its tokens.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before merging: contractions, letters, digits and other signs with an optional space, white space.
#: The most frequent kinds come first where the order doesn't matter.
WORD_PATTERN = r" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SLICE_CHARS = 1 << 20
KEPT_WORDS = 250_000
KEPT_PAIRS = 250_000
PREFIX_BYTES = 32


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """Finds the vocabulary's tokens that end at each byte, by a trie with links to the longest suffix that is in it too."""

    def __init__(self, tokens: dict[bytes, int]):
        self.step: dict[int, int] = {}
        self.suffix, self.ends = [0], [()]
        origins = [(0, 0, 0)]
        for token, i in tokens.items():
            state = 0
            for depth, byte in enumerate(token):
                key = state << 8 | byte
                if key not in self.step:
                    self.step[key] = len(origins)
                    origins.append((depth, state, byte))
                    self.suffix.append(0)
                    self.ends.append(())
                state = self.step[key]
            self.ends[state] = ((i, len(token)),)
        for state in sorted(range(1, len(origins)), key=origins.__getitem__):
            depth, parent, byte = origins[state]
            self.suffix[state] = self.after(self.suffix[parent], byte) if depth else 0
            self.ends[state] += self.ends[self.suffix[state]]

    def after(self, state: int, byte: int) -> int:
        """The state of the longest known suffix once another byte follows."""
        step = self.step
        while (found := step.get(state << 8 | byte)) is None and state:
            state = self.suffix[state]
        return found or 0


class BytePairs:
    """A vocabulary with its merges, and the encodings of recently seen words."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.tokens, self.special = tokens, special
        self.automaton = TokenAutomaton(tokens)
        self.bytes_of = {i: token for token, i in tokens.items()} | {i: text.encode() for text, i in special.items()}
        self.lengths = {i: len(token) for token, i in tokens.items()}
        self.ranks = {(tokens[a], tokens[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {tokens[a + b]: (tokens[a], tokens[b], rank) for rank, (a, b) in enumerate(merges)}
        self.adjacent: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.word = regex.compile(WORD_PATTERN)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together gives just these two tokens again.

        Merges run in order of rank, so two neighbours on the inner edges join only if their
        merge comes before either is taken up by its own side.
        """
        ranks, parts = self.ranks, self.parts
        a, until_a = left, math.inf
        while True:
            b, until_b = right, math.inf
            while True:
                rank = ranks.get((a, b))
                if rank is not None and rank < until_a and rank <= until_b:
                    self.adjacent[left, right] = False
                    return False
                if b not in parts:
                    break
                b, _, until_b = parts[b]
            if a not in parts:
                self.adjacent[left, right] = True
                return True
            _, a, until_a = parts[a]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each distinct word with its tokens as 32-bit integers."""
        pairs = sorted((word.encode("utf-8", "replace"), word) for word in words)
        starts = np.array([data[:PREFIX_BYTES] for data, _ in pairs], f"S{PREFIX_BYTES}").view(np.uint8).reshape(-1, PREFIX_BYTES)
        differ = starts[1:] != starts[:-1]
        alike = np.where(differ.any(axis=1), differ.argmax(axis=1), PREFIX_BYTES).tolist()
        states, places, adjacent = [-1], [0], self.adjacent
        step, suffix, ends, lengths = self.automaton.step, self.automaton.suffix, self.automaton.ends, self.lengths
        for (data, word), shared in zip(pairs, [0, *alike], strict=bool(pairs)):
            shared = min(shared, len(data), len(states) - 1)
            del states[shared + 1:], places[shared + 1:]
            place = places[shared]
            for end in range(shared + 1, len(data) + 1):
                byte = data[end - 1]
                while (found := step.get(place << 8 | byte)) is None and place:
                    place = suffix[place]
                place = found or 0
                places.append(place)
                for token, length in ends[place]:
                    if length == end:
                        break
                    pair = states[end - length], token
                    if adjacent[pair] if pair in adjacent else self._stay_apart(*pair):
                        break
                states.append(token)
            tokens, end = [], len(data)
            while end:
                tokens.append(states[end])
                end -= lengths[states[end]]
            tokens.reverse()
            yield word, array("i", tokens).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text. Strings of special tokens become those tokens."""
        pieces = []
        for text in texts:
            own: list[str] = []
            for part in self.splitter.split(text) if self.splitter else [text]:
                own += [part] if part in self.special else self.word.findall(part)
            pieces.append(own)
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        if len(self.adjacent) > KEPT_PAIRS:
            self.adjacent.clear()
        new = set(chain.from_iterable(pieces)).difference(self.known)
        self.known.update((text, array("i", [i]).tobytes()) for text, i in self.special.items())
        self.known.update(self.encode_words(new.difference(self.special)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in pieces]


def decode(token_bytes: list[bytes], ids: np.ndarray) -> str:
    """The text of token ids; unknown ids give nothing, broken characters the replacement character."""
    known = ids[(ids >= 0) & (ids < len(token_bytes))]
    return b"".join(map(token_bytes.__getitem__, known.tolist())).decode("utf-8", "replace")


def load_byte_pairs(path: str) -> BytePairs:
    """Read a byte-level BPE vocabulary from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = byte_letters()

    def as_bytes(token: str) -> bytes:
        return bytes(letters[c] for c in token)

    special = {x["content"]: x["id"] for x in stored["added_tokens"]}
    tokens = {as_bytes(token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return BytePairs(tokens, [(as_bytes(a), as_bytes(b)) for a, b in stored["model"]["merges"]], special)


def _in_slices(texts: pa.Array) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _token_bytes(vocabulary: BytePairs) -> list[bytes]:
    return [vocabulary.bytes_of.get(i, b"") for i in range(max(vocabulary.bytes_of, default=-1) + 1)]


def encode_texts(documents: DataFrame, vocabulary: BytePairs, column: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add ``column``, the token ids of ``text`` (array of int); null and empty texts get an empty array.

    With ``decoded``, also add a column of that name: the text that the ids stand for, as
    ``decode_ids`` gives it. Both are then made in one worker, a slice of texts at a time, so
    the ids are not sent to a second worker and memory doesn't follow the length of the texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, _token_bytes(vocabulary) if decoded else []))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, token_bytes = shared.value
        for texts in batches:
            for part in _in_slices(texts):
                ids = encoder.encode(part)
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
                yield pa.StructArray.from_arrays([lists, pa.array([decode(token_bytes, own) for own in ids], pa.string())], ["ids", "text"]) if decoded else lists

    encoded = documents.withColumn(column, F.arrow_udf(encode, "struct<ids: array<int>, text: string>" if decoded else "array<int>").asNondeterministic()("text"))
    return encoded.withColumns({column: F.col(column)["ids"], decoded: F.col(column)["text"]}) if decoded else encoded


def decode_ids(documents: DataFrame, vocabulary: BytePairs, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """Add ``column``, the text that the token ids in column ``ids`` stand for; null ids give null."""
    shared = documents.sparkSession.sparkContext.broadcast(_token_bytes(vocabulary))

    def texts(lists: pa.Array) -> pa.Array:
        return pa.array([decode(shared.value, own.values.to_numpy()) if own.is_valid else None for own in lists], pa.string())

    return documents.withColumn(column, F.arrow_udf(texts, "string").asNondeterministic()(ids))

"""Numbers of word pieces by greedy longest match, in time linear in the text.

The vocabulary is a trie. Where no child fits the next byte, a failure link leads to the
place in the trie that the rest of the match stands for, once its longest pieces are taken
off; each link carries how many pieces that are. So a word is read once, from left to right,
and its pieces are counted without ever being built.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.byte_pairs import byte_letters

KEPT_WORDS = 500_000
FIRST, INSIDE = 0, 1


class PieceAutomaton:
    """A trie over the bytes of word-initial and word-internal pieces, with failure links and the pieces each one pops.

    ``first`` are the pieces a word may begin with, ``inside`` those that may follow. Bytes of
    incomplete characters are written as Python's ``surrogateescape`` does. An empty piece in
    ``first`` is a word's beginning as a piece of its own, for words that no other one begins.
    """

    def __init__(self, first: Iterable[str], inside: Iterable[str]):
        self.children: list[dict[int, int]] = [{}, {}]
        final = [False, False]
        for root, pieces in ((FIRST, first), (INSIDE, inside)):
            for piece in pieces:
                node = root
                for byte in piece.encode("utf-8", "surrogateescape"):
                    following = self.children[node].get(byte)
                    if following is None:
                        following = self.children[node][byte] = len(self.children)
                        self.children.append({})
                        final.append(False)
                    node = following
                final[node] = final[node] or node != INSIDE
        self.failure: list[int] = [-1] * len(final)
        self.popped = [0] * len(final)
        if final[FIRST]:
            self.failure[FIRST], self.popped[FIRST] = INSIDE, 1
        level = [FIRST, INSIDE]
        while level:
            below = []
            for node in level:
                for byte, child in self.children[node].items():
                    below.append(child)
                    if final[child]:
                        self.failure[child], self.popped[child] = INSIDE, 1
                        continue
                    back, taken = self.failure[node], self.popped[node]
                    while back >= 0 and byte not in self.children[back]:
                        taken += self.popped[back]
                        back = self.failure[back]
                    if back >= 0:
                        self.failure[child], self.popped[child] = self.children[back][byte], taken
            level = below
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """The number of pieces of one word; 1, for the unknown piece, if no pieces spell it."""
        children, failure, popped = self.children, self.failure, self.popped
        node, pieces = FIRST, 0
        for byte in word.encode():
            while byte not in children[node]:
                pieces += popped[node]
                node = failure[node]
                if node < 0:
                    return 1
            node = children[node][byte]
        while node != INSIDE:
            pieces += popped[node]
            node = failure[node]
            if node < 0:
                return 1
        return pieces

    def count_text(self, text: str) -> int:
        """The number of pieces of all blank-separated words of a text."""
        words = text.split()
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.count(word)
        return sum(map(self.known.__getitem__, words))


def load_pieces(path: str) -> PieceAutomaton:
    """Read the pieces from a byte-level tokenizer's JSON file.

    Tokens that begin with a space begin a word, the others continue one. Every single byte is
    a token there, so all words can be spelled.
    """
    letters = byte_letters()
    with open(path, encoding="utf-8") as file:
        tokens = [bytes(letters.get(c, 0x20) for c in token) for token in json.load(file)["model"]["vocab"]]
    pieces = [token.decode("utf-8", "surrogateescape") for token in tokens if token]
    return PieceAutomaton([x[1:] for x in pieces if x[0] == " "], [x for x in pieces if x[0] != " "])


def count_pieces(documents: DataFrame, automaton: PieceAutomaton, column: str = "n_pieces") -> DataFrame:
    """Add ``column``, the number of word pieces of ``text``; 0 for null and blank texts.

    Words are separated by white space. A word that the pieces can't spell counts as one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(automaton)

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.count_text(text.as_py() or "") for text in texts], pa.int64())

    return documents.withColumn(column, F.arrow_udf(count, "long").asNondeterministic()("text"))

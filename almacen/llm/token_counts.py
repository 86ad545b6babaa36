"""How many tokens texts have under a unigram model, counted through a trie.

A word's best segmentation builds on those of its beginnings. So distinct words go into a trie in
which every node keeps the best score and token count of the text down to it: words that begin
alike share that work, and a word's count is what its last node holds.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import inf, log

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from almacen.llm.shared import each_text

#: Log probability of a byte of a character that no piece covers.
BYTE = -25.0
#: Nodes of a Python worker's trie before it starts a new one, some 250 MB.
NODES = 1_000_000
#: Words of more characters, such as texts without blanks, are scored without the trie.
LONG = 100
START = "▁"  # how vocabularies write the blank before a word


def read_pieces(path: str) -> dict[str, float]:
    """The text pieces of a SentencePiece file with log probabilities. Files of merge rules hold
    ranks instead, so a piece's probability is taken to fall with its rank, as word frequencies do."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = log(sum(1 / (n + 10) for n in range(len(plain))))
    return {model.id_to_piece(i): -log(n + 10) - total for n, i in enumerate(sorted(plain, key=model.get_score, reverse=True))}


class WordCounts(dict):
    """Token counts by word. A missing word is put into the trie and scored from its longest known
    beginning on."""

    def __init__(self, pieces: Mapping[str, float]):
        # Every ending of a piece, with the piece's score if it is one: shorter endings tell when no
        # longer piece can match.
        self.endings = {piece[i:]: -inf for piece in pieces for i in range(1, len(piece))} | dict(pieces)
        self.reach = max(map(len, pieces), default=1)
        self.forget()

    def forget(self) -> None:
        self.clear()
        # Nodes by number: who follows a node by a character, best score and tokens of that segmentation.
        self.next: dict[int, int] = {}
        self.nodes = [(0.0, 0)]

    def __missing__(self, word: bytes) -> int:
        text, node, way = START + word.decode(), 0, [(0.0, 0)]
        if len(text) > LONG:
            return self._long(text)
        if len(self.nodes) >= NODES:
            self.forget()
        for end, char in enumerate(text, 1):
            step = node * 0x110000 + ord(char)
            if (child := self.next.get(step)) is None:
                child = self.next[step] = len(self.nodes)
                self.nodes.append(self._score(text, end, way))
            node = child
            way.append(self.nodes[node])
        self[word] = way[-1][1]
        return way[-1][1]

    def _long(self, text: str) -> int:
        """The tokens of ``text``, holding only the scores that a piece can reach back to."""
        way = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            way.append(self._score(text, end, way))
            if len(way) > 100 * self.reach:
                del way[: -self.reach]
        return way[-1][1]

    def _score(self, text: str, end: int, way: list[tuple[float, int]]) -> tuple[float, int]:
        """The best score of ``text`` up to ``end``, and its tokens, given those of its beginnings, the
        longest last."""
        size = len(text[end - 1].encode())
        best, tokens = way[-1][0] + BYTE * size, way[-1][1] + size
        for back in range(1, end + 1):
            piece = self.endings.get(text[end - back : end])
            if piece is None:
                break
            if way[-back][0] + piece > best:
                best, tokens = way[-back][0] + piece, way[-back][1] + 1
        return best, tokens


_counts: dict[int, WordCounts] = {}


def token_counts(docs: DataFrame, pieces: Mapping[str, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` per document: its words and the tokens of their best
    segmentations into ``pieces``, which have log probabilities. Characters outside them count a
    token per byte.

    A null text counts as empty and has none. Repeated rows are counted each; an empty table gives an
    empty result.
    """
    name = hash(frozenset(pieces.items()))

    def count(text: str) -> tuple[int, int]:
        if name not in _counts:
            _counts.clear()
            _counts[name] = WordCounts(pieces)
        words = text.encode().split()
        return len(words), sum(map(_counts[name].__getitem__, words))

    kind = StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType())])
    return docs.select(F.col(doc_id).alias("doc_id"), each_text(kind)(count)(text).alias("n")).select("doc_id", "n.*")

"""Packing tokenized documents into sequences of a fixed length.

Where a piece fits depends on its length alone, so the packing is planned on how many pieces have
each length: at most ``capacity`` numbers, whatever the size of the corpus. The plan says how many
sequences of each make-up there are; pieces then find their place by their number among those
of their length.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from operator import attrgetter
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from almacen.llm.shared import numbered, saved, slices

#: Words after which a Python worker forgets those it has not met lately (it remembers up to twice as
#: many), and the most bytes in one of them.
REMEMBERED, LONGEST_REMEMBERED = 600_000, 64

#: Bytes of text that a task takes up at once, and the most bytes of token ids that it hands on at once.
AT_ONCE = 4 << 20

#: How merge rules over bytes spell them: printable ones as they are, the others by characters from
#: 256 on.
_PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = [chr(b) if b in _PLAIN else chr(256 + sum(x not in _PLAIN for x in range(b))) for b in range(256)]

TOKEN_ID = attrgetter("id")

#: What a lower-case ASCII word falls into before merging: letters, single digits, runs of signs. Short
#: forms (``'s``) and special tokens (``<|...|>``) follow other rules, so their signs are left out.
PARTS = re.compile(rb"[a-z]+|[0-9]|[!-&(-/:;=-@\[-`{}~]+")


def _all_letters(word: str) -> bool:
    """Whether a word is one run of letters, in lower case too: there some become letter and accent."""
    return word.isalpha() and word.lower().isalpha()


class _WordIds(dict):
    """Token ids by word, little-endian 32-bit, for a tokenizer that never joins words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merged = self.tokenizer.model.tokenize
        self.earlier: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word) or self._encoded(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _encoded(self, word: bytes) -> bytes:
        low = word.lower()
        if word.isalpha():
            return self[low] if low != word else self._letters(word.decode())
        if word[-1] in b",." and (word[:-1].isalpha() or _all_letters(word[:-1].decode())):
            return self[low[:-1]] + self[word[-1:]]
        if word.isascii() and len(parts := PARTS.findall(low)) > 1 and b"".join(parts) == low:
            return b"".join(map(self.__getitem__, parts))
        if (text := "".join(map(str.lower, word.decode()))).isalpha() and is_normalized("NFC", text):
            return self._letters("".join(map(SPELLING.__getitem__, text.encode())))
        return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def _letters(self, spelt: str) -> bytes:
        """The ids of one run of lower-case letters: only the merge rules matter, which is quicker."""
        return array("I", map(TOKEN_ID, self.merged(spelt))).tobytes()


@lru_cache(1)
def _word_ids(definition: str) -> _WordIds:
    return _WordIds(definition)


def token_pieces(tokenizer: str, capacity: int, end: int = 0) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that turns rows of ``doc_id, text`` (UTF-8 bytes) into ``doc_id,
    piece, start, ids``: each text's tokens, then the id ``end``, in pieces of ``capacity`` tokens, the
    last one shorter, each with the number of tokens before it.

    Pieces are handed on a few at a time, so a task never holds the ids of all the texts it was given.
    ``tokenizer`` is the path of a `tokenizers` file whose tokens are lower case and never hold
    white space. It is read here, so executors need no access to it.
    """
    definition, closing = Path(tokenizer).read_text(encoding="utf-8"), np.array([end], "<u4").tobytes()
    width = 4 * capacity

    def cut(texts: pa.Array) -> Iterator[tuple[int, int, bytes]]:
        row = 0
        for some in slices(texts, AT_ONCE):
            for text in some.to_pylist():
                ids = b"".join(map(_word_ids(definition).__getitem__, text.split())) + closing
                for piece, at in enumerate(range(0, len(ids), width)):
                    yield row, piece, ids[at : at + width]
                row += 1

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in batched(cut(batch["text"]), max(1, AT_ONCE // width)):
                rows, pieces, ids = zip(*some, strict=True)
                piece = np.array(pieces, np.int32)
                columns = [batch["doc_id"].take(pa.array(rows)), pa.array(piece), pa.array(piece.astype(np.int64) * capacity)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "ids"])

    return of


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, given how many there are of each length.

    Sequences start with the longest piece left and take the longest that still fits, until none
    does. Then the smallest piece gives way to two others if those leave a smaller gap. What one
    sequence gets, as many get as the counts allow. Returns ``(length, from_number, each, sequence,
    offset, sequences)``: from ``from_number`` on, pieces of ``length`` go ``each`` to a sequence,
    from ``sequence`` and its place ``offset`` on.
    """
    left = dict(sorted((n, c) for n, c in counts.items() if c))
    lengths, given, slots, sequence = list(left), dict.fromkeys(left, 0), [], 0
    while lengths:
        held, gap = {lengths[-1]: 1}, capacity - lengths[-1]
        at = len(lengths)
        while (at := min(at, bisect_right(lengths, gap))) > 0:
            at -= 1
            fits = min(left[lengths[at]] - held.get(lengths[at], 0), gap // lengths[at])
            if fits:
                held[lengths[at]] = held.get(lengths[at], 0) + fits
                gap -= fits * lengths[at]
        if gap and (pair := _two_for_one(lengths, left, held, min(held), gap)):
            out = min(held)
            held[out] -= 1
            for n in pair:
                held[n] = held.get(n, 0) + 1
        held = {n: k for n, k in held.items() if k}
        times, offset = min(left[n] // k for n, k in held.items()), 0
        for n, k in sorted(held.items(), reverse=True):
            slots.append((n, given[n], k, sequence, offset, times))
            given[n] += times * k
            left[n] -= times * k
            offset += n * k
        sequence += times
        lengths = [n for n in lengths if left[n]]
    return slots


def _two_for_one(lengths: list[int], left: dict[int, int], held: dict[int, int], out: int, gap: int) -> tuple[int, int] | None:
    """The two unpacked lengths that best fill ``gap`` and the room of a piece of length ``out``, if
    they fill more than that piece does."""
    free = np.array([n for n in lengths if left[n] > held.get(n, 0) and n < gap + out])
    if not len(free):
        return None
    other = free[np.maximum(np.searchsorted(free, gap + out - free, "right") - 1, 0)]
    single = np.array([left[n] - held.get(n, 0) < 2 for n in free])
    total = np.where((free + other > gap + out) | ((free == other) & single), 0, free + other)
    best = int(total.argmax())
    return (int(free[best]), int(other[best])) if total[best] > out else None


def packed(pieces: DataFrame, order: Sequence[str], length: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces``, all columns as they are, with the ``sequence_id`` each goes to and its ``offset``
    there, gapless from 0. Lengths run from 1 to ``capacity``; ``order`` names columns that tell
    pieces apart, so that reruns agree. Pieces equal in them may swap places."""
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    slots = np.array(sorted(plan(counts, capacity)) or np.zeros((0, 6)), np.int64).reshape(-1, 6)
    starts = slots[:, 0] << 44 | slots[:, 1]

    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n, number = lengths.to_numpy(zero_copy_only=False).astype(np.int64), numbers.to_numpy(zero_copy_only=False)
        slot = slots[np.searchsorted(starts, n << 44 | number, "right") - 1]
        nth = number - slot[:, 1]
        where = [slot[:, 3] + nth // slot[:, 2], slot[:, 4] + nth % slot[:, 2] * n]
        return pa.StructArray.from_arrays([pa.array(x) for x in where], names=["sequence_id", "offset"])

    place.__annotations__ = {"lengths": pa.Array, "numbers": pa.Array, "return": pa.Array}
    put = F.arrow_udf(place, "sequence_id long, offset long")
    rows = numbered(pieces, length, order, "_number").withColumn("_place", put(length, "_number"))
    return rows.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, ids: bool = True
) -> DataFrame:
    """Every document's pieces and their places: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` and, if asked for, the token ``ids`` themselves (little-endian 32-bit).

    A null or empty text still has its closing token. Repeated documents are packed each; an empty
    table gives an empty result.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add("piece", "integer").add("start", "long").add("ids", "binary")
    cut = texts.mapInArrow(token_pieces(tokenizer, capacity), schema)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    pieces = saved(cut.select("doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32"), *["ids"] * ids))
    return packed(pieces, ["doc_id", "piece", "ids_crc32"], capacity=capacity)
